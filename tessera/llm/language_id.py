"""Language of a text, decided in two steps.

Letters and runs of three letters are counted in hashed buckets.  Linear support
vector machines, one for each pair, vote first on the language family and then
on the language within it.  Close relatives share most of their letter runs, so
each pair gets weights of its own for what sets it apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage, lookup_side
from tessera.tables import read_table

# Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "iranian": "fa ku ps tg",
    "indic": "as bn gu hi mr ne or pa sd si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
}
UNKNOWN = "und"
BUCKETS = 4096
AT_ONCE = 1 << 20  # letters counted in one step
NOT_LETTERS = regex.compile(r"\P{L}+")
GAP = ord(" ")


@dataclass(frozen=True)
class LanguageSettings:
    """``sample`` is about the number of distinct texts of each language that
    the model learns from; if there are fewer, all are used.  ``penalty`` and
    ``passes`` belong to the support vector machines."""
    sample: int = 400
    penalty: float = 10.0
    passes: int = 20
    families: tuple[tuple[str, str], ...] = tuple(FAMILIES.items())

    def family(self, lang: str) -> str:
        return next((name for name, codes in self.families if lang in codes.split()), lang)


@dataclass(frozen=True)
class Vote:
    """Choices, their pairs by number, and for each pair the weights in favour
    of its first choice.  The last weight is the constant term."""
    choices: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def decide(self, profile: np.ndarray) -> tuple[str, float]:
        """The choice that wins most pairs, and its mean support in them."""
        if len(self.choices) == 1:
            return self.choices[0], 1.0
        wins, support = np.zeros(len(self.choices)), np.zeros(len(self.choices))
        margins = self.weights[:, :-1] @ profile + self.weights[:, -1]
        # Learned texts lie at 1 or beyond on their side, which gives 0.98.
        for (one, other), chance in zip(self.pairs, 1 / (1 + np.exp(-np.clip(4 * margins, -50, 50)))):
            wins[one if chance >= 0.5 else other] += 1
            support[[one, other]] += chance, 1 - chance
        best = np.lexsort([support, wins])[-1]
        return self.choices[best], float(support[best] / (len(self.choices) - 1))


@dataclass(frozen=True)
class LanguageModel:
    """One vote on the family, then one in each family; null if no language is known."""
    family: Vote | None
    within: dict[str, Vote]


def letter_profile(text: str | None) -> np.ndarray | None:
    """Root of the share of each bucket among single letters and the runs of
    three around them, scaled to length one; null if there is no letter.  All
    that is not a letter counts as a gap, so runs show where words begin."""
    letters = f" {NOT_LETTERS.sub(' ', (text or '').lower())} "
    total = np.zeros(BUCKETS)
    for start in range(0, len(letters) - 2, AT_ONCE):
        part = letters[start:start + AT_ONCE + 2].encode("utf-32-le", "replace")
        codes = np.frombuffer(part, np.uint32).astype(np.uint64)
        before, middle, after = codes[:-2], codes[1:-1], codes[2:]
        runs = (before * 0x9E3779B1 + middle * 0x85EBCA77 + after * 0xC2B2AE3D) * 0x27D4EB2F
        for hashed in (middle * 0x165667B1, runs):
            total += np.bincount((hashed[middle != GAP] >> 15) % BUCKETS, minlength=BUCKETS)
    return np.sqrt(total / total.sum()) if total.any() else None


def _sample(labelled: DataFrame, each: int) -> DataFrame:
    """About ``each`` distinct texts of every language, chosen by a hash of the
    text whose limit follows from how many distinct texts there are."""
    keyed = labelled.select("lang", "text", F.xxhash64("text").alias("key"))
    sizes = lookup_side(keyed.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")))
    part = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    return (keyed.join(sizes, "lang").where(part * F.col("n") <= each)
            .dropDuplicates(["lang", "key"]))


def support_vectors(rows: np.ndarray, sides: np.ndarray, penalty: float, passes: int) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by
    coordinate descent on its dual.  ``sides`` are 1 or -1."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    weights, dual = np.zeros(rows.shape[1]), np.zeros(len(rows))
    slack = 1 / (2 * penalty)
    lengths = (rows ** 2).sum(1) + slack
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slope = sides[i] * (weights @ rows[i]) - 1 + slack * dual[i]
            step = max(-dual[i], -slope / lengths[i])
            if step:
                dual[i] += step
                weights += step * sides[i] * rows[i]
    return weights


def fit_languages(labelled: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Learn from the rows of ``labelled`` (``text, lang``) that have both.

    Texts without a letter teach nothing, and repeated texts count once.  Rows
    in any number may be given; the model is fitted on a bounded sample, each
    pair of languages or families in a task of its own.  Families are learned from
    about as many texts as single languages are.
    """
    @F.pandas_udf("array<float>")
    def profiles(texts: pd.Series) -> pd.Series:
        return texts.map(letter_profile)

    known = labelled.where("text is not null and lang is not null")
    rows = cut_lineage(_sample(known, settings.sample).withColumn("profile", profiles("text"))
                       .where("profile is not null").select("lang", "key", "profile"))
    members: dict[str, list[str]] = {}
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    for lang in sorted(sizes):
        members.setdefault(settings.family(lang), []).append(lang)
    if not members:
        return LanguageModel(None, {})

    # Every row goes to the pairs that its language or family belongs to.
    votes = {None: list(members)} | members
    entries = []
    for vote, (family, choices) in enumerate(votes.items()):
        for pair in combinations(range(len(choices)), 2):
            for place, side in zip(pair, (1, -1)):
                langs = members[choices[place]] if family is None else [choices[place]]
                share = settings.sample / sum(sizes[lang] for lang in langs)
                entries += [(lang, vote, *pair, side, share) for lang in langs]
    tasks = rows.sparkSession.createDataFrame(
        entries, "lang string, vote int, one int, other int, side int, share double")
    part = F.pmod(F.xxhash64("key", F.lit("share")), F.lit(1 << 30)) / (1 << 30)
    penalty, passes = settings.penalty, settings.passes

    def fit(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("key")
        weights = support_vectors(np.stack(pair.profile), pair.side.to_numpy(), penalty, passes)
        return pd.DataFrame({"vote": pair.vote.iloc[:1], "one": pair.one.iloc[:1], "other": pair.other.iloc[:1],
                             "weights": [weights]})

    fitted = {(r.vote, r.one, r.other): r.weights for r in
              rows.join(F.broadcast(tasks), "lang").where(part < F.col("share")).groupBy("vote", "one", "other")
              .applyInPandas(fit, "vote int, one int, other int, weights array<float>").collect()}
    made = {}
    for vote, (family, choices) in enumerate(votes.items()):
        pairs = list(combinations(range(len(choices)), 2))
        made[family] = Vote(choices, pairs, np.array([fitted[vote, *p] for p in pairs], np.float32))
    return LanguageModel(made.pop(None), made)


def decide(profile: np.ndarray | None, model: LanguageModel) -> tuple[str, float]:
    """Language and a score from 0 to 1: support for the family times that for
    the language within it."""
    if profile is None or model.family is None:
        return UNKNOWN, 0.0
    family, support = model.family.decide(profile)
    lang, share = model.within[family].decide(profile)
    return lang, support * share


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, replacing columns of these names.

    Only ``text`` is looked at, all of it.  Texts that are null or have no
    letter are :data:`UNKNOWN` with score 0, as is everything if the model has
    learned no language.
    """
    @F.pandas_udf("lang_pred string, score double")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([decide(letter_profile(t), model) for t in texts], columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = of_texts("text")
    return docs.select(*kept, found["lang_pred"].alias("lang_pred"), found["score"].alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that no model learns from, by a checksum of
    the id; documents without an id are not in it."""
    return F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")) % 4 == 2


def languages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from three quarters of the documents in ``folder``, judge them all."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out())
    model = fit_languages(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "text", "held_out"), model).drop("text")
