"""Quality rules: fixed limits and robust multivariate outliers.

Each document is described by a few statistics of its whole text.  Documents
of one language and source are compared with the centre and scatter of the
most concentrated half of their peers (the minimum covariance
determinant estimate), so that junk does not widen the norm it is held
against.  The estimate is refined over all rows by concentration steps: keep
the nearest share of each group, estimate again, repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage, drop_rows, lookup_side
from tessera.tables import read_table

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_echoed_words")
WHITE_SPACE = " \t\n\r\x0b\x0c"
# An estimate takes about 400 bytes, so their hash table stays below 100 MB.
GROUPS_SENT = 200_000


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    ``cutoff`` is the squared Mahalanobis distance beyond which a document is
    rejected; for five statistics, one in a million normal rows exceeds 35.9.
    ``least_spread`` is the smallest standard deviation assumed for each
    statistic, so that a group of clean texts, most of which have no symbol
    and no repeated line at all, tolerates a few.  ``smoothing`` words and
    lines of average text are added to each document before ratios are taken,
    which keeps short texts from looking extreme by chance.
    """
    min_words: int = 20
    max_repeat_percent: int = 30
    share: float = 0.5
    steps: int = 4
    cutoff: float = 35.9
    least_group: int = 100
    smoothing: int = 50
    least_spread: tuple[float, ...] = (0.05, 0.05, 0.15, 0.08, 0.05)
    # Widens the covariance of the nearest half of normal rows with five
    # statistics to that of all rows.
    consistency: float = 1.92


def count_text(text: str | None) -> tuple[int, ...]:
    """The :data:`COUNTS` of one text; all zero for null."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            _repeated_words(ids), int((ids[1:] == ids[:-1]).sum()))


def _repeated_words(ids: np.ndarray) -> int:
    """Words inside 8-word windows that occur at least twice, by word numbers."""
    windows = ids
    for step in (1, 2, 4):  # name windows of 2, 4 and 8 words by small numbers
        if len(windows) <= step:
            return 0
        pairs = windows[:-step] * (windows.max() + 1) + windows[step:]
        _, windows, found = np.unique(pairs, return_inverse=True, return_counts=True)
        if found.max() == 1:
            return 0
    again = found[windows] > 1
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[:len(again)] += again
    edges[-len(again):] -= again
    return int((np.cumsum(edges) > 0).sum())


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the BIGINT columns :data:`COUNTS` as one struct ``counts``."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=list(COUNTS))

    return docs.withColumn("counts", of_texts("text"))


def statistics(counts: Column, rules: QualityRules) -> Column:
    """Transformed statistics: log of mean word length, root of symbols per
    word, share of repeated lines, share of words in repeated windows, share
    of words that echo the one before."""
    k = rules.smoothing
    return F.array(
        F.log((counts["word_chars"] + 5 * k) / (counts["n_words"] + k)),
        F.sqrt(counts["n_symbols"] / (counts["n_words"] + k)),
        counts["n_dup_lines"] / (counts["n_lines"] + 1),
        counts["n_repeat_words"] / (counts["n_words"] + k),
        counts["n_echoed_words"] / (counts["n_words"] + k))


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``stats`` from ``centre``."""
    off = [F.col("stats")[i] - F.col("centre")[i] for i in range(size)]
    return sum((off[i] * off[j] * F.col("precision")[i * size + j]
                for i in range(size) for j in range(size)), F.lit(0.0))


def fit_groups(counted: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Centre and inverse scatter of every language and source.

    ``counted`` has ``lang, source, counts`` and should be cheap to read
    again.  Sources with fewer than ``least_group`` texts of 20 words or more
    in a language are judged by that language's estimate, and languages with
    fewer by that of all rows.  Returns ``lang, source, centre, precision``,
    one row for each pair in the input, nulls counting as a value.
    """
    size = len(rules.least_spread)
    sizes = counted.groupBy("lang", "source").agg(
        F.count_if(F.col("counts.n_words") >= rules.min_words).alias("n"))
    none = F.lit(None).cast("string")
    in_lang = F.sum("n").over(Window.partitionBy("lang"))
    groups = lookup_side(sizes.withColumn("n_lang", in_lang).select(
        "lang", "source",
        F.when(F.col("n") >= rules.least_group, F.struct(F.lit(2).alias("level"), "lang", "source"))
        .when(F.col("n_lang") >= rules.least_group,
              F.struct(F.lit(1).alias("level"), "lang", none.alias("source")))
        .otherwise(F.struct(F.lit(0).alias("level"), none.alias("lang"), none.alias("source")))
        .alias("peers")), GROUPS_SENT)
    rows = (counted.where(F.col("counts.n_words") >= rules.min_words).alias("c")
            .join(groups.alias("g"), F.col("c.lang").eqNullSafe(F.col("g.lang"))
                  & F.col("c.source").eqNullSafe(F.col("g.source")))
            .select("peers", statistics(F.col("counts"), rules).alias("stats")))
    stat = [F.col("stats")[i] for i in range(size)]

    # Start from medians and quartiles, which junk hardly moves.
    quartiles = rows.groupBy("peers").agg(*[
        F.percentile_approx(s, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, s in enumerate(stat)])
    entries = []
    for i in range(size):
        spread = (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349
        entries += [1 / (spread * spread + rules.least_spread[i] ** 2) if i == j else F.lit(0.0)
                    for j in range(size)]
    fitted = lookup_side(quartiles.select(
        "peers", F.array(*[F.col(f"q{i}")[1] for i in range(size)]).alias("centre"),
        F.array(*entries).alias("precision")), GROUPS_SENT)

    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    floor = np.diag(np.square(rules.least_spread))

    @F.pandas_udf("array<double>")
    def inverse(means: pd.Series, products: pd.Series) -> pd.Series:
        out = []
        for mean, product in zip(means, products):
            scatter = np.zeros((size, size))
            for (i, j), value in zip(pairs, product):
                scatter[i, j] = scatter[j, i] = value - mean[i] * mean[j]
            out.append(np.linalg.inv(scatter * rules.consistency + floor).ravel())
        return pd.Series(out)

    for _ in range(rules.steps):
        far = rows.join(fitted, "peers").select("peers", "stats", _distance(size).alias("distance"))
        limit = lookup_side(far.groupBy("peers").agg(
            F.percentile_approx("distance", rules.share, 10_000).alias("limit")), GROUPS_SENT)
        near = far.join(limit, "peers").where("distance <= limit").groupBy("peers").agg(
            F.array(*[F.avg(s) for s in stat]).alias("centre"),
            F.array(*[F.avg(stat[i] * stat[j]) for i, j in pairs]).alias("products"))
        fitted = lookup_side(near.select("peers", "centre",
                                         inverse("centre", "products").alias("precision")), GROUPS_SENT)
    return groups.join(fitted, "peers", "left").select("lang", "source", "centre", "precision")


def judge(counted: DataFrame, fitted: DataFrame,
          rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with ``counts``.

    A row is kept if it has enough words, repeats few of them and lies within
    the cutoff of its peers.  Texts without peers to compare with have a null
    distance and only the fixed limits.  Null texts have no words and fail.
    """
    n, again = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    fitted = lookup_side(fitted.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                                       "centre", "precision"), GROUPS_SENT)
    return (counted.join(fitted, F.col("lang").eqNullSafe(F.col("_lang"))
                         & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("stats", statistics(F.col("counts"), rules))
            .withColumn("distance", _distance(len(rules.least_spread)))
            .withColumn("base_failed", (n < rules.min_words)
                        | (100 * again > rules.max_repeat_percent * n))
            .withColumn("kept", ~F.col("base_failed")
                        & F.coalesce(F.col("distance") <= rules.cutoff, F.lit(True)))
            .drop("_lang", "_source", "centre", "precision", "stats"))


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Verdict on every row of ``docs`` (``doc_id, text, lang, source``).

    Returns ``doc_id, lang, source, text_key, counts, distance, base_failed,
    kept``; repeated rows are all judged, other columns are not looked at.
    """
    counted = cut_lineage(with_counts(docs.select("doc_id", "text", "lang", "source"))
                          .select("doc_id", "lang", "source",
                                  F.xxhash64("text").alias("text_key"), "counts"))
    return judge(counted, fit_groups(counted, rules), rules)


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns as they are.  A
    text that two sources share can be good in one and rejected in the other."""
    rejected = judge_documents(docs, rules).where(~F.col("kept"))
    return drop_rows(docs, rejected.select(F.struct("doc_id", "text_key", "lang", "source").alias("rejected_key")),
                     "lang", "source")


def quality_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document in ``folder``."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", *[F.col("counts")[c].alias(c) for c in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "distance")
