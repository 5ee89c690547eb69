"""Find secrets in text: fixed patterns and random-looking strings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Other strings of base64 characters are scored by two character
Markov models, one of random strings and one of ordinary words and
identifiers: the log-likelihood ratio of the two tells a key from a name.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_LENGTH = 16
SYMBOLS = [ord(c) for c in "+/_=-"]
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
# Part the steps of a path and a name from its value, but also occur in keys.
SEPARATOR = re.compile("[/=]")
# Numbers and ruled lines are not keys, whatever the models say.
LETTER, LEAST_DISTINCT = re.compile("[A-Za-z]"), 6

Span = tuple[str, int, int]


def pattern_spans(text: str | None) -> list[Span]:
    """``(kind, start, end)`` of what the fixed patterns find, in code points,
    ordered by start and kind.  Null is searched like an empty text."""
    text = text or ""
    spans = []
    lowered = text.encode("utf-8", "replace").lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return _ordered(spans)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def transition_counts(strings: list[str]) -> np.ndarray:
    """How often each ASCII character follows each other; 0 starts a string."""
    counts = np.zeros((128, 128))
    for s in strings:
        codes = np.frombuffer(b"\0" + s.encode("ascii"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return counts


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every transition.

    After rarely seen characters, a model falls back on how common the next
    character is at all.  Random strings may hold any of 64 characters, so
    their model leans on even odds; the other trusts what it has seen.
    """
    def model(counts: np.ndarray, prior: float) -> np.ndarray:
        single = (counts.sum(axis=0) + prior) / (counts.sum() + 64 * prior)
        return np.log((counts + 4 * single) / (counts.sum(axis=1, keepdims=True) + 4))
    ratios = model(random, 20.0) - model(ordinary, 0.1)
    # Names and paths hold symbols too, so a symbol alone never speaks for a key.
    ratios[SYMBOLS] = np.minimum(ratios[SYMBOLS], 0)
    ratios[:, SYMBOLS] = np.minimum(ratios[:, SYMBOLS], 0)
    return ratios


def random_spans(text: str, ratios: np.ndarray, least_ratio: float, known: list[Span]) -> list[Span]:
    """Strings whose mean log ratio a character is at least ``least_ratio``
    and which touch no span in ``known``.

    Where a path or a name surrounds a key, the less random end is dropped
    until the rest passes and ends in no ordinary word; the steps outside that
    rest are tried one by one.
    """
    found = []
    for m in CANDIDATE.finditer(text):
        codes = np.frombuffer(b"\0" + m[0].encode("ascii"), np.uint8)
        excess = np.append(0.0, np.cumsum(ratios[codes[:-1], codes[1:]] - least_ratio)).tolist()
        starts = [0, *(s.end() for s in SEPARATOR.finditer(m[0]))]
        ends = [*(s - 1 for s in starts[1:]), len(m[0])]

        def over(i: int, j: int) -> float:
            return excess[ends[j]] - excess[starts[i]]

        def is_key(i: int, j: int) -> bool:
            start, end = m.start() + starts[i], m.start() + ends[j]
            part = text[start:end]
            return (len(part) >= LEAST_LENGTH and over(i, j) >= 0 and len(set(part)) >= LEAST_DISTINCT
                    and LETTER.search(part) is not None and not any(a < end and start < b for _, a, b in known))

        def is_word(k: int) -> bool:
            length = ends[k] - starts[k]
            return length >= 4 and over(k, k) + least_ratio * length < 0

        i, j = 0, len(starts) - 1
        while i < j and (over(i, j) < 0 or is_word(i) or is_word(j)):
            i, j = (i + 1, j) if over(i, i) < over(j, j) else (i, j - 1)
        parts = [(i, j)] if is_key(i, j) else []
        parts += [(k, k) for k in range(len(starts)) if not (parts and i <= k <= j) and is_key(k, k)]
        found += [("random", m.start() + starts[a], m.start() + ends[b]) for a, b in parts]
    return found


def labelled_strings(docs: DataFrame, sample_docs: int = 5000) -> DataFrame:
    """Strings of a sample of documents, ``text, secret``, labelled by the
    fixed patterns: what they find is secret, other words are ordinary.  The
    sample has the ``sample_docs`` ids that come first in hash order."""
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)

    @F.pandas_udf("array<struct<text: string, secret: boolean>>")
    def strings(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            spans, rest, at = pattern_spans(text), [], 0
            for _, start, end in spans:
                rest.append((text or "")[at:start])
                at = max(at, end)
            rest.append((text or "")[at:])
            secret = {ORDINARY.findall(text[a:b])[-1] for _, a, b in spans if ORDINARY.search(text[a:b])}
            words = {w for part in rest for w in ORDINARY.findall(part) if not w.isdigit()}
            out.append([{"text": s, "secret": True} for s in sorted(secret)]
                       + [{"text": s, "secret": False} for s in sorted(words - secret)])
        return pd.Series(out)

    return (docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
            .select(F.inline(strings("text"))).distinct())


def fit_ratios(labelled: DataFrame) -> np.ndarray:
    """Train both models on ``text, secret``.  Only the transition counts, at
    most 128 x 128 for each model, reach the caller."""
    @F.pandas_udf("array<struct<a: int, b: int>>")
    def transitions(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in zip(b"\0" + s, s)]
                          for s in (t.encode("ascii", "ignore") for t in texts.fillna(""))])

    counts = np.zeros((2, 128, 128))
    rows = labelled.select("secret", F.inline(transitions("text"))).groupBy("secret", "a", "b").count()
    for r in rows.where("secret is not null").collect():
        counts[int(r.secret), r.a, r.b] = r["count"]
    return log_ratios(counts[1], counts[0])


def find_secrets(docs: DataFrame, ratios: np.ndarray, least_ratio: float = 1.0) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` ordered by start, to
    every row; empty for null and empty texts."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            known = pattern_spans(text)
            more = random_spans(text or "", ratios, least_ratio, known)
            out.append([dict(zip(("kind", "start", "end"), s)) for s in _ordered(known + more)])
        return pd.Series(out)

    return docs.withColumn("secrets", spans("text"))


def secrets_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document in ``folder``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_ratios(labelled_strings(docs))).select("doc_id", "secrets")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
