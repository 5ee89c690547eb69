"""Draw documents whose words resemble a target set.

Words and pairs of words are hashed to buckets.  A bucket's gain is the log
ratio of its share of the target texts to its share of the documents, and a
document weighs as much as its features gain on average.  Adding Gumbel noise
to the weights and taking the highest scores draws without replacement, with
odds that grow with the weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage
from tessera.operators.ranking import global_rank
from tessera.tables import read_table

# Letters, digits and all that is not ASCII; A-Z are lower-cased before.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\x00"
BATCH_BYTES = 1 << 20  # texts are joined up to this size; a longer one stands alone
NOISE_RANGE = 1 << 32


@dataclass(frozen=True)
class ResamplingRules:
    """``percent`` of the documents with ``min_words`` words or more are drawn.
    ``buckets`` may be at most 65,536."""
    buckets: int = 10_000
    percent: int = 25
    min_words: int = 20
    seed: int = 7


def hash_features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single words and pairs of words of ``texts``, and the
    number of the text that each belongs to.

    All texts are joined and their words found in one pass; pairs that would
    reach from one text into the next are masked out.
    """
    begins = np.cumsum([0] + [len(t) + len(SEPARATOR) for t in texts[:-1]])
    found = [(m.start(), m.group()) for m in WORD.finditer(SEPARATOR.join(texts).lower())]
    single = [crc32(word) for _, word in found]
    double = [crc32(b" " + word, before) for (_, word), before in zip(found[1:], single)]
    text = np.searchsorted(begins, np.fromiter((at for at, _ in found), np.int64, len(found)), "right") - 1
    inside = text[1:] == text[:-1]
    hashed = np.concatenate([np.array(single, np.int64), np.array(double, np.int64)[inside]])
    return (hashed % buckets).astype(np.uint16), np.concatenate([text, text[1:][inside]])


def _batches(texts: list[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > BATCH_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def with_features(docs: DataFrame, buckets: int = 10_000) -> DataFrame:
    """Add ``features``: two bytes for each feature of ``text``, its bucket.
    Texts that are null or without words have an empty value."""
    @F.pandas_udf("binary")
    def of_texts(column: pd.Series) -> pd.Series:
        out = []
        for batch in _batches([(t or "").encode("utf-8", "replace") for t in column]):
            hashed, text = hash_features(batch, buckets)
            hashed = hashed[np.argsort(text, kind="stable")]
            ends = np.cumsum(np.bincount(text, minlength=len(batch)))
            out += [part.tobytes() for part in np.split(hashed, ends[:-1])]
        return pd.Series(out, dtype=object)

    return docs.withColumn("features", of_texts("text"))


def bucket_counts(featured: DataFrame, buckets: int = 10_000) -> DataFrame:
    """``bucket, n`` over all rows with ``features``, added up within each task
    before the shuffle."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.features:
                total += np.bincount(np.frombuffer(features, np.uint16), minlength=buckets)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "n": total[some]})

    return (featured.select("features").mapInPandas(tally, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(featured: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares of
    ``target`` and ``featured``, rounded down.  One number for each bucket
    reaches the driver, however many rows there are."""
    counts = [np.zeros(buckets) for _ in range(2)]
    for side, count in zip((featured, target), counts):
        for row in bucket_counts(side, buckets).collect():
            count[row.bucket] = row.n
    here, there = counts
    return np.floor(1000 * np.log((there + 1) * (here.sum() + buckets)
                                  / ((here + 1) * (there.sum() + buckets)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, rules: ResamplingRules = ResamplingRules()) -> DataFrame:
    """Weigh every row of ``docs`` (``doc_id, text``) by its likeness to the
    texts of ``target`` and draw a share of them.

    Returns ``doc_id, n_words, n_features, weight, score, rank``: one row for
    each row of ``docs``, repeated ones included.  ``rank`` is 1 for the highest
    score (ties: the smaller id) and null for rows that are not drawn.  Null
    texts have no words, weigh 0 and are never drawn; rows without an id share
    one noise value.  The draw repeats for the same rows and seed.
    """
    featured = cut_lineage(with_features(docs.select("doc_id", "text"), rules.buckets).select("doc_id", "features"))
    gains = bucket_gains(featured, with_features(target.select("text"), rules.buckets), rules.buckets)

    @F.pandas_udf("long")
    def weigh(column: pd.Series) -> pd.Series:
        found = [np.frombuffer(f, np.uint16) for f in column]
        return pd.Series([int(gains[f].sum()) // len(f) if len(f) else 0 for f in found], dtype="int64")

    n_features = (F.length("features") / 2).cast("long")
    key = F.concat(F.lit(f"{rules.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / NOISE_RANGE)))
    # n words make n features alone and n - 1 in pairs.
    scored = cut_lineage(featured.select(
        "doc_id", ((n_features + 1) / 2).cast("long").alias("n_words"), n_features.alias("n_features"),
        weigh("features").alias("weight")).withColumn("score", F.col("weight") + gumbel))
    eligible = scored.where(F.col("n_words") >= rules.min_words)
    ranked = global_rank(eligible, [F.desc("score"), F.asc("doc_id")])
    drawn = F.when(F.col("rank") <= rules.percent * eligible.count() // 100, F.col("rank"))
    return ranked.withColumn("rank", drawn).unionByName(
        scored.where(F.col("n_words") < rules.min_words).withColumn("rank", F.lit(None).cast("long")))


def resampled_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents in ``folder``, by likeness to its benchmark."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
