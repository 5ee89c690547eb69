"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where
    it outlives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def row_key(*also: str) -> Column:
    """Identifies a document row by its id and its text, so that rows which
    share an id, or have none, are still told apart, and by the columns
    ``also``.  Never null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_key"), *also)


def drop_rows(docs: DataFrame, rejected: DataFrame, *also: str) -> DataFrame:
    """``docs`` without the rows whose :func:`row_key` is in ``rejected``,
    a table with the one column ``rejected_key``."""
    return docs.join(rejected.distinct(), row_key(*also) == F.col("rejected_key"), "left_anti")


# Rows of a few numbers each; their hash table stays below about 100 MB.
BROADCAST_ROWS = 2_000_000


def lookup_side(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a narrow table of numbers, computed once as one side of a join:
    sent to every executor if it has at most ``most_rows``, else joined by a
    shuffle."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= most_rows else df
