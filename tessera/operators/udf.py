"""Caller-defined Python logic applied to tables, Arrow-batched.

* :func:`map_rows` applies a vectorized mapping (pandas DataFrame to pandas
  DataFrame) to every batch of rows;
* :func:`filter_rows` keeps the rows for which a vectorized predicate over
  chosen columns is true;
* :func:`flat_map_rows` applies a vectorized one-to-many mapping: each
  batch may produce any number of rows per input row;
* :func:`map_partitions` calls a function once per partition with the
  partition index and an iterator of batches.

Data moves between the JVM and Python as Arrow batches, never row by row.
Prefer built-in column expressions where they can express the logic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``; output follows ``schema``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], columns: Sequence[str]) -> DataFrame:
    """Keep rows where ``predicate(*series)`` over ``columns`` is true."""
    names = list(columns)

    def test(frame: pd.DataFrame) -> pd.Series:
        return predicate(*[frame[c] for c in names]).fillna(False).astype(bool)

    return df.filter(F.pandas_udf(test, T.BooleanType())(F.struct(*[F.col(c) for c in names])))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: T.StructType | str) -> DataFrame:
    """Apply a one-to-many ``fn`` to each batch; empty outputs are skipped."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out
    return df.mapInPandas(run, schema)


def map_partitions(df: DataFrame, fn: Callable[[int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: T.StructType | str) -> DataFrame:
    """Call ``fn(partition_index, batches)`` once per partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(TaskContext.get().partitionId(), batches)
    return df.mapInPandas(run, schema)


# --- example functions over ratings ------------------------------------------
# Used by the registered jobs below; they show the shapes callers plug in.

def centre_ratings(pdf: pd.DataFrame) -> pd.DataFrame:
    """Row mapping: each rating minus the scale midpoint 2.75 (null stays null)."""
    return pd.DataFrame({"user_id": pdf["user_id"], "movie_id": pdf["movie_id"],
                         "centred": pdf["rating"] - 2.75})


def is_high_rating(rating: pd.Series) -> pd.Series:
    """Row predicate: rating of at least 4."""
    return rating >= 4.0


def split_line_tokens(pdf: pd.DataFrame) -> pd.DataFrame:
    """One-to-many mapping: every space-separated token of each line with its
    position (a zero-length line is one empty token, an all-space line none)."""
    trimmed = pdf["line"].str.rstrip(" ")
    tokens = trimmed.str.split(" ", regex=False)
    tokens = tokens.where(trimmed != "", pd.Series([[]] * len(pdf), index=pdf.index, dtype=object))
    tokens = tokens.where(pdf["line"] != "", pd.Series([[""]] * len(pdf), index=pdf.index, dtype=object))
    out = pd.DataFrame({"line_id": pdf["line_id"], "token": tokens}).explode("token")
    out = out[out["token"].notna()]
    out["position"] = out.groupby(level=0).cumcount().astype("int32")
    return out[["line_id", "position", "token"]].reset_index(drop=True)


def partition_summary(index: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partition function: row count and rated_at range of one partition."""
    rows, lo, hi = 0, None, None
    for pdf in batches:
        if len(pdf):
            rows += len(pdf)
            b_lo, b_hi = pdf["rated_at"].min(), pdf["rated_at"].max()
            lo = b_lo if lo is None else min(lo, b_lo)
            hi = b_hi if hi is None else max(hi, b_hi)
    yield pd.DataFrame({"partition": [index], "rows": [rows], "first_rated_at": [lo],
                        "last_rated_at": [hi]})


PARTITION_SUMMARY_SCHEMA = "partition int, rows long, first_rated_at long, last_rated_at long"
CENTRED_SCHEMA = "user_id long, movie_id long, centred double"
TOKEN_ROWS_SCHEMA = "line_id long, position int, token string"


def udf_row_function_from_tables(spark, folder: str) -> DataFrame:
    """High ratings (vectorized predicate) mapped to centred values (vectorized map)."""
    from tessera.tables import read_table
    ratings = read_table(spark, folder, "ratings")
    high = filter_rows(ratings, is_high_rating, ["rating"])
    return map_rows(high.select("user_id", "movie_id", "rating"), centre_ratings, CENTRED_SCHEMA)


def udf_partition_function_from_tables(spark, folder: str) -> DataFrame:
    """One summary row per input partition of the ratings table."""
    from tessera.tables import read_table
    ratings = read_table(spark, folder, "ratings").select("rated_at")
    return map_partitions(ratings, partition_summary, PARTITION_SUMMARY_SCHEMA)


def udtf_flat_map_from_tables(spark, folder: str) -> DataFrame:
    """Text lines flat-mapped to (line_id, position, token) by a Python mapping."""
    from tessera.tables import read_table
    lines = read_table(spark, folder, "text_lines").select("line_id", "line")
    return flat_map_rows(lines, split_line_tokens, TOKEN_ROWS_SCHEMA)
