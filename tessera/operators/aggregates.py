"""User-defined aggregation that stays mergeable.

A grouped pandas aggregate ships every row of a group to one task.  The
:func:`aggregate_by_key` operator instead runs a caller's aggregator in three
levels, like a built-in aggregate's partial and final phases:

1. per input partition (``mapInPandas``) every key's rows are folded into a
   buffer, so no raw row crosses the network;
2. buffers are merged per (key, salt), where the salt (the source partition
   index modulo ``fan_in``) spreads the buffers of one hot key over up to
   ``fan_in`` tasks;
3. the at most ``fan_in`` buffers left per key are merged and finished.

Each level works on whole Arrow batches with one vectorized pandas group-by,
never one Python call per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pandas.core.groupby import SeriesGroupBy


@dataclass(frozen=True)
class Aggregator:
    """A mergeable aggregate given as vectorized pandas steps.

    ``update`` turns the grouped input values into one buffer per group,
    ``merge`` combines grouped buffers, ``finish`` maps buffers to results.
    """

    update: Callable[[SeriesGroupBy], pd.Series]
    merge: Callable[[SeriesGroupBy], pd.Series]
    finish: Callable[[pd.Series], pd.Series]
    buffer_type: T.DataType
    result_type: T.DataType


def row_count_aggregator() -> Aggregator:
    """Counts rows whatever their value, nulls included (a 64-bit count)."""
    return Aggregator(update=lambda g: g.size(), merge=lambda g: g.sum(),
                      finish=lambda s: s, buffer_type=T.LongType(), result_type=T.LongType())


def _grouped(pdf: pd.DataFrame, keys: list[str], col: str,
             step: Callable[[SeriesGroupBy], pd.Series], out: str) -> pd.DataFrame:
    result = step(pdf.groupby(keys, dropna=False, sort=False)[col]).rename(out).reset_index()
    for k in keys:
        if pdf[k].dtype == object:
            # a null key comes back as NaN, and an all-null key column as floats
            result[k] = result[k].astype(object).where(result[k].notna(), None)
    return result


def aggregate_by_key(df: DataFrame, keys: Sequence[str], value: str, agg: Aggregator,
                     result_name: str = "value", fan_in: int = 64) -> DataFrame:
    """Apply ``agg`` to ``value`` per group of ``keys`` (null keys form a group)."""
    keys = list(keys)
    original = {k: df.schema[k].dataType for k in keys}
    # Integer keys travel as text: pandas would turn a nullable 64-bit column
    # into floats and lose precision above 2**53.
    as_text = [k for k, t in original.items() if isinstance(t, T.IntegralType)]
    df = df.select(*[F.col(c).cast("string").alias(c) if c in as_text else F.col(c)
                     for c in [*keys, value]])
    key_fields = [T.StructField(f.name, f.dataType, True) for f in (df.schema[k] for k in keys)]
    partial_schema = T.StructType(key_fields + [T.StructField("_salt", T.IntegerType(), False),
                                                T.StructField("_buf", agg.buffer_type, True)])
    result_schema = T.StructType(key_fields + [T.StructField(result_name, agg.result_type, True)])

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [_grouped(pdf, keys, value, agg.update, "_buf") for pdf in batches if len(pdf)]
        if not parts:
            return
        merged = _grouped(pd.concat(parts, ignore_index=True), keys, "_buf", agg.merge, "_buf")
        merged["_salt"] = TaskContext.get().partitionId() % fan_in
        yield merged[keys + ["_salt", "_buf"]]

    def merge_salted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [pdf for pdf in batches if len(pdf)]
        if frames:
            yield _grouped(pd.concat(frames, ignore_index=True), keys + ["_salt"], "_buf",
                           agg.merge, "_buf")[keys + ["_salt", "_buf"]]

    def merge_final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [pdf for pdf in batches if len(pdf)]
        if not frames:
            return
        merged = _grouped(pd.concat(frames, ignore_index=True), keys, "_buf", agg.merge, "_buf")
        merged[result_name] = agg.finish(merged["_buf"])
        yield merged[keys + [result_name]]

    partials = df.mapInPandas(fold_partition, partial_schema)
    salted = partials.repartition(*keys, "_salt").mapInPandas(merge_salted, partial_schema)
    result = salted.repartition(*keys).mapInPandas(merge_final, result_schema)
    return result.select(*[F.col(k).cast(original[k]).alias(k) if k in as_text else F.col(k)
                           for k in keys], result_name)


def count_rows_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows per key counted by the custom row-count aggregator."""
    return aggregate_by_key(df, [key], value, row_count_aggregator(), result_name="n")
