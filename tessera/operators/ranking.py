"""Consecutive 1-based ranks over a total order, computed without a
single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row to one task.
Instead the rows are range-partitioned by the order, sorted within each
partition and numbered locally; a tiny table of per-partition row counts
(one row per partition) gives each partition its offset.  The numbered rows
are checkpointed first, so the counts and the offsets are taken from the
same physical partitioning even if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (ties broken by a unique column) for the
    ranks to be well defined.
    """
    checkpoint_root(df.sparkSession)
    # Without an explicit count, adaptive execution coalesces neighbouring
    # ranges, which keeps the order of the partitions.
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    numbered = (ranged.sortWithinPartitions(*order)
                .withColumn("_row_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    numbered = (numbered
                .withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
                .withColumn("_local", F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: small by construction, so a single-task window is fine.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("long")) \
                 .drop("_row_id", "_part", "_local", "_offset")
