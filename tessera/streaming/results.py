"""Results of a stream, kept as a base and the changes since.

Every micro-batch writes its changes to a folder of its own, which a replay of
the batch replaces.  After a fixed number of batches, all changes are merged
into a base that begins a new group of folders:

    <output>/group=3/epoch=2999    the base: everything up to batch 2999
    <output>/group=3/epoch=3000    changes of batch 3000
    <output>/bases/version=...     the latest group whose base is complete

Readers open the latest group alone, so what they list and read doesn't grow
with the number of past batches.  Earlier groups stay as they are; remove them
by the rules of the storage when no reader uses them any more.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.versions import publish, read_version

EPOCH = "epoch"


def sums(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge changes by adding up ``values`` for each key."""
    def merge(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*keys).agg(*[
            F.sum(v).cast(changes.schema[v].dataType).alias(v) for v in values])
    return merge


def latest(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge changes by keeping each key's row of the latest batch."""
    def merge(changes: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*values), EPOCH)
        return changes.groupBy(*keys).agg(newest.alias("_newest")).select(*keys, "_newest.*")
    return merge


@dataclass(frozen=True)
class KeptResult:
    """The result under ``output``.

    ``merge`` turns the changes of several batches, told apart by the column
    ``epoch``, into one row for each key; merging what was merged already must
    change nothing.  ``every`` is the number of batches between two bases: a
    new base costs one pass over the whole result, and readers combine up to
    ``every`` changes.
    """
    output: str
    merge: Callable[[DataFrame], DataFrame]
    every: int = 1000

    def _group(self, spark: SparkSession) -> int:
        base = read_version(spark, f"{self.output}/bases")
        return 0 if base is None else base.first()["group"]

    def _changes(self, spark: SparkSession, group: int) -> DataFrame:
        return spark.read.parquet(f"{self.output}/group={group}")

    def _merged(self, spark: SparkSession, group: int) -> DataFrame:
        """One row for each key.  A single batch has that already, so the result
        of a table that was drained at once is not shuffled again."""
        changes = self._changes(spark, group)
        batches = {m[1] for f in changes.inputFiles() if (m := re.search(rf"/({EPOCH}=\d+)/[^/]*$", f))}
        return self.merge(changes) if len(batches) > 1 else changes.drop(EPOCH)

    def write(self, changes: DataFrame, epoch: int) -> None:
        """Keep the changes of one batch, one row for each key; begin a new
        group when one is full.  Batches must come in order, as
        ``foreachBatch`` delivers them."""
        spark, group = changes.sparkSession, epoch // self.every
        if group:
            last = self._group(spark)
            if last < group:
                base = f"{self.output}/group={group}/{EPOCH}={group * self.every - 1}"
                self._merged(spark, last).write.mode("overwrite").parquet(base)
                publish(spark.createDataFrame([(group,)], "group int"), f"{self.output}/bases")
        changes.write.mode("overwrite").parquet(f"{self.output}/group={group}/{EPOCH}={epoch}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The result as of the last finished batch."""
        return self._merged(spark, self._group(spark))
