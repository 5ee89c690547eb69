"""Driver-side previews and executor-side callbacks.

Previews are for the outermost layer of a program only: ``show`` prints a
bounded number of rows, and ``iterate_rows`` streams rows to the driver one
partition at a time instead of collecting them all at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Row


def preview(df: DataFrame, n: int = 20, truncate: bool = False) -> None:
    """Print the first ``n`` rows on the driver."""
    df.show(n, truncate=truncate)


def iterate_rows(df: DataFrame) -> Iterator[Row]:
    """Iterate over all rows on the driver, one partition in memory at a time."""
    return df.toLocalIterator(prefetchPartitions=True)


def for_each_row(df: DataFrame, fn: Callable[[Row], None]) -> None:
    """Call ``fn`` on the executors for every row."""
    df.foreach(fn)


def for_each_partition(df: DataFrame, fn: Callable[[Iterable[Row]], None]) -> None:
    """Call ``fn`` on the executors once per partition with its rows."""
    df.foreachPartition(fn)


# --- jobs over a table folder ---------------------------------------------

def sink_preview_from_tables(spark, folder: str):
    """Print the first 20 ratings rows and hand the whole table back."""
    from tessera.tables import read_table
    ratings = read_table(spark, folder, "ratings")
    preview(ratings, 20)
    return ratings


def sink_foreach_from_tables(spark, folder: str):
    """Visit every ratings row on the executors once per partition, tallying
    rows, partitions and known ratings in accumulators; return the tallies."""
    from tessera.tables import read_table
    sc = spark.sparkContext
    rows, parts, known = sc.accumulator(0), sc.accumulator(0), sc.accumulator(0)

    def visit(partition):
        n = k = 0
        for row in partition:
            n += 1
            k += row["rating"] is not None
        rows.add(n)
        known.add(k)
        parts.add(1)

    for_each_partition(read_table(spark, folder, "ratings").select("rating"), visit)
    return spark.createDataFrame([(rows.value, known.value, parts.value)],
                                 "rows long, known_ratings long, partitions long")
