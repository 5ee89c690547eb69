"""Parquet and plain-text file sinks, and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.render import delimited_line


def export_parquet(df: DataFrame, columns: Sequence[str], path: str,
                   mode: str = "errorifexists") -> None:
    """Write ``columns`` of ``df`` as Parquet; fails if ``path`` exists."""
    df.select(*columns).write.mode(mode).parquet(path)


def export_delimited(df: DataFrame, columns: Sequence[str], path: str, sep: str = "\t",
                     mode: str = "errorifexists") -> None:
    """Write one headerless line per row: fields joined by ``sep``, nulls
    empty, dates ``yyyy-MM-dd``, numbers in plain decimal, text unquoted."""
    df.select(delimited_line(list(columns), sep).alias("value")).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


# --- jobs over a table folder ---------------------------------------------

def parquet_name_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the people names as Parquet to a new folder and read them back."""
    from tessera.session import scratch_path
    from tessera.tables import read_table
    out = scratch_path(spark, "people-names")
    export_parquet(read_table(spark, folder, "people"), ["name"], out)
    return spark.read.parquet(out)


def delimited_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the activity log as tab-separated lines and read them back."""
    from tessera.session import scratch_path
    from tessera.tables import read_table
    out = scratch_path(spark, "page-logs-tsv")
    cols = ["log_date", "ts", "user_id", "page_id", "channel", "action"]
    export_delimited(read_table(spark, folder, "page_logs"), cols, out, "\t")
    return read_lines(spark, out)


def csv_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the movie catalog as CSV with a header (replacing any earlier
    output at the path) and read it back."""
    from tessera.session import scratch_path
    from tessera.sources.csv import read_movies_csv, write_csv
    from tessera.tables import read_table
    out = scratch_path(spark, "movies-csv")
    write_csv(read_table(spark, folder, "movies").select("movie_id", "title", "genres"), out)
    return read_movies_csv(spark, out)


# --- SQL stating each result, checked in DuckDB by the tests ---------------

PARQUET_NAME_EXPORT_SQL = "SELECT name FROM people"

CSV_EXPORT_SQL = "SELECT movie_id, title, genres FROM movies"

DELIMITED_EXPORT_SQL = """
SELECT concat_ws(chr(9), coalesce(CAST(log_date AS VARCHAR), ''), coalesce(CAST(ts AS VARCHAR), ''),
                 coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(page_id AS VARCHAR), ''),
                 coalesce(channel, ''), coalesce(action, '')) AS line
FROM page_logs
"""
