"""Access to the Parquet tables of a data folder.

Each table is one Parquet file or folder named ``<table>.parquet`` inside the
folder.  Reading returns a lazy DataFrame; callers select the columns they
need so the scan reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("ratings", "movies", "users", "people", "scores", "page_logs",
          "text_lines", "keyword_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
