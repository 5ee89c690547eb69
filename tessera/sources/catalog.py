"""Catalog tables in a named database.

Tables are Parquet-backed managed tables.  Text is loaded into them by
reading it with a declared schema and inserting the rows, so no Hive
metastore or Hive text format is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.delimited import convert_text, literal_separator, unescape


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def use_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if needed (optionally at ``location``) and select it."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    spark.sql(f"USE {_quote(database)}")


def recreate_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Drop ``table`` if it exists and create it empty with ``schema``."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({columns}) USING parquet")


def load_into(df: DataFrame, table: str) -> None:
    """Append the rows of ``df`` (columns in table order) to ``table``."""
    df.write.insertInto(table)


def save_table(df: DataFrame, table: str) -> None:
    """Store ``df`` as managed table ``table``, replacing an existing one."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def read_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


# Hive-style text: fields separated by Ctrl-A, ``\N`` for null; a field that
# does not convert to its column type, or is missing, reads as null.  In text,
# backslashes and line breaks are escaped by a backslash.
HIVE_FIELD_SEPARATOR = "\x01"
HIVE_NULL = "\\N"


def read_hive_text(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = HIVE_FIELD_SEPARATOR) -> DataFrame:
    """Read delimited text leniently into ``schema`` (bad or missing fields null)."""
    parts = F.split(F.col("value"), literal_separator(sep), -1)
    lines = spark.read.text(path).select(parts.alias("_p"))
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_p"), i)
        present = raw.isNotNull() & (raw != F.lit(HIVE_NULL))
        if not isinstance(f.dataType, T.StringType):
            present = present & (raw != F.lit(""))
        else:
            raw = unescape(raw)
        cols.append(F.when(present, convert_text(raw, f.dataType)).alias(f.name))
    return lines.select(*cols)
