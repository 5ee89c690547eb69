"""JSON Lines files and JSON text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines; without a schema Spark infers one (mixed number and
    text values become text, missing keys null)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def text_column(df: DataFrame, name: str) -> "F.Column":
    """Column ``name`` as text, or null when inference found no such key."""
    return F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")


SCORES_TEXT_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                                   T.StructField("score", T.StringType())])


def read_scores_json(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """(name, score) from JSON Lines; a numeric score is kept as the digits
    of the number.

    With ``infer`` the schema is inferred (mixed numbers and text become
    text), which costs one extra pass over all files.  ``infer=False``
    declares both fields as text instead: the rows are identical, because a
    number read into a text field keeps its written digits, and the extra
    pass is saved on large inputs.
    """
    raw = read_json_lines(spark, path, None if infer else SCORES_TEXT_SCHEMA)
    return raw.select(text_column(raw, "name").alias("name"), text_column(raw, "score").alias("score"))


def parse_json_column(df: DataFrame, column: str, schema: T.StructType | str) -> DataFrame:
    """Turn a column of JSON texts into typed columns."""
    return df.select(F.from_json(F.col(column), schema).alias("_r")).select("_r.*")


NAME_AGE_JSON_SCHEMA = "name string, age bigint"


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write JSON Lines; the default mode fails when ``path`` exists."""
    df.write.mode(mode).json(path, compression=compression)
