"""Comma-separated files with a header, quoting and a declared schema.

Files follow RFC 4180: fields holding the separator, quotes or line breaks
are quoted and inner quotes doubled.  An unquoted empty field is null and a
quoted empty field (``""``) is the empty string, so the two survive a round
trip.  Surrounding spaces are kept on both write and read.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.delimited import convert_text

# Spark reads an unquoted empty field as this marker's null; it never occurs
# in real text, so a quoted empty field stays an empty string.
_NULL_MARKER = "\u0000"


def _read_options(header: bool, multiline: bool) -> dict[str, str]:
    return {"header": str(header).lower(), "escape": '"', "quote": '"',
            "nullValue": _NULL_MARKER, "multiLine": str(multiline).lower(),
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_text(spark: SparkSession, path: str, names: list[str], header: bool = True,
                  multiline: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Read CSV as text columns ``names``; a wrong field count fails the load."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (spark.read.schema(schema).options(**_read_options(header, multiline))
            .option("mode", mode).option("enforceSchema", "false").csv(path))


def _header_names(spark: SparkSession, path: str, schema: T.StructType, multiline: bool,
                  optional: tuple[str, ...], aliases: Mapping[str, str]) -> list[str]:
    """The file's columns in its own order; those that must be there are."""
    names = spark.read.options(**_read_options(True, multiline)).csv(path).columns
    known = [aliases.get(n, n) for n in names]
    missing = [f.name for f in schema.fields if f.name not in (*known, *optional)]
    if names and missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return names or [f.name for f in schema.fields]


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
             multiline: bool = False, optional: tuple[str, ...] = (),
             aliases: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """Read CSV with a declared schema, failing on any field that does not fit.

    With a header, columns are found by name in whatever order, further ones
    are ignored, and a missing one fails unless it is ``optional`` (then it is
    null).  ``aliases`` gives the schema's name for other names in the header.
    ``multiline`` keeps line breaks inside quotes; such files are not
    split, so they should be of moderate size.

    Fields are read as text and converted here, with a filter that checks
    every field, so a bad value fails the load even when later steps use only
    some of the columns.
    """
    names = (_header_names(spark, path, schema, multiline, optional, aliases) if header
             else [f.name for f in schema.fields])
    held = {aliases.get(n, n): n for n in names}
    raw = read_csv_text(spark, path, names, header, multiline).select(
        *[(F.col(f"`{held[f.name]}`") if f.name in held else F.lit(None).cast("string")).alias(f.name)
          for f in schema.fields])
    checks, values = [], []
    for f in schema.fields:
        text = F.col(f.name)
        value = F.when(text != F.lit(""), convert_text(text, f.dataType)) if not isinstance(
            f.dataType, T.StringType) else text
        ok = text.isNull() | value.isNotNull() if f.nullable else value.isNotNull()
        checks.append(F.coalesce(ok, F.lit(False)))
        values.append(value.alias(f.name))
    good = checks[0]
    for c in checks[1:]:
        good = good & c
    guard = F.when(good, F.lit(True)).otherwise(F.raise_error(
        F.concat(F.lit("malformed CSV row: "), F.to_json(F.struct(*[F.col(f.name) for f in schema.fields])))))
    return raw.filter(guard).select(*values)


def string_schema(names: str) -> T.StructType:
    """All-text, nullable schema from a space-separated string of names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names.split()])


def read_named_strings(spark: SparkSession, path: str, names: str = "name age",
                       trim_field: int = 1) -> DataFrame:
    """Headerless CSV with an all-text schema from ``names``; the field at
    ``trim_field`` has surrounding spaces removed and is null when empty."""
    schema = string_schema(names)
    df = (spark.read.schema(schema).options(**_read_options(False, False))
          .option("mode", "FAILFAST").csv(path))
    target = schema.fields[trim_field].name
    trimmed = F.trim(F.col(target))
    return df.withColumn(target, F.when(trimmed != F.lit(""), trimmed))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True) -> None:
    """Write CSV with a header row; ``overwrite`` replaces earlier output."""
    (df.write.mode(mode).option("header", str(header).lower()).option("escape", '"')
     .option("quote", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


# Header names that the rating files of other exports use.
RATING_FILE_ALIASES = {"userId": "user_id", "movieId": "movie_id", "timestamp": "rated_at"}
USER_FILE_ALIASES = {"id": "user_id", "userId": "user_id"}

# The movie catalog as comma-separated text.
MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("genres", T.StringType(), True),
])

PEOPLE_CSV_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("age", T.IntegerType(), True),
])


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """The movie catalog from CSV with a header; a non-numeric id fails and
    titles keep their line breaks."""
    return read_csv(spark, path, MOVIES_SCHEMA, header=True, multiline=True, aliases=RATING_FILE_ALIASES)


def read_people_csv(spark: SparkSession, path: str, schema: T.StructType = PEOPLE_CSV_SCHEMA) -> DataFrame:
    """Headerless ``person_id,name,age`` records with a caller-given schema."""
    return read_csv(spark, path, schema, header=False)


RATINGS_CSV_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("rated_at", T.LongType(), False),
])

USERS_CSV_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("age", T.IntegerType(), True),
    T.StructField("gender", T.StringType(), True),
    T.StructField("occupation", T.StringType(), True),
    T.StructField("zip_code", T.StringType(), True),
])


def read_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rater profiles from CSV with a header; occupation and zip code may be
    missing from the file."""
    return read_csv(spark, path, USERS_CSV_SCHEMA, multiline=True, optional=("occupation", "zip_code"),
                    aliases=USER_FILE_ALIASES)
