"""Reading of delimited text lines against a declared schema.

Lines are read as text and split on a literal separator (any length, e.g.
``::``, ``|``, a tab or a single space).  Each field is then checked and
converted by the declared type: an empty field is null, numbers must be
plain ASCII integers or decimals, dates ``yyyy-MM-dd``; text is kept exactly
as written.  A line is well formed when it has exactly as many fields as the
schema, every field converts, and no non-nullable field is empty.

Two policies handle the rest:

* ``read_delimited`` fails the whole load on the first malformed line; the
  check is a filter over all fields, so it survives column pruning and runs
  however the result is used;
* ``split_delimited`` returns the well-formed rows and, separately, the
  malformed lines with their text, so they can be set aside.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import DECIMAL_PATTERN, SIGNED_DIGITS_PATTERN

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def literal_separator(sep: str) -> str:
    """Java regex matching ``sep`` literally."""
    return r"\Q" + sep + r"\E"


def convert_text(raw: Column, dtype: T.DataType) -> Column:
    """Typed value of a non-empty raw field, null when it does not convert."""
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, _INTEGRAL):
        return F.when(raw.rlike(SIGNED_DIGITS_PATTERN), raw.try_cast(dtype))
    if isinstance(dtype, _FRACTIONAL):
        return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(DATE_PATTERN), raw.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.when(F.lower(raw).isin("true", "false"), raw.try_cast(dtype))
    return raw.try_cast(dtype)


def unescape(text: Column) -> Column:
    """Undo backslash escapes of backslashes, tabs and line breaks."""
    def plain(piece: Column) -> Column:
        for escaped, char in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
            piece = F.replace(piece, F.lit(escaped), F.lit(char))
        return piece
    # Between escaped backslashes, every other backslash starts an escape.
    return F.array_join(F.transform(F.split(text, literal_separator("\\\\"), -1), plain), "\\")


def parse_fields(lines: DataFrame, schema: T.StructType, sep: str, text_col: str,
                 keep: Iterable[str] = ()):
    """Split and convert ``lines`` by ``schema``.

    Returns the split lines (columns ``_line`` and ``_parts``, and those to
    ``keep``), the typed field columns to select from them, and the well-formed
    condition.
    """
    parts = F.split(F.col(text_col), literal_separator(sep), -1)
    # Splitting through a one-row generator evaluates the split once per line:
    # filters on the fields cannot be pushed below a generator and re-split.
    parsed = lines.select(*keep, F.inline(F.array(F.struct(F.col(text_col).alias("_line"),
                                                    parts.alias("_parts")))))
    fields, checks = [], [F.size("_parts") == F.lit(len(schema.fields))]
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_parts"), i)
        value = F.when(raw != F.lit(""), convert_text(raw, field.dataType))
        fields.append(value.alias(field.name))
        ok = (raw == F.lit("")) if field.nullable else F.lit(False)
        checks.append(F.coalesce(ok | value.isNotNull(), F.lit(False)))
    good = checks[0]
    for c in checks[1:]:
        good = good & c
    return parsed, fields, good


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str,
                    text_col: str = "value") -> DataFrame:
    """Typed rows of ``lines``; any malformed line raises an error."""
    parsed, fields, good = parse_fields(lines, schema, sep, text_col)
    guard = F.when(good, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed delimited line: "), F.col("_line"))))
    return parsed.filter(guard).select(*fields)


def split_delimited(lines: DataFrame, schema: T.StructType, sep: str,
                    text_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(well-formed typed rows, malformed lines as column ``line``)."""
    parsed, fields, good = parse_fields(lines, schema, sep, text_col)
    flagged = parsed.withColumn("_good", good)
    rows = flagged.filter(F.col("_good")).select(*fields)
    rejects = flagged.filter(~F.col("_good")).select(F.col("_line").alias("line"))
    return rows, rejects


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    """Read ``sep``-separated lines at ``path``; fail on any malformed line."""
    return parse_delimited(spark.read.text(path), schema, sep)


def read_delimited_split(spark: SparkSession, path: str, schema: T.StructType,
                         sep: str) -> tuple[DataFrame, DataFrame]:
    """Read ``sep``-separated lines, returning good rows and malformed lines."""
    return split_delimited(spark.read.text(path), schema, sep)


# Schemas of the delimited feeds this library reads.
COLON_RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("rated_at", T.LongType(), False),
])

PIPE_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("age", T.IntegerType(), True),
    T.StructField("gender", T.StringType(), True),
    T.StructField("occupation", T.StringType(), True),
    T.StructField("zip_code", T.StringType(), True),
])

SPACE_AGES_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType(), False),
    T.StructField("age", T.IntegerType(), False),
])

SPACE_HEIGHTS_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType(), False),
    T.StructField("gender", T.StringType(), True),
    T.StructField("height", T.IntegerType(), True),
])

ACTIVITY_LOG_SCHEMA = T.StructType([
    T.StructField("log_date", T.DateType(), True),
    T.StructField("ts", T.LongType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("page_id", T.LongType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("action", T.StringType(), True),
])


def read_colon_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user::movie::rating::rated_at`` lines; any other shape fails the load."""
    return read_delimited(spark, path, COLON_RATINGS_SCHEMA, "::")


def read_colon_movies(spark: SparkSession, path: str) -> DataFrame:
    """``movie::title::...`` lines as ``movie_id, title``; further fields are
    ignored, a missing title or an id that is no number fails the load."""
    parts = F.split("value", literal_separator("::"), -1)
    movie_id, title = convert_text(F.get(parts, F.lit(0)), T.LongType()), F.get(parts, F.lit(1))
    checked = F.when(movie_id.isNotNull() & title.isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed movie line: "), "value")))
    return spark.read.text(path).filter(checked).select(movie_id.alias("movie_id"), title.alias("title"))


def read_plain_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user,movie,rating`` lines without a header as ``user_id, movie_id,
    rating``.  An empty rating is null and further fields are ignored; any other
    line fails the load."""
    parts = F.split("value", ",", -1)
    user, movie = (convert_text(F.get(parts, F.lit(i)), T.LongType()) for i in (0, 1))
    text = F.get(parts, F.lit(2))
    rating = F.when(text != "", convert_text(text, T.DoubleType()))
    good = user.isNotNull() & movie.isNotNull() & ((text == "") | rating.isNotNull())
    checked = F.when(F.coalesce(good, F.lit(False)), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed rating line: "), "value")))
    return spark.read.text(path).filter(checked).select(
        user.alias("user_id"), movie.alias("movie_id"), rating.alias("rating"))


def read_pipe_users(spark: SparkSession, path: str) -> DataFrame:
    """Five-field ``|``-separated user records, keeping id, age and gender."""
    return read_delimited(spark, path, PIPE_USERS_SCHEMA, "|").select("user_id", "age", "gender")


def read_space_ages(spark: SparkSession, path: str) -> DataFrame:
    """``person_id age`` lines separated by one space."""
    return read_delimited(spark, path, SPACE_AGES_SCHEMA, " ")


def read_space_heights(spark: SparkSession, path: str) -> DataFrame:
    """``person_id gender height`` lines separated by one space."""
    return read_delimited(spark, path, SPACE_HEIGHTS_SCHEMA, " ")
