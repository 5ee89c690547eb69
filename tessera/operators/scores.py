"""Cleaning and joining of dirty exam scores (name, score-as-text).

Two rules decide which score texts are numbers (see
:mod:`tessera.functions.numbers`): the lenient rule reads padded decimal
numbers, the strict rule only plain digit runs that fit 32 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import (checked_increment, is_plain_digits,
                                       lenient_number, strict_int)
from tessera.functions.text import fold_case
from tessera.operators.aggregates import count_rows_per_key
from tessera.tables import read_table


def high_scorer_names_lenient(scores: DataFrame, over: float = 90) -> DataFrame:
    """Names whose score, read leniently as a number, exceeds ``over``."""
    return scores.filter(lenient_number("score") > F.lit(over)).select("name")


def high_scorer_names_strict(scores: DataFrame, over: int = 90) -> DataFrame:
    """Names whose score is a plain digit run with a 32-bit value above ``over``."""
    return scores.filter(strict_int("score") > F.lit(over)).select("name")


def strict_high_scores(scores: DataFrame, over: int = 90) -> DataFrame:
    """(name, score) rows passing the strict rule, score as its integer value."""
    return (scores.select("name", strict_int("score").alias("score"))
            .filter(F.col("score") > F.lit(over)))


# Most output rows one task expands from a single (name, score, age) pairing.
PAIRS_PER_CHUNK = 1_000_000


def high_scorer_profiles(scores: DataFrame, people: DataFrame, over: int = 90,
                         pairs_per_chunk: int = PAIRS_PER_CHUNK) -> DataFrame:
    """Strict high scorers paired with every person of exactly the same name."""
    return pair_by_name(strict_high_scores(scores, over), people, pairs_per_chunk).withColumn(
        "score", F.col("score").cast("long"))


def pair_by_name(scores: DataFrame, people: DataFrame,
                 pairs_per_chunk: int = PAIRS_PER_CHUNK) -> DataFrame:
    """Every (name, score) row with every (name, age) row of the same name.

    Names repeat a lot, so both sides are first reduced to distinct
    (name, value) with a multiplicity; the join then moves one row per
    distinct combination.  Each combination stands for ``ns * np`` output
    rows; it is cut into chunks of at most ``pairs_per_chunk`` rows which
    are spread over tasks before being expanded, so a very common name does
    not leave all of its output to one task.
    """
    passed = (scores.filter(F.col("name").isNotNull())
              .groupBy("name", "score").agg(F.count(F.lit(1)).alias("ns")))
    ages = (people.filter(F.col("name").isNotNull())
            .groupBy("name", "age").agg(F.count(F.lit(1)).alias("np")))
    combos = passed.join(ages, "name").select("name", "age", "score",
                                              (F.col("ns") * F.col("np")).alias("m"))
    size = F.lit(pairs_per_chunk).cast("long")
    chunks = combos.select(
        "name", "age", "score", "m",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("m") - 1) / size).cast("long")))
        .alias("chunk"))
    # An explicit count: the chunk rows are tiny, so adaptive coalescing (which
    # judges partitions by their input size) would otherwise pack them, and
    # all the output they expand to, into one task.
    n_parts = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(n_parts, "name", "age", "score", "chunk")
    rows_in_chunk = F.least(size, F.col("m") - F.col("chunk") * size)
    return (spread.select("name", "age", "score",
                          F.explode(F.sequence(F.lit(1).cast("long"), rows_in_chunk)).alias("_copy"))
            .drop("_copy"))


def score_checked_increment(scores: DataFrame) -> DataFrame:
    """Flag plain digit scores and give their value plus one."""
    return scores.select("score", is_plain_digits("score").alias("ok"),
                         checked_increment("score").alias("next_value"))


def score_rows_per_name(scores: DataFrame) -> DataFrame:
    """Rows per name (null scores counted) through the custom row-count aggregate."""
    return count_rows_per_key(scores, "name", "score")


# --- jobs over a table folder ---------------------------------------------

def match_people(scores: DataFrame, people: DataFrame) -> DataFrame:
    """Every score with the number of people its name fits, and that person's
    id if it is one.

    Names fit regardless of letter case and surrounding spaces.  People are
    counted per name first, so a score meets at most one row.
    """
    def key(df: DataFrame):
        return fold_case(F.trim(df["name"]))
    named = people.groupBy(key(people).alias("_key")).agg(
        F.count(F.lit(1)).alias("n_people"), F.min("person_id").alias("_id")).filter("_key is not null")
    return scores.join(named, key(scores) == named["_key"], "left").select(
        scores["name"], "score", F.coalesce("n_people", F.lit(0).cast("long")).alias("n_people"),
        F.when(F.col("n_people") == 1, F.col("_id")).alias("person_id"))


def score_person_match_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return match_people(read_table(spark, folder, "scores"), read_table(spark, folder, "people"))


def high_scorer_names_lenient_from_tables(spark: SparkSession, folder: str, over: float = 90) -> DataFrame:
    return high_scorer_names_lenient(read_table(spark, folder, "scores"), over)


def high_scorer_names_strict_from_tables(spark: SparkSession, folder: str, over: int = 90) -> DataFrame:
    return high_scorer_names_strict(read_table(spark, folder, "scores"), over)


def score_checked_increment_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return score_checked_increment(read_table(spark, folder, "scores"))


def score_rows_per_name_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return score_rows_per_name(read_table(spark, folder, "scores"))


# --- SQL stating each result, checked in DuckDB by the tests ---------------

HIGH_SCORER_NAMES_LENIENT_SQL = r"""
SELECT name FROM scores
WHERE regexp_full_match(trim(score, ' ' || chr(9) || chr(10) || chr(13)),
                        '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND TRY_CAST(trim(score, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) > 90
"""

HIGH_SCORER_NAMES_STRICT_SQL = """
SELECT name FROM scores
WHERE regexp_full_match(score, '[0-9]+') AND TRY_CAST(score AS INTEGER) > 90
"""

HIGH_SCORER_PROFILES_SQL = """
SELECT s.name, p.age, CAST(TRY_CAST(s.score AS INTEGER) AS BIGINT) AS score
FROM scores s JOIN people p ON s.name = p.name
WHERE regexp_full_match(s.score, '[0-9]+') AND TRY_CAST(s.score AS INTEGER) > 90
"""

SCORE_CHECKED_INCREMENT_SQL = """
SELECT score, coalesce(regexp_full_match(score, '[0-9]+'), false) AS ok,
       CASE WHEN regexp_full_match(score, '[0-9]+')
            THEN CAST(TRY_CAST(score AS INTEGER) AS BIGINT) + 1 END AS next_value
FROM scores
"""

SCORE_ROWS_PER_NAME_SQL = """
SELECT name, count(*) AS n FROM scores GROUP BY name
"""

SCORE_PERSON_MATCH_SQL = """
WITH named AS (SELECT lower(trim(name, ' ')) AS key, count(*) AS n, min(person_id) AS id
               FROM people WHERE name IS NOT NULL GROUP BY 1)
SELECT s.name, s.score, coalesce(n, 0) AS n_people, CASE WHEN n = 1 THEN id END AS person_id
FROM scores s LEFT JOIN named ON lower(trim(s.name, ' ')) = key
"""
