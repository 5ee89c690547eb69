"""Population register statistics over ``people``
(person_id, name, age, gender, height).

All reports are single-pass aggregates or projections; the bucket lists
reduce rows to (bucket, age, count) before any grouping, so no task ever
receives the raw rows of a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.people import corrected_height
from tessera.tables import read_table


def average_age(people: DataFrame) -> DataFrame:
    """Count of known ages and their mean (null when none is known)."""
    return people.agg(F.count("age").alias("n"), F.avg("age").cast("double").alias("avg_age"))


def corrected_heights(people: DataFrame) -> DataFrame:
    """Each person's gender and corrected height."""
    return people.select("person_id", "gender",
                         corrected_height("height", "gender").alias("height"))


def gender_height_stats(people: DataFrame) -> DataFrame:
    """Counts of exact codes 'M' and 'F' and the greatest corrected male height,
    all in one aggregate pass."""
    male = F.col("gender") == F.lit("M")
    return people.agg(
        F.count_if(male).alias("n_male"),
        F.count_if(F.col("gender") == F.lit("F")).alias("n_female"),
        F.max(F.when(male, corrected_height("height", "gender"))).cast("double")
        .alias("max_male_height"))


def people_over_age(people: DataFrame, age: int = 20) -> DataFrame:
    """People strictly older than ``age``; null ages never qualify."""
    return people.filter(F.col("age") > F.lit(age)).select("person_id", "name", "age")


def name_labels(people: DataFrame) -> DataFrame:
    """``'Name: '`` followed by the name as stored; null names give null."""
    return people.select("person_id", F.concat(F.lit("Name: "), F.col("name")).alias("label"))


def approx_age_quantiles(people: DataFrame,
                         probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                         accuracy: int = 10000) -> DataFrame:
    """Approximate age quantiles (Greenwald-Khanna sketch, rank error
    about 1/accuracy); one row per probability, null ages ignored."""
    probs = [float(q) for q in probabilities]
    sketch = people.agg(
        F.percentile_approx("age", F.array(*[F.lit(q) for q in probs]), accuracy).alias("qs"))
    rows = [F.struct(F.lit(q).alias("q"), F.get("qs", i).cast("int").alias("age"))
            for i, q in enumerate(probs)]
    return sketch.select(F.explode(F.array(*rows)).alias("r")).select("r.q", "r.age")


def bucket_value_lists(people: DataFrame, buckets: int = 2) -> DataFrame:
    """Per non-empty bucket ``person_id mod buckets``: its ages, largest first.

    Rows are first counted per (bucket, age); the list is rebuilt from those
    counts, so grouping moves at most one row per distinct age and bucket.
    The result depends only on the data, not on physical partitioning.
    """
    counted = (people.select(F.pmod(F.col("person_id"), F.lit(buckets)).alias("b"), "age")
               .groupBy("b", "age").agg(F.count(F.lit(1)).alias("c")))
    known = F.when(F.col("age").isNotNull(), F.struct(F.col("age"), F.col("c")))
    grouped = counted.groupBy("b").agg(F.collect_list(known).alias("runs"))
    runs = F.array_sort("runs", lambda x, y: F.when(x["age"] > y["age"], -1)
                        .when(x["age"] < y["age"], 1).otherwise(0))
    ages = F.flatten(F.transform(runs, lambda r: F.array_repeat(r["age"], r["c"].cast("int"))))
    return grouped.select(F.concat(F.lit("part_"), F.col("b").cast("string")).alias("bucket"),
                          F.coalesce(ages, F.array().cast("array<int>")).alias("ages"))


def seeded_age_fold(people: DataFrame, seed: int = 1, buckets: int = 2) -> DataFrame:
    """Sum of ages plus ``seed`` once per bucket and once at the final merge.

    A fold with a seed adds the seed in every partial and in the merge, so
    the bucket count is a parameter rather than the physical partitioning.
    """
    return people.agg((F.coalesce(F.sum("age"), F.lit(0)) + F.lit(seed * (buckets + 1)))
                      .cast("long").alias("total"))


# --- jobs over a table folder ---------------------------------------------

def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def corrected_heights_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return corrected_heights(_people(spark, folder))


def people_over_age_from_tables(spark: SparkSession, folder: str, age: int = 20) -> DataFrame:
    return people_over_age(_people(spark, folder), age)


def name_labels_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return name_labels(_people(spark, folder))


def approx_age_quantiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_age_quantiles(_people(spark, folder))


def bucket_value_lists_from_tables(spark: SparkSession, folder: str, buckets: int = 2) -> DataFrame:
    return bucket_value_lists(_people(spark, folder), buckets)


def seeded_age_fold_from_tables(spark: SparkSession, folder: str, seed: int = 1, buckets: int = 2) -> DataFrame:
    return seeded_age_fold(_people(spark, folder), seed, buckets)


# --- SQL stating each result, checked in DuckDB by the tests ---------------

CORRECTED_HEIGHT_SQL_EXPR = """
CASE WHEN (CASE WHEN height < 50 THEN height + 50 ELSE height END) < 100 AND gender = 'M'
       THEN (CASE WHEN height < 50 THEN height + 50 ELSE height END) + 100
     WHEN (CASE WHEN height < 50 THEN height + 50 ELSE height END) < 100 AND gender = 'F'
       THEN (CASE WHEN height < 50 THEN height + 50 ELSE height END) + 50
     ELSE (CASE WHEN height < 50 THEN height + 50 ELSE height END) END
"""

AVERAGE_AGE_SQL = """
SELECT count(age) AS n, avg(age)::DOUBLE AS avg_age FROM people
"""

CORRECTED_HEIGHTS_SQL = f"""
SELECT person_id, gender, CAST({CORRECTED_HEIGHT_SQL_EXPR} AS INTEGER) AS height FROM people
"""

GENDER_HEIGHT_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE gender = 'M') AS n_male,
       count(*) FILTER (WHERE gender = 'F') AS n_female,
       CAST(max(CASE WHEN gender = 'M' THEN {CORRECTED_HEIGHT_SQL_EXPR} END) AS DOUBLE) AS max_male_height
FROM people
"""

PEOPLE_OVER_AGE_SQL = """
SELECT person_id, name, age FROM people WHERE age > 20
"""

NAME_LABELS_SQL = """
SELECT person_id, 'Name: ' || name AS label FROM people
"""

BUCKET_VALUE_LISTS_SQL = """
SELECT 'part_' || CAST(person_id % 2 AS VARCHAR) AS bucket,
       coalesce(list(age ORDER BY age DESC) FILTER (WHERE age IS NOT NULL), []::INTEGER[]) AS ages
FROM people GROUP BY person_id % 2
"""

SEEDED_AGE_FOLD_SQL = """
SELECT CAST(coalesce(sum(age), 0) + 1 * (2 + 1) AS BIGINT) AS total FROM people
"""
