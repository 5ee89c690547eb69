"""High-scorer jobs over dirty exam scores.

``save_high_scorer_profiles`` reads scores from JSON Lines, applies the
strict rule once, pairs the passing rows with people of the same name and
saves the pairs as JSON Lines.  ``warehouse_high_scorers`` does the same
kind of join through catalog tables in a named database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.scores import high_scorer_profiles, pair_by_name
from tessera.sources import catalog
from tessera.sources.jsonl import read_scores_json, write_json_lines

PROFILE_SCHEMA = "name string, age int, score bigint"

WAREHOUSE_PEOPLE = T.StructType([T.StructField("name", T.StringType()),
                                 T.StructField("age", T.IntegerType())])
WAREHOUSE_SCORES = T.StructType([T.StructField("name", T.StringType()),
                                 T.StructField("score", T.IntegerType())])


def save_high_scorer_profiles(spark: SparkSession, scores_json_path: str, people: DataFrame,
                              out_path: str, over: int = 90) -> DataFrame:
    """Write strict high scorers with their ages as JSON Lines to a new
    folder (failing if it exists) and return the rows read back.

    The files are compressed: a common name gives as many equal rows as it has
    scores times people, one after another.
    """
    scores = read_scores_json(spark, scores_json_path)
    write_json_lines(high_scorer_profiles(scores, people, over), out_path, mode="errorifexists", compression="gzip")
    return spark.read.schema(PROFILE_SCHEMA).json(out_path)


def warehouse_high_scorers(spark: SparkSession, people_text: str, scores_text: str,
                           database: str, location: str | None = None,
                           over: int = 90) -> DataFrame:
    """Load people and scores text into fresh catalog tables, join them on
    name, keep scores above ``over``, save the result as a managed table and
    return it read back from the catalog.  Re-running replaces all tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`"
              + (f" LOCATION '{location}'" if location else ""))
    people_t, scores_t, result_t = (f"{database}.people", f"{database}.scores",
                                    f"{database}.high_scorers")
    catalog.recreate_table(spark, people_t, WAREHOUSE_PEOPLE)
    catalog.recreate_table(spark, scores_t, WAREHOUSE_SCORES)
    catalog.load_into(catalog.read_hive_text(spark, people_text, WAREHOUSE_PEOPLE), people_t)
    catalog.load_into(catalog.read_hive_text(spark, scores_text, WAREHOUSE_SCORES), scores_t)
    people, scores = spark.table(people_t), spark.table(scores_t)
    joined = pair_by_name(scores.filter(F.col("score") > F.lit(over)), people)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`high_scorers`")
    catalog.save_table(joined, result_t)
    return spark.table(result_t)
