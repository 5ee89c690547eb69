"""Inputs where one key holds a third or more of all rows (made up for the test)."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.operators import scores as S


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(3000):
        user = 7 if i % 3 == 0 else 100 + i % 250      # user 7 holds a third
        movie = 1 if i % 2 == 0 else 2 + i % 40          # movie 1 holds half
        rows.append((user, movie, None if i % 97 == 0 else 0.5 * (1 + i % 10), 1_700_000_000 + i))
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    movies = spark.createDataFrame([(m, f"Title {m}", "Drama") for m in range(1, 45)] + [(1, "TITLE 1", None)],
                                   "movie_id long, title string, genres string")
    users = spark.createDataFrame([(7, 27, "F")] + [(u, 20 + u % 15, "M") for u in range(100, 350)],
                                  "user_id long, age int, gender string")
    return ratings, movies, users


def duck_rows(sql, **frames):
    con = duckdb.connect()
    for name, df in frames.items():
        con.register(name, df.toPandas())
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in con.execute(sql).fetchall())


def spark_rows(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_hot_keys_keep_exact_results(skewed):
    ratings, movies, users = skewed
    frames = dict(ratings=ratings, movies=movies, users=users)
    assert spark_rows(R.movie_popularity(ratings, movies)) == duck_rows(R.MOVIE_POPULARITY_SQL, **frames)
    assert spark_rows(R.avg_rating_by_age(ratings, users, 20, 30)) == duck_rows(
        R.AVG_RATING_BY_AGE_SQL.replace("25 AND 30", "20 AND 30"), **frames)
    assert spark_rows(R.movie_rating_summary(ratings)) == duck_rows(R.MOVIE_RATING_SUMMARY_SQL, **frames)
    assert spark_rows(R.user_history_titles(ratings, movies, 7)) == duck_rows(
        R.USER_HISTORY_TITLES_SQL.replace("= 384", "= 7"), **frames)


def test_hot_name_expansion_is_spread_over_tasks(spark):
    # one score row and 4,000 people rows share one name: 4,000 output pairs
    scores = spark.createDataFrame([("Hot Name", "99"), ("Cold", "95")], "name string, score string")
    people = spark.createDataFrame([("Hot Name", 40)] * 4000 + [("Cold", 30)], "name string, age int")
    out = S.high_scorer_profiles(scores, people, 90, pairs_per_chunk=100)
    per_task = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 4001
    assert max(per_task) <= 0.5 * sum(per_task)
    assert len(per_task) >= 3
