"""SQL forms of reports, run over DataFrames bound as named views.

``spark.sql`` binds each DataFrame passed by keyword as a view for the one
statement and takes values through named parameter markers (``:k``), so
no text is spliced into the query.  Catalyst plans the SQL and the matching
DataFrame functions identically; the tests check that they agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tessera.tables import read_table


def run_sql(spark: SparkSession, statement: str, args: dict | None = None,
            **views: DataFrame) -> DataFrame:
    """Run ``statement`` with ``{name}`` views bound to DataFrames and
    ``:name`` markers bound to ``args``."""
    return spark.sql(statement, args=args or None, **views)


@contextmanager
def named_views(spark: SparkSession, tables: dict[str, DataFrame]) -> Iterator[None]:
    """Let statements name ``tables`` plainly.  Names are looked up when a
    statement is given to Spark, so its result stays usable afterwards, when
    temporary views that the session had under these names are back."""
    before = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def user_ratings_sql(ratings: DataFrame, user: int = 338) -> DataFrame:
    return run_sql(ratings.sparkSession,
                   "SELECT user_id, movie_id, rating, rated_at FROM {ratings} WHERE user_id = :user",
                   {"user": user}, ratings=ratings)


def most_active_users_sql(ratings: DataFrame, k: int = 3) -> DataFrame:
    return run_sql(ratings.sparkSession,
                   "SELECT user_id, count(*) AS n FROM {ratings} GROUP BY user_id "
                   "ORDER BY n DESC, user_id ASC LIMIT :k", {"k": k}, ratings=ratings)


def avg_rating_by_age_sql(ratings: DataFrame, users: DataFrame, lo: int = 25, hi: int = 30) -> DataFrame:
    return run_sql(ratings.sparkSession,
                   "SELECT u.age, avg(r.rating) AS avg_rating "
                   "FROM {ratings} r JOIN {users} u ON r.user_id = u.user_id "
                   "WHERE u.age BETWEEN :lo AND :hi GROUP BY u.age "
                   "ORDER BY avg_rating DESC NULLS LAST, u.age ASC",
                   {"lo": lo, "hi": hi}, ratings=ratings, users=users)


def average_age_sql(people: DataFrame) -> DataFrame:
    return run_sql(people.sparkSession,
                   "SELECT count(age) AS n, CAST(avg(age) AS DOUBLE) AS avg_age FROM {people}",
                   people=people)


def people_over_age_sql(people: DataFrame, age: int = 20) -> DataFrame:
    return run_sql(people.sparkSession,
                   "SELECT person_id, name, age FROM {people} WHERE age > :age",
                   {"age": age}, people=people)


def daily_page_views_sql(logs: DataFrame, as_of: str | dt.date = "2026-12-16") -> DataFrame:
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return run_sql(logs.sparkSession,
                   "SELECT log_date, page_id, count(*) AS n FROM {logs} "
                   "WHERE log_date = date_sub(:as_of, 1) AND action = 'View' AND page_id IS NOT NULL "
                   "GROUP BY log_date, page_id", {"as_of": day}, logs=logs)


# Which movies users of an age band favour.
FAVOURITES_BY_AGE = """
WITH picked AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM ratings
    WHERE user_id IN (SELECT user_id FROM users WHERE age BETWEEN :lo AND :hi)
    GROUP BY movie_id),
titles AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id)
SELECT movie_id, title, n, avg_rating FROM picked JOIN titles USING (movie_id)
ORDER BY n DESC, movie_id
"""


def sql_over_views_from_tables(spark: SparkSession, folder: str, statement: str = FAVOURITES_BY_AGE,
                               args: dict | None = None) -> DataFrame:
    """Answer ``statement`` over the rating tables in ``folder``, which it
    names ``ratings``, ``movies`` and ``users``."""
    if statement is FAVOURITES_BY_AGE:
        args = {"lo": 25, "hi": 30} | (args or {})
    with named_views(spark, {name: read_table(spark, folder, name) for name in ("ratings", "movies", "users")}):
        return run_sql(spark, statement, args)


SQL_OVER_VIEWS_SQL = """
SELECT r.movie_id, (SELECT max(title) FROM movies m WHERE m.movie_id = r.movie_id) AS title,
       count(*) AS n, avg(r.rating) AS avg_rating
FROM ratings r JOIN users u USING (user_id)
WHERE u.age BETWEEN 25 AND 30 AND r.movie_id IN (SELECT movie_id FROM movies)
GROUP BY r.movie_id ORDER BY n DESC, r.movie_id
"""
