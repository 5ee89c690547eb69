"""Ratings by genre.

``movies.genres`` lists names separated by ``|``.  Ratings are summed per movie
and year before they meet the catalog, so a very popular movie is one row a
year when its genres are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.tables import read_table

NO_GENRE = "(no genres listed)"
SECONDS_PER_DAY = 86_400


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre); movies without a name give no row."""
    names = movies.select("movie_id", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
    return names.filter(F.col("genre") != "").distinct()


def genre_rating_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and their mean per genre and UTC year, and the change of the
    mean from the calendar year before (null without one).

    A rating counts in every genre of its movie; movies without a genre or a
    catalog row count as :data:`NO_GENRE`.
    """
    day = F.floor(F.col("rated_at") / SECONDS_PER_DAY).cast("int")
    per_movie = (ratings.groupBy("movie_id", F.year(F.date_from_unix_date(day)).alias("year"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("known")))
    per_genre = (per_movie.join(movie_genres(movies), "movie_id", "left")
                 .groupBy(F.coalesce("genre", F.lit(NO_GENRE)).alias("genre"), "year")
                 .agg(F.sum("n").alias("n"), F.try_divide(F.sum("total"), F.sum("known")).alias("avg_rating")))
    by_year = Window.partitionBy("genre").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    return per_genre.select("genre", "year", "n", "avg_rating", F.when(
        follows, F.col("avg_rating") - F.lag("avg_rating").over(by_year)).alias("change"))


def genre_rating_trends_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return genre_rating_trends(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


# --- SQL stating each result, checked in DuckDB by the tests ---------------

GENRE_RATING_TRENDS_SQL = """
WITH names AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''),
means AS (
  SELECT coalesce(genre, '(no genres listed)') AS genre,
         CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS year, count(*) AS n, avg(rating) AS avg_rating
  FROM ratings LEFT JOIN names USING (movie_id) GROUP BY 1, 2)
SELECT a.genre, a.year, a.n, a.avg_rating, a.avg_rating - b.avg_rating AS change
FROM means a LEFT JOIN means b ON a.genre = b.genre AND a.year = b.year + 1
"""
