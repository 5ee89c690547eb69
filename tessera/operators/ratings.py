"""Rating analytics over ``ratings`` (user_id, movie_id, rating, rated_at),
``movies`` (movie_id, title, genres) and ``users`` (user_id, age, gender, ...).

Design notes for large inputs:

* ``ratings`` is the large, skewed fact table (one movie can hold a tenth of
  all rows, a few users thousands each).  Every report that groups it lets
  Spark aggregate partially before the shuffle, and reports that need the
  catalog aggregate ratings *before* joining, so a hot movie or user becomes
  one row before any join sees it.
* ``movies`` may list an id more than once; lookups reduce it to one title per
  id with ``max`` first, so joins never multiply rating rows by accident.
* Only one-row aggregates are broadcast explicitly; every other join choice is
  left to adaptive execution, which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.render import bracketed_row
from tessera.functions.sketches import DEFAULT_LG_K, approx_distinct
from tessera.tables import read_table

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def _catalog_titles(movies: DataFrame, with_genres: bool = False) -> DataFrame:
    """One row per movie id: the greatest title (and genres) by code point."""
    aggs = [F.max("title").alias("title")]
    if with_genres:
        aggs.append(F.max("genres").alias("genres"))
    return movies.groupBy("movie_id").agg(*aggs)


def rating_counts(ratings: DataFrame, key: str) -> DataFrame:
    """Rows per ``key``; every row counts, repeats and null ratings too."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def user_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per user: rows ``n``, and sum and count of known ratings.

    One shuffle of the ratings serves every per-user report (activity,
    raters, means by age); the result has one row per user.
    """
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_count"))


# --- single-table lookups -------------------------------------------------

def user_ratings(ratings: DataFrame, user: int = 338) -> DataFrame:
    """All rating rows of one user, exactly as stored."""
    return ratings.filter(F.col("user_id") == F.lit(user)).select(*RATING_COLUMNS)


def movie_by_id(movies: DataFrame, movie: int = 1) -> DataFrame:
    """All catalog rows of one movie id, repeats included."""
    return (movies.filter(F.col("movie_id") == F.lit(movie))
            .select("movie_id", "title", "genres"))


# --- top-k and popularity -------------------------------------------------

def top_counts(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The k keys with the largest ``n``; ties broken by the smaller key."""
    return counts.select(key, "n").orderBy(F.desc("n"), F.asc(key)).limit(k)


def most_active_users(ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k users with the most rating rows; ties broken by smaller id."""
    return top_counts(rating_counts(ratings, "user_id"), "user_id", k)


def most_rated_movies(ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k movie ids with the most rating rows; ties broken by smaller id."""
    return top_counts(rating_counts(ratings, "movie_id"), "movie_id", k)


def movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rated catalog movie with title, genres and rating count.

    Ratings are counted per id before the join, so the join sees one row per
    movie on both sides whatever the skew of the ratings.
    """
    return popularity_from_counts(rating_counts(ratings, "movie_id"), movies)


def popularity_from_counts(movie_counts: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`movie_popularity` from precomputed (movie_id, n)."""
    catalog = _catalog_titles(movies, with_genres=True)
    return (movie_counts.join(catalog, "movie_id")
            .select("movie_id", "title", "genres", "n")
            .orderBy(F.desc("n"), F.asc("movie_id")))


def top_movies_with_ties(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """All movies tied at the highest rating count, with their titles.

    The maximum is taken over all counted ids before the catalog lookup, so a
    winning id missing from the catalog yields no row.
    """
    # movie_id is never null in ratings; saying so keeps both uses of the
    # counts identical (the join would otherwise add the filter to one side
    # only), so Spark shuffles the ratings once and reuses the exchange.
    known = ratings.filter(F.col("movie_id").isNotNull())
    return ties_from_counts(rating_counts(known, "movie_id"), movies)


def ties_from_counts(counts: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`top_movies_with_ties` from precomputed (movie_id, n)."""
    top = counts.agg(F.max("n").alias("top_n"))  # exactly one row
    winners = counts.join(F.broadcast(top), counts["n"] == top["top_n"]).select("movie_id", "n")
    titles = _catalog_titles(movies.join(winners.select("movie_id"), "movie_id", "left_semi"))
    return winners.join(titles, "movie_id").select("movie_id", "title", "n")


# --- joins with the user table ---------------------------------------------

def extreme_age_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Users (raters or not) whose age equals the youngest or oldest rater age."""
    return extreme_ages_from_raters(ratings.select("user_id").distinct(), users)


def extreme_ages_from_raters(raters: DataFrame, users: DataFrame) -> DataFrame:
    """:func:`extreme_age_users` from the distinct rater ids (column user_id)."""
    rater_users = users.join(raters.select("user_id"), "user_id", "left_semi")
    bounds = rater_users.agg(F.min("age").alias("lo"), F.max("age").alias("hi"))  # one row
    hit = (users["age"] == bounds["lo"]) | (users["age"] == bounds["hi"])
    return users.join(F.broadcast(bounds), hit).select("user_id", "age", "gender")


def avg_rating_by_age(ratings: DataFrame, users: DataFrame, lo: int = 25, hi: int = 30) -> DataFrame:
    """Mean rating per user age within ``[lo, hi]``, highest mean first.

    Ratings are reduced to (sum, count) per user before meeting the user
    table, so the join moves one row per user instead of one per rating.
    """
    return means_by_age_from_totals(user_rating_totals(ratings), users, lo, hi)


def means_by_age_from_totals(per_user: DataFrame, users: DataFrame, lo: int = 25,
                             hi: int = 30) -> DataFrame:
    """:func:`avg_rating_by_age` from per-user (rating_sum, rating_count)."""
    band = users.filter(F.col("age").between(lo, hi)).select("user_id", "age")
    by_age = per_user.join(band, "user_id").groupBy("age").agg(
        F.sum("rating_sum").alias("s"), F.sum("rating_count").alias("c"))
    return (by_age.select("age", F.when(F.col("c") > 0, F.col("s") / F.col("c"))
                          .cast("double").alias("avg_rating"))
            .orderBy(F.desc_nulls_last("avg_rating"), F.asc("age")))


# --- one user's history --------------------------------------------------

def user_rated_titles(ratings: DataFrame, movies: DataFrame, user: int = 338) -> DataFrame:
    """One user's ratings paired with every catalog row of the movie, best first."""
    mine = ratings.filter(F.col("user_id") == F.lit(user)).select("user_id", "movie_id", "rating")
    return (mine.join(movies.select("movie_id", "title"), "movie_id")
            .select("user_id", "title", "rating")
            .orderBy(F.desc_nulls_last("rating")))


def user_history_titles(ratings: DataFrame, movies: DataFrame, user: int = 384) -> DataFrame:
    """Titles of one user's rated movies; unknown ids keep an empty title.

    The user's rows are counted per movie, joined to the catalog rows of
    those ids, reduced to the greatest title per id (the join already
    partitions by id, so this needs no further shuffle), and each id is
    repeated as often as it was rated.  The ratings are scanned once.
    """
    mine = (ratings.filter(F.col("user_id") == F.lit(user))
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")))
    titled = (mine.join(movies.select("movie_id", "title"), "movie_id", "left")
              .groupBy("movie_id", "c").agg(F.max("title").alias("title")))
    return (titled.select("movie_id", F.coalesce(F.col("title"), F.lit("")).alias("title"),
                          F.explode(F.array_repeat(F.lit(0), F.col("c").cast("int"))).alias("_copy"))
            .drop("_copy"))


# --- per-movie and per-pair summaries ----------------------------------------

def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per movie: rows, exact distinct raters, and mean/min/max rating.

    Rows are first combined per (movie, user) pair, which both spreads a hot
    movie over many shuffle keys and makes each remaining row one distinct
    rater; the per-movie totals then add the pair partials.  Two
    partial-aggregating shuffles, no join.
    """
    pairs = ratings.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("rating").alias("s"), F.count("rating").alias("c"),
        F.min("rating").alias("lo"), F.max("rating").alias("hi"))
    per_movie = pairs.groupBy("movie_id").agg(
        F.sum("rows").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        F.sum("s").alias("s"), F.sum("c").alias("c"),
        F.min("lo").alias("min_rating"), F.max("hi").alias("max_rating"))
    return per_movie.select(
        "movie_id", F.col("n_ratings").cast("long").alias("n_ratings"), "n_users",
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("avg_rating"),
        "min_rating", "max_rating")


def approx_distinct_raters_by_movie(ratings: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per movie: exact row count and an HLL sketch estimate of raters."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        approx_distinct("user_id", lg_k).alias("n_users"))


def ratings_latest_per_pair(ratings: DataFrame) -> DataFrame:
    """The current rating per (user, movie): latest ``rated_at`` wins.

    Ties on ``rated_at`` go to the greater rating, a null rating counting
    lowest.  The winner is the maximum of an ordered struct, which Spark
    aggregates partially on each side of the shuffle.
    """
    best = F.max(F.struct(F.col("rated_at"), F.col("rating").isNotNull().alias("known"),
                          F.col("rating"))).alias("best")
    return (ratings.groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", F.col("best.rating").alias("rating"),
                    F.col("best.rated_at").alias("rated_at")))


def rating_sum_by_movie(ratings: DataFrame) -> DataFrame:
    """Sum of non-null ratings per movie; null when all are null."""
    return ratings.groupBy("movie_id").agg(F.sum("rating").alias("total_rating"))


def rating_partials(ratings: DataFrame, key: str = "user_id") -> DataFrame:
    """Mergeable (sum, count) of non-null ratings per key.

    Partials of any split of the rows add up to the partials of the whole,
    which is what lets Spark combine them before and after the shuffle.
    """
    return ratings.groupBy(key).agg(
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
        F.count("rating").alias("rating_count"))


def merge_rating_partials(partials: DataFrame, key: str = "user_id") -> DataFrame:
    """Add partials per key and finish the mean (null when the count is 0)."""
    merged = partials.groupBy(key).agg(F.sum("rating_sum").alias("rating_sum"),
                                       F.sum("rating_count").alias("rating_count"))
    return merged.select(key, "rating_sum", F.col("rating_count").cast("long").alias("rating_count"),
                         F.when(F.col("rating_count") > 0,
                                F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))


def mergeable_rating_means(ratings: DataFrame) -> DataFrame:
    """Mean rating per user from mergeable partial sums and counts."""
    partials = rating_partials(ratings)
    return partials.select("user_id", "rating_sum", "rating_count",
                           F.when(F.col("rating_count") > 0,
                                  F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))


def user_rated_movie_sets(ratings: DataFrame) -> DataFrame:
    """Sorted distinct movie ids per user.

    Pairs are deduplicated by a hash aggregate first, so each user's list is
    built from distinct ids only and is bounded by the catalog size.
    """
    pairs = ratings.select("user_id", "movie_id").distinct()
    return pairs.groupBy("user_id").agg(
        F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))


def rendered_rating_rows(ratings: DataFrame) -> DataFrame:
    """Each rating row rendered as ``[user,movie,rating]#``."""
    return ratings.select(bracketed_row("user_id", "movie_id", "rating").alias("text"))


# --- jobs over a table folder ---------------------------------------------

def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def user_ratings_from_tables(spark: SparkSession, folder: str, user: int = 338) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return user_ratings(r, user)


def movie_by_id_from_tables(spark: SparkSession, folder: str, movie: int = 1) -> DataFrame:
    (m,) = _tables(spark, folder, "movies")
    return movie_by_id(m, movie)


def most_active_users_from_tables(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return most_active_users(r, k)


def most_rated_movies_from_tables(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return most_rated_movies(r, k)


def movie_popularity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    r, m = _tables(spark, folder, "ratings", "movies")
    return movie_popularity(r, m)


def top_movies_with_ties_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    r, m = _tables(spark, folder, "ratings", "movies")
    return top_movies_with_ties(r, m)


def extreme_age_users_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    r, u = _tables(spark, folder, "ratings", "users")
    return extreme_age_users(r, u)


def avg_rating_by_age_from_tables(spark: SparkSession, folder: str, lo: int = 25, hi: int = 30) -> DataFrame:
    r, u = _tables(spark, folder, "ratings", "users")
    return avg_rating_by_age(r, u, lo, hi)


def user_history_titles_from_tables(spark: SparkSession, folder: str, user: int = 384) -> DataFrame:
    r, m = _tables(spark, folder, "ratings", "movies")
    return user_history_titles(r, m, user)


def movie_rating_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return movie_rating_summary(r)


def approx_distinct_raters_by_movie_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return approx_distinct_raters_by_movie(r)


def ratings_latest_per_pair_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return ratings_latest_per_pair(r)


def rating_sum_by_movie_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return rating_sum_by_movie(r)


def mergeable_rating_means_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return mergeable_rating_means(r)


def user_rated_movie_sets_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return user_rated_movie_sets(r)


def rendered_rating_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "ratings")
    return rendered_rating_rows(r)


# --- SQL stating each exact report, checked in DuckDB by the tests ---------

USER_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE user_id = 338
"""

MOVIE_BY_ID_SQL = """
SELECT movie_id, title, genres FROM movies WHERE movie_id = 1
"""

MOST_ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id
ORDER BY n DESC, user_id ASC LIMIT 3
"""

MOST_RATED_MOVIES_SQL = """
SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id
ORDER BY n DESC, movie_id ASC LIMIT 3
"""

MOVIE_POPULARITY_SQL = """
SELECT r.movie_id, m.title, m.genres, r.n
FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id) r
JOIN (SELECT movie_id, max(title) AS title, max(genres) AS genres FROM movies GROUP BY movie_id) m
  ON r.movie_id = m.movie_id
ORDER BY r.n DESC, r.movie_id ASC
"""

TOP_MOVIES_WITH_TIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
SELECT c.movie_id, t.title, c.n
FROM c JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) t
  ON c.movie_id = t.movie_id
WHERE c.n = (SELECT max(n) FROM c)
"""

EXTREME_AGE_USERS_SQL = """
WITH b AS (
  SELECT min(age) AS lo, max(age) AS hi FROM users
  WHERE user_id IN (SELECT user_id FROM ratings))
SELECT u.user_id, u.age, u.gender FROM users u, b WHERE u.age = b.lo OR u.age = b.hi
"""

AVG_RATING_BY_AGE_SQL = """
SELECT u.age, avg(r.rating) AS avg_rating
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE u.age BETWEEN 25 AND 30
GROUP BY u.age ORDER BY avg_rating DESC NULLS LAST, u.age ASC
"""

USER_RATED_TITLES_SQL = """
SELECT r.user_id, m.title, r.rating
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.user_id = 338 ORDER BY r.rating DESC NULLS LAST
"""

USER_HISTORY_TITLES_SQL = """
SELECT r.movie_id, coalesce(t.title, '') AS title
FROM ratings r LEFT JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) t
  ON r.movie_id = t.movie_id
WHERE r.user_id = 384
"""

MOVIE_RATING_SUMMARY_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY movie_id
"""

RATINGS_LATEST_PER_PAIR_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1
"""

RATING_SUM_BY_MOVIE_SQL = """
SELECT movie_id, sum(rating) AS total_rating FROM ratings GROUP BY movie_id
"""

MERGEABLE_RATING_MEANS_SQL = """
SELECT user_id, coalesce(sum(rating), 0.0) AS rating_sum, count(rating) AS rating_count,
       CASE WHEN count(rating) > 0 THEN sum(rating) / count(rating) END AS avg_rating
FROM ratings GROUP BY user_id
"""

USER_RATED_MOVIE_SETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids FROM ratings GROUP BY user_id
"""

RENDERED_RATING_ROWS_SQL = """
SELECT '[' || CAST(user_id AS VARCHAR) || ',' || CAST(movie_id AS VARCHAR) || ','
       || coalesce(CAST(rating AS VARCHAR), 'null') || ']#' AS text
FROM ratings
"""
