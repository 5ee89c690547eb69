"""The whole rating-statistics job: read the ratings, movies and users files
once per session and write every rating report.

Each report is written as JSON Lines under ``out_dir/<report>``; the user's
titled ratings replace earlier output.  The job returns one row per report
with its row count, read back from what was written.  Count-based reports
share one per-movie and one per-user aggregate of the ratings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.session import checkpoint_root
from tessera.sources.csv import RATING_FILE_ALIASES, RATINGS_CSV_SCHEMA, read_csv, read_movies_csv, read_users_csv
from tessera.sources.delimited import read_plain_ratings


def save_user_rated_titles(ratings: DataFrame, movies: DataFrame, path: str,
                           user: int = 338) -> DataFrame:
    """Write one user's titled ratings as JSON Lines, replacing earlier output,
    and return them read back, best rated first."""
    R.user_rated_titles(ratings, movies, user).write.mode("overwrite").json(path)
    back = ratings.sparkSession.read.schema("user_id bigint, title string, rating double").json(path)
    return back.orderBy(F.desc_nulls_last("rating"))


def rating_reports(ratings: DataFrame, movies: DataFrame, users: DataFrame, user: int = 338,
                   movie: int = 1, k: int = 3, lo: int = 25, hi: int = 30,
                   by_movie: DataFrame | None = None,
                   by_user: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every rating report over the three tables, keyed by report name.

    The per-movie counts and per-user totals are each one shuffle of the
    ratings; all count-based reports are derived from them, so the ratings
    are shuffled twice in total rather than once per report.
    """
    by_movie = by_movie if by_movie is not None else R.rating_counts(ratings, "movie_id")
    by_user = by_user if by_user is not None else R.user_rating_totals(ratings)
    return {
        "user_ratings": R.user_ratings(ratings, user),
        "movie_by_id": R.movie_by_id(movies, movie),
        "most_active_users": R.top_counts(by_user, "user_id", k),
        "most_rated_movies": R.top_counts(by_movie, "movie_id", k),
        "movie_popularity": R.popularity_from_counts(by_movie, movies),
        "top_movies_with_ties": R.ties_from_counts(by_movie, movies),
        "extreme_age_users": R.extreme_ages_from_raters(by_user, users),
        "avg_rating_by_age": R.means_by_age_from_totals(by_user, users, lo, hi),
    }


def read_rating_inputs(spark: SparkSession, ratings_path: str, movies_path: str, users_path: str,
                       input_format: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ratings, movies and users files as DataFrames.

    ``parquet`` files describe themselves; ``csv`` files have a header line
    and are read strictly against declared schemas (a bad number fails).  In
    ``plain_ratings``, the ratings are lines of user, movie and rating without a
    header instead; their times are null.
    """
    if input_format == "parquet":
        return tuple(spark.read.parquet(p) for p in (ratings_path, movies_path, users_path))
    if input_format in ("csv", "plain_ratings"):
        return (read_plain_ratings(spark, ratings_path).withColumn("rated_at", F.lit(None).cast("long"))
                if input_format == "plain_ratings" else
                read_csv(spark, ratings_path, RATINGS_CSV_SCHEMA, aliases=RATING_FILE_ALIASES),
                read_movies_csv(spark, movies_path),
                read_users_csv(spark, users_path))
    raise ValueError(f"unsupported input format {input_format!r}")


def run_rating_report(spark: SparkSession, ratings_path: str, movies_path: str, users_path: str,
                      out_dir: str, user: int = 338, movie: int = 1, k: int = 3,
                      lo: int = 25, hi: int = 30, input_format: str = "parquet") -> DataFrame:
    """Read the three files, write all reports, return (report, rows).

    The two shared aggregates (one row per movie, one per user) are
    persisted while the reports are written and released afterwards.
    """
    ratings, movies, users = read_rating_inputs(spark, ratings_path, movies_path, users_path,
                                                input_format)
    by_movie = R.rating_counts(ratings, "movie_id").persist(StorageLevel.MEMORY_AND_DISK)
    by_user = R.user_rating_totals(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir.rstrip("/")
    written = {}
    try:
        reports = rating_reports(ratings, movies, users, user, movie, k, lo, hi, by_movie, by_user)
        for name, df in reports.items():
            df.write.mode("overwrite").json(f"{base}/{name}")
            written[name] = df.schema
        save_user_rated_titles(ratings, movies, f"{base}/user_rated_titles", user)
        written["user_rated_titles"] = R.user_rated_titles(ratings, movies, user).schema
    finally:
        by_movie.unpersist()
        by_user.unpersist()
    counts = [spark.read.schema(schema).json(f"{base}/{name}")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
              for name, schema in written.items()]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary


REPORT_COLUMNS = ("user_id bigint, movie_id bigint, title string, genres string, rating double, rated_at bigint, "
                  "age int, gender string, n bigint, avg_rating double")


def all_reports(ratings: DataFrame, movies: DataFrame, users: DataFrame, titles_path: str,
                user: int = 338) -> DataFrame:
    """The rows of every report in one table, each labelled with its
    ``report``; columns that a report lacks are null.

    One user's titled ratings are also saved at ``titles_path``, replacing
    earlier output.  Every report needs only the counts per movie, the totals
    per user or the user's own ratings; these are kept, as the ratings would
    otherwise be read and parsed again for each report.
    """
    checkpoint_root(ratings.sparkSession)
    by_movie = R.rating_counts(ratings, "movie_id").checkpoint()
    by_user = R.user_rating_totals(ratings).checkpoint()
    own = R.user_ratings(ratings, user).checkpoint()
    reports = rating_reports(own, movies, users, user, by_movie=by_movie, by_user=by_user)
    reports["user_rated_titles"] = save_user_rated_titles(own, movies, titles_path, user)
    together = ratings.sparkSession.createDataFrame([], f"report string, {REPORT_COLUMNS}")
    for name, df in reports.items():
        together = together.unionByName(df.withColumn("report", F.lit(name)), allowMissingColumns=True)
    return together.select("report", *[c.split()[0] for c in REPORT_COLUMNS.split(", ")])


def movie_statistics_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run every rating report on the folder's tables into a fresh folder."""
    from tessera.session import scratch_path
    from tessera.tables import table_path
    return run_rating_report(spark, table_path(folder, "ratings"), table_path(folder, "movies"),
                             table_path(folder, "users"), scratch_path(spark, "rating-reports"))


def user_rated_titles_from_tables(spark: SparkSession, folder: str, user: int = 338) -> DataFrame:
    """One user's titled ratings saved as JSON Lines, read back best first."""
    from tessera.session import scratch_path
    from tessera.tables import read_table
    return save_user_rated_titles(read_table(spark, folder, "ratings"),
                                  read_table(spark, folder, "movies"),
                                  scratch_path(spark, "user-rated-titles"), user)


# --- SQL stating each result, checked in DuckDB by the tests ---------------

ALL_REPORTS_SQL = "SELECT report, user_id, movie_id, title, genres, rating, rated_at, age, gender, n, avg_rating FROM (" + (
    " UNION ALL BY NAME ".join(f"SELECT '{name}' AS report, * FROM ({sql})" for name, sql in {
        "user_ratings": R.USER_RATINGS_SQL, "movie_by_id": R.MOVIE_BY_ID_SQL,
        "user_rated_titles": R.USER_RATED_TITLES_SQL, "most_active_users": R.MOST_ACTIVE_USERS_SQL,
        "most_rated_movies": R.MOST_RATED_MOVIES_SQL, "movie_popularity": R.MOVIE_POPULARITY_SQL,
        "top_movies_with_ties": R.TOP_MOVIES_WITH_TIES_SQL, "extreme_age_users": R.EXTREME_AGE_USERS_SQL,
        "avg_rating_by_age": R.AVG_RATING_BY_AGE_SQL}.items())) + ")"
