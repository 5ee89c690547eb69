"""Current mean rating of every movie, from a stream of ratings.

A user's newest rating of a movie counts, so an older one that arrives late, a
repeated row or a repeated batch changes nothing.  Because the newest row wins
in whatever order rows come, no state is kept: each micro-batch writes its
newest row for every user and movie, and readers combine these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.ratings import ratings_latest_per_pair
from tessera.session import scratch_path
from tessera.streaming.results import KeptResult
from tessera.streaming.sources import table_stream
from tessera.streaming.word_counts import DEFAULT_TRIGGER, drain_query

RATING_COLUMNS = "user_id long, movie_id long, rating double, rated_at long"


def current_ratings(output: str, every: int = 1000) -> KeptResult:
    return KeptResult(output.rstrip("/"), ratings_latest_per_pair, every)


def start_movie_scores(ratings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                       every: int = 1000) -> StreamingQuery:
    """Start keeping the current ratings of the stream ``ratings`` (``user_id,
    movie_id, rating, rated_at``) in ``output``, with a new base after
    ``every`` batches."""
    kept = current_ratings(output, every)
    return (ratings.writeStream.foreachBatch(lambda batch, epoch: kept.write(ratings_latest_per_pair(batch), epoch))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_movie_scores(spark: SparkSession, output: str) -> DataFrame:
    """(movie_id, n_users, avg_rating) as of the last finished batch; users
    whose current rating is null count, but not in the mean."""
    return current_ratings(output).read(spark).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("avg_rating"))


def stream_movie_scores_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the ratings table as a stream and return every movie's score."""
    out = scratch_path(spark, "movie-scores-out")
    ratings = table_stream(spark, folder, "ratings", RATING_COLUMNS)
    drain_query(start_movie_scores(ratings, out, scratch_path(spark, "movie-scores-ckpt"), {"availableNow": True}))
    return read_movie_scores(spark, out)


# --- SQL stating the result, checked in DuckDB by the tests ----------------

STREAM_MOVIE_SCORES_SQL = """
SELECT movie_id, count(*) AS n_users, avg(rating) AS avg_rating
FROM (SELECT movie_id, row_number() OVER (PARTITION BY user_id, movie_id
                                          ORDER BY rated_at DESC, rating DESC NULLS LAST) AS place, rating
      FROM ratings)
WHERE place = 1 GROUP BY movie_id
"""
