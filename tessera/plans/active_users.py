"""Users active on each day and in the days up to it.

Each day's users are kept as bitmaps, 32,768 ids to a piece.  Combining the
bitmaps of several days counts every user once, so new days extend the result
without reading the log rows of old ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.parts import PartTable
from tessera.tables import read_table

SPANS = (1, 7, 30)


def day_users(logs: DataFrame) -> DataFrame:
    """``log_date, piece, users``: bitmaps of the users with a row on each day,
    built up within tasks before the shuffle.  Rows without a user set no bit,
    but keep their day in the result."""
    return logs.groupBy("log_date", F.bitmap_bucket_number("user_id").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))


def active_users(users: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """``log_date, users_1d, ...``: distinct users in the calendar days of each
    span that ends with a day of ``users`` (from :func:`day_users`)."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    moved = users.select("piece", "users", "log_date", later.alias("later")).select(
        F.date_add("log_date", F.col("later")).alias("log_date"), "piece", "users", "later")
    joined = moved.join(users.select("log_date").distinct(), "log_date", "left_semi")
    pieces = joined.groupBy("log_date", "piece").agg(*[
        F.bitmap_or_agg(F.when(F.col("later") < span, F.col("users")).otherwise(F.lit(b""))).alias(f"users_{span}d")
        for span in spans])
    return pieces.groupBy("log_date").agg(*[
        F.sum(F.when(F.col("piece").isNull(), 0).otherwise(F.bitmap_count(f"users_{span}d"))).alias(f"users_{span}d")
        for span in spans])


def extend_active_users(logs: DataFrame, kept_path: str, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Add the days of ``logs`` to what is kept at ``kept_path`` and return the
    counts of all days.

    ``logs`` (``log_date, user_id``) holds all rows of its days; a day that was
    there before is replaced.  Only the counts of days that look back on a new
    day are worked out again, from the kept bitmaps.
    """
    spark = logs.sparkSession
    users = PartTable(f"{kept_path}/users", "log_date date, piece bigint, users binary", ("log_date",))
    counts = PartTable(f"{kept_path}/counts",
                       ", ".join(["log_date date", *(f"users_{span}d bigint" for span in spans)]), ("log_date",))
    new = [str(r.log_date) for r in logs.select("log_date").distinct().collect()]
    if new:
        users.replace(day_users(logs), new)
    version = users.version(spark)
    changed = {dt.date.fromisoformat(d) for d in users.changed_days(spark, counts.source_version(spark), version)}
    if changed:
        reach = range(max(spans))
        renewed = {str(day + dt.timedelta(i)) for day in changed for i in reach} & users.days(spark)
        needed = {str(dt.date.fromisoformat(day) - dt.timedelta(i)) for day in renewed for i in reach}
        result = active_users(users.read(spark, needed), spans).where(F.col("log_date").cast("string").isin(renewed))
        counts.replace(result, renewed, version)
    return counts.read(spark)


def active_users_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    logs = read_table(spark, folder, "page_logs").select("log_date", "user_id")
    return extend_active_users(logs, scratch_path(spark, "active-users"))


# --- SQL stating the result, checked in DuckDB by the tests ----------------

ACTIVE_USERS_SQL = """
SELECT d.log_date, count(DISTINCT user_id) FILTER (l.log_date = d.log_date) AS users_1d,
       count(DISTINCT user_id) FILTER (l.log_date > d.log_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT log_date FROM page_logs) d
JOIN (SELECT DISTINCT log_date, user_id FROM page_logs) l
  ON l.log_date <= d.log_date AND l.log_date > d.log_date - 30
GROUP BY d.log_date
"""
