"""Streaming page views per event day and page.

The event day is the UTC calendar day of ``ts`` (epoch milliseconds), which
for late rows differs from the day they were logged.  Each micro-batch is
counted on its own and readers add the counts up, so a row arriving any time
later still counts for its day and no state has to be kept for old days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import utc_event_date
from tessera.streaming.results import KeptResult, sums
from tessera.streaming.word_counts import DEFAULT_TRIGGER

def page_view_counts(logs: DataFrame) -> DataFrame:
    """(event_date, page_id, n) over exact 'View' rows with a page id."""
    views = logs.filter((F.col("action") == F.lit("View")) & F.col("page_id").isNotNull())
    return (views.groupBy(utc_event_date("ts").alias("event_date"), "page_id")
            .agg(F.count(F.lit(1)).alias("n")))


def page_view_result(output: str, every: int = 1000) -> KeptResult:
    return KeptResult(output.rstrip("/"), sums(["event_date", "page_id"], ["n"]), every)


def start_page_view_counts(logs: DataFrame, output: str, checkpoint: str,
                           trigger: dict | None = None, every: int = 1000) -> StreamingQuery:
    """Start counting page views into ``output``, with a new base after
    ``every`` batches."""
    kept = page_view_result(output, every)
    return (logs.writeStream.foreachBatch(lambda batch, epoch: kept.write(page_view_counts(batch), epoch))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_page_view_counts(spark: SparkSession, output: str) -> DataFrame:
    """(event_date, page_id, n) as of the last finished batch."""
    return page_view_result(output).read(spark)


def stream_page_views_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the page log table as a stream and return the final counts."""
    from tessera.session import scratch_path
    from tessera.streaming.sources import PAGE_LOG_SCHEMA, table_stream
    from tessera.streaming.word_counts import drain_query

    out, ckpt = scratch_path(spark, "page-views-out"), scratch_path(spark, "page-views-ckpt")
    logs = table_stream(spark, folder, "page_logs", PAGE_LOG_SCHEMA)
    drain_query(start_page_view_counts(logs, out, ckpt, {"availableNow": True}))
    return read_page_view_counts(spark, out)


# --- SQL stating each result, checked in DuckDB by the tests ---------------

STREAM_PAGE_VIEWS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS event_date, page_id,
       count(*) AS n
FROM page_logs WHERE action = 'View' AND page_id IS NOT NULL
GROUP BY 1, 2
"""
