"""Streaming word counts.

* :func:`start_per_second_counts` counts tokens per whole UTC second of
  arrival.  Each micro-batch is aggregated on its own (no state store); a
  second that straddles two micro-batches is summed when the counts are read.
* :func:`start_interval_counts` does the same for longer intervals and prints
  the most frequent tokens, as suits lines from a socket.
* :func:`start_running_totals` keeps a running count per token in the state
  store of the checkpoint and writes each micro-batch's updated totals; the
  latest of a token is its current total.
* :func:`start_batch_preview` prints the ten most frequent tokens of every
  micro-batch on the driver.

All queries keep progress in ``checkpoint``; restarting with the same
checkpoint resumes after the last committed batch.  Counts are kept as a base
and later changes (:mod:`tessera.streaming.results`), so reading them takes as
long after months as on the first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import space_tokens
from tessera.streaming.results import KeptResult, latest, sums

# Counts are keyed by arrival second (or event day), not by micro-batch, so
# the trigger interval changes only latency and the number of folders written
# (one per micro-batch): a one-minute trigger writes 1,440 a day, a
# one-second trigger 86,400.  Pass {"processingTime": "1 second"} for
# second-level latency.
DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def per_second_result(output: str, every: int = 1000) -> KeptResult:
    return KeptResult(output.rstrip("/"), sums(["batch_start", "word"], ["n"]), every)


def totals_result(output: str, every: int = 1000) -> KeptResult:
    return KeptResult(output.rstrip("/"), latest(["word"], ["n"]), every)


def per_second_batch_counts(lines: DataFrame, time_col: str = "arrived_at",
                            line_col: str = "line") -> DataFrame:
    """Token counts per whole second of ``time_col`` within one batch."""
    return (lines.select(F.date_trunc("second", F.col(time_col)).alias("batch_start"),
                         F.explode(space_tokens(line_col)).alias("word"))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n")))


def start_per_second_counts(lines: DataFrame, output: str, checkpoint: str,
                            trigger: dict | None = None, time_col: str = "arrived_at",
                            line_col: str = "line", every: int = 1000) -> StreamingQuery:
    """Start counting tokens per arrival second into ``output``, with a new
    base after ``every`` batches."""
    kept = per_second_result(output, every)
    return (lines.writeStream
            .foreachBatch(lambda batch, epoch: kept.write(per_second_batch_counts(batch, time_col, line_col), epoch))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_per_second_counts(spark: SparkSession, output: str) -> DataFrame:
    """(batch_start, word, n) as of the last finished batch."""
    return per_second_result(output).read(spark)


def interval_batch_counts(lines: DataFrame, seconds: int) -> DataFrame:
    """Token counts of one batch per interval of arrival; intervals begin at
    whole multiples of ``seconds`` since 1970."""
    start = F.timestamp_seconds(F.floor(F.unix_micros("arrived_at") / (seconds * 1_000_000)) * seconds)
    return (lines.select(start.alias("batch_start"), F.explode(space_tokens("line")).alias("word"))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n")))


def start_interval_counts(lines: DataFrame, output: str, checkpoint: str, seconds: int = 5,
                          trigger: dict | None = None, show: int = 10, every: int = 1000) -> StreamingQuery:
    """Start counting the tokens of each interval of ``seconds`` into ``output``.

    ``lines`` has ``line`` and ``arrived_at``, from a socket
    (:func:`tessera.streaming.sources.socket_line_stream`) or any other source.
    Batches start once per interval; after each, the ``show`` most frequent
    tokens of its newest interval are printed on the driver.  Read the counts
    with :func:`read_per_second_counts`.
    """
    kept = per_second_result(output, every)

    def count(batch: DataFrame, epoch: int) -> None:
        counts = interval_batch_counts(batch, seconds).persist()
        kept.write(counts, epoch)
        counts.orderBy(F.desc("batch_start"), F.desc("n"), "word").limit(show).show(show, truncate=False)
        counts.unpersist()

    return (lines.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{seconds} seconds"})).start())


def start_running_totals(lines: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None, line_col: str = "line",
                         every: int = 1000) -> StreamingQuery:
    """Start keeping running token totals; updated totals go to ``output``, with
    a new base after ``every`` batches."""
    totals = (lines.select(F.explode(space_tokens(line_col)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return (totals.writeStream.outputMode("update")
            .foreachBatch(totals_result(output, every).write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_running_totals(spark: SparkSession, output: str) -> DataFrame:
    """(word, n) as of the last finished batch."""
    return totals_result(output).read(spark)


def compact_snapshot(counts: DataFrame, into: str) -> DataFrame:
    """Write the current final counts (e.g. from :func:`read_per_second_counts`
    or :func:`read_running_totals`) as one Parquet snapshot at ``into`` and
    return it read back; the snapshot does not change while the stream goes on."""
    counts.write.mode("errorifexists").parquet(into)
    return counts.sparkSession.read.parquet(into)


def top_batch_words(batch: DataFrame, n: int = 10, line_col: str = "line") -> DataFrame:
    """The ``n`` most frequent tokens of one batch (ties by token)."""
    counts = (batch.select(F.explode(space_tokens(line_col)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(n)


def start_batch_preview(lines: DataFrame, checkpoint: str, n: int = 10,
                        trigger: dict | None = None, record_to: str | None = None) -> StreamingQuery:
    """Print each micro-batch's ``n`` most frequent tokens on the driver;
    optionally also record them under ``record_to/epoch=<id>``."""
    def show(batch: DataFrame, epoch_id: int) -> None:
        top = top_batch_words(batch, n)
        if record_to:
            top = top.withColumn("epoch", F.lit(epoch_id))
            top.write.mode("overwrite").parquet(f"{record_to.rstrip('/')}/epoch={epoch_id}")
            top = batch.sparkSession.read.parquet(f"{record_to.rstrip('/')}/epoch={epoch_id}")
        print(f"-- batch {epoch_id}")
        top.orderBy(F.desc("n"), F.asc("word")).show(n, truncate=False)
    return (lines.writeStream.foreachBatch(show)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


# --- jobs over a table folder ---------------------------------------------
# These drain the table as a stream (``availableNow``) into a fresh folder
# under the session's checkpoint directory and return the final result.

def drain_query(query: StreamingQuery) -> None:
    """Wait for a query (e.g. one started with ``availableNow``) to stop and
    re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_word_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from tessera.session import scratch_path
    from tessera.streaming.sources import TEXT_LINE_SCHEMA, table_stream

    out, ckpt = scratch_path(spark, "word-count-out"), scratch_path(spark, "word-count-ckpt")
    lines = table_stream(spark, folder, "text_lines", TEXT_LINE_SCHEMA)
    drain_query(start_per_second_counts(lines, out, ckpt, {"availableNow": True}))
    return read_per_second_counts(spark, out)


def stream_socket_word_count_from_tables(spark: SparkSession, folder: str, seconds: int = 5) -> DataFrame:
    """Interval counts of the text lines, which stand in for a socket's."""
    from tessera.session import scratch_path
    from tessera.streaming.sources import TEXT_LINE_SCHEMA, table_stream

    out, ckpt = scratch_path(spark, "interval-count-out"), scratch_path(spark, "interval-count-ckpt")
    lines = table_stream(spark, folder, "text_lines", TEXT_LINE_SCHEMA)
    drain_query(start_interval_counts(lines, out, ckpt, seconds, {"availableNow": True}))
    return read_per_second_counts(spark, out)


def stream_word_totals_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from tessera.session import scratch_path
    from tessera.streaming.sources import TEXT_LINE_SCHEMA, table_stream

    out, ckpt = scratch_path(spark, "word-totals-out"), scratch_path(spark, "word-totals-ckpt")
    lines = table_stream(spark, folder, "text_lines", TEXT_LINE_SCHEMA)
    drain_query(start_running_totals(lines, out, ckpt, {"availableNow": True}))
    return read_running_totals(spark, out)


def stream_batch_preview_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from tessera.session import scratch_path
    from tessera.streaming.sources import TEXT_LINE_SCHEMA, table_stream

    out, ckpt = scratch_path(spark, "preview-out"), scratch_path(spark, "preview-ckpt")
    lines = table_stream(spark, folder, "text_lines", TEXT_LINE_SCHEMA)
    drain_query(start_batch_preview(lines, ckpt, 10, {"availableNow": True}, record_to=out))
    return spark.read.parquet(out).select("epoch", "word", "n")


# --- SQL stating each result, checked in DuckDB by the tests ---------------

STREAM_WORD_COUNT_SQL = """
SELECT CAST(date_trunc('second', arrived_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS batch_start,
       word, count(*) AS n
FROM (SELECT arrived_at,
             unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM text_lines)
GROUP BY 1, 2
"""

STREAM_WORD_TOTALS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM text_lines)
GROUP BY word
"""

STREAM_SOCKET_WORD_COUNT_SQL = """
SELECT CAST(time_bucket(INTERVAL 5 SECONDS, arrived_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') AS TIMESTAMP)
         AS batch_start, word, count(*) AS n
FROM (SELECT arrived_at,
             unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM text_lines)
GROUP BY 1, 2
"""
