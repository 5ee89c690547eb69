"""Replayable line and log streams.

File sources are replayable: the checkpoint records which files each
micro-batch read, so a restarted query neither skips nor re-reads input.
A socket source is offered for interactive use only; it cannot replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.tables import table_path

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

PAGE_LOG_SCHEMA = T.StructType([
    T.StructField("log_date", T.DateType()),
    T.StructField("ts", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("action", T.StringType()),
])


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   file_pattern: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType | str) -> DataFrame:
    """Stream table ``name`` of a data folder, whether it is one file or a
    folder of files.  The braces make its path a pattern: without one, Spark
    streams folders only."""
    return spark.readStream.schema(schema).parquet(table_path(folder, f"{{{name}}}"))


def text_line_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of text lines (line_id, source, arrived_at, line)."""
    return parquet_stream(spark, folder, TEXT_LINE_SCHEMA, file_pattern, max_files_per_trigger)


def plain_text_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                      max_files_per_trigger: int | None = None, feed_folders: bool = False) -> DataFrame:
    """Stream of the lines of plain-text files: ``source`` and ``line``.

    Only a line feed ends a line.  ``source`` is the file's name, or with
    ``feed_folders`` that of its feed, whose files lie in ``source=<name>``.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if feed_folders:
        reader = reader.schema("value string, source string")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = F.col("source" if feed_folders else "_metadata.file_name")
    return reader.text(folder).select(source.alias("source"), F.col("value").alias("line"))


def start_line_table(lines: DataFrame, table_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start adding streamed rows to the Parquet table at ``table_path``, each
    exactly once across restarts with the same ``checkpoint``."""
    return (lines.writeStream.format("parquet").option("path", table_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start())


def page_log_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of activity log rows."""
    return parquet_stream(spark, folder, PAGE_LOG_SCHEMA, file_pattern, max_files_per_trigger)


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as columns ``line`` and ``arrived_at`` (the
    receive time), so the per-second counts apply; not replayable."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .option("includeTimestamp", "true").load()
            .select(F.col("value").alias("line"), F.col("timestamp").alias("arrived_at")))
