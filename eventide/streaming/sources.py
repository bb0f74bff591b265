"""Streaming sources: landing folders of delivered log lines and of event-log records.

Collectors land Parquet files in a folder; Spark's file stream source picks up
new files in the order they arrived (modification time) and records in its
checkpoint which files each micro-batch read, so a restart neither re-reads
nor skips a file.  ``files_per_batch`` bounds the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Delivered log lines: the bytes appended to a file at ``byte_pos``.
LOG_LINE_SCHEMA = "path string, byte_pos bigint, line string, terminated boolean, written_at timestamp"

# Event-log records as the keyed store serves them, with the time they became readable.
EVENT_RECORD_SCHEMA = "row_key string, log_time_ms bigint, data map<string,string>, arrived_at timestamp"


def _landing(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def log_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered log lines landing as Parquet files in ``folder``."""
    return _landing(spark, folder, LOG_LINE_SCHEMA, files_per_batch)


def event_record_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Event-log records landing as Parquet files in ``folder``."""
    return _landing(spark, folder, EVENT_RECORD_SCHEMA, files_per_batch)
