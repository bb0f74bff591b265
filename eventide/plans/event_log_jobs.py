"""Jobs over the stored event log (``event_cells``) and its progress marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import bucket_of, row_key_time_ms
from eventide.functions.time import epoch_ms_to_date
from eventide.operators import audits, indicators
from eventide.operators.events import (
    events_per_bucket,
    scan_key_buckets,
    scan_key_ranges,
    scan_time_range,
    time_range,
    to_log_events,
)
from eventide.operators.offsets import INDICATOR_MARK, marks_table, read_marks, settled_range
from eventide.session import job_dir, use_utc
from eventide.sources.event_cells import cells_to_record, record_to_cells
from eventide.tables import read_table

# The week a partial compute scan reads, and the key buckets it covers.
SCAN_START = "2025-10-20T00:00:00.000Z"
SCAN_END = "2025-10-27T00:00:00.000Z"
BUCKET_LO, BUCKET_HI, BUCKET_RADIX = "00", "3f", 16


def cells_table(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "event_cells")


def cells_in_range(cells: DataFrame, start, end) -> DataFrame:
    """Cells of the keys whose envelope time lies in ``[start, end)``.

    Filtering cells before folding them into records skips the shuffle for
    every key outside the range.
    """
    lo, hi = time_range(start, end)
    t = row_key_time_ms(F.col("row_key"))
    return cells.where((t >= lo) & (t < hi))


def typed_log(spark: SparkSession, folder: str) -> DataFrame:
    return to_log_events(cells_to_record(cells_table(spark, folder)))


def cells_to_record_job(spark: SparkSession, folder: str) -> DataFrame:
    return cells_to_record(cells_table(spark, folder))


def to_log_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return typed_log(spark, folder)


def scan_time_range_job(spark: SparkSession, folder: str, start: str = SCAN_START, end: str = SCAN_END) -> DataFrame:
    cells = cells_in_range(cells_table(spark, folder), start, end)
    return scan_time_range(to_log_events(cells_to_record(cells)), start, end)


def scan_key_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = scan_key_buckets(cells_table(spark, folder), lo=BUCKET_LO, hi=BUCKET_HI, radix=BUCKET_RADIX)
    return cells_to_record(cells)


def bucketed_range_scan_job(spark: SparkSession, folder: str, start: str = SCAN_START,
                            end: str = SCAN_END) -> DataFrame:
    cells = scan_key_buckets(cells_table(spark, folder), lo=BUCKET_LO, hi=BUCKET_HI, radix=BUCKET_RADIX)
    cells = cells_in_range(cells, start, end)
    return scan_time_range(to_log_events(cells_to_record(cells)), start, end)


def next_range(spark: SparkSession, folder: str) -> tuple[int, int] | None:
    """The next settled range; a first run starts at the log's earliest time."""
    marks, first = read_marks(read_table(spark, folder, "job_offsets")), None
    if INDICATOR_MARK not in marks:
        first = cells_table(spark, folder).agg(F.min(row_key_time_ms("row_key"))).first()[0]
    return settled_range(marks, first_ms=first)


def settled_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """The next settled batch: from the ``indicator`` mark to three minutes behind ``ingest``.

    A batch with rows also writes the offsets table with the new mark, as ``job_offsets`` in a
    job folder of its own.
    """
    span = next_range(spark, folder)
    cells = cells_table(spark, folder)
    if span is None:
        return to_log_events(cells_to_record(cells.where(F.lit(False))))
    start, end = span
    events = scan_time_range(to_log_events(cells_to_record(cells_in_range(cells, start, end))), start, end)
    if not events.isEmpty():
        marks_table(read_table(spark, folder, "job_offsets"), INDICATOR_MARK, end) \
            .write.parquet(f"{job_dir(spark, 'settled-events')}/job_offsets")
    return events


def row_key_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.row_key_conflicts(cells_table(spark, folder))


def event_log_daily_pv_uv_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.daily_pv_uv(typed_log(spark, folder))


def updated_users(spark: SparkSession, folder: str, log: DataFrame) -> DataFrame:
    """The stored user table updated with the registrations of ``log``."""
    stored = indicators.stored_users(read_table(spark, folder, "known_users"))
    merged = indicators.merge_user_table(stored, indicators.select_registrations(log))
    return merged.withColumn("reg_date", epoch_ms_to_date("reg_time_ms"))


def event_log_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    log = typed_log(spark, folder)
    return indicators.daily_retention(log, updated_users(spark, folder, log))


def record_to_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return record_to_cells(read_table(spark, folder, "known_users"), "uid")


def key_range_scan_job(spark: SparkSession, folder: str, start: str = "20251020000000000",
                       end: str = "20251027000000000") -> DataFrame:
    """Events of one time range per key bucket, read by key ranges; uneven counts show a poor salt.

    The buckets are looked up first, which reads the key column alone and brings back one short text each.
    """
    cells = cells_table(spark, folder)
    buckets = [r.bucket for r in cells.select(bucket_of(F.col("row_key")).alias("bucket")).distinct().collect()]
    return events_per_bucket(scan_key_ranges(cells, buckets, start, end))
