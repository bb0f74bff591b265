"""Jobs over delivered log lines: validation, typed events, indicators and audits.

Every job reads the ``log_lines`` table of a folder.  Log files sit under
``log_root`` (default ``/srv/applogs``) in day folders; a whole-tree pass starts
at ``ALL_DAYS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms_to_date, epoch_ms_to_text, epoch_ms_to_timestamp, ms_literal
from eventide.operators import approx, audits, dedup, indicators, offsets
from eventide.operators.ingest import ingest, read_event_log, read_rejects
from eventide.operators.parse import parse_lines, typed_events, with_row_key
from eventide.session import job_dir, stored, use_utc
from eventide.sources.log_lines import distinct_lines, scan_log_files, select_log_files, valid
from eventide.tables import read_table

LOG_ROOT = "/srv/applogs"

# First day of a pass over the whole log tree: before any day folder, as log times start in 1970.
ALL_DAYS = "1970-01-02"

# Columns of the typed events read from log lines.
LINE_EVENT_COLUMNS = ["path", "byte_pos", "log_time_ms", "time_ms", "date", "type", "aid", "uid", "tid", "ip"]

ORDER_IN_FILE = ["time_ms", "path", "byte_pos"]


def lines_table(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "log_lines")


def log_events(lines: DataFrame, root: str = LOG_ROOT, since: str = ALL_DAYS, tz: str = "UTC") -> DataFrame:
    """Typed events of the good lines of ``.log`` files, one per ``(path, byte_pos)``.

    Parsing and projection run before de-duplication, so the shuffle that
    removes repeated deliveries carries only the typed columns.
    """
    parsed = parse_lines(select_log_files(lines, root, since))
    return valid(typed_events(parsed, tz).select(*LINE_EVENT_COLUMNS, "reason"))


def events_job(spark: SparkSession, folder: str) -> DataFrame:
    return log_events(lines_table(spark, folder))


def scan_log_files_job(spark: SparkSession, folder: str, since: str = "2025-11-10") -> DataFrame:
    """The lines one ingest pass reads from day folders since the day before ``since``."""
    return scan_log_files(lines_table(spark, folder), LOG_ROOT, since)


def parse_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete delivered line, of any file, split into envelope time and payload or rejected."""
    lines = lines_table(spark, folder).where(F.col("terminated"))
    parsed = parse_lines(lines).select("path", "byte_pos", "log_time_ms", "data", "reason")
    return distinct_lines(parsed)


def build_row_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Event-log key and envelope day of every good complete line."""
    lines = lines_table(spark, folder).where(F.col("terminated"))
    keyed = with_row_key(parse_lines(lines))
    return valid(keyed.select("path", "byte_pos", "row_key", "log_date", "reason"))


def derive_event_time_job(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    log = events_job(spark, folder)
    return log.select("path", "byte_pos", epoch_ms_to_timestamp("time_ms").alias("event_ts"),
                      epoch_ms_to_date("time_ms", tz).alias("date"),
                      epoch_ms_to_text("time_ms", tz).alias("time_text"))


def daily_pv_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.daily_pv(events_job(spark, folder))


def daily_uv_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.daily_uv(events_job(spark, folder))


def daily_pv_uv_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.daily_pv_uv(events_job(spark, folder))


def select_registrations_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.select_registrations(events_job(spark, folder), keep=("path", "byte_pos"))


def user_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.user_table(indicators.select_registrations(events_job(spark, folder)), keep="last")


def user_table_first_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.user_table(indicators.select_registrations(events_job(spark, folder)), keep="first")


def attach_registration_job(spark: SparkSession, folder: str) -> DataFrame:
    log = stored(events_job(spark, folder), "events")
    users = indicators.user_table(indicators.select_registrations(log))
    return indicators.attach_registration(log, users) \
        .select("path", "byte_pos", "uid", "date", "reg_time_ms", "reg_date")


def daily_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.retention_of_log(events_job(spark, folder))


def daily_retention_first_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.retention_of_log(events_job(spark, folder), keep="first")


def occurrence_number_job(spark: SparkSession, folder: str) -> DataFrame:
    log = events_job(spark, folder)
    return dedup.occurrence_number(log, ["date", "aid", "uid"], ORDER_IN_FILE).select("path", "byte_pos", "n")


# Envelope time that splits the lines into an earlier and a new batch.
BATCH_SPLIT = "2025-11-01T00:00:00Z"


def occurrence_number_continued_job(spark: SparkSession, folder: str, split: str = BATCH_SPLIT) -> DataFrame:
    """Running counts of the new batch, continuing the earlier batch's per-key totals."""
    log = stored(events_job(spark, folder), "events")
    cut = ms_literal(split)
    keys = ["date", "aid", "uid"]
    earlier = log.where(F.col("log_time_ms") < cut)
    prior = earlier.groupBy(*keys).agg(F.count(F.lit(1)).alias("prior_n"))
    batch = log.where(F.col("log_time_ms") >= cut)
    return dedup.occurrence_number(batch, keys, ORDER_IN_FILE, prior=prior).select("path", "byte_pos", "n")


def first_occurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    log = events_job(spark, folder).where(F.col("uid").isNotNull())
    order = [F.col("time_ms"), *dedup.nulls_last("aid"), F.col("path"), F.col("byte_pos")]
    first = dedup.first_rows(log, ["date", "uid"], order, ["aid", "time_ms", "path", "byte_pos"])
    return first.select("date", "uid", "aid", "time_ms", "path", "byte_pos")


def unseen_keys_job(spark: SparkSession, folder: str, split: str = BATCH_SPLIT) -> DataFrame:
    is_new = F.col("log_time_ms") >= ms_literal(split)
    return dedup.unseen_keys(events_job(spark, folder), is_new, ["date", "aid", "uid"], ORDER_IN_FILE,
                             ["path", "byte_pos"])


def late_event_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_event_counts(events_job(spark, folder))


def payload_field_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_lines(select_log_files(lines_table(spark, folder), LOG_ROOT, ALL_DAYS))
    good = valid(parsed.select("path", "byte_pos", "data", "reason"))
    return audits.payload_field_counts(good)


def duplicate_line_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_lines(scan_log_files(lines_table(spark, folder), LOG_ROOT, ALL_DAYS))


def _judged_lines(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_lines(select_log_files(lines_table(spark, folder), LOG_ROOT, ALL_DAYS))
    return distinct_lines(parsed.select("path", "byte_pos", "day", "line", "reason"))


def reject_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.reject_summary(_judged_lines(spark, folder))


def ingest_log_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the whole log tree; the stored event log, read back."""
    out = ingest(lines_table(spark, folder), LOG_ROOT, ALL_DAYS, job_dir(spark, "ingest"))
    return read_event_log(spark, out)


def quarantine_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the whole log tree; the stored quarantine of rejected lines, read back."""
    out = ingest(lines_table(spark, folder), LOG_ROOT, ALL_DAYS, job_dir(spark, "ingest"))
    return read_rejects(spark, out)


def merge_by_row_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then collapse events sharing a row key, the last write winning per field."""
    out = ingest(lines_table(spark, folder), LOG_ROOT, ALL_DAYS, job_dir(spark, "ingest"))
    events = read_event_log(spark, out, lineage=True)
    return dedup.merge_by_row_key(events, ["written_at", "path", "byte_pos"])


def approx_daily_uv_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_uv(events_job(spark, folder))


def approx_app_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_app_reach(events_job(spark, folder))


def _seeks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_seeks")


def pending_log_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.pending_log_bytes(lines_table(spark, folder), _seeks(spark, folder), LOG_ROOT, ALL_DAYS)


def next_file_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.next_file_offsets(lines_table(spark, folder), _seeks(spark, folder), LOG_ROOT, ALL_DAYS)


def resume_log_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest only the bytes not yet read, then save the offsets the pass reached."""
    lines, seeks = lines_table(spark, folder), _seeks(spark, folder)
    out = job_dir(spark, "resume")
    ingest(offsets.unread_lines(lines, seeks, LOG_ROOT, ALL_DAYS), LOG_ROOT, ALL_DAYS, f"{out}/log")
    offsets.next_file_offsets(lines, seeks, LOG_ROOT, ALL_DAYS).write.mode("overwrite").parquet(f"{out}/file_seeks")
    return read_event_log(spark, f"{out}/log")
