"""Compute-job runs over the stored tables: one settled batch, a catch-up, a replay,
day-by-day incremental reports and the whole batch flow from raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY, epoch_ms_to_date
from eventide.operators import indicators, reports
from eventide.operators.events import scan_time_range, to_log_events
from eventide.operators.ingest import ingest, read_event_log, read_log_events
from eventide.operators.offsets import INDICATOR_MARK, MIN_SPAN_MS, marks_table
from eventide.plans import log_jobs
from eventide.plans.compute import (
    ALL_INDICATORS,
    ReportIndicator,
    ReportStore,
    last_mark,
    pv_uv_report,
    retention_report,
    run_batch,
    stored_daily_report,
    stored_retention_report,
    users_as_of,
)
from eventide.plans.event_log_jobs import cells_in_range, cells_table, next_range
from eventide.session import job_dir, stored, use_utc
from eventide.sources.event_cells import cells_to_record
from eventide.tables import read_table

# Longest range one catch-up step computes.
CATCH_UP_STEP_MS = MS_PER_DAY


def _base_users(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.stored_users(read_table(spark, folder, "known_users"))


def _event_log_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    cells = cells_in_range(cells_table(spark, folder), start, end)
    return scan_time_range(to_log_events(cells_to_record(cells)), start, end)


def _log_by_day(events: DataFrame, path: str) -> DataFrame:
    """Typed events stored in one folder for each envelope day, so that a batch reads only its days."""
    days = events.withColumn("log_date", epoch_ms_to_date("log_time_ms"))
    days.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(path)
    return events.sparkSession.read.schema(days.schema).parquet(path)


def _settled(spark: SparkSession, folder: str) -> tuple[int, int] | None:
    return next_range(spark, folder)


def _finish(spark: SparkSession, folder: str, store: ReportStore, out: str) -> DataFrame:
    """Write the reports, user table and marks the store adds up to, and return the page-view report."""
    report = pv_uv_report(store, read_table(spark, folder, "daily_report"))
    report.write.mode("overwrite").parquet(f"{out}/daily_report")
    retention_report(store, read_table(spark, folder, "retention_report")) \
        .write.mode("overwrite").parquet(f"{out}/retention_report")
    users_as_of(store, _base_users(spark, folder)).write.mode("overwrite").parquet(f"{out}/users")
    mark = last_mark(store)
    offsets = read_table(spark, folder, "job_offsets")
    if mark is not None:
        offsets = marks_table(offsets, INDICATOR_MARK, mark)
    offsets.write.mode("overwrite").parquet(f"{out}/job_offsets")
    return spark.read.parquet(f"{out}/daily_report")


def run_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    """One compute batch over the settled range; the updated page-view report."""
    use_utc(spark)
    out = job_dir(spark, "indicators")
    store = ReportStore(spark, f"{out}/store")
    span = _settled(spark, folder)
    if span is not None:
        batch = _event_log_range(spark, folder, *span)
        run_batch(store, batch, 1, _base_users(spark, folder), mark_ms=span[1])
    return _finish(spark, folder, store, out)


def replay_indicator_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The settled batch run twice under one batch id; the reports equal one run."""
    use_utc(spark)
    out = job_dir(spark, "replay")
    store = ReportStore(spark, f"{out}/store")
    span = _settled(spark, folder)
    if span is not None:
        for _ in range(2):
            batch = _event_log_range(spark, folder, *span)
            run_batch(store, batch, 1, _base_users(spark, folder), mark_ms=span[1])
    return _finish(spark, folder, store, out)


def catch_up_indicators_job(spark: SparkSession, folder: str, step_ms: int = CATCH_UP_STEP_MS) -> DataFrame:
    """Work off the backlog in ranges of at most ``step_ms`` until the settled mark is reached."""
    use_utc(spark)
    out = job_dir(spark, "catch-up")
    store = ReportStore(spark, f"{out}/store")
    span = _settled(spark, folder)
    base = _base_users(spark, folder)
    if span is not None:
        last, upper = span
        log = _log_by_day(_event_log_range(spark, folder, last, upper), f"{out}/log")
        batch_id = 1
        while upper - last >= MIN_SPAN_MS:
            end = min(last + step_ms, upper)
            run_batch(store, scan_time_range(log, last, end, day_col="log_date"), batch_id, base, mark_ms=end)
            last, batch_id = end, batch_id + 1
    return _finish(spark, folder, store, out)


def _day_batches(log: DataFrame) -> list:
    """The envelope days of a stored event log, in order: one compute batch each.

    Only the ``log_date`` partition column is read.
    """
    return [r[0] for r in log.select("log_date").distinct().orderBy("log_date").collect()]


def count_errors(batch: DataFrame) -> DataFrame:
    return batch.where("type = 'error'").groupBy("aid", "date") \
        .agg(F.count(F.lit(1)).alias("errors"), F.max("log_time_ms").alias("last_error_ms"))


# Errors per app and day, with the time the latest batch last saw one.
ERROR_WATCH = ReportIndicator("error_watch", "aid string, date date, errors bigint, last_error_ms bigint",
                              ["aid", "date"], count_errors, adds=["errors"], sets=["last_error_ms"])


def error_watch_job(spark: SparkSession, folder: str, run: tuple[str, ...] = ALL_INDICATORS) -> DataFrame:
    """The error watch run beside the built-in indicators ``run``, one batch per envelope day of the event log."""
    use_utc(spark)
    out = job_dir(spark, "error-watch")
    log = _log_by_day(to_log_events(cells_to_record(cells_table(spark, folder))), f"{out}/log")
    store, base = ReportStore(spark, f"{out}/store"), _base_users(spark, folder)
    for batch_id, day in enumerate(_day_batches(log), start=1):
        run_batch(store, log.where(F.col("log_date") == F.lit(day)), batch_id, base, run=run, extra=[ERROR_WATCH])
    return ERROR_WATCH.report(store)


def _run_by_day(spark: SparkSession, folder: str, name: str, base_users: DataFrame | None,
                run: tuple[str, ...]) -> ReportStore:
    """Ingest the lines once, then run one compute batch per envelope day, in day order.

    Each batch reads only its own day folder of the event log.
    """
    use_utc(spark)
    out = job_dir(spark, name)
    ingest(log_jobs.lines_table(spark, folder), log_jobs.LOG_ROOT, log_jobs.ALL_DAYS, f"{out}/log")
    store = ReportStore(spark, f"{out}/store")
    stored = read_event_log(spark, f"{out}/log", typed=True)
    for batch_id, day in enumerate(_day_batches(stored), start=1):
        run_batch(store, stored.where(F.col("log_date") == F.lit(day)), batch_id, base_users, run=run)
    return store


def incremental_pv_uv_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view report built day batch by day batch, visitors remembered across batches."""
    store = _run_by_day(spark, folder, "incremental-pv-uv", None, ("pv_uv",))
    return pv_uv_report(store, read_table(spark, folder, "daily_report"))


def incremental_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retention report built day batch by day batch, users looked up as of each batch."""
    store = _run_by_day(spark, folder, "incremental-retention", None, ("users", "retention"))
    return retention_report(store, read_table(spark, folder, "retention_report"))


def end_to_end_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to event log, quarantine, user table, retention and page-view reports."""
    use_utc(spark)
    out = job_dir(spark, "end-to-end")
    ingest(log_jobs.lines_table(spark, folder), log_jobs.LOG_ROOT, log_jobs.ALL_DAYS, f"{out}/log")
    log = read_log_events(spark, f"{out}/log")
    store = ReportStore(spark, f"{out}/store")
    run_batch(store, log, 1, _base_users(spark, folder))
    return _finish(spark, folder, store, out)


def _daily_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stored_daily_report(read_table(spark, folder, "daily_report"))


def _pv_uv_deltas(spark: SparkSession, folder: str) -> DataFrame:
    deltas = reports.report_deltas(log_jobs.daily_pv_uv_job(spark, folder), "report_date", ["pv", "uv"])
    return stored(deltas, "deltas")


def upsert_set_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.upsert_set(_daily_report(spark, folder), _pv_uv_deltas(spark, folder),
                              ["aid", "report_date"], ["pv", "uv"])


def upsert_add_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.upsert_add(_daily_report(spark, folder), _pv_uv_deltas(spark, folder),
                              ["aid", "report_date"], ["pv", "uv"])


def merge_retention_report_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    current = stored_retention_report(read_table(spark, folder, "retention_report"))
    counters = ["come3", "come5", "come7"]
    deltas = reports.report_deltas(log_jobs.daily_retention_job(spark, folder), "report_time", counters,
                                   as_time="midnight")
    return reports.upsert_add(current, stored(deltas, "deltas"), ["aid", "report_time"], counters)


def merge_user_table_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    regs = indicators.select_registrations(log_jobs.events_job(spark, folder))
    return indicators.merge_user_table(_base_users(spark, folder), regs)


# Days a backfill recomputes, inclusive.
BACKFILL_FIRST, BACKFILL_LAST = "2025-10-20", "2025-10-26"


def backfill_report_days_job(spark: SparkSession, folder: str, first: str = BACKFILL_FIRST,
                             last: str = BACKFILL_LAST) -> DataFrame:
    """Recompute the page-view report for ``first..last`` from the logs and replace those days."""
    current = _daily_report(spark, folder)
    day = F.col("report_date")
    in_range = (day >= F.lit(first).cast("date")) & (day <= F.lit(last).cast("date"))
    log = log_jobs.events_job(spark, folder).where(F.col("date").between(F.lit(first).cast("date"),
                                                                          F.lit(last).cast("date")))
    fresh = stored(reports.report_deltas(indicators.daily_pv_uv(log), "report_date", ["pv", "uv"]), "deltas")
    return reports.replace_range(current, fresh, ["aid", "report_date"], in_range, ["pv", "uv"])
