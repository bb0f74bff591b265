"""Jobs that keep state from batch to batch: folded snapshots, merged day folders, visitor sets,
registrations in force and the lag of a live report.

A batch is one UTC day of envelope times, or of write times for the event log, in order.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms_to_date
from eventide.operators import indicators
from eventide.operators.ingest import ingest, read_event_log
from eventide.operators.lag import report_lag
from eventide.operators.parse import parse_lines, typed_events
from eventide.operators.reports import report_versions
from eventide.plans import log_jobs
from eventide.plans.compute import new_retention
from eventide.plans.event_log_jobs import cells_table
from eventide.session import job_dir, run_together, stored, use_utc
from eventide.sources.log_lines import select_log_files, valid
from eventide.streaming.live import FOLD_EVERY, LivePvUv, sum_by, with_registration_so_far
from eventide.streaming.merged_log import MergedEventLog
from eventide.streaming.store import BatchStore, batch_dates
from eventide.streaming.users import update_users
from eventide.streaming.visitor_sets import VisitorSets, calendar_spans
from eventide.tables import read_table

COUNTERS = ["pv", "uv", "come3", "come5", "come7"]


class FoldedReports:
    """Page views, visitors and retention per app and day, kept batch by batch in a store that is folded."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self.pv_uv = path, LivePvUv()
        self.store = BatchStore(
            spark, f"{path}/state",
            {**self.pv_uv.schemas, "users": indicators.USER_STATE_SCHEMA, "active_days": "date date, uid string, aid string",
             "retention": "aid string, date date, come3 bigint, come5 bigint, come7 bigint"},
            {*self.pv_uv.by_date, "active_days"},
            {**self.pv_uv.folds, "users": indicators.merge_states,
             "retention": sum_by(["aid", "date"], "come3", "come5", "come7")})

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Run the indicators over one batch of typed events; running it again changes nothing."""
        events = events.persist()
        try:
            dates = batch_dates(events)

            def users_and_retention() -> None:
                update_users(self.store, indicators.select_registrations(events), batch_id, None)
                self.store.write("retention", new_retention(self.store, events, batch_id, dates, None), batch_id)

            run_together(lambda: self.pv_uv.run(self.store, events, batch_id, dates), users_and_retention)
        finally:
            events.unpersist()

    def report(self) -> DataFrame:
        """``aid, date`` with all counters after the batches so far."""
        tables = [self.store.read(name) for name in ("pv_uv", "retention")]
        rows = tables[0].unionByName(tables[1], allowMissingColumns=True)
        return rows.groupBy("aid", "date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS])

    def fold(self, batch_id: int) -> DataFrame:
        """Fold the state up to ``batch_id``, the latest batch, and return the report read from the snapshot.

        A report that differs from the one before the fold raises ``RuntimeError``.
        """
        before = stored(self.report(), "report-before-fold")
        self.store.fold(batch_id)
        after = stored(self.report(), "report-after-fold")
        if not before.exceptAll(after).unionAll(after.exceptAll(before)).isEmpty():
            raise RuntimeError(f"folding batch {batch_id} changed the report")
        return after


def _events_by_day(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, list]:
    """The typed event log in one folder per envelope day, and its days in order."""
    use_utc(spark)
    ingest(log_jobs.lines_table(spark, folder), log_jobs.LOG_ROOT, log_jobs.ALL_DAYS, f"{out}/log")
    log = read_event_log(spark, f"{out}/log", typed=True)
    return log, sorted(batch_dates(log, "log_date"))


def state_compaction_job(spark: SparkSession, folder: str, fold_every: int = FOLD_EVERY) -> DataFrame:
    """The reports as every snapshot holds them, after each ``fold_every`` days and after the last one."""
    out = job_dir(spark, "state-compaction")
    log, days = _events_by_day(spark, folder, out)
    reports, snapshots = FoldedReports(spark, out), None
    for batch_id, day in enumerate(days, start=1):
        reports.add(log.where(F.col("log_date") == F.lit(day)), batch_id)
        if batch_id % fold_every == 0 or day == days[-1]:
            snapshot = reports.fold(batch_id).select(F.lit(batch_id).cast("long").alias("batches"), "aid", "date", *COUNTERS)
            snapshots = snapshot if snapshots is None else snapshots.unionByName(snapshot)
    if snapshots is None:
        return reports.report().select(F.lit(0).cast("long").alias("batches"), "aid", "date", *COUNTERS)
    return snapshots


def report_as_of_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the page-view and visitor report, so that it can be read as of any earlier day."""
    out, step = job_dir(spark, "report-versions"), LivePvUv()
    log, days = _events_by_day(spark, folder, out)
    store = BatchStore(spark, f"{out}/state", step.schemas, step.by_date)
    for day in days:
        events = log.where(F.col("log_date") == F.lit(day)).persist()
        # A day's number since 1970 is its batch id.
        step.run(store, events, (day - datetime.date(1970, 1, 1)).days, batch_dates(events))
        events.unpersist()
    deltas = store.read("pv_uv", keep_batch=True).withColumn("batch", F.date_from_unix_date(F.col("batch_id").cast("int")))
    return report_versions(deltas, ["aid", "date"], ["pv", "uv"], "batch")


def visitor_bitmaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact visitors of each app per day, calendar week and month, from stored visitor sets alone."""
    out = job_dir(spark, "visitor-bitmaps")
    log, days = _events_by_day(spark, folder, out)
    sets = VisitorSets(spark, f"{out}/sets")
    for batch_id, day in enumerate(days, start=1):
        sets.add(log.where(F.col("log_date") == F.lit(day)), batch_id)
    return sets.visitors(calendar_spans())


def merge_late_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """The event log after the cells of each day of write times were merged into it."""
    out = job_dir(spark, "merge-late-events")
    cells = cells_table(spark, folder).withColumn("batch", F.to_date("version_ts"))
    cells.hint("rebalance", "batch").write.partitionBy("batch").parquet(f"{out}/cells")
    cells, log = spark.read.schema(cells.schema).parquet(f"{out}/cells"), MergedEventLog(spark, f"{out}/log")
    for day in sorted(batch_dates(cells, "batch")):
        log.merge(cells.where(F.col("batch") == F.lit(day)), day)
    return log.read()


def arrived_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events of the good lines with ``written_at``, the time at which each line was complete."""
    parsed = typed_events(parse_lines(select_log_files(log_jobs.lines_table(spark, folder), log_jobs.LOG_ROOT, log_jobs.ALL_DAYS)))
    return valid(parsed.select(*log_jobs.LINE_EVENT_COLUMNS, "written_at", "reason"))


def registration_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each event with the registration of its user that was in force when it arrived."""
    return with_registration_so_far(arrived_events(spark, folder)) \
        .select("path", "byte_pos", "uid", "date", "reg_time_ms", epoch_ms_to_date("reg_time_ms").alias("reg_date"))


def live_pv_uv_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the live report trailed ingest after each of its micro-batches."""
    return report_lag(arrived_events(spark, folder), read_table(spark, folder, "report_batches"))
