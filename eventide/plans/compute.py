"""The compute job: indicators over settled batches of the event log, replay-safe.

Each batch ``N`` writes everything it derives under ``batch_id=N`` of a
report store: the users it changed, the visitor keys ``(date, aid, uid)`` and
active-user keys ``(date, uid)`` it saw first, its report deltas and the mark it
reached.  Writes overwrite only that batch's partition, and a batch reads state
only from earlier batches, so running a batch again (after a crash between
writing and committing, or as a repeated streaming epoch) replaces its output
instead of adding it twice.  A report is the stored table plus the sum of all
batch deltas, and the user table is the stored one merged with the users
changed up to a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import indicators
from eventide.operators.dedup import first_rows, new_keys, nulls_last
from eventide.operators.reports import report_deltas, upsert_add
from eventide.session import run_together
from eventide.streaming.store import BatchStore, batch_dates
from eventide.streaming.users import update_users, users_as_of

VISIT_KEYS = ["date", "aid", "uid"]
DAY_KEYS = ["date", "uid"]

# The indicators a batch can run, in the order they run: the user table first,
# since retention looks users up in it.
ALL_INDICATORS = ("users", "pv_uv", "retention")

# State tables partitioned by report date as well as batch, so that a batch
# reads only the earlier keys of the dates it touches.
_BY_DATE = {"visitors", "active_days"}

_SCHEMAS = {
    "users": indicators.USER_STATE_SCHEMA,
    "visitors": "date date, aid string, uid string",
    "active_days": "date date, uid string, aid string",
    "pv_uv": "aid bigint, report_date date, pv bigint, uv bigint",
    "retention": "aid bigint, report_time timestamp, come3 bigint, come5 bigint, come7 bigint",
    "marks": "offset_name string, offset_ms bigint",
}


class ReportStore(BatchStore):
    """Per-batch state and deltas of the compute job, as Parquet under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMAS, _BY_DATE, {"users": indicators.merge_states})


@dataclass(frozen=True)
class ReportIndicator:
    """An indicator of one's own with its own report table, to pass to ``run_batch`` as ``extra``.

    ``compute`` turns a batch of typed events into rows of ``schema`` (DDL), one for each of
    ``keys``.  The report adds up the ``adds`` columns of all batches and takes the ``sets``
    columns from the latest batch that has the key.  A batch that runs again replaces its rows.
    """

    name: str
    schema: str
    keys: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]
    adds: Sequence[str] = ()
    sets: Sequence[str] = ()

    def __call__(self, store: ReportStore, batch: DataFrame, batch_id: int, dates: list) -> None:
        store.declare(self.name, self.schema)
        store.write(self.name, self.compute(batch), batch_id)

    def report(self, store: ReportStore) -> DataFrame:
        """The report after all batches so far."""
        store.declare(self.name, self.schema)
        return store.read(self.name, keep_batch=True).groupBy(*self.keys).agg(
            *[F.sum(c).alias(c) for c in self.adds], *[F.max_by(c, "batch_id").alias(c) for c in self.sets])


def pv_uv_deltas(store: ReportStore, batch: DataFrame, batch_id: int, dates: list) -> None:
    """Record the batch's page views and the visitors no earlier batch had."""
    seen = store.read("visitors", before=batch_id).where(F.col("date").isin(dates))
    new_visitors = new_keys(batch, seen, VISIT_KEYS)
    store.write("visitors", new_visitors, batch_id)
    new_visitors = store.read("visitors", only=batch_id)
    pv = indicators.daily_pv(batch).withColumn("uv", F.lit(0).cast("long"))
    uv = new_visitors.groupBy("aid", "date").agg(F.count(F.lit(1)).alias("uv")).withColumn("pv", F.lit(0).cast("long"))
    store.write("pv_uv", report_deltas(pv.unionByName(uv), "report_date", ["pv", "uv"]), batch_id)


def new_retention(store: BatchStore, batch: DataFrame, batch_id: int, dates: list,
                  base_users: DataFrame | None) -> DataFrame:
    """Retention of the users whose first event of a day falls in this batch, per app and day.

    Registration dates come from the user table as of this batch, merged only
    for the users being counted.
    """
    order = [F.col("time_ms"), *nulls_last("aid")]
    firsts = first_rows(batch.where(F.col("uid").isNotNull()), DAY_KEYS, order, ["aid", "time_ms"])
    seen_days = store.read("active_days", before=batch_id).where(F.col("date").isin(dates)).select(*DAY_KEYS)
    fresh = firsts.join(seen_days, DAY_KEYS, "left_anti")
    store.write("active_days", fresh, batch_id)
    active = store.read("active_days", only=batch_id)
    users = users_as_of(store, base_users, batch_id, active.select("uid").distinct())
    kept = indicators.attach_registration(active, users)
    return indicators.retention_counts(kept)


def run_batch(store: ReportStore, batch: DataFrame, batch_id: int, base_users: DataFrame | None = None,
              mark_ms: int | None = None, run: tuple[str, ...] = ALL_INDICATORS,
              extra: Sequence[Callable[[ReportStore, DataFrame, int, list], None]] = ()) -> None:
    """Run the indicators ``run`` over one batch of typed events and record their results.

    Order: the user table, then retention of each user's first event of the day, and
    beside them page views and new visitors; then each ``extra`` indicator, then the mark.  An extra indicator is a function of the store,
    the (persisted) batch, its id and its report dates, such as a ``ReportIndicator``;
    to stay replay-safe it writes under the batch id and reads only earlier batches.
    """
    unknown = set(run) - set(ALL_INDICATORS)
    if unknown:
        raise ValueError(f"unknown indicators: {sorted(unknown)}")
    batch = batch.select("log_time_ms", "time_ms", "date", "type", "aid", "uid", "tid", "ip").persist()
    try:
        dates = batch_dates(batch)

        def page_views() -> None:
            if "pv_uv" in run:
                pv_uv_deltas(store, batch, batch_id, dates)

        def users_and_retention() -> None:
            if "users" in run or "retention" in run:
                update_users(store, indicators.select_registrations(batch), batch_id, base_users)
            if "retention" in run:
                retention = new_retention(store, batch, batch_id, dates, base_users)
                store.write("retention", report_deltas(retention, "report_time", ["come3", "come5", "come7"],
                                                       as_time="midnight"), batch_id)

        run_together(page_views, users_and_retention)
        for indicator in extra:
            indicator(store, batch, batch_id, dates)

        if mark_ms is not None:
            mark = store.spark.createDataFrame([("indicator", mark_ms)], "offset_name string, offset_ms bigint")
            store.write("marks", mark, batch_id)
    finally:
        batch.unpersist()


def stored_daily_report(report: DataFrame) -> DataFrame:
    """A stored page-view report with long counters."""
    return report.select("id", "aid", F.col("pv").cast("long"), F.col("uv").cast("long"), "report_date")


def stored_retention_report(report: DataFrame) -> DataFrame:
    """A stored retention report with long counters."""
    return report.select("id", "aid", *[F.col(c).cast("long") for c in ("come3", "come5", "come7")],
                         "report_time")


def pv_uv_report(store: ReportStore, base: DataFrame) -> DataFrame:
    """The stored page-view report plus every batch's deltas."""
    deltas = store.read("pv_uv").groupBy("aid", "report_date") \
        .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))
    return upsert_add(stored_daily_report(base), deltas, ["aid", "report_date"], ["pv", "uv"])


def retention_report(store: ReportStore, base: DataFrame) -> DataFrame:
    """The stored retention report plus every batch's deltas."""
    counters = ["come3", "come5", "come7"]
    deltas = store.read("retention").groupBy("aid", "report_time").agg(*[F.sum(c).alias(c) for c in counters])
    return upsert_add(stored_retention_report(base), deltas, ["aid", "report_time"], counters)


def last_mark(store: ReportStore) -> int | None:
    """The indicator mark of the latest batch, if any batch recorded one."""
    rows = store.read("marks", keep_batch=True).orderBy(F.col("batch_id").desc()).limit(1).collect()
    return rows[0]["offset_ms"] if rows else None
