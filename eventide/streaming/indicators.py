"""The compute job as a stream: each micro-batch of event-log records is one compute batch.

Each micro-batch is projected to typed events and handed to the batch compute
step under its micro-batch id, so users, page views, new visitors and retention
are recorded exactly as a batch run over the same rows would record them, and
a replayed epoch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.events import to_log_events
from eventide.plans.compute import ReportStore, pv_uv_report, retention_report, run_batch, users_as_of


class IndicatorStream:
    """``foreachBatch`` function running the indicators over each micro-batch of records.

    ``extra`` indicators run after the built-in ones, as in ``run_batch``.
    """

    def __init__(self, spark: SparkSession, out: str, base_users: DataFrame | None = None, tz: str = "UTC",
                 extra: Sequence[Callable] = ()):
        self.spark, self.tz = spark, tz
        self.store = ReportStore(spark, f"{out.rstrip('/')}/store")
        self.base_users, self.extra = base_users, list(extra)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run_batch(self.store, to_log_events(batch, self.tz), batch_id, self.base_users, extra=self.extra)

    def daily_report(self, stored: DataFrame) -> DataFrame:
        """The stored page-view report plus every micro-batch's deltas."""
        return pv_uv_report(self.store, stored)

    def retention_report(self, stored: DataFrame) -> DataFrame:
        """The stored retention report plus every micro-batch's deltas."""
        return retention_report(self.store, stored)

    def users(self) -> DataFrame:
        """The user table after the last micro-batch."""
        return users_as_of(self.store, self.base_users)
