"""How far a live report trails ingest, micro-batch by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import stored

# Width of the slots in which arrivals are summed up first.
SLOT_SECONDS = 60


def latest_before(events: DataFrame, moments: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """``moment, latest_ms``: the greatest ``log_time_ms`` of the events written before each moment.

    Events ``written_at, log_time_ms`` are summed up in short slots of time, and only the slots
    are put in order; a moment looks up the slots before its own and the events of its own slot.
    Moments before the first event get NULL.  Repeated events change nothing.
    """
    slot = lambda c: F.floor(F.unix_seconds(c) / slot_seconds)
    tops = events.groupBy(slot("written_at").alias("slot")).agg(F.max("log_time_ms").alias("top"))
    asked = moments.select("moment").where(F.col("moment").isNotNull()).distinct().withColumn("slot", slot("moment"))
    marks = tops.select("slot", "top", F.lit(None).cast("timestamp").alias("moment")) \
        .unionByName(asked.withColumn("top", F.lit(None).cast("long")))
    earlier = Window.orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    before = marks.withColumn("latest_ms", F.max("top").over(earlier)).where(F.col("moment").isNotNull())
    inside = events.withColumn("slot", slot("written_at")).join(asked, "slot") \
        .where(F.col("written_at") < F.col("moment")).select("moment", F.col("log_time_ms").alias("latest_ms"))
    return before.select("moment", "latest_ms").unionByName(inside).groupBy("moment").agg(F.max("latest_ms").alias("latest_ms"))


def report_lag(events: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per micro-batch of ``batch_id, read_until, committed_at``, also for one without new lines.

    ``reported_ms`` is the latest envelope time the report holds after the batch, ``ingested_ms``
    the latest that had arrived by then, and ``lag_ms`` their difference.
    """
    events = stored(events.select("written_at", "log_time_ms"), "arrivals")
    now = F.greatest("read_until", "committed_at")
    moments = batches.select(F.col("read_until").alias("moment")).union(batches.select(now))
    latest = stored(latest_before(events, moments), "latest-before")
    at = lambda name: latest.select(F.col("moment").alias(f"{name}_at"), F.col("latest_ms").alias(name))
    return batches.withColumn("reported_ms_at", F.col("read_until")).withColumn("ingested_ms_at", now) \
        .join(at("reported_ms"), "reported_ms_at", "left").join(at("ingested_ms"), "ingested_ms_at", "left") \
        .select("batch_id", "committed_at", "reported_ms", "ingested_ms",
                (F.col("ingested_ms") - F.col("reported_ms")).alias("lag_ms"))
