"""Estimated unique visitors for dashboards: fixed-size sketches instead of exact sets.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group, merged across
partitions, so memory per group stays constant however many users it has.
Hashing ``struct(uid)`` counts all NULL users as one visitor, as the exact
counts do.  Results are deterministic for the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the sketches: about 2%, so nearly all groups
# fall within 10% and every group within 15%.
SKETCH_RSD = 0.02


def approx_daily_uv(log: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Exact page views and estimated unique visitors per app and day."""
    return log.groupBy("aid", "date").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct(F.struct("uid"), rsd).cast("double").alias("uv_est"))


def approx_app_reach(log: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Events and estimated distinct users of each app over the whole span."""
    return log.groupBy("aid").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct(F.struct("uid"), rsd).cast("double").alias("users_est"))
