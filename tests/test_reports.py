"""Report upserts and the JDBC report sink on small made-up reports."""

import datetime as dt
import tempfile

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tests.conftest import spark_rows

REPORT = "id long, aid long, pv long, uv long, report_date date"
DELTA = "aid long, report_date date, pv long, uv long"
DAY = dt.date(2025, 10, 20)

# Made-up stored report: app 1 on two days, one counter NULL.
STORED = [(1, 1, 10, 4, DAY), (2, 1, None, 2, DAY + dt.timedelta(days=1))]

keys = st.tuples(st.integers(1, 3), st.integers(0, 3))
deltas = st.dictionaries(keys, st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=5)


def _deltas(spark, d):
    rows = [(a, DAY + dt.timedelta(days=k), pv, uv) for (a, k), (pv, uv) in d.items()]
    return spark.createDataFrame(rows, DELTA)


def _counts(df):
    return spark_rows(df.select("aid", "report_date", "pv", "uv"))


def test_extra_indicators_run_with_the_batch(spark):
    from eventide.plans.compute import ReportStore, run_batch

    # Made-up typed events: one app, two users on one day.
    batch = spark.createDataFrame(
        [(1, 1, DAY, "view", "1", "userAAAA01", None, None), (2, 2, DAY, "click", "1", "userBBBB02", None, None)],
        "log_time_ms long, time_ms long, date date, type string, aid string, uid string, tid string, ip string")
    seen = []

    def clicks(store, events, batch_id, dates):
        seen.append((batch_id, events.where(F.col("type") == "click").count(), dates))

    store = ReportStore(spark, tempfile.mkdtemp(prefix="store-"))
    run_batch(store, batch, 4, run=("pv_uv",), extra=[clicks])
    assert seen == [(4, 1, [DAY])]
    assert spark_rows(store.read("pv_uv")) == [(1, "2025-10-20", 2, 2)]
