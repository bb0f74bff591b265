"""An indicator with its own report table, over events made up for the test."""

import datetime as dt

import pytest

from eventide.plans import compute_jobs, event_log_jobs
from eventide.plans.compute import ReportStore, run_batch
from eventide.session import job_dir
from tests.conftest import spark_rows

DAY = dt.date(2024, 10, 4)


def batch(spark, *rows):
    schema = "log_time_ms long, time_ms long, date date, type string, aid string, uid string, tid string, ip string"
    return spark.createDataFrame([(ms, ms, DAY, kind, aid, None, None, None) for ms, kind, aid in rows], schema)


def test_a_replayed_batch_replaces_its_part_of_the_report(spark):
    store, watch = ReportStore(spark, job_dir(spark, "own")), compute_jobs.ERROR_WATCH
    assert watch.report(store).count() == 0
    run_batch(store, batch(spark, (9, "error", None), (5, "error", "1"), (6, "view", "1")), 1, run=("pv_uv",), extra=[watch])
    second = batch(spark, (7, "error", None), (8, "ERROR", "1"))
    for _ in range(2):
        run_batch(store, second, 2, run=("pv_uv",), extra=[watch])
    assert set(map(tuple, watch.report(store).collect())) == {(None, DAY, 2, 7), ("1", DAY, 1, 5)}
    run_batch(store, batch(spark, (8, "view", "1")), 2, run=("pv_uv",), extra=[watch])
    assert set(map(tuple, watch.report(store).collect())) == {(None, DAY, 1, 9), ("1", DAY, 1, 5)}
    with pytest.raises(ValueError):
        store.declare("error_watch", "n int")


def test_errors_of_the_whole_log(spark, small):
    log = event_log_jobs.typed_log(spark, small)
    got = compute_jobs.error_watch_job(spark, small, run=()).select("aid", "date", "errors")
    assert spark_rows(got) == spark_rows(log.where("type = 'error'").groupBy("aid", "date").count())
