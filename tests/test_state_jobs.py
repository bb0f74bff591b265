"""Jobs with state against their reference SQL, and what their stores promise on made-up rows."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from eventide.operators.lag import report_lag
from eventide.plans import state_jobs, state_sql
from eventide.plans.event_log_jobs import key_range_scan_job
from eventide.session import job_dir, run_together
from eventide.streaming.merged_log import MergedEventLog
from eventide.streaming.store import BatchStore
from eventide.streaming.visitor_sets import VisitorSets, calendar_spans
from tests.conftest import assert_same

CASES = [
    (state_jobs.registration_as_of_job, state_sql.REGISTRATION_AS_OF),
    (state_jobs.live_pv_uv_lag_job, state_sql.LIVE_PV_UV_LAG),
    (key_range_scan_job, state_sql.KEY_RANGE_SCAN),
    (state_jobs.merge_late_events_job, state_sql.MERGE_LATE_EVENTS),
    (state_jobs.visitor_bitmaps_job, state_sql.VISITOR_BITMAPS),
    (state_jobs.report_as_of_batch_job, state_sql.REPORT_AS_OF_BATCH),
    (state_jobs.state_compaction_job, state_sql.STATE_COMPACTION),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


def test_folding_keeps_reads_and_lets_the_latest_batch_run_again(spark):
    path = job_dir(spark, "store")
    store = BatchStore(spark, path, {"sums": "k string, n bigint"},
                       folds={"sums": lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))})
    row = lambda n: spark.createDataFrame([("a", n)], "k string, n long")
    total = lambda s, **span: s.read("sums", **span).agg(F.sum("n")).first()[0]
    for batch_id in range(6):
        store.write("sums", row(10 ** batch_id), batch_id)
        if batch_id in (2, 5):
            store.fold(batch_id)
            store.fold(batch_id)
    assert total(store) == 111_111 and store.read("sums").count() == 1
    # The latest batch reads what it read the first time, also after a restart.
    again = BatchStore(spark, path, store.schemas, folds=store.folds)
    assert total(again, before=5) == 11_111 and again.last_batch("sums") == 5
    again.write("sums", row(100_000), 5)
    again.write("sums", row(1_000_000), 6)
    assert total(again) == 1_111_111 and total(again, before=6) == 111_111


def test_merging_rewrites_only_the_days_it_touches(spark):
    at = lambda day: dt.datetime(2025, 10, day, 12, tzinfo=dt.timezone.utc)
    cells = lambda rows: spark.createDataFrame(rows, "row_key string, field string, value string, version_ts timestamp")
    first, second = "aa|20251001080000000|bbbbbb", "aa|20251002080000000|bbbbbb"
    log = MergedEventLog(spark, job_dir(spark, "merged-log"))
    log.merge(cells([(first, "type", "view", at(2)), (first, "tid", "x", at(2)), (second, "type", "view", at(2))]), dt.date(2025, 10, 2))
    untouched = log.read().where(F.col("row_key") == second).inputFiles()
    late = cells([(first, "tid", "", at(3)), (first, "aid", "7", at(3))])
    for _ in range(2):
        log.merge(late, dt.date(2025, 10, 3))
        got = {r.row_key: (r.data, r.rewritten_on.day) for r in log.read().collect()}
        assert got == {first: ({"type": "view", "aid": "7"}, 3), second: ({"type": "view"}, 2)}
    assert set(untouched) & set(log.read().where(F.col("row_key") == second).inputFiles())


def test_late_cells_do_not_rewrite_a_large_day(spark):
    at = lambda day: dt.datetime(2025, 10, day, 12, tzinfo=dt.timezone.utc)
    cells = lambda rows: spark.createDataFrame(rows, "row_key string, field string, value string, version_ts timestamp")
    keys = [f"aa|202510010800{n:05d}|bbbbbb" for n in range(0, 60)]
    log = MergedEventLog(spark, job_dir(spark, "merged-log"))
    log.merge(cells([(key, "type", "view", at(1)) for key in keys]), dt.date(2025, 10, 1))
    for day in range(2, 8):
        log.merge(cells([(keys[day], "tid", str(day), at(day)), (keys[0], "tid", str(day), at(day))]), dt.date(2025, 10, day))
        rows = spark.read.parquet(log.path).where(F.col("rewritten_on") == dt.date(2025, 10, day)).count()
        assert rows < 20
    got = {r.row_key: r.data for r in log.read().where("day(rewritten_on) = 7").collect()}
    assert got == {key: {"type": "view"} | ({"tid": "7"} if n == 0 else {"tid": str(n)} if 2 <= n < 8 else {})
                   for n, key in enumerate(keys)}


def test_visitor_numbers_last_and_spans_count_users_once(spark):
    sets = VisitorSets(spark, job_dir(spark, "sets"))
    visits = lambda rows: spark.createDataFrame(rows, "aid string, uid string, d string").select("aid", "uid", F.to_date("d").alias("date"))
    sets.add(visits([("1", "a", "2025-10-06"), ("1", None, "2025-10-06"), ("1", "a", "2025-10-06")]), 1)
    numbers = {tuple(r) for r in sets.store.read("numbers").collect()}
    sets.add(visits([("1", "a", "2025-10-07"), ("1", "b", "2025-10-07"), (None, "b", "2025-10-07")]), 2)
    after = [tuple(r) for r in sets.store.read("numbers").collect()]
    assert numbers < set(after) and sorted(n for _, n in after) == [0, 1, 2]
    got = {(r.aid, str(r.from_date), str(r.to_date)): r.visitors for r in sets.visitors(calendar_spans()).collect()}
    assert got["1", "2025-10-06", "2025-10-06"] == 2 and got["1", "2025-10-07", "2025-10-07"] == 2
    assert got["1", "2025-10-06", "2025-10-12"] == got["1", "2025-10-01", "2025-10-31"] == 3
    assert got[None, "2025-10-07", "2025-10-07"] == 1


def test_user_numbers_are_never_broadcast(spark, monkeypatch):
    sets, plans, write = VisitorSets(spark, job_dir(spark, "sets")), {}, BatchStore.write
    visits = spark.createDataFrame([("1", "a"), ("1", "b")], "aid string, uid string").withColumn("date", F.to_date(F.lit("2025-10-06")))

    def noted(store, name, rows, batch_id):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        write(store, name, rows, batch_id)

    sets.add(visits, 1)
    monkeypatch.setattr(BatchStore, "write", noted)
    sets.add(visits, 2)
    assert all("SortMergeJoin" in plans[name] and "Broadcast" not in plans[name] for name in ("numbered", "visitors"))


def test_lag_of_idle_batches_and_before_the_first_event(spark):
    at = lambda minute: dt.datetime(2025, 10, 6, 10, minute, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(at(5), 500), (at(5), 400), (at(20), 300), (at(30), 900)], "written_at timestamp, log_time_ms long")
    batches = spark.createDataFrame([(0, at(5), at(5)), (1, at(6), at(7)), (2, at(6), at(40))],
                                    "batch_id long, read_until timestamp, committed_at timestamp")
    got = sorted((r.batch_id, r.reported_ms, r.ingested_ms, r.lag_ms) for r in report_lag(events, batches).collect())
    assert got == [(0, None, None, None), (1, 500, 500, 0), (2, 500, 900, 400)]


def test_steps_that_do_not_need_each_other_run_at_once(spark):
    both, counts = threading.Barrier(2, timeout=20), []

    def step(n: int) -> None:
        both.wait()
        counts.append(spark.range(n).count())

    run_together(lambda: step(3), lambda: step(4))
    assert sorted(counts) == [3, 4]
    with pytest.raises(ZeroDivisionError):
        run_together(lambda: 1 // 0, lambda: None)
