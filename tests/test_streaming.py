"""The live pipeline on small made-up deliveries: fragments, re-deliveries, replaced files, replays."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from eventide.streaming.live import FirstOccurrence, LivePipeline, LivePvUv, LiveRetention, OccurrenceNumbers, start_stream
from eventide.streaming.sources import LOG_LINE_SCHEMA, log_line_stream
from tests.conftest import spark_rows

ROOT = "/logs"
DAY_MS = 1_760_918_400_000  # 2025-10-20T00:00:00Z


def _line(minute: int, uid: str, kind: str = "view", aid: str = "1") -> str:
    # Made-up events for the test.
    ms = DAY_MS + minute * 60_000
    return json.dumps({"time": ms, "data": {"time": ms, "type": kind, "aid": aid, "uid": uid}})


def _at(second: int) -> dt.datetime:
    return dt.datetime(2025, 10, 20, 12, 0, second, tzinfo=dt.timezone.utc)


A = f"{ROOT}/2025-10-20/h1/a.log"
LINE0 = _line(1, "userAAAA01", "register")
LINE1 = _line(2, "userBBBB02")
POS1 = len(LINE0.encode()) + 1
NEW0 = _line(3, "userAAAA01")

# Deliveries, one list per micro-batch: (path, byte_pos, line, terminated, written_at).
BATCHES = [
    [(A, 0, LINE0, True, _at(1)), (A, POS1, LINE1[:10], False, _at(2))],
    [(A, POS1, LINE1, True, _at(3)), (A, 0, LINE0, True, _at(1)),
     (f"{ROOT}/2025-10-20/h1/notes.txt", 0, LINE1, True, _at(3)), (A, POS1 + len(LINE1) + 1, "  ", True, _at(4))],
    [(A, 0, NEW0, True, _at(9))],
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, LOG_LINE_SCHEMA)


def _pipeline(spark, steps):
    return LivePipeline(spark, tempfile.mkdtemp(prefix="live-"), ROOT, "2025-10-01", steps)


def test_a_small_batch_writes_one_file_for_each_day(spark):
    pipeline, days = _pipeline(spark, []), 4
    lines = [(f"{ROOT}/2025-10-20/h{n // days}/a.log", n * 200, _line(n % days * 1_440 + n, f"userAAAA{n}"), True, _at(1))
             for n in range(400)]
    pipeline(_frame(spark, lines), 0)
    assert pipeline.event_log().count() == len(lines)
    assert len(pipeline.event_log().inputFiles()) == days


def test_a_batch_of_many_tasks_writes_one_file_for_each_day(spark):
    pipeline, days = _pipeline(spark, []), 4
    lines = [(f"{ROOT}/2025-10-20/h{n // days}/a.log", n * 200, _line(n % days * 1_440 + n, f"userAAAA{n}"), True, _at(1))
             for n in range(400)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        pipeline(_frame(spark, lines + lines[:50]), 0)
    finally:
        spark.conf.set(coalesce, "true")
    assert pipeline.event_log().count() == len(lines)
    assert len(pipeline.event_log().inputFiles()) == days


def test_fragments_redeliveries_and_replaced_files(spark):
    pipeline = _pipeline(spark, [])
    for batch_id, rows in enumerate(BATCHES):
        pipeline(_frame(spark, rows), batch_id)
    events = pipeline.event_log().select(F.col("data")["uid"].alias("uid"), "log_time_ms")
    assert spark_rows(events) == sorted([("userAAAA01", DAY_MS + 60_000), ("userBBBB02", DAY_MS + 120_000),
                                         ("userAAAA01", DAY_MS + 180_000)], key=lambda r: str(r))
    rejects = spark_rows(pipeline.rejects().select("byte_pos", "reason"))
    assert rejects == [(POS1 + len(LINE1) + 1, "blank")]


def test_an_append_and_a_replacement_in_one_batch(spark):
    pipeline = _pipeline(spark, [])
    pipeline(_frame(spark, [(A, 0, LINE0, True, _at(1))]), 0)
    new1 = _line(5, "userCCCC03")
    after = len(NEW0) + 1
    pipeline(_frame(spark, [(A, POS1, LINE1, True, _at(3)), (A, 0, NEW0, True, _at(9)), (A, after, new1, True, _at(9))]), 1)
    pipeline(_frame(spark, [(A, after + len(new1) + 1, _line(6, "userDDDD04"), True, _at(11))]), 2)
    minutes = pipeline.event_log().select(((F.col("log_time_ms") - DAY_MS) / 60_000).cast("int"))
    assert spark_rows(minutes) == [(1,), (2,), (3,), (5,), (6,)]


def test_replaying_a_batch_changes_nothing(spark):
    pv_uv, firsts, numbers = LivePvUv(), FirstOccurrence(), OccurrenceNumbers()
    pipeline = _pipeline(spark, [pv_uv, firsts, numbers])
    for batch_id, rows in enumerate(BATCHES[:2]):
        pipeline(_frame(spark, rows), batch_id)
    before = [spark_rows(step.result(pipeline.store)) for step in (pv_uv, firsts, numbers)]
    before_log = spark_rows(pipeline.event_log().select("row_key"))
    pipeline(_frame(spark, BATCHES[1]), 1)
    after = [spark_rows(step.result(pipeline.store)) for step in (pv_uv, firsts, numbers)]
    assert after == before
    assert spark_rows(pipeline.event_log().select("row_key")) == before_log
    assert before[0] == [("1", "2025-10-20", 2, 2)]


def test_stream_restarts_continue_counts(spark):
    numbers = OccurrenceNumbers()
    work = tempfile.mkdtemp(prefix="live-stream-")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "checkpoint")
    pipeline = LivePipeline(spark, os.path.join(work, "out"), ROOT, "2025-10-01", [numbers])
    minutes = [(10, "userCCCC03"), (11, "userCCCC03"), (12, "userDDDD04"), (13, "userCCCC03")]
    pos = 0
    for i, (minute, uid) in enumerate(minutes):
        text = _line(minute, uid)
        _frame(spark, [(A, pos, text, True, _at(i))]).coalesce(1).write.parquet(os.path.join(landing, f"{i}"))
        pos += len(text.encode()) + 1
        if i in (2, 3):
            query = start_stream(log_line_stream(spark, os.path.join(landing, "*"), files_per_batch=1),
                                 pipeline, checkpoint, available_now=True)
            query.awaitTermination(300)
            assert not query.isActive
    got = spark_rows(numbers.result(pipeline.store).select("n"))
    assert got == [(1,), (1,), (2,), (3,)]


def test_files_emptied_between_and_within_batches(spark):
    pipeline = LivePipeline(spark, tempfile.mkdtemp(prefix="live-"), ROOT, "2025-10-01", fold_every=2)
    # The file is emptied twice; each time it opens with the same line, and at last it is longer than before.
    long = _line(9, "userDDDD04" * 20)
    batches = [[(A, 0, LINE0, True, _at(1)), (A, POS1, LINE1, True, _at(2))],
               [(A, 0, LINE0, True, _at(3)), (A, POS1, LINE1, True, _at(4)), (A, 0, LINE0, True, _at(5)),
                (A, POS1, LINE1[:9], False, _at(6))],
               [(A, 0, LINE0, True, _at(5)), (A, 0, long, True, _at(8)), (A, len(long) + 1, LINE1, True, _at(9))]]
    for batch_id, rows in enumerate(batches):
        pipeline(_frame(spark, rows), batch_id)
    seconds = [r.written_at.second for r in pipeline.event_log(lineage=True).collect()]
    assert sorted(seconds) == [1, 2, 3, 4, 5, 8, 9]


def test_retention_takes_the_latest_registration_that_has_arrived(spark):
    step = LiveRetention()
    pipeline = _pipeline(spark, [step])
    day = 24 * 60

    def lines(first, events):
        return [(f"{ROOT}/2025-10-20/h{i}/a.log", 0, _line(minute, "userAAAA01", kind), True, _at(i))
                for i, (minute, kind) in enumerate(events, start=first)]

    # Registered on day 0 and again on day 2; an older registration, of day 1, arrives late.
    pipeline(_frame(spark, lines(1, [(0, "register"), (2 * day, "register"), (day, "register"), (5 * day, "view")])), 0)
    pipeline(_frame(spark, lines(9, [(7 * day, "view"), (3 * day, "register")])), 1)
    got = {r.date.day - 20: (r.come3, r.come5, r.come7) for r in step.result(pipeline.store).collect()}
    assert got == {0: (0, 0, 0), 1: (0, 0, 0), 2: (0, 0, 0), 3: (0, 0, 0), 5: (1, 0, 0), 7: (0, 1, 0)}


def test_closed_days_leave_the_state(spark):
    step = FirstOccurrence(grace=dt.timedelta(hours=24))
    pipeline = LivePipeline(spark, tempfile.mkdtemp(prefix="live-"), ROOT, "2025-10-01", [step], fold_every=1)
    at = lambda day: dt.datetime(2025, 10, day, 12, tzinfo=dt.timezone.utc)
    path = f"{ROOT}/2025-10-20/h%d/a.log"
    for batch_id, day in enumerate((20, 21, 23)):
        rows = [(path % day, 0, _line((day - 20) * 24 * 60, "userAAAA01"), True, at(day)),
                (path % (day + 50), 0, _line(0, "userLATE01"), True, at(day))]
        pipeline(_frame(spark, rows), batch_id)
    assert {r.date.day for r in pipeline.store.read("seen").collect()} == {23}
    assert spark_rows(step.result(pipeline.store).select(F.dayofmonth("date"), "uid")) == \
        [(20, "userAAAA01"), (20, "userLATE01"), (21, "userAAAA01"), (23, "userAAAA01")]
