"""First, empty and repeated runs, and lines that only look like one JSON object.

All lines and marks here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from eventide.operators.ingest import ingest, read_event_log, read_rejects
from eventide.operators.parse import parse_lines
from eventide.plans import log_jobs
from eventide.session import job_dir
from eventide.sources.log_lines import folder_day
from eventide.streaming.store import BatchStore

GOOD = '{"time": 1728000000000, "data": {"uid": "0123456789", "type": "view"}}'


def delivered(spark, rows):
    schema = "path string, byte_pos long, line string, terminated boolean, written_at timestamp"
    return spark.createDataFrame([(p, b, text, True, dt.datetime(2024, 10, 4)) for p, b, text in rows], schema)


def test_only_one_json_object_is_a_line(spark):
    bad = [GOOD + " xyz", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), '{"time": NaN, "data": {}}', "[1]", GOOD[:-1]]
    table = spark.createDataFrame([(i, text) for i, text in enumerate([GOOD, " " + GOOD + "\r", *bad])], "i int, line string")
    reasons = [r.reason for r in parse_lines(table).orderBy("i").collect()]
    assert reasons == [None, None] + ["json"] * len(bad)
    typed = spark.createDataFrame([(GOOD.replace("1728000000000", '"5"'),), ('{"time": 5, "data": [1]}',)], "line string")
    assert [r.reason for r in parse_lines(typed).collect()] == ["time", "data"]


def test_old_day_folders_and_logs_of_one_kind(spark):
    lines = delivered(spark, [("/srv/applogs/2024-10-04/h/a.log", 0, GOOD)])
    assert log_jobs.log_events(lines).count() == 1
    out = job_dir(spark, "one-kind")
    ingest(lines, log_jobs.LOG_ROOT, log_jobs.ALL_DAYS, out)
    assert read_event_log(spark, out).count() == 1 and read_rejects(spark, out).count() == 0
    ingest(lines.limit(0), log_jobs.LOG_ROOT, log_jobs.ALL_DAYS, out)
    assert read_event_log(spark, out).count() == 0


def test_a_repeated_batch_leaves_nothing_old(spark):
    store = BatchStore(spark, job_dir(spark, "store"), {"seen": "date date, uid string"}, by_date=["seen"])
    rows = spark.createDataFrame([(dt.date(2024, 10, 4), "a"), (dt.date(2024, 10, 5), "b")], "date date, uid string")
    store.write("seen", rows, 1)
    store.write("seen", rows, 2)
    store.write("seen", rows.where("uid = 'a'"), 2)
    assert sorted(r.uid for r in store.read("seen").collect()) == ["a", "a", "b"]
    store.write("seen", rows.limit(0), 1)
    assert [r.uid for r in store.read("seen").collect()] == ["a"]


def test_payload_time_is_a_json_integer_and_lines_are_one_object(spark):
    def line(payload, end=""):
        return '{"time":1,"data":{"uid":"user0001"%s}}%s' % (payload, end)

    cases = [
        (line(',"time":5'), None, 5), (line(',"time":"5"'), None, None), (line(',"time":5,"x":"5"'), None, 5),
        (line(',"time":"\\u0035"'), None, None), (line(',"time":5.0'), None, None), (line(',"x":{"time":5}'), None, None),
        (line(',"time":5,"x":"}"'), None, 5), (line("", "}"), "json", None), (line("", ' {"a":{}}'), "json", None),
        (line(',"x":"}"', " x"), "json", None), (line(""), None, None),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(cases)], "i int, line string")
    got = parse_lines(table).orderBy("i").collect()
    assert [(r.reason, r.payload_time_ms) for r in got] == [tuple(expected) for _, *expected in cases]


def test_day_folders_are_written_in_full(spark):
    names = ["2025-01-31", "2025-02-30", "2025-01-1 ", "2025-01-1T", "2025-1-001", "2025/01/01"]
    table = spark.createDataFrame([(f"/logs/{name}/a.log",) for name in names], "path string")
    days = [r[0] for r in table.select(folder_day(table.path, "/logs").cast("string")).collect()]
    assert days == ["2025-01-31", None, None, None, None, None]
