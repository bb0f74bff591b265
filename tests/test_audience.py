"""Audience reports compared with plain Python over made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from eventide.operators import audience, indicators
from eventide.plans import audience_jobs, log_jobs
from tests.conftest import spark_rows

HOUR = 3_600_000
START = 1_728_000_000_000
SCHEMA = "time_ms long, date date, type string, aid string, uid string, tid string, amount string"
TYPES = ["view", "click", "purchase", "register", "VIEW", None]


def day_of(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()


@pytest.fixture(scope="module")
def events():
    """Events with ties, repeats, times before 1970 and rows without app or user."""
    rng = random.Random(3)
    rows = []
    for _ in range(1500):
        ms = rng.choice([START, START, START, -HOUR]) + rng.randrange(60 * 24 * 4) * HOUR // 4 * rng.choice([0, 1, 1])
        amount = rng.choice(["2.5", "1", "-1", "x", "", None, "NaN", "1e1"])
        rows.append((ms + rng.choice([0, 0, 1]), rng.choice(TYPES), rng.choice(["7", "007", "x", "7\n", None]),
                     rng.choice(["a", "A", "b", "c", "d", None]), rng.choice(["t", None]), amount))
    rows += rows[:50]
    return [(ms, day_of(ms), *rest) for ms, *rest in rows]


@pytest.fixture(scope="module")
def log(spark, events):
    return spark.createDataFrame(events, SCHEMA).persist()


def test_sessions(log, events):
    times = defaultdict(list)
    for ms, _, _, aid, uid, *_ in events:
        if uid is not None:
            times[aid, uid].append(ms)
    want = []
    for key, all_ms in times.items():
        visits = []
        for ms in sorted(all_ms):
            if visits and ms - visits[-1][-1] <= audience.SESSION_GAP_MS:
                visits[-1].append(ms)
            else:
                visits.append([ms])
        want += [(*key, v[0], v[-1], len(v)) for v in visits]
    assert set(map(tuple, audience.user_sessions(log).collect())) == set(want)


def test_peak_online_users(spark):
    # Made-up visits: some touch midnight, meet in one millisecond or lie before 1970; the last lasts three days.
    rng, day = random.Random(6), audience.DAY_MS
    visits = [(rng.choice(["7", "x", None]), start, start + rng.choice([0, 1, 5, 90_000]))
              for start in (rng.choice([-1, 0, 3]) * day + rng.choice([-2, 0, 1, 5, 6, 59_999, 120_000]) for _ in range(80))]
    visits.append(("7", day - 5, 3 * day + 2))
    online = defaultdict(dict)
    for aid, start, end in visits:
        for date in range(start // day, end // day + 1):
            at = max(start, date * day)
            online[aid, day_of(at)][at] = sum(a == aid and s <= at <= e for a, s, e in visits)
    want = {(*key, max(n.values()), min(t for t in n if n[t] == max(n.values()))) for key, n in online.items()}
    rows = spark.createDataFrame(visits, "aid string, start_ms long, end_ms long")
    got = audience.peak_online_users(rows).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_peaks_have_the_days_of_active_users(log):
    active = {(r.aid, r.date): r.day_users for r in audience.rolling_active_users(log).collect()}
    peaks = {(r.aid, r.date): r.peak_users for r in audience.peak_online_users(audience.user_sessions(log)).collect()}
    assert peaks.keys() >= {key for key, n in active.items() if n} and min(peaks.values()) >= 1


def test_funnel(log, events):
    by_user = defaultdict(list)
    for ms, date, kind, aid, uid, *_ in events:
        if uid is not None:
            by_user[aid, date, uid].append((ms, kind))
    want = defaultdict(lambda: [0, 0, 0])
    for (aid, date, _), rows in by_user.items():
        since = -10**18
        for i, step in enumerate(["view", "click", "purchase"]):
            later = [ms for ms, kind in rows if kind == step and ms >= since]
            if not later:
                break
            since = min(later)
            want[aid, date][i] += 1
    got = {(r.aid, r.date): [r.viewers, r.clickers, r.buyers] for r in audience.purchase_funnel(log).collect()}
    assert got == dict(want) and sum(n[2] for n in want.values()) > 5


def test_active_users(log, events):
    seen = {(aid, date, uid) for _, date, _, aid, uid, *_ in events if uid is not None}
    want = {(aid, date, *[len({u for a, d, u in seen if a == aid and 0 <= (date - d).days < n}) for n in (1, 7, 30)])
            for aid, date, _ in seen}
    assert set(map(tuple, audience.rolling_active_users(log).collect())) == want


def test_retention_rates(spark, log):
    users = indicators.user_table(indicators.select_registrations(log))
    retention = indicators.retention_of_log(log)
    registered = [(r.aid, r.reg_date) for r in users.collect()]
    want = set()
    for r in retention.collect():
        new = [registered.count((r.aid, r.date - dt.timedelta(days=n))) for n in (3, 5, 7)]
        want.add((*r, *new, *[c / n if n else None for c, n in zip(r[2:], new)]))
    assert set(map(tuple, audience.retention_rates(retention, users).collect())) == want


def test_channel_value(log, events):
    users = indicators.user_table(indicators.select_registrations(log))
    value = {"2.5": 2.5, "1": 1.0, "-1": -1.0, "1e1": 10.0}
    want = defaultdict(lambda: [0, 0, 0.0])
    for user in users.collect():
        bought = [value.get(e[6], 0.0) for e in events if e[2] == "purchase" and e[4] == user.uid and e[0] >= user.reg_time_ms]
        row = want[user.tid, user.reg_date]
        want[user.tid, user.reg_date] = [row[0] + 1, row[1] + bool(bought), row[2] + sum(bought)]
    got = audience.channel_value(log.where("type = 'purchase'").select("uid", "time_ms", "amount"), users)
    assert {(r.tid, r.reg_date): [r.users, r.buyers, r.revenue] for r in got.collect()} == dict(want)


def test_report_drift(spark, log, events):
    days = defaultdict(list)
    for _, date, _, aid, uid, *_ in events:
        if aid in ("7", "007"):
            days[7, date].append(uid)
    counts = {key: (len(uids), len(set(uids))) for key, uids in days.items()}
    right, wrong, *missing = sorted(counts)
    report = [(*right, *counts[right]), (*wrong, counts[wrong][0] + 1, None), (9, right[1], 4, 2), (8, right[1], None, 0)]
    got = audience.report_drift(log, spark.createDataFrame(report, "aid long, report_date date, pv int, uv int"))
    want = {(*key, 0, counts[key][0], 0, counts[key][1]) for key in missing}
    want |= {(*wrong, counts[wrong][0] + 1, counts[wrong][0], 0, counts[wrong][1]), (9, right[1], 4, 0, 2, 0)}
    assert set(map(tuple, got.collect())) == want


def test_jobs_agree_with_the_daily_reports(spark, small):
    daily = spark_rows(log_jobs.daily_uv_job(spark, small))
    active = audience_jobs.rolling_active_users_job(spark, small)
    assert spark_rows(active.select("aid", "date", active.day_users.alias("uv"))) == daily
    events = log_jobs.events_job(spark, small).where("uid IS NOT NULL").count()
    assert audience_jobs.user_sessions_job(spark, small).agg({"events": "sum"}).first()[0] == events
    for job in (audience_jobs.purchase_funnel_job, audience_jobs.retention_rates_job, audience_jobs.channel_value_job,
                audience_jobs.report_drift_job):
        assert job(spark, small).count() > 0
