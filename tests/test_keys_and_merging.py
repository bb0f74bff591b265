"""Row keys, merging by row key and estimated visitors on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.keys import bucket_of, row_key, row_key_time_ms
from eventide.operators.approx import approx_daily_uv
from eventide.operators.dedup import latest_so_far, merge_by_row_key


def test_row_keys_hold_bucket_time_and_user(spark):
    rows = [("a3f09c77d1", 1_760_918_400_007), ("Äß345678", -1), ("c0ffee5eed0b07a1", 0)]
    keyed = spark.createDataFrame(rows, "uid string, ms long").withColumn("key", row_key("uid", "ms"))
    got = [tuple(r) for r in keyed.select("key", bucket_of("key"), row_key_time_ms("key")).collect()]
    assert got == [("a3|20251020000000007|f09c77", "a3", 1_760_918_400_007),
                   ("Äß|19691231235959999|345678", "Äß", -1),
                   ("c0|19700101000000000|ffee5e", "c0", 0)]


def test_events_with_one_row_key_merge_field_by_field(spark):
    day = dt.date(2025, 10, 20)
    rows = [("k1", 5, {"type": "view", "tid": "x"}, day, 1), ("k1", 5, {"type": "click", "aid": "7"}, day, 2),
            ("k2", 6, {}, day, 1), ("k3", 7, {"type": "view"}, day, 9)]
    events = spark.createDataFrame(rows, "row_key string, log_time_ms long, data map<string,string>, log_date date, written int")
    merged = merge_by_row_key(events, ["written"])
    assert merged.columns == ["row_key", "log_time_ms", "data", "log_date"]
    assert {r.row_key: (r.log_time_ms, r.data) for r in merged.collect()} == {
        "k1": (5, {"type": "click", "tid": "x", "aid": "7"}), "k2": (6, {}), "k3": (7, {"type": "view"})}


def test_estimated_visitors_lie_near_the_exact_ones(spark):
    events = spark.range(60_000).select(F.lit("1").alias("aid"), F.lit(dt.date(2025, 10, 20)).alias("date"),
                                        (F.col("id") % 20_000).cast("string").alias("uid"))
    row = approx_daily_uv(events).first()
    assert row.pv == 60_000 and abs(row.uv_est - 20_000) < 0.05 * 20_000


def test_greatest_value_so_far_crosses_time_chunks(spark):
    # One busy key over several minutes, ties in time, a null key.
    rows = [("a", 0, 1, None), ("a", 0, 2, 5), ("a", 59_999, 3, 4), ("a", 60_000, 4, None), ("a", 200_000, 5, 9),
            ("a", 200_000, 6, None), ("b", 60_000, 7, None), (None, 1, 8, 3)]
    df = spark.createDataFrame(rows, "k string, t long, n int, v long")
    got = {r.n: r.top for r in latest_so_far(df, ["k"], ["t", "n"], "v", "t", "top").collect()}
    assert got == {1: None, 2: 5, 3: 5, 4: 5, 5: 9, 6: 9, 7: None, 8: None}
