"""Reference SQL (DuckDB dialect) stating what the jobs with state return."""

from eventide.plans.event_log_sql import CELLS_TO_RECORD
from eventide.plans.log_sql import LOG_EVENTS

# Typed events with the time at which their complete line was written.
ARRIVED = LOG_EVENTS + """,
  A AS (SELECT LD.*, w.written_at FROM LD
        JOIN (SELECT path, byte_pos, min(written_at) AS written_at FROM log_lines
              WHERE terminated GROUP BY path, byte_pos) w USING (path, byte_pos))"""

REGISTRATION_AS_OF = "WITH" + ARRIVED + """,
  R AS (SELECT *, max(time_ms) FILTER (WHERE type = 'register' AND uid IS NOT NULL)
                  OVER (PARTITION BY uid ORDER BY written_at, path, byte_pos) AS reg_time_ms FROM A)
SELECT path, byte_pos, uid, date, reg_time_ms, CAST(make_timestamp(reg_time_ms * 1000) AS DATE) AS reg_date FROM R"""

LIVE_PV_UV_LAG = "WITH" + ARRIVED + """,
  B AS (SELECT batch_id, committed_at,
          (SELECT max(log_time_ms) FROM A WHERE written_at < read_until) AS reported_ms,
          (SELECT max(log_time_ms) FROM A WHERE written_at < greatest(read_until, committed_at)) AS ingested_ms
        FROM report_batches)
SELECT *, ingested_ms - reported_ms AS lag_ms FROM B"""

KEY_RANGE_SCAN = """
SELECT split_part(row_key, '|', 1) AS bucket, count(DISTINCT row_key) AS events, min(row_key) AS first_key,
  max(row_key) AS last_key
FROM event_cells
WHERE row_key >= split_part(row_key, '|', 1) || '|20251020000000000'
  AND row_key < split_part(row_key, '|', 1) || '|20251027000000000'
GROUP BY bucket"""

MERGE_LATE_EVENTS = "WITH R AS (" + CELLS_TO_RECORD + """),
  D AS (SELECT *, CAST(make_timestamp(log_time_ms * 1000) AS DATE) AS log_date FROM R),
  W AS (SELECT log_date, CAST(max(version_ts) AS DATE) AS rewritten_on FROM D JOIN event_cells USING (row_key) GROUP BY log_date)
SELECT row_key, log_time_ms, data, D.log_date, rewritten_on FROM D JOIN W ON W.log_date IS NOT DISTINCT FROM D.log_date"""

VISITOR_BITMAPS = "WITH" + LOG_EVENTS + """,
  S AS (
    SELECT aid, uid, date AS from_date, date AS to_date FROM LD
    UNION ALL SELECT aid, uid, CAST(date_trunc('week', date) AS DATE), CAST(date_trunc('week', date) AS DATE) + 6 FROM LD
    UNION ALL SELECT aid, uid, CAST(date_trunc('month', date) AS DATE), last_day(date) FROM LD
  )
SELECT aid, from_date, to_date, count(*) AS visitors FROM (SELECT DISTINCT * FROM S) GROUP BY aid, from_date, to_date"""

# A batch is an envelope day; snapshots follow every seventh batch and the last.
STATE_COMPACTION = "WITH" + LOG_EVENTS + """,
  N AS (SELECT *, dense_rank() OVER (ORDER BY CAST(make_timestamp(log_time_ms * 1000) AS DATE)) AS batch FROM LD),
  S AS (SELECT DISTINCT batch AS batches FROM N WHERE batch % 7 = 0 OR batch = (SELECT max(batch) FROM N)),
  F AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, uid ORDER BY batch, time_ms, aid NULLS LAST) AS rn
                       FROM N WHERE uid IS NOT NULL) WHERE rn = 1),
  K AS (SELECT F.batch, F.aid, F.date, CAST(make_timestamp(max(R.time_ms) * 1000) AS DATE) AS reg_date
        FROM F LEFT JOIN N R ON R.uid = F.uid AND R.type = 'register' AND R.batch <= F.batch
        GROUP BY F.batch, F.aid, F.date, F.uid),
  V AS (SELECT batches, aid, date, CAST(sum(n) AS BIGINT) AS pv, count(*) AS uv FROM (
          SELECT batches, aid, date, uid, count(*) AS n FROM N JOIN S ON batch <= batches GROUP BY batches, aid, date, uid)
        GROUP BY batches, aid, date),
  C AS (SELECT batches, aid, date, count(*) FILTER (WHERE date = reg_date + 3) AS come3,
          count(*) FILTER (WHERE date = reg_date + 5) AS come5, count(*) FILTER (WHERE date = reg_date + 7) AS come7
        FROM K JOIN S ON batch <= batches GROUP BY batches, aid, date)
SELECT V.*, coalesce(come3, 0) AS come3, coalesce(come5, 0) AS come5, coalesce(come7, 0) AS come7
FROM V LEFT JOIN C ON C.batches = V.batches AND C.aid IS NOT DISTINCT FROM V.aid AND C.date = V.date"""

REPORT_AS_OF_BATCH = "WITH" + LOG_EVENTS + """,
  N AS (SELECT aid, date, uid, CAST(make_timestamp(log_time_ms * 1000) AS DATE) AS batch FROM LD),
  T AS (SELECT *, lead(batch) OVER (PARTITION BY aid, date ORDER BY batch) AS to_batch
        FROM (SELECT DISTINCT aid, date, batch FROM N)),
  V AS (SELECT T.aid, T.date, T.batch AS from_batch, T.to_batch, N.uid, count(*) AS n
        FROM T JOIN N ON N.aid IS NOT DISTINCT FROM T.aid AND N.date = T.date AND N.batch <= T.batch
        GROUP BY T.aid, T.date, T.batch, T.to_batch, N.uid)
SELECT aid, date, from_batch, to_batch, CAST(sum(n) AS BIGINT) AS pv, count(*) AS uv
FROM V GROUP BY aid, date, from_batch, to_batch"""
