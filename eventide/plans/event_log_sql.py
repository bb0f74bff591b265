"""Reference SQL (DuckDB dialect) stating what the event-log jobs return."""

RECORDS = r"""
  latest AS (
    SELECT row_key, field, arg_max(value, (version_ts, value)) AS value
    FROM event_cells GROUP BY row_key, field
  ),
  rec AS (
    SELECT row_key,
      epoch_ms(strptime(split_part(row_key, '|', 2), '%Y%m%d%H%M%S%g')) AS log_time_ms,
      coalesce(map_from_entries(list(struct_pack(k := field, v := value)) FILTER (WHERE value <> '')),
               MAP {}) AS data
    FROM latest GROUP BY row_key
  )"""

TYPED = RECORDS + r""",
  C AS (
    SELECT row_key, log_time_ms,
      CASE WHEN regexp_full_match(data['time'], '-?[0-9]+') THEN TRY_CAST(data['time'] AS BIGINT)
           ELSE log_time_ms END AS time_ms,
      data['type'] AS type, data['aid'] AS aid, data['uid'] AS uid, data['tid'] AS tid, data['ip'] AS ip
    FROM rec
  ),
  CD AS (SELECT row_key, log_time_ms, coalesce(time_ms, log_time_ms) AS time_ms,
                CAST(make_timestamp(coalesce(time_ms, log_time_ms) * 1000) AS DATE) AS date,
                type, aid, uid, tid, ip FROM C)"""

CELLS_TO_RECORD = "WITH" + RECORDS + "\nSELECT row_key, log_time_ms, data FROM rec"

TO_LOG_EVENTS = "WITH" + TYPED + "\nSELECT * FROM CD"

SCAN_TIME_RANGE = "WITH" + TYPED + """
SELECT * FROM CD WHERE log_time_ms >= 1760918400000 AND log_time_ms < 1761523200000"""

_BUCKETS = "regexp_full_match(split_part(row_key, '|', 1), '[0-3][0-9a-f]')"

SCAN_KEY_BUCKETS = "WITH" + RECORDS + f"""
SELECT row_key, log_time_ms, data FROM rec WHERE {_BUCKETS}"""

BUCKETED_RANGE_SCAN = "WITH" + TYPED + f"""
SELECT * FROM CD WHERE {_BUCKETS} AND log_time_ms >= 1760918400000 AND log_time_ms < 1761523200000"""

SETTLED_EVENTS = "WITH" + TYPED + """,
  marks AS (
    SELECT max(epoch_ms(offset_time)) FILTER (WHERE offset_name = 'indicator') AS last,
           max(epoch_ms(offset_time)) FILTER (WHERE offset_name = 'ingest') - 180000 AS upper
    FROM job_offsets)
SELECT CD.* FROM CD, marks
WHERE marks.upper - marks.last >= 60000 AND log_time_ms >= marks.last AND log_time_ms < marks.upper"""

ROW_KEY_CONFLICTS = r"""
WITH per_field AS (
  SELECT row_key, field, count(DISTINCT value) AS n FROM event_cells GROUP BY row_key, field
), keys AS (
  SELECT row_key, list_sort(list(field) FILTER (WHERE n >= 2)) AS fields FROM per_field GROUP BY row_key
)
SELECT k.row_key, k.fields, v.versions
FROM keys k JOIN (SELECT row_key, count(DISTINCT version_ts) AS versions FROM event_cells GROUP BY row_key) v
  USING (row_key)
WHERE len(k.fields) > 0"""

EVENT_LOG_DAILY_PV_UV = "WITH" + TYPED + """
SELECT aid, date, CAST(sum(n) AS BIGINT) AS pv, count(*) AS uv
FROM (SELECT aid, date, uid, count(*) AS n FROM CD GROUP BY aid, date, uid) v
GROUP BY aid, date"""

EVENT_LOG_RETENTION = "WITH" + TYPED + r""",
  stored AS (
    SELECT uid, aid, tid,
      epoch_ms(COALESCE(TRY_STRPTIME(reg_time, '%Y-%m-%dT%H:%M:%S.%g'), TRY_STRPTIME(reg_time, '%Y-%m-%dT%H:%M:%S'),
                        TRY_STRPTIME(reg_time, '%Y-%m-%dT%H:%M'))) AS t, 0 AS src
    FROM known_users
  ),
  regs AS (SELECT uid, aid, tid, time_ms AS t, 1 AS src FROM CD WHERE type = 'register' AND uid IS NOT NULL),
  U AS (
    SELECT uid, CAST(make_timestamp(max(t) * 1000) AS DATE) AS reg_date
    FROM (SELECT * FROM stored UNION ALL SELECT * FROM regs) GROUP BY uid
  ),
  K AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY date, uid ORDER BY time_ms, aid NULLS LAST) AS rn
      FROM CD WHERE uid IS NOT NULL) t
    WHERE rn = 1)
SELECT K.aid, K.date,
  count(*) FILTER (WHERE K.date = U.reg_date + 3) AS come3,
  count(*) FILTER (WHERE K.date = U.reg_date + 5) AS come5,
  count(*) FILTER (WHERE K.date = U.reg_date + 7) AS come7
FROM K LEFT JOIN U ON K.uid = U.uid
GROUP BY K.aid, K.date"""

RECORD_TO_CELLS = """
SELECT uid, 'uid' AS field, uid AS value FROM known_users
UNION ALL SELECT uid, 'aid', aid FROM known_users WHERE aid IS NOT NULL
UNION ALL SELECT uid, 'tid', tid FROM known_users WHERE tid IS NOT NULL
UNION ALL SELECT uid, 'reg_time', reg_time FROM known_users WHERE reg_time IS NOT NULL"""
