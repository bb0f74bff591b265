"""Reference SQL (DuckDB dialect) stating what the log-line jobs return.

Each constant is one query over the stored tables registered as views under
their names.  Tests run them in DuckDB and compare with the Spark jobs.
"""

# Lines of .log files in day folders from 2025-10-01 (the whole tree), judged.
JUDGED_LOG_LINES = r"""
  judged AS (
    SELECT path, byte_pos, line, day, c,
      CASE
        WHEN c = '' THEN 'blank'
        WHEN NOT coalesce(json_valid(c), false) OR json_type(c) <> 'OBJECT' THEN 'json'
        WHEN coalesce(json_type(c, '$.time'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'time'
        WHEN coalesce(json_type(c, '$.data'), '') <> 'OBJECT' THEN 'data'
        WHEN json_extract_string(c, '$.data.uid') IS NULL
             OR length(json_extract_string(c, '$.data.uid')) < 8 THEN 'uid'
      END AS reason
    FROM (
      SELECT DISTINCT path, byte_pos, line,
             CAST(regexp_extract(path, '^/srv/applogs/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day,
             trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS c
      FROM log_lines
      WHERE terminated AND path LIKE '/srv/applogs/%' AND path LIKE '%.log'
        AND regexp_full_match(path, '^/srv/applogs/[0-9]{4}-[0-9]{2}-[0-9]{2}/.*')
    ) s
    WHERE day >= DATE '2025-09-30'
  )"""

LOG_EVENTS = JUDGED_LOG_LINES + r""",
  L AS (
    SELECT path, byte_pos,
      CAST(json_extract(c, '$.time') AS BIGINT) AS log_time_ms,
      CASE WHEN json_type(c, '$.data.time') IN ('BIGINT', 'UBIGINT')
           THEN CAST(json_extract(c, '$.data.time') AS BIGINT)
           ELSE CAST(json_extract(c, '$.time') AS BIGINT) END AS time_ms,
      nullif(json_extract_string(c, '$.data.type'), '') AS type,
      nullif(json_extract_string(c, '$.data.aid'), '') AS aid,
      nullif(json_extract_string(c, '$.data.uid'), '') AS uid,
      nullif(json_extract_string(c, '$.data.tid'), '') AS tid,
      nullif(json_extract_string(c, '$.data.ip'), '') AS ip
    FROM judged WHERE reason IS NULL
  ),
  LD AS (
    SELECT *, CAST(make_timestamp(time_ms * 1000) AS DATE) AS date FROM L
  )"""

DAILY_PV = "WITH" + LOG_EVENTS + """
SELECT aid, date, count(*) AS pv FROM LD GROUP BY aid, date"""

DAILY_UV = "WITH" + LOG_EVENTS + """
SELECT aid, date, count(DISTINCT coalesce(uid, chr(0) || 'null')) AS uv FROM LD GROUP BY aid, date"""

DAILY_PV_UV = "WITH" + LOG_EVENTS + """
SELECT aid, date, CAST(sum(n) AS BIGINT) AS pv, count(*) AS uv
FROM (SELECT aid, date, uid, count(*) AS n FROM LD GROUP BY aid, date, uid) v
GROUP BY aid, date"""

SELECT_REGISTRATIONS = "WITH" + LOG_EVENTS + """
SELECT path, byte_pos, aid, uid, tid, time_ms AS reg_time_ms, date AS reg_date
FROM LD WHERE type = 'register'"""

USER_TABLE_LAST = "WITH" + LOG_EVENTS + """,
  R AS (SELECT * FROM LD WHERE type = 'register' AND uid IS NOT NULL)
SELECT uid,
  arg_max(aid, (time_ms, aid)) FILTER (WHERE aid IS NOT NULL) AS aid,
  arg_max(tid, (time_ms, tid)) FILTER (WHERE tid IS NOT NULL) AS tid,
  max(time_ms) AS reg_time_ms,
  CAST(make_timestamp(max(time_ms) * 1000) AS DATE) AS reg_date
FROM R GROUP BY uid"""

USER_TABLE_FIRST = "WITH" + LOG_EVENTS + """,
  R AS (SELECT * FROM LD WHERE type = 'register' AND uid IS NOT NULL)
SELECT uid,
  arg_min(aid, (time_ms, aid)) FILTER (WHERE aid IS NOT NULL) AS aid,
  arg_min(tid, (time_ms, tid)) FILTER (WHERE tid IS NOT NULL) AS tid,
  min(time_ms) AS reg_time_ms,
  CAST(make_timestamp(min(time_ms) * 1000) AS DATE) AS reg_date
FROM R GROUP BY uid"""

_USERS_LAST = """,
  U AS (SELECT uid, max(time_ms) AS reg_time_ms, CAST(make_timestamp(max(time_ms) * 1000) AS DATE) AS reg_date
        FROM LD WHERE type = 'register' AND uid IS NOT NULL GROUP BY uid)"""

_USERS_FIRST = """,
  U AS (SELECT uid, min(time_ms) AS reg_time_ms, CAST(make_timestamp(min(time_ms) * 1000) AS DATE) AS reg_date
        FROM LD WHERE type = 'register' AND uid IS NOT NULL GROUP BY uid)"""

ATTACH_REGISTRATION = "WITH" + LOG_EVENTS + _USERS_LAST + """
SELECT LD.path, LD.byte_pos, LD.uid, LD.date, U.reg_time_ms, U.reg_date
FROM LD LEFT JOIN U ON LD.uid = U.uid"""

_RETENTION = """,
  K AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY date, uid ORDER BY time_ms, aid NULLS LAST) AS rn
      FROM LD WHERE uid IS NOT NULL) t
    WHERE rn = 1)
SELECT K.aid, K.date,
  count(*) FILTER (WHERE K.date = U.reg_date + 3) AS come3,
  count(*) FILTER (WHERE K.date = U.reg_date + 5) AS come5,
  count(*) FILTER (WHERE K.date = U.reg_date + 7) AS come7
FROM K LEFT JOIN U ON K.uid = U.uid
GROUP BY K.aid, K.date"""

DAILY_RETENTION = "WITH" + LOG_EVENTS + _USERS_LAST + _RETENTION
DAILY_RETENTION_FIRST = "WITH" + LOG_EVENTS + _USERS_FIRST + _RETENTION

OCCURRENCE_NUMBER = "WITH" + LOG_EVENTS + """
SELECT path, byte_pos,
  row_number() OVER (PARTITION BY date, aid, uid ORDER BY time_ms, path, byte_pos) AS n
FROM LD"""

OCCURRENCE_NUMBER_CONTINUED = "WITH" + LOG_EVENTS + """,
  E AS (SELECT date, aid, uid, count(*) AS prior_n FROM LD
        WHERE log_time_ms < 1761955200000 GROUP BY date, aid, uid),
  B AS (SELECT * FROM LD WHERE log_time_ms >= 1761955200000)
SELECT B.path, B.byte_pos,
  coalesce(E.prior_n, 0)
    + row_number() OVER (PARTITION BY B.date, B.aid, B.uid ORDER BY B.time_ms, B.path, B.byte_pos) AS n
FROM B LEFT JOIN E ON B.date IS NOT DISTINCT FROM E.date AND B.aid IS NOT DISTINCT FROM E.aid
  AND B.uid IS NOT DISTINCT FROM E.uid"""

FIRST_OCCURRENCE = "WITH" + LOG_EVENTS + """
SELECT date, uid, aid, time_ms, path, byte_pos FROM (
  SELECT *, row_number() OVER (PARTITION BY date, uid ORDER BY time_ms, aid NULLS LAST, path, byte_pos) AS rn
  FROM LD WHERE uid IS NOT NULL) t
WHERE rn = 1"""

UNSEEN_KEYS = "WITH" + LOG_EVENTS + """,
  S AS (SELECT DISTINCT date, aid, uid FROM LD WHERE log_time_ms < 1761955200000),
  B AS (SELECT *, row_number() OVER (PARTITION BY date, aid, uid ORDER BY time_ms, path, byte_pos) AS rn
        FROM LD WHERE log_time_ms >= 1761955200000)
SELECT date, aid, uid, path, byte_pos FROM B
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM S WHERE S.date IS NOT DISTINCT FROM B.date AND S.aid IS NOT DISTINCT FROM B.aid
    AND S.uid IS NOT DISTINCT FROM B.uid)"""

LATE_EVENT_COUNTS = "WITH" + LOG_EVENTS + """
SELECT CAST(make_timestamp(log_time_ms * 1000) AS DATE) AS log_date, date,
  count(*) AS events, count(DISTINCT uid) AS users
FROM LD WHERE CAST(make_timestamp(log_time_ms * 1000) AS DATE) <> date
GROUP BY 1, 2"""

SCAN_LOG_FILES = r"""
SELECT DISTINCT path, byte_pos, line,
  CAST(regexp_extract(path, '^/srv/applogs/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day
FROM log_lines
WHERE terminated AND path LIKE '%.log'
  AND regexp_full_match(path, '^/srv/applogs/[0-9]{4}-[0-9]{2}-[0-9]{2}/.*')
  AND CAST(regexp_extract(path, '^/srv/applogs/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) >= DATE '2025-11-09'"""

REJECT_SUMMARY = "WITH" + JUDGED_LOG_LINES + """
SELECT day, reason, lines, lines / total AS share FROM (
  SELECT day, reason, count(*) AS lines, sum(count(*)) OVER (PARTITION BY day) AS total
  FROM judged GROUP BY day, reason) t
WHERE reason IS NOT NULL"""

QUARANTINE_REJECTS = "WITH" + JUDGED_LOG_LINES + """
SELECT path, byte_pos, line AS value, reason FROM judged WHERE reason IS NOT NULL"""

DUPLICATE_LINE_AUDIT = "WITH" + JUDGED_LOG_LINES + """
SELECT path, c AS content, count(*) AS copies, min(byte_pos) AS first_pos
FROM judged WHERE c <> '' GROUP BY path, c HAVING count(*) >= 2"""

DERIVE_EVENT_TIME = "WITH" + LOG_EVENTS + """
SELECT path, byte_pos, make_timestamp(time_ms * 1000) AS event_ts, date,
  strftime(make_timestamp(time_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS time_text
FROM LD"""

LOG_EVENTS_FROM_LINES = "WITH" + LOG_EVENTS + """
SELECT path, byte_pos, log_time_ms, time_ms, date, type, aid, uid, tid, ip FROM LD"""

_FILE_SIZES = r"""
  files AS (
    SELECT path, md5(path) AS path_md5, max(byte_pos + strlen(line) + 1) AS size
    FROM log_lines
    WHERE terminated AND path LIKE '%.log'
      AND regexp_full_match(path, '^/srv/applogs/[0-9]{4}-[0-9]{2}-[0-9]{2}/.*')
    GROUP BY path
  )"""

PENDING_LOG_BYTES = "WITH" + _FILE_SIZES + """
SELECT path, size, ingested, size - ingested AS pending FROM (
  SELECT f.path, f.size, CASE WHEN s.byte_pos <= f.size THEN s.byte_pos ELSE 0 END AS ingested
  FROM files f LEFT JOIN file_seeks s USING (path_md5)) t"""

NEXT_FILE_OFFSETS = "WITH" + _FILE_SIZES + """
SELECT path_md5, size AS byte_pos FROM files
UNION ALL
SELECT path_md5, byte_pos FROM file_seeks WHERE path_md5 NOT IN (SELECT path_md5 FROM files)"""

PAYLOAD_FIELD_COUNTS = "WITH" + JUDGED_LOG_LINES + r""",
  fields AS (
    SELECT unnest(json_keys(c, '$.data')) AS field, c FROM judged WHERE reason IS NULL
  )
SELECT field,
  count(*) FILTER (WHERE json_type(c -> '$.data' -> ('$."' || field || '"')) <> 'NULL') AS lines,
  count(*) FILTER (WHERE (c -> '$.data' ->> ('$."' || field || '"')) = ''
                   AND json_type(c -> '$.data' -> ('$."' || field || '"')) = 'VARCHAR') AS empty
FROM fields GROUP BY field HAVING lines > 0"""
