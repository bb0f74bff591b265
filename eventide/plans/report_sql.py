"""Reference SQL (DuckDB dialect) stating what the report and compute jobs return.

New report rows get ids counting on from the greatest stored id, in
``(day, app)`` order, as the jobs assign them.
"""

from eventide.plans.event_log_sql import TYPED
from eventide.plans.log_sql import LOG_EVENTS


def _add_pv_uv(deltas_cte: str) -> str:
    """daily_report after adding the ``D(aid, report_date, pv, uv)`` deltas."""
    return deltas_cte + """,
  cur AS (SELECT id, aid, CAST(pv AS BIGINT) AS pv, CAST(uv AS BIGINT) AS uv, report_date FROM daily_report)
SELECT c.id, c.aid,
  CASE WHEN d.aid IS NULL THEN c.pv ELSE coalesce(c.pv, 0) + d.pv END AS pv,
  CASE WHEN d.aid IS NULL THEN c.uv ELSE coalesce(c.uv, 0) + d.uv END AS uv,
  c.report_date
FROM cur c LEFT JOIN D d USING (aid, report_date)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM daily_report) + row_number() OVER (ORDER BY d.report_date, d.aid),
  d.aid, d.pv, d.uv, d.report_date
FROM D d ANTI JOIN cur c USING (aid, report_date)"""


_LINE_DELTAS = """,
  D AS (
    SELECT CAST(aid AS BIGINT) AS aid, date AS report_date, CAST(sum(n) AS BIGINT) AS pv, count(*) AS uv
    FROM (SELECT aid, date, uid, count(*) AS n FROM LD GROUP BY aid, date, uid) v
    WHERE regexp_full_match(aid, '-?[0-9]+')
    GROUP BY 1, 2)"""

UPSERT_ADD = "WITH" + _add_pv_uv(LOG_EVENTS + _LINE_DELTAS)

INCREMENTAL_PV_UV_REPORT = UPSERT_ADD

END_TO_END_REPORTS = UPSERT_ADD

UPSERT_SET = "WITH" + LOG_EVENTS + _LINE_DELTAS + """,
  cur AS (SELECT id, aid, CAST(pv AS BIGINT) AS pv, CAST(uv AS BIGINT) AS uv, report_date FROM daily_report)
SELECT c.id, c.aid,
  CASE WHEN d.aid IS NULL THEN c.pv ELSE d.pv END AS pv,
  CASE WHEN d.aid IS NULL THEN c.uv ELSE d.uv END AS uv,
  c.report_date
FROM cur c LEFT JOIN D d USING (aid, report_date)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM daily_report) + row_number() OVER (ORDER BY d.report_date, d.aid),
  d.aid, d.pv, d.uv, d.report_date
FROM D d ANTI JOIN cur c USING (aid, report_date)"""

_SETTLED_DELTAS = """,
  marks AS (
    SELECT max(epoch_ms(offset_time)) FILTER (WHERE offset_name = 'indicator') AS last,
           max(epoch_ms(offset_time)) FILTER (WHERE offset_name = 'ingest') - 180000 AS upper
    FROM job_offsets),
  B AS (SELECT CD.* FROM CD, marks
        WHERE marks.upper - marks.last >= 60000 AND log_time_ms >= marks.last AND log_time_ms < marks.upper),
  D AS (
    SELECT CAST(aid AS BIGINT) AS aid, date AS report_date, CAST(sum(n) AS BIGINT) AS pv, count(*) AS uv
    FROM (SELECT aid, date, uid, count(*) AS n FROM B GROUP BY aid, date, uid) v
    WHERE regexp_full_match(aid, '-?[0-9]+')
    GROUP BY 1, 2)"""

RUN_INDICATORS = "WITH" + _add_pv_uv(TYPED + _SETTLED_DELTAS)
CATCH_UP_INDICATORS = RUN_INDICATORS
REPLAY_INDICATOR_BATCH = RUN_INDICATORS

_CELL_DELTAS = """,
  D AS (
    SELECT CAST(aid AS BIGINT) AS aid, date AS report_date, CAST(sum(n) AS BIGINT) AS pv, count(*) AS uv
    FROM (SELECT aid, date, uid, count(*) AS n FROM CD GROUP BY aid, date, uid) v
    WHERE regexp_full_match(aid, '-?[0-9]+')
    GROUP BY 1, 2)"""

STREAM_INDICATORS = "WITH" + _add_pv_uv(TYPED + _CELL_DELTAS)


def _add_retention(deltas_cte: str) -> str:
    """retention_report after adding the ``D(aid, report_time, come3, come5, come7)`` deltas."""
    return deltas_cte + """,
  cur AS (SELECT id, aid, CAST(come3 AS BIGINT) AS come3, CAST(come5 AS BIGINT) AS come5,
                 CAST(come7 AS BIGINT) AS come7, report_time FROM retention_report)
SELECT c.id, c.aid,
  CASE WHEN d.aid IS NULL THEN c.come3 ELSE coalesce(c.come3, 0) + d.come3 END AS come3,
  CASE WHEN d.aid IS NULL THEN c.come5 ELSE coalesce(c.come5, 0) + d.come5 END AS come5,
  CASE WHEN d.aid IS NULL THEN c.come7 ELSE coalesce(c.come7, 0) + d.come7 END AS come7,
  c.report_time
FROM cur c LEFT JOIN D d USING (aid, report_time)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM retention_report) + row_number() OVER (ORDER BY d.report_time, d.aid),
  d.aid, d.come3, d.come5, d.come7, d.report_time
FROM D d ANTI JOIN cur c USING (aid, report_time)"""


_RETENTION_DELTAS = """,
  U AS (SELECT uid, CAST(make_timestamp(max(time_ms) * 1000) AS DATE) AS reg_date
        FROM LD WHERE type = 'register' AND uid IS NOT NULL GROUP BY uid),
  K AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY date, uid ORDER BY time_ms, aid NULLS LAST) AS rn
      FROM LD WHERE uid IS NOT NULL) t
    WHERE rn = 1),
  R AS (
    SELECT K.aid, K.date,
      count(*) FILTER (WHERE K.date = U.reg_date + 3) AS come3,
      count(*) FILTER (WHERE K.date = U.reg_date + 5) AS come5,
      count(*) FILTER (WHERE K.date = U.reg_date + 7) AS come7
    FROM K LEFT JOIN U ON K.uid = U.uid GROUP BY K.aid, K.date),
  D AS (
    SELECT CAST(aid AS BIGINT) AS aid, CAST(date AS TIMESTAMPTZ) AS report_time,
      CAST(sum(come3) AS BIGINT) AS come3, CAST(sum(come5) AS BIGINT) AS come5, CAST(sum(come7) AS BIGINT) AS come7
    FROM R WHERE regexp_full_match(aid, '-?[0-9]+') GROUP BY 1, 2)"""

MERGE_RETENTION_REPORT = "WITH" + _add_retention(LOG_EVENTS + _RETENTION_DELTAS)

_INCREMENTAL_RETENTION_DELTAS = """,
  E AS (SELECT *, CAST(make_timestamp(log_time_ms * 1000) AS DATE) AS b FROM LD WHERE uid IS NOT NULL),
  FB AS (SELECT date, uid, min(b) AS fb FROM E GROUP BY date, uid),
  K AS (
    SELECT * FROM (
      SELECT E.*, row_number() OVER (PARTITION BY E.date, E.uid ORDER BY E.time_ms, E.aid NULLS LAST) AS rn
      FROM E JOIN FB ON E.date = FB.date AND E.uid = FB.uid AND E.b = FB.fb) t
    WHERE rn = 1),
  RG AS (SELECT uid, time_ms, CAST(make_timestamp(log_time_ms * 1000) AS DATE) AS b
         FROM LD WHERE type = 'register' AND uid IS NOT NULL),
  KR AS (
    SELECT K.aid, K.date,
      (SELECT CAST(make_timestamp(max(RG.time_ms) * 1000) AS DATE) FROM RG WHERE RG.uid = K.uid AND RG.b <= K.b)
        AS reg_date
    FROM K),
  R AS (
    SELECT aid, date,
      count(*) FILTER (WHERE date = reg_date + 3) AS come3,
      count(*) FILTER (WHERE date = reg_date + 5) AS come5,
      count(*) FILTER (WHERE date = reg_date + 7) AS come7
    FROM KR GROUP BY aid, date),
  D AS (
    SELECT CAST(aid AS BIGINT) AS aid, CAST(date AS TIMESTAMPTZ) AS report_time,
      CAST(sum(come3) AS BIGINT) AS come3, CAST(sum(come5) AS BIGINT) AS come5, CAST(sum(come7) AS BIGINT) AS come7
    FROM R WHERE regexp_full_match(aid, '-?[0-9]+') GROUP BY 1, 2)"""

INCREMENTAL_RETENTION = "WITH" + _add_retention(LOG_EVENTS + _INCREMENTAL_RETENTION_DELTAS)

MERGE_USER_TABLE = "WITH" + LOG_EVENTS + r""",
  stored AS (
    SELECT uid, aid, tid,
      epoch_ms(COALESCE(TRY_STRPTIME(reg_time, '%Y-%m-%dT%H:%M:%S.%g'), TRY_STRPTIME(reg_time, '%Y-%m-%dT%H:%M:%S'),
                        TRY_STRPTIME(reg_time, '%Y-%m-%dT%H:%M'))) AS t, 0 AS src
    FROM known_users),
  regs AS (SELECT uid, aid, tid, time_ms AS t, 1 AS src FROM LD WHERE type = 'register' AND uid IS NOT NULL),
  A AS (SELECT *, coalesce(t, -9223372036854775807) AS o FROM (SELECT * FROM stored UNION ALL SELECT * FROM regs))
SELECT uid,
  arg_max(aid, (o, src, aid)) FILTER (WHERE aid IS NOT NULL) AS aid,
  arg_max(tid, (o, src, tid)) FILTER (WHERE tid IS NOT NULL) AS tid,
  max(t) AS reg_time_ms
FROM A GROUP BY uid"""

BACKFILL_REPORT_DAYS = "WITH" + LOG_EVENTS + """,
  F AS (
    SELECT CAST(aid AS BIGINT) AS aid, date AS report_date, CAST(sum(n) AS BIGINT) AS pv, count(*) AS uv
    FROM (SELECT aid, date, uid, count(*) AS n FROM LD
          WHERE date BETWEEN DATE '2025-10-20' AND DATE '2025-10-26' GROUP BY aid, date, uid) v
    WHERE regexp_full_match(aid, '-?[0-9]+')
    GROUP BY 1, 2),
  cur AS (SELECT id, aid, CAST(pv AS BIGINT) AS pv, CAST(uv AS BIGINT) AS uv, report_date FROM daily_report)
SELECT * FROM cur WHERE NOT (report_date BETWEEN DATE '2025-10-20' AND DATE '2025-10-26')
UNION ALL
SELECT c.id, f.aid, f.pv, f.uv, f.report_date FROM F f JOIN cur c USING (aid, report_date)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM daily_report) + row_number() OVER (ORDER BY f.report_date, f.aid),
  f.aid, f.pv, f.uv, f.report_date
FROM F f ANTI JOIN cur c USING (aid, report_date)"""
