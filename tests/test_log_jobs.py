"""Jobs over delivered log lines compared with their reference SQL in DuckDB."""

import pytest

from eventide.plans import log_jobs, log_sql
from tests.conftest import assert_same

CASES = [
    ("scan_log_files", log_sql.SCAN_LOG_FILES),
    ("events", log_sql.LOG_EVENTS_FROM_LINES),
    ("derive_event_time", log_sql.DERIVE_EVENT_TIME),
    ("daily_pv", log_sql.DAILY_PV),
    ("daily_uv", log_sql.DAILY_UV),
    ("daily_pv_uv", log_sql.DAILY_PV_UV),
    ("select_registrations", log_sql.SELECT_REGISTRATIONS),
    ("user_table", log_sql.USER_TABLE_LAST),
    ("user_table_first", log_sql.USER_TABLE_FIRST),
    ("attach_registration", log_sql.ATTACH_REGISTRATION),
    ("daily_retention", log_sql.DAILY_RETENTION),
    ("daily_retention_first", log_sql.DAILY_RETENTION_FIRST),
    ("occurrence_number", log_sql.OCCURRENCE_NUMBER),
    ("occurrence_number_continued", log_sql.OCCURRENCE_NUMBER_CONTINUED),
    ("first_occurrence", log_sql.FIRST_OCCURRENCE),
    ("unseen_keys", log_sql.UNSEEN_KEYS),
    ("late_event_counts", log_sql.LATE_EVENT_COUNTS),
    ("reject_summary", log_sql.REJECT_SUMMARY),
    ("quarantine_rejects", log_sql.QUARANTINE_REJECTS),
    ("duplicate_line_audit", log_sql.DUPLICATE_LINE_AUDIT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium, name, sql):
    df = getattr(log_jobs, f"{name}_job")(spark, medium)
    assert_same(df, medium, sql)
