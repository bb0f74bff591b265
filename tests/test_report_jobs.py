"""Report and compute jobs compared with their reference SQL in DuckDB."""

import pytest

from eventide.plans import compute_jobs, report_sql
from tests.conftest import assert_same

CASES = [
    ("upsert_add", report_sql.UPSERT_ADD),
    ("upsert_set", report_sql.UPSERT_SET),
    ("merge_retention_report", report_sql.MERGE_RETENTION_REPORT),
    ("merge_user_table", report_sql.MERGE_USER_TABLE),
    ("backfill_report_days", report_sql.BACKFILL_REPORT_DAYS),
    ("run_indicators", report_sql.RUN_INDICATORS),
    ("replay_indicator_batch", report_sql.REPLAY_INDICATOR_BATCH),
    ("catch_up_indicators", report_sql.CATCH_UP_INDICATORS),
    ("end_to_end_reports", report_sql.END_TO_END_REPORTS),
    ("incremental_pv_uv_report", report_sql.INCREMENTAL_PV_UV_REPORT),
    ("incremental_retention", report_sql.INCREMENTAL_RETENTION),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium, name, sql):
    df = getattr(compute_jobs, f"{name}_job")(spark, medium)
    assert_same(df, medium, sql)
