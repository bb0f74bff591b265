"""Jobs over the stored event log compared with their reference SQL in DuckDB."""

import pytest

from eventide.plans import event_log_jobs, event_log_sql, log_jobs, log_sql
from tests.conftest import assert_same

CASES = [
    (event_log_jobs, "cells_to_record", event_log_sql.CELLS_TO_RECORD),
    (event_log_jobs, "to_log_events", event_log_sql.TO_LOG_EVENTS),
    (event_log_jobs, "scan_time_range", event_log_sql.SCAN_TIME_RANGE),
    (event_log_jobs, "scan_key_buckets", event_log_sql.SCAN_KEY_BUCKETS),
    (event_log_jobs, "bucketed_range_scan", event_log_sql.BUCKETED_RANGE_SCAN),
    (event_log_jobs, "settled_events", event_log_sql.SETTLED_EVENTS),
    (event_log_jobs, "row_key_conflicts", event_log_sql.ROW_KEY_CONFLICTS),
    (event_log_jobs, "event_log_daily_pv_uv", event_log_sql.EVENT_LOG_DAILY_PV_UV),
    (event_log_jobs, "event_log_retention", event_log_sql.EVENT_LOG_RETENTION),
    (event_log_jobs, "record_to_cells", event_log_sql.RECORD_TO_CELLS),
    (log_jobs, "pending_log_bytes", log_sql.PENDING_LOG_BYTES),
    (log_jobs, "next_file_offsets", log_sql.NEXT_FILE_OFFSETS),
    (log_jobs, "payload_field_counts", log_sql.PAYLOAD_FIELD_COUNTS),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, medium, module, name, sql):
    df = getattr(module, f"{name}_job")(spark, medium)
    assert_same(df, medium, sql)
