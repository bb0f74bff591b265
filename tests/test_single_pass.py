"""Jobs that use the log more than once still read and parse it once."""

import pytest

from eventide.operators import indicators
from eventide.plans import compute_jobs, log_jobs
from tests.conftest import spark_rows

ONE_SCAN = [log_jobs.daily_retention_job, log_jobs.daily_retention_first_job, log_jobs.unseen_keys_job]
NO_SCAN = [log_jobs.attach_registration_job, log_jobs.occurrence_number_continued_job, compute_jobs.upsert_add_job,
           compute_jobs.merge_retention_report_job, compute_jobs.backfill_report_days_job]


def log_scans(df) -> int:
    """Scans of the delivered lines in the plan of what is left to run."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan" in line and "log_lines.parquet" in line for line in plan.splitlines())


@pytest.mark.parametrize("job", ONE_SCAN, ids=lambda job: job.__name__)
def test_the_plan_has_one_scan(spark, small, job):
    assert log_scans(job(spark, small)) == 1


@pytest.mark.parametrize("job", NO_SCAN, ids=lambda job: job.__name__)
def test_the_plan_starts_from_stored_rows(spark, small, job):
    assert log_scans(job(spark, small)) == 0


@pytest.mark.parametrize("keep", ["last", "first"])
def test_retention_of_a_log_equals_that_of_its_user_table(spark, small, keep):
    log = log_jobs.events_job(spark, small)
    users = indicators.user_table(indicators.select_registrations(log), keep=keep)
    assert spark_rows(indicators.retention_of_log(log, keep)) == spark_rows(indicators.daily_retention(log, users))
