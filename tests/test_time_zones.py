"""Days and months are UTC, whatever the session's time zone."""

import json

import pytest

from stallrisk.operators.registry import monthly_loads
from stallrisk.plans import registry_jobs, report_jobs, scoring_jobs

from .helpers import assert_same, duck


@pytest.fixture
def auckland(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job,sql", [
    (registry_jobs.monthly_loads, registry_jobs.MONTHLY_LOADS_SQL),
    (registry_jobs.registry_as_of, registry_jobs.REGISTRY_AS_OF_SQL),
    (report_jobs.prediction_drift_monthly, report_jobs.PREDICTION_DRIFT_MONTHLY_SQL),
    (scoring_jobs.request_error_summary, scoring_jobs.REQUEST_ERROR_SUMMARY_SQL),
    (scoring_jobs.late_request_report, scoring_jobs.LATE_REQUEST_REPORT_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_reports_in_another_time_zone(auckland, small_dir, job, sql):
    assert_same(job(auckland, small_dir), duck(small_dir), sql)


def test_load_at_the_end_of_a_month(auckland, small_dir):
    rows = auckland.sql(
        "SELECT 1L AS record_id, 2L AS batch_id, 3L AS municipality_code, timestamp'2024-01-31 20:00:00Z' AS loaded_at")
    assert monthly_loads(rows).first().month == "2024-01"
    for r in report_jobs.export_registry_records(auckland, small_dir).limit(50).collect():
        assert json.loads(r.record)["loaded_at"].endswith("Z")
