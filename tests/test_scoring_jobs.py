import pytest

from stallrisk.plans import scoring_jobs as jobs

from .helpers import assert_same, duck

CASES = [
    ("validate_model_bundles", jobs.VALIDATE_MODEL_BUNDLES_SQL),
    ("valid_options", jobs.VALID_OPTIONS_SQL),
    ("feature_importance", jobs.FEATURE_IMPORTANCE_SQL),
    ("parse_requests", jobs.PARSE_REQUESTS_SQL),
    ("score_requests_batch", jobs.SCORE_REQUESTS_BATCH_SQL),
    ("encode_request_features", jobs.ENCODE_REQUEST_FEATURES_SQL),
    ("predict_requests", jobs.PREDICT_REQUESTS_SQL),
    ("attach_recommendations", jobs.ATTACH_RECOMMENDATIONS_SQL),
    ("unseen_request_values", jobs.UNSEEN_REQUEST_VALUES_SQL),
    ("append_prediction_log", jobs.APPEND_PREDICTION_LOG_SQL),
    ("request_error_summary", jobs.REQUEST_ERROR_SUMMARY_SQL),
    ("late_request_report", jobs.LATE_REQUEST_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


def test_prediction_log_sink_never_repeats_a_request(spark, small_dir, tmp_path):
    from stallrisk.operators.scoring import PredictionLogSink
    from stallrisk.sources.tables import read_table

    rows = jobs.append_prediction_log(spark, small_dir)
    sink = PredictionLogSink(spark, str(tmp_path / "log"))
    given = read_table(spark, small_dir, "prediction_log")
    first = sink.append(rows, given)
    second = sink.append(rows, given)
    assert first == second == rows.select("request_id").distinct().count()


def test_batch_job_writes_results_and_rejects(spark, small_dir):
    out = jobs.score_requests_batch(spark, small_dir)
    assert out.count() == out.select("request_id").distinct().count()
    assert out.where("error IS NULL AND risk_level IS NULL").count() == 0
