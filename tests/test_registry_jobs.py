import pytest

from stallrisk.plans import registry_jobs as jobs

from .helpers import assert_same, duck

CASES = [
    ("upsert_registry", jobs.CURRENT_REGISTRY_SQL),
    ("prepare_survey", jobs.PREPARED_SURVEY_SQL),
    ("follow_up_due", jobs.FOLLOW_UP_DUE_SQL),
    ("municipal_median_levels", jobs.MUNICIPAL_MEDIAN_LEVELS_SQL),
    ("gender_filter_report", jobs.GENDER_FILTER_REPORT_SQL),
    ("product_lumping_map", jobs.PRODUCT_LUMPING_MAP_SQL),
    ("nationality_lumping_map", jobs.NATIONALITY_LUMPING_MAP_SQL),
    ("drop_duplicate_records", jobs.DROP_DUPLICATE_RECORDS_SQL),
    ("registry_as_of", jobs.REGISTRY_AS_OF_SQL),
    ("record_version_history", jobs.RECORD_VERSION_HISTORY_SQL),
    ("correction_lag_report", jobs.CORRECTION_LAG_REPORT_SQL),
    ("monthly_loads", jobs.MONTHLY_LOADS_SQL),
    ("label_encode_dictionary", jobs.LABEL_ENCODE_DICTIONARY_SQL),
    ("standard_scale_age", jobs.STANDARD_SCALE_AGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


def test_features_and_one_hot_follow_the_dictionary(spark, odd_dir):
    prepared = {r.record_id: r for r in jobs.prepared(spark, odd_dir).collect()}
    codes = {}
    for r in jobs.label_encode_dictionary(spark, odd_dir).collect():
        codes.setdefault(r.feature, {})[r.value] = r.code
    scaled = {r.record_id: r.age_scaled for r in jobs.standard_scale_age(spark, odd_dir).collect()}
    for r in jobs.assemble_features(spark, odd_dir).collect():
        p = prepared[r.record_id]
        want = [codes["gender"][p.gender], scaled[r.record_id], p.senior,
                codes["nationality"][p.nationality], codes["product"][p.product], p.disability,
                p.conflict_victim, p.indigenous, p.lgbtiq, p.association, p.migrant]
        assert r.features == pytest.approx(want)
        assert r.label == codes["risk_level"][p.risk_level]
    for r in jobs.one_hot_categories(spark, odd_dir).collect():
        p = prepared[r.record_id]
        assert len(r.indicator) == len(codes[r.feature])
        assert r.indicator.index(1) == codes[r.feature][getattr(p, r.feature)]
        assert sum(r.indicator) == 1


def test_jobs_that_write_tables_can_be_called_twice(spark, small_dir):
    from stallrisk.plans import scoring_jobs, upload_jobs

    for job in (jobs.prepare_survey, scoring_jobs.score_requests_batch,
                scoring_jobs.parse_requests, upload_jobs.ingest_survey_files):
        first = job(spark, small_dir)
        second = job(spark, small_dir)
        assert first.count() == second.count() > 0


def test_prepared_registry_table_is_written_once_per_load(spark, small_dir, tmp_path):
    def load(up_to):
        rows = spark.read.parquet(f"{small_dir}/street_survey.parquet").where(f"batch_id <= {up_to}")
        rows.write.mode("overwrite").parquet(f"{tmp_path}/street_survey.parquet")

    last = spark.read.parquet(f"{small_dir}/street_survey.parquet").agg({"batch_id": "max"}).first()[0]
    load(last - 1)
    first = jobs.prepared_registry_table(spark, str(tmp_path))
    again = jobs.prepared_registry_table(spark, str(tmp_path))
    assert first.inputFiles() == again.inputFiles()
    assert {r[0] for r in first.select("through_batch").distinct().collect()} == {
        spark.read.parquet(f"{tmp_path}/street_survey.parquet").agg({"batch_id": "max"}).first()[0]}
    load(last)
    spark.catalog.clearCache()
    newer = jobs.prepared_registry_table(spark, str(tmp_path)).drop("through_batch")
    assert sorted(map(tuple, newer.collect())) == sorted(map(tuple, jobs.prepared(spark, small_dir).collect()))
