"""Jobs that keep a table at a known path: run again, they double nothing."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from stallrisk import recipe
from stallrisk.plans import registry_jobs, scoring_jobs, upload_jobs
from stallrisk.session import table_path
from stallrisk.sources.sinks import publish, published


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_published_table_shows_its_newest_state(spark, tmp_path):
    home = str(tmp_path / "table")
    assert published(spark, home) is None
    old = publish(spark.range(3), home)
    publish(spark.range(5), home)
    assert (old.count(), published(spark, home).count()) == (3, 5)


def test_registry_merges_only_new_batches(spark, small_dir, tmp_path):
    survey = spark.read.parquet(f"{small_dir}/street_survey.parquet")
    last = survey.agg({"batch_id": "max"}).first()[0]
    target = f"{tmp_path}/street_survey.parquet"
    survey.where(survey.batch_id < last).write.parquet(target)
    registry_jobs.upsert_registry(spark, str(tmp_path))
    survey.where(survey.batch_id == last).write.mode("append").parquet(target)
    merged = registry_jobs.upsert_registry(spark, str(tmp_path))
    again = registry_jobs.upsert_registry(spark, str(tmp_path))
    assert merged.inputFiles() == again.inputFiles()
    assert rows(merged) == rows(registry_jobs.current(spark, small_dir, with_history=True).select(*merged.columns))


def test_scored_requests_are_logged_once(spark, small_dir):
    first = rows(scoring_jobs.append_prediction_log(spark, small_dir))
    assert first and rows(scoring_jobs.append_prediction_log(spark, small_dir)) == first


HEADER = ";".join(next(k for k, v in recipe.HEADER_COLUMNS.items() if v == c) for c in recipe.TRAINING_COLUMNS)


def test_rejected_files_are_not_in_the_training_input(spark, tmp_path):
    files = {1: [HEADER, "M;70;NO;COLOMBIANA;ROPA;SI;NO;NO;NO;NO"], 2: ["GENERO;EDAD", "M;20"]}  # made-up uploads
    lines = [(i, f"{i}.csv", 5, dt.datetime(2024, 1, 1), n, line.encode())
             for i, text in files.items() for n, line in enumerate(text, 1)]
    spark.createDataFrame(lines, "file_id long, file_name string, municipality_code long, uploaded_at timestamp, "
                                 "line_no int, line binary").write.parquet(f"{tmp_path}/survey_uploads.parquet")
    for _ in range(2):
        rejected = upload_jobs.require_columns(spark, str(tmp_path)).collect()
        stored = published(spark, table_path(spark, "training_uploads", str(tmp_path))).collect()
        assert [r.file_id for r in rejected] == [2]
        assert [(r.file_id, r.line_no, r.age) for r in stored] == [(1, 2, "70")]


def test_csv_folder(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        upload_jobs.prepare_csv_folder(spark, str(tmp_path / "none"))
    answers = ";NO;COLOMBIANA;ROPA;SI;NO;NO;NO;NO"
    files = {  # made-up uploads
        "one.csv": [HEADER, "M;70" + answers, "M;70" + answers, "F;30", '"F\n";' + "40" + answers],
        "two.csv": ["GENERO;EDAD", "M;20"],
        "three.CSV": [HEADER, "M;50" + answers],
    }
    (tmp_path / "three.CSV").write_text("\n".join(files["three.CSV"]))
    with pytest.raises(FileNotFoundError):
        upload_jobs.prepare_csv_folder(spark, str(tmp_path))
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text("\n".join(files[name]), encoding="latin-1")
    found = upload_jobs.prepare_csv_folder(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.age, r.senior) for r in found] == [
        ("one.csv", 2, 70.0, 1), ("one.csv", 3, 70.0, 1), ("one.csv", 5, 40.0, 0)]
    reports = [published(spark, table_path(spark, t, str(tmp_path))).collect()
               for t in ("rejected_files", "quarantined_records")]
    assert [(r.file_name, r.missing[0]) for r in reports[0]] == [("two.csv", "senior")]
    assert [(r.file_name, r.line_no, r.n_fields) for r in reports[1]] == [("one.csv", 4, 2)]
