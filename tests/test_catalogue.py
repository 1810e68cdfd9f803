"""The catalogue of trained models. All models are made up."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from stallrisk import recipe
from stallrisk.sources.bundles import MODEL_COLUMNS, IncompleteBundleError, active_model_id, load_model
from stallrisk.sources.catalogue import ID_BLOCK, catalogue_tables, claim_ids, put_in_use, run_path, save_models

MODELS = ("model_id long, created_at timestamp, status string, penalty string, c double, intercept double, age_mean double, "
          "age_scale double, features array<string>, coefficients array<double>")


def bundle(spark, model_id: int, status: str = "draft", day: int = 1):
    row = (model_id, dt.datetime(2025, 1, day), status, "l2", 1.0, 0.5, 40.0, 10.0, recipe.FEATURES, [0.1 * model_id % 7] * 11)
    codes = [(model_id, f, v, i) for f in recipe.DICTIONARY_FEATURES for i, v in enumerate("AB")]
    return spark.createDataFrame([row], MODELS), spark.createDataFrame(codes, "model_id long, feature string, value string, code int")


def test_runs_at_once_get_their_own_ids(spark, tmp_path):
    with ThreadPoolExecutor(8) as runs:
        found = list(runs.map(lambda _: claim_ids(spark, str(tmp_path), 3, above=12), range(8)))
    ids = [i for run in found for i in run]
    assert len(set(ids)) == 24 and min(ids) > 12
    assert len(claim_ids(spark, str(tmp_path), ID_BLOCK + 1)) == ID_BLOCK + 1
    assert claim_ids(spark, str(tmp_path), above=10**9)[0] > 10**9


def test_models_of_all_runs_are_found(spark, tmp_path):
    home, given = str(tmp_path), bundle(spark, 5, "active")
    assert [t.count() for t in catalogue_tables(spark, home, *given)] == [1, 8]
    for model_id in (10, 20):
        save_models(*bundle(spark, model_id), run_path(home, model_id))
    models, codes = catalogue_tables(spark, home, *given)
    assert sorted(r.model_id for r in models.collect()) == [5, 10, 20]
    assert load_model(models, codes, 20)["coefficients"] == pytest.approx([2.0 % 7] * 11)
    assert models.select(active_model_id(models)).first()[0] == 5


def test_promoted_model_is_in_use_and_the_old_one_stays(spark, tmp_path):
    home, (old, old_codes), (new, new_codes) = str(tmp_path), bundle(spark, 5, "active"), bundle(spark, 10, "active", 2)
    save_models(*bundle(spark, 10), run_path(home, 10))
    put_in_use(old.union(new), old_codes.union(new_codes), home)
    models, codes = catalogue_tables(spark, home, old, old_codes)
    assert models.columns == MODEL_COLUMNS and models.count() == 2 and codes.count() == 16
    assert models.select(active_model_id(models)).first()[0] == 10
    assert load_model(models, codes, 5)["model_id"] == 5
    put_in_use(old, old_codes, home)  # back to the first one; the other is still saved by its run
    models, codes = catalogue_tables(spark, home, old, old_codes)
    assert models.select(active_model_id(models)).first()[0] == 5 and load_model(models, codes, 10)


def test_incomplete_models_are_not_saved(spark, tmp_path):
    models, codes = bundle(spark, 5)
    with pytest.raises(IncompleteBundleError):
        save_models(models, codes.where("feature <> 'gender'"), f"{tmp_path}/run")
    assert not (tmp_path / "run").exists()
