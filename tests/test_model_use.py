"""Saving a model, loading it again and scoring with it. The model and all answers are made up."""

import datetime as dt
import math

import pytest

from stallrisk import recipe
from stallrisk.operators import metrics, scoring
from stallrisk.sources.bundles import IncompleteBundleError, read_bundle, save_bundle

WEIGHTS = [0.5, -0.3, -1.0, 0.7, 0.2, -2.0, -1.5, -1.1, 0.4, 0.1, -0.6]
CODES = {"gender": ["FEMENINO", "MASCULINO"], "nationality": ["COLOMBIANA", "OTRA", "VENEZOLANA"],
         "product": ["COMIDA", "OTROS", "ROPA"], "risk_level": ["Alto", "Bajo"]}


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    bundle = {"model_id": 7, "created_at": dt.datetime(2025, 1, 1), "status": "active", "penalty": "l2", "c": 1.0,
              "intercept": 0.25, "age_mean": 40.0, "age_scale": 10.0, "features": list(recipe.FEATURES),
              "coefficients": WEIGHTS}
    words = spark.createDataFrame([(f, v, i) for f, values in CODES.items() for i, v in enumerate(values)],
                                  "feature string, value string, code int")
    with pytest.raises(IncompleteBundleError):
        save_bundle(spark, path, bundle, words.where("feature <> 'gender'"))
    save_bundle(spark, path, bundle, words)
    return read_bundle(spark, path)


def _requests(spark, answers):
    """Requests from (gender, age, nationality, product, disability box)."""
    at = dt.datetime(2025, 6, 1)
    boxes = [c for c in recipe.FORM_CHECKBOXES if c != "disability"]
    rows = [(i, at, at, "web", 1, None, g, a, n, p, None, d, *[None] * len(boxes))
            for i, (g, a, n, p, d) in enumerate(answers)]
    return spark.createDataFrame(rows, (
        "request_id bigint, received_at timestamp, ingested_at timestamp, channel string, operator_id bigint, "
        "model_id bigint, gender string, age string, nationality string, product string, product_detail string, "
        "disability string, " + ", ".join(f"{c} string" for c in boxes)))


def test_loaded_model_gives_the_saved_models_probabilities(spark, saved):
    asked = _requests(spark, [("masculino ", "50", "VENEZOLANA", "ROPA", "on"), (None, "50", "OTRA", "ROPA", None)])
    good, bad = scoring.score_with_model(asked, *saved, 7).orderBy("request_id").collect()
    want = dict(zip(recipe.FEATURES, [0.0] * 11)) | {"gender": 1, "age": 1, "nationality": 2, "product": 2,
                                                     "disability": 1}
    assert good.features == [want[f] for f in recipe.FEATURES]
    margin = 0.25 + sum(w * x for w, x in zip(WEIGHTS, good.features))
    assert good.p_low == pytest.approx(1 / (1 + math.exp(-margin)))
    assert good.p_high + good.p_low == pytest.approx(1)
    assert good.risk_level == ("Bajo" if margin > 0 else "Alto")
    assert (bad.error, bad.features, bad.p_low) == ("missing:gender", None, None)
    with pytest.raises(IncompleteBundleError):
        scoring.score_with_model(asked, *saved, 8)


def test_cleaning_makes_spellings_equal(spark, saved):
    spellings = [("F", "70", "venezolano", "prendas de vestir", None),
                 (" Femenino", "70", "VENEZOLANA ", "ROPA", None), ("x", "70", "VENEZOLANA", "ROPA", None),
                 ("MUJER", "70", "MARCIANA", "globos", None), ("F", "70", "OTRA", "OTROS", None)]
    a, b, dropped, rare, other = scoring.score_cleaned(_requests(spark, spellings), *saved).orderBy(
        "request_id").collect()
    assert a.p_low == b.p_low and rare.p_low == other.p_low != a.p_low
    assert (dropped.error, dropped.p_low, dropped.changed) == ("gender", None, None)
    assert dropped.plain_risk_level in ("Alto", "Bajo")


def test_raw_records_take_numeric_flags(spark, saved):
    flags = [*recipe.FLAG_COLUMNS]
    rows = [(1, "FEMENINO", " 60 ", "1", "OTRA", "ropa", "2.9", "-1.5", "SI", None, "0"),
            (2, None, "sin edad", None, "?", None, *[None] * 5)]
    records = spark.createDataFrame(rows, "record_id bigint, gender string, age string, senior string, "
                                          "nationality string, product string, " + ", ".join(f"{c} string" for c in flags))
    one, two = scoring.score_raw_records(records, *saved).orderBy("record_id").collect()
    want = {"gender": 0, "age": 2, "senior": 1, "nationality": 1, "product": 2, "migrant": 0,
            **dict(zip(flags, [2, -1, 0, 0, 0]))}
    assert one.features == [want[f] for f in recipe.FEATURES]
    assert two.features == [0.0] * 11
    assert scoring.score_raw_records(records, *saved, model_id=8).count() == 0


def test_a_model_without_labelled_records_has_its_rows(spark):
    scored = spark.createDataFrame([(1, None, 1, 0.9)], "model_id bigint, label int, prediction int, p1 double")
    models = spark.createDataFrame([(1,)], "model_id bigint")
    assert tuple(metrics.accuracy(scored, models=models).first()) == (1, 0, 0, None)
    cells = metrics.confusion_matrix(scored, models=models).collect()
    assert sorted((r.label, r.prediction, r.n) for r in cells) == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
