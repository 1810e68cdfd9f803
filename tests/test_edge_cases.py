"""Cleaning, derivation and scoring rules on small hand-written inputs."""

import pytest
from pyspark.sql import functions as F

from stallrisk.functions.text import month_ordinal, norm_text, parse_decimal, parse_flag
from stallrisk.operators import features, prepare, scoring
from stallrisk.operators.registry import current_registry, merge_registry


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_normalisation_strips_unicode_space_and_names_missing(spark):
    rows = one_col(spark, ["\tsí ", None, " F "]).select(norm_text("v").alias("n"))
    assert [r.n for r in rows.collect()] == ["SÍ", "NAN", "F"]


def test_decimal_parsing(spark):
    vals = [" 4 ", "1e2", "nan", "4,5", "5d", "", "-3", "45.0"]
    got = [r.x for r in one_col(spark, vals).select(parse_decimal("v").alias("x")).collect()]
    assert got == [4.0, 100.0, None, None, None, None, -3.0, 45.0]


def test_flags_in_cleaning_and_in_scoring(spark):
    df = one_col(spark, ["SI", "1", "2", None])
    assert [r.f for r in df.select(parse_flag("v").alias("f")).collect()] == [1, 1, 0, 0]
    # A scoring form checkbox counts when present, whatever it holds.
    assert [r.f for r in df.select(F.col("v").isNotNull().cast("int").alias("f")).collect()] == [
        1, 1, 1, 0]


def test_month_ordinal(spark):
    got = one_col(spark, ["ABRIL", "ENERO", "enero", "ENERO ", None]).select(
        month_ordinal("v").alias("o")).collect()
    assert [r.o for r in got] == [4, 1, 0, 0, 0]


def _registry(spark, rows):
    cols = ("record_id", "municipality_code", "batch_id", "gender", "age", "nationality",
            "product", "disability", "conflict_victim", "indigenous", "lgbtiq", "association")
    df = spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c in cols[:3] else 'string'}" for c in cols))
    return df.withColumn("loaded_at", F.current_timestamp()).withColumn(
        "filing_month", F.lit("ENERO")).withColumn("senior", F.lit(None).cast("string")
                                                  ).withColumn("product_detail", F.lit(None).cast("string"))


def test_lumping_ties_and_rare_values(spark):
    products = ["a", "a", "a", "c", "c", "b", "b", "d", "e", "f", "g", "g"]
    rows = [(i, 1, 1, "F", "30", "x" if i < 3 else "y", p, "NO", "NO", "NO", "NO", "NO")
            for i, p in enumerate(products)]
    reg = _registry(spark, rows)
    kept = prepare.kept_answers(reg)
    lumps = {r.value: (r.rank, r.label) for r in prepare.product_lumping_map(kept).collect()}
    # Counts a:3, b:2, c:2, g:2, d:1, e:1, f:1; ties go to the smaller value.
    assert lumps["A"] == (1, "A") and lumps["B"] == (2, "B") and lumps["C"] == (3, "C")
    assert lumps["G"] == (4, "G") and lumps["D"] == (5, "D") and lumps["E"][1] == "OTROS"
    nat = {r.value: r.label for r in prepare.nationality_lumping_map(kept).collect()}
    assert nat == {"X": "X", "Y": "Y"}


def test_median_imputation_senior_threshold_and_levels(spark):
    ages = ["1", "2", "3", "10", None, "61", "60"]
    rows = [(i, 1, 1, "M", a, "COLOMBIANO", "p", "SI" if i == 0 else "NO", "NO", "NO", "NO",
             "NO") for i, a in enumerate(ages)]
    out = {r.record_id: r for r in prepare.prepare_survey(_registry(spark, rows)).collect()}
    assert out[4].age == pytest.approx(6.5)  # median of 1, 2, 3, 10, 61, 60
    assert out[5].senior == 1 and out[6].senior == 0
    # Scores 1 (record 0), 1 (record 5), others 0: median 0, so score 1 is high.
    assert {i for i, r in out.items() if r.risk_level == "Alto"} == {0, 5}


def test_gender_rule_drops_rows_before_statistics(spark):
    rows = [(1, 1, 1, "x", "20", "c", "p", "NO", "NO", "NO", "NO", "NO"),
            (2, 1, 1, "mujer", "30", "c", "p", "NO", "NO", "NO", "NO", "NO"),
            (3, 1, 1, None, "99", "c", "p", "NO", "NO", "NO", "NO", "NO")]
    reg = _registry(spark, rows)
    counts = prepare.gender_rule_counts(reg).first()
    assert (counts.rows, counts.kept, counts.dropped) == (3, 1, 2)
    assert [r.record_id for r in prepare.prepare_survey(reg).collect()] == [2]


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(i, float(a)) for i, a in enumerate([1, 2, 3, 10])],
                               "record_id long, age double")
    r = features.standard_scale_age(df).first()
    assert r.mean == pytest.approx(4.0) and r.scale == pytest.approx(3.535534, abs=1e-6)


def test_unseen_request_values_score_as_code_zero(spark):
    m = F.struct(
        F.create_map(F.lit("FEMENINO"), F.lit(0), F.lit("MASCULINO"), F.lit(1)).alias("gender_codes"),
        F.create_map(F.lit("COLOMBIANA"), F.lit(0), F.lit("VENEZOLANA"), F.lit(1)).alias(
            "nationality_codes"),
        F.create_map(F.lit("ALIMENTOS"), F.lit(0)).alias("product_codes"),
        F.lit(40.0).alias("age_mean"), F.lit(10.0).alias("age_scale"))
    req = spark.createDataFrame(
        [("masculino", 50, "VENEZOLANO", "rare thing", 0, 1, 0, 0, 0, 0, 0)],
        "gender string, age int, nationality string, product string, senior int, "
        "disability int, conflict_victim int, indigenous int, lgbtiq int, association int, "
        "migrant int")
    feats = req.select(scoring.feature_vector(m).alias("f")).first().f
    assert feats[0] == 1.0 and feats[1] == pytest.approx(1.0)
    assert feats[3] == 0.0 and feats[4] == 0.0  # unseen nationality and product


def test_merge_is_idempotent_and_counts_versions(spark):
    def batch(bid, answer):
        return _registry(spark, [(7, 1, bid, "F", answer, "c", "p", "NO", "NO", "NO", "NO", "NO")])
    empty = current_registry(batch(1, "30")).limit(0)
    once = merge_registry(empty, batch(1, "30"))
    twice = merge_registry(once, batch(2, "31"))
    again = merge_registry(twice, batch(2, "31"))
    row = again.first()
    assert (row.batch_id, row.age, row.versions) == (2, "31", 2)
