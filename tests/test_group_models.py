"""Models trained within groups, on made-up records of a few municipalities."""

import math
import random

import numpy as np
import pytest

from stallrisk import recipe
from stallrisk.operators.group_models import train_group_models
from stallrisk.operators.prepare import PREPARED_COLUMNS

TOWN = "municipality_code"


def made_up_records(town: int, n: int, high: float, products: str) -> list[tuple]:
    """Records whose level mostly follows age and disability; values differ from town to town."""
    rng = random.Random(town)
    rows = []
    for i in range(n):
        age, disabled = rng.randint(18, 80), int(rng.random() < 0.3)
        level = recipe.HIGH if age / 80 + disabled + rng.gauss(0, 0.3) > 2 - 1.6 * high else recipe.LOW
        flags = [int(rng.random() < 0.2) for _ in range(4)]
        rows.append((town * 1000 + i, town, rng.choice(["FEMENINO", "MASCULINO"]), float(age), int(age > 60),
                     rng.choice(["COLOMBIANA", "VENEZOLANA"]), rng.choice(products.split()), disabled, *flags, 0, 0, level))
    return rows


RECORDS = [*made_up_records(1, 150, 0.5, "A B C D"), *made_up_records(2, 60, 0.3, "C D Z"), *made_up_records(3, 40, 0.7, "B"),
           *made_up_records(4, 3, 0.5, "A"), *made_up_records(5, 20, -9, "A")]


def table(spark, rows):
    types = ["long", "long", "string", "double", "int", "string", "string", *["int"] * 7, "string"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(PREPARED_COLUMNS, types)))


@pytest.fixture(scope="module")
def trained(spark):
    found = train_group_models(table(spark, RECORDS), TOWN)
    return found, {r[TOWN]: r for r in found.report.collect()}, {r[TOWN]: r for r in found.models.collect()}


def test_each_group_has_its_counts(trained):
    _, report, models = trained
    assert {t: r.trained for t, r in report.items()} == {1: True, 2: True, 3: True, 4: False, 5: False} and set(models) == {1, 2, 3}
    for town, row in report.items():
        n = sum(r[1] == town for r in RECORDS)
        assert (row.n_records, row.n_test, row.n_train) == (n, math.ceil(n / 5), n - math.ceil(n / 5))
    assert report[5].n_synthetic == 0 and report[5].c is None and report[5].f1 is None


def test_coefficients_are_the_minimum_over_the_groups_rows(trained):
    found, report, models = trained
    rows = found.folded.collect()
    for town, model in models.items():
        mine = [r for r in rows if r[TOWN] == town]
        labels = [r.label for r in mine]
        assert labels.count(0) == labels.count(1)
        assert len(mine) == report[town].n_train + report[town].n_synthetic == len(mine)
        x = np.array([[*r.features, 1.0] for r in mine])
        w = np.array(model.coefficients)
        slope = model.c * x.T @ (1 / (1 + np.exp(-x @ w)) - labels)
        if model.penalty == "l2":
            assert np.abs(slope + w).max() < 1e-5
        else:
            assert np.abs((slope + np.sign(w))[w != 0]).max(initial=0) < 1e-5 and np.abs(slope[w == 0]).max(initial=0) < 1 + 1e-5


def test_codes_and_neighbours_stay_in_the_group(trained):
    found, _, models = trained
    codes = {(r[TOWN], r.feature, r.value): r.code for r in found.dictionary.collect()}
    assert [codes[2, "product", p] for p in "CDZ"] == [0, 1, 2] and codes[1, "product", "C"] == 2
    ages = {t: [r[3] for r in RECORDS if r[1] == t] for t in models}
    for town, model in models.items():
        assert model.age_mean == pytest.approx(np.mean(ages[town])) and model.age_scale == pytest.approx(np.std(ages[town]))
    most = {1: 3, 2: 2, 3: 0}  # the highest product code of each town
    assert all(r.features[recipe.FEATURES.index("product")] <= most[r[TOWN]] for r in found.folded.collect())


def test_other_groups_change_nothing(spark, trained):
    alone = train_group_models(table(spark, [r for r in RECORDS if r[1] == 2]), TOWN).report.first()
    assert alone == trained[1][2]
