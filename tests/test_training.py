"""Training operators checked against brute-force Python and NumPy versions."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from stallrisk.plans import model_jobs, registry_jobs


@pytest.fixture(scope="module")
def split_rows(spark, small_dir):
    return model_jobs.split_rows(spark, small_dir)


def test_stratified_split_matches_hash_order(spark, small_dir):
    prepared = registry_jobs.prepared(spark, small_dir).select("record_id", "risk_level").collect()
    n = len(prepared)
    by_class = defaultdict(list)
    for r in prepared:
        by_class[r.risk_level].append(r.record_id)
    test_total = math.ceil(0.2 * n)
    cont = {c: 0.2 * n * len(ids) / n for c, ids in by_class.items()}
    quota = {c: math.floor(v) for c, v in cont.items()}
    left = test_total - sum(quota.values())
    for c in sorted(cont, key=lambda c: (-(cont[c] - quota[c]), c))[:left]:
        quota[c] += 1
    want = {}
    for c, ids in by_class.items():
        order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        for pos, i in enumerate(order):
            want[i] = "test" if pos < quota[c] else "train"
    got = {r.record_id: r.split for r in model_jobs.stratified_split(spark, small_dir).collect()}
    assert got == want
    assert sum(1 for v in got.values() if v == "test") == test_total


def _dist(a, b):
    acc = 0.0
    for x, y in zip(a, b):
        acc += (x - y) * (x - y)
    return round(math.sqrt(acc), 10)  # so that equal distances are ties


def _objective(X, y, w, c, penalty):
    m = X @ w
    s = np.where(y == 1, 1.0, -1.0)
    loss = np.sum(np.logaddexp(0, -s * m))
    reg = np.sum(np.abs(w)) if penalty == "l1" else 0.5 * np.sum(w * w)
    return c * loss + reg


def _newton_l2(X, y, c, iters=100):
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(X @ w)))
        grad = c * X.T @ (p - y) + w
        hess = c * (X.T * (p * (1 - p))) @ X + np.eye(len(w))
        w = w - np.linalg.solve(hess, grad)
    return w


def _people(spark, rows):
    """Training rows (id, age, product code, label); all other features are 0."""
    return spark.createDataFrame(
        [(i, [0.0, float(age), 0.0, 0.0, float(code), *[0.0] * 6], label) for i, age, code, label in rows],
        "record_id bigint, features array<double>, label int")
