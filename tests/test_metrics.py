"""Evaluation metrics on small hand-made inputs and against NumPy versions."""

import math

import numpy as np
import pytest

from stallrisk.operators import metrics
from stallrisk.plans import scoring_jobs


def frame(spark, labels, preds=None, p1=None):
    preds = preds if preds is not None else [int(p > 0.5) for p in p1]
    p1 = p1 if p1 is not None else [float(p) for p in preds]
    rows = [(1, a, b, float(c)) for a, b, c in zip(labels, preds, p1)]
    return spark.createDataFrame(rows, "model_id long, label int, prediction int, p1 double")


def test_accuracy_and_weighted(spark):
    df = frame(spark, [0, 1, 1, 1], preds=[1, 1, 1, 1])
    acc = metrics.accuracy(df).first()
    assert acc.accuracy == pytest.approx(0.75)
    w = metrics.weighted_metrics(df).first()
    assert (w.precision, w.recall, w.f1) == pytest.approx((0.5625, 0.75, 0.642857), abs=1e-6)


def test_confusion_and_auc(spark):
    df = frame(spark, [0, 0, 1, 1, 1], p1=[0.1, 0.6, 0.6, 0.8, 0.4])
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    assert metrics.roc_auc(df).first().auc == pytest.approx(0.75)


def test_report_rows(spark):
    df = frame(spark, [0, 1, 1, 1], preds=[1, 1, 1, 1])
    rows = {r.row: r for r in metrics.classification_report(df).collect()}
    assert set(rows) == {"Alto", "Bajo", "accuracy", "macro avg", "weighted avg"}
    assert rows["Alto"].precision == 0.0 and rows["Alto"].support == 1
    assert rows["macro avg"].f1 == pytest.approx((0 + 2 * 0.75 / 1.75) / 2)


@pytest.fixture(scope="module")
def registry_scores(spark, small_dir):
    return scoring_jobs.score_registry(spark, small_dir).cache()


def _numpy_roc(y, s):
    order = np.argsort(-s, kind="mergesort")
    y, s = y[order], s[order]
    distinct = np.where(np.diff(s))[0]
    idx = np.r_[distinct, len(y) - 1]
    tps = np.cumsum(y)[idx]
    fps = (1 + idx) - tps
    thr = s[idx]
    tps, fps, thr = np.r_[0, tps], np.r_[0, fps], np.r_[np.inf, thr]
    keep = np.where(np.r_[True, np.logical_or(np.diff(fps, 2), np.diff(tps, 2)), True])[0]
    return thr[keep], fps[keep] / fps[-1], tps[keep] / tps[-1]


def test_roc_curve_and_auc_brute_force(registry_scores):
    rows = [r for r in registry_scores.collect() if r.label is not None]
    y = np.array([r.label for r in rows])
    s = np.array([r.p1 for r in rows])
    thr, fpr, tpr = _numpy_roc(y, s)
    got = sorted(metrics.roc_curve(registry_scores).collect(), key=lambda r: r.position)
    assert [r.threshold for r in got] == pytest.approx(list(thr))
    assert [r.fpr for r in got] == pytest.approx(list(fpr))
    assert [r.tpr for r in got] == pytest.approx(list(tpr))
    pos, neg = s[y == 1], s[y == 0]
    pairs = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert metrics.roc_auc(registry_scores).first().auc == pytest.approx(
        pairs / (len(pos) * len(neg)))


def test_histogram_and_kde_brute_force(registry_scores):
    rows = [r for r in registry_scores.collect() if r.label is not None]
    hist = metrics.probability_histogram(registry_scores).collect()
    kde = metrics.probability_kde(registry_scores).collect()
    for lab in {r.label for r in rows}:
        v = np.array([r.p1 for r in rows if r.label == lab])
        got = sorted((r for r in hist if r.label == lab), key=lambda r: r.bin)
        if v.max() > v.min():
            # The registry's rule: the smaller of Sturges and Freedman-Diaconis widths.
            q25, q75 = np.percentile(v, [25, 75])
            sturges = (v.max() - v.min()) / (np.log2(len(v)) + 1)
            fd = 2 * (q75 - q25) * len(v) ** (-1 / 3)
            width = min(sturges, fd) if q75 > q25 else sturges
            n_bins = max(1, int(np.ceil((v.max() - v.min()) / width)))
            counts, edges = np.histogram(v, bins=n_bins)
            assert [r["count"] for r in got] == list(counts)
            assert [r.lower for r in got] == pytest.approx(list(edges[:-1]))
        assert sum(r["count"] for r in got) == len(v)
        sd = v.std(ddof=1)
        h = sd * len(v) ** -0.2
        pts = sorted((r for r in kde if r.label == lab), key=lambda r: r.point)
        if len(v) >= 2 and h > 0:
            xs = np.linspace(v.min(), v.max(), 200)
            dens = np.exp(-((xs[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(1) / (
                len(v) * h * math.sqrt(2 * math.pi))
            assert [r.x for r in pts] == pytest.approx(list(xs))
            assert [r.density for r in pts] == pytest.approx(list(dens), rel=1e-6)
