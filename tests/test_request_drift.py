"""Drift of requests against shares counted in Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from stallrisk import recipe
from stallrisk.operators import scoring
from stallrisk.operators.drift import COMPARED, request_drift
from stallrisk.plans import registry_jobs, scoring_jobs
from stallrisk.sources.tables import read_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_drift_equals_shares_counted_one_by_one(spark, request, which):
    data_dir = request.getfixturevalue(which)
    records = [r.asDict() for r in registry_jobs.prepared(spark, data_dir).collect()]
    edges = np.quantile([r["age"] for r in records], [0.25, 0.5, 0.75])
    seen = {c: {r[c] for r in records} for c in ("product", "nationality")}
    requests = read_table(spark, data_dir, "score_requests")

    def clean(text, synonyms):
        text = "NAN" if text is None else text.strip().upper()
        return synonyms.get(text, text)

    months = defaultdict(list)
    for r in scoring.parse_requests(requests, carry=["received_at"]).where("error IS NULL").collect():
        r = r.asDict() | {"gender": recipe.GENDER_SYNONYMS.get(clean(r.gender, {}))}
        for c, synonyms, other in (("product", recipe.PRODUCT_SYNONYMS, "OTROS"),
                                   ("nationality", recipe.NATIONALITY_SYNONYMS, "OTRA")):
            value = clean(r[c], synonyms)
            r[c] = value if value in seen[c] else other
        if r["gender"]:
            months[r["received_at"].strftime("%Y-%m")].append(r)

    def shares(rows, c):
        values = [int(sum(r[c] > edges)) if c == "age" else r[c] for r in rows]
        return {v: n / len(values) for v, n in Counter(values).items()}

    want = {}
    for month, rows in months.items():
        for c in COMPARED:
            a, b = shares(rows, c), shares(records, c)
            want[month, c] = (len(rows), pytest.approx(sum(abs(a.get(v, 0) - b.get(v, 0)) for v in a | b) / 2))
    found = {(r.month, r.feature): (r.n, r.drift) for r in scoring_jobs.request_drift(spark, data_dir).collect()}
    assert found == want


def test_no_drift_without_records(spark, small_dir):
    parsed = scoring.parse_requests(read_table(spark, small_dir, "score_requests"), carry=["received_at"])
    none = registry_jobs.prepared(spark, small_dir).limit(0)
    assert request_drift(parsed.where("error IS NULL"), none).count() == 0
