import json
import math
import re
from collections import Counter

import pytest

from stallrisk.plans import registry_jobs, report_jobs as jobs

from .helpers import assert_same, duck

CASES = [
    ("risk_by_municipality", jobs.RISK_BY_MUNICIPALITY_SQL),
    ("risk_by_department", jobs.RISK_BY_DEPARTMENT_SQL),
    ("product_mix_by_department", jobs.PRODUCT_MIX_BY_DEPARTMENT_SQL),
    ("prediction_log_normalize", jobs.PREDICTION_LOG_NORMALIZE_SQL),
    ("prediction_log_disagreement", jobs.PREDICTION_LOG_DISAGREEMENT_SQL),
    ("prediction_drift_monthly", jobs.PREDICTION_DRIFT_MONTHLY_SQL),
    ("clean_for_display", jobs.CLEAN_FOR_DISPLAY_SQL),
    ("search_registry", jobs.SEARCH_REGISTRY_SQL),
    ("browse_registry", jobs.BROWSE_REGISTRY_SQL),
    ("sorted_registry", jobs.SORTED_REGISTRY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


def test_search_terms_and_paging(spark, small_dir):
    rows = jobs.display_registry(spark, small_dir).collect()
    q = 'alimentos "en la"'
    want = sorted(r.record_id for r in rows if all(
        t in " ".join(str(r[c]) for c in r.__fields__ if c != "loaded_at").lower()
        for t in ("alimentos", "en la")))
    got = sorted(r.record_id for r in jobs.search_registry(spark, small_dir, q).collect())
    assert got == want
    page = jobs.browse_registry(spark, small_dir, q=q, sort="filing_month", descending=True,
                                page=2, size=20).collect()
    months = ["ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO", "AGOSTO",
              "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE"]
    ordinal = {m: i + 1 for i, m in enumerate(months)}
    match = [r for r in rows if r.record_id in set(want)]
    match.sort(key=lambda r: (-ordinal.get(r.filing_month, 0), r.record_id))
    assert [r.record_id for r in page] == [r.record_id for r in match[20:40]]
    assert [r.position for r in page] == list(range(21, 21 + len(page)))
    assert all(r.total == len(rows) and r.matched == len(want) for r in page)


def test_export_round_trip(spark, odd_dir):
    reg = registry_jobs.current(spark, odd_dir).collect()
    out = {r.record_id: json.loads(r.record)
           for r in jobs.export_registry_records(spark, odd_dir).collect()}
    cols = registry_jobs.registry.recipe.SURVEY_COLUMNS
    for r in reg:
        obj = out[r.record_id]
        assert list(obj) == cols
        for c in cols:
            if c == "loaded_at":
                ts = r[c].strftime("%Y-%m-%dT%H:%M:%S.%f")
                assert obj[c].startswith(ts) and obj[c].endswith("Z")
            else:
                assert obj[c] == r[c]


def test_approx_estimates_within_bounds(spark, odd_dir):
    survey = registry_jobs.survey(spark, odd_dir).collect()
    exact = {}
    for r in survey:
        exact.setdefault(r.municipality_code, set()).add(r.record_id)
        exact.setdefault(None, set()).add(r.record_id)
    for r in jobs.approx_distinct_records(spark, odd_dir).collect():
        n = len(exact[r.municipality_code])
        assert r.estimate == n if n <= 100 else abs(r.estimate - n) <= 0.05 * n
    prepared = registry_jobs.prepared(spark, odd_dir).collect()
    ages = {}
    for r in prepared:
        ages.setdefault(r.municipality_code, []).append(r.age)
    for r in jobs.approx_age_quantiles(spark, odd_dir).collect():
        a = sorted(ages[r.municipality_code])
        assert r.n == len(a)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * len(a))
            tol = math.ceil(0.01 * len(a))
            ranks = [i + 1 for i, x in enumerate(a) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
    reg = registry_jobs.current(spark, odd_dir, ["product"]).collect()

    def norm(p):
        v = re.sub(r"^\s+|\s+$", "", p).upper() if p is not None else "NAN"
        return {"PRENDAS DE VESTIR": "ROPA", "PRENDAS_DE_VESTIR": "ROPA"}.get(v, v)
    counts = Counter(norm(r.product) for r in reg)
    total = len(reg)
    got = {r.value: r.estimate for r in jobs.approx_top_products(spark, odd_dir).collect()}
    for v, n in counts.items():
        if n >= 0.01 * total:
            assert v in got
        if n < 0.005 * total:
            assert v not in got
        if v in got:
            assert abs(got[v] - n) <= 0.001 * total
