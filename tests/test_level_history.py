"""Level histories against the whole registry prepared anew after every load."""

import pytest

from stallrisk.operators.level_history import risk_level_history
from stallrisk.plans import registry_jobs as jobs

from .helpers import duck


def replayed(con):
    """Prepare the registry after each load with the reference SQL and note each change."""
    con.execute("CREATE TABLE all_rows AS SELECT * FROM street_survey")
    batches = [b for b, in con.execute("SELECT DISTINCT batch_id FROM all_rows ORDER BY 1").fetchall()]
    levels, found = {}, set()
    for b in batches:
        con.execute(f"CREATE OR REPLACE VIEW street_survey AS SELECT * FROM all_rows WHERE batch_id <= {b}")
        state = {r[0]: r[-2:] for r in con.execute(jobs.PREPARED_SURVEY_SQL).fetchall()}
        loaded = {r for r, in con.execute(f"SELECT record_id FROM all_rows WHERE batch_id = {b}").fetchall()}
        for record in state.keys() | levels.keys():
            score, level = state.get(record, (None, None))
            if level != levels.get(record):
                found.add((record, b, levels.get(record), level, score, record in loaded))
        levels = {record: level for record, (_, level) in state.items()}
    return found


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_equals_replayed_loads(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = [tuple(r) for r in jobs.risk_level_history(spark, data_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == replayed(duck(data_dir))


def test_levels_moved_by_others(spark, tmp_path):
    """Made-up loads move both medians, drop a record, bring it back, and leave ages out."""
    rows = []
    for batch, answers in enumerate([
            {1: ("F", None, "no"), 2: ("M", "30", "no"), 3: ("F", "70", "si")},
            {2: ("M", "80", "si"), 4: ("F", "75", "si"), 5: ("F", "66", "si")},
            {3: ("?", "70", "si"), 6: ("M", None, "si")},
            {3: ("F", "20", "no"), 4: ("F", "20", "no"), 5: ("F", "20", "no"), 2: ("M", "20", "no")}]):
        rows += [(r, 1, 10 + batch, g, age, "x", "y", flag, "no", "no", "no", "no")
                 for r, (g, age, flag) in answers.items()]
    columns = ["record_id", "municipality_code", "batch_id", "gender", "age", "nationality", "product",
               "disability", "conflict_victim", "indigenous", "lgbtiq", "association"]
    survey = spark.createDataFrame(rows + rows[:2], ", ".join(
        f"{c} {'long' if c.endswith(('_id', '_code')) else 'string'}" for c in columns))
    found = {tuple(r) for r in risk_level_history(survey).collect()}
    full = survey.selectExpr("*", "timestamp'2024-01-01' AS loaded_at", *[
        f"'' AS {c}" for c in ("filing_month", "senior", "product_detail")])
    full.toPandas().to_parquet(tmp_path / "street_survey.parquet")
    assert found == replayed(duck(str(tmp_path)))
    assert any(not r[-1] for r in found) and any(r[3] is None for r in found)
    assert risk_level_history(survey.limit(0)).count() == 0
