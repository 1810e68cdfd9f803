"""Reports: geographic roll-ups, the prediction log, browsing and export of the
registry, and approximate aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, browse, predlog, rollups
from ..session import cut_lineage, table_path
from ..sources.sinks import publish
from ..sources.tables import read_table
from . import registry_jobs
from .registry_jobs import CURRENT_REGISTRY_SQL, PREPARED_CTE


def _munis(spark, data_dir):
    return read_table(spark, data_dir, "municipalities")


def risk_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk level, score and migrant share per municipality."""
    return rollups.risk_by_municipality(registry_jobs.prepared(spark, data_dir),
                                        _munis(spark, data_dir))


def risk_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk levels rolled up to departments and the nation."""
    return rollups.risk_by_department(registry_jobs.prepared(spark, data_dir),
                                      _munis(spark, data_dir))


def product_mix_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lumped product mix of each department."""
    return rollups.product_mix_by_department(registry_jobs.prepared(spark, data_dir),
                                             _munis(spark, data_dir))


def _log(spark, data_dir):
    return read_table(spark, data_dir, "prediction_log")


def prediction_log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log in one vocabulary, repeated rows collapsed, as a stored table."""
    return publish(predlog.prediction_log_normalize(_log(spark, data_dir)),
                   table_path(spark, "prediction_log_normalized", data_dir))


def prediction_log_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged labels that contradict today's rule."""
    median = registry_jobs.prepared(spark, data_dir).select(F.median("score")).scalar()
    return predlog.prediction_log_disagreement(
        predlog.prediction_log_normalize(_log(spark, data_dir)), median)


def prediction_drift_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of high-risk predictions and mean logged probability."""
    return predlog.prediction_drift_monthly(_log(spark, data_dir))


def display_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.clean_for_display(registry_jobs.current(spark, data_dir))


def clean_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current registry with blank-filled, stripped text."""
    return display_registry(spark, data_dir)


def search_registry(spark: SparkSession, data_dir: str, q: str = "") -> DataFrame:
    """record_id of rows matching the free-text search ``q``."""
    return browse.search_rows(display_registry(spark, data_dir), q).select("record_id")


def sorted_registry(spark: SparkSession, data_dir: str, sort: Sequence[tuple[str, bool]] = (
        ("municipality_code", False), ("filing_month", True), ("product", False))) -> DataFrame:
    """The whole registry in the order of several (column, descending) pairs, stored in this
    order. Any page is a range of ``position``, which opens only the files that hold it."""
    return publish(browse.sorted_rows(display_registry(spark, data_dir), sort),
                   table_path(spark, "sorted_registry", data_dir))


def browse_registry(spark: SparkSession, data_dir: str, q: str = "",
                    sort: str | Sequence[tuple[str, bool]] = "record_id",
                    descending: bool = False, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the registry as shown for browsing."""
    return browse.browse(display_registry(spark, data_dir), q, sort, descending, page, size)


def export_registry_records(spark: SparkSession, data_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Current registry as JSON objects, also written as JSON lines files (to
    ``out_path``, or a stable folder under the shared root)."""
    reg = registry_jobs.current(spark, data_dir).select(
        *[c for c in registry_jobs.registry.recipe.SURVEY_COLUMNS])
    out = cut_lineage(browse.export_records(reg))
    path = out_path or table_path(spark, "registry_json", data_dir)
    out.select("record").write.mode("overwrite").text(path)
    return out


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct traders per municipality and nationally."""
    return approx.approx_distinct_records(registry_jobs.survey(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based age quartiles per municipality."""
    return approx.approx_age_quantiles(registry_jobs.prepared(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequently sold products with approximate counts."""
    reg = registry_jobs.current(spark, data_dir, ["product"])
    return approx.approx_top_products(reg)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.
# ---------------------------------------------------------------------------

RISK_BY_MUNICIPALITY_SQL = f"""
WITH {PREPARED_CTE},
per AS (SELECT municipality_code, count(*) AS n,
          count(*) FILTER (WHERE risk_level = 'Alto') AS n_alto, avg(score) AS mean_score,
          count(*) FILTER (WHERE migrant = 1) AS n_migrant
        FROM prepared GROUP BY municipality_code)
SELECT p.municipality_code, m.municipality_name, m.department_name, p.n, p.n_alto,
  p.n_alto / p.n AS share_alto, p.mean_score, p.n_migrant,
  CASE WHEN m.population > 0 THEN p.n / m.population * 10000 END AS per_10k
FROM per p LEFT JOIN municipalities m USING (municipality_code)
"""

RISK_BY_DEPARTMENT_SQL = f"""
WITH {PREPARED_CTE},
j AS (SELECT p.*, m.department_code FROM prepared p
      LEFT JOIN municipalities m USING (municipality_code)),
g AS (SELECT department_code, municipality_code, count(*) AS n,
        count(*) FILTER (WHERE risk_level = 'Alto') AS n_alto, avg(score) AS mean_score,
        grouping(department_code, municipality_code) AS gid
      FROM j GROUP BY ROLLUP (department_code, municipality_code))
SELECT CAST(department_code AS INTEGER) AS department_code, municipality_code, n, n_alto,
  n_alto / n AS share_alto, mean_score
FROM g WHERE gid = 3 OR department_code IS NOT NULL
"""

PRODUCT_MIX_BY_DEPARTMENT_SQL = f"""
WITH {PREPARED_CTE},
c AS (SELECT m.department_code, p.product, count(*) AS n FROM prepared p
      LEFT JOIN municipalities m USING (municipality_code) GROUP BY ALL)
SELECT CAST(department_code AS INTEGER) AS department_code, product, n,
  n / sum(n) OVER (PARTITION BY department_code) AS share,
  CAST(row_number() OVER (PARTITION BY department_code ORDER BY n DESC, product) AS INTEGER)
    AS rank
FROM c
"""

_WS = r"'^[\s\pZ]+|[\s\pZ]+$'"


def _level(c):
    return (f"CASE upper(regexp_replace({c}, {_WS}, '', 'g')) WHEN 'ALTO' THEN 'Alto' "
            f"WHEN 'VULNERABLE' THEN 'Alto' WHEN 'BAJO' THEN 'Bajo' "
            f"WHEN 'NO VULNERABLE' THEN 'Bajo' END")


def _flag(c):
    return (f"CASE WHEN coalesce(upper(regexp_replace({c}, {_WS}, '', 'g')), 'NAN') IN "
            f"('SI', 'SÍ', 'VERDADERO', 'TRUE', '1') THEN 1 ELSE 0 END")


_NORMALIZED_CTE = f"""
d AS (SELECT *, count(*) AS copies FROM prediction_log GROUP BY ALL),
normalized AS (
  SELECT logged_at, request_id, model_id, risk_level, {_level('risk_level')} AS level, age,
    CASE WHEN regexp_full_match(regexp_replace(age, {_WS}, '', 'g'), '[0-9]+')
      THEN TRY_CAST(regexp_replace(age, {_WS}, '', 'g') AS INTEGER) END AS age_int,
    {_flag('senior')} AS senior_flag, {_flag('disability')} AS disability_flag,
    {_flag('conflict_victim')} AS conflict_victim_flag, {_flag('indigenous')} AS indigenous_flag,
    {_flag('lgbtiq')} AS lgbtiq_flag, {_flag('association')} AS association_flag,
    CAST(coalesce(migrant = '1', false) AS INTEGER) AS migrant_flag, prob_vulnerable, copies
  FROM d)
"""

PREDICTION_LOG_NORMALIZE_SQL = f"""
WITH {_NORMALIZED_CTE}
SELECT * FROM normalized
"""

PREDICTION_LOG_DISAGREEMENT_SQL = f"""
WITH {PREPARED_CTE}, {_NORMALIZED_CTE},
s AS (SELECT *, CAST(coalesce(age_int > 60, false) AS INTEGER) + disability_flag
        + conflict_victim_flag + indigenous_flag AS score FROM normalized),
r AS (SELECT *, CASE WHEN score > (SELECT quantile_cont(score, 0.5) FROM prepared)
        THEN 'Alto' ELSE 'Bajo' END AS rule_level FROM s)
SELECT logged_at, request_id, level, rule_level, CAST(score AS INTEGER) AS score, copies
FROM r WHERE level IS NOT NULL AND level <> rule_level
"""

PREDICTION_DRIFT_MONTHLY_SQL = f"""
WITH l AS (SELECT *, {_level('risk_level')} AS level,
             strftime(logged_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM prediction_log)
SELECT month, count(*) AS n, count(level) AS n_labelled,
  CASE WHEN count(level) > 0
    THEN count(*) FILTER (WHERE level = 'Alto') / count(level) END AS share_alto,
  avg(prob_vulnerable) AS mean_prob, count(prob_vulnerable) AS n_prob
FROM l GROUP BY month
"""

_DISPLAY_SQL = (
    "SELECT record_id, municipality_code, batch_id, loaded_at, "
    + ", ".join(f"coalesce(regexp_replace({c}, {_WS}, '', 'g'), '') AS {c}"
                for c in registry_jobs.registry.recipe.ANSWER_COLUMNS)
    + f" FROM ({CURRENT_REGISTRY_SQL})")

CLEAN_FOR_DISPLAY_SQL = _DISPLAY_SQL

SEARCH_REGISTRY_SQL = f"SELECT record_id FROM ({_DISPLAY_SQL})"

_MONTHS = ", ".join(f"'{m}'" for m in registry_jobs.registry.recipe.MONTHS)

SORTED_REGISTRY_SQL = f"""
SELECT row_number() OVER (ORDER BY municipality_code,
    coalesce(list_position([{_MONTHS}], filing_month), 0) DESC, product, record_id) AS position, *
FROM ({_DISPLAY_SQL})
"""

BROWSE_REGISTRY_SQL = f"""
WITH d AS ({_DISPLAY_SQL})
SELECT CAST(row_number() OVER (ORDER BY record_id) AS BIGINT) AS position, record_id,
  municipality_code, filing_month, gender, age, nationality, product, product_detail,
  (SELECT count(*) FROM d) AS total, (SELECT count(*) FROM d) AS matched
FROM d ORDER BY record_id LIMIT 10
"""
