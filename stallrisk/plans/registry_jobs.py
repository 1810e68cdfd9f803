"""Jobs over the registry: its current state, history, cleaning and profiles."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, level_history, prepare, registry, rollups
from ..session import table_path
from ..sources.sinks import publish
from ..sources.tables import read_table

log = logging.getLogger(__name__)


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "street_survey")


def current(spark: SparkSession, data_dir: str, columns=None, with_history: bool = False
            ) -> DataFrame:
    """The current registry; ``versions`` and ``first_loaded_at`` on request."""
    return registry.current_registry(survey(spark, data_dir), columns, with_history)


def prepared(spark: SparkSession, data_dir: str, keep_imputed_flag: bool = False) -> DataFrame:
    reg = current(spark, data_dir, prepare.PREPARE_INPUT)
    return prepare.prepare_survey(reg, keep_imputed_flag=keep_imputed_flag)


def upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored registry after merging new load batches: one row per record, from its
    latest batch."""
    store = registry.RegistryStore(spark, table_path(spark, "registry", data_dir))
    return store.catch_up(survey(spark, data_dir))


def prepare_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled registry records, written as the prepared registry table.

    The number of rows the gender rule drops is logged.
    """
    reg = current(spark, data_dir, prepare.PREPARE_INPUT)
    counts = prepare.gender_rule_counts(reg).first()
    log.info("gender rule: %d of %d registry rows dropped, %d kept",
             counts["dropped"], counts["rows"], counts["kept"])
    return publish(prepare.prepare_survey(reg), table_path(spark, "prepared_survey", data_dir))


def prepared_registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared registry as a stored table, written once per load.

    Reports and model jobs can read it instead of cleaning the registry again. A newer
    batch brings all rows up to date, since medians and frequent values may change. Each
    state has its own folder, and a row in ``versions`` makes it visible when complete.
    """
    home = table_path(spark, "prepared_registry", data_dir)
    rows = survey(spark, data_dir)
    newest = rows.agg(F.max("batch_id")).first()[0]
    try:
        last = spark.read.parquet(f"{home}/versions").orderBy(
            F.desc_nulls_last("through_batch"), F.desc("written_at")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last is None or (newest is not None and newest > (last.through_batch or 0)):
        path = f"{home}/state-{uuid.uuid4().hex[:12]}"
        if newest is not None:  # a batch may arrive meanwhile
            rows = rows.where(F.col("batch_id").isNull() | (F.col("batch_id") <= newest))
        reg = registry.current_registry(rows, prepare.PREPARE_INPUT, False)
        prepare.prepare_survey(reg).withColumn("through_batch", F.lit(newest).cast("long")).write.parquet(path)
        spark.createDataFrame([(newest, path, dt.datetime.now(dt.timezone.utc))],
                              "through_batch bigint, path string, written_at timestamp").coalesce(1).write.mode(
            "append").parquet(f"{home}/versions")
    else:
        path = last.path
    return spark.read.parquet(path)


def follow_up_due(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Traders whose quarterly (high risk) or yearly (low risk) follow-up is due on ``day``."""
    reg = current(spark, data_dir, [*prepare.PREPARE_INPUT, "loaded_at"])
    return rollups.follow_up_due(prepare.prepare_survey(reg, carry=["loaded_at"]), day)


def municipal_median_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry cleaned and labelled with every statistic taken per municipality."""
    reg = current(spark, data_dir, prepare.PREPARE_INPUT)
    return prepare.prepare_survey(reg, group_cols=["municipality_code"])


def gender_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gender answers, their normalised form, kept gender and counts."""
    return prepare.gender_filter_report(current(spark, data_dir, ["gender"]))


def product_lumping_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted product dictionary: value, count, rank and lumped label."""
    kept = prepare.kept_answers(current(spark, data_dir, prepare.PREPARE_INPUT))
    return prepare.product_lumping_map(kept).select("value", "n", "rank", "label")


def nationality_lumping_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted nationality dictionary: value, count and kept-or-OTRA label."""
    kept = prepare.kept_answers(current(spark, data_dir, prepare.PREPARE_INPUT))
    return prepare.nationality_lumping_map(kept).select("value", "n", "label")


def drop_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct survey rows with their number of copies."""
    return registry.drop_duplicate_records(survey(spark, data_dir))


def registry_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00"
                   ) -> DataFrame:
    """The registry as it stood at ``as_of`` (UTC)."""
    return registry.registry_as_of(survey(spark, data_dir), as_of)


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval and changed answers of every record version."""
    return registry.record_version_history(survey(spark, data_dir))


def risk_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each trader's risk level changed, and from which to which."""
    return level_history.risk_level_history(survey(spark, data_dir))


def correction_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections per municipality and how late they came."""
    return registry.correction_lag_report(survey(spark, data_dir))


def monthly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, new records and corrections loaded per month."""
    return registry.monthly_loads(survey(spark, data_dir))


def label_encode_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of gender, nationality, product and risk level."""
    return features.label_encode_dictionary(prepared(spark, data_dir))


def standard_scale_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised age of every prepared record."""
    return features.standard_scale_age(prepared(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vector and encoded label of every prepared record."""
    return features.assemble_features(prepared(spark, data_dir))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot indicators of the encoded categorical features."""
    return features.one_hot_categories(prepared(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return. The tables
# are views under their own names. Tests compare each job with its statement.
# ---------------------------------------------------------------------------

_EDGE_WS = r"'^[\s\pZ]+|[\s\pZ]+$'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, {_EDGE_WS}, '', 'g')"


def _norm(x: str) -> str:
    return f"coalesce(upper({_strip(x)}), 'NAN')"


def _flag(x: str) -> str:
    return f"CASE WHEN {_norm(x)} IN ('SI', 'SÍ', 'VERDADERO', 'TRUE', '1') THEN 1 ELSE 0 END"


_ANSWERS = ("filing_month, gender, age, senior, nationality, product, product_detail, "
            "disability, conflict_victim, indigenous, lgbtiq, association")
_ANSWER_LIST = [a.strip() for a in _ANSWERS.split(",")]

CURRENT_REGISTRY_SQL = f"""
SELECT record_id, r.municipality_code AS municipality_code, r.batch_id AS batch_id,
       r.loaded_at AS loaded_at, {", ".join(f"r.{c} AS {c}" for c in _ANSWER_LIST)},
       versions, first_loaded_at
FROM (SELECT record_id,
             arg_max(struct_pack(municipality_code, batch_id, loaded_at, {_ANSWERS}), batch_id) AS r,
             count(DISTINCT batch_id) AS versions, min(loaded_at) AS first_loaded_at
      FROM street_survey GROUP BY record_id)
"""

KEPT_CTE = f"""
cur AS ({CURRENT_REGISTRY_SQL}),
norm AS (
  SELECT record_id, municipality_code,
    CASE {_norm('gender')} WHEN 'F' THEN 'FEMENINO' WHEN 'FEMENIN' THEN 'FEMENINO'
      WHEN 'MUJER' THEN 'FEMENINO' WHEN 'FEMENINO' THEN 'FEMENINO' WHEN 'M' THEN 'MASCULINO'
      WHEN 'MASCULIN' THEN 'MASCULINO' WHEN 'HOMBRE' THEN 'MASCULINO'
      WHEN 'MASCULINO' THEN 'MASCULINO' END AS gender,
    CASE WHEN regexp_full_match({_strip('age')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST({_strip('age')} AS DOUBLE) END AS age_parsed,
    CASE {_norm('nationality')} WHEN 'COLOMBIANO' THEN 'COLOMBIANA'
      WHEN 'VENEZOLANO' THEN 'VENEZOLANA' ELSE {_norm('nationality')} END AS nationality,
    CASE WHEN {_norm('product')} IN ('PRENDAS DE VESTIR', 'PRENDAS_DE_VESTIR') THEN 'ROPA'
      ELSE {_norm('product')} END AS product,
    {_flag('disability')} AS disability, {_flag('conflict_victim')} AS conflict_victim,
    {_flag('indigenous')} AS indigenous, {_flag('lgbtiq')} AS lgbtiq,
    {_flag('association')} AS association
  FROM cur),
kept AS (SELECT * FROM norm WHERE gender IS NOT NULL)
"""

PREPARED_CTE = f"""
{KEPT_CTE},
top_products AS (SELECT product FROM kept GROUP BY product
                 ORDER BY count(*) DESC, product LIMIT 5),
nat_counts AS (SELECT nationality, count(*) AS n FROM kept GROUP BY nationality),
lumped AS (
  SELECT k.record_id, k.municipality_code, k.gender, k.age_parsed,
    coalesce(k.age_parsed, (SELECT quantile_cont(age_parsed, 0.5) FROM kept)) AS age,
    CASE WHEN c.n >= 3 THEN k.nationality ELSE 'OTRA' END AS nationality,
    CASE WHEN k.product IN (SELECT product FROM top_products) THEN k.product ELSE 'OTROS' END
      AS product,
    k.disability, k.conflict_victim, k.indigenous, k.lgbtiq, k.association
  FROM kept k JOIN nat_counts c USING (nationality)),
scored AS (
  SELECT *, CAST(age > 60 AS INTEGER) AS senior,
         CAST(nationality = 'VENEZOLANA' AS INTEGER) AS migrant,
         CAST(age > 60 AS INTEGER) + disability + conflict_victim + indigenous AS score
  FROM lumped),
prepared AS (
  SELECT record_id, municipality_code, gender, age, senior, nationality, product, disability,
    conflict_victim, indigenous, lgbtiq, association, migrant, score,
    CASE WHEN score > (SELECT quantile_cont(score, 0.5) FROM scored) THEN 'Alto' ELSE 'Bajo' END
      AS risk_level,
    age_parsed IS NULL AS age_imputed
  FROM scored)
"""

PREPARED_SURVEY_SQL = f"""
WITH {PREPARED_CTE}
SELECT record_id, municipality_code, gender, age, senior, nationality, product, disability,
  conflict_victim, indigenous, lgbtiq, association, migrant, score, risk_level
FROM prepared
"""

FOLLOW_UP_DUE_SQL = f"""
SELECT record_id, municipality_code, risk_level, last_update, due_on,
  CAST(DATE '2026-01-01' - due_on AS INTEGER) AS days_overdue
FROM (SELECT p.record_id, p.municipality_code, p.risk_level, CAST(c.loaded_at AS DATE) AS last_update,
        CAST(CAST(c.loaded_at AS DATE) + CASE p.risk_level WHEN 'Alto' THEN INTERVAL 3 MONTH
          ELSE INTERVAL 12 MONTH END AS DATE) AS due_on
      FROM ({PREPARED_SURVEY_SQL}) p JOIN ({CURRENT_REGISTRY_SQL}) c USING (record_id))
WHERE due_on <= DATE '2026-01-01'
"""

GENDER_FILTER_REPORT_SQL = f"""
SELECT gender AS raw, {_norm('gender')} AS normalized,
  CASE {_norm('gender')} WHEN 'F' THEN 'FEMENINO' WHEN 'FEMENIN' THEN 'FEMENINO'
      WHEN 'MUJER' THEN 'FEMENINO' WHEN 'FEMENINO' THEN 'FEMENINO' WHEN 'M' THEN 'MASCULINO'
      WHEN 'MASCULIN' THEN 'MASCULINO' WHEN 'HOMBRE' THEN 'MASCULINO'
      WHEN 'MASCULINO' THEN 'MASCULINO' END AS gender,
  count(*) AS n
FROM ({CURRENT_REGISTRY_SQL}) GROUP BY gender
"""

PRODUCT_LUMPING_MAP_SQL = f"""
WITH {KEPT_CTE},
counts AS (SELECT product AS value, count(*) AS n FROM kept GROUP BY product),
ranked AS (SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank
           FROM counts)
SELECT value, n, rank, CASE WHEN rank <= 5 THEN value ELSE 'OTROS' END AS label FROM ranked
"""

NATIONALITY_LUMPING_MAP_SQL = f"""
WITH {KEPT_CTE}
SELECT nationality AS value, count(*) AS n,
  CASE WHEN count(*) >= 3 THEN nationality ELSE 'OTRA' END AS label
FROM kept GROUP BY nationality
"""

CATEGORY_VALUE_COUNTS_SQL = f"""
WITH {PREPARED_CTE},
long AS (
  UNPIVOT (SELECT gender, nationality, product, CAST(senior AS VARCHAR) AS senior,
             CAST(disability AS VARCHAR) AS disability,
             CAST(conflict_victim AS VARCHAR) AS conflict_victim,
             CAST(indigenous AS VARCHAR) AS indigenous, CAST(lgbtiq AS VARCHAR) AS lgbtiq,
             CAST(association AS VARCHAR) AS association, CAST(migrant AS VARCHAR) AS migrant,
             CAST(score AS VARCHAR) AS score, risk_level FROM prepared)
  ON COLUMNS(*) INTO NAME "column" VALUE value),
counts AS (SELECT "column", value, count(*) AS n FROM long GROUP BY ALL)
SELECT "column", value, n, n / (SELECT count(*) FROM prepared) AS share,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS INTEGER) AS rank
FROM counts
"""

DESCRIBE_AGE_SQL = f"""
WITH {PREPARED_CTE}
SELECT count(*) AS n, count(*) FILTER (WHERE age_imputed) AS n_missing, avg(age) AS mean,
  stddev_samp(age) AS std, min(age) AS min, quantile_cont(age, 0.25) AS q25,
  quantile_cont(age, 0.5) AS q50, quantile_cont(age, 0.75) AS q75, max(age) AS max
FROM prepared
"""

LEVEL_DISTRIBUTION_SQL = f"""
WITH {PREPARED_CTE},
long AS (
  SELECT 'all' AS dimension, 'all' AS value, risk_level FROM prepared
  UNION ALL SELECT 'gender', gender, risk_level FROM prepared
  UNION ALL SELECT 'association', CAST(association AS VARCHAR), risk_level FROM prepared
  UNION ALL SELECT 'lgbtiq', CAST(lgbtiq AS VARCHAR), risk_level FROM prepared
  UNION ALL SELECT 'disability', CAST(disability AS VARCHAR), risk_level FROM prepared),
counts AS (SELECT dimension, value, risk_level, count(*) AS n FROM long GROUP BY ALL)
SELECT dimension, value, risk_level, n,
  n / sum(n) OVER (PARTITION BY dimension, value) AS share
FROM counts
"""

AGE_HISTOGRAM_SQL = f"""
WITH {PREPARED_CTE}
SELECT CAST(floor(age / 5.0) * 5.0 AS DOUBLE) AS band_start, count(*) AS n,
  count(*) / (SELECT count(*) FROM prepared) AS share
FROM prepared GROUP BY 1
"""

QUANTILE_AGE_BINS_SQL = f"""
WITH {PREPARED_CTE},
edges AS (SELECT quantile_cont(age, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM prepared),
binned AS (
  SELECT record_id, age, e,
    CAST(1 + CAST(age > e[2] AS INTEGER) + CAST(age > e[3] AS INTEGER)
      + CAST(age > e[4] AS INTEGER) AS INTEGER) AS bin
  FROM prepared, edges)
SELECT record_id, age, bin, e[bin] AS lower, e[bin + 1] AS upper FROM binned
"""

WINSORIZE_LOG_AGE_SQL = f"""
WITH {PREPARED_CTE},
bounds AS (SELECT quantile_cont(age, 0.01) AS a, quantile_cont(age, 0.99) AS b FROM prepared),
clipped AS (SELECT record_id, age, least(greatest(age, a), b) AS clipped FROM prepared, bounds)
SELECT record_id, age, clipped, CASE WHEN clipped > -1 THEN ln(1 + clipped) END AS log_age
FROM clipped
"""

IMPUTE_MEAN_MODE_SQL = f"""
WITH cur AS ({CURRENT_REGISTRY_SQL}),
parsed AS (
  SELECT record_id,
    CASE WHEN regexp_full_match({_strip('age')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST({_strip('age')} AS DOUBLE) END AS age,
    upper({_strip('gender')}) AS gender, upper({_strip('nationality')}) AS nationality,
    upper({_strip('product')}) AS product
  FROM cur)
SELECT record_id,
  coalesce(age, (SELECT avg(age) FROM parsed)) AS age,
  coalesce(gender, (SELECT gender FROM parsed WHERE gender IS NOT NULL GROUP BY gender
                    ORDER BY count(*) DESC, gender LIMIT 1)) AS gender,
  coalesce(nationality, (SELECT nationality FROM parsed WHERE nationality IS NOT NULL
                         GROUP BY nationality ORDER BY count(*) DESC, nationality LIMIT 1))
    AS nationality,
  coalesce(product, (SELECT product FROM parsed WHERE product IS NOT NULL GROUP BY product
                     ORDER BY count(*) DESC, product LIMIT 1)) AS product
FROM parsed
"""

MONTH_ORDINAL_SQL = """
SELECT filing_month,
  CAST(coalesce(list_position(['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO',
    'AGOSTO', 'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'], filing_month), 0) AS INTEGER)
    AS ordinal,
  count(*) AS n
FROM street_survey GROUP BY filing_month
"""

DROP_DUPLICATE_RECORDS_SQL = f"""
SELECT record_id, municipality_code, batch_id, loaded_at, {_ANSWERS}, count(*) AS copies
FROM street_survey GROUP BY ALL
"""

REGISTRY_AS_OF_SQL = f"""
SELECT record_id, r.municipality_code AS municipality_code, r.batch_id AS batch_id,
       r.loaded_at AS loaded_at, {", ".join(f"r.{c} AS {c}" for c in _ANSWER_LIST)}
FROM (SELECT record_id,
             arg_max(struct_pack(municipality_code, batch_id, loaded_at, {_ANSWERS}), batch_id) AS r
      FROM street_survey WHERE loaded_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      GROUP BY record_id)
"""

_TRACKED = ["municipality_code", *_ANSWER_LIST]

RECORD_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT record_id, municipality_code, batch_id, loaded_at, {_ANSWERS}
           FROM street_survey),
l AS (
  SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
    {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _TRACKED)}
  FROM v WINDOW w AS (PARTITION BY record_id ORDER BY batch_id))
SELECT record_id, batch_id, CAST(version AS INTEGER) AS version, loaded_at AS valid_from,
  valid_to, valid_to IS NULL AS is_current,
  CASE WHEN version = 1 THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    {", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in _TRACKED)}
  ], lambda x: x IS NOT NULL) END AS changed
FROM l
"""

CORRECTION_LAG_REPORT_SQL = """
WITH pairs AS (
  SELECT record_id, batch_id, min(loaded_at) AS loaded_at,
         any_value(municipality_code) AS municipality_code
  FROM street_survey GROUP BY record_id, batch_id),
f AS (
  SELECT *, first_value(loaded_at) OVER w AS first_at,
         first_value(municipality_code) OVER w AS first_muni,
         row_number() OVER w AS version
  FROM pairs WINDOW w AS (PARTITION BY record_id ORDER BY batch_id)),
per_record AS (
  SELECT record_id, any_value(first_muni) AS municipality_code,
    count(*) FILTER (WHERE version > 1) AS later,
    sum((epoch_us(loaded_at) - epoch_us(first_at)) / 86400000000.0)
      FILTER (WHERE version > 1) AS lag_sum,
    max((epoch_us(loaded_at) - epoch_us(first_at)) / 86400000000.0)
      FILTER (WHERE version > 1) AS lag_max
  FROM f GROUP BY record_id)
SELECT municipality_code, count(*) AS records, count(*) FILTER (WHERE later > 0) AS corrected,
  CAST(sum(later) AS BIGINT) AS corrections, sum(lag_sum) / nullif(sum(later), 0) AS mean_lag_days,
  max(lag_max) AS max_lag_days
FROM per_record GROUP BY municipality_code
"""

MONTHLY_LOADS_SQL = """
WITH pairs AS (
  SELECT record_id, batch_id, count(*) AS rows, min(loaded_at) AS loaded_at
  FROM street_survey GROUP BY record_id, batch_id),
f AS (SELECT *, batch_id = min(batch_id) OVER (PARTITION BY record_id) AS is_first,
        strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM pairs)
SELECT month, CAST(sum(rows) AS BIGINT) AS rows, count(DISTINCT record_id) AS distinct_records,
  count(DISTINCT record_id) FILTER (WHERE is_first) AS new_records,
  count(*) FILTER (WHERE NOT is_first) AS corrections
FROM f GROUP BY month
"""

LABEL_ENCODE_DICTIONARY_SQL = f"""
WITH {PREPARED_CTE},
long AS (
  SELECT DISTINCT 'gender' AS feature, gender AS value FROM prepared
  UNION SELECT DISTINCT 'nationality', nationality FROM prepared
  UNION SELECT DISTINCT 'product', product FROM prepared
  UNION SELECT DISTINCT 'risk_level', risk_level FROM prepared)
SELECT feature, value,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
FROM long
"""

STANDARD_SCALE_AGE_SQL = f"""
WITH {PREPARED_CTE},
s AS (SELECT avg(age) AS mean,
        CASE WHEN stddev_pop(age) = 0 THEN 1.0 ELSE stddev_pop(age) END AS scale
      FROM prepared)
SELECT record_id, age, (age - mean) / scale AS age_scaled, mean, scale FROM prepared, s
"""

MUNICIPAL_MEDIAN_LEVELS_SQL = f"""
WITH {KEPT_CTE},
pc AS (SELECT municipality_code, product, count(*) AS n FROM kept GROUP BY ALL),
top_products AS (
  SELECT municipality_code, product FROM (
    SELECT *, row_number() OVER (PARTITION BY municipality_code ORDER BY n DESC, product) AS rk
    FROM pc) WHERE rk <= 5),
nat_counts AS (SELECT municipality_code, nationality, count(*) AS n FROM kept GROUP BY ALL),
age_med AS (SELECT municipality_code, quantile_cont(age_parsed, 0.5) AS m FROM kept GROUP BY ALL),
lumped AS (
  SELECT k.record_id, k.municipality_code, k.gender, coalesce(k.age_parsed, a.m) AS age,
    CASE WHEN c.n >= 3 THEN k.nationality ELSE 'OTRA' END AS nationality,
    CASE WHEN t.product IS NOT NULL THEN k.product ELSE 'OTROS' END AS product,
    k.disability, k.conflict_victim, k.indigenous, k.lgbtiq, k.association
  FROM kept k JOIN nat_counts c USING (municipality_code, nationality)
  JOIN age_med a USING (municipality_code)
  LEFT JOIN top_products t USING (municipality_code, product)),
scored AS (
  SELECT *, CAST(age > 60 AS INTEGER) AS senior,
         CAST(nationality = 'VENEZOLANA' AS INTEGER) AS migrant,
         CAST(age > 60 AS INTEGER) + disability + conflict_victim + indigenous AS score
  FROM lumped),
score_med AS (SELECT municipality_code, quantile_cont(score, 0.5) AS m FROM scored GROUP BY ALL)
SELECT record_id, municipality_code, gender, age, senior, nationality, product, disability,
  conflict_victim, indigenous, lgbtiq, association, migrant, score,
  CASE WHEN score > m THEN 'Alto' ELSE 'Bajo' END AS risk_level
FROM scored JOIN score_med USING (municipality_code)
"""
