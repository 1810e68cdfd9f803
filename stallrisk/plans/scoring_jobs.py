"""Jobs over saved models and scoring requests, and evaluation of models on the
prepared registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import recipe
from ..operators import drift, metrics, scoring
from ..session import cut_lineage, table_path
from ..sources.sinks import publish
from ..sources.bundles import read_bundle
from ..sources.catalogue import catalogue_tables
from ..sources.bundles import validate_model_bundles as _validate
from ..sources.tables import read_table
from . import model_jobs, registry_jobs


def _models(spark, data_dir, trained=False):
    """The given models; with ``trained``, those of the catalogue instead, where the one that was
    last promoted is in use."""
    given = read_table(spark, data_dir, "risk_models"), read_table(spark, data_dir, "category_codes")
    return catalogue_tables(spark, model_jobs.catalogue_home(spark, data_dir), *given) if trained else given


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "score_requests")


def validate_model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness check of every saved model bundle."""
    return _validate(*_models(spark, data_dir))


def valid_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the scoring form may offer, per model and field."""
    return scoring.valid_options(*_models(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each usable model ranked by coefficient magnitude."""
    return scoring.feature_importance(*_models(spark, data_dir))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, typed scoring forms; invalid ones also go to a rejects table."""
    parsed = scoring.parse_requests(_requests(spark, data_dir))
    out = publish(parsed, table_path(spark, "parsed_requests", data_dir))
    publish(out.where(F.col("error").isNotNull()).select("request_id", "error"),
            table_path(spark, "request_rejects", data_dir))
    return out


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's requests differ from the registry, answer by answer."""
    parsed = scoring.parse_requests(_requests(spark, data_dir), carry=["received_at"]).where("error IS NULL")
    return drift.request_drift(parsed, registry_jobs.prepared(spark, data_dir))


def encode_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of valid requests under their model."""
    return scoring.encode_request_features(_requests(spark, data_dir), *_models(spark, data_dir))


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk level and class probabilities of each encoded request."""
    return scoring.predict_requests(_requests(spark, data_dir), *_models(spark, data_dir))


def attach_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up actions for each scored request."""
    predicted = scoring.predict_requests(_requests(spark, data_dir), *_models(spark, data_dir))
    return scoring.attach_recommendations(predicted, read_table(spark, data_dir, "action_rules"))


def unseen_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request values unknown to the model's dictionaries."""
    return scoring.unseen_request_values(_requests(spark, data_dir), *_models(spark, data_dir))


def scored_requests(spark: SparkSession, data_dir: str, trained: bool = False) -> DataFrame:
    return scoring.score_requests(_requests(spark, data_dir), *_models(spark, data_dir, trained))


def score_requests_batch(spark: SparkSession, data_dir: str, trained: bool = False) -> DataFrame:
    """Presented result or error of every distinct request. Scored rows are written
    to a results table and failed requests, with their error, to a rejects table.
    ``trained`` scores with the catalogue of trained models."""
    scored = cut_lineage(scored_requests(spark, data_dir, trained).select(*scoring.SCORED_COLUMNS))
    results = publish(scored.where(F.col("error").isNull()), table_path(spark, "score_results", data_dir))
    rejects = publish(scored.where(F.col("error").isNotNull()), table_path(spark, "score_rejects", data_dir))
    return results.unionByName(rejects)


def append_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the scored requests that are not in the prediction log yet, and return all rows
    logged by this job. A rerun adds none twice."""
    sink = scoring.PredictionLogSink(spark, table_path(spark, "prediction_log", data_dir))
    sink.append(scoring.append_prediction_log(scored_requests(spark, data_dir),
                                              read_table(spark, data_dir, "prediction_log")))
    return sink.read()


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid requests per day, channel and error."""
    return scoring.request_error_summary(scored_requests(spark, data_dir))


def late_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag of requests per day and channel."""
    return scoring.late_request_report(_requests(spark, data_dir))


def score_requests_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored after cleaning, and whether that changes their risk level."""
    return scoring.score_cleaned(_requests(spark, data_dir), *_models(spark, data_dir))


def score_raw_records(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """The current registry scored as it stands, with numeric flags and no cleaning."""
    columns = ["gender", "age", "senior", "nationality", "product", *recipe.FLAG_COLUMNS]
    return scoring.score_raw_records(registry_jobs.current(spark, data_dir, columns),
                                     *_models(spark, data_dir), model_id)


def train_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request scored with a model trained on the registry, saved and loaded again."""
    run = model_jobs.train_and_save(spark, data_dir)
    return scoring.score_with_model(_requests(spark, data_dir), *read_bundle(spark, run["path"]),
                                    run["bundle"]["model_id"])


# --- evaluation of a saved model on the prepared registry -------------------

def default_model_ids(spark: SparkSession, data_dir: str) -> list[int]:
    """The active usable model (latest created_at), as the evaluation default."""
    models, codes = _models(spark, data_dir)
    valid = _validate(models, codes).where("usable").select("model_id")
    row = (models.join(valid, "model_id").where(F.col("status") == "active")
           .orderBy(F.desc("created_at"), F.desc("model_id")).select("model_id").first())
    return [] if row is None else [row[0]]


def usable_model_ids(spark: SparkSession, data_dir: str) -> list[int]:
    models, codes = _models(spark, data_dir)
    rows = _validate(models, codes).where("usable").select("model_id").collect()
    return sorted(r[0] for r in rows)


def score_registry(spark: SparkSession, data_dir: str, model_ids=None, bundle: str | None = None
                   ) -> DataFrame:
    """Model prediction next to the rule-based label for every prepared record.

    ``bundle`` is the folder of a newly trained model to use instead of the saved ones.
    """
    models, codes = read_bundle(spark, bundle) if bundle else _models(spark, data_dir)
    if model_ids is None:
        model_ids = ([r.model_id for r in models.select("model_id").collect()] if bundle
                     else default_model_ids(spark, data_dir))
    return scoring.score_registry(registry_jobs.prepared(spark, data_dir), models, codes, list(model_ids))


def _asked(spark: SparkSession, data_dir: str, model_id: int | None) -> tuple[list[int], DataFrame]:
    """The model to evaluate, by default the active one, as a list and as a table."""
    ids = default_model_ids(spark, data_dir) if model_id is None else [model_id]
    return ids, spark.createDataFrame([(i,) for i in ids], "model_id bigint")


def accuracy(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Accuracy of one model against the rule labels."""
    ids, models = _asked(spark, data_dir, model_id)
    return metrics.accuracy(score_registry(spark, data_dir, ids), models=models)


def weighted_metrics(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Support-weighted precision, recall and F1 of one model."""
    return metrics.weighted_metrics(score_registry(spark, data_dir, _asked(spark, data_dir, model_id)[0]))


def classification_report(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Per-class and averaged metrics of one model."""
    return metrics.classification_report(score_registry(spark, data_dir, _asked(spark, data_dir, model_id)[0]))


def confusion_matrix(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Confusion counts of one model, zero cells included."""
    ids, models = _asked(spark, data_dir, model_id)
    return metrics.confusion_matrix(score_registry(spark, data_dir, ids), models=models)


def roc_auc(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """ROC AUC of one model's class-1 probability."""
    return metrics.roc_auc(score_registry(spark, data_dir, _asked(spark, data_dir, model_id)[0]))


def roc_curve(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """ROC curve points of one model."""
    return metrics.roc_curve(score_registry(spark, data_dir, _asked(spark, data_dir, model_id)[0]))


def probability_histogram(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Density histogram of one model's class-1 probability per true class."""
    return metrics.probability_histogram(score_registry(spark, data_dir, _asked(spark, data_dir, model_id)[0]))


def probability_kde(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Kernel density of one model's class-1 probability per true class."""
    return metrics.probability_kde(score_registry(spark, data_dir, _asked(spark, data_dir, model_id)[0]))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable models compared on the prepared registry, ranked by F1 then AUC."""
    models, codes = _models(spark, data_dir)
    # Materialised once: four metrics read the same scores.
    scored = cut_lineage(score_registry(spark, data_dir, usable_model_ids(spark, data_dir)))
    acc = metrics.accuracy(scored).select("model_id", "accuracy")
    f1 = metrics.weighted_metrics(scored).select("model_id", "f1")
    auc = metrics.roc_auc(scored).select("model_id", "auc")
    alto = scored.groupBy("model_id").agg(F.count_if(F.col("prediction") == 0)
                                          .alias("n_alto_pred"))
    status = models.select("model_id", "status")
    out = (status.join(alto, "model_id").join(acc, "model_id", "left")
           .join(f1, "model_id", "left").join(auc, "model_id", "left"))
    w = Window.orderBy(F.desc_nulls_last("f1"), F.desc_nulls_last("auc"), F.asc("model_id"))
    return out.select("model_id", "status", "accuracy", "f1", "auc", "n_alto_pred",
                      F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.
# ---------------------------------------------------------------------------

_STD_FEATURES = ("['gender', 'age', 'senior', 'nationality', 'product', 'disability', "
                 "'conflict_victim', 'indigenous', 'lgbtiq', 'association', 'migrant']")

VALIDATE_MODEL_BUNDLES_SQL = f"""
WITH cc AS (SELECT model_id, count(*) AS n_codes, list(DISTINCT feature) AS feats
            FROM category_codes GROUP BY model_id),
v AS (
  SELECT m.model_id, m.status, coalesce(cc.n_codes, 0) AS n_codes, list_filter([
    CASE WHEN m.coefficients IS NULL OR len(m.coefficients) <> len(m.features)
      THEN 'coefficients' END,
    CASE WHEN m.features IS DISTINCT FROM {_STD_FEATURES} THEN 'features' END,
    CASE WHEN coalesce(m.age_scale = 0, true) THEN 'age_scale' END,
    CASE WHEN NOT coalesce(list_contains(cc.feats, 'gender'), false) THEN 'codes:gender' END,
    CASE WHEN NOT coalesce(list_contains(cc.feats, 'nationality'), false)
      THEN 'codes:nationality' END,
    CASE WHEN NOT coalesce(list_contains(cc.feats, 'product'), false) THEN 'codes:product' END,
    CASE WHEN NOT coalesce(list_contains(cc.feats, 'risk_level'), false)
      THEN 'codes:risk_level' END], lambda x: x IS NOT NULL) AS problems
  FROM risk_models m LEFT JOIN cc USING (model_id))
"""

VALID_BUNDLES_CTE = VALIDATE_MODEL_BUNDLES_SQL.strip()[len("WITH "):]

VALIDATE_MODEL_BUNDLES_SQL += """
SELECT model_id, status, len(problems) = 0 AS usable, problems, n_codes FROM v
"""

VALID_OPTIONS_SQL = """
WITH f AS (SELECT model_id, unnest(features) AS feature FROM risk_models)
SELECT f.model_id, f.feature, CAST(c.code + 1 AS INTEGER) AS position, c.value AS option
FROM f JOIN category_codes c ON c.model_id = f.model_id AND c.feature = f.feature
WHERE f.feature IN ('gender', 'nationality', 'product')
UNION ALL
SELECT model_id, feature, CAST(p AS INTEGER), CAST(p - 1 AS VARCHAR) FROM f, range(1, 3) t(p)
WHERE feature IN ('senior', 'disability', 'conflict_victim', 'indigenous', 'lgbtiq',
                  'association', 'migrant')
UNION ALL
SELECT model_id, feature, 1, 'Número entre 18 y 90' FROM f WHERE feature = 'age'
"""

FEATURE_IMPORTANCE_SQL = f"""
WITH {VALID_BUNDLES_CTE},
pairs AS (
  SELECT m.model_id, unnest(m.features) AS feature, unnest(m.coefficients) AS coefficient,
         generate_subscripts(m.features, 1) AS pos
  FROM risk_models m JOIN v USING (model_id) WHERE len(v.problems) = 0)
SELECT model_id, feature, coefficient, abs(coefficient) AS magnitude,
  CAST(row_number() OVER (PARTITION BY model_id ORDER BY abs(coefficient) DESC, pos) AS INTEGER)
    AS rank,
  CASE WHEN coefficient > 0 THEN 'raises Bajo' WHEN coefficient < 0 THEN 'raises Alto'
    ELSE 'none' END AS direction
FROM pairs
"""

_WS = r"'^[\s\pZ]+|[\s\pZ]+$'"

_FIRST_COPIES_CTE = """
req AS (SELECT * EXCLUDE (rn, n), n AS copies FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) AS rn,
         count(*) OVER (PARTITION BY request_id) AS n
  FROM score_requests) WHERE rn = 1)
"""

_ERROR_EXPR = f"""
  CASE WHEN gender IS NULL THEN 'missing:gender' WHEN age IS NULL THEN 'missing:age'
    WHEN nationality IS NULL THEN 'missing:nationality' WHEN product IS NULL THEN 'missing:product'
    WHEN NOT regexp_full_match(age, '[\\s\\pZ]*[+-]?[0-9]+[\\s\\pZ]*')
      OR TRY_CAST(regexp_replace(age, {_WS}, '', 'g') AS INTEGER) IS NULL
      OR TRY_CAST(regexp_replace(age, {_WS}, '', 'g') AS INTEGER) < 1 THEN 'age' END
"""

PARSE_REQUESTS_SQL = f"""
WITH {_FIRST_COPIES_CTE},
p AS (SELECT *, {_ERROR_EXPR} AS error FROM req)
SELECT request_id, error, gender,
  CASE WHEN error IS NULL THEN TRY_CAST(regexp_replace(age, {_WS}, '', 'g') AS INTEGER) END AS age,
  nationality, product,
  CAST(senior IS NOT NULL AS INTEGER) AS senior, CAST(disability IS NOT NULL AS INTEGER) AS disability,
  CAST(conflict_victim IS NOT NULL AS INTEGER) AS conflict_victim,
  CAST(indigenous IS NOT NULL AS INTEGER) AS indigenous, CAST(lgbtiq IS NOT NULL AS INTEGER) AS lgbtiq,
  CAST(association IS NOT NULL AS INTEGER) AS association,
  CAST(migrant IS NOT NULL AS INTEGER) AS migrant
FROM p
"""

_KEY = "upper(regexp_replace({c}, " + _WS + ", '', 'g'))"

_SCORED_CTE = f"""
{_FIRST_COPIES_CTE},
{VALID_BUNDLES_CTE},
active AS (SELECT model_id FROM risk_models WHERE status = 'active'
           ORDER BY created_at DESC, model_id DESC LIMIT 1),
base AS (
  SELECT r.*, coalesce(r.model_id, (SELECT model_id FROM active)) AS chosen,
    {_ERROR_EXPR} AS perr,
    TRY_CAST(regexp_replace(age, {_WS}, '', 'g') AS INTEGER) AS age_int
  FROM req r),
j AS (
  SELECT b.*, coalesce(b.perr, CASE WHEN len(v.problems) = 0 THEN NULL ELSE 'model' END) AS error,
    m.intercept, m.coefficients, m.age_mean, m.age_scale
  FROM base b LEFT JOIN v ON v.model_id = b.chosen LEFT JOIN risk_models m ON m.model_id = b.chosen),
enc AS (
  SELECT j.*, CAST([coalesce(gc.code, 0), (age_int - age_mean) / age_scale,
      CAST(senior IS NOT NULL AS INTEGER), coalesce(nc.code, 0), coalesce(pc.code, 0),
      CAST(disability IS NOT NULL AS INTEGER), CAST(conflict_victim IS NOT NULL AS INTEGER),
      CAST(indigenous IS NOT NULL AS INTEGER), CAST(lgbtiq IS NOT NULL AS INTEGER),
      CAST(association IS NOT NULL AS INTEGER), CAST(migrant IS NOT NULL AS INTEGER)]
      AS DOUBLE[]) AS x
  FROM j
  LEFT JOIN category_codes gc ON gc.model_id = j.chosen AND gc.feature = 'gender'
    AND gc.value = {_KEY.format(c='j.gender')}
  LEFT JOIN category_codes nc ON nc.model_id = j.chosen AND nc.feature = 'nationality'
    AND nc.value = {_KEY.format(c='j.nationality')}
  LEFT JOIN category_codes pc ON pc.model_id = j.chosen AND pc.feature = 'product'
    AND pc.value = {_KEY.format(c='j.product')}),
pred AS (
  SELECT enc.*, intercept + list_dot_product(CAST(coefficients AS DOUBLE[]), x) AS margin
  FROM enc WHERE error IS NULL),
pred2 AS (
  SELECT pred.*, 1 / (1 + exp(-margin)) AS p1, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS code,
    (SELECT code FROM category_codes c WHERE c.model_id = pred.chosen
       AND c.feature = 'risk_level' AND c.value = 'Alto') AS alto_code,
    (SELECT code FROM category_codes c WHERE c.model_id = pred.chosen
       AND c.feature = 'risk_level' AND c.value = 'Bajo') AS bajo_code
  FROM pred),
pred3 AS (
  SELECT request_id,
    coalesce((SELECT value FROM category_codes c WHERE c.model_id = pred2.chosen
       AND c.feature = 'risk_level' AND c.code = pred2.code), 'Clase Indefinida') AS risk_level,
    CASE alto_code WHEN 1 THEN p1 WHEN 0 THEN 1 - p1 ELSE 0.0 END AS p_high,
    CASE bajo_code WHEN 1 THEN p1 WHEN 0 THEN 1 - p1 ELSE 0.0 END AS p_low,
    margin
  FROM pred2),
scored AS (
  SELECT j.request_id, j.chosen AS model_id, j.error, p.risk_level,
    CASE p.risk_level WHEN 'Alto' THEN 'Vulnerable' WHEN 'Bajo' THEN 'No Vulnerable'
      ELSE p.risk_level END AS display,
    p.p_high, p.p_low, round_even(p.p_high * 100, 2) AS pct_high,
    round_even(p.p_low * 100, 2) AS pct_low
  FROM j LEFT JOIN pred3 p USING (request_id))
"""

SCORE_REQUESTS_BATCH_SQL = f"""
WITH {_SCORED_CTE}
SELECT * FROM scored
"""

ENCODE_REQUEST_FEATURES_SQL = f"""
WITH {_SCORED_CTE}
SELECT request_id, chosen AS model_id, x AS features FROM enc WHERE error IS NULL
"""

PREDICT_REQUESTS_SQL = f"""
WITH {_SCORED_CTE},
probs AS (
  SELECT p.request_id, map_from_entries(list(struct_pack(k := c.value,
      v := CASE c.code WHEN 1 THEN p2.p1 WHEN 0 THEN 1 - p2.p1 ELSE 0.0 END))) AS probabilities
  FROM pred3 p JOIN pred2 p2 USING (request_id)
  JOIN category_codes c ON c.model_id = p2.chosen AND c.feature = 'risk_level'
  GROUP BY p.request_id)
SELECT p.request_id, p2.chosen AS model_id, p.margin, p.risk_level, probs.probabilities,
  p.p_high, p.p_low
FROM pred3 p JOIN pred2 p2 USING (request_id) LEFT JOIN probs USING (request_id)
"""

ATTACH_RECOMMENDATIONS_SQL = f"""
WITH {_SCORED_CTE}
SELECT p.request_id, p.risk_level, a.position, a.action, a.follow_up
FROM pred3 p JOIN action_rules a ON a.risk_level = p.risk_level
"""

UNSEEN_REQUEST_VALUES_SQL = f"""
WITH {_SCORED_CTE},
long AS (
  SELECT request_id, chosen AS model_id, 'gender' AS feature, {_KEY.format(c='gender')} AS value
  FROM enc WHERE error IS NULL
  UNION ALL SELECT request_id, chosen, 'nationality', {_KEY.format(c='nationality')}
  FROM enc WHERE error IS NULL
  UNION ALL SELECT request_id, chosen, 'product', {_KEY.format(c='product')}
  FROM enc WHERE error IS NULL)
SELECT model_id, feature, value, count(*) AS n, min(request_id) AS first_request_id
FROM long l
WHERE NOT EXISTS (SELECT 1 FROM category_codes c WHERE c.model_id = l.model_id
                  AND c.feature = l.feature AND c.value = l.value)
GROUP BY ALL
"""

APPEND_PREDICTION_LOG_SQL = f"""
WITH {_SCORED_CTE}
SELECT r.received_at AS logged_at, s.request_id, s.model_id, r.gender, r.age,
  CASE WHEN r.senior IS NOT NULL THEN 'Si' ELSE 'No' END AS senior,
  CASE WHEN r.disability IS NOT NULL THEN 'Si' ELSE 'No' END AS disability,
  CASE WHEN r.conflict_victim IS NOT NULL THEN 'Si' ELSE 'No' END AS conflict_victim,
  CASE WHEN r.indigenous IS NOT NULL THEN 'Si' ELSE 'No' END AS indigenous,
  CASE WHEN r.lgbtiq IS NOT NULL THEN 'Si' ELSE 'No' END AS lgbtiq,
  CASE WHEN r.association IS NOT NULL THEN 'Si' ELSE 'No' END AS association,
  r.product, r.nationality, r.product_detail,
  CASE WHEN r.migrant IS NOT NULL THEN '1' ELSE '0' END AS migrant,
  s.risk_level, s.pct_high AS prob_vulnerable
FROM scored s JOIN req r USING (request_id)
WHERE s.error IS NULL
  AND s.request_id NOT IN (SELECT request_id FROM prediction_log WHERE request_id IS NOT NULL)
"""

REQUEST_ERROR_SUMMARY_SQL = f"""
WITH {_SCORED_CTE},
c AS (SELECT CAST(r.received_at AT TIME ZONE 'UTC' AS DATE) AS day, r.channel, s.error,
        count(*) AS n
      FROM scored s JOIN req r USING (request_id) GROUP BY ALL)
SELECT day, channel, error, n, n / sum(n) OVER (PARTITION BY day, channel) AS share
FROM c QUALIFY error IS NOT NULL
"""

LATE_REQUEST_REPORT_SQL = """
WITH r AS (
  SELECT request_id, arg_min(received_at, ingested_at) AS received_at,
    arg_min(channel, ingested_at) AS channel, min(ingested_at) AS first_ingested,
    count(*) AS copies
  FROM score_requests GROUP BY request_id)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, channel, count(*) AS requests,
  count(*) FILTER (WHERE (epoch_us(first_ingested) - epoch_us(received_at)) / 1e6 > 3600) AS late,
  max((epoch_us(first_ingested) - epoch_us(received_at)) / 1e6) AS max_lag_s,
  CAST(sum(copies - 1) AS BIGINT) AS retries
FROM r GROUP BY ALL
"""
