"""The prediction log: one vocabulary for its mixed labels and flags, checks
against today's rule, and monthly drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import recipe
from ..functions.text import parse_flag, strip_ws, utc_month

LOG_COLUMNS = ["logged_at", "request_id", "model_id", "gender", "age", "senior", "disability",
               "conflict_victim", "indigenous", "lgbtiq", "association", "product",
               "nationality", "product_detail", "migrant", "risk_level", "prob_vulnerable"]
LOG_FLAGS = ["senior", "disability", "conflict_victim", "indigenous", "lgbtiq", "association"]

# Logged labels in both vocabularies, upper-cased, and the level each stands for.
LEVEL_SYNONYMS = {"ALTO": "Alto", "VULNERABLE": "Alto", "BAJO": "Bajo", "NO VULNERABLE": "Bajo"}


def canonical_level(c: str | Column) -> Column:
    key = F.upper(strip_ws(F.col(c) if isinstance(c, str) else c))
    mapping = F.create_map(*[F.lit(x) for kv in LEVEL_SYNONYMS.items() for x in kv])
    return F.element_at(mapping, key)


def prediction_log_normalize(log: DataFrame) -> DataFrame:
    """Distinct log rows with copies, canonical level, numeric age and 0/1 flags."""
    distinct = log.groupBy(*LOG_COLUMNS).agg(F.count("*").alias("copies"))
    age = strip_ws("age")
    return distinct.select(
        "logged_at", "request_id", "model_id", "risk_level",
        canonical_level("risk_level").alias("level"), "age",
        F.when(age.rlike("^[0-9]+$"), age.try_cast("int")).alias("age_int"),
        *[parse_flag(c).alias(f"{c}_flag") for c in LOG_FLAGS],
        F.col("migrant").eqNullSafe("1").cast("int").alias("migrant_flag"), "prob_vulnerable", "copies")


def prediction_log_disagreement(normalized: DataFrame, median_score: Column) -> DataFrame:
    """Logged rows whose level differs from today's rule applied to their answers."""
    score = ((F.coalesce(F.col("age_int") > recipe.SENIOR_AGE, F.lit(False))).cast("int")
             + F.col("disability_flag") + F.col("conflict_victim_flag")
             + F.col("indigenous_flag"))
    scored = normalized.withColumn("score", score.cast("int")).withColumn(
        "rule_level", F.when(F.col("score") > median_score, F.lit(recipe.HIGH))
        .otherwise(F.lit(recipe.LOW)))
    return scored.where(F.col("level").isNotNull() & (F.col("level") != F.col("rule_level"))
                        ).select("logged_at", "request_id", "level", "rule_level", "score",
                                 "copies")


def prediction_drift_monthly(log: DataFrame) -> DataFrame:
    """Share of high-risk labels and mean logged probability per UTC month."""
    level = canonical_level("risk_level")
    return log.groupBy(utc_month("logged_at").alias("month")).agg(
        F.count("*").alias("n"), F.count(level).alias("n_labelled"),
        F.count_if(level == recipe.HIGH).alias("_n_alto"),
        F.avg("prob_vulnerable").alias("mean_prob"),
        F.count("prob_vulnerable").alias("n_prob")).select(
        "month", "n", "n_labelled",
        F.when(F.col("n_labelled") > 0, F.col("_n_alto") / F.col("n_labelled")).alias("share_alto"),
        "mean_prob", "n_prob")
