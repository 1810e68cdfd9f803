"""Saved model bundles: coefficients and scaling in ``risk_models``, encoder
dictionaries in ``category_codes``.

A bundle is usable only when every part scoring needs is present. Both tables
are small and fixed in size (one row per saved model, one per dictionary entry),
so the model catalog built here is broadcast to the scoring jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import recipe

MODEL_COLUMNS = ["model_id", "created_at", "status", "penalty", "c", "intercept", "age_mean",
                 "age_scale", "features", "coefficients"]


def _codes_per_model(codes: DataFrame) -> DataFrame:
    def feature_map(feature: str) -> Column:
        entry = F.when(F.col("feature") == feature, F.struct("value", "code"))
        return F.map_from_entries(F.collect_list(entry)).alias(f"{feature}_codes")

    return codes.groupBy("model_id").agg(
        F.count("*").alias("n_codes"),
        *[feature_map(f) for f in recipe.DICTIONARY_FEATURES])


def validate_model_bundles(models: DataFrame, codes: DataFrame) -> DataFrame:
    """(model_id, status, usable, problems, n_codes) for every saved bundle."""
    per_model = _codes_per_model(codes)
    joined = models.join(per_model, "model_id", "left")
    standard = F.array(*[F.lit(f) for f in recipe.FEATURES])
    checks = [
        (F.col("coefficients").isNull()
         | (F.size("coefficients") != F.size("features")), "coefficients"),
        (F.col("features") != standard, "features"),
        (F.col("age_scale") == 0, "age_scale"),
    ]
    for f in recipe.DICTIONARY_FEATURES:
        missing = F.coalesce(F.size(F.col(f"{f}_codes")), F.lit(0)) == 0
        checks.append((missing, f"codes:{f}"))
    problems = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(True)), F.lit(name))
                                  for c, name in checks]), lambda x: x.isNotNull())
    return joined.select("model_id", "status", F.size(problems).eqNullSafe(0).alias("usable"),
                         problems.alias("problems"),
                         F.coalesce("n_codes", F.lit(0)).cast("long").alias("n_codes"))


def model_catalog(models: DataFrame, codes: DataFrame) -> DataFrame:
    """Every bundle with its validation result and one ``value -> code`` map per
    dictionary feature, plus ``risk_by_code`` (code -> risk level)."""
    per_model = _codes_per_model(codes)
    valid = validate_model_bundles(models, codes).select("model_id", "usable", "problems")
    return (models.join(per_model, "model_id", "left").join(valid, "model_id")
            .withColumn("risk_by_code", F.map_from_arrays(
                F.map_values("risk_level_codes"), F.map_keys("risk_level_codes"))))


def active_model_id(models: DataFrame) -> Column:
    """The 'active' model with the latest created_at, as a scalar."""
    return (models.where(F.col("status") == "active")
            .orderBy(F.desc("created_at"), F.desc("model_id")).limit(1)
            .select("model_id").scalar())


class IncompleteBundleError(ValueError):
    """Raised when a bundle lacks a part that scoring needs."""


def load_model(models: DataFrame, codes: DataFrame, model_id: int) -> dict:
    """The bundle ``model_id`` as a plain dict, refusing incomplete bundles.

    Only the one requested row reaches the driver.
    """
    row = model_catalog(models, codes).where(F.col("model_id") == model_id).first()
    if row is None:
        raise IncompleteBundleError(f"model {model_id} does not exist")
    if not row["usable"]:
        raise IncompleteBundleError(
            f"model {model_id} is incomplete: missing or invalid {', '.join(row['problems'])}")
    return row.asDict(recursive=True)


def read_bundle(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The model and dictionary tables that ``save_bundle`` wrote under ``path``."""
    return tuple(spark.read.parquet(os.path.join(path, t)) for t in ("risk_models", "category_codes"))


def save_bundle(spark: SparkSession, path: str, bundle: dict, dictionary: DataFrame) -> str:
    """Write a bundle as ``risk_models`` and ``category_codes`` tables under ``path``.

    ``bundle`` holds the ``MODEL_COLUMNS`` values; ``dictionary`` has
    (feature, value, code). Incomplete bundles are refused before anything is written.
    """
    coefs = bundle.get("coefficients")
    problems = []
    if coefs is None or len(coefs) != len(bundle.get("features") or []):
        problems.append("coefficients")
    if list(bundle.get("features") or []) != recipe.FEATURES:
        problems.append("features")
    if not bundle.get("age_scale"):
        problems.append("age_scale")
    present = {r["feature"] for r in dictionary.select("feature").distinct().collect()}
    problems += [f"codes:{f}" for f in recipe.DICTIONARY_FEATURES if f not in present]
    if problems:
        raise IncompleteBundleError("refusing to save incomplete bundle: " + ", ".join(problems))
    schema = ("model_id bigint, created_at timestamp, status string, penalty string, c double, "
              "intercept double, age_mean double, age_scale double, features array<string>, "
              "coefficients array<double>")
    # The model comes last: once it can be seen, it is complete.
    (dictionary.select(F.lit(bundle["model_id"]).cast("long").alias("model_id"), "feature",
                       "value", F.col("code").cast("int"))
     .write.mode("overwrite").parquet(os.path.join(path, "category_codes")))
    spark.createDataFrame([tuple(bundle[c] for c in MODEL_COLUMNS)], schema).write.mode(
        "overwrite").parquet(os.path.join(path, "risk_models"))
    return path
