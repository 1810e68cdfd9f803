"""Model input: category dictionaries, age scaling, the feature vector, one-hot codes.

Dictionaries are tiny (lumping bounds each feature to a handful of values), so
lookups use a map built once by a scalar subquery instead of a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import recipe


def label_encode_dictionary(prepared: DataFrame,
                            features=recipe.DICTIONARY_FEATURES) -> DataFrame:
    """(feature, value, code): codes 0..n-1 in code-point order of the distinct values."""
    # Few combinations are left of all records before each becomes a row per feature.
    long = prepared.select(*[F.col(f).cast("string").alias(f) for f in features]).distinct().unpivot(
        [], list(features), "feature", "value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("value")
    return distinct.select("feature", "value",
                           (F.row_number().over(w) - 1).cast("int").alias("code"))


def dictionary_map(dictionary: DataFrame, feature: str) -> Column:
    """A ``map<value, code>`` column for one feature, computed once as a scalar."""
    return (dictionary.where(F.col("feature") == feature)
            .agg(F.map_from_entries(F.collect_list(F.struct("value", "code"))))
            .scalar())


def age_scaling(prepared: DataFrame) -> DataFrame:
    """One row: mean and population deviation of age (1 when the deviation is 0)."""
    return prepared.agg(F.avg("age").alias("mean"), F.stddev_pop("age").alias("_sd")).select(
        "mean", F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"))


def standard_scale_age(prepared: DataFrame) -> DataFrame:
    """age_scaled = (age - mean) / scale, with mean and scale repeated on every row."""
    stats = age_scaling(prepared).select(F.struct("mean", "scale")).scalar()
    return prepared.select(
        "record_id", "age",
        ((F.col("age") - stats["mean"]) / stats["scale"]).alias("age_scaled"),
        stats["mean"].alias("mean"), stats["scale"].alias("scale"))


def _feature_exprs(dictionary: DataFrame, age_scaled: Column) -> list[Column]:
    maps = {f: dictionary_map(dictionary, f) for f in recipe.ENCODED_FEATURES}
    out = []
    for f in recipe.FEATURES:
        if f in maps:
            out.append(F.element_at(maps[f], F.col(f)).cast("double"))
        elif f == "age":
            out.append(age_scaled.cast("double"))
        else:
            out.append(F.col(f).cast("double"))
    return out


def encode_prepared(prepared: DataFrame, dictionary: DataFrame | None = None,
                    keep=()) -> DataFrame:
    """(record_id, features, label, *keep): the eleven features in training order and
    the risk-level code. Dictionary and scaling are fitted on ``prepared`` itself."""
    if dictionary is None:
        dictionary = label_encode_dictionary(prepared)
    stats = age_scaling(prepared).select(F.struct("mean", "scale")).scalar()
    age_scaled = (F.col("age") - stats["mean"]) / stats["scale"]
    label_map = dictionary_map(dictionary, "risk_level")
    return prepared.select(
        "record_id",
        F.array(*_feature_exprs(dictionary, age_scaled)).alias("features"),
        F.element_at(label_map, F.col("risk_level")).cast("int").alias("label"),
        *keep)


def assemble_features(prepared: DataFrame) -> DataFrame:
    """(record_id, features, label) for every prepared record."""
    return encode_prepared(prepared)


def one_hot_categories(prepared: DataFrame, dictionary: DataFrame | None = None,
                       features=recipe.ENCODED_FEATURES) -> DataFrame:
    """(record_id, feature, indicator): a 0/1 array as long as the feature's dictionary."""
    if dictionary is None:
        dictionary = label_encode_dictionary(prepared)
    # Codes and sizes become plain columns first: a subquery may not sit inside a lambda.
    coded = prepared.select("record_id", *[
        c for f in features for c in (
            F.element_at(dictionary_map(dictionary, f), F.col(f)).alias(f"_code_{f}"),
            F.size(F.map_keys(dictionary_map(dictionary, f))).alias(f"_size_{f}"))])
    def indicator_of(f):
        code = F.col(f"_code_{f}")
        return F.transform(F.sequence(F.lit(0), F.col(f"_size_{f}") - 1),
                           lambda i: F.when(i == code, 1).otherwise(0))

    rows = []
    for f in features:
        indicator = indicator_of(f)
        rows.append(F.struct(F.lit(f).alias("feature"), indicator.alias("indicator")))
    # One scan: each record yields one row per feature.
    return coded.select("record_id", F.inline(F.array(*rows)))
