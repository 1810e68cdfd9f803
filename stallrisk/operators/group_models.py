"""A risk model of its own for each group of records, such as each municipality.

Every step of the training runs over all groups at once and keeps to the group's own rows:
category codes, age scaling, split, neighbours, oversampling, choice of candidate and
evaluation. There is no loop over groups, and a large group spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import recipe
from ..functions.joins import join_small
from ..session import cut_lineage
from . import joint_fits, logistic, metrics, sampling


@dataclass
class GroupModels:
    """``report`` has a row for each group, ``models`` one for each trained one (group, c, penalty,
    age_mean, age_scale, coefficients with the intercept last), ``dictionary`` the category codes of
    all, and ``folded`` the oversampled training rows."""

    report: DataFrame
    models: DataFrame
    dictionary: DataFrame
    folded: DataFrame


def group_dictionaries(prepared: DataFrame, by: str) -> DataFrame:
    """(group, feature, value, code): codes 0..n-1 in code-point order of the group's own values."""
    long = prepared.select(by, *recipe.DICTIONARY_FEATURES).unpivot(
        [by], list(recipe.DICTIONARY_FEATURES), "feature", "value").distinct()
    order = Window.partitionBy(by, "feature").orderBy("value")
    return long.select(by, "feature", "value", (F.row_number().over(order) - 1).cast("int").alias("code"))


def encode_within_groups(prepared: DataFrame, dictionary: DataFrame, scaling: DataFrame, by: str) -> DataFrame:
    """(record_id, group, features, label) under each group's own codes and age scaling."""
    maps = dictionary.groupBy(by).agg(*[
        F.map_from_entries(F.collect_list(F.when(F.col("feature") == f, F.struct("value", "code")))).alias(f"_{f}")
        for f in recipe.DICTIONARY_FEATURES])
    rows = join_small(prepared, cut_lineage(maps.join(scaling, by)), [by])
    values = {f: F.element_at(f"_{f}", F.col(f)) for f in recipe.DICTIONARY_FEATURES}
    values["age"] = (F.col("age") - F.col("age_mean")) / F.col("age_scale")
    features = F.array(*[values.get(f, F.col(f)).cast("double") for f in recipe.FEATURES])
    return rows.select("record_id", by, features.alias("features"), values["risk_level"].cast("int").alias("label"))


def train_group_models(prepared: DataFrame, by: str, candidates=None) -> GroupModels:
    """Train and evaluate a model for each group of ``prepared`` by the whole number ``by``.

    A group is trained if its oversampled rows have at least one of each class for every
    fold. The number of groups must be bounded, as their fits come to the driver.
    """
    prepared = cut_lineage(prepared)
    dictionary = cut_lineage(group_dictionaries(prepared, by))
    spread = F.stddev_pop("age")
    scaling = prepared.groupBy(by).agg(F.avg("age").alias("age_mean"), F.when(spread == 0, 1.0).otherwise(spread).alias("age_scale"))
    split = cut_lineage(sampling.stratified_split(
        encode_within_groups(prepared, dictionary, scaling, by), label="label", by=[by]))
    train, test = (split.where(F.col("split") == s).drop("split") for s in ("train", "test"))
    resampled = cut_lineage(sampling.smote(train, sampling.neighbour_lists(train, by=by), by=by))
    classes = [F.count_if(F.col("label") == k) for k in (0, 1)]
    sizes = cut_lineage(resampled.groupBy(by).agg(
        F.count_if("synthetic").alias("n_synthetic"), (F.least(*classes) >= recipe.FOLDS).alias("trained")))
    folded = cut_lineage(sampling.stratified_folds(
        join_small(resampled, sizes.where("trained").select(by), [by]), by=[by]))
    _, _, chosen = joint_fits.grid_search(folded, candidates or logistic.candidates(), by=by)
    chosen = cut_lineage(chosen)
    margin = logistic.margin("coefficients", "features")
    scored = join_small(test, chosen, [by]).select(by, "label", F.when(margin > 0, 1).otherwise(0).alias("prediction"))
    scores = metrics.accuracy(scored, [by]).join(metrics.weighted_metrics(scored, [by]), by)
    counts = split.groupBy(by).agg(F.count("*").alias("n_records"), F.count_if(F.col("split") == "train").alias("n_train"),
                                   F.count_if(F.col("split") == "test").alias("n_test"))
    report = (counts.join(sizes, by, "left").join(chosen.select(by, "c", "penalty"), by, "left")
              .join(scores.select(by, "accuracy", "f1"), by, "left")
              .select(by, F.coalesce("trained", F.lit(False)).alias("trained"), "n_records", "n_train",
                      F.coalesce("n_synthetic", F.lit(0)).cast("long").alias("n_synthetic"), "n_test", "c", "penalty",
                      "accuracy", "f1"))
    return GroupModels(report, chosen.join(scaling, by), dictionary, folded)
