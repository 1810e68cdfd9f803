"""Jobs that split, oversample, tune, train and save the logistic risk model."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import recipe
from ..operators import features as feats
from ..operators import group_models, joint_fits, logistic, metrics, sampling, scoring
from ..session import cut_lineage, stored, table_path
from ..sources.bundles import MODEL_COLUMNS, read_bundle, save_bundle, validate_model_bundles
from ..sources.catalogue import claim_ids, put_in_use, run_path, save_models
from ..sources.tables import read_table
from . import registry_jobs


def encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(prepared, dictionary, encoded rows with record_id, features, label, risk_level)."""
    prepared = registry_jobs.prepared_registry_table(spark, data_dir).drop("through_batch")
    dictionary = cut_lineage(feats.label_encode_dictionary(prepared))  # a few values per feature
    enc = feats.encode_prepared(prepared, dictionary, keep=["risk_level"])
    return prepared, dictionary, enc


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rows with their split, stored: every later stage reads them several times."""
    _, _, enc = encoded(spark, data_dir)
    return stored(sampling.stratified_split(enc), "split-rows")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).where(F.col("split") == "train")


def resampled_rows(spark: SparkSession, data_dir: str, train: DataFrame | None = None
                   ) -> DataFrame:
    train = training_rows(spark, data_dir) if train is None else train
    rows = sampling.smote(train, sampling.neighbour_lists(train))
    return rows.where("NOT synthetic").unionByName(stored(rows.where("synthetic"), "synthetic-rows"))


def folded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_folds(resampled_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test assignment of every prepared record, 20% test by class."""
    _, _, enc = encoded(spark, data_dir)
    return sampling.stratified_split(enc).select("record_id", "risk_level", "split")


def minority_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest minority neighbours of minority training records."""
    return sampling.minority_knn(training_rows(spark, data_dir)).drop("neighbor")


def approx_minority_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate (LSH) nearest minority neighbours of minority training records."""
    return sampling.approx_minority_knn(training_rows(spark, data_dir)).drop("neighbor")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows up to class balance."""
    return resampled_rows(spark, data_dir).select("record_id", "features", "label", "synthetic")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds over the oversampled training rows."""
    return folded_rows(spark, data_dir).select("record_id", "synthetic", "features", "label",
                                               "fold")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the registry, the split and the oversampled training set."""
    split = split_rows(spark, data_dir)
    train = split.where(F.col("split") == "train")
    resampled = resampled_rows(spark, data_dir, train)
    names = F.broadcast(split.select("label", "risk_level").distinct())  # at most two classes
    return sampling.class_balance({
        "all": split,
        "train": train,
        "test": split.where(F.col("split") == "test"),
        "train_resampled": resampled.select("label").join(names, "label"),
    })


def fit_logistic(spark: SparkSession, data_dir: str, c: float = 1.0, penalty: str = "l2"
                 ) -> DataFrame:
    """Coefficients of one penalised fit on the oversampled training rows."""
    coefs = logistic.fit_logistic(resampled_rows(spark, data_dir), c, penalty)
    return logistic.coefficient_table(spark, coefs)


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 and class counts of every (candidate, fold) fit."""
    counted = logistic.distinct_rows(folded_rows(spark, data_dir), "fold", "features", "label")
    fits = joint_fits.fit_jointly(counted, logistic.candidates())
    return logistic.cross_validated_scores(counted, fits.where(F.col("fold") != joint_fits.ALL_ROWS))


def catalogue_home(spark: SparkSession, data_dir: str) -> str:
    """The folder of the models trained on ``data_dir``."""
    return table_path(spark, "model_catalogue", data_dir)


def _highest_id(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "risk_models").agg(F.max("model_id")).first()[0] or 0


def train_and_save(spark: SparkSession, data_dir: str, out_path: str | None = None) -> dict | None:
    """The whole training run: prepare, encode, split, oversample, tune, refit,
    evaluate on the hold-out and save the bundle under a new id. Returns the run's results,
    or None if there are no records."""
    prepared, dictionary, rows = encoded(spark, data_dir)
    scale = feats.age_scaling(prepared).first()
    if scale["mean"] is None:
        return None
    split = stored(sampling.stratified_split(rows), "split-rows")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    resampled = resampled_rows(spark, data_dir, train)
    ranking, cv, chosen = joint_fits.grid_search(sampling.stratified_folds(resampled), logistic.candidates())
    best = chosen.first()
    coefs = best["coefficients"]
    scored = logistic.predict_with(test, coefs).withColumn("model_id", F.lit(0))
    acc = metrics.accuracy(scored).first()
    f1 = metrics.weighted_metrics(scored).first()
    auc = metrics.roc_auc(scored).first()
    home = catalogue_home(spark, data_dir)
    [model_id] = claim_ids(spark, home, above=_highest_id(spark, data_dir))
    bundle = {
        "model_id": model_id, "created_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        "status": "draft", "penalty": best["penalty"], "c": float(best["c"]),
        "intercept": coefs[-1], "age_mean": float(scale["mean"]),
        "age_scale": float(scale["scale"]), "features": list(recipe.FEATURES),
        "coefficients": coefs[:-1],
    }
    path = out_path or run_path(home, model_id)
    save_bundle(spark, path, bundle, dictionary)
    return {"bundle": bundle, "path": path, "ranking": ranking, "cv": cv, "prepared": prepared, "test": test,
            "n_train": train.count(), "n_test": test.count(), "n_resampled": resampled.count(),
            "accuracy": acc["accuracy"] if acc else None, "f1": f1["f1"] if f1 else None,
            "auc": auc["auc"] if auc else None}


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated F1 and rank of the eight candidates; the chosen one is
    refit on all training rows and saved as a bundle."""
    run = train_and_save(spark, data_dir)
    if run is None:
        return spark.createDataFrame([], "c double, penalty string, mean_f1 double, rank int, chosen boolean")
    return run["ranking"].select("c", "penalty", "mean_f1", "rank", "chosen")


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the trained, evaluated and saved model."""
    run = train_and_save(spark, data_dir)
    rows = []
    if run:
        b = run["bundle"]
        rows = [(b["model_id"], b["created_at"], b["penalty"], b["c"], b["intercept"], b["age_mean"],
                 b["age_scale"], b["features"], b["coefficients"], run["n_train"], run["n_test"],
                 run["n_resampled"], run["accuracy"], run["f1"], run["auc"], run["path"])]
    return spark.createDataFrame(rows, (
        "model_id bigint, created_at timestamp, penalty string, c double, intercept double, "
        "age_mean double, age_scale double, features array<string>, "
        "coefficients array<double>, n_train bigint, n_test bigint, n_resampled bigint, "
        "test_accuracy double, test_f1 double, test_auc double, bundle_path string"))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model, compare it with the active one on the same hold-out records, and put
    the better one into use. The comparison starts from the given models, whatever earlier
    runs promoted."""
    out = ("n_test bigint, current_model_id bigint, current_accuracy double, current_f1 double, current_auc double, "
           "new_model_id bigint, new_accuracy double, new_f1 double, new_auc double, promoted boolean, in_use bigint")
    run = train_and_save(spark, data_dir)
    if run is None:
        return spark.createDataFrame([], out)
    models, codes = read_table(spark, data_dir, "risk_models"), read_table(spark, data_dir, "category_codes")
    usable = validate_model_bundles(models, codes).select("model_id", "usable")
    active = (models.where(F.col("status") == "active").join(usable, "model_id")
              .orderBy(F.desc("created_at"), F.desc("model_id")).select("model_id", "usable").first())
    current, new = active.model_id if active and active.usable else None, run["bundle"]["model_id"]
    new_models, new_codes = read_bundle(spark, run["path"])
    models = models.select(*MODEL_COLUMNS).unionByName(new_models)
    codes = codes.select(new_codes.columns).unionByName(new_codes)
    held_out = run["prepared"].join(run["test"].select("record_id"), "record_id", "left_semi")
    scored = cut_lineage(scoring.score_registry(held_out, models, codes, [i for i in (current, new) if i is not None]))
    figures = {i: [] for i in (current, new)}
    for measure, name in ((metrics.accuracy, "accuracy"), (metrics.weighted_metrics, "f1"), (metrics.roc_auc, "auc")):
        found = {r.model_id: r[name] for r in measure(scored).collect()}  # at most two models
        for i, of in figures.items():
            of.append(found.get(i))
    promoted = current is None or figures[new][1] > figures[current][1]
    latest = models.agg(F.max("created_at") + F.expr("INTERVAL 1 SECOND")).scalar()
    mine = F.col("model_id") == new
    put_in_use(models.withColumn("status", F.when(mine & F.lit(promoted), "active").otherwise(F.col("status")))
               .withColumn("created_at", F.when(mine, latest).otherwise(F.col("created_at"))),
               codes, catalogue_home(spark, data_dir))
    return spark.createDataFrame([(run["n_test"], current, *figures[current], new, *figures[new], promoted,
                                   new if promoted else current)], out)


def train_municipal_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model for each municipality, trained and evaluated on its own registry alone, and one
    saved bundle for each that has enough records of both levels."""
    by = "municipality_code"
    found = group_models.train_group_models(registry_jobs.municipal_median_levels(spark, data_dir), by)
    towns = sorted(r[by] for r in found.models.select(by).collect())  # no more than there are municipalities
    if towns:
        home = catalogue_home(spark, data_dir)
        ids = claim_ids(spark, home, len(towns), _highest_id(spark, data_dir))
        named = F.broadcast(spark.createDataFrame(list(zip(towns, ids)), f"{by} long, model_id long"))
        coefs = F.col("coefficients")
        models = found.models.join(named, by).select(
            "model_id", F.current_timestamp().alias("created_at"), F.lit("draft").alias("status"), "penalty", "c",
            F.element_at(coefs, -1).alias("intercept"), "age_mean", "age_scale",
            F.array(*map(F.lit, recipe.FEATURES)).alias("features"),
            F.slice(coefs, 1, len(recipe.FEATURES)).alias("coefficients"), by)
        save_models(models, found.dictionary.join(named, by).select("model_id", "feature", "value", "code"),
                    run_path(home, ids[0]))
    return found.report


def resample_in_fold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search where oversampling happens inside each training fold only, and
    every fold is scored on its original (not synthetic) rows."""
    train = training_rows(spark, data_dir).withColumn("synthetic", F.lit(False))
    folded = cut_lineage(sampling.stratified_folds(
        train.select("record_id", "features", "label", "synthetic")))
    samples = []
    for f in range(recipe.FOLDS):
        inner = folded.where(F.col("fold") != f).select("record_id", "features", "label")
        resampled = sampling.smote(inner, sampling.neighbour_lists(inner))
        # Counted at once, so that only one fold's sample and neighbours are held at a time.
        samples.append(logistic.distinct_rows(resampled, "features", "label").withColumn(
            "left_out", F.lit(f).cast("long")))
    fits = joint_fits.fit_jointly(reduce(DataFrame.union, samples), logistic.candidates(), folds=0, by="left_out")
    counted = logistic.distinct_rows(folded, "fold", "features", "label")
    cv = logistic.cross_validated_scores(counted, fits.drop("fold").withColumnRenamed("left_out", "fold"))
    return logistic.rank_candidates(cv).select("c", "penalty", "mean_f1", "rank", "chosen")
