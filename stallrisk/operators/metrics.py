"""Evaluation of predictions against labels, per model.

Inputs are ``(model_id, label, prediction, p1)`` rows; codes are 0 for 'Alto'
and 1 for 'Bajo'. Everything reduces to per-model counts first (confusion cells,
per-score class counts), so only small tables are windowed or joined.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import recipe
from ..functions.quantiles import exact_quantiles
from ..functions.ranking import row_number_by_bucket, running_total_by_bucket

CLASS_NAMES = {0: recipe.HIGH, 1: recipe.LOW}
BY = ["model_id"]


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isNotNull())


def accuracy(df: DataFrame, by=BY, models: DataFrame | None = None) -> DataFrame:
    """n, correct and their ratio (null when n is 0). ``models`` lists the models that get
    a row even if they have no labelled record."""
    counts = labelled(df).groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    if models is not None:
        counts = models.join(counts, by, "left").fillna(0, ["n", "correct"])
    return counts.withColumn(
        "accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")))


def confusion_matrix(df: DataFrame, by=BY, models: DataFrame | None = None) -> DataFrame:
    """Counts for all four (label, prediction) cells, zeros included, of every model in
    ``df`` or, if given, in ``models``."""
    counts = labelled(df).groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"))
                      for a in (0, 1) for b in (0, 1)])
    grid = (labelled(df).select(*by).distinct() if models is None else models).select(*by, F.inline(cells))
    return (grid.join(counts, [*by, "label", "prediction"], "left")
            .select(*by, F.col("label").cast("int"), F.col("prediction").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def per_class(df: DataFrame, by=BY, weight: str | None = None) -> DataFrame:
    """Precision, recall, F1 and support of each class present in labels or predictions.
    ``weight`` names a column of row multiplicities; without it each row counts 1."""
    n = (F.col(weight) if weight else F.lit(1)).cast("long")
    none = F.lit(0).cast("long")
    long = labelled(df).select(*by, F.inline(F.array(
        F.struct(F.col("label").alias("cls"), n.alias("is_true"),
                 F.when(F.col("label") == F.col("prediction"), n).otherwise(none).alias("hit"),
                 none.alias("is_pred")),
        F.struct(F.col("prediction").alias("cls"), none.alias("is_true"), none.alias("hit"),
                 n.alias("is_pred")))))
    counts = long.groupBy(*by, "cls").agg(
        F.sum("is_true").alias("support"), F.sum("hit").alias("tp"),
        F.sum("is_pred").alias("predicted"))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    out = counts.select(*by, "cls", precision.alias("precision"), recall.alias("recall"),
                        F.col("support").cast("long").alias("support"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1)


def weighted_metrics(df: DataFrame, by=BY) -> DataFrame:
    """Support-weighted precision, recall and F1."""
    pc = per_class(df, by)
    n = F.sum("support")
    return pc.groupBy(*by).agg(
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"))


def classification_report(df: DataFrame, by=BY) -> DataFrame:
    """Per-class rows, then accuracy, macro avg and weighted avg."""
    pc = per_class(df, by)
    names = F.create_map(*[F.lit(x) for kv in CLASS_NAMES.items() for x in kv])
    classes = pc.select(*by, F.coalesce(F.element_at(names, F.col("cls")),
                                        F.col("cls").cast("string")).alias("row"),
                        "precision", "recall", "f1", "support")
    acc = accuracy(df, by).select(*by, F.lit("accuracy").alias("row"),
                                  F.lit(None).cast("double").alias("precision"),
                                  F.lit(None).cast("double").alias("recall"),
                                  F.col("accuracy").alias("f1"), F.col("n").alias("support"))
    n = F.sum("support")
    macro = pc.groupBy(*by).agg(
        F.lit("macro avg").alias("row"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), n.cast("long").alias("support"))
    weighted = pc.groupBy(*by).agg(
        F.lit("weighted avg").alias("row"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"), n.cast("long").alias("support"))
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


def _score_counts(df: DataFrame, by=BY) -> DataFrame:
    """(by, p1, pos, neg): class counts per distinct score."""
    return labelled(df).groupBy(*by, "p1").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))


def roc_auc(df: DataFrame, by=BY, buckets: int = 1 << 16) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half.

    Computed from per-score class counts: each positive at score s beats the
    negatives below s and ties with those at s. Negatives below s come from a
    running sum ordered by score, bucketed on the score so no single task has
    to hold a whole model's scores.
    """
    sc = _score_counts(df, by).withColumn("_bucket", F.floor(F.col("p1") * buckets))
    run = running_total_by_bucket(sc, by, "_bucket", ["p1"], F.col("neg"), "_neg_upto")
    terms = run.select(*by, "pos", "neg",
                       (F.col("pos") * (F.col("_neg_upto") - F.col("neg") * 0.5)).alias("_w"))
    agg = terms.groupBy(*by).agg(F.sum("pos").cast("long").alias("n_pos"),
                                 F.sum("neg").cast("long").alias("n_neg"),
                                 F.sum("_w").alias("_w"))
    return agg.select(*by, "n_pos", "n_neg", F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_w") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def roc_curve(df: DataFrame, by=BY, buckets: int = 1 << 16) -> DataFrame:
    """ROC points per distinct score (descending) after a +infinity start point;
    inner points whose count steps in and out are equal are dropped.

    Scores are bucketed, as in ``roc_auc``. One row per bucket carries what the bucket needs
    to know of the others: the counts above it and the step at the next lower score.
    """
    step = F.struct("neg", "pos")
    sc = _score_counts(df, by).withColumn("_bucket", -F.floor(F.col("p1") * buckets))
    below = Window.partitionBy(*by).orderBy("_bucket")
    above = below.rowsBetween(Window.unboundedPreceding, -1)
    edges = sc.groupBy(*by, "_bucket").agg(
        F.sum("neg").alias("_neg"), F.sum("pos").alias("_pos"), F.max_by(step, "p1").alias("_top")).select(
        *by, "_bucket", F.coalesce(F.sum("_neg").over(above), F.lit(0)).alias("_fp"),
        F.coalesce(F.sum("_pos").over(above), F.lit(0)).alias("_tp"), F.lead("_top").over(below).alias("_next_top"))
    order = Window.partitionBy(*by, "_bucket").orderBy(F.desc("p1"))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    points = sc.join(F.broadcast(edges), [*by, "_bucket"]).select(
        *by, "_bucket", F.col("p1").alias("threshold"), (F.col("_fp") + F.sum("neg").over(upto)).alias("fp"),
        (F.col("_tp") + F.sum("pos").over(upto)).alias("tp"),
        F.coalesce(F.lead(step).over(order), "_next_top").eqNullSafe(step).alias("_redundant"))
    totals = sc.groupBy(*by).agg(F.sum("neg").alias("_n_neg"), F.sum("pos").alias("_n_pos"))
    start = totals.select(*by, F.lit(-buckets - 1).cast("long").alias("_bucket"),
                          F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("fp"),
                          F.lit(0).cast("long").alias("tp"))
    kept = start.unionByName(points.where(~F.col("_redundant")).drop("_redundant"))
    return row_number_by_bucket(kept, by, "_bucket", [F.desc("threshold")], "position").join(totals, by).select(
        *by, F.col("position").cast("int").alias("position"), "threshold",
        F.when(F.col("_n_neg") > 0, F.col("fp") / F.col("_n_neg")).alias("fpr"),
        F.when(F.col("_n_pos") > 0, F.col("tp") / F.col("_n_pos")).alias("tpr"))


def probability_histogram(df: DataFrame, by=BY) -> DataFrame:
    """Density histogram of p1 per true label, bin width chosen automatically
    (the smaller of Sturges and Freedman-Diaconis; Sturges when the IQR is 0)."""
    keys = [*by, "label"]
    data = labelled(df)
    stats = data.groupBy(*keys).agg(F.count("*").alias("n"), F.min("p1").alias("lo"), F.max("p1").alias("hi")).join(
        exact_quantiles(data, keys, "p1", [0.25, 0.75]).withColumnRenamed("quantiles", "_q"), keys)
    span = F.col("hi") - F.col("lo")
    iqr = F.col("_q")[1] - F.col("_q")[0]
    sturges = span / (F.log2(F.col("n")) + 1)
    fd = 2 * iqr * F.pow(F.col("n"), -1.0 / 3)
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(span > 0, F.greatest(F.ceil(span / width), F.lit(1))).otherwise(F.lit(1))
    edges = stats.select(*keys, "n", F.when(span > 0, F.col("lo")).otherwise(F.col("lo") - 0.5)
                         .alias("lo"),
                         F.when(span > 0, F.col("hi")).otherwise(F.col("hi") + 0.5).alias("hi"),
                         bins.cast("int").alias("bins"))
    idx = F.least(F.floor((F.col("p1") - F.col("lo")) / (F.col("hi") - F.col("lo"))
                          * F.col("bins")) + 1, F.col("bins")).cast("int")
    counts = (data.join(F.broadcast(edges), keys).groupBy(*keys, idx.alias("bin"))
              .agg(F.count("*").alias("count")))
    grid = edges.select(*keys, "n", "lo", "hi", "bins",
                        F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    step = (F.col("hi") - F.col("lo")) / F.col("bins")
    lower = F.col("lo") + (F.col("bin") - 1) * step
    upper = F.when(F.col("bin") == F.col("bins"), F.col("hi")).otherwise(F.col("lo") + F.col("bin")
                                                                         * step)
    return (grid.join(counts, [*keys, "bin"], "left")
            .select(*keys, F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"), "n")
            .withColumn("density", F.col("count") / (F.col("n") * (F.col("upper") - F.col("lower"))))
            .drop("n"))


def probability_kde(df: DataFrame, by=BY, points: int = 200) -> DataFrame:
    """Gaussian kernel density of p1 per true label on an even grid over its range;
    bandwidth is the sample deviation times n^(-1/5)."""
    keys = [*by, "label"]
    data = labelled(df)
    stats = data.groupBy(*keys).agg(
        F.count("*").alias("n"), F.stddev_samp("p1").alias("sd"),
        F.min("p1").alias("lo"), F.max("p1").alias("hi"))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n"), -0.2)).where(
        (F.col("n") >= 2) & (F.col("h") > 0))
    # Distinct scores with their multiplicity: the grid is evaluated once per value.
    values = data.groupBy(*keys, "p1").agg(F.count("*").alias("w"))
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    grid = stats.select(*keys, "n", "h", "lo", "hi",
                        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    grid = grid.withColumn("x", F.when(F.col("point") == points, F.col("hi"))
                           .otherwise(F.col("lo") + (F.col("point") - 1) * step))
    pairs = values.join(F.broadcast(grid.select(*keys, "point", "x", "h", "n")), keys)
    kern = F.col("w") * F.exp(-F.pow(F.col("x") - F.col("p1"), 2) / (2 * F.pow(F.col("h"), 2)))
    return pairs.groupBy(*keys, "point", "x").agg(
        (F.sum(kern) / (F.first("n") * F.first("h") * math.sqrt(2 * math.pi))).alias("density")
    ).select(*keys, F.col("point").cast("int"), "x", "density")
