"""Geographic roll-ups of the prepared registry.

``municipalities`` is a fixed-size reference list (about 1,100 rows), so it is
broadcast; the registry side is aggregated with map-side partial aggregation,
which keeps the municipality holding a tenth of the rows from overloading one
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import recipe


def _level_aggs():
    return [F.count("*").alias("n"),
            F.count_if(F.col("risk_level") == recipe.HIGH).alias("n_alto"),
            F.avg("score").alias("mean_score")]


def risk_by_municipality(prepared: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Risk level, score and migrant share per municipality, with its names."""
    per = prepared.groupBy("municipality_code").agg(
        *_level_aggs(), F.count_if(F.col("migrant") == 1).alias("n_migrant"))
    names = F.broadcast(municipalities.select("municipality_code", "municipality_name",
                                              "department_name", "population"))
    return per.join(names, "municipality_code", "left").select(
        "municipality_code", "municipality_name", "department_name", "n", "n_alto",
        (F.col("n_alto") / F.col("n")).alias("share_alto"), "mean_score", "n_migrant",
        F.when(F.col("population") > 0, F.col("n") / F.col("population") * 10000)
        .alias("per_10k"))


def risk_by_department(prepared: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Municipality, department and national rows in one rollup. Records of unknown
    municipalities count only in the national row."""
    depts = F.broadcast(municipalities.select("municipality_code", "department_code"))
    joined = prepared.join(depts, "municipality_code", "left")
    rolled = joined.rollup("department_code", "municipality_code").agg(
        *_level_aggs(), F.grouping_id().alias("_gid"))
    keep = (F.col("_gid") == 3) | F.col("department_code").isNotNull()
    return rolled.where(keep).select(
        F.col("department_code").cast("int"), "municipality_code", "n", "n_alto",
        (F.col("n_alto") / F.col("n")).alias("share_alto"), "mean_score")


def product_mix_by_department(prepared: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Lumped product counts per department, with shares and ranks."""
    depts = F.broadcast(municipalities.select("municipality_code", "department_code"))
    counts = (prepared.join(depts, "municipality_code", "left")
              .groupBy("department_code", "product").agg(F.count("*").alias("n")))
    w = Window.partitionBy("department_code")
    rank = Window.partitionBy("department_code").orderBy(F.desc("n"), F.asc("product"))
    return counts.select(F.col("department_code").cast("int"), "product", "n",
                         (F.col("n") / F.sum("n").over(w)).alias("share"),
                         F.row_number().over(rank).cast("int").alias("rank"))


def follow_up_due(prepared: DataFrame, day: dt.date) -> DataFrame:
    """Records whose next follow-up falls on or before ``day``: three months after their
    last update (``loaded_at``, as a UTC date) at high risk, twelve at low risk."""
    updated = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    months = F.when(F.col("risk_level") == recipe.HIGH, 3).otherwise(12)
    due = prepared.select("record_id", "municipality_code", "risk_level", updated.alias("last_update"),
                          F.add_months(updated, months).alias("due_on"))
    return due.where(F.col("due_on") <= F.lit(day)).withColumn(
        "days_overdue", F.date_diff(F.lit(day), "due_on"))
