"""Exact quantiles of values that hardly ever repeat.

Spark's ``percentile`` keeps every distinct value of a group in one task. That suits ages and
points, but not scores, where nearly each row has a value of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .joins import join_small


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: Sequence[float],
                    accuracy: int = 100_000) -> DataFrame:
    """The ``by`` columns and ``quantiles``: an interpolated quantile of ``value`` for each share,
    equal to Spark's ``percentile``. Nulls do not count.

    A sketch first gives bounds around each quantile that hold about 6 / ``accuracy`` of the
    group's rows. One more pass counts the rows below them and the values between, and only
    these are ordered. Groups of up to ``accuracy`` rows are ordered whole.
    """
    rows = df.select(*by, F.col(value).alias("_v")).where("_v IS NOT NULL")
    margin = 3 / accuracy
    around = [F.lit(x) for s in shares for x in (max(0.0, s - margin), min(1.0, s + margin))]
    sketch = rows.groupBy(*by).agg(F.count("*").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
                                   F.percentile_approx("_v", F.array(*around), accuracy).alias("_near"))
    large = F.col("_n") > accuracy
    bounds = cut_lineage(sketch.select(*by, F.inline(F.array(*[F.struct(
        F.lit(i).alias("_i"), ((F.col("_n") - 1) * F.lit(float(s))).alias("_at"),
        F.when(large, F.col("_near")[2 * i]).otherwise(F.col("_min")).alias("_from"),
        F.when(large, F.col("_near")[2 * i + 1]).otherwise(F.col("_max")).alias("_to"))
        for i, s in enumerate(shares)]))))
    group = [*by, "_i", "_at"]
    counts = (join_small(rows, bounds, list(by)).where("_v <= _to")
              .groupBy(*group, F.when(F.col("_v") >= F.col("_from"), F.col("_v")).alias("_v"))
              .agg(F.count("*").alias("_n")))
    upto = F.sum("_n").over(Window.partitionBy(*group).orderBy(F.asc_nulls_first("_v")))
    low, high = F.floor("_at"), F.ceil("_at")
    found = counts.withColumn("_upto", upto).groupBy(*group).agg(
        F.min(F.when(F.col("_upto") > low, F.col("_v"))).alias("_low"),
        F.min(F.when(F.col("_upto") > high, F.col("_v"))).alias("_high"))
    between = F.when((low == high) | (F.col("_low") == F.col("_high")), F.col("_low")).otherwise(
        (high - F.col("_at")) * F.col("_low") + (F.col("_at") - low) * F.col("_high"))
    return found.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_i", between.alias("q")))).alias("_all")).select(
        *by, F.col("_all.q").alias("quantiles"))
