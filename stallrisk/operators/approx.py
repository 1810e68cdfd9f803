"""Cheap estimates over the whole registry: distinct traders, age quartiles and
frequent products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import recipe
from ..functions.text import map_values, norm_text


def approx_distinct_records(survey: DataFrame, rsd: float = 0.01, exact_below: int = 1000
                            ) -> DataFrame:
    """HyperLogLog estimate of distinct record_id per municipality, plus a national
    row (municipality_code null). Groups whose estimate is small are recounted
    exactly. A small nation has only small municipalities, so their records give its count."""
    est = survey.rollup("municipality_code").agg(
        F.approx_count_distinct("record_id", rsd).alias("estimate"),
        F.grouping_id().alias("_gid"))
    small = est.where((F.col("_gid") == 0) & (F.col("estimate") < exact_below)).select(
        "municipality_code")
    exact = (survey.join(F.broadcast(small), "municipality_code")
             .select("municipality_code", "record_id").distinct()
             .rollup("municipality_code").agg(F.count_distinct("record_id").alias("_exact"),
                                              F.grouping_id().alias("_level")))
    return (est.join(exact, est["municipality_code"].eqNullSafe(exact["municipality_code"])
                     & (est["_gid"] == exact["_level"]) & (est["estimate"] < exact_below), "left")
            .select(est["municipality_code"],
                    F.coalesce("_exact", "estimate").cast("long").alias("estimate")))


def approx_age_quantiles(prepared: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles of age per municipality from a one-pass quantile sketch; n is exact."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return prepared.groupBy("municipality_code").agg(F.count("*").alias("n"), q.alias("_q")
                                                     ).select(
        "municipality_code", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def approx_top_products(registry: DataFrame, share: float = 0.01, tracked: int = 10_000
                        ) -> DataFrame:
    """Products sold by at least ``share`` of the registry rows, with approximate counts.

    One mergeable sketch of ``tracked`` frequent items, so the long tail is never counted
    exactly; its error is at most 3.5 / ``tracked`` of all rows. Values whose estimate
    reaches three quarters of ``share`` are reported: none at ``share`` is missed, and none
    below half of it is reported. At most 2 / ``share`` values can reach that.
    """
    value = map_values(norm_text("product"), recipe.PRODUCT_SYNONYMS).alias("value")
    top = registry.select(value).agg(F.count("*").alias("n"), F.expr(
        f"approx_top_k(value, {int(2 / share)}, {tracked})").alias("top"))
    return (top.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * (share * 0.75))
            .select(F.col("item").alias("value"), F.col("count").alias("estimate")))
