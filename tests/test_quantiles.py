"""Exact quantiles against Spark's own, with bounds from the sketch and without."""

import pytest
from pyspark.sql import functions as F

from stallrisk.functions.quantiles import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.999, 1.0]


@pytest.mark.parametrize("accuracy", [100, 100_000])
def test_quantiles_equal_percentile(spark, accuracy):
    value = (F.when(F.col("id") % 7 == 0, 0.5).when(F.col("id") % 1001 == 0, None)
             .otherwise(F.pow(F.rand(3), 9) * F.when(F.col("id") % 2 == 0, -1e6).otherwise(1)))
    sizes = F.when(F.col("id") < 4, F.col("id")).otherwise(4 + F.col("id") % 2)
    rows = spark.range(40_001).select(sizes.alias("g"), value.alias("v")).cache()
    found = {r.g: r.quantiles for r in exact_quantiles(rows, ["g"], "v", SHARES, accuracy).collect()}
    want = {r.g: r.q for r in rows.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, SHARES))).alias("q")).collect()}
    assert found == want
    assert exact_quantiles(rows.limit(0), ["g"], "v", SHARES).count() == 0
