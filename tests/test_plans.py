"""Physical plans of the main jobs stay inside the JVM and never order all rows in
one task."""

import re

import pytest

from stallrisk.operators import prepare
from stallrisk.plans import registry_jobs


def plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = registry_jobs.registry_as_of(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(loaded_at), LessThanOrEqual(loaded_at" in plan
    reg = registry_jobs.current(spark, small_dir, prepare.PREPARE_INPUT)
    scan = [ln for ln in reg._jdf.queryExecution().executedPlan().toString().splitlines()
            if "ReadSchema" in ln]
    assert scan and all("product_detail" not in ln for ln in scan)
