"""Text expressions that every cleaning step shares."""

from pyspark.sql import functions as F

from stallrisk.functions.text import strip_ws


def test_every_white_space_is_stripped_at_both_ends_without_a_pattern(spark):
    texts = [text for i in range(1, 0x3100) for c in [chr(i)] for text in (c, f"{c}a b{c}", f" {c}\u00e9{c} ", f"a{c}")]
    df = spark.createDataFrame([(t,) for t in [*texts, "", "  ", None]], "v string")
    pattern = F.regexp_replace("v", r"(?U)^\s+|\s+$", "")
    assert df.where(~strip_ws("v").eqNullSafe(pattern)).collect() == []
    plan = df.select(strip_ws("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan
