"""How far the answers sent for scoring have moved from the registry that models learn from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import recipe
from ..functions.joins import join_small
from ..functions.text import map_values, norm_text, utc_month
from ..session import cut_lineage
from .prepare import gender_expr

COMPARED = ["gender", "age", "nationality", "product", *recipe.FLAG_COLUMNS]


def answer_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by, feature, value, n): how often each answer occurs."""
    texts = rows.select(*by, *[F.col(c).cast("string").alias(c) for c in COMPARED])
    return texts.unpivot([*by], COMPARED, "feature", "value").groupBy(*by, "feature", "value").agg(
        F.count("*").alias("n"))


def request_drift(requests: DataFrame, prepared: DataFrame) -> DataFrame:
    """month, feature, n and ``drift``: half the sum, over all answers, of the difference
    between their share in the month's requests and among the prepared records. 0 means
    alike, 1 nothing in common.

    ``requests`` are valid parsed requests with their ``received_at``. They are cleaned like
    the registry, ages count by its quartiles, and answers that it lumps together or does
    not know are one answer here too. Requests are counted first; only counts are compared.
    """
    edges = prepared.select(F.percentile("age", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).scalar()
    age_bin = sum(((F.col("age") > edges[i]).cast("int") for i in range(3)), F.lit(1))
    known = answer_counts(prepared.withColumn("age", age_bin))
    known = cut_lineage(known.withColumn("known", F.col("n") / prepared.select(F.count("*")).scalar()).drop("n"))
    cleaned = requests.select(
        utc_month("received_at").alias("month"), gender_expr().alias("gender"), age_bin.alias("age"),
        map_values(norm_text("nationality"), recipe.NATIONALITY_SYNONYMS).alias("nationality"),
        map_values(norm_text("product"), recipe.PRODUCT_SYNONYMS).alias("product"),
        *recipe.FLAG_COLUMNS).where("gender IS NOT NULL")
    counts = join_small(answer_counts(cleaned, ["month"]), known, ["feature", "value"], "left")
    lumped = F.when(F.col("known").isNull(), F.when(F.col("feature") == "product", recipe.PRODUCT_OTHER).when(
        F.col("feature") == "nationality", recipe.NATIONALITY_OTHER))
    counts = counts.groupBy("month", "feature", F.coalesce(lumped, "value").alias("value")).agg(F.sum("n").alias("n"))
    totals = counts.groupBy("month", "feature").agg(F.sum("n").alias("total"))
    share, before = F.col("n") / F.col("total"), F.coalesce("known", F.lit(0.0))
    # Answers that a month lacks add their whole share among the records: one, less the others'.
    differing = join_small(counts.join(totals, ["month", "feature"]), known, ["feature", "value"], "left").groupBy(
        "month", "feature").agg(F.max("total").alias("n"), (F.sum(F.abs(share - before) - before) + 1).alias("sum"))
    return join_small(differing, known.select("feature").distinct(), ["feature"], "left_semi").select(
        "month", "feature", "n", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("sum") / 2)).alias("drift"))
