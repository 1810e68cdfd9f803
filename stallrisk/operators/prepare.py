"""Cleaning and rule-based labelling of the current registry.

Order matters and follows the registry's rules: the gender rule drops rows
before any statistic; product and nationality are lumped on the kept rows; ages
are parsed and missing ones take the exact median; ``senior`` is recomputed from
the imputed age; ``migrant`` follows nationality lumping; the score is the sum
of four flags and the risk level compares it with the median score.

Statistics are either global or per group (``group_cols``), for registries that
each municipality prepares on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import recipe
from ..functions.joins import join_small
from ..functions.ranking import row_number_by_bucket
from ..functions.text import lookup_or_null, map_values, norm_text, parse_decimal, parse_flag
from ..session import cut_lineage, stored

PREPARED_COLUMNS = [
    "record_id", "municipality_code", "gender", "age", "senior", "nationality", "product",
    "disability", "conflict_victim", "indigenous", "lgbtiq", "association", "migrant",
    "score", "risk_level",
]


def gender_expr(raw="gender"):
    """Canonical gender of a raw answer, or null when the row is to be dropped."""
    return lookup_or_null(norm_text(raw), recipe.GENDER_SYNONYMS)


def normalized_answers(registry: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Normalised answers of every registry row, before the gender rule.

    ``gender`` is null for rows the gender rule drops; ``age_parsed`` is null
    where the text is not a plain number. ``carry`` columns pass through.
    """
    return registry.select(
        "record_id", "municipality_code",
        gender_expr().alias("gender"),
        parse_decimal("age").alias("age_parsed"),
        map_values(norm_text("nationality"), recipe.NATIONALITY_SYNONYMS).alias("nationality"),
        map_values(norm_text("product"), recipe.PRODUCT_SYNONYMS).alias("product"),
        *[parse_flag(c).alias(c) for c in recipe.FLAG_COLUMNS], *carry)


def kept_answers(registry: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Normalised rows that pass the gender rule."""
    return normalized_answers(registry, carry).where(F.col("gender").isNotNull())


def gender_rule_counts(registry: DataFrame) -> DataFrame:
    """One row: rows in the registry, rows kept and rows dropped by the gender rule."""
    return registry.select(gender_expr().alias("g")).agg(
        F.count("*").alias("rows"),
        F.count("g").alias("kept"),
        F.count_if(F.col("g").isNull()).alias("dropped"))


def gender_filter_report(registry: DataFrame) -> DataFrame:
    """Each distinct raw gender answer, its normalised text, the kept gender and count."""
    counts = registry.groupBy(F.col("gender").alias("raw")).agg(F.count("*").alias("n"))
    return counts.select("raw", norm_text("raw").alias("normalized"),
                         gender_expr("raw").alias("gender"), "n")


def product_lumping_map(kept: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Each normalised product value with its count, rank and lumped label."""
    g = list(group_cols)
    counts = kept.groupBy(*g, F.col("product").alias("value")).agg(F.count("*").alias("n"))
    if g:
        w = Window.partitionBy(*g).orderBy(F.desc("n"), F.asc("value"))
        ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    else:
        # The distinct values form a long tail, so the global rank is computed
        # per bucket (count, value prefix), ordered like (n desc, value asc).
        keyed = counts.withColumn(
            "_b", F.struct((-F.col("n")).alias("n"), F.substring("value", 1, 2).alias("p")))
        ranked = row_number_by_bucket(keyed, [], "_b", [F.desc("n"), F.asc("value")], "rank",
                                      bounded_buckets=False).withColumn(
            "rank", F.col("rank").cast("int")).drop("_b")
    return ranked.withColumn(
        "label", F.when(F.col("rank") <= recipe.PRODUCT_TOP_K, F.col("value"))
        .otherwise(F.lit(recipe.PRODUCT_OTHER)))


def nationality_lumping_map(kept: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Each normalised nationality with its count and whether it stays or becomes OTRA."""
    g = list(group_cols)
    counts = kept.groupBy(*g, F.col("nationality").alias("value")).agg(F.count("*").alias("n"))
    return counts.withColumn(
        "label", F.when(F.col("n") >= recipe.NATIONALITY_MIN_COUNT, F.col("value"))
        .otherwise(F.lit(recipe.NATIONALITY_OTHER)))


def _lump_products(kept: DataFrame, g: list[str]) -> DataFrame:
    if g:
        top = (product_lumping_map(kept, g).where(F.col("rank") <= recipe.PRODUCT_TOP_K)
               .select(*g, F.col("value").alias("product"), F.lit(True).alias("_top")))
    else:
        # Global top-k plans as TakeOrderedAndProject: k rows, a proven broadcast size.
        top = F.broadcast(
            kept.groupBy("product").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), F.asc("product")).limit(recipe.PRODUCT_TOP_K)
            .select("product", F.lit(True).alias("_top")))
    joined = join_small(kept, cut_lineage(top), [*g, "product"], "left") if g else kept.join(
        top, ["product"], "left")
    return (joined
            .withColumn("product", F.when(F.col("_top"), F.col("product"))
                        .otherwise(F.lit(recipe.PRODUCT_OTHER)))
            .drop("_top"))


def _lump_nationalities(kept: DataFrame, g: list[str]) -> DataFrame:
    # One nationality holds most rows, so the counts go to the rows, not the rows to a key.
    counts = cut_lineage(kept.groupBy(*g, "nationality").agg(F.count("*").alias("_n")))
    return (join_small(kept, counts, [*g, "nationality"], "left")
            .withColumn("nationality",
                        F.when(F.col("_n") >= recipe.NATIONALITY_MIN_COUNT, F.col("nationality"))
                        .otherwise(F.lit(recipe.NATIONALITY_OTHER)))
            .drop("_n"))


def _fill_median(df: DataFrame, g: list[str], src: str, out: str) -> DataFrame:
    """``out`` = ``src``, nulls replaced by the exact interpolated median of ``src``."""
    if not g:
        return df.withColumn(out, F.coalesce(F.col(src), df.select(F.median(src)).scalar()))
    med = cut_lineage(df.groupBy(*g).agg(F.median(src).alias("_median")))
    return (join_small(df, med, g, "left")
            .withColumn(out, F.coalesce(F.col(src), F.col("_median"))).drop("_median"))


def _label_by_median(df: DataFrame, g: list[str]) -> DataFrame:
    if not g:
        med = df.select(F.median("score")).scalar()
        return df.withColumn("risk_level", F.when(F.col("score") > med, F.lit(recipe.HIGH))
                             .otherwise(F.lit(recipe.LOW)))
    meds = cut_lineage(df.groupBy(*g).agg(F.median("score").alias("_median")))
    return (join_small(df, meds, g, "left")
            .withColumn("risk_level", F.when(F.col("score") > F.col("_median"),
                                             F.lit(recipe.HIGH)).otherwise(F.lit(recipe.LOW)))
            .drop("_median"))


# Registry columns the preparation reads.
PREPARE_INPUT = ["municipality_code", "gender", "age", "nationality", "product",
                 *recipe.FLAG_COLUMNS]


def prepare_survey(registry: DataFrame, group_cols: Sequence[str] = (),
                   keep_imputed_flag: bool = False, materialize: bool = True,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Clean the registry and label each kept record (``PREPARED_COLUMNS``).

    With ``group_cols`` every statistic (product top 5, nationality threshold,
    age median, score median) is computed within the group. ``keep_imputed_flag``
    adds ``age_imputed`` (true where the age was missing or unparsable), and ``carry``
    names registry columns to keep as they are.

    With ``materialize`` the normalised kept rows are written once to the
    shared storage: the four statistics and the labelling then read
    that narrow table instead of each re-running the registry shuffle.
    """
    g = list(group_cols)
    kept = kept_answers(registry, carry)
    if materialize:
        kept = stored(kept, "kept-answers")
    kept = _lump_products(kept, g)
    kept = _lump_nationalities(kept, g)
    kept = _fill_median(kept, g, "age_parsed", "age")
    scored = (kept
              .withColumn("senior", (F.col("age") > recipe.SENIOR_AGE).cast("int"))
              .withColumn("migrant", (F.col("nationality") == recipe.MIGRANT_NATIONALITY)
                          .cast("int")))
    scored = scored.withColumn(
        "score", sum((F.col(c) for c in recipe.SCORED_FLAGS), F.lit(0)).cast("int"))
    labelled = _label_by_median(scored, g)
    extra = [F.col("age_parsed").isNull().alias("age_imputed")] if keep_imputed_flag else []
    return labelled.select(*PREPARED_COLUMNS, *extra, *carry)
