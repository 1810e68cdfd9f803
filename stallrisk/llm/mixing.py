"""Mixing sources to target weights with hash thresholds found from histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallrisk.functions.joins import join_small
from stallrisk.llm.words import WORD_PATTERN
from stallrisk.session import cut_lineage

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all sizes, and the most copies of a document.
SHARE, MAX_COPIES = 1.5, 2
#: A histogram has 2**BITS buckets; each of the LEVELS splits one bucket of the last.
BITS, LEVELS = 12, 3
#: How often documents that still fit fill what a threshold leaves of a budget.
FILLS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources share the mix by weight. A source whose part is above ``copies`` times its
    size stops there, and the rest is shared again. That ends at one level for all other
    sources: target = level * weight. With sources sorted by the level at which each is
    full, it is the highest level that stays below a source's own.
    """
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
                           % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", copies * F.col("source_size"))
    before = (everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    full = F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    level = (share * F.sum("source_size").over(everything) - full) / open_weight
    rows = rows.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    target = F.least(F.col("most"), F.max("level").over(everything) * F.col("weight"))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def _threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold, left): documents with a hash below the threshold fill as much
    of their source's ``budget`` as fits, and ``left`` is what remains.

    ``rows`` has source, hash (LEVELS * BITS bits) and size. Each level sums the sizes by
    source and hash bucket, and only the bucket in which the budget ends is split again.
    """
    state = budgets.select("source", F.lit(0).cast("long").alias("threshold"),
                           F.col("budget").alias("left"), F.lit(False).alias("all"))
    for level in range(LEVELS):
        down = BITS * (LEVELS - level - 1)
        histogram = (join_small(rows, state, ["source"])
                     .where(~F.col("all") & (F.shiftright("hash", down + BITS) == F.col("threshold")))
                     .groupBy("source", "left", F.shiftright("hash", down).alias("bucket"))
                     .agg(F.sum("size").alias("size")))
        upto = Window.partitionBy("source").orderBy("bucket")
        last = F.col("upto") > F.col("left")
        ends = (histogram.withColumn("upto", F.sum("size").over(upto)).groupBy("source")
                .agg(F.min(F.when(last, F.col("bucket"))).alias("bucket"),
                     F.sum(F.when(~last, F.col("size"))).alias("below")))
        split = F.col("bucket").isNotNull()  # else all that is open fits
        state = cut_lineage(state.join(ends, "source", "left").select(
            "source",
            F.when(split, F.col("bucket"))
            .otherwise(F.shiftleft(F.col("threshold") + F.when(F.col("all"), 0).otherwise(1), BITS))
            .alias("threshold"),
            (F.col("left") - F.coalesce("below", F.lit(0))).alias("left"),
            (~split).alias("all")))
    return state.select("source", "threshold", "left")


def _chosen(thresholds: Column) -> Column:
    """Is the row below any threshold whose size limit it keeps to?"""
    return F.exists(thresholds, lambda t: (F.col("hash") < t["threshold"]) & (F.col("size") <= t["limit"]))


def mix_sources(docs: DataFrame, carry: list[str], text: str = "text", source: str = "source",
                seed: int = 1, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                copies: int = MAX_COPIES) -> DataFrame:
    """The ``carry`` columns of every document with ``size`` (words), ``source_size``,
    ``target`` (its source's words in the mix) and ``taken`` (size times its copies).

    Every document is taken as many whole times as its source's target holds the source.
    For the rest, a hash of doc_id, size and seed decides: those below the source's
    threshold are taken once more, and then smaller ones that still fit. Nothing is
    sorted, no text moves, and reruns agree. Null text has size 0; null is a source of
    its own, the last; repeated rows share their fate; ``carry`` must not name a new column.
    """
    # Structs that hold a null are equal, so that null is a source like any other.
    key = F.struct(F.col(source).alias("name")).alias("source")
    rows = docs.select(*[F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)], key, "doc_id",
                       F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0))
                       .cast("long").alias("size"))
    rows = rows.withColumn("hash", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"),
                                                        64 - BITS * LEVELS))
    light = cut_lineage(rows.select("source", "hash", "size"))
    sizes = light.groupBy("source.name").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes.withColumnRenamed("name", "source"), weights, share, copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(
        targets.withColumn("source", F.struct(F.col("source").alias("name")))
        .withColumn("whole", whole.cast("long"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("thresholds", F.array().cast("array<struct<threshold:bigint,limit:double>>")))
    for turn in range(1 + FILLS):
        limit = F.col("budget") / 4 if turn else F.lit(float("inf"))
        fits = (join_small(light, plan, ["source"])
                .where((F.col("size") <= limit) & ~_chosen(F.col("thresholds")))
                .select("source", "hash", "size"))
        found = _threshold(fits, plan)
        plan = cut_lineage(plan.join(found, "source").select(
            "source", "source_size", "target", "whole", F.col("left").alias("budget"),
            F.concat("thresholds", F.array(F.struct("threshold", limit.alias("limit"))))
            .alias("thresholds")))
    copies_taken = F.col("whole") + _chosen(F.col("thresholds")).cast("long")
    return join_small(rows, plan, ["source"]).select(
        *[F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)], "size", "source_size", "target",
        (F.col("size") * copies_taken).alias("taken"), copies_taken.alias("copies"))
