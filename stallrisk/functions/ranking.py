"""Exact ranks and running totals without sending a whole partition to one task.

``Window.partitionBy(label)`` would put a whole class in one task. Instead rows
carry a *bucket* that never decreases along the sort order (a hash prefix, an
id range, a line-number block). Per-bucket totals form a small table whose
prefix sums give each bucket's offset; the window then runs per
``(partition, bucket)`` and adds the offset. The offset table has one row per
bucket, so its size is bounded by the bucket count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .joins import join_small

NAMED_BUCKETS = 100  # buckets that a filter lists one by one


def _bucket_offsets(df: DataFrame, partition_cols: Sequence[str], bucket_col: str,
                    value: Column, how: str) -> DataFrame:
    per_bucket = df.groupBy(*partition_cols, bucket_col).agg(
        (F.sum(value) if how == "sum" else F.max(value)).alias("_bucket_total"))
    before = (Window.partitionBy(*partition_cols).orderBy(bucket_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    agg = F.sum if how == "sum" else F.max
    return per_bucket.select(*partition_cols, bucket_col,
                             agg("_bucket_total").over(before).alias("_offset"))


def _offset_side(offsets: DataFrame, bounded: bool) -> DataFrame:
    # Broadcast only when the bucket space is bounded (a fixed hash prefix);
    # offsets keyed by data-dependent blocks are joined normally.
    return F.broadcast(offsets) if bounded else offsets


def row_number_by_bucket(df: DataFrame, partition_cols: Sequence[str], bucket_col: str,
                         order_cols: Sequence[str | Column], out: str = "row_number",
                         bounded_buckets: bool = True) -> DataFrame:
    """Exact 1-based ``row_number()`` over ``partition_cols`` ordered by ``order_cols``.

    ``bucket_col`` must be non-decreasing along ``order_cols`` within a partition.
    """
    offsets = _bucket_offsets(df, partition_cols, bucket_col, F.lit(1), "sum")
    within = Window.partitionBy(*partition_cols, bucket_col).orderBy(*order_cols)
    return (df.join(_offset_side(offsets, bounded_buckets), [*partition_cols, bucket_col])
            .withColumn(out, (F.row_number().over(within)
                              + F.coalesce(F.col("_offset"), F.lit(0))).cast("long"))
            .drop("_offset"))


def cuts_passed(df: DataFrame, partition_cols: Sequence[str], bucket: Column, order_cols: Sequence[str | Column],
                cuts: DataFrame, n_cuts: int, out: str) -> DataFrame:
    """``df`` with the number of its partition's ``cuts`` that lie below each row's exact
    ``row_number()`` over ``partition_cols`` ordered by ``order_cols``.

    ``cuts`` (*partition_cols, cuts) has one row for each partition, with ``n_cuts`` ranks. ``bucket`` is a
    whole number from 0 on, and never decreases along ``order_cols``. The sizes of the buckets tell
    where the cuts fall, so only rows in a bucket with a cut are shuffled and ordered. Rows without a
    bucket or partition are left out.
    """
    keys = list(partition_cols)
    along = Window.partitionBy(*keys).orderBy("_bucket")
    sizes = df.groupBy(*keys, F.coalesce(bucket, F.lit(-1)).alias("_bucket")).agg(F.count("*").alias("_n"))
    begun = sizes.withColumn("_before", F.sum("_n").over(along) - F.col("_n"))
    at = F.col("_cut") - F.col("_before")
    edges = cut_lineage(
        begun.join(cuts, keys).select(*keys, "_bucket", "_before", "_n", F.explode("cuts").alias("_cut"))
        .where(((at > 0) & (at <= F.col("_n"))) | ((F.col("_cut") == 0) & (F.col("_before") == 0)))
        .groupBy(*keys).agg(F.collect_list(F.struct("_bucket", at.alias("at"))).alias("_edges")))
    rows = df.withColumn("_bucket", bucket)
    placed = join_small(rows, edges, keys)
    at_edge = [F.col("_edges")[i] for i in range(n_cuts)]
    divided = reduce(or_, [e["_bucket"] == F.col("_bucket") for e in at_edge])
    passed = reduce(add, [(e["_bucket"] < F.col("_bucket")).cast("int") for e in at_edge])
    inside = reduce(add, [((e["_bucket"] == F.col("_bucket")) & (e["at"] < F.col("_n"))).cast("int") for e in at_edge])
    order = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    # With few buckets named, Spark drops all other rows before it works out their columns.
    named = edges.select(F.explode("_edges._bucket").alias("_bucket")).distinct().limit(NAMED_BUCKETS + 1).collect()
    if len(named) <= NAMED_BUCKETS:
        rows = rows.where(F.col("_bucket").isin([r._bucket for r in named]))
    ranked = (join_small(rows, edges, keys).where(divided).withColumn("_n", F.row_number().over(order))
              .withColumn(out, passed + inside))
    return placed.where(~divided).withColumn(out, passed).unionByName(ranked.drop("_n")).drop("_bucket", "_edges")


def running_total_by_bucket(df: DataFrame, partition_cols: Sequence[str], bucket_col: str,
                            order_cols: Sequence[str | Column], value: Column, out: str,
                            how: str = "sum", bounded_buckets: bool = True) -> DataFrame:
    """Running ``sum`` (or ``max``) of ``value`` up to and including each row."""
    offsets = _bucket_offsets(df, partition_cols, bucket_col, value, how)
    within = (Window.partitionBy(*partition_cols, bucket_col).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, 0))
    if how == "sum":
        total = F.sum(value).over(within) + F.coalesce(F.col("_offset"), F.lit(0))
    else:
        total = F.greatest(F.max(value).over(within), F.col("_offset"))
    return (df.join(_offset_side(offsets, bounded_buckets), [*partition_cols, bucket_col])
            .withColumn(out, total).drop("_offset"))


def ordered_positions(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """``df`` sorted by ``order``, with each row's 1-based place in ``out``.

    The sort deals rows in ranges. Rows are numbered inside their range, and the sizes of
    the ranges before it, one row for each, are added. The result keeps the order.
    """
    rows = cut_lineage(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    split = rows.withColumn("_range", F.shiftright("_at", 33))  # the partition's number
    offsets = _bucket_offsets(split, [], "_range", F.lit(1), "sum")
    return split.join(F.broadcast(offsets), "_range").withColumn(
        out, F.col("_at").bitwiseAND((1 << 33) - 1) + 1 + F.coalesce("_offset", F.lit(0))).drop(
        "_at", "_range", "_offset")


def hex_bucket(hex_col: Column, digits: int = 4) -> Column:
    """Bucket from the first ``digits`` hex characters: monotone in the hex text."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("long")
