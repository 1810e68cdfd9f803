"""Moving a stored table to new shards of equal size while moving the fewest bytes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallrisk.functions.joins import join_small
from stallrisk.functions.ranking import running_total_by_bucket
from stallrisk.session import stored

#: A document above this part of a shard is placed by itself; there are at most
#: HEAVY * shards of them.
HEAVY = 64
#: Neighbouring rows of an old shard whose sizes one task adds up.
_BLOCK = 1 << 20
#: Columns that say where a row was and is.
PLACES = ("old_shard", "old_slot", "shard", "slot", "moved")


@dataclass
class Transfers:
    """Which shard each old shard becomes (``own``), where heavy documents go, and the
    blocks (old shard, first byte, end byte, new shard) of the others."""

    own: dict[str, int]
    heavy: list[int]
    blocks: list[tuple[str, float, float, int]] = field(default_factory=list)


def solve_transfers(old: dict[str, int], heavy: list[tuple[str, int]], shards: int) -> Transfers:
    """The cheapest flow from old shards to new ones of equal capacity, a moved byte costing
    one and a kept byte nothing.

    ``old`` has the bytes of each old shard's light documents and ``heavy`` (old shard, bytes)
    of the heavy ones. The largest old shards stay where they are, as far as they have
    room. Every byte above that must move, and every free byte takes one, so any matching
    of the two costs the same and no flow costs less.
    """
    whole = dict(old)
    for name, size in heavy:
        whole[name] = whole.get(name, 0) + size
    own = {name: i for i, name in enumerate(sorted(whole, key=lambda n: (-whole[n], n))[:shards])}
    room = [sum(whole.values()) / shards] * shards
    found = Transfers(own, [0] * len(heavy))
    for i in sorted(range(len(heavy)), key=lambda i: (-heavy[i][1], i)):
        name, size = heavy[i]
        to = own.get(name)
        if to is None or room[to] < size:
            to = max(range(shards), key=lambda s: (room[s], -s))
        found.heavy[i] = to
        room[to] -= size
    kept = {name: min(old[name], max(0.0, room[own[name]])) if name in own else 0.0 for name in sorted(old)}
    for name, size in kept.items():
        if size:
            found.blocks.append((name, 0.0, float(size), own[name]))
            room[own[name]] -= size
    free = [s for s in range(shards) if room[s] > 0] or [0]
    for name, done in kept.items():
        while done < old[name]:
            step = old[name] - done
            if len(free) > 1:
                step = min(step, room[free[0]])
            found.blocks.append((name, float(done), float(done + step), free[0]))
            room[free[0]] -= step
            done += step
            if room[free[0]] <= 1e-6 and len(free) > 1:
                free.pop(0)
    return found


def row_ranges(light: list[tuple[str, int, int, int]], heavy: list[tuple[str, int, int]], own: dict[str, int]
               ) -> list[tuple[str, int, int, int, int]]:
    """Ranges (old shard, first row, end row, new shard, slot of the first row) that hold each row once.

    ``light`` has ranges (old shard, first row, last row, new shard) that may enclose rows of
    ``heavy`` (old shard, row, new shard). What stays in its shard comes first there.
    """
    alone: dict[str, list[tuple[int, int]]] = {}
    for name, row, to in sorted(heavy):
        alone.setdefault(name, []).append((row, to))
    pieces = [(name, row, row + 1, to) for name, row, to in heavy]
    for name, first, last, to in light:
        for row, _ in alone.get(name, []):
            if first <= row <= last:
                if first < row:
                    pieces.append((name, first, row, to))
                first = row + 1
        if first <= last:
            pieces.append((name, first, last + 1, to))
    joined: list[tuple[str, int, int, int]] = []
    for name, first, end, to in sorted(pieces):
        if joined and joined[-1][0] == name and joined[-1][2:] == (first, to):
            joined[-1] = (name, joined[-1][1], end, to)
        else:
            joined.append((name, first, end, to))
    used: dict[int, int] = {}
    found = []
    for name, first, end, to in sorted(joined, key=lambda r: (own.get(r[0]) != r[3], r)):
        found.append((name, first, end, to, used.get(to, 0)))
        used[to] = used.get(to, 0) + end - first
    return found


def plan_moves(docs: DataFrame, shards: int = 16, text: str = "text") -> DataFrame:
    """Which rows of each old shard go where: old_shard, first, until (a range of old_slot),
    shard, start (the slot of the first), ``moved``, and whether the new shard is ``affected``.

    New shards become equal in bytes but for about one light document each. One row per old
    shard and transfer and the few heavy documents come to the driver. Sizes are added up
    in blocks of rows, so that no old shard is read in one task. No text is moved.
    """
    rows = stored(docs.select("old_shard", "old_slot", (
        F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size")), "sizes")
    limit = (rows.agg(F.sum("size")).first()[0] or 0) / shards / HEAVY
    heavy = rows.where(F.col("size") > limit).orderBy("old_shard", "old_slot").collect()
    light = rows.where(F.col("size") <= limit)
    old = {r.old_shard: r["size"] for r in light.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}
    plan = solve_transfers(old, [(r.old_shard, r["size"]) for r in heavy], shards)

    spark = docs.sparkSession
    blocks = spark.createDataFrame(plan.blocks, "of string, begin double, until double, shard int")
    summed = running_total_by_bucket(light.withColumn("block", F.floor(F.col("old_slot") / _BLOCK)), ["old_shard"],
                                     "block", ["old_slot"], F.col("size"), "upto", bounded_buckets=False)
    middle = F.col("upto") - F.col("size") / 2
    found = join_small(summed, blocks, (F.col("old_shard") == F.col("of")) & (middle >= F.col("begin"))
                       & (middle < F.col("until"))).groupBy("old_shard", "begin", "shard").agg(
        F.min("old_slot").alias("first"), F.max("old_slot").alias("last")).collect()
    ranges = row_ranges([(r.old_shard, r["first"], r["last"], r.shard) for r in found],
                        [(r.old_shard, r.old_slot, to) for r, to in zip(heavy, plan.heavy, strict=True)], plan.own)
    leaving = [r for r in ranges if plan.own.get(r[0]) != r[3]]
    affected = {r[3] for r in leaving} | {plan.own.get(r[0]) for r in leaving}
    return spark.createDataFrame(
        [(*r, plan.own.get(r[0]) != r[3], r[3] in affected) for r in ranges],
        "old_shard string, first long, until long, shard int, start long, moved boolean, affected boolean")


def with_places(docs: DataFrame, old_shard: Column, old_slot: Column) -> DataFrame:
    """``docs`` with each row's old shard and its place there. Columns that have a name of
    ``PLACES`` get underscores at their end until the name is free."""
    taken = {*PLACES, *(c.lower() for c in docs.columns)}
    kept = []
    for name in docs.columns:
        new = name
        if name.lower() in PLACES:
            while new.lower() in taken:
                new += "_"
            taken.add(new.lower())
        kept.append(F.col(f"`{name}`").alias(new))
    return docs.select(*kept, F.coalesce(old_shard.cast("string"), F.lit("")).alias("old_shard"),
                       old_slot.cast("long").alias("old_slot"))


def move_documents(docs: DataFrame, folder: str, shards: int = 16, text: str = "text") -> DataFrame:
    """Move a stored table to new shards and return its rows as these now hold them, with
    their ``shard``, ``slot`` from 0, and whether they ``moved``.

    ``docs`` comes from ``with_places``: the table's columns, each row's ``old_shard``, and its
    place there from 0 without gaps, ``old_slot``. Shards that gain or lose documents are
    written to ``folder``/shard=N; each task writes the rows that it reads, so texts are never
    shuffled, whatever their length. All other shards stay the old ones. Null text is empty;
    repeated rows and missing ids move like all others; an empty table gives no rows.
    """
    moves = plan_moves(docs, shards, text)
    row = F.col("old_slot")

    def placed(ranges: DataFrame) -> DataFrame:
        found = join_small(docs, ranges.withColumnRenamed("old_shard", "_of"), (F.col("old_shard") == F.col("_of"))
                           & (row >= F.col("first")) & (row < F.col("until")))
        return found.select(*docs.columns, "moved", (F.col("start") + row - F.col("first")).alias("slot"), "shard")

    rewritten = placed(moves.where("affected"))
    rewritten.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    columns = T.StructType([T.StructField(f.name, f.dataType) for f in rewritten.schema])
    return docs.sparkSession.read.schema(columns).parquet(folder).unionByName(placed(moves.where("NOT affected")))
