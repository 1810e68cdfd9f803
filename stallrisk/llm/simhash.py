"""SimHash near-duplicates: fingerprints linked through BK-trees, then grouped."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallrisk.functions.joins import join_small
from stallrisk.llm.components import connected_components
from stallrisk.llm.frames import whole_groups
from stallrisk.llm.words import utf8_texts
from stallrisk.session import cut_lineage

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
#: Fingerprints in one BK-tree; a larger shard gets several trees.
TREE_SIZE = 8192


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    w = text.lower().split()
    shingles = zip(*(w[i:] for i in range(words))) if len(w) >= words else [w] if w else []
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, carry: list[str], text: str = "text",
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``carry`` columns and each text's SimHash as a signed long; null text is empty."""
    schema = T.StructType([*[docs.schema[c] for c in carry],
                           T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, words) for t in utf8_texts(batch.column(len(carry)))],
                              np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], pa.array(prints)],
                                             names=schema.names)

    return docs.select(*carry, F.col(text).alias("_text")).mapInArrow(hashed, schema)


class BKForest:
    """One BK-tree for each shard: a child hangs from its parent by their Hamming distance.

    All trees are built together, level by level: of the fingerprints that come to a node
    at the same distance, the first becomes the child and the others go on to it.
    """

    def __init__(self, prints: np.ndarray, shard: np.ndarray):
        self.prints = prints
        at = np.arange(len(prints))
        shards, roots = np.unique(shard, return_index=True)
        self.root = dict(zip(shards.tolist(), roots.tolist(), strict=True))
        edges, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        parent = roots[np.searchsorted(shards, shard)]
        going = at[parent != at]
        parent = parent[going]
        while len(going):
            edge = parent * 65 + np.bitwise_count(prints[going] ^ prints[parent])
            found, first, place = np.unique(edge, return_index=True, return_inverse=True)
            child = going[first]
            edges.append(found)
            ends.append(child)
            parent = child[place]
            going, parent = going[parent != going], parent[parent != going]
        edge, end = np.concatenate(edges), np.concatenate(ends)
        order = np.argsort(edge)
        self.edge, self.end = edge[order], end[order]

    def within(self, queries: np.ndarray, shard: np.ndarray, bits: int
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query index, tree index) at most ``bits`` apart, a tree level at a time."""
        query = np.arange(len(queries))
        node = np.array([self.root.get(s, -1) for s in shard.tolist()], np.int64)
        query, node = query[node >= 0], node[node >= 0]
        while len(query):
            apart = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            near = apart <= bits
            yield query[near], node[near]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(apart - bits, 0))
            n = np.searchsorted(self.edge, node * 65 + np.minimum(apart + bits, 64), "right") - low
            query = np.repeat(query, n)
            step = np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n)
            node = self.end[np.repeat(low, n) + step]


def _root(parent: np.ndarray, x: np.ndarray) -> np.ndarray:
    x = parent[x]
    while (up := parent[x]).tobytes() != x.tobytes():
        x = up
    return x


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the sets of a[i] and b[i] together; the root of a set is its smallest index."""
    while len(a):
        a, b = _root(parent, a), _root(parent, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        parent[a] = b


def link_shards(prints: np.ndarray, shard: np.ndarray, in_tree: np.ndarray, asks: np.ndarray,
                bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each shard, all that a path of near pairs connects: at
    most one for each fingerprint, however many near pairs there are."""
    tree = np.flatnonzero(in_tree)
    forest = BKForest(prints[tree], shard[tree])
    parent = np.arange(len(prints))
    for some in np.array_split(np.flatnonzero(asks), 1 + asks.sum() // 256):
        for query, node in forest.within(prints[some], shard[some], bits):
            _unite(parent, some[query], tree[node])
    top = _root(parent, parent)
    linked = np.flatnonzero(top != np.arange(len(top)))
    return prints[linked], prints[top[linked]]


def _shard_keys(bits: int, parts: int) -> Column:
    """Two fingerprints at most ``bits`` apart agree in at least ``parts - bits`` of
    ``parts`` equal parts, and so share one of these keys."""
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum((1 << edges[p + 1]) - (1 << edges[p]) for p in chosen)
             for chosen in combinations(range(parts), parts - bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(signed)])


def near_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect distinct ``fingerprint`` values at most ``bits`` apart.

    Fingerprints are dealt to shards by the bits they share, so only likely pairs meet.
    A shard above TREE_SIZE gets several trees, and each of its fingerprints asks every
    one of them; no task holds more than two trees' worth at once.
    """
    n = prints.count()
    parts = bits + 1
    while n >> (64 * (parts - bits) // parts) > TREE_SIZE // 4 and parts < 2 * bits:
        parts += 1
    keyed = prints.select("fingerprint", F.explode(_shard_keys(bits, parts)).alias("shard"))
    sizes = cut_lineage(keyed.groupBy("shard").count().where(F.col("count") > TREE_SIZE)
                        .select("shard", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("k")))
    k = F.coalesce("k", F.lit(1))
    cells = (join_small(keyed, sizes, ["shard"], "left")
             .select("fingerprint", "shard", k.alias("k"),
                     F.pmod(F.xxhash64(F.lit("tree"), "fingerprint"), k).cast("int").alias("own"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
             .select("fingerprint", (F.col("own") <= F.col("other")).alias("in_tree"),
                     (F.col("own") >= F.col("other")).alias("asks"),
                     F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("cell")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "cell"):
            prints, in_tree, asks, cell = (c.to_numpy() for c in rows.columns)
            a, b = link_shards(prints.view(np.uint64), cell, in_tree, asks, bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             names=["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: list[str] | None = None,
                          words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Each row's ``key`` columns, its ``fingerprint``, its ``component`` (a fingerprint that
    stands for the group) and ``component_id``, the smallest doc_id in the group.

    Texts whose fingerprints differ in at most ``bits`` bits are linked, and groups are
    what links connect. Null and empty texts have fingerprint 0. Repeated rows are in one
    group. A group without any doc_id has a null component_id.
    """
    key = key or ["doc_id"]
    hashed = cut_lineage(add_fingerprints(docs, key, text, words))
    prints = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(prints.select("fingerprint"), bits))
    # Only fingerprints with a link to another one have a row in groups.
    named = (prints.join(groups, prints.fingerprint == groups.node, "left")
             .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"),
                     "first_id"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.select("fingerprint", "component").join(ids, "component")
    return hashed.join(of_print, "fingerprint").select(
        *key, "fingerprint", "component", "component_id")
