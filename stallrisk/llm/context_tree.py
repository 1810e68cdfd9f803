"""Scoring texts with context-tree weighting over the bytes of the whole corpus.

A text is coded as its lower-cased words, each followed by one byte: a space, or a
newline after the last. Every byte is eight binary choices, and the counts of the choices
made after each context of 0 to DEPTH bytes are the model. A context's counts give a
Krichevsky-Trofimov estimate; the weights of the depths come from how well each explains
all training text below its node.

No task and no broadcast holds the model. Documents are scored in blocks, and each block
gets the values of just those byte sequences and words that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallrisk.functions.joins import join_small
from stallrisk.functions.ranking import running_total_by_bucket
from stallrisk.llm.frames import whole_groups
from stallrisk.llm.words import TextBlock, blocks, utf8_texts
from stallrisk.session import cut_lineage, stored

DEPTH = 5
#: UTF-8 bytes of text that are scored together.
BLOCK_BYTES = 24 << 20
END = b"\n"
#: Words are known by their hash with this bit set; byte sequences are smaller numbers.
_WORD = np.uint64(1 << 63)



def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x >= 0.5, by Stirling's series from x + 6 on."""
    shift = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi)
            + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift))


def log_block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1.0) - np.log(np.pi))


def _coded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all coded bytes with their contexts, and the index of each one's text."""
    coded = [b" ".join(t.lower().split()) + END for t in texts]
    start = END * DEPTH
    data = np.frombuffer(b"".join(start + c for c in coded), np.uint8)
    keys = data.astype(np.uint64)
    for known in (1, 2, 4):  # twice as many bytes each time, from the key that ends before
        keys[known:] |= keys[:-known] << np.uint64(8 * known)
    keys &= np.uint64((1 << 8 * (DEPTH + 1)) - 1)
    of = np.repeat(np.arange(len(texts)), [DEPTH + len(c) for c in coded])
    first = np.cumsum([0, *[DEPTH + len(c) for c in coded]])[:-1]
    real = np.ones(len(data), bool)
    real[(first[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[real], of[real]


def _word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    block = TextBlock([t.lower() for t in texts])
    return block.hashes(block.word_start, block.word_end) | _WORD, block.word_text


def _counted(texts: list[bytes], trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the texts and how often each is in those that train the model."""
    keys, counts, done = [], [], 0
    for part in blocks(texts):
        use = trains[done:done + len(part)]
        done += len(part)
        for found, of in (_coded(part), _word_keys(part)):
            training = use[of]
            for chosen, counted in ((found[training], 1), (found[~training], 0)):
                order = np.sort(chosen)
                first = np.flatnonzero(np.diff(order, prepend=~order[:1]))
                keys.append(order[first])
                counts.append(np.diff(first, append=len(order)) * counted)
    return _summed(np.concatenate(keys), np.concatenate(counts))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


class ValuesByKey:
    """The values of distinct keys. Most keys are found at the place that their hash names, the
    others, which lost that place to another key, by bisection."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = max(1, (4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.at = np.zeros(1 << bits, np.int32)
        self.at[self._place(self.keys)] = np.arange(len(keys), dtype=np.int32)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; all must be known."""
        at = self.at[self._place(keys)]
        lost = np.flatnonzero(self.keys[at] != keys)
        at[lost] = np.searchsorted(self.keys, keys[lost])
        return self.values[at]


def _nodes(keys: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The tree node (context of ``depth`` bytes, first ``bit`` bits) of each key."""
    return (keys & np.uint64((1 << 8 * (depth + 1)) - 1)) >> np.uint64(8 - bit)


class _Level:
    """The nodes of one depth and bit: counts, and the log probability of all below."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
                 below: np.ndarray | None):
        """``below``: each row's share of the log weighted probability of deeper nodes."""
        self.node, self.place = np.unique(nodes, return_inverse=True)
        total = lambda v: np.bincount(self.place, v, len(self.node))
        self.zeros, self.ones = total(zeros), total(ones)
        own = log_block_probability(self.zeros, self.ones)
        if below is None:
            self.weighted, self.lead = own, None
        else:
            deeper = total(below)
            self.weighted = np.logaddexp(own, deeper) - np.log(2)
            self.lead = np.exp(np.clip(own - deeper, -700, 700))

    def estimate(self, one: np.ndarray, deeper: np.ndarray | None, known: np.ndarray | None
                 ) -> np.ndarray:
        """The probability of each row's bit, mixed with that from the ``deeper`` nodes.
        A context that training never saw says nothing: there this node's estimate stands."""
        seen = (self.zeros + self.ones)[self.place]
        mine = (np.where(one, self.ones[self.place], self.zeros[self.place]) + 0.5) / (seen + 1)
        if deeper is None:
            return mine
        lead = self.lead[self.place]
        return np.where(known, (lead * mine + deeper) / (lead + 1), mine)


def _subtrees(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, dict]:
    """For keys that fill whole subtrees below contexts of two bytes: each bit's probability
    from depth 2 down, NaN if training never saw that context, and the sums that depth 1 needs."""
    mixed, tops = [], {"node": [], "zeros": [], "ones": [], "below": []}
    for bit in range(8):
        one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
        zeros, ones = counts * ~one, counts * one
        p = seen = below = None
        for depth in range(DEPTH, 1, -1):
            level = _Level(_nodes(keys, depth, bit), zeros, ones, below)
            p = level.estimate(one, p, seen)
            seen = (level.zeros + level.ones)[level.place] > 0
            first = np.zeros(len(keys), bool)
            first[np.unique(level.place, return_index=True)[1]] = True
            below = np.where(first, level.weighted[level.place], 0.0)
        top = _Level(_nodes(keys, 1, bit), zeros, ones, below)
        tops["node"].append(top.node.astype(np.int64) * 8 + bit)
        tops["zeros"].append(top.zeros)
        tops["ones"].append(top.ones)
        tops["below"].append(np.bincount(top.place, below, len(top.node)))
        mixed.append(np.where(seen, p, np.nan))
    return np.column_stack(mixed).astype("f4"), {k: np.concatenate(v) for k, v in tops.items()}


def _finished(keys: np.ndarray, mixed: np.ndarray, top: dict) -> np.ndarray:
    """The log10 probability of each key's last byte, once depths 1 and 0 are mixed in.
    ``top`` has depth 1 of the whole tree: at most 256 * 255 nodes."""
    score = np.zeros(len(keys))
    for bit in range(8):
        own = top["node"] % 8 == bit
        node = (top["node"][own] // 8).astype(np.uint64)
        zeros, ones, below = (top[k][own] for k in ("zeros", "ones", "below"))
        order = np.argsort(node)
        node, zeros, ones, below = node[order], zeros[order], ones[order], below[order]
        one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
        at = np.searchsorted(node, _nodes(keys, 1, bit))
        weighted = np.logaddexp(log_block_probability(zeros, ones), below) - np.log(2)
        lead = np.exp(np.clip(log_block_probability(zeros, ones) - below, -700, 700))[at]
        mine = (np.where(one, ones[at], zeros[at]) + 0.5) / (zeros[at] + ones[at] + 1)
        p = np.where(np.isnan(mixed[:, bit]), mine, (lead * mine + mixed[:, bit]) / (lead + 1))
        seen = zeros[at] + ones[at] > 0
        prefixes, place = np.unique(node & np.uint64((1 << bit) - 1), return_inverse=True)
        sums = [np.bincount(place, v, len(prefixes)) for v in (zeros, ones, weighted)]
        root = np.searchsorted(prefixes, _nodes(keys, 0, bit))
        own_log = log_block_probability(sums[0], sums[1])
        lead = np.exp(np.clip(own_log - sums[2], -700, 700))[root]
        mine = (np.where(one, sums[1][root], sums[0][root]) + 0.5) / (sums[0][root] + sums[1][root] + 1)
        score += np.log10(np.where(seen, (lead * mine + p) / (lead + 1), mine))
    return score


def _byte_scores(counts: DataFrame) -> DataFrame:
    """(key, value, blocks): the log10 probability of every byte after its context."""
    sums = ("zeros", "ones", "below")

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "context"):
            keys = rows.column("key").to_numpy()
            mixed, top = _subtrees(keys.astype(np.uint64), rows.column("n").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), rows.column("blocks").combine_chunks(),
                 pa.array([*map(np.ndarray.tobytes, mixed)], pa.binary()),
                 *[pa.nulls(len(keys), pa.float64())] * 3], names=["key", "blocks", "mixed", *sums])
            n = len(top["node"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(top["node"]), pa.nulls(n, pa.list_(pa.int32())), pa.nulls(n, pa.binary()),
                 *[pa.array(top[k]) for k in sums]], names=["key", "blocks", "mixed", *sums])

    context = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    tree = stored(counts.withColumn("context", context).repartition("context").sortWithinPartitions("context")
                  .mapInArrow(grown, "key long, blocks array<int>, mixed binary, "
                                     "zeros double, ones double, below double"), "context-tree")
    # At most 256 * 255 rows, whatever the corpus.
    rows = tree.where("mixed IS NULL").groupBy("key").agg(*[F.sum(c).alias(c) for c in sums]).toPandas()
    top = {"node": rows["key"].to_numpy(), **{c: rows[c].to_numpy() for c in sums}}

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, mixed, places = batch.columns
            value = _finished(keys.to_numpy().astype(np.uint64),
                              np.frombuffer(b"".join(mixed.to_pylist()), "f4").reshape(-1, 8), top)
            yield pa.RecordBatch.from_arrays([keys, pa.array(value), places], names=["key", "value", "blocks"])

    return tree.where("mixed IS NOT NULL").select("key", "mixed", "blocks").mapInArrow(
        finished, "key long, value double, blocks array<int>")


def stored_blocks(docs: DataFrame, file: str, row: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with an integer ``block`` for neighbouring rows of a file that have about
    ``limit`` bytes of text, and less than twice that. A longer text is a block of its own.

    ``row`` is the place in the file. Only lengths are shuffled; a file's rows find their
    block by the rows at which its blocks begin.
    """
    sizes = cut_lineage(docs.select(
        F.col(file).alias("file"), F.col(row).alias("row"), F.floor(F.col(row) / 10_000).alias("bucket"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size")))
    sizes = running_total_by_bucket(sizes, ["file"], "bucket", ["row"], F.col("size"), "upto", bounded_buckets=False)
    first = sizes.groupBy("file", F.floor((F.col("upto") - F.col("size")) / limit)).agg(F.min("row").alias("row"))
    starts = cut_lineage(first.select("file", "row").union(sizes.where(F.col("size") > limit).select("file", "row"))
                         .groupBy(F.col("file").alias(file)).agg(F.collect_set("row").alias("_starts")))
    number = F.size(F.filter("_starts", lambda start: start <= F.col(row)))
    return join_small(docs, starts, [file]).withColumn("block", F.hash(file, number)).drop("_starts")


def score_texts(docs: DataFrame, held_out: str, text: str = "text", block: Column | None = None) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and code length
    per byte (``bits_per_byte``) of every document.

    Documents whose boolean column ``held_out`` is not true train the model. ``score`` is the
    log10 probability of the text by the context tree, ``base_score`` that of its words and
    end by their smoothed frequencies; ``n_known`` tokens occur in training. Null and empty
    texts are one end token. Repeated rows train, and are scored, as often as they come.

    Documents with the same integer ``block`` are scored in one task, so a block should hold some
    ten MB. Counting costs least if its rows are stored together; by default ids are hashed.
    """
    totals = docs.agg(F.sum(F.octet_length(text)).alias("bytes"),
                      F.count(F.when(~F.coalesce(held_out, F.lit(False)), 1)).alias("texts")).first()
    ends = totals.texts
    if block is None:
        block = F.pmod(F.xxhash64("doc_id", F.octet_length(text)), F.lit((totals.bytes or 0) // BLOCK_BYTES + 1))
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"), block.cast("int").alias("block"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.column("block").to_numpy()
            for name in np.unique(of):
                part = batch.take(pa.array(np.flatnonzero(of == name)))
                keys, counts = _counted(utf8_texts(part.column("text")), ~part.column("held_out").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([np.full(len(keys), name, np.int32), keys.view(np.int64), counts],
                                                 names=["block", "key", "n"])
            pa.default_memory_pool().release_unused()

    found = rows.select("block", "held_out", "text").mapInArrow(count, "block int, key long, n long")
    counts = stored(found.groupBy("key").agg(F.sum("n").alias("n"), F.collect_set("block").alias("blocks")),
                    "context-counts")
    words = counts.where("key < 0")
    known = words.agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("v")).first()
    train_tokens, distinct = (known.n or 0) + ends, known.v + (ends > 0)
    unit = train_tokens + 0.5 * (distinct + 1)
    values = _byte_scores(counts.where("key >= 0")).union(
        words.select("key", F.col("n").cast("double"), "blocks"))

    def score(block: pa.Table, values: pa.Table) -> pa.Table:
        known = ValuesByKey(values.column("key").to_numpy().view(np.uint64), values.column("value").to_numpy())
        out: dict[str, list] = {c: [] for c in ("n_tokens", "n_known", "base_score", "score", "bits_per_byte")}
        for part in blocks(utf8_texts(block.column("text"))):
            coded, of = _coded(part)
            logs = np.bincount(of, known.of(coded), len(part))
            used, word_of = _word_keys(part)
            c = known.of(used)
            out["n_tokens"].append(np.bincount(word_of, minlength=len(part)) + 1)
            out["n_known"].append(np.bincount(word_of, c > 0, len(part)).astype(np.int64) + int(ends > 0))
            out["base_score"].append(np.bincount(word_of, np.log10((c + 0.5) / unit), len(part))
                                     + np.log10((ends + 0.5) / unit))
            out["score"].append(logs)
            out["bits_per_byte"].append(-logs * np.log2(10) / np.bincount(of, minlength=len(part)))
        found = {c: np.concatenate(v) for c, v in out.items()}
        pa.default_memory_pool().release_unused()  # the worker is kept for other tasks
        return pa.table({"doc_id": block.column("doc_id"), "held_out": block.column("held_out"),
                         "n_tokens": found["n_tokens"], "n_known": found["n_known"],
                         "train_tokens": np.full(block.num_rows, train_tokens),
                         **{c: found[c] for c in ("base_score", "score", "bits_per_byte")}})

    wanted = values.select(F.explode("blocks").alias("block"), "key", "value")
    return rows.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
               "n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
