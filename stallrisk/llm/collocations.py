"""Phrases whose words come together more often than their parts do apart.

Texts are cut into overlapping chunks by prefix-free parsing: a chunk ends where the hash of
three words in a row is a multiple of a number, so equal passages give equal chunks wherever
they stand. Phrases are counted once in each distinct chunk and weighted by how often it
occurs. A phrase belongs to the chunk in which it begins before the last three words; these
begin the next chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallrisk.llm.words import blocks, byte_hashes, mix, utf8_texts
from stallrisk.session import stored

#: Longest phrase, in words; chunks overlap by one word less.
LONGEST = 4
_OVERLAP = LONGEST - 1
#: Bits of the sets of frequent words and pairs that every task gets: 16 MB at most.
_SET_BITS = 1 << 27
_CHUNKS = "lang string, chunk binary, ends boolean, n long"

_BLANK, _BREAK = b" \n"
#: Lower-cases A-Z and leaves one kind of blank and one end of a piece.
_PLAIN = bytes.maketrans(b"\t.,;:!?\v\f\r", b" " + b"\n" * 9).lower()
#: Words that are hashed at once, so that their sums stay in a processor's cache.
_HASHED = 1 << 14


def plain(text: bytes) -> bytes:
    """``text`` in lower case, with a single space between any two words of a piece."""
    text = text.translate(_PLAIN)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


class Pieces:
    """The words of some ``plain`` texts as ranges of bytes, and where phrases may go on: ``joined[i]`` says
    that word i + 1 follows word i in the same piece of the same text."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)  # a line break parts two texts
        inside = (self.data != _BLANK) & (self.data != _BREAK)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.end = edges[::2].copy(), edges[1::2].copy()
        self.joined = (self.start[1:] == self.end[:-1] + 1) & (self.data[self.end[:-1]] == _BLANK)
        self.first_word = np.searchsorted(self.start, np.cumsum([1, *(len(t) + 1 for t in texts)]))
        self.hashes = np.zeros(len(self.start), np.uint64)
        for i in range(0, len(self.start), _HASHED):
            start, end = self.start[i:i + _HASHED], self.end[i:i + _HASHED]
            self.hashes[i:i + _HASHED] = byte_hashes(self.data[start[0]:end[-1]], start - start[0], end - start[0])

    def phrase_starts(self, length: int) -> np.ndarray:
        """Whether a phrase of ``length`` words begins at each word."""
        inside = np.ones(len(self.start), bool)
        for i in range(length - 1):
            inside &= np.append(self.joined, np.zeros(1, bool))[np.minimum(np.arange(len(inside)) + i, len(inside) - 1)]
        return inside


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word and the next one."""
    return mix(hashes[:-1] * np.uint64(3) + mix(hashes[1:]))


def _add_up(lang: list, chunk: list, ends: list) -> pa.RecordBatch:
    table = pa.table({"lang": pa.array(lang, pa.string()), "chunk": pa.array(chunk, pa.binary()),
                      "ends": pa.array(ends, pa.bool_())})
    return table.group_by(["lang", "chunk", "ends"]).aggregate([([], "count_all")]).rename_columns(
        ["lang", "chunk", "ends", "n"]).combine_chunks().to_batches()[0]


def parse_chunks(docs: DataFrame, text: str = "text", group: str = "lang", spacing: int = 32) -> DataFrame:
    """The distinct chunks of each group's texts, made ``plain``, with the number ``n`` of their
    occurrences; ``ends`` marks those that end a text, where every phrase counts. One place in
    ``spacing`` ends a chunk."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, done = batch.column(0).to_pylist(), 0
            texts = [plain(t) for t in utf8_texts(batch.column(1))]
            for block in blocks(texts, 4 << 20):
                found = Pieces(block)
                three = _pairs(_pairs(found.hashes)) if len(found.hashes) > 2 else np.zeros(0, np.uint64)
                cuts = np.flatnonzero(three % np.uint64(spacing) == 0)
                raw = found.data.tobytes()
                lang, chunk, ends = [], [], []
                for i, name in enumerate(groups[done:done + len(block)]):
                    first, last = found.first_word[i], found.first_word[i + 1]
                    if first == last:
                        continue
                    inner = cuts[np.searchsorted(cuts, first, side="right"):np.searchsorted(cuts, last - _OVERLAP)]
                    begins = found.start[[first, *inner]]
                    closes = found.end[[*(inner + _OVERLAP - 1), last - 1]]
                    chunk.extend(raw[a:b] for a, b in zip(begins.tolist(), closes.tolist()))
                    ends.extend([False] * len(inner) + [True])
                    lang.extend([name] * (len(inner) + 1))
                done += len(block)
                if chunk:
                    yield _add_up(lang, chunk, ends)

    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(parse, _CHUNKS).groupBy("lang", "chunk", "ends").agg(F.sum("n").alias("n"))


class Weighted:
    """A block of distinct ``plain`` chunks: their words, and how often each phrase beginning there counts."""

    def __init__(self, lang: pa.Array, chunks: list[bytes], ends: np.ndarray, n: np.ndarray):
        self.pieces, self.lang = Pieces(chunks), lang
        first, last = self.pieces.first_word[:-1], self.pieces.first_word[1:]
        of = np.repeat(np.arange(len(chunks)), last - first)
        begins_next = np.arange(len(of)) >= np.where(ends, last, last - _OVERLAP)[of]
        self.weight, self.chunk = np.where(begins_next, 0, n[of]), of
        names = lang.dictionary_encode()
        salts = np.array([hash_of_name(name) for name in names.dictionary.to_pylist()], np.uint64)
        self.hashes = mix(self.pieces.hashes + salts[names.indices.to_numpy()][of])

    def totals(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct keys of the phrases that begin ``at`` some words, one such word and the
        total weight of each."""
        at = at[self.weight[at] > 0]
        order = np.argsort(keys[at])
        at = at[order]
        keys = keys[at]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        # Whole numbers are added exactly, also above 2**53.
        return keys[first], at[first], np.add.reduceat(self.weight[at], first) if len(first) else self.weight[:0]

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that begin at the given ones, joined by single spaces."""
        found, places = [], []
        for first in range(length):  # every ``length``-th phrase: these do not overlap, so Arrow can share the text
            end = self.pieces.end[first + length - 1::length]
            edges = np.column_stack([self.pieces.start[first::length][:len(end)], end]).astype(np.int32).ravel()
            if len(edges):
                spans = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.pieces.data))
                places.append(np.flatnonzero(at % length == first))
                found.append(spans.take(pa.array(at[places[-1]] // length * 2)))
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate(places)))) if found else pa.array([], pa.string())

    def langs(self, at: np.ndarray) -> pa.Array:
        return self.lang.take(pa.array(self.chunk[at]))


def hash_of_name(name: str) -> int:
    data = np.frombuffer(name.encode() + b"\n", np.uint8)
    return int(byte_hashes(data, np.array([0]), np.array([len(data)]))[0])


def _weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[Weighted]:
    for batch in batches:
        lang, chunks = batch.column("lang"), batch.column("chunk").to_pylist()
        ends, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("ends", "n"))
        done = 0
        for block in blocks(chunks, 8 << 20):
            part = slice(done, done + len(block))
            yield Weighted(lang[part], block, ends[part], n[part])
            done += len(block)


class HashSet:
    """A set of 64-bit hashes as bits, of a bounded size. It may hold some that were not added."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one column. At most one row for each 64 bits comes to the driver."""
        bits = min(_SET_BITS, 1 << max(10, (16 * hashes.count()).bit_length()))
        self.mask = np.uint64(bits - 1)
        place = F.col(hashes.columns[0]).bitwiseAND(F.lit(bits - 1))
        rows = hashes.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int")
                             .alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
        found = rows.toArrow()
        self.bits = np.zeros(bits // 64, np.int64)
        self.bits[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.bits = self.bits.view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self.mask
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)) == 1


def count_phrases(chunks: DataFrame, at_least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size in words, f) for every word and phrase that occurs ``at_least`` so often
    in the texts of ``chunks``, and (lang, n) with the number of all words.

    A phrase is frequent only if its words are, and then only if each two in a row are. So
    words are counted first, pairs of frequent words next, by their hashes alone, and then
    the phrases of frequent pairs by their text. What tasks get to know of the frequent ones
    is a set of bounded size; once it is full, it only spares less work.
    """
    spark = chunks.sparkSession

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _weighted(batches):
            keys, at, n = part.totals(part.hashes, np.arange(len(part.hashes)))
            yield pa.RecordBatch.from_arrays([part.langs(at), part.phrases(at, 1), pa.array(keys.view(np.int64)), pa.array(n)],
                                             names=["lang", "phrase", "hash", "n"])

    counted = stored(chunks.mapInArrow(words, "lang string, phrase string, hash long, n long")
                     .groupBy("lang", "phrase").agg(F.first("hash").alias("hash"), F.sum("n").alias("f")), "words")
    frequent = counted.where(F.col("f") >= at_least)
    known = spark.sparkContext.broadcast(HashSet(frequent.select("hash")))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _weighted(batches):
            usual = known.value.has(part.hashes)
            at = np.flatnonzero(usual[:-1] & usual[1:] & part.pieces.joined)
            keys, _, n = part.totals(_pairs(part.hashes), at)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["hash", "n"])

    together = (chunks.mapInArrow(pairs, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("f"))
                .where(F.col("f") >= at_least).select("hash"))
    bound = spark.sparkContext.broadcast(HashSet(stored(together, "pairs")))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _weighted(batches):
            keys = part.hashes
            usual = known.value.has(keys)
            two = _pairs(keys)
            linked = usual[:-1] & usual[1:] & part.pieces.joined & bound.value.has(two)
            at = np.arange(len(keys))
            for size in range(2, LONGEST + 1):
                at = at[at + size - 1 < len(part.hashes)]
                at = at[linked[at + size - 2]]
                longer = np.zeros(len(keys), np.uint64)
                longer[at] = mix(keys[at] * np.uint64(3) + mix(part.hashes[at + size - 1]))
                keys = longer
                _, first, n = part.totals(keys, at)
                yield pa.RecordBatch.from_arrays(
                    [part.langs(first), part.phrases(first, size), pa.array(np.full(len(n), size, np.int32)), pa.array(n)],
                    names=["lang", "phrase", "size", "n"])

    longer = (chunks.mapInArrow(phrases, "lang string, phrase string, size int, n long")
              .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).where(F.col("f") >= at_least))
    found = frequent.select("lang", "phrase", F.lit(1).alias("size"), "f").union(longer)
    return stored(found, "phrases"), counted.groupBy("lang").agg(F.sum("f").alias("n"))


def _part(begin: Column, length: Column) -> Column:
    """``length`` words of the column ``words`` from position ``begin`` (from 1), as a phrase."""
    return F.array_join(F.slice("words", begin, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Each phrase of two or more words with its count ``a``, and ``l``, ``r`` and ``score`` of the cut
    into two parts at which these belong together least, ties to the earliest cut."""
    split = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    k = F.col("k")
    cuts = split.select("lang", "phrase", "words", F.col("f").alias("a"),
                        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size").select(
        "lang", "phrase", "a", "k", _part(F.lit(1), k).alias("first"), _part(k + 1, F.col("size") - k).alias("rest"))
    of = counts.select("lang", "phrase", "f")
    both = (cuts.join(of.toDF("lang", "first", "l"), ["lang", "first"])
            .join(of.toDF("lang", "rest", "r"), ["lang", "rest"]))
    # Decimals: the product can pass 64 bits.
    score = F.expr("(2000000BD * cast(a AS decimal(19, 0))) div (cast(l AS decimal(19, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return both.groupBy("lang", "phrase", "a").agg(weakest.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(counts: DataFrame, share: int) -> DataFrame:
    """(lang, phrase) of the phrases of two or more words that lie in a longer one which has at least
    ``share`` percent of their count."""
    longer = counts.where("size > 2").withColumn("words", F.split("phrase", " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: _part(at, n))))
    most = longer.select("lang", F.explode(inner).alias("phrase"), F.col("f").alias("around")).groupBy(
        "lang", "phrase").agg(F.max("around").alias("around"))
    return counts.join(most, ["lang", "phrase"]).where(
        f"100BD * cast(around AS decimal(19, 0)) >= {share}BD * cast(f AS decimal(19, 0))").select("lang", "phrase")


def mine_collocations(docs: DataFrame, text: str = "text", group: str = "lang", at_least: int = 30, covered: int = 80,
                      top: int = 2000, spacing: int = 32) -> DataFrame:
    """The ``top`` phrases of two to four words of each group: lang, rank (from 1), phrase, its count
    ``a``, the counts ``l`` and ``r`` of its parts, the group's words ``n`` and the ``score``.

    Words are runs without blanks in pieces between ``.,;:!?`` and line breaks, with A-Z
    lower-cased. A phrase counts if it occurs ``at_least`` so often, and is left out if a longer
    one around it has ``covered`` percent of its count. Null texts are empty, a null group is
    ``und``, repeated rows count each time, other columns do not matter, and an empty table
    gives no rows. A long text is cut into chunks like any other.
    """
    chunks = stored(parse_chunks(docs, text, group, spacing), "chunks")
    counts, words = count_phrases(chunks, at_least)
    left = score_phrases(counts).join(covered_phrases(counts, covered), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
