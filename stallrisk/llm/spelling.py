"""Grouping the spelling variants of a corpus's words around their common forms.

Two words are near if one inserted, deleted or replaced letter makes them equal. Such a pair
agrees in all but one third of its letters, so words are dealt by the other two thirds, once
for each third. Within a group a bit-sliced index has one bitset per position and letter,
with a bit for every word; a few word-wide operations per letter then compare a word with
all others at once, and follow the sets without an error and with one error together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallrisk.llm.frames import whole_groups
from stallrisk.session import cut_lineage

#: A letter of western European alphabets.
LETTER = r"[A-Za-zÀ-ÿ]"
PARTS = 3
#: Words of whole groups that share one index; a larger group is compared with itself in blocks.
_INDEXED = 1 << 10
_BLOCK = 1 << 15
_MATCHES = "word string, n_near long, form struct<less: long, word: string>"


def letter_runs(docs: DataFrame, carry: list[str], text: str = "text", min_length: int = 1) -> DataFrame:
    """The ``carry`` columns and ``run``: every unbroken run of at least ``min_length`` letters of
    the whole texts, with A-Z lower-cased. Null texts have none; other columns do not matter."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0))
    lowered = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(*carry, F.explode(runs).alias("run")).withColumn("run", lowered)


class PositionIndex:
    """Bitsets over some words: ``bits[p, c]`` has those with letter c at position p.

    Words are rows of letter codes, filled up with zeros to a width that leaves at least one
    zero at each end.
    """

    def __init__(self, letters: np.ndarray, n_codes: int):
        self.width = letters.shape[1]
        self.words = -(-len(letters) // 64)
        has = np.zeros((self.width + 1, n_codes, self.words * 64), bool)
        rows = np.arange(len(letters))
        for p in range(self.width):
            has[p, letters[:, p], rows] = True
        has[self.width, 0, :len(letters)] = True  # beyond the end
        self.bits = np.packbits(has, axis=2, bitorder="little").view(np.uint64)

    def near(self, letters: np.ndarray, among: np.ndarray, same_start: np.ndarray) -> np.ndarray:
        """For each query word, the set of those ``among`` the words that become equal to it
        by at most one error. Words that equal the query in its first ``same_start`` letters
        (0: any) are left out."""
        exact = among
        replaced = np.zeros_like(among)
        dropped, added, excluded = replaced.copy(), replaced.copy(), replaced.copy()
        for i in range(self.width):
            here = self.bits[i, letters[:, i]]
            # One letter more in the query, or in the indexed word, shifts what must agree.
            dropped = (dropped & self.bits[i - 1, letters[:, i]] if i else dropped) | exact
            added = (added | exact) & self.bits[i + 1, letters[:, i]]
            replaced = (replaced & here) | (exact & ~here)
            exact = exact & here
            now = same_start == i + 1
            excluded[now] = exact[now]
        return (replaced | dropped | added) & ~excluded


def _ranges(start: np.ndarray, end: np.ndarray, words: int) -> np.ndarray:
    """Bitsets with the bits start..end-1 of each pair."""
    first = np.arange(words, dtype=np.int64) * 64
    ones = np.uint64(2**64 - 1)
    low = np.clip(start[:, None] - first, 0, 64).astype(np.uint64)
    high = np.clip(end[:, None] - first, 0, 64).astype(np.uint64)
    upto_low = np.where(low == 64, ones, (np.uint64(1) << (low & np.uint64(63))) - np.uint64(1))
    upto_high = np.where(high == 64, ones, (np.uint64(1) << (high & np.uint64(63))) - np.uint64(1))
    return upto_high & ~upto_low


def _near_in_groups(letters: np.ndarray, n_codes: int, group: np.ndarray, longer: np.ndarray, same_start: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of near words in its group and the first one's row (or -1).
    Two ``longer`` words are not compared: a group of longer words has them."""
    n = len(letters)
    count, best = np.zeros(n, np.int64), np.full(n, -1)
    start = np.searchsorted(group, group)
    end = np.searchsorted(group, group, side="right")
    for begin in range(0, n, _BLOCK):
        index = PositionIndex(letters[begin:begin + _BLOCK], n_codes)
        shorter = np.packbits(np.pad(~longer[begin:begin + _BLOCK], (0, index.words * 64))[:index.words * 64],
                              bitorder="little").view(np.uint64)
        step = max(64, (1 << 17) // index.words)
        for at in range(0, n, step):
            ask = slice(at, at + step)
            rows = np.arange(n)[ask]
            among = _ranges(start[ask] - begin, end[ask] - begin, index.words)
            among &= ~_ranges(rows - begin, rows + 1 - begin, index.words)  # not the word itself
            among[longer[ask]] &= shorter
            found = index.near(letters[ask], among, same_start[ask])
            count[ask] += np.bitwise_count(found).sum(1, dtype=np.int64)
            hit = np.flatnonzero(found.any(1) & (best[ask] < 0))
            word = (found[hit] != 0).argmax(1)
            lowest = found[hit, word]
            bit = np.bitwise_count((lowest & -lowest) - np.uint64(1))
            best[rows[hit]] = begin + word * 64 + bit
    return count, best


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "key"):
        keys = table.column("key").to_numpy()
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(new, len(keys)))
        group = np.repeat(np.arange(len(new)), sizes)
        shared = np.flatnonzero(np.repeat(sizes, sizes) > 1)  # a word alone has no near one here
        begin = 0
        while begin < len(shared):
            end = np.searchsorted(group[shared], group[shared[min(begin + _INDEXED, len(shared)) - 1]], side="right")
            rows = table.take(shared[begin:end])
            middles = np.array(rows.column("middle").to_pylist())
            width = middles.dtype.itemsize // 4
            points = middles.view(np.uint32).reshape(len(middles), width)
            codes, letters = np.unique(np.append(points.ravel(), np.uint32(0)), return_inverse=True)
            letters = np.pad(letters[:-1].reshape(points.shape), ((0, 0), (0, 1)))
            count, best = _near_in_groups(letters, len(codes), group[shared[begin:end]],
                                          rows.column("longer").to_numpy(), rows.column("same_start").to_numpy())
            hit = np.flatnonzero(count)
            if len(hit):
                of = rows.take(best[hit])
                form = pa.StructArray.from_arrays([c.combine_chunks() for c in (of["less"], of["word"])],
                                                  ["less", "word"])
                yield pa.RecordBatch.from_arrays([rows["word"].take(hit).combine_chunks(), pa.array(count[hit]), form],
                                                 names=["word", "n_near", "form"])
            begin = end


def near_words(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """For every word of ``vocabulary`` (word, n; each word once) that has near words: their
    number ``n_near`` and, as ``form``, the most frequent one (ties: first in code-point order)
    with its count negated as ``less``."""
    size = F.col("size")
    cut = [F.floor(size * i / PARTS).cast("int") for i in range(PARTS + 1)]
    parts = F.array(*[F.struct(
        F.lit(i).alias("part"), cut[i].alias("before"), (size - cut[i + 1]).alias("after"),
        (cut[i + 1] - cut[i] if i + 1 < PARTS else F.lit(0)).alias("same_start")) for i in range(PARTS)])
    length = F.length("word")
    rows = (vocabulary.select("word", (-F.col("n")).alias("less"), F.explode(F.array(length, length - 1)).alias("size"))
            .where(size >= min_length).select("*", F.inline(parts)))
    middle = F.substring("word", F.col("before") + 1, length - F.col("before") - F.col("after"))
    key = F.concat_ws(" ", size, "part", F.substring("word", F.lit(1), F.col("before")),
                      F.substring("word", length - F.col("after") + 1, F.col("after")))
    dealt = rows.select(key.alias("key"), "word", "less", middle.alias("middle"),
                        (length > size).alias("longer"), "same_start")
    found = dealt.repartition("key").sortWithinPartitions("key", "less", "word").mapInArrow(_matches, _MATCHES)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("form").alias("form"))


def group_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2, times: int = 10
                   ) -> DataFrame:
    """Each distinct word of at least ``min_length`` letters and ``min_count`` occurrences with
    its count ``n``, its number of near words ``n_near``, its common ``form`` (with ``form_n``) and
    the ``root`` that the forms lead to.

    ``words`` has a row per occurrence; null words and other columns are ignored, and an
    empty table gives none. A word's form is its most frequent near word, ties by code
    points, if that is at least ``times`` (2 or more) as frequent; else null, and the word is its own
    root. A group holds only words that agree in two thirds of their letters.
    """
    counted = (words.select(F.col(f"`{word}`").alias("word")).where(F.length("word") >= min_length)
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    vocabulary = cut_lineage(counted)
    near = near_words(vocabulary, min_length)
    common = -F.col("form.less") >= times * F.col("n")
    linked = cut_lineage(vocabulary.join(near, "word", "left").select(
        "word", F.when(common, F.col("form.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("form.less")).alias("form_n")))
    # Counts grow by ``times`` with each form, which bounds the steps; each round doubles them.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = linked.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times)))) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
