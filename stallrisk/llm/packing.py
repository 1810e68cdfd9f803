"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallrisk.llm.words import utf8_texts

LENGTH = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How byte-level BPE splits a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("token_ids", T.BinaryType())])


@lru_cache(2)
def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, which has a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})


class SumOfSquares:
    """Windows being filled. ``levels[h]`` counts the partly filled ones that hold h tokens.

    A piece goes where the sum of squared counts becomes smallest: in a window of some
    level, or in a new one. That keeps the levels even, so that most pieces find a window
    which they fill exactly. Equal sums go to the fullest window.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.windows: dict[int, list[list]] = defaultdict(list)

    def place(self, size: int) -> int:
        """The level (0: a new window) at which a piece of ``size`` tokens goes in."""
        n = self.levels
        change = np.full(self.length - size + 1, np.iinfo(np.int64).max)
        held = np.flatnonzero(n[:len(change)])
        change[held] = 1 - 2 * n[held]
        change[0] = 0
        after = 2 * n[size:size + len(change)] + 1
        after[-1] = 0  # a full window is no longer counted
        usable = np.append(held, 0)
        cost = change[usable] + after[usable]
        return int(usable[cost == cost.min()].max())

    def add(self, piece: tuple, size: int) -> list | None:
        """Put the piece in; the window's pieces if that fills it."""
        level = self.place(size)
        window = self.windows[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + size == self.length:
            return window
        self.levels[level + size] += 1
        self.windows[level + size].append(window)
        return None

    def rest(self) -> list[list]:
        """The partly filled windows, fullest first."""
        return [w for level in sorted(self.windows, reverse=True) for w in self.windows[level]]


def _closed(windows: list[list], length: int) -> Iterator[list]:
    """Fill the last windows from each other, cutting pieces, so that all but one are full."""
    pieces = [p for window in windows for p in window]
    window, room = [], length
    for key, start, ids, total in pieces:
        while ids:
            part, ids = ids[:4 * room], ids[4 * room:]
            window.append((key, start, part, total))
            start, room = start + len(part) // 4, room - len(part) // 4
            if not room:
                yield window
                window, room = [], length
    if window:
        yield window


def pack(documents: Iterator[tuple[object, bytes]], length: int = LENGTH) -> Iterator[list]:
    """Sequences of pieces (key, start, token ids as bytes, document's tokens).

    A document longer than a sequence gives full ones first; its remainder is placed by
    the sum of squares. At the end only one sequence is not full.
    """
    filling = SumOfSquares(length)
    for key, ids in documents:
        total = len(ids) // 4
        whole = total - total % length
        for start in range(0, whole, length):
            yield [(key, start, ids[4 * start:4 * (start + length)], total)]
        if total > whole:
            done = filling.add((key, whole, ids[4 * whole:], total), total - whole)
            if done:
                yield done
    yield from _closed(filling.rest(), length)


def pack_documents(docs: DataFrame, carry: list[str], vocabulary: str, text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """The pieces of ``length``-token training sequences that hold all documents, each
    with an end id: the document's ``carry`` columns, ``start`` and ``length`` in its
    tokens, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``token_ids``
    (little-endian 32-bit).

    Each input partition is packed by itself as it is read: no text moves, a lost task is
    redone alone, and only one sequence per partition has padding. Null or empty text is
    one end id. Repeated rows are packed as often as they come. ``carry`` must not name a
    piece's column. ``vocabulary`` is a tokenizer's rank file that every executor can read.
    """
    schema = T.StructType([*[docs.schema[c] for c in carry], *PIECES])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_ordinary
        first = TaskContext.get().partitionId() << 40

        def documents() -> Iterator[tuple[dict, bytes]]:
            for batch in batches:
                for i, t in enumerate(utf8_texts(batch.column(len(carry)))):
                    key = [c[i] for c in batch.columns[:len(carry)]]
                    yield key, np.array([*encode(t.decode()), END_ID], "<u4").tobytes()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            keys, starts, ids, totals, sequences, offsets = zip(*rows, strict=True)
            carried = [pa.array([k.as_py() for k in column], column[0].type)
                       for column in zip(*keys, strict=True)]
            return pa.RecordBatch.from_arrays(
                [*carried, pa.array(starts), pa.array([len(p) // 4 for p in ids]), pa.array(totals),
                 pa.array(sequences), pa.array(offsets), pa.array(ids, pa.binary())],
                names=schema.names)

        rows: list[tuple] = []
        for sequence, window in enumerate(pack(documents(), length), first):
            offset = 0
            for key, start, ids, total in window:
                rows.append((key, start, ids, total, sequence, offset))
                offset += len(ids) // 4
            if len(rows) >= 1000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return docs.select(*carry, F.col(text).alias("_text")).mapInArrow(packed, schema)
