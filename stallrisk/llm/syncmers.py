"""Document fingerprints from closed syncmers, and how alike two fingerprints are."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallrisk.llm.words import byte_hashes, utf8_texts

#: A K-byte window is an anchor if the smallest of its S-byte pieces is its first or last.
K, S = 47, 16
_HASH_BITS = 24
#: UTF-8 bytes of one text that are hashed at once; windows across the cut are seen whole.
_STEP = 1 << 20


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every closed syncmer. Whether a window is one depends on its own
    bytes alone, so an edit elsewhere changes nothing. One always starts within K - S bytes
    of the last. A shorter text than K is its own single anchor."""
    if len(text) < K:
        whole = np.array([0] if text else [], np.int64)
        return whole, byte_hashes(np.frombuffer(text, np.uint8), whole, whole + len(text))
    positions, hashes = [], []
    for begin in range(0, len(text) - K + 1, _STEP):
        data = np.frombuffer(text[begin:begin + _STEP + K - 1], np.uint8)
        start = np.arange(len(data) - S + 1)
        piece = byte_hashes(data, start, start + S)
        least, width = piece, 1
        while width < K - S + 1:  # the minimum over ever wider runs of pieces
            step = min(width, K - S + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        found = np.flatnonzero((piece[:len(least)] == least) | (piece[K - S:] == least))
        positions.append(found + begin)
        hashes.append(byte_hashes(data, found, found + K))
    return np.concatenate(positions), np.concatenate(hashes)


def fingerprint(text: bytes) -> str:
    """Eight hex digits for each anchor: its distance from the one before, and its hash."""
    position, found = anchors(text)
    gap = np.diff(position, prepend=position[:1]).astype(np.uint64)
    marks = (gap << np.uint64(_HASH_BITS)) | (found >> np.uint64(64 - _HASH_BITS))
    return marks.astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of anchors that two fingerprints have in common, with the same distance
    from the anchor before: 1 for equal texts, two empty ones included."""
    if a == b:
        return 1.0
    one, two = (Counter(np.frombuffer(bytes.fromhex(x), ">u4").tolist()) for x in (a, b))
    return 2.0 * (one & two).total() / (one.total() + two.total())


def fingerprint_texts(docs: DataFrame, carry: list[str], text: str = "text",
                      others: tuple[str, ...] = ()) -> DataFrame:
    """The ``carry`` columns, the ``fingerprint`` of ``text``, and for each column of
    ``others`` its fingerprint (NAME_fingerprint) and likeness to the first (NAME_likeness).

    Null texts are empty and have an empty fingerprint. Every row stands by itself; a text
    that comes again in a batch is hashed once. ``carry`` must not name a new column.
    """
    schema = T.StructType([*[docs.schema[c] for c in carry], T.StructField("fingerprint", T.StringType()),
                           *[T.StructField(f"{o}_{k}", t) for o in others
                             for k, t in (("fingerprint", T.StringType()), ("likeness", T.DoubleType()))]])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [utf8_texts(c) for c in batch.columns[len(carry):]]
            of = {t: fingerprint(t) for t in {t for column in texts for t in column}}
            first, *rest = ([of[t] for t in column] for column in texts)
            columns = [pa.array(first, pa.string())]
            for other in rest:
                columns += [pa.array(other, pa.string()),
                            pa.array(list(map(likeness, first, other)), pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], *columns], names=schema.names)

    renamed = [F.col(c).alias(f"_text_{i}") for i, c in enumerate([text, *others])]
    return docs.select(*carry, *renamed).mapInArrow(marked, schema)
