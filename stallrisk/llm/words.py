"""Words, lines and rolling hashes of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Hashes are polynomials modulo 2**64: one running sum over a
block of text gives the hash of every span in it by a subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same words for Spark's and Java's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0..size-1, modulo 2**64; kept for the next block."""
    if len(_powers.get(base, ())) < size:
        steps = np.full(1 << int(size).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of values[start:end] for each pair; equal spans have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    back = _power_table(pow(_BASE, -1, 2**64), len(values) + 1)
    return mix((sums[end] - sums[start]) * back[start])


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the bytes data[start:end] for each pair."""
    return span_hashes(_BYTE_VALUE[data], start, end)


class TextBlock:
    """The words and lines of some texts, with the index of the text each is from."""

    def __init__(self, texts: list[bytes]):
        self.n_texts = len(texts)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        inside = ~_SPACE[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        first = self.bounds[:-1][np.diff(self.bounds) > 0]
        opens[first] = inside[first]
        last = first[1:] - 1
        closes[last] = inside[last]
        self.word_start = np.flatnonzero(opens)
        self.word_end = np.flatnonzero(closes) + 1
        self.word_text = self.text_of(self.word_start)

    def text_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, position, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return byte_hashes(self.data, start, end)

    def code_points(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        return before[end] - before[start]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line that holds a word."""
        breaks = np.flatnonzero(self.data == 0x0A)
        start = np.union1d(self.bounds[:-1], breaks + 1)
        end = np.minimum(np.append(start[1:], len(self.data)),
                         np.append(breaks, len(self.data))[np.searchsorted(breaks, start)])
        full = np.searchsorted(self.word_start, end) > np.searchsorted(self.word_start, start)
        return start[full], end[full], self.text_of(start[full])

    def count(self, where: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """How many (or how much weight) of the given text indices fall in each text."""
        return np.bincount(where, weights, self.n_texts).astype(np.int64)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; null is empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def blocks(texts: list[bytes], limit: int = 1 << 20) -> Iterator[list[bytes]]:
    """Consecutive texts of together at most ``limit`` bytes, or one longer text."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block
