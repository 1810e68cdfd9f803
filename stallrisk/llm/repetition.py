"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stallrisk.llm.words import TextBlock, blocks, mix, span_hashes, utf8_texts

#: Most of a text's word characters that may lie in n-grams found twice or more.
MAX_NGRAM_SHARE = {5: 0.40, 8: 0.30, 12: 0.25, 20: 0.20}
#: Most of a text's word characters that may lie in lines equal to an earlier line.
MAX_LINE_SHARE = 0.30
#: A text of fewer words is no prose.
MIN_WORDS = 20
#: Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
#: The plain rule: most words, in percent, inside 8-word windows found twice or more.
WINDOW, MAX_WINDOW_PERCENT = 8, 30

MEASURES = T.StructType([
    *[T.StructField(name, T.LongType()) for name in
      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
    T.StructField("ngram_chars", T.MapType(T.IntegerType(), T.LongType())),
    T.StructField("dup_line_chars", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _in_repeated_ngrams(word_hash: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-word window that its text holds twice or more."""
    start = np.arange(max(0, len(word_hash) - n + 1))
    start = start[text[start] == text[start + n - 1]]
    keys = span_hashes(word_hash, start, start + n) ^ mix(text[start].astype(np.uint64) + 1)
    hit = start[_repeated(keys)]
    edges = np.bincount(hit, minlength=len(word_hash) + 1) \
        - np.bincount(hit + n, minlength=len(word_hash) + 1)
    return np.cumsum(edges[:len(word_hash)]) > 0


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measures of each UTF-8 text, by name; ngram_chars has a dict for each text."""
    block = TextBlock(texts)
    of, start, end = block.word_text, block.word_start, block.word_end
    word_hash, chars = block.hashes(start, end), block.code_points(start, end)
    n_words, word_chars = block.count(of), block.count(of, chars)

    line_start, line_end, line_text = block.lines()
    line_keys = block.hashes(line_start, line_end) ^ mix(line_text.astype(np.uint64) + 1)
    _, first = np.unique(line_keys, return_index=True)
    again = np.ones(len(line_keys), bool)
    again[first] = False
    chars_before = np.concatenate([[0], np.cumsum(chars)])
    line_chars = (chars_before[np.searchsorted(start, line_end)]
                  - chars_before[np.searchsorted(start, line_start)])
    dup_line_chars = block.count(line_text[again], line_chars[again])

    in_window = {n: _in_repeated_ngrams(word_hash, of, n) for n in {WINDOW, *MAX_NGRAM_SHARE}}
    n_repeat = block.count(of[in_window[WINDOW]])
    shares = {n: block.count(of, chars * in_window[n]) for n in MAX_NGRAM_SHARE}
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_WINDOW_PERCENT * n_words)
    too_much = dup_line_chars > MAX_LINE_SHARE * word_chars
    for n, most in MAX_NGRAM_SHARE.items():
        too_much |= shares[n] > most * word_chars
    symbols = np.isin(block.data, np.frombuffer(SYMBOLS, np.uint8))
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": block.count(block.text_of(np.flatnonzero(symbols))),
        "n_dup_lines": block.count(line_text[again]), "n_repeat_words": n_repeat,
        "ngram_chars": [list(zip(shares, map(int, row), strict=True))
                        for row in np.column_stack(list(shares.values()))],
        "dup_line_chars": dup_line_chars, "base_failed": base_failed,
        "kept": ~base_failed & ~too_much,
    }


def measure_repetition(docs: DataFrame, carry: list[str], text: str = "text",
                       only_kept: bool = False) -> DataFrame:
    """The ``carry`` columns of every document, followed by its repetition measures.

    Rolling hashes find the n-grams of several lengths that a text holds more than
    once; ``ngram_chars`` has the word characters inside them, by n. A document is
    ``kept`` unless it is very short or repeats itself too much. ``only_kept`` leaves
    the others out. Null text counts as empty: no words, not kept. Every row is judged
    by itself, so repeated rows get equal measures; ``carry`` must not name a measure.
    """
    columns = list(dict.fromkeys([*carry, text]))
    schema = T.StructType([*[docs.schema[c] for c in carry], *MEASURES])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in blocks(utf8_texts(batch.column(columns.index(text)))):
                found = measure(part)
                rows = batch.slice(done, len(part))
                done += len(part)
                out = pa.RecordBatch.from_arrays(
                    [*[rows.column(columns.index(c)) for c in carry],
                     *[pa.array(found[f.name], pa.map_(pa.int32(), pa.int64()))
                       if f.name == "ngram_chars" else pa.array(found[f.name]) for f in MEASURES]],
                    names=schema.names)
                yield out.filter(pa.array(found["kept"])) if only_kept else out

    return docs.select(*columns).mapInArrow(measured, schema)
