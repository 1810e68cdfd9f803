"""Encoding and decoding texts with a BPE tokenizer that works word by word.

A tokenizer with word ends never merges across white space, so the ids of a text are those
of its words in order. Most words of a corpus come again and again: here each distinct
word is encoded once for the whole corpus, and every text looks its words up by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from stallrisk.session import work_path

#: Bytes of neighbouring texts whose words are numbered together; a longer text is by itself.
BLOCK_BYTES = 32 << 20
#: Texts that are split or decoded at once.
_SPLIT = 500
#: Words in one row of a block's word list.
_LISTED = 1 << 14
#: Encoded words that a task gathers by block before it hands them on.
_GATHERED = 1 << 18

# Lower-casing a letter before a combining mark can change what both compose to, and special
# tokens count only as they are spelt.
_KEEP_CASE = "<\\||[̀-ͯ]"
# A full stop or comma after a plain letter or digit, at the end of a word.
_STOP = "([a-z0-9])([.,])([ \t\n\f\r])"


@lru_cache(2)
def tokenizer_of(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(texts: pa.Array) -> pa.Array:
    """Lists of words that give the same ids as the texts: pieces between ASCII white space,
    lower-cased and without final stops where that is safe, so that fewer are distinct."""
    # Copied, as ascii_lower misreads a slice, whose text begins inside its buffer.
    texts = pa.array([t or "" for t in texts.to_pylist()], pa.large_string())
    keep = pc.match_substring_regex(texts, _KEEP_CASE)
    texts = pc.if_else(keep, texts, pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _STOP, r"\1 \2\3"))


def _in_planes(numbers: np.ndarray) -> bytes:
    """The numbers as all lowest bytes, then all second ones and so on, which packs well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _by_bytes(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.Table]:
    """The rows in blocks of about BLOCK_BYTES of text."""
    held, size = [], 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        begin = 0
        for i, n in enumerate(sizes.tolist()):
            if size and size + n > BLOCK_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(begin, i - begin)])
                held, size, begin = [], 0, i
            size += n
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


def _numbered(docs: DataFrame, n_carried: int) -> DataFrame:
    """One row per document (``numbers``: the place of each of its words in its block's list)
    and rows of ``words``, the distinct words of a block from the place ``first`` on."""
    schema = T.StructType([*docs.schema[:-1], *T.StructType.fromDDL(
        "block long, numbers binary, first int, words array<string>")])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        for block, rows in enumerate(_by_bytes(batches, n_carried), base):
            found, counts = [], []
            for part in rows.to_batches(_SPLIT):
                lists = split_words(part.column(n_carried))
                words = lists.flatten()
                # An edge of white space gives an empty piece, which has no ids.
                filled = pc.greater(pc.binary_length(words), 0)
                upto = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
                counts.append(np.diff(upto[lists.offsets.to_numpy() - lists.offsets[0].as_py()]))
                found.append(words.filter(filled).cast(pa.string()))
            numbered = pa.chunked_array(found, pa.string()).dictionary_encode()  # one dictionary for all parts
            listed = numbered.chunk(numbered.num_chunks - 1).dictionary
            places = np.concatenate([c.indices.to_numpy() for c in numbered.chunks])
            ends = np.concatenate([[0], *counts]).cumsum()
            coded = [_in_planes(places[a:b]) for a, b in zip(ends, ends[1:])]
            del found, numbered, places
            n = rows.num_rows
            yield from pa.table([*rows.columns[:n_carried], pa.array([block] * n), pa.array(coded, pa.binary()),
                                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.string()))],
                                names=schema.names).to_batches(1000)
            for first in range(0, len(listed), _LISTED):
                part = listed.slice(first, _LISTED)
                yield pa.RecordBatch.from_arrays(
                    [*[pa.nulls(1, c.type) for c in rows.columns[:n_carried]], pa.array([block]),
                     pa.nulls(1, pa.binary()), pa.array([first], pa.int32()),
                     pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)], names=schema.names)
            pa.default_memory_pool().release_unused()

    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    return docs.mapInArrow(number, nullable)


def encode_words(words: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of ``words`` (word, block, place), gathered by block: rows with the ``places``, the
    number of ids at each (``counts``) and all ``ids``.

    Equal words come to one task next to each other, so each is encoded once. A common word
    has at most one row for each block of texts.
    """
    def gathered(blocks: np.ndarray, places: np.ndarray, ids: list[list[int]]) -> pa.RecordBatch:
        order = np.argsort(blocks, kind="stable")
        cuts = np.flatnonzero(np.diff(blocks[order], prepend=-1, append=-1))
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            mine = [ids[i] for i in order[a:b].tolist()]
            rows.append((int(blocks[order[a]]), _in_planes(places[order[a:b]]),
                         _in_planes(np.fromiter(map(len, mine), np.uint32)),
                         _in_planes(np.fromiter(chain.from_iterable(mine), np.uint32))))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["block", "places", "counts", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last, ids = tokenizer_of(tokenizer), None, []
        blocks, places, found = [], [], []
        for batch in batches:
            for word, same in groupby(batch.column("word").to_pylist()):
                if word != last:
                    last, ids = word, encoder.encode(word, add_special_tokens=False).ids
                found.extend(ids for _ in same)
            blocks.append(batch.column("block").to_numpy())
            places.append(batch.column("place").to_numpy())
            if len(found) >= _GATHERED:
                yield gathered(np.concatenate(blocks), np.concatenate(places), found)
                blocks, places, found = [], [], []
        if found:
            yield gathered(np.concatenate(blocks), np.concatenate(places), found)

    return (words.repartition("word").sortWithinPartitions("word")
            .mapInArrow(encode, "block long, places binary, counts binary, ids binary"))


def encode_texts(docs: DataFrame, carry: list[str], tokenizer: str, text: str = "text") -> DataFrame:
    """The ``carry`` columns and ``token_ids`` (little-endian unsigned 32-bit) of every text, as
    the tokenizers library gives them without added special tokens.

    ``tokenizer`` is a JSON file that every executor can read. Its rules must part words at
    white space. Null or empty text has no ids; repeated rows come as often as they are
    given; an empty table gives an empty one. Other columns and their names do not matter,
    but ``carry`` must not name a ``token_ids``. A long text is encoded whole.

    The numbered texts are stored in buckets by block, so that only words travel: to be
    encoded, and back to the texts of their block.
    """
    spark = docs.sparkSession
    named = [f"c{i}" for i in range(len(carry))]
    rows = _numbered(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(carry, named)], F.col(text).alias("text")),
                     len(carry))
    table = "numbered_texts_" + uuid.uuid4().hex[:12]
    (rows.write.format("parquet").option("path", work_path(spark, "intermediate", table)).option("compression", "zstd")
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").saveAsTable(table))
    stored = spark.table(table)
    words = stored.where("words IS NOT NULL").select("block", "first", F.posexplode("words").alias("at", "word"))
    ids = encode_words(words.select("block", (F.col("first") + F.col("at")).alias("place"), "word"), tokenizer)
    schema = T.StructType([*[T.StructField(n, docs.schema[c].dataType) for c, n in zip(carry, named)],
                           T.StructField("token_ids", T.BinaryType())])

    def look_up(texts: pa.Table, ids: pa.Table) -> pa.Table:
        of_place = {}
        for row in ids.select(["places", "counts", "ids"]).to_pylist():
            ends = 4 * np.cumsum(_from_planes(row["counts"]), dtype=np.int64)
            data = _from_planes(row["ids"]).tobytes()
            of_place.update(zip(_from_planes(row["places"]).tolist(),
                                map(data.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))
        found = [b"".join(map(of_place.__getitem__, _from_planes(numbers).tolist()))
                 for numbers in texts.column("numbers").to_pylist()]
        out = pa.table([*[texts.column(n) for n in named], pa.array(found, pa.binary())], names=schema.names)
        pa.default_memory_pool().release_unused()  # the worker is kept for other tasks
        return out

    texts = stored.where("numbers IS NOT NULL").select(*named, "block", "numbers")
    found = texts.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(look_up, schema)
    return found.toDF(*carry, "token_ids")


def decode_ids(rows: DataFrame, carry: list[str], tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """The ``carry`` columns and ``decoded``, the text that the tokenizers library gives for the
    ids, special tokens kept: each id's piece of the vocabulary, joined by spaces.

    Only the vocabulary, whose size is fixed, is looked up in each task. Null ids give an
    empty text. ``carry`` must not name a ``decoded``.
    """
    schema = T.StructType([*[rows.schema[c] for c in carry], T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer_of(tokenizer)
        pieces = [known.id_to_token(i) for i in range(known.get_vocab_size())]
        for batch in batches:
            for begin in range(0, batch.num_rows, _SPLIT):
                part = batch.slice(begin, _SPLIT)
                texts = [" ".join(map(pieces.__getitem__, np.frombuffer(i or b"", "<u4").tolist()))
                         for i in part.column(len(carry)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(carry)], pa.array(texts, pa.string())],
                                                 names=schema.names)

    return rows.select(*[F.col(f"`{c}`") for c in carry], F.col(ids).alias("_ids")).mapInArrow(decode, schema)
