"""Encoding through distinct words against the tokenizers library on whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stallrisk.llm import word_bpe
from stallrisk.llm.word_bpe import decode_ids, encode_texts

#: Made-up texts: missing, blank, stops, contractions, composed and combining marks, other
#: spaces, special tokens and near misses of them, one long word, one long text.
TEXTS = [None, "", "  \n\t ", "Hello, World's end. It's 2,000.5 'S we'LL!", "a,b ,c ... .d e., f.\n", "É é J̌ ǰ H̱ İ ΑΣ Σ K",
         "x y\x85z\x0bq\x1cw　v", "a<|endoftext|>b <|EndOfText|> <|startoftext|>", "1234 ab12 ½ ²x", "\x00a \U0001F600!?",
         "q" * 20000, " Edge ", "the same words. " * 3000, "the same words. " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_matches_the_library(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "`a b` int, text string, block string")
    known = Tokenizer.from_file(tokenizer)
    rows = decode_ids(encode_texts(docs.repartition(3), ["a b", "block"], tokenizer), ["a b", "block", "token_ids"], tokenizer).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = known.encode(TEXTS[row["a b"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_no_texts(spark, tokenizer):
    none = encode_texts(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"], tokenizer)
    assert decode_ids(none, ["doc_id"], tokenizer).count() == 0


def test_blocks_hold_bounded_text(monkeypatch):
    monkeypatch.setattr(word_bpe, "BLOCK_BYTES", 10)
    batches = [pa.RecordBatch.from_arrays([pa.array(t)], names=["t"]) for t in (["aaa", None, "b" * 30, "cc"], ["dddd", "e" * 9])]
    assert [b.column("t").to_pylist() for b in word_bpe._by_bytes(iter(batches), 0)] == [
        ["aaa", None], ["b" * 30], ["cc", "dddd"], ["e" * 9]]


def test_slices_are_split_like_whole_arrays():
    texts = pa.array(["One Été.", None, "ÀB C, d", "É Word. Next"] * 50)
    assert word_bpe.split_words(texts.slice(70)).to_pylist() == word_bpe.split_words(texts).to_pylist()[70:]
