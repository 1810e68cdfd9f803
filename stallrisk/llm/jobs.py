"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallrisk.llm.collocations import mine_collocations
from stallrisk.llm.context_tree import score_texts, stored_blocks
from stallrisk.llm.html_text import extract_text
from stallrisk.llm.mixing import mix_sources
from stallrisk.llm.packing import VOCABULARY, pack_documents
from stallrisk.llm.repetition import measure_repetition
from stallrisk.llm.resharding import move_documents, with_places
from stallrisk.llm.simhash import near_duplicate_groups
from stallrisk.llm.url_rules import judge_urls, page_links
from stallrisk.llm.word_bpe import decode_ids, encode_texts
from stallrisk.session import work_path


#: File of the word-by-word tokenizer in the folder that TOKENIZER_DIR names.
WORD_TOKENIZER = "word_bpe_49k.json"
#: Bytes of neighbouring texts of a file that are scored in one task.
STORED_TOGETHER = 8 << 20


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary_path() -> str:
    """The tokenizer's rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a
    checksum of its token ids."""
    pieces = pack_documents(_documents(spark, data_dir), ["doc_id"], vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether the quality rules keep it."""
    return measure_repetition(_documents(spark, data_dir), ["doc_id"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mix_sources(_documents(spark, data_dir), ["doc_id"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it is in."""
    groups = near_duplicate_groups(_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a model of all documents but a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = _documents(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"))
    return score_texts(stored_blocks(docs, "file", "row", STORED_TOGETHER), "held_out", block=F.col("block"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules let every page in, other addresses of the page considered."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages, page_links(pages))


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the table's files to 16 shards of equal bytes, stored in the shared folder, and
    list every document as its shard holds it."""
    docs = with_places(_documents(spark, data_dir), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    moved = move_documents(docs, work_path(spark, "shards", unique=True))
    text = F.coalesce("text", F.lit(""))
    return moved.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        F.substring_index("old_shard", "/", -1).alias("old_shard"), "moved")


def word_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids under the word-by-word tokenizer and of the text that
    these ids decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    encoded = encode_texts(_documents(spark, data_dir), ["doc_id"], tokenizer).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    decoded = decode_ids(encoded, ["doc_id", "n_tokens", "ids_sha256"], tokenizer)
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_collocations(_documents(spark, data_dir))
