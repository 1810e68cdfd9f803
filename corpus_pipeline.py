"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and
read again as the next stage's documents. All but the last return the documents'
own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallrisk.llm.frames import REST, boxed, unboxed
from stallrisk.llm.jobs import vocabulary_path
from stallrisk.llm.mixing import mix_sources
from stallrisk.llm.packing import pack_documents
from stallrisk.llm.repetition import measure_repetition
from stallrisk.llm.simhash import near_duplicate_groups
from stallrisk.session import work_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are very short or repeat themselves too much."""
    kept = measure_repetition(boxed(docs, "text"), [REST, "text"], only_kept=True)
    return unboxed(kept, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Repeated rows are one document. Rows without a doc_id come last in their group.
    """
    id_key, text_key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id"), F.xxhash64("text")
    groups = near_duplicate_groups(docs.select("doc_id", text_key.alias("text_key"), "text"),
                                   key=["doc_id", "text_key"])
    kept = (groups.groupBy("component")
            .agg(F.min(F.struct(id_key.alias("id"), "text_key")).alias("first"))
            .select(F.col("first.id").alias("id_key"), F.col("first.text_key")))
    rows = boxed(docs, "doc_id", "text").withColumn("id_key", id_key).withColumn("text_key", text_key)
    one = rows.join(kept, ["id_key", "text_key"], "left_semi").dropDuplicates(["id_key", "text_key"])
    return unboxed(one, docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks; a document taken twice
    comes twice."""
    taken = mix_sources(boxed(docs, "doc_id", "text", "source").withColumnRenamed("source", "of_source"),
                        ["doc_id", "text", "of_source", REST], source="of_source")
    copies = taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return unboxed(copies.withColumnRenamed("of_source", "source"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, ["doc_id"], vocabulary_path())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_path(spark, "corpus", unique=True)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
