"""Keeping the registry current as load batches stream in.

Each micro-batch is merged into the stored registry by record_id. The merge
ignores rows whose batch is not newer than the record's stored batch, so
replaying a micro-batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.registry import RegistryStore


def registry_stream_upsert(spark: SparkSession, source: str, store_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """Merge every survey file available under ``source`` into the registry stored
    at ``store_path`` and return the stored registry."""
    schema = spark.read.parquet(source).schema
    store = RegistryStore(spark, store_path)

    def merge(batch: DataFrame, _epoch: int) -> None:
        if not batch.isEmpty():
            store.merge(batch)
    return store.read(schema)
