"""Reading the registry's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Only the columns and rows a job uses are read: Catalyst prunes the schema
    and pushes filters into the Parquet scan.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
