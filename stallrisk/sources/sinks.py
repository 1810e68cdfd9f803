"""Result tables at known paths.

A table is a folder of complete states. The newest row of its ``versions`` names the state
that readers get, so a write that fails midway changes nothing, and a DataFrame read from an
earlier state keeps its files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(df: DataFrame, home: str) -> DataFrame:
    """Make ``df`` the current state of the table at ``home`` and return it as stored."""
    spark = df.sparkSession
    path = f"{home}/state-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    spark.createDataFrame([(path, dt.datetime.now(dt.timezone.utc))], "path string, written_at timestamp"
                          ).coalesce(1).write.mode("append").parquet(f"{home}/versions")
    return spark.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, home: str) -> DataFrame | None:
    """The current state of the table at ``home``, or None if it has none."""
    versions = read_or_none(spark, f"{home}/versions")
    last = None if versions is None else versions.orderBy(F.desc("written_at")).first()
    return None if last is None else spark.read.parquet(last.path)
