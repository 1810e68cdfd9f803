"""The registry over time: current state, past states, versions and corrections.

``street_survey`` holds every load batch. A record can come again in a later
batch with changed answers, and rows can repeat exactly inside a batch. All
operators here key on ``record_id`` (never on the skewed municipality) and use
aggregations with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import recipe
from ..functions.text import utc_month

_NON_KEY = [c for c in recipe.SURVEY_COLUMNS if c != "record_id"]
REGISTRY_COLUMNS = [*recipe.SURVEY_COLUMNS, "versions", "first_loaded_at"]


def latest_rows(survey: DataFrame, columns=None) -> DataFrame:
    """Each record's row from its highest batch_id.

    A ``row_number() = 1`` window lets Spark keep only the top row of each
    record inside every task before the shuffle. Rows of one (record_id,
    batch_id) are copies, so whichever of them is kept is the same.
    ``columns`` limits the carried answer columns to those a job needs, so the
    long free-text columns are neither read nor shuffled when unused.
    """
    keep = _NON_KEY if columns is None else [c for c in _NON_KEY if c in set(columns)]
    w = Window.partitionBy("record_id").orderBy(F.desc("batch_id"))
    src = survey.select("record_id", "batch_id", *[c for c in keep if c != "batch_id"])
    return (src.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("record_id", *keep))


def current_registry(survey: DataFrame, columns=None, with_history: bool = True) -> DataFrame:
    """One row per record_id: its row from the highest batch_id, plus ``versions``
    (distinct batches seen) and ``first_loaded_at`` when ``with_history``.

    The history comes from a narrow aggregation of (record_id, batch_id,
    loaded_at); both sides are partitioned by record_id, so joining them adds
    no exchange.
    """
    top = latest_rows(survey, columns)
    if not with_history:
        return top
    history = survey.groupBy("record_id").agg(
        F.count_distinct("batch_id").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"))
    return top.join(history, "record_id")


def registry_as_of(survey: DataFrame, as_of) -> DataFrame:
    """The registry as it stood at ``as_of``: latest version per record among rows
    loaded by then. The timestamp filter is pushed into the Parquet scan. Text without
    a time zone is UTC."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
        as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    loaded = survey.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp"))
    return current_registry(loaded, with_history=False).select(*recipe.SURVEY_COLUMNS)


def _unmerged(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``batch`` that are newer than their record's stored version."""
    stored_batch = current.select("record_id", F.col("batch_id").alias("_stored_batch"))
    return (batch.select(*recipe.SURVEY_COLUMNS)
            .join(stored_batch, "record_id", "left")
            .where(F.col("_stored_batch").isNull() | (F.col("batch_id") > F.col("_stored_batch")))
            .drop("_stored_batch"))


def merge_registry(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new load-batch rows into a stored registry (``REGISTRY_COLUMNS``).

    Batches arrive in batch_id order, so a row whose batch_id is not above the
    record's stored batch_id was already merged: it is ignored. That makes the
    merge idempotent, also after a crash between writing and recording progress.
    """
    update = current_registry(_unmerged(current, batch))
    merged = current.alias("c").join(update.alias("u"), "record_id", "full_outer")
    has_update = F.col("u.batch_id").isNotNull()
    cols = [F.when(has_update, F.col("u." + c)).otherwise(F.col("c." + c)).alias(c)
            for c in _NON_KEY]
    return merged.select(
        "record_id", *cols,
        (F.coalesce(F.col("c.versions"), F.lit(0))
         + F.coalesce(F.col("u.versions"), F.lit(0))).alias("versions"),
        F.least(F.col("c.first_loaded_at"), F.col("u.first_loaded_at")).alias("first_loaded_at"))


def empty_registry(spark: SparkSession, survey_schema) -> DataFrame:
    fields = {f.name: f.dataType.simpleString() for f in survey_schema.fields}
    ddl = ", ".join(f"{c} {fields[c]}" for c in recipe.SURVEY_COLUMNS)
    return spark.createDataFrame([], ddl + ", versions bigint, first_loaded_at timestamp")


class RegistryStore:
    """The current registry kept as Parquet snapshots under ``path``.

    Each merge writes a complete new snapshot folder and then records it in a
    small commit log; readers take the newest committed snapshot. A merge that
    dies before its commit leaves the previous snapshot current, and rerunning it
    rewrites the same uncommitted folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = self.path + "/_commits"

    def _latest_snapshot(self) -> int | None:
        try:
            row = self.spark.read.parquet(self._log).agg(F.max("snapshot")).first()
        except Exception as exc:  # no commit log yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return None if row is None else row[0]

    def read(self, survey_schema=None) -> DataFrame:
        snap = self._latest_snapshot()
        if snap is None:
            if survey_schema is None:
                raise FileNotFoundError(f"no committed registry under {self.path}")
            return empty_registry(self.spark, survey_schema)
        return self.spark.read.parquet(f"{self.path}/data/snapshot={snap}")

    def merge(self, batch: DataFrame) -> int:
        """Merge ``batch`` into the stored registry; returns the new snapshot number."""
        snap = self._latest_snapshot()
        current = self.read(batch.schema)
        merged = merge_registry(current, batch)
        nxt = 0 if snap is None else snap + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/data/snapshot={nxt}")
        self.spark.createDataFrame([(nxt,)], "snapshot int").withColumn(
            "committed_at", F.current_timestamp()).write.mode("append").parquet(self._log)
        return nxt

    def catch_up(self, survey: DataFrame) -> DataFrame:
        """Merge what ``survey`` holds beyond the stored registry and return the registry.

        Only the last stored batch, which may have been incomplete, and later ones are read.
        Without news nothing is written.
        """
        stored = self.read(survey.schema)
        last = stored.agg(F.max("batch_id")).first()[0]
        if last is not None:
            survey = survey.where(F.col("batch_id") >= last)
        if last is None or not _unmerged(stored, survey).isEmpty():
            self.merge(survey)
        return self.read()


def distinct_versions(survey: DataFrame) -> DataFrame:
    """One row per (record_id, batch_id): exact copies inside a batch collapse."""
    return survey.select(*recipe.SURVEY_COLUMNS).distinct()


def record_version_history(survey: DataFrame) -> DataFrame:
    """Validity interval of every version of every record and the answers it changed."""
    versions = distinct_versions(survey)
    w = Window.partitionBy("record_id").orderBy("batch_id")
    tracked = ["municipality_code", *recipe.ANSWER_COLUMNS]
    changes = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in tracked]),
        lambda x: x.isNotNull())
    first = F.row_number().over(w) == 1
    return versions.select(
        "record_id", "batch_id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
        F.lead("batch_id").over(w).isNull().alias("is_current"),
        F.when(first, F.array().cast("array<string>")).otherwise(changes).alias("changed"))


def _batch_versions(survey: DataFrame) -> DataFrame:
    """(record_id, batch_id, loaded_at, municipality_code, rows, is_first)."""
    pairs = survey.groupBy("record_id", "batch_id").agg(
        F.count("*").alias("rows"), F.min("loaded_at").alias("loaded_at"),
        F.any_value("municipality_code").alias("municipality_code"))
    w = Window.partitionBy("record_id")
    return pairs.withColumn("is_first", F.col("batch_id") == F.min("batch_id").over(w))


def correction_lag_report(survey: DataFrame) -> DataFrame:
    """Per municipality of a record's first version: records, corrected records,
    later batches and how many days after the first load they came."""
    pairs = _batch_versions(survey)
    w = Window.partitionBy("record_id").orderBy("batch_id")
    lagged = pairs.withColumn("_first_at", F.first("loaded_at").over(w)).withColumn(
        "_first_muni", F.first("municipality_code").over(w))
    lag_days = (F.unix_micros("loaded_at") - F.unix_micros("_first_at")) / F.lit(86_400_000_000.0)
    per_record = lagged.groupBy("record_id").agg(
        F.first("_first_muni").alias("municipality_code"),
        F.count_if(~F.col("is_first")).alias("later"),
        F.sum(F.when(~F.col("is_first"), lag_days)).alias("lag_sum"),
        F.max(F.when(~F.col("is_first"), lag_days)).alias("lag_max"))
    return per_record.groupBy("municipality_code").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("later") > 0).alias("corrected"),
        F.sum("later").cast("long").alias("corrections"),
        (F.sum("lag_sum") / F.nullif(F.sum("later"), F.lit(0))).alias("mean_lag_days"),
        F.max("lag_max").alias("max_lag_days"))


def monthly_loads(survey: DataFrame) -> DataFrame:
    """Rows, distinct records, new records and corrections per UTC month of loading."""
    pairs = _batch_versions(survey).withColumn("month", utc_month("loaded_at"))
    per_record = pairs.groupBy("month", "record_id").agg(
        F.sum("rows").alias("rows"),
        F.max(F.col("is_first").cast("int")).alias("new"),
        F.count_if(~F.col("is_first")).alias("corrections"))
    return per_record.groupBy("month").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("*").alias("distinct_records"),
        F.sum("new").cast("long").alias("new_records"),
        F.sum("corrections").cast("long").alias("corrections"))


def drop_duplicate_records(survey: DataFrame) -> DataFrame:
    """One row per distinct survey row (nulls equal), with how often it came."""
    return survey.groupBy(*recipe.SURVEY_COLUMNS).agg(F.count("*").alias("copies"))
