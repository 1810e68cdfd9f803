"""Jobs over the raw uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import join_small
from ..operators import prepare
from ..session import cut_lineage, table_path
from ..sources import column_types, uploads
from ..sources.sinks import publish, published
from ..sources.tables import read_table


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_uploads")


def list_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of uploaded files with size, line count and listing position."""
    return uploads.list_survey_files(_uploads(spark, data_dir))


def detect_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding and separator of every uploaded file."""
    return uploads.detect_csv_dialect(_uploads(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, normalised and mapped name of every header field."""
    return uploads.normalize_headers(_uploads(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files lacking registry columns that training needs. The rows of all other files are
    stored as the table ``training_uploads``, the input for training."""
    rejected = cut_lineage(uploads.require_columns(_uploads(spark, data_dir)))
    accepted = join_small(ingest_survey_files(spark, data_dir), rejected, ["file_id"], "left_anti")
    publish(accepted, table_path(spark, "training_uploads", data_dir))
    return rejected


def prepare_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records, labelled with their risk level, from a folder of registry CSV files.

    ``file_name`` and ``line_no`` say where a record begins; equal records all count. Files
    that lack a column are reported in the stored table ``rejected_files``, and records with
    a wrong number of fields in ``quarantined_records``.
    """
    lines = cut_lineage(uploads.csv_folder(spark, folder))
    rejected = publish(uploads.require_columns(lines).select("file_name", "missing"),
                       table_path(spark, "rejected_files", folder))
    accepted = join_small(lines, rejected, ["file_name"], "left_anti")
    records = cut_lineage(uploads.parsed_records(accepted))
    publish(uploads.malformed_upload_records(accepted, records).withColumnRenamed("file_id", "file_name"),
            table_path(spark, "quarantined_records", folder))
    rows = uploads.ingest_survey_files(accepted, records)
    place = F.struct(F.col("file_id").alias("file_name"), "line_no").alias("record_id")
    prepared = prepare.prepare_survey(rows.select(place, *prepare.PREPARE_INPUT))
    return prepared.select("record_id.*", *[c for c in prepared.columns if c not in ("record_id", "municipality_code")])


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column of each CSV upload, stored for ``typed_upload``."""
    return publish(column_types.infer_column_types(_uploads(spark, data_dir)),
                   table_path(spark, "upload_column_types", data_dir))


def typed_upload(spark: SparkSession, data_dir: str, file_id: int) -> DataFrame:
    """One CSV upload with typed columns. Types are those that ``infer_column_types`` stored
    last; if it never ran, it runs now."""
    types = published(spark, table_path(spark, "upload_column_types", data_dir))
    lines = _uploads(spark, data_dir).where(F.col("file_id") == file_id)
    return column_types.typed_records(uploads.parsed_records(lines), types or infer_column_types(spark, data_dir), file_id)


def malformed_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records whose field count differs from the header's."""
    return uploads.malformed_upload_records(_uploads(spark, data_dir))


def ingest_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows parsed from the well-formed records of every CSV upload.

    Files are loaded into a stored rows table (bad records into its quarantine)
    at most once: a rerun skips files already loaded and returns the table.
    """
    loader = uploads.UploadLoader(spark, table_path(spark, "survey_uploads", data_dir))
    loader.load(_uploads(spark, data_dir))
    return loader.rows().select(*uploads.INGESTED_COLUMNS)
