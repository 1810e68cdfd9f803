"""Types of the columns of uploaded CSV files, found from all their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import recipe
from ..functions.text import DECIMAL_PATTERN
from .uploads import data_records, is_csv, normalize_headers


def _present(text: Column) -> Column:
    """A field's text, null if it means a missing value."""
    return F.when((text != "") & ~text.isin(recipe.MISSING_TEXTS), text)


def _number(text: Column) -> Column:
    """A field's text without ASCII white space at its ends, null if it is no plain number."""
    bare = F.regexp_replace(text, r"^[ \t-\r]+|[ \t-\r]+\z", "")
    return F.when(bare.rlike(DECIMAL_PATTERN), bare)


def _whole(text: Column) -> Column:
    """A field's text as a 64-bit whole number, else null."""
    number = _number(text)
    return F.when(number.rlike("^[+-]?[0-9]+$"), number.try_cast("bigint"))


def _boolean(text: Column) -> Column:
    return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")


def infer_column_types(uploads: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """One row per CSV file and header field: file_id, ordinal (from 1), name, ``type``,
    n_missing and n_text (values that are only text).

    ``type`` is boolean, bigint, double or string, whichever holds all values of the column,
    and null if all are missing. Every value is counted by its kind, and counts add up across
    tasks, so neither the place of an odd value nor the size of a file matters. Records with
    a wrong number of fields are left out. ``records`` may pass ``parsed_records(uploads)``.
    """
    csv = uploads.where(is_csv(F.col("file_name")))
    rows = data_records(csv, records).where(F.col("n_fields") == F.col("header_fields"))
    value = _present(F.col("value"))
    kind = (F.when(value.isNull(), "missing").when(_boolean(value).isNotNull(), "boolean")
            .when(_whole(value).isNotNull(), "bigint").when(_number(value).isNotNull(), "double").otherwise("string"))
    counts = (rows.select("file_id", F.posexplode("fields").alias("_pos", "value"))
              .select("file_id", (F.col("_pos") + 1).alias("ordinal"), kind.alias("kind"))
              .groupBy("file_id", "ordinal").agg(*[
                  F.count_if(F.col("kind") == k).alias(f"n_{k}")
                  for k in ("missing", "boolean", "bigint", "double", "string")]))
    n_boolean, n_number, n_text = F.col("n_boolean"), F.col("n_bigint") + F.col("n_double"), F.col("n_string")
    found = (F.when((n_text > 0) | (n_boolean > 0) & (n_number > 0), "string").when(n_boolean > 0, "boolean")
             .when(F.col("n_double") > 0, "double").when(n_number > 0, "bigint"))
    return normalize_headers(csv).join(counts, ["file_id", "ordinal"], "left").select(
        "file_id", "ordinal", F.col("normalized").alias("name"), found.alias("type"),
        F.coalesce("n_missing", F.lit(0)).alias("n_missing"), F.coalesce("n_string", F.lit(0)).alias("n_text"))


def typed_records(records: DataFrame, types: DataFrame, file_id) -> DataFrame:
    """The records of one file as typed columns, after ``line_no``. Missing values are null.

    ``records`` comes from ``parsed_records`` and ``types`` from ``infer_column_types``. A column
    without any value is a string. Columns without a name of their own get their ordinal.
    """
    columns, taken = [], {"line_no"}
    for field in types.where(F.col("file_id") == file_id).orderBy("ordinal").collect():
        name = field["name"] or "column"
        while name.lower() in taken:
            name += f"_{field.ordinal}"
        taken.add(name.lower())
        text = _present(F.col("fields")[field.ordinal - 1])
        value = {"boolean": _boolean(text), "bigint": _whole(text), "double": _number(text).cast("double")}
        columns.append(value.get(field.type, text).alias(name))
    rows = records.where((F.col("file_id") == file_id) & (F.col("line_no") > 1) & (F.col("text") != "")
                         & (F.col("n_fields") == F.col("header_fields")))
    return rows.select("line_no", *columns)
