"""Display, search, paging and export of the current registry."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import recipe
from ..functions.ranking import ordered_positions
from ..functions.text import month_ordinal, strip_ws

ID_COLUMNS = ["record_id", "municipality_code", "batch_id"]
PAGE_COLUMNS = ["record_id", "municipality_code", "filing_month", "gender", "age", "nationality",
                "product", "product_detail"]


def clean_for_display(registry: DataFrame) -> DataFrame:
    """Registry rows with every text cell stripped and missing text shown as ''."""
    return registry.select(*[
        F.coalesce(strip_ws(c), F.lit("")).alias(c) if c in recipe.ANSWER_COLUMNS else F.col(c)
        for c in recipe.SURVEY_COLUMNS])


def search_terms(q: str | None) -> list[str]:
    """Words of ``q``; text inside double quotes is one term."""
    terms = []
    for quoted, word in re.findall(r'"([^"]*)"|(\S+)', q or ""):
        term = quoted if quoted else word
        if term:
            terms.append(term)
    return terms


def search_text(df: DataFrame):
    """Lower-case text of the displayed columns (ids as decimals, no load time)."""
    cols = [c for c in recipe.SURVEY_COLUMNS if c != "loaded_at"]
    return F.lower(F.concat_ws(" ", *[F.col(c).cast("string") for c in cols]))


def search_rows(display: DataFrame, q: str | None) -> DataFrame:
    """Rows where every term of ``q`` occurs, ignoring case, in the row's text."""
    text = search_text(display)
    cond = F.lit(True)
    for term in search_terms(q):
        cond = cond & text.contains(F.lower(F.lit(term)))
    return display.where(cond)


def sort_order(sort: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort keys for (column, descending) pairs, then record_id. Months sort by calendar,
    other texts by code point."""
    order = []
    for column, descending in sort:
        if column not in recipe.SURVEY_COLUMNS:
            raise ValueError(f"unknown sort column {column}")
        key = month_ordinal(F.col(column)) if column == "filing_month" else F.col(column)
        order.append(key.desc() if descending else key.asc())
    return [*order, F.col("record_id").asc()]


def sorted_rows(display: DataFrame, sort: Sequence[tuple[str, bool]]) -> DataFrame:
    """All rows in the order of several columns, with their ``position`` from 1."""
    return ordered_positions(display, sort_order(sort), "position").select("position", *recipe.SURVEY_COLUMNS)


def browse(display: DataFrame, q: str | None = None, sort: str | Sequence[tuple[str, bool]] = "record_id",
           descending: bool = False, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the matching rows in the requested order, with position, the
    total row count and the matching row count. ``sort`` is one column, or several
    (column, descending) pairs.

    Only ``page * size`` rows are ever ordered (a top-k), so the cost does not
    depend on how deep the table is.
    """
    if size not in recipe.PAGE_SIZES:
        raise ValueError(f"page size must be one of {recipe.PAGE_SIZES}")
    if page < 1:
        raise ValueError("page numbers start at 1")
    order = sort_order([(sort, descending)] if isinstance(sort, str) else sort)
    matches = search_rows(display, q)
    top = matches.orderBy(*order).limit(page * size)
    total = display.select(F.count("*")).scalar()
    matched = matches.select(F.count("*")).scalar()
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.where(F.col("position") > (page - 1) * size).select(
        "position", *PAGE_COLUMNS, total.alias("total"), matched.alias("matched"))


def export_records(registry: DataFrame) -> DataFrame:
    """(record_id, record): each row as a JSON object of its columns in table order,
    nulls written as null and load time as ISO-8601 UTC."""
    options = {"ignoreNullFields": "false", "timeZone": "UTC",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return registry.select("record_id", F.to_json(
        F.struct(*recipe.SURVEY_COLUMNS), options).alias("record"))
