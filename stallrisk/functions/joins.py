"""Joins with tables that are nearly always small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A table of at most this many rows may be broadcast.
BROADCAST_ROWS = 100_000


def join_small(df: DataFrame, small: DataFrame, on: list[str] | Column, how: str = "inner",
               rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a materialised table that is nearly always small. It is broadcast only
    if its counted rows are few (``rows``: less for wide ones, as the driver holds them
    all); else Spark joins by shuffle and splits skewed keys."""
    return df.join(F.broadcast(small) if small.count() <= rows else small.hint("merge"), on, how)
