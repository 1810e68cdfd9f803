"""Carrying whole rows and whole groups through operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REST = "_rest_of_row"


def boxed(df: DataFrame, *used: str) -> DataFrame:
    """Only the ``used`` columns, and all others in one struct, so that no name of
    theirs can clash with those that an operator adds."""
    rest = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, F.struct(*rest, F.lit(0).alias(_REST)).alias(_REST))


def unboxed(df: DataFrame, columns: list[str]) -> DataFrame:
    """The original ``columns`` of rows that went through ``boxed``."""
    return df.select(*[F.col(c) if c in df.columns and c not in df.schema[_REST].dataType.names
                       else F.col(f"{_REST}.`{c}`").alias(c) for c in columns])


REST = _REST


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows in which each group of a sorted ``key`` is complete."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        new = int(np.searchsorted(values, values[-1])) if len(values) else 0
        if held and len(values) and new == 0 and held[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        if new:
            yield pa.Table.from_batches([*held, batch.slice(0, new)])
            held = []
        if len(values):
            held.append(batch.slice(new))
    if held:
        yield pa.Table.from_batches(held)
