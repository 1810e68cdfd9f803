"""Splits, folds and synthetic rows that need no complete order of the rows."""

import random
import re

from pyspark.sql import functions as F

from stallrisk.functions.ranking import cuts_passed


def test_cuts_fall_where_a_complete_order_puts_them(spark):
    draw = random.Random(3)
    # Made-up rows: repeated values, a group of one row, and a value and a group that are missing.
    rows = [("a" if i % 3 else "b", draw.randrange(60), i) for i in range(400)] + [("c", 7, 400)]
    df = spark.createDataFrame([*rows, (None, 5, 401), ("a", None, 402)], "g string, v long, i long")
    cuts = {"a": [0, 1, 90], "b": [44, 45, 134], "c": [0, 0, 1]}
    table = spark.createDataFrame(list(cuts.items()), "g string, cuts array<long>")
    got = cuts_passed(df, ["g"], F.floor(F.col("v") / 10), ["v", "i"], table, 3, "passed")
    want = {}
    for g, of in cuts.items():
        # A missing value comes first in the order, and is left out of the result.
        ranked = sorted((v, i) for name, v, i in rows if name == g)
        for rank, (_, i) in enumerate(ranked, 2 if g == "a" else 1):
            want[i] = sum(cut < rank for cut in of)
    assert {r.i: r.passed for r in got.collect()} == want
    assert got.count() == len(rows)


def _labelled(spark):
    draw = random.Random(5)
    vector = lambda: [float(draw.randrange(2)), draw.randrange(20) / 7, *[float(draw.randrange(2)) for _ in range(9)]]
    return spark.createDataFrame([(i, vector(), int(i % 4 == 0)) for i in range(300)],
                                 "record_id long, features array<double>, label int").cache()
