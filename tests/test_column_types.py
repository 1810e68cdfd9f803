"""Column types of uploads against a value-by-value reading in Python."""

import re
from collections import defaultdict

import pytest

from stallrisk import recipe
from stallrisk.plans import upload_jobs as jobs
from stallrisk.sources import uploads as U
from stallrisk.sources.column_types import infer_column_types, typed_records
from stallrisk.sources.tables import read_table


def kind(value):
    if value == "" or value in recipe.MISSING_TEXTS:
        return None
    if value.lower() in ("true", "false"):
        return "boolean"
    bare = value.strip(" \t\n\v\f\r")
    if re.fullmatch("[+-]?[0-9]+", bare) and -2**63 <= int(bare) < 2**63:
        return "bigint"
    return "double" if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", bare) else "string"


def expected(values):
    kinds = {kind(v) for v in values} - {None}
    found = kinds.pop() if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string" if kinds else None
    return found, sum(kind(v) is None for v in values), sum(kind(v) == "string" for v in values)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_types_of_all_files(spark, request, which):
    data_dir = request.getfixturevalue(which)
    uploads = read_table(spark, data_dir, "survey_uploads")
    values = defaultdict(list)
    for r in U.data_records(uploads).where("n_fields = header_fields").collect():
        for i, v in enumerate(r.fields):
            values[r.file_id, i + 1].append(v)
    found = {(r.file_id, r.ordinal): (r.type, r.n_missing, r.n_text)
             for r in jobs.infer_column_types(spark, data_dir).collect()}
    heads = {(r.file_id, r.ordinal) for r in U.normalize_headers(uploads.where("endswith(file_name, '.csv')")).collect()}
    assert found == {k: expected(values[k]) for k in heads}
    file_id = min(f for f, _ in values)
    assert jobs.typed_upload(spark, data_dir, file_id).count() == len(values[file_id, 1])


def test_mixed_empty_and_late_values(spark):
    """Made-up files: the last of many records changes a column's type."""
    lines = ["flag,n,x,late,none,big,mix,n", *["True,1, 2 ,7,NA,9223372036854775807,true,a"] * 50,
             "false,+2,-.5e3,7 pm,,9223372036854775808,1,NULL", "too,short"]
    rows = [(1, "a.csv", i + 1, t.encode()) for i, t in enumerate(lines)] + [(2, "b.csv", 1, b"only,header")]
    uploads = spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line binary")
    types = infer_column_types(uploads).cache()
    found = {(r.file_id, r.ordinal): (r.type, r.n_missing, r.n_text) for r in types.collect()}
    assert found == {
        (1, 1): ("boolean", 0, 0), (1, 2): ("bigint", 0, 0), (1, 3): ("double", 0, 0), (1, 4): ("string", 0, 1),
        (1, 5): (None, 51, 0), (1, 6): ("double", 0, 0), (1, 7): ("string", 0, 0), (1, 8): ("string", 1, 50),
        (2, 1): (None, 0, 0), (2, 2): (None, 0, 0)}
    typed = typed_records(U.parsed_records(uploads), types, 1)
    assert [t for _, t in typed.dtypes] == ["int", "boolean", "bigint", "double", "string", "string", "double", "string",
                                            "string"]
    last = typed.orderBy("line_no").collect()[-1]
    assert tuple(last) == (52, False, 2, -500.0, "7 pm", None, 2.0**63, "1", None)
    assert infer_column_types(uploads.limit(0)).count() == 0
