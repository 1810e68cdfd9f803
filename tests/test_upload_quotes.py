"""Record and field boundaries of uploaded files, against rows written by hand."""

import datetime as dt

import pytest
from stallrisk.sources.uploads import parsed_records


def records(spark, lines):
    rows = [(1, "a.csv", 1, dt.datetime(2024, 1, 1), i + 1, line.encode()) for i, line in enumerate(lines)]
    uploads = spark.createDataFrame(rows, "file_id long, file_name string, municipality_code long, "
                                          "uploaded_at timestamp, line_no int, line binary")
    return [(r.line_no, r.fields) for r in parsed_records(uploads).orderBy("line_no").collect()]


@pytest.mark.parametrize("lines, expected", [  # made-up uploads
    ([",GENERO,EDAD", ",M,40", "2,,"], [(1, ["", "GENERO", "EDAD"]), (2, ["", "M", "40"]), (3, ["2", "", ""])]),
    (["N,DETALLE,EDAD", '1,tubo 5" gris,40', "2,b,41", '3,c "x" d,42'],
     [(1, ["N", "DETALLE", "EDAD"]), (2, ["1", 'tubo 5" gris', "40"]), (3, ["2", "b", "41"]),
      (4, ["3", 'c "x" d', "42"])]),
    (["N,DETALLE,EDAD", '1,"two', 'lines, ""and"" more', 'end",40', '2,"x",41'],
     [(1, ["N", "DETALLE", "EDAD"]), (2, ["1", 'two\nlines, "and" more\nend', "40"]), (5, ["2", "x", "41"])]),
])
def test_records_and_fields(spark, lines, expected):
    assert records(spark, lines) == expected
