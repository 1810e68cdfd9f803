"""Upload parsing checked against Python's csv module, record by record."""

import csv
import io
import re
from collections import defaultdict

import pytest

from stallrisk import recipe
from stallrisk.sources import uploads as U
from stallrisk.sources.tables import read_table


def _brute_force(rows):
    """Brute-force parse of each file: (dialect, header columns, records)."""
    files = defaultdict(list)
    meta = {}
    for r in rows:
        files[r.file_id].append((r.line_no, bytes(r.line)))
        meta[r.file_id] = (r.file_name, r.municipality_code)
    out = {}
    for fid, lines in files.items():
        lines.sort()
        raw = [b for _, b in lines]
        utf8 = True
        for b in raw:
            try:
                b.decode("utf-8")
            except UnicodeDecodeError:
                utf8 = False
        bom = raw[0].startswith(b"\xef\xbb\xbf")
        raw[0] = raw[0][3:] if bom else raw[0]
        text = [b.decode("utf-8" if utf8 else "latin-1") for b in raw]
        bare = re.sub(r'"[^"]*"', "", text[0])
        counts = [bare.count(s) for s in recipe.SEPARATORS]
        best = max(counts)
        sep = recipe.SEPARATORS[counts.index(best)] if best > 0 else ","
        reader = csv.reader(io.StringIO("\n".join(text)), delimiter=sep, quotechar='"')
        records = []
        while True:
            start = reader.line_num + 1
            try:
                rec = next(reader)
            except StopIteration:
                break
            records.append((start, rec))
        out[fid] = dict(encoding="UTF-8" if utf8 else "ISO-8859-1", has_bom=bom, separator=sep,
                        header_fields=best + 1, records=records, name=meta[fid][0],
                        muni=meta[fid][1])
    return out


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def uploads_and_expected(request, spark):
    data_dir = request.getfixturevalue(request.param)
    up = read_table(spark, data_dir, "survey_uploads")
    return up, _brute_force(up.collect())


def test_detect_dialect(uploads_and_expected):
    up, ref = uploads_and_expected
    got = {r.file_id: r for r in U.detect_csv_dialect(up).collect()}
    assert set(got) == set(ref)
    for fid, want in ref.items():
        g = got[fid]
        assert (g.encoding, g.has_bom, g.separator, g.header_fields) == (
            want["encoding"], want["has_bom"], want["separator"], want["header_fields"]), fid


def test_ingest_and_quarantine(uploads_and_expected):
    up, ref = uploads_and_expected
    want_rows, want_bad = set(), set()
    for fid, f in ref.items():
        if not f["name"].endswith(".csv"):
            continue
        header = f["records"][0][1]
        pos = {}
        for i, name in enumerate(header):
            col = recipe.HEADER_COLUMNS.get(name.strip().upper())
            if col and col not in pos:
                pos[col] = i
        for start, rec in f["records"][1:]:
            if not rec:
                continue
            if len(rec) != len(header):
                want_bad.add((fid, start, len(rec), len(header)))
                continue
            vals = tuple((rec[pos[c]] or None) if c in pos else None
                         for c in recipe.UPLOAD_COLUMNS)
            want_rows.add((fid, start, f["muni"], *vals))
    got_rows = {tuple(r) for r in U.ingest_survey_files(up).collect()}
    got_bad = {tuple(r)[:4] for r in U.malformed_upload_records(up).collect()}
    assert got_bad == want_bad
    assert got_rows == want_rows


def test_headers_and_required(uploads_and_expected):
    up, ref = uploads_and_expected
    heads = U.normalize_headers(up).collect()
    for h in heads:
        assert h.normalized == h.raw.strip().upper().replace(" ", "_")
        assert h.column == recipe.HEADER_COLUMNS.get(h.raw.strip().upper())
    missing = {r.file_id: r.missing for r in U.require_columns(up).collect()}
    for fid, f in ref.items():
        cols = {recipe.HEADER_COLUMNS.get(n.strip().upper()) for n in f["records"][0][1]}
        want = [c for c in recipe.TRAINING_COLUMNS if c not in cols]
        assert missing.get(fid, []) == want


def test_file_listing(uploads_and_expected):
    up, ref = uploads_and_expected
    rows = U.list_survey_files(up).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(ref) + 1))
    for r in rows:
        assert r.is_csv == r.file_name.endswith(".csv")


def test_loader_loads_each_file_once(spark, tmp_path, small_dir):
    up = read_table(spark, small_dir, "survey_uploads")
    loader = U.UploadLoader(spark, str(tmp_path / "registry_uploads"))
    loader.load(up)
    first = loader.rows().count()
    loader.load(up)
    assert loader.rows().count() == first
    assert first == U.ingest_survey_files(up).count()
