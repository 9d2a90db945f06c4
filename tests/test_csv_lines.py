"""Meter export CSV lines: header checks, cell splitting, ragged and repeated
lines, and ingestion to numeric readings.  The files below are made up for the
test and carry the kinds of dirt real exports have."""

from __future__ import annotations

import pytest

from sensorwatch.operators import csv_lines

BOM = "\ufeff"  # byte-order mark
FILE_A = [
    BOM + "time,site,use,gen,note\r",
    '1772410020,site-aaaaaaaaaaaa,0.5,n/a,"a, ""quoted"" note"\r',
    "\r",
    "1772410080,site-aaaaaaaaaaaa, 1.5 ,2e-1\r",
    "1772410140,site-aaaaaaaaaaaa,0.5,n/a,\"a, \"\"quoted\"\" note\"\r",
    "2026-03-02 00:03:00,site-aaaaaaaaaaaa,1,2,x,extra\r",
]
FILE_A[4] = FILE_A[1]  # an exact repeat of line 2
FILE_B = ["site,gen,time", "site-bbbbbbbbbbbb,1.0,1772410020"]  # no use column


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("a.csv", i + 1, t) for i, t in enumerate(FILE_A)] + [("b.csv", i + 1, t) for i, t in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_headers(lines):
    h = {r.file_name: r for r in csv_lines.validate_headers(lines).collect()}
    assert h["a.csv"].columns == ["time", "site", "use", "gen", "note"]
    assert h["a.csv"].has_bom and h["a.csv"].ok and h["a.csv"].missing == []
    assert not h["b.csv"].has_bom and not h["b.csv"].ok and h["b.csv"].missing == ["use"]


def test_parse_cells(lines):
    p = {(r.file_name, r.line_no, r.col): r.cell for r in csv_lines.parse(lines).collect()}
    assert p[("a.csv", 2, "note")] == 'a, "quoted" note'
    assert p[("a.csv", 4, "use")] == " 1.5 "  # not trimmed
    assert p[("a.csv", 4, "note")] is None  # short line
    assert ("a.csv", 3, "use") not in p  # empty line skipped
    assert ("a.csv", 6, "extra") not in p  # beyond the header
    assert p[("a.csv", 2, "gen")] == "n/a"


def test_ragged(lines):
    got = {(r.line_no, r.cells, r.expected) for r in csv_lines.ragged(lines).collect()}
    assert got == {(4, 4, 5), (6, 6, 5)}


def test_duplicates(lines):
    got = [(r.file_name, r.line_no, r.first_line_no) for r in csv_lines.duplicate_lines(lines).collect()]
    assert got == [("a.csv", 5, 2)]


def test_bad_cells(lines):
    got = {(r.file_name, r.col): (r.cells, r.empty, r.numeric, r.bad) for r in csv_lines.bad_cells(lines).collect()}
    assert got[("a.csv", "gen")] == (4, 0, 2, 2)
    assert got[("a.csv", "use")] == (4, 0, 4, 0)


def test_ingest(lines):
    got = sorted((r.file_name, r.line_no, r.metric, r.value, r.site, r.ts is None)
                 for r in csv_lines.ingest(lines).collect())
    assert ("b.csv" not in {g[0] for g in got})  # rejected: header lacks use
    assert ("a.csv", 4, "use", 1.5, "site-aaaaaaaaaaaa", False) in got
    assert ("a.csv", 4, "gen", 0.2, "site-aaaaaaaaaaaa", False) in got
    assert ("a.csv", 6, "use", 1.0, "site-aaaaaaaaaaaa", True) in got  # time not epoch seconds
    assert len([g for g in got if g[1] in (2, 5)]) == 2  # the repeat stays


def test_very_long_quoted_cell(spark):
    # A made-up export line whose note is tens of KB with commas and quotes.
    note = ('x, "y" ' * 8000).strip()
    quoted = '"' + note.replace('"', '""') + '"'
    df = spark.createDataFrame([("c.csv", 1, "time,site,use,note"), ("c.csv", 2, f"1,site-c,0.5,{quoted}")],
                               "file_name string, line_no long, line string")
    cells = {r.col: r.cell for r in csv_lines.parse(df).collect()}
    assert cells["note"] == note and cells["use"] == "0.5"
    assert csv_lines.ragged(df).count() == 0
