"""The CSV-line jobs against Python's csv module, file by file, on the
generated meter_lines tables and the odd-rows folder."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import datetime, timezone

import duckdb
import pytest

from sensorwatch.jobs import meter

METRICS = {"use", "gen", "grid", "hvac", "water_heater", "fridge", "washer", "solar", "temperature", "humidity"}
NUMERIC = re.compile(r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$")


def _files(folder: str) -> dict[str, list[tuple[int, str]]]:
    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM '{folder}/meter_lines.parquet' ORDER BY 1, 2").fetchall()
    out: dict[str, list[tuple[int, str]]] = {}
    for f, n, line in rows:
        out.setdefault(f, []).append((n, line))
    return out


def _cells(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True)) if text else [""]


def _clean(line: str) -> str:
    return line.removeprefix("\ufeff").removesuffix("\r")


def _expected(folder: str):
    parsed, ragged, headers = {}, set(), {}
    for f, lines in _files(folder).items():
        head = dict(lines).get(1)
        header = _cells(_clean(head)) if head is not None else []
        headers[f] = (header, head is not None and head.startswith("\ufeff"))
        for n, line in lines:
            if n == 1:
                continue
            text = _clean(line)
            if not text:
                continue
            cells = _cells(text)
            if len(cells) != len(header):
                ragged.add((f, n, len(cells), len(header)))
            for i, name in enumerate(header):
                cell = cells[i] if i < len(cells) and cells[i] != "" else None
                parsed[(f, n, name)] = cell
    return parsed, ragged, headers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, _expected(folder)


def test_parse_matches_csv_module(spark, case):
    folder, (parsed, _, _) = case
    got = {(r.file_name, r.line_no, r.col): r.cell for r in meter.parse_meter_csv(spark, folder).collect()}
    assert got == parsed


def test_ragged_matches_csv_module(spark, case):
    folder, (_, ragged, _) = case
    got = {(r.file_name, r.line_no, r.cells, r.expected) for r in meter.csv_ragged_lines(spark, folder).collect()}
    assert got == ragged


def test_headers_match_csv_module(spark, case):
    folder, (_, _, headers) = case
    got = {r.file_name: (list(r.columns), r.has_bom, list(r.missing), r.ok)
           for r in meter.validate_csv_headers(spark, folder).collect()}
    want = {}
    for f, (cols, bom) in headers.items():
        missing = [c for c in ("time", "site", "use") if c not in cols]
        want[f] = (cols, bom, missing, not missing)
    assert got == want


def test_bad_cells_and_ingest_match(spark, case):
    folder, (parsed, _, headers) = case
    counts: dict[tuple[str, str], list[int]] = {}
    for (f, n, col), cell in parsed.items():
        if col not in METRICS:
            continue
        c = counts.setdefault((f, col), [0, 0, 0])
        c[0] += 1
        if cell is None:
            c[1] += 1
        elif NUMERIC.match(cell):
            c[2] += 1
    got = {(r.file_name, r.col): [r.cells, r.empty, r.numeric, r.bad]
           for r in meter.csv_bad_cells_report(spark, folder).collect()}
    assert got == {k: v + [v[0] - v[1] - v[2]] for k, v in counts.items()}

    ok_files = {f for f, (cols, _) in headers.items() if all(c in cols for c in ("time", "site", "use"))}
    want = {}
    for (f, n, col), cell in parsed.items():
        if f not in ok_files or col not in METRICS or cell is None or not NUMERIC.match(cell):
            continue
        t = parsed.get((f, n, "time"))
        ts = (datetime.fromtimestamp(int(t.strip()), tz=timezone.utc).replace(tzinfo=None)
              if t is not None and re.fullmatch(r"\s*[+-]?[0-9]{1,12}\s*", t) else None)
        site = parsed.get((f, n, "site"))
        site = site.strip() if site is not None else None
        want[(f, n, col)] = (site or None, ts, float(cell.strip().replace("Infinity", "inf")))
    rows = meter.ingest_meter_csv(spark, folder).collect()
    got = {(r.file_name, r.line_no, r.metric): (r.site, r.ts, r.value) for r in rows}
    assert set(got) == set(want)
    for k, (site, ts, v) in want.items():
        gs, gt, gv = got[k]
        assert gs == site and gt == ts, k
        assert (math.isnan(v) and math.isnan(gv)) or gv == v, k
