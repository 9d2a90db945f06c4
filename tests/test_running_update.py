"""The detector against its running update applied reading by reading in plain
Python (n, mean, m2 updated after each score), with and without saved state,
on the generated tables and the odd-rows folder."""

from __future__ import annotations

import math

import duckdb
import pytest

from sensorwatch.jobs import detector


def _ratio(x, n, mean, m2):
    if n == 0 or any(map(math.isnan, (x, mean, m2))):
        return None
    sd = math.sqrt(m2 / n) if m2 >= 0 else float("nan")
    if math.isnan(sd):
        return None
    if sd == 0:
        return None if x == mean else math.inf
    r = abs(x - mean) / sd
    return None if math.isnan(r) else r


def _update(n, mean, m2, x):
    n1 = n + 1
    d = x - mean
    mean1 = mean + d / n1
    return n1, mean1, m2 + d * (x - mean1)


def run(rows, state=None):
    """Ratios per reading id and the final state, for one key's readings."""
    out = {}
    if state is not None:
        n, mean, m2 = state
    else:
        n = None
    for rid, x in rows:
        x = 0.0 if x is None else x
        if n is None:  # the key's first reading without state: ratio 0, counted as 0
            out[rid] = 0.0
            n, mean, m2 = 1, 0.0, 0.0
            continue
        out[rid] = _ratio(x, n, mean, m2)
        n, mean, m2 = _update(n, mean, m2, x)
    return out, (n, mean, m2)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    rows = con.execute(f"""SELECT DISTINCT ON (reading_id) sensor_id, metric, seq, reading_id, value
                           FROM '{folder}/readings.parquet'""").fetchall()
    keys: dict[tuple, list] = {}
    for s, m, seq, rid, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        keys.setdefault((s, m), []).append((rid, v))
    state = con.execute(f"""SELECT sensor_id, metric, n, mean, m2 FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, metric ORDER BY saved_at DESC, snapshot_id DESC) rn
        FROM '{folder}/sensor_state.parquet') WHERE rn = 1""").fetchall()
    return folder, keys, {(s, m): (n, mean, m2) for s, m, n, mean, m2 in state}


def _close(a, b):
    if b is None:
        return a is None
    if math.isinf(b):
        return a == b
    return a is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_scores_follow_running_update(spark, case):
    folder, keys, _ = case
    want = {}
    for rows in keys.values():
        want.update(run(rows)[0])
    got = {r.reading_id: (r.stdev_ratio, r.is_outlier) for r in detector.expanding_zscore(spark, folder).collect()}
    assert got.keys() == want.keys()
    bad = [k for k, v in want.items() if not _close(got[k][0], v)]
    assert not bad, [(k, got[k], want[k]) for k in bad[:5]]
    assert all(got[k][1] == (v is not None and v >= 4) for k, v in want.items())


def test_resume_follows_running_update(spark, case):
    folder, keys, state = case
    want = {}
    for key, rows in keys.items():
        want.update(run(rows, state.get(key))[0])
    got = {r.reading_id: (r.stdev_ratio, r.is_outlier) for r in detector.resume_scoring_from_state(spark, folder).collect()}
    assert got.keys() == want.keys()
    bad = [k for k, v in want.items() if not _close(got[k][0], v)]
    assert not bad, [(k, got[k], want[k]) for k in bad[:5]]


def test_merged_state_follows_running_update(spark, case):
    folder, keys, state = case
    want = {}
    for key in set(keys) | set(state):
        rows = keys.get(key, [])
        start = state.get(key)
        _, (n, mean, m2) = run(rows, start)
        undefined = any(math.isnan(v) or math.isinf(v) for v in (mean, m2))
        want[key] = (n, None if undefined else mean, None if undefined else m2)
    got = {(r.sensor_id, r.metric): (r.n, r.mean, r.m2) for r in detector.merge_sensor_state(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (n, mean, m2) in want.items():
        gn, gmean, gm2 = got[k]
        assert gn == n, k
        assert (mean is None and gmean is None) or math.isclose(gmean, mean, rel_tol=1e-9, abs_tol=1e-9), k
        assert (m2 is None and gm2 is None) or math.isclose(gm2, m2, rel_tol=1e-7, abs_tol=1e-7), k
