"""decode_messages and the jobs built on it, against a plain-Python reading of
the format's rules applied record by record, on the generated messages tables
and the odd-rows folder.  Approximate jobs are checked against exact counts."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import duckdb
import pytest

from sensorwatch.jobs import messages as jobs

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
VALUE_TEXT = re.compile(r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)$")
FIELDS = {"timestamp", "value", "id", "producerId"}


class _Repeated(Exception):
    pass


def _pairs(items):
    keys = [k for k, _ in items]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(items)


def _reject_constant(name):
    raise ValueError(name)


def decode_one(key: bytes | None, value: bytes | None):
    """(sensor_id, reading_id, producer_id, ts_ms, value) or None when invalid."""
    if key is None:
        return None
    k = key.decode("utf-8", "replace")
    if not UUID.match(k) or value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(value.decode("utf-8", "replace"), object_pairs_hook=_pairs,
                         parse_constant=_reject_constant)
    except (ValueError, _Repeated):
        return None
    if not isinstance(obj, dict) or set(obj) - FIELDS:
        return None
    ids = {}
    for f in ("id", "producerId"):
        v = obj.get(f)
        if v is not None and not (isinstance(v, str) and UUID.match(v)):
            return None
        ids[f] = v.lower() if v is not None else None
    ts = obj.get("timestamp")
    if ts is not None and (isinstance(ts, bool) or not isinstance(ts, int) or abs(ts) >= 2 ** 63):
        return None
    v = obj.get("value")
    if v is None:
        x = 0.0
    elif isinstance(v, bool):
        return None
    elif isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and VALUE_TEXT.match(v):
        x = float(v.replace("Infinity", "inf"))
    else:
        return None
    return k.lower(), ids["id"], ids["producerId"], ts, x


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    rows = duckdb.connect().execute(
        f'SELECT topic, "partition", "offset", key, value, "timestamp" FROM \'{folder}/messages.parquet\'').fetchall()
    return folder, rows


def test_decode_matches_python_rules(spark, case):
    folder, rows = case
    got = {(r.topic, r.partition, r.offset): r for r in jobs.decode_messages(spark, folder).collect()}
    assert len(got) == len(rows)
    for topic, part, off, key, value, _ in rows:
        want = decode_one(key, value)
        g = got[(topic, part, off)]
        if want is None:
            assert g.error is not None, (topic, part, off, value)
            assert g.sensor_id is None and g.value is None
            continue
        assert g.error is None, (topic, part, off, value, g.error)
        sid, rid, pid, ts, x = want
        assert (g.sensor_id, g.reading_id, g.producer_id) == (sid, rid, pid)
        if ts is None:
            assert g.ts is None
        else:
            assert g.ts.replace(tzinfo=timezone.utc) == datetime.fromtimestamp(ts / 1000, tz=timezone.utc)
        assert (math.isnan(x) and math.isnan(g.value)) or g.value == x


def test_summary_and_mismatch_follow_decoding(spark, case):
    folder, rows = case
    summary = {r.topic: (r.records, r.invalid, r.no_payload, r.null_key)
               for r in jobs.decode_error_summary(spark, folder).collect()}
    want, mism = {}, {}
    for topic, _, _, key, value, _ in rows:
        d = decode_one(key, value)
        s = want.setdefault(topic, [0, 0, 0, 0])
        s[0] += 1
        s[1] += d is None
        s[2] += value is None or len(value) == 0
        s[3] += key is None
        if d is not None:
            m = mism.setdefault((topic, d[0]), [0, 0])
            m[0] += 1
            m[1] += d[2] is None or d[2] != d[0]
    assert summary == {t: tuple(v) for t, v in want.items()}
    got = {(r.topic, r.sensor_id): (r.records, r.mismatched) for r in jobs.key_producer_mismatch(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in mism.items() if v[1] > 0}


def test_late_readings_and_latency_percentiles(spark, case):
    folder, rows = case
    lags: dict[str, list[int]] = {}
    late = set()
    for topic, part, off, key, value, broker in rows:
        d = decode_one(key, value)
        if d is None or d[3] is None:
            continue
        lag = int(broker.replace(tzinfo=timezone.utc).timestamp() * 1000) - d[3]
        lags.setdefault(topic, []).append(lag)
        if lag > 3_600_000:
            late.add((topic, part, off, lag))
    got = {(r.topic, r.partition, r.offset, r.lag_ms) for r in jobs.late_readings(spark, folder).collect()}
    assert got == late
    for r in jobs.delivery_latency_percentiles(spark, folder).collect():
        xs = sorted(lags[r.topic])
        assert r.records == len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(xs)), (r.topic, q)


def test_distinct_keys_per_hour_and_heavy_keys(spark, case):
    folder, rows = case
    exact: dict[tuple, set] = {}
    per_topic: dict[str, dict[bytes, int]] = {}
    for topic, _, _, key, _, broker in rows:
        if key is None:
            continue
        hour = broker.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        exact.setdefault((topic, hour), set()).add(key)
        per_topic.setdefault(topic, {}).setdefault(key, 0)
        per_topic[topic][key] += 1
    got = {(r.topic, r.hour): r.sensors for r in jobs.approx_distinct_sensors_per_topic_hour(spark, folder).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    hh = {(r.topic, r.sensor_id): r.records for r in jobs.heavy_hitter_keys(spark, folder).collect()}
    for topic, counts in per_topic.items():
        n = sum(counts.values())
        for key, c in counts.items():
            name = (topic, key.decode("utf-8", "replace"))
            if c >= 0.01 * n:
                assert name in hh and abs(hh[name] - c) <= 0.001 * n
            elif c < 0.009 * n:
                assert name not in hh
