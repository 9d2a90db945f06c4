"""The JSON wire format: every decoder rule, round trips and the alert shape."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.detect import score, to_alerts
from sensorwatch.sources.topics import MESSAGE_SCHEMA
from sensorwatch.sources.wire import decode_readings, encode_alerts, encode_readings, quarantine

# Made-up ids for the test.
KEY = "aaaaaaaa-0000-4000-8000-000000000001"
RID = "00000000-0000-4000-8000-000000000002"
GOOD = {"timestamp": 1656633600123, "value": 12.0, "id": RID, "producerId": KEY}


def _msgs(spark, payloads, key=KEY):
    rows = []
    for i, p in enumerate(payloads):
        raw = p if (p is None or isinstance(p, (bytes, str))) else json.dumps(p)
        value = raw.encode() if isinstance(raw, str) else raw
        rows.append((None if key is None else key.encode(), value, "use", 0, i,
                     datetime(2022, 7, 1, tzinfo=timezone.utc)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _decode_one(spark, payload, key=KEY):
    return decode_readings(_msgs(spark, [payload], key)).collect()[0]


def test_good_payload(spark):
    r = _decode_one(spark, GOOD)
    assert r.error is None
    assert r.sensor_id == KEY and r.reading_id == RID and r.producer_id == KEY
    assert r.value == 12.0
    assert r.ts == datetime(2022, 7, 1, 0, 0, 0, 123000, tzinfo=timezone.utc).replace(tzinfo=None) or \
        r.ts.replace(tzinfo=timezone.utc).timestamp() == pytest.approx(1656633600.123)


@pytest.mark.parametrize("payload,value", [
    ({**GOOD, "value": None}, 0.0),
    ({k: v for k, v in GOOD.items() if k != "value"}, 0.0),
    ({**GOOD, "value": "1.5"}, 1.5),
    ({**GOOD, "value": "NaN"}, float("nan")),
    ({**GOOD, "value": "-Infinity"}, float("-inf")),
    ({**GOOD, "value": 123456789012345678901234}, 1.2345678901234568e23),
    ('{"value": 3, "producerId": "%s", "timestamp": 5, "id": "%s"}' % (KEY, RID), 3.0),
])
def test_value_forms(spark, payload, value):
    r = _decode_one(spark, payload)
    assert r.error is None
    assert (math.isnan(r.value) and math.isnan(value)) or r.value == value


def test_missing_timestamp_is_null_but_valid(spark):
    r = _decode_one(spark, {k: v for k, v in GOOD.items() if k != "timestamp"})
    assert r.error is None and r.ts is None


def test_upper_case_uuids_are_lowered(spark):
    r = _decode_one(spark, {**GOOD, "id": RID.upper()}, key=KEY.upper())
    assert r.error is None and r.reading_id == RID and r.sensor_id == KEY


# Deliberately broken payloads, made up for the test.
@pytest.mark.parametrize("payload", [
    {**GOOD, "value": "abc"},
    {**GOOD, "value": True},
    {**GOOD, "value": [1]},
    {**GOOD, "extra": 1},
    {**GOOD, "id": "unknown"},
    {**GOOD, "producerId": 7},
    {**GOOD, "timestamp": 1.5},
    {**GOOD, "timestamp": "1656633600123"},
    '{"timestamp": 1, "timestamp": 2}',
    '{"timestamp": 1656633600123, "value": 1',
    "",
    None,
    "[1, 2]",
    '"text"',
])
def test_rejected_payloads(spark, payload):
    r = _decode_one(spark, payload)
    assert r.error is not None
    assert r.sensor_id is None and r.value is None and r.ts is None


@pytest.mark.parametrize("key", [None, "not-a-uuid"])
def test_rejected_keys(spark, key):
    assert _decode_one(spark, GOOD, key=key).error is not None


def test_quarantine_keeps_raw_record(spark):
    msgs = _msgs(spark, [GOOD, "{broken", None])
    q = quarantine(decode_readings(msgs)).orderBy("offset").collect()
    assert [r.offset for r in q] == [1, 2]
    assert q[0].value == b"{broken" and q[1].value is None
    assert all(r.reason for r in q)


def test_fail_mode_raises(spark):
    with pytest.raises(Exception):
        decode_readings(_msgs(spark, ["{broken"]), on_error="fail").collect()


def test_round_trip_to_the_millisecond(spark):
    readings = spark.createDataFrame(
        [(RID, KEY, KEY, "use", datetime(2026, 3, 2, 1, 2, 3, 456000), 1.25, 1),
         ("00000000-0000-4000-8000-000000000003", KEY, None, "gen", datetime(2026, 3, 2, 1, 2, 4), float("inf"), 2),
         ("00000000-0000-4000-8000-000000000004", KEY, KEY, "gen", datetime(2026, 3, 2, 1, 2, 5), float("nan"), 3)],
        "reading_id string, sensor_id string, producer_id string, metric string, ts timestamp, value double, seq long")
    msgs = encode_readings(readings).select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    back = {r.reading_id: r for r in decode_readings(msgs).collect()}
    src = {r.reading_id: r for r in readings.collect()}
    for rid, r in back.items():
        assert r.error is None
        assert r.ts == src[rid].ts
        v, w = r.value, src[rid].value
        assert (math.isnan(v) and math.isnan(w)) or v == w
        assert r.producer_id == src[rid].producer_id


def test_null_ts_gives_null_payload(spark):
    readings = spark.createDataFrame([(RID, KEY, KEY, "use", None, 1.0, 1)],
                                     "reading_id string, sensor_id string, producer_id string, metric string, "
                                     "ts timestamp, value double, seq long")
    assert encode_readings(readings).collect()[0].value is None


def test_alert_payload_shape(spark):
    # first reading 0 (ratio 0), then the example payload as the second reading: ratio +inf
    msgs = _msgs(spark, [{**GOOD, "id": "00000000-0000-4000-8000-000000000009", "value": 3.0}, GOOD])
    decoded = decode_readings(msgs, on_error="drop")
    flagged = score(decoded, key="sensor_id", order="offset").where("is_outlier")
    enc = encode_alerts(to_alerts(flagged)).collect()
    assert len(enc) == 1
    assert enc[0].key == RID.encode() and enc[0].topic == "outliers"
    body = json.loads(enc[0].value)
    assert set(body) == {"id", "original", "stdevRation"}
    assert body["id"] == RID and body["stdevRation"] == "Infinity"
    assert body["original"] == GOOD


def test_large_integer_timestamps_are_valid_without_a_time(spark):
    # Made-up messages.
    key = "00000000-0000-0000-0000-000000000001"
    stamps = {"99999999999999999999": None, "-99999999999999999999": None, "1.0": "timestamp is not an integer",
              "1.5": "timestamp is not an integer", "1e3": "timestamp is not an integer"}
    rows = [(key.encode(), f'{{"timestamp": {t}, "value": 1}}'.encode(), t) for t in stamps]
    found = decode_readings(spark.createDataFrame(rows, "key binary, value binary, stamp string")).collect()
    assert {r.stamp: r.error for r in found} == stamps
    assert all(r.ts is None for r in found)
