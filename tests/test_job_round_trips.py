"""Jobs without a SQL statement, checked by exact round trips, by equality
with the batch results they must reproduce, or by brute force in Python."""

from __future__ import annotations

import json
import math
from datetime import timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from sensorwatch import tables
from sensorwatch.jobs import detector, messages, meter, readings
from sensorwatch.sources.wire import decode_readings
from test_decode_brute_force import decode_one
from test_running_update import run


def _distinct_readings(folder):
    return duckdb.connect().execute(
        f"SELECT DISTINCT ON (reading_id) * FROM '{folder}/readings.parquet'").df()


def test_encoded_readings_decode_back(spark, sf001):
    enc = messages.encode_readings(spark, sf001)
    src = {r.reading_id: r for r in tables.readings(spark, sf001).dropDuplicates(["reading_id"]).collect()}
    assert enc.count() == len(src)
    msgs = enc.where(F.col("value").isNotNull()).select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))
    back = decode_readings(msgs).collect()
    assert all(b.error is None for b in back)
    for b in back:
        s = src[b.reading_id]
        assert b.topic == s.metric and b.sensor_id == s.sensor_id and b.producer_id == s.producer_id
        assert b.ts == s.ts.replace(microsecond=s.ts.microsecond // 1000 * 1000)
        v = 0.0 if s.value is None else s.value
        assert (math.isnan(v) and math.isnan(b.value)) or b.value == v
    assert len(back) == sum(1 for s in src.values() if s.ts is not None)


def test_routed_readings_are_written_once(spark, sf001):
    routed = messages.route_readings_to_topics(spark, sf001).collect()
    n = tables.readings(spark, sf001).dropDuplicates(["reading_id"]).where("ts IS NOT NULL").count()
    assert len(routed) == n
    ids = [json.loads(r.value)["id"] for r in routed]
    assert len(set(ids)) == n


def test_alert_records_and_messages(spark, sf001):
    flagged = {r.reading_id: r for r in detector.filter_outliers(spark, sf001).collect()}
    alerts = detector.project_alerts(spark, sf001).collect()
    assert {a.id for a in alerts} == set(flagged)
    for a in alerts:
        assert a.original.id == a.id and a.original.value == flagged[a.id].value
        assert a.stdevRation == flagged[a.id].stdev_ratio
    enc = detector.encode_alerts(spark, sf001).collect()
    assert {e.key.decode() for e in enc} == set(flagged) and {e.topic for e in enc} == {"outliers"}
    for e in enc:
        body = json.loads(e.value)
        assert set(body) == {"id", "original", "stdevRation"}
        r = flagged[body["id"]]
        assert (body["stdevRation"] == "Infinity") if math.isinf(r.stdev_ratio) else \
            math.isclose(body["stdevRation"], r.stdev_ratio, rel_tol=1e-12)
    table = detector.score_readings_table(spark, sf001).collect()
    assert {t.reading_id for t in table} == set(flagged)


def test_landing_and_quarantine_split_all_records(spark, sf001):
    decoded = messages.decode_messages(spark, sf001)
    valid = {(r.topic, r.partition, r.offset) for r in decoded.where("error IS NULL").collect()}
    invalid = {(r.topic, r.partition, r.offset) for r in decoded.where("error IS NOT NULL").collect()}
    landed = messages.land_messages_as_readings(spark, sf001).collect()
    assert {(r.metric, r.partition, r.offset) for r in landed} == valid and len(landed) == len(valid)
    q = messages.quarantine_bad_messages(spark, sf001).collect()
    assert {(r.topic, r.partition, r.offset) for r in q} == invalid and all(r.reason for r in q)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_topic_detectors_follow_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = duckdb.connect().execute(
        f'SELECT topic, "partition", "offset", key, value FROM \'{folder}/messages.parquet\' '
        f'ORDER BY "offset", "partition"').fetchall()
    by_key: dict[tuple, list] = {}
    for topic, part, off, key, value in rows:
        d = decode_one(key, value)
        if d is not None:
            by_key.setdefault((topic, d[0]), []).append(((topic, part, off), d[4]))
    want_all = {}
    for seq in by_key.values():
        want_all.update(run(seq)[0])
    got_all = {(r.topic, r.partition, r.offset): r.stdev_ratio
               for r in detector.score_all_topics_messages(spark, folder).collect()}
    assert got_all.keys() == want_all.keys()
    for k, v in want_all.items():
        g = got_all[k]
        assert (v is None and g is None) or (v is not None and g is not None and (g == v or math.isclose(g, v, rel_tol=1e-9))), k
    flagged_use = {k[1:] for k, v in want_all.items() if k[0] == "use" and v is not None and v >= 4}
    got_use = {(r.partition, r.offset) for r in detector.outlier_alert_batch(spark, folder).collect()}
    assert got_use == flagged_use


def test_value_quantiles_within_rank_bound(spark, sf001):
    df = _distinct_readings(sf001)
    df = df[df["value"].notna() & df["value"].map(lambda v: math.isfinite(v))]
    for r in readings.approx_value_quantiles_per_metric(spark, sf001).collect():
        xs = sorted(df[df["metric"] == r.metric]["value"])
        assert r.readings == len(xs)
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            exact = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(xs))


def test_replay_residuals_and_counts(spark, sf001):
    res = meter.replay_meter_export_to_topics(spark, sf001).collect()
    cells = meter.ingest_meter_csv(spark, sf001).where("metric = 'use'").count()
    profiles = tables.profiles(spark, sf001).count()
    assert len(res) == cells * profiles
    assert len({(r.file_name, r.line_no, r.sensor_id) for r in res}) == len(res)
    xs = [r.residual for r in res if r.residual is not None and math.isfinite(r.residual)]
    n = len(xs)
    mean = sum(xs) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / n)
    assert abs(mean) < 5 / math.sqrt(n) and abs(sd - 1) < 5 / math.sqrt(n)


def test_end_to_end_alerts_come_from_replayed_messages(spark, sf001):
    out = meter.csv_to_alerts_end_to_end(spark, sf001).collect()
    profiles = {r.sensor_id for r in tables.profiles(spark, sf001).collect()}
    assert {r.sensor_id for r in out} <= profiles
    # every profile's second replayed reading is an alert unless its value is 0
    assert len(out) >= len(profiles)
    assert all(r.stdev_ratio >= 4 for r in out)
    assert all(r.ts is not None and r.ts.replace(tzinfo=timezone.utc).year >= 2026 for r in out)
