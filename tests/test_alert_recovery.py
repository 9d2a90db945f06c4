"""Alerts read back from their topic, and restarts of a detector without state."""

from __future__ import annotations

import json

from sensorwatch import tables
from sensorwatch.jobs import detector, messages
from sensorwatch.operators.detect import sensor_stats
from sensorwatch.sources.wire import decode_alerts

ID = "0A000000-0000-0000-0000-00000000000f"
OTHER = "0b000000-0000-0000-0000-000000000000"


def payload(ratio=5.5, **original) -> dict:
    """A made-up alert."""
    reading = {"timestamp": 1772409600000, "value": 2, "id": ID.lower(), "producerId": OTHER} | original
    return {"original": reading, "stdevRation": ratio, "id": ID}


def test_alert_payloads(spark):
    good = [payload(), payload("Infinity", value="-Infinity"), payload(timestamp=None, producerId=None)]
    bad = [payload("NaN"), payload(None), payload(id=OTHER), payload(value="2"), payload(value=None), payload(timestamp=1.5),
           payload(more=1), payload() | {"more": 1}, {"id": ID, "stdevRation": 5}, payload() | {"original": 3}, [payload()]]
    texts = [*map(json.dumps, good), *map(json.dumps, bad), json.dumps(payload()) + " {}", json.dumps(payload())[:-1],
             '{"id": "%s", ' % ID + json.dumps(payload())[1:], "", None]
    rows = [(i, None if t is None else t.encode()) for i, t in enumerate(texts)]
    found = sorted(decode_alerts(spark.createDataFrame(rows, "offset long, value binary")).collect())
    assert [row.offset for row in found if row.error is None] == [0, 1, 2]
    assert len(found) == len(texts)
    assert {row.alert_id for row in found[:3]} == {ID.lower()}
    assert [(row.reading_value, row.stdev_ratio) for row in found[:2]] == [(2.0, 5.5), (float("-inf"), float("inf"))]
    assert found[2].ts is None and found[2].producer_id is None


def test_each_alert_lands_once(spark, sf001):
    landed = messages.land_alert_messages(spark, sf001).collect()
    valid = decode_alerts(tables.alert_messages(spark, sf001)).where("error IS NULL").count()
    assert len({row.alert_id for row in landed}) == len(landed) > 0
    assert sum(row.deliveries for row in landed) == valid


def test_recovery_sends_only_unread_alerts(spark, sf001):
    sent = set(detector.recover_detector_from_positions(spark, sf001).collect())
    every = set(detector.outlier_alert_batch(spark, sf001).collect())
    saved = {}
    for row in sorted(tables.consumer_positions(spark, sf001).where("consumer = 'detector' AND topic = 'use'").collect(),
                      key=lambda row: (row.committed_at, row.commit_id)):
        saved[row.partition] = row.last_offset
    unread = {row for row in every if saved.get(row.partition) is None or row.offset > saved[row.partition]}
    assert sent == unread and 0 < len(sent) < len(every)


def test_saved_state_without_readings_stays_as_it_is(spark):
    state = spark.createDataFrame([("s", "use", 5, float("nan"), 2.0)], "sensor_id string, metric string, n long, mean double, m2 double")
    none = spark.createDataFrame([], "reading_id string, sensor_id string, metric string, value double, seq long")
    row = sensor_stats(none, distinct="reading_id", state=state).first()
    assert row.n == 5 and row.mean != row.mean and row.m2 == 2.0
