"""Topic sinks on files: one folder per topic, reruns write nothing twice, and
the source reads the folders back in the record shape."""

from __future__ import annotations

import json

from sensorwatch import tables
from sensorwatch.operators.detect import filter_outliers, score, to_alerts
from sensorwatch.sources.topics import MESSAGE_COLUMNS, read_messages, write_alerts, write_readings


def test_readings_and_alerts_written_once(spark, sf001, tmp_path):
    r = tables.readings(spark, sf001).dropDuplicates(["reading_id"])
    target = str(tmp_path / "topics")
    write_readings(r, target)
    write_readings(r, target)  # a rerun after a stop
    back = spark.read.parquet(target)
    n = r.where("ts IS NOT NULL").count()
    assert back.count() == n and back.select("reading_id").distinct().count() == n
    assert {x.topic for x in back.select("topic").distinct().collect()} == \
        {x.metric for x in r.select("metric").distinct().collect()}

    alerts = to_alerts(filter_outliers(score(r)))
    out = str(tmp_path / "alerts")
    write_alerts(alerts, out)
    write_alerts(alerts, out)
    got = spark.read.parquet(out).collect()
    assert len(got) == alerts.count() and {g.topic for g in got} == {"outliers"}
    assert all(json.loads(g.value)["id"] == g.key.decode() for g in got)


def test_source_reads_topic_folders(spark, sf001, tmp_path):
    msgs = tables.messages(spark, sf001)
    target = str(tmp_path / "stored")
    msgs.write.partitionBy("topic").parquet(target)
    use = read_messages(spark, target, topics="use")
    assert use.columns == MESSAGE_COLUMNS
    assert use.count() == msgs.where("topic = 'use'").count()
    assert read_messages(spark, target, topics=None).count() == msgs.count()
