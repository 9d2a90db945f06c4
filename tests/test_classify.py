"""Metrics told from values: better than guessing, and blind to a sensor's own names."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sensorwatch import tables
from sensorwatch.jobs.readings import classify_metric_from_readings
from sensorwatch.operators.classify import classify_series


def test_better_than_the_most_frequent_metric(spark, data_root):
    found = classify_metric_from_readings(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert len(found) > 500 and not found.duplicated(["sensor_id", "metric"]).any()
    assert (found.predicted == found.metric).mean() > found.metric.value_counts(normalize=True).max() + 0.1


def test_exchanged_names_change_nothing(spark, sf001):
    readings = tables.readings(spark, sf001)
    sensor = (readings.groupBy("sensor_id").agg(F.countDistinct("metric").alias("n"), F.sort_array(F.collect_set("metric")).alias("m"))
              .orderBy(F.desc("n"), "sensor_id").first())
    a, b = sensor.m[:2]
    swapped = F.when(F.col("metric") == a, b).when(F.col("metric") == b, a).otherwise(F.col("metric"))
    changed = readings.withColumn("metric", F.when(F.col("sensor_id") == sensor.sensor_id, swapped).otherwise(F.col("metric")))

    def predicted(rows):
        return {r.metric: (r.readings, r.predicted) for r in classify_series(rows).where(F.col("sensor_id") == sensor.sensor_id).collect()}

    before, after = predicted(readings), predicted(changed)
    assert before[a] == after[b] and before[b] == after[a]


def test_one_sensor_teaches_nothing(spark):
    rows = [("1", "s", "use", 1.0), ("1", "s", "use", 1.0), ("2", "s", "gen", float("nan")), ("3", "s", "gen", None), ("4", "s", "gen", -2e300)]
    found = classify_series(spark.createDataFrame(rows, "reading_id string, sensor_id string, metric string, value double"))
    assert sorted(map(tuple, found.collect())) == [("s", "gen", 1, None), ("s", "use", 1, None)]
