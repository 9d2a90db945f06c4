"""The bucketed plans equal their plain single-window forms, whatever the
bucket size, and the batch scorer plans as intended."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorwatch import tables
from sensorwatch.operators import quality
from sensorwatch.operators.detect import score
from sensorwatch.plans.ordered import ordered_previous, ordered_prior_max


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return quality.distinct_readings(tables.readings(spark, sf001))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("span", [7, 500])
def test_previous_and_prior_max_equal_plain_window(readings, span):
    key = ["sensor_id", "metric"]
    w = Window.partitionBy(*key).orderBy("seq")
    plain = readings.select("reading_id", F.lag("value").over(w).alias("p"),
                            F.max("seq").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    got = ordered_prior_max(ordered_previous(readings, key, "seq", ["value"], span=span), key, "seq", "seq",
                            "m", span=span).select("reading_id", F.col("prev_value").alias("p"), "m")
    a = {r.reading_id: (r.p, r.m) for r in got.collect()}
    b = {r.reading_id: (r.p, r.m) for r in plain.collect()}
    assert a.keys() == b.keys()
    for k, (p, m) in b.items():
        gp, gm = a[k]
        assert gm == m and (gp == p or (gp != gp and p != p)), k


def test_stuck_runs_across_buckets(readings):
    cols = ["sensor_id", "metric", "start_seq", "end_seq", "run_length"]
    assert _rows(quality.stuck_runs(readings, 20, span=11), cols) == _rows(quality.stuck_runs(readings, 20), cols)


def test_scorer_has_one_full_shuffle_and_no_python(spark, sf001):
    raw = tables.readings(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = score(raw.select("reading_id", "sensor_id", "metric", "value", "seq"), distinct="reading_id")
        scored.collect()
        plan = scored._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Python" not in plan and "Pandas" not in plan
    # Readings are shuffled once, and the summaries are made from the same shuffle.
    assert plan.count("FileScan") == 1
    assert plan.count("ReusedExchange") == 1
