"""The detector's rules on small hand-made sequences, in batch and at every
bucket size, plus its options and properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.detect import filter_outliers, score, sensor_stats

NAN, INF = float("nan"), float("inf")

# name: (values, expected ratios rounded to 6 places (None = undefined), alert positions from 1)
CASES = {
    "single": ([42], [0.0], []),
    "spike": ([10, 12, 11, 13, 100, 12], [0.0, INF, 0.833333, 0.981023, 17.353019, 0.414158], [2, 5]),
    "first_ignored": ([999, 12, 11, 13, 100, 12], [0.0, INF, 0.833333, 0.981023, 17.353019, 0.414158], [2, 5]),
    "constant": ([100] * 5, [0.0, INF, 1.0, 0.707107, 0.57735], [2]),
    "zeros": ([5, 0, 0, 0, 3], [0.0, None, None, None, INF], [5]),
    "at_threshold": ([7, 2, 5], [0.0, INF, 4.0], [2, 3]),
    "below_threshold": ([7, 2, 4.999], [0.0, INF, 3.999], [2]),
    "low_side": ([7, 2, -3], [0.0, INF, 4.0], [2, 3]),
    "nan_reading": ([1, 2, NAN, 1000], [0.0, INF, None, None], [2]),
    "inf_reading": ([1, 2, INF, 1000], [0.0, INF, INF, None], [2, 3]),
    "nan_first": ([NAN, 2, 5], [0.0, INF, 4.0], [2, 3]),
}


@pytest.fixture(scope="module")
def sequences(spark):
    rows = []
    seq = 0
    for name, (values, _, _) in CASES.items():
        for i, v in enumerate(values):
            # Interleave keys in arrival order and leave gaps in seq.
            seq += 3
            rows.append((f"{name}-{i}", name, "use", seq + (i * 1000), float(v)))
    return spark.createDataFrame(rows, "reading_id string, sensor_id string, metric string, seq long, value double")


def _by_key(df):
    out = {}
    for r in df.orderBy("sensor_id", "seq").collect():
        out.setdefault(r.sensor_id, []).append(r)
    return out


def _same_ratio(a, b):
    if b is None:
        return a is None
    if math.isinf(b):
        return a == b
    return a is not None and round(a, 6) == pytest.approx(b, abs=1e-6)


@pytest.mark.parametrize("span", [1 << 22, 1, 2, 1000, 2500])
def test_rules_at_every_bucket_span(sequences, span):
    got = _by_key(score(sequences, distinct="reading_id", span=span))
    for name, (_, ratios, alerts) in CASES.items():
        rows = got[name]
        assert [_same_ratio(r.stdev_ratio, e) for r, e in zip(rows, ratios)] == [True] * len(ratios), name
        assert [i + 1 for i, r in enumerate(rows) if r.is_outlier] == alerts, name
        assert [r.n_before for r in rows] == list(range(len(ratios)))


def test_filter_keeps_flagged_only(sequences):
    flagged = filter_outliers(score(sequences)).collect()
    assert len(flagged) == sum(len(a) for _, _, a in CASES.values())


def test_final_state_of_spike(sequences):
    st = sensor_stats(sequences.where("sensor_id = 'spike'")).collect()[0]
    assert st.n == 6
    assert st.mean == pytest.approx(24.666667, abs=1e-6)
    assert st.m2 == pytest.approx(6927.333333, abs=1e-6)


def test_final_state_undefined_after_nan(sequences):
    st = {r.sensor_id: r for r in sensor_stats(sequences).collect()}
    assert st["nan_reading"].mean is None and st["nan_reading"].m2 is None
    assert st["nan_first"].mean is not None
    assert st["single"].n == 1 and st["single"].mean == 0.0 and st["single"].m2 == 0.0


def test_repeated_rows_count_once(spark, sequences):
    doubled = sequences.unionByName(sequences.where("sensor_id = 'spike'"))
    got = _by_key(score(doubled, distinct="reading_id", span=2))
    assert len(got["spike"]) == 6
    assert [r.is_outlier for r in got["spike"]] == [False, True, False, False, True, False]


def test_null_value_reads_as_zero(spark):
    df = spark.createDataFrame([("a", "k", "m", 1, 5.0), ("b", "k", "m", 2, None), ("c", "k", "m", 3, 1.0)],
                               "reading_id string, sensor_id string, metric string, seq long, value double")
    rows = score(df).orderBy("seq").collect()
    assert rows[1].value == 0.0
    # history {0} then value 0 equals the mean at zero deviation: undefined
    assert rows[1].stdev_ratio is None


def test_conventional_options(spark):
    values = [10.0, 10.5, 9.5, 10.0, 10.2, 9.8, 10.1, 9.9, 10.0, 10.3, 10.0, 30.0]
    df = spark.createDataFrame([(str(i), "k", "m", i, v) for i, v in enumerate(values)],
                               "reading_id string, sensor_id string, metric string, seq long, value double")
    rows = score(df, init="first", min_history=10).orderBy("seq").collect()
    assert rows[0].stdev_ratio is None and not rows[0].is_outlier
    # x2 against {10}: zero deviation, differs -> +inf, but too little history to flag
    assert rows[1].stdev_ratio == INF and not rows[1].is_outlier
    assert rows[11].n_before == 11 and rows[11].is_outlier
    assert not any(r.is_outlier for r in rows[:11])


def test_keys_are_independent(spark, sequences):
    alone = _by_key(score(sequences.where("sensor_id = 'spike'")))["spike"]
    together = _by_key(score(sequences))["spike"]
    assert [r.stdev_ratio for r in alone] == [r.stdev_ratio for r in together]


def test_appending_rows_keeps_earlier_scores(spark, sequences):
    full = {r.reading_id: r.stdev_ratio for r in score(sequences, span=2).collect()}
    head = sequences.where("seq < 2000")
    part = {r.reading_id: r.stdev_ratio for r in score(head, span=2).collect()}
    for rid, ratio in part.items():
        assert (ratio is None and full[rid] is None) or ratio == pytest.approx(full[rid])


def test_repartitioning_changes_nothing(spark, sequences):
    a = sorted((r.reading_id, r.stdev_ratio is None, r.is_outlier) for r in score(sequences).collect())
    b = sorted((r.reading_id, r.stdev_ratio is None, r.is_outlier)
               for r in score(sequences.repartition(7, "reading_id")).collect())
    assert a == b


def test_resume_from_state(spark):
    df = spark.createDataFrame([("a", "k", "m", 1, 14.0), ("b", "k", "m", 2, 10.0), ("c", "j", "m", 1, 3.0)],
                               "reading_id string, sensor_id string, metric string, seq long, value double")
    state = spark.createDataFrame([("k", "m", 4, 10.0, 4.0)],
                                  "sensor_id string, metric string, n long, mean double, m2 double")
    rows = {r.reading_id: r for r in score(df, state=state).collect()}
    # against mean 10 and sd sqrt(4 / 4) = 1: ratio 4, an alert
    assert rows["a"].stdev_ratio == pytest.approx(4.0) and rows["a"].is_outlier
    assert rows["c"].stdev_ratio == 0.0  # no state: the default first-reading rule
    final = {(r.sensor_id): r for r in sensor_stats(df, state=state).collect()}
    assert final["k"].n == 6
    # values: four at mean 10 with m2 4, then 14 and 10
    assert final["k"].mean == pytest.approx((40 + 14 + 10) / 6)


def test_nan_state_is_undefined(spark):
    df = spark.createDataFrame([("a", "k", "m", 1, 14.0)],
                               "reading_id string, sensor_id string, metric string, seq long, value double")
    state = spark.createDataFrame([("k", "m", 4, 10.0, float("nan"))],
                                  "sensor_id string, metric string, n long, mean double, m2 double")
    assert score(df, state=state).collect()[0].stdev_ratio is None


def test_long_key_across_many_buckets(spark):
    n = 5000
    df = spark.range(n).select(F.col("id").cast("string").alias("reading_id"), F.lit("k").alias("sensor_id"),
                               F.lit("m").alias("metric"), F.col("id").alias("seq"),
                               (F.sin(F.col("id")) * 10 + 50).alias("value"))
    one = {r.reading_id: r.stdev_ratio for r in score(df).collect()}
    many = {r.reading_id: r.stdev_ratio for r in score(df, span=37).collect()}
    for k, v in one.items():
        assert many[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_null_key_is_scored(spark):
    df = spark.createDataFrame([("a", None, "m", 1, 5.0), ("b", None, "m", 2, 7.0), ("c", "k", "m", 1, 1.0)],
                               "reading_id string, sensor_id string, metric string, seq long, value double")
    rows = {r.reading_id: r for r in score(df).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"].stdev_ratio == 0.0 and rows["b"].stdev_ratio == INF and rows["b"].n_before == 1
