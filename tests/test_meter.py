"""Wide meter data: CSV scan, metric selection, melt, number grammar, readings,
profile fan-out and the noise laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions.numbers import is_numeric_text, numeric_text_to_double
from sensorwatch.jobs import meter as meter_jobs
from sensorwatch.operators import meter
from sensorwatch.sources.files import read_wide_csv

WIDE_CSV = 'row_id,use,gen,note\n1,0.93,0.003,ok\n2,,0.004,"a ""quoted"", note"\n3,n/a,1e-3,ok\n4, 2.5 ,-1,ok\n5,1.1\n'


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    p = tmp_path_factory.mktemp("wide") / "export.csv"
    p.write_text(WIDE_CSV)
    return read_wide_csv(spark, str(p))


def test_csv_cells_stay_text(wide):
    assert all(t == "string" for _, t in wide.dtypes)
    assert wide.where("row_id = '2'").collect()[0].note == 'a "quoted", note'


def test_select_melt_cast(wide):
    sel = meter.select_metrics(wide, " use ,gen ", ids=["row_id"])
    assert sel.columns == ["row_id", "use", "gen"]
    cells = meter.keep_numeric(meter.melt_metrics(sel, ids=["row_id"], metrics=["use", "gen"]))
    got = sorted((r.metric, int(r.row_id), r.value) for r in cells.collect())
    assert got == [("gen", 1, 0.003), ("gen", 2, 0.004), ("gen", 3, 0.001), ("gen", 4, -1.0),
                   ("use", 1, 0.93), ("use", 4, 2.5), ("use", 5, 1.1)]


def test_unknown_metric_is_an_error(wide):
    with pytest.raises(ValueError):
        meter.select_metrics(wide, "use, water", ids=["row_id"])


@pytest.mark.parametrize("text,value", [
    ("1", 1.0), (" -2.5 ", -2.5), ("+3.", 3.0), (".5", 0.5), ("1e3", 1000.0), ("-1.5E-2", -0.015),
    ("NaN", float("nan")), ("-Infinity", float("-inf")), ("Infinity", float("inf")), ("+Infinity", float("inf")),
    ("n/a", None), ("-", None), ("inf", None), ("nan", None), ("1,5", None), ("", None), (None, None),
    ("1d", None), ("0x1p3", None), ("1_000", None), ("e5", None), ("--1", None),
])
def test_number_grammar(spark, text, value):
    r = spark.createDataFrame([(text,)], "t string").select(
        is_numeric_text("t").alias("ok"), numeric_text_to_double("t").alias("v")).collect()[0]
    assert r.ok == (value is not None)
    if value is None:
        assert r.v is None
    else:
        assert (math.isnan(r.v) and math.isnan(value)) or r.v == value


def test_readings_have_stable_ids(spark, sf001):
    a = meter_jobs.assemble_readings(spark, sf001)
    b = meter_jobs.assemble_readings(spark, sf001)
    ja = {(r.row_id, r.metric): r.reading_id for r in a.collect()}
    jb = {(r.row_id, r.metric): r.reading_id for r in b.collect()}
    assert ja == jb
    assert len(set(ja.values())) == len(ja)
    assert a.where(F.col("ts").isNotNull()).count() > 0


@pytest.fixture(scope="module")
def three_profiles(spark):
    return spark.createDataFrame([("p1", 1.0), ("p2", 2.5), ("p3", 10.0)], "sensor_id string, scale double")


def test_profiles_multiply_rows(wide, three_profiles):
    cells = meter.keep_numeric(meter.melt_metrics(wide, ids=["row_id"], metrics=["use", "gen"]))
    out = meter.augment(cells, three_profiles, noise_sd=0.0)
    assert out.count() == 21
    for r in out.collect():
        base = [c for c in cells.collect() if c.row_id == r.row_id and c.metric == r.metric][0].value
        assert r.value == base * r.scale


def test_noise_laws_and_rerun(spark, sf001):
    a = meter_jobs.augment_with_noise(spark, sf001, seed=7)
    cells = meter_jobs.scale_by_profiles(spark, sf001)
    joined = (a.withColumn("_i", F.monotonically_increasing_id()).select("row_id", "sensor_id", "value")
              .groupBy("row_id", "sensor_id").agg(F.collect_list("value").alias("noisy"))
              .join(cells.groupBy("row_id", "sensor_id").agg(F.first("value").alias("clean")),
                    on=["row_id", "sensor_id"]))
    res = [v - r.clean for r in joined.collect() for v in r.noisy if math.isfinite(r.clean)]
    n = len(res)
    mean = sum(res) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in res) / n)
    assert abs(mean) < 5 / math.sqrt(n)
    assert abs(sd - 1) < 5 / math.sqrt(n)
    assert sum(abs(x) > 3 for x in res) <= 0.005 * n
    def rows(df):
        return {(r.row_id, r.sensor_id, round(r.value, 12) if math.isfinite(r.value) else repr(r.value))
                for r in df.collect()}

    assert rows(meter_jobs.augment_with_noise(spark, sf001, seed=7)) == rows(a)


def test_repeated_rows_draw_independent_noise(spark, three_profiles):
    cells = spark.createDataFrame([(1, "use", 2.0), (1, "use", 2.0)], "row_id long, metric string, value double")
    vals = [r.value for r in meter.augment(cells, three_profiles.limit(1)).collect()]
    assert len(vals) == 2 and vals[0] != vals[1]
