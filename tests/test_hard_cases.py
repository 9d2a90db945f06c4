"""Cases with known answers: damaged payloads, tables of several files, odd cells and times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions.time import from_epoch_seconds_text
from sensorwatch.operators.csv_lines import bad_cells, split_cells
from sensorwatch.operators.deliveries import consumer_lag
from sensorwatch.sources.wire import decode_readings

KEY = "00000000-0000-0000-0000-000000000001"  # made up for these tests


@pytest.mark.parametrize(("key", "payload", "valid"), [
    (KEY, '{"value":1}', True),
    (KEY, ' {"value":1} ', True),
    (KEY, '{"value":1}{"value":2}', False),
    (KEY, '{"value":1},{"value":2}', False),
    (KEY, '{"value":1} trailing', False),
    (KEY, '{"value":"1\\n"}', False),
    (KEY + "\n", '{"value":1}', False),
    (KEY, f'{{"id":"{KEY}\\n"}}', False),
    (KEY, '{"timestamp":1772409600000000000}', True),  # nanoseconds: no timestamp can hold it
])
def test_payload_is_one_object(spark, key, payload, valid):
    rows = spark.createDataFrame([(key.encode(), payload.encode())], "key binary, value binary")
    row = decode_readings(rows).first()
    assert (row.error is None) == valid
    assert row.ts is None


def test_csv_cells_keep_control_characters(spark):
    line = 'a\x1fb,"c\x1e,""d",\x1d2,'
    row = spark.createDataFrame([(line,)], "line string").select(split_cells(F.col("line")).alias("x")).first()
    assert row.x == ["a\x1fb", 'c\x1e,"d', "\x1d2", None]


def test_header_only_file_is_reported(spark):
    lines = spark.createDataFrame([("a.csv", 1, "time,site,use")], "file_name string, line_no long, line string")
    assert [tuple(r) for r in bad_cells(lines).collect()] == [("a.csv", "use", 0, 0, 0, 0)]


def test_long_epoch_seconds(spark):
    texts = ["0001772409600", "1772409600000", "99999999999999999999", "12\n3", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.unix_seconds(from_epoch_seconds_text("t")).alias("s")).collect()
    assert [r.s for r in rows] == [1772409600, 1772409600000, None, None, None]


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    """The smallest tables, each in three files in random order."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("readings", "messages"):
        (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").orderBy(F.rand(3)).repartition(3)
         .write.parquet(f"{folder}/{name}.parquet"))
    return folder


def test_consumer_lag(spark):
    now = dt.datetime(2026, 3, 2)
    later = now + dt.timedelta(hours=1)
    positions = spark.createDataFrame(
        [(1, "a", "use", 0, 9, now), (2, "a", "use", 0, 4, later), (3, "b", "use", 0, None, now)],
        "commit_id long, consumer string, topic string, partition int, last_offset long, committed_at timestamp")
    messages = spark.createDataFrame([("use", p, o, now) for p, o in ((0, 3), (0, 5), (0, 8), (1, 1))],
                                     "topic string, partition int, offset long, timestamp timestamp")
    found = {tuple(r)[:6] for r in consumer_lag(positions, messages).collect()}
    assert found == {("a", "use", 0, 4, 8, 2), ("a", "use", 1, None, 1, 1),
                     ("b", "use", 0, None, 8, 3), ("b", "use", 1, None, 1, 1)}
