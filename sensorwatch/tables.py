"""Readers for the system's stored tables.

Each table is one Parquet dataset named after it inside a folder.  Readers
only select columns and fix types; filters and projections applied later are
pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("readings", "messages", "meter_wide", "meter_lines", "profiles", "sensor_state",
          "feed_readings", "consumer_positions", "alert_messages")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Days, hours and window boundaries of every job are UTC, so the session
    time zone is pinned to UTC here, where every job starts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings: reading_id, sensor_id, producer_id, metric, ts, value, seq."""
    return load(spark, folder, "readings")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records: key, value, topic, partition, offset, timestamp."""
    return load(spark, folder, "messages")


def meter_wide(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "meter_wide")


def meter_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "meter_lines")


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "profiles")


def sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "sensor_state")


def feed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of a feed with one very busy sensor: reading_no, sensor_id, metric, ts, value."""
    return load(spark, folder, "feed_readings")


def consumer_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Saved read positions: commit_id, consumer, topic, partition, last_offset, committed_at."""
    return load(spark, folder, "consumer_positions")


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of topic outliers, columns as in messages."""
    return load(spark, folder, "alert_messages")
