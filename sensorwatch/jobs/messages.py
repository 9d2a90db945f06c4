"""Jobs over the stored topic records: decoding, quarantine, delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import tables
from sensorwatch.operators import deliveries, sketches
from sensorwatch.session import run_folder
from sensorwatch.sources.topics import read_messages, write_messages
from sensorwatch.sources.wire import decode_alerts, decode_readings, encode_readings as encode_reading_messages
from sensorwatch.sources.wire import quarantine, readings_from_messages

DECODED_COLUMNS = ["topic", "partition", "offset", "sensor_id", "reading_id", "producer_id", "ts",
                   "value"]


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode_readings(tables.messages(spark, folder))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return readings_from_messages(_decoded(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record decoded, with ``error`` set on the ones the format rejects."""
    return _decoded(spark, folder).select(*DECODED_COLUMNS, "error")


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable records kept as stored with their reason; written as a table."""
    out = run_folder(spark, "quarantine_bad_messages")
    quarantine(_decoded(spark, folder)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(
        "topic", "partition", "offset", "key", "value", "reason")


def decode_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records, undecodable ones, those without payload or key."""
    return deliveries.decode_summary(_decoded(spark, folder))


def encode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings as keyed JSON messages on their metric's topic."""
    r = tables.readings(spark, folder).dropDuplicates(["reading_id"])
    return encode_reading_messages(r)


def read_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic use from the earliest offset, records unchanged."""
    return read_messages(spark, tables.table_path(folder, "messages"), topics="use")


READ_TOPIC_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM messages WHERE topic = 'use'
"""


def route_readings_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Write distinct readings to one folder per metric topic, keyed by sensor;
    return what was written.  A rerun replaces the same topic folders."""
    out = run_folder(spark, "route_readings_to_topics")
    r = tables.readings(spark, folder).dropDuplicates(["reading_id"])
    msgs = encode_reading_messages(r).where(F.col("value").isNotNull())
    write_messages(msgs.select("topic", "key", "value"), f"{out}/topics")
    return spark.read.schema("key binary, value binary, topic string").parquet(f"{out}/topics").select("topic", "key", "value")


def land_messages_as_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Land all topics as a readings table partitioned by metric, with a
    quarantine table of invalid records.  Reruns overwrite by metric."""
    out = run_folder(spark, "land_messages_as_readings")
    decoded = _decoded(spark, folder)
    quarantine(decoded).write.mode("overwrite").parquet(f"{out}/quarantine")
    landed = readings_from_messages(decoded).select(
        "reading_id", "sensor_id", "producer_id", F.col("topic").alias("metric"), "ts", "value",
        "partition", "offset")
    write_partitioned(landed, f"{out}/readings", "metric")
    return spark.read.schema(landed.schema).parquet(f"{out}/readings").select(
        "reading_id", "sensor_id", "producer_id", "metric", "ts", "value", "partition", "offset")


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds."""
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def throughput_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Records per second of broker time, all topics."""
    return deliveries.throughput(tables.messages(spark, folder), "timestamp", "1 second")


THROUGHPUT_PER_SECOND_SQL = """
SELECT date_trunc('second', "timestamp") AS window_start, count(*) AS records
FROM messages GROUP BY 1
"""


def throughput_per_topic_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic and minute of broker time."""
    t = deliveries.throughput(tables.messages(spark, folder), "timestamp", "1 minute", by=["topic"])
    return t.select("topic", F.col("window_start").alias("minute"), "records")


THROUGHPUT_PER_TOPIC_MINUTE_SQL = """
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS records
FROM messages GROUP BY 1, 2
"""


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered records and the position of their original."""
    return deliveries.redeliveries(tables.messages(spark, folder))


DUPLICATE_DELIVERIES_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset",
         first_value("partition") OVER w AS first_partition, first_value("offset") OVER w AS first_offset,
         row_number() OVER w AS rn
  FROM messages WHERE key IS NOT NULL AND value IS NOT NULL
  WINDOW w AS (PARTITION BY topic, key, value ORDER BY "partition", "offset")
)
SELECT topic, "partition", "offset", first_partition, first_offset FROM m WHERE rn > 1
"""


def key_producer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and key, readings whose producer id is missing or differs."""
    return deliveries.producer_mismatch(_valid(spark, folder))


def keys_split_across_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor keys stored in more than one partition of a topic."""
    return deliveries.split_keys(tables.messages(spark, folder))


KEYS_SPLIT_ACROSS_PARTITIONS_SQL = """
SELECT topic, CAST(key AS VARCHAR) AS sensor_id, list_sort(list_distinct(list("partition"))) AS partitions
FROM messages WHERE key IS NOT NULL GROUP BY topic, key HAVING count(DISTINCT "partition") > 1
"""


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset and time range of each topic partition."""
    return deliveries.partition_ranges(tables.messages(spark, folder))


PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS records, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM messages GROUP BY 1, 2
"""


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offsets between consecutive stored offsets of each partition."""
    return deliveries.offset_gaps(tables.messages(spark, folder))


OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT topic, "partition", "offset" FROM messages
), p AS (
  SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o
)
SELECT topic, "partition", prev AS gap_after, "offset" AS next_offset, "offset" - prev - 1 AS missing
FROM p WHERE "offset" > prev + 1
"""


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings that reached the broker over an hour after their ts."""
    return deliveries.late_arrivals(_valid(spark, folder), 3_600_000)


def delivery_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of delivery lag per topic."""
    lag = deliveries.delivery_lag(_valid(spark, folder))
    q = sketches.quantiles(lag, ["topic"], "lag_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return q.select("topic", "records", *[F.col(c).cast("long").alias(c) for c in ("p50", "p95", "p99")])


def approx_distinct_sensors_per_topic_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct keys per topic and hour of broker time."""
    m = tables.messages(spark, folder).where(F.col("key").isNotNull())
    return sketches.distinct_per_bucket(
        m, ["topic", F.date_trunc("hour", "timestamp").alias("hour")], "key")


def heavy_hitter_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carrying at least 1% of their topic's records."""
    m = tables.messages(spark, folder).where(F.col("key").isNotNull())
    hh = sketches.heavy_keys(m, "topic", "key", 0.01)
    return hh.select("topic", F.col("key").cast("string").alias("sensor_id"), "records")


CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (consumer, topic, partition) consumer, topic, partition, last_offset
  FROM consumer_positions ORDER BY consumer, topic, partition, committed_at DESC, commit_id DESC
)
SELECT c.consumer, m.topic, m.partition, any_value(l.last_offset) AS last_offset, max(m."offset") AS end_offset,
       count(*) FILTER (WHERE l.last_offset IS NULL OR m."offset" > l.last_offset) AS unread,
       min(m."timestamp") FILTER (WHERE l.last_offset IS NULL OR m."offset" > l.last_offset) AS oldest_unread
FROM (SELECT DISTINCT consumer, topic FROM consumer_positions) c
JOIN messages m ON m.topic = c.topic
LEFT JOIN latest l ON l.consumer = c.consumer AND l.topic = m.topic AND l.partition = m.partition
GROUP BY ALL
"""


def land_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts read back from topic outliers, each once; bad records go to quarantine.

    Of an alert that was sent again, the record with the lowest offset counts.
    """
    out = run_folder(spark, "land_alert_messages")
    decoded = decode_alerts(tables.alert_messages(spark, folder))
    (decoded.where("error IS NOT NULL")
     .select("key", "value", "topic", "partition", "offset", "timestamp", F.col("error").alias("reason"))
     .write.parquet(f"{out}/quarantine"))
    first = F.min(F.struct("offset", "partition", "producer_id", "ts", F.col("reading_value").alias("value"), "stdev_ratio"))
    alerts = (decoded.where("error IS NULL").groupBy("alert_id")
              .agg(first.alias("a"), F.count(F.lit(1)).alias("deliveries"))
              .select("alert_id", "a.producer_id", "a.ts", "a.value", "a.stdev_ratio", "a.partition", "a.offset",
                      "deliveries"))
    alerts.write.parquet(f"{out}/alerts")
    return spark.read.schema(alerts.schema).parquet(f"{out}/alerts")


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Read position, end, unread records and the oldest of them, per consumer and topic partition."""
    return deliveries.consumer_lag(tables.consumer_positions(spark, folder), tables.messages(spark, folder))
