"""What the topic records say about delivery: rates, redeliveries, offsets, lag.

All of these are grouped aggregations (partial aggregation before the shuffle)
or the bucketed lag of :mod:`sensorwatch.plans.ordered`; none sends a whole
topic partition or a whole sensor to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.plans.ordered import DEFAULT_SPAN, ordered_previous


def throughput(df: DataFrame, ts: str = "timestamp", interval: str = "1 second",
               by: list[str] | None = None) -> DataFrame:
    """Records per aligned interval [t, t + interval) of ``ts``; empty intervals
    give no row.  ``by`` adds grouping columns (such as topic)."""
    keys = list(by or [])
    return (df.groupBy(*keys, F.window(F.col(ts), interval).alias("w"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select(*keys, F.col("w.start").alias("window_start"), "records"))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Records whose (topic, key bytes, payload bytes) were already stored at a
    lower (partition, offset); each is listed with that original position.

    The shuffle is on the exact bytes, so a group only holds one payload's
    copies, however hot its sensor is.
    """
    m = messages.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    w = Window.partitionBy("topic", "key", "value").orderBy("partition", "offset")
    first = F.first(F.struct("partition", "offset")).over(w)
    return (m.select("topic", "key", "value", "partition", "offset")
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("_first", first)
            .where(F.col("_rn") > 1)
            .select("topic", "partition", "offset",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset")))


def partition_ranges(messages: DataFrame) -> DataFrame:
    """Offset range, record count and time range of every topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def offset_gaps(messages: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Holes between consecutive stored offsets of each topic partition.

    A repeated offset has itself as its previous offset and is never a gap,
    so no deduplication pass is needed."""
    offs = messages.select("topic", "partition", "offset")
    prev = ordered_previous(offs, ["topic", "partition"], "offset", ["offset"], span=span)
    return (prev.where(F.col("offset") > F.col("prev_offset") + 1)
            .select("topic", "partition", F.col("prev_offset").alias("gap_after"),
                    F.col("offset").alias("next_offset"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))


def split_keys(messages: DataFrame) -> DataFrame:
    """Keys found in more than one partition of a topic, with those partitions."""
    return (messages.where(F.col("key").isNotNull())
            .groupBy("topic", "key").agg(F.array_sort(F.collect_set("partition")).alias("partitions"))
            .where(F.size("partitions") > 1)
            .select("topic", F.col("key").cast("string").alias("sensor_id"), "partitions"))


def producer_mismatch(decoded_valid: DataFrame) -> DataFrame:
    """Per topic and key: valid records, and those whose producer id is missing
    or differs from the key.  Only keys with a mismatch are returned."""
    bad = F.col("producer_id").isNull() | (F.lower("producer_id") != F.lower("sensor_id"))
    return (decoded_valid.groupBy("topic", "sensor_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(bad, 1)).alias("mismatched"))
            .where(F.col("mismatched") > 0))


def delivery_lag(decoded_valid: DataFrame) -> DataFrame:
    """Broker time minus producer time in milliseconds, for readings with a ts."""
    return (decoded_valid.where(F.col("ts").isNotNull())
            .withColumn("broker_ts", F.col("timestamp"))
            .withColumn("lag_ms", F.unix_millis("timestamp") - F.unix_millis("ts")))


def late_arrivals(decoded_valid: DataFrame, limit_ms: int = 3_600_000) -> DataFrame:
    """Readings that reached the broker more than ``limit_ms`` after their ts."""
    return (delivery_lag(decoded_valid)
            .where(F.unix_micros("timestamp") - F.unix_micros("ts") > limit_ms * 1000)
            .select("topic", "partition", "offset", "sensor_id", "ts", "broker_ts", "lag_ms"))


def decode_summary(decoded: DataFrame) -> DataFrame:
    """Per topic: records, invalid ones, those without payload, those without key."""
    return decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("invalid"),
        F.count(F.when(F.col("payload").isNull() | (F.length("payload") == 0), 1)).alias("no_payload"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_key"))


def consumer_lag(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each consumer has read every partition of its topics, and what waits.

    The latest saved position counts, also if it lies before earlier ones.  A
    partition without a position, or with a null one, is unread from its start.
    """
    latest = (positions.groupBy("consumer", "topic", "partition")
              .agg(F.max(F.struct("committed_at", "commit_id", "last_offset")).alias("saved"))
              .select("consumer", "topic", "partition", "saved.last_offset"))
    consumers = positions.select("consumer", "topic").distinct()
    partitions = messages.select("topic", "partition").distinct()
    places = consumers.join(partitions, "topic").join(latest, ["consumer", "topic", "partition"], "left")
    unread = F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))
    return (messages.select("topic", "partition", "offset", "timestamp").join(places, ["topic", "partition"])
            .groupBy("consumer", "topic", "partition")
            .agg(F.first("last_offset").alias("last_offset"), F.max("offset").alias("end_offset"),
                 F.count(F.when(unread, 1)).alias("unread"),
                 F.min(F.when(unread, F.col("timestamp"))).alias("oldest_unread")))
