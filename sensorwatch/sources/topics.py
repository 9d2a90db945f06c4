"""Topic records in and out: Kafka when its connector is present, files otherwise.

A topic record has the Kafka source's shape: ``key BINARY, value BINARY,
topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP``.  On files the
same rows are stored as Parquet, one folder per topic (``topic=<name>``), so a
topic filter prunes folders instead of reading them.

Writes are idempotent so a stopped job can be rerun: batch writes replace the
topics they write (dynamic partition overwrite); streaming writes go through
Spark's file sink, whose checkpointed commit log gives exactly-once output.
The Kafka branch only passes options through and is at-least-once, as the
Kafka sink is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from sensorwatch.sources.wire import encode_alerts, encode_readings

MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def _topic_filter(df: DataFrame, topics: Sequence[str] | str | None) -> DataFrame:
    if topics is None:
        return df
    names = [topics] if isinstance(topics, str) else list(topics)
    return df.where(F.col("topic").isin(*names))


def read_messages(spark: SparkSession, source: str, *, topics: Sequence[str] | str | None = "use",
                  streaming: bool = False, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Read topic records from the earliest offset.

    ``fmt="parquet"`` reads files in the message shape at ``source`` (a file or
    a folder); ``fmt="kafka"`` treats ``source`` as the bootstrap servers and
    subscribes to ``topics``.  ``topics=None`` reads every topic.  Nothing is
    parsed or dropped.
    """
    if fmt == "kafka":
        names = topics if isinstance(topics, str) else ",".join(topics or [])
        reader = spark.readStream if streaming else spark.read
        opts = {"kafka.bootstrap.servers": source, "subscribe": names,
                "startingOffsets": "earliest", **options}
        if not streaming:
            opts.setdefault("endingOffsets", "latest")
        df = reader.format("kafka").options(**opts).load()
        return df.select(*MESSAGE_COLUMNS)
    if streaming:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.options(**options).parquet(source)
    else:
        df = spark.read.options(**options).parquet(source)
    return _topic_filter(df.select(*MESSAGE_COLUMNS), topics)


def write_messages(df: DataFrame, target: str, *, fmt: str = "parquet", **options) -> None:
    """Write keyed messages (``topic``, ``key``, ``value`` and optional extra
    columns) in batch, one folder per topic.  Rerunning replaces what an earlier
    run wrote for the same topics, so no record lands twice."""
    if fmt == "kafka":
        (df.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target).options(**options).save())
        return
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy("topic").parquet(target)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def write_messages_stream(df: DataFrame, target: str, checkpoint: str, *, fmt: str = "parquet",
                          trigger: dict | None = None, query_name: str | None = None, **options):
    """Start a streaming write of keyed messages; returns the StreamingQuery.

    On files the sink is exactly-once across restarts from ``checkpoint``.
    """
    trig = trigger or {"processingTime": "1 second"}
    if fmt == "kafka":
        w = (df.select("topic", "key", "value").writeStream.format("kafka")
             .option("kafka.bootstrap.servers", target).options(**options))
    else:
        w = df.writeStream.format("parquet").option("path", target).partitionBy("topic")
    w = w.option("checkpointLocation", checkpoint).trigger(**trig)
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def read_written_messages(spark: SparkSession, target: str) -> DataFrame:
    """Read back what :func:`write_messages` wrote to a folder."""
    return spark.read.parquet(target)


def write_readings(readings: DataFrame, target: str, **kw) -> None:
    """Route readings to one topic per metric, keyed by sensor (the producer)."""
    msgs = encode_readings(readings).where(F.col("value").isNotNull())
    write_messages(msgs.select("topic", "key", "value", "reading_id"), target, **kw)


def write_alerts(alerts: DataFrame, target: str, topic: str = "outliers", **kw) -> None:
    """Write alert records to topic ``outliers``, keyed by the reading id."""
    write_messages(encode_alerts(alerts, topic), target, **kw)
