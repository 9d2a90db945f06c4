"""Detector jobs over the landed readings table and the stored topic records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch import tables
from sensorwatch.operators.detect import filter_outliers as keep_flagged
from sensorwatch.operators.detect import score, sensor_stats, to_alerts
from sensorwatch.operators.state import latest_state
from sensorwatch.session import run_folder
from sensorwatch.sources.topics import write_messages
from sensorwatch.sources.wire import decode_readings, encode_alerts as encode_alert_messages
from sensorwatch.sources.wire import quarantine, readings_from_messages

SCORED_COLUMNS = ["reading_id", "sensor_id", "metric", "seq", "value", "stdev_ratio", "is_outlier",
                  "n_before"]


def scored_readings(spark: SparkSession, folder: str, beside: Sequence[str] = ("producer_id", "ts"), **options) -> DataFrame:
    """Every distinct reading scored by the detector (default rule), with the columns ``beside`` it.

    Columns that the caller would drop afterwards had better not be asked for: they are shuffled.
    """
    r = tables.readings(spark, folder).select("reading_id", "sensor_id", "metric", "value", "seq", *beside)
    return score(r, distinct="reading_id", **options)


def expanding_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reading scored against its sensor and metric's history."""
    return scored_readings(spark, folder, beside=()).select(*SCORED_COLUMNS)


# DuckDB statement of expanding_zscore over the view ``readings``.  A history
# whose values are all equal has that value as its exact mean.
EXPANDING_ZSCORE_SQL = """
WITH d AS (
  SELECT DISTINCT ON (reading_id) reading_id, sensor_id, metric, seq, coalesce(value, 0.0) AS x
  FROM readings
), n AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, metric ORDER BY seq) AS rn FROM d
), e AS (
  SELECT *, CASE WHEN rn = 1 THEN 0.0 ELSE x END AS v,
         CASE WHEN rn > 1 AND (isnan(x) OR isinf(x)) THEN 1 ELSE 0 END AS bad1 FROM n
), h AS (
  SELECT *, count(*) OVER w AS n_before, coalesce(sum(bad1) OVER w, 0) AS bad,
         CASE WHEN min(v) OVER w = max(v) OVER w THEN min(v) OVER w ELSE avg(v) OVER w END AS mu,
         CASE WHEN min(v) OVER w = max(v) OVER w THEN 0.0 ELSE var_pop(v) OVER w END AS var
  FROM e
  WINDOW w AS (PARTITION BY sensor_id, metric ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), s AS (
  SELECT reading_id, sensor_id, metric, seq, x AS value,
         CASE WHEN rn = 1 THEN 0.0
              WHEN isnan(x) OR bad > 0 THEN NULL
              WHEN isinf(x) THEN 'Infinity'::DOUBLE
              WHEN sqrt(var) = 0 AND x = mu THEN NULL
              WHEN sqrt(var) = 0 THEN 'Infinity'::DOUBLE
              ELSE abs(x - mu) / sqrt(var) END AS stdev_ratio,
         n_before
  FROM h
)
SELECT reading_id, sensor_id, metric, seq, value, stdev_ratio,
       coalesce(stdev_ratio >= 4, false) AS is_outlier, n_before
FROM s
"""


def expanding_zscore_conventional(spark: SparkSession, folder: str) -> DataFrame:
    """Textbook expanding z-score: first value kept, flags after 10 earlier readings."""
    return (scored_readings(spark, folder, beside=(), init="first", min_history=10)
            .select("reading_id", "sensor_id", "metric", "seq", "stdev_ratio", "is_outlier",
                    "n_before"))


EXPANDING_ZSCORE_CONVENTIONAL_SQL = """
WITH d AS (
  SELECT DISTINCT ON (reading_id) reading_id, sensor_id, metric, seq, coalesce(value, 0.0) AS x
  FROM readings
), h AS (
  SELECT *, count(*) OVER w AS n_before,
         coalesce(sum(CASE WHEN isnan(x) OR isinf(x) THEN 1 ELSE 0 END) OVER w, 0) AS bad,
         CASE WHEN min(x) OVER w = max(x) OVER w THEN min(x) OVER w ELSE avg(x) OVER w END AS mu,
         CASE WHEN min(x) OVER w = max(x) OVER w THEN 0.0 ELSE var_pop(x) OVER w END AS var
  FROM d
  WINDOW w AS (PARTITION BY sensor_id, metric ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), s AS (
  SELECT reading_id, sensor_id, metric, seq, n_before,
         CASE WHEN n_before = 0 THEN NULL
              WHEN isnan(x) OR bad > 0 THEN NULL
              WHEN isinf(x) THEN 'Infinity'::DOUBLE
              WHEN sqrt(var) = 0 AND x = mu THEN NULL
              WHEN sqrt(var) = 0 THEN 'Infinity'::DOUBLE
              ELSE abs(x - mu) / sqrt(var) END AS stdev_ratio
  FROM h
)
SELECT reading_id, sensor_id, metric, seq, stdev_ratio,
       n_before >= 10 AND coalesce(stdev_ratio >= 4, false) AS is_outlier, n_before
FROM s
"""


def filter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct readings the detector flags."""
    return (keep_flagged(scored_readings(spark, folder, beside=()))
            .select("reading_id", "sensor_id", "metric", "seq", "value", "stdev_ratio"))


FILTER_OUTLIERS_SQL = f"""
SELECT reading_id, sensor_id, metric, seq, value, stdev_ratio
FROM ({EXPANDING_ZSCORE_SQL}) z WHERE is_outlier
"""


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return to_alerts(keep_flagged(scored_readings(spark, folder)))


def project_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged readings as alert records with the original reading nested."""
    return _alerts(spark, folder)


def encode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records as JSON messages for topic outliers, keyed by reading id."""
    return encode_alert_messages(_alerts(spark, folder))


def sensor_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Final detector state per sensor and metric: n, mean, m2."""
    r = tables.readings(spark, folder).select("reading_id", "sensor_id", "metric", "value", "seq")
    return sensor_stats(r, distinct="reading_id")


SENSOR_MOMENTS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (reading_id) sensor_id, metric, seq, coalesce(value, 0.0) AS x FROM readings
), e AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY sensor_id, metric ORDER BY seq) = 1
                 THEN 0.0 ELSE x END AS v FROM d
)
SELECT sensor_id, metric, count(*) AS n,
       CASE WHEN bool_or(isnan(v) OR isinf(v)) THEN NULL ELSE avg(v) END AS mean,
       CASE WHEN bool_or(isnan(v) OR isinf(v)) THEN NULL ELSE var_pop(v) * count(*) END AS m2
FROM e GROUP BY sensor_id, metric
"""


def score_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Batch detector: writes the scored table and the alert table; returns the alerts."""
    out = run_folder(spark, "score_readings_table")
    scored = scored_readings(spark, folder)
    scored.write.mode("overwrite").partitionBy("metric").parquet(f"{out}/scored")
    back = spark.read.schema(scored.schema).parquet(f"{out}/scored")
    alerts = keep_flagged(back).select("reading_id", "sensor_id", "metric", "seq", "ts", "value",
                                       "stdev_ratio")
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def _latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return latest_state(tables.sensor_state(spark, folder)).select("sensor_id", "metric", "n", "mean", "m2")


def resume_scoring_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Continue each key from its latest saved state; write the new final state."""
    out = run_folder(spark, "resume_scoring_from_state")
    state = _latest_state(spark, folder)
    r = tables.readings(spark, folder).select("reading_id", "sensor_id", "metric", "value", "seq")
    scored = score(r, distinct="reading_id", state=state)
    sensor_stats(r, distinct="reading_id", state=state).write.mode("overwrite").parquet(f"{out}/state")
    return scored.select("reading_id", "sensor_id", "metric", "seq", "stdev_ratio", "is_outlier")


def merge_sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert saved state with new readings: one current state row per key."""
    out = run_folder(spark, "merge_sensor_state")
    state = _latest_state(spark, folder)
    r = tables.readings(spark, folder).select("reading_id", "sensor_id", "metric", "value", "seq")
    sensor_stats(r, distinct="reading_id", state=state).write.mode("overwrite").parquet(f"{out}/state")
    return spark.read.parquet(f"{out}/state")


def alert_counts_by_sensor_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alert digest per sensor and metric."""
    flagged = keep_flagged(scored_readings(spark, folder, beside=["ts"]))
    return (flagged.groupBy("sensor_id", "metric", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts")))


ALERT_COUNTS_BY_SENSOR_DAY_SQL = f"""
SELECT z.sensor_id, z.metric, CAST(r.ts AS DATE) AS day, count(*) AS alerts
FROM ({EXPANDING_ZSCORE_SQL}) z
JOIN (SELECT DISTINCT ON (reading_id) reading_id, ts FROM readings) r USING (reading_id)
WHERE z.is_outlier GROUP BY ALL
"""


def top_alerting_sensors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k keys with the most alerts (ties by sensor id, then metric)."""
    per_key = (scored_readings(spark, folder, beside=()).groupBy("sensor_id", "metric")
               .agg(F.count(F.when(F.col("is_outlier"), 1)).alias("alerts"),
                    F.count(F.lit(1)).alias("readings")))
    order = [F.col("alerts").desc(), F.col("sensor_id").asc(), F.col("metric").asc()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "sensor_id", "metric", "alerts", "readings")


TOP_ALERTING_SENSORS_SQL = f"""
WITH k AS (
  SELECT sensor_id, metric, count(*) FILTER (WHERE is_outlier) AS alerts, count(*) AS readings
  FROM ({EXPANDING_ZSCORE_SQL}) z GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, sensor_id, metric) AS INTEGER) AS rank,
       sensor_id, metric, alerts, readings
FROM k ORDER BY alerts DESC, sensor_id, metric LIMIT 20
"""


def decoded_topic_readings(spark: SparkSession, folder: str, topics="use") -> DataFrame:
    """Decoded records of the given topics; invalid ones carry an error."""
    msgs = tables.messages(spark, folder)
    if topics is not None:
        names = [topics] if isinstance(topics, str) else list(topics)
        msgs = msgs.where(F.col("topic").isin(*names))
    return decode_readings(msgs)


def outlier_alert_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The detector application over stored records of topic use.

    Undecodable records are set aside with their reason; valid ones are scored
    per message key in offset order; alert messages keyed by reading id are
    written to topic outliers.  Returns the flagged records.
    """
    out = run_folder(spark, "outlier_alert_batch")
    decoded = decoded_topic_readings(spark, folder, "use")
    quarantine(decoded).write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = readings_from_messages(decoded)
    flagged = keep_flagged(score(valid, key="sensor_id", order=["offset", "partition"]))
    alerts = flagged.select("partition", "offset", "reading_id", "sensor_id", "producer_id", "ts",
                            "value", "stdev_ratio")
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    written = spark.read.parquet(f"{out}/alerts")
    write_messages(encode_alert_messages(to_alerts(written)), f"{out}/topics")
    return written


def recover_detector_from_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Restart a detector that lost its state, from the read positions of its consumer.

    Records that were already read rebuild each sensor's history; only alerts of
    unread records are sent.  Writes the alert messages, the new positions, the
    sensors' state and the undecodable records.  Returns the alerts sent.
    """
    out = run_folder(spark, "recover_detector_from_positions")
    saved = (tables.consumer_positions(spark, folder).where("consumer = 'detector' AND topic = 'use'")
             .groupBy("partition")
             .agg(F.max_by("last_offset", F.struct("committed_at", "commit_id")).alias("position")))
    decoded = decoded_topic_readings(spark, folder, "use")
    quarantine(decoded).write.parquet(f"{out}/quarantine")
    valid, order = readings_from_messages(decoded), ["offset", "partition"]
    flagged = keep_flagged(score(valid, key="sensor_id", order=order))
    alerts = (flagged.join(saved, "partition", "left").where("position IS NULL OR offset > position")
              .select("partition", "offset", "reading_id", "sensor_id", "producer_id", "ts", "value", "stdev_ratio"))
    alerts.write.parquet(f"{out}/alerts")
    written = spark.read.schema(alerts.schema).parquet(f"{out}/alerts")
    write_messages(encode_alert_messages(to_alerts(written)), f"{out}/topics")
    sensor_stats(valid, key="sensor_id", order=order).write.parquet(f"{out}/state")
    # Last, so that a run that stops before this point is repeated in full.
    (tables.messages(spark, folder).where("topic = 'use'").groupBy("partition").agg(F.max("offset").alias("newest"))
     .join(saved, "partition", "full")
     # A number of its own for each partition: rows with one commit_id count as copies.
     .select((F.unix_micros(F.current_timestamp()) * 4096 + F.col("partition")).alias("commit_id"), F.lit("detector").alias("consumer"),
             F.lit("use").alias("topic"), "partition", F.greatest("newest", "position").alias("last_offset"),
             F.current_timestamp().alias("committed_at")).write.parquet(f"{out}/consumer_positions.parquet"))
    return written


def score_all_topics_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Detector over every topic, keyed by (topic, sensor) so metrics never mix."""
    valid = readings_from_messages(decoded_topic_readings(spark, folder, None))
    scored = score(valid, key=["topic", "sensor_id"], order=["offset", "partition"])
    return scored.select("topic", "partition", "offset", "sensor_id", "stdev_ratio", "is_outlier")


def hot_key_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score a feed in which one sensor sends a third of all readings."""
    feed = tables.feed_readings(spark, folder).select("reading_no", "sensor_id", "metric", "value")
    return score(feed, order="reading_no", distinct="reading_no").select(
        "reading_no", "sensor_id", "metric", "stdev_ratio", "is_outlier", "n_before")
