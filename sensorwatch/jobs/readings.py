"""Jobs over the landed readings table and the saved detector state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import tables
from sensorwatch.operators import quality, sketches
from sensorwatch.operators.classify import classify_series
from sensorwatch.operators.state import latest_state, state_resets as find_state_resets
from sensorwatch.session import run_folder

READING_COLUMNS = ["reading_id", "sensor_id", "producer_id", "metric", "ts", "value", "seq"]


def _distinct(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_readings(tables.readings(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading id, written as the deduplicated table."""
    out = run_folder(spark, "dedupe_readings")
    _distinct(spark, folder).select(*READING_COLUMNS).write.mode("overwrite").parquet(f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


DEDUPE_READINGS_SQL = "SELECT DISTINCT * FROM readings"


def out_of_order_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stamped earlier than a previous reading of the same key."""
    return quality.out_of_order(_distinct(spark, folder))


OUT_OF_ORDER_READINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL),
p AS (
  SELECT *, max(ts) OVER (PARTITION BY sensor_id, metric ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM d
)
SELECT reading_id, sensor_id, metric, seq, ts, prior_max_ts FROM p WHERE ts < prior_max_ts
"""


def invalid_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: readings that are missing, NaN, infinite or zero."""
    return quality.invalid_values(_distinct(spark, folder))


INVALID_VALUE_REPORT_SQL = """
SELECT sensor_id, metric, count(*) AS readings,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan(value)) AS nan_values,
       count(*) FILTER (WHERE isinf(value)) AS inf_values,
       count(*) FILTER (WHERE value = 0.0) AS zero_values
FROM (SELECT DISTINCT * FROM readings) GROUP BY ALL
"""


def poisoned_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose detector state a NaN or infinite reading has ruined."""
    return quality.poisoned(_distinct(spark, folder))


POISONED_SENSORS_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
f AS (SELECT sensor_id, metric, min(seq) AS s0 FROM d GROUP BY ALL),
p AS (
  SELECT d.sensor_id, d.metric, min(d.seq) AS poisoned_seq FROM d JOIN f USING (sensor_id, metric)
  WHERE d.seq > f.s0 AND (isnan(coalesce(d.value, 0.0)) OR isinf(coalesce(d.value, 0.0))) GROUP BY ALL
)
SELECT p.sensor_id, p.metric, p.poisoned_seq, count(*) FILTER (WHERE d.seq > p.poisoned_seq) AS readings_after
FROM p JOIN d USING (sensor_id, metric) GROUP BY ALL
"""


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least 20 consecutive readings with exactly the same value."""
    return quality.stuck_runs(_distinct(spark, folder), 20)


STUCK_SENSORS_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
l AS (SELECT *, lag(value) OVER (PARTITION BY sensor_id, metric ORDER BY seq) AS pv FROM d),
s AS (
  SELECT *, CASE WHEN value IS NOT NULL AND NOT isnan(value) AND pv IS NOT NULL AND NOT isnan(pv)
                      AND value = pv THEN 0 ELSE 1 END AS brk FROM l
), g AS (
  SELECT *, sum(brk) OVER (PARTITION BY sensor_id, metric ORDER BY seq) AS grp FROM s
)
SELECT sensor_id, metric, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS run_length,
       any_value(value) AS value
FROM g WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY sensor_id, metric, grp HAVING count(*) >= 20
"""


def silent_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with no reading in the six hours before the newest reading."""
    return quality.silent(tables.readings(spark, folder))


SILENT_SENSORS_SQL = """
WITH r AS (SELECT * FROM readings WHERE ts IS NOT NULL),
t AS (SELECT max(ts) AS t FROM r),
k AS (SELECT sensor_id, metric, max(ts) AS last_ts FROM r GROUP BY ALL)
SELECT sensor_id, metric, last_ts, epoch_ms(t) - epoch_ms(last_ts) AS silent_ms
FROM k, t WHERE epoch_ms(t) - epoch_ms(last_ts) > 6 * 3600000
"""


def missing_data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of over an hour between consecutive readings of a key."""
    return quality.gaps(tables.readings(spark, folder), 3_600_000)


MISSING_DATA_GAPS_SQL = """
WITH p AS (SELECT DISTINCT sensor_id, metric, ts FROM readings WHERE ts IS NOT NULL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY sensor_id, metric ORDER BY ts) AS prev FROM p)
SELECT sensor_id, metric, prev AS gap_start, ts AS gap_end, epoch_ms(ts) - epoch_ms(prev) AS gap_ms
FROM l WHERE epoch_ms(ts) - epoch_ms(prev) > 3600000
"""


def sensor_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of activity per sensor, split by 30 minutes of silence."""
    return quality.sessions(_distinct(spark, folder), "30 minutes")


SENSOR_ACTIVITY_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS sid FROM l)
SELECT sensor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings
FROM s GROUP BY sensor_id, sid
"""


def sensor_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors seen, with metrics, counts, activity span and profile flag."""
    return quality.inventory(_distinct(spark, folder), tables.profiles(spark, folder))


SENSOR_INVENTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings)
SELECT sensor_id, list_sort(list_distinct(list(metric))) AS metrics, count(*) AS readings,
       min(ts) AS first_ts, max(ts) AS last_ts,
       sensor_id IN (SELECT sensor_id FROM profiles) AS has_profile
FROM d GROUP BY sensor_id
"""


def skewed_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors carrying at least 1% of all distinct readings."""
    return quality.skewed(_distinct(spark, folder), 0.01)


SKEWED_SENSORS_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
k AS (SELECT sensor_id, count(*) AS readings FROM d GROUP BY ALL)
SELECT sensor_id, readings, readings / (SELECT count(*) FROM d) AS share FROM k
WHERE readings >= 0.01 * (SELECT count(*) FROM d)
"""


def fixed_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above the fixed limit of their metric."""
    return (quality.above_limits(_distinct(spark, folder))
            .select("reading_id", "sensor_id", "metric", "seq", "ts", "value"))


FIXED_THRESHOLD_ALERTS_SQL = """
WITH lim(metric, lim) AS (VALUES ('use', 10.0), ('gen', 8.0), ('grid', 8.0), ('hvac', 15.0),
  ('fridge', 2.0), ('solar', 10.0), ('temperature', 45.0), ('humidity', 100.0))
SELECT reading_id, sensor_id, metric, seq, ts, value
FROM (SELECT DISTINCT * FROM readings) JOIN lim USING (metric)
WHERE value IS NOT NULL AND NOT isnan(value) AND value > lim
"""


def sensor_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts, extremes and mean of finite values per key."""
    return quality.daily_summary(_distinct(spark, folder))


SENSOR_DAILY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL),
f AS (SELECT *, CASE WHEN NOT isnan(value) AND NOT isinf(value) THEN value END AS fv FROM d)
SELECT sensor_id, metric, CAST(ts AS DATE) AS day, count(*) AS readings, count(fv) AS finite,
       min(fv) AS min_value, max(fv) AS max_value, avg(fv) AS mean_value
FROM f GROUP BY ALL
"""


def metric_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric and hour: distinct sensors, readings and mean finite value."""
    return quality.hourly_metric_summary(_distinct(spark, folder))


METRIC_HOURLY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL)
SELECT metric, date_trunc('hour', ts) AS hour, count(DISTINCT sensor_id) AS sensors,
       count(*) AS readings,
       avg(CASE WHEN NOT isnan(value) AND NOT isinf(value) THEN value END) AS mean_value
FROM d GROUP BY ALL
"""


def approx_value_quantiles_per_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of finite values per metric."""
    return sketches.finite_value_quantiles(_distinct(spark, folder))


def latest_sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    """The saved state a restart would load, per sensor and metric."""
    return latest_state(tables.sensor_state(spark, folder)).select(
        "sensor_id", "metric", "snapshot_id", "n", "mean", "m2", "saved_at")


LATEST_SENSOR_STATE_SQL = """
SELECT sensor_id, metric, snapshot_id, n, mean, m2, saved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, metric ORDER BY saved_at DESC, snapshot_id DESC) AS rn
  FROM sensor_state) WHERE rn = 1
"""


def state_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Saved states whose count fell from the previous snapshot."""
    return find_state_resets(tables.sensor_state(spark, folder))


STATE_RESETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_state),
l AS (SELECT *, lag(n) OVER (PARTITION BY sensor_id, metric ORDER BY saved_at, snapshot_id) AS previous_n FROM d)
SELECT sensor_id, metric, snapshot_id, saved_at, n, previous_n FROM l WHERE n < previous_n
"""


def classify_metric_from_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The metric that each sensor's values look like, to find sensors that send to the wrong topic."""
    return classify_series(tables.readings(spark, folder).select("reading_id", "sensor_id", "metric", "value"))
