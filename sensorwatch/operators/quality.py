"""Data-quality notices over readings: missing, incorrect, stuck, silent, late.

These are the notices that sit beside the statistical detector: they name
sensors and stretches of time whose readings cannot be trusted.  Per-key
ordered questions (previous reading, runs, earlier maxima) use the bucketed
plans, and the rest are grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.numbers import is_finite, is_infinite
from sensorwatch.plans.ordered import DEFAULT_SPAN, ordered_previous, ordered_prior_max
from sensorwatch.plans.sizing import join_small
from sensorwatch.plans.sessions import BUCKET_US, gaps_between_sessions, sessionize

KEY = ["sensor_id", "metric"]


def distinct_readings(readings: DataFrame, id_col: str = "reading_id") -> DataFrame:
    """One row per reading id (rows sharing an id are identical copies)."""
    return readings.dropDuplicates([id_col])


def invalid_values(readings: DataFrame) -> DataFrame:
    """Per key: readings, and those that are null, NaN, infinite or exactly 0."""
    v = F.col("value")
    return readings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(v.isNull(), 1)).alias("null_values"),
        F.count(F.when(F.isnan(v), 1)).alias("nan_values"),
        F.count(F.when(is_infinite(v), 1)).alias("inf_values"),
        F.count(F.when(v == 0.0, 1)).alias("zero_values"))


def out_of_order(readings: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Readings whose ts is below the largest ts of the key's earlier readings."""
    r = readings.where(F.col("ts").isNotNull())
    prior = ordered_prior_max(r, KEY, ["seq", "reading_id"], "ts", "prior_max_ts", span=span)
    return (prior.where(F.col("ts") < F.col("prior_max_ts"))
            .select("reading_id", *KEY, "seq", "ts", "prior_max_ts"))


def poisoned(readings: DataFrame) -> DataFrame:
    """Keys whose statistics turned undefined: the first NaN or infinite value
    after the key's first reading, and how many readings followed it.

    Only the key's first seq is needed per key (a grouped min); the candidate
    rows are the non-finite ones, a small subset.  The poisoned keys (one row
    each) are broadcast after a size check to count the readings after them,
    so the readings are never shuffled by key.
    """
    x = F.coalesce(F.col("value"), F.lit(0.0))
    first = readings.groupBy(*KEY).agg(F.min("seq").alias("_first_seq"))
    bad = readings.where(~is_finite(x)).select(*KEY, "seq")
    hit = (bad.join(first, on=KEY).where(F.col("seq") > F.col("_first_seq"))
           .groupBy(*KEY).agg(F.min("seq").alias("poisoned_seq")))
    after = (join_small(readings.select(*KEY, "seq"), hit, on=KEY)
             .groupBy(*KEY, "poisoned_seq")
             .agg(F.count(F.when(F.col("seq") > F.col("poisoned_seq"), 1)).alias("readings_after")))
    return after.select(*KEY, "poisoned_seq", "readings_after")


def stuck_runs(readings: DataFrame, min_length: int = 20, span: int = DEFAULT_SPAN) -> DataFrame:
    """Maximal runs of at least ``min_length`` consecutive equal values.

    A run starts where the value differs from the previous reading's (or
    either is null or NaN); each reading's run is the latest start at or
    before it, found as a bucketed running max, and runs are then counted by a
    grouped aggregation.
    """
    order = ["seq", "reading_id"]
    r = readings.select(*KEY, "seq", "reading_id", "value")
    prev = ordered_previous(r, KEY, order, ["value"], span=span)
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    same = usable & F.col("prev_value").isNotNull() & ~F.isnan("prev_value") & (F.col("value") == F.col("prev_value"))
    marked = prev.withColumn("_start", F.when(~same, F.col("seq")))
    runs = ordered_prior_max(marked, KEY, order, "_start", "_prior_start", span=span)
    runs = runs.withColumn("start_seq", F.coalesce("_start", "_prior_start"))
    out = (runs.where(usable).groupBy(*KEY, "start_seq")
           .agg(F.max("seq").alias("end_seq"), F.count(F.lit(1)).alias("run_length"),
                F.first("value").alias("value"))
           .where(F.col("run_length") >= min_length))
    return out.select(*KEY, "start_seq", "end_seq", "run_length", "value")


def silent(readings: DataFrame, quiet_ms: int = 6 * 3_600_000) -> DataFrame:
    """Keys whose last reading is more than ``quiet_ms`` before the newest one."""
    r = readings.where(F.col("ts").isNotNull())
    last = r.groupBy(*KEY).agg(F.max("ts").alias("last_ts"))
    newest = r.agg(F.max("ts").alias("_t"))  # one row
    return (last.crossJoin(F.broadcast(newest))
            .withColumn("silent_ms", F.unix_millis("_t") - F.unix_millis("last_ts"))
            .where(F.unix_micros("_t") - F.unix_micros("last_ts") > quiet_ms * 1000)
            .select(*KEY, "last_ts", "silent_ms"))


def gaps(readings: DataFrame, limit_ms: int = 3_600_000, bucket_us: int = BUCKET_US) -> DataFrame:
    """Gaps longer than ``limit_ms`` between consecutive distinct ts of a key.

    They are exactly the spaces between the key's sessions with that gap, and
    sessions are found bucket by bucket (see :mod:`sensorwatch.plans.sessions`).
    """
    s = sessionize(readings, KEY, "ts", limit_ms * 1000, bucket_us)
    g = gaps_between_sessions(s, KEY)
    return g.withColumn("gap_ms", F.unix_millis("gap_end") - F.unix_millis("gap_start"))


def sessions(readings: DataFrame, gap: str = "30 minutes", key: str = "sensor_id",
             gap_ms: int | None = None, bucket_us: int = BUCKET_US) -> DataFrame:
    """Sessions of activity per sensor: a gap longer than ``gap`` (30 minutes;
    or ``gap_ms``) starts a new one.  A gap of exactly that length stays in the
    session."""
    ms = gap_ms if gap_ms is not None else _duration_ms(gap)
    s = sessionize(readings, key, "ts", ms * 1000, bucket_us)
    return s.select(key, "session_start", "session_end", F.col("rows").alias("readings"))


def _duration_ms(text: str) -> int:
    """Milliseconds of a duration such as "30 minutes" or "1 hour"."""
    amount, unit = text.split()
    per = {"second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
    return int(float(amount) * per[unit.rstrip("s")])


def inventory(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per sensor: its metrics, reading count, activity span and profile flag."""
    per = readings.groupBy("sensor_id").agg(
        F.array_sort(F.collect_set("metric")).alias("metrics"),
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    prof = profiles.select("sensor_id").distinct().withColumn("_p", F.lit(True))
    return (per.join(prof, on="sensor_id", how="left")
            .withColumn("has_profile", F.coalesce("_p", F.lit(False))).drop("_p"))


def skewed(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Sensors holding at least ``share`` of all readings."""
    per = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"))
    total = readings.agg(F.count(F.lit(1)).alias("_n"))  # one row
    return (per.crossJoin(F.broadcast(total))
            .withColumn("share", F.col("readings") / F.col("_n"))
            .where(F.col("share") >= share).select("sensor_id", "readings", "share"))


# Upper limits per metric for the simple threshold notices.
METRIC_LIMITS = {"use": 10.0, "gen": 8.0, "grid": 8.0, "hvac": 15.0, "fridge": 2.0, "solar": 10.0,
                 "temperature": 45.0, "humidity": 100.0}


def above_limits(readings: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Readings strictly above their metric's limit (+Infinity included; NaN and
    null never).  The limits become one CASE expression, not a join."""
    lim = limits or METRIC_LIMITS
    expr = None
    for metric, value in lim.items():
        expr = (F.when(F.col("metric") == metric, F.lit(value)) if expr is None
                else expr.when(F.col("metric") == metric, F.lit(value)))
    v = F.col("value")
    return (readings.where(F.col("metric").isin(*lim))
            .withColumn("_limit", expr)
            .where(v.isNotNull() & ~F.isnan(v) & (v > F.col("_limit")))
            .drop("_limit"))


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per key and UTC day: counts, and min, max and mean of finite values."""
    r = readings.where(F.col("ts").isNotNull())
    fin = F.when(is_finite("value"), F.col("value"))
    return r.groupBy(*KEY, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(fin).alias("finite"),
        F.min(fin).alias("min_value"), F.max(fin).alias("max_value"), F.avg(fin).alias("mean_value"))


def hourly_metric_summary(readings: DataFrame) -> DataFrame:
    """Per metric and UTC hour: distinct sensors, readings, mean of finite values."""
    r = readings.where(F.col("ts").isNotNull())
    fin = F.when(is_finite("value"), F.col("value"))
    return r.groupBy("metric", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.countDistinct("sensor_id").alias("sensors"), F.count(F.lit(1)).alias("readings"),
        F.avg(fin).alias("mean_value"))
