"""Tell from a sensor's values which metric it measures.

Every series, the readings of one sensor and metric, becomes a histogram of its values on a
logarithmic scale.  A metric's model is the sum of its series' histograms, each with the same weight however long the
series is.  A series is given the metric under which its histogram is likeliest (naive Bayes).

Histograms add up, so the model for a sensor is that of all sensors minus its own part: no sensor is judged by
its own readings, and all are judged in one pass.  Shares and scores are kept as whole numbers; so the difference is
exact, and the order of additions changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.numbers import is_finite
from sensorwatch.operators.quality import KEY, distinct_readings

# Bins a unit of ln(1 + 10 |value|), and those a metric's values are expected to lie in.
BINS = 8
SPREAD = 121
# Weight of each of these bins before anything was seen there, in series.
UNSEEN = 0.05
_UNIT = 1_000_000


def histograms(readings: DataFrame) -> DataFrame:
    """Per sensor, metric and bin: the share of the series' readings, in millionths, and their total ``readings``."""
    value = F.col("value")
    place = F.round(F.signum(value) * F.log1p(F.abs(value) * 10) * BINS).cast("int").alias("bin")
    counts = distinct_readings(readings.where(is_finite("value"))).groupBy(*KEY, place).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.withColumn("readings", F.sum("_n").over(Window.partitionBy(*KEY)))  # one row a bin
            .withColumn("share", F.round(F.col("_n") * _UNIT / F.col("readings")).cast("long")).drop("_n"))


def classify_series(readings: DataFrame) -> DataFrame:
    """One row per series: sensor_id, metric, readings and ``predicted``, null if no other sensor has readings."""
    bins = histograms(readings)
    series = bins.select(*KEY, "readings").distinct()
    sizes = series.groupBy(F.col("metric").alias("_m")).agg(F.count(F.lit(1)).alias("_size"))  # one row a metric
    totals = bins.groupBy(F.col("metric").alias("_m"), "bin").agg(F.sum("share").alias("_total"))
    own = bins.select("sensor_id", F.col("metric").alias("_m"), "bin", F.col("share").alias("_own"))
    has = series.select("sensor_id", F.col("metric").alias("_m"), F.lit(1).alias("_has"))

    others = F.col("_size") - F.coalesce("_has", F.lit(0))
    seen = (F.coalesce("_total", F.lit(0)) - F.coalesce("_own", F.lit(0))) / _UNIT
    log_share = F.ln((seen + UNSEEN) / (F.col("_others") + UNSEEN * SPREAD))
    judged = (bins.crossJoin(F.broadcast(sizes)).join(has, ["sensor_id", "_m"], "left")
              .withColumn("_others", others).where("_others > 0")
              .join(totals, ["_m", "bin"], "left").join(own, ["sensor_id", "_m", "bin"], "left")
              .groupBy(*KEY, "_m", "_others").agg(F.sum(F.round(F.col("share") * log_share).cast("long")).alias("_evidence")))
    score = F.col("_evidence") + F.round(F.ln("_others") * _UNIT).cast("long")
    best = judged.groupBy(*KEY).agg(F.max_by("_m", F.struct(score, "_m")).alias("predicted"))
    return series.join(best, KEY, "left").select(*KEY, "readings", "predicted")
