"""Approximate answers with stated error: quantiles, distinct counts, heavy keys.

Quantiles use Spark's mergeable Greenwald-Khanna summaries
(``percentile_approx``) and distinct counts HyperLogLog++
(``approx_count_distinct``); both aggregate partially on the map side, so their
shuffle is one small sketch per group and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.numbers import is_finite

# percentile_approx accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of HyperLogLog++.
DISTINCT_RSD = 0.01


def quantiles(df: DataFrame, by: list[str], col: str, probs: dict[str, float],
              accuracy: int = QUANTILE_ACCURACY, count_name: str = "records") -> DataFrame:
    """Exact count and approximate quantiles of ``col`` per group."""
    q = F.percentile_approx(col, list(probs.values()), accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return out.select(*by, count_name,
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def finite_value_quantiles(readings: DataFrame, by: str = "metric") -> DataFrame:
    """1st, 50th and 99th percentiles of the finite values per metric."""
    fin = readings.where(is_finite("value"))
    return quantiles(fin, [by], "value", {"p01": 0.01, "p50": 0.5, "p99": 0.99},
                     count_name="readings")


def distinct_per_bucket(df: DataFrame, by: list, col: str, name: str = "sensors",
                        rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct values of ``col`` per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).alias(name))


def heavy_keys(df: DataFrame, by: str, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their group's rows, with their counts.

    Counts per key are aggregated map-side first, so the shuffle carries one row
    per (group, key, map task); the group totals are one row per group.  The
    counts are exact, which meets any error bound a sketch would be given.
    """
    per_key = df.groupBy(by, key).agg(F.count(F.lit(1)).alias("records"))
    totals = df.groupBy(by).agg(F.count(F.lit(1)).alias("_total"))
    return (per_key.join(totals, on=by)
            .where(F.col("records") >= F.lit(share) * F.col("_total"))
            .drop("_total"))
