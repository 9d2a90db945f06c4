"""Wide meter exports to long readings: select, melt, cast, assemble, fan out.

The producer side of the system: a wide table has one text column per metric;
each numeric cell becomes one reading, optionally multiplied out over a fleet
of producer profiles with Gaussian noise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.ids import uuid_from_hash
from sensorwatch.functions.numbers import is_finite, numeric_text_to_double
from sensorwatch.functions.time import from_epoch_seconds_text
from sensorwatch.plans.sizing import cross_small

# Metric columns of the meter exports, in export order.
METRICS = ("use", "gen", "grid", "hvac", "water_heater", "fridge", "washer", "solar", "temperature",
           "humidity")
ID_COLUMNS = ("row_id", "site", "time")


def parse_metric_list(metrics: str | Sequence[str]) -> list[str]:
    """``"use , gen"`` -> ["use", "gen"]: split at commas, spaces trimmed."""
    if isinstance(metrics, str):
        names = [m.strip() for m in metrics.split(",")]
    else:
        names = [m.strip() for m in metrics]
    return [m for m in names if m]


def select_metrics(df: DataFrame, metrics: str | Sequence[str] | None,
                   ids: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Keep the id columns and the named metric columns; ``None`` keeps every
    non-id column.  A name that is not a column is an error."""
    names = [c for c in df.columns if c not in ids] if metrics is None else parse_metric_list(metrics)
    missing = [m for m in names if m not in df.columns]
    if missing:
        raise ValueError(f"no such metric column: {', '.join(missing)}")
    return df.select(*ids, *names)


def melt_metrics(df: DataFrame, ids: Sequence[str] = ID_COLUMNS,
                 metrics: Sequence[str] = METRICS) -> DataFrame:
    """One row per row and metric column: ids, ``metric`` and the cell as ``raw``."""
    present = [m for m in metrics if m in df.columns]
    return df.select(*ids, *present).unpivot(list(ids), present, "metric", "raw")


def keep_numeric(df: DataFrame, col: str = "raw", out: str = "value") -> DataFrame:
    """Cast cells to double, dropping cells that are not numbers (the row's
    other cells are kept, as they are separate rows after melting)."""
    return df.withColumn(out, numeric_text_to_double(col)).where(F.col(out).isNotNull()).drop(col)


def to_readings(cells: DataFrame, sensor: str = "site", order: Sequence[str] = ("row_id",),
                ts: str | None = "time") -> DataFrame:
    """Numeric cells as readings: a deterministic UUID per (order..., metric),
    the sensor id, and ts from epoch-second text (or the current time when no
    time column is given).  Repeated cells of one (order..., metric) give one
    reading."""
    keys = [*order, "metric"]
    r = cells.dropDuplicates(keys)
    t = from_epoch_seconds_text(ts) if ts else F.current_timestamp()
    return r.select(uuid_from_hash(*keys).alias("reading_id"), *order,
                    F.col(sensor).alias("sensor_id"), "metric", t.alias("ts"), "value")


def standard_normal(seed: int, *parts) -> Column:
    """A standard normal draw determined by ``seed`` and the given columns.

    Two 52-bit uniforms come from two xxhash64 values and feed Box-Muller, so a
    task retry or a rerun draws the same numbers, independent of partitioning.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    scale = float(2 ** 52)

    def uniform(stream: int) -> Column:
        h = F.xxhash64(F.lit(seed), F.lit(stream), *cols)
        return (F.shiftrightunsigned(h, 12).cast("double") + F.lit(0.5)) / F.lit(scale)

    return F.sqrt(F.lit(-2.0) * F.log(uniform(1))) * F.cos(F.lit(2 * math.pi) * uniform(2))


def copy_index(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Number identical copies of a row 1, 2, ... so each can draw its own
    noise.  Groups are one exported row's copies, so they stay tiny."""
    w = Window.partitionBy(*key).orderBy(*key)
    return df.withColumn("_copy", F.row_number().over(w))


def augment(cells: DataFrame, profiles: DataFrame, row_key: Sequence[str] = ("row_id", "metric"),
            noise_sd: float = 1.0, seed: int = 0) -> DataFrame:
    """Pair every cell with every profile: ``value * scale + noise_sd * N(0, 1)``.

    The noise is not scaled by the profile.  Non-finite cells stay non-finite.
    Output: row_key columns, sensor_id (the profile's), scale and value.
    """
    keyed = copy_index(cells, list(row_key))
    prof = profiles.select(F.col("sensor_id").alias("_profile"), F.col("scale").cast("double"))
    pairs = cross_small(keyed, prof)
    scaled = F.col("value") * F.col("scale")
    if noise_sd:
        noise = F.lit(float(noise_sd)) * standard_normal(seed, *row_key, "_copy", "_profile")
        value = F.when(is_finite(scaled), scaled + noise).otherwise(scaled)
    else:
        value = scaled
    return pairs.select(*row_key, F.col("_profile").alias("sensor_id"), "scale", value.alias("value"))


def cell_summary(cells: DataFrame, by: Sequence[str] = ("site", "metric")) -> DataFrame:
    """Per group: numeric cells, finite ones, and min, max, mean of finite values."""
    fin = F.when(is_finite("value"), F.col("value"))
    return cells.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cells"), F.count(fin).alias("finite"),
        F.min(fin).alias("min_value"), F.max(fin).alias("max_value"), F.avg(fin).alias("mean_value"))


def repeated_rows(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Row ids exported more than once, with their number of copies."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
