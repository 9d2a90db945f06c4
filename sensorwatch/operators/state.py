"""Saved detector state: the latest snapshot per key and lost-state checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.plans.ordered import ordered_previous

STATE_KEY = ("sensor_id", "metric")


def latest_state(state: DataFrame, key=STATE_KEY) -> DataFrame:
    """One row per key: the snapshot with the latest saved_at, ties to the
    larger snapshot_id.  A grouped max_by, so it aggregates map-side."""
    keys = list(key)
    cols = [c for c in state.columns if c not in keys]
    best = F.max_by(F.struct(*cols), F.struct("saved_at", "snapshot_id"))
    return state.groupBy(*keys).agg(best.alias("s")).select(*keys, *[F.col("s")[c].alias(c) for c in cols])


def state_resets(state: DataFrame, key=STATE_KEY) -> DataFrame:
    """Snapshots whose count fell below the previous snapshot's count.

    The previous snapshot is found per (key, day of saved_at) with the
    day-boundary carried over, so a key with a long history is not one task.
    """
    keys = list(key)
    snaps = state.dropDuplicates(["snapshot_id"])
    day = F.floor(F.unix_micros("saved_at") / F.lit(86_400_000_000)).cast("long")
    prev = ordered_previous(snaps, keys, ["saved_at", "snapshot_id"], ["n"], bucket=day)
    return (prev.withColumnRenamed("prev_n", "previous_n")
            .where(F.col("n") < F.col("previous_n"))
            .select(*keys, "snapshot_id", "saved_at", "n", "previous_n"))
