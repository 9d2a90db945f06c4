"""Counts per time window of a stream, with the windows that are still open at the end of the input.

A batch is counted per window and added to what earlier batches left there, so the source is read once.  Distinct
values are counted with mergeable sketches.  Windows close when the newest event is ``wait_us`` past their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.streaming.apps import start
from sensorwatch.streaming.notices import NEVER, split_by_watermark, write_closed_and_open
from sensorwatch.streaming.state import StateTable, same_keys

# 2 ** 14 registers: a relative standard deviation below 1 %.
SKETCH_BITS = 14


def run_windowed_count(stream: DataFrame, ts: str, interval: str, wait_us: int, target: str, checkpoint: str, *,
                       distinct_of: str | None = None, trigger: dict | None = None):
    """Count events, or approximately the distinct values of ``distinct_of``, per window of ``interval``.

    Writes window_start and value: each closed window once to ``target/closed``, the open ones to ``target/open``.
    An event whose window is closed is dropped.  Returns the StreamingQuery.
    """
    states = StateTable(f"{checkpoint}/windows", "window_start")
    first = F.hll_sketch_agg(distinct_of, SKETCH_BITS) if distinct_of else F.count(F.lit(1))
    added = F.hll_union_agg("value") if distinct_of else F.sum("value")
    value = F.hll_sketch_estimate("value") if distinct_of else F.col("value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def watermark(windows: DataFrame | None) -> int:
            newest = None if windows is None else windows.agg(F.max("newest")).first()[0]
            return NEVER if newest is None else newest - wait_us

        before = states.after(spark, batch_id - 1)
        old = watermark(before)
        windows = (batch.where(F.col(ts).isNotNull()).withColumn("_w", F.window(ts, interval))
                   .withColumn("final", F.unix_micros("_w.end")).where(F.col("final") >= old)
                   .groupBy(F.col("_w.start").alias("window_start"), "final")
                   .agg(first.alias("value"), F.max(F.unix_micros(ts)).alias("newest")))
        if before is not None:
            windows = (windows.unionByName(same_keys(before, windows, ["window_start"], "left_semi"))
                       .groupBy("window_start", "final").agg(added.alias("value"), F.max("newest").alias("newest")))
        states.write(windows, batch_id, keep=F.col("final") >= old)
        after = states.after(spark, batch_id)
        counts = after.select("window_start", value.cast("long").alias("value"), "final")
        write_closed_and_open(*split_by_watermark(counts, old, watermark(after)), target, batch_id)

    return start(stream.select(*{ts, distinct_of or ts}), f"{checkpoint}/query", handle, trigger=trigger)
