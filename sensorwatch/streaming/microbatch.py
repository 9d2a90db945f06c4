"""Stream scoring with the batch detector on each micro-batch.

The state-store scorer (:mod:`sensorwatch.streaming.scoring`) hands each
key's rows of a micro-batch to one Python task.  When one sensor carries a
large share of every batch, that task sets the pace.  This variant runs the
bucketed batch detector on every micro-batch instead, so a hot key is split
across tasks exactly as in batch, and no Python runs on executors.

State lives in a :class:`~sensorwatch.streaming.state.StateTable` under the checkpoint: one
row per key with (n, mean, m2, last order value).  Batch N scores its rows against
the state after batch N-1, and writes its outputs and the state of its keys under
its own batch id, replacing whatever an earlier attempt wrote.  A batch that is
run again after a failure therefore starts from the same state and writes
the same files, and the query's commit log counts it once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.operators.detect import score, sensor_stats, to_alerts
from sensorwatch.plans.ordered import DEFAULT_SPAN, as_list
from sensorwatch.sources.wire import encode_alerts
from sensorwatch.streaming.apps import alert_sink, start, write_batch
from sensorwatch.streaming.scoring import STATUS_LATE, STATUS_REPEAT, STATUS_SCORED
from sensorwatch.streaming.state import StateTable, same_keys


def split_late(batch: DataFrame, state: DataFrame | None, keys: list[str], order: str) -> tuple[DataFrame, DataFrame | None]:
    """Rows after their key's last scored one, and those at or before it with their ``status``."""
    if state is None:
        return batch, None
    last = state.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("last").alias("_last"))
    rows = batch.join(last, [batch[k].eqNullSafe(last[f"_s_{k}"]) for k in keys], "left").drop(*[f"_s_{k}" for k in keys])
    behind = F.coalesce(F.col(order) <= F.col("_last"), F.lit(False))
    status = F.when(F.col(order) == F.col("_last"), F.lit(STATUS_REPEAT)).otherwise(F.lit(STATUS_LATE))
    return rows.where(~behind).drop("_last"), rows.where(behind).withColumn("status", status).drop("_last")


def run_bucketed_scorer(stream: DataFrame, target: str, checkpoint: str, *,
                        key: Sequence[str] | str = ("sensor_id", "metric"), order: Sequence[str] | str = "seq",
                        value: str = "value", distinct: str | None = "reading_id",
                        alert_columns: Sequence[str] = ("reading_id", "sensor_id", "metric", "seq", "ts",
                                                        "producer_id", "value", "stdev_ratio"),
                        threshold: float = 4.0, span: int = DEFAULT_SPAN, trigger: dict | None = None,
                        late_rule: bool = True, send: Callable[[DataFrame, int], None] | None = None):
    """Score a stream of readings with the batch detector per micro-batch.

    ``late_rule=False`` scores every row, for order values that start anew in
    places (offsets of several topic partitions) from sources that never repeat a row.

    Writes ``target/scored``, ``target/late`` and ``target/alerts`` per batch id.  ``send`` takes each batch's alert
    messages; by default they go to the folder ``target/outliers``.  Returns the StreamingQuery.
    """
    keys, orders = as_list(key), as_list(order)
    states = StateTable(f"{checkpoint}/state", keys)
    send = send or alert_sink(f"{target}/outliers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = states.after(spark, batch_id - 1)
        fresh, late = split_late(batch, state if late_rule else None, keys, orders[0])
        moments = None if state is None else state.select(*keys, "n", "mean", "m2")
        # Not cached, as the first batch of a stored table is the whole table: the rest works on what is written here.
        write_batch(score(fresh, key=keys, order=orders, value=value, distinct=distinct, threshold=threshold, state=moments,
                          span=span).withColumn("status", F.lit(STATUS_SCORED)), f"{target}/scored", batch_id)
        scored = spark.read.parquet(f"{target}/scored/batch_id={batch_id}")
        if late is not None:
            write_batch(late, f"{target}/late", batch_id)
        write_batch(scored.where("is_outlier").select(*alert_columns), f"{target}/alerts", batch_id)
        send(encode_alerts(to_alerts(spark.read.parquet(f"{target}/alerts/batch_id={batch_id}"))), batch_id)
        before = None if state is None else same_keys(state, scored, keys, "left_semi")
        stats = sensor_stats(scored, key=keys, order=orders, value=value, span=span,
                             state=None if before is None else before.select(*keys, "n", "mean", "m2"))
        last = scored.select(*keys, F.col(orders[0]).cast("long").alias("last"))
        if before is not None:
            last = last.unionByName(before.select(*keys, "last"))
        last = last.groupBy(*keys).agg(F.max("last").alias("last")).select(*[F.col(k).alias(f"_l_{k}") for k in keys], "last")
        states.write(stats.join(last, [stats[k].eqNullSafe(last[f"_l_{k}"]) for k in keys]).select(*keys, "n", "mean", "m2", "last"),
                     batch_id)

    return start(stream, f"{checkpoint}/query", handle, trigger=trigger)
