"""Stateful scoring of readings as they stream in.

Structured Streaming rejects row-based windows, so the stream keeps the
detector's state itself: per key (n, mean, m2, count of undefined values, rows
seen, last order value) in the state store, updated by
``applyInPandasWithState``.  Each micro-batch hands a key its new rows; they are
sorted, copies of one reading dropped, rows at or below the last scored order
value set aside as late, and the rest scored with vectorised numpy against the
state, with the same rules as the batch detector.  State never times out.

Rows of one key in one micro-batch meet in one task; the trigger's file or
offset cap bounds how many that can be.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from sensorwatch.plans.ordered import as_list

STATE_SCHEMA = StructType([
    StructField("n", LongType()), StructField("mean", DoubleType()), StructField("m2", DoubleType()),
    StructField("bad", LongType()), StructField("rows", LongType()), StructField("last", LongType()),
])

STATUS_SCORED, STATUS_LATE, STATUS_REPEAT = "scored", "late", "repeat"

# The state function and its helpers travel to the Python workers by value, so
# executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _history(x: np.ndarray, first_zero: bool, state: tuple) -> dict[str, np.ndarray]:
    """Moments of the history before each row: saved state, then earlier rows."""
    n0, mean0, m20, bad0, rows0 = state
    v = x.copy()
    if rows0 == 0 and len(v) and first_zero:
        v[0] = 0.0
    fin = np.isfinite(v)
    k = len(v)
    # Exclusive running counts.
    fin_before = np.concatenate([[0], np.cumsum(fin)[:-1]]) if k else np.zeros(0, dtype=np.int64)
    bad_before = np.concatenate([[0], np.cumsum(~fin)[:-1]]) if k else np.zeros(0, dtype=np.int64)
    vf = np.where(fin, v, 0.0)
    if n0 > 0 and np.isfinite(mean0):
        c = mean0
    else:
        c = vf[fin][0] if fin.any() else 0.0
    d = np.where(fin, vf - c, 0.0)
    s1 = np.concatenate([[0.0], np.cumsum(d)[:-1]]) if k else np.zeros(0)
    s2 = np.concatenate([[0.0], np.cumsum(d * d)[:-1]]) if k else np.zeros(0)
    nb = fin_before.astype(float)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_b = np.where(nb > 0, c + s1 / np.maximum(nb, 1), 0.0)
        m2_b = np.where(nb > 0, np.maximum(s2 - s1 * s1 / np.maximum(nb, 1), 0.0), 0.0)
    # Exact for a constant history (running min = running max).
    lo = np.minimum.accumulate(np.where(fin, vf, np.inf)) if k else np.zeros(0)
    hi = np.maximum.accumulate(np.where(fin, vf, -np.inf)) if k else np.zeros(0)
    lo = np.concatenate([[np.inf], lo[:-1]]) if k else lo
    hi = np.concatenate([[-np.inf], hi[:-1]]) if k else hi
    if n0 > 0:
        const_state = np.isfinite(mean0) and m20 == 0.0
        lo = np.minimum(lo, mean0 if const_state else -np.inf)
        hi = np.maximum(hi, mean0 if const_state else np.inf)
    const = lo == hi
    mean_b = np.where(const & (nb > 0), lo, mean_b)
    m2_b = np.where(const & (nb > 0), 0.0, m2_b)
    # Merge the saved state in front (Chan et al.).
    n = n0 + nb
    with np.errstate(invalid="ignore", divide="ignore"):
        delta = mean_b - (mean0 if n0 > 0 else 0.0)
        mean = np.where(nb == 0, mean0 if n0 > 0 else np.nan,
                        np.where(n0 == 0, mean_b, mean0 + delta * nb / np.maximum(n, 1)))
        m2 = np.where(nb == 0, m20 if n0 > 0 else np.nan,
                      np.where(n0 == 0, m2_b, m20 + m2_b + delta * delta * n0 * nb / np.maximum(n, 1)))
    mean = np.where(const & (n > 0), lo, mean)
    m2 = np.where(const & (n > 0), 0.0, m2)
    state_bad = 1 if (n0 > 0 and not (np.isfinite(mean0) and np.isfinite(m20))) else 0
    return {"v": v, "n": n, "mean": mean, "m2": m2, "bad": bad0 + state_bad + bad_before,
            "rows_before": rows0 + np.arange(k)}


def _ratios(x: np.ndarray, h: dict, key_first: np.ndarray, init: str) -> np.ndarray:
    n, mean, m2, bad = h["n"], h["mean"], h["m2"], h["bad"]
    with np.errstate(invalid="ignore", divide="ignore"):
        sd = np.sqrt(np.maximum(m2, 0.0) / np.where(n > 0, n, 1))
        r = np.abs(x - mean) / sd
    r = np.where(sd == 0, np.where(x == mean, np.nan, np.inf), r)
    r = np.where(~np.isfinite(x) & ~np.isnan(x), np.inf, r)
    r = np.where(np.isnan(x) | (bad > 0) | (n == 0), np.nan, r)
    first = 0.0 if init == "zero" else np.nan
    return np.where(key_first, first, r)


def _final_state(x: np.ndarray, h: dict, state: tuple, last: int) -> tuple:
    """State after every scored row: the history of a virtual next row."""
    n0, mean0, m20, bad0, rows0 = state
    k = len(x)
    if k == 0:
        return (n0, mean0, m20, bad0, rows0, last)
    nxt = _history(np.append(x, 0.0), h["first_zero"], state)
    return (int(nxt["n"][k]), float(nxt["mean"][k]) if nxt["n"][k] > 0 else 0.0,
            float(nxt["m2"][k]) if nxt["n"][k] > 0 else 0.0, int(nxt["bad"][k]), rows0 + k, last)


def score_stream(df: DataFrame, key: Sequence[str] | str = ("sensor_id", "metric"),
                 order: str = "seq", value: str = "value", *, carry: Sequence[str] = (),
                 distinct: str | None = "reading_id", threshold: float = 4.0, init: str = "zero",
                 min_history: int = 1, tie: str | None = None, late_rule: bool = True) -> DataFrame:
    """Score a streaming DataFrame per key, keeping the detector's state.

    ``late_rule=False`` scores every row, for order values that start anew in
    places (offsets of several topic partitions) from sources that never repeat a
    row; ``tie`` orders rows of equal order value.

    Returns key columns, ``carry`` columns, the order column, ``value`` (null
    read as 0.0), ``stdev_ratio``, ``is_outlier``, ``n_before`` and ``status``
    ("scored"; "late" for rows whose order value is below the key's last scored
    one, "repeat" for a copy of it; copies inside one micro-batch are dropped).
    """
    keys = as_list(key)
    carry = [c for c in carry if c not in keys and c not in (order, value)]
    ids = [distinct] if distinct else []
    cols = list(dict.fromkeys([*keys, *ids, *carry, order]))
    src = df.select(*cols, F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("_x"))
    in_fields = {f.name: f for f in src.schema.fields}
    out_schema = StructType(
        [in_fields[c] for c in cols]
        + [StructField("_x", DoubleType()), StructField("_x_nan", BooleanType()),
           StructField("stdev_ratio", DoubleType()), StructField("is_outlier", BooleanType()),
           StructField("n_before", LongType()), StructField("status", StringType())])
    first_zero = init == "zero"
    out_names = [f.name for f in out_schema.fields]

    def fn(key_values, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        parts = list(pdfs)
        batch = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        if state.exists:
            n0, mean0, m20, bad0, rows0, last = state.get
        else:
            n0, mean0, m20, bad0, rows0, last = 0, 0.0, 0.0, 0, 0, None
        # Work on numpy arrays: one sort, masks for copies and late rows, and
        # a single output frame, so the per-key cost stays small.
        pos = batch[order].to_numpy()
        if ids:
            rid = batch[ids[0]].to_numpy()
            idx = np.lexsort((rid, pos))
            rid = rid[idx]
            keep = np.ones(len(idx), dtype=bool)
            keep[1:] = rid[1:] != rid[:-1]
            idx = idx[keep]
        else:
            idx = np.lexsort((batch[tie].to_numpy(), pos)) if tie else np.argsort(pos, kind="stable")
        pos = pos[idx]
        late_mask = pos <= last if late_rule and last is not None else np.zeros(len(idx), dtype=bool)
        fresh_idx, late_idx = idx[~late_mask], idx[late_mask]
        x = batch["_x"].to_numpy(dtype=float)
        xf = x[fresh_idx]
        st = (int(n0), float(mean0), float(m20), int(bad0), int(rows0))
        h = _history(xf, first_zero, st)
        h["first_zero"] = first_zero
        key_first = np.zeros(len(xf), dtype=bool)
        if rows0 == 0 and len(xf):
            key_first[0] = True
        r = _ratios(xf, h, key_first, init)
        n_before = h["rows_before"].astype(np.int64)
        flag = (np.nan_to_num(r, nan=-1.0) >= threshold) & (n_before >= min_history)
        rows_idx = np.concatenate([fresh_idx, late_idx])
        out = {c: batch[c].to_numpy()[rows_idx] for c in cols}
        xs = x[rows_idx]
        n_late = len(late_idx)
        out["_x"] = xs
        out["_x_nan"] = np.isnan(xs)
        out["stdev_ratio"] = np.concatenate([r, np.full(n_late, np.nan)])
        out["is_outlier"] = np.concatenate([flag, np.zeros(n_late, dtype=bool)])
        out["n_before"] = np.concatenate([n_before, np.full(n_late, -1, dtype=np.int64)])
        late_pos = pos[late_mask]
        late_status = np.where(late_pos == last, STATUS_REPEAT, STATUS_LATE) if n_late else np.array([], dtype=object)
        out["status"] = np.concatenate([np.full(len(fresh_idx), STATUS_SCORED, dtype=object),
                                        late_status.astype(object)])
        if len(fresh_idx):
            state.update(_final_state(xf, h, st, int(pos[~late_mask].max())))
        yield pd.DataFrame(out, columns=out_names)

    scored = src.groupBy(*keys).applyInPandasWithState(
        fn, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    restored = F.when(F.col("_x_nan"), F.lit(float("nan"))).otherwise(F.col("_x"))
    return scored.withColumn(value, restored).drop("_x", "_x_nan")
