"""The outlier detector: running mean and population deviation per sensor.

Rule, per key with readings x1, x2, ... in arrival order (defaults):

* x1 gets ratio 0 and its value counts as 0 in all later statistics;
* every later reading is scored against the readings before it:
  ``|x - mean| / sqrt(m2 / n)``, the population deviation;
* zero deviation gives +Infinity when x differs from the mean, null when equal;
* a NaN reading, or any NaN or infinite earlier value (after x1), gives null;
  an infinite reading after a finite history gives +Infinity;
* a reading is an outlier when the ratio is at least the threshold (4);
  outliers update the statistics like any other reading.

``init="first"`` keeps x1 as it is and ``min_history=k`` suppresses the flag
until a key has k earlier readings: the conventional expanding z-score.

Plan.  Rows are shuffled once on (key, bucket of the order column).  Inside a
bucket a running window gives each row the moments of the bucket's earlier
rows.  Each bucket is also reduced to one summary row where it already sits;
summaries of earlier buckets are folded per key (one row per bucket, so even the
largest key is small here) and joined back.  A row's history is then
``earlier buckets + bucket's first row + bucket rows before it``, merged exactly
with the parallel moment update.  No task ever holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.numbers import is_finite
from sensorwatch.plans.moments import add_one, merge_moments
from sensorwatch.plans.ordered import BUCKET, DEFAULT_SPAN, add_bucket, as_list

DEFAULT_KEY = ("sensor_id", "metric")
THRESHOLD = 4.0

INF = float("inf")


def _solid_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Add key columns that are never null, and one that tells which keys were.

    A plain join on them pairs null keys too.  It therefore finds the rows where the shuffle for
    the windows has put them; a null-safe join would shuffle them again.
    """
    names = [f"_key_{i}" for i in range(len(keys))]
    nulls = sum((F.col(k).isNull().cast("int") * 2**i for i, k in enumerate(keys)), F.lit(0))
    return df.select("*", *[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(n) for k, n in zip(keys, names)],
                     nulls.alias("_key_nulls")), [*names, "_key_nulls"]


def _prepare(df: DataFrame, keys: list[str], orders: list[str], value: str,
             distinct: list[str], span: int) -> tuple[DataFrame, Window]:
    """Bucket the rows, drop repeated copies and number rows within a bucket.

    Copies share key, order and id, so they sit side by side in the bucket's
    sort order: a lag finds them, and ``dense_rank`` over (order, id) numbers
    the distinct rows, all in one window pass after the one shuffle.
    """
    # Never null, so that the join on it adds no filter and both its sides read one shuffle.
    bucket = F.coalesce(F.floor(F.col(orders[0]) / F.lit(span)).cast("long"), F.lit(0).cast("long"))
    rows = add_bucket(df.where(F.col(orders[0]).isNotNull()), orders[0], span, bucket)
    rows = rows.withColumn("_x", F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    wb = Window.partitionBy(*keys, BUCKET).orderBy(*orders, *[c for c in distinct if c not in orders])
    if distinct:
        same = None
        for c in distinct:
            eq = F.col(c).eqNullSafe(F.lag(c).over(wb))
            same = eq if same is None else same & eq
        rows = (rows.select("*", F.coalesce(same, F.lit(False)).alias("_dup"),
                            F.dense_rank().over(wb).alias("_rn"))
                .where(~F.col("_dup")).drop("_dup"))
    else:
        rows = rows.withColumn("_rn", F.row_number().over(wb))
    return rows, wb


def _bucket_summaries(rows: DataFrame, keys: list[str], beside: Sequence[str] = ()) -> DataFrame:
    """One row per (key, bucket): its first value and the moments of the rest.

    The row count looks at the columns ``beside``, which the caller needs in the rows
    themselves.  Without that, they would be pruned here, and the same rows be shuffled once with and once without them.
    """
    looked_at = sum((F.col(c).isNull().cast("int") for c in beside), F.lit(0)) >= 0  # always true
    rest = F.when(F.col("_rn") > 1, F.col("_x"))
    rest_fin = F.when((F.col("_rn") > 1) & is_finite("_x"), F.col("_x"))
    return rows.groupBy(*keys, BUCKET).agg(
        F.first(F.when(F.col("_rn") == 1, F.col("_x")), ignorenulls=True).alias("_e"),
        F.count(F.when(looked_at, 1)).alias("_rows"),
        F.count(rest_fin).alias("_rest_n"),
        F.avg(rest_fin).alias("_rest_mean"),
        (F.var_pop(rest_fin) * F.count(rest_fin)).alias("_rest_m2"),
        F.min(rest_fin).alias("_rest_min"),
        F.min_by(rest_fin, F.when(rest_fin.isNotNull(), F.col("_rn"))).alias("_rest_first"),
        F.max(rest_fin).alias("_rest_max"),
        F.sum(F.when(rest.isNotNull() & ~is_finite(rest), 1).otherwise(0)).cast("long").alias("_rest_bad"),
    )


def _fold_prefix(summ: DataFrame, keys: list[str], init: str, state: DataFrame | None,
                 frame: str) -> DataFrame:
    """Fold bucket summaries per key: for each bucket the moments of all earlier
    buckets (``frame="before"``), or of all buckets (``frame="all"``).

    A saved state per key, when given, stands before the first bucket.  The fold
    uses running sums shifted by a value near the key's level; a history whose
    finite values are all equal (min = max) is kept exact instead.  The columns
    are built in a few layered selects to keep the plan small.
    """
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    if state is not None:
        st = state.select(*keys, F.col("n").cast("long").alias("_s_n"),
                          F.col("mean").cast("double").alias("_s_mean"),
                          F.col("m2").cast("double").alias("_s_m2"))
        s = summ.join(st, on=keys, how="left")
    else:
        s = summ.select("*", F.lit(None).cast("long").alias("_s_n"),
                        F.lit(None).cast("double").alias("_s_mean"),
                        F.lit(None).cast("double").alias("_s_m2"))
    col = F.col
    has_state = col("_s_n").isNotNull()
    is_first = F.row_number().over(wk) == 1
    const = col("_rest_min") == col("_rest_max")
    # The bucket's first row is replaced by 0 when it is the key's first reading
    # under the default rule and there is no saved state to continue from.
    s = s.select(*keys, BUCKET, "_rows", "_rest_n", "_rest_min", "_rest_max", "_rest_first", "_rest_bad",
                 "_s_n", "_s_mean", "_s_m2",
                 has_state.alias("_has_state"), is_first.alias("_is_first"),
                 F.when(is_first & ~has_state & F.lit(init == "zero"), F.lit(0.0))
                 .otherwise(col("_e")).alias("_e"),
                 F.when(const, col("_rest_min")).otherwise(col("_rest_mean")).alias("_rest_mean"),
                 F.when(const, F.lit(0.0)).otherwise(col("_rest_m2")).alias("_rest_m2"))
    e_fin = is_finite("_e")
    n1, m1, q1 = add_one(col("_rest_n"), col("_rest_mean"), col("_rest_m2"), col("_e"))
    s = s.select("*",
                 F.when(e_fin, n1).otherwise(col("_rest_n")).alias("_b_n"),
                 F.when(e_fin, m1).otherwise(col("_rest_mean")).alias("_b_mean"),
                 F.when(e_fin, q1).otherwise(col("_rest_m2")).alias("_b_m2"),
                 F.when(e_fin, F.least("_e", "_rest_min")).otherwise(col("_rest_min")).alias("_b_min"),
                 F.when(e_fin, F.greatest("_e", "_rest_max")).otherwise(col("_rest_max")).alias("_b_max"),
                 (col("_rest_bad") + F.when(e_fin, 0).otherwise(1)).alias("_b_bad"),
                 F.when(e_fin, 0).otherwise(1).cast("long").alias("_e_bad"))

    whole = wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    span = wk.rowsBetween(Window.unboundedPreceding, -1) if frame == "before" else whole
    # Shift: the saved mean, else the key's first finite value after its first
    # reading.  Near the key's level, so running sums stay small; an actual data
    # value, so integer-valued series fold without rounding.
    shift = F.coalesce(F.when(is_finite("_s_mean"), col("_s_mean")),
                       F.first("_rest_first", ignorenulls=True).over(whole), F.lit(0.0))
    s = s.select("*", shift.alias("_c"))
    dev = F.coalesce(col("_b_mean") - col("_c"), F.lit(0.0))
    s = s.select("*",
                 F.coalesce(F.sum("_rows").over(span), F.lit(0)).cast("long").alias("_p_rows"),
                 F.coalesce(F.sum("_b_bad").over(span), F.lit(0)).cast("long").alias("_p_bad"),
                 F.coalesce(F.sum("_b_n").over(span), F.lit(0)).cast("long").alias("_p_n"),
                 F.coalesce(F.sum(col("_b_n") * dev).over(span), F.lit(0.0)).alias("_p_s1"),
                 F.coalesce(F.sum(F.coalesce(col("_b_m2"), F.lit(0.0)) + col("_b_n") * dev * dev).over(span),
                            F.lit(0.0)).alias("_p_s2"),
                 F.min("_b_min").over(span).alias("_p_min"),
                 F.max("_b_max").over(span).alias("_p_max"))
    pn = col("_p_n").cast("double")
    none = F.lit(None).cast("double")
    exact = col("_p_min") == col("_p_max")
    p_mean = (F.when(col("_p_n") == 0, none).when(exact, col("_p_min"))
              .otherwise(col("_c") + col("_p_s1") / pn))
    p_m2 = (F.when(col("_p_n") == 0, none).when(exact, F.lit(0.0))
            .otherwise(F.greatest(col("_p_s2") - col("_p_s1") * col("_p_s1") / pn, F.lit(0.0))))
    s = s.select(*keys, BUCKET, "_is_first", "_has_state", "_e", "_e_bad", "_p_rows", "_p_bad", "_p_n",
                 "_s_n", "_s_mean", "_s_m2", p_mean.alias("_p_mean"), p_m2.alias("_p_m2"))
    # Put the saved state in front of the buckets.
    hs = col("_has_state")
    st_bad = (hs & ~(is_finite("_s_mean") & is_finite("_s_m2"))).cast("long")
    sn, sm, sq = merge_moments(F.coalesce(col("_s_n"), F.lit(0)).cast("long"), col("_s_mean"),
                               col("_s_m2"), col("_p_n"), col("_p_mean"), col("_p_m2"))
    return s.select(*keys, BUCKET, "_is_first", "_has_state", "_e", "_e_bad",
                    (col("_p_rows") + F.coalesce(col("_s_n"), F.lit(0))).alias("_p_rows"),
                    (col("_p_bad") + st_bad).alias("_p_bad"),
                    F.when(hs, sn).otherwise(col("_p_n")).alias("_p_n"),
                    F.when(hs, sm).otherwise(col("_p_mean")).alias("_p_mean"),
                    F.when(hs, sq).otherwise(col("_p_m2")).alias("_p_m2"))


def _ratio(x: Column, n: Column, mean: Column, m2: Column, bad: Column) -> Column:
    """|x - mean| / sqrt(m2 / n) with the detector's rules for the edge cases."""
    sd = F.sqrt(F.greatest(m2, F.lit(0.0)) / F.greatest(n, F.lit(1)).cast("double"))
    return (F.when(F.isnan(x), F.lit(None).cast("double"))
            .when(bad > 0, F.lit(None).cast("double"))
            .when(n == 0, F.lit(None).cast("double"))
            .when(~is_finite(x), F.lit(INF))
            .when(sd == 0, F.when(x == mean, F.lit(None).cast("double")).otherwise(F.lit(INF)))
            .otherwise(F.abs(x - mean) / sd))


def score(df: DataFrame, key: Sequence[str] | str = DEFAULT_KEY, order: Sequence[str] | str = "seq",
          value: str = "value", *, threshold: float = THRESHOLD, init: str = "zero",
          min_history: int = 1, distinct: Sequence[str] | str | None = None,
          state: DataFrame | None = None, span: int = DEFAULT_SPAN) -> DataFrame:
    """Score every row against the earlier rows of its key.

    Returns the input columns (``value`` with null read as 0.0) plus
    ``stdev_ratio``, ``is_outlier`` and ``n_before`` (earlier rows of the key).

    * ``order``: column(s) ordering a key's rows; the first must be integral
      (an arrival position such as ``seq`` or an offset).
    * ``distinct``: id column(s); rows repeating an id are copies and count once.
    * ``state``: saved (key..., n, mean, m2) to continue from; keys found there
      score their first row against it and keep every value as it is.
    * ``span``: order values per bucket (see module notes); results do not
      depend on it.
    """
    if init not in ("zero", "first"):
        raise ValueError("init must be 'zero' or 'first'")
    orders, ids = as_list(order), as_list(distinct)
    rows, keys = _solid_keys(df, as_list(key))
    if state is not None:
        state, _ = _solid_keys(state, as_list(key))
    rows, wb = _prepare(rows, keys, orders, value, ids, span)
    passthrough = [c for c in df.columns if c != value]
    prefix = _fold_prefix(_bucket_summaries(rows, keys, passthrough), keys, init, state, "before")

    rest = F.when(F.col("_rn") > 1, F.col("_x"))
    rest_fin = F.when((F.col("_rn") > 1) & is_finite("_x"), F.col("_x"))
    frame = wb.rowsBetween(Window.unboundedPreceding, -1)
    # One window pass: every running aggregate shares the frame.
    rows = rows.select(
        "*",
        F.count(rest_fin).over(frame).alias("_l_n"),
        F.min(rest_fin).over(frame).alias("_l_min"),
        F.max(rest_fin).over(frame).alias("_l_max"),
        F.avg(rest_fin).over(frame).alias("_l_avg"),
        F.var_pop(rest_fin).over(frame).alias("_l_var"),
        F.sum(F.when(rest.isNotNull() & ~is_finite(rest), 1).otherwise(0)).over(frame).alias("_l_bad"))
    # A constant history keeps its value as the exact mean and 0 as m2, as the
    # running update does; sum / count could round away from the value.
    const = F.col("_l_min") == F.col("_l_max")
    rows = rows.select("*", F.when(const, F.col("_l_min")).otherwise(F.col("_l_avg")).alias("_l_mean"),
                       F.when(const, F.lit(0.0)).otherwise(F.col("_l_var") * F.col("_l_n")).alias("_l_m2"),
                       F.coalesce(F.col("_l_bad"), F.lit(0)).cast("long").alias("_l_bad_n"))
    out = rows.join(prefix, [*keys, BUCKET])

    col = F.col
    later = col("_rn") > 1
    e_fin = is_finite("_e")
    # History of a later row: earlier buckets, then the bucket's first row, then
    # the rows of the bucket before it.  Each stage is its own projection, so
    # no expression is copied into the next one.
    n1, m1, q1 = add_one(col("_p_n"), col("_p_mean"), col("_p_m2"), col("_e"))
    with_e = later & e_fin
    out = out.select(
        "*",
        F.when(with_e, n1).otherwise(col("_p_n")).cast("long").alias("_h_n"),
        F.when(with_e, m1).otherwise(col("_p_mean")).alias("_h_mean"),
        F.when(with_e, q1).otherwise(col("_p_m2")).alias("_h_m2"),
        F.when(later, col("_l_n")).otherwise(F.lit(0)).cast("long").alias("_ll_n"),
        (col("_p_bad") + F.when(later, col("_e_bad") + col("_l_bad_n")).otherwise(F.lit(0))).alias("_bad"),
        (col("_p_rows") + col("_rn") - 1).cast("long").alias("n_before"),
        ((col("_rn") == 1) & col("_is_first") & ~col("_has_state")).alias("_key_first"))
    n, mean, m2 = merge_moments(col("_h_n"), col("_h_mean"), col("_h_m2"),
                                col("_ll_n"), col("_l_mean"), col("_l_m2"))
    out = out.select("*", n.alias("_n"), mean.alias("_mean"), m2.alias("_m2"))
    first_ratio = F.lit(0.0) if init == "zero" else F.lit(None).cast("double")
    ratio = F.when(col("_key_first"), first_ratio).otherwise(
        _ratio(col("_x"), col("_n"), col("_mean"), col("_m2"), col("_bad")))
    # The ratio comes out of a one-row generator: a later filter on the flag
    # (filter_outliers) cannot be pushed below it, which would otherwise copy
    # the whole layered computation into the filter condition.
    scored = F.inline(F.array(F.struct(ratio.alias("stdev_ratio"), col("n_before").alias("n_before"))))
    out = out.select(*passthrough, col("_x").alias(value), scored)
    flag = (F.coalesce(col("stdev_ratio") >= F.lit(float(threshold)), F.lit(False))
            & (col("n_before") >= F.lit(int(min_history))))
    return out.select(*passthrough, value, "stdev_ratio", flag.alias("is_outlier"), "n_before")


def filter_outliers(scored: DataFrame) -> DataFrame:
    """Keep the rows the detector flags (ratio at or above the threshold)."""
    return scored.where(F.col("is_outlier"))


def sensor_stats(df: DataFrame, key: Sequence[str] | str = DEFAULT_KEY,
                 order: Sequence[str] | str = "seq", value: str = "value", *,
                 init: str = "zero", distinct: Sequence[str] | str | None = None,
                 state: DataFrame | None = None, span: int = DEFAULT_SPAN) -> DataFrame:
    """The detector's final state per key: n, mean and m2 after all rows.

    mean and m2 are null once a NaN or infinite value (after a replaced first
    value) or an undefined saved state has entered the statistics.  With
    ``state``, keys found there continue from it and keys without rows keep it as saved.
    """
    keys, orders, ids = as_list(key), as_list(order), as_list(distinct)
    rows, _ = _prepare(df, keys, orders, value, ids, span)
    folded = _fold_prefix(_bucket_summaries(rows, keys), keys, init, state, "all")
    last = folded.groupBy(*keys).agg(F.max_by(F.struct("_p_rows", "_p_bad", "_p_mean", "_p_m2"),
                                              F.col(BUCKET)).alias("t"))
    out = last.select(*keys, F.col("t._p_rows").alias("n"),
                      F.when(F.col("t._p_bad") == 0, F.col("t._p_mean")).alias("mean"),
                      F.when(F.col("t._p_bad") == 0, F.col("t._p_m2")).alias("m2"))
    if state is not None:
        st = state.select(*keys, F.col("n").cast("long").alias("n"),
                          F.col("mean").cast("double").alias("mean"),
                          F.col("m2").cast("double").alias("m2"))
        out = out.unionByName(st.join(out.select(*keys), on=keys, how="left_anti"))
    return out


def to_alerts(scored: DataFrame, id_col: str = "reading_id", ts: str = "ts", value: str = "value",
              producer: str = "producer_id", ratio: str = "stdev_ratio") -> DataFrame:
    """Alert records: the reading id beside the original reading and its ratio.

    The ratio field keeps the wire format's spelling ``stdevRation``.
    """
    return scored.select(
        F.col(id_col).alias("id"),
        F.struct(F.unix_millis(F.col(ts).cast("timestamp")).alias("timestamp"),
                 F.col(value).cast("double").alias("value"),
                 F.col(id_col).alias("id"),
                 F.col(producer).alias("producerId")).alias("original"),
        F.col(ratio).alias("stdevRation"),
    )
