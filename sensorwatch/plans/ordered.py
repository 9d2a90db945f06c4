"""Ordered per-key computations that scale past the size of one task.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one
task and buffers it there.  When one sensor carries a large share of all rows
that task becomes the whole job.  Instead, rows are split into *buckets* of the
order column (``order div span``); the window runs per ``(key, bucket)``, and
what crosses a bucket boundary travels through a per-bucket summary that is
tiny next to the rows.  Bucket summaries are aggregated where the rows already
sit, so the only full shuffle is the one on ``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per bucket.  With dense arrival positions a bucket holds at most
# this many rows of one key, which bounds the per-task window buffer; sparse
# keys simply use fewer, smaller buckets.
DEFAULT_SPAN = 1 << 22

BUCKET = "_bucket"


def as_list(cols) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def add_bucket(df: DataFrame, order: str, span: int, bucket: Column | None = None) -> DataFrame:
    """Add the bucket column: ``floor(order / span)``, or the given expression."""
    if bucket is None:
        bucket = F.floor(F.col(order) / F.lit(span)).cast("long")
    return df.withColumn(BUCKET, bucket)


def ordered_previous(df: DataFrame, key: Sequence[str] | str, order: Sequence[str] | str,
                     cols: Sequence[str], *, span: int = DEFAULT_SPAN,
                     bucket: Column | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of the key.

    ``order`` is one or more columns that order rows within a key (the first one
    numeric unless ``bucket`` is given); it should be unique within a key.  The
    key's first row gets nulls.  Plan: one shuffle on (key, bucket), a local
    window, and a summary of each bucket's last row that is shifted by one
    bucket and joined back.
    """
    keys, orders, cols = as_list(key), as_list(order), list(cols)
    rows = add_bucket(df, orders[0], span, bucket)
    wb = Window.partitionBy(*keys, BUCKET).orderBy(*orders)
    last = F.struct(*[F.col(c).alias(c) for c in cols])
    for c in cols:
        rows = rows.withColumn(prefix + c, F.lag(c).over(wb))
    rows = rows.withColumn("_first_in_bucket", F.row_number().over(wb) == 1)

    ends = (rows.groupBy(*keys, BUCKET)
            .agg(F.max_by(last, F.struct(*orders)).alias("_last")))
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    ends = ends.select(*keys, BUCKET, F.lag("_last").over(wk).alias("_carry"))

    out = rows.join(ends, on=[*keys, BUCKET], how="left")
    for c in cols:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_first_in_bucket"), F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return out.drop("_carry", "_first_in_bucket", BUCKET)


def ordered_prior_max(df: DataFrame, key: Sequence[str] | str, order: Sequence[str] | str,
                      col: str, out: str, *, span: int = DEFAULT_SPAN,
                      bucket: Column | None = None) -> DataFrame:
    """Add ``out``: the largest ``col`` over the key's earlier rows (null if none).

    Same plan as :func:`ordered_previous`: a running max inside each
    (key, bucket), and the running max of earlier buckets' maxima carried in.
    """
    keys, orders = as_list(key), as_list(order)
    rows = add_bucket(df, orders[0], span, bucket)
    wb = Window.partitionBy(*keys, BUCKET).orderBy(*orders)
    rows = rows.withColumn("_local", F.max(col).over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    ends = rows.groupBy(*keys, BUCKET).agg(F.max(col).alias("_bmax"))
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    ends = ends.select(*keys, BUCKET,
                       F.max("_bmax").over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = rows.join(ends, on=[*keys, BUCKET], how="left")
    return (joined.withColumn(out, F.greatest("_local", "_carry"))
            .drop("_local", "_carry", BUCKET))
