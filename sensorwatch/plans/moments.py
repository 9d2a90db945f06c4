"""Mergeable running moments (count, mean, sum of squared deviations).

Two summaries of disjoint value sets combine exactly with the parallel update of
Chan, Golub and LeVeque (1979); adding one value is Welford's step.  Both are
exact when every value is equal, so a constant series keeps a deviation of 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_one(n: Column, mean: Column, m2: Column, x: Column) -> tuple[Column, Column, Column]:
    """Moments after adding value ``x`` to (n, mean, m2); n may be 0."""
    mean0 = F.coalesce(mean, F.lit(0.0))
    m20 = F.coalesce(m2, F.lit(0.0))
    n1 = n + F.lit(1)
    mean1 = mean0 + (x - mean0) / n1.cast("double")
    m21 = m20 + (x - mean0) * (x - mean1)
    return n1, mean1, m21


def merge_moments(na: Column, ma: Column, m2a: Column,
                  nb: Column, mb: Column, m2b: Column) -> tuple[Column, Column, Column]:
    """Moments of the union of two disjoint sets (either may be empty)."""
    n = na + nb
    d = F.coalesce(mb, F.lit(0.0)) - F.coalesce(ma, F.lit(0.0))
    nd = n.cast("double")
    mean = (F.when(nb == 0, ma)
            .when(na == 0, mb)
            .otherwise(ma + d * (nb.cast("double") / nd)))
    m2 = (F.when(nb == 0, m2a)
          .when(na == 0, m2b)
          .otherwise(m2a + m2b + d * d * (na.cast("double") * nb.cast("double") / nd)))
    return n, mean, m2
