"""Broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension side may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (one cheap count job
    that stops reading once the limit is passed)."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    When the side fits, it is broadcast and ``big`` is never shuffled, so a hot
    join key cannot pile up in one task.  Otherwise a shuffle join is planned
    and adaptive execution splits skewed partitions.
    """
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)


def cross_small(big: DataFrame, small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Pair every row of ``big`` with every row of a small dimension table.

    The output is the product by definition; broadcasting keeps it a map-side
    step.  A dimension that does not fit is still paired, without broadcast.
    """
    if fits_broadcast(small, max_rows):
        return big.crossJoin(F.broadcast(small))
    return big.crossJoin(small)
