"""Timestamps and epoch milliseconds, the wire format's time unit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(c) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP (null stays null)."""
    return F.unix_millis(_col(c).cast("timestamp"))


# Timestamps hold microseconds in a long; whole seconds beyond this do not fit.
_MAX_SECONDS = 9_223_372_036_854


def from_epoch_millis(c) -> Column:
    """Epoch milliseconds as a TIMESTAMP; null where no timestamp can hold them."""
    x = _col(c).cast("long")
    return F.when(x.between(-_MAX_SECONDS * 1000, _MAX_SECONDS * 1000), F.timestamp_millis(x))


def from_epoch_seconds_text(c) -> Column:
    """Text holding whole epoch seconds (optional sign, digits only) as a TIMESTAMP.

    Null for other text, and for numbers that no timestamp can hold.
    """
    x = F.trim(_col(c))
    seconds = F.when(x.rlike(r"^[+-]?[0-9]+\z"), x.try_cast("long"))
    return F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS), F.timestamp_seconds(seconds))
