"""Number handling: the cell grammar of the meter exports and finiteness tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric cell, after trimming white space: optional sign, then a decimal
# number (digits with optional point and fraction, or point and digits) with an
# optional exponent, or the words NaN / Infinity.  Letter case matters, so
# "inf", "nan" and "INFINITY" are not numbers; neither are decimal commas.
NUMERIC_TEXT = r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c) -> Column:
    """True when the text is a number under the cell grammar; false for null."""
    return F.coalesce(_col(c).rlike(NUMERIC_TEXT), F.lit(False))


def numeric_text_to_double(c) -> Column:
    """The double value of a numeric cell, null for any other text."""
    t = F.trim(_col(c), F.lit(" \t\n\r\f\u000b"))
    unsigned = F.regexp_replace(t, r"^[+-]", "")
    negative = t.startswith("-")
    special = (
        F.when(unsigned == "NaN", F.lit(float("nan")))
        .when((unsigned == "Infinity") & negative, F.lit(float("-inf")))
        .when(unsigned == "Infinity", F.lit(float("inf")))
    )
    return F.when(is_numeric_text(c), F.coalesce(special, t.try_cast("double")))


def is_finite(c) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    if isinstance(c, str):
        # One SQL expression: cheaper to build than the chained form below.
        q = f"`{c}`"
        return F.expr(f"({q} IS NOT NULL AND NOT isnan({q}) AND {q} != double('inf') "
                      f"AND {q} != double('-inf'))")
    x = _col(c)
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))


def is_infinite(c) -> Column:
    x = _col(c)
    return (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
