"""Order-insensitive comparison of a Spark result with an expected table."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: v.hex() if isinstance(v, (bytes, bytearray))
                              else (tuple(v) if isinstance(v, (list, np.ndarray)) else v))
        if str(df[c].dtype).startswith("datetime64"):
            s = pd.to_datetime(df[c])
            df[c] = s.dt.tz_convert(None) if s.dt.tz is not None else s
    return df


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same rows in any order; doubles within ``rtol``; NaN and null alike."""
    cols = list(actual.columns)
    a = _norm(actual)
    b = _norm(expected[cols])
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            x, y = x.astype(float), y.astype(float)
            bad = ~(np.isclose(x, y, rtol=rtol, atol=1e-12) | (x.isna() & y.isna()) | (x == y))
        else:
            bad = ~((x.astype(str) == y.astype(str)) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c}: {int(bad.sum())} differ, e.g. {list(x[bad][:3])} vs {list(y[bad][:3])}"
