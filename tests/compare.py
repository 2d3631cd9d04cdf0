"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        scale = 10 ** (digits - 1 - int(math.floor(math.log10(abs(v)))))
        return round(v * scale) / scale
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, cols, digits: int = 9):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9, rel: float = 1e-7):
    """Same columns and the same multiset of rows, doubles compared to ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = rows(actual, list(actual.columns), digits)
    e = rows(expected, list(expected.columns), digits)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df) -> pd.DataFrame:
    """Collect a small Spark result to pandas, nulls as None."""
    pdf = df.toPandas()
    return pdf.astype(object).where(pd.notna(pdf), None)
