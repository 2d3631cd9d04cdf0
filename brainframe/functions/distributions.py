"""Tail probabilities of the normal, Student t, F and chi-square distributions.

Spark SQL has no distribution functions, so these are evaluated by pandas UDFs on
already-aggregated rows (one row per test), never on raw data. Tails are computed
directly from the regularized incomplete beta and gamma functions, so very small
p-values stay positive instead of underflowing as ``1 - cdf`` would.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 500


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_ITER * 4):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER + 1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = d if abs(d) > _TINY else _TINY
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(log_front) * h


def _ok(*v) -> bool:
    return all(x is not None and not (isinstance(x, float) and math.isnan(x)) for x in v)


def t_two_sided(t: float, df: float) -> float | None:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if not _ok(t, df) or df <= 0 or math.isinf(t):
        return 0.0 if _ok(t, df) and df > 0 else None
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def normal_two_sided(z: float) -> float | None:
    """P(|Z| > |z|) for a standard normal Z."""
    if not _ok(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def f_upper(f: float, d1: float, d2: float) -> float | None:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if not _ok(f, d1, d2) or d1 <= 0 or d2 <= 0:
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_upper(x: float, k: float) -> float | None:
    """P(X > x) for chi-square with k degrees of freedom."""
    if not _ok(x, k) or k <= 0:
        return None
    return gammaincc(k / 2.0, x / 2.0)


def _vectorize(fn, *series: pd.Series) -> pd.Series:
    frame = pd.concat([s.astype("float64") for s in series], axis=1)
    out = [fn(*row) for row in frame.itertuples(index=False, name=None)]
    return pd.Series(np.array([np.nan if v is None else v for v in out], dtype="float64"))


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(t_two_sided, t, df)


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    return _vectorize(normal_two_sided, z)


def nan_to_null_col(c):
    """pandas UDFs return NaN for "undefined"; turn it back into NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))
