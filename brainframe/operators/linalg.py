"""Small dense solves on aggregated cross-products (runs inside pandas UDFs).

A least-squares fit is reduced to its sufficient statistics X'WX, X'Wy, y'Wy and the
weight total before it reaches Python, so each solve sees a p x p matrix whatever
the number of rows. Terms are tested for aliasing in order, as ``lm`` does: a term
whose scaled residual norm, after projecting out the terms accepted before it, is
below the tolerance is aliased and gets a NULL estimate.
"""

from __future__ import annotations

import math

import numpy as np

from brainframe.functions.distributions import t_two_sided

ALIAS_TOL = 1e-9


def unpack_upper(flat, p: int) -> np.ndarray:
    """Symmetric p x p matrix from its row-major upper triangle."""
    m = np.zeros((p, p))
    iu = np.triu_indices(p)
    m[iu] = np.asarray(flat, dtype=float)
    return m + np.triu(m, 1).T


def accepted_terms(xtx: np.ndarray, tol: float = ALIAS_TOL) -> list[int]:
    """Indices of non-aliased terms, tested in column order on the scaled matrix."""
    p = xtx.shape[0]
    diag = np.diag(xtx).copy()
    keep: list[int] = []
    for k in range(p):
        if not diag[k] > 0:
            continue
        d = np.sqrt(diag[[*keep, k]])
        sub = xtx[np.ix_([*keep, k], [*keep, k])] / np.outer(d, d)
        if keep:
            a = sub[:-1, :-1]
            b = sub[:-1, -1]
            try:
                coef = np.linalg.solve(a, b)
            except np.linalg.LinAlgError:
                continue
            resid = sub[-1, -1] - b @ coef
        else:
            resid = sub[-1, -1]
        if resid > tol:
            keep.append(k)
    return keep


def solve(xtx: np.ndarray, xty: np.ndarray, yty: float, n: float, tol: float = ALIAS_TOL):
    """Least-squares estimates and standard errors from cross-products.

    Returns (estimate, se, df, rank); aliased terms are NaN, and se is NaN when there
    are no residual degrees of freedom.
    """
    p = xtx.shape[0]
    est = np.full(p, np.nan)
    se = np.full(p, np.nan)
    keep = accepted_terms(xtx, tol)
    rank = len(keep)
    df = n - rank
    if rank == 0:
        return est, se, df, rank
    a = xtx[np.ix_(keep, keep)]
    d = np.sqrt(np.diag(a))
    a_s = a / np.outer(d, d)
    b_s = xty[keep] / d
    try:
        inv_s = np.linalg.inv(a_s)
    except np.linalg.LinAlgError:
        return est, se, df, rank
    beta_s = inv_s @ b_s
    beta = beta_s / d
    est[keep] = beta
    if df > 0:
        rss = max(float(yty - beta @ xty[keep]), 0.0)
        sigma2 = rss / df
        var = sigma2 * np.diag(inv_s) / (d * d)
        se[keep] = np.sqrt(np.maximum(var, 0.0))
    return est, se, df, rank


def coefficient_rows(xtx_flat, xty, yty, n, terms: list[str]):
    """Per-term (term, estimate, se, t, p, df, rank) tuples for one fit.

    Aliased terms have no estimate; without degrees of freedom estimates have no error.
    """
    p = len(terms)
    xtx = unpack_upper(xtx_flat, p)
    est, se, df, rank = solve(xtx, np.asarray(xty, dtype=float), float(yty), float(n))
    rows = []
    for i, term in enumerate(terms):
        e, s = est[i], se[i]
        if np.isnan(e):
            rows.append((term, None, None, None, None, df, rank))
            continue
        if np.isnan(s) or s <= 0:
            rows.append((term, float(e), None if np.isnan(s) else float(s), None, None, df, rank))
            continue
        t = float(e / s)
        rows.append((term, float(e), float(s), t, t_two_sided(t, float(df)), df, rank))
    return rows


def safe(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v
