"""Regional marker models and regional z-scores against numpy least squares."""

from __future__ import annotations

import math

import numpy as np
import pytest
from compare import assert_frames_match, spark_rows
from study_tables import duck

from brainframe.functions.distributions import t_two_sided
from brainframe.operators import stats
from brainframe.plans import cohort as cohort_plan
from brainframe.plans import regional as R


def _ols(x, y):
    """Least squares that drops columns aliased with earlier ones, as lm does."""
    scale = np.abs(x).max(axis=0)
    scale[scale == 0] = 1.0
    xs = x / scale
    keep = []
    for j in range(x.shape[1]):
        if np.linalg.matrix_rank(xs[:, keep + [j]], tol=1e-7) == len(keep) + 1:
            keep.append(j)
    xk = xs[:, keep]
    beta_k, *_ = np.linalg.lstsq(xk, y, rcond=None)
    resid = y - xk @ beta_k
    df = len(y) - len(keep)
    sigma2 = resid @ resid / df if df > 0 else np.nan
    _, r = np.linalg.qr(xk)
    rinv = np.linalg.inv(r)
    se_k = np.sqrt(np.diag(sigma2 * (rinv @ rinv.T)))
    beta = np.full(x.shape[1], np.nan)
    se = np.full(x.shape[1], np.nan)
    beta[keep] = beta_k / scale[keep]
    se[keep] = se_k / scale[keep]
    return beta, se, df


def _close(a, b, rel):
    if b is None or np.isnan(b):
        return a is None or np.isnan(a)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def _z(v):
    return (v - v.mean()) / v.std(ddof=1)


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    cohort = cohort_plan.cohort_frame(spark, sf001)
    regional = R.read_table(spark, sf001, "regional")
    rows = R.model_rows(cohort, regional).toPandas()
    return rows, R.regional_models_of(cohort, regional).toPandas()


def test_regional_models_match_lstsq(fitted):
    rows, got = fitted
    assert list(got.columns) == R.OUTPUT_COLUMNS
    assert got.region.max() < R.REGION_LIMIT
    keyed = got.set_index(R.KEYS)
    for key, g in list(rows.groupby(R.KEYS))[::37][:12]:
        rec = keyed.loc[key]
        base = [np.ones(len(g))] + [g[c].to_numpy(float) for c in R.COVARIATES]
        x = np.column_stack(base + [g.wmhv, g.ad, g.wmhv * g.ad])
        beta, se, df = _ols(x, g.value.to_numpy(float))
        for name, i in (("ad", 9), ("wmhv", 8), ("interaction", 10)):
            assert _close(rec[f"b_{name}"], beta[i], 1e-6)
            assert _close(rec[f"b_se_{name}"], se[i], 1e-6)
            if not np.isnan(se[i]):
                assert math.isclose(rec[f"b_p_{name}"], t_two_sided(beta[i] / se[i], df), rel_tol=1e-5, abs_tol=1e-12)
        zs = {c: _z(g[c].to_numpy(float)) for c in R.STANDARDIZED}
        xz = np.column_stack([np.ones(len(g)), zs["age"], g.sex, zs["education"], g.hypertension, g.diabetes,
                              zs["icv"], g.abeta_status, zs["wmhv"], zs["ad"], zs["wmhv"] * zs["ad"]]).astype(float)
        bz, sez, _ = _ols(xz, _z(g.value.to_numpy(float)))
        for name, i in (("ad", 9), ("wmhv", 8), ("interaction", 10)):
            assert _close(rec[f"beta_{name}"], bz[i], 1e-6)
            assert _close(rec[f"beta_se_{name}"], sez[i], 1e-6)


def test_fdr_columns(fitted):
    _, got = fitted
    for c in R.P_COLUMNS:
        ok = got.dropna(subset=[c])
        assert (ok[f"{c}_fdr"] >= ok[c] - 1e-15).all() and (ok[f"{c}_fdr"] <= 1).all()
    fam = got[(got.measure == got.measure.iloc[0]) & (got.marker == got.marker.iloc[0])].dropna(subset=["b_p_ad"])
    p = fam.b_p_ad.to_numpy()
    order = np.argsort(p)
    m = len(p)
    adj = np.minimum.accumulate((p[order] * m / np.arange(1, m + 1))[::-1])[::-1]
    want = np.empty(m)
    want[order] = np.minimum(adj, 1)
    assert np.allclose(fam.b_p_ad_fdr.to_numpy(), want, rtol=1e-12)


def test_fdr_ties_and_nulls(spark):
    rows = [("a", 0.01), ("a", 0.04), ("a", 0.04), ("a", None), ("a", 0.5)]
    df = spark.createDataFrame(rows, "g string, p double")
    got = sorted((r.p, r.p_fdr) for r in stats.fdr_adjust(df, ["p"], ["g"]).collect() if r.p is not None)
    # m = 4 non-null tests: 0.01*4/1 = 0.04, ties at 0.04 share min(0.04*4/3, 0.04*4/2) = 0.0533.
    assert got[0] == (0.01, 0.04)
    assert math.isclose(got[1][1], 0.04 * 4 / 3) and math.isclose(got[2][1], 0.04 * 4 / 3)
    assert math.isclose(got[3][1], 0.5)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_standardize_regional_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    got = spark_rows(R.standardize_regional(spark, tables))
    want = duck(tables).sql(R.STANDARDIZE_REGIONAL_SQL).df()
    assert_frames_match(got, want.astype(object).where(want.notna(), None))
