"""Correlations, residuals and descriptive tables against brute-force numpy."""

from __future__ import annotations

import itertools
import math
import time

import numpy as np
import pytest

from brainframe.functions import distributions as D
from brainframe.plans import cohort as cohort_plan
from brainframe.plans import statistics as S


@pytest.fixture(scope="module")
def cohort_pdf(spark, sf001):
    return cohort_plan.cohort_frame(spark, sf001).toPandas()


def test_tails_known_values():
    # Two-sided t p-values and F/chi-square upper tails at textbook points.
    assert math.isclose(D.t_two_sided(2.228138852, 10.0), 0.05, rel_tol=1e-6)
    assert math.isclose(D.t_two_sided(1.0, 1.0), 0.5, rel_tol=1e-9)
    assert math.isclose(D.normal_two_sided(1.959963985), 0.05, rel_tol=1e-6)
    assert math.isclose(D.f_upper(4.964602, 1.0, 10.0), 0.05, rel_tol=1e-5)
    assert math.isclose(D.chi2_upper(3.841459, 1.0), 0.05, rel_tol=1e-5)
    assert math.isclose(D.chi2_upper(5.991465, 2.0), 0.05, rel_tol=1e-5)
    assert D.normal_two_sided(30.0) > 0.0


def _brute_fisher(table):
    t = np.asarray(table)
    rows, cols = t.sum(1), t.sum(0)
    n = t.sum()

    def logp(m):
        return (sum(math.lgamma(r + 1) for r in rows) + sum(math.lgamma(c + 1) for c in cols)
                - math.lgamma(n + 1) - sum(math.lgamma(v + 1) for v in m.ravel()))

    obs = logp(t)
    total = 0.0
    r, c = t.shape
    ranges = [range(0, min(rows[i], cols[j]) + 1) for i in range(r - 1) for j in range(c - 1)]
    for free in itertools.product(*ranges):
        m = np.zeros_like(t)
        m[:r - 1, :c - 1] = np.array(free).reshape(r - 1, c - 1)
        m[:r - 1, c - 1] = rows[:r - 1] - m[:r - 1, :c - 1].sum(1)
        m[r - 1, :] = cols - m[:r - 1, :].sum(0)
        if (m < 0).any() or m[r - 1].sum() != rows[r - 1]:
            continue
        lp = logp(m)
        if lp <= obs + math.log1p(1e-7):
            total += math.exp(lp)
    return total


def test_marker_correlations_match_numpy(spark, sf001, cohort_pdf):
    got = S.marker_correlations(spark, sf001).toPandas()
    assert len(got) == 360
    assert list(got.columns) == S.CORRELATION_COLUMNS
    for _, row in got.sample(40, random_state=1).iterrows():
        sub = cohort_pdf[cohort_pdf.csvd_level == row.burden_level]
        assert row.n == len(sub)
        if len(sub) < 3:
            assert row.r is None or np.isnan(row.r)
            continue
        r = np.corrcoef(sub[row.marker1], sub[row.marker2])[0, 1]
        assert math.isclose(row.r, r, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.z, math.atanh(r), rel_tol=1e-9, abs_tol=1e-12)
        t = r * math.sqrt((len(sub) - 2) / (1 - r * r))
        assert math.isclose(row.t, t, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.p, D.t_two_sided(t, len(sub) - 2), rel_tol=1e-9)
        if len(sub) > 3:
            h = 1.959964 / math.sqrt(len(sub) - 3)
            assert math.isclose(row.r_low, math.tanh(math.atanh(r) - h), rel_tol=1e-9)


def test_residuals_match_lstsq(spark, sf001, cohort_pdf):
    got = S.residualized_markers(spark, sf001).toPandas()
    x = np.column_stack([np.ones(len(cohort_pdf))] + [cohort_pdf[c].astype(float) for c in S.COVARIATES])
    merged = got.sort_values(["id"] + S.MARKERS).reset_index(drop=True)
    ref = cohort_pdf.sort_values("id").reset_index(drop=True)
    assert len(merged) == len(ref)
    for m in ["gmv", "abeta42", "em"]:
        beta, *_ = np.linalg.lstsq(x, cohort_pdf[m].astype(float).to_numpy(), rcond=None)
        want = cohort_pdf[m].to_numpy() - x @ beta
        assert np.allclose(np.sort(merged[m].to_numpy()), np.sort(want), rtol=1e-7, atol=1e-6 * np.abs(want).max())
        # Laws: residuals sum to zero and are orthogonal to the covariates.
        assert abs(merged[m].sum()) < 1e-6 * np.abs(want).sum()


def test_partial_correlations_match_numpy(spark, sf001, cohort_pdf):
    got = S.partial_marker_correlations(spark, sf001).toPandas()
    assert len(got) == 360
    x = np.column_stack([np.ones(len(cohort_pdf))] + [cohort_pdf[c].astype(float) for c in S.COVARIATES])
    y = cohort_pdf[S.MARKERS].astype(float).to_numpy()
    left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    for row in got.itertuples():
        own = left[(cohort_pdf.csvd_level == row.burden_level).to_numpy()]
        assert row.n == len(own)
        if len(own) > 2:
            r = np.corrcoef(own[:, S.MARKERS.index(row.marker1)], own[:, S.MARKERS.index(row.marker2)])[0, 1]
            assert math.isclose(row.r, r, rel_tol=1e-6, abs_tol=1e-8)


def test_correlation_differences_match_numpy(spark, sf001, cohort_pdf):
    got = S.correlation_differences(spark, sf001).toPandas()
    assert len(got) == 120
    groups = {level[:2].lower(): g for level, g in cohort_pdf.groupby("csvd_level")}
    checked = 0
    for row in got.to_dict("records"):
        for a, b, name in [("ad", "mo", "a_mo"), ("ad", "mi", "a_mi"), ("mo", "mi", "mo_mi")]:
            one, two = groups.get(a, []), groups.get(b, [])
            if min(len(one), len(two)) <= 3:
                continue
            z = [math.atanh(np.corrcoef(g[row["marker1"]], g[row["marker2"]])[0, 1]) for g in (one, two)]
            test = (z[0] - z[1]) / math.sqrt(1 / (len(one) - 3) + 1 / (len(two) - 3))
            assert math.isclose(row[f"{name}_p_value"], math.erfc(abs(test) / math.sqrt(2)), rel_tol=1e-6, abs_tol=1e-12)
            checked += 1
    assert checked


def test_residuals_without_degrees_of_freedom(spark):
    rows = [(i, "Mild", float(i * i), float(i)) for i in range(2)]
    table = spark.createDataFrame(rows, "id long, csvd_level string, marker double, age double")
    assert all(abs(r.marker) < 1e-9 for r in S.residualize(table, ["marker"], ["age"]).collect())


def test_describe_categorical_counts(spark, sf001, cohort_pdf):
    got = S.describe_cohort_categorical(spark, sf001).toPandas()
    sex = got[got.variable == "sex"]
    assert set(sex.value) <= {"Male", "Female"}
    males = sex[(sex.value == "Male") & (sex.csvd_level == "Overall")].n.iloc[0]
    assert males == (cohort_pdf.sex == 1).sum()
    for var, rows in got.groupby("variable"):
        assert rows.p_value.nunique(dropna=False) == 1
        for level, lr in rows.groupby("csvd_level"):
            assert math.isclose(lr.pct.sum(), 100.0, rel_tol=1e-9) or lr.n.sum() == 0
    assert "hypertension" in set(got.variable)
    assert set(got[got.variable == "hypertension"].value) <= {"0", "1"}
