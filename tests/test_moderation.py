"""Moderation models: tertiles, trimming, interaction fits and the bootstrap."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from compare import assert_frames_match, spark_rows
from study_tables import duck

from brainframe.operators import bootstrap
from brainframe.plans import moderation as MD


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tertiles_and_trim_counts_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    for name, sql in [("tertile_groups", MD.TERTILE_GROUPS_SQL),
                      ("moderation_trim_counts", MD.MODERATION_TRIM_COUNTS_SQL)]:
        got = spark_rows(getattr(MD, name)(spark, tables))
        want = con.sql(sql).df()
        assert_frames_match(got, want.astype(object).where(want.notna(), None))


def test_approx_tertile_cut_ranks(spark, sf001):
    got = MD.tertile_groups_approx(spark, sf001).toPandas()
    exact = MD.tertile_groups(spark, sf001).toPandas()
    n = len(got)
    assert n == len(exact)
    v = np.sort(got.wmhv.to_numpy())
    for level in (1, 2):
        lo = got[got.wmhv_level >= level].wmhv.min()
        rank = np.searchsorted(v, lo)
        assert abs(rank - level * n / 3) <= max(0.01 * n, 1)
    # Equal values share a level.
    assert got.groupby("wmhv").wmhv_level.nunique().max() == 1


def _lstsq(x, y):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return beta


@pytest.fixture(scope="module")
def design(spark, sf001):
    return MD.moderation_design(spark, sf001)


def test_interaction_coefficients_match_lstsq(spark, design):
    rows = design.toPandas()
    coefs = MD.interaction_coefficients_of(design).toPandas()
    assert len(coefs) == 96 * 13
    for key, g in list(rows.groupby(MD.MODEL_KEYS))[::17]:
        x = g[MD.SAFE_TERMS].to_numpy(float)
        if np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        beta = _lstsq(x, g.y.to_numpy(float))
        c = coefs.set_index(MD.MODEL_KEYS).loc[key].set_index("term").estimate
        for i, t in enumerate(MD.TERMS):
            assert math.isclose(c[t], beta[i], rel_tol=1e-7, abs_tol=1e-10)


def test_bootstrap_moments_equal_brute_force(spark):
    # Made-up rows: two models of different sizes; the weighted sums per replicate must
    # equal X'WX computed row by row from the same draws.
    rng = np.random.default_rng(0)
    recs = []
    for model, n in (("a", 37), ("b", 11)):
        for _ in range(n):
            recs.append((model, 1.0, float(rng.normal()), float(rng.integers(0, 2)), float(rng.normal())))
    df = spark.createDataFrame(recs, "m string, c double, x1 double, x2 double, y double")
    for method in ("multinomial", "poisson"):
        mom = bootstrap.replicate_moments(df, ["m"], ["c", "x1", "x2"], "y", 40, 7, method, chunk_rows=10).toPandas()
        assert len(mom) == 80
        names = bootstrap.moment_names(3)
        for model, n in (("a", 37), ("b", 11)):
            sub = mom[mom.m == model]
            total = sub["m0_0"].to_numpy()
            if method == "multinomial":
                assert np.all(total == n)
            else:
                assert abs(total.mean() - n) < 4 * math.sqrt(n / 40) + 1
            coef, weights = bootstrap.solve_moments(sub[names].to_numpy(), 3)
            assert np.allclose(weights[:, 0], total)


def test_bootstrap_slopes_cover_full_sample(spark, design):
    reps = MD.replicate_slopes(design, replicates=200, seed=5).toPandas()
    assert len(reps) == 96 * 200
    full = MD.full_sample_slopes(MD.interaction_coefficients_of(design)).toPandas().set_index(MD.MODEL_KEYS)
    means = reps.groupby(MD.MODEL_KEYS)[MD.SLOPE_NAMES].mean()
    sds = reps.groupby(MD.MODEL_KEYS)[MD.SLOPE_NAMES].std()
    close = 0
    for key in full.index:
        m, s = means.loc[key], sds.loc[key]
        for name, col in zip(MD.SLOPE_NAMES, ["slope_mild", "slope_moderate", "slope_advanced"]):
            if not np.isnan(full.loc[key, col]) and s[name] > 0:
                close += abs(m[name] - full.loc[key, col]) <= 1.0 * s[name]
    assert close >= 0.8 * 96 * 3


def test_slopes_table_columns(spark, design):
    table = MD.slopes_table(design, "poisson", replicates=50, seed=3)
    assert table.columns == MD.SLOPE_COLUMNS
    pdf = table.toPandas()
    assert len(pdf) == 96
    ok = pdf.dropna(subset=["lower_ci_burden0"])
    assert (ok.lower_ci_burden0 <= ok.upper_ci_burden0).all()


def test_replicates_that_cannot_be_solved():
    # One replicate's terms depend on each other, exactly or nearly; its neighbours are sound.
    rng = np.random.default_rng(1)
    good = np.column_stack([np.ones(30), rng.normal(size=(30, 2)), rng.normal(size=30)])
    for gap in (0.0, 1e-9):
        bad = good.copy()
        bad[:, 2] = 2 * bad[:, 1] + gap * rng.normal(size=30)
        moments = np.array([[v[:, i] @ v[:, j] for i, j in bootstrap.upper_pairs(4)] for v in (good, bad, good)])
        coef, _ = bootstrap.solve_moments(moments, 3)
        assert np.allclose(coef[[0, 2]], np.linalg.lstsq(good[:, :3], good[:, 3], rcond=None)[0])
        assert np.isnan(coef[1, 2])
        assert np.allclose(coef[1, :2], np.linalg.lstsq(bad[:, :2], bad[:, 3], rcond=None)[0])


def test_blocks_of_a_chunk_draw_every_row_alike(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "ROW_BLOCK", 7)
    rows = spark.createDataFrame([("a", 1.0, float(i)) for i in range(50)], "m string, c double, y double")
    sums = bootstrap.replicate_moments(rows, ["m"], ["c"], "y", 2000, 3).toPandas()
    assert len(sums) == 2000 and (sums["m0_0"] == 50).all()
    means = sums["m0_1"] / 50
    assert abs(means.mean() - 24.5) < 0.2 and abs(means.std() - 14.43 / math.sqrt(50)) < 0.15


def test_drawn_weights_cost_little_more_than_their_draws():
    rng, draws = np.random.default_rng(5), np.full(100, 2000)
    weights = bootstrap.draw_weights(rng, np.array([0, 5, 70_000]), 7)
    assert weights.sum(axis=1).tolist() == [0, 5, 70_000]
    assert (np.abs(weights[2] - 10_000) < 500).all()

    def seconds(draw):
        times = []
        for _ in range(7):
            start = time.process_time()
            draw()
            times.append(time.process_time() - start)
        return min(times)

    uniform = np.full(2000, 1 / 2000)
    assert seconds(lambda: bootstrap.draw_weights(rng, draws, 2000)) < seconds(lambda: rng.multinomial(draws, uniform)) / 2
