"""Recovery and exactness tests of the per-series model kernels.

Inputs are seeded synthetic series with known structure, made up for the
tests.
"""

from __future__ import annotations

import math

import numpy as np

from tempora.operators import diagnostics as dg
from tempora.operators import forecasting as fc
from tempora.operators import gaussian_process as gp


def arma(n, phi, theta, seed=0):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = phi * y[t - 1] + e[t] + theta * e[t - 1]
    return y


def test_unit_root_tests_single_out_the_walk():
    rng = np.random.default_rng(4)
    walk = np.cumsum(rng.normal(size=600))
    ar1 = arma(600, 0.3, 0.0, seed=5)
    assert dg.adf_statistic(walk)["p_value"] > 0.05
    assert dg.adf_statistic(ar1)["p_value"] < 0.01
    assert dg.kpss_statistic(walk)["stationary"] is False
    assert dg.kpss_statistic(ar1)["stationary"] is True


def test_durbin_levinson_on_ar1():
    r = 0.6 ** np.arange(6)
    p = dg._durbin_levinson(r)
    assert abs(p[1] - 0.6) < 1e-12 and np.allclose(p[2:], 0, atol=1e-12)


def test_holt_winters_never_worse_than_default_weights():
    rng = np.random.default_rng(6)
    y = 10 + 0.1 * np.arange(200) + np.tile([0, 1, 2, 1, 0, -1, -3.0], 29)[:200] + rng.normal(0, .2, 200)
    a, b, g, sse, fc7 = fc.holt_winters_fit(y)
    ref, *_ = fc.holt_winters_sse(y, np.array([0.5]), np.array([0.1]), np.array([0.1]))
    again, *_ = fc.holt_winters_sse(y, np.array([a]), np.array([b]), np.array([g]))
    assert sse <= ref[0] + 1e-9 and abs(again[0] - sse) < 1e-6 and len(fc7) == 7


def test_multiplicative_season_grows_with_the_level():
    t = np.arange(210)
    y = (50 + t) * np.tile([0.5, 1.0, 1.5, 1.2, 0.8, 1.0, 1.0], 30)
    ahead = (50 + np.arange(210, 217)) * np.array([0.5, 1.0, 1.5, 1.2, 0.8, 1.0, 1.0])
    by_factor, by_sum = (fc.holt_winters_fit(y, multiplicative=m)[4] for m in (True, False))
    assert np.abs(by_factor - ahead).max() < 2 < np.abs(by_sum - ahead).max()


def test_kpss_around_a_line():
    y = arma(600, 0.3, 0.0, seed=5) + 0.05 * np.arange(600)
    walk = np.cumsum(np.random.default_rng(4).normal(size=600))
    assert dg.kpss_statistic(y)["stationary"] is False and dg.kpss_statistic(y, trend=True)["stationary"] is True
    assert dg.kpss_statistic(walk, trend=True)["stationary"] is False


def test_hmm_labels_the_tail_and_returns_short_series_without_states(spark):
    rows = [("long", k, float(k // 25 % 2 * 5 + 0.1 * math.sin(k))) for k in range(250)] + [("short", k, 1.0) for k in range(4)]
    got = fc.hmm_regimes(spark.createDataFrame(rows, "key string, t int, y double"), ["key"], "t", "y", states=2).collect()
    tail = {r.t: r for r in got if r.key == "long"}
    assert sorted(tail) == list(range(200, 250)) and all(r.state == k // 25 % 2 for k, r in tail.items())
    assert all(abs(r.state_mean - 5 * r.state) < 0.1 for r in tail.values())
    assert [(r.t, r.state, r.state_mean) for r in got if r.key == "short"] == [(3, None, None)]


def test_hmm_recovers_two_levels():
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(0, 0.1, 300), rng.normal(5, 0.1, 300)] * 2)
    _pi, _A, mu, var = fc.hmm_fit(x, k=2)
    assert abs(mu[0]) < 0.05 and abs(mu[1] - 5) < 0.05


def test_gp_interpolates_noise_free_points():
    x = np.array([-4, -3, -2, -1, 1.0])
    y = np.sin(x)
    mean, sd = gp.posterior(x, y, np.full(5, 1e-10), x, 1.0, 1.0)
    assert np.allclose(mean, y, atol=1e-5) and np.all(sd < 1e-3)


def test_merging_equal_inputs_keeps_posterior_and_shifts_likelihood(spark):
    rng = np.random.default_rng(8)
    x = np.repeat(np.arange(10.0), 3)
    y = np.sin(x / 3) + rng.normal(0, 0.1, 30)
    noise = rng.uniform(0.01, 0.05, 30)
    df = spark.createDataFrame([("s", float(a), float(b), float(c)) for a, b, c in zip(x, y, noise)],
                               "k string, x double, y double, noise double")
    m = gp.merge_same_inputs(df, ["k"], "x", "y", "noise").orderBy("x").toPandas()
    grid = np.linspace(-1, 10, 7)
    full_mean, full_sd = gp.posterior(x, y, noise, grid, 2.0, 1.5)
    mx, my, mn = m["x"].to_numpy(), m["y"].to_numpy(), m["noise"].to_numpy()
    mean, sd = gp.posterior(mx, my, mn, grid, 2.0, 1.5)
    assert np.allclose(mean, full_mean, atol=1e-9) and np.allclose(sd, full_sd, atol=1e-9)
    for l, s in [(2.0, 1.5), (0.5, 0.3)]:
        full = gp.neg_log_likelihood(x, y, noise, l, s)
        merged = gp.neg_log_likelihood(mx, my, mn, l, s) + m["nll_offset"].sum()
        assert math.isclose(full, merged, rel_tol=1e-9, abs_tol=1e-9)


def test_fuzzy_sets_nearest_centre_ties_low():
    s = fc.fuzzy_sets(np.array([0.0, 0.5, 0.51, 1.0, 2.0, -1.0]), 0.0, 2.0, 3)
    assert s.tolist() == [0, 0, 1, 1, 2, 0]


def test_pooled_forest_predicts_every_scored_row(spark, small_dir):
    from pyspark.sql import functions as F

    from tempora.plans import sales_models

    out = sales_models.pooled_random_forest(spark, small_dir, n_trees=10, max_depth=4)
    frame, xcols = sales_models.model_frame(spark, small_dir)
    want = frame.dropna(subset=xcols).filter(F.col("split") != "train").count()
    assert out.count() == want and out.filter(F.col("prediction").isNull()).count() == 0
