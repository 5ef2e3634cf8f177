"""Per-stock regressions against numpy, singular designs, and the Sharpe screen."""

import math
import random

import numpy as np
import pytest

from equisift.config import FACTORS
from equisift.operators import factors as FX

OBS = "ticker string, week_end date, ret double, y double, " + ", ".join(f"{f} double" for f in FACTORS)


def _obs(spark, data):
    import datetime as dt

    rows = []
    for t, mat in data.items():
        for i, (y, xs) in enumerate(mat):
            rows.append((t, dt.date(2020, 1, 3) + dt.timedelta(days=7 * i), y + 0.065 / 52, y, *xs))
    return spark.createDataFrame(rows, OBS)


def _random_stock(rng, n, coefs, noise=0.01):
    mat = []
    for _ in range(n):
        xs = [rng.gauss(0.001, 0.02) for _ in FACTORS]
        y = coefs[0] + sum(c * x for c, x in zip(coefs[1:], xs)) + rng.gauss(0, noise)
        mat.append((y, xs))
    return mat


def test_betas_match_numpy_lstsq(spark):
    rng = random.Random(7)
    data = {"A": _random_stock(rng, 120, [0.001, 1.2, 0.3, -0.2, 0.1, 0.0, 0.5]), "B": _random_stock(rng, 60, [0.0, 0.8, 0, 0, 0, 0, 0])}
    fits = {r.ticker: r for r in FX.factor_model_fits(_obs(spark, data)).collect()}
    for t, mat in data.items():
        y = np.array([m[0] for m in mat])
        X = np.column_stack([np.ones(len(mat)), np.array([m[1] for m in mat])])
        beta = np.linalg.lstsq(X, y, rcond=None)[0]
        r = fits[t]
        assert r.n_obs == len(mat)
        assert math.isclose(r.alpha, beta[0], rel_tol=1e-9, abs_tol=1e-12)
        for j, f in enumerate(FACTORS):
            assert math.isclose(getattr(r, f"beta_{f}"), beta[j + 1], rel_tol=1e-9, abs_tol=1e-12)
        means = X[:, 1:].mean(axis=0)
        er = 0.065 + 52 * float(beta[1:] @ means)
        assert math.isclose(r.expected_return, er, rel_tol=1e-9)
        assert math.isclose(r.expected_sharpe, (er - 0.065) / (math.sqrt(52) * y.std(ddof=1)), rel_tol=1e-9)


def test_noise_free_coefficients(spark):
    rng = random.Random(3)
    mat = []
    for _ in range(40):
        xs = [rng.gauss(0, 0.02) for _ in FACTORS]
        mat.append((0.001 + 1.5 * xs[0] - 0.5 * xs[1], xs))
    r = FX.factor_model_fits(_obs(spark, {"A": mat})).first()
    assert math.isclose(r.alpha, 0.001, abs_tol=1e-12)
    assert math.isclose(r.beta_mkt_rf, 1.5, rel_tol=1e-9) and math.isclose(r.beta_smb, -0.5, rel_tol=1e-9)
    assert abs(r.beta_hml) < 1e-9


@pytest.mark.parametrize("kind", ["repeated", "constant", "too_few"])
def test_singular_or_short_fits_are_null(spark, kind):
    rng = random.Random(11)
    mat = []
    n = 7 if kind == "too_few" else 50
    for _ in range(n):
        xs = [rng.gauss(0, 0.02) for _ in FACTORS]
        if kind == "repeated":
            xs[5] = xs[0]
        if kind == "constant":
            xs[2] = 0.01
        mat.append((rng.gauss(0.002, 0.03), xs))
    r = FX.factor_model_fits(_obs(spark, {"A": mat})).first()
    assert r.alpha is None and r.beta_mkt_rf is None and r.expected_return is None and r.expected_sharpe is None
    assert r.n_obs == n


def test_one_factor_fit_and_betas_for_a_subset(spark):
    rng = random.Random(5)
    data = {"A": _random_stock(rng, 30, [0.001, 0.9, 0, 0, 0, 0, 0])}
    obs = _obs(spark, data)
    r = FX.factor_betas(obs, ["mkt_rf"]).first()
    y = np.array([m[0] for m in data["A"]])
    x = np.array([m[1][0] for m in data["A"]])
    slope = np.polyfit(x, y, 1)[0]
    assert math.isclose(r.beta_mkt_rf, slope, rel_tol=1e-9) and r.beta_smb is None


def test_sharpe_filter_is_strict_and_monotone(spark):
    uni = spark.createDataFrame(
        [(f"I{i}", f"T{i}", f"S{i}", "n", "NSE", i) for i in range(5)],
        "isin string, ticker string, symbol string, name string, exchange string, ord long",
    )
    fits = spark.createDataFrame(
        [("T0", 1.0, 0.1), ("T1", 1.01, 0.1), ("T2", float("nan"), 0.1), ("T3", None, 0.1), ("T4", 2.0, None)],
        "ticker string, expected_sharpe double, expected_return double",
    )
    assert [r.ticker for r in FX.sharpe_filter(uni, fits, 1.0).collect()] == ["T1"]
    sweep = FX.sharpe_threshold_sweep(fits, [0.0, 0.5, 1.0, 1.5, 3.0]).orderBy("threshold").collect()
    passes = [r.n_pass for r in sweep]
    assert passes == sorted(passes, reverse=True) and passes[0] == 3 and sweep[0].n_fitted == 3


def test_approx_quantiles_are_monotone_and_close(spark):
    vals = [i / 100 for i in range(1000)]
    fits = spark.createDataFrame([(v,) for v in vals], "expected_sharpe double")
    q = FX.approx_sharpe_quantiles(fits, [0.05 * i for i in range(1, 20)]).orderBy("q").collect()
    got = [r.value for r in q]
    assert got == sorted(got)
    for r in q:
        rank = sum(v <= r.value for v in vals)
        assert abs(rank - r.q * len(vals)) <= 0.01 * len(vals) + 1


def test_fits_keep_one_number_for_each_pair(spark, capsys):
    rng = np.random.default_rng(8)
    weeks = rng.normal(0, 0.02, (40, 6))
    returns = {"FLAT": np.full(40, 0.001), "INF": np.r_[np.inf, weeks[1:, 0]], "SPIKE": np.r_[1e6, weeks[1:, 0]]}
    rows = [(t, float(y), *map(float, x)) for t, ys in returns.items() for y, x in zip(ys, weeks)]
    fits = FX.factor_model_fits(spark.createDataFrame(rows, ["ticker", "y", *FACTORS]))
    fits.explain()
    assert "covar" not in capsys.readouterr().out
    found = {r.ticker: r for r in fits.collect()}
    assert found["FLAT"].expected_sharpe is None and found["INF"].expected_sharpe is None
    y, x = returns["SPIKE"], np.c_[np.ones(40), weeks]
    betas = np.linalg.lstsq(x, y, rcond=None)[0][1:]
    assert np.isclose(found["SPIKE"].expected_sharpe, np.sqrt(52) * betas @ weeks.mean(0) / y.std(ddof=1), rtol=1e-8)
