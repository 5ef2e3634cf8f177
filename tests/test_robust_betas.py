"""Robust factor exposures: wrong prices don't move them, and their defining equations hold."""

import numpy as np

from conftest import data_dir
from equisift.config import FACTORS
from equisift.operators import factors as FX
from equisift.operators.robust import BISQUARE, robust_factor_betas, robust_fit
from equisift.plans import factor_jobs

BETAS = ["alpha", *(f"beta_{f}" for f in FACTORS)]


def built(spark, wrong):
    """Made-up returns of three stocks with known betas; ``wrong`` gives A a price ten times too high."""
    rng = np.random.default_rng(3)
    true, rows = {"A": rng.normal(0, 1, 6), "B": rng.normal(0, 1, 6), "C": np.ones(6)}, []
    for ticker, betas in true.items():
        for week in range(3 if ticker == "C" else 300):
            x = rng.normal(0.001, 0.02, 6)
            y = 0.001 + betas @ x + rng.normal(0, 0.01)
            if wrong and ticker == "A" and week in (150, 151):
                y = 9.0 if week == 150 else -0.9
            rows.append((ticker, week, *map(float, x), float(y)))
    return true, spark.createDataFrame(rows, ["ticker", "week_end", *FACTORS, "y"])


def test_a_wrong_price_does_not_move_the_betas(spark):
    true, clean = built(spark, False)
    _, spoilt = built(spark, True)
    by_ticker = lambda df: {r.ticker: r for r in df.collect()}
    values = lambda r: np.array([r[c] for c in BETAS], float)
    before, after, plain = by_ticker(robust_factor_betas(clean)), by_ticker(robust_factor_betas(spoilt)), by_ticker(FX.factor_betas(spoilt))
    assert np.abs(values(after["A"]) - values(before["A"])).max() < 0.01
    assert np.abs(values(plain["A"]) - values(before["A"])).max() > 0.3
    assert after["A"].n_outliers == before["A"].n_outliers + 2 and before["B"] == after["B"]
    assert all(np.abs(values(after[t])[1:] - true[t]).max() < 0.15 for t in "AB")
    assert after["C"].n_obs == 3 and all(after["C"][c] is None for c in (*BETAS, "n_outliers", "residual_scale"))


def test_stored_prices_solve_the_weighted_equations(spark):
    root = data_dir("sf0.01")
    obs = factor_jobs.align_factors(spark, root).toPandas()
    plain = {r.ticker: r for r in factor_jobs.factor_betas(spark, root).collect()}
    found = factor_jobs.robust_factor_betas(spark, root).collect()
    assert {(r.ticker, r.n_obs, r.alpha is None) for r in found} == {(r.ticker, r.n_obs, r.alpha is None) for r in plain.values()}
    fitted = [r for r in found if r.alpha is not None]
    assert fitted
    for r in fitted:
        weeks = obs[obs.ticker == r.ticker]
        x = np.column_stack([np.ones(len(weeks)), weeks[list(FACTORS)]])
        rest = (weeks.y - x @ np.array([r[c] for c in BETAS])).to_numpy() / r.residual_scale
        weight = np.where(np.abs(rest) < BISQUARE, (1 - (rest / BISQUARE) ** 2) ** 2, 0)
        assert np.abs(x.T @ (weight * rest)).max() < 1e-5
        assert (weight == 0).sum() == r.n_outliers


def test_fits_without_an_answer_and_exact_ones():
    rng = np.random.default_rng(4)
    x = rng.normal(0, 0.02, (50, 2))
    y = 0.5 + x @ [2.0, -1.0]
    y[7] = 100
    fit, weight, _ = robust_fit(x, y)
    assert np.allclose(fit, [0.5, 2, -1]) and weight[7] == 0 and (np.delete(weight, 7) > 0.99).all()
    assert robust_fit(np.column_stack([x[:, 0], 3 * x[:, 0]]), y) is None
    assert robust_fit(np.column_stack([x[:, 0], np.full(50, 0.1)]), y) is None
    assert robust_fit(np.where(x == x[3, 1], np.nan, x), y) is None
    assert robust_fit(x[:3], y[:3]) is None
