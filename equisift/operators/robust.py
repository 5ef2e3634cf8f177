"""Factor exposures that a few wrong prices cannot move."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from equisift.config import FACTORS

# Residuals beyond these many scales count less (first fit) and not at all (second fit).  With
# normal residuals both lose 5% of precision against least squares.
HUBER, BISQUARE = 1.345, 4.685
# Scale of a normal distribution, from the median size of its residuals.
FROM_MEDIAN = 1.4826
# Weekly returns that are closer than this are equal.
LEAST_SCALE = 1e-9
MOST_STEPS, CLOSE = 200, 1e-12
RESULT = "ticker string, n_obs long, n_outliers long, residual_scale double, alpha double, " + ", ".join(f"beta_{f} double" for f in FACTORS)


def robust_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Intercept and slopes of ``y`` on ``x``, the weight of each row, and the residuals' scale.
    None where least squares has no fit: too few rows, factors that move together, or NaN."""
    n, p = x.shape
    if n <= p + 1 or not (np.isfinite(x).all() and np.isfinite(y).all()):
        return None
    centre, spread = x.mean(0), x.std(0)
    if (spread <= CLOSE * np.abs(x).max(0)).any():
        return None
    # In units of their own spread, so that the rank doesn't depend on the factors' sizes.
    design = np.column_stack([np.ones(n), (x - centre) / spread])

    def weighted(weight):
        root = np.sqrt(weight)
        fit, _, rank, _ = np.linalg.lstsq(design * root[:, None], y * root, rcond=1e-5)
        return fit if rank == p + 1 else None

    def refit(fit, weigh, scale_of):
        for _ in range(MOST_STEPS):
            rest = y - design @ fit
            weight = weigh(np.abs(rest) / scale_of(rest))
            before, fit = fit, weighted(weight)
            if fit is None or np.abs(fit - before).max() <= CLOSE:
                break
        return fit, weight

    scale_of = lambda rest: max(FROM_MEDIAN * float(np.median(np.abs(rest))), LEAST_SCALE)
    fit = weighted(np.ones(n))
    if fit is None:
        return None
    first, _ = refit(fit, lambda r: HUBER / np.maximum(r, HUBER), scale_of)
    if first is None:
        return None
    # The scale stays as the first fit left it, which makes the second settle.
    scale = scale_of(y - design @ first)
    fit, weight = refit(first, lambda r: np.clip(1 - (r / BISQUARE) ** 2, 0, None) ** 2, lambda rest: scale)
    if fit is None:
        return None
    slopes = fit[1:] / spread
    return np.r_[fit[0] - slopes @ centre, slopes], weight, scale


def robust_factor_betas(obs: DataFrame) -> DataFrame:
    """:func:`equisift.operators.factors.factor_betas` by repeatedly reweighted least squares.

    Weeks far off the fit get less weight, and none at all if a wrong price or a one-off event made
    them; ``n_outliers`` counts those.  ``residual_scale`` is the weekly deviation that the factors
    leave in the other weeks.  All but ``n_obs`` are null where the plain regression has no fit, or
    where the weeks with any weight don't tell the factors apart.

    The steps go on until a ticker's fit settles.  It has at most one row a week, so they run in
    memory after one shuffle.
    """
    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_end")
        found = robust_fit(rows[list(FACTORS)].to_numpy(np.float64), rows["y"].to_numpy(np.float64))
        betas, outliers, scale = [None] * (len(FACTORS) + 1), None, None
        if found:
            betas, outliers, scale = found[0], int((found[1] == 0).sum()), found[2]
        return pd.DataFrame([[rows["ticker"].iloc[0], len(rows), outliers, scale, *betas]],
                            columns=["ticker", "n_obs", "n_outliers", "residual_scale", "alpha", *(f"beta_{f}" for f in FACTORS)])

    return obs.select("ticker", "week_end", *FACTORS, "y").groupBy("ticker").applyInPandas(fitted, RESULT)
