"""Factor sums of each stock at many run dates, every one from its own look-back.

Look-backs overlap, so a week belongs to some hundred run dates.  It is not copied to them: all
run dates of one ticker are worked out together, as columns of one table of its weeks.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisift.config import FACTORS, ScreenConfig

# Executors get the functions themselves, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPOCH = dt.date(1970, 1, 1)


def _month(date):
    return F.year(date) * 12 + F.month(date)


def _returns(weeks: pd.DataFrame, months: np.ndarray):
    """Padded weekly returns as each run date (column) sees them, from the second to the last week
    (row) of the ticker; which of them exist; and the run dates' numbers of daily closes."""
    seen = (weeks["first_run"].to_numpy()[:, None] <= months) & (months <= weeks["last_run"].to_numpy()[:, None])
    for i in np.flatnonzero(weeks["apart"].notna()):
        seen[i] &= ~np.isin(months, weeks["apart"].iat[i])
    week = (weeks["week"].to_numpy() - weeks["week"].min()) // 7
    span, run = np.nonzero(seen)
    number = np.arange(week.max() + 1)[:, None]
    close, latest = np.zeros((len(number), len(months))), np.full((len(number), len(months)), -1)
    close[week[span], run] = weeks["close"].to_numpy()[span]
    latest[week[span], run] = week[span]
    latest = np.maximum.accumulate(latest, axis=0)
    filled = np.take_along_axis(close, np.maximum(latest, 0), axis=0)
    exist = (latest[:-1] >= 0) & (filled[:-1] != 0) & (number[1:] <= latest[-1])
    return filled[1:] / filled[:-1] - 1, exist, weeks["n"].to_numpy() @ seen


def factor_sums_by_run(spans: DataFrame, factors: DataFrame, runs: list, cfg: ScreenConfig) -> DataFrame:
    """:func:`equisift.operators.factors.factor_sums` of every ticker at each of the ``runs``, with its
    ``run_date``.  ``spans`` comes from :func:`equisift.plans.backfill.week_spans`."""
    p = len(FACTORS)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    # One row per week; the calendar bounds them.
    rows = factors.select("week_end", *FACTORS).dropna().collect()
    factor_day = np.array([(r.week_end - EPOCH).days for r in rows], dtype="int64")
    stored = np.array([r[1:] for r in rows], dtype="float64").reshape(-1, p)
    finite = np.isfinite(stored).all(axis=1)
    x = np.where(finite[:, None], stored, 0.0)
    products = np.column_stack([x, *[x[:, i] * x[:, j] for i, j in pairs]])
    months = np.array([d.year * 12 + d.month for d in runs])
    run_day = np.array([(d - EPOCH).days for d in runs])
    in_reach = (factor_day[:, None] < run_day) & (factor_day[:, None] >= run_day - cfg.lookback_days)
    dates = np.array(runs, dtype=object)
    least_closes, least_returns, weekly_rf = cfg.min_daily_closes, cfg.min_weekly_returns, cfg.weekly_rf
    of_factors = [f"s_{i}" for i in range(p)] + [f"s_{i}_{j}" for i, j in pairs]
    with_y = [f"s_{i}_{p}" for i in range(p)]
    names = [*of_factors, *with_y, f"s_{p}", f"s_{p}_{p}"]

    def sums(weeks: pd.DataFrame) -> pd.DataFrame:
        with np.errstate(all="ignore"):
            returns, exist, n_closes = _returns(weeks, months)
            enough = (n_closes > least_closes) & (exist.sum(axis=0) > least_returns)
            row, off = np.divmod(factor_day - weeks["week"].min() - 7, 7)
            here = np.flatnonzero((off == 0) & (row >= 0) & (row < len(returns)))
            used = exist[row[here]] & in_reach[here] & enough
            y = np.where(used, returns[row[here]] - weekly_rf, 0.0)
            # Plain loops: the matrix product starts threads, which the other tasks' would hold up.
            over_weeks = lambda a, b: np.einsum("wr,wf->rf", a, b)
            found = np.column_stack([over_weeks(used.astype("float64"), products[here]), over_weeks(y, x[here]), y.sum(axis=0), (y * y).sum(axis=0)])
            # A factor that isn't a finite number leaves no fit to the run dates that use its week.
            found[used[~finite[here]].any(axis=0), : len(of_factors) + p] = np.nan
        n = used.sum(axis=0)
        out = pd.DataFrame(found[n > 0], columns=names)
        out.insert(0, "n_obs", n[n > 0])
        out.insert(0, "run_date", dates[n > 0])
        out.insert(0, "ticker", weeks["ticker"].iat[0])
        return out

    numbered = spans.select("ticker", F.unix_date("week_end").alias("week"), "close", "n", _month("first_run").alias("first_run"),
                            _month("last_run").alias("last_run"), F.transform("apart", _month).alias("apart"))
    return numbered.groupBy("ticker").applyInPandas(sums, "ticker string, run_date date, n_obs long, " + ", ".join(f"{c} double" for c in names))
