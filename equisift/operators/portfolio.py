"""What to hold of the screened stocks: how sure their Sharpe ratios are, the long-only weights with the
highest ratio for the whole portfolio, and which stocks are the same bet."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisift.config import FACTORS

# Resampled factors whose correlations have a determinant below this count as collinear.
COLLINEAR = 1e-9
MOST_STEPS = 200


def resampled_sharpe(weeks: np.ndarray, resamples: int, seed: int, periods: int = 52) -> np.ndarray:
    """Expected Sharpe ratios of random draws of ``weeks`` (factors, then the excess return), as many
    each as there are, with replacement.  Draws without a fit are left out."""
    n, p = weeks.shape[0], weeks.shape[1] - 1
    if n <= p + 1:
        return np.empty(0)
    drawn = np.random.default_rng(seed).multinomial(n, np.full(n, 1 / n), resamples) / n
    # Centred first, so that the moments of a draw lose no digits.
    centre = weeks.mean(0)
    x = weeks - centre
    mean = drawn @ x
    second = (drawn @ (x[:, :, None] * x[:, None, :]).reshape(n, -1)).reshape(-1, p + 1, p + 1)
    cov = second - mean[:, :, None] * mean[:, None, :]
    spread = np.sqrt(np.einsum("bii->bi", cov).clip(0))
    varies = (spread > 1e-12).all(1)
    cov, mean, spread = cov[varies], mean[varies], spread[varies]
    usable = np.linalg.det(cov[:, :p, :p] / (spread[:, :p, None] * spread[:, None, :p])) > COLLINEAR
    cov, mean, spread = cov[usable], mean[usable], spread[usable]
    betas = np.linalg.solve(cov[:, :p, :p], cov[:, :p, p:])[:, :, 0]
    return np.sqrt(periods) * (betas * (mean + centre)[:, :p]).sum(1) / (spread[:, p] * np.sqrt(n / (n - 1)))


def sharpe_confidence(obs: DataFrame, fits: DataFrame, threshold: float = 1.0, resamples: int = 1000, seed: int = 42,
                      periods: int = 52) -> DataFrame:
    """A 95% interval of each stock's expected Sharpe ratio and the chance that it passes
    ``threshold``, by drawing its weeks again and again.

    A ticker has at most one row a week, so each is resampled in memory, where a draw is a row of
    counts and all draws are one matrix product.  The same rows in any order give the same result.
    """
    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_end")
        ticker = rows["ticker"].iloc[0]
        ratios = resampled_sharpe(rows[[*FACTORS, "y"]].to_numpy(np.float64), resamples, crc32(f"{seed} {ticker}".encode()), periods)
        lower, upper = np.quantile(ratios, [0.025, 0.975]) if ratios.size else (None, None)
        return pd.DataFrame({"ticker": [ticker], "lower": [lower], "upper": [upper],
                             "p_pass": [float((ratios > threshold).mean()) if ratios.size else None]})

    intervals = obs.select("ticker", "week_end", *FACTORS, "y").groupBy("ticker").applyInPandas(
        judged, "ticker string, lower double, upper double, p_pass double")
    fitted = fits.where("expected_sharpe IS NOT NULL").select("ticker", "n_obs", "expected_sharpe")
    return fitted.join(intervals, "ticker").select("ticker", "n_obs", "expected_sharpe", "lower", "upper", "p_pass")


def stock_risks(obs: DataFrame, fits: DataFrame, risk_free: float = 0.065) -> DataFrame:
    """Per fitted ticker: expected return, ``excess`` over the risk-free rate, its ``betas`` and the
    ``own`` variance that the factors don't explain."""
    betas = [F.col(f"beta_{f}") for f in FACTORS]
    known = fits.where("expected_sharpe IS NOT NULL")
    rest = F.col("y") - F.col("alpha")
    for f in FACTORS:
        rest = rest - F.col(f"beta_{f}") * F.col(f)
    own = obs.join(known.select("ticker", "alpha", *betas), "ticker").groupBy("ticker").agg(
        (F.sum(rest * rest) / (F.count("*") - len(FACTORS) - 1)).alias("own"))
    return known.join(own, "ticker").select("ticker", "expected_return", (F.col("expected_return") - risk_free).alias("excess"), F.array(*betas).alias("betas"), "own")


def factor_covariance(factors: DataFrame) -> np.ndarray:
    """Sample covariance of the factors over the weeks in which all are known."""
    complete = factors.dropna(subset=list(FACTORS))
    found = complete.agg(*[F.covar_samp(a, b) for a in FACTORS for b in FACTORS]).first()
    return np.array([np.nan if v is None else v for v in found]).reshape(len(FACTORS), -1)


def max_sharpe_portfolio(stocks: DataFrame, covariance: np.ndarray, periods: int = 52) -> DataFrame:
    """Long-only weights with the highest expected Sharpe ratio, for ``stocks`` of :func:`stock_risks`.

    Stocks move together through the factors alone.  Given the whole portfolio's exposure to
    these, each stock's weight follows by itself: what its excess return leaves after the price of
    its exposures, over its own variance, and nothing if that is negative.  So only the exposures, one
    number for each factor, are searched for, by Newton steps.  A step is one aggregate over all
    stocks, so no task and not the driver holds them.  ``stocks`` is read in every step.
    """
    p = len(FACTORS)
    own = F.greatest("own", F.lit(1e-18))

    def weight(exposure):
        price = covariance @ exposure
        left = F.col("excess")
        for i in range(p):
            left = left - F.get("betas", F.lit(i)) * float(price[i])
        return F.greatest(left / own, F.lit(0.0))

    b = [F.get("betas", F.lit(i)) for i in range(p)]

    def sums(exposure):
        """The goal's value, which is lowest at the solution, and the next step's system."""
        w = weight(exposure)
        held = F.when(w > 0, 1 / own).otherwise(0.0)
        row = stocks.agg(F.sum(w * w * own), *[F.sum(held * F.col("excess") * b[i]) for i in range(p)],
                         *[F.sum(held * b[i] * b[j]) for i in range(p) for j in range(p)]).first()
        values = np.array([v or 0.0 for v in row])
        return 0.5 * (exposure @ covariance @ exposure + values[0]), values[1 : p + 1], values[p + 1 :].reshape(p, p)

    empty = stocks.where("false").select("ticker", F.lit(0.0).alias("weight"), "expected_return", F.lit(0.0).alias("portfolio_sharpe"))
    if np.isnan(covariance).any() or stocks.where("excess > 0").isEmpty():
        return empty
    exposure = np.zeros(p)
    value, pull, spread = sums(exposure)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(np.eye(p) + spread @ covariance, pull) - exposure
        if np.abs(step).max() <= 1e-12 * max(1.0, np.abs(exposure).max()):
            break
        size = 1.0
        while (tried := sums(exposure + size * step))[0] > value and size > 1e-6:
            size /= 2
        if tried[0] > value:
            break
        exposure, (value, pull, spread) = exposure + size * step, tried
    weighed = stocks.withColumn("w", weight(exposure))
    total = weighed.agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.col("excess")).alias("excess"), F.sum(F.col("w") * F.col("w") * own).alias("own"),
                        *[F.sum(F.col("w") * b[i]).alias(f"b{i}") for i in range(p)]).first()
    held = np.array([total[f"b{i}"] for i in range(p)])
    ratio = total.excess / np.sqrt(periods * (held @ covariance @ held + total.own))
    return weighed.select("ticker", (F.col("w") / total.w).alias("weight"), "expected_return", F.lit(float(ratio)).alias("portfolio_sharpe"))


# Tickers whose returns are compared with those of as many others in one task.
BLOCK = 1000
# Variance of weekly returns from which they count as varying; less is rounding.
LEAST_VARIANCE = 1e-15


def correlations(x: np.ndarray, y: np.ndarray, min_weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``x`` with every row of ``y`` over the columns in which both
    have a value, and the number of these.  -inf where there are too few or one doesn't vary."""
    has_x, has_y = (~np.isnan(a) * 1.0 for a in (x, y))
    x, y = (np.nan_to_num(a - np.nanmean(a, 1, keepdims=True)) for a in (x, y))
    n = has_x @ has_y.T
    at_least_one = np.maximum(n, 1)
    mean_x, mean_y = x @ has_y.T / at_least_one, has_x @ y.T / at_least_one
    var_x, var_y = (x * x) @ has_y.T / at_least_one - mean_x**2, has_x @ (y * y).T / at_least_one - mean_y**2
    known = (n >= max(min_weeks, 2)) & (var_x > LEAST_VARIANCE) & (var_y > LEAST_VARIANCE)
    spread = np.sqrt(np.where(known, var_x * var_y, 1.0))
    return np.where(known, np.clip((x @ y.T / at_least_one - mean_x * mean_y) / spread, -1, 1), -np.inf), n.astype(np.int64)


def return_neighbours(series: DataFrame, k: int = 10, min_weeks: int = 104, block: int = BLOCK) -> DataFrame:
    """For every ticker the ``k`` others whose weekly returns are most correlated with its own.

    The market moves all stocks alike, so there is no threshold below which pairs could be left out,
    and all correlations are worked out: tickers are dealt into blocks, and two blocks at a time are a
    few matrix products.  A task hands on only the best ``k`` of each ticker.
    """
    packed = series.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct(F.unix_date("week_end").alias("day"), "ret"))).alias("weeks")).select(
        "ticker", F.col("weeks.day").alias("days"), F.col("weeks.ret").alias("rets"))
    blocks = max(1, -(-series.select("ticker").distinct().count() // block))
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = packed.withColumn("own", own).select("*", others).withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other"))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = int(rows["a"].iloc[0]), int(rows["b"].iloc[0])
        rows = rows.sort_values("ticker")
        first = min(d[0] for d in rows["days"])
        matrix = np.full((len(rows), (max(d[-1] for d in rows["days"]) - first) // 7 + 1), np.nan)
        for i, (days, rets) in enumerate(zip(rows["days"], rows["rets"])):
            matrix[i, (days - first) // 7] = rets
        tickers, sides = rows["ticker"].to_numpy(), [np.flatnonzero(rows["own"] == side) for side in (a, b)]
        found = []
        if sides[0].size and sides[1].size:
            alike, n = correlations(matrix[sides[0]], matrix[sides[1]], min_weeks)
            if a == b:
                # Each pair has one value, whichever comes first.
                alike = np.triu(alike, 1) + np.tril(np.full(alike.shape, -np.inf))
                alike = np.maximum(alike, alike.T)
            for values, weeks, (mine, theirs) in ((alike, n, sides), (alike.T, n.T, sides[::-1]))[: 1 if a == b else 2]:
                top = np.argsort(-values, 1, kind="stable")[:, :k]
                for i, some in enumerate(top):
                    found += [(tickers[mine[i]], tickers[theirs[j]], values[i, j], weeks[i, j]) for j in some if values[i, j] > -np.inf]
        return pd.DataFrame(found, columns=["ticker", "neighbour", "correlation", "common_weeks"])

    near = dealt.groupBy("a", "b").applyInPandas(best, "ticker string, neighbour string, correlation double, common_weeks long")
    place = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "neighbour"))
    return near.withColumn("place", place).where(F.col("place") <= k).drop("place")
