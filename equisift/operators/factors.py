"""Factor model: align weekly returns with factor returns, fit one least-squares regression
per stock, and derive expected annual return and expected Sharpe ratio.

The regression is a grouped aggregation, not a per-stock job: per ticker Spark computes the
means and the sample covariance matrix of the factors and their covariances with the excess
return (all mergeable, map-side-combined aggregates), then solves the normal equations by
Gauss-Jordan elimination written as a fold of array expressions.  The system is symmetric
positive semi-definite, so no row exchanges are needed; a pivot that falls below a tiny
fraction of its factor's variance marks the factors as collinear and the fit is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisift.config import FACTORS, as_date

# A pivot below this fraction of its factor's own variance counts as collinear.
COLLINEAR_TOLERANCE = 1e-10

# A value whose variance is below this fraction of its mean square doesn't vary; what is left is
# rounding.
CONSTANT_TOLERANCE = 1e-12

FIT_COLUMNS = ["ticker", "n_obs", "alpha"] + [f"beta_{f}" for f in FACTORS]


def factor_window(factors: DataFrame, as_of, days: int = 3650) -> DataFrame:
    """Stored factor weeks with ``as_of - days <= week_end < as_of``."""
    end = F.lit(as_date(as_of))
    return factors.where((F.col("week_end") >= F.date_sub(end, int(days))) & (F.col("week_end") < end))


def align_factors(returns: DataFrame, factors: DataFrame, risk_free: float = 0.065, periods: int = 52, factor_cols=FACTORS) -> DataFrame:
    """Pair each weekly return with that week's factors (all listed factors non-null) and
    form the excess return ``y = ret - rf / periods``.

    ``factors`` has at most one row per week (``week_end`` is unique), so after the
    look-back restriction it is bounded by the calendar and is broadcast.
    """
    complete = factors
    for f in factor_cols:
        complete = complete.where(F.col(f).isNotNull())
    f_sel = complete.select("week_end", *[F.col(f) for f in FACTORS if f in complete.columns])
    return returns.join(F.broadcast(f_sel), "week_end").select(
        "ticker",
        "week_end",
        "ret",
        (F.col("ret") - float(risk_free) / periods).alias("y"),
        *[F.col(f) for f in FACTORS if f in f_sel.columns],
    )


def factor_sums(obs: DataFrame, factor_cols=FACTORS) -> DataFrame:
    """Per ticker ``n_obs``, the sums ``s_<i>`` of each factor and, last, of ``y``, and the sums
    ``s_<i>_<j>`` of their products: all that a regression needs.

    That is one number each, where Spark's own covariances keep four for every pair, too many
    for a fast loop.
    """
    names = [*factor_cols, "y"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    return obs.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_obs"), *[F.sum(x).alias(f"s_{i}") for i, x in enumerate(names)],
        *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"s_{i}_{j}") for i, j in pairs])


def _moments(sums: DataFrame, p: int) -> DataFrame:
    """From the :func:`factor_sums` of ``p`` factors, per ticker: n, mean and deviation of y,
    factor means, and the sample covariance matrix of the factors augmented with their
    covariances with y."""
    n, infinite = F.col("n_obs"), F.lit(float("inf"))
    # An infinite value leaves no mean and no covariance.
    means = [F.when(F.abs(f"s_{i}") < infinite, F.col(f"s_{i}") / n).otherwise(float("nan")).alias(f"m_{i}") for i in range(p + 1)]
    m = sums.select("*", *means)

    def cov(i, j):
        i, j = min(i, j), max(i, j)
        square = F.col(f"s_{i}_{j}")
        c = square - n * F.col(f"m_{i}") * F.col(f"m_{j}")
        if i == j:  # What is left of a constant is rounding.
            c = F.when(c > CONSTANT_TOLERANCE * square, c).otherwise(0.0)
        return F.when(n > 1, c / (n - 1))

    rows = [F.array(*[cov(i, j) for j in range(p + 1)]) for i in range(p)]
    return m.select(
        "ticker", "n_obs", F.col(f"m_{p}").alias("m_y"), F.sqrt(cov(p, p)).alias("sd_y"), *[f"m_{i}" for i in range(p)],
        F.array(*rows).alias("_system"),
        F.array(*[cov(i, i) for i in range(p)]).alias("_var"),
    )


def _solve(system, var, p: int):
    """Gauss-Jordan elimination of the augmented rows ``system`` (p × (p + 1)).

    Written as a fold over the pivots with ``transform``/``zip_with``, so the expression has
    a fixed size whatever p is and the optimizer cannot inline it into an exponentially
    large tree.  A pivot at or below ``COLLINEAR_TOLERANCE`` times its factor's variance
    turns the pivot row, and with it every solution, into null.
    """

    def step(m, k):
        piv = F.get(F.get(m, k), k)
        v = F.get(var, k)
        ok = (v > 0) & (piv > F.lit(COLLINEAR_TOLERANCE) * v)
        prow = F.when(ok, F.transform(F.get(m, k), lambda x: F.try_divide(x, piv)))
        return F.transform(
            m,
            lambda row, i: F.when(i == k, prow).otherwise(
                F.zip_with(row, prow, lambda a, b: a - F.get(row, k) * b)
            ),
        )

    solved = F.aggregate(F.sequence(F.lit(0), F.lit(p - 1)), system, step)
    return F.transform(solved, lambda row: F.get(row, p))


def factor_betas(obs: DataFrame, factor_cols=FACTORS) -> DataFrame:
    """Per ticker, least squares of ``y`` on an intercept and ``factor_cols``.

    Output: ticker, n_obs, alpha and beta_<factor> for all six factors (unlisted ones
    null).  Alpha and betas are null when ``n_obs <= p + 1`` or the factors are collinear.
    """
    return _betas(factor_sums(obs, factor_cols), factor_cols)


def _betas(sums: DataFrame, factor_cols) -> DataFrame:
    xs = list(factor_cols)
    p = len(xs)
    m = _moments(sums, p)
    solved = m.select("*", _solve(F.col("_system"), F.col("_var"), p).alias("_beta"))
    ok = F.col("n_obs") > p + 1
    for i in range(p):
        b = F.get(F.col("_beta"), i)
        ok = ok & b.isNotNull() & ~F.isnan(b)
    beta = {x: F.when(ok, F.get(F.col("_beta"), i)) for i, x in enumerate(xs)}
    alpha = F.col("m_y")
    for i in range(p):
        alpha = alpha - F.get(F.col("_beta"), i) * F.col(f"m_{i}")
    cols = [
        "ticker",
        F.col("n_obs").cast("long").alias("n_obs"),
        F.when(ok, alpha).alias("alpha"),
    ]
    cols += [(beta[f] if f in beta else F.lit(None).cast("double")).alias(f"beta_{f}") for f in FACTORS]
    # Carried for expected return and Sharpe; dropped by callers that only want betas.
    cols += [F.col("sd_y").alias("_sd_y")]
    cols += [F.col(f"m_{i}").alias(f"_mean_{x}") for i, x in enumerate(xs)]
    return solved.select(*cols)


def expected_return(fits: DataFrame, factor_cols=FACTORS, risk_free: float = 0.065, periods: int = 52) -> Column:
    """``rf + periods × Σ beta_j × mean(factor_j)``; alpha is left out.  Null with null betas."""
    total = None
    for f in factor_cols:
        term = F.col(f"beta_{f}") * F.col(f"_mean_{f}")
        total = term if total is None else total + term
    return F.lit(float(risk_free)) + periods * total


def expected_sharpe(er: Column, sd_y: Column, risk_free: float = 0.065, periods: int = 52) -> Column:
    """``(expected_return - rf) / (sqrt(periods) × stddev_samp(y))``, null at zero deviation."""
    vol = F.sqrt(F.lit(float(periods))) * sd_y
    return F.when(vol > 0, F.try_divide(er - F.lit(float(risk_free)), vol))


def factor_model_fits(obs: DataFrame, factor_cols=FACTORS, risk_free: float = 0.065, periods: int = 52) -> DataFrame:
    """Betas plus expected_return and expected_sharpe per ticker (null with the betas)."""
    return fits_from_sums(factor_sums(obs, factor_cols), factor_cols, risk_free, periods)


def fits_from_sums(sums: DataFrame, factor_cols=FACTORS, risk_free: float = 0.065, periods: int = 52) -> DataFrame:
    """:func:`factor_model_fits` from the :func:`factor_sums` of the observations."""
    fits = _betas(sums, factor_cols)
    er = expected_return(fits, factor_cols, risk_free, periods)
    sh = expected_sharpe(er, F.col("_sd_y"), risk_free, periods)
    return fits.select(*FIT_COLUMNS, er.alias("expected_return"), sh.alias("expected_sharpe"))


def with_unfitted(fits: DataFrame, tickers: DataFrame) -> DataFrame:
    """``fits`` plus a row with ``n_obs`` 0 and nulls for each of the ``tickers`` without one."""
    return tickers.select("ticker").distinct().join(fits, "ticker", "left").withColumn("n_obs", F.coalesce("n_obs", F.lit(0).cast("long")))


def sharpe_filter(universe: DataFrame, fits: DataFrame, min_sharpe: float = 1.0) -> DataFrame:
    """Universe stocks whose expected Sharpe is non-null, not NaN and strictly above
    ``min_sharpe``, with a non-null expected return."""
    good = fits.where(
        F.col("expected_sharpe").isNotNull()
        & ~F.isnan("expected_sharpe")
        & (F.col("expected_sharpe") > float(min_sharpe))
        & F.col("expected_return").isNotNull()
    ).select("ticker", "expected_sharpe", "expected_return")
    return universe.join(good, "ticker").select(
        "isin", "ticker", "symbol", "name", "exchange", "ord", "expected_sharpe", "expected_return"
    )


def sharpe_threshold_sweep(fits: DataFrame, thresholds) -> DataFrame:
    """Stocks passing the Sharpe filter at each threshold, in one pass over the fits."""
    sh = F.col("expected_sharpe")
    valid = sh.isNotNull() & ~F.isnan(sh)
    counts = fits.agg(
        F.count_if(valid).alias("n_fitted"),
        *[F.count_if(valid & (sh > float(t))).alias(f"t{i}") for i, t in enumerate(thresholds)],
    )
    stacked = F.inline(
        F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"t{i}").alias("n_pass")) for i, t in enumerate(thresholds)])
    )
    return counts.select(stacked, "n_fitted").select(
        "threshold", F.col("n_pass").cast("long").alias("n_pass"), F.col("n_fitted").cast("long").alias("n_fitted")
    )


def approx_sharpe_quantiles(fits: DataFrame, probs, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of expected Sharpe (rank error at most 1 / accuracy)."""
    sh = F.col("expected_sharpe")
    q = fits.where(sh.isNotNull() & ~F.isnan(sh)).agg(F.percentile_approx(sh, list(probs), accuracy).alias("v"))
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("v").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("double"))


def fallback_factors(returns: DataFrame, risk_free: float = 0.065, periods: int = 52) -> DataFrame:
    """Equal-weighted market factor from the universe's own weekly returns."""
    return returns.groupBy("week_end").agg(
        (F.avg("ret") - float(risk_free) / periods).alias("mkt_rf"),
        F.count(F.lit(1)).cast("long").alias("n_tickers"),
    )


def rolling_factor_betas(obs: DataFrame, weeks: int = 104) -> DataFrame:
    """:func:`factor_betas` of every ``weeks`` consecutive rows of a ticker, named by the last
    one's ``week_end`` and with the ``first_week``.

    The sums of products that a regression needs run along each ticker's weeks, and a window's
    are the difference of two of them.  So each week is read once, however long the windows
    are, and later weeks never change earlier rows.
    """
    p, names = len(FACTORS), [*FACTORS, "y"]
    pairs = [(i, j) for i in range(p) for j in range(i, p + 1)]
    by_week = Window.partitionBy("ticker").orderBy("week_end")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, 0)
    running = F.array(*[F.sum(x).over(so_far) for x in names], *[F.sum(F.col(names[i]) * F.col(names[j])).over(so_far) for i, j in pairs])
    sums = obs.select("ticker", "week_end", running.alias("upto"), F.row_number().over(by_week).alias("n"),
                      F.lag("week_end", weeks - 1).over(by_week).alias("first_week")).withColumn("before", F.lag("upto", weeks).over(by_week))
    mean = F.transform(F.when(F.col("before").isNull(), F.col("upto")).otherwise(
        F.zip_with("upto", "before", lambda now, before: now - before)), lambda total: total / weeks)
    means = sums.where(F.col("n") >= weeks).withColumn("mean", mean)

    at = {pair: p + 1 + k for k, pair in enumerate(pairs)}
    m = lambda i: F.get("mean", F.lit(i))
    cov = lambda i, j: m(at[min(i, j), max(i, j)]) - m(i) * m(j)
    varies = lambda i: F.when(cov(i, i) > CONSTANT_TOLERANCE * F.get("upto", F.lit(at[i, i])) / F.col("n"), cov(i, i)).otherwise(0.0)
    system = means.select("*", F.array(*[F.array(*[cov(i, j) for j in range(p + 1)]) for i in range(p)]).alias("system"),
                          F.array(*[varies(i) for i in range(p)]).alias("var"))
    solved = system.withColumn("beta", _solve(F.col("system"), F.col("var"), p))
    solved = solved.withColumn("beta", F.when(~F.exists("beta", lambda b: b.isNull() | F.isnan(b)), F.col("beta")))
    alpha = m(p)
    for i in range(p):
        alpha = alpha - F.get("beta", F.lit(i)) * m(i)
    return solved.select("ticker", "week_end", "first_week", alpha.alias("alpha"), *[F.get("beta", F.lit(i)).alias(f"beta_{f}") for i, f in enumerate(FACTORS)])


def momentum_factor(grid: DataFrame, share: float = 0.3, recent: int = 4, long_ago: int = 52) -> DataFrame:
    """Weekly return of the stocks that rose most over the year before last month, less that of
    those that rose least.

    ``grid`` has every week of a ticker with its ``close``, null in an empty week, and ``ret``.  An
    empty week counts with the close before it.  Weeks with too few tickers for a side are left out.
    """
    by_week = Window.partitionBy("ticker").orderBy("week_end")
    filled = F.last("close", ignorenulls=True).over(by_week.rowsBetween(Window.unboundedPreceding, 0))
    closes = grid.select("ticker", "week_end", "ret", filled.alias("filled"))
    closes = closes.select("ticker", "week_end", "ret", F.lag("filled", recent).over(by_week).alias("new"), F.lag("filled", long_ago).over(by_week).alias("old"))
    taking_part = closes.where("ret IS NOT NULL AND new > 0 AND old > 0").withColumn("momentum", F.col("new") / F.col("old") - 1)
    # A week holds each stock of the universe once.
    week = Window.partitionBy("week_end")
    ranked = taking_part.withColumn("place", F.row_number().over(week.orderBy("momentum", "ticker"))).withColumn("n", F.count("*").over(week))
    side = F.floor(F.round(F.lit(share) * F.col("n"), 9))
    return ranked.where(side >= 1).groupBy("week_end").agg(
        (F.avg(F.when(F.col("place") > F.col("n") - side, F.col("ret"))) - F.avg(F.when(F.col("place") <= side, F.col("ret")))).alias("wml"),
        F.count("*").alias("n_tickers"))
