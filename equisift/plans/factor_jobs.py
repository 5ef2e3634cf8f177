"""Factor-model jobs: factor scan, alignment, fits, Sharpe screen and its diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equisift.config import DEFAULT, FACTORS, ScreenConfig
from equisift.operators import factors as FX
from equisift.operators import portfolio as PF
from equisift.operators import robust as RB
from equisift.plans import inputs as I
from equisift.sources.storage import work_path

SWEEP_THRESHOLDS = [i * 0.25 for i in range(13)]
QUANTILE_PROBS = [round(0.05 * i, 2) for i in range(1, 20)]


def _series(spark, root, cfg, uni=None):
    return I.series_from_weekly(I.weekly_table(I.universe_daily(spark, root, cfg, uni), cfg), cfg)


def factor_scan(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Stored factors in the look-back; the fallback market factor when none exist."""
    stored = FX.factor_window(I.table(spark, root, "factor_returns"), cfg.as_of, cfg.lookback_days)
    if not stored.isEmpty():
        return stored.select("week_end", *FACTORS, F.lit("stored").alias("factor_set"))
    fb = FX.fallback_factors(_series(spark, root, cfg), cfg.risk_free, cfg.periods_per_year)
    return fb.select(
        "week_end", "mkt_rf", *[F.lit(None).cast("double").alias(f) for f in FACTORS[1:]], F.lit("fallback").alias("factor_set")
    )


def align_factors(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    factors = FX.factor_window(I.table(spark, root, "factor_returns"), cfg.as_of, cfg.lookback_days)
    return FX.align_factors(_series(spark, root, cfg), factors, cfg.risk_free, cfg.periods_per_year)


def factor_betas(spark: SparkSession, root: str, factors=FACTORS, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Betas on the listed ``factors``, over the weeks in which all six are known."""
    return FX.factor_betas(align_factors(spark, root, cfg), list(factors)).select(*FX.FIT_COLUMNS)


def sharpe_confidence(spark: SparkSession, root: str, resamples: int = 1000, seed: int = 42, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """How sure each stock's expected Sharpe ratio is, and the chance that it passes the screen."""
    return PF.sharpe_confidence(align_factors(spark, root, cfg), _stored_factor_fits(spark, root, cfg), cfg.min_sharpe, resamples, seed, cfg.periods_per_year)


def max_sharpe_portfolio(spark: SparkSession, root: str, min_weeks: int = 104, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """The long-only portfolio of the universe's stocks with the highest expected Sharpe ratio."""
    fits = _stored_factor_fits(spark, root, cfg).where(F.col("n_obs") >= min_weeks)
    path = work_path(spark, "stock_risks", unique=True)
    PF.stock_risks(align_factors(spark, root, cfg), fits, cfg.risk_free).write.parquet(path)
    return PF.max_sharpe_portfolio(spark.read.parquet(path), PF.factor_covariance(I.table(spark, root, "factor_returns")), cfg.periods_per_year)


def return_neighbours(spark: SparkSession, root: str, k: int = 10, min_weeks: int = 104, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """The stocks that move most like each stock of the universe, to avoid holding a bet twice."""
    path = work_path(spark, "return_series", unique=True)
    _series(spark, root, cfg).select("ticker", "week_end", "ret").write.parquet(path)
    return PF.return_neighbours(spark.read.parquet(path), k, min_weeks)


def rolling_factor_betas(spark: SparkSession, root: str, weeks: int = 104, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """How each stock's factor exposures drift: the regression over every two-year window."""
    return FX.rolling_factor_betas(align_factors(spark, root, cfg), weeks)


def robust_factor_betas(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Factor exposures that wrong prices and one-off events don't move, and how many weeks those spoil."""
    return RB.robust_factor_betas(align_factors(spark, root, cfg))


def momentum_factor(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """The momentum factor from the universe's own prices, also for weeks whose stored factors
    aren't published yet."""
    returns = F.count("ret").over(Window.partitionBy("ticker"))
    weekly = I.weekly_table(I.universe_daily(spark, root, cfg), cfg).withColumn("returns", returns)
    return FX.momentum_factor(weekly.where(F.col("returns") > cfg.min_weekly_returns))


def factor_model_fits(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Fits of the screen's stage: written once per run, with the factor set recorded
    (stored factors, or the fallback market factor when none exist).  A ticker with returns
    but no week of factors has ``n_obs`` 0."""
    return _screen_fits(spark, root, cfg).select(*FX.FIT_COLUMNS, "expected_return", "expected_sharpe")


def _screen_fits(spark: SparkSession, root: str, cfg: ScreenConfig) -> DataFrame:
    from equisift.plans.screen import ScreenRun

    return ScreenRun(spark, root, cfg).fits()


def _stored_factor_fits(spark: SparkSession, root: str, cfg: ScreenConfig) -> DataFrame:
    """Fits of the tickers with at least one week of stored factors; none without such factors."""
    return _screen_fits(spark, root, cfg).where("n_obs > 0 AND factor_set = 'stored'")


def expected_return(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """One row per ticker with at least one week of stored factors."""
    return _stored_factor_fits(spark, root, cfg).select("ticker", "expected_return")


def expected_sharpe(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """One row per ticker with at least one week of stored factors."""
    return _stored_factor_fits(spark, root, cfg).select("ticker", "expected_sharpe")


def sharpe_filter(spark: SparkSession, root: str, min_sharpe: float = 1.0, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    uni = I.universe(spark, root, cfg)
    return FX.sharpe_filter(uni, factor_model_fits(spark, root, cfg), min_sharpe)


def sharpe_threshold_sweep(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return FX.sharpe_threshold_sweep(factor_model_fits(spark, root, cfg), SWEEP_THRESHOLDS)


def approx_sharpe_quantiles(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return FX.approx_sharpe_quantiles(factor_model_fits(spark, root, cfg), QUANTILE_PROBS)


def fallback_factors(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return FX.fallback_factors(_series(spark, root, cfg), cfg.risk_free, cfg.periods_per_year).select(
        "week_end", "mkt_rf", "n_tickers"
    )


def fallback_factor_screen(spark: SparkSession, root: str, min_sharpe: float = 1.0, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Sharpe screen on the one-factor fallback market return."""
    series = _series(spark, root, cfg)
    market = FX.fallback_factors(series, cfg.risk_free, cfg.periods_per_year)
    obs = series.join(market.select("week_end", "mkt_rf"), "week_end").select(
        "ticker", "week_end", "ret", (F.col("ret") - cfg.weekly_rf).alias("y"), "mkt_rf"
    )
    fits = FX.factor_model_fits(obs, ["mkt_rf"], cfg.risk_free, cfg.periods_per_year)
    sh = F.col("expected_sharpe")
    return fits.where(sh.isNotNull() & ~F.isnan(sh) & (sh > float(min_sharpe))).select(
        "ticker", "n_obs", "beta_mkt_rf", "expected_return", "expected_sharpe"
    )
