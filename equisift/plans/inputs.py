"""Shared building blocks of the jobs: reading tables and the common derived inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equisift.config import DEFAULT, ScreenConfig
from equisift.operators import prices as P
from equisift.operators import universe as U
from equisift.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Current listings of both exchanges, one row per exchange and symbol."""
    return U.ingest_listings(table(spark, root, "nse_listings"), table(spark, root, "bse_listings"))


def universe(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, companies: DataFrame | None = None) -> DataFrame:
    comp = companies if companies is not None else table(spark, root, "companies")
    return U.build_universe(comp, listings(spark, root), cfg.limit)


def daily_closes(spark: SparkSession, root: str, cfg: ScreenConfig | None = DEFAULT, tickers: DataFrame | None = None) -> DataFrame:
    """Daily closes, restricted to the look-back when ``cfg`` is given and to ``tickers``
    (with a column ``ticker``) when given.  The restriction is written on the daily closes:
    raw bars are then never shuffled by ticker, where one may hold a tenth of them.  When
    the list is small enough to broadcast, Spark itself moves it below the day's aggregate."""
    bars = table(spark, root, "price_bars")
    if cfg is not None:
        bars = P.bar_window(bars, cfg.as_of, cfg.lookback_days)
    daily = P.daily_closes(bars)
    return daily if tickers is None else daily.join(tickers.select("ticker"), "ticker", "left_semi")


def universe_daily(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, uni: DataFrame | None = None) -> DataFrame:
    uni = uni if uni is not None else universe(spark, root, cfg)
    return daily_closes(spark, root, cfg, uni.select("ticker"))


def weekly_table(daily: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Weekly grid with padded returns for tickers passing the daily-history gate:
    (ticker, week_end, close, ret); the first week and empty weeks keep their rows."""
    grid = P.weekly_grid(P.weekly_close(P.keep_min_history(daily, cfg.min_daily_closes)))
    return P.with_returns(grid, "pad").select("ticker", "week_end", "close", "ret")


def series_from_weekly(weekly: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Rows with a return, for tickers with more than ``min_weekly_returns`` of them."""
    rets = weekly.where(F.col("ret").isNotNull())
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    return rets.withColumn("_n", n).where(F.col("_n") > cfg.min_weekly_returns).drop("_n")
