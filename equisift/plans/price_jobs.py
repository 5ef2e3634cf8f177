"""Price-path jobs: daily closes, weekly closes and returns, coverage and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equisift.config import DEFAULT, ScreenConfig, as_date
from equisift.functions.ordering import with_position
from equisift.operators import prices as P
from equisift.operators import universe as U
from equisift.plans import inputs as I
from equisift.sources.storage import work_path
from equisift.streaming.bars import BUCKETS, PriceBarStore


def _bars(spark, root):
    return I.table(spark, root, "price_bars")


def select_close(spark: SparkSession, root: str) -> DataFrame:
    return P.select_close(_bars(spark, root))


def ingest_price_bars(spark: SparkSession, root: str, store: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Upsert all deliveries into a daily-close store (fresh by default) and return the
    daily table; unusable bars land in the store's quarantine."""
    s = PriceBarStore(spark, store or work_path(spark, "bars", unique=True), weekly=False, buckets=buckets)
    s.ingest(_bars(spark, root))
    return s.daily()


def worst_drawdowns(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Each universe stock's deepest fall in the look-back, its recovery, and where it stands."""
    return P.worst_drawdowns(I.universe_daily(spark, root, cfg))


def trading_liquidity(spark: SparkSession, root: str, as_of=DEFAULT.as_of, days: int = 60) -> DataFrame:
    """How much of each universe stock is traded a day, so that a portfolio holds only what can be
    sold again."""
    return P.trading_liquidity(I.universe(spark, root), _bars(spark, root), as_of, days)


def quarantined_bars(spark: SparkSession, root: str) -> DataFrame:
    """Winning deliveries that cannot give a close, with the reason."""
    return P.unusable_bars(_bars(spark, root))


def daily_closes(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, trade_date, close) over the whole history."""
    return I.daily_closes(spark, root, None)


def lookback_window(spark: SparkSession, root: str, as_of="2027-01-01", days: int = 3650) -> DataFrame:
    cfg = DEFAULT.with_(as_of=as_date(as_of), lookback_days=int(days))
    return I.daily_closes(spark, root, cfg)


def universe_price_scan(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return I.universe_daily(spark, root, cfg)


def min_history(spark: SparkSession, root: str, more_than: int = 10, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return P.min_history(I.universe_daily(spark, root, cfg), more_than)


def weekly_close(spark: SparkSession, root: str) -> DataFrame:
    return P.weekly_close(I.daily_closes(spark, root, None))


def weekly_grid(spark: SparkSession, root: str) -> DataFrame:
    return P.weekly_grid(P.weekly_close(I.daily_closes(spark, root, None)))


def weekly_returns(spark: SparkSession, root: str, gaps: str = "pad") -> DataFrame:
    return P.weekly_returns(weekly_grid(spark, root), gaps)


def weekly_return_series(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, target: str | None = None) -> DataFrame:
    """Weekly closes and padded returns of universe stocks in the look-back, with both
    history gates; the weekly table is written to ``target`` for reuse."""
    weekly = I.weekly_table(I.universe_daily(spark, root, cfg), cfg)
    target = target or work_path(spark, "weekly", unique=True)
    weekly.write.mode("overwrite").parquet(target)
    return I.series_from_weekly(spark.read.parquet(target), cfg).select("ticker", "week_end", "close", "ret")


def priced_universe(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    uni = I.universe(spark, root, cfg)
    series = I.series_from_weekly(I.weekly_table(I.universe_daily(spark, root, cfg, uni), cfg), cfg)
    return uni.join(series.select("ticker").distinct(), "ticker", "left_semi").select(*U.UNIVERSE_COLUMNS)


def price_coverage(spark: SparkSession, root: str, size: int = 60, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    uni = I.universe(spark, root, cfg)
    positions = with_position(uni, "ord")
    daily = I.universe_daily(spark, root, cfg, uni)
    return P.price_coverage(positions, daily, size, cfg.coverage_min_ratio)


def price_performance(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    daily = I.universe_daily(spark, root, cfg)
    weekly = P.weekly_close(P.keep_min_history(daily, cfg.min_daily_closes))
    return P.price_performance(weekly, cfg.perf_weeks)


def price_bar_quality(spark: SparkSession, root: str) -> DataFrame:
    return P.price_bar_quality(_bars(spark, root))


def approx_active_tickers(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_active_tickers(_bars(spark, root))


def exchange_price_gaps(spark: SparkSession, root: str, limit_pct: float = 5.0) -> DataFrame:
    """Gaps between both exchanges' closes of each dual-listed company, over all history."""
    return P.exchange_price_gaps(I.listings(spark, root), I.daily_closes(spark, root, None), limit_pct)


def unpivot_prices(wide: DataFrame) -> DataFrame:
    """A wide (trade_date, <ticker>...) close matrix back to long rows."""
    return P.unpivot_prices(wide)
