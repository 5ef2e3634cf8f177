"""Price path: raw bar deliveries to daily closes, Friday weeks, returns and performance.

Scale notes.  ``price_bars`` is by far the largest table; one heavily traded ticker can hold
a large share of it (intraday bars), and one bar may be delivered many times.  The latest
delivery of each bar is picked by an aggregation keyed on ``(ticker, trade_date, bar_time)``
whose partial step runs map-side, so copies collapse before the only shuffle of raw rows
and a hot ticker spreads over all its bars.  The day's reduction then shuffles only partial
rows (at most one per task and ticker-day).  Everything after the daily table works on at
most one row per ticker and day (and later week), small enough for windows partitioned by
ticker: a ticker has at most one row per calendar week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisift.config import as_date
from equisift.functions.dates import epoch_micros, friday_week_end
from equisift.functions.numbers import clean_double

# Bars delivered this many days after their bar time count as late.
LATE_AFTER_DAYS = 35


def usable_close(col="close") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def select_close(bars: DataFrame) -> DataFrame:
    """Project raw bars to their close (never the adjusted close), dropping null and NaN."""
    return bars.where(usable_close("close")).select("ticker", "bar_time", "fetched_at", "close")


def bar_window(bars: DataFrame, as_of=None, days: int | None = None) -> DataFrame:
    """Keep bars whose date lies in ``[as_of - days, as_of)``.

    The predicate is written on ``bar_time`` itself so it reaches the Parquet scan; it is
    equivalent to filtering on the bar's date because every delivery of a bar shares it.
    """
    if as_of is None:
        return bars
    end = dt.datetime.combine(as_date(as_of), dt.time())
    start = end - dt.timedelta(days=int(days))
    # Literals from text: a naive bar time compares without any time-zone shift.
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    return bars.where((F.col("bar_time") >= lo) & (F.col("bar_time") < hi))


def winning_deliveries(bars: DataFrame, columns=("close",)) -> DataFrame:
    """Per (ticker, bar_time) the delivery with the latest ``fetched_at``; exact repeats
    count once.  Output: ticker, trade_date, bar_time, fetched_at and ``columns``."""
    keyed = bars.select("ticker", "bar_time", "fetched_at", *columns, F.to_date("bar_time").alias("trade_date"))
    # Deliveries sharing a fetched_at are copies, so per-column max_by picks one delivery.
    # The partial aggregate runs before the exchange, so copies collapse map-side even
    # when one bar's copies are a large share of all rows.
    latest = [F.max_by(F.col(c), F.col("fetched_at")).alias(c) for c in columns]
    return keyed.groupBy("ticker", "trade_date", "bar_time").agg(F.max("fetched_at").alias("fetched_at"), *latest)


def daily_closes(bars: DataFrame) -> DataFrame:
    """(ticker, trade_date, close): the close of the latest usable bar of each day, after the
    latest delivery of every bar has won."""
    wins = winning_deliveries(bars, ("close",)).where(usable_close("close"))
    return wins.groupBy("ticker", "trade_date").agg(F.max_by(F.col("close"), F.col("bar_time")).alias("close"))


INGEST_COLUMNS = ("close", "adj_close", "volume")


def daily_table(bars: DataFrame) -> DataFrame:
    """The full daily-close table of bar ingestion.

    close and adj_close (NaN as null) from the latest usable bar of the day, volume summed
    over the day's usable bars (null when all are null), n_bars and last_fetched_at.
    """
    return daily_from_winners(winning_deliveries(bars, INGEST_COLUMNS))


def daily_from_winners(wins: DataFrame) -> DataFrame:
    """:func:`daily_table` from already reduced deliveries (one row per bar)."""
    return days_from_winners(wins).where("n_bars > 0")


def days_from_winners(wins: DataFrame) -> DataFrame:
    """Every day with a bar: the columns of :func:`daily_table`, with ``n_bars`` 0 and nulls on a
    day without a usable bar."""
    good = usable_close("close")
    only_good = lambda c: F.when(good, F.col(c))
    latest = lambda c: F.max_by(F.col(c), only_good("bar_time"))
    return wins.groupBy("ticker", "trade_date").agg(
        latest("close").alias("close"),
        clean_double(latest("adj_close")).alias("adj_close"),
        F.sum(only_good("volume")).cast("long").alias("volume"),
        F.count_if(good).cast("long").alias("n_bars"),
        F.max(only_good("fetched_at")).alias("last_fetched_at"),
    )


def _unusable_reason() -> Column:
    return F.when(F.col("close").isNull(), F.lit("null_close")).when(F.isnan("close"), F.lit("nan_close"))


def unusable_bars(bars: DataFrame) -> DataFrame:
    """Winning deliveries that cannot give a close, with the reason (quarantine)."""
    return unusable_winners(winning_deliveries(bars)).drop("trade_date")


def unusable_winners(wins: DataFrame) -> DataFrame:
    """:func:`unusable_bars` from already reduced deliveries, with their ``trade_date``."""
    return wins.where(~usable_close("close")).select("ticker", "trade_date", "bar_time", "fetched_at", _unusable_reason().alias("reason"))


def min_history(daily: DataFrame, more_than: int = 10) -> DataFrame:
    """(ticker, n_closes) for tickers with strictly more than ``more_than`` daily closes."""
    return (
        daily.groupBy("ticker")
        .agg(F.count("close").alias("n_closes"))
        .where(F.col("n_closes") > int(more_than))
    )


def keep_min_history(daily: DataFrame, more_than: int = 10) -> DataFrame:
    """Daily rows of tickers with more than ``more_than`` closes (window count, no join)."""
    n = F.count("close").over(Window.partitionBy("ticker"))
    return daily.withColumn("_n", n).where(F.col("_n") > int(more_than)).drop("_n")


def weekly_close(daily: DataFrame) -> DataFrame:
    """Last daily close of each Saturday-to-Friday week, labelled with its Friday."""
    return (
        daily.where(F.col("close").isNotNull())
        .groupBy("ticker", friday_week_end("trade_date").alias("week_end"))
        .agg(F.max_by(F.col("close"), F.col("trade_date")).alias("close"))
    )


def _by_week(series=("ticker",)):
    return Window.partitionBy(*series).orderBy("week_end")


def weekly_grid(weekly: DataFrame, series=("ticker",)) -> DataFrame:
    """Every Friday from a ticker's first to its last week; empty weeks have a null close.
    ``series`` names the columns that tell one series from another.

    Each week expands to itself plus the empty Fridays before the ticker's next week, so
    the grid needs no join and no calendar table.
    """
    nxt = F.lead("week_end").over(_by_week(series))
    upto = F.coalesce(F.date_sub(nxt, 7), F.col("week_end"))
    # Few weeks are followed by a gap, and date sequences are slow to make.
    alone = F.array("week_end")
    return (
        weekly.select(*series, "week_end", "close", upto.alias("_upto"))
        .select(
            *series,
            F.explode(F.when(F.col("_upto") == F.col("week_end"), alone).otherwise(
                F.sequence(F.col("week_end"), F.col("_upto"), F.expr("INTERVAL 7 DAYS")))).alias("_w"),
            "week_end",
            "close",
        )
        .select(
            *series,
            F.col("_w").alias("week_end"),
            F.when(F.col("_w") == F.col("week_end"), F.col("close")).alias("close"),
        )
    )


def with_returns(grid: DataFrame, gaps: str = "pad", series=("ticker",)) -> DataFrame:
    """Add ``ret`` to a weekly grid.

    pad: filled close over the previous week's filled close, minus one (an empty week
    returns 0 and the next week catches up).  drop: only where both weeks have their own
    close.  The first week and returns after a zero close are null.
    """
    if gaps not in ("pad", "drop"):
        raise ValueError("gaps must be 'pad' or 'drop'")
    if gaps == "pad":
        filled = F.last("close", ignorenulls=True).over(_by_week(series).rowsBetween(Window.unboundedPreceding, 0))
        g = grid.withColumn("_f", filled)
        prev = F.lag("_f").over(_by_week(series))
        return g.withColumn("ret", F.try_divide(F.col("_f"), prev) - 1).drop("_f")
    prev = F.lag("close").over(_by_week(series))
    return grid.withColumn("ret", F.try_divide(F.col("close"), prev) - 1)


def weekly_returns(grid: DataFrame, gaps: str = "pad") -> DataFrame:
    """(ticker, week_end, ret) rows that have a return."""
    return with_returns(grid, gaps).where(F.col("ret").isNotNull()).select("ticker", "week_end", "ret")


def price_performance(weekly: DataFrame, rows: int = 156) -> DataFrame:
    """Three-year price change per ticker from the unfilled weekly closes.

    latest is the last week's close; the anchor is the ``rows``-th grid week from the end
    (``rows - 1`` weeks before the last), or the first week of a shorter series.  Because
    the grid is a complete calendar, that week is found by date arithmetic, and an empty
    anchor week gives null exactly as the unfilled grid would.
    """
    w = Window.partitionBy("ticker")
    last_week = F.max("week_end").over(w)
    anchor_week = F.greatest(F.min("week_end").over(w), F.date_sub(last_week, 7 * (int(rows) - 1)))
    marked = weekly.select("ticker", "week_end", "close", anchor_week.alias("_anchor"))
    agg = marked.groupBy("ticker").agg(
        F.max_by(F.col("close"), F.col("week_end")).alias("latest"),
        F.max(F.when(F.col("week_end") == F.col("_anchor"), F.col("close"))).alias("anchor"),
    )
    perf = F.when(F.col("anchor") > 0, 100 * (F.col("latest") / F.col("anchor") - 1))
    return agg.select("ticker", perf.alias("price_perf_3yr"))


def price_coverage(universe_positions: DataFrame, daily: DataFrame, size: int = 60, min_ratio: float = 0.9) -> DataFrame:
    """Share of requested tickers with at least one daily close, per group of ``size``
    consecutive universe positions.  Advisory: nothing is filtered."""
    found = daily.select("ticker").distinct().withColumn("_found", F.lit(1))
    grp = F.floor(F.col("pos") / int(size)).cast("long")
    return (
        universe_positions.select("ticker", grp.alias("grp"))
        .join(found, "ticker", "left")
        .groupBy("grp")
        .agg(F.count(F.lit(1)).alias("requested"), F.count("_found").alias("found"))
        .select(
            "grp",
            "requested",
            "found",
            (F.col("found") / F.col("requested")).alias("ratio"),
            ((F.col("found") / F.col("requested")) >= float(min_ratio)).alias("ok"),
        )
    )


def price_bar_quality(bars: DataFrame) -> DataFrame:
    """Per-ticker delivery report: repeats, revisions, unusable winning closes and lateness.

    Spark plans the distinct count of delivery times in two shuffles, by delivery and then
    by bar.  Both follow a map-side step, so copies collapse before they move; the
    per-ticker totals combine map-side too.
    """
    per_bar = bars.groupBy("ticker", "bar_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fetched_at").alias("deliveries"),
        F.max_by(F.col("close"), F.col("fetched_at")).alias("close"),
        F.min("fetched_at").alias("first_fetch"),
    )
    late = F.unix_micros("first_fetch") > epoch_micros("bar_time") + LATE_AFTER_DAYS * 86_400_000_000
    return per_bar.groupBy("ticker").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("deliveries")).cast("long").alias("repeats"),
        F.count(F.lit(1)).cast("long").alias("bars"),
        F.count_if(F.col("deliveries") >= 2).cast("long").alias("revised"),
        F.count_if(F.col("close").isNull()).cast("long").alias("null_close"),
        F.count_if(F.isnan("close")).cast("long").alias("nan_close"),
        F.count_if(F.col("close") == 0).cast("long").alias("zero_close"),
        F.count_if(late).cast("long").alias("late"),
    )


def approx_active_tickers(bars: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct tickers with a bar per calendar month (HLL sketch per month).

    The sketch keeps exact coupons while a month has few tickers and merges map-side, so
    the shuffle carries one small sketch per month and task.
    """
    month = F.trunc(F.to_date("bar_time"), "month").alias("month")
    return bars.groupBy(month).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_k)).cast("long").alias("active_tickers")
    )


def exchange_price_gaps(listings: DataFrame, daily: DataFrame, limit_pct: float = 5.0) -> DataFrame:
    """How far the two exchanges' closes of one ISIN lie apart, in percent of the NSE close.

    One row per NSE and BSE listing with the same ISIN and a day on which both have a
    positive close.  A wrong ISIN shows as a large median, a faulty series as many
    ``days_apart``, the days above ``limit_pct``.
    """
    of = lambda exchange, name: listings.where(F.col("exchange") == exchange).select("isin", F.col("ticker").alias(name))
    pairs = of("NSE", "nse_ticker").join(of("BSE", "bse_ticker"), "isin")
    closes = lambda name: daily.where("close > 0").select(F.col("ticker").alias(f"{name}_ticker"), "trade_date", F.col("close").alias(name))
    days = closes("nse").join(pairs, "nse_ticker").join(closes("bse"), ["bse_ticker", "trade_date"])
    gap = F.col("gap")
    return days.withColumn("gap", 100 * F.abs(F.col("bse") / F.col("nse") - 1)).groupBy("isin", "nse_ticker", "bse_ticker").agg(
        F.count("*").alias("common_days"), F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"),
        # At most one gap per trading day of the pair.
        F.median(gap).alias("median_gap_pct"), F.max(gap).alias("max_gap_pct"), F.count_if(gap > float(limit_pct)).alias("days_apart"))


def unpivot_prices(wide: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """A wide date-by-ticker close matrix back to long (ticker, trade_date, close) rows;
    null cells give no rows."""
    value_cols = [c for c in wide.columns if c != date_col]
    if not value_cols:
        return wide.select(
            F.lit(None).cast("string").alias("ticker"), F.col(date_col).alias("trade_date"), F.lit(None).cast("double").alias("close")
        ).limit(0)
    long = wide.unpivot([F.col(date_col)], [F.col(f"`{c}`").cast("double").alias(c) for c in value_cols], "ticker", "close")
    return long.where(F.col("close").isNotNull()).select("ticker", F.col(date_col).alias("trade_date"), "close")


SPLIT_RATIOS = (2, 5, 10)


def split_adjusted_closes(daily: DataFrame, ratios=SPLIT_RATIOS, most_change: float = 0.2) -> DataFrame:
    """Find share splits in (ticker, trade_date, close) and divide earlier closes by their ratio.

    A split is a fall to one ``ratios``-th of the last close, give or take ``most_change``, the most
    that a price moves by itself from one date to the next.  The date after must not take it back,
    or it was a single wrong price.  Closes that aren't positive numbers are left out.
    """
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    closes = daily.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select(
        "ticker", "trade_date", F.col("close").alias("raw_close"), F.lag("close").over(by_date).alias("last"), F.lead("close").over(by_date).alias("next"))

    def near(price, times, days):
        change = price * times / F.col("last")
        # Room for rounding at the very limit.
        return (change >= (1 - most_change) ** days - 1e-9) & (change <= (1 + most_change) ** days + 1e-9)

    found = F.coalesce(*[F.when(near(F.col("raw_close"), r, 1) & (F.col("next").isNull() | near(F.col("next"), r, 2)), F.lit(float(r))) for r in ratios], F.lit(1.0))
    # Latest date first, so that the product runs along and each date is visited once.
    later = Window.partitionBy("ticker").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    return closes.withColumn("split_ratio", found).select(
        "ticker", "trade_date", "raw_close", "split_ratio",
        (F.col("raw_close") / F.coalesce(F.product("split_ratio").over(later), F.lit(1.0))).alias("adj_close"))


def worst_drawdowns(daily: DataFrame) -> DataFrame:
    """Each ticker's deepest fall from a peak, in percent, with the dates of peak, trough and
    recovery, and how far its last close is below its peak.  Closes that aren't positive numbers
    are left out.  A ticker that never fell has no dates."""
    by_ticker = Window.partitionBy("ticker")
    so_far = by_ticker.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    closes = daily.where((F.col("close") > 0) & (F.col("close") < float("inf"))).withColumn("peak", F.max(F.struct("close", "trade_date")).over(so_far))
    falls = closes.withColumn("fall", 100 * (F.col("close") / F.col("peak.close") - 1))
    falls = falls.withColumn("worst", F.min(F.struct("fall", "trade_date", "peak")).over(by_ticker))
    recovered = F.when((F.col("trade_date") > F.col("worst.trade_date")) & (F.col("close") >= F.col("worst.peak.close")), F.col("trade_date"))
    found = falls.groupBy("ticker").agg(F.first("worst").alias("worst"), F.min(recovered).alias("recovery"), F.max_by("fall", "trade_date").alias("current_pct"))
    fell = lambda date: F.when(F.col("worst.fall") < 0, date)
    return found.select("ticker", F.col("worst.fall").alias("drawdown_pct"), fell(F.col("worst.peak.trade_date")).alias("peak_date"),
                        fell(F.col("worst.trade_date")).alias("trough_date"), fell(F.col("recovery")).alias("recovery_date"), "current_pct")


def market_days(bars: DataFrame, as_of, days: int) -> list:
    """The ``days`` latest dates before ``as_of`` on which any ticker has a usable bar, latest first.
    Looks at recent bars first and further back only if those have too few."""
    end, span = as_date(as_of), 2 * days + 30
    while True:
        some = bar_window(bars, end, span)
        found = [r.d for r in winning_deliveries(some).where(usable_close()).select(F.to_date("bar_time").alias("d")).distinct().orderBy(F.desc("d")).limit(days).collect()]
        if len(found) == days or bars.where(F.col("bar_time") < F.lit(str(end - dt.timedelta(days=span))).cast("timestamp_ntz")).isEmpty():
            return found
        span *= 4


def trading_liquidity(universe: DataFrame, bars: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Median money traded a day in each stock of ``universe`` over the last ``days`` market days.

    A day without a usable bar counts as 0.  A day whose bars all lack a volume is unknown
    and doesn't count.
    """
    recent = market_days(bars, as_of, days)
    # At most one entry for each of ``days`` in a ticker's list.
    window = bar_window(bars, as_of, (as_date(as_of) - recent[-1]).days) if recent else bars.limit(0)
    traded = winning_deliveries(window, ("close", "volume")).where(usable_close()).groupBy("ticker", F.to_date("bar_time").alias("day")).agg(
        F.sum(F.col("close") * F.col("volume")).alias("value"))
    per_ticker = traded.groupBy("ticker").agg(F.collect_list("value").alias("known"), F.count("*").alias("n"), F.count("value").alias("n_known"))
    joined = universe.select("ticker").join(per_ticker, "ticker", "left").select(
        "ticker", F.coalesce("known", F.array().cast("array<double>")).alias("known"), F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_known", F.lit(0)).alias("n_known"))
    all_days = joined.select("ticker", (F.col("n") - F.col("n_known")).alias("unknown_days"),
                             F.sort_array(F.concat("known", F.array_repeat(F.lit(0.0), (F.lit(len(recent)) - F.col("n")).cast("int")))).alias("v"))
    middle = (F.get("v", F.floor((F.size("v") - 1) / 2).cast("int")) + F.get("v", F.floor(F.size("v") / 2).cast("int"))) / 2
    return all_days.select("ticker", middle.alias("median_value"), F.size(F.filter("v", lambda x: x > 0)).cast("long").alias("traded_days"),
                           F.col("unknown_days").cast("long").alias("unknown_days"))
