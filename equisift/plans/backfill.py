"""History of monthly screens, computed for many run dates in one pass over the bars.

Rerunning the screen once per month would scan the raw price bars once per month.  Here
the bars are reduced to weekly closes once, each with the run dates whose look-back covers it
and a correction where the look-back cuts it.  The sums for the regressions of all run dates
then come from one visit to each ticker.  Only run dates without stored factors need a copy of
every week, on a series key ``"<run date>|<ticker>"``.  The P/E model, valuations
and fundamentals describe the current state of the companies and are shared by all run dates.
The result is written as a history table partitioned by run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equisift.config import DEFAULT, ScreenConfig, as_date
from equisift.functions.dates import friday_week_end
from equisift.operators import factors as FX
from equisift.operators import prices as P
from equisift.operators import valuation as V
from equisift.operators.histories import factor_sums_by_run
from equisift.plans import inputs as I
from equisift.plans.screen import SCREEN_COLUMNS, ScreenRun
from equisift.sources.storage import work_path

SEP = "|"


def month_starts(first, last) -> list:
    """Month starts from the month of ``first`` to ``last``, both included."""
    d, end = as_date(first).replace(day=1), as_date(last)
    out = []
    while d <= end:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def _run_date(key_col="ticker"):
    return F.to_date(F.substring_index(F.col(key_col), SEP, 1))


def _ticker(key_col="ticker"):
    return F.substring_index(F.col(key_col), SEP, -1)


def week_spans(daily: DataFrame, first, last, lookback_days: int) -> DataFrame:
    """Weekly closes as every run date (month start in [first, last]) sees them: ``ticker``,
    ``week_end``, ``close``, ``n`` (the week's daily closes) and the run dates from ``first_run``
    to ``last_run`` that see the week so, but for those in ``apart`` (null here).

    A look-back ``[run - lookback, run)`` cuts at most its first and its last week.  Each week
    therefore has up to three rows: as the month start inside it sees it, whole, and as the
    look-back that begins inside it does.
    """
    if lookback_days < 7:
        raise ValueError("the look-back must cover a week")
    lo, hi, days = F.lit(as_date(first)), F.lit(as_date(last)), int(lookback_days)
    week_end = friday_week_end("trade_date")
    month_start, latest = F.trunc(week_end, "month"), F.trunc(F.date_add(week_end, days), "month")
    dated = daily.select("ticker", "trade_date", "close", week_end.alias("week_end"),
                         F.when(F.col("trade_date") < month_start, F.col("trade_date")).alias("before"),
                         F.when(F.col("trade_date") >= F.date_sub(latest, days), F.col("trade_date")).alias("after"))
    weeks = dated.groupBy("ticker", "week_end").agg(
        F.max_by("close", "trade_date").alias("close"), F.count("*").alias("n"),
        F.max_by("close", "before").alias("close_before"), F.count("before").alias("n_before"), F.count("after").alias("n_after"))
    inside, end = F.trunc("week_end", "month"), F.trunc(F.date_add("week_end", days), "month")
    start = F.add_months(F.trunc(F.date_sub("week_end", 6), "month"), 1)
    cut = end > F.date_add("week_end", days - 6)
    span = lambda first_run, last_run, close, n: F.struct(
        F.greatest(first_run, lo).alias("first_run"), F.least(last_run, hi).alias("last_run"), F.col(close).alias("close"), F.col(n).alias("n"))
    spans = F.array(F.when(start == inside, span(inside, inside, "close_before", "n_before")),
                    span(F.add_months(inside, 1), F.when(cut, F.add_months(end, -1)).otherwise(end), "close", "n"),
                    F.when(cut, span(end, end, "close", "n_after")))
    return weeks.select("ticker", "week_end", F.inline(F.array_compact(spans))).where("n > 0 AND first_run <= last_run").select(
        "ticker", "week_end", "close", "n", "first_run", "last_run", F.lit(None).cast("array<date>").alias("apart"))


def each_run(spans: DataFrame) -> DataFrame:
    """A row for every run date of :func:`week_spans`."""
    runs = F.sequence("first_run", "last_run", F.expr("INTERVAL 1 MONTH"))
    return spans.select(F.explode(F.when(F.col("apart").isNull(), runs).otherwise(F.array_except(runs, "apart"))).alias("run_date"),
                        "ticker", "week_end", "close", "n")


def series_key():
    return F.concat_ws(SEP, F.col("run_date").cast("string"), "ticker").alias("ticker")


def weeks_by_run(daily: DataFrame, first, last, lookback_days: int) -> DataFrame:
    """:func:`week_spans` with a row for every run date: ``ticker`` (the series key),
    ``week_end``, ``close`` and ``n``."""
    return each_run(week_spans(daily, first, last, lookback_days)).select(series_key(), "week_end", "close", "n")


# About so many tickers' series of all run dates are held by one task.
TICKERS_AT_ONCE = 40


def run_weekly_table(spans: DataFrame, tickers: int, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """:func:`equisift.plans.inputs.weekly_table` for the weeks of many run dates, of about so many
    ``tickers``, with the ``run_date`` and ``n_returns``, the returns of the whole series.

    A ticker's weeks are brought together before they are copied to the run dates, so the copies,
    some hundred of each week, never move between tasks.
    """
    series = ("run_date", "ticker")
    whole = Window.partitionBy(*series)
    parts = max(spans.sparkSession.sparkContext.defaultParallelism, -(-tickers // TICKERS_AT_ONCE))
    weeks = each_run(spans.repartition(parts, "ticker"))
    kept = weeks.withColumn("_n", F.sum("n").over(whole)).where(F.col("_n") > cfg.min_daily_closes).select(*series, "week_end", "close")
    returns = P.with_returns(P.weekly_grid(kept, series), "pad", series)
    return returns.select(series_key(), "run_date", "week_end", "close", "ret", F.count("ret").over(whole).alias("n_returns"))


def _with_factors(factors: DataFrame, runs: list, cfg: ScreenConfig) -> list:
    """The ``runs`` whose look-back holds stored factors."""
    # One row per week; the calendar bounds both lists.
    weeks = [r.week_end for r in factors.select("week_end").collect()]
    days = dt.timedelta(days=cfg.lookback_days)
    return [d for d in runs if any(d - days <= w < d for w in weeks)]


def _by_run(fits: DataFrame) -> DataFrame:
    return fits.select(_run_date().alias("run_date"), _ticker().alias("ticker"), "expected_return", "expected_sharpe")


def run_fits(weekly: DataFrame, factors: DataFrame, runs: list, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Fits of the run dates whose look-back holds no stored factors: they use the fallback
    market factor, as a single screen does.  Columns as in :func:`span_fits`."""
    run_date = F.col("run_date")
    rest = weekly.where(F.col("ret").isNotNull() & (F.col("n_returns") > cfg.min_weekly_returns) & ~run_date.isin(_with_factors(factors, runs, cfg)))
    market = rest.groupBy("run_date", "week_end").agg((F.avg("ret") - cfg.weekly_rf).alias("mkt_rf"))
    obs = rest.join(market, ["run_date", "week_end"]).withColumn("y", F.col("ret") - cfg.weekly_rf)
    return _by_run(FX.factor_model_fits(obs, ["mkt_rf"], cfg.risk_free, cfg.periods_per_year))


def span_fits(spans: DataFrame, weekly, factors: DataFrame, runs: list, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Factor fits of every run date from its own look-back: run_date, ticker, expected_return
    and expected_sharpe.  ``weekly()`` gives the :func:`run_weekly_table` of the ``spans``; only
    run dates without stored factors need it."""
    stored = _with_factors(factors, runs, cfg)
    sums = factor_sums_by_run(spans, factors, stored, cfg).withColumn("ticker", series_key())
    fits = _by_run(FX.fits_from_sums(sums, cfg.factors, cfg.risk_free, cfg.periods_per_year))
    return fits if len(stored) == len(runs) else fits.unionByName(run_fits(weekly(), factors, runs, cfg))


def history_spans(run: ScreenRun, runs: list) -> DataFrame:
    """The written :func:`week_spans` of the universe for all ``runs``."""
    cfg, first, last = run.cfg, runs[0], runs[-1]

    def build():
        span = cfg.with_(as_of=last, lookback_days=(last - first).days + cfg.lookback_days)
        return week_spans(I.daily_closes(run.spark, run.root, span, run.universe()), first, last, cfg.lookback_days)

    return run.stage(f"history_spans_{first}_{last}", build)


def history_weeks(run: ScreenRun, runs: list) -> DataFrame:
    """The written weekly table of all ``runs``."""
    return run.stage(f"history_series_{runs[0]}_{runs[-1]}", lambda: run_weekly_table(history_spans(run, runs), run.universe().count(), run.cfg))


def history_fits(run: ScreenRun, runs: list) -> DataFrame:
    """The written factor fits of all ``runs``."""
    return run.stage(f"history_fits_{runs[0]}_{runs[-1]}", lambda: span_fits(
        history_spans(run, runs), lambda: history_weeks(run, runs), run.table("factor_returns"), runs, run.cfg))


def backfill_candidates(spark: SparkSession, root: str, first, last, cfg: ScreenConfig = DEFAULT,
                        run: ScreenRun | None = None) -> DataFrame:
    """Screen candidates for every month start in ``[first, last]``: run_date, the 18
    snapshot fields and ord."""
    run = run or ScreenRun(spark, root, cfg)
    runs = [d for d in month_starts(first, last) if d >= as_date(first)]
    if not runs:
        raise ValueError("no month start in the backfill range")
    fits = history_fits(run, runs)
    sh = F.col("expected_sharpe")
    passing = fits.where(sh.isNotNull() & ~F.isnan(sh) & (sh > cfg.min_sharpe) & F.col("expected_return").isNotNull())
    valued = V.undervalued_filter(run.valuations(), cfg.min_upside).join(
        run.valuations().select("ticker", "sector", "industry"), "ticker"
    )
    # Only stocks that pass are reported, so only their weeks are looked at.
    reported = history_spans(run, runs).join(passing.select("ticker", "run_date"), "ticker").where("run_date BETWEEN first_run AND last_run")
    perf = P.price_performance(reported.select(series_key(), "week_end", "close"), cfg.perf_weeks).select(
        _run_date().alias("run_date"), _ticker().alias("ticker"), "price_perf_3yr"
    )
    stocks = run.universe().join(passing, "ticker").join(valued, "ticker")
    return (
        stocks.join(run.fundamentals(), "symbol", "left")
        .join(perf, ["run_date", "ticker"], "left")
        .select("run_date", *SCREEN_COLUMNS)
    )


def history_run_dates(spark: SparkSession, root: str, last) -> list:
    """Month starts after the earliest bar's date, up to ``last``."""
    earliest = I.table(spark, root, "price_bars").agg(F.min("bar_time")).first()[0]
    return [] if earliest is None else [d for d in month_starts(earliest, last) if d > earliest.date()]


def backtest(fits: DataFrame, universe: DataFrame, daily: DataFrame, runs: list, min_sharpe: float = 1.0) -> DataFrame:
    """What the stocks picked at each run date returned until the next one, against the whole
    universe.

    A stock is held if it has a price in the month before the run date.  It is bought at the
    last of these and sold at its last price before the next run date.  Only ``fits`` of the
    run date itself choose the picks, so later prices cannot change them.
    """
    month = F.trunc("trade_date", "month")
    closes = daily.where("close > 0").join(universe.select("ticker"), "ticker", "left_semi").groupBy("ticker", month.alias("month")).agg(
        F.max_by("close", "trade_date").alias("entry"))
    by_ticker = Window.partitionBy("ticker").orderBy("month")
    next_close = F.when(F.lead("month").over(by_ticker) == F.add_months("month", 1), F.lead("entry").over(by_ticker))
    held = closes.select("ticker", F.add_months("month", 1).alias("run_date"),
                         (F.coalesce(next_close, "entry") / F.col("entry") - 1).alias("return")).where(F.col("run_date").isin(runs))
    sh = F.col("expected_sharpe")
    picked = F.coalesce(~F.isnan(sh) & (sh > float(min_sharpe)), F.lit(False))
    monthly = held.join(fits.select("run_date", "ticker", "expected_sharpe"), ["run_date", "ticker"], "left").groupBy("run_date").agg(
        F.count("*").alias("n_universe"), F.avg("return").alias("universe_return"),
        F.count_if(picked).alias("n_picks"), F.avg(F.when(picked, F.col("return"))).alias("picks_return"))
    # One row per month.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = lambda c: F.product(1 + F.coalesce(c, F.lit(0.0))).over(so_far)
    return monthly.withColumn("universe_growth", growth("universe_return")).withColumn("picks_growth", growth("picks_return"))


def backtest_sharpe_filter(spark: SparkSession, root: str, min_sharpe: float = 1.0, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Monthly returns of the stocks that pass the Sharpe filter and of the whole universe, for
    every month start before ``cfg.as_of``."""
    run = ScreenRun(spark, root, cfg)
    runs = history_run_dates(spark, root, as_date(cfg.as_of) - dt.timedelta(days=1))
    if not runs:
        return spark.createDataFrame([], "run_date date, n_universe long, universe_return double, n_picks long, picks_return double, "
                                     "universe_growth double, picks_growth double")
    return backtest(history_fits(run, runs), run.universe(), I.daily_closes(spark, root, None), runs, min_sharpe)


def backfill_monthly_screens(spark: SparkSession, root: str, first=None, last=None, cfg: ScreenConfig = DEFAULT,
                             target: str | None = None) -> DataFrame:
    """Screen every month start from ``first`` to ``last`` and write the history
    partitioned by run date.  By default the history runs from the first month start after
    the earliest bar to ``cfg.as_of``."""
    last = as_date(last) if last is not None else as_date(cfg.as_of)
    if first is None:
        first = next(iter(history_run_dates(spark, root, last)), last)
    target = target or work_path(spark, "screen_history", unique=True)
    history = backfill_candidates(spark, root, first, last, cfg)
    history.write.mode("overwrite").partitionBy("run_date").parquet(target)
    return spark.read.schema(history.schema).parquet(target).select("run_date", *SCREEN_COLUMNS)


def history_changes(history: DataFrame) -> DataFrame:
    """Month-over-month churn of a screen history: per run date the candidates, and how many
    entered, left or stayed since the previous run date of the history.

    Run dates are few (one per month), so numbering them in one window is cheap; stocks are
    matched across consecutive run dates with equi-joins on (run date, ISIN).
    """
    runs = history.select("run_date").distinct()
    prev = runs.select("run_date", F.lag("run_date").over(Window.orderBy("run_date")).alias("prev_date"))
    now = history.select("run_date", "isin").distinct().join(prev, "run_date")
    before = history.select(F.col("run_date").alias("prev_date"), "isin").distinct()
    stayed = now.join(before, ["prev_date", "isin"], "left_semi")
    left = before.join(prev.where(F.col("prev_date").isNotNull()), "prev_date").join(
        now.select("run_date", "isin"), ["run_date", "isin"], "left_anti"
    )
    counts = [
        now.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_candidates")),
        stayed.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_stayed")),
        left.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_left")),
    ]
    out = prev.select("run_date", "prev_date")
    for c in counts:
        out = out.join(c, "run_date", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_candidates", "n_stayed", "n_left")]
    return out.select("run_date", "prev_date", *filled).withColumn(
        "n_entered", (F.col("n_candidates") - F.col("n_stayed")).cast("long")
    ).select("run_date", "prev_date", "n_candidates", "n_entered", "n_left", "n_stayed")


def screen_history_changes(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Churn of the backfilled monthly screens, every month start of the history."""
    return history_changes(backfill_monthly_screens(spark, root, cfg=cfg))
