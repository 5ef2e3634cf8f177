"""What past screens could know: Sharpe ratios from the prices of each run date, against
those from today's corrected prices.

Most days were final when the next screen ran, so their weeks are the same both times.  Only
the weeks with a day that a later delivery changed are worked out again, for the run dates
before that delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equisift.config import DEFAULT, ScreenConfig
from equisift.functions.dates import friday_week_end
from equisift.operators import prices as P
from equisift.plans import inputs as I
from equisift.plans.backfill import each_run, month_starts, run_weekly_table, series_key, span_fits, week_spans
from equisift.plans.screen import ScreenRun

DAY = ["ticker", "trade_date"]


def _next_month_start(date) -> Column:
    return F.add_months(F.trunc(date, "month"), 1)


def deliveries_by_run(bars: DataFrame) -> DataFrame:
    """Latest delivery of each bar among those that one run date is the first to know
    (``known``): a run knows what was fetched before its day ended in UTC."""
    fetched = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    known = F.when(F.day(fetched) == 1, fetched).otherwise(_next_month_start(fetched))
    return bars.groupBy("ticker", F.to_date("bar_time").alias("trade_date"), "bar_time", known.alias("known")).agg(
        F.max_by("close", "fetched_at").alias("close"), F.max("fetched_at").alias("fetched_at"))


def spans_as_known(versions: DataFrame, final: DataFrame, first, last, lookback_days: int) -> DataFrame:
    """:func:`equisift.plans.backfill.week_spans`, each run date knowing only the bars that
    were delivered by its end.  ``versions`` comes from :func:`deliveries_by_run` and ``final``
    holds today's daily closes."""
    late = versions.groupBy(*DAY).agg(F.max("known").alias("settled")).where(F.col("settled") > _next_month_start("trade_date"))
    start = F.greatest(_next_month_start("trade_date"), F.lit(first))
    stop = F.least(F.add_months("settled", -1), F.lit(last), F.trunc(F.date_add(friday_week_end("trade_date"), lookback_days), "month"))
    runs = F.explode(F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))))
    changed = late.select("ticker", friday_week_end("trade_date").alias("week_end"), runs.alias("run_date")).distinct()

    in_week = lambda days: days.withColumn("week_end", friday_week_end("trade_date")).join(changed, ["ticker", "week_end"])
    then = in_week(versions.join(late, DAY, "left_semi")).where("known <= run_date").groupBy("run_date", "week_end", *DAY, "bar_time").agg(
        F.max_by("close", "fetched_at").alias("close")).where(P.usable_close("close"))
    days = then.groupBy("run_date", "week_end", *DAY).agg(F.max_by("close", "bar_time").alias("close")).unionByName(
        in_week(final.join(late, DAY, "left_anti")).select("run_date", "week_end", *DAY, "close"))
    seen = days.where((F.col("trade_date") < F.col("run_date")) & (F.col("trade_date") >= F.date_sub("run_date", lookback_days)))
    again = seen.groupBy("run_date", "ticker", "week_end").agg(F.max_by("close", "trade_date").alias("close"), F.count("*").alias("n")).select(
        "ticker", "week_end", "close", "n", F.col("run_date").alias("first_run"), F.col("run_date").alias("last_run"),
        F.lit(None).cast("array<date>").alias("apart"))
    # At most one entry for each run date.
    apart = changed.groupBy("ticker", "week_end").agg(F.collect_set("run_date").alias("apart"))
    same = week_spans(final, first, last, lookback_days).drop("apart").join(apart, ["ticker", "week_end"], "left")
    return same.unionByName(again)


def weeks_as_known(versions: DataFrame, final: DataFrame, first, last, lookback_days: int) -> DataFrame:
    """:func:`spans_as_known` with a row for every run date, as in
    :func:`equisift.plans.backfill.weeks_by_run`."""
    return each_run(spans_as_known(versions, final, first, last, lookback_days)).select(series_key(), "week_end", "close", "n")


def price_revision_impact(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Each stock's expected Sharpe ratio at every run date, from the prices known then and
    from today's, and whether either passes the filter."""
    run = ScreenRun(spark, root, cfg)
    # The bars are read once; all else comes from their deliveries.
    delivered = run.stage("deliveries", lambda: deliveries_by_run(I.table(spark, root, "price_bars")))
    earliest = delivered.agg(F.min("trade_date")).first()[0]
    runs = [d for d in month_starts(earliest, cfg.as_of) if d > earliest] if earliest else []
    if not runs:
        return spark.createDataFrame([], "run_date date, ticker string, sharpe_then double, sharpe_now double, passed_then boolean, "
                                     "passed_now boolean")
    versions = delivered.join(run.universe().select("ticker"), "ticker", "left_semi")
    final = run.stage("closes", lambda: P.daily_closes(versions))
    factors = I.table(spark, root, "factor_returns")

    def fits(name, spans):
        seen = run.stage(f"spans_{name}", spans)
        weekly = lambda: run.stage(f"history_{name}", lambda: run_weekly_table(seen, run.universe().count(), cfg))
        sharpe = F.nanvl("expected_sharpe", F.lit(None).cast("double"))
        return span_fits(seen, weekly, factors, runs, cfg).select("run_date", "ticker", sharpe.alias(f"sharpe_{name}"))

    then = fits("then", lambda: spans_as_known(versions, final, runs[0], runs[-1], cfg.lookback_days))
    now = fits("now", lambda: week_spans(final, runs[0], runs[-1], cfg.lookback_days))
    passed = lambda c: F.coalesce(F.col(c) > cfg.min_sharpe, F.lit(False))
    return then.join(now, ["run_date", "ticker"], "full").where("sharpe_then IS NOT NULL OR sharpe_now IS NOT NULL").select(
        "run_date", "ticker", "sharpe_then", "sharpe_now", passed("sharpe_then").alias("passed_then"), passed("sharpe_now").alias("passed_now"))
