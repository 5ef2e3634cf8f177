"""Company fundamentals: market cap, revenue growth and net margin from the company
database.

Statement tables key companies by a stored code that may carry padding or lower case; both
sides are normalised to the bare symbol before any match.  Per-symbol ordering uses a
window partitioned by symbol, which holds one row per published period (a few dozen at
most), so no partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisift.config import as_date
from equisift.functions.dates import parse_fiscal_period
from equisift.functions.numbers import clean_double
from equisift.functions.text import to_symbol


def not_trailing(col="year"):
    """Labels that do not mention a trailing-twelve-month period, in any case."""
    return ~F.coalesce(F.col(col).ilike("%TTM%"), F.lit(False))


def fundamentals_scan(annual: DataFrame) -> DataFrame:
    """Annual statements with codes normalised to symbols and TTM rows removed."""
    return annual.where(not_trailing("year")).select(
        "row_id", to_symbol("ticker").alias("symbol"), "year", "sales", "net_profit"
    )


def valid_annual_rows(annual: DataFrame) -> DataFrame:
    """Rows usable for growth and margin: not TTM, a parseable label, non-null sales."""
    return (
        fundamentals_scan(annual)
        .withColumn("period", parse_fiscal_period("year"))
        .where(F.col("period").isNotNull() & F.col("sales").isNotNull())
        .select("row_id", "symbol", "period", "sales", "net_profit")
    )


def order_fiscal_periods(valid: DataFrame) -> DataFrame:
    """rn = 1 for a symbol's latest period; equal periods by row_id, larger first."""
    w = Window.partitionBy("symbol").orderBy(F.col("period").desc(), F.col("row_id").desc())
    return valid.withColumn("rn", F.row_number().over(w))


def _trailing(valid: DataFrame, years: int = 3) -> DataFrame:
    """Per symbol: revenue CAGR over the last ``years`` row steps and average net margin of
    the last ``years`` rows, in one grouped pass over the latest ``years + 1`` rows.  A NaN
    keeps its row's place but is no number."""
    ranked = order_fiscal_periods(valid).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    ranked = ranked.where(F.col("rn") <= years + 1).withColumns({c: clean_double(c) for c in ("sales", "net_profit")})
    k = F.least(F.col("n") - 1, F.lit(years))
    margin = F.when((F.col("rn") <= years) & (F.col("sales") != 0) & F.col("net_profit").isNotNull(), F.col("net_profit") / F.col("sales"))
    k_row = F.least(F.col("_n") - 1, F.lit(years))
    agg = ranked.groupBy("symbol").agg(
        F.max("_n").alias("n"),
        F.max(F.when(F.col("rn") == 1, F.col("sales"))).alias("s_end"),
        F.max(F.when(F.col("rn") == k_row + 1, F.col("sales"))).alias("s_start"),
        F.avg(margin).alias("_m"),
    )
    cagr = F.when(
        (k >= 1) & (F.col("s_end") > 0) & (F.col("s_start") > 0),
        100 * (F.pow(F.col("s_end") / F.col("s_start"), 1.0 / k) - 1),
    )
    return agg.select("symbol", cagr.alias("revenue_cagr_3yr"), (100 * F.col("_m")).alias("npm_avg_3yr"))


def revenue_cagr(valid: DataFrame, years: int = 3) -> DataFrame:
    """``100 × ((latest / sales k rows earlier)^(1/k) - 1)`` with ``k = min(n - 1, years)``,
    counting statement rows, not calendar years; null unless both ends are positive."""
    return _trailing(valid, years).select("symbol", "revenue_cagr_3yr")


def net_margin_avg(valid: DataFrame, years: int = 3) -> DataFrame:
    """100 × mean of net_profit / sales over the latest ``years`` rows that have nonzero
    sales and a profit; skipped rows are not replaced by older ones."""
    return _trailing(valid, years).select("symbol", "npm_avg_3yr")


def point_in_time(valid: DataFrame, first, last, lag_months: int = 3, years: int = 3) -> DataFrame:
    """:func:`revenue_cagr` and :func:`net_margin_avg` as known at every start of a month from
    ``first`` to ``last``, when a statement is known ``lag_months`` after its period.

    What is known of a company changes only with a new period, so the figures are worked out
    once for each period, from the statements up to it, and then hold until the next one.
    """
    by_period = Window.partitionBy("symbol").orderBy("period", "row_id")
    sales, profit = clean_double("sales"), clean_double("net_profit")
    margin = F.when((sales != 0) & profit.isNotNull(), profit / sales)
    steps = F.least(F.col("n_known") - 1, F.lit(years))
    rows = valid.select(
        "symbol", "period", sales.alias("end"), F.row_number().over(by_period).cast("long").alias("n_known"),
        F.array(*[F.lag(sales, k).over(by_period) for k in range(years + 1)]).alias("earlier"),
        (100 * F.avg(margin).over(by_period.rowsBetween(1 - years, 0))).alias("npm_avg_3yr"),
        F.lead("period").over(by_period).alias("next"))
    start = F.get("earlier", steps.cast("int"))
    cagr = F.when((steps >= 1) & (F.col("end") > 0) & (start > 0), 100 * (F.pow(F.col("end") / start, 1.0 / steps) - 1))
    known = lambda period: F.add_months(period, lag_months)
    month_from = lambda day: F.when(F.day(day) == 1, day).otherwise(F.add_months(F.trunc(day, "month"), 1))
    since = F.greatest(month_from(known("period")), month_from(F.lit(as_date(first))))
    until = F.least(F.trunc(F.date_sub(known("next"), 1), "month"), F.trunc(F.lit(as_date(last)), "month"))
    # The last row of a period has all its statements, restated ones included.
    return rows.where("next IS NULL OR next > period").select(
        F.explode(F.when(since <= until, F.sequence(since, until, F.expr("INTERVAL 1 MONTH")))).alias("run_date"), "symbol", "n_known",
        F.col("period").alias("latest_period"), cagr.alias("revenue_cagr_3yr"), "npm_avg_3yr")


def clean_key_metrics(metrics: DataFrame) -> DataFrame:
    """Key-metric measures as doubles with NaN as null; infinities stay."""
    return metrics.select(
        "metric_id", *[clean_double(c).alias(c) for c in ("market_cap", "current_price", "roe", "dividend_yield")]
    )


def first_market_cap(metrics: DataFrame) -> DataFrame:
    """(symbol, market_cap_cr): the market cap of each symbol's earliest key-metrics row."""
    return (
        metrics.select(to_symbol("ticker").alias("symbol"), "metric_id", clean_double("market_cap").alias("market_cap"))
        .groupBy("symbol")
        .agg(F.min_by(F.col("market_cap"), F.col("metric_id")).alias("market_cap_cr"))
    )


def join_market_cap(universe: DataFrame, metrics: DataFrame) -> DataFrame:
    """Attach the first matching key-metrics market cap; never multiplies a stock."""
    return universe.join(first_market_cap(metrics), "symbol", "left").select("isin", "symbol", "market_cap_cr")


def fundamentals_enrichment(metrics: DataFrame, annual: DataFrame, years: int = 3) -> DataFrame:
    """Per symbol in either table: market cap, revenue CAGR and average net margin."""
    mc = first_market_cap(metrics)
    trailing = _trailing(valid_annual_rows(annual), years)
    symbols = (
        metrics.select(to_symbol("ticker").alias("symbol"))
        .unionByName(annual.select(to_symbol("ticker").alias("symbol")))
        .distinct()
    )
    return (
        symbols.join(mc, "symbol", "left")
        .join(trailing, "symbol", "left")
        .select("symbol", "market_cap_cr", "revenue_cagr_3yr", "npm_avg_3yr")
    )
