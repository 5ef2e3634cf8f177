"""Report views over a published snapshot: exclusions, sector filter, ranking, KPIs and
chart data.  The snapshot holds screened candidates only, so these views are small; the
global ranks still avoid a single-partition window by numbering rows in value buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisift.functions.ordering import with_position

ALL_SECTORS = "All"

REPORT_COLUMNS = [
    "clean_ticker", "name", "sector", "industry", "expected_sharpe", "expected_return", "current_price",
    "fair_price", "valuation_upside_pct", "market_cap_cr", "revenue_cagr_3yr", "npm_avg_3yr", "price_perf_3yr",
]


def exclude_symbols(candidates: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Candidates whose symbol is not in the exclusion set."""
    return candidates.join(exclusions.select("symbol"), "symbol", "left_anti").select(*candidates.columns)


def sector_filter(candidates: DataFrame, sector: str = ALL_SECTORS) -> DataFrame:
    """Exact sector match; 'All' keeps every candidate."""
    if sector == ALL_SECTORS:
        return candidates
    return candidates.where(F.col("sector") == F.lit(sector))


def candidate_table(candidates: DataFrame) -> DataFrame:
    """The thirteen report columns; expected return in percent."""
    return candidates.select(
        F.col("symbol").alias("clean_ticker"),
        "name",
        "sector",
        "industry",
        "expected_sharpe",
        (F.col("expected_return") * 100).alias("expected_return"),
        "current_price",
        "fair_price",
        "valuation_upside_pct",
        "market_cap_cr",
        "revenue_cagr_3yr",
        "npm_avg_3yr",
        "price_perf_3yr",
    )


def _upside_order(symbol_col: str = "symbol"):
    return [F.col("valuation_upside_pct").desc_nulls_last(), F.col(symbol_col).asc()]


def rank_by_upside(candidates: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Rank 1, 2, ... by upside descending, nulls last, ties by symbol."""
    ranked = with_position(candidates, -F.col("valuation_upside_pct"), "_pos", order=_upside_order(symbol_col))
    return ranked.withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_pos")


def top_undervalued(candidates: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest upsides with their rank (a top-k, so at most ``k`` rows)."""
    top = candidates.orderBy(*_upside_order()).limit(int(k))
    rank = F.row_number().over(Window.orderBy(*_upside_order()))
    return top.select(
        F.col("symbol").alias("clean_ticker"),
        "name",
        "valuation_upside_pct",
        "expected_sharpe",
        rank.cast("int").alias("rank"),
    )


def summary_kpis(candidates: DataFrame, last_updated) -> DataFrame:
    """Candidate count, highest upside, its symbol (earliest in snapshot order on ties) and
    the snapshot time."""
    up = F.col("valuation_upside_pct")
    has = up.isNotNull() & ~F.isnan(up)
    top = F.min_by(F.when(has, F.col("symbol")), F.when(has, F.struct((-up).alias("u"), F.col("pos").alias("p"))))
    return candidates.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.max(F.when(has, up)).alias("max_upside"),
        top.alias("top_symbol"),
    ).select(
        "n",
        "max_upside",
        F.coalesce(F.col("top_symbol"), F.lit("N/A")).alias("top_symbol"),
        F.coalesce(F.lit(last_updated).cast("string"), F.lit("N/A")).alias("last_updated"),
    )


def sector_options(candidates: DataFrame) -> DataFrame:
    """'All' at position 0, then distinct non-null sectors in ascending binary order.

    The distinct sectors form a small classification list, so numbering them in one
    window is cheap."""
    sectors = candidates.where(F.col("sector").isNotNull()).select("sector").distinct()
    numbered = sectors.select(F.row_number().over(Window.orderBy("sector")).cast("int").alias("position"), "sector")
    head = candidates.sparkSession.createDataFrame([(0, ALL_SECTORS)], "position int, sector string")
    return head.unionByName(numbered)


def risk_return_points(candidates: DataFrame) -> DataFrame:
    """Data behind the risk-versus-upside chart."""
    return candidates.select(
        "symbol",
        "name",
        "sector",
        "expected_sharpe",
        "valuation_upside_pct",
        (F.col("expected_return") * 100).alias("expected_return_pct"),
        "market_cap_cr",
        "revenue_cagr_3yr",
        "npm_avg_3yr",
    )


def candidate_report(candidates: DataFrame, exclusions: DataFrame, sector: str = ALL_SECTORS) -> DataFrame:
    """Dashboard table: candidates minus exclusions, optionally one sector, by upside."""
    view = sector_filter(exclude_symbols(candidates, exclusions), sector)
    return candidate_table(view).orderBy(*_upside_order("clean_ticker"))


def snapshot_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Stocks that entered, left or stayed between two snapshots, keyed by ISIN."""
    a = earlier.select("isin", F.col("symbol").alias("s0"), F.col("valuation_upside_pct").alias("upside_before"))
    b = later.select("isin", F.col("symbol").alias("s1"), F.col("valuation_upside_pct").alias("upside_after"), F.lit(True).alias("_in1"))
    a = a.withColumn("_in0", F.lit(True))
    status = (
        F.when(F.col("_in0") & F.col("_in1"), "stayed").when(F.col("_in1"), "entered").otherwise("left")
    )
    return a.join(b, "isin", "full").select(
        "isin",
        F.coalesce(F.col("s1"), F.col("s0")).alias("symbol"),
        status.alias("status"),
        "upside_before",
        "upside_after",
    )
