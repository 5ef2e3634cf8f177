"""Every deterministic job against DuckDB SQL over the same stored tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from equisift.plans import factor_jobs, fundamental_jobs, price_jobs, report_jobs, sql, universe_jobs, valuation_jobs

CASES = {
    "listing_scan": (universe_jobs.listing_scan, sql.LISTING_SCAN_SQL),
    "normalize_listings": (universe_jobs.normalize_listings, sql.NORMALIZE_LISTINGS_SQL),
    "valid_listings": (universe_jobs.valid_listings, sql.VALID_LISTINGS_SQL),
    "dedupe_symbol": (universe_jobs.dedupe_symbol, sql.INGEST_LISTINGS_SQL),
    "ingest_listings": (universe_jobs.ingest_listings, sql.INGEST_LISTINGS_SQL),
    "combine_listings": (universe_jobs.combine_listings, sql.COMBINE_LISTINGS_SQL),
    "available_companies": (universe_jobs.available_companies, sql.AVAILABLE_COMPANIES_SQL),
    "resolve_exchange": (universe_jobs.resolve_exchange, sql.RESOLVE_EXCHANGE_SQL),
    "dedupe_isin": (universe_jobs.dedupe_isin, sql.DEDUPE_ISIN_SQL),
    "build_universe": (universe_jobs.build_universe, sql.BUILD_UNIVERSE_SQL),
    "limit_universe": (universe_jobs.limit_universe, sql.LIMIT_UNIVERSE_SQL),
    "listing_conflicts": (universe_jobs.listing_conflicts, sql.LISTING_CONFLICTS_SQL),
    "listing_drop_counts": (universe_jobs.listing_drop_counts, sql.LISTING_DROP_COUNTS_SQL),
    "quarantined_bars": (price_jobs.quarantined_bars, sql.QUARANTINED_BARS_SQL),
    "select_close": (price_jobs.select_close, sql.SELECT_CLOSE_SQL),
    "ingest_price_bars": (price_jobs.ingest_price_bars, sql.INGEST_PRICE_BARS_SQL),
    "lookback_window": (price_jobs.lookback_window, sql.LOOKBACK_WINDOW_SQL),
    "universe_price_scan": (price_jobs.universe_price_scan, sql.UNIVERSE_PRICE_SCAN_SQL),
    "min_history": (price_jobs.min_history, sql.MIN_HISTORY_SQL),
    "weekly_close": (price_jobs.weekly_close, sql.WEEKLY_CLOSE_SQL),
    "weekly_grid": (price_jobs.weekly_grid, sql.WEEKLY_GRID_SQL),
    "weekly_returns": (price_jobs.weekly_returns, sql.WEEKLY_RETURNS_SQL),
    "weekly_returns_drop": (lambda s, r: price_jobs.weekly_returns(s, r, gaps="drop"), sql.WEEKLY_RETURNS_DROP_SQL),
    "weekly_return_series": (price_jobs.weekly_return_series, sql.WEEKLY_RETURN_SERIES_SQL),
    "priced_universe": (price_jobs.priced_universe, sql.PRICED_UNIVERSE_SQL),
    "price_coverage": (price_jobs.price_coverage, sql.PRICE_COVERAGE_SQL),
    "price_performance": (price_jobs.price_performance, sql.PRICE_PERFORMANCE_SQL),
    "price_bar_quality": (price_jobs.price_bar_quality, sql.PRICE_BAR_QUALITY_SQL),
    "exchange_price_gaps": (price_jobs.exchange_price_gaps, sql.EXCHANGE_PRICE_GAPS_SQL),
    "factor_scan": (factor_jobs.factor_scan, sql.FACTOR_SCAN_SQL),
    "align_factors": (factor_jobs.align_factors, sql.ALIGN_FACTORS_SQL),
    "fallback_factors": (factor_jobs.fallback_factors, sql.FALLBACK_FACTORS_SQL),
    "factor_betas": (factor_jobs.factor_betas, sql.FACTOR_BETAS_SQL),
    "factor_model_fits": (factor_jobs.factor_model_fits, sql.FACTOR_MODEL_FITS_SQL),
    "expected_return": (factor_jobs.expected_return, sql.EXPECTED_RETURN_SQL),
    "expected_sharpe": (factor_jobs.expected_sharpe, sql.EXPECTED_SHARPE_SQL),
    "sharpe_filter": (factor_jobs.sharpe_filter, sql.SHARPE_FILTER_SQL),
    "sharpe_threshold_sweep": (factor_jobs.sharpe_threshold_sweep, sql.SHARPE_THRESHOLD_SWEEP_SQL),
    "fallback_factor_screen": (factor_jobs.fallback_factor_screen, sql.FALLBACK_FACTOR_SCREEN_SQL),
    "enrich_candidates": (report_jobs.enrich_candidates, sql.ENRICH_CANDIDATES_SQL),
    "fundamentals_scan": (fundamental_jobs.fundamentals_scan, sql.FUNDAMENTALS_SCAN_SQL),
    "parse_fiscal_period": (fundamental_jobs.parse_fiscal_period, sql.PARSE_FISCAL_PERIOD_SQL),
    "valid_annual_rows": (fundamental_jobs.valid_annual_rows, sql.VALID_ANNUAL_ROWS_SQL),
    "order_fiscal_periods": (fundamental_jobs.order_fiscal_periods, sql.ORDER_FISCAL_PERIODS_SQL),
    "revenue_cagr": (fundamental_jobs.revenue_cagr, sql.REVENUE_CAGR_SQL),
    "net_margin_avg": (fundamental_jobs.net_margin_avg, sql.NET_MARGIN_AVG_SQL),
    "clean_numbers": (fundamental_jobs.clean_numbers, sql.CLEAN_NUMBERS_SQL),
    "join_market_cap": (fundamental_jobs.join_market_cap, sql.JOIN_MARKET_CAP_SQL),
    "fundamentals_enrichment": (fundamental_jobs.fundamentals_enrichment, sql.FUNDAMENTALS_ENRICHMENT_SQL),
    "resolve_classification": (valuation_jobs.resolve_classification, sql.RESOLVE_CLASSIFICATION_SQL),
    "exclusion_list_maintenance": (report_jobs.exclusion_list_maintenance, sql.EXCLUSION_SET_SQL),
    "stream_exclusions": (report_jobs.stream_exclusions, sql.EXCLUSION_SET_SQL),
    "update_exclusions": (report_jobs.update_exclusions, sql.UPDATE_EXCLUSIONS_SQL),
    "stream_daily_closes": (report_jobs.stream_daily_closes, sql.INGEST_PRICE_BARS_SQL),
    "stream_weekly_close": (report_jobs.stream_weekly_close, sql.WEEKLY_CLOSE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, query = CASES[name]
    root = data_dir(folder)
    df = job(spark, root)
    got = df.collect()
    con = duck(root)
    want = con.execute(query).fetchall()
    assert_same_rows(got, want, df.columns)
