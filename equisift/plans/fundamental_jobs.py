"""Fundamentals jobs over key metrics and annual statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equisift.config import DEFAULT, ScreenConfig
from equisift.functions.dates import parse_fiscal_period as parse_period
from equisift.operators import fundamentals as FU
from equisift.plans import inputs as I


def _annual(spark, root):
    return I.table(spark, root, "annual_profit_loss")


def fundamentals_scan(spark: SparkSession, root: str) -> DataFrame:
    return FU.fundamentals_scan(_annual(spark, root))


def parse_fiscal_period(spark: SparkSession, root: str) -> DataFrame:
    return _annual(spark, root).select("row_id", "year", parse_period("year").alias("period"))


def valid_annual_rows(spark: SparkSession, root: str) -> DataFrame:
    return FU.valid_annual_rows(_annual(spark, root))


def order_fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    return FU.order_fiscal_periods(FU.valid_annual_rows(_annual(spark, root)))


def point_in_time_fundamentals(spark: SparkSession, root: str, first="2016-02-01", last="2027-01-01", lag_months: int = 3) -> DataFrame:
    """Revenue growth and net margin as known at each past run date, so that past screens don't use
    later statements."""
    return FU.point_in_time(FU.valid_annual_rows(I.table(spark, root, "annual_profit_loss")), first, last, lag_months)


def revenue_cagr(spark: SparkSession, root: str, years: int = 3) -> DataFrame:
    return FU.revenue_cagr(FU.valid_annual_rows(_annual(spark, root)), years)


def net_margin_avg(spark: SparkSession, root: str, years: int = 3) -> DataFrame:
    return FU.net_margin_avg(FU.valid_annual_rows(_annual(spark, root)), years)


def clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    return FU.clean_key_metrics(I.table(spark, root, "key_metrics"))


def join_market_cap(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return FU.join_market_cap(I.universe(spark, root, cfg), I.table(spark, root, "key_metrics"))


def fundamentals_enrichment(spark: SparkSession, root: str, years: int = 3) -> DataFrame:
    return FU.fundamentals_enrichment(I.table(spark, root, "key_metrics"), _annual(spark, root), years)
