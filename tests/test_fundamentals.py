"""Fiscal labels, revenue CAGR and net margin on small built rows."""

import datetime as dt
import math

import pytest

from equisift.functions.dates import parse_fiscal_period
from equisift.operators import fundamentals as FU

ANNUAL = "row_id bigint, ticker string, year string, sales double, net_profit double"


@pytest.mark.parametrize(
    "label, want",
    [
        ("Mar 2025", dt.date(2025, 3, 1)),
        ("mar 2025", dt.date(2025, 3, 1)),
        ("Mar  2025", dt.date(2025, 3, 1)),
        ("DEC\t2024", dt.date(2024, 12, 1)),
        ("2025", dt.date(2025, 1, 1)),
        ("March 2025", None),
        ("Mar 25", None),
        ("Mar 2025 9m", None),
        ("TTM", None),
        (" Mar 2025", None),
        ("Mar 2025 ", None),
        ("Foo 2025", None),
        (None, None),
    ],
)
def test_parse_fiscal_period(spark, label, want):
    df = spark.createDataFrame([(label,)], "year string")
    assert df.select(parse_fiscal_period("year").alias("p")).first().p == want


def _annual(spark, rows):
    return spark.createDataFrame(rows, ANNUAL)


def _cagr(spark, sales):
    rows = [(i, "X", f"Mar {2015 + i}", float(s), 1.0) for i, s in enumerate(sales)]
    out = FU.revenue_cagr(FU.valid_annual_rows(_annual(spark, rows))).collect()
    return out[0].revenue_cagr_3yr if out else "no row"


def test_revenue_cagr_counts_rows(spark):
    assert math.isclose(_cagr(spark, [50, 100, 110, 121, 133.1]), 10.0, rel_tol=1e-9)
    assert math.isclose(_cagr(spark, [100, 110, 121]), 10.0, rel_tol=1e-9)
    assert math.isclose(_cagr(spark, [100, 110]), 10.0, rel_tol=1e-9)
    assert _cagr(spark, [100]) is None
    assert _cagr(spark, [0, 100, 110, 121]) is None


def test_revenue_cagr_skips_rows_without_sales(spark):
    rows = [(1, "X", "Mar 2020", 100.0, 1.0), (2, "X", "Mar 2021", None, 1.0), (3, "X", "Mar 2022", 121.0, 1.0)]
    got = FU.revenue_cagr(FU.valid_annual_rows(_annual(spark, rows))).first().revenue_cagr_3yr
    assert math.isclose(got, 21.0, rel_tol=1e-9)


def _margin(spark, pairs):
    rows = [(i, " x ", f"{2015 + i}", float(s), None if p is None else float(p)) for i, (s, p) in enumerate(pairs)]
    return FU.net_margin_avg(FU.valid_annual_rows(_annual(spark, rows))).first().npm_avg_3yr


def test_net_margin(spark):
    assert math.isclose(_margin(spark, [(100, 10), (200, 40), (400, 120)]), 20.0, rel_tol=1e-9)
    assert math.isclose(_margin(spark, [(100, 90), (100, 10), (0, 5), (100, None)]), 10.0, rel_tol=1e-9)
    assert math.isclose(_margin(spark, [(-100, 10)]), -10.0, rel_tol=1e-9)


def test_trailing_rows_and_duplicate_periods_order_by_row_id(spark):
    rows = [
        (1, "X", "Mar 2024", 100.0, 1.0),
        (2, "X", "TTM", 999.0, 1.0),
        (3, "X", "Mar 2024", 150.0, 1.0),
        (4, "X", "mar 2023", 90.0, 1.0),
    ]
    ordered = {r.row_id: r.rn for r in FU.order_fiscal_periods(FU.valid_annual_rows(_annual(spark, rows))).collect()}
    assert ordered == {3: 1, 1: 2, 4: 3}


def test_market_cap_from_first_row(spark):
    metrics = spark.createDataFrame(
        [(1, "A", None), (2, " a", 500.0), (3, "B", float("nan")), (4, "C", 7.0)], "metric_id bigint, ticker string, market_cap double"
    )
    got = {r.symbol: r.market_cap_cr for r in FU.first_market_cap(metrics).collect()}
    assert got == {"A": None, "B": None, "C": 7.0}
