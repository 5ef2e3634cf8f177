"""Physical plans of the price path and the fits: no Python UDF, no Cartesian product, no
window without a partition key, and exactly one shuffle of the raw bars."""

import pytest

from conftest import data_dir
from equisift.config import DEFAULT
from equisift.operators import factors as FX
from equisift.plans import inputs as I


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark):
    root = data_dir("sf0.01")
    uni = I.universe(spark, root, DEFAULT)
    daily = I.universe_daily(spark, root, DEFAULT, uni)
    weekly = I.weekly_table(daily, DEFAULT)
    series = I.series_from_weekly(weekly, DEFAULT)
    factors = FX.factor_window(I.table(spark, root, "factor_returns"), DEFAULT.as_of)
    fits = FX.factor_model_fits(FX.align_factors(series, factors))
    return {"daily": _plan(daily), "weekly": _plan(weekly), "fits": _plan(fits)}


@pytest.mark.parametrize("name", ["daily", "weekly", "fits"])
def test_no_python_or_cartesian_operators(plans, name):
    plan = plans[name]
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in the {name} plan"


def test_raw_bars_are_combined_map_side_before_every_shuffle(plans):
    plan = plans["daily"]
    lines = plan.splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "BroadcastExchange" not in line]
    bar_shuffles = [i for i in shuffles if "trade_date" in lines[i]]
    assert len(bar_shuffles) == 2
    # The first keeps every bar's key (ticker, day, bar); neither moves raw rows uncombined.
    assert any("bar_time" in lines[i] for i in bar_shuffles)
    for i in shuffles:  # every shuffle of the daily plan sits on a map-side partial aggregate
        assert "Aggregate" in lines[i + 1] and ("partial_" in lines[i + 1] or "functions=[]" in lines[i + 1]), lines[i + 1]
    assert "PushedFilters: [IsNotNull(bar_time), GreaterThanOrEqual(bar_time" in plan


def test_windows_are_partitioned(plans):
    for plan in plans.values():
        for line in plan.splitlines():
            if line.strip().startswith("+- Window") or line.strip().startswith("Window ["):
                assert "windowspecdefinition(" in line and "ticker" in line.split("windowspecdefinition(")[1][:40], line


def test_factors_are_broadcast(plans):
    assert "BroadcastHashJoin" in plans["fits"]


def test_published_csv_is_read_by_header_name(spark, tmp_path):
    # Made-up listing file with the columns in an unusual order and an extra column.
    path = tmp_path / "nse.csv"
    path.write_text("NAME OF COMPANY,SERIES,ISIN,Ticker\nAlpha Ltd,EQ,INE1, abc\nBeta Ltd,EQ,INE2,DEF\n")
    from equisift.operators import universe as U

    rows = U.normalize_listings(U.read_listing_csv(spark, str(path), "NSE")).orderBy("line_no").collect()
    assert [(r.symbol, r.isin, r.name) for r in rows] == [("ABC", "INE1", "Alpha Ltd"), ("DEF", "INE2", "Beta Ltd")]
    missing = U.read_listing_csv(spark, str(path), "BSE").first()
    assert missing.symbol == "" and missing.name == ""
    assert U.read_listing_csv(spark, str(tmp_path / "absent.csv"), "NSE").count() == 0


def test_tables_from_other_sources_are_cast_to_the_declared_schema(spark, tmp_path):
    from equisift.sources.tables import SCHEMAS, SchemaMismatch, read_table

    rows = [(1, "abc", 1, "2026-01-02 03:04:05"), (2, "XYZ", 0, None)]
    spark.createDataFrame(rows, "company_id int, ticker string, data_available int, last_refreshed string").write.json(
        str(tmp_path / "companies.json")
    )
    df = read_table(spark, str(tmp_path), "companies", fmt="json")
    assert df.schema == SCHEMAS["companies"] and df.count() == 2
    spark.createDataFrame([(1,)], "company_id int").write.json(str(tmp_path / "key_metrics.json"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "key_metrics", fmt="json")
