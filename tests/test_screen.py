"""The monthly screen end to end on stored tables, with a lower Sharpe bar so that the
small tables yield candidates, plus resume and the published snapshot."""

import json

from conftest import TABLES, assert_same_rows, data_dir
from equisift.config import DEFAULT
from equisift.operators import exclusions as EX
from equisift.plans import report_jobs, valuation_jobs
from equisift.plans.screen import SCREEN_COLUMNS, OtherInputs, ScreenRun, explain_screen
from equisift.sources import snapshot as SN
from equisift.sources.storage import work_path
from equisift.sources.tables import COMPANY_TABLES, Database, SchemaMismatch, read_table

import pytest


def test_screen_with_candidates_and_resume(spark):
    cfg = DEFAULT.with_(min_sharpe=0.3)
    run_dir = work_path(spark, "test_screen", unique=True)
    run = ScreenRun(spark, data_dir("sf0.1"), cfg, run_dir)
    cands = run.run("2027-01-01 00:00:00").collect()
    assert cands, "a Sharpe bar of 0.3 should leave candidates in sf0.1"
    assert list(run.candidates().columns) == SCREEN_COLUMNS
    fits = {r.ticker: r for r in run.fits().collect()}
    for c in cands:
        assert c.expected_sharpe > 0.3 and c.valuation_upside_pct > 0
        assert fits[c.ticker].expected_sharpe == c.expected_sharpe
        assert c.sector not in (None, "")
    funnel = {r.stage: r.n for r in run.funnel().collect()}
    assert funnel["undervalued"] == len(cands) <= funnel["high_sharpe"] <= funnel["priced"] <= funnel["universe"]
    doc = json.loads(SN.read_document(spark, run.snapshot()).first().document)
    assert [s["isin"] for s in doc["stocks"]] == [c.isin for c in sorted(cands, key=lambda c: c.ord)]
    # A second run over the same folder reuses every finished stage.
    again = ScreenRun(spark, data_dir("sf0.1"), cfg, run_dir)
    assert sorted(r.isin for r in again.run().collect()) == sorted(c.isin for c in cands)


def test_declared_schema_mismatch_fails(spark):
    with pytest.raises(SchemaMismatch):
        from equisift.sources.tables import check_schema, SCHEMAS
        check_schema(read_table(spark, data_dir("sf0.01"), "companies").schema, SCHEMAS["price_bars"], "price_bars")


def test_resume_skips_finished_stages(spark):
    import os

    run_dir = work_path(spark, "test_resume", unique=True)
    first = ScreenRun(spark, data_dir("sf0.01"), DEFAULT, run_dir)
    first.fits()  # the run stops after the fits stage
    done = {s: os.path.getmtime(f"{run_dir}/{s}/_SUCCESS") for s in ("universe", "daily", "weekly", "fits")}
    second = ScreenRun(spark, data_dir("sf0.01"), DEFAULT, run_dir)
    second.run("2027-01-01 00:00:00")
    assert {s: os.path.getmtime(f"{run_dir}/{s}/_SUCCESS") for s in done} == done
    assert os.path.exists(f"{run_dir}/candidates/_SUCCESS") and os.path.exists(f"{run_dir}/funnel/_SUCCESS")


def _copy_tables(spark, src, dst, replace=None):
    for t in TABLES:
        df = read_table(spark, src, t)
        if replace and t in replace:
            df = replace[t](df)
        df.write.parquet(f"{dst}/{t}.parquet")


def test_fallback_factors_when_none_are_stored(spark, tmp_path):
    root = str(tmp_path / "tables")
    _copy_tables(spark, data_dir("sf0.01"), root, {"factor_returns": lambda df: df.limit(0)})
    run = ScreenRun(spark, root, DEFAULT, work_path(spark, "test_fallback", unique=True))
    fits = run.fits().collect()
    assert fits and {r.factor_set for r in fits} == {"fallback"}
    assert all(r.beta_smb is None for r in fits)
    assert any(r.beta_mkt_rf is not None for r in fits)
    assert run.factors().where("smb IS NOT NULL").count() == 0


def test_a_replaced_table_gives_a_new_screen(spark, tmp_path):
    root = str(tmp_path / "tables")
    _copy_tables(spark, data_dir("sf0.01"), root)
    count = lambda: {r.stage: r.n for r in report_jobs.funnel_counts(spark, root).collect()}["universe"]
    whole, run_dir = count(), ScreenRun(spark, root).run_dir
    assert ScreenRun(spark, root).run_dir == run_dir
    kept = work_path(spark, "test_kept", unique=True)
    ScreenRun(spark, root, run_dir=kept)
    two = read_table(spark, data_dir("sf0.01"), "companies").where("data_available = 1").limit(2)
    two.write.mode("overwrite").parquet(f"{root}/companies.parquet")
    assert count() == 2 < whole
    with pytest.raises(OtherInputs):
        ScreenRun(spark, root, run_dir=kept)


def test_screen_from_published_files_and_a_database(spark, tmp_path):
    root, other = str(tmp_path / "tables"), str(tmp_path / "database")
    for name in TABLES:
        table = read_table(spark, data_dir("sf0.01"), name)
        # Any Spark source can stand in for the database connection.
        table.write.orc(f"{other}/{name}.orc") if name in COMPANY_TABLES else table.write.parquet(f"{root}/{name}.parquet")
    run = ScreenRun(spark, root, database=Database(other, fmt="orc"))
    assert_same_rows(run.universe().collect(), ScreenRun(spark, data_dir("sf0.01")).universe().collect())
    assert run.fundamentals().count() > 0


def test_explained_outcomes(spark):
    cfg, root = DEFAULT.with_(min_sharpe=0.3), data_dir("sf0.1")
    rows = explain_screen(spark, root, cfg).collect()
    assert len(rows) == read_table(spark, root, "companies").count()
    listed = {r.ticker for r in rows if r.undervalued}
    assert listed == {r.ticker for r in ScreenRun(spark, root, cfg).candidates().collect()} and listed
    run = ScreenRun(spark, root, cfg)
    tickers = lambda df: {r.ticker for r in df.select("ticker").distinct().collect()}
    universe, priced, series = tickers(run.universe()), tickers(run.daily()), tickers(run.series())
    for r in rows:
        if r.outcome in ("no_code", "not_available"):
            assert r.isin is None and r.ticker is None
        elif r.outcome != "superseded":
            assert r.ticker in universe
            assert (r.ticker in priced) == (r.outcome != "no_prices")
            assert (r.ticker in series) == (r.outcome not in ("no_prices", "short_history"))
        assert (r.expected_sharpe is not None) == (r.outcome in ("low_sharpe", "no_valuation", "valued"))


def test_snapshot_views_follow_from_the_document(spark):
    """The dashboard's views at a lower bar, worked out again from the published text."""
    cfg, root = DEFAULT.with_(min_sharpe=0.3), data_dir("sf0.1")
    stocks = json.loads(report_jobs.write_snapshot(spark, root, "2027-01-01 08:30:00", cfg=cfg).first().document)["stocks"]
    gone = {r.symbol for r in EX.exclusion_set(read_table(spark, root, "exclusion_edits")).collect()}
    left = [s for s in stocks if s["symbol"] not in gone]
    assert stocks and len(left) < len(stocks)
    best = sorted(left, key=lambda s: (-s["valuation_upside_pct"], s["symbol"]))
    names = lambda df, column="symbol": [r[column] for r in df.collect()]
    assert names(report_jobs.read_snapshot(spark, root, cfg).orderBy("pos")) == [s["symbol"] for s in stocks]
    assert sorted(names(report_jobs.exclude_symbols(spark, root, cfg=cfg))) == sorted(s["symbol"] for s in left)
    assert sorted(names(report_jobs.top_undervalued(spark, root, cfg=cfg), "clean_ticker")) == sorted(s["symbol"] for s in best[:15])
    assert set(names(report_jobs.sector_options(spark, root, cfg), "sector")) == {"All"} | {s["sector"] for s in left}
    sector = best[0]["sector"]
    assert sorted(names(report_jobs.sector_filter(spark, root, sector, cfg))) == sorted(s["symbol"] for s in stocks if s["sector"] == sector)
    points = report_jobs.risk_return_points(spark, root, cfg=cfg).collect()
    assert len(points) == len(left)
    assert sorted(p.expected_sharpe for p in points) == sorted(s["expected_sharpe"] for s in left)
    joined = {r.ticker: r.upside_downside_pct for r in valuation_jobs.join_valuation(spark, root, cfg).collect()}
    assert all(joined[s["ticker"]] == pytest.approx(s["valuation_upside_pct"]) for s in stocks)


def test_changed_column_type_fails_the_read(spark, tmp_path):
    from pyspark.sql import functions as F

    root = str(tmp_path / "tables")
    _copy_tables(spark, data_dir("sf0.001"), root, {"key_metrics": lambda df: df.withColumn("market_cap", F.col("market_cap").cast("string"))})
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "key_metrics")
