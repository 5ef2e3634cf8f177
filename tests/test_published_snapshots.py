"""Readers of a published snapshot, screens with a saved model or nothing to train on, and
values that are no numbers."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import TABLES, data_dir
from equisift.__main__ import main
from equisift.config import DEFAULT
from equisift.operators import fundamentals as FU
from equisift.operators import valuation as V
from equisift.plans import factor_jobs, report_jobs
from equisift.plans.screen import ScreenRun, published_snapshot
from equisift.sources import snapshot as SN
from equisift.sources.storage import work_path
from equisift.sources.tables import read_table

ROOT = data_dir("sf0.01")
LOW_BAR = DEFAULT.with_(min_sharpe=0.3)


@pytest.fixture(scope="module")
def changed_tables(spark, tmp_path_factory):
    """The stored tables without factors and without companies whose P/E can be learned from."""
    root = tmp_path_factory.mktemp("changed")
    for t in TABLES:
        (root / f"{t}.parquet").symlink_to(Path(ROOT) / f"{t}.parquet")
    for t, rows in (("factor_returns", F.lit(False)), ("valuation_inputs", F.expr("not current_pe > 0 or current_pe is null"))):
        (root / f"{t}.parquet").unlink()
        read_table(spark, ROOT, t).where(rows).write.parquet(str(root / f"{t}.parquet"))
    return str(root)


def test_report_reads_a_snapshot_without_the_price_history(spark, tmp_path, capsys):
    run = ScreenRun(spark, ROOT, LOW_BAR)
    run.run("2027-01-01 00:00:00")
    assert published_snapshot(spark, ROOT, LOW_BAR) == run.snapshot()
    # A folder that holds the edit log alone.
    (tmp_path / "exclusion_edits.parquet").symlink_to(Path(ROOT) / "exclusion_edits.parquet")
    for view in (report_jobs.candidate_report, report_jobs.summary_kpis, report_jobs.sector_options, report_jobs.top_undervalued,
                 report_jobs.risk_return_points, report_jobs.exclude_symbols, report_jobs.candidate_table, report_jobs.rank_by_upside,
                 report_jobs.read_snapshot, report_jobs.sector_filter):
        assert view(spark, str(tmp_path), snapshot=run.snapshot()).collect() == view(spark, ROOT, cfg=LOW_BAR).collect()

    stocks = [r.symbol for r in run.candidates().collect()]
    store = str(tmp_path / "exclusions")
    main(["exclude", "--exclusions", store, "--delete", stocks[0].lower(), "OTHER"])
    assert json.loads(capsys.readouterr().out) == sorted([stocks[0], "OTHER"])
    shown = report_jobs.candidate_report(spark, str(tmp_path), snapshot=run.snapshot(), exclusions=store)
    assert shown.count() == len(stocks) - 1
    main(["exclude", "--exclusions", store, "--restore-all"])
    assert json.loads(capsys.readouterr().out) == []
    main(["report", "--root", str(tmp_path), "--snapshot", run.snapshot(), "--exclusions", store])
    assert stocks[0] in capsys.readouterr().out


def test_screen_with_a_saved_model(spark):
    inputs = read_table(spark, ROOT, "valuation_inputs")
    model = V.train_pe_model(inputs, params={"numTrees": 3, "maxDepth": 2})
    path = work_path(spark, "saved_model", unique=True)
    V.save_pe_model(model, path)
    values = lambda df: {r.ticker: r.predicted_pe for r in df.select("ticker", "predicted_pe").collect()}
    run = ScreenRun(spark, ROOT, LOW_BAR, pe_model=path)
    assert values(run.valuations()) == values(V.predict_pe(model, inputs)) != values(ScreenRun(spark, ROOT, LOW_BAR).valuations())
    assert run.snapshot() != published_snapshot(spark, ROOT, LOW_BAR)


def test_screen_without_anything_to_train_on(spark, changed_tables):
    run = ScreenRun(spark, changed_tables, LOW_BAR)
    assert run.run("2027-01-01 00:00:00").count() == 0
    assert json.loads(SN.read_document(spark, run.snapshot()).first().document) == {"last_updated": "2027-01-01 00:00:00", "stocks": []}
    assert {r.stage: r.n for r in run.funnel().collect()}["undervalued"] == 0


def test_expectations_have_the_tickers_of_the_betas(spark, changed_tables):
    for root in (ROOT, changed_tables):
        tickers = lambda job: sorted(r.ticker for r in job(spark, root).collect())
        assert tickers(factor_jobs.factor_betas) == tickers(factor_jobs.expected_return) == tickers(factor_jobs.expected_sharpe)


def test_nan_is_no_sale_and_stays_out_of_the_snapshot(spark):
    nan = float("nan")
    rows = [(1, "A", "2023", 100.0, 10.0), (2, "A", "2024", nan, 10.0), (3, "B", "2023", nan, 1.0), (4, "B", "2024", 50.0, nan), (5, "B", "2025", 50.0, 5.0)]
    annual = spark.createDataFrame(rows, "row_id long, ticker string, year string, sales double, net_profit double")
    valid = FU.valid_annual_rows(annual)
    assert {r.symbol: r.revenue_cagr_3yr for r in FU.revenue_cagr(valid).collect()} == {"A": None, "B": None}
    assert {r.symbol: r.npm_avg_3yr for r in FU.net_margin_avg(valid).collect()} == {"A": 10.0, "B": 10.0}

    stock = spark.range(1).select(*(F.lit(nan if t == SN.D else "x").cast(t).alias(n) for n, t in SN.CANDIDATE_FIELDS), F.lit(0).alias("ord"))
    document = SN.snapshot_document(stock, "now").first().value
    assert "NaN" not in document and json.loads(document)["stocks"][0]["revenue_cagr_3yr"] is None
