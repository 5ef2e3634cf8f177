"""Inputs that are incomplete or odd: missing columns, cut-off factors, stray line breaks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import TABLES, data_dir
from equisift.functions.dates import parse_fiscal_period
from equisift.plans import factor_jobs, universe_jobs
from equisift.sources.storage import NoSharedFolder, checkpoint_root
from equisift.sources.tables import read_table


def _copy(spark, tmp_path, **changed):
    root = str(tmp_path / "tables")
    for name in TABLES:
        table = read_table(spark, data_dir("sf0.01"), name)
        changed.get(name, lambda df: df)(table).write.parquet(f"{root}/{name}.parquet")
    return root


def test_a_listing_without_some_columns_reads_as_empty_text(spark, tmp_path):
    root = _copy(spark, tmp_path, nse_listings=lambda df: df.drop("isin"), bse_listings=lambda df: df.drop("sctr_cd", "fin_instrm_nm"))
    rows = universe_jobs.listing_scan(spark, root).collect()
    assert {r.isin for r in rows if r.exchange == "NSE"} == {""}
    assert {r.name for r in rows if r.exchange == "BSE"} == {""} and any(r.isin for r in rows if r.exchange == "BSE")


@pytest.mark.parametrize("label", ["Mar 2025\n", "2025\n", " 2025", "Mar 2025 "])
def test_padded_period_labels_are_null(spark, label):
    assert spark.createDataFrame([(label,)], "year string").select(parse_fiscal_period("year")).first()[0] is None


def test_stocks_without_a_factor_week_appear_only_in_the_fits(spark, tmp_path):
    bars = read_table(spark, data_dir("sf0.01"), "price_bars")
    starts = {r.ticker: r.s.date() for r in bars.groupBy("ticker").agg(F.min("bar_time").alias("s")).collect()}
    cut = sorted(starts.values())[-2]
    root = _copy(spark, tmp_path, factor_returns=lambda df: df.where(F.col("week_end") < F.lit(max(cut, dt.date(2017, 9, 1)))))
    fits = factor_jobs.factor_model_fits(spark, root).collect()
    unfitted = {r.ticker for r in fits if r.n_obs == 0}
    assert unfitted and all(r.expected_sharpe is None and r.alpha is None for r in fits if r.ticker in unfitted)
    for job in (factor_jobs.factor_betas, factor_jobs.expected_return, factor_jobs.expected_sharpe):
        assert {r.ticker for r in job(spark, root).collect()} == {r.ticker for r in fits} - unfitted


def test_fewer_factors_are_fitted_over_the_same_weeks(spark):
    root = data_dir("sf0.01")
    weeks = {r.ticker: r["count"] for r in factor_jobs.align_factors(spark, root).groupBy("ticker").count().collect()}
    one = factor_jobs.factor_betas(spark, root, factors=["mkt_rf"]).collect()
    assert {r.ticker: r.n_obs for r in one} == weeks
    assert all(r.beta_smb is None and r.beta_mkt_rf is not None for r in one if r.n_obs > 2)


def test_a_cluster_session_must_name_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(NoSharedFolder):
        checkpoint_root(Session())
