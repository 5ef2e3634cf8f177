"""The upside watch, the choice of a forest and the published listing files."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from equisift.operators import universe as U
from equisift.operators import valuation as V
from equisift.sources.storage import work_path
from equisift.sources.tables import read_table
from equisift.streaming.watch import stream_upside_watch, upside_watch


def _plain_watch(closes, fair):
    """Latest close, and the first day of the run of undervalued closes that ends there."""
    out = []
    for ticker, price in fair.items():
        days = sorted((d, c) for t, d, c in closes if t == ticker and c is not None)
        if not days:
            continue
        since = None
        for day, close in days:
            under = price is not None and price == price and 0 < close < price
            since = (since or day) if under else None
        last_day, last = days[-1]
        price = None if price is None or price != price else price
        upside = 100 * (price / last - 1) if price is not None and last > 0 else None
        out.append((ticker, last_day, last, price, upside, since))
    return out


def test_upside_watch_on_built_closes(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    closes = [("A", day(i), c) for i, c in enumerate([5.0, 12.0, 9.0, None, 8.0])]
    closes += [("B", day(0), 5.0), ("B", day(1), 0.0), ("C", day(0), 5.0), ("D", day(0), 5.0), ("E", day(3), None), ("X", day(1), 1.0)]
    fair = {"A": 10.0, "B": 10.0, "C": None, "D": float("nan"), "E": 10.0}
    got = upside_watch(spark.createDataFrame(closes, "ticker string, trade_date date, close double"),
                       spark.createDataFrame(list(fair.items()), "ticker string, fair_price double"))
    assert_same_rows(got.where("price_date IS NOT NULL").collect(), _plain_watch(closes, fair))


def test_upside_watch_over_several_batches(spark):
    from equisift.operators import prices as P

    bars = read_table(spark, data_dir("odd"), "price_bars")
    daily = P.daily_closes(bars).collect()
    base = work_path(spark, "test_watch", unique=True)
    part = F.abs(F.xxhash64(*bars.columns)) % 3
    tickers = sorted({r.ticker for r in daily})
    latest = {r.ticker: r.close for r in sorted(daily, key=lambda r: r.trade_date)}
    fair = {t: latest[t] * (1.3 if i % 2 else 0.8) for i, t in enumerate(tickers)}
    prices = spark.createDataFrame(list(fair.items()), "ticker string, fair_price double")
    for p in range(3):
        bars.where(part == p).write.parquet(f"{base}/in/{p}")
        # The stream stops after each file and goes on where it was.
        got = stream_upside_watch(spark, f"{base}/in/*", prices, f"{base}/store", f"{base}/checkpoint")
    assert_same_rows(got.collect(), _plain_watch([tuple(r) for r in daily], fair))
    # Files that wait together are taken at once.
    got = stream_upside_watch(spark, f"{base}/in/*", prices, f"{base}/store_2", f"{base}/checkpoint_2")
    assert_same_rows(got.collect(), _plain_watch([tuple(r) for r in daily], fair))
    assert spark.read.parquet(f"{base}/store_2/bars").select("batch").distinct().count() == 1


def test_medians_match_numpy_in_any_order(spark):
    rng = np.random.default_rng(4)
    values = np.r_[rng.normal(size=30_001), np.full(500, 0.01)]
    rows = spark.createDataFrame([(float(v), float(i % 7)) for i, v in enumerate(values)], "roce double, margin double")
    want = {"roce": float(np.sort(values)[(values.size - 1) // 2]), "margin": 3.0}
    for n in (1, 5):
        assert V.feature_medians(rows.repartition(n), ["roce", "margin"]) == want


@pytest.mark.parametrize("n", [0, 1, 23])
def test_every_row_is_predicted_once_per_setting(spark, n):
    rows = [(f"T{i}", float(i % 9), 1.0, 2.0, 3.0, 4.0, 5.0 + 2 * (i % 9)) for i in range(n)]
    inputs = spark.createDataFrame(rows, "ticker string, roce double, margin double, debt double, reserves double, assets double, current_pe double")
    settings = V.tune_pe_model(inputs, folds=3, trees=3).collect()
    assert len(settings) == 9 and sum(r.chosen for r in settings) == (n > 1)
    assert {r.n_rows for r in settings} == {n if n > 1 else 0}
    assert len({r.rmse_mean for r in settings}) == 1
    if n > 1:
        assert next(r for r in settings if r.chosen).rmse == min(r.rmse for r in settings) < settings[0].rmse_mean


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_an_empty_side_of_the_split_gives_no_errors(spark, share):
    inputs = read_table(spark, data_dir("sf0.01"), "valuation_inputs")
    row = V.pe_model_evaluation(inputs, test_fraction=share).first()
    assert row.n_train + row.n_test == V.training_rows(inputs).count()
    assert row.rmse_model is None and row.rmse_mean is None


def test_published_files_are_read_by_header(spark, tmp_path):
    # Made-up lists with awkward values: separators, quotes and line breaks, NA as a symbol.
    (tmp_path / "nse.csv").write_text('ISIN,Ticker,Other,NAME OF COMPANY\nIN1,NA,x,"Sugar, ""Best"" Ltd"\nIN2, abc ,x,"Two\nlines"\n'
                                      'IN2,ABC,x,\n,GONE,x,no isin\nIN3,007,x,  \n')
    (tmp_path / "bse.csv").write_text("TckrSymb,ISIN\nNAN,IN4\n")
    found = U.published_listings(spark, f"file://{tmp_path}/nse.csv", f"file://{tmp_path}/bse.csv")
    assert_same_rows(found.collect(), [
        ("NSE", "NA", "IN1", "NA.NS", 'Sugar, "Best" Ltd', 1), ("NSE", "ABC", "IN2", "ABC.NS", None, 2),
        ("NSE", "007", "IN3", "007.NS", None, 5), ("BSE", "NAN", "IN4", "NAN.BO", None, 1)])
    assert U.published_listings(spark, f"{tmp_path}/none.csv", f"file://{tmp_path}/bse.csv").count() == 1
