"""Resampled Sharpe ratios, portfolio weights, matches of company names and silences of the price
feed, each against a plain version."""

import datetime as dt
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from conftest import assert_same_rows, data_dir
from equisift.config import FACTORS
from equisift.operators import portfolio as PF
from equisift.operators import universe as U
from equisift.plans import factor_jobs, report_jobs, universe_jobs
from equisift.sources.tables import SCHEMAS
from equisift.streaming.silence import stream_silent_tickers

ROOT = data_dir("sf0.01")


def test_resampled_sharpe_equals_a_fit_of_every_draw():
    rng = np.random.default_rng(1)
    weeks = rng.normal(0.002, 0.02, (60, 7))
    weeks[:, 6] += weeks[:, 0]
    found = PF.resampled_sharpe(weeks, 30, seed=5)
    expected = []
    for counts in np.random.default_rng(5).multinomial(60, np.full(60, 1 / 60), 30):
        drawn = np.repeat(weeks, counts, axis=0)
        x, y = drawn[:, :6], drawn[:, 6]
        betas = np.linalg.lstsq(np.c_[np.ones(60), x], y, rcond=None)[0][1:]
        expected.append(52 * betas @ x.mean(0) / (np.sqrt(52) * y.std(ddof=1)))
    assert np.allclose(found, expected, rtol=1e-8)
    assert PF.resampled_sharpe(weeks[:7], 30, 5).size == 0
    weeks[:, 2] = 0.01  # A factor that never varies leaves no draw with a fit.
    assert PF.resampled_sharpe(weeks, 30, 5).size == 0


def test_interval_covers_the_true_ratio(spark):
    # Made-up weeks: the market alone moves the stocks, with a known ratio of 52 * 0.003 / (sqrt(52) * 0.025).
    rng = np.random.default_rng(2)
    rows = []
    for t in range(120):
        f = rng.normal(0, 0.02, (300, 6))
        f[:, 0] = rng.normal(0.003, 0.02, 300)
        y = f[:, 0] + rng.normal(0, 0.015, 300)
        rows += [(f"T{t}", dt.date(2015, 1, 2) + dt.timedelta(weeks=i), *map(float, f[i]), float(y[i])) for i in range(300)]
    obs = spark.createDataFrame(rows, "ticker string, week_end date, " + ", ".join(f"{f} double" for f in FACTORS) + ", y double")
    fits = obs.groupBy("ticker").agg({"*": "count"}).selectExpr("ticker", "`count(1)` AS n_obs", "1.0D AS expected_sharpe")
    found = PF.sharpe_confidence(obs, fits, resamples=400).collect()
    true = np.sqrt(52) * 0.003 / 0.025
    assert 0.88 <= np.mean([r.lower <= true <= r.upper for r in found]) <= 0.99
    again = PF.sharpe_confidence(obs.orderBy("y"), fits, resamples=400).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))


def test_confidence_of_stored_stocks(spark):
    found = factor_jobs.sharpe_confidence(spark, ROOT, resamples=300).collect()
    fits = {r.ticker: r.expected_sharpe for r in factor_jobs.factor_model_fits(spark, ROOT).collect() if r.expected_sharpe is not None}
    assert {r.ticker: r.expected_sharpe for r in found} == fits and fits
    assert all(r.lower <= r.upper and 0 <= r.p_pass <= 1 for r in found)


def plain_portfolio(excess, betas, own, covariance):
    """The best ratio over every subset of stocks whose unbounded weights are positive."""
    sigma = betas @ covariance @ betas.T + np.diag(own)
    best = (0, None)
    for size in range(1, len(excess) + 1):
        for some in map(list, combinations(range(len(excess)), size)):
            w = np.linalg.solve(sigma[np.ix_(some, some)], excess[some])
            if (w >= 0).all():
                ratio = w @ excess[some] / np.sqrt(52 * w @ sigma[np.ix_(some, some)] @ w)
                best = max(best, (ratio, dict(zip(some, w / w.sum()))), key=lambda b: b[0])
    return best


@pytest.mark.parametrize("seed", range(4))
def test_portfolio_equals_the_best_subset(spark, seed):
    rng = np.random.default_rng(seed)
    n = 9
    excess, betas, own = rng.normal(0.03, 0.08, n), rng.normal(0.5, 0.6, (n, 6)), rng.uniform(1e-4, 2e-3, n)
    root = rng.normal(0, 0.02, (6, 6))
    covariance = root @ root.T
    stocks = spark.createDataFrame([(str(i), 0.065 + float(excess[i]), float(excess[i]), list(map(float, betas[i])), float(own[i])) for i in range(n)],
                                   "ticker string, expected_return double, excess double, betas array<double>, own double")
    ratio, weights = plain_portfolio(excess, betas, own, covariance)
    found = PF.max_sharpe_portfolio(stocks, covariance).collect()
    assert np.allclose([r.portfolio_sharpe for r in found], ratio, rtol=1e-9)
    assert np.allclose([r.weight for r in sorted(found, key=lambda r: int(r.ticker))], [weights.get(i, 0) for i in range(n)], atol=1e-7)
    assert PF.max_sharpe_portfolio(stocks.withColumn("excess", -stocks.own), covariance).count() == 0


def test_portfolio_of_stored_stocks_beats_every_single_one(spark):
    found = factor_jobs.max_sharpe_portfolio(spark, ROOT).collect()
    assert found and abs(sum(r.weight for r in found) - 1) < 1e-9 and min(r.weight for r in found) >= 0
    own = {r.ticker: r.expected_sharpe for r in factor_jobs.factor_model_fits(spark, ROOT).where("n_obs >= 104").collect()}
    assert {r.ticker for r in found} == set(own)
    assert found[0].portfolio_sharpe > 0.9 * max(own.values())


@pytest.mark.parametrize("block", [1000, 4])
def test_neighbours_equal_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    market = rng.normal(0, 0.02, 150)
    series = {f"T{t:02}": {i: float(market[i] * rng.uniform(-1, 2) + rng.normal(0, 0.01)) for i in range(150) if rng.random() < 0.9} for t in range(20)}
    series["FLAT"] = dict.fromkeys(range(150), 0.01)
    series["SHORT"] = dict.fromkeys(range(50), 0.01) | {3: 0.5}
    rows = [(t, dt.date(2020, 1, 3) + dt.timedelta(weeks=i), r) for t, some in series.items() for i, r in some.items()]
    found = PF.return_neighbours(spark.createDataFrame(rows, "ticker string, week_end date, ret double"), 5, 104, block).collect()
    expected = []
    for a in series:
        pairs = []
        for b in series:
            common = sorted(series[a].keys() & series[b].keys())
            x, y = ([series[t][i] for i in common] for t in (a, b))
            if a != b and len(common) >= 104 and len(set(x)) > 1 and len(set(y)) > 1:
                pairs.append((a, b, float(np.corrcoef(x, y)[0, 1]), len(common)))
        expected += sorted(pairs, key=lambda p: -p[2])[:5]
    assert_same_rows(found, expected)
    values = {(r.ticker, r.neighbour): r.correlation for r in found}
    assert all(values.get((b, a), v) == v for (a, b), v in values.items())


def test_neighbours_of_stored_stocks(spark):
    found = factor_jobs.return_neighbours(spark, ROOT).collect()
    assert found and max(r.correlation for r in found) <= 1 and all(r.common_weeks >= 104 and r.ticker != r.neighbour for r in found)


def grams(name):
    name = re.sub(r"\s+", " ", (name or "").strip().lower())
    return {name[i : i + 3] for i in range(len(name) - 2)}


@pytest.mark.parametrize("least", [0.3, 0.8, 1.0])
def test_name_matches_equal_all_pairs(spark, least):
    # Made-up listings beside the stored ones: one company under two ISINs, and short names.
    columns = "exchange string, symbol string, isin string, ticker string, name string, ord long"
    made_up = [("NSE", "QQ", "X1", "QQ.NS", "Quartz  Quay Limited", 1), ("BSE", "QQ", "X2", "QQ.BO", " QUARTZ QUAY LIMITED\t", 1),
               ("BSE", "QR", "X3", "QR.BO", "Quartz Quays Limited", 2), ("NSE", "AB", "X4", "AB.NS", "ab", 2), ("BSE", "AB", "X5", "AB.BO", "ab", 3),
               ("NSE", "N", "X6", "N.NS", None, 3), ("BSE", "AAA", "X7", "AAA.BO", "aaaa", 4), ("NSE", "AAA", "X8", "AAA.NS", "aaa", 4)]
    stored = universe_jobs.ingest_listings(spark, ROOT)
    listings = spark.createDataFrame(made_up, columns).unionByName(stored.select(*(c.split()[0] for c in columns.split(", ")))).persist()
    rows = listings.collect()
    expected = []
    for a in (r for r in rows if r.exchange == "NSE"):
        for b in (r for r in rows if r.exchange == "BSE" and r.isin != a.isin):
            x, y = grams(a.name), grams(b.name)
            if x and y and len(x & y) / len(x | y) >= least:
                expected.append((a.ticker, b.ticker, a.isin, b.isin, len(x & y) / len(x | y), a.symbol == b.symbol))
    assert len(expected) >= 2
    assert_same_rows(U.listing_name_matches(listings, least).collect(), expected)


def test_name_matches_of_stored_lists(spark, tmp_path):
    # Made-up lists: one company under two ISINs, and one under the same.
    nse = [(1, "QQ", "X1", "Quartz Quay Limited"), (2, "MM", "X3", "Marble Mount Limited")]
    bse = [(1, 1, "QQ", "X2", "QUARTZ  QUAY LIMITED", None), (2, 2, "MM", "X3", "Marble Mount Limited", None)]
    for name, rows in (("nse_listings", nse), ("bse_listings", bse)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(universe_jobs.listing_name_matches(spark, str(tmp_path)).collect(), [("QQ.NS", "QQ.BO", "X1", "X2", 1.0, True)])


def test_name_matches_of_the_given_tables(spark):
    found = universe_jobs.listing_name_matches(spark, ROOT, 0.3).collect()
    listings = universe_jobs.ingest_listings(spark, ROOT).collect()
    expected = {(a.ticker, b.ticker) for a in listings if a.exchange == "NSE" for b in listings if b.exchange == "BSE" and a.isin != b.isin
                and grams(a.name) and len(grams(a.name) & grams(b.name)) / len(grams(a.name) | grams(b.name)) >= 0.3}
    assert {(r.nse_ticker, r.bse_ticker) for r in found} == expected and len(found) == len(expected)


def plain_silences(bars, more_than=14):
    days = defaultdict(set)
    for ticker, day in bars:
        days[ticker].add(day)
    today, found = max(d for some in days.values() for d in some), []
    for ticker, some in days.items():
        some = sorted(some)
        for seen, resumed in zip(some, [*some[1:], None]):
            n = ((resumed or today) - seen).days
            if n > more_than:
                found.append((ticker, seen, resumed, n))
    return found


def test_silences_of_the_stored_feed(spark):
    bars = spark.read.parquet(f"{ROOT}/price_bars.parquet").selectExpr("ticker", "to_date(bar_time)").distinct().collect()
    assert_same_rows(report_jobs.silent_tickers(spark, ROOT).collect(), plain_silences(bars))


def test_late_bars_mend_silences_and_restarts_repeat_none(spark, tmp_path):
    # Made-up bars: the second file arrives late and splits or ends what the first one leaves.
    at = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    files = [[("A", 0), ("A", 40), ("B", 0), ("C", 39)], [("A", 20), ("B", 10), ("B", 10)], [("B", 24), ("C", 80)]]
    schema = spark.read.parquet(f"{ROOT}/price_bars.parquet").schema
    known, args = [], (str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    for i, bars in enumerate(files):
        rows = [tuple({"ticker": t, "bar_time": at(d), "fetched_at": at(d), "source": "x"}.get(f.name) for f in schema) for t, d in bars]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "bars"))
        known += [(t, at(d).date()) for t, d in bars]
        for _ in range(2):
            assert_same_rows(stream_silent_tickers(spark, str(tmp_path / "bars"), *args).collect(), plain_silences(known))
    # Files that wait together are taken at once.
    assert_same_rows(stream_silent_tickers(spark, str(tmp_path / "bars"), str(tmp_path / "s"), str(tmp_path / "c")).collect(), plain_silences(known))
    assert spark.read.parquet(str(tmp_path / "s/bars")).select("batch").distinct().count() == 1
