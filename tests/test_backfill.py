"""The vectorised screen history equals separate screens at each run date."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import TABLES, assert_same_rows, data_dir
from equisift.config import DEFAULT, FACTORS
from equisift.operators import factors as FX
from equisift.operators import prices as P
from equisift.plans import inputs as I
from equisift.plans.backfill import (
    backfill_candidates, backtest, backtest_sharpe_filter, history_weeks, month_starts, run_fits, run_weekly_table, span_fits, week_spans, weeks_by_run)
from equisift.plans.screen import SCREEN_COLUMNS, ScreenRun
from equisift.functions.dates import friday_week_end
from equisift.sources.storage import path_exists, work_path
from equisift.sources.tables import read_table


def test_month_starts():
    assert month_starts("2025-11-15", "2026-02-01") == [dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)]


def test_history_equals_one_screen_per_run_date(spark):
    cfg = DEFAULT.with_(min_sharpe=0.3)
    root = data_dir("sf0.1")
    history = backfill_candidates(spark, root, "2026-11-01", "2027-01-01", cfg).collect()
    for run_date in (dt.date(2026, 11, 1), dt.date(2027, 1, 1)):
        single = ScreenRun(spark, root, cfg.with_(as_of=run_date), work_path(spark, "test_backfill", unique=True))
        want = single.candidates().select(*SCREEN_COLUMNS).collect()
        got = [tuple(r)[1:] for r in history if r.run_date == run_date]
        assert want, "the lowered Sharpe bar should leave candidates"
        assert_same_rows(got, want, SCREEN_COLUMNS)


def test_weeks_of_many_runs_equal_each_runs_own(spark):
    day = dt.date(2023, 1, 2)
    rows = [(f"T{i % 3}", day + dt.timedelta(days=i * (1 + i % 3)), float(i)) for i in range(250)]
    daily = spark.createDataFrame(rows, "ticker string, trade_date date, close double").dropDuplicates(["ticker", "trade_date"])
    runs = month_starts("2023-03-01", "2024-09-01")
    want = []
    for run in runs:
        seen = daily.where((F.col("trade_date") < F.lit(run)) & (F.col("trade_date") >= F.lit(run - dt.timedelta(days=100))))
        counts = {(r.ticker, r.week_end): r.n for r in seen.groupBy("ticker", friday_week_end("trade_date").alias("week_end")).agg(
            F.count("*").alias("n")).collect()}
        want += [(f"{run}|{r.ticker}", r.week_end, r.close, counts[r.ticker, r.week_end]) for r in P.weekly_close(seen).collect()]
    assert_same_rows(weeks_by_run(daily, runs[0], runs[-1], 100).select("ticker", "week_end", "close", "n").collect(), want)


def test_copies_of_weeks_stay_in_their_task(spark, capsys):
    daily = spark.createDataFrame([("A", dt.date(2023, 1, 2), 1.0)], "ticker string, trade_date date, close double")
    run_weekly_table(week_spans(daily, dt.date(2023, 2, 1), dt.date(2024, 2, 1), 100), 1).explain()
    nodes = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line or "explode(" in line]
    # From the result down to the prices: first what copies weeks, then what moves rows.
    assert "explode(" in nodes[0] and "Exchange" in nodes[-1]
    assert ["Exchange" in line for line in nodes] == sorted("Exchange" in line for line in nodes)


def test_sums_of_all_runs_equal_each_runs_own(spark, capsys):
    # Made-up closes with gaps, a zero and an infinite one; one factor week is missing and one infinite.
    day, cfg = dt.date(2023, 1, 2), DEFAULT.with_(lookback_days=200)
    price = lambda i: {40: 0.0, 90: float("inf")}.get(i, 5.0 + i * 37 % 11)
    rows = [(f"T{i % 3}", day + dt.timedelta(days=i * (1 + i % 3) + 30 * (i > 120)), price(i)) for i in range(250)]
    daily = spark.createDataFrame(rows, "ticker string, trade_date date, close double").dropDuplicates(["ticker", "trade_date"])
    weeks = [dt.date(2023, 1, 6) + dt.timedelta(weeks=i) for i in range(110)]
    value = lambda i, f: None if i == 30 else float("inf") if i == 100 else (i * (f + 3) % 17 - 8) / 100
    factors = spark.createDataFrame([(w, *[value(i, f) for f in range(len(FACTORS))]) for i, w in enumerate(weeks)],
                                    "week_end date, " + ", ".join(f"{f} double" for f in FACTORS))
    runs = month_starts("2023-03-01", "2025-01-01")
    want = []
    for run in runs:
        seen = daily.where((F.col("trade_date") < F.lit(run)) & (F.col("trade_date") >= F.lit(run - dt.timedelta(days=200))))
        obs = FX.align_factors(I.series_from_weekly(I.weekly_table(seen, cfg), cfg), FX.factor_window(factors, run, 200))
        want += [(run, *r) for r in FX.factor_model_fits(obs).select("ticker", "expected_return", "expected_sharpe").collect()]
    found = span_fits(week_spans(daily, runs[0], runs[-1], 200), None, factors, runs, cfg)
    assert_same_rows(found.collect(), want)
    assert any(r[3] is None for r in want) and sum(r[3] is not None for r in want) > 20
    found.explain()
    assert "explode(" not in capsys.readouterr().out  # no week is copied to its run dates


def test_history_writes_no_copies_of_weeks(spark):
    run = ScreenRun(spark, data_dir("sf0.001"), DEFAULT, work_path(spark, "test_no_copies", unique=True))
    backfill_candidates(spark, run.root, "2026-11-01", "2027-01-01", run=run).collect()
    name = "2026-11-01_2027-01-01"
    assert path_exists(spark, run.path(f"history_spans_{name}")) and not path_exists(spark, run.path(f"history_series_{name}"))


def test_runs_without_stored_factors_use_the_fallback(spark, tmp_path):
    root = str(tmp_path / "tables")
    for name in TABLES:
        table = read_table(spark, data_dir("sf0.01"), name)
        (table.limit(0) if name == "factor_returns" else table).write.parquet(f"{root}/{name}.parquet")
    run, last = ScreenRun(spark, root), DEFAULT.as_of
    fits = run_fits(history_weeks(run, [last]), run.table("factor_returns"), [last])
    single = run.fits().select("ticker", "expected_return", "expected_sharpe")
    assert_same_rows(fits.drop("run_date").collect(), single.collect())


def test_backtest_on_built_prices(spark):
    d = dt.date
    days = [("A", d(2024, 1, 10), 10.0), ("A", d(2024, 1, 30), 20.0), ("A", d(2024, 2, 20), 30.0), ("A", d(2024, 3, 5), 15.0),
            ("B", d(2024, 1, 5), 50.0), ("B", d(2024, 3, 9), 60.0), ("B", d(2024, 3, 10), 0.0), ("C", d(2024, 1, 5), 1.0)]
    daily = spark.createDataFrame(days, "ticker string, trade_date date, close double")
    universe = spark.createDataFrame([("A",), ("B",)], "ticker string")
    runs = [d(2024, 2, 1), d(2024, 3, 1), d(2024, 4, 1)]
    fits = spark.createDataFrame([(runs[0], "A", 1.5), (runs[0], "B", 1.0), (runs[1], "A", None), (runs[2], "B", 2.0)],
                                 "run_date date, ticker string, expected_sharpe double")
    got = backtest(fits, universe, daily, runs).orderBy("run_date").collect()
    # A: 20 to 30, 30 to 15, and held at 15; B has no price in February.
    assert_same_rows(got, [(runs[0], 2, 0.25, 1, 0.5, 1.25, 1.5), (runs[1], 1, -0.5, 0, None, 0.625, 1.5), (runs[2], 2, 0.0, 1, 0.0, 0.625, 1.5)])


def test_backtest_covers_every_month(spark):
    rows = backtest_sharpe_filter(spark, data_dir("sf0.01"), min_sharpe=0.5).collect()
    assert sorted(r.run_date for r in rows) == month_starts("2016-02-01", "2026-12-01")
    assert any(r.n_picks for r in rows) and all(r.n_picks <= r.n_universe for r in rows)


def test_history_changes_against_brute_force(spark):
    from equisift.plans.backfill import history_changes

    d = [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]
    members = {d[0]: {"A", "B"}, d[1]: {"B", "C"}, d[2]: set(), d[3]: {"A", "C", "D"}}
    rows = [(day, isin) for day, s in members.items() for isin in sorted(s)]
    rows += [(d[1], "B")]  # a repeated row must not count twice
    hist = spark.createDataFrame(rows, "run_date date, isin string")
    got = {r.run_date: (r.n_candidates, r.n_entered, r.n_left, r.n_stayed) for r in history_changes(hist).collect()}
    present = [day for day in d if members[day]]
    want = {}
    for i, day in enumerate(present):
        cur, before = members[day], members[present[i - 1]] if i else set()
        want[day] = (len(cur), len(cur - before), len(before - cur), len(cur & before))
    assert got == want
