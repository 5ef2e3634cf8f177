"""Past screens as they could be run then: each run date sees only what had been delivered."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from equisift.operators import prices as P
from equisift.plans.backfill import month_starts, weeks_by_run
from equisift.plans.revisions import deliveries_by_run, price_revision_impact, weeks_as_known
from equisift.sources.tables import read_table


def test_weeks_follow_from_the_bars_known_at_each_run(spark):
    bars = read_table(spark, data_dir("odd"), "price_bars").where("bar_time >= '2024-01-01' AND bar_time < '2024-09-01'").cache()
    runs = month_starts("2024-02-01", "2024-12-01")
    want = []
    for run in runs:
        known = bars.where(F.col("fetched_at") < F.lit(run + dt.timedelta(days=1)).cast("timestamp"))
        want += weeks_by_run(P.daily_closes(known), run, run, 120).select("ticker", "week_end", "close", "n").collect()
    got = weeks_as_known(deliveries_by_run(bars), P.daily_closes(bars), runs[0], runs[-1], 120).collect()
    assert_same_rows(got, want)
    assert set(got) != set(weeks_by_run(P.daily_closes(bars), runs[0], runs[-1], 120).select("ticker", "week_end", "close", "n").collect())


def test_ratios_differ_only_through_late_deliveries(spark, tmp_path):
    rows = price_revision_impact(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.passed_now == (r.sharpe_now is not None and r.sharpe_now > 1) for r in rows)
    assert any(r.sharpe_then != r.sharpe_now for r in rows)
    assert {r.run_date.day for r in rows} == {1}
