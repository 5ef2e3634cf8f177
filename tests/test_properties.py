"""Property tests: the daily reduction against a brute-force Python version, whatever the
partitioning and arrival order; padded returns compound; thresholds are monotone."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from equisift.operators import factors as FX
from equisift.operators import prices as P

BARS = "ticker string, bar_time timestamp_ntz, close double, fetched_at timestamp"

bar = st.tuples(
    st.sampled_from(["A.NS", "B.BO"]),
    st.integers(0, 9).map(lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(hours=10 * d)),
    st.one_of(st.none(), st.just(float("nan")), st.floats(0, 500, allow_nan=False)),
    st.integers(0, 3).map(lambda h: dt.datetime(2024, 2, 1) + dt.timedelta(hours=h)),
)


def brute_force_daily(rows):
    winners = {}
    for t, bt, c, f in rows:
        key = (t, bt)
        if key not in winners or f > winners[key][1]:
            winners[key] = (c, f)
    days = {}
    for (t, bt), (c, _) in winners.items():
        if c is None or math.isnan(c):
            continue
        k = (t, bt.date())
        if k not in days or bt > days[k][0]:
            days[k] = (bt, c)
    return {k: v[1] for k, v in days.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, max_size=30), st.integers(1, 6))
def test_daily_closes_match_brute_force(spark, rows, parts):
    # Copies of one delivery must agree, as the source promises: keep the first per key.
    seen, clean = set(), []
    for r in rows:
        if (r[0], r[1], r[3]) not in seen:
            seen.add((r[0], r[1], r[3]))
            clean.append(r)
    clean = clean + clean[: len(clean) // 3]  # exact repeats
    df = spark.createDataFrame(list(reversed(clean)), BARS).repartition(parts)
    got = {(r.ticker, r.trade_date): r.close for r in P.daily_closes(df).collect()}
    assert got == brute_force_daily(clean)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(1, 100)), min_size=2, max_size=15))
def test_padded_returns_compound(spark, closes):
    closes = [10.0] + closes + [20.0]
    rows = [("T", dt.date(2024, 1, 5) + dt.timedelta(days=7 * i), c) for i, c in enumerate(closes)]
    grid = spark.createDataFrame(rows, "ticker string, week_end date, close double")
    prod = 1.0
    for r in P.weekly_returns(grid, "pad").collect():
        prod *= 1 + r.ret
    assert math.isclose(prod, 2.0, rel_tol=1e-9)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(-3, 3)), max_size=20), st.floats(-1, 2), st.floats(0, 1))
def test_raising_the_bar_never_adds_a_stock(spark, sharpes, low, step):
    uni = spark.createDataFrame(
        [(f"I{i}", f"T{i}", f"S{i}", "n", "NSE", i) for i in range(len(sharpes))],
        "isin string, ticker string, symbol string, name string, exchange string, ord long",
    )
    fits = spark.createDataFrame([(f"T{i}", s, 0.1) for i, s in enumerate(sharpes)], "ticker string, expected_sharpe double, expected_return double")
    a = {r.isin for r in FX.sharpe_filter(uni, fits, low).collect()}
    b = {r.isin for r in FX.sharpe_filter(uni, fits, low + step).collect()}
    assert b <= a
