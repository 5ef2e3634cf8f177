"""Listings and universe on small built rows, including the dirty cases."""


from equisift.operators import universe as U
from equisift.functions.ordering import with_position
import pytest

NSE = "line_no bigint, ticker string, isin string, name_of_company string"
BSE = "line_no bigint, fin_instrm_id bigint, tckr_symb string, isin string, fin_instrm_nm string, sctr_cd string"
COMP = "company_id bigint, ticker string, data_available int"


def _listings(spark, nse, bse):
    return U.ingest_listings(spark.createDataFrame(nse, NSE), spark.createDataFrame(bse, BSE))


def test_normalise_trims_unicode_space_and_uppercases_symbol_only(spark):
    nse = spark.createDataFrame([(1, "\t abc ", " INE1 ", " Mixed Case Ltd　")], NSE)
    bse = spark.createDataFrame([], BSE)
    r = U.normalize_listings(U.listing_scan(nse, bse)).first()
    assert (r.symbol, r.isin, r.name, r.ticker, r.exchange) == ("ABC", "INE1", "Mixed Case Ltd", "ABC.NS", "NSE")


def test_invalid_rows_drop_and_are_counted(spark):
    nse = [(1, None, "I1", "n"), (2, "  ", "I2", "n"), (3, "A", None, "n"), (4, "B", "", None), (5, "C", "I5", None)]
    raw = U.listing_scan(spark.createDataFrame(nse, NSE), spark.createDataFrame([], BSE))
    norm = U.normalize_listings(raw)
    assert [r.symbol for r in U.valid_listings(norm).collect()] == ["C"]
    counts = {r.reason: r.n for r in U.listing_drop_counts(norm).collect()}
    assert counts == {"no_symbol": 2, "no_isin": 2}


def test_last_values_at_first_position(spark):
    nse = [(1, "A", "I1", "old"), (2, "B", "I2", "b"), (3, " a ", "I1", "new")]
    rows = {r.symbol: r for r in _listings(spark, nse, []).collect()}
    assert rows["A"].name == "new" and rows["A"].ord == 1 and rows["B"].ord == 2


def test_resolve_prefers_nse_then_bse_then_default(spark):
    listings = _listings(
        spark,
        [(1, "BOTH", "I1", "Both NSE")],
        [(1, 11, "BOTH", "I1", "BOTH BSE", "S1"), (2, 12, "ONLYB", "I2", "Only B", "S1")],
    )
    comp = spark.createDataFrame([(1, "BOTH", 1), (2, "onlyb ", 1), (3, "NONE", 1)], COMP)
    rows = {r.symbol: r for r in U.resolve_exchange(U.available_companies(comp), listings).collect()}
    assert rows["BOTH"].ticker == "BOTH.NS"
    assert rows["ONLYB"].ticker == "ONLYB.BO" and rows["ONLYB"].exchange == "BSE"
    assert (rows["NONE"].isin, rows["NONE"].name, rows["NONE"].ticker, rows["NONE"].exchange) == ("NONE", "NONE", "NONE.NS", "NSE")


def test_shared_isin_later_company_wins_at_first_position(spark):
    listings = _listings(spark, [(1, "A", "I1", "a"), (2, "C", "I2", "c")], [(1, 11, "B", "I1", "b", "S")])
    comp = spark.createDataFrame([(1, "A", 1), (2, "C", 1), (3, "B", 1)], COMP)
    uni = {r.isin: r for r in U.build_universe(comp, listings).collect()}
    assert uni["I1"].symbol == "B" and uni["I1"].ord == 1 and uni["I1"].exchange == "BSE"
    assert uni["I2"].symbol == "C"


def test_bad_company_rows_drop_individually(spark):
    listings = _listings(spark, [(1, "A", "I1", "a")], [])
    comp = spark.createDataFrame([(1, None, 1), (2, "A", None), (3, "a", 1), (4, "X", 0)], COMP)
    assert [(r.ord, r.symbol) for r in U.available_companies(comp).collect()] == [(3, "A")]


def test_fallback_universe_is_the_nse_list(spark):
    listings = _listings(
        spark, [(1, "A", "I1", "a"), (2, "B", "I1", "b")], [(1, 11, "C", "I3", "c", "S")]
    )
    comp = spark.createDataFrame([(1, "A", 0)], COMP)
    uni = sorted(r.symbol for r in U.build_universe(comp, listings).collect())
    assert uni == ["A", "B"]


def test_empty_universe_raises(spark):
    listings = _listings(spark, [], [])
    with pytest.raises(U.EmptyUniverse):
        U.build_universe(spark.createDataFrame([], COMP), listings)


def test_limit_keeps_smallest_ord(spark):
    listings = _listings(spark, [(i, f"S{i}", f"I{i}", "n") for i in range(1, 6)], [])
    comp = spark.createDataFrame([(10 - i, f"S{i}", 1) for i in range(1, 6)], COMP)
    got = sorted(r.ord for r in U.build_universe(comp, listings, limit=2).collect())
    assert got == [5, 6]


def test_listing_conflicts(spark):
    listings = _listings(
        spark, [(1, "A", "I1", "a"), (2, "B", "I1", "b"), (3, "C", "I3", "c")], [(1, 11, "A", "I1", "a", "S"), (2, 12, "C", "I3", "c", "S")]
    )
    rows = U.listing_conflicts(listings).collect()
    assert [(r.isin, r.n_symbols, r.symbols, r.exchanges) for r in rows] == [("I1", 2, ["A", "B"], ["BSE", "NSE"])]


def test_positions_are_consecutive_and_ordered(spark):
    df = spark.createDataFrame([(i * 7 % 1000 + i * 1000,) for i in range(500)], "ord long")
    got = sorted((r.pos, r.ord) for r in with_position(df, "ord", buckets=16).collect())
    assert [p for p, _ in got] == list(range(500))
    assert [o for _, o in got] == sorted(o for _, o in got)
