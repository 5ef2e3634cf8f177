"""Exclusions, snapshot documents and the report views over built candidate rows."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from equisift.operators import exclusions as EX
from equisift.operators import report as R
from equisift.sources import snapshot as SN
from equisift.sources.storage import work_path

EDITS = "edit_id bigint, session_id string, action string, symbol string, edited_at timestamp, received_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def _t(h):
    return T0 + dt.timedelta(hours=h)


def _edits(spark, rows):
    return spark.createDataFrame([(i, "s", a, s, _t(h), _t(r)) for i, a, s, h, r in rows], EDITS)


def test_edits_apply_in_edit_time_order_not_arrival(spark):
    edits = _edits(spark, [
        (1, "delete", "aaa", 1, 1),
        (2, "restore_all", None, 5, 50),   # logged late, still empties the set at hour 5
        (3, "delete", " bbb\t", 6, 6),
        (4, "delete", "BBB", 7, 7),
        (5, "delete", "CCC", 4, 60),       # before the restore: gone
        (6, "delete", "", 8, 8),
        (7, "rename", "DDD", 9, 9),
    ])
    got = {r.symbol: (r.excluded_at, r.n_deletes) for r in EX.exclusion_set(edits).collect()}
    assert got == {"BBB": (_t(6), 2)}
    at3 = {r.symbol for r in EX.exclusion_set(edits, at=_t(4)).collect()}
    assert at3 == {"AAA", "CCC"}


def test_restore_ties_break_by_edit_id(spark):
    edits = _edits(spark, [(1, "delete", "A", 5, 5), (2, "restore_all", None, 5, 5), (3, "delete", "B", 5, 5)])
    assert [r.symbol for r in EX.exclusion_set(edits).collect()] == ["B"]


def test_update_equals_fold_and_reset_empties(spark):
    edits = _edits(spark, [(1, "delete", "A", 1, 1), (2, "delete", "B", 3, 3), (3, "delete", "C", 6, 6)])
    before, at = _t(2), _t(10)
    updated = {r.symbol for r in EX.update_exclusions(edits, before, at).collect()}
    assert updated == {r.symbol for r in EX.exclusion_set(edits, at).collect()} == {"A", "B", "C"}
    assert {r.symbol for r in EX.update_exclusions(edits, before, at, reset=True).collect()} == {"B", "C"}
    with_restore = _edits(spark, [(1, "delete", "A", 1, 1), (2, "restore_all", None, 3, 3), (3, "delete", "C", 6, 6)])
    assert {r.symbol for r in EX.update_exclusions(with_restore, before, at).collect()} == {"C"}


def _candidates(spark, rows):
    base = dict.fromkeys(SN.CANDIDATE_COLUMNS)
    out = []
    for i, r in enumerate(rows):
        d = dict(base, isin=f"I{i}", ticker=r["symbol"] + ".NS", exchange="NSE", name="n" + r["symbol"], expected_sharpe=1.5,
                 expected_return=0.2, industry="Ind")
        d.update(r)
        out.append(tuple(d[c] for c in SN.CANDIDATE_COLUMNS) + (i,))
    schema = T.StructType(list(SN.CANDIDATE_SCHEMA.fields) + [T.StructField("ord", T.LongType())])
    return spark.createDataFrame(out, schema)


def test_snapshot_round_trip_keeps_nulls_order_and_positions(spark):
    cands = _candidates(spark, [
        {"symbol": "B", "valuation_upside_pct": 5.0, "sector": "Energy"},
        {"symbol": "A", "valuation_upside_pct": None, "sector": None, "market_cap_cr": None},
    ])
    path = work_path(spark, "test_snapshot", unique=True)
    stamp = SN.write_snapshot(cands, path, dt.datetime(2027, 1, 1, 3, 0, 5))
    assert stamp == "2027-01-01 03:00:05"
    doc = SN.read_document(spark, path).first()
    parsed = json.loads(doc.document)
    assert set(parsed) == {"last_updated", "stocks"} and parsed["last_updated"] == stamp
    assert [s["symbol"] for s in parsed["stocks"]] == ["B", "A"]
    assert "market_cap_cr" in parsed["stocks"][1] and parsed["stocks"][1]["market_cap_cr"] is None
    assert "NaN" not in doc.document
    back = SN.read_snapshot(spark, path).orderBy("pos").collect()
    assert [(r.symbol, r.pos, r.last_updated) for r in back] == [("B", 0, stamp), ("A", 1, stamp)]


def test_empty_and_missing_snapshots_give_no_rows(spark):
    path = work_path(spark, "test_snapshot", unique=True)
    SN.write_snapshot(_candidates(spark, []), path, "2027-01-01 00:00:00")
    assert json.loads(SN.read_document(spark, path).first().document)["stocks"] == []
    assert SN.read_snapshot(spark, path).count() == 0
    assert SN.read_snapshot(spark, path + "-missing").count() == 0
    assert SN.snapshot_time(spark, path + "-missing") == "N/A"


def test_report_views(spark):
    cands = _candidates(spark, [
        {"symbol": "A", "valuation_upside_pct": 10.0, "sector": "Energy"},
        {"symbol": "B", "valuation_upside_pct": 30.0, "sector": " energy "},
        {"symbol": "C", "valuation_upside_pct": 30.0, "sector": "IT"},
        {"symbol": "D", "valuation_upside_pct": None, "sector": None},
        {"symbol": "E", "valuation_upside_pct": 99.0, "sector": "IT"},
    ]).withColumn("pos", F.col("ord"))
    excl = spark.createDataFrame([("E",)], "symbol string")
    view = R.exclude_symbols(cands, excl)
    assert sorted(r.symbol for r in view.collect()) == ["A", "B", "C", "D"]
    ranks = [(r.symbol, r.rank) for r in R.rank_by_upside(view).orderBy("rank").collect()]
    assert ranks == [("B", 1), ("C", 2), ("A", 3), ("D", 4)]
    top = R.top_undervalued(view, 2).collect()
    assert [(r.clean_ticker, r.rank) for r in top] == [("B", 1), ("C", 2)]
    k = R.summary_kpis(view, "2027-01-01 00:00:00").first()
    assert (k.n, k.max_upside, k.top_symbol) == (4, 30.0, "B")
    assert R.summary_kpis(view.limit(0), None).first().top_symbol == "N/A"
    opts = [(r.position, r.sector) for r in R.sector_options(view).orderBy("position").collect()]
    assert opts == [(0, "All"), (1, " energy "), (2, "Energy"), (3, "IT")]
    assert [r.symbol for r in R.sector_filter(view, "Energy").collect()] == ["A"]
    report = R.candidate_report(cands, excl, "All").collect()
    assert [r.clean_ticker for r in report] == ["B", "C", "A", "D"] and report[0].expected_return == 20.0
    assert len(R.candidate_table(cands).columns) == 13


def test_snapshot_changes(spark):
    before = _candidates(spark, [{"symbol": "A", "valuation_upside_pct": 1.0}, {"symbol": "B", "valuation_upside_pct": 2.0}])
    after = _candidates(spark, [{"symbol": "B", "valuation_upside_pct": 3.0, "isin": "I1"}, {"symbol": "Z", "isin": "I9", "valuation_upside_pct": 4.0}])
    got = {r.isin: (r.symbol, r.status, r.upside_before, r.upside_after) for r in R.snapshot_changes(before, after).collect()}
    assert got == {"I0": ("A", "left", 1.0, None), "I1": ("B", "stayed", 2.0, 3.0), "I9": ("Z", "entered", None, 4.0)}
