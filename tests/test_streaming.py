"""Streams and upserts: several batches in any order, and restarts, equal one batch load."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from equisift.operators import exclusions as EX
from equisift.operators import prices as P
from equisift.sources.storage import work_path
from equisift.sources.tables import SCHEMAS, read_table
from equisift.streaming import ExclusionStore, PriceBarStore, stream_exclusion_edits, stream_price_bars


def _split_files(df, path, parts, seed):
    """Write the rows as ``parts`` delivery files in a shuffled order."""
    shuffled = df.withColumn("_part", (F.abs(F.xxhash64(F.lit(seed), *df.columns)) % parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{path}/part={p:03d}-x")


def test_bar_store_batches_in_any_order_equal_one_load(spark):
    bars = read_table(spark, data_dir("odd"), "price_bars")
    store = PriceBarStore(spark, work_path(spark, "test_bars", unique=True))
    shuffled = bars.withColumn("_b", F.abs(F.xxhash64(*bars.columns)) % 3)
    for b in (2, 0, 1, 0):  # batch 0 arrives twice, as after a replay
        store.ingest(shuffled.where(F.col("_b") == b).drop("_b"))
    assert_same_rows(store.daily().collect(), P.daily_table(bars).collect())
    assert_same_rows(store.weekly().collect(), P.weekly_close(P.daily_closes(bars)).collect())


def test_bar_stream_restarts_without_loss_or_double_counting(spark):
    bars = read_table(spark, data_dir("odd"), "price_bars")
    base = work_path(spark, "test_bar_stream", unique=True)
    src, store, ckpt = f"{base}/in", f"{base}/store", f"{base}/ckpt"
    _split_files(bars, f"{base}/all", 4, 7)
    # First run sees two files, the second run the rest after a stop.
    for p in range(2):
        spark.read.parquet(f"{base}/all/part={p:03d}-x").write.parquet(f"{src}/f{p}")
    stream_price_bars(spark, f"{src}/*", store, ckpt)
    for p in range(2, 4):
        spark.read.parquet(f"{base}/all/part={p:03d}-x").write.parquet(f"{src}/f{p}")
    s = stream_price_bars(spark, f"{src}/*", store, ckpt)
    assert_same_rows(s.daily().collect(), P.daily_table(bars).collect())
    assert s.quarantine().count() == P.unusable_bars(bars).count()


def _batches(spark, store):
    return spark.read.parquet(f"{store}/bars").select("batch").distinct().count()


def test_waiting_files_rebuild_the_store_once(spark):
    base = work_path(spark, "test_backlog", unique=True)
    bars = read_table(spark, data_dir("sf0.001"), "price_bars")
    _split_files(bars, f"{base}/in", 3, 2)
    s = stream_price_bars(spark, f"{base}/in/*", f"{base}/store", f"{base}/ckpt", weekly=False)
    assert _batches(spark, s.path) == 1
    assert_same_rows(s.daily().collect(), P.daily_table(bars).collect())
    smaller = stream_price_bars(spark, f"{base}/in/*", f"{base}/store3", f"{base}/ckpt3", max_files_per_trigger=1)
    assert _batches(spark, smaller.path) == 3
    assert_same_rows(smaller.daily().collect(), P.daily_table(bars).collect())


def test_waiting_files_rebuild_the_weeks_once(spark):
    base = work_path(spark, "test_weekly_backlog", unique=True)
    bars = read_table(spark, data_dir("sf0.001"), "price_bars")
    _split_files(bars, f"{base}/in", 3, 4)
    s = stream_price_bars(spark, f"{base}/in/*", f"{base}/store", f"{base}/ckpt")
    assert _batches(spark, s.path) == 1
    assert_same_rows(s.weekly().collect(), P.weekly_close(P.daily_closes(bars)).collect())


def test_bars_of_a_single_batch_are_compared_once(spark, monkeypatch):
    found, compare = [], P.winning_deliveries
    monkeypatch.setattr(P, "winning_deliveries", lambda *args: found.append(args) or compare(*args))
    store = PriceBarStore(spark, work_path(spark, "test_compared", unique=True))
    for fetched, total in ((1, 1), (2, 3)):  # the second batch also meets the stored one
        store.ingest(spark.createDataFrame([_bar("2021-05-04", fetched, float(fetched))], BAR))
        assert len(found) == total
    assert [r.close for r in store.daily().collect()] == [2.0]


def test_days_are_made_without_sorting_all_bars(spark):
    wins = P.winning_deliveries(spark.createDataFrame([_bar("2021-05-04", 1, 1.0)], BAR), P.INGEST_COLUMNS)
    plan = P.days_from_winners(wins)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "Sort" not in plan


BAR = "ticker string, bar_time timestamp_ntz, close double, adj_close double, volume bigint, fetched_at timestamp"


def _bar(day, fetched, close, ticker="A.NS"):
    return (ticker, dt.datetime.fromisoformat(day), close, close, 1, dt.datetime(2030, 1, fetched))


def test_corrections_that_empty_a_day_week_or_month(spark):
    nan = float("nan")
    first = [_bar("2020-12-31", 1, 5.0), _bar("2021-03-01", 1, 7.0), _bar("2021-03-02", 1, 8.0), _bar("2021-06-01", 1, nan),
             _bar("2021-03-01", 1, 9.0, "B.NS")]
    # The week around New Year, a day, and then its whole month lose their closes; one bar is repaired.
    second = [_bar("2020-12-31", 2, None), _bar("2021-03-02", 2, nan), _bar("2021-06-01", 2, 6.0)]
    third = [_bar("2021-03-01", 3, None)]
    bars = lambda rows: spark.createDataFrame(rows, BAR)
    store = PriceBarStore(spark, work_path(spark, "test_empty", unique=True))
    for done, batch in ((first, first), (first + second, second), (first + second + third, third)):
        store.ingest(bars(batch))
        whole = bars(done)
        assert_same_rows(store.daily().collect(), P.daily_table(whole).collect())
        assert_same_rows(store.weekly().collect(), P.weekly_close(P.daily_closes(whole)).collect())
        assert_same_rows(store.quarantine().collect(), P.unusable_bars(whole).collect())


def test_a_late_bar_rewrites_only_its_part(spark):
    store = PriceBarStore(spark, work_path(spark, "test_parts", unique=True))
    rows = [_bar(f"{year}-05-04", 1, 5.0, f"T{i}.NS") for year in (2020, 2021) for i in range(40)]
    store.ingest(spark.createDataFrame(rows, BAR))
    files = lambda: {r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{store.path}/days").select("path").collect()}
    before = files()
    store.ingest(spark.createDataFrame([_bar("2021-05-05", 2, 6.0, "T3.NS")], BAR))
    assert len({path.rsplit("/", 2)[1] for path in before - files()}) == 1


def test_a_ticker_tells_the_bucket_of_its_parts(spark):
    store = PriceBarStore(spark, work_path(spark, "test_buckets", unique=True), weekly=False, buckets=5)
    store.ingest(spark.createDataFrame([_bar(f"{year}-05-04", 1, 5.0, f"T{i}.NS") for year in (2020, 2021) for i in range(20)], BAR))
    found = store.days().select(F.split("part", "_")[1].cast("int").alias("part"), store.bucket().cast("int").alias("bucket")).collect()
    assert len(found) == 40 and all(r.part == r.bucket for r in found)


def test_exclusion_store_applies_each_edit_once(spark):
    at = lambda d: dt.datetime(2024, 1, d)
    row = lambda i, action, symbol, d: (i, "s", action, symbol, at(d), at(d))
    schema = SCHEMAS["exclusion_edits"]
    edits = [row(1, "delete", " a ", 1), row(2, "restore_all", None, 3), row(3, "delete", "B", 5), row(4, "delete", "b", 6),
             row(5, " Delete ", "C", 7), row(6, "delete", None, 8)]
    store = ExclusionStore(spark, work_path(spark, "test_edits", unique=True))
    named = lambda df: {(r.symbol, r.n_deletes) for r in df.collect()}
    for _ in range(2):
        store.ingest(spark.createDataFrame(edits, schema))
        assert store.log().count() == 6
        assert named(store.exclusions()) == {("B", 2)}
    assert named(store.exclusions(at(2))) == {("A", 1)} and named(store.exclusions(at(5))) == {("B", 1)}
    # Logged late: one before the restore, one after it, and then a restore between the deletes.
    store.ingest(spark.createDataFrame([row(7, "delete", "OLD", 2), row(8, "delete", "D", 4)], schema))
    assert named(store.exclusions()) == {("B", 2), ("D", 1)}
    store.ingest(spark.createDataFrame([row(9, "restore_all", None, 5)], schema))
    assert named(store.exclusions()) == {("B", 1)}


def test_exclusion_stream_equals_fold(spark):
    edits = read_table(spark, data_dir("sf0.1"), "exclusion_edits")
    base = work_path(spark, "test_edit_stream", unique=True)
    _split_files(edits, f"{base}/in", 3, 5)
    s = stream_exclusion_edits(spark, f"{base}/in/*", f"{base}/store", f"{base}/ckpt")
    assert_same_rows(s.exclusions().collect(), EX.exclusion_set(edits).collect())
    again = ExclusionStore(spark, f"{base}/store")
    again.ingest(edits.limit(5))  # a replayed batch changes nothing
    assert_same_rows(again.exclusions().collect(), EX.exclusion_set(edits).collect())


def test_continuous_edit_stream_picks_up_new_files(spark):
    edits = read_table(spark, data_dir("sf0.01"), "exclusion_edits")
    base = work_path(spark, "test_edit_stream_live", unique=True)
    _split_files(edits, f"{base}/all", 2, 3)
    spark.read.parquet(f"{base}/all/part=000-x").write.parquet(f"{base}/in/a")
    store, query = stream_exclusion_edits(spark, f"{base}/in/*", f"{base}/store", f"{base}/ckpt", processing_time="1 second")
    try:
        query.processAllAvailable()
        spark.read.parquet(f"{base}/all/part=001-x").write.parquet(f"{base}/in/b")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.exclusions().collect(), EX.exclusion_set(edits).collect())
