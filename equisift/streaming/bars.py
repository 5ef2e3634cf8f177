"""Price-bar deliveries to daily and weekly close tables, upserted in small parts.

A part holds one year of the tickers that fall into one of a fixed number of buckets.  Under
the store folder:

* ``bars``    the winning deliveries of every batch, one folder per batch, by part;
* ``days``    each ticker's days, by part: a row for the day's close and one for each unusable bar;
* ``weekly``  Friday closes, by part.

A batch is reduced to its winners and added to ``bars``.  Then only the parts it touches are
rebuilt, so one late bar rewrites one bucket of one year.  ``bars`` is never rewritten, and a
batch that runs again replaces its own folder, so a stopped or repeated batch neither loses
nor repeats anything.  A day keeps its row when a correction leaves it without a close, and a
week likewise, so rebuilt parts always replace what they held before.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equisift.functions.dates import friday_week_end
from equisift.operators import prices as P
from equisift.sources.storage import path_exists
from equisift.sources.tables import delivery_files

BUCKETS = 8
WINNERS = ("ticker string, trade_date date, bar_time timestamp_ntz, fetched_at timestamp, close double, adj_close double, "
           "volume bigint, batch string, part string")
DAILY_COLUMNS = ["ticker", "trade_date", "close", "adj_close", "volume", "n_bars", "last_fetched_at"]


class PriceBarStore:
    def __init__(self, spark: SparkSession, path: str, weekly: bool = True, buckets: int = BUCKETS):
        """``weekly=False`` keeps no weekly table.  ``buckets`` is fixed when a store is first
        written: more of them make late bars cheaper and full loads dearer."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep_weekly = weekly
        self.buckets = buckets

    def _p(self, name: str) -> str:
        return f"{self.path}/{name}"

    def bucket(self) -> Column:
        """The bucket of a row's ``ticker``, the second half of its parts' names."""
        return F.pmod(F.xxhash64("ticker"), F.lit(self.buckets))

    def _part(self, date) -> Column:
        return F.concat_ws("_", F.year(date), self.bucket()).alias("part")

    def _replace(self, df: DataFrame, name: str) -> None:
        # Rebalancing merges small parts into one file each and splits large ones.
        df.hint("rebalance", F.col("part")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "part").parquet(self._p(name))

    def ingest(self, bars: DataFrame, batch: str | None = None) -> list[str]:
        """Upsert a batch of deliveries and return the parts it touched.  A batch that may run
        again needs a name of its own."""
        added = f"{self._p('bars')}/batch={batch or uuid.uuid4().hex}"
        winners = P.winning_deliveries(bars, P.INGEST_COLUMNS).select("*", self._part("trade_date"))
        winners.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(added)
        # At most the buckets times the years that the batch spans.
        parts = sorted(r.part for r in self.spark.read.schema(WINNERS).parquet(added).select("part").distinct().collect())
        if not parts:
            return parts
        stored = self.spark.read.schema(WINNERS).parquet(self._p("bars")).where(F.col("part").isin(parts))
        # A batch holds each bar once, so a single one has no older deliveries to drop.
        if stored.select("batch").distinct().count() > 1:
            stored = P.winning_deliveries(stored, P.INGEST_COLUMNS)
        # Unusable bars have rows of their own: listing them by day would sort all bars, twice.
        unusable = P.unusable_winners(stored).select("ticker", "trade_date", F.array(F.struct("bar_time", "fetched_at", "reason")).alias("unusable"))
        days = P.days_from_winners(stored).unionByName(unusable, allowMissingColumns=True)
        self._replace(days.select("*", self._part("trade_date")), "days")
        if self.keep_weekly:
            self._refresh_weekly(parts)
        return parts

    def _refresh_weekly(self, parts: list) -> None:
        """Rebuild the weeks of the touched parts.  The days before New Year may belong to a
        week that ends in the next year, so that year's part is rebuilt too."""
        split = [(int(year), bucket) for year, bucket in (p.split("_") for p in parts)]
        name = lambda years: sorted({f"{y + more}_{b}" for y, b in split for more in years})
        days = self.spark.read.parquet(self._p("days")).where(F.col("part").isin(name((-1, 0, 1))))
        weeks = days.groupBy("ticker", friday_week_end("trade_date").alias("week_end")).agg(
            F.max_by(F.col("close"), F.when(F.col("n_bars") > 0, F.col("trade_date"))).alias("close"))
        self._replace(weeks.select("*", self._part("week_end")).where(F.col("part").isin(name((0, 1)))), "weekly")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self._p(name)
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _days(self) -> DataFrame:
        return self._read("days", "ticker string, trade_date date, close double, adj_close double, volume bigint, n_bars bigint, "
                          "last_fetched_at timestamp, unusable array<struct<bar_time: timestamp_ntz, fetched_at: timestamp, reason: string>>, part string")

    def days(self) -> DataFrame:
        """Every day that ever had a bar, by ``part``; ``n_bars`` is 0 on one without a close."""
        return self._days().where("n_bars IS NOT NULL").drop("unusable")

    def daily(self) -> DataFrame:
        return self.days().where("n_bars > 0").select(*DAILY_COLUMNS)

    def weekly(self) -> DataFrame:
        weeks = self._read("weekly", "ticker string, week_end date, close double")
        return weeks.where("close IS NOT NULL").select("ticker", "week_end", "close")

    def quarantine(self) -> DataFrame:
        """Winning deliveries without a usable close: ticker, bar_time, fetched_at, reason."""
        return self._days().select("ticker", F.inline("unusable"))


def stream_price_bars(spark: SparkSession, source: str, store_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      processing_time: str | None = None, weekly: bool = True, then=lambda store, parts: None,
                      buckets: int = BUCKETS):
    """Fold delivery files under ``source`` (a folder or glob) into the store.

    By default every file available now is processed and the call returns the store; a
    rerun with the same checkpoint resumes after the last committed batch.  All waiting files
    make one batch: each batch rebuilds the parts it touches, so a backlog taken in pieces would
    rebuild the store once for each.  ``max_files_per_trigger`` makes batches smaller.  With
    ``processing_time`` (for example ``"1 minute"``) the stream keeps running and
    ``(store, query)`` is returned.  ``then`` is called with the store and the touched parts
    after each batch, and again if the batch is.  ``buckets`` is the new store's number of parts
    a year."""
    store = PriceBarStore(spark, store_path, weekly=weekly, buckets=buckets)
    stream = delivery_files(spark, "price_bars", source, max_files_per_trigger)
    # Batches count from zero in each checkpoint, so its name is part of theirs.
    name = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: then(store, store.ingest(df, f"{name}-{batch_id}")))
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True}))
        .start()
    )
    if processing_time:
        return store, query
    query.awaitTermination()
    return store
