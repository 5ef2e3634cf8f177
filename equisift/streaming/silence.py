"""Tickers that stop delivering bars, reported once for each silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equisift.sources.storage import path_exists
from equisift.streaming.bars import PriceBarStore, stream_price_bars

SPANS = "ticker string, last_seen date, resumed_on date"
LEAST_DAYS = 14


def bar_gaps(days: DataFrame, more_than: int = LEAST_DAYS) -> DataFrame:
    """Spans of more than that many days between two of a ticker's neighbouring ``days``, and the
    one since its last day, however short, without an end."""
    resumed = F.lead("trade_date").over(Window.partitionBy("ticker").orderBy("trade_date"))
    gaps = days.select("ticker", F.col("trade_date").alias("last_seen"), resumed.alias("resumed_on"))
    return gaps.where(F.col("resumed_on").isNull() | (F.date_diff("resumed_on", "last_seen") > more_than))


def stream_silent_tickers(spark: SparkSession, source: str, store_path: str, checkpoint: str, more_than: int = LEAST_DAYS,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream bar deliveries under ``source`` into the store and return its table of silences.

    Every bar is a sign of life, whatever its prices.  After each batch the spans of the ticker
    buckets that it touched are written anew, so a late bar shortens, splits or removes what was
    reported, and a batch that runs again changes nothing.  Which last spans are silences depends on
    the latest day of any ticker and is told when the table is read.
    """
    path = f"{store_path.rstrip('/')}/spans"

    def refresh(store: PriceBarStore, parts: list) -> None:
        days = store.days().where("ticker IS NOT NULL").where(F.split("part", "_")[1].isin(sorted({p.split("_")[1] for p in parts})))
        bar_gaps(days, more_than).withColumn("bucket", store.bucket()).hint("rebalance", F.col("bucket")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

    stream_price_bars(spark, source, store_path, checkpoint, max_files_per_trigger, weekly=False, then=refresh)
    spans = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SPANS)
    today = spans.select(F.max(F.coalesce("resumed_on", "last_seen"))).scalar()
    silent = F.date_diff(F.coalesce("resumed_on", today), "last_seen").cast("long")
    return spans.select("ticker", "last_seen", "resumed_on", silent.alias("days_silent")).where(F.col("days_silent") > more_than)
