"""Upside of every valued stock, kept current between screens as prices stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equisift.functions.numbers import clean_double
from equisift.sources.storage import path_exists
from equisift.streaming.bars import PriceBarStore, stream_price_bars

WATCH = "ticker string, price_date date, price double, fair_price double, upside_pct double, undervalued_since date"


def upside_watch(days: DataFrame, fair: DataFrame) -> DataFrame:
    """Latest close of each ticker in ``fair`` against its fair price, and since when it has
    been undervalued: the first day of the unbroken run of positive closes below the fair
    price that lasts until now.  A ticker whose days all lost their closes has nulls."""
    joined = days.select("ticker", "trade_date", "close").join(fair.select("ticker", clean_double("fair_price").alias("fair_price")), "ticker")
    day = F.when(F.col("close").isNotNull(), F.col("trade_date"))
    under = F.coalesce((F.col("close") > 0) & (F.col("close") < F.col("fair_price")), F.lit(False))
    last_not = F.max(F.when(~under, day)).over(Window.partitionBy("ticker"))
    marked = joined.withColumn("since", F.when(under & (last_not.isNull() | (day > last_not)), day)).withColumn("day", day)
    latest = marked.groupBy("ticker").agg(
        F.max("day").alias("price_date"), F.max_by("close", "day").alias("price"), F.first("fair_price").alias("fair_price"),
        F.min("since").alias("undervalued_since"))
    upside = F.when(F.col("price") > 0, 100 * (F.col("fair_price") / F.col("price") - 1))
    return latest.select("ticker", "price_date", "price", "fair_price", upside.alias("upside_pct"), "undervalued_since")


def stream_upside_watch(spark: SparkSession, source: str, fair: DataFrame, store_path: str, checkpoint: str) -> DataFrame:
    """Stream bar deliveries under ``source`` into the store and return its watch table.

    After each batch only the ticker buckets that it touched are worked out again.  ``fair``
    has ``ticker`` and ``fair_price``, which stay the same while prices arrive."""
    path = f"{store_path.rstrip('/')}/watch"

    def refresh(store: PriceBarStore, parts: list) -> None:
        days = store.days().where(F.split("part", "_")[1].isin(sorted({p.split("_")[1] for p in parts})))
        upside_watch(days, fair).withColumn("bucket", store.bucket()).hint("rebalance", F.col("bucket")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

    stream_price_bars(spark, source, store_path, checkpoint, weekly=False, then=refresh)
    watch = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], WATCH)
    return watch.where("price_date IS NOT NULL").select(*[c.split()[0] for c in WATCH.split(", ")])
