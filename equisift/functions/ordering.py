"""Consecutive positions in a total order, computed without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.  Here the rows
are cut into buckets at approximate quantiles of a numeric key that follows the order, rows
are counted per bucket, each bucket's starting offset is a running sum over the (few)
bucket counts, and rows are numbered inside each bucket in parallel.  The result is exact
whatever the quantiles are: they only balance the buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(
    df: DataFrame, key, name: str = "pos", order: list | None = None, buckets: int | None = None
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``key`` is a numeric column that never decreases along ``order`` (rows whose key is
    null come last); ``order`` defaults to ``key`` and must make the order total.
    ``buckets`` defaults to the session's shuffle partitions, 64 at least.
    """
    k = F.col(key) if isinstance(key, str) else key
    buckets = buckets or max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = order or [k]
    probs = [i / buckets for i in range(1, buckets)]
    keyed = df.withColumn("_key", k.cast("double"))
    cuts = keyed.where(F.col("_key").isNotNull()).select(
        F.percentile_approx(F.col("_key"), probs, 10000).alias("cuts")
    ).scalar()
    # Number of cuts strictly below the key: the key's first position once sorted among them.
    below = F.array_position(F.sort_array(F.concat(cuts, F.array(F.col("_key")))), F.col("_key")) - 1
    bucket = F.when(F.col("_key").isNull(), F.lit(buckets)).otherwise(F.coalesce(below, F.lit(0)))
    bucketed = keyed.withColumn("_bucket", bucket)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most `buckets + 1` rows: a bounded table, so the running sum and the broadcast are cheap.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + within).cast("long"))
        .drop("_bucket", "_offset", "_key")
    )
