"""The published snapshot: one JSON document ``{"last_updated": ..., "stocks": [...]}``.

The document lists the screened candidates in universe order with every field present,
nulls included.  It is assembled by Spark (``collect_list`` of candidate structs sorted by
position, then ``to_json``) and written as a single text file inside the target folder;
its size is bounded by the universe, not by the price history.  Reading uses a declared
schema and ``posexplode`` so each candidate keeps its position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equisift.functions.numbers import clean_double
from equisift.sources.storage import path_exists

S, D = T.StringType(), T.DoubleType()

# The eighteen candidate fields, in published order.
CANDIDATE_FIELDS = [
    ("isin", S), ("ticker", S), ("symbol", S), ("name", S), ("exchange", S),
    ("expected_sharpe", D), ("expected_return", D), ("current_price", D), ("fair_price", D),
    ("valuation_upside_pct", D), ("actual_pe", D), ("predicted_pe", D), ("sector", S), ("industry", S),
    ("market_cap_cr", D), ("revenue_cagr_3yr", D), ("npm_avg_3yr", D), ("price_perf_3yr", D),
]
CANDIDATE_COLUMNS = [n for n, _ in CANDIDATE_FIELDS]
CANDIDATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CANDIDATE_FIELDS])
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("last_updated", S, True), T.StructField("stocks", T.ArrayType(CANDIDATE_SCHEMA, True), True)]
)
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
MISSING = "N/A"


def format_run_time(run_ts) -> str:
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    if not isinstance(run_ts, dt.datetime):
        run_ts = dt.datetime.combine(run_ts, dt.time())
    return run_ts.strftime(TIME_FORMAT)


def snapshot_document(candidates: DataFrame, last_updated: str) -> DataFrame:
    """One row, one column ``value``: the JSON text of the snapshot, with NaN as null."""
    fields = [(clean_double(n) if t == D else F.col(n).cast(t)).alias(n) for n, t in CANDIDATE_FIELDS]
    entries = F.sort_array(F.collect_list(F.struct(F.col("ord").alias("o"), F.struct(*fields).alias("c"))))
    doc = candidates.agg(entries.alias("e")).select(
        F.struct(F.lit(last_updated).alias("last_updated"), F.transform("e", lambda x: x["c"]).alias("stocks")).alias("d")
    )
    return doc.select(F.to_json("d", {"ignoreNullFields": "false"}).alias("value"))


def write_snapshot(candidates: DataFrame, path: str, run_ts) -> str:
    """Overwrite the snapshot at ``path`` (a folder holding one JSON file); returns the
    formatted run time.  An empty candidate set still writes ``"stocks": []``."""
    stamp = format_run_time(run_ts)
    snapshot_document(candidates, stamp).coalesce(1).write.mode("overwrite").text(path)
    return stamp


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """(last_updated, document): the written text, read back whole."""
    text = spark.read.text(path, wholetext=True).where(F.length("value") > 0)
    parsed = F.from_json("value", SNAPSHOT_SCHEMA)
    return text.select(F.coalesce(parsed["last_updated"], F.lit(MISSING)).alias("last_updated"), F.col("value").alias("document"))


def _empty_rows(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        list(CANDIDATE_SCHEMA.fields) + [T.StructField("pos", T.LongType()), T.StructField("last_updated", S)]
    )
    return spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """One row per candidate with its 18 fields, ``pos`` (0-based) and ``last_updated``
    ('N/A' when absent).  A missing document or an empty list gives no rows."""
    if not path_exists(spark, path):
        return _empty_rows(spark)
    doc = spark.read.schema(SNAPSHOT_SCHEMA).option("multiLine", True).json(path)
    return doc.select(
        F.coalesce(F.col("last_updated"), F.lit(MISSING)).alias("last_updated"), F.posexplode("stocks").alias("pos", "s")
    ).select(*[F.col(f"s.{n}").alias(n) for n in CANDIDATE_COLUMNS], F.col("pos").cast("long").alias("pos"), "last_updated")


def snapshot_time(spark: SparkSession, path: str) -> str:
    """The document's last_updated, 'N/A' when missing."""
    if not path_exists(spark, path):
        return MISSING
    doc = spark.read.schema(SNAPSHOT_SCHEMA).option("multiLine", True).json(path)
    row = doc.select("last_updated").first()
    return MISSING if row is None or row[0] is None else row[0]
