"""Exact duplicates by sorting documents on their content.

Splitters taken from a sample cut the order of normalised texts into ranges, each range is
sorted, and equal texts then lie side by side, where whole texts are compared.  The order
ends in a hash of the id, so a text that makes up much of the table spreads over several
ranges.  Only the texts at a splitter can be spread, at most one for each splitter, and
what the ranges found about those is added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisift.llm.expressions import let
from equisift.llm.selection import KEY, document_key, keep_best
from equisift.llm.store import materialize

# The characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
# How many ranges to sort, and how many keys to sample for them.  They decide how even the
# ranges are, never what is found.
RANGES_PER_PARTITION, SAMPLED_PER_RANGE, SAMPLED_AT_MOST = 4, 30, 1_000_000


def normalised(text: Column) -> Column:
    """The text without white space; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _content_key(content: Column) -> Column:
    return F.concat(F.substring(content, 1, 24), F.hex(F.xxhash64(content)))


def _splitters(rows: DataFrame, key: Column, ranges: int) -> list[str]:
    """Values that cut the order of ``key`` into about ``ranges`` equal parts."""
    fraction = min(1.0, min(ranges * SAMPLED_PER_RANGE, SAMPLED_AT_MOST) / max(1, rows.count()))
    sampled = rows.sample(fraction, seed=42).agg(F.sort_array(F.collect_list(key)).alias("keys"))
    every = F.greatest(F.lit(1), F.ceil(F.size("keys") / ranges)).cast("int")
    return sampled.select(F.array_distinct(F.filter("keys", lambda _, i: i % every == every - 1))).first()[0]


def _range_of(key: Column, splitters: Column, n: int) -> Column:
    """How many of the sorted splitters are at or below ``key``, by bisection."""
    steps = F.array(*[F.lit(2**i) for i in range(n.bit_length() - 1, -1, -1)])
    return let(key, lambda k: F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(splitters, at + step - 1) <= k, at + step).otherwise(at)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find texts that are equal apart from white space, and the row of each that stays.

    The row with the longest original text stays, then the one with the smallest id; among
    fully repeated rows any one, and a null id comes last.  Null counts as an empty text.
    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space.  Other columns are not read.
    """
    return _judged(docs, id_col, text_col).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    rows = _judged(docs, id_col, text_col).withColumnRenamed("text_sha256", "group")
    return keep_best(docs, rows, id_col, text_col)


def _judged(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Keys hold no white space of their own, so it can separate their parts and the keys.
    key = F.concat(_content_key(normalised(F.col("text"))), F.lit("\t"), F.hex(F.xxhash64("doc_id")))
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = _splitters(rows, key, ranges)
    splitters = F.split(F.lit("\n".join(cuts)), "\n")

    placed = rows.withColumn("range", _range_of(key, splitters, len(cuts))).repartition("range")
    order = F.struct(-F.length(F.coalesce("text", F.lit(""))), F.col("doc_id").isNull(), "doc_id")
    equal = Window.partitionBy("range", "content")
    at_splitter = lambda i: F.coalesce(
        F.substring_index(F.get(splitters, i), "\t", 1) == _content_key(F.col("content")), F.lit(False))
    found = (
        placed.withColumn("content", normalised(F.col("text")))
        .withColumn("order", order)
        .withColumn("place", F.row_number().over(equal.orderBy("order")))
        .withColumn("first", F.first("order").over(equal.orderBy("order")))
        .withColumn("n", F.count("*").over(equal))
        .withColumn("spread", at_splitter(F.col("range") - 1) | at_splitter(F.col("range")))
        .withColumn("text_sha256", F.sha2("content", 256))
        .select("*", *document_key(F.col("doc_id"), F.col("text")))
        .drop("text", "content", "range")
    )
    found = materialize(found, "content_sort")
    # At most one text for each splitter.
    joined = found.where("spread and place = 1").groupBy("text_sha256").agg(
        F.min("first").alias("all_first"), F.sum("n").alias("all_n"))
    best, size = F.coalesce("all_first", "first"), F.coalesce("all_n", "n")
    return found.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id", best["doc_id"].alias("keep_id"), size.alias("group_size"),
        ((F.col("place") == 1) & (F.col("order") == best)).alias("kept"), "text_sha256", "order", *KEY)
