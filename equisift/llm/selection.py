"""Telling rows of documents apart, and keeping one row of each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisift.llm.store import materialize

# What identifies a document: hashes of its id and its text, never null.
KEY = ["id_hash", "text_hash"]


def document_key(doc_id: Column, text: Column) -> list[Column]:
    return [F.xxhash64(doc_id).alias("id_hash"), F.xxhash64(text).alias("text_hash")]


def keep_best(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that come first in their group, with all their columns.

    ``rows`` has the document key, ``group``, and ``order``, which sorts a group, for every
    row of ``docs``.  Rows that repeat both id and text are one document, of which one row
    is kept.
    """
    # Written, so that Spark can split the join where one group holds much of the table.
    first = materialize(rows.groupBy("group").agg(F.min(F.struct("order", *KEY)).alias("first")), "first_of_group")
    same = rows.groupBy("group", *KEY).agg(F.count("*").alias("n"))
    judged = same.join(first, "group").withColumn("kept", F.struct(*KEY) == F.struct(*[F.col("first")[k] for k in KEY]))
    odd = materialize(judged.where("n > 1 or not kept").select(*KEY, "kept"), "choices")

    # Texts move once: both joins read the same shuffle, however few rows are dropped.
    whole = docs.select(F.struct(*docs.columns).alias("row"), *document_key(docs[id_col], docs[text_col]))
    single = whole.join(odd.hint("merge"), KEY, "left_anti")
    repeated = whole.join(odd.where("kept").hint("merge"), KEY, "left_semi").dropDuplicates(KEY)
    return single.unionByName(repeated).select("row.*")
