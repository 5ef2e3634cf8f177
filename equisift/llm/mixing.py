"""Mixing sources to target weights.

Words are added up per source, which gives each source a repetition rate, its target over
its size.  A document is emitted floor(rate) times, and once more with a probability equal
to the fraction left, drawn from a hash of its id, so reruns agree.

With few or very uneven documents a single draw can miss the target by several percent.
Each source therefore tries a number of seeds and takes the one that lands nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisift.llm.store import materialize
from equisift.llm.words import count_words

WEIGHTS, SEEDS = (5, 2, 1), 16


def _targets(sources: DataFrame, weights, share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size).

    Targets are proportional to the weights but stop at ``most`` times the source's size,
    and what is cut off goes to the others by weight.  That is min(most * size, level *
    weight) for one level.  With the sources sorted by the level at which they stop, the
    level if all before a source have stopped is largest where it is right.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    every = Window.partitionBy()
    stopping = Window.orderBy("stop", F.col("source").asc_nulls_last())
    before = stopping.rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (share * F.sum("source_size").over(every) - sum_before(most * F.col("source_size"))) / (
        F.sum("weight").over(every) - sum_before(F.col("weight")))
    return (
        sources.withColumn("weight", weight)
        .withColumn("stop", most * F.col("source_size") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size",
                F.least(most * F.col("source_size"), F.col("level") * F.col("weight")).alias("target"))
    )


def _drawn(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the id and the seed alone."""
    return F.pmod(F.xxhash64(doc_id, seed), F.lit(2**40)) / F.lit(float(2**40))


def _copies(doc_id: Column) -> Column:
    return (F.col("whole") + (_drawn(doc_id, F.col("seed")) < F.col("fraction")).cast("int")).cast("int")


def _rates(sizes: DataFrame, weights, share: float, most: float) -> DataFrame:
    """One row per source: size, target, the whole and the fractional part of its rate, and
    the seed of its draw.  The table is written, so Spark knows how small it is."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = materialize(_targets(per_source, weights, share, most).withColumn("whole", F.floor(rate)).withColumn(
        "fraction", rate - F.floor(rate)), "rates")
    chance = sizes.select(F.col("source").alias("from"), "doc_id", "size").join(
        rates, F.col("source").eqNullSafe(F.col("from")))
    sums = [F.sum(F.when(_drawn(F.col("doc_id"), F.lit(s)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"s{s}")
            for s in range(SEEDS)]
    drawn = chance.groupBy("source").agg(F.first(F.col("fraction") * F.col("source_size")).alias("aim"), *sums)
    off = F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("aim")).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)])
    seeds = drawn.select(F.col("source").alias("from"), F.array_min(off)["seed"].alias("seed"))
    return materialize(rates.join(seeds, F.col("source").eqNullSafe(F.col("from"))).drop("from"), "draws")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                   count_words(F.col(text_col)).alias("size")), "sizes")


def mixing_plan(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all words; no source exceeds ``most`` times its size.  Returns one row per row of
    ``docs``: ``doc_id``, ``size`` (words; 0 for null), ``source_size`` and ``target`` of
    its source, ``copies`` and ``taken``, the words taken.  A source without words has
    target 0.  Rows that repeat an id are drawn alike.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    rates = _rates(sizes, weights, share, most).withColumnRenamed("source", "from")
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("from"))).select(
        "doc_id", "size", "source_size", "target", _copies(F.col("doc_id")).alias("copies"),
        (F.col("size") * _copies(F.col("doc_id"))).alias("taken"))


def mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mixing_plan` takes it."""
    rates = _rates(_sizes(docs, id_col, text_col, source_col), weights, share, most)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    copies = _copies(F.col("row")[id_col])
    return (
        rows.join(rates, F.col("row")[source_col].eqNullSafe(F.col("source")))
        .select("row", copies.alias("copies")).where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
