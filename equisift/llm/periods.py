"""Stretches of a text that repeat themselves: the same few words over and over.

A *run* is a stretch of words with a smallest period ``q`` (words ``q`` apart are identical)
that holds at least :data:`TIMES` periods and :data:`LEAST_WORDS` words, and that cannot be
longer with that period.

Seed and extend: a run of period ``q`` agrees with itself, moved by ``q``, over so many words
that some sequence of ``k`` words in it, ``k`` being at least ``q``, occurs again exactly ``q``
words later and not before.  So it is enough to number the sequences of 16, 32, 64, ... words
and to look at each one's next occurrence; all pairs of occurrences are never listed.  Each such
seed is extended both ways along its lag.  What is already covered at a lag isn't extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, TIMES = 24, 3
# Words in the shortest seed: what a run of 24 words has in common with itself at least, moved
# by up to 8 words, and no less than a third of longer runs.
SEED = 16
RUNS = "array<struct<start:long,length:long,period:long>>"


def _numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Each value's number among the different ones, and how many there are."""
    kinds, numbers = np.unique(values, return_inverse=True)
    return numbers, kinds.size


def _agreement(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words are the same ``lag`` words later."""
    def reach(start: int, step: int) -> int:
        size = 64
        while True:
            here = words[start : start + size] if step > 0 else words[max(0, start - size + 1) : start + 1][::-1]
            there = words[start + lag : start + lag + size] if step > 0 else words[max(0, start - size + 1) + lag : start + 1 + lag][::-1]
            n = min(here.size, there.size)
            differ = np.flatnonzero(here[:n] != there[:n])
            if differ.size or n < size:
                return start + step * (int(differ[0]) if differ.size else n)
            start, size = start + step * size, 2 * size

    return (reach(at - 1, -1) + 1 if at else 0), reach(at, 1)


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs in a list of words as (start, length, period), in that order."""
    n = len(words)
    if n < LEAST_WORDS:
        return []
    number: dict = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    same, size, runs, covered = ids, 1, [], {}
    # A run's period is a third of the text at most, and above half of the seed that finds it.
    while size <= SEED or TIMES * (size // 2 + 1) <= n:
        if size >= SEED:
            order = np.argsort(same, kind="stable")
            lag = np.diff(order)
            near = (same[order[1:]] == same[order[:-1]]) & (lag <= size) & ((lag > size // 2) | (size == SEED))
            for at, q in sorted(zip(order[:-1][near].tolist(), lag[near].tolist())):
                if at < covered.get(q, 0):
                    continue
                start, end = _agreement(ids, at, q)
                covered[q] = end
                if end + q - start >= max(LEAST_WORDS, TIMES * q):
                    runs.append((start, end + q - start, q))
        if same.size <= size:
            break
        same, kinds = _numbered(same[:-size] * np.int64(same.size + len(number)) + same[size:])
        if kinds == same.size:  # No sequence occurs twice, so no longer one does.
            break
        size *= 2
    return sorted(runs)


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run contains after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        found = []
        for text in texts:
            # bytes.split() splits at ASCII white space only.
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = find_runs(words)
            found.append(([dict(zip(("start", "length", "period"), r)) for r in runs],
                          b" ".join(collapse(words, runs)).decode("utf-8", "replace")))
        yield pd.DataFrame(found, columns=["runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    Returns one row per row of ``docs``, repeated rows included: ``doc_id``, the sorted ``runs``
    (``start`` in words from 0, ``length`` and ``period``), and ``collapsed``, the words left,
    joined by one space.  Words are compared as they are.  A null or empty text has no runs
    and an empty ``collapsed``.  Other columns are not read.
    """
    judged = F.pandas_udf(_judged, f"runs {RUNS}, collapsed string")
    return docs.select(F.col(id_col).alias("doc_id"), judged(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def longest_run(runs: Column) -> Column:
    """The run that holds its period most often; of equal ones the first, then the one with the
    shortest period.  Null if there is none."""
    def better(a: Column, b: Column) -> Column:
        # Lengths and periods are numbers of words, so the products fit; b comes after a in order.
        return F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`periodic_runs` in figures: how many runs a text has, its longest run with
    ``exponent_milli``, 1000 times the number of its periods, and digests of all runs and of
    the collapsed text.  Without a run, the longest one is null."""
    found = periodic_runs(docs, id_col, text_col).withColumn("longest", longest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
