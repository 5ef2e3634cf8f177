"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms.  Each term has a weight of its own and a short vector, and
the product of two terms' vectors is the weight of the pair.  So the model also learns what
terms mean together, such as an insult beside the mention of a group, which weights that
only add up would miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisift.llm.store import materialize

SLOTS = 1 << 20
STEMS = (5, 7)
# Labelled texts that the model learns from, at most.
TRAINING_TEXTS = 20_000
TOXIC_FROM = 0.3
# Bytes of a term as themselves in lower case, all others as spaces.  Terms are runs of
# ASCII letters and digits and of anything beyond ASCII.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def term_slots(text: str | None) -> np.ndarray:
    """Hashed terms of a text, each once.  The first bytes of a long word count as terms too,
    so that what is known of a word carries over to its inflected forms."""
    terms = set((text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split())
    terms |= {t[:n] + b"-" for n in STEMS for t in terms if len(t) > n}
    return np.unique(np.fromiter((crc32(t) % SLOTS for t in terms), np.int32, len(terms)))


class FactorizationMachine(NamedTuple):
    """Weights of the known slots; other terms count for nothing."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, terms: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.slots, terms)
        at[at == self.slots.size] = 0
        return at[self.slots[at] == terms] if self.slots.size else at[:0]

    def score(self, text: str | None) -> float:
        at = self.known(term_slots(text))
        v = self.vectors[at].astype(np.float64)
        pairs = 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum(dtype=np.float64) + pairs, -30, 30))))


def fit(texts: list[np.ndarray], labels: np.ndarray, slots: np.ndarray, factors: int = 4, steps: int = 4000,
        rate: float = 0.1, decay: float = 1e-4, batch: int = 128, seed: int = 42) -> FactorizationMachine:
    """Learn the sorted ``slots`` from hashed texts and 0/1 labels, by AdaGrad on the logistic
    loss.  Half of each step's texts are toxic, as a toxic text that is missed costs more
    than the rare false alarm."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if labels.size else 0.5, 1e-3, 1 - 1e-3)
    model = FactorizationMachine(slots, 0.0, np.zeros(slots.size), rng.normal(0, 0.01, (slots.size, factors)))
    rows = [model.known(t) for t in texts]
    w, v, bias = model.weights, model.vectors, float(np.log(share / (1 - share)))
    seen_w, seen_v, seen_bias = np.full(w.shape, 1e-6), np.full(v.shape, 1e-6), 1e-6
    classes = [np.flatnonzero(labels > 0), np.flatnonzero(labels <= 0)]
    for _ in range(steps if slots.size else 0):
        some = np.concatenate([rng.choice(c, batch // 2) for c in classes if c.size])
        at = np.concatenate([rows[i] for i in some])
        row = np.repeat(np.arange(some.size), [rows[i].size for i in some])
        sums = np.stack([np.bincount(row, v[at, f], some.size) for f in range(factors)], 1)
        squares = np.bincount(row, (v[at] ** 2).sum(1), some.size)
        logit = bias + np.bincount(row, w[at], some.size) + 0.5 * ((sums**2).sum(1) - squares)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[some]) / some.size
        used, back = np.unique(at, return_inverse=True)
        step_w = np.bincount(back, error[row], used.size) + decay * w[used]
        to_v = error[row, None] * (sums[row] - v[at])
        step_v = np.stack([np.bincount(back, to_v[:, f], used.size) for f in range(factors)], 1) + decay * v[used]
        seen_w[used] += step_w**2
        seen_v[used] += step_v**2
        seen_bias += error.sum() ** 2
        w[used] -= rate * step_w / np.sqrt(seen_w[used])
        v[used] -= rate / 10 * step_v / np.sqrt(seen_v[used])
        bias -= rate / 10 * error.sum() / np.sqrt(seen_bias)
    return FactorizationMachine(slots, bias, w.astype(np.float32), v.astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the ids that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _ratio(toxic: np.ndarray, n: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Likelihood ratio of ``toxic`` among ``n`` texts against the ``usual`` share; 0 unless higher."""
    rate = toxic / np.maximum(n, 1)
    clean = n - toxic
    found = 2 * (toxic * np.log(np.maximum(rate, 1e-9) / usual) + clean * np.log(np.maximum(1 - rate, 1e-9) / (1 - usual)))
    return np.where(rate > usual, found, 0.0)


def _bitmaps(texts: list[np.ndarray], terms: int) -> np.ndarray:
    """For each term a row of bits, one for each text, set where the text has the term."""
    bits = np.zeros((terms, -(-len(texts) // 64) * 8), np.uint8)
    for i, at in enumerate(texts):
        bits[at, i >> 3] |= np.uint8(1 << (i & 7))
    return bits.view(np.uint64)


def telling_pairs(texts: DataFrame, counts: DataFrame, share: float, least_texts: int = 5) -> set[int]:
    """Slots of the terms that tell toxic texts together with another term.

    A pair must be toxic more often than either of its terms, by more than chance gives the
    best of as many pairs.  That takes a number of toxic texts with both terms, so toxic texts
    are counted first, and others only for the pairs left.  The texts of a term are a row of
    bits, so the memory needed is an eighth of a byte for each term in that many toxic texts
    and each of the training texts, whose number is bounded.  Tasks share out the terms.
    """
    spark = texts.sparkSession
    common = counts.where(F.col("toxic") >= least_texts).toPandas().sort_values("slot")
    chance = 2 * np.log(max(2, len(common) * (len(common) - 1) / 2))
    usual = np.clip(np.maximum(common["toxic"] / common["n"], share).to_numpy(np.float64), 1e-3, 1 - 1e-3)
    # Toxic texts that a pair with the term must have, if no other text has it.
    needed = chance / 2 / -np.log(usual)
    able = common["toxic"].to_numpy() >= needed
    slots, usual, needed = common["slot"].to_numpy(np.int32)[able], usual[able], needed[able]
    if slots.size < 2:
        return set()

    @F.pandas_udf("array<int>")
    def places(some: pd.Series) -> pd.Series:
        return some.map(lambda t: np.flatnonzero(np.isin(slots, t, assume_unique=True)).astype(np.int32))

    placed = texts.select(places("terms").alias("terms"), "label").toPandas()
    toxic = (placed["label"] > 0).to_numpy()
    shared = spark.sparkContext.broadcast(tuple(_bitmaps(list(placed["terms"][kind]), slots.size) for kind in (toxic, ~toxic)))

    def told(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bad, others = shared.value
        for batch in batches:
            found: set[int] = set()
            for a in batch["id"]:
                n = np.bitwise_count(bad[a + 1 :] & bad[a]).sum(1, np.int64)
                b = np.flatnonzero(n >= np.maximum(needed[a + 1 :], needed[a]))
                n, b = n[b], b + a + 1
                clean = np.bitwise_count(others[b] & others[a]).sum(1, np.int64)
                b = b[_ratio(n, n + clean, np.maximum(usual[b], usual[a])) >= chance]
                found.update(b.tolist(), [a] if b.size else [])
            yield pd.DataFrame({"slot": slots[sorted(found)]})

    # Early terms meet more others, so terms are dealt out in turn.
    terms = spark.range(slots.size).repartition(spark.sparkContext.defaultParallelism * 4)
    return {r.slot for r in terms.mapInPandas(told, "slot int").distinct().collect()}


def telling_terms(texts: DataFrame, least_texts: int = 5) -> np.ndarray:
    """Sorted slots of the terms that tell toxic texts from others, alone or in a pair.

    ``texts`` has ``terms`` and ``label``.  A term must occur in ``least_texts`` texts, and
    its likelihood ratio must be higher than chance gives the best of as many terms.
    Thousands of terms that tell nothing would drown the few that do.
    """
    share = min(max(texts.agg(F.avg("label")).first()[0] or 0.5, 1e-3), 1 - 1e-3)
    counts = materialize(texts.select(F.explode("terms").alias("slot"), "label").groupBy("slot").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")), "term_counts")
    part = lambda k, usual: F.when(k > 0, k * F.ln(k / F.col("n") / usual)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), share) + part(F.col("n") - F.col("toxic"), 1 - share))
    chance = 2 * np.log(max(1, counts.count()))
    told = counts.where((F.col("n") >= least_texts) & (ratio >= float(chance)))
    alone = {r.slot for r in told.select("slot").collect()}
    return np.array(sorted(alone | telling_pairs(texts, counts, share, least_texts)), np.int32)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Fit a model on at most ``most`` labelled texts, chosen by a hash of their id, leaving
    out held-out ids and null labels.  Of an id with several labels, the highest counts.
    Only the terms that tell something leave the cluster."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = known.where(~held_out(F.col("id")) & F.col("id").isNotNull() & F.col("label").isNotNull()).groupBy("id").agg(
        F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most)

    @F.pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(term_slots, na_action=None)

    # ``chosen`` has at most ``most`` narrow rows, so it may be broadcast.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    texts = materialize(rows.select("id", terms("text").alias("terms"), "label"), "labelled_terms")
    slots = telling_terms(texts)

    @F.pandas_udf("array<int>")
    def telling(some: pd.Series) -> pd.Series:
        return some.map(lambda t: np.intersect1d(t, slots))

    found = texts.select("id", telling("terms").alias("terms"), "label").toPandas().sort_values("id", kind="stable")
    return fit([np.asarray(t, np.int32) for t in found["terms"]], found["label"].to_numpy(np.float64), slots)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs``: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and
    ``predicted``, 1 from a score of 0.3.  Null counts as an empty text, which gets the
    score of a text without known terms.  Only the text enters the score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    scored = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"),
                         score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
