"""Removing words that earlier documents already say, by exact windows of a few words.

A *window* is a set number of consecutive words.  Counting all windows of a corpus one by one
would move every word thirteen times.  Instead, each window is assigned its *minimiser*, the
sequence of :data:`GRAM` words in it with the smallest hash.  Equal windows have the same one, and
neighbouring windows mostly share theirs, so they travel together: as one packed string, to
the minimiser's bucket.  There the windows of all strings are sorted, exactly and word by
word, which tells the first document of each.

Minimisers that occur in a single document have nothing to meet, so their windows stay where
they are.  Equal strings are one row before they travel, with the smallest of their
documents.  What a minimiser with very many places has is dealt out by window instead, so no
bucket grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from equisift.llm.selection import KEY, document_key
from equisift.llm.store import materialize, temporary

WINDOW, GRAM = 13, 4
# Windows in one packed string at most; only texts that repeat a few words have that many.
LONGEST = 64
# Places from which a minimiser's windows are dealt out one by one.
CROWD = 10_000
# Odd multipliers of the 64-bit hash that orders sequences of words.
MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)


def split_words(text: str | None) -> list[bytes]:
    # bytes.split() splits at ASCII white space only.
    return (text or "").encode("utf-8", "surrogatepass").split()


def super_kmers(words: list[bytes], window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: its hash, the first window, and their number."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        grams = (grams ^ hashes[i : i + grams.size]) * np.uint64(MIX[0])
        grams ^= grams >> np.uint64(29)
    grams *= np.uint64(MIX[1])
    least, reach, size = grams, 1, window - gram + 1
    while reach < size:
        step = min(reach, size - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    lengths = np.diff(np.r_[starts, least.size])
    if lengths.max() > LONGEST:
        starts = np.concatenate([np.arange(s, s + n, LONGEST) for s, n in zip(starts, lengths)])
        lengths = np.diff(np.r_[starts, least.size])
    return least[starts].view(np.int64), starts.astype(np.int32), lengths.astype(np.int32)


def _found(window: int, gram: int):
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("minimiser", "at", "n"), r)) for r in zip(*(a.tolist() for a in super_kmers(split_words(t), window, gram)))]
                             for t in texts], dtype=object)
    return F.pandas_udf(found, "array<struct<minimiser:long,at:int,n:int>>")


def _packed(window: int):
    """Cuts the named super-k-mers out of a text, or their single windows in a crowd."""
    def packed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, pieces in batches:
            cut = []
            for text, some in zip(texts, pieces):
                words = split_words(text)
                cut.append([{"minimiser": p["minimiser"], "crowd": p["crowd"], "at": at, "packed": b" ".join(words[at : at + n + window - 1])}
                            for p in some for at, n in (((p["at"] + i, 1) for i in range(p["n"])) if p["crowd"] else ((p["at"], p["n"]),))])
            yield pd.Series(cut, dtype=object)
    return F.pandas_udf(packed, "array<struct<minimiser:long,crowd:boolean,at:int,packed:binary>>")


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def equal_windows(strings: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Number the windows of all strings so that equal ones have equal numbers; also tells
    which string each window is in.

    Sorting pairs of neighbouring numbers doubles the words that a number stands for, so
    windows are compared exactly.
    """
    words = b" ".join(strings).split()
    kinds: dict[bytes, int] = {}
    same = np.fromiter((kinds.setdefault(w, len(kinds)) for w in words), np.int64, len(words))
    reach, most = 1, np.int64(len(words) + 1)
    while reach < window:
        step = min(reach, window - reach)
        same, reach = _numbered(same[:-step] * most + same[step:]), reach + step
    lengths = np.fromiter((s.count(b" ") + 1 for s in strings), np.int64, len(strings))
    owner = np.repeat(np.arange(len(strings)), lengths)
    ends = np.cumsum(lengths)
    whole = np.arange(same.size) + window <= ends[owner[: same.size]]
    return same[whole], owner[: same.size][whole]


def _sorted_buckets(window: int, schema: pa.Schema):
    """For strings sorted by minimiser: the first document of every window, for strings in
    which a later document has one."""
    def judged(rows: pa.Table) -> pa.RecordBatch:
        number, owner = equal_windows(rows["packed"].to_pylist(), window)
        ids = pa.chunked_array([*rows["first"].chunks, *rows["last"].chunks]).combine_chunks()
        order = pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="min").to_numpy().astype(np.int64)
        first, last = order[: len(rows)], order[len(rows) :]
        least = np.full(number.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, number, first[owner])
        repeats = np.zeros(len(rows), bool)
        np.logical_or.at(repeats, owner, least[number] < last[owner])
        # Where each rank stands among the ids.
        stands = np.zeros(order.max() + 1, np.int64)
        stands[order] = np.arange(order.size)
        kept = repeats[owner]
        sizes = np.bincount(owner[kept], minlength=len(rows))[repeats]
        firsts = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), ids.take(pa.array(stands[least[number[kept]]])))
        some = rows.filter(pa.array(repeats)).combine_chunks()
        return pa.RecordBatch.from_arrays([some["minimiser"].combine_chunks(), some["content"].combine_chunks(), firsts.cast(schema.field("firsts").type)], schema=schema)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            minimisers = batch["minimiser"].to_numpy()
            # The last minimiser may go on in the next batch.
            cut = int(np.searchsorted(minimisers, minimisers[-1]))
            if cut or (held and held[-1]["minimiser"][-1].as_py() != minimisers[0]):
                yield judged(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield judged(pa.Table.from_batches(held))

    return buckets


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Windows that also start in a document with a smaller id: one row per document that has
    any, as its key and ``starts``, in words from 0.  A null id is larger than any other."""
    gram = min(GRAM, window)
    rows = docs.select(F.col(id_col).alias("id"), *document_key(F.col(id_col), F.col(text_col)), F.col(text_col).alias("text"))
    # The largest id, null if there is a null one.
    last = F.when(F.count("*") == F.count("id"), F.max("id"))
    found = rows.select("id", *KEY, F.explode(_found(window, gram)("text")).alias("piece")).select("id", *KEY, "piece.*")
    with temporary(found, "super_kmers") as pieces:
        met = pieces.groupBy("minimiser").agg(F.min("id").alias("first"), last.alias("last"), F.count("*").alias("places")).where(
            "first < last or (first is not null and last is null)").select("minimiser", (F.col("places") > CROWD).alias("crowd"))
        # Repeated rows have the same pieces.
        chosen = materialize(pieces.join(met, "minimiser").groupBy(*KEY).agg(
            F.collect_set(F.struct("minimiser", "at", "n", "crowd")).alias("pieces")), "shared_super_kmers")

    cut = rows.join(chosen.hint("merge"), KEY).select("id", *KEY, F.explode(_packed(window)("text", "pieces")).alias("p")).select(
        # A window dealt out alone meets its like under a hash of its own.
        "id", *KEY, F.when(F.col("p.crowd"), F.xxhash64(F.lit("alone"), "p.packed")).otherwise(F.col("p.minimiser")).alias("minimiser"),
        F.xxhash64("p.packed").alias("content"), "p.at", "p.packed")
    with temporary(cut, "packed_windows") as packed:
        strings = packed.groupBy("minimiser", "content", "packed").agg(F.min("id").alias("first"), last.alias("last"))
        schema = strings.select("minimiser", "content", F.array("first").alias("firsts")).schema
        firsts = materialize(strings.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(
            _sorted_buckets(window, to_arrow_schema(schema)), schema), "first_windows")
        earlier = lambda first: first.isNotNull() & (F.col("id").isNull() | (first < F.col("id")))
        starts = F.filter(F.transform("firsts", lambda first, k: F.when(earlier(first), F.col("at") + k)), lambda at: at.isNotNull())
        met = packed.join(firsts, ["minimiser", "content"]).select(*KEY, starts.alias("starts")).where("size(starts) > 0")
        return materialize(met.groupBy(*KEY).agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")), "repeated_windows")


def _kept(window: int):
    def kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in batches:
            found = []
            for text, some in zip(texts, starts):
                words = split_words(text)
                change = np.zeros(len(words) + 1, np.int64)
                if some is not None:
                    change[some] += 1
                    change[np.asarray(some) + window] -= 1
                left = words if some is None else [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                found.append((b" ".join(left).decode("utf-8", "replace"), len(words), len(words) - len(left)))
            yield pd.DataFrame(found, columns=["text", "n_words", "n_removed"])
    return F.pandas_udf(kept, "text string, n_words long, n_removed long")


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the words in windows that also start in a document with a smaller id.

    Windows are judged on the texts as they came, not on what is left of them.  Every row and
    column stays; a text becomes its words that are left, joined by one space, and may end up
    empty.  Last columns ``n_words`` and ``n_removed`` (in place of any of those names) count
    its words, and those removed.  Null texts stay null.  A null id is larger than any other.
    Rows with the same id never remove each other's words.
    """
    found = repeated_windows(docs, id_col, text_col, window)
    whole = docs.select(F.struct(*docs.columns).alias("row"), *document_key(docs[id_col], docs[text_col]))
    judged = whole.join(found.hint("merge"), KEY, "left").select("row", _kept(window)(F.col("row")[text_col], "starts").alias("kept"))
    return judged.select(
        *(F.when(F.col("row")[c].isNotNull(), F.col("kept.text")).alias(c) if c == text_col else F.col("row")[c].alias(c)
          for c in docs.columns if c not in ("n_words", "n_removed")), "kept.n_words", "kept.n_removed")
