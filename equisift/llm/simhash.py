"""Near-duplicate documents by SimHash, found through a covering code.

A document's fingerprint has 64 bits; a bit is set when more than half of its shingle
hashes have it set.  Documents whose fingerprints differ in few bits are linked.

Pairs are found around *anchors*.  The code is two blocks of the perfect binary Golay code
(23 bits, 12 of them free, every word within 3 bits of exactly one codeword), which gives 2**24
anchors.  The last 18 bits stay open in a small corpus; a larger one has as many of them tell
anchors apart, as they are, as keeps at least one anchor to a fingerprint, so that the work at an
anchor does not grow with the corpus.  If two fingerprints differ in ``t`` bits,
some point between them is at most ``ceil(t / 2)`` from each, and the anchor covering that
point lies within the covering radius plus ``ceil(t / 2)`` of both.  Each different
fingerprint is therefore copied to every anchor that near (for ``t = 3`` about 61 of them, and
under 400 with all bits in use) and compared with the others there.  No pair within ``t`` bits is missed.

Documents that share a fingerprint are one node.  At an anchor, a crowd of near copies is
linked as a tree, not as all its pairs, which gives the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisift.llm.components import connected_components
from equisift.llm.selection import document_key, keep_best
from equisift.llm.store import materialize

SEED = 42
# Generator polynomial of the Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
BLOCK_BITS, CHECK_BITS, RADIUS = 23, 11, 3
# Bits of an anchor in the two codewords, and bits of a fingerprint beyond the two blocks.
CODE_BITS, REST_BITS = 2 * (BLOCK_BITS - CHECK_BITS), 64 - 2 * BLOCK_BITS
# Shingle hashes whose bits are counted at once, and the size from which an anchor's
# fingerprints are linked as a tree.
HASHES_AT_ONCE, CROWD = 1 << 16, 32


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text, as a signed 64-bit number; 0 when it has no words."""
    # bytes.lower() and bytes.split() touch ASCII letters and ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else iter([words])
    hashes = (xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams)
    ones, n = np.zeros(64, np.int64), 0
    while (block := np.fromiter((h for _, h in zip(range(HASHES_AT_ONCE), hashes)), "<u8")).size:
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        n += block.size
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text, shingle: int = 3):
    """Column of :func:`simhash` fingerprints."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def _check_bits(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator: 0 for codewords."""
    words = words.copy()
    for i in range(BLOCK_BITS - 1, CHECK_BITS - 1, -1):
        words ^= np.where((words >> i) & 1, GOLAY << (i - CHECK_BITS), 0)
    return words


def _errors(extra: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns of up to RADIUS + extra bits grouped by their check bits: the patterns,
    the bits by which each exceeds RADIUS, and where each group starts."""
    found = [(sum(1 << i for i in c), max(0, n - RADIUS))
             for n in range(RADIUS + extra + 1) for c in combinations(range(BLOCK_BITS), n)]
    patterns, over = np.array(found, np.int64).T
    checks = _check_bits(patterns)
    order = np.argsort(checks, kind="stable")
    return patterns[order], over[order], np.searchsorted(checks[order], np.arange(2**CHECK_BITS + 1))


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index repeated ``sizes`` times, and the count of each repeat from 0."""
    row = np.repeat(np.arange(sizes.size), sizes)
    return row, np.arange(row.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _near_codewords(block: np.ndarray, errors: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each 23-bit block, its codewords that ``errors`` reaches: index of the block,
    the codeword's 12 free bits, and the bits beyond RADIUS."""
    patterns, over, start = errors
    checks = _check_bits(block)
    row, at = _spread(start[checks + 1] - start[checks])
    at += start[checks][row]
    return row, (block[row] ^ patterns[at]) >> CHECK_BITS, over[at]


def more_anchor_bits(fingerprints: int) -> int:
    """Bits beyond the codewords that give every fingerprint an anchor of its own on average."""
    return min(REST_BITS, max(0, fingerprints.bit_length() - CODE_BITS))


def anchors(points: np.ndarray, extra: int, errors: tuple | None = None, more_bits: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within the covering radius plus ``extra`` bits of each fingerprint, as
    (index of the fingerprint, anchor).  ``more_bits`` bits beyond the two blocks are part of
    the anchor."""
    errors = errors or _errors(extra)
    points, mask = points.view(np.uint64), np.uint64(2**BLOCK_BITS - 1)
    row, first, spent = _near_codewords((points & mask).astype(np.int64), errors)
    second_block = ((points >> np.uint64(BLOCK_BITS)) & mask).astype(np.int64)
    then, second, more = _near_codewords(second_block[row], errors)
    left = extra - spent[then] - more
    keep = left >= 0
    row, anchor, left = row[then[keep]], (first[then[keep]] << 12) | second[keep], left[keep]
    # These bits have no code: an anchor differs there in what is left of ``extra``.
    flips = [[sum(1 << i for i in c) for c in combinations(range(more_bits), n)] for n in range(extra + 1)]
    near, flip = _spread(np.cumsum([len(f) for f in flips])[left])
    rest = (points >> np.uint64(2 * BLOCK_BITS)).astype(np.int64) & (2**more_bits - 1)
    row = row[near]
    return row, (anchor[near] << more_bits) | (rest[row] ^ np.array(sum(flips, []), np.int64)[flip])


def _tree(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join a crowd of fingerprints exactly as all its close pairs would."""
    while points.size:
        reached, points = [points[0]], points[1:]
        while reached and points.size:
            here = reached.pop()
            near = np.bitwise_count(points ^ here) <= max_bits
            if near.any():
                yield np.full(near.sum(), here), points[near]
                reached.extend(points[near])
                points = points[~near]


def close_pairs(anchor: np.ndarray, points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at the same anchor; ``anchor`` is sorted."""
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, anchor.size])
    found = []
    for s, n in zip(starts[sizes > CROWD], sizes[sizes > CROWD]):
        found.extend(_tree(points[s : s + n], max_bits))
    ends = np.repeat(np.where(sizes > CROWD, 0, starts + sizes), sizes)
    left, step = np.arange(anchor.size), 1
    while (left := left[left + step < ends[left]]).size:
        a, b = points[left], points[left + step]
        near = np.bitwise_count(a ^ b) <= max_bits
        found.append((a[near], b[near]))
        step += 1
    return tuple(np.concatenate(x) if x else points[:0] for x in ([f[0] for f in found], [f[1] for f in found]))


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between different values of the long column ``fp`` that differ in
    at most ``max_bits`` bits.  Each connected group is linked; not every pair is listed."""
    extra = -(-max_bits // 2)
    more_bits = more_anchor_bits(prints.agg(F.approx_count_distinct("fp")).first()[0])

    def replicate(batches):
        errors = _errors(extra)
        for batch in batches:
            points = batch.column(0).to_numpy()
            for at in range(0, points.size, 1024):
                row, anchor = anchors(points[at : at + 1024], extra, errors, more_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(points[at : at + 1024][row])], ["anchor", "fp"])

    def compare(batches):
        anchor, points = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                anchor = np.r_[anchor, batch.column(0).to_numpy()]
                points = np.r_[points, batch.column(1).to_numpy().view(np.uint64)]
            # The last anchor may go on in the next batch.
            whole = anchor.size if batch is None else np.searchsorted(anchor, anchor[-1]) if anchor.size else 0
            if whole:
                a, b = close_pairs(anchor[:whole], points[:whole], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                anchor, points = anchor[whole:], points[whole:]

    placed = prints.select("fp").where("fp is not null").distinct().mapInArrow(replicate, "anchor long, fp long")
    met = placed.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare, "a long, b long").distinct()


def _with_end(batches):
    yield from batches
    yield None


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links.  Null and empty texts have
    fingerprint zero and are linked like any other.  Rows with a null id take part; a group
    of nothing else has a null ``component_id``.  Other columns are not read.
    """
    return _grouped(docs, shingle, max_bits, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each group that :func:`simhash_groups` finds, with all
    its columns.  Null ids come last."""
    grouped = _grouped(docs, shingle, max_bits, id_col, text_col)
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    return keep_best(docs, grouped.withColumnRenamed("root", "group").withColumn("order", order), id_col, text_col)


def _grouped(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    doc_id, text = F.col(id_col), F.col(text_col)
    prints = materialize(docs.select(doc_id.alias("doc_id"), *document_key(doc_id, text), fingerprint(text, shingle).alias("fp")),
                         "fingerprints")
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    links = materialize(close_fingerprints(prints, max_bits), "links")
    roots = connected_components(links).toDF("fp", "root")
    rooted = least.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("fp", "root", "component_id"), "fp")
