"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacity: the longest pieces go first, each into the open sequence
that it fills best.  Where none has room, a sequence is opened at the length with the least
cost for each word it will hold, given the waiting pieces that other sequences don't count on.  At the end every sequence shrinks
to the shortest permitted length that holds its contents.

Every task packs the documents it reads, so nothing is shuffled, and a task that is run
again gives the same sequences.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisift.llm.words import count_words

LENGTHS = (512, 1024, 2048, 4096)
# Pieces packed together; bounds a task's memory.
PIECES_AT_ONCE = 200_000
SCHEMA = "doc_id {id}, start long, n_words long, sequence_id long, offset int, sequence_length int"


def training_cost(length: int) -> float:
    """Relative cost of a sequence: linear in its words, plus attention between them."""
    return length * (1 + length / 16384)


def pack(sizes: np.ndarray, lengths=LENGTHS, cost=training_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces no longer than the longest length: for each its sequence, its offset
    there, and that sequence's length."""
    sequence, offset = np.zeros(sizes.size, np.int64), np.zeros(sizes.size, np.int64)
    used, by_room, rooms = [], defaultdict(list), 0
    permitted = sorted(lengths)
    # Waiting pieces of each size that no open sequence counts on, and those that one does.  Bit s of
    # ``waiting`` is set while there are any of size s of the first kind.
    count = np.bincount(sizes, minlength=permitted[-1] + 1).tolist()
    promised = [0] * len(count)
    waiting = sum(1 << s for s, n in enumerate(count) if n and s)

    def opened(length: int, size: int) -> tuple[float, int, list[tuple[int, int]]]:
        """What a word costs in a new sequence with the piece and the largest waiting ones that
        still fit, cut down to the shortest length that holds them; and how many of which size."""
        room, largest, taken = length - size, length, []
        while fitting := waiting & ((1 << min(room + 1, largest)) - 1):
            largest = fitting.bit_length() - 1
            taken.append((largest, min(count[largest], room // largest)))
            room -= largest * taken[-1][1]
        held = length - room
        return cost(permitted[bisect_left(permitted, held)]) / max(held, 1), length, taken

    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if promised[size]:
            promised[size] -= 1
        else:
            count[size] -= 1
            if size and not count[size]:
                waiting ^= 1 << size
        # Bit r of ``rooms`` is set while a sequence has room for exactly r more words.
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            _, room, taken = min(opened(n, size) for n in permitted if n >= size)
            for s, n in taken:
                count[s] -= n
                promised[s] += n
                if not count[s]:
                    waiting ^= 1 << s
            at = len(used)
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += size
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return sequence, offset, np.array(permitted)[np.searchsorted(permitted, used)][sequence] if used else offset


def pack_documents(docs: DataFrame, lengths=LENGTHS, cost=training_cost, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every row of ``docs`` into sequences of the permitted ``lengths``.

    A document takes its words plus one place for its end mark, so empty and null texts
    take one.  One longer than the longest length is cut into pieces.  Returns one row per
    piece: ``doc_id``, ``start`` and ``n_words`` (the places of the document it covers),
    ``sequence_id``, ``offset`` in the sequence and ``sequence_length``.  Repeated rows are
    packed each; other columns are not read.
    """
    longest = max(lengths)

    def place(ids, sizes, first):
        cuts = -(-sizes // longest)
        row = np.repeat(np.arange(sizes.size), cuts)
        start = (np.arange(row.size) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * longest
        part = np.minimum(sizes[row] - start, longest)
        sequence, offset, length = pack(part, lengths, cost)
        return sequence.max(initial=-1) + 1, pa.RecordBatch.from_arrays(
            [ids.take(pa.array(row)), *map(pa.array, (start, part, first + sequence, offset.astype("i4"), length.astype("i4")))],
            ["doc_id", "start", "n_words", "sequence_id", "offset", "sequence_length"])

    def packed(batches):
        first, held, pieces = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            held.append(batch)
            pieces += int((-(-batch.column(1).to_numpy() // longest)).sum())
            if pieces >= PIECES_AT_ONCE:
                n, out = place(*_joined(held), first)
                yield out
                first, held, pieces = first + n, [], 0
        if held:
            yield place(*_joined(held), first)[1]

    sized = docs.select(F.col(id_col).alias("doc_id"), (count_words(F.col(text_col)) + 1).alias("size"))
    return sized.mapInArrow(packed, SCHEMA.format(id=dict(sized.dtypes)["doc_id"]))


def _joined(batches: list) -> tuple:
    table = pa.Table.from_batches(batches).combine_chunks()
    return table.column(0).combine_chunks(), table.column(1).to_numpy()
