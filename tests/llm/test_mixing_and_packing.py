import random
from collections import defaultdict

import numpy as np
import pytest
from texts import no_documents, odd_documents, sentence

from equisift.llm.mixing import mix, mixing_plan
from equisift.llm.packing import LENGTHS, pack, pack_documents, training_cost


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by sharing out again and again what full sources leave over."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        unit, left = left / sum(weight[s] for s in open_), 0.0
        for s in sorted(open_, key=str):
            target[s] += unit * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def by_source(spark):
    sizes = {"B": 300, "a": 40, "b": 700, "c": 5, "é": 90, None: 250}
    rows = [(i * 10 + n, sentence(i, n % 7 + 1), s) for n, (s, k) in enumerate(sizes.items()) for i in range(k)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_come_near_their_targets(spark):
    docs = by_source(spark)
    words, taken, target = defaultdict(int), defaultdict(int), {}
    source = {(r.doc_id, len(r.text.split())): r.source for r in docs.collect()}
    plan = mixing_plan(docs).collect()
    for r in plan:
        s = source[r.doc_id, r.size]
        words[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken == r.copies * r.size and r.copies <= 2
    ordered = {s: words[s] for s in ["B", "a", "b", "c", "é", None]}
    assert target == pytest.approx(shared_out(ordered))
    for s in words:
        assert taken[s] == pytest.approx(target[s], rel=0.02, abs=8)
    assert sorted(plan, key=str) == sorted(mixing_plan(docs.repartition(5)).collect(), key=str)


def test_the_mix_holds_what_was_planned(spark):
    for docs in (by_source(spark), odd_documents(spark)):
        mixed = mix(docs)
        assert mixed.columns == docs.columns
        assert mixed.count() == mixing_plan(docs).agg({"copies": "sum"}).first()[0]
        assert mixed.exceptAll(docs.union(docs)).count() == 0
    assert mix(no_documents(spark)).count() == mixing_plan(no_documents(spark)).count() == 0


def test_packed_pieces_fill_sequences_without_overlap():
    sizes = np.random.default_rng(3).integers(1, 4097, 3000)
    sequence, offset, length = pack(sizes)
    for at in np.unique(sequence):
        own = sequence == at
        order = np.argsort(offset[own])
        ends = np.cumsum(sizes[own][order])
        assert (offset[own][order] == ends - sizes[own][order]).all()
        # No shorter permitted length would hold the contents.
        assert length[own][0] == min(n for n in LENGTHS if n >= ends[-1])
    _, first = np.unique(sequence, return_index=True)
    assert sizes.sum() / length[first].sum() > 0.97
    fixed = pack(sizes, (4096,))
    _, alone = np.unique(fixed[0], return_index=True)
    assert sum(map(training_cost, length[first])) < sum(map(training_cost, fixed[2][alone]))


def test_every_document_is_packed_whole(spark):
    docs = odd_documents(spark)
    pieces = defaultdict(list)
    for r in pack_documents(docs).collect():
        pieces[r.doc_id].append((r.start, r.n_words))
        assert r.offset + r.n_words <= r.sequence_length
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.doc_id] += len((r.text or "").encode().split()) + 1
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == sizes
    assert sorted(pieces[8]) == [(0, 4096), (4096, 4096), (8192, 9601 - 8192)]
    assert pack_documents(no_documents(spark)).count() == 0


def cheapest(sizes, lengths):
    """The least cost of packing a few pieces, over all ways to group them."""
    if not sizes:
        return 0
    first, rest, best = sizes[0], sizes[1:], float("inf")
    for chosen in range(1 << len(rest)):
        held = first + sum(s for i, s in enumerate(rest) if chosen >> i & 1)
        if held <= lengths[-1]:
            own = training_cost(min(n for n in lengths if n >= held))
            best = min(best, own + cheapest([s for i, s in enumerate(rest) if not chosen >> i & 1], lengths))
    return best


def cost_of(sizes, lengths):
    sequence, _, length = pack(np.array(sizes), lengths)
    return sum(training_cost(n) for n in dict(zip(sequence.tolist(), length.tolist())).values())


def test_packing_costs_little_more_than_the_best_grouping():
    pick = random.Random(8)
    ratios = []
    for _ in range(60):
        sizes = [pick.randrange(1, pick.choice([300, 900, 2048])) for _ in range(8)]
        ratios.append(cost_of(sizes, (512, 1024, 2048)) / cheapest(sizes, (512, 1024, 2048)))
    assert min(ratios) >= 1 - 1e-9 and max(ratios) < 1.5 and sum(ratios) / len(ratios) < 1.08


def test_lengths_follow_what_they_really_hold():
    # Documents a little over half the shortest length fill a longer one better.
    assert cost_of([300] * 3000, (512, 1024, 2048, 4096)) / 900_000 < 1.25
    # Small ones fill up some of the short sequences, but can't be counted on twice.
    small = [1 + i % 59 for i in range(9000)]
    assert cost_of([300] * 3000 + small, (512, 1024, 2048, 4096)) / (900_000 + sum(small)) < 1.25
