import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from texts import no_documents, odd_documents, sentence

from equisift.llm import store
from equisift.llm.components import connected_components
from equisift.llm.exact import drop_exact_duplicates, exact_duplicates
from equisift.llm.lines import drop_repeated_lines
from equisift.llm.simhash import _tree, anchors, close_fingerprints, drop_near_duplicates, more_anchor_bits, simhash, simhash_groups


def smallest(ids):
    return min((i for i in ids if i is not None), default=None)


def groups(nodes, linked):
    """Connected groups by plain search."""
    left, found = set(range(len(nodes))), []
    while left:
        reached = [left.pop()]
        for i in reached:
            near = {j for j in left if linked(nodes[i], nodes[j])}
            left -= near
            reached.extend(near)
        found.append(reached)
    return found


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "one two", "A b  c d E", sentence(5, 3000)])
def test_fingerprint_of_a_text(text):
    assert simhash(text) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("more_bits", [0, 7, 18])
def test_close_fingerprints_meet_at_an_anchor(more_bits):
    rng = np.random.default_rng(1)
    for bits in range(4):
        x = rng.integers(0, 2**64, 200, np.uint64)
        y = x.copy()
        for i in range(x.size):
            for b in rng.choice(64, bits, replace=False):
                y[i] ^= np.uint64(1) << np.uint64(b)
        at = [list(zip(*map(np.ndarray.tolist, anchors(p, 2, more_bits=more_bits)))) for p in (x, y)]
        assert all(len(set(a)) == len(a) < 400 * x.size for a in at)
        at = [set(a) for a in at]
        assert {row for row, _ in at[0] & at[1]} == set(range(x.size))


def test_anchors_grow_with_the_corpus():
    assert [more_anchor_bits(n) for n in (0, 10**6, 2**24, 50 * 10**9, 2**60)] == [0, 0, 1, 12, 18]


def test_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(2)
    # A crowd around one point, so that many share an anchor, and points far from it.
    centre = int(rng.integers(0, 2**63))
    crowd = {centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(400)}
    points = sorted(crowd | {int(v) for v in rng.integers(0, 2**63, 50)})
    close = lambda a, b: (a ^ b).bit_count() <= 3
    signed = [p - 2**64 if p >= 2**63 else p for p in points]
    found = connected_components(close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"))).collect()
    got = defaultdict(set)
    for node, root in found:
        got[root].add(node % 2**64)
    expected = [{points[i] for i in g} for g in groups(points, close) if len(g) > 1]
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected))


def test_tree_links_a_crowd_once():
    points = np.arange(16, dtype=np.uint64)
    links = [pair for a, b in _tree(points, 3) for pair in zip(a.tolist(), b.tolist())]
    assert len(links) == 15 and {b for _, b in links} == set(range(1, 16))


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_simhash_groups(spark):
    base = sentence(9, 400).split()
    edited = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 50)]
    docs = odd_documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(50 + i, t) for i, t in enumerate(edited)], "doc_id long, text string"))
    rows = docs.collect()
    prints = [plain_simhash(r.text) for r in rows]
    expected = []
    for group in groups(prints, lambda a, b: (a ^ b).bit_count() <= 3):
        expected += [(rows[i].doc_id, f"{prints[i]:016x}", smallest(rows[j].doc_id for j in group)) for i in group]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in simhash_groups(docs).collect())
    assert simhash_groups(no_documents(spark)).count() == 0


def test_exact_duplicates(spark):
    docs = odd_documents(spark)
    found = exact_duplicates(docs).collect()
    by_text = defaultdict(list)
    for r in docs.collect():
        by_text[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
    expected = [
        (None if null else i, None if min(same)[1] else min(same)[2], len(same), hashlib.sha256(text.encode()).hexdigest())
        for text, same in by_text.items() for _, null, i in same]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(by_text) and all(r.doc_id == r.keep_id for r in kept)


def test_copies_across_many_ranges_are_one_group(spark):
    # One text makes up most of the table, so splitters fall inside it.
    rows = [(i, "same text" if i % 4 else f"text {i}") for i in range(2000)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("group_size > 1").collect()
    assert len(found) == 1500 and {(r.keep_id, r.group_size) for r in found} == {(1, 1500)}
    assert [r.doc_id for r in found if r.kept] == [1]
    assert exact_duplicates(no_documents(spark)).count() == 0


def near(a, b):
    return (plain_simhash(a) ^ plain_simhash(b)).bit_count() <= 3


def equal(a, b):
    return "".join((a or "").split()) == "".join((b or "").split())


@pytest.mark.parametrize("drop, linked", [(drop_exact_duplicates, equal), (drop_near_duplicates, near)])
def test_dropping_keeps_one_whole_row_of_each_group(spark, drop, linked):
    docs = odd_documents(spark)
    kept = drop(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups([r.text for r in docs.collect()], linked))
    assert kept.exceptAll(docs).count() == 0
    assert drop(no_documents(spark)).count() == 0


def plain_dedup(rows, least):
    """Delete every word of each window of ``least`` words that was seen before."""
    seen, out = set(), {}
    for doc_id, text in sorted({(r.doc_id, r.text) for r in rows if r.text is not None}, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for i in range(len(words) - least + 1):
            window = tuple(words[i : i + least])
            gone.update(range(i, i + least) if window in seen else [])
            seen.add(window)
        lines, at = [], 0
        for line in text.split("\n"):
            start, *parts = re.split(r"(?=(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D])", line) if line.strip(" \t\x0b\x0c\r") else [line]
            left = [p for i, p in enumerate(parts, at) if i not in gone]
            lines += [start + "".join(left)] if left or not parts else []
            at += len(parts)
        out[doc_id, text] = "\n".join(lines)
    return sorted(str((r.doc_id, out.get((r.doc_id, r.text)))) for r in rows)


def test_repeated_lines(spark):
    passage = [sentence(i, 9) for i in range(20, 40)]
    texts = [
        "\n".join(passage), "\n".join(["own start", *passage[3:12], "", "own end"]), "\n".join(passage[:4]),
        "\n".join([sentence(70, 60), "x"]), "\n".join(["y", sentence(70, 60), sentence(70, 60)]), "\n".join(passage[5:] + passage),
    ]
    docs = odd_documents(spark)
    docs = docs.unionByName(spark.createDataFrame([(20 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"),
                            allowMissingColumns=True)
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_dropped"]
    assert sorted(str((r.doc_id, r.text)) for r in found.collect()) == plain_dedup(docs.collect(), 50)
    assert drop_repeated_lines(no_documents(spark)).count() == 0


def test_repeated_passages_inside_lines(spark):
    passage = sentence(90, 55)
    cut = passage.split(" ")
    texts = [
        f"{sentence(91, 30)} {passage} {sentence(92, 30)}", f"  {sentence(93, 40)} {passage} \x01 {sentence(94, 9)}\n\nend",
        # Over line ends, and one word too short.
        "own " + " ".join(cut[:20]) + "\n" + "\t".join(cut[20:40]) + "\n" + " ".join(cut[40:]) + " own", "x " + " ".join(cut[:49]) + " y",
        # The first place of these words has too few of them; the second has enough.
        "p " + " ".join(cut[10:40]) + " " + sentence(95, 40), "q " + " ".join(cut[10:40]) + " " + sentence(95, 35) + " q",
        "again and again " * 40, " ".join(f"w{i % 10}" for i in range(64)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert sorted(str((i, r.text)) for i, r in found.items()) == plain_dedup(docs.collect(), 50)
    assert found[1].text == f"  {sentence(93, 40)} \x01 {sentence(94, 9)}\n\nend"
    assert [found[i].lines_dropped for i in range(4)] == [0, 1, 3, 0]


def test_repeated_passages_run_no_python(spark, monkeypatch):
    plans, written = [], store._written

    def recorded(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, path)

    monkeypatch.setattr(store, "_written", recorded)
    found = drop_repeated_lines(odd_documents(spark))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 1
    assert not [p for p in plans if re.search("Python|Pandas|InArrow", p)]


@pytest.mark.parametrize("least", [1, 3, 9, 20])
def test_repeated_passages_of_any_length(spark, least):
    texts = [sentence(200 + i % 3, 70 + i) + f" own{i} " * (i % 4) + sentence(210 + i % 2, 25) for i in range(8)]
    docs = spark.createDataFrame(list(enumerate([*texts, "go " * 60, "", "one"])), "doc_id long, text string")
    found = drop_repeated_lines(docs, least_words=least)
    assert sorted(str((r.doc_id, r.text)) for r in found.collect()) == plain_dedup(docs.collect(), least)
