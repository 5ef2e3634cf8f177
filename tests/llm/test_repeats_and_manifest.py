import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from texts import no_documents, odd_documents, sentence

from equisift.llm import windows
from equisift.llm.manifest import RUN, audit, audit_report
from equisift.llm.periods import collapse, find_runs, periodic_runs, run_report
from equisift.llm.windows import drop_repeated_windows


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Windows of words.


def plain_windows(rows, size):
    """Words left of every (id, text), by a dictionary of all windows.  No id is the largest."""
    rank = lambda i: (i is None, i or 0)
    texts = [(i, t.encode().split() if t else []) for i, t in rows]
    first = {}
    for i, words in sorted(texts, key=lambda r: rank(r[0])):
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k : k + size]), i)
    found = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - size + 1) if rank(first[tuple(words[k : k + size])]) < rank(i) for j in range(size)}
        found.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return found


@pytest.mark.parametrize("crowd", [windows.CROWD, 3])
def test_repeated_windows_equal_a_plain_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(windows, "CROWD", crowd)
    pick = random.Random(5)
    passages = [sentence(100 + i, 40) for i in range(6)]
    texts = [(20 + i, " ".join(sentence(300 + 7 * i + k, pick.randrange(9)) + " " + pick.choice(passages) for k in range(3))) for i in range(40)]
    texts += [(70, "go " * 200), (71, "go " * 90 + "on"), (72, passages[0]), (73, sentence(9, 13)), (74, sentence(9, 13) + "\x0b" + sentence(9, 12))]
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    found = drop_repeated_windows(docs)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    got = [(r.doc_id, r.n_words, r.n_removed, r.text or "") for r in found.collect()]
    assert sorted(got, key=str) == sorted(plain_windows([tuple(r) for r in docs.collect()], windows.WINDOW), key=str)


def test_repeated_windows_keep_columns(spark):
    docs = odd_documents(spark)
    found = drop_repeated_windows(docs, window=3)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert found.count() == docs.count() and found.where("text is null").count() == docs.where("text is null").count()
    assert drop_repeated_windows(found, "source").columns == found.columns
    assert drop_repeated_windows(no_documents(spark)).count() == 0


# Periodic runs.


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[i : end + q]
            if len(run) >= max(24, 3 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, len(run), q))
            i = max(end, i + 1)
    return sorted(found)


def repeating_words(pick):
    words = []
    for _ in range(pick.randrange(1, 6)):
        period = [pick.choice("abc"[: pick.randrange(1, 4)]) for _ in range(pick.randrange(1, 40))]
        words += (period * 9)[: pick.randrange(150)]
    return words


def test_runs_equal_a_plain_search():
    pick = random.Random(3)
    block = [[pick.choice("abcd") for _ in range(17)] for _ in range(2)]
    hard = [block[int(c)] for c in "001011" * 3 + "0"]
    cases = [repeating_words(pick) for _ in range(400)] + [[w for b in hard for w in b], ["a"] * 500, ["a"] * 23, []]
    assert sum(len(plain_runs(w)) for w in cases) > 300
    for words in cases:
        runs = find_runs(words)
        assert runs == plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in gone]


def test_run_report(spark):
    pick = random.Random(4)
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(
        [(50 + i, " ".join(repeating_words(pick))) for i in range(40)], "doc_id long, text string"))
    expected = []
    for r in docs.collect():
        words = (r.text or "").encode().split()
        runs = plain_runs(words) if len(words) < 2000 else []
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        expected.append((r.doc_id, len(runs), *longest, digest("".join("%d,%d,%d\n" % r for r in runs)),
                         digest(b" ".join(collapse(words, runs)).decode())))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in run_report(docs).collect())
    assert periodic_runs(no_documents(spark)).count() == 0


# The manifest.


def told(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climbed(leaves, at, received):
    """The root over ``leaves``, the proof of one of them, and what ``received`` folds to."""
    proof = ""
    while len(leaves) > 1:
        run = leaves[at // RUN * RUN :][:RUN]
        before, after = "".join(run[: at % RUN]), "".join(run[at % RUN + 1 :])
        proof, received = proof + before + after, digest(before + received + after)
        leaves, at = [digest("".join(leaves[i : i + RUN])) for i in range(0, len(leaves), RUN)], at // RUN
    return leaves[0], proof, received


@pytest.mark.parametrize("sources", [[None, "a", "", "Ü", "z"], ["one"], [f"host{i}" for i in range(40)]])
def test_audit_equals_a_plain_tree(spark, sources):
    # The first source holds most documents, the last a single one.
    rows = [(i, sources[0 if i % 3 else i % len(sources)], sentence(i, 3), sentence(i + (i % 7 == 0), 3)) for i in range(700)]
    rows += [(900, sources[-1] and sources[-1] + "!", None, None), (901, sources[0], None, "")]
    fields = ("doc_id", "source", "text")
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, got string")
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [digest("".join(map(told, r[:3]))) for r in by_source[s]] for s in order}
    tops = [climbed(leaves[s], 0, "")[0] for s in order]
    expected = []
    for k, s in enumerate(order):
        for i, r in enumerate(by_source[s]):
            subroot, proof, folded = climbed(leaves[s], i, digest("".join(map(told, (*r[:2], r[3])))))
            root, more, folded = climbed(tops, k, folded)
            expected.append((r[0], leaves[s][i], subroot, root, digest(proof + more), folded, r[2] == r[3]))
    found = audit_report(docs, {"text": "got"}, fields=fields).collect()
    assert sorted(expected) == sorted(map(tuple, found))


def test_audit_of_odd_rows(spark):
    docs = odd_documents(spark)
    fields = ("doc_id", "source", "text", "hash")
    found = audit(docs, fields=fields)
    assert found.count() == docs.count() and found.where("verified").count() == docs.count()
    changed = audit(docs.withColumn("got", F.lit("other")), {"hash": "got"}, fields=fields)
    assert changed.where("verified").count() == 0
    assert audit(no_documents(spark), fields=fields).count() == 0
