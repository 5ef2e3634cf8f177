import random
import re
from collections import Counter
from itertools import combinations
from math import log

import pytest
from pyspark.sql import functions as F
from texts import SCHEMA, no_documents, odd_documents, sentence

from equisift.llm.licenses import NAMES, license_text, scan_licenses
from equisift.llm.quality import RULES, Rule, keep_good_texts, order_rules, quality_report, repeated_words
from equisift.llm.toxicity import score_toxicity, telling_pairs, train

# Made-up texts with licence wording.
LICENSED = [
    (30, "MIT License, mit license; MIT-License", "mit", "mit"),
    (31, "apache apache license license\nApache\tLicense", "apache", "apache"),
    (32, "x GNU General Public Public License general public license. MIT license", "gpl,mit", "gpl,mit"),
    (33, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "", "mit"),
    (34, "Licensed under CC BY-NC 4.0.", "", "cc-by-nc"),
    (35, "license mit licensé, public license of the general", "", ""),
]


def test_license_scan(spark):
    docs = odd_documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([r[:2] for r in LICENSED], "doc_id long, text string"))
    expected = []
    for r in docs.collect():
        words = re.findall(r"[^\W_]+", r.text.lower()) if r.text else []
        starts = [(i, p.label) for p in NAMES for i in range(len(words))
                  if words[i : i + len(p.text.split())] == p.text.split()]
        at = [i for i, _ in starts]
        expected.append((r.doc_id, len(words), len(at), min(at, default=None), max(at, default=None),
                         ",".join(sorted({label for _, label in starts}))))
    found = scan_licenses(docs).collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:6]) for r in found)
    labels = {r.doc_id: (r.base_labels, r.labels) for r in found}
    assert [labels[i] for i, *_ in LICENSED] == [r[2:] for r in LICENSED]
    assert all((r.score > 0) == (r.labels != "") and r.score <= 1 for r in found)
    assert scan_licenses(no_documents(spark)).count() == 0


def test_whole_licenses_are_found_in_longer_texts(spark):
    # Made-up licences of 600 words each, most of them in all texts.
    own = {f"l{i}": f"{sentence(i, 300)} Grant-{i}, as is. {sentence(100 + i, 300)}" for i in range(60)}
    notices = [license_text(label, text, f"grant {label[1:]} as is") for label, text in own.items()]
    changed = own["l7"].upper().replace("LAMP", "light").replace(" ", "\n * ")
    cut = own["l8"][: len(own["l8"]) // 3]
    texts = [f"{sentence(200, 50)} {own['l3']} {sentence(201, 50)} {own['l41']}", changed, cut, "Grant-5, as is.", " ".join(own.values())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs, notices=notices).collect()}
    assert found == {0: "l3,l41", 1: "l7", 2: "", 3: "", 4: ",".join(sorted(own))}
    with pytest.raises(ValueError):
        license_text("x", "some text", "me te")


def plain_repeats(words):
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)})


@pytest.mark.parametrize("text", ["", "a b c", "a b c d e a b c d e", "a a a a a a", sentence(1, 200), "x " * 9 + "y " + "x " * 6,
                                  " ".join(f"{i % 13}" for i in range(60))])
def test_repeated_words(text):
    assert repeated_words(text.split()) == plain_repeats(text.split())


def test_quality_report(spark):
    texts = ["LOUD WORDS " * 3 + sentence(1, 4).upper(), "### $$ *** " + sentence(2, 12), "same line here\n" * 9, sentence(3, 40)]
    docs = odd_documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(40 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = quality_report(docs).collect()
    expected = []
    for r in docs.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        n, again = len(words), plain_repeats(words)
        expected.append((r.doc_id, n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                         again, n < 10 or 100 * again > 20 * n))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:7]) for r in found)
    assert not any(r.kept and r.base_failed for r in found)
    assert {r.doc_id: r.kept for r in found if r.doc_id and r.doc_id >= 40} == {40: False, 41: False, 42: False, 43: True}
    assert quality_report(no_documents(spark)).count() == 0


def test_good_texts_keep_all_columns(spark):
    docs = odd_documents(spark)
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality_report(docs).where("kept").count()
    assert keep_good_texts(no_documents(spark)).count() == 0


def test_cheap_rules_that_reject_much_come_first(spark):
    slow = Rule("slow", lambda t: len([repeated_words(t.words) for _ in range(20)]) > 0)
    useless = Rule("useless", lambda t: False)
    quick = Rule("quick", lambda t: True)
    texts = spark.createDataFrame([(sentence(i, 80),) for i in range(60)], "text string")
    assert [r.name for r in order_rules(texts, (useless, slow, quick))] == ["quick", "slow", "useless"]
    assert len(order_rules(texts)) == len(RULES)


def test_toxicity_is_learned_from_terms_and_pairs(spark):
    # Made-up words stand for insults (zorg, blik) and harmless terms.
    insults = ["zorg", "blik"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        rows.append((i, sentence(i, 40) + (" " + insults[i // 5 % 2] if toxic else "")))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    unseen = [i for i in scored if scored[i].held_out]
    assert len(unseen) > 150
    assert sum(scored[i].predicted == labels[i][1] for i in unseen) > 0.97 * len(unseen)

    odd = score_toxicity(odd_documents(spark), model).collect()
    assert len(odd) == 16 and all(0 <= r.score <= 1 for r in odd)
    assert score_toxicity(no_documents(spark), train(no_documents(spark), spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    untrained = train(odd_documents(spark), spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert score_toxicity(spark.createDataFrame([], SCHEMA), untrained).count() == 0


def test_toxicity_is_learned_from_a_pair_of_harmless_terms(spark):
    # Made-up words: gruk is an insult.  Texts where zorg and blik meet are toxic too, but each
    # of the two alone is no more frequent in toxic texts than in others.
    rows, labels = [], []
    for i in range(1600):
        kind = i % 20
        rows.append((i, sentence(i, 30) + " zorg" * (kind < 10) + " blik" * (kind == 0 or 10 <= kind < 19) + " gruk" * (kind == 19)))
        labels.append((i, int(kind in (0, 19))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    unseen = [r for r in score_toxicity(docs, model).collect() if r.held_out]
    assert sum(labels[r.doc_id][1] for r in unseen) > 20
    assert all(r.predicted for r in unseen if labels[r.doc_id][1])
    assert sum(r.predicted == labels[r.doc_id][1] for r in unseen) > 0.97 * len(unseen)


def test_telling_pairs_equal_a_count_of_all_pairs(spark):
    pick = random.Random(6)
    rows = []
    for _ in range(700):
        terms = {t for t in range(40) if pick.random() < 0.3}
        # Two pairs tell toxic texts; one of them nearly always.
        toxic = {1, 2} <= terms or ({3, 4} <= terms and pick.random() < 0.9) or pick.random() < 0.03
        rows.append((sorted(terms), int(toxic)))
    share = sum(label for _, label in rows) / len(rows)
    n, bad = Counter(), Counter()
    for terms, label in rows:
        for some in (*combinations(terms, 1), *combinations(terms, 2)):
            n[some] += 1
            bad[some] += label
    common = [t for t in range(40) if bad[t,] >= 5]
    chance, expected = 2 * log(len(common) * (len(common) - 1) / 2), set()
    for pair in combinations(common, 2):
        usual = max(share, *(bad[t,] / n[t,] for t in pair))
        toxic, clean = bad[pair], n[pair] - bad[pair]
        part = lambda k, rate: k * log(k / n[pair] / rate) if k else 0.0
        if toxic > usual * n[pair] and 2 * (part(toxic, usual) + part(clean, 1 - usual)) >= chance:
            expected |= set(pair)
    assert {1, 2, 3, 4} <= expected != set(common)
    texts = spark.createDataFrame(rows, "terms array<int>, label int")
    counts = texts.select(F.explode("terms").alias("slot"), "label").groupBy("slot").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    assert telling_pairs(texts, counts, share) == expected
