"""Licence notices in texts, found through a positional index of rare words.

Document frequencies over all texts tell which word of each licence phrase is rarest.  That
word is the phrase's entry in the index, with its position in the phrase.  A text looks up its
words in the index by hash; most have none there.  Where a text has an indexed word, its position
less the one in the index is where the phrase would start, and the phrase's other words are
looked up from there.  A phrase counts only if the words that
it must have stand there in full.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisift.llm.expressions import let

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Runs of ASCII letters and digits and of anything beyond ASCII, in lower-case text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Share of a notice's words that must stand at their places.
LEAST_MATCH = 0.6


class Phrase(NamedTuple):
    """``text`` names licence ``label``; ``key`` is the part that must stand in full."""

    label: str
    text: str
    key: str


# Phrases that name a licence by themselves.
NAMES = (
    Phrase("mit", "mit license", "mit license"),
    Phrase("apache", "apache license", "apache license"),
    Phrase("gpl", "general public license", "general public license"),
)
# Wording of common licence notices, in lower case and without punctuation.
NOTICES = (
    Phrase("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "hereby granted free of charge"),
    Phrase("apache", "unless required by applicable law or agreed to in writing software distributed under the license",
           "required by applicable law or agreed to in writing"),
    Phrase("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu",
           "you can redistribute it and or modify it"),
    Phrase("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Phrase("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Phrase("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Phrase("cc", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Phrase("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "use copy modify and or distribute this software"),
    Phrase("public-domain", "this is free and unencumbered software released into the public domain",
           "released into the public domain"),
)


def license_text(label: str, text: str, key: str) -> Phrase:
    """A phrase from the text of a notice or a whole licence as it is published."""
    plain = lambda t: " ".join(re.findall(WORD, t.translate(str.maketrans(CAPITALS, SMALL))))
    if not plain(key) or f" {plain(key)} " not in f" {plain(text)} ":
        raise ValueError(f"the text of {label} does not hold its key phrase")
    return Phrase(label, plain(text), plain(key))


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(WORD), F.lit(0))


def _strings(values) -> Column:
    return F.split(F.lit(" ".join(values)), " ")


def rarest_words(texts: Column, docs: DataFrame, phrases) -> dict[str, int]:
    """In how many texts each word of ``phrases`` occurs; a text counts once."""
    known = _strings(sorted({w for p in phrases for w in p.text.split()}))
    found = docs.select(F.explode(F.array_intersect(words(texts), known)).alias("word"))
    # One row for each licence word at most.
    return dict(map(tuple, found.groupBy("word").count().collect()))


def _index(phrases, in_texts: dict[str, int]) -> Column:
    """An entry for each phrase: its rarest word, that word's place, and what to verify."""
    entries = []
    for phrase in phrases:
        own, key = phrase.text.split(), phrase.key.split()
        rare = min(key, key=lambda w: (in_texts.get(w, 0), w))
        key_at = next(i for i in range(len(own)) if own[i : i + len(key)] == key)
        entries.append(F.struct(
            F.lit(rare).alias("word"), F.lit(key_at + key.index(rare)).alias("at"), F.lit(phrase.label).alias("label"),
            F.lit(phrase in NAMES).alias("names"), _strings(own).alias("words"), F.lit(key_at).alias("key_at"),
            F.lit(len(key)).alias("key_size")))
    return F.array(*entries)


def _matches(text_words: Column, index: Column, known: Column) -> Column:
    """Phrases found in a text: where each starts, its label, and the share of its words
    that are in place.  ``known`` are the indexed words that the text has."""

    def looked_up(at: Column, postings: Column) -> Column:
        entries = F.filter(postings, lambda e: e["word"] == F.get(text_words, at))
        return F.transform(entries, lambda e: let(at - e["at"], lambda start: F.struct(
            start.alias("start"), e["label"].alias("label"), e["names"].alias("names"), e["key_at"].alias("key_at"),
            e["key_size"].alias("key_size"),
            F.transform(e["words"], lambda w, i: F.coalesce(F.get(text_words, start + i) == w, F.lit(False))).alias("same"))))

    places = F.filter(F.sequence(F.lit(0), F.size(text_words) - 1), lambda i: F.array_contains(known, F.get(text_words, i)))
    in_text = F.filter(index, lambda e: F.array_contains(known, e["word"]))
    starts = let(in_text, lambda postings: F.flatten(F.transform(places, lambda at: looked_up(at, postings))))
    found = F.transform(starts, lambda m: F.struct(
        m["start"].alias("start"), m["label"].alias("label"), m["names"].alias("names"),
        F.forall(F.slice(m["same"], m["key_at"] + 1, m["key_size"]), lambda same: same).alias("verified"),
        (F.size(F.filter(m["same"], lambda same: same)) / F.size(m["same"])).alias("share")))
    return F.when(F.size(known) > 0, F.filter(
        found, lambda m: m["verified"] & (m["share"] >= LEAST_MATCH)))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=NOTICES) -> DataFrame:
    """Licences that each text names or quotes.  ``notices`` may hold whole licences, made by
    :func:`license_text`; they are part of the query's plan, so a few megabytes of them are fine.

    Returns one row per row of ``docs``: ``doc_id``; ``n_words``; ``n_base``, the places
    where a licence's name stands, with the smallest and largest of them, ``first_word`` and
    ``last_word`` (null without one); ``base_labels`` of those names; ``labels``, with the
    notices' labels too, both comma-joined; and ``score``, the share of the best phrase's
    words that stand in place (0 without one).  Null counts as an empty text; other columns
    are not read.
    """
    phrases = (*NAMES, *notices)
    in_texts = rarest_words(F.col(text_col), docs, phrases)
    index = _index(phrases, in_texts)
    rare = F.array_distinct(F.transform(index, lambda e: e["word"]))

    scanned = let(words(F.col(text_col)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.coalesce(let(F.array_intersect(w, rare), lambda known: _matches(w, index, known)), F.array()).alias("matches")))
    rows = docs.select(F.col(id_col).alias("doc_id"), scanned.alias("scan")).select(
        "doc_id", "scan.n_words", "scan.matches", F.filter("scan.matches", lambda m: m["names"]).alias("named"))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    starts = F.transform("named", lambda m: m["start"].cast("long"))
    return rows.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("named").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))
