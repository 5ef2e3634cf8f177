"""Quality rules, run as a cascade that stops at the first rule a text breaks.

On a sample, every rule is timed and its rejections are counted.  Rules then run in order of
rejections per time spent, so most bad texts fall to a cheap rule.  A text is kept only if
it breaks no rule, so the order changes how long the work takes, never its result.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL_LETTERS = CAPITALS.lower()
WHITE_SPACE = b" \t\n\x0b\x0c\r"
REPEAT_WINDOW = 5
# Texts on which costs and rejections are estimated.
SAMPLED_TEXTS = 2000


def repeated_words(words: list, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more."""
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    at = np.arange(max(0, ids.size - window + 1))
    run = ids[at]
    # Runs grow word by word; a start whose run is unique already drops out.
    for i in range(1, window):
        _, run, n = np.unique(run * len(numbers) + ids[at + i], return_inverse=True, return_counts=True)
        again = n[run] > 1
        at, run = at[again], run[again]
    covered = np.zeros(ids.size + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + window if at.size else at, -1)
    return int((np.cumsum(covered) > 0).sum())


class Text:
    """What the rules measure, each worked out when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode("utf-8", "surrogatepass")

    def count(self, characters: bytes) -> int:
        return len(self.raw) - len(self.raw.translate(None, characters))

    @cached_property
    def words(self) -> list:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - self.count(WHITE_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


BASE_RULES = (
    Rule("few words", lambda t: t.n_words < 10),
    Rule("repeated passages", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("capitals", lambda t: t.count(CAPITALS) > t.count(SMALL_LETTERS)),
    Rule("word length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
    Rule("repeated lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(texts: DataFrame, rules=RULES, sampled: int = SAMPLED_TEXTS) -> list[Rule]:
    """Rules by rejections per second, measured on about ``sampled`` rows of the one column
    of ``texts``."""

    def measure(batches):
        for batch in batches:
            for i, rule in enumerate(rules):
                began = time.perf_counter_ns()
                rejected = sum(rule.rejects(Text(t)) for t in batch.iloc[:, 0])
                yield pd.DataFrame({"rule": [i], "rejected": [rejected], "ns": [time.perf_counter_ns() - began]})

    sample = texts.sample(min(1.0, sampled / max(1, texts.count())), seed=42)
    found = sample.mapInPandas(measure, "rule int, rejected long, ns long").groupBy("rule").agg(
        F.sum("rejected") / F.sum("ns"))
    gain = dict(map(tuple, found.collect()))
    return sorted(rules, key=lambda r: -gain.get(rules.index(r), 0.0))


def passes(text: Column, rules: list[Rule]) -> Column:
    """True for texts that break none of ``rules``, tried in their order."""

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        return pd.Series([not any(r.rejects(t) for r in rules) for t in map(Text, texts)], dtype="bool")

    return kept(text)


def keep_good_texts(docs: DataFrame, rules=RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule.  Null counts as an empty text, which
    has too few words.  All columns stay as they are."""
    return docs.where(passes(docs[text_col], order_rules(docs.select(text_col), rules)))


def quality_report(docs: DataFrame, rules=RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The cascade's verdict and the measures behind it, for every row of ``docs``.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, whether a base rule failed, and ``kept``.
    The report needs every count, so unlike :func:`keep_good_texts` it also works out those
    that the verdict did not need.  Null counts as an empty text.
    """
    ordered = order_rules(docs.select(text_col), rules)
    fields = ", ".join(f"{m} long" for m in MEASURES)

    @F.pandas_udf(f"{fields}, base_failed boolean, kept boolean")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in map(Text, texts):
            kept = not any(r.rejects(text) for r in ordered)
            rows.append([*(getattr(text, m) for m in MEASURES), any(r.rejects(text) for r in BASE_RULES), kept])
        return pd.DataFrame(rows, columns=[*MEASURES, "base_failed", "kept"])

    found = docs.select(F.col(id_col).alias("doc_id"), report(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.*")
