"""Removing passages that repeat from earlier documents, word by word.

Every stretch of a set number of words is a window, wherever lines begin and end.  Winnowing:
some places are marks, which the hashes of the words there tell.  The first of the rarest
marks in a window gives its fingerprint, a hash of a few neighbouring words.  Equal windows
have equal fingerprints, so a repeat cannot be missed, and neighbouring windows mostly share
theirs.  Such a run of windows, which have the same mark, is one row, which keeps the rows few.

Runs that are equal as a whole repeat the first of them.  Where runs share a fingerprint but
differ, as they do at both ends of a repeated passage, their windows are compared one by one.
So a passage is found to its first and last word.  The first place keeps it.

Every place is compared with the first one only, so a passage that is everywhere costs no
more than its number of places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisift.llm.expressions import let
from equisift.llm.selection import KEY, document_key
from equisift.llm.store import materialize, temporary

# Words that a repeated run must have at least.
LEAST_WORDS = 50
# Neighbouring words that are hashed together for fingerprints.
GRAM = 8
# One in how many places is a mark, from rare to common; powers of two.  Where a window has
# none of them, its first word is one.
RARITIES = (32, 8)
SPACE = " \t\n\x0b\x0c\r"
# Stands for a deleted word.  In texts, the first character is always followed by ESCAPED.
ESCAPE, ESCAPED, GONE = "\x01", "\x01\x02", "\x01\x03"


def _word_hashes(text: Column) -> Column:
    return F.transform(F.split(F.btrim(text, F.lit(SPACE)), r"\s+"), lambda word: F.xxhash64(word))


def _runs(words: Column, start: Column, end: Column, least_words: int, rarities: tuple[int, ...] = RARITIES) -> Column:
    """Runs of the windows from ``start`` to ``end``: where each begins, its windows, and the
    mark that they share.  The last may have no windows."""
    if not rarities:
        return F.transform(F.sequence(start, end), lambda at: F.struct(at.alias("at"), F.lit(1).alias("windows"), at.alias("mark")))
    gram = min(GRAM, least_words)
    reach = least_words - gram

    def rare(at):
        mixed = F.get(words, at).bitwiseXOR(F.shiftleft(F.get(words, at + (gram - 1)), 1))
        return mixed.bitwiseAND(F.lit(rarities[0] - 1)) == 0

    def up_to(mark, free):
        """Runs from the window ``free``, the first after the mark before."""
        first = F.greatest(free, mark - reach)
        own = F.array(F.struct(first.alias("at"), (F.least(mark, end) - first + 1).alias("windows"), mark.alias("mark")))
        # Windows too far from both marks have a more common one.
        return F.when(free < mark - reach, F.concat(
            _runs(words, free, mark - (reach + 1), least_words, rarities[1:]), own)).otherwise(own)

    # The last mark is beyond all windows.
    marks = F.concat(F.filter(F.sequence(start, end + reach), rare), F.array(end + (reach + 1)))
    return let(marks, lambda marks: F.flatten(F.transform(marks, lambda mark, k: let(
        F.coalesce(F.get(marks, k - 1) + 1, start), lambda free: up_to(mark, free)))))


def _found_runs(texts: DataFrame, least_words: int) -> DataFrame:
    """One row for each run of windows: its ``place``, which has the document and the number
    of words before it, its ``windows``, the ``fingerprint`` that they share, and a hash of
    its whole ``content``."""
    words = F.col("words")
    gram = min(GRAM, least_words)
    runs = F.when(F.size(words) >= least_words, let(words, lambda words: let(
        F.size(words) - least_words, lambda end: _runs(words, F.lit(0), end, least_words))))
    # An inner explode would make Spark find all runs once more, to leave out texts without any.
    found = texts.select("doc_id", *KEY, _word_hashes(F.col("text")).alias("words")).select("*", runs.alias("runs")).select(
        "doc_id", *KEY, "words", F.explode_outer("runs").alias("run")).where("run.windows > 0")
    return found.select(
        F.struct("doc_id", *KEY, "run.at").alias("place"), "run.windows",
        F.xxhash64(F.slice(words, F.col("run.mark") + 1, gram)).alias("fingerprint"),
        F.xxhash64(F.slice(words, F.col("run.at") + 1, F.col("run.windows") + least_words - 1)).alias("content"))


def _single_windows(texts: DataFrame, least_words: int) -> DataFrame:
    """One row for each window of the ``edges`` of texts."""
    edges = texts.select("doc_id", *KEY, _word_hashes(F.col("text")).alias("words"), "edges").select(
        "doc_id", *KEY, "words", F.explode("edges").alias("edge"))
    windows = edges.select("doc_id", *KEY, "words", "edge.fingerprint", F.explode(
        F.sequence(F.col("edge.at"), F.col("edge.at") + F.col("edge.n") - 1)).alias("at"))
    return windows.select(F.struct("doc_id", *KEY, "at").alias("place"), "fingerprint",
                          F.xxhash64(F.slice("words", F.col("at") + 1, least_words)).alias("content"))


def repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """Words that belong to a run of at least ``least_words`` words found earlier: one row
    per document with such words, as its key and sorted ``spans``, each from word ``start``
    up to, not including, ``end``.  Earlier means a smaller id (null is smallest), or further
    up in the same text."""
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), *document_key(F.col(id_col), F.col(text_col)), F.col(text_col).alias("text"))
    with temporary(_found_runs(texts, least_words), "runs") as runs:
        # Written, so that Spark can split the join where one fingerprint is everywhere.
        shared = materialize(runs.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select(
            "fingerprint"), "shared_fingerprints")
        met = materialize(runs.join(shared.hint("merge"), "fingerprint", "left_semi"), "met_runs")
    first = materialize(met.groupBy("fingerprint", "content").agg(
        F.min("place").alias("first"), F.first("windows").alias("n")), "first_runs")
    whole = met.join(first.select("fingerprint", "content", "first"), ["fingerprint", "content"]).where("place > first").select(
        *(f"place.{k}" for k in KEY), F.col("place.at").alias("start"), (F.col("place.at") + F.col("windows") + least_words - 1).alias("end"))

    # Runs that may repeat another in part, window by window.
    partly = first.groupBy("fingerprint").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = first.join(partly.select("fingerprint"), "fingerprint", "left_semi").groupBy(*(F.col(f"first.{k}") for k in KEY)).agg(
        F.collect_list(F.struct("first.at", "n", "fingerprint")).alias("edges"))
    # Rows that repeat both id and text are cut twice, which changes nothing.
    windows = materialize(_single_windows(texts.join(edges.hint("merge"), KEY), least_words), "edge_windows")
    # Written, so that Spark can split the join where one window is everywhere.
    earliest = materialize(windows.groupBy("fingerprint", "content").agg(
        F.min("place").alias("first"), F.max("place").alias("last")).where("first != last"), "earliest_windows")
    single = windows.join(earliest, ["fingerprint", "content"]).where("place > first").select(
        *(f"place.{k}" for k in KEY), F.col("place.at").alias("start"), (F.col("place.at") + least_words).alias("end"))

    # Spans that touch or overlap become one.
    by_start = Window.partitionBy(*KEY).orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = whole.union(single).distinct().withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return spans.withColumn("span", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")).groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _marked_lines(text: Column, spans: Column) -> Column:
    """Lines of a text with ``GONE`` in place of every word in ``spans``."""
    escaped = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPED))

    def part(words, start, end):
        return F.array_join(F.slice(words, start + 1, end - start), "")

    def marked(words):
        return F.concat(
            F.regexp_extract(escaped, r"^[\x20\x09-\x0D]*", 0),
            F.array_join(F.transform(spans, lambda s, k: F.concat(
                let(F.when(k > 0, F.get(spans, k - 1)["end"]).otherwise(0), lambda before: part(words, before, s["start"])),
                F.regexp_replace(part(words, s["start"], s["end"]), r"[^\x20\x09-\x0D]+", GONE))), ""),
            part(words, F.element_at(spans, -1)["end"], F.size(words)))

    return F.split(let(F.regexp_extract_all(escaped, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0)), marked), "\n")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the words that :func:`repeated_words` finds.

    Every row and column stays; only ``text`` changes, and a last column ``lines_dropped``
    (in place of any of that name) counts the lines that lost words.  A line that lost all its
    words goes; in others, the white space after a word goes with it.  Words are compared as
    they are, white space is not.  Null texts stay null; blank lines stay; a text may end up
    empty.  Rows that repeat both id and text are treated alike.
    """
    found = materialize(repeated_words(docs, id_col, text_col, least_words), "repeated_words")
    whole = docs.select(F.struct(*docs.columns).alias("row"), *document_key(docs[id_col], docs[text_col]))
    # Texts are joined by a shuffle whether few or many have repeats, so the plan is the
    # same at every size.
    joined = whole.join(found.hint("merge"), KEY, "left")
    text = F.col("row")[text_col]
    left = lambda line: ~F.contains(line, F.lit(GONE)) | (F.btrim(F.replace(line, F.lit(GONE), F.lit("")), F.lit(SPACE)) != "")
    rest = let(_marked_lines(text, F.col("spans")), lambda lines: F.struct(
        F.replace(F.array_join(F.transform(F.filter(lines, left), lambda line: F.regexp_replace(
            line, GONE + r"[\x20\x09-\x0D]*", "")), "\n"), F.lit(ESCAPED), F.lit(ESCAPE)).alias("text"),
        F.size(F.filter(lines, lambda line: F.contains(line, F.lit(GONE)))).alias("n")))
    judged = joined.select("row", F.when(F.col("spans").isNotNull(), rest).alias("rest"))
    return judged.select(
        *(F.when(F.col("rest").isNull(), F.col("row")[c]).otherwise(F.col("rest.text")).alias(c) if c == text_col
          else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_dropped"),
        F.coalesce("rest.n", F.lit(0)).alias("lines_dropped"))
