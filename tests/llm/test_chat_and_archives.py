import hashlib
from base64 import b32encode
from collections import Counter

import pytest
from pyspark.sql import functions as F

from equisift.llm import warc
from equisift.llm.chat import CONTROL, format_conversations, read_conversations, unescape
from equisift.llm.warc import archived_pages, capture_history, merge_runs, url_key, write_archives
from equisift.sources.storage import work_path

# Made-up turns; some look like a template's control strings.
TURNS = [
    (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi, <|end|> ünïcode"), (1, 2, "user", None), (1, 3, "assistant", ""),
    (2, 0, None, "no role"), (2, 0, "assistant", "tie"), (2, 0, "assistant", "tie"), (2, None, "system", "first"),
    (3, 0, "us<|text|>er", "<\\|end|> <\\\\|turn|> [INST] <s></s>"), (3, 1, "assistant", "<<s>> [[/INST]] <|"),
    (None, 0, "assistant", "nobody's"), (4, 0, "user", "a\nb"),
]


def expected_digests(turns):
    by_id = {}
    order = lambda v: (v is not None, v if v is not None else 0)
    word = lambda v: (v is not None, v or "")
    for conv_id, _, role, text in sorted(turns, key=lambda t: (order(t[0]), order(t[1]), word(t[2]), word(t[3]))):
        by_id.setdefault(conv_id, []).append((role or "", text or ""))
    for conv_id, said in by_id.items():
        loss = "".join(text for role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in said)
        yield conv_id, len(said), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def test_conversations_read_back(spark):
    long = [(9, i, ["user", "assistant"][i % 2], f"turn {i} " * 40) for i in range(3000)]
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS + long], "conv_id long, turn int, role string, text string, part string")
    parts = format_conversations(turns)
    found = read_conversations(parts).collect()
    assert sorted(map(str, expected_digests(TURNS + long))) == sorted(str(tuple(r)[:5]) for r in found)
    assert read_conversations(format_conversations(turns.where("false"))).count() == 0


def test_texts_hold_no_control_strings(spark):
    turns = spark.createDataFrame([(i, 0, "assistant", c) for i, c in enumerate(CONTROL)], "conv_id long, turn int, role string, text string")
    for r in format_conversations(turns).collect():
        span = r.loss_spans[0]
        said = r.formatted.encode()[span.start : span.end].decode()
        assert not any(c in said for c in CONTROL)
        assert unescape(said) == CONTROL[r.conv_id]


@pytest.mark.parametrize("runs", [[], [[]], [[(1,), (3,)]], [[(2,), (2,)], [], [(1,), (2,), (9,)]], [[(i, j) for j in range(5)] for i in range(7)]])
def test_runs_merge_in_order(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


PAGES = [
    (1, "http://www.b.example/x", "same"), (2, "http://a.example/", "same"), (3, "http://a.example/", "ünï\r\n\r\nWARC/1.1\r\n"),
    (4, None, None), (5, "http://[bad\n", ""), (None, "http://a.example/", "same"), (6, "http://a.example/", "same"), (7, "u v", "x" * 100_000),
]


def test_archives_read_back(spark):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    path = work_path(spark, "archives", unique=True)
    write_archives(pages, path)
    history = capture_history(spark, path)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        latest = max(i for i, _, h in PAGES if (h or "") == (html or "") and i is not None)
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        same = page_id == latest
        expected.append((page_id, len(payload), digest, "response" if same else "revisit", None if same else latest))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in archived_pages(history).collect())
    keys = [(r.url_key, r.captured_at) for r in history.withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect()]
    assert keys == sorted(keys)


def test_a_url_with_many_captures_spreads_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_ROWS", 50)
    monkeypatch.setattr(warc, "FILE_BYTES", 20_000)
    pages = spark.range(600).select(F.col("id").alias("page_id"), F.when(F.col("id") % 3 > 0, "http://a.example/").otherwise(
        F.concat(F.lit("http://b.example/"), "id")).alias("url"), F.col("id").cast("string").alias("html"), F.lit(7).alias("captured_at"))
    path = work_path(spark, "archives", unique=True)
    write_archives(pages, path)
    history = capture_history(spark, path).withColumn("range", F.spark_partition_id()).collect()
    assert sorted(r.page_id for r in history) == list(range(600))
    order = [(r.url_key, r.captured_at, r.file, r.offset) for r in history]
    assert order == sorted(order)
    assert max(Counter(r.range for r in history).values()) <= 150


def test_small_payloads_are_never_revisited(spark):
    path = work_path(spark, "archives", unique=True)
    write_archives(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long"), (4, "u", "long")], "page_id long, url string, html string"),
                   path, least_bytes=3)
    assert {r.page_id: r.refers_to for r in capture_history(spark, path).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_an_empty_table_makes_an_empty_archive(spark):
    path = work_path(spark, "archives", unique=True)
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archived_pages(capture_history(spark, path)).count() == 0


def test_url_keys_sort_by_domain():
    assert url_key("https://www.News.example.com/a?b=1") == "com,example,news)/a?b=1"
    assert url_key("http://[bad") == "http://[bad"
