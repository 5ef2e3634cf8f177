"""Web archives: writing pages as WARC records, reading them back, and their index.

Each archive file is indexed on its own, which gives a run sorted by URL key and time.  The
runs are dealt out by ranges of that key, and every range merges its pieces of the runs with
a loser tree.  A range holds a bounded number of records, however many one URL has.  The result is the capture history of every URL, in order across the archive.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equisift.llm.store import materialize

RECORD_ID = "urn:page:"
NO_URL = "about:blank"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BREAK = "\r\n"
# Payload that one archive file holds, roughly.
FILE_BYTES = 16 << 20
# Index rows that one task merges, roughly.
RANGE_ROWS = 50_000
INDEX = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, payload_digest string, "
         "payload_bytes long, file string, offset long, length long")


def _base32_sha1(payload: Column) -> Column:
    """SHA-1 as bare upper-case base32: ten hex digits at a time are eight of base 32."""
    digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 40, 10)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(page_id: Column, original: Column) -> Column:
    """A WARC record; ``original`` is the page whose payload a revisit repeats, or null."""
    # Made of seconds since 1970, whatever the session's time zone.
    captured = F.date_format(F.to_utc_timestamp(F.timestamp_seconds(F.coalesce("seconds", F.lit(0))), F.current_timezone()),
                             "yyyy-MM-dd'T'HH:mm:ss'Z'")
    name = lambda i: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">"))
    block = F.concat(F.lit(HTTP_HEAD.decode()), F.when(original.isNull(), F.col("payload")).otherwise(""))
    fields = [
        ("WARC-Type", F.when(original.isNull(), "response").otherwise("revisit")),
        ("WARC-Record-ID", name(page_id)),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit(NO_URL)), r"[\x00-\x20]", "%20")),
        ("WARC-Date", captured),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(original.isNotNull(), name(original))),
        ("WARC-Profile", F.when(original.isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    # A null field is left out.
    head = F.concat_ws(BREAK, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields])
    return F.concat(head, F.lit(2 * BREAK), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write every page as a WARC record to files under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is
    a response and the others revisit it.  ``pages`` has ``page_id``, ``url`` and ``html``;
    null html is an empty payload, and a null url reads about:blank.  Pages carry no capture
    time, so ``captured_at``, if there is one, or else the id, which grows with time, stands
    for seconds since 1970.  Rows that repeat the largest id are all responses, and a null
    id is smaller than any other.
    """
    seconds = "captured_at" if "captured_at" in pages.columns else "page_id"
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"),
                        F.col(seconds).try_cast("long").alias("seconds")).withColumn("digest", _base32_sha1(F.col("payload")))
    sizes = rows.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"),
                                       F.max(F.octet_length("payload")).alias("bytes"))
    copied = materialize(sizes.where((F.col("n") > 1) & (F.col("bytes") >= least_bytes)).drop("n", "bytes"), "copied")
    most = rows.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    original = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    records = rows.join(copied, "digest", "left").select(_record(F.col("page_id"), original).alias("value"))
    # A record ends in two line breaks, as a line of this file does.
    records.write.option("lineSep", 2 * BREAK).option("maxRecordsPerFile", max(1, int(FILE_BYTES / (most + 1024)))).text(path)


def read_records(data: bytes) -> Iterator[tuple[int, int, dict, bytes]]:
    """Records of one archive file: offset, length, header fields and block."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:head_end].decode().split(BREAK)[1:])
        end = head_end + 4 + int(fields["Content-Length"])
        yield at, end - at, fields, data[head_end + 4 : end]
        at = end + 4


def url_key(url: str) -> str:
    """The URL with its host turned round, so that pages of a domain sort together."""
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix(f"<{RECORD_ID}").removesuffix(">")
    return int(number) if number else None


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted runs with a loser tree: every inner node keeps the loser of its match,
    so after a winner leaves only the matches on its path are played again."""
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    n = len(runs)
    # An empty run loses to all others; ties go to the earlier run.
    rank = lambda i: (heads[i] is None, heads[i] or (), i)
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if rank(a) < rank(b) else (b, a)
    winner = winners[1] if n > 1 else 0
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + n) // 2
        while node:
            if rank(losers[node]) < rank(winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """Index of all records under ``path``, ordered by URL key, capture time and page.

    Columns: ``url_key``, ``captured_at``, ``page_id``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` (both measured on the stored payload; a revisit
    has none, so it gives the stated digest and null), ``file``, ``offset``, ``length``.
    """
    names = [f.split()[0] for f in INDEX.split(", ")]

    def index(batches):
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                run = []
                for offset, length, fields, block in read_records(data):
                    payload, kind = block[len(HTTP_HEAD) :], fields["WARC-Type"]
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    original = _page(fields.get("WARC-Refers-To"))
                    run.append([url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), kind,
                                original, digest if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                len(payload) if kind == "response" else None, file, offset, length])
                run.sort(key=lambda r: (r[0], r[1], r[8]))
                yield _frame(run)

    def merge(batches):
        runs: dict[str, list] = {}
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                runs.setdefault(row[7], []).append((row[0], row[1], row[7], row[8], row))
        some = []
        for *_, row in merge_runs(list(runs.values())):
            some.append(row)
            if len(some) == 10_000:
                yield _frame(some)
                some = []
        if some:
            yield _frame(some)

    def _frame(rows):
        frame = pd.DataFrame(rows, columns=names, dtype=object)
        return frame.astype({c: "Int64" for c in ("page_id", "refers_to", "payload_bytes", "offset", "length")})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    runs = materialize(files.mapInPandas(index, INDEX), "runs")
    # File and offset split the captures of a URL, too.  Each run arrives sorted.
    ranges = runs.repartitionByRange(runs.count() // RANGE_ROWS + 1, "url_key", "captured_at", "file", "offset")
    dealt = ranges.sortWithinPartitions("file", "url_key", "captured_at", "offset")
    return dealt.mapInPandas(merge, INDEX)


def archived_pages(history: DataFrame) -> DataFrame:
    """What the archive holds of each page: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` and ``refers_to``.  A revisit
    takes its payload's size from the response it refers to."""
    # Read twice, merged once.
    history = materialize(history, "history")
    stored = history.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("stored_bytes"))
    return history.join(stored, "payload_digest", "left").select(
        "page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
