"""Chat conversations as training text, with the spans that count towards the loss.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Strings that a tokenizer may take for
control tokens are broken up inside roles and texts by a backslash after their first
character, and one that already has backslashes there gets one more, so the original is
always recovered.

A batch of turns is assembled by columns: the lengths of all segments give their offsets,
and the bytes are gathered from one pool into one preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and other common chat templates.
CONTROL = (TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>",
           "<</SYS>>")
_AFTER_FIRST = "|".join(re.escape(c[1:]) for c in sorted(CONTROL, key=len, reverse=True))
PLAIN, ESCAPED = rf"([<\[])(\\*)({_AFTER_FIRST})", rf"([<\[])\\(\\*)({_AFTER_FIRST})"
TRAINED_ROLE = "assistant"
# Bytes that are gathered in one step.
BYTES_AT_ONCE = 1 << 22
PART = "conv_id long, part long, formatted string, loss_spans array<struct<start: int, end: int>>"


def unescape(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2\3", text)


def _bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each value begins and the last one ends."""
    strings = pa.concat_arrays([strings.cast(pa.large_string())])
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """Format turns: the buffer, the offset of each turn (and the end), and the start and
    end of each turn's text."""
    escaped = [pc.replace_substring_regex(pc.fill_null(x, ""), PLAIN, r"\1\\\2\3") for x in (roles, texts)]
    marks = np.frombuffer("".join((TURN, TEXT, END)).encode(), np.uint8)
    (role_bytes, role_at), (text_bytes, text_at) = map(_bytes_and_offsets, escaped)
    pool = np.concatenate([marks, role_bytes, text_bytes])

    n, sizes = len(roles), np.array([len(TURN), len(TEXT), len(END)])
    starts = np.cumsum(sizes) - sizes
    constant = lambda v: np.full(n, v, np.int64)
    role_from, text_from = marks.size, marks.size + role_bytes.size
    source = np.stack([constant(starts[0]), role_from + role_at[:-1], constant(starts[1]), text_from + text_at[:-1],
                       constant(starts[2])], 1).ravel()
    length = np.stack([constant(sizes[0]), np.diff(role_at), constant(sizes[1]), np.diff(text_at), constant(sizes[2])], 1)
    end = np.cumsum(length.ravel())
    begin = end - length.ravel()

    total = int(end[-1]) if n else 0
    buffer = pa.allocate_buffer(total)
    out = np.frombuffer(buffer, np.uint8)
    for low in range(0, total, BYTES_AT_ONCE):
        high = min(total, low + BYTES_AT_ONCE)
        some = slice(np.searchsorted(end, low, "right"), np.searchsorted(begin, high, "left"))
        here = np.minimum(end[some], high) - np.maximum(begin[some], low)
        out[low:high] = pool[np.repeat(source[some] - begin[some], here) + np.arange(low, high)]
    return buffer, np.r_[begin[::5], total], np.stack([begin[3::5], end[3::5]], 1)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversations.

    Returns ``conv_id``, ``part``, the ``formatted`` text and ``loss_spans``, the byte
    ranges of it that hold an assistant's text.  A long conversation comes in several parts,
    to be joined in the order of ``part``: turns are dealt out by conversation and turn, so
    one that holds much of the table spreads over many tasks.  Null texts and roles are
    empty; null turns come first; rows of one turn follow in order of role and text, and
    repeated rows each count.  Rows without ``conv_id`` form one conversation.  Other
    columns are not read.
    """

    def build(batches):
        part = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not len(batch):
                continue
            ids, roles, texts = batch.column(0), batch.column(1), batch.column(2)
            buffer, turn_at, text_at = assemble(roles, texts)
            # A conversation's rows follow each other; null ids sort first.
            number = pc.fill_null(ids, 0).to_numpy()
            known = pc.is_valid(ids).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (known[1:] != known[:-1])])
            trained = np.flatnonzero(pc.fill_null(pc.equal(roles, TRAINED_ROLE), False).to_numpy(zero_copy_only=False))
            owner = np.searchsorted(first, trained, "right") - 1
            spans = (text_at[trained] - turn_at[first][owner][:, None]).astype(np.int32)
            spans_at = np.searchsorted(trained, np.r_[first, len(ids)]).astype(np.int32)
            offsets = np.r_[turn_at[first], turn_at[-1]].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(first)), pa.array(part + np.arange(first.size)),
                pa.StringArray.from_buffers(first.size, pa.py_buffer(offsets), buffer),
                pa.ListArray.from_arrays(pa.array(spans_at), pa.StructArray.from_arrays(
                    [pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])),
            ], ["conv_id", "part", "formatted", "loss_spans"])
            part += first.size

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(build, PART)


class _Digest:
    """What is read back of one conversation, part by part."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, spans: list) -> None:
        self.formatted_chars += len(formatted)
        for turn in formatted.split(END)[:-1]:
            role, text = turn.removeprefix(TURN).split(TEXT)
            self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            self.n_turns += 1
        raw = formatted.encode()
        for span in spans:
            text = unescape(raw[span["start"] : span["end"]].decode())
            self.loss.update(text.encode())
            self.loss_chars += len(text)

    def row(self) -> list:
        return [self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars]


def read_conversations(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row per ``conv_id`` with ``n_turns``,
    ``turns_sha256`` (of role, line break, text and line break of every turn),
    ``loss_chars`` and ``loss_sha256`` of the text in the loss spans, and
    ``formatted_chars``.  Parts stream through in order, so none needs the whole
    conversation in memory."""
    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches):
        now, found = None, None
        for batch in batches:
            done = []
            for conv_id, formatted, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if found is None or conv_id != now:
                    if found:
                        done.append([now, *found.row()])
                    now, found = conv_id, _Digest()
                found.add(formatted, spans)
            yield from _rows(done)
        if found:
            yield from _rows([[now, *found.row()]])

    def _rows(done):
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i in (2, 4) else pa.int64())
                                              for i, c in enumerate(zip(*done))], ["conv_id", *columns])

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "formatted", "loss_spans")
    return ordered.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
