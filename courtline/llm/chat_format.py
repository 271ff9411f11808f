"""Format conversations for training, with a loss mask over what the assistant says.

Each turn becomes ``<s>`` role ``[INST]`` text ``</s>``. Such control strings inside
a role or text get a backslash behind their first character, and those that look
escaped already one more, so the texts can be read back exactly.

A batch is assembled by columns: the lengths of all headers and contents give
their places by a running sum, and every byte is copied into one buffer that the
resulting Arrow column uses as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "<s>", "[INST]", "</s>"
_CONTROL = r"(s>|/s>|INST\]|/INST\])"
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)</s>", re.DOTALL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)

#: Formatted bytes after which a conversation goes on in another row.
PART_BYTES = 16 << 20

FORMATTED = "conv_id long, part int, text string, n_turns long, loss array<struct<start: long, end: long>>"


def _escaped(column: pa.Array) -> pa.Array:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    return pc.replace_substring_regex(column, r"([<\[])(\\*)" + _CONTROL, r"\1\\\2\3")


def unescaped(text: str) -> str:
    """The text before it was formatted."""
    return _ESCAPED.sub(r"\1\2\3", text)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns as one buffer, the offset of each turn in it, and the offsets of its five segments."""
    marks = [np.frombuffer(m.encode(), np.uint8) for m in (BEGIN, MIDDLE, END)]
    role_bytes, role_at = _bytes_of(_escaped(roles))
    text_bytes, text_at = _bytes_of(_escaped(texts))
    source = np.concatenate([*marks, role_bytes, text_bytes])
    mark_at = np.cumsum([0, *map(len, marks)])
    n = len(roles)
    begin = np.empty((n, 5), np.int64)
    length = np.empty((n, 5), np.int64)
    for column, (at, size) in enumerate((
        (mark_at[0], len(BEGIN)), (mark_at[3] + role_at[:-1], np.diff(role_at)), (mark_at[1], len(MIDDLE)),
        (mark_at[3] + len(role_bytes) + text_at[:-1], np.diff(text_at)), (mark_at[2], len(END)),
    )):
        begin[:, column], length[:, column] = at, size
    ends = np.cumsum(length)
    starts = ends - length.reshape(-1)
    out = source[np.repeat(begin.reshape(-1) - starts, length.reshape(-1)) + np.arange(ends[-1] if n else 0)]
    starts = starts.reshape(n, 5)
    return out, np.append(starts[:, 0], len(out)), starts


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation and turn; a conversation may go on in the next batch."""
    held: list[tuple] = []
    part = 0

    def flush() -> pa.RecordBatch:
        conv = held[0][0]
        text, turns, loss, chars = b"".join(h[1] for h in held), sum(h[2] for h in held), [], 0
        for _, _, _, spans, size in held:
            loss += [{"start": a + chars, "end": b + chars} for a, b in spans]
            chars += size
        return pa.RecordBatch.from_arrays([
            pa.array([conv], pa.int64()), pa.array([part], pa.int32()), pa.array([text]).cast(pa.string()), pa.array([turns], pa.int64()),
            pa.array([loss], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ], names=["conv_id", "part", "text", "n_turns", "loss"])

    for batch in batches:
        for first in range(0, len(batch), 2000):
            rows = batch.slice(first, 2000)
            out, at, starts = assemble(rows["role"], rows["text"])
            chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
            convs = rows["conv_id"].to_numpy()
            speaks = pc.fill_null(pc.equal(rows["role"], "assistant"), False).to_numpy(zero_copy_only=False)
            bounds = np.flatnonzero(np.concatenate([[True], convs[1:] != convs[:-1], [True]]))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if held and (held[0][0] != convs[a] or sum(len(h[1]) for h in held) >= PART_BYTES):
                    yield flush()
                    part = part + 1 if held[0][0] == convs[a] else 0
                    held = []
                low = chars[at[a]]
                own = starts[a:b][speaks[a:b]]
                spans = np.stack([chars[own[:, 3]], chars[own[:, 4]]], axis=1) - low
                held.append((convs[a], out[at[a] : at[b]].tobytes(), b - a, spans.tolist(), int(chars[at[b]] - low)))
    if held:
        yield flush()


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``text``, ``n_turns`` and ``loss`` (spans of code points: the
    assistant's texts). Turns are ordered by ``turn`` (NULL first), then role and text;
    repeated rows stay. A NULL role or text is empty; rows with a NULL ``conv_id`` are
    left out. A conversation of more than about 16 MB continues in further parts.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(_formatted, FORMATTED)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    row = lambda: pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((conv, turns, said.hexdigest(), learned, loss.hexdigest(), size), kinds)], names=names)
    conv = None
    for batch in batches:
        for one in batch.to_pylist():
            if one["conv_id"] != conv:
                if conv is not None:
                    yield row()
                conv, turns, learned, size, said, loss = one["conv_id"], 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for role, text in _TURN.findall(one["text"]):
                said.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                turns += 1
            for span in one["loss"]:
                text = unescaped(one["text"][span["start"] : span["end"]])
                loss.update(text.encode())
                learned += len(text)
            size += len(one["text"])
    if conv is not None:
        yield row()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, learned text and sizes, as counts and digests."""
    rows = formatted.select("conv_id", "part", "text", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return rows.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
