"""Remove byte passages that an earlier document already holds.

A passage is a window of 50 bytes; each byte inside a window that also starts in a
document with a smaller id goes. Windows are compared by suffix sorting, in
parallel over buckets of equal windows:

1. Whole copies of a text are settled first: only the copy with the smallest id
   takes part, all others lose every byte.
2. Each window is assigned its anchor: the 16 bytes within it that hash lowest.
   Equal windows have equal anchors, so only windows whose anchor occurs in several
   texts can repeat. Hashes of anchors, packed per bucket, are enough to find those.
3. The windows of repeated anchors are sorted by ``suffix_sort``, first within a
   task's own texts, which settles all but the earliest copy there; the earliest
   copies then meet in the bucket of their anchor.

A passage shared by a large part of the corpus thus reaches its bucket once per
group of texts, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.suffix_sort import byte_words, sorted_windows
from courtline.llm.textarrays import binary_column, mixed, text_slices
from courtline.sources.storage import stage

ANCHOR = 16
#: Bytes of text per bucket of anchors; windows and bytes of text that a task sorts at once.
BUCKET_BYTES = 4 << 20
SORT_WINDOWS = 1 << 18
SORT_BYTES = 16 << 20


def _anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All window starts of a slice that lie within one text, the anchor of each, and all anchor hashes by position."""
    words = byte_words(data)
    n = len(data) - window + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = mixed(words[: len(data) - ANCHOR + 1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ words[8:])
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = window - ANCHOR + 1, 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: len(low) - (span - reach)], low[span - reach :])
    inside = np.zeros(len(data) + 1, np.int32)
    usable = offsets[1:] - offsets[:-1] >= window
    np.add.at(inside, offsets[:-1][usable], 1)
    np.add.at(inside, offsets[1:][usable] - window + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:n]))
    return starts, (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def _short(hashes: np.ndarray) -> np.ndarray:
    """32 bits of a hash that do not decide its bucket."""
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _bucketed(bucket: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    order = np.argsort(bucket, kind="stable")
    columns = [c[order] for c in columns]
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield int(bucket[order[a]]), [c[a:b] for c in columns]


def _anchor_rows(window: int, buckets: int):
    """Anchors of each text, packed by bucket. Those met in several texts here are known to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            found, texts = [], []
            for row, _, data, offsets in text_slices(batch["text"]):
                _, anchors, hashes = _anchors(data, offsets, window)
                anchors = anchors[np.flatnonzero(np.diff(anchors, prepend=-1))]
                found.append(hashes[anchors])
                texts.append(keys[row + np.searchsorted(offsets, anchors, "right") - 1])
            found, texts = np.concatenate(found or [np.zeros(0, np.uint64)]), np.concatenate(texts or [np.zeros(0, np.int64)])
            order = np.lexsort((texts, found))
            found, texts = found[order], texts[order]
            once = np.ones(len(found), bool)
            once[1:] = (found[1:] != found[:-1]) | (texts[1:] != texts[:-1])
            found, texts = found[once], texts[once]
            first = np.ones(len(found), bool)
            first[1:] = found[1:] != found[:-1]
            known = ~first
            known[:-1] |= known[1:]
            bucket = (found >> np.uint64(32)).astype(np.int64) % buckets
            rows = [(b, False, h, t) for b, (h, t) in _bucketed(bucket[first], [_short(found[first]), texts[first]])]
            rows += [(buckets + b, True, h, t) for b, (h, t) in _bucketed((texts % buckets)[known], [_short(found[known]), texts[known]])]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.bool_()),
                binary_column([r[2] for r in rows]), binary_column([r[3] for r in rows]),
            ], names=["bucket", "known", "hashes", "texts"])

    return run


def _joined(batches: list[pa.RecordBatch], column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for b in batches for x in b[column]), kind)


def _repeated_anchors(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text its anchors that another text has as well."""
    batches = list(batches)
    hashes, texts = _joined(batches, "hashes", np.uint32), _joined(batches, "texts", np.int64)
    if not batches[0]["known"][0].as_py():
        order = np.lexsort((texts, hashes))
        hashes, texts = hashes[order], texts[order]
        group = np.cumsum(np.diff(hashes, prepend=hashes[0]) != 0)
        other = np.diff(texts, prepend=texts[0]) != 0
        other[1:] &= group[1:] == group[:-1]
        several = np.bincount(group, weights=other)[group] > 0
        hashes, texts = hashes[several], texts[several]
    yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(hashes.view(np.int32))], names=["key", "anchor"])


def _window_rows(window: int, buckets: int):
    """Windows with repeated anchors: spans settled here, and contexts of the earliest windows by bucket."""

    def settle(pieces: list) -> pa.RecordBatch:
        data = np.concatenate([p[0] for p in pieces])
        base = np.cumsum([0, *(len(p[0]) for p in pieces)])
        starts = np.concatenate([p[1] + b for p, b in zip(pieces, base)])
        anchors = np.concatenate([p[2] + b for p, b in zip(pieces, base)])
        hashes, docs, place = (np.concatenate([p[k] for p in pieces]) for k in (3, 4, 5))
        early = _earliest(data, starts, docs, window)
        # Runs of windows with one answer, and one anchor if it is still open, become a row each.
        cut = np.ones(len(starts), bool)
        cut[1:] = (np.diff(starts) != 1) | (np.diff(anchors) != 0) & early[1:] | (np.diff(docs) != 0) | (early[1:] != early[:-1])
        head = np.flatnonzero(cut)
        size = np.diff(np.append(head, len(starts)))
        raw = data.tobytes()
        context = [raw[s : s + n + window - 1] if e else None for s, n, e in zip(starts[head].tolist(), size.tolist(), early[head].tolist())]
        bucket = np.where(early[head], (hashes[head] >> np.uint64(32)).astype(np.int64) % buckets, buckets + docs[head] % buckets)
        return pa.RecordBatch.from_arrays([
            pa.array(bucket.astype(np.int32)), pa.array(docs[head]), pa.array(place[head]), pa.array(size), pa.array(context, pa.binary()),
        ], names=["bucket", "doc_id", "first", "windows", "context"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held, size = [], 0, 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, _, data, offsets in text_slices(batch["text"]):
                starts, anchors, hashes = _anchors(data, offsets, window)
                bounds = np.searchsorted(starts, offsets)
                keep = np.zeros(len(starts), bool)
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    repeated = batch["anchors"][row + k].values.to_numpy().view(np.uint32)
                    keep[a:b] = np.isin(_short(hashes[anchors[a:b]]), repeated)
                starts, anchors = starts[keep], anchors[keep]
                doc = np.searchsorted(offsets, starts, "right") - 1
                if len(starts):
                    pieces.append((data, starts, anchors, hashes[anchors], ids[row + doc], starts - offsets[doc]))
                    held += len(starts)
                    size += len(data)
                if held >= SORT_WINDOWS or size >= SORT_BYTES:
                    yield settle(pieces)
                    pieces, held, size = [], 0, 0
        if pieces:
            yield settle(pieces)

    return run


def _earliest(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """True for each window that occurs in no document with a smaller id."""
    order, new = sorted_windows(data, starts, window)
    least = np.minimum.reduceat(docs[order], np.flatnonzero(new))
    early = np.empty(len(starts), bool)
    early[order] = docs[order] == least[np.cumsum(new) - 1]
    return early


def _late_windows(window: int):
    """Runs of windows of a bucket that a document with a smaller id has, too."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        docs, first, size = (table[c].to_numpy() for c in ("doc_id", "first", "windows"))
        if table["context"].null_count < len(docs):
            data = np.frombuffer(b"".join(table["context"].to_pylist()), np.uint8)
            row = np.repeat(np.arange(len(size)), size)
            within = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            starts = within + np.repeat(np.cumsum(size + window - 1) - size - window + 1, size)
            late = np.flatnonzero(~_earliest(data, starts, docs[row], window))
            head = np.flatnonzero((np.diff(late, prepend=-2) != 1) | (np.diff(row[late], prepend=-1) != 0))
            docs, first = docs[row[late[head]]], first[row[late[head]]] + within[late[head]]
            size = np.diff(np.append(head, len(late)))
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(first), pa.array(first + size + window - 1)], names=["doc_id", "start", "end"])

    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of each text and cut them out."""
    for batch in batches:
        spans, kept, sizes = [], [], []
        for text, found, copy in zip(batch["text"], batch["found"], batch["copy"].to_pylist()):
            raw = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            change = np.zeros(len(raw) + 1, np.int32)
            if copy:
                change[0] = 1
            elif found.is_valid:
                np.add.at(change, found.values.field("start").to_numpy(), 1)
                np.add.at(change, found.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            edge = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            spans.append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
            kept.append(raw[~gone])
            sizes.append(len(raw))
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), binary_column(kept),
        ], names=["doc_id", "n_bytes", "spans", "kept"])


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every passage of ``window`` bytes (32 to 64) that a document with a smaller id holds, too.

    ``docs`` needs a unique integer ``doc_id`` and ``text``; other columns are
    ignored. Passages are judged on the given texts, not on what is left of them,
    and never cross documents.

    Returns one row per document: ``doc_id``, ``n_bytes`` of its UTF-8 text,
    ``spans`` (maximal removed runs: start, end) and ``kept`` (the remaining bytes;
    a cut may fall inside a character). A NULL text is empty. Rows with a NULL
    ``doc_id`` are left out. Rows that repeat an id count as one document: they lose
    nothing to each other unless their texts are equal and an earlier id has them.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    keys = texts.select("doc_id", F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("check"), F.octet_length("text").cast("long").alias("n"))
    keys = stage(keys.where(F.col("n") >= window), "text-keys")
    buckets = 1 + (keys.agg(F.sum("n")).first()[0] or 0) // BUCKET_BYTES
    heads = keys.groupBy("key", "check", "n").agg(F.min("doc_id").alias("first"))
    copies = keys.join(heads, ["key", "check", "n"]).where("doc_id > first").select("doc_id", F.lit(True).alias("copy"))

    anchors = texts.select(F.xxhash64("text").alias("key"), "text").mapInArrow(_anchor_rows(window, buckets), "bucket int, known boolean, hashes binary, texts binary")
    repeated = anchors.groupBy("bucket").applyInArrow(_repeated_anchors, "key long, anchor int")
    marked = repeated.groupBy("key").agg(F.collect_set("anchor").alias("anchors")).join(heads, "key").select(F.col("first").alias("doc_id"), "anchors")
    windows = texts.join(marked, "doc_id").mapInArrow(_window_rows(window, buckets), "bucket int, doc_id long, first long, windows long, context binary")
    late = windows.groupBy("bucket").applyInArrow(_late_windows(window), "doc_id long, start long, end long")
    spans = late.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return texts.join(spans, "doc_id", "left").join(copies, "doc_id", "left").mapInArrow(
        _kept, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
