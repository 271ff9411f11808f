"""Token ids of a corpus as compressed files, in ascending order of document ids or of a column for training order.

A file set is a Parquet folder. Each row is a segment: some whole documents in
order, one frequency table for their ids, and independent blocks of ids packed by
``interleaved_ans``. Segments are written and read in parallel.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.interleaved_ans import BLOCK, decode_block, decoding_table, encode_block, frequency_table

#: Ids per segment, words that a task remembers with their ids, and bytes of text that it encodes at once.
SEGMENT = 4 * BLOCK
KNOWN_WORDS = 500_000
SLICE_BYTES = 8 << 20

#: Letters below this one have one form in any normalization.
LATIN_END = "\u0250"
#: Marks that, behind a word, are mostly tokens of their own.
END_MARKS = ".,;:!?#$%&*"

_BLOCK_TYPE = pa.struct([("n", pa.int64()), ("states", pa.binary()), ("bounds", pa.list_(pa.int64())), ("words", pa.binary()), ("crc32", pa.int64())])
FILE_SCHEMA = (
    "part int, segment int, tokens long, doc_ids array<long>, lengths array<long>, symbols binary, shares binary, "
    "blocks array<struct<n: long, states: binary, bounds: array<long>, words: binary, crc32: long>>"
)


class TextEncoder:
    """Encode whole texts; each distinct word only once, where the tokenizer treats words by themselves."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.wordwise = ids("Ab \n ab.c\td\r\v\fe") == ids("Ab") + ids("ab.c") + ids("d") + ids("e") and not ids(" ")
        #: Ids of the marks met behind words so far.
        self.ends = {end: self._ids([end])[0] for end in ["", *END_MARKS, "!!", "$$$", ",%%%", END_MARKS]}
        self.known: dict[str, bytes] = {"": b""}
        #: How the model spells letters beyond ASCII.
        self.letters = {}
        if self.wordwise:
            self.letters = {ord(c): "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in map(chr, range(170, ord(LATIN_END))) if c.isalpha()}
        #: Whether case makes no difference and marks behind a word have the ids that they have alone.
        self.stems = self.wordwise and all(self._ids(["Abñé" + end])[0] == self._stem_ids("abñé") + ids for end, ids in self.ends.items())

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _stem_ids(self, stem: str) -> bytes:
        """Ids of a lower-case word of Latin letters, straight from the tokenizer's model: nothing is left to normalize or split."""
        found = self.known.get(stem)
        if found is None:
            word = stem if stem.isascii() else stem.translate(self.letters)
            found = self.known[stem] = array("I", [x.id for x in self.tokenizer.model.tokenize(word)]).tobytes()
        return found

    def _learn(self, words: set[str]) -> None:
        """Find the ids of new words, by way of their stems where these decide them."""
        if len(self.known) + len(words) > KNOWN_WORDS:
            self.known = {"": b""}
        others = []
        for word in words:
            stem = word.rstrip(END_MARKS)
            lower = stem.lower()
            if self.stems and lower.isalpha() and max(lower) < LATIN_END:
                end = word[len(stem) :]
                if end not in self.ends:
                    marks = self._ids([end])[0]
                    if len(end) > 8:  # long runs seldom repeat
                        self.known[word] = self._stem_ids(lower) + marks
                        continue
                    self.ends[end] = marks
                self.known[word] = self._stem_ids(lower) + self.ends[end]
            else:
                others.append(word)
        self.known.update(zip(others, self._ids(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        if not self.wordwise:
            return self._ids(texts)
        words = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        found = [list(map(self.known.get, w)) for w in words]
        missing = [k for k, ids in enumerate(found) if None in ids]
        if missing:
            self._learn({w for k in missing for w, ids in zip(words[k], found[k]) if ids is None})
            for k in missing:
                found[k] = [x if x is not None else self.known[w] for w, x in zip(words[k], found[k])]
        return [b"".join(ids) for ids in found]

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        """As ``encode``, for many texts at once."""
        if not self.wordwise:
            return self._ids(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        # Python sees each distinct word once; Arrow puts the ids of all words in line.
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.to_pylist()
        found = list(map(self.known.get, distinct))
        if None in found:
            self._learn({w for w, ids in zip(distinct, found) if ids is None})
            found = [self.known[w] if ids is None else ids for w, ids in zip(distinct, found)]
        line = pa.array(found, pa.large_binary()).take(places.indices)
        if not len(line):
            return [b""] * len(texts)
        _, ends, ids = line.buffers()
        bounds = np.frombuffer(ends, np.int64)[np.asarray(words.offsets)].tolist()
        ids = memoryview(ids or b"")
        return [bytes(ids[a:b]) for a, b in zip(bounds, bounds[1:])]


def _segments(tokenizer, end_id: int):
    def segment(part: int, number: int, docs: list[int], pieces: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(pieces), np.uint32)
        symbols, shares = frequency_table(ids)
        blocks = [encode_block(ids[k : k + BLOCK], symbols, shares) for k in range(0, len(ids), BLOCK)]
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)]), pa.array([docs], pa.list_(pa.int64())),
            pa.array([[len(p) // 4 for p in pieces]], pa.list_(pa.int64())), pa.array([symbols.tobytes()]), pa.array([shares.tobytes()]),
            pa.array([blocks], pa.list_(_BLOCK_TYPE)),
        ], names=["part", "segment", "tokens", "doc_ids", "lengths", "symbols", "shares", "blocks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder(tokenizer.value), TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32).tobytes()
        number, docs, pieces, held = 0, [], [], 0
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            full = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), len(batch)]
            for first, last in zip(cuts, cuts[1:]):
                found = encoder.encode_column(texts[first:last])
                for doc, ids in zip(batch["doc_id"][first:last].to_pylist(), found):
                    docs.append(doc)
                    pieces.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= SEGMENT:
                        yield segment(part, number, docs, pieces)
                        number, docs, pieces, held = number + 1, [], [], 0
        if docs:
            yield segment(part, number, docs, pieces)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, order: str = "doc_id") -> None:
    """Encode every whole text, add ``end_id``, and write the ids to a new folder ``path``.

    ``docs`` needs ``doc_id`` (integer), ``text`` and the integer column ``order``, by which the
    documents lie in the files; other columns are ignored. A
    NULL text is empty; rows without a place in the order come first, and rows that share one
    are ordered by text. An empty table gives a file set without segments.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col(order).cast("long").alias("place"))
    ordered = texts.repartitionByRange("place").sortWithinPartitions("place", "text").drop("place")
    ordered.mapInArrow(_segments(tokenizer, end_id), FILE_SCHEMA).write.parquet(path)


def _decoded(with_ids: bool):
    return lambda batches: _documents(batches, with_ids)


def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            one = {name: batch[name][row].as_py() for name in batch.schema.names}
            symbols, shares = np.frombuffer(one["symbols"], np.uint32), np.frombuffer(one["shares"], np.uint32)
            slots = decoding_table(shares)
            ids = np.concatenate([decode_block(b, symbols, shares, slots) for b in one["blocks"]])
            bounds = np.cumsum([0, *one["lengths"]])
            n = len(one["doc_ids"])
            raw = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([
                pa.array([one["part"]] * n, pa.int32()), pa.array([one["segment"]] * n, pa.int32()), pa.array(one["doc_ids"], pa.int64()),
                pa.array(bounds[:-1]), pa.array(np.diff(bounds)), pa.array(list(map(zlib.crc32, raw)), pa.int64()), pa.array(raw if with_ids else [None] * n, pa.binary()),
            ], names=["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a file set: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``.

    ``start`` is the number of ids of all documents before it. ``ids`` holds
    little-endian 32-bit numbers; without ``with_ids`` it is NULL. Every block is
    checked against its checksum; a damaged one fails the job.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    segments = files.select("part", "segment", "tokens")
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("parts_before"))
    starts = segments.withColumn("segments_before", before(Window.partitionBy("part").orderBy("segment"))).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("parts_before") + F.col("segments_before")).alias("before"))
    decoded = files.mapInArrow(_decoded(with_ids), "part int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long, ids binary")
    return decoded.join(starts, ["part", "segment"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids")
