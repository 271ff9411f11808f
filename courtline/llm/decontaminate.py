"""Find passages of benchmark items in documents.

Each task indexes its documents in shards of whole texts and searches all
benchmark windows in every shard at once. A shard's index holds only runs of
words that all occur in the benchmark and are long enough for a window: no other
word can be part of an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.phrase_index import PhraseIndex
from courtline.llm.textarrays import PUNCTUATION, text_slices, word_hashes

#: Words of documents that share one index, and benchmark words searched at once.
SHARD_WORDS = 1 << 20
BLOCK_WORDS = 1 << 20

RESULT = "doc_id long, n_words long, n_hit long, items array<long>, spans array<struct<first_word: int, end_word: int>>"


def _phrase_block(items: list[tuple[int | None, np.ndarray]], window: int) -> dict:
    """The distinct windows of some items by their length, with the items that hold each."""
    vocabulary = np.unique(np.concatenate([words for _, words in items]))
    holders: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    for item, words in items:
        numbers = np.searchsorted(vocabulary, words) + 1
        size = min(window, len(words))
        for k in range(len(words) - size + 1):
            holders[size][numbers[k : k + size].tobytes()].add(item)
    phrases = {size: (np.frombuffer(b"".join(by), np.int64).reshape(-1, size), [sorted(i for i in x if i is not None) for x in by.values()]) for size, by in holders.items()}
    return {"vocabulary": vocabulary, "phrases": phrases}


def _phrase_blocks(benchmark: DataFrame, window: int) -> list:
    """The benchmark as broadcast blocks of bounded size; one row is on the Spark driver at a time."""
    blocks, items, held = [], [], 0
    spark = benchmark.sparkSession.sparkContext
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").toLocalIterator():
        for _, _, data, offsets in text_slices(pa.array([row[1]])):
            words, _ = word_hashes(data, offsets, PUNCTUATION)
            if len(words):
                items.append((row[0], words))
                held += len(words)
        if held >= BLOCK_WORDS:
            blocks.append(spark.broadcast(_phrase_block(items, window)))
            items, held = [], 0
    if items:
        blocks.append(spark.broadcast(_phrase_block(items, window)))
    return blocks


def _search(words: np.ndarray, offsets: np.ndarray, block: dict, hit: np.ndarray, items: list[set]) -> None:
    """Mark the words of a shard that lie in an occurrence and note the items of each text."""
    vocabulary = block["vocabulary"]
    number = np.searchsorted(vocabulary, words)
    known = vocabulary[np.minimum(number, len(vocabulary) - 1)] == words
    # Runs of known words within one text.
    edge = np.diff(np.concatenate([[False], known, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(words))]
    inner = np.unique(inner[known[inner - 1] & known[inner]])
    starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
    long_enough = ends - starts >= min(block["phrases"])
    starts, ends = starts[long_enough], ends[long_enough]
    if not len(starts):
        return
    # The runs one after the other, a 0 behind each.
    length = ends - starts + 1
    place = np.repeat(starts - np.cumsum(length) + length, length) + np.arange(length.sum())
    text = number[np.minimum(place, len(words) - 1)] + 1
    text[np.cumsum(length) - 1] = 0
    index = PhraseIndex(text)
    change = np.zeros(len(words) + 1, np.int64)
    for size, (phrases, holders) in block["phrases"].items():
        phrase, position = index.find(phrases)
        first = place[position]
        np.add.at(change, first, 1)
        np.add.at(change, first + size, -1)
        pairs = np.unique(np.stack([np.searchsorted(offsets, first, "right") - 1, phrase]), axis=1)
        for doc, p in pairs.T.tolist():
            items[doc].update(holders[p])
    hit |= np.cumsum(change[:-1]) > 0


def _searched(blocks: list):
    def flush(ids: list, words: list, sizes: list) -> pa.RecordBatch:
        words = np.concatenate(words)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        hit, items = np.zeros(len(words), bool), [set() for _ in range(len(offsets) - 1)]
        for block in blocks:
            _search(words, offsets, block.value, hit, items)
        before = np.concatenate([[0], np.cumsum(hit)])
        first = hit & ~np.concatenate([[False], hit[:-1]])
        end = hit & ~np.concatenate([hit[1:], [False]])
        at = offsets[:-1][np.diff(offsets) > 0]
        first[at] |= hit[at]
        end[at[1:] - 1] |= hit[at[1:] - 1]
        first, end = np.flatnonzero(first), np.flatnonzero(end) + 1
        doc = np.searchsorted(offsets, first, "right") - 1
        spans = pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(offsets))).astype(np.int32), pa.StructArray.from_arrays(
            [pa.array((first - offsets[doc]).astype(np.int32)), pa.array((end - offsets[doc]).astype(np.int32))], ["first_word", "end_word"]))
        return pa.RecordBatch.from_arrays([
            pa.concat_arrays(ids), pa.array(np.diff(offsets)), pa.array(before[offsets[1:]] - before[offsets[:-1]]),
            pa.array([sorted(x) for x in items], pa.list_(pa.int64())), spans,
        ], names=["doc_id", "n_words", "n_hit", "items", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, sizes, held = [], [], [], 0
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                own, at = word_hashes(data, offsets, PUNCTUATION)
                ids.append(batch["doc_id"][row:end])
                words.append(own)
                sizes.append(np.diff(at))
                held += len(own)
                if held >= SHARD_WORDS:
                    yield flush(ids, words, sizes)
                    ids, words, sizes, held = [], [], [], 0
        if ids:
            yield flush(ids, words, sizes)

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of ``window`` words of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. A word is a run of letters, digits and
    non-ASCII characters; A-Z count as a-z. An item shorter than the window is
    searched as a whole.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence), ``items`` (ids with an occurrence, ascending) and
    ``spans`` (merged runs of hit words, to be removed: first word, end word). NULL
    texts have no words; an item with a NULL id is searched but not listed; repeated
    rows count as often as they occur. Without items nothing is hit.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_searched(_phrase_blocks(benchmark, window)), RESULT)
