"""Term frequencies by single-pass in-memory indexing.

A task counts terms in memory, as a block of postings per language and source. When the
block is full, it leaves the task as a run sorted by term. Runs are dealt out by
term; each shard merges its runs, which Spark's external sort does through a heap and
with spilling, and adds up what they say of one term. So no vocabulary is ever held in whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.textarrays import slices

#: Postings that a block holds before it is sent on as a run.
BLOCK_POSTINGS = 400_000
RUN_ROWS = 50_000

#: ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_RUN = "lang string, term string, source string, occurrences long, documents long"


def terms(text: str) -> list[bytes]:
    """The terms of a text: runs of letters and non-ASCII characters, A-Z read as a-z."""
    return text.encode().translate(_TERM_BYTES).split()


def _run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The postings of a block in order of language, term and source."""
    postings = sorted((lang, term, source, n, documents[term]) for (lang, source), (counts, documents) in block.items() for term, n in counts.items())
    for first in range(0, len(postings), RUN_ROWS):
        lang, term, source, n, documents = zip(*postings[first : first + RUN_ROWS])
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(term, pa.binary()).cast(pa.string()), pa.array(source), pa.array(n, pa.int64()), pa.array(documents, pa.int64())],
            names=["lang", "term", "source", "occurrences", "documents"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, held = {}, 0
    for batch in slices(batches, 200):
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].to_pylist()):
            counts, documents = block.setdefault((lang, source), (Counter(), Counter()))
            found, before = terms(text), len(counts)
            counts.update(found)
            documents.update(set(found))
            held += len(counts) - before
            if held > BLOCK_POSTINGS:
                yield from _run(block)
                block, held = {}, 0
    yield from _run(block)


def _firsts(columns: list[pa.ChunkedArray]) -> np.ndarray:
    """Positions at which any of the columns differs from the row before."""
    rows = len(columns[0])
    new = np.zeros(max(0, rows - 1), bool)
    for column in columns:
        codes = column.combine_chunks().dictionary_encode().indices.to_numpy()
        new |= codes[1:] != codes[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1]) if rows else np.zeros(0, int)


def _merged(least_documents: int):
    """Add up the sorted runs of a shard; one row per term that is in enough documents."""

    def added(table: pa.Table) -> pa.RecordBatch:
        at = _firsts([table["lang"], table["term"], table["source"]])
        sums = {c: np.add.reduceat(table[c].to_numpy(), at) for c in ("occurrences", "documents")}
        table = table.select(["lang", "term", "source"]).take(at)
        of_term = _firsts([table["lang"], table["term"]])
        keep = np.add.reduceat(sums["documents"], of_term) >= least_documents
        sizes = np.diff(np.append(of_term, len(at)))
        inside = np.repeat(keep, sizes)
        source, n = table["source"].combine_chunks().filter(pa.array(inside)), pa.array(sums["occurrences"][inside])
        pairs = pa.StructArray.from_arrays([source, n], names=["source", "occurrences"])
        offsets = np.concatenate([[0], np.cumsum(sizes[keep])]).astype(np.int32)
        heads = table.select(["lang", "term"]).take(of_term[keep]).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(heads[c].combine_chunks() if isinstance(heads[c], pa.ChunkedArray) else heads[c] for c in ("lang", "term")), pa.ListArray.from_arrays(pa.array(offsets), pairs)],
            names=["lang", "term", "sources"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            if not len(table):
                continue
            # The last term may go on in the next batch.
            last = int(_firsts([table["lang"], table["term"]])[-1])
            if last:
                yield added(table.slice(0, last))
            rest = table.slice(last)
        if rest is not None and len(rest):
            yield added(rest)

    return run


def term_frequencies(docs: DataFrame, least_documents: int) -> DataFrame:
    """Occurrences by source of every term that is in at least ``least_documents`` documents of its language.

    ``docs`` needs ``text``, ``lang`` and ``source``, none of them NULL. Returns
    ``lang``, ``term`` and ``sources``, an array of source and occurrences.
    """
    runs = docs.select("lang", "source", "text").mapInArrow(_runs, _RUN)
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.mapInArrow(_merged(least_documents), "lang string, term string, sources array<struct<source: string, occurrences: long>>")
