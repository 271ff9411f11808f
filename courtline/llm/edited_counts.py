"""Token counts that follow edits without encoding a whole text again.

A text is cut at white space into leaves of some hundred characters. A segment tree
over them keeps the number of characters and tokens below each node. An edit is
located through the character sums; only the leaves that it touches are encoded
again, with the neighbour that now joins them without white space between, and the
sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.token_files import TextEncoder

LEAF_CHARS = 400
EDITS = "array<struct<position: long, removed: long, inserted: string>>"


def _cut(text: str) -> list[str]:
    """Pieces of a text; each but the first begins with a blank or line break."""
    pieces, start = [], 0
    while len(text) - start > LEAF_CHARS:
        ends = [e for e in (text.find(" ", start + LEAF_CHARS), text.find("\n", start + LEAF_CHARS)) if e >= 0]
        if not ends:
            break
        pieces.append(text[start : min(ends)])
        start = min(ends)
    return [*pieces, text[start:]]


class TokenTree:
    """Segment tree over the pieces of one text."""

    def __init__(self, pieces: list[str], tokens: list[int], count: Callable[[list[str]], list[int]]):
        self.pieces, self.count, self.encoded = pieces, count, 0
        self.size = 1 << (len(pieces) - 1).bit_length()
        self.sums = [(0, 0)] * self.size + [(len(p), n) for p, n in zip(pieces, tokens)] + [(0, 0)] * (self.size - len(pieces))
        for node in reversed(range(1, self.size)):
            self._add(node)

    def _add(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def _leaf(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position, and the position within it."""
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.sums[node][0] and self.sums[node + 1][0]:
                position -= self.sums[node][0]
                node += 1
        return node - self.size, position

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.pieces[leaf] = text
        node = leaf + self.size
        self.sums[node] = len(text), tokens
        while node := node // 2:
            self._add(node)

    def edit(self, position: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``position`` on; both are cut to the text's bounds."""
        length = self.sums[1][0]
        position = min(max(0, position), length)
        removed = min(max(0, removed), length - position)
        first, start = self._leaf(position)
        last, end = self._leaf(position + removed)
        text = self.pieces[first][:start] + inserted + self.pieces[last][end:]
        low, high = first, last
        # Boundary context: a leaf that no longer begins with white space belongs to the one before.
        while low and text[:1] not in (" ", "\n"):
            low -= 1
            text = self.pieces[low] + text
        while high + 1 < len(self.pieces) and self.pieces[high + 1][:1] not in (" ", "\n"):
            high += 1
            text += self.pieces[high]
        self.encoded += len(text)
        self._set(low, text, self.count([text])[0])
        for leaf in range(low + 1, high + 1):
            self._set(leaf, "", 0)


def _counted(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer.value)
        count = lambda texts: [len(ids) // 4 for ids in encoder.encode(texts)]
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                cut = [_cut(t or "") for t in rows["text"].to_pylist()]
                tokens = count([p for pieces in cut for p in pieces])
                at, out = 0, []
                for pieces, edits in zip(cut, rows["edits"].to_pylist()):
                    tree = TokenTree(pieces, tokens[at : at + len(pieces)], count)
                    at += len(pieces)
                    before = tree.tokens
                    for edit in edits or ():
                        tree.edit(edit["position"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                    out.append((before, tree.tokens, tree.encoded))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *(pa.array(c, pa.int64()) for c in np.array(out).T)], names=["doc_id", "tokens_before", "tokens_after", "chars_encoded"])

    return run


def edited_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token counts of texts before and after their edits.

    ``docs`` needs ``doc_id``, ``text`` and ``edits`` (an array of ``position``, ``removed``,
    ``inserted``, applied in order, in characters of the text as edited so far); other columns
    are ignored. Returns per row ``doc_id``, ``tokens_before``, ``tokens_after`` and
    ``chars_encoded`` (characters encoded again). A NULL text is empty, NULL edits change
    nothing, NULL parts of an edit count as 0 or empty. The tokenizer must treat words by
    themselves and drop the white space between them.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    if not TextEncoder(content).wordwise:
        raise ValueError("the tokenizer does not treat words by themselves, so an edit may change tokens far away")
    tokenizer = docs.sparkSession.sparkContext.broadcast(content)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("edits").cast(EDITS))
    return rows.mapInArrow(_counted(tokenizer), "doc_id long, tokens_before long, tokens_after long, chars_encoded long")
