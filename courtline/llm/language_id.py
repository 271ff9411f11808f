"""Language identification with a string kernel.

Two texts are as similar as the sets of letter n-grams they contain (all lengths
up to three, blended): common n-grams over the geometric mean of both counts. The
kernel is approximated from a few landmark texts (Nyström), and one ridge
regression per language separates it from the rest. Scoring a batch is two matrix
products: n-gram presence by landmarks, then by languages.

Presence says nothing about long texts, which contain nearly every n-gram, nor about
texts with a passage in another language. So the kernel compares pieces of about
``PIECE`` bytes, and a text's score is the mean over all its pieces by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.textarrays import text_slices

SLOTS = 1 << 12
PIECE = 1000
UNDETERMINED = "und"

#: Letters in lower case; bytes of non-ASCII characters as they are; all else is a blank.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text of a slice into pieces of nearly equal length: their offsets, and each text's first piece."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, np.round(sizes / PIECE).astype(np.int64))
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(sizes)), counts)
    return np.append(offsets[text] + sizes[text] * (np.arange(len(text)) - first[text]) // counts[text], offsets[-1]), np.append(first, len(text))


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text of a slice, which n-gram slots occur (0 or 1)."""
    found = np.zeros((len(offsets) - 1, SLOTS), np.float32)
    flat = found.reshape(-1)
    row = np.repeat(np.arange(len(offsets) - 1) * SLOTS, np.diff(offsets))
    gram = letters = _LETTERS[data]
    for n in (1, 2, 3):
        if n > 1:
            gram = gram[:-1] * np.uint32(257) + letters[n - 1 :]
        if not len(gram):
            break
        slot = ((gram * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        inside = row[: len(gram)] == row[n - 1 :]
        flat[(row[: len(gram)] + slot)[inside]] = 1
    return found


@dataclass
class LanguageModel:
    """Landmark texts as n-gram presence, scaled, and their weights for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        """Each text's score from 0 to 1 for each language."""
        kernel = found @ self.landmarks.T / np.sqrt(np.maximum(1, found.sum(axis=1)))[:, None]
        return np.clip((1 + kernel @ self.weights) / 2, 0, 1)


def _fit(found: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, SLOTS), np.float32), np.zeros((0, 0), np.float32))
    scaled = found / np.sqrt(np.maximum(1, found.sum(axis=1)))[:, None]
    chosen = scaled[:landmarks]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = (scaled @ chosen.T) @ root
    sides = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ sides)
    return LanguageModel(languages, chosen.astype(np.float32), (root @ solved).astype(np.float32))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch["text"]):
            cuts, first = pieces(offsets)
            middle = (first[:-1] + first[1:]) // 2
            bits = np.packbits(presence(data, cuts)[middle].astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([batch["lang"][row:end], batch["place"][row:end], pa.array([b.tobytes() for b in bits], pa.binary())], names=["lang", "place", "bits"])


def fit_language_model(labelled: DataFrame, sample_rows: int = 3000, landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; NULL languages and texts teach nothing.

    At most ``sample_rows`` rows are used, in a fixed pseudo-random order and as
    many of each language as there are, each with the piece in its middle. With more
    languages than that, the most frequent ones are learned. Only its
    n-gram presence (512 bytes) reaches the Spark driver. Without any row the model knows no language.
    """
    rows = labelled.where("lang is not null and text is not null")
    order = F.xxhash64(F.col("doc_id"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    # Twice the rows that can be used are ranked, so that a frequent language is not sorted in one task.
    counts = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(sample_rows)
    first = order / F.lit(2.0**64) + 0.5 <= 2 * sample_rows / F.col("n")
    ids = rows.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(first).select("doc_id", "lang", turn.alias("turn")).where(F.col("turn") <= sample_rows)
    ids = ids.select("doc_id", F.struct("turn", order, "doc_id").alias("place")).orderBy("place").limit(sample_rows)
    sample = rows.select("doc_id", "text", "lang").join(F.broadcast(ids), "doc_id").select("text", "lang", F.col("place.turn").cast("long").alias("place"))
    found = sample.mapInArrow(_packed, "lang string, place long, bits binary").collect()
    found.sort(key=lambda r: (r.place, r.lang, bytes(r.bits)))
    bits = np.frombuffer(b"".join(bytes(r.bits) for r in found), np.uint8).reshape(len(found), SLOTS // 8)
    return _fit(np.unpackbits(bits, axis=1).astype(np.float32), [r.lang for r in found], landmarks, ridge)


def _text_scores(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    cuts, first = pieces(offsets)
    length = np.maximum(1, np.diff(cuts))[:, None]
    return np.add.reduceat(model.scores(presence(data, cuts)) * length, first[:-1]) / np.add.reduceat(length, first[:-1])


def _predicted(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                ascii_letters = np.concatenate([[0], np.cumsum((_LETTERS[data] != 32) & (data < 128))])
                lettered = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
                for k in np.flatnonzero(~lettered & (offsets[1:] > offsets[:-1])):
                    lettered[k] = any(map(str.isalpha, batch["text"][row + int(k)].as_py()))
                lettered &= len(known.languages) > 0
                scores = _text_scores(known, data, offsets) if known.languages else np.zeros((end - row, 1))
                best = scores.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][row:end],
                    pa.array([known.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], pa.string()),
                    pa.array(np.where(lettered, scores[np.arange(end - row), best], 0.0), pa.float64()),
                ], names=["doc_id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; nothing else is looked at. Returns one row
    per row: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1). A NULL text, one without
    a letter, and any text if the model knows no language give ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_predicted(shared), "doc_id long, lang_pred string, score double")
