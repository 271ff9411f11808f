"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join follows rare-first prefix filtering. Shingles get one global order, the
rarest first; two sets with the required similarity must share a shingle within
short prefixes of that order, so only prefixes are joined. Length, positional
and suffix filters then discard most candidate pairs, and each remaining pair is
verified once, on the whole sets.

Documents with equal sets are represented by one of them. Groups of near copies
are not expanded into all pairs either: the documents of a prefix shingle are
first compared with single ones of them, one after the other. A last pass compares
all candidate pairs that still lie in different components. Links within a component cannot change it, so the
components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.links import component_ids
from courtline.llm.textarrays import binary_column, mixed, shingle_sets, slices
from courtline.operators.salting import SALT, dealt, repeated
from courtline.sources.storage import Scratch, stage

#: Slots of the table that counts in how many documents a shingle occurs (by hash).
COUNT_SLOTS = 1 << 20
COUNT_PART = 1 << 14
#: A set's signature has a parity bit for about every shingle, at least so many; twice as many for the next size.
LEAST_BITS = 512
#: With so many of its documents, one after the other, all others of a prefix shingle are compared first.
CENTRES = 3


def _slot_counts(sets: list[np.ndarray]) -> np.ndarray:
    slots = (np.concatenate(sets) % np.uint64(COUNT_SLOTS)).astype(np.int64)
    return np.bincount(slots, minlength=COUNT_SLOTS).astype(np.uint64)


def _profiles(size: int):
    """Per document: set size, two fingerprints of the set, a parity signature and that folded to the least size; per task: shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, pending, held = np.zeros(COUNT_SLOTS, np.uint64), [], 0
        for batch in batches:
            n, one, two, parity, brief = [], [], [], [], []
            for _, shingles in shingle_sets(batch["text"], size):
                n.append(len(shingles))
                one.append(shingles.sum(dtype=np.uint64))
                two.append(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                bits = max(LEAST_BITS, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else LEAST_BITS
                slots = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % bits, minlength=bits)
                parity.append(np.packbits(slots & 1).view(np.int64))
                brief.append(np.bitwise_xor.reduce(parity[-1].reshape(-1, LEAST_BITS // 64), axis=0))
                pending.append(shingles)
                held += len(shingles)
                if held > COUNT_SLOTS:
                    counts += _slot_counts(pending)
                    pending, held = [], 0
            rows = len(n)
            bounds = np.cumsum([0, *map(len, parity)], dtype=np.int32)
            signature = pa.ListArray.from_arrays(bounds, np.concatenate(parity) if rows else np.zeros(0, np.int64))
            folded = pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * (LEAST_BITS // 64), np.concatenate(brief) if rows else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(n, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                pa.array(np.array(two, np.uint64).view(np.int64)), signature, folded, pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary()),
            ], names=["doc_id", "n", "one", "two", "signature", "brief", "part", "counts"])
        if pending:
            counts += _slot_counts(pending)
        parts = counts.reshape(-1, COUNT_PART)
        k = len(parts)
        yield pa.RecordBatch.from_arrays([
            *(pa.nulls(k, pa.int64()) for _ in range(4)), *(pa.nulls(k, pa.list_(pa.int64())) for _ in range(2)), pa.array(range(k), pa.int32()), binary_column(list(parts)),
        ], names=["doc_id", "n", "one", "two", "signature", "brief", "part", "counts"])

    return run


def _summed(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNT_PART, np.uint64)
    for batch in rows:
        for part in batch["counts"]:
            total += np.frombuffer(part.as_buffer(), np.uint64)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), binary_column([total])], names=["part", "counts"])


def _rarity(profiles: DataFrame) -> np.ndarray:
    """For each slot, the logarithm of its document count in steps of a sixteenth of a doubling.

    Partial tables are summed in two steps, so no task reads more than a
    share of them; the result has a fixed size of one byte per slot.
    """
    parts = profiles.where("part is not null").select("part", (F.xxhash64(F.monotonically_increasing_id()) % 64).alias("share"), "counts")
    some = parts.groupBy("part", "share").applyInArrow(_summed, "part int, counts binary")
    rows = some.groupBy("part").applyInArrow(_summed, "part int, counts binary").collect()
    counts = np.ones(COUNT_SLOTS, np.float64)
    for row in rows:
        counts[row.part * COUNT_PART : (row.part + 1) * COUNT_PART] += np.frombuffer(row.counts, np.uint64)
    return np.minimum(255, np.log2(counts) * 16 - np.log2(counts.min()) * 16).astype(np.uint8)


def _prefixes(size: int, threshold: Fraction, rarity):
    """Prefix shingles of each set in rare-first order, with their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = rarity.value
        for batch in slices(batches):
            ids = batch["doc_id"].to_numpy()
            grams, docs, sizes, places = [], [], [], []
            for row, shingles in shingle_sets(batch["text"], size):
                n = len(shingles)
                if not n:
                    continue
                length = n - -(-n * threshold.numerator // threshold.denominator) + 1
                order = (classes[shingles % np.uint64(COUNT_SLOTS)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
                grams.append(shingles[np.argsort(order, kind="stable")[:length]])
                docs.append(np.full(length, ids[row]))
                sizes.append(np.full(length, n, np.int32))
                places.append(np.arange(length, dtype=np.int32))
            if grams:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(docs), pa.int64()),
                    pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places)),
                ], names=["gram", "doc", "n", "place"])

    return run


def _sets(size: int, *kept: str):
    """The shingle set of each text, beside the columns ``kept``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            sets = [s for _, s in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), binary_column(sets)], names=[*kept, "shingles"])

    return run


def _reached(threshold: Fraction):
    """Keep the pairs whose sets reach the similarity."""
    # With o common shingles of n1 + n2, the similarity is reached when o * (1 + t) >= t * (n1 + n2).
    whole, part = threshold.numerator + threshold.denominator, threshold.numerator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch["a_set"], batch["shingles"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                linked.append(whole * len(np.intersect1d(a, b, assume_unique=True)) >= part * (len(a) + len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _alike(a_n: Column, a_sig: Column, b_n: Column, b_sig: Column, t: Fraction) -> Column:
    """Suffix filter: whether the parities of two sets differ in no more slots than their similarity allows.

    A signature with twice as many slots is folded first: slots that fall together add their parities.
    """
    half = F.least(F.size(a_sig), F.size(b_sig))
    xor = lambda x, y: x.bitwiseXOR(y)
    folded = lambda sig: F.when(F.size(sig) == half, sig).otherwise(F.zip_with(F.slice(sig, 1, half), F.slice(sig, half + 1, half), xor))
    differ = F.aggregate(F.zip_with(folded(a_sig), folded(b_sig), xor), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    possible = (t.numerator + t.denominator) * (a_n + b_n - differ) >= 2 * t.numerator * (a_n + b_n)
    # Texts of different lengths meet here only where an id repeats; the whole sets decide then.
    return F.coalesce(possible, F.lit(True)) | (F.greatest(F.size(a_sig), F.size(b_sig)) > 2 * half)


def _linked(scratch: Scratch, name: str, pairs: DataFrame, profiles: DataFrame, texts: DataFrame, size: int, t: Fraction) -> DataFrame:
    """The pairs (a, b) of documents that reach the similarity, stored as ``name``.

    The suffix filter comes first: every slot in which the parities of two sets
    differ holds a shingle that only one of them has. The remaining pairs are
    verified on the whole sets, rebuilt from the texts that still need it. Mostly they are few and go to the texts; then only
    the set of b travels, to where that of a is.
    """
    side = lambda c: profiles.select(F.col("doc_id").alias(c), F.col("n").alias(f"{c}_n"), F.col("signature").alias(f"{c}_sig"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(
        _alike(F.col("a_n"), F.col("a_sig"), F.col("b_n"), F.col("b_sig"), t))
    near = scratch.stage(near.select("a", "b").distinct(), f"candidates-{name}")
    firsts = scratch.stage(near.select("a").distinct(), f"firsts-{name}")
    first_sets = texts.withColumnRenamed("doc_id", "a").join(firsts, "a", "left_semi").mapInArrow(_sets(size, "a"), "a long, a_set binary")
    others = texts.withColumnRenamed("doc_id", "b").join(near, "b").select("a", "b", "text").mapInArrow(
        _sets(size, "a", "b"), "a long, b long, shingles binary")
    linked = scratch.stage(others.join(first_sets, "a").mapInArrow(_reached(t), "a long, b long").distinct(), f"linked-{name}")
    scratch.drop(f"candidates-{name}", f"firsts-{name}")
    return linked


def _possible(a_n: Column, a_place: Column, b_n: Column, b_place: Column, t: Fraction) -> Column:
    """Length and positional filter for two sets that share a shingle at these places of their orders."""
    length = F.least(a_n, b_n) * t.denominator >= F.greatest(a_n, b_n) * t.numerator
    most = F.least(a_place, b_place) + F.least(a_n - a_place, b_n - b_place)
    return length & (most * (t.numerator + t.denominator) >= (a_n + b_n) * t.numerator)


def _labelled(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Prefix entries with the component found so far for their document."""
    return entries.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component_id", F.coalesce("component_id", "doc"))


def similar_documents(docs: DataFrame, shingle_words: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents whose word shingles reach a Jaccard similarity of ``threshold``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its
    set of distinct shingles) and ``component_id`` (smallest id reachable by links).

    Words are separated by blanks and ASCII control white space; A-Z count as a-z.
    A text shorter than a shingle is one shingle; a NULL or wordless text has an
    empty set and links with nothing. Rows with a NULL ``doc_id`` are left out. An id
    that repeats gets a row for each of its rows and has the links of all its
    texts. An empty table gives an empty result.
    """
    with Scratch(docs.sparkSession, "similar") as scratch:
        return stage(_grouped(docs, shingle_words, threshold, scratch), "similar-documents")


def _grouped(docs: DataFrame, shingle_words: int, threshold: Fraction, scratch: Scratch) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    profiles = scratch.stage(texts.mapInArrow(
        _profiles(shingle_words), "doc_id long, n long, one long, two long, signature array<long>, brief array<long>, part int, counts binary"), "profiles")
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(profiles))
    own = profiles.where("part is null").drop("part", "counts")
    # Only sets that several documents have are looked up; a large group of copies is dealt over several tasks.
    same = own.where("n > 0").groupBy("n", "one", "two").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    first = dealt(own.drop("signature", "brief")).join(repeated(same.drop("copies")), ["n", "one", "two", SALT], "left")
    first = scratch.stage(first.select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "equal-sets")
    others = scratch.stage(first.where("first != doc_id or n = 0").select("doc_id"), "copies")
    head_texts = texts.join(others, "doc_id", "left_anti")

    entries = head_texts.mapInArrow(_prefixes(shingle_words, threshold, rarity), "gram long, doc long, n int, place int")
    # Most shingles occur in one prefix. One shuffle finds those with a neighbour in the order of shingles, and only they are stored.
    beside = Window.partitionBy("gram").orderBy("doc")
    shared = entries.withColumn("before", F.lag("doc").over(beside)).withColumn("after", F.lead("doc").over(beside))
    shared = scratch.stage(shared.where("before is not null or after is not null").drop("before", "after"), "shared-prefixes")

    verified = lambda name, pairs: _linked(scratch, name, pairs, own, texts, shingle_words, threshold)
    groups = None
    for turn in range(CENTRES):
        labelled = shared.withColumn("component_id", F.col("doc")) if groups is None else _labelled(shared, groups)
        # The smallest set stands in the centre first; then each shingle has a centre of its own.
        centre = F.struct((F.col("n") if turn == 0 else F.xxhash64("doc", "gram", F.lit(turn))).alias("order"), "doc", "n", "place", "component_id")
        centres = labelled.groupBy("gram").agg(F.min(centre).alias("c"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
        stars = labelled.join(centres.where("low < high").select("gram", "c"), "gram").where("component_id != c.component_id").where(
            _possible(F.col("n"), F.col("place"), F.col("c.n").cast("long"), F.col("c.place"), threshold))
        found = verified(str(turn), stars.select(F.least("c.doc", "doc").alias("a"), F.greatest("c.doc", "doc").alias("b")).distinct())
        groups = component_ids(found if groups is None else found.unionByName(groups.toDF("a", "b")))

    labelled = _labelled(shared, groups)
    several = labelled.groupBy("gram").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    signatures = own.select(F.col("doc_id").alias("doc"), "brief")
    open_entries = scratch.stage(labelled.join(several.select("gram"), "gram", "left_semi").join(signatures, "doc"), "open-prefixes")
    scratch.drop("shared-prefixes")
    x, y = open_entries.alias("x"), open_entries.alias("y")
    rest = x.join(y, "gram").where("x.component_id < y.component_id").where(
        _possible(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"), threshold)).where(
        _alike(F.col("x.n"), F.col("x.brief"), F.col("y.n"), F.col("y.brief"), threshold))  # within the join: few pairs leave it
    links = verified("rest", rest.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct())
    several_texts = first.groupBy("doc_id").count().where("count > 1").select("doc_id")
    links = links.unionByName(first.join(several_texts, "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    groups = component_ids(links.unionByName(groups.toDF("a", "b")))
    return first.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "first").alias("component_id"))
