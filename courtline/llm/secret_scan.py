"""Credentials in documents, told from copied examples by who else has them.

Each text is searched for values that are credentials by their form or by the word in
front of them, and for long random-looking strings that may be credentials. The
corpus then decides on the latter: a value that occurs with several owners is an
example that people copy, a checksum or a public key; one that a single owner has in few
places is taken for a live credential.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.textarrays import slices
from courtline.sources.storage import Scratch, stage

#: Forms of credentials: pattern, number of the group that holds the value, least length of the value or match.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Strings without any such form count if they look random and belong to one owner.
OWNED = "owned"
KINDS = [*FORMS, OWNED]
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
LEAST_ENTROPY = 3.5

_SPAN = "struct<kind: int, start: int, end: int, value: binary>"


def looks_random(value: str) -> bool:
    """Letters of both cases and digits, of which none is frequent."""
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= LEAST_ENTROPY


def candidate_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Kind, start, end and value of everything in a text that may be a credential, in order of start and kind.

    Positions count code points. A random-looking string that overlaps a span of another kind is no candidate.
    """
    found = []
    for kind, (pattern, group, least) in enumerate(FORMS.values()):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((kind, match.start(), match.end(), match[group]))
    named = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for match in _CANDIDATE.finditer(text):
        while at < len(named) and named[at][1] <= match.start():
            at += 1
        if (at == len(named) or named[at][0] >= match.end()) and looks_random(match[0]):
            found.append((KINDS.index(OWNED), match.start(), match.end(), match[0]))
    return sorted(found, key=lambda s: (s[1], s[0]))


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.binary())])
    for batch in slices(batches, 500):
        spans = [[(k, a, b, v.encode()) for k, a, b, v in candidate_spans(text or "")] for text in batch["text"].to_pylist()]
        spans = pa.array([[dict(zip(("kind", "start", "end", "value"), s)) for s in some] for some in spans], pa.list_(kind))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "repository", "owner")), spans], names=["doc_id", "repository", "owner", "spans"])


def secret_spans(docs: DataFrame, repository: str = "doc_id", owner: str = "source", most_repositories: int = 3) -> DataFrame:
    """The credentials in every document.

    ``docs`` needs ``doc_id`` (integer), ``text`` and the columns that name a document's
    ``repository`` and its ``owner``; other columns are ignored. A NULL text is
    empty; documents without an owner belong to one unknown owner. Repeated and NULL ids keep
    their rows. An empty table gives an empty result.

    Returns ``doc_id`` and ``spans``: kind, start, end (exclusive, both in code points), and in
    how many repositories and with how many owners the value occurs. Spans of a known form are all
    kept, copied or not; a random-looking string is a span only if it has one owner and at most ``most_repositories``.
    """
    name = lambda c, alias: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(alias)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), name(repository, "repository"), name(owner, "owner"))
    with Scratch(docs.sparkSession, "secrets") as scratch:
        scanned = texts.mapInArrow(_scanned, f"doc_id long, repository string, owner string, spans array<{_SPAN}>")
        scanned = scratch.stage(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned")
        spans = scanned.select("row", "repository", "owner", F.inline("spans")).withColumn("value", F.xxhash64("value", F.sha2("value", 256)))
        # Copies are combined before each shuffle, so a value that everybody has costs one row per task and place.
        places = spans.select("value", "owner", "repository").distinct()
        owners = places.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        owned = owners.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
        owned = scratch.stage(owned, "ownership")  # a stored side lets adaptive execution split a hot value in the join
        judged = spans.join(owned, "value").where(
            (F.col("kind") != KINDS.index(OWNED)) | ((F.col("owners") == 1) & (F.col("repositories") <= most_repositories)))
        kept = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "repositories", "owners"))).alias("spans"))
        names = F.array(*map(F.lit, KINDS))
        found = F.transform("spans", lambda s: F.struct(
            F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["repositories"].alias("repositories"), s["owners"].alias("owners")))
        none = F.array().cast("array<struct<kind: string, start: int, end: int, repositories: long, owners: long>>")
        return stage(scanned.select("row", "doc_id").join(kept, "row", "left").select("doc_id", F.coalesce(found, none).alias("spans")), "secret-spans")
