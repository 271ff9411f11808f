"""Find license notices in documents: MinHash lookup of templates, then exact containment.

A template's signature holds its smallest word shingle under each of ``BANDS`` hash
functions, one per band. A window of a text, about as long as the template, falls
into the same bucket in some band if it contains that shingle. Windows overlap at
every word, so all windows that a shingle can bring into a bucket are looked up by
asking for the shingle itself. If a window contains the share ``c`` of a template's
shingles, a band finds it with probability ``c``, all bands miss it with (1 - c) to
the power ``BANDS``: less than 3 in a million at 0.8. Exact containment then decides.

All steps over the texts are DataFrame functions.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.license_texts import license_texts

SHINGLE = 5
BANDS = 8
#: Band keys that the plan may hold as literals.
MOST_KEYS = 100_000


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in license texts, file headers and short notices as rows of ``license`` and ``text``."""
    return spark.createDataFrame(license_texts(), "license string, text string")


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _shingles(text: Column) -> Column:
    """A hash for the five words from each word on; words are runs of letters and digits in lower case.

    The last four entries cover fewer words and equal no full shingle.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return _let(words, lambda all_words: F.transform(all_words, lambda w, k: F.xxhash64(F.slice(all_words, k + 1, SHINGLE))))


@dataclass
class Template:
    """The shingles of a template, in order and distinct, how many a window must contain, and its band keys."""

    license: str
    all: list[int]
    shingles: list[int]
    need: int
    keys: list[int]


def _signature(license: str, all_shingles: list[int], containment: float) -> Template:
    shingles = list(dict.fromkeys(all_shingles))
    hashes = np.array(shingles, np.int64).view(np.uint64)
    factors = np.random.default_rng(0).integers(1, 1 << 63, (BANDS, 1), np.uint64) | np.uint64(1)
    mixed = hashes * factors
    smallest = ((mixed ^ (mixed >> np.uint64(32))) * factors).argmin(axis=1)
    return Template(license, all_shingles, shingles, math.ceil(len(shingles) * containment - 1e-9), sorted({shingles[k] for k in smallest}))


def _signatures(templates: DataFrame, containment: float) -> list[Template]:
    full = templates.where("license is not null and text is not null").select("license", _shingles(F.col("text")).alias("all"))
    rows = full.where(F.size("all") >= SHINGLE).limit(MOST_KEYS // BANDS + 1).collect()
    if len(rows) > MOST_KEYS // BANDS:
        raise ValueError(f"more than {MOST_KEYS // BANDS} templates; scan for them in several calls")
    return [_signature(r.license, r.all[: 1 - SHINGLE], containment) for r in rows]


def _rivals(rows: list[Template], containment: float) -> list[list[int]]:
    """Per template, those of other licenses that can cover a place as well as it does.

    Where both cover the share ``containment`` of a place, they have at least twice that less one in common.
    """
    holders = defaultdict(list)
    for n, row in enumerate(rows):
        for shingle in row.shingles:
            holders[shingle].append(n)
    found = []
    for row in rows:
        common = Counter(n for shingle in row.shingles for n in holders[shingle])
        least = max(1, (2 * containment - 1) * len(row.shingles) - 1)
        found.append([n for n, shared in common.items() if shared >= least and rows[n].license != row.license])
    return found


def _literal(value, kind: str) -> Column:
    """A nested value as one constant of the plan."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def license_notices(docs: DataFrame, templates: DataFrame, containment: float = 0.8) -> DataFrame:
    """Which license notices each whole text contains.

    ``docs`` needs ``doc_id`` and ``text``, ``templates`` needs ``license`` and ``text``; other
    columns are ignored. A license may have several templates. A notice counts if a window of the text contains the share
    ``containment`` of its five-word shingles; the window reaches a template's length to both
    sides of a shingle that they share. Where notices of several licenses match one place, such as
    versions of one license, the one that contains most of the place's shingles counts; among equals the one
    with more shingles in the window, then the shorter one. Templates of fewer than
    five words or with a NULL are skipped; there may be about 12,000.

    Returns one row per row of ``docs``: ``doc_id``, ``licenses`` (distinct, ascending) and
    ``first_words`` (number of the word at which each of them is met first). NULL texts have none.
    """
    rows = _signatures(templates, containment)
    found = "array<struct<license: string, word: int>>"
    places = defaultdict(list)
    for n, row in enumerate(rows):
        for key in row.keys:
            places[key].append({"n": n, "at": row.all.index(key)})
    band_keys = sorted(places)
    known = _literal(
        [{"license": r.license, "shingles": r.shingles, "need": r.need, "length": len(r.all), "rivals": rivals} for r, rivals in zip(rows, _rivals(rows, containment))],
        "array<struct<license: string, shingles: array<bigint>, need: int, length: int, rivals: array<int>>>")
    keys, by_key = _literal(band_keys, "array<bigint>"), _literal([places[key] for key in band_keys], "array<array<struct<n: int, at: int>>>")

    def matches(text: Column, known: Column) -> Column:
        """Templates found around each shingle that is a band key."""
        shared = lambda part, t: F.size(F.array_intersect(part, t["shingles"]))

        def around(t: Column, k: Column) -> Column:
            return F.slice(text, F.greatest(F.lit(1), k + 2 - t["length"]), F.least(k + 1, t["length"]) + t["length"] - 1)

        def beaten(t: Column, k: Column, place: Column) -> Column:
            """Whether a template of another license is found here too and fits the place better."""
            rank = lambda other: F.struct(shared(place, other), shared(around(other, k), other).alias("all"), (-F.size(other["shingles"])).alias("size"))
            return _let(rank(t), lambda own: F.exists(t["rivals"], lambda n: _let(
                F.get(known, n), lambda other: _let(rank(other), lambda its: (its["all"] >= other["need"]) & (its > own)))))

        def judged(t: Column, k: Column, at: Column) -> Column:
            """The template's license and the first word of its place, the part of the text that lies as the template does."""
            start = F.greatest(F.lit(0), k - at)
            first = lambda place: start + F.array_position(place, F.get(F.array_intersect(place, t["shingles"]), F.lit(0))).cast("int") - 1
            kept = lambda place: F.when(~beaten(t, k, place), F.struct(t["license"].alias("license"), first(place).alias("word")))
            return F.when(shared(around(t, k), t) >= t["need"], _let(F.slice(text, start + 1, k - at + t["length"] - start), kept))

        hits = F.filter(F.transform(text, lambda h, k: F.when(h.isin(band_keys), F.struct(h.alias("key"), k.alias("word")))), lambda x: x.isNotNull())
        return F.filter(F.flatten(F.transform(hits, lambda x: F.transform(
            F.get(by_key, F.array_position(keys, x["key"]).cast("int") - 1),
            lambda p: _let(F.get(known, p["n"]), lambda t: judged(t, x["word"], p["at"]))))), lambda x: x.isNotNull())

    all_found = F.coalesce(_let(_shingles(F.col("text").cast("string")), lambda text: _let(known, lambda templates: matches(text, templates))), F.array()) if rows else F.array()
    out = docs.select(F.col("doc_id").cast("long"), all_found.cast(found).alias("found"))
    licenses = F.array_sort(F.array_distinct(F.col("found.license")))
    first = lambda name: F.array_min(F.transform(F.filter("found", lambda x: x["license"] == name), lambda x: x["word"]))
    return out.select("doc_id", licenses.alias("licenses"), F.transform(licenses, first).alias("first_words"))
