"""How much the vocabulary of sources differs, within each language.

Every source has a probability for each kept term of its language, smoothed and put on
a grid of whole numbers, so that all sums are exact. The distance of two sources is
the sum of differences over all kept terms. Most terms are missing in most sources
and have one fixed probability there. So the sum starts from that of two empty
sources, and terms that do occur correct it: those of one source through the number of its terms with
equal probability, those of both through the index, term by term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.term_index import term_frequencies
from courtline.operators.salting import SALT, dealt, repeated
from courtline.sources.storage import Scratch, stage

#: Probabilities are counted in parts of this; this many occurrences are added to every term.
GRID, SMOOTHING = 1_000_000_000, 5
#: Pairs of sources whose corrections a task adds up before it sends them on.
HELD_PAIRS = 500_000


def probability(occurrences: Column, total: Column, terms: Column) -> Column:
    """1 + floor(GRID (n + 5) / (N + 5 V)) in whole numbers."""
    wide = lambda c: c.cast("decimal(19,0)")
    share = F.call_function("div", F.lit(GRID).cast("decimal(10,0)") * wide(occurrences + SMOOTHING), wide(total + SMOOTHING * terms))
    return F.lit(1) + share.cast("long")


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For terms in two sources: what both being there changes, added up by pair of sources."""
    held: dict[tuple[str, str, str], int] = {}

    def sent() -> pa.RecordBatch:
        lang, one, other = zip(*held) if held else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(one, pa.string()), pa.array(other, pa.string()), pa.array(held.values(), pa.int64())],
            names=["lang", "source", "item", "value"])

    for batch in batches:
        for lang, sources in zip(batch["lang"].to_pylist(), batch["sources"]):
            names, p, p0 = (sources.values.field(k) for k in ("source", "p", "p0"))
            names, p, p0 = names.to_pylist(), p.to_numpy(), p0.to_numpy()
            for k, name in enumerate(names):
                change = np.abs(p[k] - p) - np.abs(p[k] - p0) - np.abs(p0[k] - p) + np.abs(p0[k] - p0)
                for other, value in zip(names, change.tolist()):
                    if other != name:
                        held[lang, name, other] = held.get((lang, name, other), 0) + value
                if len(held) > HELD_PAIRS:
                    yield sent()
                    held.clear()
    yield sent()


def source_divergence(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    ``docs`` needs ``text``, ``lang`` and ``source``; NULL reads as an empty text, and
    other columns are ignored. Terms are runs of letters and non-ASCII characters, A-Z read as
    a-z; those in at least ``least_documents`` documents of a language are kept. Repeated rows count each time.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has a row
    for each other source of the language, the most distant first. Part ``term`` has the kept terms that
    the source uses more than its language, at most ``top_terms``. Ties go by item. A
    source without terms has pairs, too; an empty table gives an empty result.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    docs = docs.select(text("text"), text("lang"), text("source"))
    with Scratch(docs.sparkSession, "divergence") as scratch:
        index = scratch.stage(term_frequencies(docs, least_documents), "index")
        found = index.select("lang", "term", F.inline("sources"))
        totals = found.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
        kept = index.groupBy("lang").agg(F.count("*").alias("terms"))
        groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0, ["total", "terms"])
        groups = scratch.stage(groups.withColumn("p0", F.when(F.col("terms") > 0, probability(F.lit(0), F.col("total"), F.col("terms")))), "groups")

        # Whatever a term's share of all postings, its language and source come with it once per part.
        known = dealt(found).join(repeated(groups), ["lang", "source", SALT]).drop(SALT)
        known = scratch.stage(known.withColumn("p", probability(F.col("occurrences"), F.col("total"), F.col("terms"))), "probabilities")

        one, other = groups.alias("one"), groups.alias("other")
        pairs = one.join(other, "lang").where("one.source != other.source").select(
            "lang", "one.source", F.col("other.source").alias("item"), F.col("one.p0").alias("own"), F.col("other.p0").alias("q0"), "one.terms")
        apart = F.abs(F.col("own") - F.col("q0"))
        alike = known.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
        single = alike.join(pairs, ["lang", "source"]).groupBy("lang", "source", "item").agg(
            F.sum(F.col("n") * (F.abs(F.col("p") - F.col("q0")) - apart)).alias("value"))
        both = known.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p0")).alias("sources")).where(F.size("sources") > 1)
        both = both.select("lang", "sources").mapInArrow(_corrections, "lang string, source string, item string, value long")
        parts = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * apart, F.lit(0)).alias("value")).unionByName(single).unionByName(
            single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")).unionByName(both)
        distances = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

        of_lang = groups.groupBy("lang").agg(F.sum("total").alias("all"))
        usual = index.select("lang", "term", F.aggregate("sources", F.lit(0).cast("long"), lambda n, s: n + s["occurrences"]).alias("everywhere"))
        usual = usual.join(of_lang, "lang").select("lang", "term", F.col("everywhere"), "all")
        more = known.join(usual, ["lang", "term"]).withColumn("value", F.col("p") - probability(F.col("everywhere"), F.col("all"), F.col("terms")))
        more = more.where("value > 0").select("lang", "source", F.col("term").alias("item"), "value", F.lit("term").alias("part"))
        ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
        result = ranked(distances).unionByName(ranked(more).where(F.col("rank") <= top_terms))
        return stage(result.select("lang", "source", "part", "item", "value", "rank"), "source-divergence")
