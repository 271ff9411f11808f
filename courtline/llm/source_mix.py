"""Mix sources to target weights that change over the course of training.

Each source has a weight at the start and one at the end of training; in between it
changes linearly. The integral of that line is the source's share of all training
words, its course tells when they are due: a document that starts after a given part
of its source's words takes the training position at which the source's cumulative
demand reaches that part.

Everything is DataFrame functions. Running sums over a source are taken in two
levels, over 4,096 bins by a hash of the document id and inside a bin, so that no
task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.sources.storage import stage

#: Weights at the start and at the end of training, for the sources in turn; they average 5, 2 and 1.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]], total: float, most: float) -> DataFrame:
    """Target words of each source, from rows of ``source`` and ``source_size``.

    Sources take the schedule's entries in turn, in code-point order with NULL last.
    Together they get ``total`` times their size, shared by weight; none gets more than
    ``most`` times its own size, and what is above is shared out again.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    curve = F.array(*(F.struct(F.lit(float(a)).alias("begin"), F.lit(float(b)).alias("end")) for a, b in schedule))
    rows = sizes.withColumn("place", place).withColumn("curve", curve[F.col("place") % len(schedule)])
    rows = rows.withColumn("weight", (F.col("curve.begin") + F.col("curve.end")) / 2).withColumn("cap", most * F.col("source_size"))
    # Sources reach their cap in this order. The level is the demand per unit of weight once
    # those before a source are full; the highest such level is the one that holds.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(fill), F.lit(0))
    level = (total * F.sum("source_size").over(everything) - before("cap")) / (F.sum("weight").over(everything) - before("weight"))
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return rows.select("source", "place", "source_size", "curve", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, total: float = 1.5, most: int = 2, seed: int = 0
) -> DataFrame:
    """How much of each document a training mix takes, and when.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Sizes
    count words separated by blanks. A source is taken whole as often as its target
    allows, then in part: its documents come in a pseudo-random order that depends on
    ``seed``, and the one at the boundary is cut, so that the taken words equal the
    target, rounded.

    Returns one row per row of ``docs``, sorted by ``position``: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` (words, repeats counted), ``positions`` (0 to 1,
    where in training each copy starts) and ``position`` (the first; NULL, and last, if
    nothing is taken). A NULL text has size 0; a NULL source is a source of its own;
    wordless documents are never taken.
    """
    sized = stage(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), schedule, total, most)
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    rows = rows.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("bin", F.shiftrightunsigned("order", 52))

    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.groupBy("place", "bin").agg(F.sum("size").alias("bin_size"))
    bins = bins.select("place", "bin", F.coalesce(F.sum("bin_size").over(earlier("place").orderBy("bin")), F.lit(0)).alias("bins_before"))
    rows = rows.withColumn("bin_before", F.coalesce(F.sum("size").over(earlier("place", "bin").orderBy("order", "doc_id", "size")), F.lit(0)))
    rows = rows.join(bins, ["place", "bin"]).withColumn("before", F.col("bins_before") + F.col("bin_before"))

    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.least("size", F.greatest(F.lit(0), words - passes * F.col("source_size") - F.col("before")))
    rows = rows.withColumn("taken", passes * F.col("size") + rest)
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")

    def position(copy):
        """Solve begin * t + (end - begin) * t**2 / 2 = demand for the time t."""
        begin, end = F.col("curve.begin"), F.col("curve.end")
        demand = (copy * F.col("source_size") + F.col("before")) / F.col("target") * (begin + end) / 2
        return F.when(demand > 0, 2 * demand / (begin + F.sqrt(begin * begin + 2 * (end - begin) * demand))).otherwise(0.0)

    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(0), F.greatest(copies, F.lit(1)) - 1), position)).otherwise(F.array().cast("array<double>"))
    rows = rows.select("doc_id", "size", "source_size", "target", "taken", positions.alias("positions"))
    return rows.withColumn("position", F.get("positions", F.lit(0))).orderBy(F.col("position").asc_nulls_last(), "doc_id")
