"""Connected components of links between documents, computed by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.sources.storage import Scratch, stage


def component_ids(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` holds pairs of ids (first two columns). Returns ``node`` and
    ``component_id`` for each id that occurs in a link with another one; a link
    of an id with itself and NULL ids are ignored.

    Method: alternate "large star" and "small star" steps. A large star links
    every larger neighbour of a node to the smallest id around it, a small star
    does so for the smaller neighbours; the links turn into one star per
    component within a logarithmic number of steps. Neighbourhoods are never
    gathered: only their minimum is, by an aggregation with map-side combining.
    Each step is stored in the work folder, so a lost executor repeats one step;
    its table is deleted when the next one is there.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    with Scratch(links.sparkSession, "links") as scratch:
        edges = scratch.stage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a != b).distinct(), "0")
        return stage(_stars(edges, scratch), "components")


def _stars(edges: DataFrame, scratch: Scratch) -> DataFrame:
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
        turn += 1
        edges = scratch.stage(small.where("u != v").distinct(), str(turn))
        scratch.drop(str(turn - 1))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
            return stars.unionByName(stars.select(F.col("component_id").alias("node"), "component_id").distinct())
        before = now
