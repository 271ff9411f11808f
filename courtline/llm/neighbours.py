"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves a sample of the vectors again and again along random directions;
every vector of the table is then led down all trees. A query puts the branches of
all trees into one queue, ordered by how far it lies on the other side of the
splits, and visits the leaves that come out first. The vectors found there are
ranked by their exact distance.

Vectors and queries are dealt out to groups of bounded size, so that a task holds
one group of vectors and one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, DEPTH = 32, 8
SAMPLE_ROWS = 10_000
GROUP_ROWS, BLOCK_QUERIES = 10_000, 2_000


@dataclass
class Forest:
    """Directions and thresholds by tree and node; a node's children follow at twice its number."""

    directions: np.ndarray
    thresholds: np.ndarray

    def _sides(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        return vectors @ self.directions[tree].T - self.thresholds[tree]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((TREES, len(vectors)), np.int32)
        for tree in range(TREES):
            right = self._sides(vectors, tree) > 0
            node = np.ones(len(vectors), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + right[np.arange(len(vectors)), node]
            out[tree] = node - (1 << DEPTH)
        return out

    def first_leaves(self, queries: np.ndarray, visits: int) -> np.ndarray:
        """For each query, tree and leaf: whether it is among the first ``visits`` of the shared queue."""
        order = np.empty((len(queries), TREES, 1 << DEPTH))
        for tree in range(TREES):
            side = self._sides(queries, tree)
            cost = np.zeros((len(queries), 1))
            for level in range(DEPTH):
                here = side[:, 1 << level : 2 << level]
                below = np.stack([cost + np.maximum(here, 0) ** 2, cost + np.minimum(here, 0) ** 2], axis=2)
                cost = below.reshape(len(queries), -1)
            order[:, tree] = cost
        flat = order.reshape(len(queries), -1)
        limit = np.partition(flat, visits - 1, axis=1)[:, visits - 1 : visits]
        return (flat <= limit).reshape(order.shape)


def fit_forest(sample: np.ndarray, seed: int = 0) -> Forest:
    """Split the sample at the median of random directions."""
    random = np.random.default_rng(seed)
    directions = random.normal(size=(TREES, 1 << DEPTH, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros((TREES, 1 << DEPTH))
    for tree in range(TREES):
        along = sample @ directions[tree].T
        node = np.ones(len(sample), np.int64)
        for level in range(DEPTH):
            for k in range(1 << level, 2 << level):
                inside = node == k
                if inside.any():
                    thresholds[tree, k] = np.median(along[inside, k])
            node = 2 * node + (along[np.arange(len(sample)), node] > thresholds[tree, node])
    return Forest(directions, thresholds)


def _vectors(batches: list[pa.RecordBatch], size: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.concatenate([b["vec_id"].to_numpy() for b in batches] or [np.zeros(0, np.int64)])
    values = np.concatenate([b["embedding"].flatten().to_numpy() for b in batches] or [np.zeros(0)])
    return ids, values.reshape(-1, size)


def _search(forest, size: int, k: int, share: float):
    def run(left: Iterator[pa.RecordBatch] | pa.Table, right: pa.Table) -> pa.Table:
        ids, vectors = _vectors(left.to_batches(), size)
        query_ids, queries = _vectors(right.to_batches(), size)
        found = [[], [], []]
        if len(ids) and len(query_ids):
            leaves = forest.value.leaves(vectors)
            every = TREES * (1 << DEPTH)
            visits = max(1, int(share * every))

            def inside(own: np.ndarray, query_id: int) -> np.ndarray:
                near = np.zeros(len(ids), bool)
                for tree in range(TREES):
                    near |= own[tree][leaves[tree]]
                return near & (ids != query_id)

            for first in range(0, len(queries), 100):
                chosen = forest.value.first_leaves(queries[first : first + 100], visits)
                for n, own in enumerate(chosen, first):
                    near, visited = inside(own, query_ids[n]), visits
                    while near.sum() < k and visited < every:  # go on through the queue
                        visited = min(every, 2 * visited)
                        near = inside(forest.value.first_leaves(queries[n : n + 1], visited)[0], query_ids[n])
                    near = np.flatnonzero(near)
                    distance = np.sqrt(((vectors[near] - queries[n]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], distance))[:k]
                    found[0].append(np.full(len(best), query_ids[n]))
                    found[1].append(ids[near[best]])
                    found[2].append(distance[best])
        one = lambda x, kind: pa.array(np.concatenate(x) if x else np.zeros(0), kind)
        return pa.table({"query_id": one(found[0], pa.int64()), "vec_id": one(found[1], pa.int64()), "score": one(found[2], pa.float64())})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.035) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables need ``vec_id`` (integer) and ``embedding``; other columns are ignored.
    ``share`` is the part of all leaves that a query visits; where it finds fewer than ``k``
    candidates there, it goes on until it has them or no leaf is left. The splits are fitted on at most
    10,000 vectors; every vector is indexed.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance in double
    precision), ties by smaller ``vec_id``. A query is never its own neighbour. Vectors that are
    NULL, zero, of another length than most (of equally frequent lengths, the largest counts), or hold a NULL or
    non-finite number take no part; nor do rows with a NULL id.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null and embedding is not null")
        return df.where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    common = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    result = "query_id long, vec_id long, score double"
    if common is None:
        found = vectors.sparkSession.createDataFrame([], result)
    else:
        size = common["length"]
        rows, asked = rows.where(F.size("embedding") == size), asked.where(F.size("embedding") == size)
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
        forest = vectors.sparkSession.sparkContext.broadcast(fit_forest(np.array([r.embedding for r in sample])))
        groups, blocks = 1 + rows.count() // GROUP_ROWS, 1 + asked.count() // BLOCK_QUERIES
        dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = rows.withColumn("group", dealt(groups)).withColumn("block", every(blocks)).groupBy("group", "block")
        right = asked.withColumn("block", dealt(blocks)).withColumn("group", every(groups)).groupBy("group", "block")
        found = left.cogroup(right).applyInArrow(_search(forest, size, k, share), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
