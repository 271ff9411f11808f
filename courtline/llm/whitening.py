"""Whitening of embeddings: leading principal components, scaled to unit variance.

Entries are put on an integer grid first, so that counts, sums and cross products are
exact whatever the order in which tasks deliver them. Three passes over the
vectors: sums; products of the centred vectors; products of the whitened ones, which
tell how far their covariance is from the identity. Each task sends partial sums,
which Spark adds up by cell; the driver sees one matrix of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.spectrum import leading_eigenpairs

GRID, OFFSET = 64, 1_000_000
ROWS = 4096


@dataclass
class Whitening:
    """What a fit knows: number of vectors, sums of grid values, components with their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total: float

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Distances from the mean; the whole part is taken off exactly."""
        whole = self.sums // self.n
        return (grid - whole).astype(np.float64) - (self.sums - whole * self.n) / self.n

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        """Projections on the components over their standard deviations; NaN for a component without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, self.centred(grid) @ self.vectors.T / np.sqrt(np.maximum(self.variances, 0)), np.nan)

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - sum)^2, exact; None where it needs more than 64 bits."""
        # Whole numbers wrap around at 2^64, which leaves the result exact if it fits itself.
        with np.errstate(over="ignore"):
            exact = ((self.n * grid - self.sums) ** 2).sum(axis=1)
        fits = (self.n * self.centred(grid)) ** 2
        return [int(x) if about < 2.0**62.9 else None for x, about in zip(exact, fits.sum(axis=1))]


def _grids(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a batch on the integer grid, some at a time, with the number of the first."""
    for first in range(0, len(batch), ROWS):
        some = batch["embedding"].slice(first, ROWS)
        values = some.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        yield first, np.floor(GRID * values).astype(np.int64) + OFFSET


def _cells(kind: str, values: np.ndarray) -> pa.RecordBatch:
    values = values.ravel()
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["cell", kind])


def _added(rows: DataFrame, kind: str, sql_type: str, length: int, partial) -> np.ndarray:
    """The sum over all batches of ``partial(grid)``, cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, grid in _grids(batch, length):
                here = partial(grid)
                total = here if total is None else total + here
        if total is not None:
            yield _cells(kind, total)

    cells = rows.select("embedding").mapInArrow(run, f"cell long, {kind} {sql_type}")
    found = cells.groupBy("cell").agg(F.sum(kind).alias(kind)).orderBy("cell").collect()
    return np.array([r[kind] for r in found])


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector is not NULL and holds neither NULL nor non-finite entries."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))


def fit(rows: DataFrame, length: int, components: int) -> Whitening:
    """Sums, covariance and its leading components over all ``rows``, which have vectors of one length."""
    sums = _added(rows, "value", "long", length, lambda grid: np.append(grid.sum(axis=0), len(grid)))
    n, sums = int(sums[-1]), sums[:-1]
    whole = sums // n
    # Products of whole numbers near the mean: exact, like their sums, up to 2^53.
    products = _added(rows, "value", "double", length, lambda grid: (d := (grid - whole).astype(np.float64)).T @ d).reshape(length, length)
    rest = (sums - whole * n) / n
    covariance = products / n - np.outer(rest, rest)
    covariance = (covariance + covariance.T) / 2
    variances, found = leading_eigenpairs(covariance, components)
    total = float(np.trace(covariance))
    variances = np.where(variances > 1e-12 * total, variances, 0.0)
    return Whitening(n, sums, variances, found, total)


def identity_error(rows: DataFrame, length: int, model: Whitening) -> float:
    """Largest distance of an entry of the whitened vectors' covariance from the identity matrix."""
    kept = int((model.variances > 0).sum())
    if not kept:
        return 0.0

    def partial(grid: np.ndarray) -> np.ndarray:
        white = model.whitened(grid)[:, :kept]
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = _added(rows, "value", "double", length, partial).reshape(kept + 1, kept) / model.n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(kept)).max())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened vectors: one row per usable vector.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors
    that are NULL or hold NULL or non-finite entries are left out, and so are those of
    another length than most (of equally frequent lengths, the largest counts). Repeated and NULL ids keep their rows. A
    table without usable vectors gives an empty result.

    Returns ``vec_id``, ``n`` (vectors that the fit covers, which are all), ``deviation``
    (sum over dimensions of (n x - sum)^2 on the grid; NULL beyond 64 bits), ``whitened`` (array by component,
    the one with most variance first; NULL where the vectors do not vary), ``explained`` (share of the
    variance, by component) and ``identity_error``.
    """
    result = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    rows = usable(vectors).where(F.size("embedding") > 0)
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    length = length["length"]
    rows = rows.where(F.size("embedding") == length)
    model = fit(rows, length, components)
    error = identity_error(rows, length, model)
    explained = (model.variances / model.total if model.total else model.variances).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grid in _grids(batch, length):
                white, k = model.whitened(grid), len(grid)
                values = pa.array(white.ravel(), mask=np.isnan(white.ravel()))
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].slice(first, k), pa.array(np.full(k, model.n)), pa.array(model.deviations(grid), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.arange(k + 1, dtype=np.int32) * white.shape[1]), values),
                    pa.array([explained] * k, pa.list_(pa.float64())), pa.array(np.full(k, error)),
                ], names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(run, result)
