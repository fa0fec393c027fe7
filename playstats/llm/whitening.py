"""Whiten embeddings: project them on their principal components, each scaled to variance 1.

The components are eigenvectors of the covariance matrix, which is never formed.
A block Jacobi-Davidson solver on the driver only asks for its products with a
few vectors, and Spark computes each product over all rows, centred first.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.llm.tables import stored

SPARE = 8
INNER_STEPS = 6
MAX_ROUNDS = 200
EPSILON = float(np.finfo(float).eps)
Product = Callable[[np.ndarray], np.ndarray]


def _without(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Remove the part of each column that lies in the space of ``basis``; twice, for rounding."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def _new_directions(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the space of ``basis``."""
    vectors = _without(basis, vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny))
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    left = _without(basis, left[:, sizes > 1e-10])
    return np.linalg.qr(left)[0][:, :basis.shape[0] - basis.shape[1]]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Reduce the residual of ``product(x) = right`` for all columns at once, by so many steps of MINRES.

    ``product`` is a symmetric operator that treats each column on its own.
    """
    x, residual = np.zeros_like(right), right.copy()
    tiny = np.finfo(float).tiny
    direction, image = residual, product(residual)
    before = []
    for step in range(steps):
        size = np.maximum((image * image).sum(axis=0), tiny)
        length = (residual * image).sum(axis=0) / size
        x, residual = x + length * direction, residual - length * image
        if step + 1 == steps:
            break
        before = [(direction, image, size), *before[:1]]
        direction, image = image, product(image)
        for old, old_image, old_size in before:
            share = (image * old_image).sum(axis=0) / old_size
            direction, image = direction - share * old, image - share * old_image
    return x


def largest_eigenpairs(product: Product, size: int, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    ``product`` multiplies the matrix by a block of columns. Each round takes the
    best approximations in the space searched so far (Rayleigh-Ritz), locks those
    whose residuals are down to rounding error, and widens the space for each of the others
    by a solution of its correction equation, projected off all approximations.
    """
    k, width = min(k, size), min(k + SPARE, size)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    images = product(basis)
    for _ in range(MAX_ROUNDS):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        basis, images, values = basis @ turn[:, ::-1], images @ turn[:, ::-1], values[::-1]
        residuals = images[:, :width] - basis[:, :width] * values[:width]
        open_ = np.flatnonzero(np.linalg.norm(residuals, axis=0) > 8 * np.sqrt(size) * EPSILON * abs(values).max())
        if not (open_ < k).any() or basis.shape[1] == size:
            return values[:k], basis[:, :k]
        found, shifts = basis[:, :width], values[open_]

        def corrected(t: np.ndarray, found: np.ndarray = found, shifts: np.ndarray = shifts) -> np.ndarray:
            t = _without(found, t)
            return _without(found, product(t) - shifts * t)

        wider = minres(corrected, -_without(found, residuals[:, open_]), INNER_STEPS)
        if basis.shape[1] + len(open_) > max(4 * width, 2 * width + len(open_)):
            basis, images = basis[:, :2 * width], images[:, :2 * width]
        added = _new_directions(basis, wider)
        if not added.shape[1]:
            return values[:k], basis[:, :k]
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise ArithmeticError(f"{(open_ < k).sum()} of {k} components did not converge")


class Rows(NamedTuple):
    """Vectors of whole numbers, with their count and the exact sum of each dimension."""

    table: DataFrame
    n: int
    sums: list[int]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n, without losing digits to a large mean."""
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def whole_rows(vectors: DataFrame, scale: int, offset: int, key: str, vector: str) -> Rows:
    """Each component c as floor(scale * c) + offset, for vectors that hold only finite numbers."""
    numbers = vectors[vector].cast("array<double>")
    usable = F.coalesce(F.forall(numbers, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))
    table = stored(vectors.where(usable & (F.size(numbers) > 0)).select(
        vectors[key].alias("id"), F.transform(numbers, lambda c: F.floor(c * scale) + offset).alias("x")), "whole-vectors")
    sums = table.select(F.posexplode("x").alias("d", "x")).groupBy("d").agg(F.sum("x").alias("s"), F.count("*").alias("n")).orderBy("d").collect()
    if len({r.n for r in sums}) > 1:
        raise ValueError("vectors differ in length")
    return Rows(table, sums[0].n if sums else 0, [r.s for r in sums])


def _summed(rows: Rows, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``part(centred rows)``, added up by Spark."""
    def run(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(rows.centred(_matrix(batch.column(0))))
        flat = np.ravel(total)
        if len(flat) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    table = rows.table.select("x")
    rows = rows._replace(table=None)
    total = table.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return total["value"].to_numpy()[np.argsort(total["place"].to_numpy())]


def covariance_product(rows: Rows) -> Product:
    """Multiply the covariance matrix of all rows by a block of columns."""
    def product(block: np.ndarray) -> np.ndarray:
        return _summed(rows, lambda x: x.T @ (x @ block)).reshape(block.shape) / rows.n

    return product


def whiten(vectors: DataFrame, k: int = 32, scale: int = 64, offset: int = 0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's place on the ``k`` strongest principal components, with variance 1 on each.

    A component c of a vector counts as floor(scale * c) + offset. Returns one
    row for each vector and component: ``vec_id``, ``component`` from 1, ``n``, the number of vectors,
    ``deviation``, the exact sum of squares of n times the vector's distance from the
    mean (null beyond 64 bits), ``whitened``, ``explained``, the component's share
    of all variance, and ``identity_error``, by how much the results' covariance
    differs from the identity.

    Vectors that are null or empty or hold a null or non-finite component are left out; all others
    must have one length. Repeated rows count each, null ids are kept, and extra columns are
    ignored. There are no more components than directions in which the vectors differ, so
    that an empty table, or one with equal vectors only, gives an empty result.
    """
    rows = whole_rows(vectors, scale, offset, key, vector)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if rows.n < 2:
        return vectors.sparkSession.createDataFrame([], schema)
    size = len(rows.sums)
    trace = _summed(rows, lambda x: (x * x).sum(axis=0)).sum() / rows.n
    values, components = largest_eigenpairs(covariance_product(rows), size, k) if trace else (np.zeros(0), np.zeros((size, 0)))
    real = values > size * EPSILON * trace
    explained, projection = values[real] / trace, components[:, real] / np.sqrt(values[real])
    k = projection.shape[1]
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)

    def moments(x: np.ndarray) -> np.ndarray:
        w = x @ projection
        return np.vstack([w.T @ w, w.sum(axis=0)])

    total = _summed(rows, moments).reshape(k + 1, k) / rows.n
    error = float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())
    table, rows = rows.table, rows._replace(table=None)

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            apart = rows.n * x - np.array(rows.sums)
            exact = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~exact)
            of_row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of_row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(of_row), rows.n)),
                 deviation.take(pa.array(of_row)), pa.array((rows.centred(x) @ projection).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(of_row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return table.select(F.col("id").cast("long"), "x").mapInArrow(project, schema)
