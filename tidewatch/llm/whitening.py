"""Whitening of vectors: their leading principal components, each scaled to a variance of one.

Spark adds up means and the centred covariance; only sums the size of a vector, and of its square,
reach the driver. There the covariance is brought to tridiagonal form by Householder reflections,
bisection on Sturm counts finds the leading eigenvalues, and inverse iteration their vectors. The
projection goes back to the executors.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, second diagonal and reflections that bring a symmetric matrix to tridiagonal form."""
    work, reflections = matrix.astype(float).copy(), []
    for k in range(len(work) - 2):
        normal = work[k + 1:, k].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        length = np.linalg.norm(normal)
        normal /= length or 1.0
        reflections.append(normal)
        rest = work[k + 1:, k + 1:]
        product = 2 * rest @ normal
        product -= (normal @ product) * normal
        rest -= np.outer(normal, product) + np.outer(product, normal)
        work[k + 1:, k] -= 2 * normal * (normal @ work[k + 1:, k])
    return np.diag(work).copy(), np.diag(work, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, second: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, all bisected at once.

    A Sturm count tells how many eigenvalues lie below a number.
    """
    radius = np.abs(np.append(second, 0)) + np.abs(np.insert(second, 0, 0))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    least = max(np.abs(low[0]), np.abs(high[0]), np.finfo(float).tiny) * _EPS ** 2
    rank = len(diagonal) - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= np.maximum(2 * _EPS * np.abs(middle), least))):
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for k, value in enumerate(diagonal):
            pivot = value - middle - (second[k - 1] ** 2 / pivot if k else 0)
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        low, high = np.where(below < rank, middle, low), np.where(below < rank, high, middle)


def _solved(diagonal: np.ndarray, second: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges."""
    n = len(diagonal)
    rows = np.zeros((n, 3))
    rows[:, 0], rows[:-1, 1] = diagonal, second
    right = right.copy()
    for k in range(n - 1):
        below = np.array([second[k], diagonal[k + 1], second[k + 1] if k + 2 < n else 0.0])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            right[k], right[k + 1] = right[k + 1], right[k]
        factor = below[0] / (rows[k, 0] or least)
        rows[k + 1] = [below[1] - factor * rows[k, 1], below[2] - factor * rows[k, 2], 0.0]
        right[k + 1] -= factor * right[k]
    for k in reversed(range(n)):
        right[k] -= rows[k, 1:n - k] @ right[k + 1:k + 3]
        pivot = rows[k, 0]
        right[k] /= pivot if abs(pivot) > least else least
    return right


def eigenvectors(diagonal: np.ndarray, second: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix as columns, by inverse iteration.

    Vectors of eigenvalues that lie close together are made orthogonal to each other in every step.
    """
    scale = max(np.abs(diagonal).max(), np.abs(second).max(initial=0.0)) or 1.0
    random = np.random.default_rng(0)
    found = np.zeros((len(diagonal), len(values)))
    first = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3 * scale:
            first = j
        cluster = found[:, first:j]
        vector = random.normal(size=len(diagonal))
        for _ in range(5):
            vector = _solved(diagonal - value, second, vector / np.linalg.norm(vector), _EPS * scale)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= cluster @ (cluster.T @ vector)
        found[:, j] = vector / np.linalg.norm(vector)
    return found


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, second, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, second, min(count, len(matrix)))
    vectors = eigenvectors(diagonal, second, values)
    for k in reversed(range(len(reflections))):
        normal = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(normal, normal @ vectors[k + 1:])
    return values, vectors


@dataclasses.dataclass(frozen=True)
class Whitening:
    """How vectors of one length are whitened. ``explained`` holds each component's share of the whole
    variance, ``error`` the largest entry by which the covariance of the whitened vectors misses the
    identity."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.projection

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """Exact squared distance of each vector from the mean, times the square of ``n``."""
        largest = self.n * float(np.abs(vectors).max()) + float(np.abs(self.sums).max())
        gap = self.n * vectors.astype(object if largest > 2.0 ** 62 else np.int64) - self.sums
        if vectors.shape[1] * float(np.abs(gap).max()) ** 2 > 2.0 ** 62:
            gap = gap.astype(object)
        return [Decimal(int(x)) for x in (gap * gap).sum(1)]


def _by_length(column: pa.ListArray | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of each length in a batch."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[(ends[rows] - length)[:, None] + np.arange(length)]


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray | None]) -> dict[int, np.ndarray]:
    """For each length of vectors, the sum of what ``part`` makes of them, added up by Spark row by row.

    Tasks send one partial sum each, and these are added in the order of the tasks.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, some in _by_length(batch.column(0)):
                total[some.shape[1]] = total.get(some.shape[1], 0) + part(some)
        for length, matrix in total.items():
            yield pa.RecordBatch.from_pydict({
                "length": pa.array([length] * len(matrix), pa.int32()), "row": pa.array(range(len(matrix)), pa.int32()),
                "sums": pa.array([r.tobytes() for r in matrix], pa.binary())})

    kind = part(np.zeros((1, 1), np.int64)).dtype

    def added(table: pa.Table) -> pa.Table:
        table = table.sort_by("task")
        total = sum(np.frombuffer(x, kind) for x in table["sums"].to_pylist())
        return table.slice(0, 1).select(["length", "row"]).append_column("sums", pa.array([total.tobytes()], pa.binary()))

    schema = "length int, row int, sums binary"
    rows = (vectors.mapInArrow(sums, schema).withColumn("task", F.spark_partition_id())
            .groupBy("length", "row").applyInArrow(added, schema).orderBy("length", "row").collect())
    found: dict[int, list[np.ndarray]] = {}
    for row in rows:
        found.setdefault(row.length, []).append(np.frombuffer(row.sums, kind))
    return {length: np.array(parts) for length, parts in found.items()}


def fit(vectors: DataFrame, column: str = "vector", components: int = 32) -> dict[int, Whitening]:
    """Learn from all vectors, arrays of whole numbers without nulls, how to whiten them.

    Vectors of different lengths have no covariance, so each length has a whitening of its own.
    Components without variance, as of equal vectors, cannot be scaled and are left out.
    """
    vectors = vectors.select(F.col(column).cast("array<long>")).where(F.size(column) > 0)
    totals = _added(vectors, lambda x: np.append(x.sum(0), len(x))[None])
    sums = {length: (row[0][:-1], int(row[0][-1])) for length, row in totals.items()}

    def products(x: np.ndarray) -> np.ndarray:
        total, n = sums.get(x.shape[1], (0, 1))
        centred = x - total / n
        return centred.T @ centred

    models = {}
    for length, product in _added(vectors, products).items():
        total, n = sums[length]
        values, found = principal_components(product / n, components)
        real = values > length * _EPS * max(values[0], 0) * 16
        models[length] = Whitening(n, total, found[:, real] / np.sqrt(values[real]),
                                   values[real] / max(np.trace(product) / n, np.finfo(float).tiny))

    def whitened_products(x: np.ndarray) -> np.ndarray:
        if x.shape[1] not in models:
            return np.zeros((1, 1))
        white = models[x.shape[1]].apply(x)
        return white.T @ white

    for length, product in _added(vectors, whitened_products).items():
        error = np.abs(product / models[length].n - np.eye(len(product))).max()
        models[length] = dataclasses.replace(models[length], error=float(error))
    return models


def whiten(vectors: DataFrame, models: dict[int, Whitening], column: str = "vector") -> DataFrame:
    """Add ``whitened``, one number per component, and ``deviation``, see ``Whitening.deviations``.

    Every row stays; both are null where the vector is null or of a length that was not learned.
    """

    @F.arrow_udf("struct<whitened: array<double>, deviation: decimal(38,0)>")
    def project(batch: pa.Array) -> pa.Array:
        white: list = [None] * len(batch)
        deviation: list = [None] * len(batch)
        for rows, some in _by_length(batch):
            model = models.get(some.shape[1])
            if model is None:
                continue
            for row, values, distance in zip(rows, model.apply(some), model.deviations(some)):
                white[row], deviation[row] = values, distance
        return pa.StructArray.from_arrays(
            [pa.array(white, pa.list_(pa.float64())), pa.array(deviation, pa.decimal128(38, 0))],
            ["whitened", "deviation"])

    known = F.coalesce(F.col(column).cast("array<long>"), F.array().cast("array<long>"))
    return (vectors.withColumn("_white", project(known))
            .withColumns({"whitened": F.col("_white.whitened"), "deviation": F.col("_white.deviation")})
            .drop("_white"))
