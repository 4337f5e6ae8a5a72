"""Whitening of vectors: uncorrelated components of unit variance, from exact sums.

The covariance matrix is all that leaves the executors; its size depends on the dimensions alone.
Its greatest eigenvalues and their vectors come from ``contour_eigen``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.common import map_batches
from closingbell.llm.contour_eigen import greatest_eigenpairs
from closingbell.llm.whole_vectors import lists, matrix, whole


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted to."""

    scale: int
    n: int
    sums: np.ndarray  # of each dimension of the whole vectors, exact
    directions: np.ndarray  # unit eigenvectors as columns
    variances: np.ndarray  # falling
    total_variance: float

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.total_variance).tolist()

    def whitened(self, x: np.ndarray) -> np.ndarray:
        near = self.sums // max(self.n, 1)
        centred = (x - near) - (self.sums - self.n * near) / self.n
        return centred @ (self.directions / np.sqrt(self.variances))


def _covariance(rows: DataFrame, size: int, values: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The covariance, by number of rows, of ``values`` of the vectors ``x``, which must be nearly centred.

    A column of ones beside the values gives their sums, by which what is left of a mean is taken out.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            own = np.hstack([np.ones((len(batch), 1)), values(batch["x"])])
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1, dtype=np.int32)), lists(total)], ["i", "products"])

    parts = map_batches(rows.select("x"), products, "i int, products array<double>")
    got = parts.groupBy("i").agg(*(F.sum(F.col("products")[j]) for j in range(size + 1))).collect()
    total = np.zeros((size + 1, size + 1))
    for i, *row in got:
        total[i] = row
    n, mean = total[0, 0], total[0, 1:] / total[0, 0]
    return total[1:, 1:] / n - np.outer(mean, mean)


def _usual_length(rows: DataFrame) -> DataFrame:
    """The vectors of the most common length, the greater of equally common ones."""
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (sizes["size"] if sizes else 0))


def fit(vectors: DataFrame, components: int = 32, scale: int = 64, key: str = "vec_id", column: str = "embedding") -> Whitening:
    """Fit whitening to all ``vectors``: the ``components`` directions of greatest variance.

    There are fewer if the vectors vary in fewer directions, and none for less than two different ones.
    """
    rows = _usual_length(whole(vectors, key, column, scale))
    size = len((rows.select("x").first() or [[]])[0])
    n, *sums = rows.agg(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(size))).first()
    if not n or not size:
        return Whitening(scale, n, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), 0.0)
    sums = np.array(sums, np.int64)
    near = sums // n
    covariance = _covariance(rows, size, lambda x: matrix(x, size) - near)
    variances, directions = greatest_eigenpairs(covariance, components)
    return Whitening(scale, n, sums, directions, variances, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fitted: Whitening, key: str = "vec_id", column: str = "embedding") -> float:
    """The greatest difference between the covariance of the whitened ``vectors`` and the identity."""
    size, found = fitted.directions.shape
    if not found:
        return 0.0
    rows = whole(vectors, key, column, fitted.scale).where(F.size("x") == size)
    return float(np.abs(_covariance(rows, found, lambda x: fitted.whitened(matrix(x, size))) - np.eye(found)).max())


def _squares(rows: np.ndarray) -> pa.Array:
    """The exact sum of the squares of each row, in 64 bits where they suffice."""
    if float(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] < 1 << 62:
        return pa.array((rows * rows).sum(axis=1)).cast(pa.decimal128(38, 0))
    wide = rows.astype(object)
    return pa.array([Decimal(v) for v in (wide * wide).sum(axis=1)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key, deviation, whitened`` for every finite vector of the fitted length.

    ``whitened`` has one value per component. ``deviation`` is the sum over all dimensions of
    ``(n * x - sum) ** 2``, the exact squared distance from the mean times the square of ``n``.
    Vectors that are null, of another length or with a null or non-finite component get no row.
    """
    size = len(fitted.sums)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], size)
            yield pa.RecordBatch.from_arrays([batch["id"], _squares(fitted.n * x - fitted.sums), lists(fitted.whitened(x))], [key, "deviation", "whitened"])

    rows = whole(vectors, key, column, fitted.scale).where((F.size("x") == size) & (F.size("x") > 0))
    return map_batches(rows, values, f"`{key}` long, deviation decimal(38,0), whitened array<double>")
