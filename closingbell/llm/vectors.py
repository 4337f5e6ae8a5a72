"""What the vector operators share: which vectors count, and how they reach numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """True for vectors with a direction: not null, no null, infinite or NaN component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """The comparable rows as ``id`` and ``vector``."""
    return vectors.where(comparable(F.col(column))).select(F.col(key).cast("long").alias("id"), F.col(column).alias("vector"))


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A matrix of the vectors at length 1, in double precision. They must have one dimension."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
