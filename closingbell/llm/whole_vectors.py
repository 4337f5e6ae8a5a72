"""Vectors turned into whole numbers, on which sums and products are exact, and tables that steps rewrite."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.sources.tables import table_root


def finite(vector: Column) -> Column:
    """True for vectors that are not null and hold no null, infinite or NaN component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def whole(vectors: DataFrame, key: str, column: str, scale: int) -> DataFrame:
    """The finite rows as ``id`` and ``x``, the floor of ``scale`` times each component in double precision."""
    x = F.transform(F.col(column), lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))
    return vectors.where(finite(F.col(column))).select(F.col(key).cast("long").alias("id"), x.alias("x"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` numbers each as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


class Rewritten:
    """A table that every step of an iteration writes anew, to the shared folder.

    The version before the last is deleted once a new one is complete, so the disk holds two at
    most. A lost executor repeats one step.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, f"{table_root(spark)}/_staging/{name}/{uuid.uuid4().hex}"
        self.versions: list[str] = []

    def write(self, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.versions)}"
        rows.write.mode("errorifexists").parquet(path)
        self.versions.append(path)
        if len(self.versions) > 2:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.versions[-3])
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(rows.schema).parquet(path)
