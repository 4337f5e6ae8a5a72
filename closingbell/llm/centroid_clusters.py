"""Clusters of vectors around centroids, in whole numbers and without recomputing distances.

Every vector keeps its exact dot products with all centroids. When a centroid moves, only the
components that changed are multiplied again and added to the stored products; distances and the
nearest centroid follow from them. Late rounds, in which few components still move, cost little
more than reading the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.common import map_batches
from closingbell.llm.whole_vectors import Rewritten, lists, matrix, whole

# Components up to this size keep squared distances of some hundred dimensions within 64 bits.
LARGEST = 1 << 26
STATE = "id long, x array<long>, length long, products array<long>, cluster int, distance long"


def _moved(state: DataFrame, change: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``state`` after the centroids changed by ``change``, with each vector's nearest centroid."""
    lengths = (centroids * centroids).sum(axis=1)
    k, width = centroids.shape

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, products = matrix(batch["x"], width), matrix(batch["products"], k).copy()
            for j in range(k):
                at = np.flatnonzero(change[j])
                products[:, j] += x[:, at] @ change[j, at]
            distance = batch["length"].to_numpy()[:, None] - 2 * products + lengths
            nearest = distance.argmin(axis=1)  # the first of equals
            least = distance[np.arange(len(distance)), nearest]
            found = [batch["id"], batch["x"], batch["length"], lists(products), pa.array(nearest.astype(np.int32)), pa.array(least)]
            yield pa.RecordBatch.from_arrays(found, ["id", "x", "length", "products", "cluster", "distance"])

    return map_batches(state, update, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; centroids without vectors stay."""
    sums = [F.sum(F.col("x")[i]) for i in range(centroids.shape[1])]
    new = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        cluster, count, *total = row
        new[cluster] = [s // count for s in total]
    return new


def cluster(vectors: DataFrame, dimensions: int, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 0, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The cluster of every vector: ``key, cluster, distance, cluster_inertia, inertia, centroid``.

    Components are scaled and floored first; distances are squared and exact. The first centroids are
    the ``k`` vectors whose ``seed:key`` has the smallest SHA-256. Ties go to the smaller cluster.
    Rounds end early once no centroid moves, which changes nothing.

    Vectors that are null, have another number of ``dimensions`` or hold a null or non-finite
    component get no row; with fewer than ``k`` others there are fewer clusters. Scaled components
    beyond 2**26 raise an error, as distances would not fit 64 bits. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = whole(vectors.where(F.size(column) == dimensions), key, column, scale)
    fits = F.forall("x", lambda c: F.abs(c) <= LARGEST)
    rows = rows.withColumn("x", F.when(fits, F.col("x")).otherwise(F.raise_error(F.lit("a vector is too large to cluster exactly"))))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "id").limit(k).collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(len(first), dimensions)

    length = F.aggregate("x", F.lit(0).cast("long"), lambda a, c: a + c * c)
    none = F.array_repeat(F.lit(0).cast("long"), len(first))
    state = rows.select("id", "x", length.alias("length"), none.alias("products"), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    if first:
        table, held = Rewritten(spark, "centroid-products"), np.zeros_like(centroids)
        for done in range(rounds + 1):
            state = table.write(_moved(state, centroids - held, centroids))
            held = centroids
            if done < rounds:
                centroids = _means(state, centroids)
            if (centroids == held).all():
                break

    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return state.select(
        F.col("id").alias(key),
        "cluster",
        "distance",
        of_cluster([inertia.get(j, 0) for j in range(len(first))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster([c.tolist() for c in centroids], "array<long>").alias("centroid"),
    )
