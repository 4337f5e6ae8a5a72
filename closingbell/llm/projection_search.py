"""Nearest neighbours by stable projections to few dimensions and an incremental kd-tree search.

Vectors are projected on a few Gaussian directions and indexed there by a kd-tree. For a query the
tree's leaves are visited in order of their projected distance and their vectors verified in full. The
squared projected distance over the squared true one follows a chi-square distribution, so the search
ends once an unseen vector nearer than the current k-th would have to lie in its far tail.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.common import map_batches, sorted_groups
from closingbell.llm.vectors import unit_rows, usable
from closingbell.sources.tables import stage


def chi_square_quantile(dimensions: int, miss: float) -> float:
    """Where a chi-square variable of an even number of ``dimensions`` lies above with probability ``miss``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if above > miss else (low, x)
    return high


@dataclass
class Index:
    """``order`` lists the rows leaf by leaf; ``low`` and ``high`` are the corners of the leaves' boxes."""

    rows: np.ndarray
    ids: np.ndarray
    directions: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build(rows: np.ndarray, ids: np.ndarray, dimensions: int, leaf: int = 64, seed: int = 3) -> Index:
    directions = np.random.default_rng(seed).standard_normal((rows.shape[1], dimensions))
    low_rows = rows @ directions
    leaves, todo = [], [np.arange(len(rows))]
    while todo:
        own = todo.pop()
        if len(own) <= leaf:
            leaves.append(own)
            continue
        values = low_rows[own]
        widest = np.ptp(values, axis=0).argmax()
        split = np.argpartition(values[:, widest], len(own) // 2)
        todo += [own[split[: len(own) // 2]], own[split[len(own) // 2 :]]]
    order = np.concatenate(leaves)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in leaves])])
    low, high = (pick.reduceat(low_rows[order], starts[:-1], axis=0) for pick in (np.minimum, np.maximum))
    return Index(rows[order], ids[order], directions, starts, low, high)


def search(index: Index, query: np.ndarray, own_id: int, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the ``k`` nearest rows other than ``own_id``, ties to smaller ids."""
    place = query @ index.directions
    outside = np.maximum(0, np.maximum(index.low - place, place - index.high))
    distance = (outside * outside).sum(axis=1)
    leaves = np.argsort(distance, kind="stable")
    best, scores, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
    while done < len(leaves):
        now = leaves[done : done + step]
        at = np.concatenate([np.arange(index.starts[x], index.starts[x + 1]) for x in now])
        at = at[index.ids[at] != own_id]
        best, scores = np.concatenate([best, at]), np.concatenate([scores, index.rows[at] @ query])
        if len(best) > k:
            # those that rounding may have put out of order stay until the end
            near = scores >= np.partition(scores, -k)[-k] - 1e-9
            best, scores = best[near], scores[near]
        done, step = done + step, step * 2
        # a leaf at the very bound may hold equals with smaller ids
        if done < len(leaves) and len(best) >= k and distance[leaves[done]] > limit * (2 - 2 * np.partition(scores, -k)[-k]) + 1e-9:
            break
    exact = (index.rows[best] * query).sum(axis=1)
    order = np.lexsort([index.ids[best], -exact])[:k]
    return index.ids[best][order], exact[order]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", column: str = "embedding", dimensions: int = 8, miss: float = 0.001, block: int = 16384, batch: int = 4096
) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine: ``query_id, rank, vec_id, score``.

    All ``vectors`` are indexed, in blocks of about ``block`` rows; batches of queries visit each block
    and the blocks' answers are merged. A row is not its own neighbour. Vectors and queries without a
    direction (null, zero, or with a null or non-finite component) take no part; with fewer than ``k``
    candidates all are returned. Keys must be unique; other columns are ignored.
    """
    rows, asked = usable(vectors, key, column), usable(queries, key, column)
    # of equal vectors only the k + 1 smallest ids can be an answer, one of them being the query itself
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = stage(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "search-vectors")
    blocks, batches_of = max(1, -(-rows.count() // block)), max(1, -(-asked.count() // batch))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = F.xxhash64("id")
    cells = rows.select(F.pmod(own, F.lit(blocks)).cast("int").alias("i"), every(batches_of).alias("j"), "id", "vector", F.lit(False).alias("asks")).unionByName(
        asked.select(every(blocks).alias("i"), F.pmod(own, F.lit(batches_of)).cast("int").alias("j"), "id", "vector", F.lit(True).alias("asks"))
    )
    limit = chi_square_quantile(dimensions, miss)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, ["i", "j"]):
            asks, ids, unit = cell["asks"].to_numpy(), cell["id"].to_numpy(), unit_rows(cell["vector"])
            if asks.all():
                continue
            index = build(unit[~asks], ids[~asks], dimensions)
            found = [(q, *search(index, row, q, k, limit)) for q, row in zip(ids[asks].tolist(), unit[asks], strict=True)]
            query = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
            near, score = (np.concatenate([f[n] for f in found]) if found else np.zeros(0) for n in (1, 2))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(near, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

    found = map_batches(cells.repartition("i", "j").sortWithinPartitions("i", "j"), answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
