"""The vectors with the greatest inner product with each query, exactly.

The dimensions are dealt out in slices, so an inner product is a sum of local scores that lie in
different tasks. Three phases find the greatest sums without bringing all local scores together:

1. every slice sends its best local scores; the sums of these few vectors are resolved and give a
   total that the answers reach at least, from which each slice gets a cutoff, equally far below its
   own best scores and such that a vector below all cutoffs is out;
2. every slice sends all local scores from its cutoff on; their sums raise the total to reach, and
   vectors whose missing scores could not lift them to it are dropped;
3. the rest are resolved exactly from the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.common import map_batches, small
from closingbell.llm.whole_vectors import matrix, whole
from closingbell.sources.tables import stage

# Queries that are multiplied at once with the vectors of a task.
TOGETHER = 256
LOWEST = -(1 << 56)


def _products(x: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers, by floating point where all sums are small enough for it."""
    bound = float(np.abs(x).max(initial=0)) * float(np.abs(queries).max(initial=0)) * x.shape[1]
    if bound < 1 << 53:
        return (queries.astype(np.float64) @ x.T.astype(np.float64)).astype(np.int64)
    return queries @ x.T


def _local_scores(vectors: DataFrame, queries: DataFrame, bounds: list[int], parts: int, best: int | None) -> DataFrame:
    """Local scores ``query, slice, id, score`` of each slice: the ``best`` greatest, or those from the cutoff on.

    Slices of ``vectors`` (``id, x``) are spread over ``parts`` tasks each; every one sees the same slice
    of all ``queries`` (``query, x, cutoffs``), which pass by in batches.
    """
    cuts = [(s, F.slice("x", lo + 1, hi - lo)) for s, (lo, hi) in enumerate(zip(bounds, bounds[1:]))]

    def sliced(rows: DataFrame, part: Column, asks: bool, name: str, cutoff: Column) -> DataFrame:
        piece = F.explode(F.array(*(F.struct(F.lit(s).alias("slice"), x.alias("x"), cutoff[s].alias("cutoff")) for s, x in cuts)))
        return rows.select(part.alias("part"), F.col(name).alias("id"), piece.alias("_p")).select("part", F.lit(asks).alias("asks"), "id", "_p.*")

    nothing = F.array(*[F.lit(None).cast("long")] * len(cuts))
    cells = sliced(vectors, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), False, "id", nothing).unionByName(
        sliced(queries.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), F.col("_part"), True, "query", F.col("cutoffs"))
    )
    widths = [hi - lo for lo, hi in zip(bounds, bounds[1:])]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, held = None, [], []
        for batch in batches:
            places = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("slice", "part", "asks")])
            edges = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                number, part, asks = places[:, lo].tolist()
                if cell != (number, part):
                    cell, ids, held = (number, part), [], []
                run = batch.slice(lo, hi - lo)
                own, x = run["id"].to_numpy(), matrix(run["x"], widths[number])
                if not asks:
                    ids.append(own)
                    held.append(x)
                    continue
                if not held:
                    continue
                ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                cutoff = None if best else run["cutoff"].to_numpy()
                for at in range(0, len(own), TOGETHER):
                    score = _products(held[0], x[at : at + TOGETHER])
                    if best:
                        n = min(best, score.shape[1])
                        near = np.argpartition(-score, n - 1, axis=1)[:, :n]
                        query, near = np.repeat(np.arange(len(score)), n), near.ravel()
                    else:
                        query, near = np.nonzero(score >= cutoff[at : at + TOGETHER, None])
                    found = [own[at + query], np.full(len(query), number, np.int32), ids[0][near], score[query, near]]
                    yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["query", "slice", "id", "score"])

    dealt = cells.repartition(parts * len(cuts), "slice", "part").sortWithinPartitions("slice", "part", "asks")
    return map_batches(dealt, answer, "query long, slice int, id long, score long")


def _greatest(scores: DataFrame, n: int, by: list[str], order: list[Column | str], name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered; tasks keep ``n`` each before the shuffle."""
    return scores.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(name) <= n)


def _resolved(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``query, id, total`` for pairs of a query and a vector, from the whole vectors."""
    width = 400
    met = pairs.select("query", "id").join(small(vectors.select("id", "x"), width), "id").join(small(queries.select("query", F.col("x").alias("y")), width), "query")
    total = F.aggregate(F.zip_with("x", "y", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)
    return met.select("query", "id", total.alias("total"))


def greatest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id", column: str = "embedding", slices: int = 2, block: int = 16384
) -> DataFrame:
    """The ``k`` vectors of greatest inner product with each query: ``query_id, rank, vec_id, score``.

    Components are scaled and floored first, so scores are exact whole numbers; ties go to the smaller
    key. All ``vectors`` are candidates but the query's own row; with fewer than ``k`` all are returned.
    Vectors that are null or hold a null or non-finite component take no part, nor do rows without a
    key. Shorter vectors count as if they ended in zeros. Keys must be unique; other columns are
    ignored. ``slices`` is the number of slices of dimensions, ``block`` the vectors per task and slice.
    """
    most = k + 1  # the query itself may be among the best
    rows, asked = (whole(t, key, column, scale).where("id is not null") for t in (vectors, queries))
    lengths = rows.select(F.size("x").alias("n")).union(asked.select(F.size("x"))).agg(F.min("n"), F.max("n")).first()
    width = lengths[1] or 0
    if lengths[0] != lengths[1]:
        padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
        rows, asked = rows.withColumn("x", padded), asked.withColumn("x", padded)

    # of equal vectors only the smallest keys can be an answer, and equal queries are asked once
    rows = _greatest(rows, most, ["x"], ["id"]).groupBy("x").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    rows = stage(rows.select(F.col("ids")[0].alias("id"), "ids", "x"), "product-vectors")
    heads = asked.groupBy("x").agg(F.min("id").alias("query"))
    asked = stage(asked.join(heads, "x").select("id", "query", "x"), "product-queries")
    heads = asked.where("id = query").select("query", "x")

    parts = max(1, -(-rows.count() // block))
    slices = max(1, min(slices, width))
    bounds = [width * s // slices for s in range(slices + 1)]
    open_ = heads.withColumn("cutoffs", F.array_repeat(F.lit(None).cast("long"), slices))
    lists_ = _local_scores(rows, open_, bounds, parts, most)
    lists_ = stage(_greatest(lists_, most, ["query", "slice"], [F.desc("score")]), "product-lists")
    sums = _resolved(lists_.select("query", "id").distinct(), rows, heads)
    reached = _greatest(sums, most, ["query"], [F.desc("total")]).where(F.col("rank") == most).select("query", F.col("total").alias("reached"))
    last = lists_.groupBy("query").agg(F.array(*(F.min(F.when(F.col("slice") == s, F.col("score"))) for s in range(slices))).alias("last"))
    # whole division rounds towards zero; one more keeps the sum of all cutoffs at the total reached or below
    slack = F.expr(f"(aggregate(last, 0L, (a, s) -> a + s) - reached) div {slices} + 1")
    cutoffs = F.transform("last", lambda s: F.coalesce(s - slack, F.lit(LOWEST)))
    cut = heads.join(last.join(reached, "query", "left").select("query", "reached", cutoffs.alias("cutoffs")), "query")
    cut = stage(cut, "product-cutoffs")

    sent = _local_scores(rows, cut, bounds, parts, None)
    known = F.collect_list(F.struct("slice", "score")).alias("known")  # one entry per slice at most
    sent = stage(sent.groupBy("query", "id").agg(F.sum("score").alias("total"), known), "product-scores")
    full = F.size("known") == slices
    again = _greatest(sent.where(full), most, ["query"], [F.desc("total")]).where(F.col("rank") == most).select("query", F.col("total").alias("again"))
    limits = cut.join(again, "query", "left").select("query", "cutoffs", F.greatest("reached", "again").alias("reached"))
    missing = F.aggregate("cutoffs", F.lit(0).cast("long"), lambda a, c: a + c - 1)
    taken = F.aggregate("known", F.lit(0).cast("long"), lambda a, e: a + F.col("cutoffs")[e["slice"]] - 1)
    rest = sent.where(~full).join(small(limits), "query").where(F.col("reached").isNull() | (F.col("total") + missing - taken >= F.col("reached")))
    total = sent.where(full).select("query", "id", "total").unionByName(_resolved(rest, rows, heads))

    top = _greatest(total, most, ["query"], [F.desc("total"), "id"]).join(rows.select("id", "ids"), "id")
    top = _greatest(top.select("query", "total", F.explode("ids").alias("vec_id")), most, ["query"], [F.desc("total"), "vec_id"])
    own = asked.select(F.col("id").alias("query_id"), "query").join(top.drop("rank"), "query").where("query_id <> vec_id")
    return _greatest(own, k, ["query_id"], [F.desc("total"), "vec_id"]).select("query_id", "rank", "vec_id", F.col("total").alias("score"))
