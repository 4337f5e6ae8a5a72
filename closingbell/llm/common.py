"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closingbell.sources.tables import stage


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


BATCH_BYTES = 2 << 20
# The most that a broadcast may hold, by its counted rows and their width.
BROADCAST_BYTES = 64 << 20


def small(df: DataFrame, width: int = 64) -> DataFrame:
    """``df`` marked for broadcast if its rows, of about ``width`` bytes, are few enough; else as it is.

    Past the limit a shuffle join gives the same rows. ``df`` must be staged or cheap to count.
    """
    return F.broadcast(df) if df.count() * width <= BROADCAST_BYTES else df


def unused(name: str, rows: DataFrame) -> str:
    """``name`` with as many leading underscores as make it differ from every column of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(texts: Sequence[str | bytes | None], size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``size`` characters each, so that array work stays in bounded memory."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on between tasks and share an executor's limit."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow`` with batches of at most ``BATCH_BYTES``, but one row at least, however long the texts."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, len(batch) * BATCH_BYTES // max(1, batch.nbytes))
            for start in range(0, len(batch), step):
                yield batch.slice(start, step)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(parts(batches))
        release_memory()

    return rows.mapInArrow(run, schema)


def add_columns(rows: DataFrame, function: Callable[[pa.RecordBatch], Sequence[pa.Array]], fields: str) -> DataFrame:
    """``rows`` with the columns ``fields`` that ``function`` computes from each batch, replacing any of those names."""
    new = StructType.fromDDL(fields)
    rows = rows.drop(*new.fieldNames())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *function(batch)], [*batch.schema.names, *new.fieldNames()])

    return map_batches(rows, run, StructType([*rows.schema.fields, *new.fields]))


class Forest:
    """Sets of the numbers below ``n`` that are joined pair by pair."""

    def __init__(self, n: int):
        self.root = list(range(n))

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        """Join the sets of ``i`` and ``j``; False if they were one already."""
        i, j = self.find(i), self.find(j)
        self.root[i] = j
        return i != j


def met_in_blocks(rows: DataFrame, group: str, size: Column, block: int) -> DataFrame:
    """``rows`` copied to cells (``i``, ``j``) of their ``group`` so that every two rows meet in one.

    A group of ``size`` rows is cut into blocks of about ``block`` by hash of ``id``; cell (i, j)
    holds blocks i and j, and ``block_no`` tells which a row is from. A group that fits into one block has one cell.
    """
    blocks = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cell = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    return rows.withColumn("block_no", own).withColumn("_cell", F.explode(cell)).select(group, "_cell.*", "block_no", *(c for c in rows.columns if c != group))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each key from batches that are sorted by ``keys``, one group in memory at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        turns = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        edges = [0, *turns.tolist(), len(batch)]
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(c[lo] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """The smallest reachable id of every id in ``links`` (columns ``a`` and ``b``): ``id``, ``component``.

    Alternates the large-star and small-star steps: every id is hung under the smallest id it
    knows until the links form stars. An id with very many links is only ever reduced to a
    minimum before the shuffle and joined on, which adaptive execution splits; each step is
    written to the shared folder, so a lost executor repeats one step at most.
    """

    def hang(e: DataFrame) -> DataFrame:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        return (
            joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
            .distinct()
        )

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage(links, name)
    before = state(links)
    while before[0]:
        links = stage(hang(links), name)
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
