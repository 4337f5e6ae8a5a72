"""Placing rows into shards by a weighted hash tree of regions, racks and shards.

A row descends the tree one level at a time. At each node every child draws a number from a
hash of the row's key and the child's name, divided by the child's weight (``-ln(u) / weight``),
and the smallest draw wins, so a child receives its weight's share of the node's rows. A draw
depends on nothing but the key and that child: when a weight changes, rows move only into or out
of the subtrees whose weights changed, and all others stay where they are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``region`` and ``rack`` name the nodes above it."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, per_region: int = 8) -> list[Shard]:
    """``shards`` equal shards, numbered from 0, in racks and regions of the given sizes."""
    return [Shard(i // per_region, i // per_rack, i) for i in range(shards)]


def add_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard in a region of its own.

    No existing node's weight changes, so every row that moves goes to the new shard.
    """
    new = Shard(max(s.region for s in tree) + 1, max(s.rack for s in tree) + 1, max(s.shard for s in tree) + 1, weight)
    return [*tree, new]


def _draw(key: Column, level: str, node: int, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(node)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(node).alias("node"))


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard of each key. A null key is placed like any other value."""
    if not tree or any(not s.weight > 0 or math.isinf(s.weight) for s in tree):
        raise ValueError("the tree needs shards, all of positive finite weight")

    def descend(leaves: list[Shard], levels: list[str]) -> Column:
        level, *below = levels
        leaves = sorted(leaves, key=lambda s: getattr(s, level))
        children = {node: list(group) for node, group in groupby(leaves, key=lambda s: getattr(s, level))}
        if len(children) == 1:
            (node, group), = children.items()
            return descend(group, below) if below else F.lit(node)
        won = F.least(*(_draw(key, level, node, sum(s.weight for s in group)) for node, group in children.items()))["node"]
        if not below:
            return won
        chosen = None
        for node, group in children.items():
            here = won == node
            chosen = F.when(here, descend(group, below)) if chosen is None else chosen.when(here, descend(group, below))
        return chosen

    return descend(tree, ["region", "rack", "shard"]).cast("int")


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None, buckets: int = 1024) -> DataFrame:
    """One row per document with its shard and a gapless slot in that shard.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``; ``grown_shard`` is the place
    in the tree ``grown`` (null without one). ``size`` counts the text's UTF-8 bytes and one for
    the row; a null text counts as empty. Slots are numbered in ``buckets`` parts of each shard
    by hash and then offset, so no task holds a whole shard. Rows with the same id share a shard
    and have slots of their own. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        place(F.col("doc_id"), tree).alias("shard"),
        (place(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    ).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).cast("int"))
    counts = rows.groupBy("shard", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    # at most shards x buckets rows, whatever the size of the table
    offsets = F.broadcast(counts.select("shard", "bucket", F.coalesce(before, F.lit(0)).alias("before")))
    here = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        rows.withColumn("here", here)
        .join(offsets, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("here")).cast("long").alias("slot"), "grown_shard")
    )
