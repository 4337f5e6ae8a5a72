"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key of concatenated random hashes, the signs of its projections on
random directions, and sorts all vectors by it. Similar vectors share a long prefix in some pass and
come to stand close together, where a window of neighbours is compared. Where more vectors share a
prefix than a window holds, all of them are compared in blocks, so a pair is missed only if no pass gives
it a common prefix, however dense its surroundings are. Verified pairs of all passes are united. In the
end the members of each component are compared with each other, which gives the number of links whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.common import Forest, connected_components, map_batches, met_in_blocks, small, sorted_groups
from closingbell.llm.vectors import unit_rows, usable
from closingbell.sources.tables import stage

HASHES = 62


def passes_and_prefix(n: int, similarity: float, passes: int, window: int, miss: float) -> tuple[int, int]:
    """How many passes ``n`` vectors need, at least ``passes``, and how many leading hashes make a prefix.

    A pair at ``similarity`` shares no prefix in any pass with a chance of at most ``miss``. Prefixes
    are as long as evenly spread vectors need to fill a window each, unless that took over four times ``passes``.
    """
    same = 1 - math.acos(max(-1.0, min(1.0, similarity))) / math.pi
    prefix, most = min(HASHES, math.ceil(math.log2(max(1.0, n / window)))), 4 * passes
    while (1 - same**prefix) ** most > miss:
        prefix -= 1
    while (1 - same**prefix) ** passes > miss:
        passes += 1
    return passes, prefix


def sort_keys(rows: np.ndarray, number: int, seed: int) -> np.ndarray:
    """The sort key of each row in pass ``number``."""
    directions = np.random.default_rng([seed, number]).standard_normal((rows.shape[1], HASHES))
    return ((rows @ directions) > 0).astype(np.int64) @ (1 << np.arange(HASHES - 1, -1, -1, dtype=np.int64))


def window_links(rows: np.ndarray, new: int, window: int, similarity: float) -> list[tuple[int, int]]:
    """Links between rows at most ``window`` apart that suffice to connect them; one of each pair is at ``new`` or later."""
    forest, links = Forest(len(rows)), []
    for apart in range(1, min(window, len(rows) - 1) + 1):
        start = max(0, new - apart)
        close = np.einsum("ij,ij->i", rows[start : len(rows) - apart], rows[start + apart :]) >= similarity
        links += [(i, i + apart) for i in (np.flatnonzero(close) + start).tolist() if forest.join(i, i + apart)]
    return links


def spanning_links(close: np.ndarray) -> list[tuple[int, int]]:
    """Of the links in a symmetric matrix, as many as suffice to connect what they connect."""
    left, links = np.ones(len(close), bool), []
    for first in range(len(close)):
        todo = [first] if left[first] else []
        left[first] = False
        while todo:
            i = todo.pop()
            new = np.flatnonzero(close[i] & left).tolist()
            left[new] = False
            links += [(i, j) for j in new]
            todo += new
    return links


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", similarity: float = 0.95, passes: int = 24, window: int = 32, block: int = 1024, seed: int = 5, miss: float = 0.001
) -> DataFrame:
    """Per vector ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``similarity``, ``component_id`` is
    the smallest key reachable over links, ``kept`` marks that one. Equal vectors are compared once.
    Vectors without a direction (null, zero, or with a null or non-finite component) link with nothing.
    Keys must be unique; other columns are ignored. Large tables take more than ``passes`` passes, so
    that a pair at ``similarity`` is never compared with a chance of at most ``miss``.
    """
    usable_rows = usable(vectors, key, column)
    classes = stage(usable_rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    passes, prefix = passes_and_prefix(classes.count(), similarity, passes, window, miss)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = unit_rows(batch["vector"])
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), number, np.int32)), pa.array(sort_keys(rows, number, seed)), batch["id"], batch["vector"]],
                        ["pass", "place", "id", "vector"],
                    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a pair that the border of two tasks divides in one pass meets in others
        ids, rows, last = np.zeros(0, np.int64), None, -1
        for group in (b for b in batches if len(b)):
            number = group["pass"].to_numpy()
            for value in np.unique(number).tolist():
                own = group.filter(pa.array(number == value))
                more, more_ids = unit_rows(own["vector"]), own["id"].to_numpy()
                new = len(ids) if value == last else 0
                rows, ids = (np.concatenate([rows, more]), np.concatenate([ids, more_ids])) if new else (more, more_ids)
                links = np.array(window_links(rows, new, window, similarity), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])
                rows, ids, last = rows[-window:], ids[-window:], value

    kind = vectors.schema[column].dataType.simpleString()
    keyed = map_batches(classes, hashed, f"pass int, place long, id long, vector {kind}")
    sorted_rows = keyed.repartitionByRange("pass", "place", "id").sortWithinPartitions("pass", "place", "id")

    def compared_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["crowd", "i", "j"]):
            rows, ids = unit_rows(group["vector"]), group["id"].to_numpy()
            links = np.array(spanning_links(rows @ rows.T >= similarity), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])

    # prefixes that more vectors share than a window holds
    shared = keyed.withColumn("crowd", F.shiftleft(F.col("pass").cast("long"), prefix) + F.shiftright("place", HASHES - prefix))
    crowds = stage(shared.groupBy("crowd").agg(F.count("*").alias("size")).where(F.col("size") > window), "vector-crowds")
    crowded = met_in_blocks(shared.join(small(crowds), "crowd").select("crowd", "size", "id", "vector"), "crowd", F.col("size"), block)
    cell = ["crowd", "i", "j"]
    whole = map_batches(crowded.repartition(*cell).sortWithinPartitions(*cell), compared_whole, "a long, b long")
    found = connected_components(map_batches(sorted_rows, compared, "a long, b long").unionByName(whole), "vector-components")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["component", "i", "j"]):
            rows, ids, copies, part = unit_rows(group["vector"]), group["id"].to_numpy(), group["copies"].to_numpy(), group["block_no"].to_numpy()
            n = np.zeros(len(ids), np.int64)
            for lo in range(0, len(ids), 512):
                close = rows[lo : lo + 512] @ rows.T >= similarity
                if group["i"][0] != group["j"][0]:
                    close &= part[lo : lo + 512, None] != part
                else:
                    close[np.arange(len(close)), np.arange(lo, lo + len(close))] = False
                n[lo : lo + 512] = close @ copies
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n)], ["id", "n"])

    members = stage(found.join(classes, "id"), "vector-members")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    cells = met_in_blocks(members.join(sizes, "component"), "component", F.col("size"), block)
    keys = ["component", "i", "j"]
    linked = map_batches(cells.repartition(*keys).sortWithinPartitions(*keys), counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("others"))
    named = classes.join(linked, "id", "left").join(found, "id", "left").select("vector", "copies", "others", F.coalesce("component", "id").alias("component"))
    each = usable_rows.join(named, "vector").select(F.col("id").alias("_id"), "component", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"))
    component = F.coalesce("component", key)
    return vectors.select(key).join(each, F.col(key) == F.col("_id"), "left").select(
        key, F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col(key)).alias("kept")
    )
