"""Near-duplicate documents by MinHash signatures with sequential Bayesian verification.

Documents with equal shingle sets are one class and are represented by one of them. Classes whose
signatures agree in a whole band are candidates. A candidate pair's signatures are compared batch by
batch, and the pair is dropped as soon as the posterior probability that its similarity reaches the
threshold falls below the chosen miss probability. Survivors are checked on their full sets.

A bucket of many similar classes is not expanded into pairs: its members are first compared with a few
leaders, others in each band. Only classes that are still apart after that are compared with each
other, so that no link between components is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.common import Forest, connected_components, map_batches, met_in_blocks, slices, small, sorted_groups
from closingbell.sources.tables import stage

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NearDuplicates:
    """``words`` per shingle, smallest linked Jaccard ``percent``, and the search's parameters.

    Two sets at the threshold share no band with probability ``(1 - s^rows)^bands``, 2e-5 by
    default; ``miss`` bounds what each batch comparison may lose.
    """

    words: int = 5
    percent: int = 80
    bands: int = 36
    rows: int = 6
    miss: float = 1e-5
    leaders: int = 3
    seed: int = 11


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MULTIPLIER
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct hashed shingles of each text.

    Words are what stands between ASCII white space, with A-Z lowered. A text of fewer than
    ``words`` words is one shingle; one without words has none.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass").translate(LOWER) for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    ends = 1 + np.cumsum([len(e) + 1 for e in encoded])
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    turn = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, stop = turn[::2], turn[1::2]
    table = _mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
    base, inverse = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 2**64)
    power = np.full(len(data), base, np.uint64)
    power[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[data] * np.cumprod(power), dtype=np.uint64)])
    power[:] = inverse
    power[0] = 1
    word = _mix((total[stop] - total[start]) * np.cumprod(power)[start] + (stop - start).astype(np.uint64))
    first = np.searchsorted(start, np.concatenate([[0], ends]))
    joined = word[: max(0, len(word) - words + 1)].copy()
    for k in range(1, words):
        joined = _mix(joined * MULTIPLIER + word[k : k + len(joined)])
    sets = []
    for lo, hi in zip(first[:-1], first[1:], strict=True):
        if hi - lo >= words:
            sets.append(np.unique(joined[lo : hi - words + 1]))
        elif hi > lo:
            whole = word[lo : lo + 1]
            for k in range(lo + 1, hi):
                whole = _mix(whole * MULTIPLIER + word[k : k + 1])
            sets.append(_mix(whole + np.uint64(hi - lo)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signature(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """MinHash values of a non-empty set."""
    random = np.random.default_rng(seed)
    flips, factors = random.integers(0, 2**32, size, np.uint32), random.integers(0, 2**31, size, np.uint32) * np.uint32(2) + np.uint32(1)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(size, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, ((short[i : i + 2048, None] ^ flips) * factors).min(axis=0), out=least)
    return least


def fewest_matches(compared: int, similarity: float, miss: float) -> int:
    """The fewest equal values among ``compared`` that leave the threshold likely enough.

    With a uniform prior, the posterior probability of a similarity of at least ``similarity``
    after ``m`` matches is that of at most ``m`` successes in ``compared + 1`` trials at it.
    """
    below = 0.0
    for m in range(compared + 1):
        below += math.comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def _sketches(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    size = how.bands * how.rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for lo, hi in slices(texts):
                sets = shingle_sets(texts[lo:hi], how.words)
                names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                values = [signature(s, size, how.seed).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][lo:hi], pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()), pa.array(values, pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "signature"],
                )

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        sketch, "doc_id long, n_shingles long, set_id binary, signature binary"
    )


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for lo, hi in slices(texts):
                sets = [s.view(np.int64) for s in shingle_sets(texts[lo:hi], words)]
                yield pa.RecordBatch.from_arrays([batch["id"][lo:hi], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return map_batches(docs, shingles, "id long, shingles array<long>")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, how: NearDuplicates, name: str) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets reach the threshold."""
    size, similarity = how.bands * how.rows, how.percent / 100
    batches_at = [(n, fewest_matches(n, similarity, how.miss)) for n in range(how.rows * 6, size + 1, how.rows * 6)]

    @F.pandas_udf("boolean")
    def likely(left, right):
        import pandas as pd

        a, b = (np.frombuffer(b"".join(s), np.uint32).reshape(len(s), size) for s in (left, right))
        alive, matches, done = np.arange(len(a)), np.zeros(len(a), int), 0
        for upto, least in batches_at:
            matches[alive] += (a[alive, done:upto] == b[alive, done:upto]).sum(axis=1)
            alive, done = alive[matches[alive] >= least], upto
        out = np.zeros(len(a), bool)
        out[alive] = True
        return pd.Series(out)

    def side(c: str) -> DataFrame:
        return classes.select(F.col("id").alias(c), F.col("signature").alias(f"{c}_signature"))

    def whole(c: str) -> DataFrame:
        return sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set"))

    survivors = stage(
        pairs.join(side("a"), "a").join(side("b"), "b").where(likely("a_signature", "b_signature")).select("a", "b"), f"{name}-survivors"
    )
    ids = survivors.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).join(small(stage(ids, f"{name}-ids")), "id")
    sets = stage(_sets(texts, how.words), f"{name}-sets")
    common = F.size(F.array_intersect("a_set", "b_set"))
    united = F.size("a_set") + F.size("b_set") - common
    return survivors.join(whole("a"), "a").join(whole("b"), "b").where(100 * common >= how.percent * united).select("a", "b")


def _links_between(members: DataFrame, docs: DataFrame, how: NearDuplicates, block: int = 2048) -> DataFrame:
    """Pairs that join the components which meet in a bucket, at most one per two components and task.

    ``members`` has ``bucket, id, component`` and the bucket's size ``n``. Large buckets are cut
    into blocks and every two blocks meet in one task, where an index from shingles to members
    counts what each member has in common with all others at once.
    """
    ids = stage(members.select("id").distinct(), "minhash-open-ids")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).join(small(ids), "id")
    sets = stage(_sets(texts, how.words), "minhash-open-sets")
    cells = met_in_blocks(members, "bucket", F.col("n"), block).select("bucket", "i", "j", "id", "component").join(sets, "id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "i", "j"]):
            a, b = links_between(
                group["id"].to_numpy(), group["component"].to_numpy(), [np.asarray(x) for x in group["shingles"].to_numpy()], how.percent
            )
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keys = ["bucket", "i", "j"]
    return map_batches(cells.repartition(*keys).sortWithinPartitions(*keys), join, "a long, b long").distinct()


def links_between(ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links between members of different components that suffice to connect them."""
    names, place, members = np.unique(components, return_inverse=True, return_counts=True)
    forest = Forest(len(names))
    sizes = np.array([len(s) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    postings = owner[order]
    first = np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    a, b = [], []
    for x in np.flatnonzero(place != members.argmax()).tolist():
        own = shingle[starts[x] : starts[x + 1]]
        common = np.bincount(np.concatenate([postings[first[s] : first[s + 1]] for s in own.tolist()]), minlength=len(sets))
        linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[x] - common))
        for other in np.unique(place[linked]).tolist():
            if forest.join(other, int(place[x])):
                y = linked[place[linked] == other][0]
                a.append(min(ids[x], ids[y]))
                b.append(max(ids[x], ids[y]))
    return a, b


def _shared_buckets(classes: DataFrame, how: NearDuplicates) -> DataFrame:
    """``bucket, id, leaders`` of every class in each band that it shares with another.

    Leaders are drawn by id alone, so that a group whose members meet in many bands has few different ones.
    """
    width = 4 * how.rows
    band: Column = F.transform(
        F.sequence(F.lit(0), F.lit(how.bands - 1)), lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * width + 1, F.lit(width)))
    )
    entries = classes.select("id", F.explode(band).alias("bucket"))
    leaders = F.array_distinct(F.array(*(F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(how.leaders))))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("n"), leaders.alias("leaders")).where("n > 1")
    return entries.join(buckets.drop("n"), "bucket")


def _pairs_with_leaders(shared: DataFrame) -> DataFrame:
    """Each class paired once with every leader of its buckets: ``a < b``."""
    led = shared.select("id", F.explode("leaders").alias("leader")).where("id <> leader")
    return led.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """The component of every document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, ``kept`` marks that one.
    Documents without words are components of their own. ``docs`` needs unique ``doc_id``
    values; other columns than ``doc_id`` and ``text`` are ignored.
    """
    sketches = stage(_sketches(docs, how), "minhash-sketches")
    classes = stage(
        sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("id"), F.min_by("signature", "doc_id").alias("signature")),
        "minhash-classes",
    )
    shared = stage(_shared_buckets(classes, how), "minhash-buckets")
    tried = stage(_pairs_with_leaders(shared), "minhash-led")
    links = stage(_verified(tried, classes, docs, how, "minhash-led"), "minhash-links")
    found = connected_components(links, "minhash-components")

    # buckets whose members still lie in several components
    placed = shared.join(found, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_ = stage(placed.join(apart.where("low < high").select("bucket", "n"), "bucket"), "minhash-open")
    between = stage(_links_between(open_, docs, how), "minhash-between")
    more = stage(_verified(between, classes, docs, how, "minhash-between"), "minhash-more-links")
    found = connected_components(links.unionByName(more), "minhash-all-components")

    # membership of every document: its class, then the class's component
    classed = sketches.select("doc_id", "n_shingles", "set_id").join(classes.select("set_id", "id"), "set_id", "left")
    return classed.join(found, "id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "id", "doc_id").alias("component_id"),
        (F.coalesce("component", "id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
