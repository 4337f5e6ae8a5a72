"""Removing passages that repeat anywhere in a corpus, byte by byte.

A passage is repeated if its ``length`` bytes also start at some other place. Every window of that
many bytes is filed under its smallest rolling hash of ``ANCHOR`` bytes, so equal windows share a file
wherever they stand, and files named only once are dropped. The strings of the remaining files are
sorted into a suffix array over cells of ``CELL`` bytes, cut in step with the anchor; neighbours in
it that agree in enough cells are the candidates, whose windows are then compared in full. Files of
very common passages are too large for one task: there equal strings and then equal windows are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.common import add_columns, map_batches, slices, small, unused
from closingbell.llm.suffix_array import suffix_array
from closingbell.sources.tables import stage

ANCHOR, CELL = 64, 32
CROWDED = 4 << 20  # bytes of a file's strings that one task may have to compare
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTES = (np.arange(1, 257, dtype=np.uint64) * MULTIPLIER) ^ (np.arange(1, 257, dtype=np.uint64) << np.uint64(40))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = (left ^ (left >> np.uint64(31))) * MULTIPLIER + right
    return h ^ (h >> np.uint64(29))


def window_hashes(data: np.ndarray, length: int, keep: tuple[int, ...] = ()) -> dict[int, np.ndarray]:
    """Hashes of all windows of ``length`` bytes, and of the powers of two in ``keep``, by length."""
    h, size, kept = BYTES[data], 1, {}
    while size * 2 <= length:
        h = _join(h[:-size], h[size:]) if len(h) > size else h[:0]
        size *= 2
        if size in keep:
            kept[size] = h
    if size < length:
        over = length - size
        h = _join(h[:-over], h[over:]) if len(h) > over else h[:0]
    return kept | {length: h}


def _sliding(h: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        h = pick(h[:-size], h[size:])
        size *= 2
    return pick(h[: len(h) - (width - size)], h[width - size :]) if size < width else h


def filed_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same file: text number, first and last start, file, times.

    ``times`` is how often the file's anchor occurs in that text, so that text which repeats itself counts.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64))
    width = length - ANCHOR + 1
    h = window_hashes(data, ANCHOR)[ANCHOR] | np.uint64(1)
    least = _sliding(h, width, np.minimum)
    stop = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    least[np.arange(len(least)) + length > stop[text]] = 0  # windows that would leave their text
    turn = np.flatnonzero((least[1:] != least[:-1]) | (text[1:] != text[:-1])) + 1
    first, last = np.concatenate([[0], turn]), np.concatenate([turn, [len(least)]]) - 1
    valid = least[first] != 0
    first, last = first[valid], last[valid]
    # a position is an anchor if it is the smallest of some window that holds it
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    anchors = np.flatnonzero(_sliding(around, width, np.maximum)[: len(h)] == h)
    salt = BYTES[:1] * (np.arange(len(texts) + 1, dtype=np.uint64) + np.uint64(1))
    owner = np.searchsorted(stop, anchors, side="right")
    names, times = np.unique(h[anchors] ^ salt[owner], return_counts=True)
    at = np.minimum(np.searchsorted(names, least[first] ^ salt[text[first]]), max(0, len(names) - 1))
    start = (stop - sizes)[text[first]]
    return text[first], first - start, last - start, least[first], times[at]


def repeated_windows(strings: list[bytes], files: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each string, the runs (first, last start) of its windows that occur again in ``strings``.

    Each string stands for other places of the corpus than the rest; ``files`` holds their anchors.
    """
    distinct: dict[bytes, int] = {}
    which = np.array([distinct.setdefault(s, len(distinct)) for s in strings])
    copies = np.bincount(which)
    names = list(distinct)
    file = np.zeros(len(names), np.uint64)
    file[which] = files
    sizes = np.array([len(s) for s in names])
    start = np.cumsum(sizes) - sizes
    hashes = window_hashes(np.frombuffer(b"".join(names), np.uint8), length, (CELL, ANCHOR))

    # cells in step with each string's first anchor
    owner = np.repeat(np.arange(len(names)), sizes)
    at = np.flatnonzero((hashes[ANCHOR] | np.uint64(1)) == file[owner[: len(hashes[ANCHOR])]])
    _, one = np.unique(owner[at], return_index=True)
    phase = (at[one] - start) % CELL
    cells = (sizes - phase) // CELL
    of = np.repeat(np.arange(len(names)), cells + 1)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(cells + 1) - cells - 1, cells + 1)
    symbols = np.zeros(len(of), np.int64)
    inside = nth < cells[of]
    place = (start + phase)[of] + nth * CELL
    symbols[inside] = np.unique(hashes[CELL][place[inside]], return_inverse=True)[1]
    symbols[~inside] = inside.sum() + np.arange(len(names))  # one end mark for each string
    order = np.array(suffix_array(symbols.tolist()))
    needed = (length - CELL + 1) // CELL
    a, b = order[:-1], order[1:]
    near = np.maximum(a, b) + needed <= len(symbols)
    a, b = a[near], b[near]
    for k in range(needed):
        same = symbols[a + k] == symbols[b + k]
        a, b = a[same], b[same]
    # where an anchor occurs again in a string, that string may repeat itself or any other of its file out of step
    candidate = (copies > 1) | np.isin(file, file[np.bincount(owner[at], minlength=len(names)) > 1])
    candidate[of[a]] = candidate[of[b]] = True

    begin = np.arange(len(hashes[length]))
    own = owner[: len(begin)]
    begin = begin[candidate[own] & (begin + length <= (start + sizes)[own])]
    own = owner[begin]
    window = np.unique(hashes[length][begin], return_inverse=True)[1]
    begin, own = (x[np.bincount(window, copies[own])[window] > 1] for x in (begin, own))
    runs: list[list[tuple[int, int]]] = [[] for _ in names]
    if len(begin):
        turn = np.flatnonzero((begin[1:] != begin[:-1] + 1) | (own[1:] != own[:-1])) + 1
        first, last = np.concatenate([[0], turn]), np.concatenate([turn, [len(begin)]]) - 1
        for n, lo, hi in zip(own[first].tolist(), (begin[first] - start[own[first]]).tolist(), (begin[last] - start[own[last]]).tolist(), strict=True):
            runs[n].append((lo, hi))
    return [runs[n] for n in which.tolist()]


def cut_out(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the given spans, which may overlap, and the number of runs removed."""
    kept, end, runs = [], 0, 0
    for lo, hi in sorted(spans):
        if lo > end or not runs:
            kept.append(data[end:lo])
            runs += 1
        end = max(end, hi)
    return b"".join([*kept, data[end:]]), runs


def whole_windows(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The string number, start and hash of every window of ``length`` bytes in ``strings``."""
    sizes = np.array([len(s) for s in strings])
    window = window_hashes(np.frombuffer(b"".join(strings), np.uint8), length)[length]
    own = np.repeat(np.arange(len(strings)), sizes)[: len(window)]
    at = np.arange(len(window)) - (np.cumsum(sizes) - sizes)[own]
    whole = at + length <= sizes[own]
    return own[whole], at[whole], window[whole]


def crowded_spans(strings: DataFrame, length: int) -> DataFrame:
    """Repeated spans (``doc_id, lo, hi``) among ``strings`` of files of any size.

    Counts are combined before each shuffle, so what is common everywhere weighs on no single task.
    """
    distinct = stage(strings.groupBy("string").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.min("first").alias("first")), "repeats-strings")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            own, _, window = whole_windows(batch["string"].to_pylist(), length)
            names, which = np.unique(window, return_inverse=True)
            n = np.bincount(which, batch["copies"].to_numpy()[own], len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["window", "n"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            own, at, window = whole_windows(batch["string"].to_pylist(), length)
            # neighbours that repeat within their own string share a row
            _, which, times = np.unique(_join(window, own.astype(np.uint64)), return_inverse=True, return_counts=True)
            inner = times[which] > 1
            lo = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | ~inner[1:] | ~inner[:-1]]))
            hi = np.concatenate([lo[1:], [len(own)]]) - 1
            ids, first = batch["doc_id"].to_numpy()[own[lo]], batch["first"].to_numpy().astype(np.int64)[own[lo]]
            columns = [ids, first + at[lo], first + at[hi] + length, window[lo].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "lo", "hi", "window"])

    again = stage(map_batches(distinct, count, "window long, n long").groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window"), "repeats-windows")
    single = map_batches(distinct.where("copies = 1"), place, "doc_id long, lo long, hi long, window long").join(small(again), "window").drop("window")
    copied = distinct.where("copies > 1").select(F.md5("string").alias("name"))
    places = strings.select("doc_id", F.col("first").cast("long").alias("lo"), (F.col("first") + F.octet_length("string")).cast("long").alias("hi"), F.md5("string").alias("name"))
    return single.unionByName(places.join(small(copied), "name").drop("name"))


def repeated_spans(docs: DataFrame, length: int = 200, crowded: int = CROWDED) -> DataFrame:
    """The byte spans of each document that repeat: ``doc_id`` and ``spans``, which may overlap.

    Documents without any are left out. ``docs`` needs unique ``doc_id`` values. Files with more than
    ``crowded`` bytes are compared by many tasks.
    """
    if length < ANCHOR + 4 * CELL:
        raise ValueError(f"passages must have at least {ANCHOR + 4 * CELL} bytes")
    texts = docs.where(F.octet_length("text") >= length).select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("data"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ids = batch["data"].to_pylist(), batch["doc_id"].to_numpy()
            for lo, hi in slices(data):
                text, first, last, name, times = filed_windows(data[lo:hi], length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(ids[lo:hi][text]), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(np.minimum(times, 2).astype(np.int32))],
                    ["file", "doc_id", "first", "last", "times"],
                )

    filed = stage(map_batches(texts, file, "file long, doc_id long, first int, last int, times int"), "repeats-files")
    size = F.sum(F.col("last") - F.col("first") + length)
    shared = filed.groupBy("file").agg(F.sum("times").alias("n"), ((F.count("*") > 1) & (size > crowded)).alias("crowded")).where("n > 1").drop("n")
    runs = filed.drop("times").join(shared, "file").groupBy("doc_id", "crowded").agg(F.collect_list(F.struct("file", "first", "last")).alias("runs"))
    runs = stage(runs, "repeats-runs")

    def strings(runs: DataFrame) -> DataFrame:
        """The strings of shared files, each long enough for the windows filed there."""
        return (
            texts.join(runs.hint("merge"), "doc_id")
            .select("doc_id", "data", F.explode("runs").alias("run"))
            .select("doc_id", "run.file", "run.first", F.expr("substring(data, run.first + 1, run.last - run.first + {})".format(length)).alias("string"))
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_files(batches):
            ids, firsts = rows["doc_id"].to_pylist(), rows["first"].to_pylist()
            found = repeated_windows(rows["string"].to_pylist(), rows["file"].to_numpy().view(np.uint64), length)
            spans = [(i, f + lo, f + hi + length) for i, f, runs in zip(ids, firsts, found, strict=True) for lo, hi in runs]
            columns = list(zip(*spans, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "lo", "hi"])

    spans = map_batches(strings(runs.where("not crowded")).repartition("file").sortWithinPartitions("file"), compare, "doc_id long, lo long, hi long")
    many = runs.where("crowded")
    if not many.isEmpty():
        spans = spans.unionByName(crowded_spans(strings(many), length))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))


def whole_files(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.Table]:
    """Tables of about ``size`` bytes from batches sorted by ``file``, never cutting through a file."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and sum(b.nbytes for b in held) >= size:
            names = batch["file"].to_numpy()
            more = int(np.argmax(names != held[-1]["file"][-1].as_py())) if names[-1] != held[-1]["file"][-1].as_py() else len(batch)
            held.append(batch.slice(0, more))
            if more == len(batch):
                continue
            yield pa.Table.from_batches(held)
            held, batch = [], batch.slice(more)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def remove_repeats(docs: DataFrame, length: int = 200, as_text: bool = False, crowded: int = CROWDED) -> DataFrame:
    """``docs`` with ``kept``, what is left of the text without repeated passages, and ``removed_runs``.

    ``kept`` has the remaining UTF-8 bytes or, with ``as_text``, a string in which characters cut in
    two are gone whole. All copies of a passage go, the first one too; copies may lie in one document
    and overlap. A null text is empty. Columns of ``docs`` with those two names are replaced.

    Texts meet their runs and spans in merge joins at every size: these grow with the corpus, so a
    broadcast would only suit small ones.
    """
    key, places = unused("id", docs), unused("spans", docs)
    spans = stage(repeated_spans(docs, length, crowded), "repeats-spans").select(F.col("doc_id").alias(key), F.col("spans").alias(places))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        kept, runs = [], []
        for text, found in zip(batch["text"].to_pylist(), batch[places].to_pylist(), strict=True):
            data, n = cut_out((text or "").encode(), [(x["lo"], x["hi"]) for x in found or ()])
            kept.append(data.decode("utf-8", "ignore") if as_text else data)
            runs.append(n)
        return [pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(runs, pa.int64())]

    joined = docs.join(spans.hint("merge"), F.col("doc_id") == F.col(key), "left").drop(key)
    return add_columns(joined, cut, f"kept {'string' if as_text else 'binary'}, removed_runs long").drop(places)
