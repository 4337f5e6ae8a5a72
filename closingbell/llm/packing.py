"""Packing tokenised documents into sequences of bounded length with little padding.

Documents are cut into pieces of at most one sequence. The pieces' length histogram, which has
one entry per possible length whatever the number of documents, is packed first: lengths are
placed longest first, each into the shortest packs that still have room, and packs with the same
pattern are kept as one range of sequence numbers. The pieces then find their places by their
rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.common import map_batches
from closingbell.sources.tables import stage

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, nth long"


def pack_histogram(counts: dict[int, int], capacity: int) -> dict[int, tuple[list[int], list[int], list[int]]]:
    """Where the pieces of each length go: ``{length: (ranks, sequences, offsets)}``.

    Entry ``i`` says that the pieces from rank ``ranks[i]`` on (up to the next entry) take the
    sequences ``sequences[i], sequences[i] + 1, ...``, each at ``offsets[i]``.
    """
    packs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence, number of sequences
    rooms: list[int] = []
    placed = {}
    sequences = 0

    def put(room: int, first: int, number: int) -> None:
        if room and not packs[room]:
            heapq.heappush(rooms, -room)
        if room:
            packs[room].append((first, number))

    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"length {length} does not fit a sequence of {capacity}")
        left, rank, ranks, starts, offsets = counts[length], 0, [], [], []
        while left:
            room = -rooms[0] if rooms else 0
            if room >= length:
                first, number = packs[room].pop()
                if not packs[room]:
                    heapq.heappop(rooms)
                taken = min(left, number)
                if number > taken:
                    put(room, first + taken, number - taken)
            else:
                room, first, taken = capacity, sequences, left
                sequences += taken
            put(room - length, first, taken)
            ranks.append(rank)
            starts.append(first)
            offsets.append(capacity - room)
            rank += taken
            left -= taken
        placed[length] = (ranks, starts, offsets)
    return placed


PUNCTUATION = "!#$%&,.:;?"
BEYOND_LATIN = re.compile("[^\\x00-\\u02ff]")
PLAIN_WORD = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str, end_id: int, remembered: int = 300_000) -> Callable[[list[str | None]], Iterator[bytes]]:
    """Token ids of whole texts, as little-endian 32-bit integers that end with ``end_id``.

    For byte-level tokenizers that ignore case and white space, keep the letters of a word together and
    never join them with the punctuation after it: each word is encoded once and remembered, which is several times faster than encoding running
    text. A Python worker keeps its encoder, and so the ``remembered`` words that it met last and as
    many before them, for its next tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_path)
    model = tokenizer.model
    in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    end = np.uint32(end_id).tobytes()
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def ids(word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):  # nothing to normalise or to split
            tokens = [t.id for t in model.tokenize(word if word.isascii() else in_bytes.pre_tokenize_str(word)[0][0])]
        else:
            stem = word.rstrip(PUNCTUATION)
            if stem != word and PLAIN_WORD.fullmatch(stem):
                mark = word[len(stem) :]
                if mark not in known:
                    known[mark] = ids(mark)
                return (known.get(stem) or older.get(stem) or ids(stem)) + known[mark]
            tokens = tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def encode(texts: list[str | None]) -> Iterator[bytes]:
        nonlocal known, older
        for text in texts:
            text = text or ""
            if not BEYOND_LATIN.search(text):  # there, lower case and composed letters do not affect each other
                lower = text.lower()
                if not any(token in lower for token in special):  # these count only as they are written
                    text = lower
            words = text.replace("\n", " ").split(" ")
            if len(known) > remembered:
                known, older = {}, known
            for word in set(words).difference(known):
                known[word] = older[word] if word in older else ids(word)
            yield b"".join(map(known.__getitem__, words)) + end

    return encode


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece, with its writing task and its number among that task's pieces of the same length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_path, end_id)
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()), strict=True):
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    length = min(capacity, tokens - start)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, tokens, task, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. A null or empty text is the single token ``end_id``. Repeated rows are packed as
    often as they occur, an empty table gives an empty result, other columns are ignored.
    """
    pieces = stage(tokenised_pieces(docs, tokenizer_path, end_id, capacity), "packing-pieces")
    counts = stage(pieces.groupBy("length", "task").count(), "packing-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most capacity rows
    places = {k: tuple(np.array(x, dtype=np.int64) for x in v) for k, v in pack_histogram(histogram, capacity).items()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                first, starts, offsets = places[int(length)]
                i = np.searchsorted(first, ranks[own], side="right") - 1
                sequence[own] = starts[i] + ranks[own] - first[i]
                offset[own] = offsets[i]
            kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return map_batches(ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank"), locate, fields)
