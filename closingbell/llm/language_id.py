"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton is built from labelled text. A text is parsed into phrases, each
the longest piece that occurs somewhere in that language's text and the character after it; the better
the language fits, the fewer phrases there are. Only letters and the gaps between words count. The language with the fewest phrases, normalised by
the information in a reference to its text, wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.common import add_columns, held_out, slices

BLOCK = 1024
NO_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """``step`` holds, per language, the next state doubled, plus 1 where a phrase ends."""

    languages: list[str]
    symbols: list[np.ndarray]  # per language, the symbol of each code point
    width: int  # number of symbols
    step: list[np.ndarray]
    cost: np.ndarray  # of one phrase


def suffix_automaton(text: list[int], width: int) -> np.ndarray:
    """Transitions of the automaton of all pieces of ``text`` (symbols below ``width``); -1 for none."""
    link, length, edges = [-1], [0], [{}]
    last = 0
    for symbol in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and symbol not in edges[p]:
            edges[p][symbol] = new
            p = link[p]
        if p >= 0:
            q = edges[p][symbol]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and edges[p].get(symbol) == q:
                    edges[p][symbol] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(edges), width), -1, np.int32)
    for state, out in enumerate(edges):
        for symbol, to in out.items():
            table[state, symbol] = to
    return table


UNKNOWN, GAP = 0, 1  # symbols of letters that a language's text lacks, and of all that is no letter


def alphabet(text: str, letters: int, shared: int) -> np.ndarray:
    """The symbol of each code point in the language of ``text``.

    The most frequent letters have a symbol each. Where there are more than ``letters``, as in Chinese,
    the others are dealt to ``shared`` symbols, so that rare letters still count as known.
    """
    chars, number = np.unique(np.array(list(text)), return_counts=True)
    ranked = [c for _, c in sorted(zip((-number).tolist(), chars.tolist(), strict=True)) if c.isalpha()]
    own = len(ranked) if len(ranked) <= letters else letters - shared
    symbols = np.full(0x110000, GAP, np.uint8)
    symbols[[i for i in range(0x110000) if chr(i).isalpha()]] = UNKNOWN
    for i, c in enumerate(ranked):
        for form in {c, c.upper()}:
            if len(form) == 1:
                symbols[ord(form)] = GAP + 1 + (i if i < own else own + ord(c) % shared)
    return symbols


def fit(texts: dict[str, str], letters: int = 62, shared: int = 16) -> LanguageModel:
    """Build the automaton of each language over an alphabet of its own, with at most ``letters`` symbols."""
    symbols = [alphabet(text, letters, shared) for text in texts.values()]
    width = 1 + max(int(s.max()) for s in symbols)
    steps = []
    for text, own in zip(texts.values(), symbols, strict=True):
        table = suffix_automaton(own[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].tolist(), width)
        table[:, UNKNOWN] = -1
        steps.append(np.where(table < 0, 1, table * 2).astype(np.int32).ravel())
    cost = np.log2([max(2, len(t)) for t in texts.values()])
    return LanguageModel(list(texts), symbols, width, steps, cost)


def phrases(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Phrases of each text in each language; long texts are parsed in blocks of ``BLOCK`` characters."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    gap = model.symbols[0][points] == GAP
    kept = np.concatenate([[True], ~(gap[1:] & gap[:-1] & (owner[1:] == owner[:-1]))])
    codes = [symbols[points[kept]] for symbols in model.symbols]
    sizes = np.bincount(owner[kept], minlength=len(texts))
    blocks = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(texts)), blocks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = (np.cumsum(sizes) - sizes)[text] + nth * BLOCK
    length = np.minimum(BLOCK, sizes[text] - nth * BLOCK)
    order = np.argsort(-length, kind="stable")
    start, length, text = start[order], length[order], text[order]
    alive = np.searchsorted(-length, -np.arange(BLOCK), side="left")  # blocks longer than each position
    out = np.zeros((len(model.step), len(texts)))
    states = [np.zeros(len(start), np.int32) for _ in model.step]
    found = [np.zeros(len(start), np.int32) for _ in model.step]
    for k in range(int(length[0]) if len(length) else 0):
        n = alive[k]
        at = start[:n] + k
        for own, step, state, count in zip(codes, model.step, states, found, strict=True):
            to = step[state[:n] * model.width + own[at]]
            count[:n] += to & 1
            state[:n] = to >> 1
    for i, count in enumerate(found):
        out[i] = np.bincount(text, count + 1, len(texts))
    return out


def learn(docs: DataFrame, rows: int = 200, chars: int = 60_000) -> LanguageModel | None:
    """Learn from labelled documents that are not held out; None if there are none.

    Of each language at most ``rows`` documents are read, those with the smallest hashed ids, and
    of these as many whole ones as fit into ``chars`` characters, shortest first. Documents of more than
    a quarter of ``chars`` are left out, unless a language has no others; then that much of each is read.
    """
    known = docs.where("lang is not null and text is not null").where(~held_out())
    known = known.select("doc_id", "lang", (F.length("text") > chars // 4).alias("long"), F.substring("text", 1, chars // 4).alias("text"))
    order = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang", "long").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows)
    texts: dict[str, str] = {}
    sample = known.select("doc_id", "long", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    found = sample.collect()
    short = {row["lang"] for row in found if not row["long"] and NO_LETTERS.sub("", row["text"])}
    found = [row for row in found if not row["long"] or row["lang"] not in short]
    for row in sorted(found, key=lambda r: (r["lang"], len(r["text"]), r["doc_id"])):
        held = texts.get(row["lang"], "")
        if len(held) + len(row["text"]) < chars:
            texts[row["lang"]] = held + NO_LETTERS.sub(" ", f" {row['text'].lower()}")
    return fit({k: v for k, v in texts.items() if v.strip()}) if any(v.strip() for v in texts.values()) else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, from nothing but the whole text.

    A text that is null or has no letter, and every text without a model, is ``und`` with score 0.
    The score is the winner's share of a vote in which halving the phrases per character doubles the
    weight ten times over; ties go to the language that sorts first. Columns with those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        model, texts = shared.value, batch["text"].to_pylist()
        lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
        for lo, hi in slices(texts):
            own = [i for i in range(lo, hi) if model and texts[i] and any(map(str.isalpha, texts[i]))]
            if own:
                bits = phrases([texts[i] for i in own], model) * model.cost[:, None]
                lang[own] = np.array(model.languages, object)[bits.argmin(axis=0)]
                score[own] = 1 / ((bits.min(axis=0) / bits) ** 10).sum(axis=0)
        return [pa.array(lang, pa.string()), pa.array(score)]

    return add_columns(docs, predict, "lang_pred string, lang_score double")
