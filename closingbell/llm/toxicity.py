"""Toxicity scores from a linear classifier on character n-grams.

A text's features are the distinct character n-grams in it. Each feature is scaled by the naive
Bayes log-count ratio of the labelled texts, and a logistic regression on the scaled features
gives the weights. Scoring needs one table of weights, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.common import add_columns, held_out, map_batches, release_memory, slices


@dataclass(frozen=True)
class ToxicityModel:
    ngram: int
    weights: np.ndarray  # one per hashed n-gram
    bias: float


def ngrams(texts: list[str | None], n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased texts and the number of the text each lies in.

    A text counts as if it stood between two spaces; n-grams never cross two texts.
    """
    padded = [f" {(t or '').lower()} " for t in texts]
    lengths = np.array([len(t) for t in padded])
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if len(codes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = len(codes) - n + 1
    h = np.zeros(size, np.uint32)
    for i in range(n):
        h = (h ^ codes[i : i + size]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    text = np.repeat(np.arange(len(texts)), lengths)
    inside = text[:size] == text[n - 1 :]
    return (h >> np.uint32(32 - bits))[inside].astype(np.int64), text[:size][inside]


def _distinct(features: np.ndarray, text: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((text << bits) | features)
    return both & ((1 << bits) - 1), both >> bits


def fit(
    features: list[np.ndarray], labels: np.ndarray, ngram: int, bits: int, certainty: float = 5.0, strength: float = 1.0, steps: int = 150
) -> ToxicityModel:
    """Fit the scaled logistic regression to texts given as arrays of distinct features.

    Only features whose shares of toxic and clean texts differ by ``certainty`` standard errors take part;
    where a small sample has none, fewer standard errors will do.

    With no text, with texts of one label only, or if no feature tells the labels apart, every score is
    the smoothed share of toxic texts.
    """
    positive = labels == 1
    share = (positive.sum() + 0.5) / (len(labels) + 1.0)
    weights = np.zeros(1 << bits)
    if not 0 < positive.sum() < len(labels):
        return ToxicityModel(ngram, weights, float(np.log(share / (1 - share))))
    toxic, clean = np.ones(1 << bits), np.ones(1 << bits)
    for own, is_toxic in zip(features, positive.tolist(), strict=True):
        (toxic if is_toxic else clean)[own] += 1
    ratio = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    # n-grams about as common in both kinds of text are left out: they would only slow down scoring
    n_toxic, n_clean = positive.sum(), (~positive).sum()
    common = (toxic + clean - 2) / len(labels)
    error = np.sqrt(common * (1 - common) * (1 / n_toxic + 1 / n_clean)) + 1e-12
    apart = np.abs((toxic - 1) / n_toxic - (clean - 1) / n_clean) / error
    if not apart.any():
        return ToxicityModel(ngram, weights, float(np.log(share / (1 - share))))
    telling = apart > (certainty if apart.max() > certainty else apart.max() / 2)
    features = [own[telling[own]] for own in features]
    flat = np.concatenate(features)
    row = np.repeat(np.arange(len(labels)), [len(f) for f in features])
    names, column = np.unique(flat, return_inverse=True)
    value = ratio[flat]
    target = positive.astype(float)
    # accelerated gradient descent; the step follows from the largest row and column sums
    norm = np.bincount(row, np.abs(value), len(labels)).max() * np.bincount(column, np.abs(value)).max()
    rate = 1.0 / (0.25 * (norm + len(labels)) + strength)
    w, bias = np.zeros(len(names)), float(np.log(share / (1 - share)))
    ahead, ahead_bias = w, bias
    for step in range(1, steps + 1):
        margin = np.bincount(row, ahead[column] * value, len(labels)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
        new = ahead - rate * (np.bincount(column, error[row] * value, len(names)) + strength * ahead)
        new_bias = ahead_bias - rate * error.sum()
        pace = (step - 1) / (step + 2)
        ahead, ahead_bias = new + pace * (new - w), new_bias + pace * (new_bias - bias)
        w, bias = new, new_bias
    weights[names] = w * ratio[names]
    return ToxicityModel(ngram, weights, float(bias))


def learn(docs: DataFrame, labels: DataFrame, ngram: int = 5, bits: int = 20, max_rows: int = 4000) -> ToxicityModel:
    """Learn from labelled documents that are not held out, ``max_rows`` of them at most.

    With more, those with the smallest hashed ids are taken, so the sample is spread over the
    whole table and the same on every run. Rows without a label or text are left out.
    """
    rows = (
        labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out())
        .groupBy("doc_id").agg(F.max("toxic").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_distinct(*ngrams([t], ngram, bits), bits)[0].astype("<i4").tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["_label"], pa.array(found, pa.binary())], ["label", "features"])

    sample = docs.select("doc_id", F.col("text").cast("string")).where("text is not null").join(F.broadcast(rows), "doc_id")
    got = map_batches(sample.select(F.col("_label").cast("int"), "text"), features, "label int, features binary").collect()
    model = fit([np.frombuffer(r["features"], "<i4") for r in got], np.array([r["label"] for r in got], int), ngram, bits)
    release_memory()
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the estimated probability of label 1, from the whole text.

    A null text is scored as an empty one. A column of that name in ``docs`` is replaced.
    """
    bits, ngram = int(np.log2(len(model.weights))), model.ngram
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    def toxicity(batch: pa.RecordBatch) -> list[pa.Array]:
        weights, bias = shared.value
        texts = batch["text"].to_pylist()
        out = np.full(len(texts), float(bias))
        for lo, hi in slices(texts):
            features, text = ngrams(texts[lo:hi], ngram, bits)
            telling = weights[features] != 0
            features, text = _distinct(features[telling], text[telling], bits)
            out[lo:hi] += np.bincount(text, weights[features], hi - lo)
        return [pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))]

    return add_columns(docs, toxicity, "toxicity double")
