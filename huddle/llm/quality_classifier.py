"""Text quality from naive Bayes features and a linear support vector machine.

A text is the set of its byte 3-grams, hashed into a fixed number of features, and a few levels of
how many of its word pairs are one word twice. Each feature is
scaled by the logarithm of how much likelier it is in good texts than in bad ones, and a linear
hinge-loss model is fitted on the scaled features by dual coordinate descent. Training uses a
bounded sample of labelled texts, each shipped as a bitmap of fixed size; scoring is one pass over
all texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.text import Texts, per_text, text_blocks, words

_GRAMS = 1 << 15
_ROWS = 128
#: Shares of doubled words. Each level reached counts as 64 features, to weigh something beside the 3-grams.
DOUBLED_LEVELS = (0.05, 0.2, 0.5)
_COPIES = 64
N_FEATURES = _GRAMS + _COPIES * len(DOUBLED_LEVELS)


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The different 3-grams of each text: text indexes (in order) and feature numbers."""
    data = texts.data.astype(np.int64)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = (data[:-2] * 40503 ^ data[1:-1] * 2654435761 ^ data[2:] * 97) >> 3 & _GRAMS - 1
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    inside = owner[:-2] == owner[2:]
    grams, owner = grams[inside], owner[:-2][inside]
    last = np.zeros(_ROWS * _GRAMS, np.int32)
    keep = np.zeros(len(grams), bool)
    edges = np.searchsorted(owner, np.arange(0, len(texts) + _ROWS, _ROWS))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        slot, place = owner[a:b] % _ROWS * _GRAMS + grams[a:b], np.arange(b - a, dtype=np.int32)
        last[slot] = place
        keep[a:b] = last[slot] == place
    owner, grams = owner[keep], grams[keep]
    level, of_text = _doubled_levels(texts)
    owner, grams = np.concatenate([owner, of_text]), np.concatenate([grams, level])
    order = np.argsort(owner, kind="stable")
    return owner[order], grams[order]


def _doubled_levels(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The features that stand for a text's share of doubled words, and the texts they belong to."""
    _, _, hashes, first = words(texts)
    owner = per_text(first)
    twice = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    share = np.bincount(owner[1:][twice], minlength=len(texts)) / np.maximum(np.diff(first) - 1, 1)
    text, level = np.nonzero(share[:, None] >= np.array(DOUBLED_LEVELS))
    copies = np.arange(_COPIES)
    return (_GRAMS + level[:, None] * _COPIES + copies).reshape(-1), np.repeat(text, _COPIES)


@dataclass
class QualityModel:
    """Feature weights and the logistic curve that turns a margin into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts: Texts) -> np.ndarray:
        owner, grams = _features(texts)
        sums = np.bincount(owner, self.weights[grams], len(texts))
        size = np.sqrt(np.maximum(np.bincount(owner, minlength=len(texts)), 1))
        return 1 / (1 + np.exp(-np.clip(self.slope * sums / size + self.offset, -35, 35)))


def _descend(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: np.ndarray, epochs: int) -> np.ndarray:
    """Dual coordinate descent for the L2-regularised squared hinge loss; rows have unit indicators over sqrt(size)."""
    weights, alpha, rng = np.zeros(len(scale)), np.zeros(len(rows)), np.random.default_rng(0)
    values = [scale[r] / np.sqrt(max(len(r), 1)) for r in rows]
    curve = np.array([v @ v for v in values]) + 0.5 / cost
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1 + alpha[i] * 0.5 / cost[i]
            new = max(alpha[i] - slope / curve[i], 0.0)
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
    return weights


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of Platt's curve, by Newton steps on smoothed targets."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, b = np.stack([margins, np.ones(len(margins))], 1), np.array([0.0, np.log((n1 + 1) / (n0 + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -35, 35)))
        b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * b)
    return float(b[0]), float(b[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", max_texts: int = 6000, epochs: int = 8
) -> QualityModel:
    """Fit a model on the texts of at most ``max_texts`` rows of ``labels``, those that come first in the hashed order of their ids.

    ``label_col`` is 1 for good texts and 0 for others; null labels are ignored. With labels of one
    kind only, every text gets the same score: the smoothed share of good labels.
    """
    known = labels.select(F.col(id_col).alias("at"), F.col(label_col).cast("int").alias("good")).where("good in (0, 1)")
    sample = F.broadcast(known.orderBy(F.xxhash64("at"), "at").limit(max_texts))  # max_texts ids
    source = docs.select(F.col(id_col).alias("at"), F.col(text_col).cast("string").alias("text")).join(sample, "at")

    def bitmaps(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                owner, grams = _features(texts)
                rows = np.split(grams, np.searchsorted(owner, np.arange(1, len(texts))))
                maps = [np.packbits(np.isin(np.arange(N_FEATURES), r)).tobytes() for r in rows]
                same = [batch.column(i).slice(texts.first_row, len(texts)) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array(maps, pa.binary()), *same], names=["bits", "good", "at"])

    # Bounded: max_texts bitmaps of N_FEATURES bits, 25 MB by default.
    found = source.select("text", "good", F.xxhash64("at").alias("at")).mapInArrow(bitmaps, "bits binary, good int, at long").toArrow().sort_by("at")
    good = np.array(found["good"].to_pylist(), dtype=bool)
    rows = [np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))) for b in found["bits"].to_pylist()]
    if good.all() or not good.any():
        return QualityModel(np.zeros(N_FEATURES), 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
    in_good, in_bad = np.ones(N_FEATURES), np.ones(N_FEATURES)
    for row, is_good in zip(rows, good, strict=True):
        (in_good if is_good else in_bad)[row] += 1
    ratio = np.log(in_good / in_good.sum()) - np.log(in_bad / in_bad.sum())
    signs = np.where(good, 1.0, -1.0)
    cost = np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
    check = np.arange(len(rows)) % 5 == 0  # left out while the curve is fitted
    train = np.flatnonzero(~check) if good[~check].any() and not good[~check].all() else np.arange(len(rows))
    part = ratio * _descend([rows[i] for i in train], ratio, signs[train], cost[train], epochs)
    seen = np.flatnonzero(check) if good[check].any() and not good[check].all() else train
    slope, offset = _logistic(np.array([part[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) for i in seen]), good[seen])
    return QualityModel(part, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for each row of ``docs``: the probability that the text is good.

    Null texts count as empty. Empty texts, and texts of under three bytes, have no features and get the model's base rate.
    """

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), pa.array(model.score(texts))], names=["id", "score"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
