"""A text-quality classifier that needs trusted good texts only: positive-unlabelled learning.

The unlabelled web text holds good and bad documents. Its risk as negatives, less the part that
good documents cause, estimates the risk of the bad ones alone; where a flexible model drives
that estimate below zero it is held there (the non-negative risk estimator). The share of good
documents, the class prior, is estimated from how trusted and unlabelled texts score, so no bad
text needs a label.

Texts are seen as shares: of characters, of neighbouring character kinds, of repeated words, and
how well they compress. Whole texts are read; the model is a weight for each share.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FITTED = 8_000  # trusted good documents, and as many unlabelled ones, that a model is fitted on
LETTERS = 128
# Kinds of bytes: other, capital, small letter, digit, space, line feed, punctuation, beyond ASCII.
KIND = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b".,:;!?'\"()-#*$%&|<>=+_/\\[]{}@^~`"], 1):
    KIND[np.frombuffer(_bytes, np.uint8)] = _kind
KIND[128:] = 7
WIDTH = LETTERS + 64 + 4


def describe(text: str | None) -> np.ndarray:
    """A text as ``WIDTH`` shares; all zero for an empty text."""
    raw = (text or "").encode("utf-8", "replace")
    out = np.zeros(WIDTH)
    if raw:
        data = np.frombuffer(raw, np.uint8)
        out[:LETTERS] = np.bincount(data, minlength=256)[:LETTERS]
        kinds = KIND[data]
        out[LETTERS : LETTERS + 64] = np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64)
        out /= len(raw)
        words = raw.split()
        n = max(len(words), 1)
        out[-4:] = (len(zlib.compress(raw, 1)) / (len(raw) + 20), sum(map(bytes.__eq__, words, words[1:])) / n,
                    sum(map(bytes.__eq__, words, words[2:])) / n, min(len(raw) / n, 50) / 50)
    return np.sqrt(out)


@dataclass(frozen=True)
class Classifier:
    """Score = logistic function of the weighted, standardised shares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((rows - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-3) -> Classifier:
    """Minimise the non-negative risk: prior * loss(good as good) + max(0, loss(mixed as bad) - prior * loss(good as bad))."""
    if not len(good) or not len(mixed):
        return Classifier(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), 0.0)
    both = np.concatenate([good, mixed])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    good, mixed = ((np.column_stack([(x - mean) / scale, np.ones(len(x))])) for x in (good, mixed))
    w, first, second = np.zeros(WIDTH + 1), np.zeros(WIDTH + 1), np.zeros(WIDTH + 1)
    for step in range(1, steps + 1):
        g, m = np.clip(good @ w, -30, 30), np.clip(mixed @ w, -30, 30)
        as_good = -(1 / (1 + np.exp(g))) @ good / len(g)  # gradients of the logistic loss
        bad_risk = np.logaddexp(0, m).mean() - prior * np.logaddexp(0, g).mean()
        as_bad = (1 / (1 + np.exp(-m))) @ mixed / len(m) - prior * (1 / (1 + np.exp(-g))) @ good / len(g)
        slope = prior * as_good + as_bad if bad_risk >= 0 else -as_bad
        slope = slope + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Classifier(mean, scale, w[:-1], float(w[-1]))


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts among ``mixed``, from the scores of either.

    Above a score that few bad texts reach, ``mixed`` holds the prior times as large a share of its texts as ``good``
    does of its own. The lowest ratio over all scores comes closest; an allowance for chance keeps small tails out.
    """
    if not len(good) or not len(mixed):
        return 0.5
    levels = np.quantile(good, np.linspace(0, 0.95, 96))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), levels) / len(scores)
    chance = np.sqrt(1 / len(good)) + np.sqrt(1 / len(mixed))
    return float(np.clip(((above(mixed) + chance / 2) / above(good)).min() - chance / 2, 0.02, 0.98))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of all ids whose labels are never learned: CRC-32 of the id's digits leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_classifier(docs: DataFrame, labels: DataFrame, prior: float | None = None, max_fitted: int = MAX_FITTED) -> Classifier:
    """Learn from documents with ``labels.quality`` 1 as trusted good ones and any others as unlabelled.

    At most ``max_fitted`` documents of either kind are used, picked by a hash of the id; held-out ids are left
    out; of rows that share an id one is used. Without a given ``prior`` it is estimated: one half of the documents
    fits a model whose scores of the other half tell it.
    """
    judged = labels.where("quality is not null and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))

    def pick(ids: DataFrame, salt: int) -> DataFrame:
        chosen = ids.select("doc_id").orderBy(F.xxhash64(F.lit(salt), "doc_id"), "doc_id").limit(max_fitted)
        return chosen.withColumn("good", F.lit(salt == 1))

    chosen = pick(judged.where("quality = 1"), 1).union(pick(docs.where("doc_id is not null").where(~held_out()), 2))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # 2 * max_fitted ids
    texts = texts.groupBy("doc_id", "good").agg(F.min("text").alias("text"))

    @F.pandas_udf("array<float>")
    def shares(values: pd.Series) -> pd.Series:
        return pd.Series([describe(t).astype(np.float32) for t in values], dtype=object)

    rows = texts.select("doc_id", "good", shares("text").alias("x")).toPandas().sort_values(["good", "doc_id"])
    matrix = lambda part: np.stack(part["x"].to_list()).astype(float) if len(part) else np.zeros((0, WIDTH))
    good, mixed = matrix(rows[rows["good"]]), matrix(rows[~rows["good"]])
    if prior is None:
        first = fit(good[::2], mixed[::2], 0.5)
        prior = estimate_prior(first.score(good[1::2]), first.score(mixed[1::2]))
    return fit(good, mixed, float(prior))


def quality(text: str, model: Classifier) -> Column:
    """Score of a text column from 0 to 1; higher means likelier good. Null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([describe(t) for t in values])) if len(values) else [], dtype=float)

    return score(F.col(text))
