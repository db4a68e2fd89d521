"""Quality rules: plain counts per text, and a learned verdict on the rest.

The model is a logistic regression on hashed word and character n-grams, fitted
on labelled documents and calibrated on a held-out part of them. It scores whole
texts in Arrow batches; a document stays when its calibrated probability of being
good reaches a fixed threshold.

Defined results: a null or empty text has no words and fails the base rules;
repeated rows are judged alike; with no labels, or labels of one kind only, every
document that passes the base rules stays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from counterwatch.llm.linear import Grams, Sample, training_sample
from counterwatch.llm.textarrays import Words, map_texts, mix, per_document, text_slices

GRAMS = Grams(chars=(3, 4), words=(1, 2), bits=16)
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
KEEP_FROM = 0.5  # calibrated probability of a good document

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, quality_score double, kept boolean")


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-gram buckets, and the calibration: probability = sigmoid(slope * score + intercept)."""

    table: np.ndarray
    slope: float
    intercept: float

    def probability(self, column) -> np.ndarray:
        return sigmoid(self.slope * GRAMS.score(column, self.table)[:, 0] + self.intercept)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 3000, seed: int = 7) -> QualityModel | None:
    """Fit on about `rows` labelled documents (labels: doc_id, quality 0 or 1); None if they lack either label.

    Two thirds of them fit the weights, one third the calibration.
    """
    sample = training_sample(docs, labels.select("doc_id", F.col("quality").cast("int").alias("label")), GRAMS, rows, seed)
    good = (sample.label == 1).astype(float)
    held = mix(np.arange(len(good), dtype=np.uint64) + np.uint64(seed)) % np.uint64(3) == 0
    if any(len(set(good[part])) < 2 for part in (held, ~held)):
        return None
    weights = _fit_weights(sample, good, ~held)
    score = np.concatenate([np.bincount(row, share * weights[bucket], minlength=rows.stop - rows.start) for rows, row, bucket, share in sample.parts()])
    slope, intercept = _calibrate(score[held], good[held], sample.weight[held])
    return QualityModel(weights[:, None].astype(np.float32), slope, intercept)


def _fit_weights(sample: Sample, y: np.ndarray, chosen: np.ndarray, steps: int = 80, rate: float = 0.3) -> np.ndarray:
    """Logistic regression on the chosen rows by gradient steps scaled per weight (Adam); both labels weigh alike."""
    balance = chosen * np.where(y == 1, 0.5 / y[chosen].sum(), 0.5 / (1 - y[chosen]).sum())
    weights, speed, scale = (np.zeros(GRAMS.size) for _ in range(3))
    for step in range(1, steps + 1):
        slope = np.zeros(GRAMS.size)
        for rows, row, bucket, share in sample.parts():
            error = (sigmoid(np.bincount(row, share * weights[bucket], minlength=rows.stop - rows.start)) - y[rows]) * balance[rows]
            np.add.at(slope, bucket, share * error[row])
        slope += 1e-7 * weights
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        weights -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-7)
    return weights


def _calibrate(score: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Platt scaling by Newton steps, towards targets just inside 0 and 1."""
    up, down = (weight * good).sum(), (weight * (1 - good)).sum()
    target = np.where(good == 1, (up + 1) / (up + 2), 1 / (down + 2))
    x = np.stack([score / (score.std() + 1e-9), np.ones(len(score))], 1)
    at = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ at)
        slope = x.T @ (weight * (p - target)) + 1e-3 * at
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(at[0] / (score.std() + 1e-9)), float(at[1])


def _repeated_words(words: Words) -> np.ndarray:
    """Per document, the words that lie in a window of REPEAT_WINDOW words found twice or more."""
    document, window = words.windows(words.hashes(), REPEAT_WINDOW)
    key = mix(window ^ mix(document.astype(np.uint64)))[document >= 0]
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words.count), np.int64)
    at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    begins = np.flatnonzero(document >= 0)[twice[at] == key]
    change = np.bincount(begins, minlength=len(words.start) + 1)
    change -= np.bincount(begins + REPEAT_WINDOW, minlength=len(words.start) + 1)[:len(change)]
    return per_document((np.cumsum(change[:-1]) > 0).astype(np.int8), words.first)


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [x for x in lines if x.split()]
    return len(lines) - len(set(lines))


def measure(column) -> dict[str, np.ndarray]:
    """The plain counts of each text."""
    parts = []
    for _, data, bounds in text_slices(column):
        words, raw = Words(data, bounds), data.tobytes()
        point = (data & 0xC0) != 0x80  # first byte of a code point
        parts.append((words.count, per_document((point & ~np.isin(data, [32, 9, 10, 11, 12, 13])).astype(np.int8), bounds),
                      per_document(SYMBOLS[data].astype(np.int8), bounds),
                      np.array([_repeated_lines(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.int64),
                      _repeated_words(words)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return {n: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i, n in enumerate(names)}


def quality_rules(docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None) -> DataFrame:
    """Add the counts, base_failed, quality_score (null without a model) and kept to `docs`.

    keep: the columns of `docs` to return (default: all).
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # GRAMS.size weights, whatever the corpus

    def judge(column):
        found = measure(column)
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        fitted = shared.value
        score = fitted.probability(column) if fitted else None
        kept = ~failed & (score >= KEEP_FROM) if fitted else ~failed
        return {k: pa.array(v, pa.int64()) for k, v in found.items()} | {
            "base_failed": pa.array(failed), "kept": pa.array(kept),
            "quality_score": pa.array(score, pa.float64()) if fitted else pa.nulls(len(failed), pa.float64())}

    return map_texts(docs, "text", judge, SCHEMA, keep)
