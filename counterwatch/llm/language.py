"""Language identification by averaged subword embeddings.

Byte n-grams are hashed to embeddings, averaged over the whole text and passed to
a linear softmax; both layers are trained together by stochastic gradient descent.
For scoring, the two layers fold into one table of class scores per n-gram, so a
text costs one lookup per byte and class.

Defined results: a null text or one without a letter is `und` with score 0 and not
accepted; repeated rows are judged alike; with no labelled text, all are `und`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from counterwatch.llm.linear import Grams, Sample, training_sample
from counterwatch.llm.textarrays import map_texts, mix

GRAMS = Grams(chars=(3, 4), words=(), bits=15)
DIMENSIONS = 8
ALPHANUMERIC = re.compile(r"[^\W\d_]")  # letters, but also signs like ½ and ②
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Class scores of the n-gram buckets, and the calibration of their softmax.

    Predictions under `accept_from` were wrong too often on held-out texts.
    """

    names: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    accept_from: float

    def probabilities(self, column) -> np.ndarray:
        return softmax((GRAMS.score(column, self.table) + self.bias) / self.temperature)


def has_letter(text: str) -> bool:
    return any(category(m[0]).startswith("L") for m in ALPHANUMERIC.finditer(text))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_language(docs: DataFrame, rows: int = 3000, seed: int = 11, precision: float = 0.99) -> LanguageModel | None:
    """Train on about `rows` documents with a lang, as many of each; None if there is none.

    A fifth of them sets the softmax temperature, and the score from which
    accepted predictions reach `precision`.
    """
    sample = training_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), GRAMS, rows, seed)
    if not len(sample.label):
        return None
    names = tuple(sorted(set(sample.label)))
    y = np.searchsorted(np.array(names), sample.label.astype(str))
    held = mix(np.arange(len(y), dtype=np.uint64) + np.uint64(seed)) % np.uint64(5) == 0
    if not held.any() or held.all():
        held = np.zeros(len(y), bool)
    embedding, output, bias = _train(sample, y, np.flatnonzero(~held), len(names), seed)
    table = (embedding @ output).astype(np.float32)
    temperature, accept_from = 1.0, 0.5
    if held.any():
        row, bucket, share = sample.rows(np.flatnonzero(held))
        score = np.stack([np.bincount(row, share * table[bucket, c], minlength=held.sum()) for c in range(len(names))], 1) + bias
        choices = np.geomspace(0.05, 20, 60)
        loss = [-np.log(softmax(score / t)[np.arange(len(score)), y[held]] + 1e-12).mean() for t in choices]
        temperature = float(choices[int(np.argmin(loss))])
        p = softmax(score / temperature)
        accept_from = _accept_from(p.max(1), p.argmax(1) == y[held], precision)
    return LanguageModel(names, table, bias, temperature, accept_from)


def _accept_from(score: np.ndarray, right: np.ndarray, precision: float) -> float:
    """The least score from which at least `precision` of the predictions are right."""
    order = np.argsort(-score)
    good = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision
    return float(score[order][np.flatnonzero(good)[-1]]) if good.any() else 1.0


def _train(sample: Sample, y: np.ndarray, chosen: np.ndarray, classes: int, seed: int,
           epochs: int = 12, batch: int = 32, rate: float = 4.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (GRAMS.size, DIMENSIONS))
    output = rng.normal(0, 0.5, (DIMENSIONS, classes))
    bias = np.zeros(classes)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // batch)):
            row, bucket, share = sample.rows(part)
            hidden = np.stack([np.bincount(row, share * embedding[bucket, d], minlength=len(part)) for d in range(DIMENSIONS)], 1)
            error = softmax(hidden @ output + bias)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = error @ output.T
            output -= 0.1 * step * hidden.T @ error
            bias -= 0.1 * step * error.sum(0)
            for d in range(DIMENSIONS):
                np.subtract.at(embedding[:, d], bucket, 50 * step * share * back[row, d])
    return embedding, output, bias


def identify_language(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, score (calibrated, 0 to 1) and accepted to `docs`.

    keep: the columns of `docs` to return (default: all).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # GRAMS.size rows of one score per language

    def judge(column):
        fitted = shared.value
        known = np.array([bool(x.is_valid and has_letter(x.as_py())) for x in column]) if fitted else np.zeros(len(column), bool)
        if not known.any():
            return {"lang_pred": pa.array([UNDETERMINED] * len(column), pa.string()),
                    "score": pa.array(np.zeros(len(column))), "accepted": pa.array(np.zeros(len(column), bool))}
        p = fitted.probabilities(column)
        names = np.array(fitted.names, object)[p.argmax(1)]
        best = np.where(known, p.max(1), 0.0)
        return {"lang_pred": pa.array(np.where(known, names, UNDETERMINED), pa.string()), "score": pa.array(best),
                "accepted": pa.array(known & (best >= fitted.accept_from))}

    return map_texts(docs, "text", judge, "lang_pred string, score double, accepted boolean", keep)
