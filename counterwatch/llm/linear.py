"""Hashed n-gram features, a stratified training sample and linear scoring of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from counterwatch.llm.textarrays import Words, map_texts, mix, per_document, text_slices

PART = 1 << 18  # features of a sample that are worked on at a time


def char_buckets(data: np.ndarray, bounds: np.ndarray, n: int, bits: int) -> np.ndarray:
    """For every byte, the bucket of the n bytes (2 to 4) that start there; 0 where they leave the document."""
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    gram = reduce(np.bitwise_or, [padded[j:j + len(data)] << np.uint32(8 * j) for j in range(n)])
    gram = ((gram + np.uint32(n)) * np.uint32(2654435769)) >> np.uint32(32 - bits)
    np.maximum(gram, 1, out=gram)
    tail = (bounds[1:, None] - 1 - np.arange(n - 1)).ravel()
    gram[tail[tail >= 0]] = 0
    return gram


def word_buckets(words: Words, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-word runs, and their bounds by document."""
    document, h = words.windows(words.hashes(), n)
    whole = document >= 0
    gram = np.maximum(mix(h[whole] + np.uint64(n)) >> np.uint64(64 - bits), 1)
    return gram, np.searchsorted(document[whole], np.arange(len(words.count) + 1))


class Grams:
    """Which n-grams a model reads: character (byte) n-grams and word n-grams, hashed to 2**bits buckets."""

    def __init__(self, chars: tuple[int, ...], words: tuple[int, ...], bits: int) -> None:
        self.chars, self.words, self.bits = chars, words, bits

    def groups(self, data: np.ndarray, bounds: np.ndarray):
        """(offset into the table, buckets, bounds) of each kind of n-gram; bucket 0 means none."""
        for i, n in enumerate(self.chars):
            yield i << self.bits, char_buckets(data, bounds, n, self.bits), bounds
        if self.words:
            found = Words(data, bounds)
            for i, n in enumerate(self.words, len(self.chars)):
                yield i << self.bits, *word_buckets(found, n, self.bits)

    @property
    def size(self) -> int:
        return (len(self.chars) + len(self.words)) << self.bits

    def sparse(self, column) -> dict[str, pa.Array]:
        """Per text, its buckets and their share among the n-grams of the same kind."""
        buckets, shares = [], []
        for _, data, bounds in text_slices(column):
            rows = len(bounds) - 1
            parts: list[list] = [[] for _ in range(rows)]
            for offset, gram, at in self.groups(data, bounds):
                for r in range(rows):
                    b, n = np.unique(gram[at[r]:at[r + 1]], return_counts=True)
                    n = n[b > 0]
                    parts[r].append((b[b > 0].astype(np.int32) + offset, (n / max(1, n.sum())).astype(np.float32)))
            buckets += [np.concatenate([x for x, _ in p]) for p in parts]
            shares += [np.concatenate([x for _, x in p]) for p in parts]
        return {"buckets": pa.array(buckets, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float32()))}

    def score(self, column, table: np.ndarray) -> np.ndarray:
        """Rows of summed table values, one column per class, each kind of n-gram averaged over the whole text."""
        out = []
        for _, data, bounds in text_slices(column):
            total = np.zeros((len(bounds) - 1, table.shape[1]))
            for offset, gram, at in self.groups(data, bounds):
                count = np.maximum(1, per_document((gram > 0).astype(np.int8), at))
                for c in range(table.shape[1]):
                    total[:, c] += per_document(table[offset:offset + (1 << self.bits), c][gram], at) / count
            out.append(total)
        return np.concatenate(out) if out else np.zeros((0, table.shape[1]))


class Sample:
    """Training rows on the driver, in one flat sparse layout."""

    def __init__(self, table: pa.Table) -> None:
        order = pc.sort_indices(table, [("doc_id", "ascending")]).to_numpy()
        self.label = np.array(table.column("label").to_pylist(), object)[order]
        self.weight = table.column("weight").to_numpy()[order]
        size = pc.list_value_length(table.column("buckets")).to_numpy().astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(size[order])])
        start = np.empty(len(order), np.int64)
        start[order] = self.bounds[:-1]
        # filled row by row, as sorting the table would copy all features twice
        self.bucket, self.share = np.empty(self.bounds[-1], np.int32), np.empty(self.bounds[-1], np.float32)
        for name, into in (("buckets", self.bucket), ("shares", self.share)):
            values = (row for chunk in table.column(name).chunks for row in chunk)
            for at, n, row in zip(start, size, values):
                into[at:at + n] = row.values.to_numpy()

    def rows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position among the chosen, bucket, share) of the chosen rows' features."""
        size = self.bounds[chosen + 1] - self.bounds[chosen]
        at = np.repeat(self.bounds[chosen] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
        return np.repeat(np.arange(len(chosen)), size), self.bucket[at], self.share[at]

    def parts(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, position among them, bucket, share) of runs of rows with about PART features.

        What is computed from a run takes several times the room of its features, so
        that the driver never needs this for the whole sample.
        """
        row = 0
        while row < len(self.label):
            end = max(row + 1, int(np.searchsorted(self.bounds, self.bounds[row] + PART, "right")) - 1)
            features = slice(self.bounds[row], self.bounds[end])
            yield slice(row, end), np.repeat(np.arange(end - row), np.diff(self.bounds[row:end + 1])), self.bucket[features], self.share[features]
            row = end


def training_sample(docs: DataFrame, labelled: DataFrame, grams: Grams, rows: int, seed: int) -> Sample:
    """About `rows` labelled documents, as many of each label, chosen by a hash of doc_id.

    labelled: (doc_id, label). Rows without either are left out; a doc_id with
    several labels counts under the smallest. weight: how many labelled rows
    one chosen row stands for.
    """
    one = labelled.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.min("label").alias("label"))
    counts = one.groupBy("label").count()
    counts = counts.withColumn("rate", F.least(F.lit(1.0), rows / F.count("*").over(Window.partitionBy(F.lit(1))) / F.col("count")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    chosen = one.join(counts, "label").where(draw < F.col("rate")).select("doc_id", "label", (1 / F.col("rate")).alias("weight"))
    # about `rows` ids: a bounded side, whatever the size of the corpus
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    made = map_texts(texts, "text", grams.sparse, "buckets array<int>, shares array<float>", keep=["doc_id", "label", "weight"])
    return Sample(made.toArrow())
