"""Whole Arrow text columns as byte arrays: words, n-grams and hashes in numpy.

Texts are never turned into one Python object per word; a slice of documents is
one array of UTF-8 bytes plus the bounds of each document in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

# The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True

SLICE_BYTES = 1 << 20  # temporaries are about a hundred times this; one longer text makes its own slice
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_slices(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of documents of about SLICE_BYTES; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all the others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, kept and extended as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(n, x, np.uint64)]) for x in (BASE, INVERSE))
        return self.up, self.down


powers = Powers()


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


class Words:
    """The words of a slice: start and end byte, and the first word of each document."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~WHITE[data]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        first[edges] = inside[edges + 1]
        last[edges - 1] = inside[edges]
        self.data, self.bounds = data, bounds
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.count = np.diff(self.first)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes (of `data`, if given, in place of the slice's own)."""
        return span_hashes(self.data if data is None else data, self.start, self.end)

    def windows(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, hash) of every run of k words within one document, by first word."""
        n = max(0, len(hashes) - k + 1)
        document = np.repeat(np.arange(len(self.count)), self.count)
        out = np.zeros(n, np.uint64)
        for j in range(k):
            out = out * BASE + hashes[j:n + j]
        whole = document[:n] == document[k - 1:k - 1 + n]
        return np.where(whole, document[:n], -1), mix(out)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def map_texts(docs: DataFrame, text: str, make: Callable, schema: str, keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from whole texts, one Arrow batch at a time.

    make(batch column) returns {name: Arrow array} for the names in `schema`. A
    column of `docs` that has one of these names is replaced. keep: the columns
    of `docs` to return (default: all).
    """
    added = T.StructType.fromDDL(schema)
    names = added.names
    new = {n.lower() for n in names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    taken = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"))
    fields = [*taken.schema.fields[:-1], *added.fields]

    def run(batches):
        for batch in batches:
            made = make(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(kept))), *(made[n] for n in names)],
                names=[*kept, *names])

    return taken.mapInArrow(run, T.StructType(fields))
