"""Embeddings as whole numbers, and searches of some vectors among all."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

QUERIES = 1024  # in a cell
CANDIDATES = 8192  # in a cell


def whole_vectors(vectors: DataFrame, scale: int, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """(kept columns, vector): usable vectors, scaled and rounded down to whole numbers."""
    x = lambda c: c.cast("double")
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda c: c.isNull() | F.isnan(x(c)) | (F.abs(x(c)) == float("inf")))
    return vectors.where(usable).select(*keep, F.transform("embedding", lambda c: F.floor(x(c) * scale)).alias("vector"))


def matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros."""
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), max(width, size.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def in_cells(queries: DataFrame, candidates: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run `search` on every pair of a block of queries and a block of candidates.

    Blocks are drawn by a hash of vec_id and hold QUERIES and CANDIDATES rows on
    average, so a cell needs the same memory however large the tables are. Both tables
    are read twice, so they should be stored.
    """
    down, across = (-(-t.count() // size) or 1 for t, size in ((queries, QUERIES), (candidates, CANDIDATES)))
    hashed = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.withColumn("down", hashed(down)).withColumn("across", every(across))
    right = candidates.withColumn("across", hashed(across)).withColumn("down", every(down))
    return left.groupBy("down", "across").cogroup(right.groupBy("down", "across")).applyInArrow(search, schema)
