"""Exact top-k search by inner product, with a table of distances to pivots.

Every vector stores its distances to a few pivots. For a query and a candidate, the
largest difference between these distances is a lower bound of their own distance, and
with their lengths an upper bound of their inner product. Candidates are scored in the
order of that bound, until the bound falls below the k-th best score: what is left
can't be among the results.

Queries and candidates meet in a grid of cells, each a block of queries and a block of
candidates of bounded size; the best of each cell are merged per query. Work grows with
queries times candidates, as exact search in many dimensions does.

Defined results: components are scaled and rounded down to whole numbers; vectors that
are null or hold a null, NaN or infinite component take no part; shorter vectors count
as filled up with zeros; ties go to the smaller id; a repeated row is a candidate of its
own, but one query, and no row is a candidate for a query with its id; an empty table gives
an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from counterwatch.llm.tables import stored
from counterwatch.llm.vectors import in_cells, matrix, whole_vectors

SCALE = 1024
PIVOTS = 16
STEP = 256  # candidates scored between two looks at the bound


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS, rows: int = 2000) -> np.ndarray:
    """Vectors far from each other, from about `rows` chosen by a hash of their id."""
    rate = min(1.0, rows / max(1, vectors.count()))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < rate * (1 << 30)).orderBy("vec_id").select("vector").toArrow()
    points = matrix(sample.column("vector").combine_chunks()).astype(float)
    if not len(points):
        return np.zeros((0, 0))
    chosen, distance = [0], np.full(len(points), np.inf)
    while len(chosen) < min(pivots, len(points)):
        distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
        chosen.append(int(distance.argmax()))
    return points[chosen]


def pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add `distances` to the pivots."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)  # a few vectors

    def run(batches):
        for batch in batches:
            points, to = matrix(batch.column(1), shared.value.shape[1]).astype(float), shared.value
            to = np.pad(to, [(0, 0), (0, points.shape[1] - to.shape[1])])
            found = np.stack([np.linalg.norm(points - p, axis=1) for p in to], 1) if len(to) else np.zeros((len(points), 0))
            at = pa.array(np.arange(len(points) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(at, pa.array(found.ravel()))], names=["vec_id", "vector", "distances"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(run, f"vec_id {kind}, vector array<long>, distances array<double>")


def best_of_cell(queries: pa.Table, candidates: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, candidate row, score) of the k best candidates for each query."""
    q, c = (matrix(t.column("vector").combine_chunks()) for t in (queries, candidates))
    width = max(q.shape[1], c.shape[1])
    q, c = (np.pad(x, [(0, 0), (0, width - x.shape[1])]) for x in (q, c))
    if width * float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) < 2 ** 53:
        q, c = q.astype(float), c.astype(float)  # sums stay exact, and matrix products are fast
    q_ids, c_ids = (t.column("vec_id").to_numpy() for t in (queries, candidates))
    by_id = np.argsort(c_ids, kind="stable")
    c, c_ids = c[by_id], c_ids[by_id]
    q_far, c_far = (np.stack(t.column("distances").to_pylist()) for t in (queries, candidates))
    c_far = c_far[by_id]
    q_size, c_size = ((x.astype(float) ** 2).sum(1) for x in (q, c))
    out = []
    for i in range(len(q)):
        apart = np.abs(c_far - q_far[i]).max(1, initial=0)
        bound = (q_size[i] + c_size - apart ** 2) / 2 + 1e-9 * (q_size[i] + c_size) + 1e-6
        order = np.argsort(-bound)
        rows, scores, done = np.zeros(0, np.int64), np.zeros(0, c.dtype), 0
        while done < len(order) and (len(rows) < k or bound[order[done]] >= scores[-1]):
            new = order[done:done + STEP]
            done += STEP
            new = new[c_ids[new] != q_ids[i]]
            rows, scores = np.r_[rows, new], np.r_[scores, c[new] @ q[i]]
            first = np.lexsort([rows, -scores])[:k]
            rows, scores = rows[first], scores[first]
        out.append((np.full(len(rows), i), by_id[rows], scores.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the k other vectors with the largest inner product."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = whole_vectors(vectors.where("vec_id is not null"), SCALE)
    table = stored(pivot_distances(usable, choose_pivots(usable)), "pivots")
    queries = table.where(is_query).dropDuplicates(["vec_id"])

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(a) or not len(b):
            return pa.table([a.column("vec_id").slice(0, 0), b.column("vec_id").slice(0, 0), pa.array([], pa.int64())], names=names)
        i, j, score = best_of_cell(a, b, k)
        return pa.table([a.column("vec_id").take(pa.array(i)), b.column("vec_id").take(pa.array(j)), pa.array(score)], names=names)

    found = in_cells(queries, table, search, f"query_id {kind}, vec_id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
