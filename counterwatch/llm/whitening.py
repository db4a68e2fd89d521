"""Whitening of embeddings: leading components with variance one and no correlation.

One pass sums up the vectors, a second adds up products of their differences from the
mean, so large common parts don't swallow small differences. Both leave one small result
per partition, summed by Spark. The covariance matrix is as large as the vectors are long,
not as the table; its leading eigenvectors are found on the driver (`eigenvectors`) and
shared with the tasks that project each vector.

Defined results: components are scaled, rounded down to whole numbers and moved up by
100,000; vectors that are null or hold a null, NaN or infinite component are left out;
shorter vectors count as filled up with zeros; repeated rows count as often as they occur;
directions in which the vectors don't differ are no components, so equal vectors, a single
one or an empty table give an empty result; other columns are left out.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from counterwatch.llm.tables import stored
from counterwatch.llm.vectors import matrix, whole_vectors

SCALE = 1024
SHIFT = 100000
COMPONENTS = 8


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a symmetric matrix after Householder reflections, and their vectors."""
    a, mirrors = a.copy(), []
    for i in range(len(a) - 2):
        u = a[i + 1:, i].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        size = np.linalg.norm(u)
        u = u / size if size else u
        mirrors.append(u)
        rest = a[i + 1:, i:]
        rest -= 2 * np.outer(u, u @ rest)
        rest = a[i:, i + 1:]
        rest -= 2 * np.outer(rest @ u, u)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_eigenvalues(d: np.ndarray, e: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, by bisection.

    The signs of the pivots of T - x tell how many eigenvalues lie below x.
    """
    reach = np.abs(np.r_[e, 0]) + np.abs(np.r_[0, e])
    low, high = np.full(k, (d - reach).min()), np.full(k, (d + reach).max())
    tiny = np.finfo(float).eps * max(abs(low[0]), abs(high[0]), 1e-300)
    above = np.arange(1, k + 1)
    while np.any(high - low > 2 * tiny):
        x = (low + high) / 2
        if np.all((x == low) | (x == high)):
            break
        pivot, below = d[0] - x, np.zeros(k, int)
        for i in range(len(d)):
            if i:
                pivot = d[i] - x - e[i - 1] ** 2 / pivot
            pivot = np.where(np.abs(pivot) < tiny * 1e-3, -tiny * 1e-3, pivot)
            below += pivot < 0
        enough = len(d) - below >= above
        low, high = np.where(enough, x, low), np.where(enough, high, x)
    return (low + high) / 2


def solve_tridiagonal(d: np.ndarray, e: np.ndarray, b: np.ndarray, tiny: float) -> np.ndarray:
    """x with T x = b, exchanging neighbouring rows for the larger pivot; a zero pivot becomes tiny."""
    n = len(d)
    main, up, far, x = d.copy(), np.r_[e, 0.0], np.zeros(n), b.copy()
    for i in range(n - 1):
        row = (e[i], d[i + 1], up[i + 1])  # the next row, not yet reduced
        if abs(row[0]) > abs(main[i]):
            kept = (main[i], up[i], far[i])
            main[i], up[i], far[i] = row
            x[i], x[i + 1], row = x[i + 1], x[i], kept
        by = row[0] / (main[i] or tiny)
        main[i + 1], up[i + 1] = row[1] - by * up[i], row[2] - by * far[i]
        x[i + 1] -= by * x[i]
    for i in reversed(range(n)):
        later = (up[i] * x[i + 1] if i + 1 < n else 0.0) + (far[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - later) / (main[i] if abs(main[i]) > tiny else tiny)
    return x


def eigenvectors(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Inverse iteration finds each vector of the tridiagonal form; within a cluster of
    close eigenvalues every vector is kept at right angles to those before it.
    Eigenvalues that rounding can't tell from zero are left out.
    """
    size = np.abs(covariance).max(initial=0)
    if not size:
        return np.zeros(0), np.zeros((len(covariance), 0))
    d, e, mirrors = tridiagonal(covariance / size)
    values = leading_eigenvalues(d, e, min(k, len(d)))
    values = values[values > len(d) * 1e-14 * values.max()]
    tiny = np.finfo(float).eps * max(np.abs(d).max(), np.abs(e).max(initial=0))
    random, vectors = np.random.default_rng(0), np.zeros((len(d), len(values)))
    for j, value in enumerate(values):
        close = vectors[:, :j][:, values[:j] - value < 1e-3 * values[0]]
        x = random.normal(size=len(d))
        for _ in range(5):
            x = solve_tridiagonal(d - value, e, x / np.linalg.norm(x), tiny)
            for _ in range(2):  # once more, as the first removal leaves rounding errors
                x = x - close @ (close.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    for i in reversed(range(len(mirrors))):
        vectors[i + 1:] -= 2 * np.outer(mirrors[i], mirrors[i] @ vectors[i + 1:])
    return values * size, vectors


@dataclass
class Whitening:
    """What a fit learned: count, sums and mean of the vectors, and how to project them."""
    n: int
    sums: np.ndarray
    mean: np.ndarray
    projection: np.ndarray  # (dimension, component)
    explained: np.ndarray  # share of the variance, per component
    identity_error: float


def summed(parts: DataFrame, kind: str) -> np.ndarray:
    """The sum of the arrays in `part` of all rows; one array per partition came in."""
    return np.array([r[1] for r in parts.select(F.posexplode("part")).groupBy("pos")
                     .agg(F.sum("col").cast(kind)).orderBy("pos").collect()])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all (vec_id, vector) rows; None if there are none."""
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not width:
        return None

    def moments(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += (matrix(batch.column(0), width) + SHIFT).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    sums = summed(vectors.select("vector").mapInArrow(moments, "part array<long>"), "decimal(38,0)")
    sums = np.array([int(s) for s in sums])
    mean = sums / n

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            apart = matrix(batch.column(0), width) + SHIFT - mean
            total += apart.T @ apart
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])

    covariance = summed(vectors.select("vector").mapInArrow(products, "part array<double>"), "double").reshape(width, width) / n
    covariance = (covariance + covariance.T) / 2
    values, found = eigenvectors(covariance, components)
    projection = found / np.sqrt(values)
    # The covariance of projected vectors is the projected covariance.
    error = np.abs(projection.T @ covariance @ projection - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, mean, projection, values / (np.trace(covariance) or 1.0), float(error))


def deviations(whole: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (n * x - sum)^2, exact, per row."""
    apart = whole * n - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] < 2 ** 62:
        return pa.array((apart ** 2).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(int(x) ** 2 for x in row)) for row in apart], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and component."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    usable = stored(whole_vectors(vectors, SCALE), "vectors")
    fit = fit_whitening(usable, components)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)  # as large as a few vectors

    def project(batches):
        fit = shared.value
        k = len(fit.explained)
        for batch in batches:
            whole = matrix(batch.column(1), len(fit.mean)) + SHIFT
            rows, flat = np.repeat(np.arange(len(whole)), k), len(whole) * k
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(whole))),
                 pa.array(np.full(flat, fit.n)), deviations(whole, fit.n, fit.sums).take(pa.array(rows)),
                 pa.array(((whole - fit.mean) @ fit.projection).ravel()), pa.array(np.tile(fit.explained, len(whole))),
                 pa.array(np.full(flat, fit.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, schema)
