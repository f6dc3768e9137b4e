"""Whitens embeddings: turns and scales them so that their leading components are uncorrelated and vary by one.

Entries are rounded to whole steps, so sums over any number of vectors are exact in any order. Each distinct vector counts once. Spark
sums the vectors, then the products of their centred entries; the covariance has as many rows as a vector has entries, and its leading
components are computed from it at once: Householder reflections leave three diagonals, counts of sign changes close in on each
eigenvalue, and inverse iteration gives its vector, kept at right angles to those of neighbouring eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.session import scratch_path

# Steps for a unit, and what is added so that usual entries are positive.
STEPS, SHIFT = 64, 1_000_000
# Vectors with an entry beyond this take no part, as their sums would not be exact.
LARGEST = 2.0**40
# Eigenvalues this close, as a share of the matrix's size, get their vectors at right angles explicitly.
CLUSTER_GAP = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the tridiagonal matrix similar to a symmetric one, and the unit normals of the reflections."""
    a, mirrors = matrix.astype(np.float64), []
    for k in range(len(a) - 2):
        x = a[k + 1:, k]
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = x[0] - 2 * v[0] * (v @ x)
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection: a Sturm sequence tells how many lie below a value."""
    n = len(diagonal)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    size = max(np.abs(diagonal).max() + reach.max(), np.finfo(float).tiny)
    order = np.arange(n - 1, n - 1 - count, -1)
    low, high = np.full(count, (diagonal - reach).min() - 1e-15 * size), np.full(count, (diagonal + reach).max() + 1e-15 * size)
    squares, least = beside**2, np.finfo(float).eps**2 * size
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        q, below = np.inf, np.zeros(count, int)
        for entry, square in zip(diagonal, np.insert(squares, 0, 0)):
            q = entry - middle - square / q
            # A term of zero counts as one just below.
            q = np.where(np.abs(q) < least, -least, q)
            below += q < 0
        low, high = np.where(below <= order, middle, low), np.where(below <= order, high, middle)


def _solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solves a tridiagonal system by elimination with row exchanges; pivots of zero become ``least``."""
    d, b, n = diagonal.tolist(), right.tolist(), len(right)
    up, up2, low = [*beside.tolist(), 0.0], [0.0] * (n + 1), beside.tolist()
    for i in range(n - 1):
        if abs(d[i]) >= abs(low[i]):
            factor = low[i] / (d[i] or least)
            d[i + 1] -= factor * up[i]
            b[i + 1] -= factor * b[i]
        else:
            factor = d[i] / low[i]
            d[i], up[i], up2[i], d[i + 1], up[i + 1] = low[i], d[i + 1], up[i + 1], up[i] - factor * d[i + 1], -factor * up[i + 1]
            b[i], b[i + 1] = b[i + 1], b[i] - factor * b[i + 1]
    found = [0.0] * (n + 2)
    for i in range(n - 1, -1, -1):
        found[i] = (b[i] - up[i] * found[i + 1] - up2[i] * found[i + 2]) / (d[i] if abs(d[i]) > least else least)
    return np.array(found[:n])


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    count = min(count, n)
    if not np.any(matrix):
        return np.zeros(count), np.eye(n)[:, :count]
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_values(diagonal, beside, count)
    size = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    random, vectors = np.random.default_rng(0), []
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * size:
            cluster = k
        y = random.normal(size=n)
        for _ in range(5):
            y = _solved(diagonal - value, beside, y / np.linalg.norm(y), np.finfo(float).eps * size)
            y /= np.linalg.norm(y)
            for _ in range(2):
                for other in vectors[cluster:k]:
                    y -= (other @ y) * other
        vectors.append(y / np.linalg.norm(y))
    found = np.array(vectors).T
    for k in range(len(mirrors) - 1, -1, -1):
        found[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ found[k + 1:])
    return values, found


def in_steps(vector: Column) -> Column:
    """A vector as whole steps; null unless all its entries are finite numbers."""
    entry = lambda c: c.cast("double")
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(entry(c)) <= LARGEST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(entry(c) * STEPS) + SHIFT))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, kind: str) -> DataFrame:
    """Adds up the arrays ``total`` of each ``part``."""

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = _matrix(table.column("total").combine_chunks()).sum(axis=0)
        return pa.table({"part": [key[0].as_py()], "total": pa.array([total])})

    return rows.groupBy("part").applyInArrow(add, f"part long, total array<{kind}>")


@dataclass
class Whitening:
    """What whitening takes: the number of distinct vectors, their sums, and components with their eigenvalues."""

    n: int
    sums: np.ndarray
    trace: float = 0.0
    values: np.ndarray | None = None
    components: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The exact squared distance of n times each vector from the sums; null where it exceeds 64 bits."""
        away = x * self.n - self.sums
        large = (away.astype(np.float64)**2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
        return pa.array((away * away).sum(axis=1), mask=large)


def _covariance(fit: DataFrame, turn, width: int, n: int) -> np.ndarray:
    """The mean product of every two columns of ``turn(x)`` over the rows of ``fit`` (x)."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = turn(_matrix(batch.column("x")))
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"part": np.arange(width), "total": pa.array(list(total), pa.list_(pa.float64()))})

    total = np.zeros((width, width))
    for row in _summed(fit.mapInArrow(multiply, "part long, total array<double>"), "double").collect():
        total[row.part] = row.total
    return total / n


def fit_whitening(vectors: DataFrame, count: int = 16) -> Whitening | None:
    """Fits a whitening to the distinct vectors of ``vectors`` (x); None without any.

    If lengths differ, vectors of the most frequent length count. Components along which the vectors don't vary are left out. The covariance
    of one task and of all has the square of a vector's length, which must fit a worker.
    """
    path = scratch_path(vectors.sparkSession, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(path)
    fit = vectors.sparkSession.read.parquet(path)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = np.asarray(batch.column("x").value_lengths())
            for length in np.unique(lengths).tolist():
                x = _matrix(batch.column("x").filter(pa.array(lengths == length)))
                totals[length] = totals.get(length, 0) + np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(totals), pa.int64()), "total": pa.array(list(totals.values()), pa.list_(pa.int64()))})

    found = _summed(fit.mapInArrow(add, "part long, total array<long>"), "long").orderBy(F.element_at("total", -1).desc(), F.desc("part")).first()
    if found is None:
        return None
    model = Whitening(found.total[-1], np.array(found.total[:-1]))
    width, fit = len(model.sums), fit.where(F.size("x") == len(model.sums))
    covariance = _covariance(fit, model.centred, width, model.n)
    model.trace = float(np.trace(covariance))
    values, components = leading_components(covariance, count)
    varying = values > width * np.finfo(float).eps * model.trace
    model.values, model.components = values[varying], components[:, varying]
    if len(model.values):
        # The whitened mean is zero, as centring comes first and the rest is linear.
        again = _covariance(fit, model.whitened, len(model.values), model.n)
        model.identity_error = float(np.abs(again - np.eye(len(again))).max())
    return model


def whiten(vectors: DataFrame, count: int = 16) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error of ``vectors`` (vec_id, embedding), a row for each component.

    ``n`` is the number of distinct vectors and ``explained`` a component's share of their variance. Vectors that are null, empty, of another
    length than most, or hold an entry that is null, not finite or beyond ``LARGEST`` have no rows; if no two vectors differ, none has.
    Repeated ids are kept; other columns are ignored.
    """
    known = vectors.select("vec_id", in_steps(F.col("embedding")).alias("x")).where("x is not null")
    model = fit_whitening(known, count)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    shares = model.values / model.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, k = _matrix(batch.column("x")), len(shares)
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), model.n)),
                    model.deviations(x).take(each), pa.array(model.whitened(x).ravel()), pa.array(np.tile(shares, len(x))), pa.array(np.full(len(each), model.identity_error)),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return known.where(F.size("x") == len(model.sums)).select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, schema)
