"""Whitening of embeddings: leading principal components with unit variance.

The covariance is summed by the tasks; only it and the means reach the driver,
which finds the leading eigenvectors of that matrix of one row and one column
per dimension. The projection goes out to the tasks as a broadcast value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

COMPONENTS = 8
EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """Statistics of the fitted vectors and their leading components, one column of ``vectors`` each."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    @property
    def projection(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)


def usable_vectors(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, all of them finite."""
    entry_ok = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return df.filter((F.size(vector_col) > 0) & entry_ok)


def _rows(column: pa.Array) -> np.ndarray:
    """A list column whose vectors have one length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal Q with ``matrix = Q T Q'``, by Householder reflections."""
    a, d = np.array(matrix, dtype=float), len(matrix)
    q = np.eye(d)
    for k in range(d - 2):
        x = a[k + 1:, k].copy()
        length = np.linalg.norm(x)
        if length == 0:
            continue
        x[0] += np.copysign(length, x[0])
        v = x / np.linalg.norm(x)
        # Reflect the remaining rows and columns: H A H with H = I - 2 v v'.
        block = a[k + 1:, k + 1:]
        w = block @ v
        w = 2 * (w - (v @ w) * v)
        block -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        a[k, k + 1:] = a[k + 1:, k]
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection.

    The signs of the pivots of T - x I tell how many eigenvalues lie below x
    (a Sturm count). All wanted eigenvalues are narrowed down at once.
    """
    d = len(diagonal)
    radius = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    tiny = max(np.abs(off).max(initial=0), np.abs(diagonal).max()) * EPS ** 2 + np.finfo(float).tiny
    wanted = d - np.arange(count)
    for _ in range(100):
        middle = (low + high) / 2
        pivot, below = diagonal[0] - middle, np.zeros(count, int)
        below += pivot < 0
        for i in range(1, d):
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            pivot = diagonal[i] - middle - off[i - 1] ** 2 / pivot
            below += pivot < 0
        low, high = np.where(below >= wanted, low, middle), np.where(below >= wanted, middle, high)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - shift I) x = right by elimination with row exchanges."""
    d = len(diagonal)
    main, upper, upper2 = diagonal - shift, np.append(off, 0.0), np.zeros(d)
    b, below = right.copy(), off
    for i in range(d - 1):
        if abs(below[i]) > abs(main[i]):
            factor = main[i] / below[i]
            main[i], old_upper, old_next = below[i], upper[i], upper[i + 1]
            upper[i], upper2[i] = main[i + 1], old_next
            main[i + 1], upper[i + 1] = old_upper - factor * upper[i], -factor * old_next
            b[i], b[i + 1] = b[i + 1], b[i] - factor * b[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > tiny else tiny
            factor = below[i] / main[i]
            main[i + 1] -= factor * upper[i]
            b[i + 1] -= factor * b[i]
    main[-1] = main[-1] if abs(main[-1]) > tiny else tiny
    x = np.zeros(d)
    for i in range(d - 1, -1, -1):
        x[i] = (b[i] - (upper[i] * x[i + 1] if i + 1 < d else 0) - (upper2[i] * x[i + 2] if i + 2 < d else 0)) / main[i]
    return x


def tridiagonal_eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One unit eigenvector per value (falling), by inverse iteration.

    Close eigenvalues would give nearly the same vector, so those of one
    cluster are made orthogonal to each other again in every step.
    """
    d, scale = len(diagonal), max(np.abs(values).max(initial=0), np.finfo(float).tiny)
    rng, found = np.random.default_rng(1), np.zeros((d, len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            first = k
        x = rng.standard_normal(d)
        for _ in range(4):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x), EPS * scale)
            x /= np.abs(x).max()
            for _ in range(2):
                cluster = found[:, first:k]
                x -= cluster @ (cluster.T @ x)
        found[:, k] = x / np.linalg.norm(x)
    return found


def leading_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues, falling, and their unit eigenvectors in columns.

    Directions without variance, up to rounding, are left out.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(covariance)))
    values = values[values > len(covariance) * EPS * max(values[0], 0)]
    return values, q @ tridiagonal_eigenvectors(diagonal, off, values)


def _summed(parts: DataFrame) -> np.ndarray:
    """Sum matrices given by rows (i, row); the sums of each row are formed by one task."""

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"i": table["i"][:1], "row": [_rows(table["row"].combine_chunks()).sum(axis=0)]})

    rows = parts.groupBy("i").applyInArrow(add, parts.schema).collect()
    return np.array([r["row"] for r in sorted(rows, key=lambda r: r["i"])])


def centred_covariance(vectors: DataFrame, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of x x' over all vectors x that ``centre`` makes of the rows of the only column."""

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = centre(_rows(batch.column(0)))
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "row": list(total)})

    return _summed(vectors.mapInArrow(gram, "i int, row array<double>"))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the whitening to the only column of ``vectors``, whole numbers in lists of one length; None without rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _rows(batch.column(0)).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"i": np.zeros(1, np.int32), "row": [np.append(total, n)]})

    counted = _summed(vectors.mapInArrow(sums, "i int, row array<long>"))
    if not len(counted):
        return None
    total, n = counted[0][:-1], int(counted[0][-1])
    mean = total / n
    covariance = centred_covariance(vectors, lambda x: x - mean) / n
    values, found = leading_components(covariance, components)
    return Whitening(n, total, values, found, float(np.trace(covariance)))


def exact_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over all dimensions of (n x - sums)^2, exact; NULL where a long can't hold it."""
    off = n * x - sums
    fits = (off.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
    return pa.array((np.where(fits[:, None], off, 0) ** 2).sum(axis=1), mask=~fits)


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: id, component, n, deviation, whitened, explained, identity_error.

    Entries c are taken as the whole numbers floor(1024 c) + 100000. The
    components are unit eigenvectors of their covariance (divisor n) by falling
    eigenvalue; ``whitened`` is the centred vector along a component over the
    square root of that eigenvalue, and ``explained`` the eigenvalue's share of
    the trace. ``identity_error`` tells how far the covariance of all whitened
    vectors is from the identity. ``deviation`` is the exact sum over all
    dimensions of (n x - S)^2, S being the sums of all vectors, or NULL where a
    long can't hold it.

    Vectors that are NULL or empty or hold NULL, NaN or infinity are left out,
    and so are those of another length than most. Repeated rows and ids count as
    often as they occur. Directions without variance give no component, so equal vectors
    or an empty table give no rows. Other columns are not looked at.
    """
    spark = df.sparkSession
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * 1024) + 100000)
    rows = usable_vectors(df, vector_col).select(F.col(id_col), whole.alias("x"))
    schema = (f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    rows = rows.filter(F.size("x") == (usual or 0))
    fit = fit_whitening(rows.select("x"), components)
    if fit is None or not len(fit.values):
        return spark.createDataFrame([], schema)
    mean, k = fit.sums / fit.n, len(fit.values)
    projection = spark.sparkContext.broadcast(fit.projection)
    spread = centred_covariance(rows.select("x"), lambda x: (x - mean) @ projection.value) / fit.n
    error = float(np.abs(spread - np.eye(k)).max())
    n, sums, explained = fit.n, fit.sums, fit.values / fit.total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column(1))
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)), exact_deviation(x, n, sums).take(pa.array(row)),
                pa.array(((x - mean) @ projection.value).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight leading components, scaled to unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
