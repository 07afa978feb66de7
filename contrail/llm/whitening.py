"""Whitening of embeddings: turn them onto their main axes and give each axis the same spread.

The table is read three times: for the sums of each dimension, for the covariance of the centred
vectors, and for the projection. Tasks hand on sums only, so what reaches the driver is one
square matrix of the vectors' size, however many vectors there are. The driver brings it to
tridiagonal form by reflections, finds the largest eigenvalues by counting signs while halving
intervals, and their vectors by inverse iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LARGEST = 2.0 ** 40  # of a scaled entry, so that sums of very many stay exact


class Axes(NamedTuple):
    """Fitted to ``n`` vectors of one size: their ``sums`` by dimension, one column of ``weights``
    for each component, the ``explained`` share of all variance, and the largest entry by which
    the whitened vectors' covariance differs from the identity."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def _whole_vectors(column: pa.Array, scale: float, offset: int
                   ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, places in the column, whole-number matrix) for each size of usable vectors."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    with np.errstate(invalid="ignore", over="ignore"):
        x = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        usable = np.abs(x) < LARGEST
    for size in np.unique(sizes[sizes > 0]).tolist():
        places = np.flatnonzero(sizes == size)
        at = (ends[places] - size)[:, None] + np.arange(size)
        whole = usable[at].all(axis=1)
        if whole.any():
            yield size, places[whole], x[at[whole]].astype(np.int64) + offset


def _sums(rows: DataFrame, scale: float, offset: int) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors and exact sums by dimension, for each size of vector."""

    def add(batches):
        seen: dict[int, list] = {}
        for batch in batches:
            for size, places, x in _whole_vectors(batch.column(0), scale, offset):
                own = seen.setdefault(size, [0, np.zeros(size, np.int64)])
                own[0] += len(places)
                own[1] += x.sum(axis=0)
        for size, (n, total) in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size), pa.int32()), pa.array(np.arange(size), pa.int32()),
                 pa.array(np.full(size, n)), pa.array(total)], ["size", "place", "n", "total"])

    found = (rows.mapInArrow(add, "size int, place int, n bigint, total bigint")
             .groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
             .orderBy("size", "place").collect())
    out: dict[int, tuple[int, list]] = {}
    for r in found:
        out.setdefault(r["size"], (r["n"], []))[1].append(r["total"])
    return {size: (n, np.array(total, np.int64)) for size, (n, total) in out.items()}


def _covariances(rows: DataFrame, sums: dict[int, tuple[int, np.ndarray]], scale: float,
                 offset: int) -> dict[int, np.ndarray]:
    """Covariance matrix of each size of vector, with divisor n."""
    schema = "size int, place int, line binary"

    def lines(matrices: dict[int, np.ndarray]):
        for size, matrix in matrices.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size), pa.int32()), pa.array(np.arange(size), pa.int32()),
                 pa.array([line.tobytes() for line in matrix], pa.binary())],
                ["size", "place", "line"])

    def multiply(batches):
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in _whole_vectors(batch.column(0), scale, offset):
                n, total = sums[size]
                centred = x - total / n
                seen[size] = seen.get(size, 0.0) + centred.T @ centred
        yield from lines(seen)

    def add(batches):
        seen: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for size, place, line in zip(*(c.to_pylist() for c in batch.columns)):
                seen[size, place] = seen.get((size, place), 0.0) + np.frombuffer(line)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in seen], pa.int32()), pa.array([k[1] for k in seen], pa.int32()),
             pa.array([v.tobytes() for v in seen.values()], pa.binary())],
            ["size", "place", "line"])

    parts = rows.mapInArrow(multiply, schema).repartition("size", "place").mapInArrow(add, schema)
    out = {size: np.zeros((size, size)) for size in sums}
    for r in parts.toLocalIterator():
        out[r["size"]][r["place"]] += np.frombuffer(r["line"])
    return {size: (m + m.T) / (2 * sums[size][0]) for size, m in out.items()}


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the similar tridiagonal matrix, and the unit vectors of the
    reflections that lead to it."""
    a, mirrors = matrix.copy(), []
    off = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        v = a[k + 1:, k].copy()
        off[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= off[k]
        length = np.linalg.norm(v)
        if length:
            v /= length
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        mirrors.append(v)
    return a.diagonal().copy(), off, mirrors


def _largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues in falling order, each between neighbouring doubles."""
    around = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low = np.full(k, (diagonal - around).min())
    high = np.full(k, np.nextafter((diagonal + around).max(), np.inf))
    squares = np.concatenate([[0.0], off ** 2])
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * np.abs(high).max()
    wanted = len(diagonal) - np.arange(k)  # so many eigenvalues lie at or below each one
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, sign = np.zeros(k, int), np.ones(k)
        for d, square in zip(diagonal, squares):
            sign = d - middle - square / sign
            sign = np.where(np.abs(sign) < tiny, -tiny, sign)
            below += sign < 0
        low, high = (np.where(below >= wanted, low, middle), np.where(below >= wanted, middle, high))


def main_axes(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix in falling order, and their unit vectors
    as columns."""
    diagonal, off, mirrors = _tridiagonal(covariance)
    values = _largest_eigenvalues(diagonal, off, min(k, len(diagonal)))
    band = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = max(np.abs(band).sum(axis=1).max(), np.finfo(float).tiny)
    vectors = np.random.default_rng(0).normal(size=(len(diagonal), len(values)))
    for i, value in enumerate(values):
        # Iteration alone does not part vectors of nearly equal eigenvalues.
        near = [j for j in range(i) if values[j] - value < 1e-3 * scale]
        moved = band - (value + (i + 1) * np.finfo(float).eps * scale) * np.eye(len(band))
        y = vectors[:, i]
        for _ in range(4):
            y = np.linalg.solve(moved, y / np.linalg.norm(y))
            for _ in range(2):
                y = y / np.linalg.norm(y)
                y = y - vectors[:, near] @ (vectors[:, near].T @ y)
        vectors[:, i] = y / np.linalg.norm(y)
    for k in reversed(range(len(mirrors))):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    return values, vectors


def _fit(rows: DataFrame, components: int, scale: float, offset: int) -> dict[int, Axes]:
    sums = _sums(rows, scale, offset)
    out = {}
    for size, covariance in _covariances(rows, sums, scale, offset).items():
        n, total = sums[size]
        trace = covariance.trace()
        if trace > 0:
            values, vectors = main_axes(covariance, components)
            spread = values > size * np.finfo(float).eps * trace
            values, weights = values[spread], vectors[:, spread] / np.sqrt(values[spread])
        else:
            values, weights = np.zeros(0), np.zeros((size, 0))
        error = np.abs(weights.T @ covariance @ weights - np.eye(len(values)))
        out[size] = Axes(n, total, weights, values / (trace or 1.0), float(error.max(initial=0.0)))
    return out


def _squared(differences: np.ndarray) -> pa.Array:
    """Exact sums of squares of the rows."""
    kind = pa.decimal128(38, 0)
    if float(np.abs(differences).max(initial=0)) ** 2 * differences.shape[1] < 2 ** 62:
        return pa.array((differences ** 2).sum(axis=1)).cast(kind)
    return pa.array([Decimal(x) for x in (differences.astype(object) ** 2).sum(axis=1)], kind)


def whiten(table: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
           components: int = 8, scale: float = 1024.0, offset: int = 100_000) -> DataFrame:
    """One row per usable vector: (key, n, deviation, whitened, explained, identity_error).

    An entry c counts as the whole number floor(scale * c) + offset, so that sums are exact.
    ``whitened`` holds the vector's distance from the mean along each component, in units of the
    component's standard deviation; ``explained`` each component's share of all variance;
    ``deviation`` the squared distance from the mean times n squared, exactly; ``n`` the number of
    vectors; ``identity_error`` how far the whitened vectors' covariance is from the identity.

    Vectors that are null or empty or hold a null, NaN, infinity or an entry beyond 2**40 / scale
    take no part. Repeated keys and vectors stay separate rows. Vectors of different sizes are
    fitted apart. Directions without variance give no component, so equal vectors, or a single
    one, have empty lists. Columns other than key and vector are not looked at. A component's sign
    is arbitrary but the same for all rows.
    """
    sent = table.sparkSession.sparkContext.broadcast(
        _fit(table.select(F.col(vector)), components, scale, offset))
    numbers = T.ArrayType(T.DoubleType())
    schema = (T.StructType([T.StructField(key, table.schema[key].dataType)])
              .add("n", T.LongType()).add("deviation", T.DecimalType(38, 0))
              .add("whitened", numbers).add("explained", numbers)
              .add("identity_error", T.DoubleType()))

    def lists(rows: np.ndarray) -> pa.Array:
        ends = np.arange(len(rows) + 1) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))

    def project(batches):
        for batch in batches:
            for size, places, x in _whole_vectors(batch.column(1), scale, offset):
                axes, m = sent.value[size], len(places)
                apart = axes.n * x - axes.sums
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(places)), pa.array(np.full(m, axes.n)),
                     _squared(apart), lists(apart / axes.n @ axes.weights),
                     lists(np.tile(axes.explained, (m, 1))),
                     pa.array(np.full(m, axes.identity_error))], schema.names)

    return table.select(key, vector).mapInArrow(project, schema)
