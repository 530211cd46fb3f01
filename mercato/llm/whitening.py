"""Whitens vectors: turns them so that their main directions are uncorrelated with variance 1.

The rows, centred first, are reduced block by block to one triangular matrix R with the same
singular values (QR).  Householder reflections make R bidiagonal.  The differential qd
algorithm with shifts finds its singular values to high relative accuracy, and a twisted
factorisation for each of them gives the direction.  The covariance is never formed, so that
small variances beside large ones keep their digits.

Rows are read in three passes; only matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import work_dir

COMPONENTS = 32
FAN_IN = 32            # triangular matrices that one task merges
_EPS = np.finfo(float).eps
_FLAT = 1e-10          # standard deviations below this share of the largest count as none


class Whitening(NamedTuple):
    """Directions are columns, by falling variance; ``total`` is the variance of all dimensions."""

    count: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    total: float


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """The rows less their mean; whole numbers are rounded once, at the end."""
    return (rows * count - sums) / count if rows.dtype.kind == "i" else rows - sums / count


def triangle(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred rows."""
    size = len(sums)

    def reduced(blocks: Iterator[np.ndarray]) -> np.ndarray:
        found = np.zeros((size, size))
        for block in blocks:
            found = np.linalg.qr(np.vstack([found, block]), mode="r")
        return found

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = reduced(_centred(_rows(batch["embedding"], size), count, sums) for batch in batches)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "r": [found.tobytes()]})

    def merged(rows: pa.Table) -> pa.Table:
        found = reduced(np.frombuffer(r.as_py()).reshape(size, size) for r in rows["r"])
        return pa.table({"part": [rows["part"][0].as_py() // FAN_IN], "r": [found.tobytes()]})

    folder = work_dir(vectors.sparkSession, "whitening")
    vectors.select("embedding").mapInArrow(first, "part long, r binary").write.parquet(folder)
    found = vectors.sparkSession.read.parquet(folder)
    parts = found.agg(F.max("part")).first()[0] + 1
    while parts > 1:
        found = found.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merged, "part long, r binary")
        parts = -(-parts // FAN_IN)
    return np.frombuffer(found.first()["r"]).reshape(size, size)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U.T @ matrix @ V`` for orthogonal U and V, and V."""
    work, size = matrix.copy(), len(matrix)
    right = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """Unit vector of the reflection that leaves only the first entry of ``x``."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        return v / max(np.linalg.norm(v), np.finfo(float).tiny)

    for k in range(size):
        v = mirror(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k + 2 < size:
            v = mirror(work[k, k + 1:])
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, by the differential qd algorithm with shifts."""
    q, e = diagonal ** 2, upper ** 2
    q = np.maximum(q, q.max(initial=0) * 1e-60 + np.finfo(float).tiny)  # divides safely where the matrix is singular
    open_parts, found = [(q, e, 0.0)], []
    while open_parts:
        q, e, shift = open_parts.pop()
        while len(q) > 1:
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]  # the values come out at the end, the smallest first
            cut = np.flatnonzero(e <= _EPS ** 2 * (q[:-1] + shift))
            if len(cut):
                at = cut[-1] + 1
                open_parts.append((q[:at], e[:at - 1], shift))
                q, e = q[at:], e[at:]
                continue
            # The smaller eigenvalue of the last two rows is a good guess; a guess above the smallest one fails.
            half = (q[-2] + e[-1] + q[-1]) / 2
            guess = q[-2] * q[-1] / (half + np.sqrt(max(half ** 2 - q[-2] * q[-1], 0.0)))
            while (step := _qd_step(q, e, guess)) is None:
                guess = guess / 4 if guess > _EPS * q[-1] else 0.0
            q, e = step
            shift += guess
        found.append(q[0] + shift)
    return np.sort(found)[::-1]


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One step; None if the shift exceeds the smallest value."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q[k] = d + e[k]
        ratio = q[k + 1] / new_q[k]
        new_e[k] = e[k] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Eigenvectors (columns) of ``B.T @ B`` for eigenvalues of a bidiagonal B without zeros.

    ``B.T @ B - value`` is factorised from both ends; where the two meet with the smallest
    remainder, the vector begins.
    """
    size, many, tiny = len(diagonal), len(values), np.finfo(float).tiny ** 0.5
    d, l = diagonal ** 2, upper / diagonal[:-1]

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < tiny, tiny, x)

    down, up = np.empty((size, many)), np.empty((size, many))
    down_factor, up_factor = np.zeros((size, many)), np.zeros((size, many))
    down[0], up[-1] = -values, d[-1] - values
    for i in range(size - 1):
        down_factor[i] = d[i] * l[i] / safe(down[i] + d[i])
        down[i + 1] = down_factor[i] * l[i] * down[i] - values
    for i in range(size - 2, -1, -1):
        ratio = d[i] / safe(d[i] * l[i] ** 2 + up[i + 1])
        up_factor[i] = l[i] * ratio
        up[i] = up[i + 1] * ratio - values
    meeting = np.abs(down + up + values).argmin(0)
    found = np.zeros((size, many))
    for column, start in enumerate(meeting):
        found[start, column] = 1
        for i in range(start - 1, -1, -1):
            found[i, column] = -down_factor[i, column] * found[i + 1, column]
        for i in range(start, size - 1):
            found[i + 1, column] = -up_factor[i, column] * found[i, column]
    return found / np.linalg.norm(found, axis=0)


def _set_apart(vectors: np.ndarray, values: np.ndarray, tridiagonal: np.ndarray) -> np.ndarray:
    """Makes eigenvectors of nearly equal values orthogonal; values fall from column to column."""
    first = 0
    for k in range(1, len(values)):
        if values[k - 1] - values[k] > 1e-3 * values[k - 1]:
            first = k
        near = vectors[:, first:k]
        rest = vectors[:, k] - near @ (near.T @ vectors[:, k])
        for attempt in range(5):
            if np.linalg.norm(rest) > 0.1:
                break
            # The vector has fallen together with one before: find another of the same value.
            rest = np.random.Generator(np.random.PCG64(attempt)).normal(size=len(rest))
            shift = values[k] + (8 + attempt) * _EPS * np.abs(tridiagonal).max()  # beside the value, where it is singular
            shifted = tridiagonal - shift * np.eye(len(rest))
            for _ in range(3):
                rest = np.linalg.solve(shifted, rest - near @ (near.T @ rest))
                rest /= np.linalg.norm(rest)
            rest -= near @ (near.T @ rest)
        rest -= near @ (near.T @ rest)
        vectors[:, k] = rest / np.linalg.norm(rest)
    return vectors


def main_directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, falling, and right singular vectors of a square matrix."""
    diagonal, upper, right = bidiagonal(matrix)
    largest = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not largest:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    diagonal = np.where(np.abs(diagonal) < largest * 1e-30, largest * 1e-30, diagonal)
    ends = [0, *(np.flatnonzero(np.abs(upper) <= 4 * _EPS * largest) + 1), len(diagonal)]
    values, vectors = [], np.zeros((len(diagonal), 0))
    for a, b in zip(ends[:-1], ends[1:]):  # independent parts
        d, u = diagonal[a:b], upper[a:b - 1]
        own = squared_singular_values(d, u)
        found = np.zeros((len(diagonal), b - a))
        whole = np.diag(d) + np.diag(u, 1)
        found[a:b] = _set_apart(twisted_vectors(d, u, own), own, whole.T @ whole)
        values, vectors = np.append(values, own), np.column_stack([vectors, found])
    order = np.argsort(-np.asarray(values), kind="stable")
    return values[order], right @ vectors[:, order]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that hold only finite numbers and have the most frequent size."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    whole = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & ~odd)
    size = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("embedding") == (size["size"] if size else 0))


def learn(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The main directions of all vectors, at most ``components``; None without any vector.

    Expects what ``usable`` returns.  Directions without variance are left out, so equal
    vectors have none.
    """
    totals = vectors.select(F.posexplode("embedding")).groupBy("pos").agg(
        F.sum("col").alias("total"), F.count("*").alias("rows")).orderBy("pos").collect()  # a row for each dimension
    if not totals:
        return None
    count, sums = totals[0]["rows"], [row["total"] for row in totals]
    values, directions = main_directions(triangle(vectors, count, np.array(sums)))
    kept = min(components, int((values > _FLAT ** 2 * values[0]).sum()) if values[0] > 0 else 0)
    return Whitening(count, sums, directions[:, :kept], values[:kept] / count, values.sum() / count)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """The table with ``whitened``, the vector in the model's directions with variance 1 in each."""
    scaled = model.directions / np.sqrt(model.variances)
    sums, count = np.array(model.sums), model.count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _centred(_rows(batch["embedding"], len(sums)), count, sums) @ scaled
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], [*batch.schema.names, "whitened"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(run, f"{schema}, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of all ``whitened`` vectors is from the identity, in its worst entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = np.column_stack([np.stack(batch["whitened"].to_numpy(zero_copy_only=False)), np.ones(len(batch))])
            total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"products": [total.ravel()]})

    sums = whitened.select("whitened").mapInArrow(run, "products array<double>").select(F.posexplode("products")).groupBy(
        "pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()  # a row for each pair of directions
    size = round(len(sums) ** 0.5)
    products = np.array([row["total"] for row in sums]).reshape(size, size) / (sums[-1]["total"] if sums else 1)
    centred = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
    return float(np.abs(centred - np.eye(max(size - 1, 0))).max(initial=0))
