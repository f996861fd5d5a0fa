"""Whitening: vectors expressed in their leading principal components, each
scaled to unit variance.

The components come from a block Jacobi-Davidson iteration. The covariance is
never formed: Spark multiplies it with a few vectors at a time by one pass over
the centred rows, and only sums of the size of those vectors come back. Each
round takes the best approximations within a search space (Rayleigh-Ritz), locks
those whose residual has reached double precision, and extends the space by
corrections. A correction solves the eigenvalue equation restricted to what is
orthogonal to the approximation itself, by a few steps of MINRES.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOLERANCE = 4096 * np.finfo(float).eps  # of a residual, against the largest variance
INNER_STEPS = 8  # of MINRES, each one pass over the rows
MAX_ROUNDS = 200


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``directions`` holds one unit vector per column, by
    falling variance. ``sums`` are the column sums of the ``n`` fitted rows,
    exact for integer vectors."""

    n: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their mean. The whole part of the mean is taken off first,
        so that small differences of large numbers keep their digits."""
        whole = np.array([int(s // self.n) for s in self.sums], dtype=rows.dtype)
        rest = np.array([float((s - self.n * int(w)) / self.n) for s, w in zip(self.sums, whole)])
        return (rows - whole).astype(float) - rest

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.directions / np.sqrt(self.variances))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), width)


def _summed(vectors: DataFrame, width: int, shape: tuple[int, ...], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``part`` gives for blocks of them. Spark
    adds the parts up; the result has as many numbers as ``shape``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch.column(0), width))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    out = np.zeros(int(np.prod(shape)))
    for row in vectors.mapInArrow(partial, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        out[row["at"]] = row["value"]
    return out.reshape(shape)


def _outside(block: np.ndarray, base: np.ndarray) -> np.ndarray:
    """``block`` without its parts along the orthonormal columns of ``base``."""
    for _ in range(2):  # the second pass removes what rounding left
        block = block - base @ (base.T @ block)
    return block


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Solve a symmetric system for each column of ``right`` at once, as far as
    ``steps`` products or a relative residual of ``tolerance`` allow."""
    solution = np.zeros_like(right)
    scale = np.linalg.norm(right, axis=0)
    live = scale > 0

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b != 0)

    # Lanczos vectors, the last two rotations, and the last two directions
    before, now, beta = np.zeros_like(right), over(right, scale), np.zeros_like(scale)
    cos, sin, older_cos, older_sin = np.ones_like(scale), np.zeros_like(scale), np.ones_like(scale), np.zeros_like(scale)
    step1, step2 = np.zeros_like(right), np.zeros_like(right)
    left = scale.copy()
    for _ in range(steps):
        image = product(now) - beta * before
        alpha = np.sum(now * image, axis=0)
        image -= alpha * now
        longer = np.linalg.norm(image, axis=0)
        upper = older_sin * beta
        middle = cos * older_cos * beta + sin * alpha
        corner = cos * alpha - sin * older_cos * beta
        size = np.hypot(corner, longer)
        older_cos, older_sin = cos, sin
        cos, sin = over(corner, size), over(longer, size)
        direction = over(now - middle * step1 - upper * step2, size)
        step2, step1 = step1, direction
        solution += np.where(live, cos * left, 0) * direction
        left = -sin * left
        live &= (size > 0) & (longer > 1e-14 * np.abs(alpha))
        if not (live & (np.abs(left) > tolerance * scale)).any():
            break
        before, now, beta = now, over(image, longer), longer
    return solution


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric positive semidefinite
    matrix and their unit eigenvectors, given only its product with blocks."""
    keep = min(width, wanted + 4)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((width, keep)))[0]
    image = product(space)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    largest = 0.0
    for turn in range(MAX_ROUNDS):
        inner = space.T @ image
        ritz, rotation = np.linalg.eigh((inner + inner.T) / 2)
        ritz, rotation = ritz[::-1], rotation[:, ::-1]
        space, image = space @ rotation, image @ rotation
        largest = max(largest, ritz[0])
        missing = wanted - len(values)
        residual = _outside(image[:, :missing] - space[:, :missing] * ritz[:missing], locked)
        reached = np.linalg.norm(residual, axis=0) <= TOLERANCE * largest
        done = missing if reached.all() else int(np.argmin(reached))
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if done == missing:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        missing -= done
        if space.shape[1] + missing > max(4 * keep, 64):  # start anew from the best
            space, image = space[:, :keep], image[:, :keep]

        near, shift = space[:, :missing], ritz[:missing]

        def aside(block: np.ndarray) -> np.ndarray:
            block = _outside(block, locked)
            return block - near * np.sum(near * block, axis=0)

        def restricted(block: np.ndarray) -> np.ndarray:
            block = aside(block)
            return aside(product(block) - shift * block)

        correction = minres(restricted, -aside(residual), INNER_STEPS, 0.5 ** (turn + 1))
        correction /= np.maximum(np.linalg.norm(correction, axis=0), np.finfo(float).tiny)
        basis = np.hstack([locked, space])
        fresh, sizes, _ = np.linalg.svd(_outside(correction, basis), full_matrices=False)
        fresh = fresh[:, sizes > 1e-8][:, : width - basis.shape[1]]
        if fresh.shape[1]:
            fresh = np.linalg.qr(_outside(fresh, basis))[0]
            space, image = np.hstack([space, fresh]), np.hstack([image, product(fresh)])
        else:  # nothing new to learn: remove what rounding piled up
            space = np.linalg.qr(_outside(space, locked))[0]
            image = product(space)
    raise ArithmeticError(f"{wanted - len(values)} components did not reach double precision")


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit a transform to a frame with one column of vectors of one length, free
    of NULLs. The covariance has the divisor n. There are at most ``components``
    directions, and none along which the rows do not vary. None without rows.

    The frame is read once for every product, so pass a written table.
    """
    column = vectors.columns[0]
    entry = F.posexplode(column).alias("at", "value")
    sums = vectors.select(entry).groupBy("at").agg(F.sum("value").alias("s"), F.count("value").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    width, n = len(sums), sums[0]["n"]
    blank = Whitening(n, [r["s"] for r in sums], np.zeros((width, 0)), np.zeros(0), 0.0)

    def product(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = blank.centred(rows)
            return centred.T @ (centred @ block)

        return _summed(vectors, width, block.shape, part) / n

    total = float(_summed(vectors, width, (1,), lambda rows: np.array([np.sum(blank.centred(rows) ** 2)]))[0]) / n
    if total == 0:
        return blank
    variances, directions = leading_eigenpairs(product, width, min(components, width))
    real = variances > 1e-12 * variances[0]
    return Whitening(n, blank.sums, directions[:, real], variances[real], total)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows and
    the identity matrix."""
    size = fitted.directions.shape[1]
    if not size:
        return 0.0

    def part(rows: np.ndarray) -> np.ndarray:
        white = fitted.apply(rows)
        return white.T @ white

    covariance = _summed(vectors, len(fitted.sums), (size, size), part) / fitted.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, fitted: Whitening, column: str, into: str = "whitened") -> DataFrame:
    """``rows`` with the whitened form of ``column`` as an array in ``into``,
    one entry per component. A NULL vector stays NULL."""
    width, size = len(fitted.sums), fitted.directions.shape[1]
    schema = T.StructType([*[f for f in rows.schema.fields if f.name != into], T.StructField(into, T.ArrayType(T.DoubleType()))])
    place = rows.columns.index(column)
    kept = [i for i, name in enumerate(rows.columns) if name != into]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(place)
            white = fitted.apply(_matrix(vectors.drop_null(), width))
            there = vectors.is_valid().to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(there) * size)
            offsets = pa.array(ends, pa.int32(), mask=np.append(~there, False))
            made = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], made], [f.name for f in schema.fields])

    return rows.mapInArrow(apply, schema)
