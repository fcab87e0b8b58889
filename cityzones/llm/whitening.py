"""Whitening of embeddings: their strongest principal components, each scaled to unit variance.

1. Spark sums up the vectors: every partition gives its count, sums and centred products, and
   these are merged in tasks before a few of them reach the driver. What is sent depends on the
   length of the vectors, not on their number.
2. The components are the eigenvectors of the covariance with the largest eigenvalues, found by
   contour integration (Polizzi, "Density-matrix-based algorithm for solving eigenvalue
   problems", 2009). Solving shifted systems at points on a circle in the complex plane and
   adding up the results leaves only eigenvectors whose eigenvalues lie inside the circle.
   Rayleigh-Ritz then separates these.
3. The signs of the pivots of a shifted covariance tell how many eigenvalues lie below the shift.
   These counts place the circles in gaps of the spectrum and show that no component is missing.

Vectors that are null or empty, hold a null, NaN or infinity, or differ in length from most others
are left out. So are components without variance, of which there are some when vectors are few.
Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cityzones.llm import hashing

MERGERS = 32
CIRCLE_POINTS = 8
PER_CIRCLE = 16
MOST_ROUNDS = 60
# Relative to the sum of all eigenvalues: those below are zero, and those closer are not told apart.
SMALL = 1e-12


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors with finite entries only, by length: their rows in the column, and their entries."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        block = values[hashing.ranges(starts[rows], lengths[rows])].reshape(-1, size)
        finite = np.isfinite(block).all(1)
        if finite.any():
            yield rows[finite], block[finite]


@dataclass(frozen=True)
class Moments:
    """Count and sums of some vectors, and the sum of the outer products of their deviations."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Moments:
        sums = block.sum(0)
        centred = block - sums / len(block)
        return cls(len(block), sums, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        apart = self.sums / self.n - other.sums / other.n
        return Moments(n, self.sums + other.sums,
                       self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n))

    @property
    def covariance(self) -> np.ndarray:
        return (self.scatter + self.scatter.T) / (2 * self.n)


_PARTS = "size int, n long, sums binary, scatter binary"


def _merged(parts: Iterable[Moments]) -> dict[int, Moments]:
    by_size: dict[int, Moments] = {}
    for part in parts:
        size = len(part.sums)
        by_size[size] = by_size[size] + part if size in by_size else part
    return by_size


def _rows(parts: dict[int, Moments]) -> pa.RecordBatch:
    return pa.record_batch({
        "size": pa.array(list(parts), pa.int32()), "n": pa.array([p.n for p in parts.values()], pa.int64()),
        "sums": pa.array([p.sums.tobytes() for p in parts.values()], pa.binary()),
        "scatter": pa.array([p.scatter.tobytes() for p in parts.values()], pa.binary())})


def _part(size: int, n: int, sums: bytes, scatter: bytes) -> Moments:
    return Moments(n, np.frombuffer(sums), np.frombuffer(scatter).reshape(size, size))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _rows(_merged(Moments.of(block) for batch in batches for _, block in matrices(batch.column(0))))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _rows(_merged(_part(*row.values()) for batch in batches for row in batch.to_pylist()))


def moments(vectors: DataFrame, column: str) -> Moments | None:
    """Moments of the vectors of the most frequent length, the longer on a tie; None without any."""
    parts = vectors.select(column).mapInArrow(_sum_up, _PARTS).repartition(MERGERS).mapInArrow(_merge, _PARTS)
    merged = _merged(_part(*row) for row in parts.collect())
    return max(merged.values(), key=lambda m: (m.n, len(m.sums)), default=None)


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: by Sylvester's law of inertia,
    as many as elimination on the shifted matrix meets positive pivots."""
    left = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * (np.abs(matrix).max() + abs(shift))
    count = 0
    for k in range(len(left)):
        pivot = left[k, k] if abs(left[k, k]) > least else -least
        count += pivot > 0
        row = left[k, k + 1:]
        left[k + 1:, k + 1:] -= np.outer(row, row / pivot)
    return count


def eigenvalue_near(matrix: np.ndarray, rank: int, top: float) -> float:
    """The eigenvalue of the given rank, counted from 1 at the largest, by bisection on counts."""
    low, high = -SMALL * top, top
    while high - low > SMALL * top / 4:
        middle = (low + high) / 2
        if count_above(matrix, middle) >= rank:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors."""
    size = len(matrix)
    random = np.random.default_rng(size)
    trial = random.standard_normal((size, min(size, count + count // 2 + 4)))
    points, weights = np.polynomial.legendre.leggauss(CIRCLE_POINTS)
    # The matrix is real, so the lower half of the circle gives the conjugate of the upper one.
    steps = (high - low) / 2 * np.exp(0.5j * np.pi * (points + 1))
    best, least = None, np.inf
    for k in range(MOST_ROUNDS):
        if k % 10 == 9:  # many eigenvalues just outside the circle: make room for them
            trial = np.column_stack([trial, random.standard_normal((size, min(size, 2 * trial.shape[1]) - trial.shape[1]))])
        inside = sum(w * (s * np.linalg.solve(((low + high) / 2 + s) * np.eye(size) - matrix, trial)).real
                     for w, s in zip(weights, steps))
        basis = np.linalg.qr(inside)[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        trial = basis @ turn
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        if len(found) != count:
            continue
        error = np.linalg.norm(matrix @ trial[:, found] - trial[:, found] * values[found], axis=0).max()
        if error > least / 2 and least <= SMALL * np.trace(matrix):
            return best
        if error < least:
            best, least = (values[found], trial[:, found]), error
    raise ArithmeticError(f"no {count} eigenvectors between {low} and {high} after {MOST_ROUNDS} rounds")


def strongest(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their eigenvectors as columns."""
    total = float(np.trace(matrix))
    if not total > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    wanted = min(components, count_above(matrix, SMALL * total))
    values, vectors, done, high = [], [], 0, np.inf
    while done < wanted:
        end = min(done + PER_CIRCLE, wanted)
        last = eigenvalue_near(matrix, end, total)
        # A circle ends in a gap: eigenvalues that are nearly equal stay together.
        while end < len(matrix) and last - (following := eigenvalue_near(matrix, end + 1, total)) <= SMALL * total:
            last, end = following, end + 1
        low = (last + following) / 2 if end < len(matrix) else last / 2
        # The narrower the circle, the sharper it tells near eigenvalues apart.
        above = min(high, eigenvalue_near(matrix, done + 1, total) + last - low)
        own = eigenpairs_within(matrix, low, above, end - done)
        values.append(own[0])
        vectors.append(own[1])
        done, high = end, low
    return np.concatenate([np.zeros(0), *values])[:wanted], \
        np.concatenate([np.zeros((len(matrix), 0)), *vectors], 1)[:, :wanted]


@dataclass(frozen=True)
class Whitening:
    """Fitted components: ``n`` vectors with their ``sums``, falling eigenvalues (``variances``)
    and unit eigenvectors (columns of ``directions``) of their covariance, whose trace is ``total``."""

    n: int
    sums: np.ndarray
    total: float
    variances: np.ndarray
    directions: np.ndarray

    def apply(self, vectors: DataFrame, column: str, output: str = "whitened") -> DataFrame:
        """The rows whose vector is complete, with an array of its coordinates in ``output``.

        A column that already has this name is replaced."""
        kept = vectors.drop(output) if output != column else vectors
        names = [c for c in kept.columns if c != output]
        schema = T.StructType([*kept.select(names).schema, T.StructField(output, T.ArrayType(T.DoubleType()))])
        size, mean, scaled = len(self.sums), self.sums / max(self.n, 1), self.directions / np.sqrt(self.variances)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, block in matrices(batch[column]):
                    if block.shape[1] == size:
                        places = (block - mean) @ scaled
                        ends = np.arange(len(rows) + 1) * places.shape[1]
                        rest = batch.select(names).take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays(
                            [*rest.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places.ravel()))],
                            [*names, output])
        return kept.mapInArrow(run, schema)

    def identity_error(self, vectors: DataFrame, column: str) -> float:
        """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
        own = moments(self.apply(vectors, column, "whitened"), "whitened")
        return float(np.abs(own.covariance - np.eye(len(own.sums))).max()) if own else 0.0


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Find the strongest components of all vectors in ``column``, an array of numbers."""
    own = moments(vectors, column)
    if own is None:
        return Whitening(0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    return Whitening(own.n, own.sums, float(np.trace(own.covariance)), *strongest(own.covariance, components))
