"""Whiten embeddings along their strongest directions.

The covariance of all distinct vectors is summed in Spark. Its largest eigenvalues are then found by
contour integration (the FEAST method): solves with complex shifts around an interval filter random
vectors down to the eigenvectors inside it, the Rayleigh-Ritz step separates them, and the count
of eigenvalues above a bound, taken from the inertia of the shifted matrix, tells whether any is
missing. The driver holds one matrix of dimension x dimension, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Scratch

COMPONENTS = 4
#: Vector entries are counted in steps of 1/256.
STEPS = 256
ROWS = 4096
#: Points on the half circle around the interval.
NODES = 8


class Whitening(NamedTuple):
    """What ``whiten`` needs: sums and number of the fitted vectors, directions and eigenvalues."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            inner = a[k + 1 :, k + 1 :]
            w = inner @ v * (2 / size)
            w -= v * (v @ w / size)
            inner -= np.outer(v, w) + np.outer(w, v)
            a[k + 1 :, k] -= v * (2 * (v @ a[k + 1 :, k]) / size)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def _count_above(diagonal: np.ndarray, beside: np.ndarray, bound: float) -> int:
    """Eigenvalues above ``bound``: positive pivots of the shifted tridiagonal matrix."""
    least = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for value, square in zip(diagonal, np.append(0.0, beside**2)):
        pivot = value - bound - square / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def strongest(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest positive eigenvalues, falling, and their unit eigenvectors (columns).

    Fewer come back if the matrix has fewer eigenvalues above rounding. Of equal ones any orthogonal
    directions serve. Each vector's largest entry is positive.
    """
    size = len(matrix)
    tridiagonal = _tridiagonal(matrix)
    above = lambda bound: _count_above(*tridiagonal, bound)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * (1 + 1e-12)
    rounding = top * (size + 8) * np.finfo(float).eps
    wanted = min(wanted, above(rounding)) if top > 0 else 0
    if not wanted:
        return np.empty(0), np.empty((size, 0))

    def value(rank: int) -> float:
        low, high = 0.0, top
        while high - low > 1e-6 * top:
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= rank else (low, middle)
        return low

    # The interval ends in a gap, so that eigenvalues that are nearly equal stay together.
    inside, lowest = wanted, value(wanted)
    while inside < size and lowest - (following := value(inside + 1)) <= 1e-5 * top:
        inside, lowest = inside + 1, following
    floor = (lowest + following) / 2 if inside < size else -rounding
    inside = above(floor)

    centre, radius = (top + floor) / 2, (top - floor) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(1j * np.pi * (nodes + 1) / 2)
    width, noise = min(size, 2 * inside + 4), np.random.default_rng(0)
    while True:
        basis = noise.standard_normal((size, width))
        for _ in range(40):
            filtered = np.zeros_like(basis)
            for turn, weight in zip(turns, weights):
                shifted = (centre + turn) * np.eye(size) - matrix
                filtered += weight / 2 * (turn * np.linalg.solve(shifted, basis.astype(complex))).real
            basis = np.linalg.qr(filtered)[0]
            values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
            basis, found = basis @ rotation, values > floor
            errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)[found]
            if found.sum() == inside and errors.max() <= rounding:
                order = np.argsort(-values[found], kind="stable")[:wanted]
                vectors = basis[:, found][:, order]
                largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0)
                return values[found][order], vectors * np.sign(largest)
        if width == size:
            raise ArithmeticError(f"{inside} eigenvalues lie above {floor}, but {found.sum()} were found")
        width = min(size, 2 * width)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(fit: DataFrame, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the arrays of ``kind`` that ``part`` gives for blocks of vectors; each task sends one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                found = part(_matrix(batch.column(0).slice(start, ROWS))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["totals"])

    rows = fit.mapInArrow(run, f"totals array<{kind}>").select(F.posexplode("totals"))
    return np.array([r["total"] for r in rows.groupBy("pos").agg(F.sum("col").alias("total")).sort("pos").collect()])


def in_steps(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``x``: the entries of ``embedding`` in whole steps of 1/256, rounded down.

    Rows are dropped if the vector is null, or holds a null or an entry that is not finite.
    """
    fine = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull()).where(F.forall("embedding", fine))
    return whole.withColumn("x", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS)))


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of ``x``; of equally frequent ones the largest. 0 without rows."""
    lengths = vectors.groupBy(F.size("x").alias("length")).count().sort(F.desc("count"), F.desc("length"))
    found = lengths.first()
    return found["length"] if found else 0


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on every distinct ``x`` of ``vectors`` once; all have to be of one length."""
    fit = Scratch(spark, "whitening").write(vectors.select("x").distinct())
    n, sums = fit.count(), _summed(fit, "bigint", lambda x: x.sum(axis=0))
    if not n or not len(sums):
        return Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), np.empty(0), 0.0)
    # Whole-number centres keep the products exact; what they miss of the mean is taken off after.
    centre = np.array([round(int(s) / n) for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(float)
        return y.T @ y

    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, centre)]) / n
    covariance = _summed(fit, "double", products).reshape(len(sums), -1) / n - np.outer(rest, rest)
    values, directions = strongest(covariance, components)
    if not len(values):
        return Whitening(n, sums, directions, values, values, 0.0)
    mean, scaled = sums / n, directions / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scaled
        return y.T @ y

    error = float(np.abs(_summed(fit, "double", spread).reshape(len(values), -1) / n - np.eye(len(values))).max())
    return Whitening(n, sums, directions, values, values / np.trace(covariance), error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component: (vec_id, component, deviation, whitened).

    ``deviation`` is the squared distance from the mean, times n squared, as an exact whole number;
    it is null where it exceeds a long.
    """
    n, scaled = model.n, model.vectors / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.values)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = _matrix(part.column(1))
                away = x * np.int64(n) - model.sums
                rough = ((x * float(n) - model.sums) ** 2).sum(axis=1)
                deviation = pa.array((away * away).sum(axis=1), mask=rough >= 2.0**63)
                places = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(places)),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                        deviation.take(pa.array(places)),
                        pa.array(((x - model.sums / n) @ scaled).ravel()),
                    ],
                    names=["vec_id", "component", "deviation", "whitened"],
                )

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        run, "vec_id long, component int, deviation long, whitened double"
    )


def whitening_report(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector along the strongest directions, with what these explain.

    Vectors that are null or hold an entry that is null or not finite are dropped, and so are those
    whose length is not the usual one. Repeated rows and ids stay repeated, though each distinct
    vector counts once in the fit. Directions without any variance are left out, so a table whose
    vectors are all equal gives no rows, like an empty one. Other columns are not read.
    """
    steps = in_steps(vectors).select("vec_id", "x")
    steps = steps.where(F.size("x") == usual_length(steps))
    model = fit_whitening(spark, steps, components)
    shares = F.array(*[F.lit(float(s)) for s in model.explained]).cast("array<double>")
    return whiten(steps, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
