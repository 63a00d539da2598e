"""Whitening of embeddings along their leading principal components.

Spark sums the covariance over all distinct vectors. Its leading eigenvalues are found by
slicing the spectrum: the negative pivots of an LDLᵀ factorisation of the covariance less a shift
count the eigenvalues below that shift (Sylvester's law of inertia). Halving brackets until each holds
one eigenvalue, Rayleigh quotient iteration then closes in on it, and counts on both sides
of the result confirm its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.sources.files import read_table

COMPONENTS = 4
#: Vector entries become whole numbers of this many steps a unit, so that equal vectors and sums are exact.
STEPS = 256
#: Bunch and Parlett's bound between single and double pivots.
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``shift``."""
    rest, below = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, -1)
        single = int(diagonal.argmax())
        if diagonal[single] >= _PIVOT * max(size.max(), 0.0):
            if diagonal[single] == 0:
                break  # what is left is zero: eigenvalues equal to the shift
            chosen = [single]
            below += int(rest[single, single] < 0)
        else:
            chosen = list(np.unravel_index(size.argmax(), size.shape))
            below += 1  # such a pair has one eigenvalue of each sign
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
        rest = (rest + rest.T) / 2
    return below


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above rounding error, and their unit eigenvectors as columns."""
    size = len(matrix)
    rounding = 4 * size * np.finfo(float).eps * max(float(np.trace(matrix)), 0.0)
    values, vectors = [], np.zeros((size, 0))
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) + rounding  # no eigenvalue is larger
    from_shift_on = lambda shift: size - eigenvalues_below(matrix, shift)
    for number in range(1, min(most, size) + 1 if rounding else 1):
        low, high = rounding, top
        above_low, above_high = from_shift_on(low), 0
        if above_low < number:
            break
        while (above_low, above_high) != (number, number - 1) and high - low > rounding:  # equal ones stay together
            middle = (low + high) / 2
            count = from_shift_on(middle)
            if count >= number:
                low, above_low = middle, count
            else:
                high, above_high = middle, count
        value, vector = rayleigh_iteration(matrix, low, high, vectors, rounding, lambda x: from_shift_on(x) >= number)
        if not (from_shift_on(value - 4 * rounding) >= number > from_shift_on(value + 4 * rounding)):
            raise ArithmeticError(f"eigenvalue {number} could not be confirmed")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def rayleigh_iteration(matrix, low: float, high: float, known: np.ndarray, rounding: float, is_below) -> tuple[float, np.ndarray]:
    """The eigenpair between ``low`` and ``high``, at right angles to the ``known`` vectors.

    When an estimate leaves the bracket, ``is_below`` halves it and the iteration begins again in its middle.
    """
    away = lambda v: v - known @ (known.T @ v)
    start = np.random.default_rng(3).standard_normal(len(matrix))
    vector, value = away(start), (low + high) / 2
    best = (np.inf, value, vector)
    for turn in range(300):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the estimate is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (value + rounding) * np.eye(len(matrix)), vector)
        vector = away(away(vector / np.linalg.norm(vector)))
        vector /= np.linalg.norm(vector)
        estimate = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - estimate * vector))
        if low - rounding / 4 <= estimate <= high + rounding / 4:
            if error < best[0]:
                best = (error, estimate, vector)
            elif best[0] <= rounding:
                break  # as close as rounding allows
            value = estimate
        elif high - low > rounding:
            middle = (low + high) / 2
            low, high = (middle, high) if is_below(middle) else (low, middle)
            vector, value = away(start), (low + high) / 2
    return best[1], best[2]


@dataclass(frozen=True)
class Whitening:
    """Mean as exact sums over ``n`` vectors, and what turns centred vectors into whitened ones."""

    n: int
    sums: list[int]
    turn: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - np.array([s / self.n for s in self.sums])

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Exact sum of squares of n times each vector less the sums; NULL beyond a long."""
        whole = np.array([s % (1 << 64) for s in self.sums], np.uint64)
        off = vectors.astype(np.int64).view(np.uint64) * np.uint64(self.n) - whole  # right modulo 2 to the 64
        rough = ((self.n * self.centred(vectors)) ** 2).sum(axis=1)
        return pa.array((off * off).sum(axis=1, dtype=np.uint64).view(np.int64), mask=rough >= 2.0**63)


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_vectors(embeddings: DataFrame, vector: str) -> DataFrame:
    """Rows with a usable vector, and that vector in whole steps as ``__x``.

    Left out are NULL and empty vectors, those with a NULL or non-finite entry, and those that are not as long
    as most (the longer of equally frequent lengths). Entries beyond a long become its limits.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(F.forall(vector, lambda c: F.coalesce(finite(c), F.lit(False))))
    lengths = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return usable.where(F.size(vector) == (lengths["length"] if lengths else 0)).withColumn("__x", steps)


def summed_products(vectors: DataFrame, change) -> np.ndarray:
    """The sum over all vectors of yᵀy, for ``y = change(vectors)``; one matrix per task is exchanged."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                y = change(matrix_of(batch.column(0)))
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], names=["i", "products"])

    cells = vectors.mapInArrow(products, "i long, products array<double>").select("i", F.posexplode("products").alias("j", "v"))
    rows = cells.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()  # as many as the covariance has cells
    size = max((r["i"] for r in rows), default=-1) + 1
    result = np.zeros((size, size))
    for r in rows:
        result[r["i"], r["j"]] = r["v"]
    return (result + result.T) / 2


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors, and the exact sum of each entry."""

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch.column(0))
                high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))), pa.array(high), pa.array(low)], names=["i", "n", "high", "low"])

    parts = vectors.mapInArrow(halves, "i long, n long, high long, low long")
    rows = parts.groupBy("i").agg(*(F.sum(c).alias(c) for c in ("n", "high", "low"))).orderBy("i").collect()
    return (rows[0]["n"] if rows else 0), [(r["high"] << 32) + r["low"] for r in rows]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fits on every vector in the only column of ``vectors``, which is read three times."""
    n, sums = exact_sums(vectors)
    plain = Whitening(n, sums, np.zeros((len(sums), 0)), [])
    if not n:
        return plain
    covariance = summed_products(vectors, plain.centred) / n
    values, directions = leading_eigenpairs(covariance, components)
    if not len(values):
        return plain
    turn = directions / np.sqrt(values)
    result = summed_products(vectors, lambda x: plain.centred(x) @ turn) / n
    error = float(np.abs(result - np.eye(len(result))).max())
    return Whitening(n, sums, turn, (values / np.trace(covariance)).tolist(), error)


def whiten(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and leading component, fitted on each distinct vector once.

    Repeated rows and rows without a key are whitened like all others. Components without
    variance don't exist: where all vectors are equal, and in an empty table, there are no rows.
    """
    rows = whole_vectors(embeddings, vector).select(key, "__x")
    fitted = fit_whitening(rows.select("__x").distinct().checkpoint(), components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix_of(batch.column(1))
            y = fitted.centred(x) @ fitted.turn
            yield pa.RecordBatch.from_arrays([batch.column(0), fitted.deviations(x), pa.array(list(y))], names=[key, "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    if not fitted.explained:
        rows = rows.limit(0)
    applied = rows.mapInArrow(apply, f"`{key}` {kind}, deviation long, whitened array<double>")
    shares = F.array(*(F.lit(share) for share in fitted.explained or [0.0]))
    return applied.select(key, "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their four leading components."""
    return whiten(read_table(spark, folder, "embeddings"))
