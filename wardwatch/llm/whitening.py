"""Whitens vectors: their leading principal components, each scaled to variance one.

Sums and centred products are added up in Spark tasks, so that only matrices of the vectors' length reach the driver. There the
covariance's leading eigenvalues are found by slicing the spectrum. The signs of the pivots of an
LDLᵀ factorisation of the shifted matrix count the eigenvalues above the shift. Halving intervals
by such counts isolates each eigenvalue, Rayleigh quotient iteration then converges to it and its vector, and the counts on both
sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPONENTS = 32
_EPS = np.finfo(float).eps


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and holds only finite numbers."""
    finite = F.forall(column, lambda v: F.coalesce(~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")), F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def sum_entries(vectors: DataFrame, column: str) -> tuple[int, list]:
    """The number of vectors and the sum of each of their entries, exact where entries are integers.

    Of vectors of several lengths, those of the most frequent length count (of equally frequent ones, the longest).
    """
    sums = (vectors.select(F.size(column).alias("size"), F.posexplode(column).alias("entry", "value"))
            .groupBy("size", "entry").agg(F.count("*").alias("n"), F.sum("value").alias("total")).collect())
    if not sums:
        return 0, []
    n, size = max((r["n"], r["size"]) for r in sums)
    return n, [r["total"] for r in sorted(sums, key=lambda r: r["entry"]) if r["size"] == size]


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def centred_covariance(vectors: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    """Mean product of the entries' differences from ``mean``, which are taken before multiplying."""
    size = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((size, size))
        for _, x in _matrices(batches, size):
            n += len(x)
            x = x - mean
            total += x.T @ x
        if n:
            yield pa.RecordBatch.from_pydict({"row": np.arange(size), "n": np.full(size, n), "products": list(total)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for row, n, products in zip(batch["row"].to_pylist(), batch["n"].to_pylist(), batch["products"]):
                held = totals.setdefault(row, [0, 0.0])
                held[0] += n
                held[1] = held[1] + products.values.to_numpy()
        if totals:
            yield pa.RecordBatch.from_pydict({"row": list(totals), "n": [v[0] for v in totals.values()],
                                              "products": [v[1] for v in totals.values()]})

    schema = "row long, n long, products array<double>"
    rows = (vectors.where(F.size(column) == size).select(F.col(column).alias("_vector")).mapInArrow(multiply, schema)
            .repartition("row").mapInArrow(add, schema).collect())
    return np.array([np.array(r["products"]) / r["n"] for r in sorted(rows, key=lambda r: r["row"])])


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    n = len(a)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p = 2 * (p - (p @ v) * v)
        rest -= np.outer(v, p) + np.outer(p, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


class Spectrum:
    """Counts a symmetric matrix's eigenvalues above any shifts, by inertia."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, off = _tridiagonal(matrix)
        self._squares = np.append(0.0, off**2)
        reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
        self.low, self.high = float((self.diagonal - reach).min()), float((self.diagonal + reach).max())
        self.scale = max(abs(self.low), abs(self.high), np.finfo(float).tiny)

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """How many eigenvalues are larger than each shift: the positive pivots of LDLᵀ of the shifted matrix."""
        count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
        for d, square in zip(self.diagonal, self._squares):
            pivot = d - shifts - square / pivot
            pivot = np.where(np.abs(pivot) < _EPS * _EPS * self.scale, -_EPS * _EPS * self.scale, pivot)
            count += pivot > 0
        return count

    def halve(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Halve the interval that holds the eigenvalue of each number, counted from the largest."""
        middle = (low + high) / 2
        upper = self.above(middle) >= number
        return np.where(upper, middle, low), np.where(upper, high, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above rounding error, falling, and their unit vectors as columns."""
    n = len(matrix)
    spectrum = Spectrum(matrix)
    number = np.arange(1, min(count, n) + 1)
    margin = 4 * n * _EPS * spectrum.scale
    low, high = np.full(len(number), spectrum.low - margin), np.full(len(number), spectrum.high + margin)
    # Equal eigenvalues are never isolated; their intervals end at the rounding error.
    while True:
        crowded = (spectrum.above(low) - spectrum.above(high) > 1) & (high - low > margin)
        if not crowded.any():
            break
        new_low, new_high = spectrum.halve(low, high, number)
        low, high = np.where(crowded, new_low, low), np.where(crowded, new_high, high)

    values, vectors = [], np.zeros((n, 0))
    for k in number - 1:
        a, b = low[k:k + 1], high[k:k + 1]
        while True:
            value, vector = _rayleigh(matrix, float(a[0] + b[0]) / 2, vectors, spectrum.scale)
            around = spectrum.above(np.array([value - margin, value + margin]))
            if around[0] >= k + 1 > around[1] or b[0] - a[0] <= margin:
                break
            for _ in range(4):  # the iteration went to a neighbour: start it nearer
                a, b = spectrum.halve(a, b, number[k:k + 1])
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    kept = np.array(values) > margin
    return np.array(values)[kept], vectors[:, kept]


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from an eigenvalue's interval, orthogonal to the vectors found before."""
    vector = np.random.default_rng(found.shape[1]).standard_normal(len(matrix))

    def clean(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
            v = v / np.linalg.norm(v)
        return v

    vector, best = clean(vector), (np.inf, 0.0, vector)
    for step in range(30):
        try:
            vector = clean(np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += 2 * _EPS * scale
            continue
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= best[0] / 2 and best[0] < 1e-10 * scale:
            break
        if error < best[0]:
            best = (error, value, vector)
        if step >= 2:  # two steps with the interval's middle bring the vector near
            shift = value
    return best[1], best[2]


@dataclass
class Whitening:
    """What whitening needs to know of the vectors that it was fitted on."""

    n: int
    sums: list
    eigenvalues: np.ndarray
    vectors: np.ndarray
    #: Share of all variance that each component explains.
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Fit on all usable vectors; see :func:`usable_vectors` and, for several lengths, :func:`sum_entries`.

    There are fewer components than asked for where the vectors are shorter or vary in fewer directions, and none for an empty table.
    """
    vectors = usable_vectors(vectors, column)
    n, sums = sum_entries(vectors, column)
    model = Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0))
    if n:
        covariance = centred_covariance(vectors, column, model.mean)
        covariance = (covariance + covariance.T) / 2
        if covariance.any():
            model.eigenvalues, model.vectors = leading_eigenvectors(covariance, components)
            model.explained = model.eigenvalues / np.trace(covariance)
    return model


def whiten(vectors: DataFrame, column: str, model: Whitening, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``whitened``, the coordinates of each usable vector of the fitted length."""
    schema = T.StructType([vectors.schema[c] for c in keep] + [T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    mean, size, scaled = model.mean, len(model.sums), model.vectors / np.sqrt(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, size):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))],
                                             names=schema.names)

    usable = usable_vectors(vectors, column).where(F.size(column) == size)
    return usable.select(*keep, F.col(column).alias("_vector")).mapInArrow(run, schema)


def identity_error(whitened: DataFrame) -> float | None:
    """Largest difference between the covariance of whitened vectors and the identity; null without any."""
    n, sums = sum_entries(whitened, "whitened")
    if not n:
        return None
    return float(np.abs(centred_covariance(whitened, "whitened", np.array(sums) / n) - np.eye(len(sums))).max())
