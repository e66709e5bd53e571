"""Whitening of embedding vectors along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. The
covariance matrix is never built: it is applied to a narrow block Q as a
distributed sum of Xᵀ(XQ) over the centred vectors X. A Chebyshev polynomial of
the covariance damps the part of the spectrum that is not wanted, then the
block is made orthonormal and Rayleigh-Ritz separates the components, until
their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from termsight.session import materialize

# Vectors in the block beyond the wanted components: the spectrum is damped from the last of them down.
GUARD_VECTORS = 16
# Residuals, as parts of the largest eigenvalue: what is aimed for, and what must be reached.
AIM, CERTIFIED = 1e-14, 1e-10
MOST_ROUNDS = 60
# How much more a filter may raise the first component than the last wanted one, as a power of e; more would drown it.
SPREAD = 18.0


@dataclass
class Whitening:
    """What whitening needs: ``axes`` has a unit eigenvector of the covariance in each column, by falling eigenvalue."""

    n: int = 0
    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    # The mean is mean + mean_rest: vectors far from the origin keep all digits of their small deviations.
    mean_rest: np.ndarray = field(default_factory=lambda: np.zeros(0))
    axes: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    eigenvalues: np.ndarray = field(default_factory=lambda: np.zeros(0))
    total_variance: float = 0.0
    # The largest entry by which the whitened vectors' covariance differs from the identity matrix.
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) - self.mean_rest

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the vectors in the rows of ``x``."""
        return self.centred(x) @ self.axes / np.sqrt(self.eigenvalues)


def finite(vector: str) -> Column:
    """Whether an array is there and all its entries are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sum_of(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of blocks of vectors; each task adds up its own before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch.column(0), size))
        yield pa.RecordBatch.from_arrays([pa.array(range(shape[0])), *(pa.array(c) for c in total.T)], names=["i", *names])

    names = [f"c{k}" for k in range(shape[1])]
    sums = vectors.mapInArrow(run, "i long, " + ", ".join(f"{c} double" for c in names)).groupBy("i").agg(*(F.sum(c) for c in names))
    total = np.zeros(shape)
    for i, *row in sums.collect():  # as many rows as the matrix has
        total[i] = row
    return total


def _filtered(apply: Callable[[np.ndarray], np.ndarray], q: np.ndarray, first: np.ndarray, degree: int, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance on q, small on [low, high] and scaled to one at ``top``. ``first``: covariance times q."""
    centre, half = (high + low) / 2, (high - low) / 2
    start = scale = half / (top - centre)
    before, now = q, (first - centre * q) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / start - scale)
        before, now = now, (apply(now) - centre * now) * (2 * following / half) - (scale * following) * before
        scale = following
    return now


def _leading_components(apply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their eigenvectors of the matrix that ``apply`` multiplies by."""
    width = min(size, wanted + GUARD_VECTORS)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    low, last = np.inf, np.inf
    for _ in range(MOST_ROUNDS):
        product = apply(q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residuals = np.linalg.norm(product - q * values, axis=0)
        top, worst = float(values[0]), float(residuals[:wanted].max())
        if top <= 0 or worst <= AIM * top or width == size or (worst <= CERTIFIED * top and worst > last / 2):
            return values[:wanted], q[:, :wanted]
        last = worst
        low = min(low, max(0.0, float(values[-1] - residuals[-1])))
        high = max(float(values[-1]), low + 1e-6 * top)
        growth = np.arccosh(np.maximum(1.0 + 1e-9, (values[[0, wanted - 1]] - (high + low) / 2) / ((high - low) / 2)))
        needed = np.log(worst / (AIM * top)) / growth[1] + 1
        degree = int(np.clip(min(needed, SPREAD / (growth[0] - growth[1] + 1e-9)), 2, 16))
        q = np.linalg.qr(_filtered(apply, q, product, degree, low, high, top))[0]
    raise ArithmeticError(f"the components were not certified: residual {worst:.1e} for a largest eigenvalue of {top:.1e}")


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Learn the mean and up to ``components`` leading principal components of all usable vectors.

    Vectors that are null or hold null or non-finite entries are left out, and
    so are those whose length isn't the most frequent one. There are fewer
    components if the vectors span fewer dimensions, and none for an empty
    table or for one repeated vector.
    """
    usable = vectors.where(finite(vector_col)).select(F.col(vector_col).cast("array<double>").alias("x"))
    sizes = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None or sizes["size"] == 0:
        return Whitening()
    size, n = sizes["size"], sizes["count"]
    usable = materialize(usable.where(F.size("x") == size), "vectors")
    model = Whitening(n, _sum_of(usable, size, lambda x: x.sum(axis=0)[:, None], (size, 1))[:, 0] / n, np.zeros(size))
    rest = _sum_of(usable, size, lambda x: np.stack([model.centred(x).sum(axis=0), (model.centred(x) ** 2).sum(axis=0)], axis=1), (size, 2)) / n
    model = Whitening(n, model.mean, rest[:, 0])
    total = float((rest[:, 1] - rest[:, 0] ** 2).sum())

    def covariance_times(q: np.ndarray) -> np.ndarray:
        return _sum_of(usable, size, lambda x: (c := model.centred(x)).T @ (c @ q), q.shape) / n

    values, axes = _leading_components(covariance_times, size, min(components, size))
    spanned = int((values > 1e-12 * max(total, 1e-300)).sum())
    model = Whitening(n, model.mean, model.mean_rest, axes[:, :spanned], values[:spanned], total)
    if spanned:
        moments = _sum_of(usable, size, lambda x: np.vstack([(w := model.project(x)).T @ w, w.sum(axis=0)]), (spanned + 1, spanned)) / n
        model.identity_error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(spanned)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", result_col: str = "whitened") -> DataFrame:
    """The table with each vector's whitened coordinates added as an array.

    The array is null for vectors that ``fit_whitening`` would leave out, and
    empty if the model has no components. An existing column of that name is
    replaced; repeated rows stay.
    """
    size = len(model.mean)
    usable = finite(vector_col) & (F.size(vector_col) == size)
    given = vectors.drop(result_col).withColumn(result_col, F.when(usable, F.col(vector_col).cast("array<double>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(batch.num_columns - 1)
            w = model.project(_matrix(x, size)) if len(x) > x.null_count and size else np.zeros((0, 0))
            lengths = np.where(x.is_valid().to_numpy(zero_copy_only=False), w.shape[1], 0)
            ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), mask=np.append(x.is_null().to_numpy(zero_copy_only=False), False))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(w.ravel()))], names=batch.schema.names)

    schema = StructType([*given.schema.fields[:-1], StructField(result_col, ArrayType(DoubleType()))])
    return given.mapInArrow(run, schema)
