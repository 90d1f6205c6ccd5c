"""Whiten vectors: turn them to their principal components, each of variance 1.

Vectors are rounded down to whole steps of 1/256, so equal ones can be told and
sums are exact. Mean and covariance come from two passes over the distinct
vectors, and only matrices of the vectors' dimensions reach the driver. There
the covariance is split by spectral divide and conquer: the polar factor of the
covariance less a shift, found by QDWH iteration, is 1 on the components above
the shift and -1 on those below. So it projects on either subspace, and each is
split again until single components are left. All tasks get these few numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfeeds.llm.storage import stored

STEPS = 256
#: Entries beyond this many steps count as this many, so that sums stay exact.
MOST_STEPS = 2.0**32
#: Shares of the largest variance below this are rounding errors.
FLAT = 1e-12


def polar(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = 1e-16  # below all singular values that matter
    for _ in range(12):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        moved, x = np.abs(after - x).max(), after
        low = min(1 - 1e-15, low * (a + b * square) / (1 + c * square))
        if moved < 1e-15 * size:
            break
    return x


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, largest first, and their unit vectors as columns."""
    found = list(_split(covariance, np.eye(len(covariance)), np.linalg.norm(covariance)))
    found.sort(key=lambda pair: -pair[0])
    return np.array([variance for variance, _ in found]), np.stack([vector for _, vector in found], 1)


def _split(matrix: np.ndarray, basis: np.ndarray, scale: float) -> Iterator[tuple[float, np.ndarray]]:
    """The components of ``matrix``, a covariance within the subspace of ``basis``."""
    size, one = len(matrix), np.eye(len(matrix))
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * one) / np.sqrt(size)
    if size == 1 or spread <= 1e-15 * scale:
        yield from zip(np.diag(matrix).tolist(), basis.T, strict=True)  # any directions will do
        return
    for aside in (0, 0.1, -0.1, 0.2, -0.2, 0.3, -0.3):  # a shift must not be a variance itself
        projector = (polar(matrix - (middle + aside * spread) * one) + one) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.abs(projector @ projector - projector).max() < 1e-12:
            break
    else:
        raise ArithmeticError("the covariance can't be split")
    q = np.linalg.qr(projector @ np.random.default_rng(size).standard_normal((size, above)))[0]
    q = np.linalg.qr(projector @ q, mode="complete")[0]
    for part in (q[:, :above], q[:, above:]):
        inner = part.T @ matrix @ part
        yield from _split((inner + inner.T) / 2, basis @ part, scale)


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of ``len(sums)`` entries.

    ``count`` distinct vectors have the ``sums``; ``variances`` and the columns
    of ``directions`` are their components, and ``total`` is the sum of all
    variances. The whitened vectors' covariance is the identity but for ``error``.
    """

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    directions: np.ndarray
    total: float
    error: float

    def apply(self, steps: np.ndarray) -> np.ndarray:
        mean = np.array([x / self.count for x in self.sums])
        return (steps - mean) @ self.directions / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[Decimal]:
        """Squared distances from the mean, each side multiplied by ``count``; exact."""
        sums = np.array(self.sums, object)
        most = self.count * int(np.abs(steps).max(initial=0)) + max(map(abs, self.sums))
        exact = np.int64 if most**2 * len(sums) < 2**63 else object
        return list(map(Decimal, (((steps.astype(exact) * self.count - sums.astype(exact)) ** 2).sum(1)).tolist()))


def in_steps(frame: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``steps``, the entries in whole steps, of all vectors that are finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    most = F.lit(MOST_STEPS)
    step = lambda x: F.floor(F.least(F.greatest(x.cast("double") * STEPS, -most), most))
    return frame.where(F.coalesce(finite, F.lit(False))).select(F.col(key).alias("key"), F.transform(vector, step).alias("steps"))


def _sums(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of``, an array made from many vectors at once, over all vectors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = of(np.stack(batch["steps"])).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    exact = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    found = vectors.mapInPandas(run, f"place int, value {kind}").groupBy("place").agg(F.sum(exact))
    return np.array([value for _, value in sorted(found.collect())])


def fit(vectors: DataFrame, most: int | None = None) -> Whitening | None:
    """The ``most`` widest components (by default all) of the distinct vectors in ``steps``.

    Vectors of another size than most have are left out. Directions in which
    all vectors agree are no components. None if there are no others.
    """
    distinct = stored(vectors.select("steps").distinct(), "distinct-vectors")
    common = distinct.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None or not common["size"]:
        return None
    size, count = common["size"], common["count"]
    distinct = distinct.where(F.size("steps") == size)
    sums = tuple(int(x) for x in _sums(distinct, lambda x: x.sum(0), "long"))
    mean = np.array([x / count for x in sums])
    products = _sums(distinct, lambda x: (x - mean).T @ (x - mean), "double")
    covariance = products.reshape(size, size) / count
    variances, directions = components((covariance + covariance.T) / 2)
    kept = int(np.count_nonzero(variances > FLAT * variances[0])) if variances[0] > 0 else 0
    if not kept:
        return None
    kept = min(kept, most or kept)
    found = Whitening(count, sums, variances[:kept], directions[:, :kept], float(np.trace(covariance)), 0.0)
    products = _sums(distinct, lambda x: found.apply(x).T @ found.apply(x), "double")
    error = np.abs(products.reshape(kept, kept) / count - np.eye(kept)).max()
    return replace(found, error=float(error))


def whiten(frame: DataFrame, components: int | None = None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector along the widest components of all distinct vectors.

    Returns one row for each vector and component (numbered from 1): ``key``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (the vector's exact
    squared distance from the mean, in steps and with both multiplied by n),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest error in the covariance of what is
    returned). Vectors that are null or hold null or non-finite entries have no
    rows, nor have those of another size than most. Repeated rows stay. If all
    vectors are equal, or there are none, the result is empty.
    """
    vectors = in_steps(frame, key, vector)
    schema = T.StructType(
        [
            T.StructField("key", vectors.schema["key"].dataType),
            T.StructField("component", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.DecimalType(38, 0)),
            T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )
    model = fit(vectors, components)
    if model is None:
        return frame.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    width = len(model.variances)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                steps = np.stack(batch["steps"])
                yield pd.DataFrame(
                    {
                        "key": batch["key"].repeat(width),
                        "component": np.tile(np.arange(1, width + 1), len(batch)),
                        "n": model.count,
                        "deviation": np.repeat(np.array(model.deviations(steps), object), width),
                        "whitened": model.apply(steps).ravel(),
                        "explained": np.tile(model.variances / model.total, len(batch)),
                        "identity_error": model.error,
                    }
                )

    usual = vectors.where(F.size("steps") == len(model.sums))
    return usual.mapInPandas(run, schema).withColumnRenamed("key", key)
