"""Whitening of embeddings: principal components of exact integer statistics.

Entries are put on a grid of ``STEPS`` steps per unit, as integers. Each distinct point counts once, so copies don't bend
the result. The number of points, their sums and the sums of their products are exact integers; so is ``n^2`` times their
covariance, from which the components come (see ``eigen``). Whitened values are a point's distances from the mean along
the components, each divided by its standard deviation: over the distinct points, their covariance is the identity.

Rows whose vector is null, or holds a null, a NaN or an infinite entry, are left out. So are vectors of another length than
most distinct ones have. Components without variance are left out: copies of one point alone, or an empty table, have no
components, and their rows an empty list. Equal vectors get equal results, whatever else their rows hold. Entries beyond
the range of 64-bit integers on the grid count as the ends of that range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.eigen import characteristic_polynomial, eigenvectors, largest_roots
from creatorlens.llm.scratch import written

STEPS = 64
COMPONENTS = 16
#: Sums of products are split here, so that their parts stay within Spark's decimals.
_SPLIT = 60


def is_whole(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def on_grid(vector: str, steps: int = STEPS) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _exact(points: np.ndarray, rows: int) -> np.ndarray:
    """The points as floats if sums of ``rows`` products are exact in them, else as Python's integers."""
    largest = max(abs(int(points.max(initial=0))), abs(int(points.min(initial=0))), 1)
    return points.astype(np.float64 if largest**2 * rows < 1 << 53 else object)


def _scatter(points: DataFrame, width: int) -> np.ndarray:
    """Sums of the products of any two entries, where an entry of 1 stands before each point."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            own = _matrix(batch.column(0), width)
            own = _exact(np.column_stack([np.ones(len(own), dtype=np.int64), own]), len(own))
            total = total + np.array([[int(x) for x in row] for row in own.T @ own], dtype=object)
        i, j = np.triu_indices(width + 1)
        high, low = (pa.array([int(x) for x in part], pa.decimal128(38, 0)) for part in (total[i, j] >> _SPLIT, total[i, j] & (1 << _SPLIT) - 1))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), high, low], ["i", "j", "high", "low"])

    parts = points.select("point").mapInArrow(products, "i long, j long, high decimal(38,0), low decimal(38,0)")
    out = np.zeros((width + 1, width + 1), dtype=object)
    for row in parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():  # by width alone
        out[row.i, row.j] = out[row.j, row.i] = (int(row.high) << _SPLIT) + int(row.low)
    return out


@dataclass
class Whitening:
    """A fitted map. ``identity_error`` is the largest difference of the whitened points' covariance from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: list[float]
    steps: int
    identity_error: float = 0.0

    def apply(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For points on the grid: ``n^2`` times the squared distance from the mean, exactly, and the whitened values."""
        span = max(abs(int(points.max(initial=0))), abs(int(points.min(initial=0)))) * self.n + max((abs(s) for s in self.sums), default=0)
        kind = np.int64 if span**2 * max(1, len(self.sums)) < 1 << 63 else object
        from_mean = points.astype(kind) * self.n - self.sums.astype(kind)
        return (from_mean**2).sum(axis=1), from_mean.astype(np.float64) @ self.components / self.deviations


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS, steps: int = STEPS) -> Whitening:
    """Fit on all whole vectors of a table, each distinct point once."""
    spark = vectors.sparkSession
    points = vectors.where(is_whole(vector)).select(on_grid(vector, steps).alias("point")).distinct()
    points = written(points.select("point", F.size("point").alias("width")))
    widths = points.groupBy("width").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    width = widths.width if widths else 0
    if not width:
        return Whitening(0, np.zeros(0, dtype=object), np.zeros((0, 0)), np.zeros(0), [], steps)
    points = points.where(F.col("width") == width)
    scatter = _scatter(points, width)
    n, sums = scatter[0, 0], scatter[0, 1:]
    matrix = n * scatter[1:, 1:] - np.outer(sums, sums)  # n^2 times the covariance
    total = int(np.trace(matrix))
    roots, bits = largest_roots(characteristic_polynomial(spark, matrix), components) if total else ([], 0)
    found = eigenvectors(matrix, roots, bits)
    explained = [root / (total << bits) for root in roots]
    model = Whitening(n, sums, found, np.array([(root / (1 << bits)) ** 0.5 for root in roots]), explained, steps)
    model.identity_error = _identity_error(points, model)
    return model


def _identity_error(points: DataFrame, model: Whitening) -> float:
    k, width = len(model.explained), len(model.sums)
    if not k:
        return 0.0
    shared = points.sparkSession.sparkContext.broadcast(model)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            _, values = shared.value.apply(_matrix(batch.column(0), width))
            total += values.T @ values
        i, j = np.indices((k, k)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    sums = points.select("point").mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    off = F.abs(F.col("total") / model.n - (F.col("i") == F.col("j")).cast("int"))
    return float(sums.agg(F.max(off)).first()[0])


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """The rows of whole vectors with one more column ``into``, which replaces any of that name.

    It holds ``deviation``, ``n^2`` times the squared distance from the mean on the grid, and the whitened ``values``.
    """
    width = len(model.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<deviation: decimal(38,0), values: array<double>>")
    def whitened(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for points in batches:
            deviation, values = shared.value.apply(_matrix(points, width))
            exact = pa.array(deviation.tolist(), pa.int64() if deviation.dtype == np.int64 else pa.decimal128(38, 0))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]) if values.shape[1] else pa.array([[]] * len(points))
            yield pa.StructArray.from_arrays([exact.cast(pa.decimal128(38, 0)), lists.cast(pa.list_(pa.float64()))], ["deviation", "values"])

    return vectors.where(is_whole(vector) & (F.size(vector) == width)).withColumn(into, whitened(on_grid(vector, model.steps)))
