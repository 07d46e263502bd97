"""Whitening of embeddings by shifted Cholesky QR.

Each pass sums the Gram matrix of the centred vectors, turned by the factors found so far, and
its Cholesky factor makes them more nearly orthogonal.  The first factor is shifted, so that
it exists for dependent dimensions too.  The product of the factors has the singular values
and directions of the vectors themselves, without ever squaring their condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = np.finfo(float).eps
#: Directions whose spread is below this share of the largest count as constant.
FLAT = 1e-10


@dataclass
class Whitening:
    """``n`` vectors, their sums by dimension, and their components with the variance of each, largest first."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray

    def explained(self) -> np.ndarray:
        """The share of each component in the total variance."""
        return self.variances / self.variances.sum()

    def whitened(self, count: int | None = None) -> Column:
        """The vectors of column ``embedding`` along the first ``count`` components, each with variance one."""
        turn = self.components[:count].T / np.sqrt(self.variances[:count])
        centred = _centred(self.n, self.sums)

        @F.arrow_udf(T.ArrayType(T.DoubleType()))
        def along(vectors: pa.Array) -> pa.Array:
            turned = centred(vectors) @ turn
            ends = np.arange(len(turned) + 1, dtype=np.int32) * turn.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(turned.ravel()))

        return along("embedding")


def _centred(n: int, sums: list) -> Callable[[pa.Array], np.ndarray]:
    """A task function from vectors to rows of their distance to the mean; whole numbers are subtracted exactly."""
    sums = np.array(sums)

    def centre(vectors: pa.Array) -> np.ndarray:
        return (n * vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums)) - sums) / n

    return centre


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, by substitution."""
    out = np.empty_like(rows, order="F")
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _gram(vectors: DataFrame, size: int, turned: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The Gram matrix of the turned vectors.  Every task sums its own; Spark adds them cell by cell."""
    upper = np.triu_indices(size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = turned(batch.column(0))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    cells = vectors.select("embedding").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros((size, size))
    for cell, value in cells.collect():  # one row for each pair of dimensions
        gram[upper[0][cell], upper[1][cell]] = value
    return gram + np.triu(gram, 1).T


def fit(vectors: DataFrame) -> Whitening:
    """The components of column ``embedding``, arrays of numbers that all have the same length.

    ``vectors`` is read once for the sums and three times for the factors.  Constant
    directions give no component; neither does an empty table.
    """
    by_place = vectors.select(F.posexplode("embedding").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    places = sorted(by_place.collect())  # one row for each dimension
    if not places:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0))
    n, size, sums = places[0]["n"], len(places), [row["sum"] for row in places]
    centred, factors = _centred(n, sums), []

    def turned(column: pa.Array) -> np.ndarray:
        rows = centred(column)
        for factor in factors:
            rows = solve(rows, factor)
        return rows

    product = np.eye(size)
    for shift in (11 * (n * size + size * (size + 1)) * _EPS, (size + 32) * _EPS, (size + 32) * _EPS):
        gram = _gram(vectors, size, turned)
        norm = np.linalg.norm(gram, 2)
        if norm == 0:
            return Whitening(n, sums, np.zeros((0, size)), np.zeros(0))
        factors.append(np.linalg.cholesky(gram + shift * norm * np.eye(size)).T)
        product = factors[-1] @ product
    _, spread, components = np.linalg.svd(product)
    varied = spread > FLAT * spread[0]
    return Whitening(n, sums, components[varied], spread[varied] ** 2 / n)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` holds only finite numbers and has the commonest length (of several, the longest)."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0)
    rows = vectors.where(F.coalesce(finite, F.lit(False)))
    length = F.size("embedding").alias("length")
    common = rows.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    return rows.where(F.size("embedding") == common[0]["length"]) if common else rows


def identity_error(whitened: DataFrame, size: int) -> float:
    """The largest difference between the covariance of column ``embedding`` and the identity."""

    def with_one(column: pa.Array) -> np.ndarray:
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        return np.column_stack((rows, np.ones(len(rows))))

    gram = _gram(whitened, size + 1, with_one)
    mean = gram[:-1, -1] / gram[-1, -1]
    return float(np.abs(gram[:-1, :-1] / gram[-1, -1] - np.outer(mean, mean) - np.eye(size)).max())


def whitened_components(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Every vector along the first ``count`` components, a row for each: ``vec_id``, ``component`` from 1,
    ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the squared distance to the mean, times n squared; it is exact for vectors of
    whole numbers, and NULL where it exceeds a long.  Vectors that :func:`usable` rejects are left
    out.  Repeated rows and ids all count and stay; other columns are ignored.  There are fewer
    components if the vectors vary in fewer directions, and no rows if they don't vary.
    """
    vectors = usable(vectors.select("vec_id", "embedding"))
    found = fit(vectors)
    count = min(count, len(found.variances))
    if not count:
        nothing = "vec_id, 0 AS component, 0L AS n, 0L AS deviation, 0D AS whitened, 0D AS explained, 0D AS identity_error"
        return vectors.where("false").selectExpr(*nothing.split(", "))
    whole = isinstance(vectors.schema["embedding"].dataType.elementType, T.IntegralType)
    number = "decimal(38,0)" if whole else "double"
    apart = F.zip_with("embedding", F.array(*map(F.lit, found.sums)), lambda x, s: (found.n * x - s).cast("decimal(19,0)" if whole else "double"))
    deviation = F.aggregate(apart, F.lit(0).cast(number), lambda total, d: (total + d * d).cast(number))
    rows = vectors.select("vec_id", deviation.try_cast("long").alias("deviation"), found.whitened(count).alias("embedding"))
    error = identity_error(rows, count)
    explained = F.array(*map(F.lit, found.explained()[:count].tolist()))
    long = rows.select("vec_id", "deviation", F.posexplode("embedding").alias("place", "whitened"))
    return long.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"),
    )
