"""Embedding whitening: vectors turned and scaled so that their components are uncorrelated, with variance one.

The principal components come from shifted Cholesky QR. A pass over the centred vectors sums their
outer products, whose Cholesky factor makes the next pass's vectors nearly orthogonal through a
triangular solve. The product of the factors is the R of the data's QR decomposition, without the
accuracy that eigenvectors of a covariance matrix lose. Each task reduces its vectors to one small
matrix, so hot or repeated vectors cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: The first pass makes the vectors workable, the second orthogonal, and the third as exact as doubles are.
PASSES = 3
#: Tasks that add up the matrices of all others; Spark's driver adds up theirs.
SUMMING_TASKS = 16
#: Components below this share of the greatest singular value are rounding errors.
LEAST_SHARE = 1e-11


@dataclass(frozen=True)
class Whitening:
    """``components`` has a unit vector per row, by falling ``variances``; ``sums`` has the exact sum of each dimension."""

    n: int
    sums: tuple[int | float, ...]
    components: np.ndarray
    variances: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([each / self.n for each in self.sums])

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.variances / self.variances.sum()).tolist()


def usable(vectors: DataFrame, column: str, size: int | None = None) -> DataFrame:
    """Rows whose vector isn't NULL or empty, has no NULL, NaN or infinite entry, and has ``size`` entries if that is given."""
    whole = F.forall(column, lambda entry: entry.isNotNull() & (F.abs(entry.cast("double")) < float("inf")))
    sized = F.size(column) > 0 if size is None else F.size(column) == size
    return vectors.where(F.col(column).isNotNull() & sized & whole)


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(vectors: DataFrame, summary: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``summary`` over all batches of ``vectors`` (one column), None if there are no rows."""
    kind = "long" if vectors.schema[0].dataType.elementType.typeName() == "long" and summary is column_sums else "double"

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        whole = None
        for part in parts:
            whole = part if whole is None else whole + part
        if whole is not None:
            yield pa.RecordBatch.from_arrays([pa.array([whole.ravel()])], names=["part"])

    schema = f"part array<{kind}>"
    parts = vectors.mapInArrow(lambda batches: total(summary(matrix(batch.column(0))) for batch in batches if len(batch)), schema)
    sums = parts.repartition(SUMMING_TASKS).mapInArrow(
        lambda batches: total(matrix(batch.column(0)).sum(axis=0) for batch in batches if len(batch)), schema).collect()
    return sum(np.array(row["part"]) for row in sums) if sums else None


def column_sums(rows: np.ndarray) -> np.ndarray:
    return rows.sum(axis=0)


def gram(vectors: DataFrame, mean: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The sum of outer products of the centred vectors, after a triangular solve with each factor."""

    def outer(rows: np.ndarray) -> np.ndarray:
        turned = (rows - mean).T
        for factor in factors:
            turned = np.linalg.solve(factor.T, turned)
        return turned @ turned.T

    return added_up(vectors, outer).reshape(len(mean), len(mean))


def upper_factor(products: np.ndarray, shift: float) -> np.ndarray:
    """The Cholesky factor R with R'R = products + shift; a larger shift is taken where that one isn't enough."""
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * (np.trace(products) or 1.0))


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """The principal components of all usable vectors of the most frequent size; None if there are none.

    Of equally frequent sizes, the smallest is taken. Integer vectors are summed exactly. Directions
    without variance give no component.
    """
    sizes = usable(vectors, column).groupBy(F.size(column).alias("size")).agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return None
    size, n = most
    rows = usable(vectors, column, size).select(column)
    sums = added_up(rows, column_sums).tolist()
    mean = np.array([each / n for each in sums])
    whole, factors = np.eye(size), []
    for _ in range(PASSES):
        products = gram(rows, mean, factors)
        shift = 0.0 if factors else 11 * size * (n + size + 1) * np.finfo(float).eps * np.linalg.norm(products, 2) / n
        factors.append(upper_factor(products, shift))
        whole = factors[-1] @ whole
    _, strengths, components = np.linalg.svd(whole)
    kept = strengths > LEAST_SHARE * max(strengths[0], np.abs(mean).max())
    return Whitening(n, tuple(sums), components[kept], strengths[kept] ** 2 / n)


def whitened(model: Whitening, column: str | Column, components: int | None = None) -> Column:
    """The first ``components`` whitened components of a usable vector of the fitted size, as an array."""
    turn = (model.components / np.sqrt(model.variances)[:, None])[:components].T
    mean = model.mean

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = (matrix(batch) - mean) @ turn if len(batch) else np.empty((0, turn.shape[1]))
            yield pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * turn.shape[1], pa.array(values.ravel()))

    return project(F.col(column) if isinstance(column, str) else column)


def identity_error(vectors: DataFrame, column: str) -> float:
    """The largest entry, without sign, of the covariance of whitened vectors minus the identity."""
    rows = vectors.select(column)
    n = rows.count()
    covariance = gram(rows, added_up(rows, column_sums) / n, []) / n
    return float(np.abs(covariance - np.eye(len(covariance))).max())
