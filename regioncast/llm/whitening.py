"""Whitening of embeddings by a shifted Cholesky QR factorisation.

The centred vectors are the rows of a tall matrix.  It is never gathered: one pass over the table sums up the
products of all its columns, the Cholesky factor of these sums makes the rows nearly orthonormal, and further
passes over the rows so far transformed remove what rounding left.  The product of the factors has the singular
values and directions of the whole matrix, which are those of the covariance without its squared rounding error.

What reaches the driver is one number for each pair of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

#: Passes over the rows: one with a shifted factor, and two that restore full precision.
PASSES = 3
#: A direction whose spread is below this share of the largest one holds rounding errors only.
LEAST_SPREAD = 1e-9


@dataclass
class Whitening:
    """``count`` vectors with the ``sums`` of their dimensions; unit ``components`` in columns, by falling
    ``variances``, and the ``total`` variance of all dimensions."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without null vectors and those with a null, NaN or infinite entry."""
    def broken(x):
        return x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))

    return vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~F.exists("embedding", broken))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the vectors of the most frequent length (the longer one of a tie)."""
    entry = vectors.schema["embedding"].dataType.elementType
    kind, total = (np.int64, "bigint") if isinstance(entry, IntegralType) else (np.float64, "double")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = _rows(column.filter(pa.array(sizes == size)))
                seen = found.setdefault(size, [0, np.zeros(size, dtype=kind)])
                seen[0] += len(rows)
                seen[1] += rows.sum(axis=0, dtype=kind)
        for size, (count, sums) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, count)), pa.array(sums)],
                ["size", "place", "count", "total"],
            )

    parts = vectors.select("embedding").mapInArrow(add, f"size bigint, place bigint, count bigint, total {total}")
    sums = parts.groupBy("size", "place").agg(F.sum("count").alias("count"), F.sum("total").alias("total")).persist()
    try:
        best = sums.where("place = 0").orderBy(F.desc("count"), F.desc("size")).first()
        if best is None:
            return 0, np.zeros(0)
        return best["count"], np.array([r.total for r in sums.where(F.col("size") == best["size"]).orderBy("place").collect()])
    finally:
        sums.unpersist()


def _products(vectors: DataFrame, transform: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sums of the products of every two columns of the transformed vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = transform(_rows(batch.column("embedding")))
                sums += rows.T @ rows
        if sums.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

    parts = vectors.select("embedding").mapInArrow(add, "place bigint, value double")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(width * width)
    sums[found["place"].to_numpy()] = found["value"].to_numpy()
    return sums.reshape(width, width)


def _factor(products: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of ``products``, shifted by as little as makes it exist."""
    width = len(products)
    least = max(np.trace(products), np.finfo(float).tiny) * np.finfo(float).eps
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(width)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def _orthogonalised(mean: np.ndarray, factors: Sequence[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """Centres rows and solves them through one triangular factor after the other."""
    return lambda rows: reduce(lambda left, factor: np.linalg.solve(factor.T, left), factors, (rows - mean).T).T


def fit_whitening(vectors: DataFrame) -> Whitening:
    """The principal components of all ``vectors`` (vec_id, embedding).

    Vectors that are null or hold a null or non-finite entry are left out, as are those of another length than
    most have.  Repeated vectors count each time.  Directions without spread give no component; a table without
    usable vectors gives none at all.  Sums of whole numbers are exact.
    """
    vectors = finite_vectors(vectors)
    count, sums = _totals(vectors)
    width = len(sums)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = vectors.where(F.size("embedding") == width)
    mean, factors = sums / count, []
    for step in range(PASSES):
        products = _products(vectors, _orthogonalised(mean, factors), width)
        # the shift that keeps a factor of badly conditioned rows from failing
        bound = 11 * (count * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(products, 2)
        factors.append(_factor(products, min(bound, np.trace(products) * 1e-6) if step == 0 else 0.0))
    spreads, directions = np.linalg.svd(reduce(lambda product, factor: factor @ product, factors))[1:]
    found = spreads > LEAST_SPREAD * max(spreads[0], np.finfo(float).tiny)
    variances = spreads**2 / count
    return Whitening(count, sums, directions[found].T, variances[found], float(variances.sum()))


def whiten(vectors: DataFrame, model: Whitening, components: int | None = None) -> DataFrame:
    """(vec_id, embedding, whitened) of every vector the model can take: its place along each of the first
    ``components`` components, in standard deviations.

    Vectors that :func:`fit_whitening` leaves out are left out here too.
    """
    mean = model.mean
    scaled = model.components[:, :components] / np.sqrt(model.variances[:components])
    kind = vectors.schema["embedding"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                places = (_rows(batch.column("embedding")) - mean) @ scaled
                ends = np.arange(len(batch) + 1, dtype=np.int32) * places.shape[1]
                whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, whitened], ["vec_id", "embedding", "whitened"])

    usable = finite_vectors(vectors).where(F.size("embedding") == len(model.sums)).where(F.size("embedding") > 0)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return usable.mapInArrow(project, f"vec_id {id_type}, embedding {kind}, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` vectors is from the identity: its largest entry in size of their
    difference, measured in a pass over all rows; 0 without rows or components."""
    rows = whitened.select(F.col("whitened").alias("embedding"))
    count, sums = _totals(rows)
    if not count:
        return 0.0
    mean, width = sums / count, len(sums)
    return float(np.abs(_products(rows, lambda x: x - mean, width) / count - np.eye(width)).max())
