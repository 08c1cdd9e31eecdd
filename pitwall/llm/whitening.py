"""Whitening of embeddings from exact integer statistics.

Entries become whole numbers (64 steps per unit), so that sums and
cross-products are exact and the same however Spark deals the rows.  A block of
rows is cut into bit planes: one bit per row for each bit of each dimension,
packed into 64-bit words.  The cross-product of two dimensions is then a sum of
population counts of ANDed words, each weighted by the two bits' places.  The
totals are centred as integers, and only the small covariance matrix, one row
and column per dimension, is decomposed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 64           # whole-number steps per unit of an entry
ORIGIN = 1_000_000   # whole number that stands for an entry of zero
BLOCK = 4096         # rows whose bit planes are compared at once

MOMENTS = "i int, j int, total decimal(38,0)"


def usable(vector: str | Column) -> Column:
    """TRUE for vectors without NULL, NaN or infinite entries."""
    column = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(column.isNotNull() & F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))),
                      F.lit(False))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Rows of equally long vectors as whole numbers, counted from ``ORIGIN``."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * flat).astype(np.int64).reshape(len(vectors), len(flat) // max(1, len(vectors)))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``[dimension, bit, word]``: each bit of each dimension, 64 rows to a word."""
    bits = max(1, int(values.max()).bit_length())
    rows = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    rows[:len(values)] = values
    planes = (rows.T[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.ascontiguousarray(np.packbits(planes.astype(np.uint8), axis=-1)).view(np.uint64)


def cross_products(values: np.ndarray) -> list[list[int]]:
    """Sums of ``values[:, i] * values[:, j]`` for ``i <= j``, row ``i`` starting at ``j = i``."""
    low = values.min(0)
    shifted = values - low
    planes, sums = bit_planes(shifted), shifted.sum(0)
    places = np.arange(planes.shape[1])
    weights = [[1 << int(p + q) for q in places] for p in places]
    wide = 2 * planes.shape[1] + len(values).bit_length() > 62  # beyond what 64-bit sums hold
    weights = np.array(weights, object if wide else np.int64)
    found = []
    for i in range(len(planes)):
        common = np.bitwise_count(planes[i][:, None, None, :] & planes[i:].transpose(1, 0, 2)[None]).sum(-1, dtype=np.int64)
        products = (common.astype(weights.dtype) * weights[:, :, None]).sum((0, 1))
        # Undo the shift: x = shifted + low in both dimensions.
        found.append([int(p) + int(low[i]) * int(sums[j]) + int(low[j]) * int(sums[i]) + len(values) * int(low[i]) * int(low[j])
                      for j, p in enumerate(products.tolist(), i)])
    return found


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sums (``i = -1``) and cross-products of a task's vectors."""
    rows, sums, products = 0, None, None
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            values = whole_numbers(batch.column("vector").slice(start, BLOCK))
            if not values.size:
                continue
            found = cross_products(values)
            if sums is None:
                sums, products = [0] * values.shape[1], [[0] * len(r) for r in found]
            rows += len(values)
            sums = [a + int(b) for a, b in zip(sums, values.sum(0), strict=True)]
            products = [[a + b for a, b in zip(x, y, strict=True)] for x, y in zip(products, found, strict=True)]
    if rows:
        out = [(-1, -1, rows), *((-1, j, s) for j, s in enumerate(sums)),
               *((i, i + j, p) for i, row in enumerate(products) for j, p in enumerate(row))]
        i, j, total = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total, pa.decimal128(38))],
                                         ["i", "j", "total"])


@dataclass(frozen=True)
class Whitening:
    """A linear map to uncorrelated components of variance one, strongest first."""

    rows: int                # vectors fitted on
    sums: np.ndarray         # whole-number sums per dimension, counted from ``ORIGIN``
    components: np.ndarray   # one unit eigenvector per row
    variances: np.ndarray    # their eigenvalues
    explained: np.ndarray    # their shares of the total variance

    @property
    def dimensions(self) -> int:
        return len(self.sums)


def vectors_of(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the usable rows; further columns stay behind."""
    return rows.where(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))


def fit_whitening(rows: DataFrame, components: int = 32, vector_col: str = "embedding") -> Whitening | None:
    """Learn the map from all usable vectors of ``rows``; None if there are none.

    Vectors have to be of one length: if several occur, those of the commonest
    length count (of equally common ones, the longest).
    """
    vectors = rows.where(usable(vector_col) & (F.size(vector_col) > 0)).select(F.col(vector_col).alias("vector"))
    length = (vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first())
    if length is None:
        return None
    found = vectors.where(F.size("vector") == length[0]).mapInArrow(_moments, MOMENTS).groupBy("i", "j").agg(F.sum("total"))
    # One number per pair of dimensions, whatever the number of rows.
    moments = {(i, j): int(total) for i, j, total in found.collect()}
    n, sums = moments[-1, -1], [moments[-1, j] for j in range(length[0])]
    covariance = np.zeros((len(sums), len(sums)))
    for i in range(len(sums)):
        for j in range(i, len(sums)):
            covariance[i, j] = covariance[j, i] = (n * moments[i, j] - sums[i] * sums[j]) / n ** 2
    values, directions = np.linalg.eigh(covariance)
    values, directions = np.maximum(values[::-1], 0), directions.T[::-1]
    signs = np.sign(directions[np.arange(len(directions)), np.abs(directions).argmax(1)])
    total = np.trace(covariance)
    return Whitening(n, np.array(sums, object), (directions * signs[:, None])[:components], values[:components],
                     values[:components] / (total or 1.0))


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, deviation, whitened`` of every usable vector of the model's length.

    ``whitened`` has one entry per component, NaN for a component without
    variance.  ``deviation`` is the exact squared distance from the mean, times
    the squared number of fitted rows; NULL if it exceeds 64 bits.  Repeated
    rows are whitened each by itself.
    """
    vectors = vectors_of(rows, id_col, vector_col).where(F.size("vector") == model.dimensions)
    sums = model.sums.astype(np.int64)
    flat = model.variances <= 1e-12 * max(model.variances.max(initial=0), 1e-300)
    scale = np.where(flat, np.nan, 1 / np.sqrt(np.where(flat, 1, model.variances)))
    turn = (model.components * scale[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            gaps = model.rows * whole_numbers(batch.column("vector")) - sums
            near = gaps.astype(np.float64)
            fits = (near * near).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            squares = np.where(fits[:, None], gaps, 0)
            white = near / model.rows @ turn
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((squares * squares).sum(1), pa.int64(), mask=~fits),
                 pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())],
                ["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """Largest entry by which the covariance of ``whitened`` differs from the identity; NaN without rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                white = batch.column("whitened").flatten().to_numpy().reshape(len(batch), -1)
                white = np.hstack([white, np.ones((len(white), 1))])
                total = white.T @ white + (0 if total is None else total)
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                                             ["i", "j", "total"])

    found = (whitened.select("whitened").mapInArrow(products, "i int, j int, total double")
                     .groupBy("i", "j").agg(F.sum("total")).collect())
    if not found:
        return float("nan")
    size = max(i for i, _, _ in found) + 1
    total = np.zeros((size, size))
    for i, j, value in found:
        total[i, j] = value
    n, means = total[-1, -1], total[-1, :-1] / total[-1, -1]
    gaps = np.abs(total[:-1, :-1] / n - np.outer(means, means) - np.eye(size - 1))
    return float(np.nanmax(gaps, initial=0.0))


def component_rows(rows: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened vectors in long form, one row per vector and component, with the figures of the fit.

    Columns: the id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``.  No usable vector gives no rows.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    model = fit_whitening(rows, components, vector_col)
    if model is None:
        return rows.sparkSession.createDataFrame([], f"{id_col} {kind}, component int, n long, deviation long, whitened double, "
                                                     "explained double, identity_error double")
    whitened = whiten(rows, model, id_col, vector_col)
    shares = F.array(*[F.lit(float(s)) for s in model.explained])
    return (whitened.select("id", "deviation", F.posexplode("whitened").alias("at", "value"))
                    .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                            "deviation", F.col("value").alias("whitened"), shares[F.col("at")].alias("explained"),
                            F.lit(identity_error(whitened)).alias("identity_error")))
