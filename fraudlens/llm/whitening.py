"""Whitening of embedding vectors: centred, turned onto their principal components and scaled to unit variance.

The components come from a QR factorisation of all centred vectors by repeated Cholesky steps. One pass over the data
sums up the Gram matrix of the rows; its Cholesky factor R makes the rows nearly orthogonal through a triangular
solve, and the next pass does the same with the solved rows. The first matrix is shifted by a little, so that its
factor exists whatever the vectors are. After three passes the product of the factors is the R of the data to double
precision, although squared sums alone would lose half the digits. The singular values and vectors of that small
matrix are those of the data.

A pass returns one number per pair of dimensions to the driver, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from fraudlens.session import cut_lineage

#: Steps of the integer grid that vectors are put on, per unit.
GRID = 256
PASSES = 3
#: Rows that a task turns into doubles at once.
_ROWS = 4096
#: Components with less than this share of the greatest one's variance are rounding noise.
_NOISE = 1e-20


@F.arrow_udf(ArrayType(LongType()))
def grid_points(vector: pa.Array) -> pa.Array:
    """``floor(256 * entry)`` of each entry; null where a vector is null or holds an entry that is null, not finite
    or too large for a long."""
    lengths = pc.fill_null(pc.list_value_length(vector), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(vector)
    values = np.floor(GRID * pc.fill_null(flat.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False))
    good = np.abs(values) < 2.0**62
    owners = np.repeat(np.arange(len(vector)), lengths)
    bad = np.bincount(owners[~good], minlength=len(vector)) > 0
    ends = np.append(0, np.cumsum(lengths))
    points = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.where(good, values, 0).astype(np.int64)))
    return pc.if_else(pa.array(bad | pc.is_null(vector).to_numpy(zero_copy_only=False)), pa.scalar(None, points.type), points)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch["x"].slice(start, _ROWS)
            yield pc.list_flatten(part).to_numpy().reshape(len(part), -1)


def _summed(points: DataFrame, size: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the ``size`` by ``size`` matrices that ``of_rows`` gives for blocks of rows. Tasks add
    up their own blocks first."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for rows in _matrices(batches):
            total += of_rows(rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["at", "value"])

    cells = points.select("x").mapInArrow(totals, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = np.zeros(size * size)
    for row in cells.collect():
        found[row["at"]] = row["value"]
    return found.reshape(size, size)


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with per-dimension sums ``sums``; unit ``components`` in columns, by falling variance;
    ``variances`` along them; ``total`` variance; ``identity_error``, the largest entry by which the covariance of the
    whitened vectors differs from the identity matrix."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.n, self.sums) @ self.components / np.sqrt(self.variances)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return rows - sums / n


def _triangular_factor(points: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of the centred rows."""
    size, composed = len(sums), np.eye(len(sums))
    for number in range(PASSES):
        solved = np.linalg.inv(composed)

        def gram(rows: np.ndarray, solved: np.ndarray = solved) -> np.ndarray:
            turned = _centred(rows, n, sums) @ solved
            return turned.T @ turned

        found = _summed(points, size, gram)
        # The first shift is enough for the rounding of sums over n rows. Later matrices are near the identity, or near zero
        # in directions without variance, so they need next to none.
        shift = 11 * np.finfo(float).eps * size * ((n + size + 1) * np.trace(found) if number == 0 else 1)
        composed = np.linalg.cholesky(found + max(shift, np.finfo(float).tiny) * np.eye(size)).T @ composed
    return composed


def fit(points: DataFrame, count: int) -> Whitening | None:
    """Fits up to ``count`` components on the distinct vectors of ``points`` (``x``, arrays of one length).
    Directions without variance give no component. Without vectors there is no fit."""
    lists = cut_lineage(points.select("x").distinct())
    ranges = lists.agg(F.count("*").alias("n"), F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    if not ranges.n:
        return None
    if ranges.least != ranges.most:
        raise ValueError(f"vectors have from {ranges.least} to {ranges.most} dimensions")
    n, size = ranges.n, ranges.most
    sums = np.zeros(size, object)
    for row in lists.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).collect():
        sums[row.pos] = int(row.s)
    means = sums.astype(float)
    _, singular, turned = np.linalg.svd(_triangular_factor(lists, n, means))
    variances = singular**2 / n
    kept = np.flatnonzero(variances > _NOISE * variances.max(initial=0))[:count]
    model = Whitening(n, sums, turned[kept].T, variances[kept], float(variances.sum()), 0.0)
    if not len(kept):
        return model
    plain = Whitening(n, means, model.components, model.variances, model.total, 0.0)
    covariance = _summed(lists, len(kept), lambda rows: plain.whiten(rows).T @ plain.whiten(rows)) / n
    return Whitening(n, sums, model.components, model.variances, model.total, float(np.abs(covariance - np.eye(len(kept))).max()))


def whiten(embeddings: DataFrame, count: int = 4) -> DataFrame:
    """The first ``count`` whitened components of each vector: ``vec_id``, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors), ``deviation`` (squared distance to the mean times ``n`` squared, exact; null if too large
    for a long), ``whitened``, ``explained`` (share of the variance) and ``identity_error``.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored. Entries are put on a grid of 1/256
    first. Vectors that are null or hold null or non-finite entries are left out. Repeated rows and null ids each get
    rows of their own, but equal vectors count once in the fit. Components without variance are left out, so an empty
    table and equal vectors give no rows. Vectors of different lengths are an error.
    """
    points = embeddings.select("vec_id", grid_points("embedding").alias("x")).filter("x is not null")
    model = fit(points, count)
    result = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], result)
    sums, k = model.sums, len(model.variances)
    plain = Whitening(model.n, sums.astype(float), model.components, model.variances, model.total, model.identity_error)

    def deviations(rows: np.ndarray) -> list[int | None]:
        largest = model.n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
        # Python's own integers take over where 64 bits are too few.
        kind = np.int64 if largest**2 * len(sums) < 2**63 else object
        off = rows.astype(kind) * model.n - sums.astype(kind)
        return [int(d) if d < 2**63 else None for d in (off * off).sum(1)]

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                rows = pc.list_flatten(part["x"]).to_numpy().reshape(len(part), -1)
                m = len(part) * k
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"].take(pa.array(np.repeat(np.arange(len(part)), k))), pa.array(np.tile(np.arange(1, k + 1), len(part)), pa.int32()),
                    pa.array(np.full(m, model.n)), pa.array(deviations(rows), pa.int64()).take(pa.array(np.repeat(np.arange(len(part)), k))),
                    pa.array(plain.whiten(rows).ravel()), pa.array(np.tile(model.variances / model.total, len(part))),
                    pa.array(np.full(m, model.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.select(F.col("vec_id").cast("long"), "x").mapInArrow(whitened, result)
