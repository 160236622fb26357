"""Whiten embeddings by their leading principal components.

The covariance matrix is never built. Each pass over the rows multiplies it with
a small block of directions, and a Chebyshev polynomial of such products damps
everything below the block's own spectrum. QR and a Rayleigh-Ritz step then
read the components off the block, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products with the covariance matrix between two Rayleigh-Ritz steps.
DEGREE = 12
#: Directions in the first block for each wanted component.
BLOCK = 4
#: Largest residual of a certified component, relative to the largest variance.
TOLERANCE = 1e-13
#: Rows are multiplied in pieces of this many numbers, which bounds a task's memory.
_PIECE = 1 << 20
_EXACT = pa.decimal128(38, 0)


@dataclass
class Spectrum:
    """Leading components of ``n`` vectors: ``directions`` are unit columns, by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the rows with their vectors as a matrix of whole numbers."""
    for batch in batches:
        for start in range(0, len(batch), max(1, _PIECE // width)):
            piece = batch.slice(start, max(1, _PIECE // width))
            yield piece, piece["vector"].flatten().to_numpy().reshape(len(piece), width)


def _summed(vectors: DataFrame, width: int, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of ``part``, a matrix of ``shape`` made from some rows at a time.

    Every task adds up its own rows first, so few numbers are shuffled and the
    result alone reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix) for _, matrix in _matrices(batches, width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    parts = vectors.select("vector").mapInArrow(add, f"at long, value {kind}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape[0] * shape[1], dtype=np.int64 if kind == "long" else np.float64)
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(shape)


def _centred(matrix: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Differences from the mean; the subtraction is exact."""
    return (n * matrix - sums) / n


def _orthonormal(block: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.linalg.qr(block)[0])[0]


def principal_components(vectors: DataFrame, width: int, k: int) -> Spectrum:
    """The ``k`` leading components of ``vectors`` (vector array<long>, all of length ``width``).

    Works on any number of rows. The driver holds blocks of ``width`` by a few
    times ``k`` numbers. The block grows if variances lie so close together that
    a round makes little headway; a block of full width is exact at once.
    """
    first = _summed(vectors, width, (1, width + 1), lambda x: np.r_[len(x), x.sum(axis=0)], "long")[0]
    n, sums = int(first[0]), first[1:]
    if n == 0:
        return Spectrum(0, sums, np.zeros(0), np.zeros((width, 0)), 0.0)
    total = _summed(vectors, width, (1, 1), lambda x: np.square(_centred(x, n, sums)).sum(keepdims=True), "double")[0, 0] / n

    def product(block: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``block``, by one pass over the rows."""

        def part(x: np.ndarray) -> np.ndarray:
            x = _centred(x, n, sums)
            return x.T @ (x @ block)

        return _summed(vectors, width, block.shape, part, "double") / n

    chance = np.random.default_rng(11)
    block = _orthonormal(chance.standard_normal((width, min(width, BLOCK * k))))
    k, error = min(k, width), np.inf
    while True:
        image = product(block)
        small = block.T @ image
        values, rotation = np.linalg.eigh((small + small.T) / 2)
        values, rotation = values[::-1], rotation[:, ::-1]
        block, image = block @ rotation, image @ rotation
        before, error = error, np.linalg.norm(image[:, :k] - block[:, :k] * values[:k], axis=0).max()
        if error <= TOLERANCE * max(values[0], np.finfo(float).tiny) or block.shape[1] == width:
            return Spectrum(n, sums, np.maximum(values[:k], 0), block[:, :k], total)
        if error > before / 10:
            wider = chance.standard_normal((width, min(width, 2 * block.shape[1]) - block.shape[1]))
            block, error = _orthonormal(np.c_[block, wider]), np.inf
            continue
        # Chebyshev polynomials stay within 1 on [0, cut] and grow fast above it. They are scaled
        # by their value at the largest variance, so that no number overflows.
        half = max(values[-1], values[0] * 1e-9) / 2
        step = first_step = half / (values[0] - half) if values[0] > half else 1.0
        earlier, block = block, (image - half * block) * (step / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first_step - step)
            earlier, block = block, (product(block) - half * block) * (2 * following / half) - step * following * earlier
            step = following
        block = _orthonormal(block)


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Coordinates of every vector on the ``k`` leading components, each scaled to variance 1.

    ``vectors`` holds vec_id and vector, an array of whole numbers (fixed-point
    values), which makes sums and differences exact. One row per vector and
    component, numbered from 1 by falling variance: vec_id, component, n (vectors),
    deviation (squared distance of n times the vector from the sum of all, exact),
    whitened, explained (share of the whole variance) and identity_error (largest
    entry of the covariance of all whitened coordinates minus the identity).

    Vectors that are null or hold a null take no part, nor do those whose length
    isn't the most frequent one (of equally frequent ones, the longest). There are as many components as the
    vectors have entries if that is less than ``k``. A component without variance
    has null coordinates and is left out of identity_error. Repeated rows count
    as often as they occur. An empty table gives no rows.
    """
    whole = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where("vector is not null and not exists(vector, x -> x is null)")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"
    widths = whole.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("rows")).where("width > 0")
    width = widths.orderBy(F.desc("rows"), F.desc("width")).first()
    if width is None:
        return whole.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    width = width["width"]
    whole = whole.where(F.size("vector") == width).checkpoint()
    found = principal_components(whole, width, k)
    # Variance below this share is what rounding leaves of none.
    real = found.variances > 1e-12 * max(found.total_variance, np.finfo(float).tiny)
    scale = np.divide(1, np.sqrt(found.variances), where=real, out=np.full(len(real), np.nan))
    count, n, sums = len(real), found.n, found.sums

    def coordinates(matrix: np.ndarray) -> np.ndarray:
        return _centred(matrix, n, sums) @ found.directions * scale

    def spread(matrix: np.ndarray) -> np.ndarray:
        points = coordinates(matrix)[:, real]
        return points.T @ points

    kept = int(real.sum())
    error = float(np.abs(_summed(whole, width, (kept, kept), spread, "double") / n - np.eye(kept)).max()) if kept else None
    explained = found.variances / found.total_variance if found.total_variance else np.zeros(count)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, matrix in _matrices(batches, width):
            apart = n * matrix - sums
            fits = float(np.abs(apart).max()) ** 2 * width < 2**62
            squares = np.square(apart if fits else apart.astype(object)).sum(axis=1)
            squares = pa.array(squares).cast(_EXACT) if fits else pa.array([Decimal(x) for x in squares], _EXACT)
            each = pa.array(np.repeat(np.arange(len(piece)), count))
            points = coordinates(matrix).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    piece["vec_id"].take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(piece))),
                    pa.array(np.full(len(points), n)),
                    squares.take(each),
                    pa.array(points, mask=np.isnan(points)),
                    pa.array(np.tile(explained, len(piece))),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained"],
            )

    return whole.mapInArrow(project, schema).withColumn("identity_error", F.lit(error).cast("double"))
