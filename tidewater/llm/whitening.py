"""Whitening of embeddings with covariances by polarisation.

Only sums of squares are gathered: of every centred dimension, and of the sum of every two.
Since (a + b)^2 - a^2 - b^2 = 2ab, their differences give all cross-covariances.  Everything up
to the covariance matrix is exact: values are centred by the whole number below their mean, and
what that leaves over is taken off in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.vectors import gathered, matrix, usual_length

#: Components whose variance is a smaller share of the greatest one are rounding noise and left out.
LEAST_SHARE = 1e-12
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def covariance(squares: list[int], rest: list[int], n: int) -> np.ndarray:
    """Covariances (divisor ``n``) of d dimensions from exact sums.

    ``squares`` are the sums of squares of the d dimensions and then of the sums of every two
    of them, in the order of ``combinations``; ``rest`` are the dimensions' own sums.
    """
    size = len(rest)
    own = [n * q - r * r for q, r in zip(squares, rest)]
    out = np.diag([v / n**2 for v in own])
    for (i, j), q in zip(combinations(range(size), 2), squares[size:]):
        out[i, j] = out[j, i] = (n * q - (rest[i] + rest[j]) ** 2 - own[i] - own[j]) / (2 * n**2)
    return out


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """For every vector its first whitened ``components``, one row each: columns of ``WHITENED``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of longs).  Vectors that are null, hold a null,
    or have another number of entries than most are left out.  ``n`` counts the others and
    ``deviation`` is the exact sum over all dimensions of (n * x - S)^2, S being the dimension's
    sum; it is null where it does not fit a long.  ``component`` counts from 1 by falling variance,
    ``explained`` is its share of all variance, and ``identity_error`` the largest difference
    between the measured covariance of the whitened values and the identity matrix.  Directions
    without variance have no component, so equal vectors, or a single one, give no rows.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(whole)
    size = usual_length(vectors)
    vectors = vectors.where(F.size("vector") == size)
    n, *total = gathered(vectors, lambda b: np.append(b.num_rows, matrix(b.column(1)).sum(axis=0))) or [0]
    none = vectors.sparkSession.createDataFrame([], WHITENED)
    if not n or not size:
        return none
    middle = np.array([s // n for s in total], np.int64)
    rest = [s % n for s in total]

    def squares(batch: pa.RecordBatch) -> np.ndarray:
        x = (matrix(batch.column(1)) - middle).T.copy()
        pairs = [((x[i] + x[i + 1 :]) ** 2).sum(axis=1) for i in range(size)]
        return np.concatenate([(x**2).sum(axis=1), *pairs])

    spread = covariance(gathered(vectors, squares), rest, n)
    variance, directions = np.linalg.eigh(spread)
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > LEAST_SHARE * max(variance.max(), 0)]
    if not len(order):
        return none
    share, turn = variance[order] / np.trace(spread), directions[:, order] / np.sqrt(variance[order])
    leftover, names = np.array(rest) / n, none.columns

    def project(batch: pa.RecordBatch) -> np.ndarray:
        return (matrix(batch.column(1)) - middle - leftover) @ turn

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = project(batch)
        return (white.T @ white).ravel()

    found = np.array(gathered(vectors, products, kind="double")).reshape(len(order), -1) / n
    error = float(np.abs(found - np.eye(len(order))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = matrix(batch.column(1)) - middle
            fits = (((centred - leftover) * n) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(((n * centred - np.array(rest, np.int64)) ** 2).sum(axis=1), mask=~fits)
            every = np.repeat(np.arange(batch.num_rows), len(order))
            repeated = lambda values: pa.array(np.tile(values, batch.num_rows))
            same = lambda value, kind: pa.array(np.full(len(every), value), kind)
            columns = [
                batch.column(0).take(pa.array(every)), repeated(np.arange(1, len(order) + 1, dtype=np.int32)), same(n, pa.int64()),
                deviation.take(pa.array(every)), pa.array(project(batch).ravel()), repeated(share), same(error, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.mapInArrow(run, WHITENED)
