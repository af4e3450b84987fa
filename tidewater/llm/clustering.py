"""Centroid clustering (Lloyd's rounds) over a vector-approximation file.

Every vector is stored twice in one row: as a cell number of ``BITS`` bits per dimension, and in
full.  Lookup tables of a round hold what each cell of each dimension adds to the product with
each centroid, so the cells alone give an interval for every distance.  A centroid whose
interval begins beyond the end of another one cannot be the nearest; the full vector is only
fetched and compared with the centroids whose intervals overlap.

Both forms lie in one row, because a join that fetched single vectors would shuffle the whole
table in every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import Written, binary, fixed_bytes
from tidewater.llm.vectors import gathered, matrix

BITS = 6
#: Distances of one block of rows that are looked up at once.
BLOCK = 1 << 19
FILE = "vec_id long, cells binary, square long, blur double, vector binary"


class Grid:
    """Equally wide cells between the least and the greatest component of every dimension."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.width, self.origin = low, (high - low + 1) / 2**BITS, (low + high) // 2
        reach = int(max(np.abs(low).max(), np.abs(high).max()))
        self.stored = next(t for t in ("<i2", "<i4", "<i8") if t == "<i8" or reach <= np.iinfo(t).max)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.minimum((vectors - self.low) // self.width, 2**BITS - 1).astype(np.uint8)

    def from_origin(self, cells: np.ndarray) -> np.ndarray:
        """The cells' middles, seen from the origin."""
        return self.low - self.origin + (cells + 0.5) * self.width


def approximation_file(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Rows of ``FILE``: the cells, the squared distance to the grid's origin, the distance to the cells' middle, the full vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            full = matrix(batch.column(1))
            cells, lifted = grid.cells(full), full - grid.origin
            blur = np.sqrt(((lifted - grid.from_origin(cells)) ** 2).sum(axis=1))
            columns = [batch.column(0), binary(cells), pa.array((lifted**2).sum(axis=1)), pa.array(blur), binary(full.astype(grid.stored))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cells", "square", "blur", "vector"])

    return vectors.mapInArrow(run, FILE)


class Assigner:
    """Finds the nearest of the centroids for rows of the approximation file."""

    def __init__(self, grid: Grid, centroids: np.ndarray):
        self.grid, self.centroids = grid, centroids
        lifted = (centroids - grid.origin).astype(float)
        middles = grid.from_origin(np.arange(2**BITS)[:, None])
        #: What a cell adds to the product with each centroid, by dimension, cell and centroid.
        self.table = middles.T[:, :, None] * lifted.T[:, None, :]
        self.square = (lifted**2).sum(axis=1)

    def full(self, batch: pa.RecordBatch) -> np.ndarray:
        """The full vectors, as a view that reads only the rows that are asked for."""
        kind = np.dtype(self.grid.stored)
        return fixed_bytes(batch.column("vector"), kind.itemsize * len(self.table)).view(kind)

    def candidates(self, batch: pa.RecordBatch) -> np.ndarray:
        """For every row and centroid: whether its distance interval overlaps the nearest one."""
        cells = fixed_bytes(batch.column("cells"), len(self.table))
        products = np.zeros((len(cells), len(self.square)))
        for dimension, table in enumerate(self.table):
            products += table[cells[:, dimension]]
        square = batch.column("square").to_numpy()[:, None] + self.square
        middle = square - 2 * products
        reach = 2 * batch.column("blur").to_numpy()[:, None] * np.sqrt(self.square) + 1e-9 * (1 + square)  # the last part covers rounding
        return middle - reach <= (middle + reach).min(axis=1)[:, None]

    def nearest(self, batch: pa.RecordBatch) -> np.ndarray:
        """Number of each row's nearest centroid, the smaller number of equally near ones."""
        found, step = [], max(1, BLOCK // len(self.square))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            near = self.candidates(part)
            cluster, unclear = near.argmax(axis=1), np.flatnonzero(near.sum(axis=1) > 1)
            full, distance = self.full(part)[unclear].astype(np.int64), np.full((len(unclear), near.shape[1]), np.iinfo(np.int64).max)
            for k, centroid in enumerate(self.centroids):
                rows = np.flatnonzero(near[unclear, k])
                distance[rows, k] = ((full[rows] - centroid) ** 2).sum(axis=1)
            cluster[unclear] = distance.argmin(axis=1) if len(unclear) else 0
            found.append(cluster)
        return np.concatenate(found)


def _moved(rows: DataFrame, assigner: Assigner) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of its vectors, or as before if it has none."""
    count, dimension = assigner.centroids.shape

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        cluster, full, out = assigner.nearest(batch), assigner.full(batch), np.zeros((count, dimension + 1), np.int64)
        for k in np.unique(cluster):
            own = cluster == k
            out[k] = [own.sum(), *full[own].sum(axis=0, dtype=np.int64)]
        return out.ravel()

    found = gathered(rows, totals)
    sums = [found[k * (dimension + 1) : (k + 1) * (dimension + 1)] for k in range(count)]
    return np.array([[s // n for s in total] if n else old for (n, *total), old in zip(sums, assigner.centroids.tolist())], np.int64)


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimension: int = 64, seed: int = 2) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared, to the cluster's centroid), ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of longs, below 2**28 in size so that
    distances fit a long).  Vectors with a null component or another number of components than
    ``dimension`` are left out.  The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; a vector without an id is clustered but never one of them.  Repeated rows
    count as often as they occur.  ``centroid_sha256`` is the digest of the centroid's components,
    joined by commas.  With fewer vectors than ``clusters`` there are as many clusters as vectors.
    """
    whole = (F.size("vector") == dimension) & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(whole)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(order, "vec_id", "vector").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    bounds = np.array(gathered(vectors, lambda b: np.concatenate([-(x := matrix(b.column(1))).min(axis=0), x.max(axis=0)]), np.maximum, F.max))
    grid, centroids = Grid(-bounds[:dimension], bounds[dimension:]), np.array([r["vector"] for r in first], np.int64)
    file = Written(approximation_file(vectors, grid), "vector-cells")
    for _ in range(rounds):
        centroids = _moved(file.df, Assigner(grid, centroids))
    assigner = Assigner(grid, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = assigner.nearest(batch)
                distance = ((assigner.full(batch) - centroids[own]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(own, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = Written(file.df.mapInArrow(run, "vec_id long, cluster int, distance long"), "clusters").df
    file.remove()
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(k, total, sum(inertia.values()), digest[k]) for k, total in inertia.items()]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
