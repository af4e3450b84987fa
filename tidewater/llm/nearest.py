"""Exact top-k search by inner product with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, and stored in blocks that
each cover a narrow ring (annulus) around a pivot.  A query looks at rings in the order of
their gap to its own distance from the pivot.  By the triangle inequality no vector in a ring
is closer than that gap, so the search stops at the first ring whose gap exceeds the distance of
the k-th best vector found.

Inner products become distances by one more coordinate that gives all vectors the same
length: then the largest product belongs to the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS = 32
#: Vectors that pivots and the queries' first bounds are taken from, at most.
SAMPLE = 4096
BLOCK = 1024
QUERY_BLOCK = 256
#: Ways in which the rings of one pivot are dealt out, so that a crowded pivot is not one task's work.
SPREAD = 4


class Space:
    """What all tasks know: dimension, greatest squared length, pivots and sample; its size does not grow with the data."""

    def __init__(self, dimension: int, largest: int, square: float, ids: np.ndarray, sample: np.ndarray):
        self.dimension, self.square, self.ids, self.sample = dimension, square, ids, sample
        self.stored = next(t for t in ("<i2", "<i4", "<i8") if t == "<i8" or largest <= np.iinfo(t).max)
        #: Products are exact as floats below 2**53; beyond, integers are used (and wrap at 2**63).
        self.exact = np.float64 if dimension * float(largest) ** 2 < 2**53 else np.int64
        chosen, far = [0] if len(sample) else [], None
        while len(chosen) < min(PIVOTS, len(sample)):  # each next pivot is the vector farthest from the others
            gap = ((sample - sample[chosen[-1]]).astype(float) ** 2).sum(axis=1)
            far = gap if far is None else np.minimum(far, gap)
            chosen.append(int(far.argmax()))
        self.pivots = sample[chosen]

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Arrays of longs as rows, shorter ones filled up with zeros."""
        offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
        size = np.diff(offsets)
        out = np.zeros((len(size), self.dimension), np.int64)
        out[np.arange(self.dimension) < size[:, None]] = values[offsets[0] : offsets[-1]]
        return out

    def to_pivots(self, vectors: np.ndarray, lifted: bool) -> np.ndarray:
        """Distances to every pivot; stored vectors are ``lifted`` to the common length, queries stay as they are."""
        v, p = vectors.astype(float), self.pivots.astype(float)
        own = (v * v).sum(axis=1)
        up = np.sqrt(np.maximum(self.square - own, 0)) if lifted else np.zeros(len(v))
        over = np.sqrt(np.maximum(self.square - (p * p).sum(axis=1), 0))
        return np.sqrt(np.maximum((self.square if lifted else own[:, None]) + self.square - 2 * (v @ p.T + up[:, None] * over), 0))

    def products(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return (queries.astype(self.exact) @ vectors.astype(self.exact).T).astype(np.int64)

    def radius(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far a vector may be from a query to score ``least``, with room for rounding."""
        reach = (queries.astype(float) ** 2).sum(axis=1) + self.square - 2 * least.astype(float)
        return np.sqrt(np.maximum(reach, 0) + 1e-9 * (1 + self.square)) + 1e-9


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best entries of every query: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[rank < k]


def _keyed(rows: DataFrame, space: Space, lifted: bool) -> DataFrame:
    """Vectors with their nearest pivot and the distance to it, sorted by both over all partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = space.matrix(batch.column(1))
            gaps = space.to_pivots(vectors, lifted)
            nearest = gaps.argmin(axis=1)
            data = [v.tobytes() for v in vectors.astype(space.stored)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest, pa.int32()), pa.array(gaps[np.arange(len(gaps)), nearest]), pa.array(data, pa.binary())],
                names=["vec_id", "pivot", "distance", "vector"],
            )

    keyed = rows.mapInArrow(run, "vec_id long, pivot int, distance double, vector binary")
    return keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")


def _cut(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    pivot = batch.column("pivot").to_numpy()
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(pivot)) + 1, [len(pivot)]])
    for a, b in zip(bounds[:-1], bounds[1:]):
        for at in range(a, b, size):
            yield batch.slice(at, min(size, b - at))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query its ``k`` vectors of the greatest inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both inputs have ``vec_id`` (long, unique) and ``vector`` (array of longs).  Rows with a null id or vector, or a
    null component, take no part.  A query never finds its own id.  Equal scores are ranked by
    id.  Vectors of different lengths are compared as if filled up with zeros.
    """
    whole = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors, queries = (t.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(whole) for t in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = vectors.unionByName(queries).agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    space = Space(longest[0] or 0, longest[1] or 0, 0.0, np.zeros(0), np.zeros((0, 0), np.int64))
    if sample.num_rows:
        ids, points = sample.column(0).to_numpy(), space.matrix(sample.column(1).combine_chunks())
        space = Space(space.dimension, longest[1] or 0, vectors.agg(F.max(square)).first()[0], ids, points)

    def rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _cut(batch, BLOCK):
                ids, distance = part.column("vec_id").to_numpy(), part.column("distance").to_numpy()
                columns = [part.column("pivot")[0].as_py()], [int(ids[0]) % SPREAD], [distance[0]], [distance[-1]], [ids.tobytes()], [b"".join(part.column("vector").to_pylist())]
                kinds = pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.binary(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["pivot", "part", "inner", "outer", "ids", "vectors"])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _cut(batch, QUERY_BLOCK):
                ids = part.column("vec_id").to_numpy()
                points = np.frombuffer(b"".join(part.column("vector").to_pylist()), space.stored).reshape(len(ids), space.dimension)
                scores = space.products(points, space.sample).astype(float)
                scores[ids[:, None] == space.ids] = -np.inf
                least = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
                radius, gaps = space.radius(points, least), space.to_pivots(points, False)
                low, high = (gaps - radius[:, None]).min(axis=0), (gaps + radius[:, None]).max(axis=0)
                count = len(low) * SPREAD
                columns = np.repeat(np.arange(len(low)), SPREAD), np.tile(np.arange(SPREAD), len(low)), np.repeat(low, SPREAD), np.repeat(high, SPREAD)
                kinds = pa.int32(), pa.int32(), pa.float64(), pa.float64()
                same = [ids[0]] * count, [ids.tobytes()] * count, [points.tobytes()] * count, [least.tobytes()] * count
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, t) for c, t in zip(columns, kinds)), *(pa.array(c, t) for c, t in zip(same, (pa.int64(), *[pa.binary()] * 3)))],
                    names=["pivot", "part", "low", "high", "block", "query_ids", "queries", "least"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    if found is not None:
                        yield _found(asking, *found)
                    block, asking = row["block"], np.frombuffer(row["query_ids"], np.int64)
                    points = np.frombuffer(row["queries"], space.stored).reshape(len(asking), space.dimension)
                    least, gaps = np.frombuffer(row["least"], np.float64).copy(), space.to_pivots(points, False)
                    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
                to_ring = np.maximum(row["inner"] - gaps[:, row["pivot"]], gaps[:, row["pivot"]] - row["outer"])
                open_ = np.flatnonzero(to_ring <= space.radius(points, least))
                if not len(open_):
                    continue
                ids = np.frombuffer(row["ids"], np.int64)
                scores = space.products(points[open_], np.frombuffer(row["vectors"], space.stored).reshape(len(ids), space.dimension))
                q, v = np.nonzero((scores >= least[open_, None]) & (asking[open_, None] != ids))
                merged = [np.concatenate(x) for x in zip(found, (open_[q], scores[q, v], ids[v]))]
                kept = _best(*merged, k)
                found = tuple(x[kept] for x in merged)
                full = np.flatnonzero(np.bincount(found[0], minlength=len(asking)) == k)
                least[full] = np.maximum(least[full], found[1][np.searchsorted(found[0], full, side="right") - 1])
        if found is not None:
            yield _found(asking, *found)

    blocks = _keyed(vectors, space, True).mapInArrow(rings, "pivot int, part int, inner double, outer double, ids binary, vectors binary")
    wanted = _keyed(queries, space, False).mapInArrow(
        asked, "pivot int, part int, low double, high double, block long, query_ids binary, queries binary, least binary"
    )
    gap = F.greatest(F.col("inner") - F.col("high"), F.col("low") - F.col("outer"))
    pairs = wanted.join(blocks, ["pivot", "part"]).where("inner <= high and outer >= low").withColumn("gap", gap)
    found = pairs.sortWithinPartitions("block", "gap").mapInArrow(search, "query_id long, score long, vec_id long")
    ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(ranked.alias("best"))
        .select("query_id", F.posexplode("best").alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.s")).alias("score"))
    )


def _found(asking: np.ndarray, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(asking[query]), pa.array(score), pa.array(ids)], names=["query_id", "score", "vec_id"])


def whole_vectors(embeddings: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` with every component x as floor(``scale`` * x); vectors with a null, NaN or infinite component are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return embeddings.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )
