"""Clustering and whitening of vectors against plain numpy versions, on rows made up for the tests and on the smallest table."""

from hashlib import sha256

import numpy as np
import pytest

from tidewater.llm import clustering, queries, whitening

SCHEMA = "vec_id long, vector array<long>, cluster string, n int"


def _clusters(ids, x, clusters, rounds):
    """Plain rounds of nearest centroid and rounded-down mean."""
    order = sorted(range(len(ids)), key=lambda i: sha256(f"2:{ids[i]}".encode()).hexdigest())
    c = x[order[:clusters]].copy()
    for r in range(rounds + 1):
        distance = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if r < rounds:
            c = np.array([x[own == k].sum(axis=0) // max(1, (own == k).sum()) if (own == k).any() else c[k] for k in range(len(c))])
    distance = distance[np.arange(len(x)), own]
    inertia = np.bincount(own, distance, len(c)).astype(int)
    digest = [sha256(",".join(map(str, k)).encode()).hexdigest() for k in c.tolist()]
    return {(i, k, d, inertia[k], distance.sum(), digest[k]) for i, k, d in zip(ids, own.tolist(), distance.tolist())}


@pytest.mark.parametrize("spread", [3, 40, 5000])
def test_clusters_equal_plain_rounds(spark, spread):
    draw = np.random.default_rng(spread)
    x = draw.normal(0, spread, (500, 6)).astype(int) + draw.integers(-2, 3, (500, 1)) * 60
    x[50:150] = x[50]  # many equal vectors, and equally near centroids
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)] + [(900, None, "", 1), (901, [1, None, 1, 1, 1, 1], "", 1), (902, [1], "", 1), (903, [], "", 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = clustering.cluster(df, 12, 4, 6).collect()
    assert len(got) == 500 and set(map(tuple, got)) == _clusters(list(range(500)), x, 12, 4)


def test_few_or_no_vectors_cluster(spark):
    df = spark.createDataFrame([(1, [5, 5], "", 1), (1, [5, 5], "", 1), (None, [7, 5], "", 1)], SCHEMA)
    got = sorted((r.vec_id or 0, r.distance, r.inertia) for r in clustering.cluster(df, dimension=2).collect())
    assert got == [(0, 4, 4), (1, 0, 4), (1, 0, 4)]  # a row without an id is no first centroid
    assert clustering.cluster(df.where("n = 0"), dimension=2).count() == 0


def _table(path):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{path}/embeddings.parquet").to_pylist()
    kept = [r for r in table if r["embedding"] is not None and all(v is not None and np.isfinite(v) for v in r["embedding"])]
    return [r["vec_id"] for r in kept], np.array([r["embedding"] for r in kept], float)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clustered_table_equals_plain_rounds(spark, data_root, folder):
    ids, x = _table(f"{data_root}/{folder}")
    got = queries.clustered_vectors(spark, f"{data_root}/{folder}")
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert set(map(tuple, got.collect())) == _clusters(ids, np.floor(x * 256).astype(int), 40, 5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitened_table_equals_plain_covariance(spark, data_root, folder):
    ids, x = _table(f"{data_root}/{folder}")
    x = np.floor(x * 1024).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    white = (centred @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    got = queries.whitened_vectors(spark, f"{data_root}/{folder}").collect()
    assert len(got) == 8 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    found = {(r.vec_id, r.component): r for r in got}
    deviation = ((n * x - total) ** 2).sum(axis=1)
    for k in range(8):
        own = np.array([found[i, k + 1].whitened for i in ids])
        assert np.allclose(own, white[:, k], atol=1e-8) or np.allclose(own, -white[:, k], atol=1e-8)
        assert np.isclose(found[ids[0], k + 1].explained, values[-1 - k] / values.sum(), rtol=1e-9)
    assert [found[i, 1].deviation for i in ids] == deviation.tolist()


def test_whitening_of_odd_vectors(spark):
    rows = [(1, [1, 2, 2]), (2, [5, 2, 4]), (2, [5, 2, 4]), (None, [9, 2, 1]), (4, None), (5, [1, None, 3]), (6, [1]), (7, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(2)
    got = whitening.whiten(df).collect()  # the second entry never changes, so there are two components
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r.n for r in got} == {4} and all(r.identity_error < 1e-9 for r in got)
    assert whitening.whiten(df.where("vec_id = 1")).count() == 0  # a single vector has no variance
    assert whitening.whiten(df.where("vec_id = 99")).count() == 0


def test_covariance_is_exact_where_floats_are_not():
    x = [[2**40 + 1, 2**40], [2**40 + 2, 2**40 + 3], [2**40 + 6, 2**40 + 3]]
    squares = [sum(r[0] ** 2 for r in x), sum(r[1] ** 2 for r in x), sum((r[0] + r[1]) ** 2 for r in x)]
    assert np.allclose(whitening.covariance(squares, [sum(c) for c in zip(*x)], 3), np.cov(np.array(x).T - 2**40, bias=True), rtol=1e-15)
