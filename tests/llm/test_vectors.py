"""Whitening and centroid clustering of vectors, against plain numpy versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from mercato.llm import centroids, jobs, whitening

NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    jobs.prepare(spark)
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, pos int, cluster string")


@pytest.fixture(scope="module")
def numbers():
    draw = np.random.Generator(np.random.PCG64(4))
    rows = draw.normal(size=(700, 64)) * np.linspace(0.01, 0.6, 64)
    return np.concatenate([rows, np.repeat(rows[:1], 300, axis=0)]).astype(np.float32)  # a third are equal


@pytest.fixture(scope="module")
def folder(spark, numbers, tmp_path_factory):
    """The vectors, and odd rows that take no part."""
    odd = [None, [], [None] + [0.5] * 63, [NAN] + [0.5] * 63, [INF] * 64]
    found = str(tmp_path_factory.mktemp("vectors"))
    rows = [(i, x, 1, "a") for i, x in enumerate([*numbers.tolist(), *odd])]
    table(spark, rows).repartition(5).write.parquet(f"{found}/embeddings.parquet")
    return found


@pytest.mark.parametrize("matrix", [
    np.eye(7) * 3, np.ones((9, 9)), np.zeros((4, 4)), [[2.0]], np.diag([5.0] * 6 + [1.0] * 6 + [1e-6] * 3)[:, ::-1],
    np.random.Generator(np.random.PCG64(1)).normal(size=(40, 40)),
    np.diag(10.0 ** -np.arange(12.0)) @ np.random.Generator(np.random.PCG64(2)).normal(size=(12, 12)),
    np.linalg.cholesky(np.diag(np.abs(np.arange(21.0) - 10) + 2) + np.eye(21, k=1) + np.eye(21, k=-1)).T])
def test_directions_of_a_matrix(matrix):
    matrix = np.array(matrix)
    values, vectors = whitening.main_directions(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale = max(expected[0], 1)
    assert np.allclose(values, expected, rtol=0, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-11)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-11 * scale)


def test_small_singular_values_keep_their_digits():
    diagonal, upper = 10.0 ** -np.arange(12.0), 10.0 ** -np.arange(0.5, 11)
    exact = np.prod(diagonal ** 2)  # the squared determinant
    assert np.isclose(np.prod(whitening.squared_singular_values(diagonal, upper)), exact, rtol=1e-12)


def test_whitened_vectors_match_an_eigendecomposition(spark, folder, numbers):
    found = jobs.whitened_vectors(spark, folder).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(64 * numbers.astype(float)).astype(np.int64) + 1000000
    n = len(whole)
    apart = n * whole - whole.sum(0)
    values, vectors = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    expected = (apart / n) @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    whitened = found["whitened"].to_numpy().reshape(n, 32)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-9)
    assert (found["deviation"].to_numpy().reshape(n, 32)[:, 0] == (apart ** 2).sum(1)).all()
    assert np.allclose(found["explained"][:32], values[::-1][:32] / values.sum(), rtol=1e-10)
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-10


def test_whitening_without_variance_or_rows(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(1, [1.0, 2.0], 0, "a")]), ("equal", [(i, [1.0, 2.0], 0, "a") for i in range(9)])):
        table(spark, rows).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert jobs.whitened_vectors(spark, f"{tmp_path}/{name}").count() == 0


def plain_clusters(whole: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    for done in range(rounds + 1):
        nearest = np.stack([((whole - c) ** 2).sum(1) for c in start], 1).argmin(1)
        if done < rounds:
            start = np.array([whole[nearest == i].sum(0) // (nearest == i).sum() if (nearest == i).any() else c
                              for i, c in enumerate(start)])
    return nearest, start


def test_clusters_match_plain_rounds(spark, folder, numbers):
    found = jobs.vector_clusters(spark, folder).toPandas().sort_values("vec_id")
    whole = np.floor(256 * numbers.astype(float)).astype(np.int64)
    order = sorted(range(len(whole)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    nearest, final = plain_clusters(whole, whole[order[:40]], 5)
    distance = ((whole - final[nearest]) ** 2).sum(1)
    assert (found["cluster"] == nearest).all() and (found["distance"] == distance).all()
    assert (found["cluster_inertia"] == [distance[nearest == i].sum() for i in nearest]).all()
    assert set(found["inertia"]) == {distance.sum()}
    prints = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    assert (found["centroid_sha256"] == [prints[i] for i in nearest]).all()


def test_ties_go_to_the_first_centroid_and_empty_ones_stay(spark):
    points = [[-2, 0], [2, 0], [0, 0], [0, 0], [40000, 7], [0, 9]]
    start = [[-2, 0], [2, 0], [2, 0], [-90000, -90000], [39000, 7]]
    jobs.prepare(spark)
    rows = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<long>").repartition(3)
    for rounds in range(4):
        found, final = centroids.cluster(rows, start, rounds)
        nearest, expected = plain_clusters(np.array(points), np.array(start), rounds)
        assert [row["cluster"] for row in found.orderBy("vec_id").collect()] == nearest.tolist()
        assert final.tolist() == expected.tolist()


def test_clusters_of_no_vectors(spark, tmp_path):
    table(spark, [(1, None, 0, "a")]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.vector_clusters(spark, str(tmp_path)).count() == 0


def test_heaps_spare_vectors_between_which_and_others_is_room():
    start = np.arange(10)[:, None] * np.array([[1000, 0, 0]])
    whole = np.repeat(start, 50, axis=0) + np.arange(500)[:, None] % [[7, 5, 3]]
    whole[0] = [500, 0, 0]  # between two
    members = centroids.Members(whole, np.zeros(len(whole), np.int32), [[] for _ in start])
    members.assign(np.arange(len(whole)), start, np.zeros(len(start)))
    assert members.expired(np.full(len(start), 100.0)).tolist() == [0]
    assert sum(map(len, members.heaps)) == 499
