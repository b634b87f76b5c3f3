"""K-means against a plain version, and the bound that lets vectors stay where they are."""

import hashlib
import math

import numpy as np
import pytest

from vellum.llm import clustering, queries

SCHEMA = "vec_id long, embedding array<float>, cluster int, distance string"


def plain(rows, k, rounds, size):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [list(v) for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_same_as_plain_version(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 5))
    rows = [(i, (centres[i % 9] + rng.normal(size=5) * spread).tolist()) for i in range(700)]
    rows += [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0, None, 0.0, 0.0, 0.0]), (904, [math.nan] + [0.0] * 4),
             (905, [math.inf] + [0.0] * 4), (906, [0.0] * 5), (907, [300.0, -20000.5, 0.0, 0.0, 0.0])] + [(908, [0.5] * 5)] * 60
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).repartition(4)
    found, centroids = clustering.cluster(df, k=12, rounds=5, size=5)
    expected, expected_centroids = plain(rows, 12, 5, 5)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids.tolist() == expected_centroids


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], 0, "x")], SCHEMA)
    found, centroids = clustering.cluster(one, k=3, size=2)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] and centroids.tolist() == [[128, 64]]
    found, centroids = clustering.cluster(one.where("false"), k=3, size=2)
    assert found.count() == 0 and len(centroids) == 0


def test_loosening_bounds_every_point_of_the_sphere_and_is_less_than_the_move():
    rng = np.random.default_rng(5)
    tighter = 0
    for _ in range(200):
        old = rng.normal(size=(4, 6)) * 100
        new = old + rng.normal(size=(4, 6)) * 20
        radius = rng.uniform(0, 80, 4)
        bound = clustering.loosening(old, new, radius)
        points = rng.normal(size=(50, 6))
        points = old[0] + points / np.linalg.norm(points, axis=1)[:, None] * radius[0]
        nearer = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1) for j in (1, 2, 3)]
        assert np.max(nearer) <= bound[0]
        tighter += bound[0] < np.linalg.norm(new - old, axis=1)[1:].max() * 0.95
    assert tighter > 100


def test_query(spark, tiny):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()]
    expected, centroids = plain(rows, 40, 5, 64)
    of_cluster = {}
    for _, c, d in expected:
        of_cluster[c] = of_cluster.get(c, 0) + d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    found = queries.vector_clusters(spark, tiny).collect()
    assert sorted(map(tuple, found)) == [(i, c, d, of_cluster[c], sum(of_cluster.values()), digests[c]) for i, c, d in expected]
