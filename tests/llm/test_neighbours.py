"""Neighbours against brute force: recall, exact scores, ties and copies."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.llm import neighbours, queries

SCHEMA = "vec_id long, embedding array<float>, rank int, score double"


def brute(rows, k, step):
    ids, points = np.array([i for i, _ in rows]), np.array([np.float32(v) for _, v in rows], float)
    out = {}
    for i in np.flatnonzero(ids % step == 0):
        scores = (points * points[i]).sum(axis=1)
        order = np.lexsort((ids, -scores))
        out[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order if j != i][:k]
    return out


def by_query(found):
    out = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def recall(found, truth):
    return np.mean([len({i for i, _ in found[q]} & {i for i, _ in near}) / len(near) for q, near in truth.items()])


@pytest.mark.parametrize("scale", [0.0, 1.0])
def test_recall_and_scores(spark, scale):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    points = centres[rng.integers(0, 30, 6000)] * 0.7 + rng.normal(size=(6000, 24))
    points *= np.exp(scale * 0.3 * rng.normal(size=(6000, 1)))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    df = spark.createDataFrame([(*r, 0, 0.5) for r in rows], SCHEMA).repartition(6)
    found = by_query(neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10, block_rows=500, task_queries=120).collect())
    truth = brute(rows, 10, 20)
    assert found.keys() == truth.keys() and all(len(x) == 10 for x in found.values())
    assert recall(found, truth) >= 0.9
    exact = np.array([p for _, p in rows], np.float32).astype(float)
    assert all(math.isclose(s, exact[q] @ exact[i], abs_tol=1e-9) for q, near in found.items() for i, s in near)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(400)] + [(400 + i, [0.5, i / 100]) for i in range(50)]
    odd = [(900, None), (920, [0.0, 0.0]), (940, [math.nan, 1.0]), (960, [math.inf, 1.0]), (980, [None, 1.0]), (1000, [1.0]), (1020, [])]
    df = spark.createDataFrame([(*r, 0, 0.5) for r in rows + odd + rows[:40]], SCHEMA).repartition(5)
    found = by_query(neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=5, block_rows=10).collect())
    assert found == brute(rows, 5, 20)
    few = by_query(neighbours.nearest(df.where("vec_id in (0, 3, 405)"), F.col("vec_id") % 20 == 0, k=5).collect())
    assert few == {0: [(3, 1.0), (405, 0.5)]}
    assert neighbours.nearest(df.where("vec_id >= 900 and vec_id <> 1000"), F.col("vec_id") % 20 == 0).count() == 0


def test_stopping_ratio():
    draws = (np.random.default_rng(2).normal(size=(100_000, neighbours.DIMENSIONS)) ** 2).sum(axis=1)
    for certainty in (0.5, 0.95):
        assert abs(np.mean(draws <= neighbours.stopping_ratio(certainty)) - certainty) < 0.01


def test_query(spark, small):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    found, truth = by_query(queries.nearest_vectors(spark, small).collect()), brute(rows, 20, 20)
    assert found.keys() == truth.keys() and recall(found, truth) >= 0.9
