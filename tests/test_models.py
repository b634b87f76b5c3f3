"""Laws of the fitted models: shapes, orderings, finiteness and cluster and projection structure."""

import math

import numpy as np
import pyarrow as pa
import pytest
from vellum.plans import models


@pytest.mark.parametrize("query", [models.topics_description, models.topics_title])
def test_topics_laws(spark, small, query):
    rows = query(spark, small).collect()
    assert len(rows) == 100
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    assert sorted(by_topic) == list(range(10))
    for topic in by_topic.values():
        topic.sort(key=lambda r: r.rank)
        weights = [r.weight for r in topic]
        assert [r.rank for r in topic] == list(range(1, 11))
        assert len({r.term for r in topic}) == 10
        assert all(0 < w <= 1 for w in weights) and weights == sorted(weights, reverse=True) and sum(weights) <= 1


def test_embeddings_clusters_and_map(spark, small):
    vectors = {r.id: np.array(r.vector) for r in models.document_embeddings(spark, small).collect()}
    assert vectors and all(len(v) == 100 and np.isfinite(v).all() for v in vectors.values())
    clusters = {r.id: r.cluster for r in models.cluster_documents(spark, small).collect()}
    assert set(clusters) == set(vectors) and set(clusters.values()) <= set(range(5))
    means = {c: np.mean([vectors[i] for i in vectors if clusters[i] == c], axis=0) for c in set(clusters.values())}
    nearest = sum(1 for i, v in vectors.items()
                  if min(means, key=lambda c: float(np.sum((v - means[c]) ** 2))) == clusters[i])
    assert nearest >= 0.99 * len(vectors)
    points = models.project_2d(spark, small).collect()
    x, y = np.array([p.x for p in points]), np.array([p.y for p in points])
    assert len(points) == len(vectors) and x.var() >= y.var() - 1e-9
    assert abs(np.corrcoef(x, y)[0, 1]) < 1e-6 or math.isnan(np.corrcoef(x, y)[0, 1])


def test_new_stop_words_give_new_vectors(spark, tiny, tmp_path):
    for table in ("works", "stop_words"):
        spark.read.parquet(f"{tiny}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    before = {r.id: r.vector for r in models.document_embeddings(spark, str(tmp_path)).collect()}
    common = models.embedding_tokens(spark, str(tmp_path)).selectExpr("explode(clean_words) AS word").groupBy("word").count()
    common.orderBy("count", ascending=False).limit(5).select("word").write.mode("append").parquet(str(tmp_path / "stop_words.parquet"))
    spark.catalog.refreshByPath(str(tmp_path))
    after = {r.id: r.vector for r in models.document_embeddings(spark, str(tmp_path)).collect()}
    assert any(after.get(i) != v for i, v in before.items())
