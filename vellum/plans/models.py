"""Model queries: topics of titles and descriptions, document embeddings, clusters and a 2-D map."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.operators import models as MD, terms
from vellum.operators.harvest import exists
from vellum.plans.text import VOCAB_MIN_DF, VOCAB_SIZE, field_tokens
from vellum.session import work_location
from vellum.sources.csv_export import version

SEED = 42
VECTOR_SIZE = 100


def _topics(spark: SparkSession, root: str, field: str) -> DataFrame:
    tokens = field_tokens(spark, root, field).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = terms.build_vocabulary(tokens, VOCAB_MIN_DF, VOCAB_SIZE).persist(StorageLevel.MEMORY_AND_DISK)
    model = MD.fit_topics(MD.count_vectors(tokens, vocab), k=10, max_iter=10, seed=SEED)
    rows = MD.topic_terms(model, vocab, 10)
    out = spark.createDataFrame(rows.collect(), rows.schema)
    tokens.unpersist()
    vocab.unpersist()
    return out


def topics_description(spark: SparkSession, root: str) -> DataFrame:
    return _topics(spark, root, "description")


def topics_title(spark: SparkSession, root: str) -> DataFrame:
    return _topics(spark, root, "title")


def embedding_tokens(spark: SparkSession, root: str) -> DataFrame:
    tokens = field_tokens(spark, root, "description")
    return tokens.where(F.size("clean_words") > 0).select("id", "clean_words")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Document vectors, trained once for each version of the catalogue and the stop words.

    They are kept in the shared folder under all that they depend on, so vectors, clusters and map
    agree, and no query overwrites what another still reads.
    """
    inputs = [version(spark, f"{root.rstrip('/')}/{table}.parquet") for table in ("works", "stop_words")]
    folder = work_location(spark, "document_embeddings", root, *inputs, f"word pairs size={VECTOR_SIZE} seed={SEED}")
    if not exists(spark, f"{folder}/_SUCCESS"):
        tokens = embedding_tokens(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
        words = MD.fit_word_vectors(tokens, size=VECTOR_SIZE, min_count=2, seed=SEED)
        MD.document_vectors(tokens, words).write.mode("overwrite").parquet(folder)
        tokens.unpersist()
    return spark.read.parquet(folder)


def document_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return embeddings(spark, root)


def cluster_documents(spark: SparkSession, root: str) -> DataFrame:
    return MD.cluster_vectors(embeddings(spark, root), k=5, seed=SEED, max_iter=20)


def project_2d(spark: SparkSession, root: str) -> DataFrame:
    vectors = embeddings(spark, root)
    clusters = MD.cluster_vectors(vectors, k=5, seed=SEED, max_iter=20)
    return MD.project_2d(vectors).join(clusters, "id").select("id", "x", "y", "cluster")
