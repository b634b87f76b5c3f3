"""The corpus operators applied to a folder of tables, each with its production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vellum.llm import (bloom_lm, clustering, line_dedup, mixing, neighbours, packing, perplexity, personal_data,
                        secret_findings, simhash, syncmers, toxicity)
from vellum.llm.storage import small_side
from vellum.sources.tables import read_table

TOXIC_FROM = 0.3
# Target shares of tokens by domain: the four languages of accepted documents, and poor documents of any language.
DOMAIN_WEIGHTS = {"en": 0.57, "de": 0.14, "fr": 0.14, "es": 0.10, "poor": 0.05}


def documents_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def hashed_fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Fit on the labelled documents outside the held-out fold."""
    labels = (read_table(spark, root, "labels").select("doc_id", "toxic").where(hashed_fold("doc_id", 4) != 2)
              .dropDuplicates(["doc_id"]))
    return toxicity.fit(documents_of(spark, root).select("doc_id", "text").join(small_side(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out from the fit."""
    documents = documents_of(spark, root)
    scored = documents.select("doc_id", (hashed_fold("doc_id", 4) == 2).alias("held_out"),
                              toxicity.toxicity(documents, toxicity_model(spark, root)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that at least ten documents share, as a digest."""
    found = line_dedup.drop_repeated_lines(documents_of(spark, root).select("doc_id", "text"))
    return found.select("doc_id", F.col("_lines").alias("n_lines"), F.col("_dropped").alias("n_dropped"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(documents_of(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def domain_model(spark: SparkSession, root: str) -> mixing.DomainModel:
    """Tell accepted documents of each language, and poor documents, by the labelled ones."""
    labels = read_table(spark, root, "labels").select("doc_id", "quality").dropDuplicates(["doc_id"])
    domain = F.when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, F.col("lang"))
    return mixing.fit_domains(documents_of(spark, root).join(small_side(labels), "doc_id").select("text", domain.alias("domain")),
                              list(DOMAIN_WEIGHTS))


def mixture_of(spark: SparkSession, root: str, documents: DataFrame) -> Column:
    """The mixture of ``documents``; only poor ones may become fewer."""
    return mixing.mixture(documents, domain_model(spark, root), list(DOMAIN_WEIGHTS.values()),
                          [domain == "poor" for domain in DOMAIN_WEIGHTS])


def domain_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that the domains' tokens reach their target shares."""
    documents = documents_of(spark, root).select("doc_id", "source", "text")
    named = F.map_from_arrays(F.array(*map(F.lit, DOMAIN_WEIGHTS)), F.col("m.posteriors")).alias("posteriors")
    return documents.select("doc_id", "source", mixture_of(spark, root, documents).alias("m")).select(
        "doc_id", "source", "m.tokens", named, "m.rate", "m.copies")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack(documents_of(spark, root), tokenizer_file())


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether it is kept."""
    found = perplexity.assess(documents_of(spark, root))
    return found.select("doc_id", *perplexity.MEASURES, "base_failed", "kept", "perplexity")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probabilities of each document under a model of the documents outside the held-out fold."""
    documents = documents_of(spark, root).select("doc_id", "text").withColumn("held_out", hashed_fold("doc_id", 7) == 2)
    return bloom_lm.score(documents, documents.where(~F.col("held_out")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited text of it, and how alike they are.

    The edited text has its second half replaced by the beginning of the next document.
    """
    rows = syncmers.with_next(documents_of(spark, root).select("doc_id", "text"))
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.left("text", chars - half), F.left("next_text", half))
    rows = rows.withColumn("edited", edited).withColumn("edited_anchors", syncmers.anchors(F.col("edited")))
    return rows.select(
        "doc_id", chars.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        syncmers.digest(F.col("anchors")).alias("fingerprint"), syncmers.digest(F.col("edited_anchors")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        syncmers.likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents, with their places."""
    return secret_findings.secrets(documents_of(spark, root).select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the patterns' spans, and all spans."""
    documents = documents_of(spark, root).select("doc_id", "text")
    tagger = personal_data.fit(personal_data.labelled_windows(documents))
    found = documents.select("doc_id", personal_data.personal_data(documents, tagger).alias("f"))
    return found.select("doc_id", *(f"f.n_{kind}" for kind in personal_data.KINDS),
                        F.sha2(F.col("f.base").cast("binary"), 256).alias("base_sha256"), "f.spans")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the embeddings, with the squared distances in each and in all, and a digest of each centroid."""
    found, centroids = clustering.cluster(read_table(spark, root, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    sides = inertia.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    return found.join(F.broadcast(sides), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every embedding whose id is divisible by twenty."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
