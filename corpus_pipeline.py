"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and reads nothing
else of the corpus but the ``labels`` table; its result is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.llm import line_dedup, mixing, packing, queries, simhash, toxicity
from vellum.sources.intermediate import saved
from vellum.sources.tables import read_table


def keep_ordinary(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    return docs.where(toxicity.toxicity(docs, queries.toxicity_model(spark, sf_dir)) < queries.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that ten or more documents share only where they first occur."""
    cleaned = line_dedup.drop_repeated_lines(docs, keep_first=True)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the domains' tokens reach their target shares."""
    return mixing.repeated(docs, queries.mixture_of(spark, sf_dir, docs)["copies"]).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", keep_ordinary),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("domain mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
