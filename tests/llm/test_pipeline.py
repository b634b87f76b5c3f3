"""The stages in turn: documents keep their columns, and what a stage decides takes effect."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from vellum.sources.intermediate import saved


def test_stages(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, tiny), "stage")
        assert docs.columns == columns, name
        rows.append(docs.count())
    assert rows[1] <= rows[0] and rows[2] == rows[1] and 0 < rows[3] < rows[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    assert packed.where("piece = 0").count() == rows[4]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
