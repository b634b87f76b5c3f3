"""Toxicity on held-out texts that the test builds, and on odd ones."""

import random

from pyspark.sql import functions as F

from vellum.llm import toxicity


def _texts(n, seed):
    draw = random.Random(seed)
    parts = ["ka", "lo", "mi", "ten", "sur", "ba", "ri", "no", "del", "pa"]
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(draw.randint(20, 200))]
        toxic = i % 5 == 0
        for at in range(0, len(words), 25) if toxic else ():
            words[at] = "grumz" + draw.choice(parts)  # an invented insult with many endings
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts(spark):
    schema = "doc_id long, text string, toxic int"
    model = toxicity.fit(spark.createDataFrame(_texts(400, 1), schema))
    test = spark.createDataFrame(_texts(200, 2), schema)
    found = test.select("toxic", (toxicity.toxicity(test, model) >= 0.3).cast("int").alias("p")).collect()
    assert sum(r["toxic"] == r["p"] for r in found) >= 195


def test_a_small_table_counts_fewer_texts(spark):
    schema = "doc_id long, text string, toxic int"
    labelled = spark.createDataFrame(_texts(400, 1), schema)
    whole = len(toxicity.fit(labelled).contrast.keys)
    model = toxicity.fit(labelled, most_grams=whole - 1)
    assert 0 < len(model.contrast.keys) < whole
    test = spark.createDataFrame(_texts(200, 2), schema)
    found = test.select("toxic", (toxicity.toxicity(test, model) >= 0.3).cast("int").alias("p")).collect()
    assert sum(r["toxic"] == r["p"] for r in found) >= 195


def test_odd_rows_and_no_labels(spark, table, odd_texts):
    documents = table(odd_texts)
    model = toxicity.fit(documents.withColumn("toxic", F.lit(None).cast("int")))
    scores = [r[0] for r in documents.select(toxicity.toxicity(documents, model)).collect()]
    assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores)
    empty = documents.where("false")
    assert empty.select(toxicity.toxicity(empty, model)).count() == 0
