from pyspark.sql import functions as F

from vellum.operators import filters as FI


def _works(spark):
    return spark.createDataFrame(
        [("w1", [("i1", [("https://x.org/presentation/1",), (None,)]), None], "a long enough description"),
         ("w2", [("i2", None)], "short"), ("w3", None, None),
         ("w4", [("i4", [("https://x.org/other/1",)])], "another long enough text")],
        "id string, items array<struct<id:string, locations:array<struct<url:string>>>>, description string")


def test_filter_nested_matches_any_element(spark):
    got = FI.filter_nested(_works(spark), "items[].locations[].url", lambda u: u.like("%/presentation/%"))
    assert [r.id for r in got.collect()] == ["w1"]


def test_text_length_range_and_counts(spark):
    works = _works(spark)
    assert sorted(r.id for r in FI.filter_text_length(works, {"description": 10}).collect()) == ["w1", "w4"]
    nums = spark.createDataFrame([(0.0,), (15.0,), (30.0,), (31.0,), (None,)], "g double")
    assert FI.filter_range(nums, "g", 0, 30).count() == 3 and FI.filter_range(nums, "g", 0, 30, False).count() == 1
    row = FI.count_rows(works.select("id", F.explode_outer("items.id").alias("item")), "item").first()
    assert (row.rows, row.distinct) == (5, 3)
    assert sorted(r.value for r in FI.distinct_values(works, "items.id").collect()) == ["i1", "i2", "i4"]
    assert sum(r.rows for r in FI.partition_counts(works.repartition(3)).collect()) == 4


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    a = {r.k for r in FI.sample_rows(df.repartition(7), 0.05, key="k").collect()}
    b = {r.k for r in FI.sample_rows(df.repartition(2), 0.05, key="k").collect()}
    assert a == b and 150 < len(a) < 350


def test_parse_manifests(spark):
    df = spark.createDataFrame([("a", '{"sequences":[{"canvases":[1,2,3]}]}'), ("b", "{")], "id string, body string")
    got = {r.id: r.manifest for r in FI.parse_manifests(df).collect()}
    assert len(got["a"].sequences[0].canvases) == 3 and (got["b"] is None or got["b"].sequences is None)
