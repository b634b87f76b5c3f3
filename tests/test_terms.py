from pyspark.sql import functions as F

from tests.oracle import assert_same
from vellum.functions import text as T
from vellum.operators import terms
from vellum.plans import text


def test_top_terms_match_reference_sql(spark, small):
    assert_same(text.top_terms_description(spark, small), text.TOP_TERMS_DESCRIPTION_SQL, small)


def test_filtered_and_clean_words_example(spark):
    docs = spark.createDataFrame([("w1", "The ox of 1850 and X-ray plates"), ("w2", "café über")], "id string, text string")
    stop = spark.createDataFrame([("the",), ("of",), ("and",)], "word string")
    got = {r.id: r for r in terms.tokenize(docs, stop).collect()}
    assert got["w1"].filtered_words == ["ox", "1850", "ray", "plates"]
    assert got["w1"].clean_words == ["ray", "plates"]
    # ASCII-only splitting cuts accented words apart.
    assert got["w2"].filtered_words == ["caf", "ber"]


def test_ngrams_skip_short_documents(spark):
    df = spark.createDataFrame([(["ox", "1850", "ray", "plates"],), (["one"],), ([],)], "t array<string>")
    got = [r.g for r in df.select(T.ngrams(F.col("t"), 2).alias("g")).collect()]
    assert got == [["ox 1850", "1850 ray", "ray plates"], [], []]


def test_listed_words_removed_in_place(spark):
    docs = spark.createDataFrame([("a", ["x", "yy", "x", "zz", "yy"]), ("b", ["x"]), ("c", []), ("d", None)],
                                 "id string, t array<string>")
    stop = spark.createDataFrame([("x",), ("x",)], "word string")
    got = {r.id: r.t for r in T.remove_listed(docs, "id", "t", stop).collect()}
    assert got == {"a": ["yy", "zz", "yy"], "b": [], "c": [], "d": []}


def test_short_lists_leave_documents_in_place(spark):
    docs = spark.createDataFrame([("a", ["x", "yy", None, "x", "zz", "yy"]), ("b", ["x"]), ("c", []), ("d", None)],
                                 "id string, t array<string>")
    stop = spark.createDataFrame([("x",), ("zz",), ("x",), (None,)], "word string")
    short, long = T.remove_listed(docs, "id", "t", stop), T.remove_listed(docs, "id", "t", stop, most_inlined=1)
    expected = {"a": ["yy", None, "yy"], "b": [], "c": [], "d": []}
    assert {r.id: r.t for r in short.collect()} == {r.id: r.t for r in long.collect()} == expected
    plan = short._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Exchange" not in plan
    assert T.remove_listed(docs, "id", "t", stop.limit(0)).where("id = 'b'").first().t == ["x"]


def test_words_of_every_script(spark):
    docs = spark.createDataFrame([("w", "Café über cafe\u0301, Москва_2 - 1850")], "id string, text string")
    stop = spark.createDataFrame([("über",)], "word string")
    got = terms.tokenize(docs, stop, unicode=True).first()
    assert got.filtered_words == ["café", "cafe\u0301", "москва_2", "1850"]
    assert got.clean_words == ["café", "cafe\u0301", "москва_2"]


def test_term_vectors_count_vocabulary_terms(spark):
    tokens = spark.createDataFrame([("a", ["ship", "map", "ship", "rare"]), ("b", ["map"]), ("c", [])],
                                   "id string, clean_words array<string>")
    vocab = terms.build_vocabulary(tokens, min_df=1, size=2)
    got = {r.id: (r.size, r.indices, r.counts) for r in terms.term_vectors(tokens, vocab).collect()}
    # "map" and "ship" both occur twice, so byte order ranks them.
    assert got == {"a": (2, [0, 1], [1.0, 2.0]), "b": (2, [0], [1.0]), "c": (2, [], [])}
