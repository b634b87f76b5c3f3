"""Reports and side-by-side metrics checked against plain Python or the queries they gather."""

import pytest

from vellum.operators.contributors import approx_distinct_agents
from vellum.operators.textmetrics import JOINED_COLUMNS, joined_metrics
from vellum.plans import metrics, records, text


def test_distinct_agents_per_work_type(spark):
    agents = [[f"a{i % 700}", f"b{i % 90}", None] for i in range(3_000)]
    rows = [(f"w{i}", ("a",), [((a,),) for a in own]) for i, own in enumerate(agents)]
    rows += rows[:50] + [("x1", ("k",), None), ("x2", ("k",), []), ("x3", None, [(("a1",),)])]
    works = spark.createDataFrame(
        rows, "id string, workType struct<id: string>, contributors array<struct<agent: struct<id: string>>>")
    got = {r.work_type_id: (r.works, r.agents) for r in approx_distinct_agents(works).collect()}
    assert set(got) == {"a", "k", None}
    assert got["a"] == (3_000, pytest.approx(790, rel=0.05))
    assert got["k"] == (2, 0) and got[None] == (1, 1)


def test_term_report_gathers_both_lists(spark, small):
    got = {tuple(r) for r in text.catalogue_term_report(spark, small).select("field", "rank", "term", "total_count").collect()}
    want = {(field, r.rank, r.term, r.total_count)
            for field, query in (("title", text.top_terms_title), ("description", text.top_terms_description))
            for r in query(spark, small).collect()}
    assert got == want and len(got) == 100


def test_joined_metrics_of_one_text(spark):
    flat = spark.createDataFrame([("w", "The cat the  end.", None, " ", "")],
                                 "id string, title string, description string, physicalDescription string, note_contents string")
    row = joined_metrics(flat).first()
    assert (row.title_length, row.title_word_count, row.title_avg_word_length, row.title_lexical_diversity) == (17, 4, 3.25, 0.75)
    assert [row[f"description_{m}"] for m in ("length", "word_count", "avg_word_length", "lexical_diversity")] == [None] * 4
    assert [row[f"physical_desc_{m}"] for m in ("length", "word_count", "avg_word_length", "lexical_diversity")] == [1, 0, None, None]
    assert [row[f"notes_{m}"] for m in ("length", "word_count", "avg_word_length", "lexical_diversity")] == [0, 0, None, None]


def test_joined_metrics_are_those_of_the_separate_queries(spark, small):
    stats = {r.id: r.asDict() for r in metrics.text_stats(spark, small).collect()}
    complexity = {r.id: r.asDict() for r in metrics.text_complexity(spark, small).collect()}
    rows = metrics.join_metrics(spark, small).collect()
    assert len(rows) == len(stats) == len(complexity)
    for row in rows:
        both = stats[row.id] | complexity[row.id]
        assert [row[c] for c in JOINED_COLUMNS] == [both[c] for c in JOINED_COLUMNS], row.id


def test_sql_over_the_registered_tables(spark, small):
    counted = records.sql_query(spark, small, "SELECT count(DISTINCT id) AS n FROM works").first().n
    assert counted == records.works(spark, small).select("id").distinct().count()
    assert records.sql_query(spark, small, "SELECT id FROM images", limit=3).count() == 3
