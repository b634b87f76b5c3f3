"""Mixing on rows that the test builds: totals reach their targets, and odd rows have a result."""

import numpy as np

from vellum.llm import mixing


def _texts():
    rows = [(i, "alpha beta gamma " * (3 + i % 5)) for i in range(120)]
    rows += [(200 + i, "ДОМ КОТ ЛЕС " * (3 + i % 4)) for i in range(40)]
    return rows + [(300 + i, "## %% ## " * (2 + i % 3)) for i in range(30)]


def _domain(i):
    return "latin" if i < 200 else "cyrillic" if i < 300 else "junk"


def test_tokens_reach_their_targets(spark, table):
    rows = _texts()
    labelled = spark.createDataFrame([(t, _domain(i)) for i, t in rows[::2]], "text string, domain string")
    model = mixing.fit_domains(labelled, ["latin", "cyrillic", "junk"])
    documents = table(rows)
    weights = [0.6, 0.35, 0.05]
    mixed = documents.select("doc_id", mixing.mixture(documents, model, weights, [False, False, True]).alias("m")).select("doc_id", "m.*").collect()
    right = [model.domains[int(np.argmax(r["posteriors"]))] == _domain(r["doc_id"]) for r in mixed]
    assert all(right)
    tokens = np.array([r["tokens"] * r["rate"] * np.array(r["posteriors"]) for r in mixed]).sum(axis=0)
    assert np.allclose(tokens / tokens.sum(), weights, atol=0.005)
    assert all(r["rate"] >= 1 and r["copies"] >= 1 for r in mixed if r["doc_id"] < 300)
    assert all(abs(r["copies"] - r["rate"]) < 1 for r in mixed)


def test_odd_rows_and_no_labels(spark, table, odd_texts):
    documents = table(odd_texts)
    model = mixing.fit_domains(spark.createDataFrame([], "text string, domain string"), ["a", "b"])
    mixed = mixing.repeated(documents, mixing.mixture(documents, model, [0.5, 0.5], [False, False])["copies"])
    assert mixed.columns == documents.columns and mixed.count() >= len(odd_texts)
    none = table([])
    assert mixing.repeated(none, mixing.mixture(none, model, [0.5, 0.5], [False, False])["copies"]).count() == 0
