"""Plan checks: queries stay in the JVM and read only the leaves they need."""

import pytest

from vellum.plans import analysis, ingest, manifests, metrics, records, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = {
    "manifest_urls": manifests.manifest_urls, "pending_manifests": manifests.pending_manifests,
    "manifest_fetch_state": manifests.manifest_fetch_state, "page_counts": manifests.page_counts,
    "pages_by_work_type": manifests.pages_by_work_type, "flatten_text_compact": records.flatten_text_compact,
    "ancestor_rows": records.ancestor_rows, "collection_descendant_counts": records.collection_descendant_counts,
    "text_stats": metrics.text_stats, "correlation_matrix": metrics.correlation_matrix,
    "summarize_metrics": metrics.summarize_metrics, "top_terms_description": text.top_terms_description,
    "top_ngrams": text.top_ngrams, "term_vectors": text.term_vectors, "extract_entities": analysis.extract_entities,
    "sentiment_scores": analysis.sentiment_scores, "readability_scores": analysis.readability_scores,
    "temporal_references": analysis.temporal_references, "facet_counts": analysis.facet_counts,
    "search_documents": analysis.search_documents, "data_dictionary": analysis.data_dictionary,
    "monthly_revenue": analysis.monthly_revenue, "top_contributors_per_work_type": analysis.top_contributors_per_work_type,
    "snapshot_quarantine": ingest.snapshot_quarantine,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_in_plan(spark, tiny, name):
    plan = _plan(JVM_ONLY[name](spark, tiny))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def _read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]


def test_manifest_scan_reads_only_item_locations(spark, tiny):
    schemas = " ".join(_read_schemas(manifests.manifest_urls(spark, tiny)))
    assert "items" in schemas and "description" not in schemas and "contributors" not in schemas
    assert "identifiers:" not in schemas.split("locations")[0].split("items")[1]


def test_text_scan_prunes_nested_fields(spark, tiny):
    schemas = " ".join(_read_schemas(analysis.top_contributors_per_work_type(spark, tiny)))
    assert "struct<label:string>" in schemas and "identifiers" not in schemas and "items" not in schemas


def test_top_k_per_group_limits_before_the_shuffle(spark, tiny):
    plan = _plan(analysis.top_contributors_per_work_type(spark, tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan
