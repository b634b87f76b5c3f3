"""Each query with reference SQL gives the same rows as DuckDB on the same tables."""

import os

import pytest

from tests.oracle import assert_same
from vellum.plans import analysis, manifests, metrics, records, text

CASES = {
    "manifest_urls": (manifests.manifest_urls, manifests.MANIFEST_URLS_SQL),
    "pending_manifests": (manifests.pending_manifests, manifests.PENDING_MANIFESTS_SQL),
    "urls_per_item": (manifests.urls_per_item, manifests.URLS_PER_ITEM_SQL),
    "filter_presentation_works": (manifests.filter_presentation_works, manifests.FILTER_PRESENTATION_WORKS_SQL),
    "count_presentation": (manifests.count_presentation, manifests.COUNT_PRESENTATION_SQL),
    "manifest_fetch_state": (manifests.manifest_fetch_state, manifests.MANIFEST_FETCH_STATE_SQL),
    "audit_manifests": (manifests.audit_manifests, manifests.AUDIT_MANIFESTS_SQL),
    "audit_manifest_files": (manifests.audit_manifest_files, manifests.AUDIT_MANIFEST_FILES_SQL),
    "retry_report": (manifests.retry_report, manifests.RETRY_REPORT_SQL),
    "not_found_report": (manifests.not_found_report, manifests.NOT_FOUND_REPORT_SQL),
    "harvest_plan": (manifests.harvest_plan, manifests.HARVEST_PLAN_SQL),
    "broken_links": (records.broken_links, records.BROKEN_LINKS_SQL),
    "distinctive_terms": (text.distinctive_terms, text.DISTINCTIVE_TERMS_SQL),
    "page_counts": (manifests.page_counts, manifests.PAGE_COUNTS_SQL),
    "estimate_total_pages": (manifests.estimate_total_pages, manifests.ESTIMATE_TOTAL_PAGES_SQL),
    "pages_by_work_type": (manifests.pages_by_work_type, manifests.PAGES_BY_WORK_TYPE_SQL),
    "square_images": (records.square_images, records.SQUARE_IMAGES_SQL),
    "filter_text_length": (records.filter_text_length, records.FILTER_TEXT_LENGTH_SQL),
    "sample_works_keyed": (records.sample_works_keyed, records.SAMPLE_WORKS_KEYED_SQL),
    "distinct_values": (records.distinct_values, records.DISTINCT_VALUES_SQL),
    "preview_rows": (records.preview_rows, records.PREVIEW_ROWS_SQL),
    "top_k_longest_descriptions": (records.top_k_longest_descriptions, records.TOP_K_LONGEST_DESCRIPTIONS_SQL),
    "flatten_text": (records.flatten_text, records.FLATTEN_TEXT_SQL),
    "flatten_text_compact": (records.flatten_text_compact, records.FLATTEN_TEXT_COMPACT_SQL),
    "flatten_text_labelled": (records.flatten_text_labelled, records.FLATTEN_TEXT_LABELLED_SQL),
    "contributor_rows": (records.contributor_rows, records.CONTRIBUTOR_ROWS_SQL),
    "note_content_rows": (records.note_content_rows, records.NOTE_CONTENT_ROWS_SQL),
    "subject_concept_rows": (records.subject_concept_rows, records.SUBJECT_CONCEPT_ROWS_SQL),
    "unnest_item_locations": (records.unnest_item_locations, records.UNNEST_ITEM_LOCATIONS_SQL),
    "related_edges": (records.related_edges, records.RELATED_EDGES_SQL),
    "path_prefixes": (records.path_prefixes, records.PATH_PREFIXES_SQL),
    "works_per_reference_prefix": (records.works_per_reference_prefix, records.WORKS_PER_REFERENCE_PREFIX_SQL),
    "table_row_counts": (records.table_row_counts, records.TABLE_ROW_COUNTS_SQL),
    "ancestor_rows": (records.ancestor_rows, records.ANCESTOR_ROWS_SQL),
    "collection_descendant_counts": (records.collection_descendant_counts, records.COLLECTION_DESCENDANT_COUNTS_SQL),
    "top_terms_description": (text.top_terms_description, text.TOP_TERMS_DESCRIPTION_SQL),
}
for _mod in (analysis, metrics, text):
    CASES.update(getattr(_mod, "REFERENCE_CASES", {}))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    query, sql = CASES[name]
    assert_same(query(spark, root), sql, root)
