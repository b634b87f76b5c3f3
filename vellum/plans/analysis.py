"""Text analysis queries: dates, entities, sentiment, readability, search, facets, profiles and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.operators import (concepts, contributors as C, entities as E, orders as O, profile as P, ranking,
                              readability as R, search as Q, sentiment as SE, stats as S, temporal as TP)
from vellum.operators.filters import filter_range
from vellum.plans.records import flattened, works
from vellum.sources.tables import read_table


def temporal_references(spark: SparkSession, root: str) -> DataFrame:
    return TP.temporal_references(flattened(spark, root))


def top_temporal_references(spark: SparkSession, root: str) -> DataFrame:
    return TP.top_temporal_references(temporal_references(spark, root))


def year_distribution(spark: SparkSession, root: str) -> DataFrame:
    return TP.year_distribution(temporal_references(spark, root))


def production_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    return TP.production_date_ranges(works(spark, root))


def concept_pages(spark: SparkSession, root: str) -> DataFrame:
    return concepts.concept_pages(works(spark, root))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten most relevant works for each phrase of the gazetteer."""
    documents = Q.search_documents(works(spark, root)).select("id", F.array_join("text", "\n").alias("text"))
    return ranking.ranked_search(documents, read_table(spark, root, "gazetteer"))


def extract_entities(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_entities(E.entity_texts(works(spark, root)), read_table(spark, root, "gazetteer"))


def entity_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.entity_type_counts(extract_entities(spark, root))


def top_entities(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return E.top_entities(extract_entities(spark, root), k)


def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    return SE.sentiment_scores(works(spark, root), read_table(spark, root, "lexicon"),
                               read_table(spark, root, "modifiers"))


def readability_scores(spark: SparkSession, root: str) -> DataFrame:
    return R.readability_scores(works(spark, root), read_table(spark, root, "easy_words"))


def readability_summary(spark: SparkSession, root: str) -> DataFrame:
    scored = filter_range(readability_scores(spark, root), "flesch_kincaid_grade", 0, 30)
    names = spark.createDataFrame([(s,) for s in R.SCORES], "field string")
    summary = names.join(S.medians(S.melt(scored, ["id"], R.SCORES)), "field", "left")
    return summary.select(F.col("field").alias("score"), F.coalesce("count", F.lit(0)).alias("count"),
                          "mean", "median", "min", "max")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    return Q.search_documents(works(spark, root))


def facet_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.facet_counts(works(spark, root))


def facet_counts_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Facet counts within the French works."""
    return Q.facet_counts_filtered(works(spark, root), ["fre"])


def filter_by_facets(spark: SparkSession, root: str) -> DataFrame:
    return Q.filter_by_facets(works(spark, root), availabilities=["online"], languages=["fre", "ger"],
                              work_types=["a", "h", "k"], years=(1800, 1899))


def match_keywords(spark: SparkSession, root: str, terms=("cholera", "hospital")) -> DataFrame:
    return Q.match_keywords(works(spark, root), list(terms))


def lookup_identifiers(spark: SparkSession, root: str) -> DataFrame:
    images = read_table(spark, root, "images").select("source_identifier")
    return Q.lookup_identifiers(images, works(spark, root))


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return P.data_dictionary(works(spark, root))


def array_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.array_profile(works(spark, root))


def discover_enums(spark: SparkSession, root: str, max_distinct: int = 20) -> DataFrame:
    return P.discover_enums(works(spark, root), max_distinct)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return O.monthly_revenue(read_table(spark, root, "customer_orders"))


def above_average_months(spark: SparkSession, root: str) -> DataFrame:
    return O.above_average_months(read_table(spark, root, "customer_orders"))


def top_contributors_per_work_type(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return C.top_contributors_per_work_type(works(spark, root), k)


def approx_distinct_agents_per_work_type(spark: SparkSession, root: str) -> DataFrame:
    return C.approx_distinct_agents(works(spark, root))


# Reference SQL (DuckDB) for these queries, over views named as the catalogue tables.

_ORDER_LINES_CTE = """
o AS (SELECT DISTINCT ON (order_id) * FROM customer_orders),
i AS (SELECT customer.id AS cust_id, date_trunc('month', order_date) AS month, unnest(items) AS it
      FROM o WHERE customer.id IS NOT NULL AND order_date IS NOT NULL),
m AS (SELECT cust_id, month, sum(it.price::DECIMAL(18, 2) * it.quantity) AS total FROM i
      WHERE it.price IS NOT NULL AND it.quantity IS NOT NULL GROUP BY ALL)
"""

MONTHLY_REVENUE_SQL = f"WITH {_ORDER_LINES_CTE} SELECT cust_id, month, total::DOUBLE AS total_rev FROM m"

ABOVE_AVERAGE_MONTHS_SQL = f"""WITH {_ORDER_LINES_CTE},
a AS (SELECT *, sum(total) OVER (PARTITION BY cust_id) AS s, count(*) OVER (PARTITION BY cust_id) AS n FROM m)
SELECT cust_id, month, total::DOUBLE AS total_rev FROM a WHERE total * n > s"""

TOP_CONTRIBUTORS_PER_WORK_TYPE_SQL = """
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
x AS (SELECT workType.label AS work_type, unnest(contributors) AS con FROM w WHERE workType.label IS NOT NULL),
n AS (SELECT work_type, con.agent.label AS agent_label, count(*) AS mentions FROM x
      WHERE con.agent.label IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY work_type ORDER BY mentions DESC, agent_label) AS rank FROM n)
SELECT work_type, rank::INTEGER AS rank, agent_label, mentions FROM r WHERE rank <= 5"""

FILTER_BY_FACETS_SQL = """
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
y AS (SELECT id, list_transform(list_filter(flatten(list_transform(coalesce(production, []),
         lambda p: list_transform(coalesce(p.dates, []), lambda d: regexp_extract(d.label, '[0-9]{4}')))),
         lambda s: s IS NOT NULL AND s <> ''), lambda s: s::INTEGER) AS years FROM w)
SELECT w.id, w.title FROM w JOIN y USING (id)
WHERE len(list_filter(list_transform(coalesce(availabilities, []), lambda a: a.id), lambda v: v IN ('online'))) > 0
  AND len(list_filter(list_transform(coalesce(languages, []), lambda a: a.id), lambda v: v IN ('fre', 'ger'))) > 0
  AND workType.id IN ('a', 'h', 'k')
  AND len(list_filter(years, lambda v: v BETWEEN 1800 AND 1899)) > 0"""

REFERENCE_CASES = {
    "monthly_revenue": (monthly_revenue, MONTHLY_REVENUE_SQL),
    "above_average_months": (above_average_months, ABOVE_AVERAGE_MONTHS_SQL),
    "top_contributors_per_work_type": (top_contributors_per_work_type, TOP_CONTRIBUTORS_PER_WORK_TYPE_SQL),
    "filter_by_facets": (filter_by_facets, FILTER_BY_FACETS_SQL),
}

_WS_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


_YEARS_TEXT = ("list_transform(list_filter(flatten(list_transform(coalesce(production, []), lambda p: "
               "coalesce(list_transform(p.dates, lambda d: regexp_extract(d.label, '[0-9]{4}')), []))), "
               "lambda s: s IS NOT NULL AND s <> ''), lambda s: s::INTEGER::VARCHAR)")

FACET_COUNTS_SQL = f"""
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
f AS (
  SELECT id, 'availabilities' AS facet, unnest(list_transform(coalesce(availabilities, []),
         lambda a: {{'id': a.id, 'label': a.label}})) AS v FROM w
  UNION ALL SELECT id, 'contributors', unnest(list_transform(coalesce(contributors, []),
         lambda c: {{'id': c.agent.id, 'label': c.agent.label}})) FROM w
  UNION ALL SELECT id, 'genres', unnest(list_transform(coalesce(genres, []), lambda g: {{'id': g.label, 'label': g.label}})) FROM w
  UNION ALL SELECT id, 'licenses', unnest(flatten(list_transform(coalesce(items, []), lambda i: coalesce(
         list_transform(i.locations, lambda l: {{'id': l.license.id, 'label': l.license.label}}), [])))) FROM w
  UNION ALL SELECT id, 'languages', unnest(list_transform(coalesce(languages, []),
         lambda a: {{'id': a.id, 'label': a.label}})) FROM w
  UNION ALL SELECT id, 'production_years', unnest(list_transform({_YEARS_TEXT}, lambda y: {{'id': y, 'label': y}})) FROM w
  UNION ALL SELECT id, 'subjects', unnest(list_transform(coalesce(subjects, []), lambda s: {{'id': s.id, 'label': s.label}})) FROM w
  UNION ALL SELECT id, 'work_types', {{'id': workType.id, 'label': workType.label}} FROM w)
SELECT facet, v.id AS id, v.label AS label, count(DISTINCT id) AS works FROM f WHERE v.id IS NOT NULL
GROUP BY facet, v.id, v.label"""

_TEXT_VALUES = ("list_concat([title], coalesce(alternativeTitles, []), [description], [physicalDescription], [edition], "
                "[lettering], flatten(list_transform(coalesce(notes, []), lambda n: coalesce(n.contents, []))), "
                "list_transform(coalesce(partOf, []), lambda p: p.title), "
                "list_transform(coalesce(production, []), lambda p: p.label), "
                "list_transform(coalesce(languages, []), lambda p: p.label), "
                "list_transform(coalesce(contributors, []), lambda c: c.agent.label), "
                "flatten(list_transform(coalesce(genres, []), lambda g: coalesce(list_transform(g.concepts, lambda c: c.label), []))), "
                "flatten(list_transform(coalesce(subjects, []), lambda g: coalesce(list_transform(g.concepts, lambda c: c.label), []))))")

MATCH_KEYWORDS_SQL = f"""
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
t AS (SELECT id, list_filter(flatten(list_transform(list_filter({_TEXT_VALUES}, lambda v: v IS NOT NULL),
          lambda v: regexp_split_to_array(lower(v), '[^a-zA-Z0-9]+'))), lambda x: x <> '') AS toks FROM w)
SELECT id, len(list_filter(toks, lambda x: x IN ('cholera', 'hospital')))::BIGINT AS hits FROM t
WHERE list_contains(toks, 'cholera') AND list_contains(toks, 'hospital')"""

LOOKUP_IDENTIFIERS_SQL = f"""
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
k AS (SELECT id, 'work' AS matched_on, unnest(list_transform(coalesce(identifiers, []), lambda i: i.value)) AS v FROM w
      UNION ALL SELECT id, 'item', unnest(flatten(list_transform(coalesce(items, []),
            lambda i: coalesce(list_transform(i.identifiers, lambda x: x.value), [])))) FROM w
      UNION ALL SELECT id, 'image', unnest(list_transform(coalesce(images, []), lambda i: i.id)) FROM w),
kk AS (SELECT DISTINCT id, matched_on,
              lower(regexp_replace(v, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')) AS key FROM k WHERE v IS NOT NULL),
l AS (SELECT DISTINCT source_identifier AS lookup_value,
             lower(regexp_replace(source_identifier, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')) AS key
      FROM images WHERE source_identifier IS NOT NULL)
SELECT DISTINCT l.lookup_value, kk.id AS work_id, kk.matched_on FROM l JOIN kk USING (key)"""

REFERENCE_CASES.update({
    "facet_counts": (facet_counts, FACET_COUNTS_SQL),
    "match_keywords": (match_keywords, MATCH_KEYWORDS_SQL),
    "lookup_identifiers": (lookup_identifiers, LOOKUP_IDENTIFIERS_SQL),
})


def _sorted_set(values: str) -> str:
    return f"list_sort(list_distinct(list_filter({values}, lambda x: x IS NOT NULL)))"


SEARCH_DOCUMENTS_SQL = f"""
WITH w AS (SELECT DISTINCT ON (id) * FROM works)
SELECT id, workType.id AS work_type_id,
  {_sorted_set("list_transform(coalesce(availabilities, []), lambda a: a.id)")} AS availability_ids,
  {_sorted_set("list_transform(coalesce(languages, []), lambda a: a.id)")} AS language_ids,
  {_sorted_set("list_transform(coalesce(genres, []), lambda a: a.label)")} AS genre_labels,
  {_sorted_set("list_transform(coalesce(subjects, []), lambda a: a.label)")} AS subject_labels,
  {_sorted_set("list_transform(coalesce(contributors, []), lambda a: a.agent.label)")} AS agent_labels,
  {_sorted_set("flatten(list_transform(coalesce(items, []), lambda i: coalesce(list_transform(i.locations, lambda l: l.license.id), [])))")}
    AS license_ids,
  {_sorted_set("list_concat(list_transform(coalesce(identifiers, []), lambda i: i.value), flatten(list_transform(coalesce(items, []), lambda i: coalesce(list_transform(i.identifiers, lambda x: x.value), []))), list_transform(coalesce(images, []), lambda i: i.id))")}
    AS identifiers,
  list_sort(list_distinct(list_transform({_YEARS_TEXT}, lambda y: y::INTEGER))) AS production_years,
  list_filter({_TEXT_VALUES}, lambda v: v IS NOT NULL AND regexp_matches(v, '[^\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]'))
    AS text
FROM w"""

REFERENCE_CASES["search_documents"] = (search_documents, SEARCH_DOCUMENTS_SQL)
