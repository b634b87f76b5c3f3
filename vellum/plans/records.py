"""Record-level queries: selections, samples, flattening, relational rows and reference prefixes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.operators import filters as FI, flatten as FL, histories, links, nested as N
from vellum.operators.common import ranked
from vellum.session import table_name, work_location
from vellum.sources import csv_export
from vellum.sources.tables import CATALOGUE_TABLES, read_table, register_catalogue, save_table, sql_query as run_sql
from vellum.sources.tables import table_row_counts as count_tables


def works(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "works")


def square_images(spark: SparkSession, root: str, ratio: float = 1.0) -> DataFrame:
    return read_table(spark, root, "images").where(F.col("aspectRatio") == F.lit(ratio))


def filter_text_length(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    w = works(spark, root).select("id", "description")
    return FI.filter_text_length(w, {"description": n}).dropDuplicates(["id"])


def keyed_sample(df, fraction: float, key: str = "id"):
    """Rows whose key hashes below ``fraction``: the first 8 hex digits of MD5, read as an unsigned
    integer and divided by 2^32.  The choice depends only on the key, never on partitioning or run."""
    return FI.sample_rows(df, fraction, key=key)


def sample_works_keyed(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    return keyed_sample(works(spark, root).select("id", "title", "type"), fraction).dropDuplicates(["id"])


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    w = works(spark, root)
    return reduce(DataFrame.unionByName, [FI.distinct_values(w, p) for p in ("type", "availabilities.id", "genres.label")])


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    w = works(spark, root).select("id", "title", "type").dropDuplicates(["id"])
    return w.orderBy("id").limit(n)


def top_k_longest_descriptions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    w = (works(spark, root).where(F.col("description").isNotNull())
         .select("id", "title", F.length("description").cast("int").alias("description_length"))
         .dropDuplicates(["id"]))
    top = ranked(w, [F.desc("description_length"), F.asc("id")], k)
    return top.select(F.col("rank").cast("int"), "id", "title", "description_length")


def flattened(spark: SparkSession, root: str) -> DataFrame:
    return FL.flatten_text(works(spark, root))


def flatten_text(spark: SparkSession, root: str) -> DataFrame:
    """Flatten every work, store the result as a catalog table (overwriting) and return the table."""
    name = table_name("works_text_flattened", root)
    save_table(flattened(spark, root), name, mode="overwrite")
    return spark.table(name)


def flatten_text_compact(spark: SparkSession, root: str) -> DataFrame:
    return FL.flatten_text_compact(works(spark, root))


def flatten_text_labelled(spark: SparkSession, root: str) -> DataFrame:
    return FL.flatten_text_labelled(works(spark, root))


def unnest_item_locations(spark: SparkSession, root: str) -> DataFrame:
    return N.item_locations(works(spark, root))


def contributor_rows(spark: SparkSession, root: str) -> DataFrame:
    return N.contributor_rows(works(spark, root))


def note_content_rows(spark: SparkSession, root: str) -> DataFrame:
    return N.note_content_rows(works(spark, root))


def subject_concept_rows(spark: SparkSession, root: str) -> DataFrame:
    return N.subject_concept_rows(works(spark, root))


def ancestor_rows(spark: SparkSession, root: str) -> DataFrame:
    return N.ancestor_rows(works(spark, root))


def ancestor_title_paths(spark: SparkSession, root: str) -> DataFrame:
    return N.ancestor_title_paths(N.ancestor_rows(works(spark, root)), works(spark, root))


def related_edges(spark: SparkSession, root: str) -> DataFrame:
    return N.related_edges(works(spark, root))


def collection_descendant_counts(spark: SparkSession, root: str) -> DataFrame:
    return N.collection_descendant_counts(N.ancestor_rows(works(spark, root)))


def title_histories(spark: SparkSession, root: str) -> DataFrame:
    return histories.title_histories(works(spark, root))


def path_prefixes(spark: SparkSession, root: str) -> DataFrame:
    return N.path_prefixes(works(spark, root))


def works_per_reference_prefix(spark: SparkSession, root: str) -> DataFrame:
    return N.works_per_prefix(N.path_prefixes(works(spark, root)))


def normalize_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write every table of the entity model as Parquet and return ``(table_name, path, rows, columns)``."""
    base = work_location(spark, "normalize_tables", root)
    tables = N.normalize_tables(works(spark, root))
    csv_export.run_concurrently([lambda n=name, d=df: d.write.mode("overwrite").parquet(f"{base}/{n}")
                                 for name, df in tables.items()])
    summary = [spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(f"{base}/{name}").alias("path"), "rows",
        F.lit(",".join(df.columns)).alias("columns")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, summary)


def export_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the entity model as CSV folders with headers, resuming past finished tables."""
    base = work_location(spark, "export_tables_csv", root, csv_export.version(spark, f"{root.rstrip('/')}/works.parquet"))
    results = csv_export.export_tables_csv(spark, N.normalize_tables(works(spark, root)), base)
    return spark.createDataFrame(results, "table_name string, path string, skipped boolean")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return count_tables({name: read_table(spark, root, name) for name in CATALOGUE_TABLES})


# An example of ad-hoc SQL over the registered catalogue views: works, images and harvested
# manifests per record type.
EXAMPLE_SQL = """
SELECT w.type,
       count(DISTINCT w.id) AS works,
       count(DISTINCT i.id) AS images,
       count(DISTINCT f.work_id) AS works_with_manifest_log
FROM works w
LEFT JOIN images i ON i.source_work_id = w.id
LEFT JOIN (SELECT DISTINCT work_id FROM fetch_log) f ON f.work_id = w.id
GROUP BY w.type
"""


def sql_query(spark: SparkSession, root: str, text: str = EXAMPLE_SQL, limit: int | None = None) -> DataFrame:
    register_catalogue(spark, root, ["works", "images", "fetch_log", "manifest_files"])
    return run_sql(spark, text, limit)


# Reference SQL (DuckDB) for these queries, over views named as the catalogue tables.

SQUARE_IMAGES_SQL = "SELECT * FROM images WHERE aspectRatio = 1.0"

FILTER_TEXT_LENGTH_SQL = "SELECT DISTINCT id, description FROM works WHERE length(description) > 100"

SAMPLE_WORKS_KEYED_SQL = """
SELECT DISTINCT id, title, type FROM works
WHERE ('0x' || substr(md5(id), 1, 8))::UBIGINT / 4294967296.0 < 0.01"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'type' AS path, type AS value FROM works WHERE type IS NOT NULL
UNION SELECT DISTINCT 'availabilities.id', a.id FROM (SELECT unnest(availabilities) AS a FROM works) WHERE a.id IS NOT NULL
UNION SELECT DISTINCT 'genres.label', g.label FROM (SELECT unnest(genres) AS g FROM works) WHERE g.label IS NOT NULL"""

PREVIEW_ROWS_SQL = "SELECT DISTINCT id, title, type FROM works ORDER BY id LIMIT 10"

TOP_K_LONGEST_DESCRIPTIONS_SQL = """
WITH w AS (SELECT DISTINCT id, title, length(description)::INTEGER AS description_length
           FROM works WHERE description IS NOT NULL)
SELECT row_number() OVER (ORDER BY description_length DESC, id)::INTEGER AS rank, id, title, description_length
FROM w ORDER BY rank LIMIT 20"""

FLATTEN_TEXT_SQL = """
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
j AS (SELECT *,
  list_transform(contributors, lambda c: c.agent.label || ' (' || coalesce(c.roles[1].label, 'contributor') || ')') AS cn,
  list_transform(notes, lambda n: array_to_string(list_filter(n.contents, lambda x: x IS NOT NULL), ' ')) AS nc
  FROM w)
SELECT id, title, description, physicalDescription, lettering, referenceNumber, edition,
  coalesce(array_to_string(list_filter(cn, lambda x: x IS NOT NULL), '; '), '') AS contributor_names,
  coalesce(array_to_string(list_filter(alternativeTitles, lambda x: x IS NOT NULL), '; '), '') AS alternative_titles,
  coalesce(array_to_string(list_filter(list_transform(subjects, lambda s: s.label), lambda x: x IS NOT NULL), '; '), '') AS subject_labels,
  coalesce(array_to_string(list_filter(list_transform(genres, lambda s: s.label), lambda x: x IS NOT NULL), '; '), '') AS genre_labels,
  coalesce(array_to_string(list_filter(list_transform(languages, lambda s: s.label), lambda x: x IS NOT NULL), '; '), '') AS language_labels,
  coalesce(array_to_string(list_filter(list_transform(production, lambda s: s.label), lambda x: x IS NOT NULL), '; '), '') AS production_info,
  coalesce(array_to_string(list_filter(nc, lambda x: x IS NOT NULL), '; '), '') AS note_contents,
  coalesce(workType.label, '') AS work_type,
  coalesce(array_to_string(list_filter(list_transform(availabilities, lambda s: s.label), lambda x: x IS NOT NULL), '; '), '') AS availability_labels
FROM j"""

CONTRIBUTOR_ROWS_SQL = """
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
e AS (SELECT id, unnest(range(len(contributors))) AS pos, unnest(contributors) AS c FROM w)
SELECT id, pos::INTEGER AS pos, c.agent.id AS agent_id, c.agent.label AS agent_label, c.agent.type AS agent_type,
       c.primary AS "primary", coalesce(len(c.roles), 0)::INTEGER AS role_count, c.roles[1].label AS first_role
FROM e WHERE c IS NOT NULL"""

NOTE_CONTENT_ROWS_SQL = """
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
n AS (SELECT id, unnest(range(len(notes))) AS note_pos, unnest(notes) AS n FROM w),
c AS (SELECT id, note_pos, n.noteType.id AS note_type_id, n.noteType.label AS note_type_label,
             unnest(range(len(n.contents))) AS content_pos, unnest(n.contents) AS content FROM n WHERE n IS NOT NULL)
SELECT id, note_pos::INTEGER AS note_pos, content_pos::INTEGER AS content_pos, note_type_id, note_type_label, content FROM c"""

SUBJECT_CONCEPT_ROWS_SQL = """
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
sx AS (SELECT id, unnest(range(len(subjects))) AS subject_pos, unnest(subjects) AS sub FROM w),
c AS (SELECT id, subject_pos, sub.id AS subject_id, sub.label AS subject_label,
             unnest(range(len(sub.concepts))) AS concept_pos, unnest(sub.concepts) AS con FROM sx WHERE sub IS NOT NULL)
SELECT id, subject_pos::INTEGER AS subject_pos, concept_pos::INTEGER AS concept_pos, subject_id, subject_label,
       con.id AS concept_id, con.label AS concept_label, con.type AS concept_type,
       coalesce(len(con.identifiers), 0)::INTEGER AS identifier_count
FROM c WHERE con IS NOT NULL"""

UNNEST_ITEM_LOCATIONS_SQL = """
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
i AS (SELECT id, unnest(range(len(items))) AS item_pos, unnest(items) AS it FROM w),
l AS (SELECT id, item_pos, it.id AS item_id, unnest(range(len(it.locations))) AS location_pos,
             unnest(it.locations) AS loc FROM i WHERE it IS NOT NULL)
SELECT id, item_pos::INTEGER AS item_pos, location_pos::INTEGER AS location_pos, item_id, loc.url AS url,
       loc.shelfmark AS shelfmark, loc.locationType.id AS location_type_id, loc.license.id AS license_id,
       loc.accessConditions[1].status.id AS access_status_id
FROM l WHERE loc IS NOT NULL"""

RELATED_EDGES_SQL = """
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
e AS (SELECT id, 'parts' AS relation, unnest(range(len(parts))) AS pos, unnest(parts) AS x FROM w
      UNION ALL SELECT id, 'precededBy', unnest(range(len(precededBy))), unnest(precededBy) FROM w
      UNION ALL SELECT id, 'succeededBy', unnest(range(len(succeededBy))), unnest(succeededBy) FROM w)
SELECT id AS record_id, relation, pos::INTEGER AS pos, x.id AS target_id, x.referenceNumber AS reference_number,
       x.title AS title, x.totalParts AS total_parts, x.totalDescendentParts AS total_descendent_parts
FROM e WHERE x IS NOT NULL"""

PATH_PREFIXES_CTE = """
w AS (SELECT DISTINCT id, referenceNumber FROM works WHERE referenceNumber IS NOT NULL AND referenceNumber <> ''),
s AS (SELECT id, string_split(referenceNumber, '/') AS parts FROM w),
p AS (SELECT id, parts, unnest(range(1, len(parts) + 1)) AS level FROM s),
q AS (SELECT id, level::INTEGER AS level, array_to_string(parts[1:level], '/') AS prefix FROM p)
"""

PATH_PREFIXES_SQL = f"WITH {PATH_PREFIXES_CTE} SELECT id, level, prefix FROM q"

WORKS_PER_REFERENCE_PREFIX_SQL = f"""WITH {PATH_PREFIXES_CTE}
SELECT level, prefix, count(DISTINCT id) AS works FROM q GROUP BY level, prefix"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in CATALOGUE_TABLES)


def _ancestor_levels_sql(depth: int) -> str:
    """DuckDB SQL unrolling ``depth`` levels of partOf, one SELECT per level."""
    levels = ["l1 AS (SELECT id AS record_id, 1 AS depth, (p - 1)::VARCHAR AS path, NULL::VARCHAR AS parent_path, n "
              "FROM (SELECT id, unnest(partOf) AS n, unnest(range(1, len(partOf) + 1)) AS p "
              "FROM (SELECT DISTINCT ON (id) id, partOf FROM works)) WHERE n IS NOT NULL)"]
    for d in range(2, depth + 1):
        levels.append(
            f"l{d} AS (SELECT record_id, {d} AS depth, parent || '.' || (p - 1)::VARCHAR AS path, parent AS parent_path, n "
            f"FROM (SELECT record_id, path AS parent, unnest(n.partOf) AS n, unnest(range(1, len(n.partOf) + 1)) AS p "
            f"FROM l{d - 1}) WHERE n IS NOT NULL)")
    cols = ("record_id, depth::INTEGER AS depth, path, parent_path, n.id AS partof_id, "
            "n.referenceNumber AS reference_number, n.title AS title, n.totalParts AS total_parts, "
            "n.totalDescendentParts AS total_descendent_parts")
    union = " UNION ALL ".join(f"SELECT {cols} FROM l{d}" for d in range(1, depth + 1))
    return "WITH " + ",\n".join(levels) + f", a AS ({union})\n"


ANCESTOR_ROWS_SQL = _ancestor_levels_sql(8) + "SELECT * FROM a"

COLLECTION_DESCENDANT_COUNTS_SQL = _ancestor_levels_sql(8) + """
SELECT partof_id AS collection_id, count(DISTINCT record_id) AS descendants,
       count(DISTINCT record_id) FILTER (WHERE depth = 1) AS direct_children, max(depth)::INTEGER AS max_depth
FROM a WHERE partof_id IS NOT NULL GROUP BY partof_id"""


def _joined_sql(values: str) -> str:
    return f"array_to_string(list_filter({values}, lambda x: x IS NOT NULL), '; ')"


def _listed_sql(lst: str, values: str) -> str:
    return f"CASE WHEN len({lst}) > 0 THEN {_joined_sql(values)} END"


FLATTEN_TEXT_COMPACT_SQL = f"""
WITH w AS (SELECT DISTINCT ON (id) * FROM works)
SELECT id, title, description, physicalDescription, referenceNumber, lettering,
  {_listed_sql('alternativeTitles', 'alternativeTitles')} AS alternativeTitles,
  {_listed_sql('notes', "flatten(list_filter(list_transform(notes, lambda n: n.contents), lambda c: c IS NOT NULL))")}
    AS note_contents,
  {_listed_sql('subjects', 'list_transform(subjects, lambda s: s.label)')} AS subject_labels,
  {_listed_sql('genres', 'list_transform(genres, lambda s: s.label)')} AS genre_labels,
  {_listed_sql('contributors', 'list_transform(contributors, lambda c: c.agent.label)')} AS contributor_labels,
  workType.label AS work_type, type
FROM w"""

FLATTEN_TEXT_LABELLED_SQL = f"""
WITH w AS (SELECT DISTINCT ON (id) * FROM works)
SELECT id, title, description, physicalDescription, lettering, referenceNumber,
  {_listed_sql('alternativeTitles', 'alternativeTitles')} AS alternativeTitles,
  {_listed_sql('notes', "list_transform(notes, lambda n: n.noteType.label || ': ' || array_to_string(list_filter(n.contents, lambda x: x IS NOT NULL), ' '))")}
    AS notes,
  {_listed_sql('subjects', 'list_transform(subjects, lambda s: s.label)')} AS subjects,
  {_listed_sql('genres', 'list_transform(genres, lambda s: s.label)')} AS genres,
  {_listed_sql('contributors', 'list_transform(contributors, lambda c: c.agent.label)')} AS contributors,
  {_listed_sql('languages', 'list_transform(languages, lambda s: s.label)')} AS languages,
  {_listed_sql('production', 'list_transform(production, lambda s: s.label)')} AS production,
  workType.label AS workType
FROM w"""


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Links between works and images that lead nowhere or are not returned, for cataloguers to repair."""
    return links.broken_links(read_table(spark, root, "works"), read_table(spark, root, "images"))


BROKEN_LINKS_SQL = """
WITH w AS (SELECT DISTINCT ON (id) * FROM works),
links AS (
    SELECT id AS source_id, 'partOf' AS link, unnest(partOf).id AS target_id FROM w
    UNION SELECT id, 'parts', unnest(parts).id FROM w
    UNION SELECT id, 'precededBy', unnest(precededBy).id FROM w
    UNION SELECT id, 'succeededBy', unnest(succeededBy).id FROM w
    UNION SELECT id, 'images', unnest(images).id FROM w
    UNION SELECT id, 'source_work', source_work_id FROM images),
pairs(link, opposite) AS (VALUES ('partOf', 'parts'), ('parts', 'partOf'), ('precededBy', 'succeededBy'),
                          ('succeededBy', 'precededBy'), ('images', 'source_work'), ('source_work', 'images')),
judged AS (
    SELECT l.*, CASE WHEN l.link = 'images' THEN l.target_id IN (SELECT id FROM images) ELSE l.target_id IN (SELECT id FROM w) END AS known,
           EXISTS (SELECT 1 FROM links b WHERE b.source_id = l.target_id AND b.link = p.opposite AND b.target_id = l.source_id) AS returned
    FROM links l JOIN pairs p USING (link) WHERE l.target_id IS NOT NULL)
SELECT source_id, link, target_id, CASE WHEN known THEN 'one_sided' ELSE 'missing' END AS problem
FROM judged WHERE NOT known OR NOT returned
"""
