"""Manifest queries: harvest input, resume, fetch-log state, audits and page counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.operators import filters, harvest as H, manifests as M, pages
from vellum.operators.structure import exact_keys, place_counts
from vellum.session import work_location
from vellum.sources.csv_export import EXACT_CSV
from vellum.sources.intermediate import saved
from vellum.sources.tables import read_table


def manifest_urls(spark: SparkSession, root: str) -> DataFrame:
    return M.manifest_urls(read_table(spark, root, "works"))


def pending_manifests(spark: SparkSession, root: str) -> DataFrame:
    return M.pending_manifests(M.manifest_urls(read_table(spark, root, "works")),
                               read_table(spark, root, "fetch_log"))


def urls_per_item(spark: SparkSession, root: str) -> DataFrame:
    return M.urls_per_item(M.manifest_urls(read_table(spark, root, "works")))


def filter_presentation_works(spark: SparkSession, root: str) -> DataFrame:
    works = read_table(spark, root, "works")
    return works.where(M.has_manifest()).select("id", "title").dropDuplicates(["id"])


def count_presentation(spark: SparkSession, root: str) -> DataFrame:
    locs = M.manifest_locations(read_table(spark, root, "works"))
    return locs.agg(F.count_distinct("id").alias("works"), F.count(F.lit(1)).alias("locations"),
                    F.count_distinct("url").alias("distinct_urls"))


def manifest_fetch_state(spark: SparkSession, root: str) -> DataFrame:
    return M.fetch_state(read_table(spark, root, "fetch_log"))


def audit_manifests(spark: SparkSession, root: str) -> DataFrame:
    return M.audit_log(M.fetch_state(read_table(spark, root, "fetch_log")))


def audit_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    return M.audit_files(read_table(spark, root, "manifest_files"))


def retry_report(spark: SparkSession, root: str) -> DataFrame:
    return M.retry_outcomes(read_table(spark, root, "fetch_log"))


def not_found_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the 404 list as CSV with a header and return it as read back from the files."""
    rows = M.not_found(M.fetch_state(read_table(spark, root, "fetch_log")))
    folder = work_location(spark, "not_found_report", root)
    rows.write.mode("overwrite").options(**EXACT_CSV).csv(folder)
    return spark.read.schema("filename string, url string").options(**EXACT_CSV).csv(folder)


def read_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    return M.read_manifest_files(read_table(spark, root, "manifest_files"))


def page_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.page_counts(read_table(spark, root, "manifest_files"))


def scanned_page_list(spark: SparkSession, root: str) -> DataFrame:
    return pages.scanned_pages(read_table(spark, root, "manifest_files"))


def collection_scan_progress(spark: SparkSession, root: str) -> DataFrame:
    return pages.collection_scan_progress(read_table(spark, root, "works"), scanned_page_list(spark, root))


def estimate_total_pages(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    return M.estimate_pages(M.page_counts(read_table(spark, root, "manifest_files")), fraction)


def pages_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return M.pages_by_work_type(M.page_counts(read_table(spark, root, "manifest_files")),
                                read_table(spark, root, "works"))


def record_json(spark: SparkSession, root: str) -> DataFrame:
    state = M.fetch_state(read_table(spark, root, "fetch_log"))
    ids = state.where(F.col("status") == "not_found").select(F.col("work_id").alias("id"))
    return M.record_json(read_table(spark, root, "works"), ids)


def _logged(spark: SparkSession, log: str) -> int:
    """The number of complete batches of a run."""
    done = 0
    while H.exists(spark, f"{log}/batch={done}/_SUCCESS"):
        done += 1
    return done


def outcomes(spark: SparkSession, urls: DataFrame, folder: str, run: int) -> DataFrame:
    """The log rows, bodies included, that a run has for ``urls``."""
    rows = spark.read.parquet(f"{folder}/log").where(F.col("run") == run).withColumn("_key", F.xxhash64("work_id", "item_id", "url"))
    return rows.join(urls.select(F.xxhash64("id", "item_id", "url").alias("_key")), "_key", "left_semi").drop("_key")


def harvest(spark: SparkSession, urls: DataFrame, folder: str, fetcher=H.http_fetch, run: int = 1,
            attempts: int = 3, timeout: float = 10.0, pause: float = 1.0, partitions: int | None = None,
            batch_rows: int = 50_000) -> DataFrame:
    """Fetch ``urls``, write one file per manifest under ``folder/files`` and add to the log under ``folder/log``.

    Only rows that this ``run`` has not logged yet are fetched, so a harvest that was stopped goes on where
    it was, whether it is called with the same rows, those that are left, or others.  About ``batch_rows``
    rows are fetched at a time.  Each batch is logged once and its files are written from the log, those of
    the last batch again after a stop.  Returns the log of ``urls`` in this run.
    """
    log = f"{folder}/log/run={run}"

    def write_files(batch: int) -> None:
        H.write_manifest_files(spark.read.parquet(f"{log}/batch={batch}"), f"{folder}/files").write.format("noop").mode("overwrite").save()

    done = _logged(spark, log)
    todo = urls.withColumn("_key", F.xxhash64("id", "item_id", "url"))
    if done:
        write_files(done - 1)
        known = spark.read.parquet(*(f"{log}/batch={i}" for i in range(done))).select(F.xxhash64("work_id", "item_id", "url").alias("_key"))
        todo = todo.join(known, "_key", "left_anti")
    todo = saved(todo, "manifests-to-fetch")
    batches = -(-todo.count() // batch_rows) or (0 if done else 1)
    for batch in range(batches):
        # Equal URLs are fetched together, once.
        fetched = H.fetch_manifests(todo.where(F.pmod(F.xxhash64("url"), F.lit(batches)) == batch).drop("_key"), fetcher, attempts, timeout, pause, partitions)
        fetched.select(F.col("id").alias("work_id"), "item_id", "url", "filename", "status", "http_status", "attempts",
                       "error", F.current_timestamp().alias("fetched_at"), "body").write.mode("overwrite").parquet(f"{log}/batch={done + batch}")
        write_files(done + batch)
    return outcomes(spark, urls, folder, run).select("work_id", "item_id", "url", "filename", "run", "status", "http_status", "attempts", "error", "fetched_at")


def latest_failures(log: DataFrame) -> DataFrame:
    """``(id, item_id, url)`` of manifests whose latest attempt did not succeed."""
    state = M.fetch_state(log)
    return state.where(F.col("status") != "ok").select(F.col("work_id").alias("id"), "item_id", "url")


def retry_failures(spark: SparkSession, log: DataFrame, files: DataFrame, folder: str, fetcher=H.http_fetch,
                   run: int = 3, timeout: float = 15.0, pause: float = 1.0,
                   partitions: int | None = None) -> DataFrame:
    """Fetch again the manifests whose latest attempt failed or whose file is empty, with a longer timeout.

    Returns ``(work_id, item_id, url, filename, status, http_status, attempts, recovered)``
    for every manifest retried.
    """
    failed = latest_failures(log)
    empty = (M.read_manifest_files(files).where(F.col("bytes") <= 2).select("filename")
             .join(M.fetch_state(log).select(F.col("work_id").alias("id"), "item_id", "url", "filename"), "filename")
             .select("id", "item_id", "url"))
    todo = failed.unionByName(empty).distinct()
    retried = harvest(spark, todo, folder, fetcher, run=run, timeout=timeout, pause=pause, partitions=partitions)
    return retried.select("work_id", "item_id", "url", "filename", "status", "http_status", "attempts",
                          (F.col("status") == "ok").alias("recovered"))


def sample_estimate(spark: SparkSession, works: DataFrame, folder: str, fetcher=H.http_fetch,
                    fraction: float = 0.01, pause: float = 1.0, partitions: int | None = None) -> DataFrame:
    """Sample manifest URLs by key, harvest them, count canvases and extrapolate the catalogue's pages.

    The sample keeps a URL when its MD5 hash falls below ``fraction``, so the
    same URLs are chosen whatever the partitioning.  Returns one row:
    ``(sampled, fetched, failed, unreadable, sampled_pages, estimated_pages)``.
    """
    from vellum.plans.records import keyed_sample

    sampled = keyed_sample(M.manifest_urls(works), fraction, key="url")
    harvest(spark, sampled, folder, fetcher, run=1, pause=pause, partitions=partitions)
    bodies = outcomes(spark, sampled, folder, 1).select("status", M.canvas_count(F.col("body").cast("string"))
                                                        .alias("pages"))
    stats = bodies.agg(
        F.count(F.lit(1)).alias("sampled"), F.count_if(F.col("status") == "ok").alias("fetched"),
        F.count_if(F.col("status") != "ok").alias("failed"),
        F.count_if((F.col("status") == "ok") & F.col("pages").isNull()).alias("unreadable"),
        F.coalesce(F.sum("pages"), F.lit(0)).cast("bigint").alias("sampled_pages"))
    return stats.withColumn("estimated_pages", F.col("sampled_pages") / F.lit(float(fraction)))


# Reference SQL (DuckDB) for these queries, over views named as the catalogue tables.

MANIFEST_LOCATIONS_CTE = """
w AS (SELECT DISTINCT ON (id) * FROM works),
it AS (SELECT id, unnest(items) AS item FROM w),
lo AS (SELECT id, item.id AS item_id, unnest(item.locations) AS loc FROM it),
m AS (SELECT id, item_id, loc.url AS url FROM lo WHERE contains(loc.url, '/presentation/'))
"""

FETCH_STATE_CTE = """
l AS (SELECT DISTINCT * FROM fetch_log),
n AS (SELECT work_id, item_id, url, count(DISTINCT log_id) AS log_rows FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY work_id, item_id, url
                                   ORDER BY run DESC, fetched_at DESC, log_id DESC) AS rn FROM l),
s AS (SELECT r.work_id, r.item_id, r.url, filename, run, status, http_status, attempts, fetched_at, log_rows
      FROM r JOIN n USING (work_id, item_id, url) WHERE rn = 1)
"""

PAGES_CTE = """
f AS (SELECT regexp_extract(path, '[^/]*$') AS filename, length, decode(content) AS body
      FROM manifest_files WHERE suffix(path, '.json')),
p AS (SELECT filename, regexp_extract(filename, '^(.*)_', 1) AS work_id,
             regexp_replace(regexp_extract(filename, '_([^_]*)$', 1), '\\.json$', '') AS manifest_id,
             CASE WHEN json_valid(body) AND json_type(body, '$.sequences[0].canvases') = 'ARRAY'
                  THEN json_array_length(body, '$.sequences[0].canvases') END::BIGINT AS pages
      FROM f)
"""

MANIFEST_URLS_SQL = f"WITH {MANIFEST_LOCATIONS_CTE} SELECT id, item_id, url FROM m"

PENDING_MANIFESTS_SQL = f"""WITH {MANIFEST_LOCATIONS_CTE}
SELECT id, item_id, url FROM m
WHERE NOT EXISTS (SELECT 1 FROM fetch_log f WHERE f.work_id = m.id AND f.item_id = m.item_id AND f.url = m.url)"""

URLS_PER_ITEM_SQL = f"""WITH {MANIFEST_LOCATIONS_CTE}
SELECT id, item_id, count(url) AS url_count FROM m GROUP BY id, item_id"""

FILTER_PRESENTATION_WORKS_SQL = f"""WITH {MANIFEST_LOCATIONS_CTE}
SELECT id, title FROM w WHERE id IN (SELECT id FROM m)"""

COUNT_PRESENTATION_SQL = f"""WITH {MANIFEST_LOCATIONS_CTE}
SELECT count(DISTINCT id) AS works, count(*) AS locations, count(DISTINCT url) AS distinct_urls FROM m"""

MANIFEST_FETCH_STATE_SQL = f"WITH {FETCH_STATE_CTE} SELECT * FROM s"

AUDIT_MANIFESTS_SQL = f"""WITH {FETCH_STATE_CTE}
SELECT count(*) AS total, count(*) FILTER (WHERE status <> 'ok') AS failed,
       count(*) FILTER (WHERE status = 'not_found') AS not_found,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status <> 'ok') / count(*) END::DOUBLE AS failure_pct
FROM s"""

AUDIT_MANIFEST_FILES_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE length <= 2) AS failed,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE length <= 2) / count(*) END::DOUBLE AS failure_pct
FROM manifest_files WHERE suffix(path, '.json')"""

RETRY_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM fetch_log WHERE run = 3),
r AS (SELECT *, row_number() OVER (PARTITION BY work_id, item_id, url ORDER BY fetched_at DESC, log_id DESC) AS rn
      FROM l)
SELECT status, count(*) AS manifests FROM r WHERE rn = 1 GROUP BY status"""

NOT_FOUND_REPORT_SQL = f"WITH {FETCH_STATE_CTE} SELECT DISTINCT filename, url FROM s WHERE status = 'not_found'"

PAGE_COUNTS_SQL = f"WITH {PAGES_CTE} SELECT filename, work_id, manifest_id, pages FROM p"

ESTIMATE_TOTAL_PAGES_SQL = f"""WITH {PAGES_CTE}
SELECT count(*) AS files, count(*) FILTER (WHERE pages IS NULL) AS unreadable,
       coalesce(sum(pages), 0)::BIGINT AS sampled_pages, coalesce(sum(pages), 0) / 0.01 AS estimated_pages FROM p"""

PAGES_BY_WORK_TYPE_SQL = f"""WITH {PAGES_CTE}, w AS (SELECT DISTINCT id, workType.id AS work_type_id FROM works)
SELECT work_type_id, count(*) AS files, count(*) FILTER (WHERE pages IS NULL) AS unreadable,
       coalesce(sum(pages), 0)::BIGINT AS pages
FROM p JOIN w ON p.work_id = w.id GROUP BY work_type_id"""


def parse_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Store all harvested manifests in the one structure that fits them; returns its places.

    The stored table has a row for each file: ``path`` and ``manifest``, which is NULL for an unreadable body.
    """
    folder = work_location(spark, "parse_manifests", root)
    with exact_keys(spark):
        body = F.when(F.col("path").endswith(".json"), F.col("content").cast("string"))
        files = read_table(spark, root, "manifest_files").select("path", body.alias("body"))
        stored = filters.parse_manifests(files)
        stored.write.mode("overwrite").parquet(folder)
        places = place_counts(spark.read.schema(stored.schema).parquet(folder), "manifest")
    return spark.createDataFrame([p for p in places if p[2]], "path string, data_type string, files bigint")


def harvest_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest URL that the next harvest must fetch, with the reason and the files that it lacks."""
    with exact_keys(spark):
        return M.harvest_plan(manifest_urls(spark, root), read_table(spark, root, "fetch_log"), read_table(spark, root, "manifest_files"))


HARVEST_PLAN_SQL = f"""WITH {MANIFEST_LOCATIONS_CTE},
usable AS (SELECT regexp_extract(path, '[^/]*$') AS filename FROM (SELECT path, decode(content) AS text FROM manifest_files)
           WHERE json_valid(text) AND json_type(text) = 'OBJECT' AND len(json_keys(text)) > 0),
lacking AS (SELECT url, id || '_' || regexp_extract(rtrim(url, '/'), '[^/]*$') || '.json' AS filename FROM m WHERE url IS NOT NULL),
latest AS (SELECT url, arg_max(status, (run, fetched_at, log_id)) AS status FROM fetch_log GROUP BY url)
SELECT url, CASE WHEN status IS NULL THEN 'new' WHEN status = 'failed' THEN 'failed' ELSE 'damaged' END AS reason,
       list_sort(list(DISTINCT filename)) AS filenames
FROM lacking LEFT JOIN latest USING (url)
WHERE filename NOT IN (SELECT filename FROM usable) AND coalesce(status, '') <> 'not_found' GROUP BY url, status"""
