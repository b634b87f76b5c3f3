"""Digitisation manifests: locating them in records, tracking the fetch log and counting pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vellum.functions.json_values import one_json_value
from vellum.operators.harvest import manifest_filename
from vellum.operators.structure import json_object
from vellum.schema import MANIFEST_SCHEMA

PRESENTATION = "/presentation/"
TRIPLE = ["work_id", "item_id", "url"]


def manifest_locations(works: DataFrame, marker: str = PRESENTATION) -> DataFrame:
    """One row per manifest location: ``(id, item_pos, location_pos, item_id, url)``.

    A manifest location is an ``items[].locations[]`` element whose url
    contains ``marker`` (case-sensitive).  Records are exploded and filtered
    before copies of a work are dropped, so the deduplicating shuffle carries
    only the few matching locations, never whole records.
    """
    # Zipping the item ids with the location lists lets the scan skip every other item field.
    zipped = F.arrays_zip(F.col("items.id").alias("item_id"), F.col("items.locations").alias("locations"))
    items = works.select("id", F.posexplode(zipped).alias("item_pos", "item"))
    locs = items.select("id", "item_pos", F.col("item.item_id").alias("item_id"),
                        F.posexplode("item.locations").alias("location_pos", "loc"))
    found = (locs.where(F.col("loc.url").contains(marker))
             .select("id", "item_pos", "location_pos", "item_id", F.col("loc.url").alias("url")))
    return found.dropDuplicates(["id", "item_pos", "location_pos"])


def has_manifest(marker: str = PRESENTATION) -> Column:
    """True for records with at least one manifest location."""
    return F.exists(F.col("items.locations"),
                    lambda locs: F.exists(locs, lambda loc: loc["url"].contains(marker)))


def manifest_urls(works: DataFrame, marker: str = PRESENTATION) -> DataFrame:
    """``(id, item_id, url)`` per manifest location, repeats kept: the harvest input."""
    return manifest_locations(works, marker).select("id", "item_id", "url")


def pending_manifests(urls: DataFrame, log: DataFrame) -> DataFrame:
    """Manifest rows whose (work, item, url) no harvest run has attempted, whatever its outcome."""
    attempted = log.select(F.col("work_id").alias("id"), "item_id", "url").distinct()
    return urls.join(attempted, ["id", "item_id", "url"], "left_anti")


def urls_per_item(urls: DataFrame) -> DataFrame:
    """``(id, item_id, url_count)``: non-NULL manifest urls per item, largest first."""
    return (urls.groupBy("id", "item_id").agg(F.count("url").alias("url_count"))
            .orderBy(F.desc("url_count"), "id", "item_id"))


def fetch_state(log: DataFrame) -> DataFrame:
    """Current state of each (work_id, item_id, url) from the append-only fetch log.

    The latest row has the highest run, then the latest ``fetched_at``, then the
    highest ``log_id``; rows repeated under one ``log_id`` count once.  The
    latest row is a struct maximum, so this is a single hash aggregation with
    map-side partial results; repeated rows do not change a maximum.
    """
    latest = F.max(F.struct("run", "fetched_at", "log_id", "filename", "status", "http_status", "attempts"))
    state = log.groupBy(*TRIPLE).agg(latest.alias("l"), F.count_distinct("log_id").alias("log_rows"))
    return state.select(*TRIPLE, "l.filename", "l.run", "l.status", "l.http_status", "l.attempts",
                        "l.fetched_at", "log_rows")


def audit_log(state: DataFrame) -> DataFrame:
    """``(total, failed, not_found, failure_pct)`` over the latest state of each manifest."""
    return state.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") != "ok").alias("failed"),
        F.count_if(F.col("status") == "not_found").alias("not_found"),
    ).withColumn("failure_pct", F.try_divide(F.col("failed") * 100.0, F.col("total")).cast("double"))


def manifest_file_rows(files: DataFrame) -> DataFrame:
    """Files of a manifest folder whose path ends in '.json'."""
    return files.where(F.col("path").endswith(".json"))


def audit_files(files: DataFrame, empty_bytes: int = 2) -> DataFrame:
    """``(total, failed, failure_pct)``: a file of at most ``empty_bytes`` bytes marks a failed download."""
    return manifest_file_rows(files).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("length") <= empty_bytes).alias("failed"),
    ).withColumn("failure_pct", F.try_divide(F.col("failed") * 100.0, F.col("total")).cast("double"))


def retry_outcomes(log: DataFrame, retry_run: int = 3) -> DataFrame:
    """``(status, manifests)``: retried manifests by the status of their latest retry row."""
    retried = log.where(F.col("run") == retry_run)
    latest = (retried.groupBy(*TRIPLE)
              .agg(F.max(F.struct("fetched_at", "log_id", "status")).alias("l")))
    return latest.groupBy(F.col("l.status").alias("status")).agg(F.count(F.lit(1)).alias("manifests"))


def not_found(state: DataFrame) -> DataFrame:
    """Distinct ``(filename, url)`` of manifests whose latest attempt got a 404."""
    return state.where(F.col("status") == "not_found").select("filename", "url").distinct()


def read_manifest_files(files: DataFrame) -> DataFrame:
    """``(filename, work_id, manifest_id, bytes, body)`` of each '.json' file.

    Names are ``<work_id>_<manifest_id>.json``; the work id runs up to the last
    '_'.  The body is the content as UTF-8 text.
    """
    filename = F.substring_index("path", "/", -1)
    rows = manifest_file_rows(files).select(filename.alias("filename"), "length", "content")
    has_sep = F.instr("filename", "_") > 0
    return rows.select(
        "filename",
        F.when(has_sep, F.regexp_extract("filename", r"^(.*)_", 1)).alias("work_id"),
        F.regexp_replace(F.when(has_sep, F.substring_index("filename", "_", -1)).otherwise(F.col("filename")),
                         r"\.json$", "").alias("manifest_id"),
        F.col("length").alias("bytes"),
        F.col("content").cast("string").alias("body"),
    )


def canvas_count(body: Column) -> Column:
    """Canvases in the first sequence of a manifest body; NULL when unreadable.

    Bodies that are not valid JSON (empty or cut short included), ``{}``,
    manifests with no, NULL or empty ``sequences`` and first sequences without
    ``canvases`` give NULL; an empty canvas list gives 0.
    """
    canvases = F.get(one_json_value(body, MANIFEST_SCHEMA)["sequences"], 0)["canvases"]
    return F.when(canvases.isNotNull(), F.size(canvases)).cast("bigint")


def page_counts(files: DataFrame) -> DataFrame:
    """``(filename, work_id, manifest_id, pages)`` per manifest file."""
    read = read_manifest_files(files)
    return read.select("filename", "work_id", "manifest_id", canvas_count(F.col("body")).alias("pages"))


def estimate_pages(pages: DataFrame, fraction: float) -> DataFrame:
    """Extrapolate a sampled page total: ``(files, unreadable, sampled_pages, estimated_pages)``."""
    return pages.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("pages").isNull()).alias("unreadable"),
        F.coalesce(F.sum("pages"), F.lit(0)).cast("bigint").alias("sampled_pages"),
    ).withColumn("estimated_pages", F.col("sampled_pages") / F.lit(float(fraction)))


def pages_by_work_type(pages: DataFrame, works: DataFrame) -> DataFrame:
    """``(work_type_id, files, unreadable, pages)``: page counts joined back to their works."""
    types = works.select("id", F.col("workType.id").alias("work_type_id")).dropDuplicates(["id"])
    joined = pages.join(types, pages["work_id"] == types["id"])
    return joined.groupBy("work_type_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("pages").isNull()).alias("unreadable"),
        F.coalesce(F.sum("pages"), F.lit(0)).cast("bigint").alias("pages"),
    )


def record_json(works: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, json)``: whole records of the given ids rendered as JSON with NULLs kept.

    The id list is semi-joined first, so only the matching records are
    deduplicated and serialised.
    """
    wanted = ids.select(F.col(ids.columns[0]).alias("id")).distinct()
    found = works.join(wanted, "id", "left_semi").dropDuplicates(["id"])
    body = F.to_json(F.struct(*[F.col(c) for c in works.columns]), {"ignoreNullFields": "false"})
    return found.select("id", body.alias("json"))


def harvest_plan(urls: DataFrame, log: DataFrame, files: DataFrame) -> DataFrame:
    """``(url, reason, filenames)`` of each URL with a location that has no usable file.

    A file is usable if it holds one valid JSON object that is not empty.  ``reason`` is 'new' for a URL
    that was never tried, 'failed' if its latest attempt failed, and 'damaged' otherwise; URLs that the
    server reported missing are left out.
    """
    content = json_object(F.col("content").cast("string"))
    usable = (files.where(content.isNotNull() & (F.schema_of_variant(content) != "OBJECT<>"))
              .select(F.substring_index("path", "/", -1).alias("filename")).distinct())
    lacking = (urls.where("url is not null").select("url", manifest_filename(F.col("id"), F.col("url")).alias("filename")).distinct()
               .join(usable, "filename", "left_anti").groupBy("url").agg(F.sort_array(F.collect_set("filename")).alias("filenames")))
    latest = log.groupBy("url").agg(F.max(F.struct("run", "fetched_at", "log_id", "status"))["status"].alias("status"))
    reason = F.when(F.col("status").isNull(), "new").when(F.col("status") == "failed", "failed").otherwise("damaged")
    return (lacking.join(latest, "url", "left").where(F.coalesce(F.col("status"), F.lit("")) != "not_found")
            .select("url", reason.alias("reason"), "filenames"))
