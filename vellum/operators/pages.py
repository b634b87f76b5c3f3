"""Scanned pages of harvested manifests, listed and counted by collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vellum.functions.json_values import one_variant
from vellum.operators.manifests import manifest_file_rows, manifest_locations
from vellum.operators.nested import ancestor_rows


def _typed(value: Column, path: str, kind: str, sql_type: str) -> Column:
    """The value at ``path`` if its JSON type is ``kind``, else NULL."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == kind, F.try_variant_get(value, path, sql_type))


def scanned_pages(files: DataFrame) -> DataFrame:
    """``(path, page, work_id, canvas_id, label, width, height)`` per page, in reading order by ``page``.

    Pages are the ``canvases`` of a manifest's first sequence or, where it has no
    sequences (version 3), its ``items`` of type Canvas.  ``page`` is the position in
    that list, from 1, counting every element.  Bodies that are not one JSON object
    give no rows; values of another type than expected are NULL.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    name = F.substring_index("path", "/", -1)
    read = manifest_file_rows(files).select(
        "path", F.when(F.contains(name, F.lit("_")), F.substring_index(name, "_", 1)).alias("work_id"),
        one_variant(F.col("content").cast("string")).alias("manifest"))
    sequences = F.try_variant_get("manifest", "$.sequences", "variant")
    # Other items become NULL and keep their place.  Only the page itself passes the explode, never its manifest.
    canvases = F.transform(F.try_variant_get("manifest", "$.items", "array<variant>"),
                           lambda item: F.when(_typed(item, "$.type", "STRING", "string") == "Canvas", item))
    listed = F.when(sequences.isNull() | F.is_variant_null(sequences), canvases).otherwise(
        F.try_variant_get("manifest", "$.sequences[0].canvases", "array<variant>"))
    pages = read.select("path", "work_id", F.posexplode_outer(listed).alias("pos", "canvas"))
    canvas = F.col("canvas")
    return pages.where(F.schema_of_variant(canvas).startswith("OBJECT")).select(
        "path", (F.col("pos") + 1).cast("int").alias("page"), "work_id",
        F.coalesce(_typed(canvas, "$['@id']", "STRING", "string"), _typed(canvas, "$.id", "STRING", "string")).alias("canvas_id"),
        _typed(canvas, "$.label", "STRING", "string").alias("label"),
        _typed(canvas, "$.width", "BIGINT", "bigint").alias("width"),
        _typed(canvas, "$.height", "BIGINT", "bigint").alias("height"))


def collection_scan_progress(works: DataFrame, pages: DataFrame) -> DataFrame:
    """``(collection_id, works, digitised, scanned, pages)`` per collection with works beneath it.

    A work counts once for each collection in its ancestry.  ``digitised`` works have a
    manifest, ``scanned`` ones a page in ``pages`` (see :func:`scanned_pages`).
    """
    beneath = (ancestor_rows(works, fields=lambda node: []).where("partof_id IS NOT NULL")
               .select(F.col("partof_id").alias("collection_id"), F.col("record_id").alias("id")).distinct())
    digitised = manifest_locations(works).select("id", F.lit(1).alias("digitised")).distinct()
    scanned = pages.groupBy(F.col("work_id").alias("id")).agg(F.count("*").alias("pages"))
    progress = beneath.join(digitised, "id", "left").join(scanned, "id", "left")
    return progress.groupBy("collection_id").agg(
        F.count("*").alias("works"), F.count("digitised").alias("digitised"), F.count("pages").alias("scanned"),
        F.coalesce(F.sum("pages"), F.lit(0)).alias("pages"))
