"""The catalogue over time: record versions, metric trends and the nightly refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.operators import flatten as FL, search as Q, textmetrics as TM, trend
from vellum.plans.ingest import checked
from vellum.session import work_location
from vellum.sources import history as H, snapshot as SN
from vellum.sources.csv_export import finished, version
from vellum.sources.intermediate import saved
from vellum.sources.merged import MergedTable
from vellum.sources.tables import read_table


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Store every version of each record with its whole content and return when each was valid."""
    folder = work_location(spark, "record_history", root)
    versions = H.record_versions(read_table(spark, root, "works"), checked(read_table(spark, root, "snapshot_lines")))
    versions.write.mode("overwrite").parquet(f"{folder}/versions")
    return spark.read.parquet(f"{folder}/versions").drop("record")


def logged_metrics(spark: SparkSession, works: DataFrame, lines: DataFrame, folder: str) -> tuple[DataFrame, list[str]]:
    """The text metrics of ``works`` and of each snapshot's records, and the snapshot dates.

    Metrics are kept under ``folder``, a part for each snapshot, so a later snapshot is added
    without reading earlier texts again.  A snapshot that got other files or lines has a new part.
    """
    def keep(records: DataFrame, part: str) -> DataFrame:
        path = f"{folder}/{part}"
        if not finished(spark, path):
            TM.text_stats(FL.flatten_text(records)).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    dated = lines.withColumn("day", F.regexp_extract("file", SN.SNAPSHOT_DATE, 1)).where("day <> ''")
    found = dated.groupBy("day").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("file", "line_no")).alias("lines")).orderBy("day").collect()
    parts = [keep(works, "works").withColumn("step", F.lit(0))]
    for step, snapshot in enumerate(found, 1):
        part = f"snapshot-{snapshot['day']}-{snapshot['n']}-{snapshot['lines'] & 0xFFFFFFFFFFFFFFFF:x}"
        if not finished(spark, f"{folder}/{part}"):
            keep(SN.parse_records(SN.newest_lines(checked(dated.where(F.col("day") == snapshot["day"]).drop("day")))), part)
        parts.append(spark.read.parquet(f"{folder}/{part}").withColumn("step", F.lit(step)))
    return reduce(DataFrame.unionByName, parts), [snapshot["day"] for snapshot in found]


def metric_trend(spark: SparkSession, root: str) -> DataFrame:
    """Count and quartiles of each text metric in the catalogue on every snapshot date."""
    folder = work_location(spark, "metric_trend", root, version(spark, f"{root.rstrip('/')}/works.parquet"))
    metrics, days = logged_metrics(spark, read_table(spark, root, "works"), read_table(spark, root, "snapshot_lines"), folder)
    return trend.metric_trend(metrics, days, TM.STATS_COLUMNS)


def refresh(spark: SparkSession, works: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Apply snapshot lines to the catalogue and its search documents under ``folder``; return how facet counts move.

    Both tables start from ``works``, and only changed records are written to them after that.
    A run that stops leaves the tables as they were, and a repeated one gives them again.
    """
    classified = checked(lines)
    SN.quarantine(classified).write.mode("overwrite").parquet(f"{folder}/quarantine")
    changes = saved(SN.parse_records(SN.newest_lines(classified)), "changes")
    catalogue, documents = stored_catalogue(spark, works, folder)
    for table, first, changed in ((catalogue, works, changes),
                                  (documents, Q.search_documents(works), Q.search_documents(changes))):
        if not table.versions():
            table.write(first, 0)
        table.merge(changed, 1)
    return Q.facet_changes(works, changes)


def stored_catalogue(spark: SparkSession, works: DataFrame, folder: str) -> tuple[MergedTable, MergedTable]:
    """The catalogue and the search documents that :func:`refresh` keeps under ``folder``."""
    return (MergedTable(spark, f"{folder}/works", works.schema),
            MergedTable(spark, f"{folder}/documents", Q.search_documents(works).schema))


def refresh_catalogue(spark: SparkSession, root: str) -> DataFrame:
    folder = work_location(spark, "refresh_catalogue", root,
                           *(version(spark, f"{root.rstrip('/')}/{t}.parquet") for t in ("works", "snapshot_lines")))
    return refresh(spark, read_table(spark, root, "works"), read_table(spark, root, "snapshot_lines"), folder)
