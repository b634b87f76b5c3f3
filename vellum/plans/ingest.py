"""Snapshot loading queries: ingest with quarantine, merge into the works table, and Parquet storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.session import table_name, work_location
from vellum.sources import snapshot as SN
from vellum.sources.intermediate import saved
from vellum.sources.tables import read_table, save_table


def checked(lines: DataFrame) -> DataFrame:
    """Classified lines, stored.

    A filter on ``reason`` over a line that is not stored would be pushed below the parse step and repeat it.
    """
    return saved(SN.classify_lines(lines), "lines")


def ingest(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Validate ``lines``, write ``quarantine``, ``works`` and ``loaded`` under ``folder``; return ``loaded``.

    ``loaded`` is ``(id, file, line_no)`` of each id's winning line.  Every
    output is overwritten, so a rerun gives the same tables.
    """
    classified = checked(lines)
    SN.quarantine(classified).write.mode("overwrite").parquet(f"{folder}/quarantine")
    SN.newest_lines(classified).write.mode("overwrite").parquet(f"{folder}/winners")
    stored = spark.read.parquet(f"{folder}/winners")
    SN.parse_records(stored).write.mode("overwrite").parquet(f"{folder}/works")
    stored.select("id", "file", "line_no").write.mode("overwrite").parquet(f"{folder}/loaded")
    return spark.read.parquet(f"{folder}/loaded")


def ingest_works_snapshot(spark: SparkSession, root: str) -> DataFrame:
    folder = work_location(spark, "ingest_works_snapshot", root)
    return ingest(spark, read_table(spark, root, "snapshot_lines"), folder)


def snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the bad lines as a quarantine table next to the loaded works and return it."""
    folder = work_location(spark, "snapshot_quarantine", root)
    lines = read_table(spark, root, "snapshot_lines")
    SN.quarantine(checked(lines)).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def upsert(spark: SparkSession, works: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Merge the valid lines into ``works`` by id; write the merged table and its provenance.

    The merge reads the original works table and writes to ``folder``, so
    rerunning it, or restarting it after a stop, recomputes the same result.
    """
    classified = checked(lines)
    SN.quarantine(classified).write.mode("overwrite").parquet(f"{folder}/quarantine")
    SN.newest_lines(classified).write.mode("overwrite").parquet(f"{folder}/winners")
    table, provenance = SN.merge_records(works, spark.read.parquet(f"{folder}/winners"))
    table.write.mode("overwrite").parquet(f"{folder}/works")
    provenance.write.mode("overwrite").parquet(f"{folder}/provenance")
    return spark.read.parquet(f"{folder}/provenance")


def upsert_works_snapshot(spark: SparkSession, root: str) -> DataFrame:
    folder = work_location(spark, "upsert_works_snapshot", root)
    return upsert(spark, read_table(spark, root, "works"), read_table(spark, root, "snapshot_lines"), folder)


def snapshot_to_parquet(spark: SparkSession, root: str, files: int = 16) -> DataFrame:
    """Store works as a 16-file Parquet catalog table and return ``(id, copies)`` read back from it."""
    name = table_name("works_parquet", root)
    path = work_location(spark, "snapshot_to_parquet", root)
    save_table(read_table(spark, root, "works").repartition(files), name, mode="overwrite", path=path)
    stored = spark.table(name)
    return stored.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))


def snapshot_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Which works the snapshot lines add, change or leave as they are, and in which columns."""
    winners = saved(SN.newest_lines(checked(read_table(spark, root, "snapshot_lines"))), "winners")
    return SN.record_changes(read_table(spark, root, "works"), winners)
