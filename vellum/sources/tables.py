"""Parquet scans, catalog tables and ad-hoc SQL over a folder of catalogue tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

# Tables of a catalogue folder, each stored as <root>/<name>.parquet.
CATALOGUE_TABLES = ("works", "snapshot_lines", "images", "fetch_log", "manifest_files", "customer_orders",
                    "stop_words", "gazetteer", "lexicon", "modifiers", "easy_words")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a (possibly nested) Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` of the catalogue folder ``root``."""
    return scan_parquet(spark, f"{root.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or temporary view by name."""
    return spark.table(name)


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", path: str | None = None,
               partition_by: Iterable[str] = ()) -> None:
    """Save ``df`` as a named catalog table.

    ``mode`` is Spark's save mode: the default fails when the name exists,
    ``overwrite`` replaces the old content entirely.  With ``path`` the table is
    external and its files live there.
    """
    writer = df.write.mode(mode).format("parquet")
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def from_records(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame from tuples, or from JSON strings parsed with ``schema``."""
    rows = list(rows)
    if rows and isinstance(rows[0], str):
        raw = spark.createDataFrame([(r,) for r in rows], "json string")
        return raw.select(F.from_json("json", schema).alias("r")).select("r.*")
    return spark.createDataFrame(rows, schema)


def register_catalogue(spark: SparkSession, root: str, names: Iterable[str] = CATALOGUE_TABLES) -> list[str]:
    """Register each table of a catalogue folder as a temporary view under its own name."""
    names = list(names)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def sql_query(spark: SparkSession, text: str, limit: int | None = None) -> DataFrame:
    """Run ad-hoc SQL over the registered views, optionally keeping the first ``limit`` rows."""
    df = spark.sql(text)
    return df.limit(limit) if limit is not None else df


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` for each named table, most rows first.

    Each count is its own aggregate; Spark reads only Parquet footers or the
    smallest column for them, and the union is one row per table.
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy(F.desc("rows"), "table_name")
