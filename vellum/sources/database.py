"""Relational tables from an external database, read in parallel partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None, partitions: int = 16,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC; with a numeric ``partition_column`` and bounds, in ``partitions`` ranges.

    Each range is its own query, so executors read in parallel and no single
    task holds the whole table.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                      f"FROM {table}) b", properties=props).first()
        lower, upper = int(bounds.lo or 0), int(bounds.hi or 0)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
