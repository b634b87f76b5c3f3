"""Every version of each catalogue record, with the days between which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def record_versions(works: DataFrame, classified: DataFrame) -> DataFrame:
    """``(id, version, valid_from, valid_to, file, line_no, record)``: the versions of each record in time order.

    The first version is the row in ``works`` (no ``valid_from``); each snapshot date adds the
    valid line in the greatest file, then with the highest line number.  A version equal to the
    one before it is dropped, which also drops copies of a work.  ``record`` has the type of the
    rows of ``works``.  One shuffle by id serves all windows.
    """
    lines = (classified.where(F.col("reason").isNull()).groupBy("id", "snapshot_date")
             .agg(F.max(F.struct("file", "line_no", "line")).alias("w")))
    new = lines.select("id", F.to_date("snapshot_date").alias("valid_from"), "w.file", "w.line_no",
                       F.from_json("w.line", works.schema).alias("record"))
    old = works.select("id", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("string").alias("file"),
                       F.lit(None).cast("long").alias("line_no"), F.struct(*works.columns).alias("record"))
    in_time = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    content = F.sha2(F.to_json("record").cast("binary"), 256)
    versions = old.unionByName(new).withColumn("content", content).withColumn("before", F.lag("content").over(in_time))
    kept = versions.where(~F.col("content").eqNullSafe(F.col("before")))
    return kept.select("id", F.row_number().over(in_time).alias("version"), "valid_from",
                       F.lead("valid_from").over(in_time).alias("valid_to"), "file", "line_no", "record")


def as_of(versions: DataFrame, day: str) -> DataFrame:
    """The catalogue as it was on ``day`` (YYYY-MM-DD), one row for each record that existed."""
    at = F.lit(day).cast("date")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(valid).select("record.*")
