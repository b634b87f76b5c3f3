"""Small building blocks used by most operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def unique_works(works: DataFrame, *columns: str | Column) -> DataFrame:
    """Project ``columns`` (plus ``id``) and keep one row per id.

    Rows sharing an id are identical copies, so any one of them stands for
    the work.  Projecting before deduplicating lets the Parquet scan read only
    the leaves the caller needs, and the shuffle carries only those.
    """
    cols = [F.col("id")] + [F.col(c) if isinstance(c, str) else c for c in columns]
    return spread(works.select(*cols)).dropDuplicates(["id"])


def non_blank(col: Column) -> Column:
    """True when the text has something other than white space (NULL stays NULL)."""
    return F.regexp_like(col, F.lit(r"(?U)\S"))


def joined(values: Column, sep: str = "; ") -> Column:
    """Join a string array with ``sep``, skipping NULL elements; NULL arrays give ''."""
    return F.coalesce(F.array_join(values, sep), F.lit(""))


def ranked(df: DataFrame, order: list[Column], k: int, partition: list[str] | None = None,
           rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows by ``order`` (within each ``partition`` group) with a 1-based rank.

    With groups, Spark plans a partial group limit before the shuffle, so even
    a group holding most rows sends only ``k`` rows per task.  Without groups
    it is a distributed top-k (each task keeps ``k``, the driver merges).
    """
    from pyspark.sql import Window

    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def spread(df: DataFrame, key: str = "id") -> DataFrame:
    """Hash-partition ``df`` by ``key`` ahead of per-row text work.

    An unsplittable input (one Parquet row group) would otherwise run that
    work in a single task.  A later de-duplication or grouping by the same key
    finds its rows in place, so the shuffle is one that the job needs anyway.
    The session's number of shuffle partitions is given explicitly: adaptive
    execution would merge partitions by their bytes, which say little about the
    time that text work takes.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
