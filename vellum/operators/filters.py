"""General selections, samples and counts over nested records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from vellum.functions.json_values import one_json_value
from vellum.operators.structure import merged_schema, parsed


def _path_values(path: str) -> tuple[Column, list[str]]:
    """The first list on ``path`` (``a[].b[].c``) and the steps below it."""
    parts = path.split("[]")
    head = parts[0].rstrip(".")
    rest = [p.lstrip(".") for p in parts[1:]]
    return F.col(head), rest


def filter_nested(df: DataFrame, path: str, predicate) -> DataFrame:
    """Rows with at least one element along ``path`` (``items[].locations[].url``) satisfying ``predicate``.

    ``predicate`` maps the leaf column to a boolean column, for example
    ``lambda url: url.like('%/presentation/%')``.  NULL lists and elements
    never match.
    """
    head, rest = _path_values(path)

    def walk(arr: Column, steps: list[str]) -> Column:
        step = steps[0]
        if len(steps) == 1:
            return F.exists(arr, lambda e: F.coalesce(predicate(e[step] if step else e), F.lit(False)))
        return F.exists(arr, lambda e: F.coalesce(walk(e[step], steps[1:]), F.lit(False)))

    return df.where(F.coalesce(walk(head, rest), F.lit(False)))


def filter_text_length(df: DataFrame, minimums: dict[str, int]) -> DataFrame:
    """Rows where every named text column is longer than its minimum (code points; NULL fails)."""
    cond = reduce(lambda a, b: a & b, [F.length(c) > n for c, n in minimums.items()], F.lit(True))
    return df.where(cond)


def filter_range(df: DataFrame, column: str, lo: float, hi: float, inclusive: bool = True) -> DataFrame:
    """Rows whose ``column`` lies between ``lo`` and ``hi``, bounds included or not."""
    c = F.col(column)
    return df.where(c.between(lo, hi) if inclusive else (c > lo) & (c < hi))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42, key: str | None = None) -> DataFrame:
    """A Bernoulli sample; with ``key`` the choice depends only on the key's MD5, not on partitioning."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    h = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("bigint")
    return df.where(h / F.lit(float(2 ** 32)) < F.lit(float(fraction)))


def count_rows(df: DataFrame, distinct_col: str | None = None) -> DataFrame:
    """``(rows)``, plus ``distinct`` (exact distinct non-NULL values of ``distinct_col``) when asked."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if distinct_col:
        aggs.append(F.count_distinct(distinct_col).alias("distinct"))
    return df.agg(*aggs)


def distinct_values(df: DataFrame, path: str) -> DataFrame:
    """``(path, value)``: distinct non-NULL values at ``path``; a path through lists (``genres.label``)
    takes every element."""
    col = F.col(path)
    dtype = df.select(col.alias("v")).schema["v"].dataType
    from pyspark.sql.types import ArrayType

    values = df.select(F.explode(col).alias("value")) if isinstance(dtype, ArrayType) else df.select(col.alias("value"))
    return values.where(F.col("value").isNotNull()).distinct().select(F.lit(path).alias("path"), "value")


def partition_counts(df: DataFrame) -> DataFrame:
    """``(partition, rows)`` per non-empty partition, to show how evenly data is spread."""
    return (df.select(F.spark_partition_id().alias("partition")).groupBy("partition")
            .agg(F.count(F.lit(1)).alias("rows")))


def parse_manifests(df: DataFrame, column: str = "body", schema: StructType | str | None = None) -> DataFrame:
    """Parse manifest bodies into ``manifest`` and drop the raw text; a body that is no JSON object gives NULL.

    Without a ``schema``, one structure is found that fits all bodies.  That takes one more pass over them.
    """
    if isinstance(schema, str):
        return df.withColumn("manifest", one_json_value(F.col(column), schema)).drop(column)
    schema = schema or merged_schema(df, column)
    value = F.lit(None).cast("struct<sequences:string>") if schema is None else parsed(F.col(column), schema)
    return df.withColumn("manifest", value).drop(column)
