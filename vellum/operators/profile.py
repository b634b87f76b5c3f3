"""Schema-driven profiles of nested records: leaf fields, array sizes and low-cardinality values.

Paths name fields from the top, joined by '.', with '[]' after each array
(``items[].locations[].url``).  An occurrence of a path is a row for a
top-level field, otherwise a non-NULL element of its innermost enclosing
array within non-NULL parents; a NULL struct on the way makes the field
NULL there.  Tasks walk the columns of many records at once and add up
equal values, so a profile scans and shuffles the table once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from vellum.operators.common import ranked

TYPE_NAMES = {StringType: "string", LongType: "bigint", BooleanType: "boolean"}


def _paths(dtype, steps=(), path=""):
    """Yield ``(path, steps, dtype)`` for every field below a struct; arrays yield before their elements."""
    if isinstance(dtype, StructType):
        for f in dtype.fields:
            sub = f"{path}.{f.name}" if path else f.name
            yield sub, steps + (f.name,), f.dataType
            yield from _paths(f.dataType, steps + (f.name,), sub)
    elif isinstance(dtype, ArrayType):
        yield from _paths(dtype.elementType, steps + ("[]",), path + "[]")


def leaf_paths(schema: StructType):
    """``(path, steps, type)`` of every non-struct, non-array field; array elements end in '[]'."""
    for path, steps, dtype in _paths(schema):
        if isinstance(dtype, ArrayType) and not isinstance(dtype.elementType, (StructType, ArrayType)):
            yield path + "[]", steps + ("[]",), dtype.elementType
        elif not isinstance(dtype, (StructType, ArrayType)):
            yield path, steps, dtype


def array_paths(schema: StructType):
    for path, steps, dtype in _paths(schema):
        if isinstance(dtype, ArrayType):
            yield path, steps, dtype


def _walk(column: pa.Array, path: str) -> Iterator[tuple[str, pa.Array]]:
    """``(path, occurrences)`` of a column and of everything below it."""
    if pa.types.is_struct(column.type):
        for i in range(column.type.num_fields):
            yield from _walk(pc.struct_field(column, [i]), f"{path}.{column.type.field(i).name}")
    else:
        yield path, column
        if pa.types.is_list(column.type):
            yield from _walk(column.flatten().drop_null(), path + "[]")


def _occurrences(df: DataFrame, arrays: bool) -> DataFrame:
    """``(path, value, n)`` of all leaves, or of all arrays with their sizes; rows that share an ``id`` count once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns):
                for path, found in _walk(column, name):
                    if pa.types.is_list(found.type) == arrays:
                        counts = pc.value_counts(pc.list_value_length(found) if arrays else found)
                        yield pa.RecordBatch.from_arrays([pa.array([path] * len(counts), pa.string()), counts.field(0).cast(pa.string()), counts.field(1)],
                                                         ["path", "value", "n"])

    return (df.dropDuplicates(["id"]).mapInArrow(count, "path string, value string, n long")
            .groupBy("path", "value").agg(F.sum("n").alias("n")))


def _leaf_table(spark: SparkSession, schema: StructType) -> DataFrame:
    rows = [(p, TYPE_NAMES.get(type(t), t.simpleString())) for p, _, t in leaf_paths(schema)]
    return spark.createDataFrame(rows, "path string, data_type string")


def value_counts(df: DataFrame) -> DataFrame:
    """``(path, value, n)``: how often each leaf path holds each value, as text (NULL kept)."""
    return _occurrences(df, arrays=False)


def data_dictionary(df: DataFrame, samples: int = 3) -> DataFrame:
    """Per leaf path: type, present and NULL occurrences, distinct values and the smallest samples."""
    counts = value_counts(df)
    stats = counts.groupBy("path").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("present"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    smallest = ranked(counts.where(F.col("value").isNotNull()), [F.asc("value")], samples, ["path"])
    picked = (smallest.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("s"))
              .select("path", F.transform("s", lambda x: x["value"]).alias("samples")))
    leaves = _leaf_table(df.sparkSession, df.schema)
    out = leaves.join(stats, "path", "left").join(picked, "path", "left")
    return out.select("path", "data_type",
                      F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                      F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                      F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                      F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))


def discover_enums(df: DataFrame, max_distinct: int = 20) -> DataFrame:
    """``(path, value, occurrences)`` of string leaf paths with 1..``max_distinct`` distinct values."""
    strings = [p for p, _, t in leaf_paths(df.schema) if isinstance(t, StringType)]
    counts = value_counts(df).where(F.col("value").isNotNull() & F.col("path").isin(strings))
    small = (counts.groupBy("path").agg(F.count(F.lit(1)).alias("d"))
             .where((F.col("d") >= 1) & (F.col("d") <= max_distinct)).select("path"))
    return counts.join(F.broadcast(small), "path").select("path", "value", F.col("n").alias("occurrences"))


def array_profile(df: DataFrame) -> DataFrame:
    """Per array path: NULL and empty occurrences, element total, min, mean and max size."""
    size, n = F.col("value").cast("int"), F.col("n")
    stats = _occurrences(df, arrays=True).groupBy("path").agg(
        F.sum(F.when(size.isNull(), n)).alias("nulls"), F.sum(F.when(size == 0, n)).alias("empties"),
        F.sum(size * n).alias("elements"), F.min(size).alias("min_size"),
        F.try_divide(F.sum(size * n), F.sum(F.when(size.isNotNull(), n))).alias("mean_size"), F.max(size).alias("max_size"))
    names = [p for p, _, _ in array_paths(df.schema)]
    listed = df.sparkSession.createDataFrame([(p,) for p in names], "path string")
    out = listed.join(stats, "path", "left")
    return out.select("path", F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                      F.coalesce("empties", F.lit(0)).cast("bigint").alias("empties"),
                      F.coalesce("elements", F.lit(0)).cast("bigint").alias("elements"),
                      F.col("min_size").cast("int"), F.col("mean_size").cast("double"), F.col("max_size").cast("int"))
