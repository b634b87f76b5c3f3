"""One typed structure for JSON texts that differ in their fields."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DecimalType, DoubleType, FloatType, LongType, NullType, StringType,
                               StructField, StructType, _parse_datatype_string)

from vellum.functions.json_values import one_variant

# Keys of JSON objects compare exactly, and one that is repeated has its last value.
EXACT_KEYS = {"spark.sql.caseSensitive": "true", "spark.sql.variant.allowDuplicateKeys": "true"}
NAMES = {StringType: "string", LongType: "bigint", DoubleType: "double", BooleanType: "boolean"}


@contextmanager
def exact_keys(spark: SparkSession) -> Iterator[None]:
    """Settings for work on JSON keys, in force for what is planned and run inside."""
    before = {name: spark.conf.get(name) for name in EXACT_KEYS}
    try:
        for name, value in EXACT_KEYS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def json_object(text: Column) -> Column:
    """``text`` as a variant, NULL unless it is exactly one valid JSON object."""
    value = one_variant(text)
    return F.when(F.try_variant_get(value, "$", "struct<_probe:variant>").isNotNull(), value)


def _settled(dtype: DataType) -> DataType | None:
    """The column type for a merged type; None if it never holds a value."""
    if isinstance(dtype, StructType):
        fields = [StructField(f.name, kind) for f in dtype.fields if (kind := _settled(f.dataType)) is not None]
        return StructType(fields) if fields else None
    if isinstance(dtype, ArrayType):
        element = _settled(dtype.elementType)
        return None if element is None else ArrayType(element)
    if isinstance(dtype, NullType):
        return None
    if isinstance(dtype, (DecimalType, DoubleType, FloatType)):
        return DoubleType()
    return dtype if type(dtype) in NAMES else StringType()


def merged_schema(texts: DataFrame, column: str) -> StructType | None:
    """The structure that fits all texts that are JSON objects; call it inside :func:`exact_keys`.

    A place is boolean, bigint or double if all its values are, and otherwise string, also where
    objects, lists and single values meet.  Places that are always null or empty are left out.
    """
    found = texts.agg(F.schema_of_variant_agg(json_object(F.col(column)))).first()[0]
    if not found or not found.startswith("OBJECT"):
        return None
    # The merged type reads like a column type, but for the word for objects and names without quotes.
    quoted = re.sub(r"`(?:[^`]|``)*`|(\w+)(?=: )|OBJECT", lambda m: f"`{m[1]}`" if m[1] else m[0].replace("OBJECT", "STRUCT") if m[0][0] != "`" else m[0], found)
    return _settled(_parse_datatype_string(quoted))


def parsed(text: Column, schema: StructType) -> Column:
    """``text`` in the structure, NULL unless it is one JSON object."""
    return F.when(json_object(text).isNotNull(), F.from_json(text, schema, {"allowSingleQuotes": "false"}))


def _places(dtype: DataType, path: str = "") -> Iterator[tuple[str, DataType, Callable[[Column], Column]]]:
    """Every place that holds single values: its path, its type, and a test for a value there."""
    if isinstance(dtype, StructType):
        for f in dtype.fields:
            for below, kind, test in _places(f.dataType):
                yield f"{path}.{f.name}{below}", kind, lambda value, name=f.name, test=test: test(value.getField(name))
    elif isinstance(dtype, ArrayType):
        for below, kind, test in _places(dtype.elementType):
            yield f"{path}[]{below}", kind, lambda value, test=test: F.exists(value, lambda x: test(x))
    else:
        yield path, dtype, lambda value: value.isNotNull()


def place_counts(rows: DataFrame, column: str) -> list[tuple[str, str, int]]:
    """``(path, type, rows with a value)`` of every place in a parsed column."""
    places = list(_places(rows.schema[column].dataType))
    counts = rows.agg(*(F.count_if(test(F.col(column))).alias(f"c{i}") for i, (_, _, test) in enumerate(places))).first()
    return [(path.removeprefix("."), NAMES[type(kind)], n) for (path, kind, _), n in zip(places, counts)]
