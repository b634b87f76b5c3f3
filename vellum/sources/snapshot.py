"""Loading raw JSON-lines snapshots: validation, quarantine, newest-version selection and merge.

A line is valid when, trimmed, it is one JSON object whose ``id`` is a
string that is not blank, and whose values fit the works column types:
string fields take any JSON scalar, bigint fields integers, boolean fields
booleans, arrays arrays and structs objects; null fits anything, absent keys
are NULL and unknown keys are ignored.  Tasks parse and check each line once,
over Arrow batches; there is no inference pass.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StringType, StructType

from vellum.operators.common import spread
from vellum.schema import works_ddl, works_schema

WHITE_SPACE = " \t\n\x0b\x0c\r"
SNAPSHOT_DATE = r"delta-([0-9]{4}-[0-9]{2}-[0-9]{2})"


def read_snapshot(spark, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Works or images from (gzipped) JSON lines; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def snapshot_to_parquet(df: DataFrame, path: str, files: int = 16) -> None:
    """Spread rows round-robin over ``files`` tasks and overwrite ``path`` with one file each."""
    df.repartition(files).write.mode("overwrite").parquet(path)


def fits(value, dtype: DataType) -> bool:
    """Whether a parsed JSON value fits a column type."""
    if value is None:
        return True
    if isinstance(dtype, StringType):
        return not isinstance(value, (dict, list))
    if isinstance(dtype, LongType):
        return type(value) is int and -1 << 63 <= value < 1 << 63
    if isinstance(dtype, BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, ArrayType):
        return isinstance(value, list) and all(fits(x, dtype.elementType) for x in value)
    if isinstance(dtype, StructType):
        return isinstance(value, dict) and all(fits(value.get(f.name), f.dataType) for f in dtype.fields)
    raise TypeError(f"no JSON rule for {dtype.simpleString()}")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def check_line(line: str, schema: StructType) -> tuple[bool, str | None, bool]:
    """Whether a line is one JSON object, its ``id`` if that is a string, and whether its values fit."""
    try:
        record = json.loads(line, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False, None, False
    if not isinstance(record, dict):
        return False, None, False
    name = record.get("id")
    return True, name.encode("utf-8", "replace").decode() if isinstance(name, str) else None, fits(record, schema)


def classify_lines(lines: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Add ``reason`` (NULL for valid lines), ``id`` and ``snapshot_date`` to each snapshot line.

    Reasons: 'not_json' when the trimmed line is not one JSON object;
    'missing_id' when ``id`` is absent, null, not a string or blank;
    'bad_type' when a value does not fit its column type.  A small input in one
    piece is spread over all tasks first.
    """
    schema = schema or works_schema()

    @F.arrow_udf("struct<is_object: boolean, id: string, fits: boolean>")
    def check(column: pa.Array) -> pa.Array:
        texts = (b"" if x is None else x for x in column.cast(pa.binary()).to_pylist())
        found = [check_line(x.decode("utf-8", "replace"), schema) for x in texts]
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(zip(*found) if found else [()] * 3, (pa.bool_(), pa.string(), pa.bool_()))],
                                          ["is_object", "id", "fits"])

    # Trim every kind of white space, not only spaces as SQL trim does.
    staged = spread(lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))), "line_no").withColumn("_c", check("line"))
    reason = (F.when(~F.col("_c.is_object"), "not_json")
              .when(~F.coalesce(F.regexp_like("_c.id", F.lit(r"(?U)\S")), F.lit(False)), "missing_id")
              .when(~F.col("_c.fits"), "bad_type"))
    return staged.select("file", "line_no", "line", reason.alias("reason"), F.when(reason.isNull(), F.col("_c.id")).alias("id"),
                         F.regexp_extract("file", SNAPSHOT_DATE, 1).alias("snapshot_date"))


def quarantine(classified: DataFrame) -> DataFrame:
    """``(file, line_no, reason)`` of every line that cannot be loaded."""
    return classified.where(F.col("reason").isNotNull()).select("file", "line_no", "reason")


def newest_lines(classified: DataFrame) -> DataFrame:
    """``(id, file, line_no, line)``: the winning valid line of each id.

    The latest snapshot date wins, then the greater file, then the higher
    line number; the choice is a struct maximum, one hash aggregation.
    """
    valid = classified.where(F.col("reason").isNull())
    best = valid.groupBy("id").agg(F.max(F.struct("snapshot_date", "file", "line_no", "line")).alias("w"))
    return best.select("id", "w.file", "w.line_no", "w.line")


def parse_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """Whole works records parsed from validated lines with the explicit works schema."""
    return lines.select(F.from_json(F.col(column), f"struct<{works_ddl()}>").alias("r")).select("r.*")


def merge_records(current: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace or add records by id.

    Returns ``(table, provenance)``: the merged works table (each id once)
    and ``(id, origin, file, line_no)`` telling where each record came from.
    """
    current = current.dropDuplicates(["id"])
    keys = winners.select("id", "file", "line_no")
    kept = current.join(keys.select("id"), "id", "left_anti")
    table = kept.unionByName(parse_records(winners))
    provenance = (kept.select("id", F.lit("works").alias("origin"), F.lit(None).cast("string").alias("file"),
                              F.lit(None).cast("bigint").alias("line_no"))
                  .unionByName(keys.select("id", F.lit("snapshot").alias("origin"), "file", "line_no")))
    return table, provenance


def record_changes(works: DataFrame, winners: DataFrame) -> DataFrame:
    """``(id, change, changed_columns)``: what the winning lines of :func:`newest_lines` change in ``works``.

    ``change`` is 'added' for an id that ``works`` lacks, 'same' if every column is equal,
    else 'changed', with the names of the columns that differ.  Columns compare as typed
    values, so key order, escapes and unknown keys of a line do not count.  Copies of a work
    are dropped after the comparison, when rows are narrow.
    """
    current = works.select("id", F.struct(*works.columns).alias("old"))
    new = winners.select("id", F.from_json("line", works.schema).alias("new"))
    differing = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in sorted(works.columns)]
    compared = new.join(current, "id", "left").select(
        "id", F.col("old").isNull().alias("added"), F.array_compact(F.array(*differing)).alias("columns"))
    change = F.when(F.col("added"), "added").when(F.size("columns") == 0, "same").otherwise("changed")
    none = F.array().cast("array<string>")
    return compared.select("id", change.alias("change"),
                           F.when(F.col("added"), none).otherwise(F.col("columns")).alias("changed_columns")).distinct()
