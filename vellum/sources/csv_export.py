"""CSV export of relational tables that resumes after a stop."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Jobs submitted at once when writing many small tables; each still runs on the whole cluster.
CONCURRENT_WRITES = 8


def run_concurrently(actions, workers: int = CONCURRENT_WRITES) -> list:
    """Run independent Spark actions from a few threads so small jobs overlap instead of queueing."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]


# Strings come back exactly: spaces at the edges, quotes, backslashes and line breaks included.
EXACT_CSV = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}


def version(spark: SparkSession, path: str) -> str:
    """A text that changes when the files of a table do."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
    return ",".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files))


def finished(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a committed Spark write (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> list[tuple[str, str, bool]]:
    """Write each table to ``folder/<name>`` as CSV with a header line.

    A table whose folder already holds a committed write is skipped, so an
    export stopped part-way resumes where it stopped.  Returns
    ``(table_name, path, skipped)`` per table.
    """
    def export(name: str, df: DataFrame) -> tuple[str, str, bool]:
        path = f"{folder}/{name}"
        if finished(spark, path):
            return name, path, True
        df.write.mode("overwrite").options(**EXACT_CSV).csv(path)
        return name, path, False

    return run_concurrently([lambda n=name, d=df: export(n, d) for name, df in tables.items()])
