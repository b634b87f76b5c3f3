"""Fetching manifests and writing one file per manifest, with bounded retries.

This is the one place where Python runs inside tasks: HTTP requests and file
writes have no SQL equivalent.  Work is spread by hashing URLs over a chosen
number of partitions, which also bounds how many requests run at once.
Every other step (choosing URLs, joining results back, logging) stays in
the JVM.
"""

from __future__ import annotations

import sys
import time
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

# Functions below run inside Python workers; ship them by value so workers
# need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, status string, http_status int, attempts int, error string, body binary"
WRITE_SCHEMA = "filename string, bytes bigint"


def http_fetch(url: str, timeout: float) -> tuple[int, bytes]:
    """GET ``url`` and return (HTTP status, body); network errors raise."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, b""


def fetch_one(fetcher, url: str, attempts: int, timeout: float, pause: float):
    """Try ``url`` up to ``attempts`` times: a 404 stops at once, other errors retry.

    Returns (status, http_status, attempts_used, error, body); status is
    'ok', 'not_found' or 'failed'.  No failure escapes.
    """
    http, error = None, None
    for attempt in range(1, attempts + 1):
        try:
            http, body = fetcher(url, timeout)
            if http == 200:
                body = body.encode() if isinstance(body, str) else body
                return "ok", http, attempt, None, body
            if http == 404:
                return "not_found", http, attempt, "HTTP 404", None
            error = f"HTTP {http}"
        except Exception as exc:  # every network failure is logged, never raised
            http, error = None, f"{type(exc).__name__}: {exc}"[:500]
        if attempt < attempts and pause:
            time.sleep(pause)
    return "failed", http, attempts, error, None


def fetch_manifests(urls: DataFrame, fetcher=http_fetch, attempts: int = 3, timeout: float = 10.0,
                    pause: float = 1.0, partitions: int | None = None) -> DataFrame:
    """Fetch each distinct url once and join the outcome back to every row naming it.

    Adds ``filename`` (``<id>_<last url segment>.json``), ``status``,
    ``http_status``, ``attempts``, ``error`` and ``body``.  The result should be
    written once (see :func:`write_fetch_log`) before anything reads it, since
    recomputing it would fetch again.
    """
    distinct = urls.select("url").distinct()
    # A given number of partitions is kept, so a short list of URLs still spreads over the cluster.
    distinct = distinct.repartition(partitions or urls.sparkSession.sparkContext.defaultParallelism, "url")

    def run(batches):
        for pdf in batches:
            for at in range(0, len(pdf), 20):  # few bodies in memory at a time
                rows = [(u, *fetch_one(fetcher, u, attempts, timeout, pause)) for u in pdf["url"][at:at + 20]]
                yield pd.DataFrame(rows, columns=["url", "status", "http_status", "attempts", "error", "body"])

    fetched = distinct.mapInPandas(run, FETCH_SCHEMA)
    return urls.join(fetched, "url").withColumn("filename", manifest_filename(F.col("id"), F.col("url")))


def exists(spark, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where))


def manifest_filename(work_id, url):
    """``<work id>_<last url segment>.json``, trailing slashes ignored."""
    segment = F.regexp_extract(F.regexp_replace(url, "/+$", ""), r"[^/]*$", 0)
    return F.concat(work_id, F.lit("_"), segment, F.lit(".json"))


def write_manifest_files(fetched: DataFrame, folder: str) -> DataFrame:
    """Write each fetched body to ``folder/<filename>``; a failure leaves ``{}``.

    Each file is written under a temporary name and then renamed, so a task
    that is re-run after a lost executor never leaves a half-written file.
    Returns ``(filename, bytes)`` of the files written.
    """
    def write(batches):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            sizes = []
            for name, body, status in zip(pdf["filename"], pdf["body"], pdf["status"]):
                data = bytes(body) if status == "ok" and body is not None else b"{}"
                tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, f"{base}/{name}")
                sizes.append(len(data))
            yield pd.DataFrame({"filename": pdf["filename"], "bytes": sizes})

    return fetched.select("filename", "body", "status").mapInPandas(write, WRITE_SCHEMA)
