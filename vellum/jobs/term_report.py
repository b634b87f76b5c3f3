"""Whole text job: flatten the catalogue, store it, and report the top terms of titles and descriptions.

Run it as::

    spark-submit -m vellum.jobs.term_report --input <catalogue folder> --output <folder>
    python -m vellum.jobs.term_report --input <catalogue folder> --output <folder>

The input folder holds ``works.parquet`` and ``stop_words.parquet``.  The
output folder receives ``works_text_flattened`` (overwritten), and
``top_terms_title`` and ``top_terms_description`` as Parquet tables.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.operators import flatten, terms
from vellum.sources.tables import read_table

FIELDS = ("title", "description")


def run(spark: SparkSession, root: str, output: str, k: int = 50, min_df: int = 5, size: int = 10_000) -> DataFrame:
    """Write the flattened table and both term lists under ``output``; return ``(field, rank, term, total_count)``."""
    flat_path = f"{output.rstrip('/')}/works_text_flattened"
    flatten.flatten_text(read_table(spark, root, "works")).write.mode("overwrite").parquet(flat_path)
    flat = spark.read.parquet(flat_path)
    stop = read_table(spark, root, "stop_words")
    parts = []
    for field in FIELDS:
        docs = flat.select("id", F.col(field).alias("text")).where(F.col("text").isNotNull() & (F.col("text") != ""))
        vocab = terms.build_vocabulary(terms.tokenize(docs, stop), min_df, size)
        top = terms.top_terms(vocab, k)
        path = f"{output.rstrip('/')}/top_terms_{field}"
        top.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).select(F.lit(field).alias("field"), "rank", "term", "total_count"))
    return reduce(DataFrame.unionByName, parts)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding works.parquet and stop_words.parquet")
    parser.add_argument("--output", required=True, help="folder for the flattened table and term lists")
    parser.add_argument("--top", type=int, default=50)
    args = parser.parse_args(argv)
    from vellum.session import build_session

    spark = build_session("vellum-term-report")
    run(spark, args.input, args.output, k=args.top).orderBy("field", "rank").show(2 * args.top, truncate=False)


if __name__ == "__main__":
    main()
