"""Lines that many documents repeat, found with two Bloom filters and confirmed exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vellum.llm import words as W
from vellum.llm.storage import small_side
from vellum.sources.intermediate import saved

SEGMENTS = 256
PROBES = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines(text: Column) -> Column:
    """A text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What is compared: the line without white space at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), _UPPER, _LOWER)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each hash within its segment, one row for each probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.array([(hashes + np.uint64(i) * step) % np.uint64(bits) for i in range(PROBES)], np.int64)


def twice_seen(documents: DataFrame, bits: int) -> dict[int, bytes]:
    """A Bloom filter of line hashes that occur at least twice, as up to ``SEGMENTS`` parts.

    Each hash belongs to one segment.  Tasks send every distinct hash once to the task
    that builds its segment, which sets the once-seen bits and, for a hash it finds there
    already, the twice-seen bits.  A line that the filter takes for another is checked exactly,
    and none is missed.
    """
    per_segment = bits // SEGMENTS

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes % SEGMENTS, pa.int32()), pa.array(hashes), pa.array(n > 1)],
                                             ["segment", "hash", "repeated"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            segments = batch.column("segment").to_numpy()
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            repeated = batch.column("repeated").to_numpy(zero_copy_only=False)
            for segment in np.unique(segments):
                own = segments == segment
                keys, at, n = np.unique(hashes[own], return_inverse=True, return_counts=True)
                again = (n > 1) | (np.bincount(at, repeated[own]) > 0)
                seen = once.setdefault(int(segment), np.zeros(per_segment, bool))
                places = _places(W.mix(keys), per_segment)
                again |= seen[places].all(axis=0)
                seen[places] = True
                if again.any():
                    twice.setdefault(int(segment), np.zeros(per_segment, bool))[places[:, again]] = True
        if twice:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(twice), pa.int32()), pa.array([np.packbits(x).tobytes() for x in twice.values()])],
                ["segment", "bits"])

    hashes = documents.select(F.transform(lines(F.col("text")), lambda x: F.xxhash64(line_key(x))))
    parts = (hashes.mapInArrow(distinct, "segment int, hash long, repeated boolean").repartition("segment")
             .mapInArrow(build, "segment int, bits binary").toArrow())
    return dict(zip(parts.column("segment").to_pylist(), parts.column("bits").to_pylist()))


def repeated_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False,
                   most_bits: int = 1 << 31) -> DataFrame:
    """``(doc_key, dropped)``: for each document with repeated lines, the positions of those to drop.

    A line is repeated if its key has at least ``min_chars`` characters and occurs in at
    least ``min_documents`` documents.  Only lines that the filter suspects are shuffled.  The filter
    has sixteen bits for each line, up to ``most_bits``, which is 256 MB; with over 130 million
    lines it suspects more and more lines that occur once.
    ``keep_first`` leaves such a line in the document with the smallest ``doc_id`` (null
    ids last), at its first place there.  ``doc_key`` is :func:`document_key`.
    """
    total = documents.agg(F.sum(1 + F.coalesce(F.char_length("text") - F.char_length(F.translate("text", "\n", "")), F.lit(0)))).first()[0] or 0
    filter_bits = min(most_bits, SEGMENTS * 8 * (1 + 2 * total // SEGMENTS))
    shared = documents.sparkSession.sparkContext.broadcast(twice_seen(documents, filter_bits))
    per_segment = filter_bits // SEGMENTS

    @F.arrow_udf("array<boolean>")
    def suspected(column: pa.Array) -> pa.Array:
        hashes = column.flatten().to_numpy()
        segments, out = hashes % SEGMENTS, np.zeros(len(hashes), bool)
        for segment in np.unique(segments):
            if (bits := shared.value.get(int(segment))) is not None:
                own = np.flatnonzero(segments == segment)
                places = _places(W.mix(hashes[own].view(np.uint64)), per_segment)
                seen = np.frombuffer(bits, np.uint8)
                out[own] = ((seen[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=0)
        sizes = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(out))

    keys = F.transform(lines(F.col("text")), line_key)
    marked = documents.select("doc_id", document_key().alias("doc_key"), keys.alias("keys")).withColumn(
        "marks", suspected(F.transform("keys", lambda x: F.xxhash64(x))))
    found = marked.select("doc_id", "doc_key", F.explode(F.filter(
        F.transform("keys", lambda x, i: F.struct(x.alias("key"), i.alias("line"))),
        lambda x: F.element_at("marks", x["line"] + 1))).alias("x"))
    found = saved(found.where(F.char_length("x.key") >= min_chars)
                  .groupBy(F.col("x.key").alias("key"), "doc_key")
                  .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "doc_key")).alias("name"),
                       F.sort_array(F.collect_set("x.line")).alias("at")), "lines")
    common = (found.groupBy("key").agg(F.count("*").alias("n"), F.min("name").alias("first"))
              .where(F.col("n") >= min_documents))
    drop = F.when(F.col("name") == F.col("first"), F.slice("at", 2, F.greatest(F.size("at") - 1, F.lit(0)))) \
        .otherwise(F.col("at")) if keep_first else F.col("at")
    return (found.join(small_side(saved(common, "common")), "key").groupBy("doc_key").agg(F.flatten(F.collect_list(drop)).alias("dropped"))
            .where(F.size("dropped") > 0))


def document_key() -> Column:
    """One document: rows with the same id and text count once."""
    return F.xxhash64("doc_id", "text")


def drop_repeated_lines(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``_lines`` and ``_dropped``, their numbers.

    The lines that stay are joined by newlines.  A text without repeated lines is unchanged;
    a null text becomes an empty one.
    """
    found = small_side(saved(repeated_lines(documents, **options), "dropped")).select(F.col("doc_key").alias("_doc_key"), F.col("dropped").alias("_at"))
    rows = documents.withColumn("_doc_key", document_key()).join(found, "_doc_key", "left")
    kept = F.array_join(F.filter(lines(F.col("text")), lambda x, i: ~F.array_contains("_at", i)), "\n")
    return (rows.withColumn("_lines", F.size(lines(F.col("text"))).cast("long"))
            .withColumn("_dropped", F.coalesce(F.size("_at"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_at").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept))
            .drop("_doc_key", "_at"))
