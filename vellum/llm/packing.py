"""Packing tokenised documents into training sequences, planned on counts of lengths."""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from vellum.sources.intermediate import saved

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# How this kind of tokenizer cuts a text before it merges bytes.
PIECES_OF_TEXT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merge_ranks(definition: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE tokenizer as bytes, whose ids are in the order of its merges.

    The file writes printable bytes as themselves and the others as characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    loaded = json.loads(definition)
    added = {token["content"] for token in loaded["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in loaded["model"]["vocab"].items() if token not in added}


class WordwiseEncoder:
    """Token ids of whole texts, with each distinct word encoded once.

    A byte-level BPE tokenizer never merges across the place where white space begins, so a
    text is encoded piece by piece, cut before single spaces, and the ids are joined.  New
    pieces go through the tokenizer's merges directly, which gives the same ids.  Where white
    space runs on, the cut would matter, and the tokenizer reads the text whole, as it does
    one that contains a token added to the vocabulary.
    """

    def __init__(self, definition: str, room: int = 200_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = tiktoken.Encoding("pieces", pat_str=PIECES_OF_TEXT, mergeable_ranks=merge_ranks(definition), special_tokens={})
        self.room, self.known = room, {}

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        pieces = text.split(" ")
        if any(not b or b[0].isspace() for b in pieces[1:]) and any(not a or a[-1].isspace() for a in pieces[:-1]) \
                or text[-1:] == " " or any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        known, out = self.known, [array("I", self.merges.encode_ordinary(pieces[0])).tobytes()]
        if len(known) > self.room:
            known.clear()
        for piece in pieces[1:]:
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = array("I", self.merges.encode_ordinary(" " + piece)).tobytes()
            out.append(ids)
        return b"".join(out)


_encoders: dict[int, WordwiseEncoder] = {}


def pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut what is longer than ``capacity``; the first piece takes the rest."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    key, shared = zlib.crc32(definition.encode()), documents.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordwiseEncoder(shared.value))
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py() or "") + end
                total = len(ids) // 4
                start, size = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    out.append((doc_id, piece, start, size, zlib.crc32(ids[4 * start:4 * (start + size)])))
                    start, size = start + size, capacity
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out) if out else [()] * 5,
                                                (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: Iterable[tuple[int, int]], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``(length, count)`` pairs, without looking at single pieces.

    Returns slots as rows ``(length, first rank, count, first sequence, offset)``: the pieces
    of this length with these ranks go to consecutive sequences, at this offset.  Sequences
    with equal room are handled as ranges, so the plan depends on the number of lengths.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    slots, sequences = [], 0
    for length, count in sorted(lengths, reverse=True):
        rank = 0
        fits = sorted(r for r, ranges in room.items() if r >= length and ranges)
        while rank < count:
            while fits and not room[fits[0]]:
                fits.pop(0)
            if fits:
                left = fits[0]
                first, n = room[left].pop()
                used = min(n, count - rank)
                if used < n:
                    room[left].append((first + used, n - used))
                slots.append((length, rank, used, first, capacity - left))
                rank += used
                if left - length:
                    room[left - length].append((first, used))
                    if left - length >= length:
                        fits = sorted({*fits, left - length})
                continue
            each = capacity // length
            for n, filled in (((count - rank) // each, each), (1, (count - rank) % each)):
                if n and filled:
                    for i in range(filled):
                        slots.append((length, rank, n, sequences, i * length))
                        rank += n
                    if capacity - filled * length:
                        room[capacity - filled * length].append((sequences, n))
                    sequences += n
    return np.array(slots, np.int64).reshape(-1, 5)


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
         rows_per_group: int = 50_000) -> DataFrame:
    """``documents`` cut into pieces with a place for each: ``sequence_id`` and ``offset``.

    Pieces are counted by length, the counts are packed, and each piece takes the slot that
    its rank among pieces of its length names.  One length may hold most pieces, so ranks are
    counted in hashed groups of about ``rows_per_group`` and continued from group to group.
    A null text counts as empty and gives one piece with only the end token; every row is
    packed, also repeated ones.
    """
    parts = saved(pieces(documents, tokenizer_file, capacity, end_id), "pieces")
    counts = [(r["length"], r["n"]) for r in parts.groupBy("length").agg(F.count("*").alias("n")).collect()]
    slots = best_fit(counts, capacity)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    shared = documents.sparkSession.sparkContext.broadcast(slots)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        table = shared.value
        starts = np.searchsorted(table[:, 0], length)
        at = np.searchsorted(_wide(table[:, 0], table[:, 1]), _wide(length, rank), "right") - 1
        at = np.maximum(at, starts)
        return pa.StructArray.from_arrays([pa.array(table[at, 3] + rank - table[at, 1]), pa.array(table[at, 4])],
                                          ["sequence_id", "offset"])

    groups = 1 + sum(n for _, n in counts) // rows_per_group
    salted = parts.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("length", "salt", F.coalesce(before, F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece"))
    ranked = salted.withColumn("own", own).join(sizes, ["length", "salt"])
    return (ranked.withColumn("slot", place("length", F.col("before") + F.col("own") - 1))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset"))


def _wide(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Length and rank as one sortable number."""
    return (length << 48) | rank
