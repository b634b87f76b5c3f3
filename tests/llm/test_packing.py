"""Packing: the same ids as the tokenizer gives for whole texts, no gaps or overlaps, few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vellum.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_wordwise_ids_are_those_of_whole_texts(whole):
    draw = random.Random(7)
    encoder = packing.WordwiseEncoder(open(FILE, encoding="utf-8").read(), room=50)
    parts = ["a", " ", "  ", "\n", "\t", "it's", "Straße", " ", " ", "\x1f", "42", "!!", "日本", " x", "y ", "\r\n", "'", "🙂", "\x85", "<|endoftext|>"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole(text), repr(text)


def test_pieces_fill_sequences_without_gaps(table, odd_texts, whole):
    rows = [*odd_texts, *((100 + i, "lorem ipsum dolor " * (i * i % 97)) for i in range(120))]
    found = packing.pack(table(rows), FILE, capacity=128, rows_per_group=20).collect()
    want = defaultdict(int)
    for i, text in rows:
        ids = [*whole(text), 2]
        start, size = 0, len(ids) % 128 or 128
        piece = 0
        while start < len(ids):
            want[i, piece, start, size, zlib.crc32(np.array(ids[start:start + size], "<u4").tobytes())] += 1
            start, size, piece = start + size, 128, piece + 1
    for r in found:
        want[tuple(r)[:5]] -= 1
    assert not any(want.values())
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and sum(n for _, n in parts) <= 128
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
    assert len(sequences) <= 1.05 * sum(r["length"] for r in found) / 128 + 1
    assert packing.pack(table([]), FILE).count() == 0


def test_plan_is_best_fit_decreasing():
    draw = random.Random(8)
    lengths = [draw.randint(1, 60) for _ in range(500)]
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(60 - length)
    slots = packing.best_fit([(n, lengths.count(n)) for n in set(lengths)], 60)
    assert slots[:, 2].sum() == 500
    assert max(first + n for _, _, n, first, _ in slots) == len(rooms)
