"""Repeated lines against a plain count over all documents."""

import random
from collections import defaultdict

import pytest

from vellum.llm import line_dedup

WHITE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def _expected(rows, least, keep_first):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if _key(line):
                holders[_key(line)].add((i is None, i or 0, text))
    out = []
    for i, text in rows:
        lines, kept, seen = (text or "").split("\n"), [], set()
        for line in lines:
            key = _key(line)
            common = len(holders[key]) >= least
            first = keep_first and common and min(holders[key])[:2] == (i is None, i or 0) and key not in seen
            seen.add(key)
            if not common or first:
                kept.append(line)
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("most_bits", [1 << 20, 1 << 10])
def test_like_a_plain_count(table, keep_first, most_bits):
    draw = random.Random(4)
    pool = ["Common line", " common LINE\t", "ÄRGER", "ärger", "", "  ", "rare one", "x" * 3000, "tie", "Tie"]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randint(0, 12)) + [f"own {i}"] * (i % 3))) for i in range(60)]
    rows += [(100, None), (None, "common line\nno id"), (101, "\r\ncommon line\r\n")]
    found = line_dedup.drop_repeated_lines(table(rows), min_documents=12, keep_first=keep_first, most_bits=most_bits)
    got = sorted(((r["doc_id"], r["_lines"], r["_dropped"], r["text"]) for r in found.collect()), key=repr)
    assert got == _expected(rows, 12, keep_first)
    assert set(found.columns) == {*table(rows).columns, "_lines", "_dropped"}


def test_odd_rows_stay(table, odd_texts):
    found = line_dedup.drop_repeated_lines(table(odd_texts), min_documents=2)
    assert found.count() == len(odd_texts)
    assert line_dedup.drop_repeated_lines(table([])).count() == 0
