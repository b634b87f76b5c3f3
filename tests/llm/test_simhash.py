"""Fingerprints and groups against brute force over all pairs."""

import random

import xxhash

from vellum.llm import simhash
from vellum.operators.components import components


def _plain(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(values, linked):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_groups_like_all_pairs(table):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "Two words", "two WORDS", " "]
    for _ in range(40):
        base = draw.choices(words, k=draw.randint(3, 400))
        for _ in range(draw.choice([1, 1, 2, 6])):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(table(texts)).collect()}
    prints = [_plain(t) for t in texts]
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == _roots(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert all(r["stays"] == (i == r["component_id"]) for i, r in got.items())


def test_crowded_blocks_lose_no_link(spark):
    draw = random.Random(6)
    centre = draw.getrandbits(64)
    values = {centre}
    for _ in range(150):  # a cloud of fingerprints around one, with links of 1 and 2 bits
        values.add(draw.choice(sorted(values)) ^ (1 << draw.randrange(64)) ^ (draw.randrange(2) << draw.randrange(64)))
    values |= {draw.getrandbits(64) for _ in range(20)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long"), 2, crowd=4)
    assert all((r["a"] ^ r["b"]).bit_count() <= 2 or ((r["a"] ^ r["b"]) % (1 << 64)).bit_count() <= 2 for r in links.collect())
    got = {r["node"]: r["root"] for r in components(links).collect()}
    want = _roots(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    assert [got.get(v, v) for v in signed] == [signed[r] for r in want]


def test_crowded_blocks_link_one_bit_neighbours(spark):
    draw = random.Random(7)
    values = {0}
    for _ in range(150):  # all in one block; some a bit apart, some two
        values.add(draw.choice(sorted(values)) ^ (1 << draw.randrange(12)) ^ (draw.randrange(2) << draw.randrange(12)))
    values = sorted(values)
    links = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), 1, crowd=4)
    assert {tuple(r) for r in links.collect()} == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() == 1}


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (901, 902)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(chain).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {901: 900, 902: 900}


def test_one_row_stays_for_each_group(table, odd_texts):
    documents = table(odd_texts)
    kept = simhash.one_of_each(documents)
    assert kept.columns == documents.columns
    groups = {(r["doc_id"] is None, r["component_id"], r["fingerprint"]) for r in simhash.near_duplicates(documents).collect() if r["stays"]}
    assert kept.count() == len(groups)
    assert simhash.one_of_each(table([])).count() == 0
