"""Anchors do not depend on what surrounds them, and documents find their next one."""

import random

from pyspark.sql import functions as F

from vellum.llm import syncmers


def test_anchors_survive_edits_elsewhere(table):
    draw = random.Random(12)
    words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    texts = [" ".join(words), " ".join(["new", "start", *words]), "\n".join(words[100:200]), " ".join(words), "a b", "a b ", None, ""]
    got = {r[0]: r[1] for r in table(texts).select("doc_id", syncmers.anchors(F.col("text"))).collect()}
    assert 0.35 < len(got[0]) / 400 < 0.65  # two of four inner runs lie at an edge
    assert got[0] == got[3] and got[1][-len(got[0]):] == got[0] or set(got[0]) <= set(got[1])
    assert set(got[2]) < set(got[0]) and len(got[2]) > 30
    assert len(got[4]) == 1 and got[4] == got[5] and got[6] == got[7] == []


def test_short_texts_differ(table):
    texts = [" ".join(f"w{i}x{j}" for j in range(n)) for n in (4, 5, 6, 7) for i in range(30 * n, 30 * n + 30)]
    got = [tuple(r[0]) for r in table(texts).select(syncmers.anchors(F.col("text"))).collect()]
    assert all(got) and len(set(got)) == len(texts)


def test_likeness(table):
    a, b = F.array(F.lit(1), F.lit(2), F.lit(2)), F.array(F.lit(2), F.lit(3))
    none = F.array().cast("array<int>")
    row = table(["x"]).select(syncmers.likeness(a, b), syncmers.likeness(a, a), syncmers.likeness(a, none), syncmers.likeness(none, none)).first()
    assert [round(x, 3) for x in row] == [0.333, 1.0, 0.0, 1.0]


def test_likeness_counts_anchors_in_order(spark):
    draw = random.Random(13)
    rows = [([*range(50, 100), *range(50)], list(range(100)))]
    for _ in range(150):
        n = draw.randint(0, 14)
        rows.append((draw.sample(range(16), n), draw.sample(range(16), draw.randint(0, 16))))
    got = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a array<long>, b array<long>").select(
        "i", syncmers.likeness(F.col("a"), F.col("b"))).collect()
    for i, value in got:
        a, b = rows[i]
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for x in range(len(a)):
            for y in range(len(b)):
                longest[x + 1][y + 1] = longest[x][y] + 1 if a[x] == b[y] else max(longest[x][y + 1], longest[x + 1][y])
        either = len({*a, *b})
        assert abs(value - (longest[-1][-1] / either if either else 1)) < 1e-9


def test_texts_without_spaces(table):
    draw = random.Random(14)
    a, b = ("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(600)) for _ in range(2))
    got = {r[0]: r[1] for r in table([a, a[:300] + b[:300], b, a[300:] + a[:300]]).select("doc_id", syncmers.anchors(F.col("text"))).collect()}
    pairs = table(["x"]).select(*[syncmers.likeness(F.array(*map(F.lit, got[0])), F.array(*map(F.lit, got[i]))) for i in (1, 2, 3)]).first()
    assert 0.2 < pairs[0] < 0.45 and pairs[1] == 0 and 0.35 < pairs[2] < 0.65


def test_next_document(table, odd_texts):
    rows = [(7 * i - 50, f"text {i}") for i in range(200)]
    for per_range in (5, 1000):
        got = {r["doc_id"]: r["next_text"] for r in syncmers.with_next(table(rows), per_range).collect()}
        ordered = sorted(rows, reverse=True)
        assert got == {a[0]: b[1] for a, b in zip(ordered, ordered[1:] + ordered[:1])}
    found = syncmers.with_next(table(odd_texts), 3).collect()
    assert len(found) == len(odd_texts) and all(r["next_text"] is not None for r in found)
    assert sorted(r["next_text"] for r in found) == sorted(t or "" for _, t in odd_texts)
    assert syncmers.with_next(table([])).count() == 0
