"""The Bloom-filter model against exact counts."""

import math
import random
from collections import Counter

from vellum.llm import bloom_lm


def _tokens(text):
    return [*"".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split(), None]


def test_scores_like_exact_counts(table):
    draw = random.Random(3)
    words = [f"W{i}é" for i in range(80)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(80)], k=draw.randint(0, 60))) for _ in range(120)]
    texts += [None, "", "never seen words", "the same long passage of text again " * 3, "the same long passage of text again " * 3, "x" * 20_000]
    train = list(range(0, 100)) + [123]
    rows = table(texts)
    scored = bloom_lm.score(rows.select("doc_id", "text"), rows.where(rows.doc_id.isin(train)))
    got = {r["doc_id"]: r for r in scored.collect()}
    counts = Counter(t for i in train for t in _tokens(texts[i]))
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = _tokens(text)
        assert got[i]["n_tokens"] == len(tokens) and got[i]["train_tokens"] == n
        assert got[i]["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert math.isclose(got[i]["base_score"], sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
        assert got[i]["score"] <= 0
    held = range(100, 120)
    assert abs(sum(got[i]["score"] for i in held) / sum(got[i]["base_score"] for i in held) - 1) < 0.1
    assert got[124]["score"] > got[124]["base_score"] + 5  # a passage the model has counted


def test_a_small_filter_still_scores(table):
    rows = table([f"word{i} word{i % 7} common common text" for i in range(300)])
    model, exact = bloom_lm.fit(rows, most_bits=1 << 13, most_frequent=5)
    assert len(model.bits) * 8 <= (1 << 13) + 8 * bloom_lm.SEGMENTS and len(model.frequent_keys) <= 5
    assert exact.count() == 303


def test_a_stored_filter_gives_the_same_scores(table, odd_texts):
    rows = table([*odd_texts, *((100 + i, f"word{i} word{i % 7} common common text") for i in range(300))])
    train = rows.where("doc_id % 3 > 0")
    whole, stored = ([tuple(r) for r in bloom_lm.score(rows.select("doc_id", "text"), train, most).orderBy("doc_id", "score", "n_tokens").collect()]
                     for most in (1 << 29, 1 << 13))
    assert len(whole) == len(stored) == len(odd_texts) + 300
    for a, b in zip(whole, stored):
        assert a[:4] == b[:4] and all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a[4:], b[4:]))


def test_pairs_seen_once_count(table):
    rows = table([" ".join(f"w{(i * k) % 101}" for i in range(1, 101)) for k in range(1, 20)])
    seen, turned = rows.where("doc_id = 4"), table([(0, " ".join(f"w{(i * 50) % 101}" for i in range(1, 101)))])
    a, b = (bloom_lm.score(d.select("doc_id", "text"), rows).first()["score"] for d in (seen, turned))
    assert a > b + 20


def test_odd_rows(table, odd_texts):
    rows = table(odd_texts)
    assert bloom_lm.score(rows.select("doc_id", "text"), rows).count() == len(odd_texts)
    assert bloom_lm.score(rows.select("doc_id", "text"), rows.where("false")).where("n_known = 0").count() == len(odd_texts)
    assert bloom_lm.score(table([]), table([])).count() == 0
