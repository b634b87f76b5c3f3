"""Measures against a plain count, the model's probabilities, and bands that reject odd texts."""

import random

import numpy as np

from vellum.llm import perplexity
from vellum.llm.kneser_ney import Model, chances


def _plain(text):
    words = (text or "").encode().split()
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
    lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_measures_like_a_plain_count(table, odd_texts):
    draw = random.Random(9)
    texts = ["".join(draw.choices(["a ", "b ", "Ü ", "a\n", "\n", "c# ", "|"], k=draw.randint(0, 60))) for _ in range(150)]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + [r for r in odd_texts if len(r[1] or "") < 1000 and r[0] != 5]
    got = sorted(((r["doc_id"], *(r[m] for m in perplexity.MEASURES)) for r in perplexity.assess(table(rows)).collect()), key=repr)
    assert got == sorted(((i, *_plain(t)) for i, t in rows), key=repr)


def test_probabilities_sum_to_one():
    draw = np.random.default_rng(1)
    text = draw.choice(np.frombuffer(b"abcd ", np.uint8), 3000, p=[.4, .3, .1, .05, .15]).astype(np.int64)
    keys, counts = np.unique(text[:-2] << 16 | text[1:-1] << 8 | text[2:], return_counts=True)
    model = Model(keys, counts, 3)
    for history in (keys[3] >> 8, (ord("z") << 8) | ord("a"), 0x7A7A):
        assert abs((10 ** model.log10((history << 8) | np.arange(256))).sum() - 1) < 1e-6


def test_tables_of_any_size_give_the_same_values(spark, table, odd_texts):
    draw = random.Random(12)
    parts = ["ka", "lo", "Ü", "ten", "sur", "ba"]
    rows = odd_texts + [(100 + i, " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(60))) for i in range(60)]
    documents = table(rows)

    def values(most):
        found = perplexity.log_perplexity(documents, 4, most).select("doc_id", "n_words", "word_chars", "perplexity").collect()
        return sorted(((*r[:3], round(r[3], 9)) for r in found), key=repr)

    assert values(1_000_000) == values(20) == values(0)


def test_chances_like_those_of_the_small_model(spark):
    draw = np.random.default_rng(2)
    text = draw.choice(np.frombuffer(b"abcdefgh ", np.uint8), 4000).astype(np.int64)
    keys, counts = np.unique(text[:-2] << 16 | text[1:-1] << 8 | text[2:], return_counts=True)
    rows = spark.createDataFrame(list(zip(keys.tolist(), counts.tolist())), "gram long, n long")
    found = {r["gram"]: r["chance"] for r in chances(rows, 3).collect()}
    assert np.allclose([found[k] for k in keys.tolist()], Model(keys, counts, 3).log10(keys), atol=1e-9)


def test_bands_reject_odd_texts(table, odd_texts):
    draw = random.Random(10)
    parts = ["ka", "lo", "mi", "ten", "sur", "ba"]
    rows = [(i, " ".join("".join(draw.choices(parts, k=3)) for _ in range(150))) for i in range(200)]
    rows += [(1000 + i, " ".join("".join(draw.choices("qxzjkvw#%$", k=7)) for _ in range(150))) for i in range(4)]
    got = {r["doc_id"]: r["kept"] for r in perplexity.assess(table(rows)).collect()}
    assert sum(got[i] for i in range(200)) >= 198 and not any(got[1000 + i] for i in range(4))
    assert perplexity.assess(table(odd_texts)).count() == len(odd_texts)
    assert perplexity.assess(table([])).count() == 0
