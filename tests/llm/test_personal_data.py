"""Patterns against their regular expressions, the tagger on held-out text, and odd rows.  All data is made up."""

import random
import re

import numpy as np
import pytest

from vellum.llm import personal_data as P
from vellum.llm.tagger import Tagger

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def test_shapes_are_the_plain_matches():
    draw = random.Random(1)
    parts = ["a", ".", "@", "1", "23", " ", "-", "+", "(", ")", "x.y", "\n", "é", "1.2.3.4", "٣"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        want = sorted((m.start(), m.end(), k) for k, p in enumerate(PLAIN) for m in re.finditer(p, text))
        assert sorted(P.shapes(text)) == want, repr(text)


def test_exact_checks():
    text = "a@b.co 300.1.1.1 255.0.0.1 4111 1111 1111 1111 4111 1111 1111 1112 +1 (017) 555-7713 +1 234"
    assert P.written(P.patterns("x 4111-1111-1111-1111, 300.1.1.1 or 255.0.0.1; a@b.co +1 (017) 555-7713 +1 234")) == \
        "card:2:21,ip:36:45,email:47:53,phone:54:71"
    assert [k for *_, k in P.patterns(text)] == [0, 1, 3]  # two cards side by side are one failing match


def test_slopes_match_small_changes():
    tagger = Tagger(2, hidden=3)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    draw = np.random.default_rng(0)
    chars, tags = draw.integers(0, 20, (4, 7)), draw.integers(0, 5, (4, 7))
    _, slopes = tagger.slopes(chars, tags)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), weight.shape)
        losses = []
        for change in (1e-4, -2e-4):
            weight[at] += change
            losses.append(tagger.slopes(chars, tags)[0])
        weight[at] += 1e-4
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-2)


def _made_up(draw, i):
    value = f"+{draw.randint(1, 9)} ({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)}" if i % 2 \
        else f"u{draw.randint(1, 99)}@mail{draw.randint(1, 9)}.example.com"
    words = draw.choices(["ton", "rela", "is", "ma", "vere", "no.", "42"], k=8)
    return " ".join([*words[:4], value, *words[4:]])


def test_tagger_adds_what_the_patterns_miss():
    draw = random.Random(2)
    tagger = P.fit([P.labelled(_made_up(draw, i // 2), i) for i in range(800)])
    hits = 0
    for i in range(40):
        text = "ton rela " * (i * 7) + f"is ma ({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)} vere no."
        own, every = P.find(tagger, [text])[0]
        hits += not own and [(text[a:b], k) for a, b, k in every] == [(text[-23:-9], 3)]
    assert hits >= 34
    text = _made_up(draw, 0)
    own, every = P.find(tagger, [text])[0]
    assert own == every and len(own) == 1


def test_windows_are_reconciled():
    cut = [(10, 48, 0, False, True), (20, 70, 0, True, False), (60, 66, 1, False, False), (80, 90, 2, False, False)]
    assert P.reconcile(cut) == [(10, 70, 0), (80, 90, 2)]


def test_odd_rows(table, odd_texts):
    documents = table([*odd_texts, (50, "1" * 60_000), (51, "1 " * 20_000 + "@" * 5_000), (52, "a@b.co")])
    tagger = P.fit(P.labelled_windows(documents), epochs=1)
    got = {r["doc_id"]: r["f"] for r in documents.select("doc_id", P.personal_data(documents, tagger).alias("f")).collect()}
    assert got[0]["spans"] == got[1]["base"] == "" and got[52]["base"] == "email:0:6" and got[52]["n_email"] == 1
    none = table([])
    assert none.select(P.personal_data(none, P.fit(P.labelled_windows(none)))).count() == 0
