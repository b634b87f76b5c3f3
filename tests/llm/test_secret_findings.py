"""Secret findings on texts and credentials that are made up for the test."""

import random
from collections import Counter

from vellum.llm import secret_findings as S


def _texts(seed):
    draw = random.Random(seed)
    rows = []
    for i in range(160):
        value = "".join(draw.choices("0123456789abcdefGHIJKLMNOP", k=draw.randint(24, 40)))
        odd = draw.choice(["src/main/java/readers/Config.java", "internationalisation-of-names", "12345678901234567890"])
        rows.append((i, f"some words here api_{draw.choice(['key', 'token'])} = \"{value}\" then {odd} and more" if i % 2
                     else f"see {odd} for the rest of it"))
    return rows


def test_finds_secrets_and_drops_false_alarms(table):
    rows = _texts(1)
    got = {(r["doc_id"], r["start"], r["value"]) for r in S.secrets(table(rows)).collect()}
    want = {(i, t.index('"') + 1, t.split('"')[1]) for i, t in rows if '"' in t}
    assert got == want


def test_finds_values_right_after_an_equals_sign(table):
    draw, rows, want = random.Random(2), [], set()
    for i in range(160):
        value = "".join(draw.choices("0123456789abcdefGHIJKLMNOP", k=draw.randint(20, 40)))
        before = draw.choice(["API_KEY=", "export AWS_SECRET_ACCESS_KEY=", "https://example.org/a?token=", "NAME=x\nSERVICE_ACCOUNT_TOKEN="])
        rows.append((i, f"{before}{value}\nsee src/main/java/readers/Config.java" if i % 2 else "see internationalisation-of-names"))
        if i % 2:
            want.add((i, len(before), value))
    assert {(r["doc_id"], r["start"], r["value"]) for r in S.secrets(table(rows)).collect()} == want


def test_finds_keys_that_stand_alone(table):
    draw, rows = random.Random(3), []
    others = ["src/main/java/readers/Config.java", "internationalisation-of-names", "12345678901234567890",
              "https-example-org-a-long-address", "ABCDEFGHIJKLMNOPQRSTUV"]
    for i in range(400):
        value = "".join(draw.choices("0123456789abcdefGHIJKLMNOP", k=draw.randint(24, 40)))
        rest = " ".join(draw.choices("and then more of this or that is what works for the rest".split(), k=6))
        rows.append((i, [f'api_key = "{value}" {rest}', f"try {value} {rest}", f"see {draw.choice(others)} {rest}", f"{rest} {draw.choice(others)} {rest}"][i % 4]))
    found = Counter(r["doc_id"] % 4 for r in S.secrets(table(rows)).collect())
    assert found[0] == 100 and found[1] >= 90 and found.keys() == {0, 1}


def test_candidates_have_their_places(table, odd_texts):
    text = "ä abcdefghijklmnop1234 then abcdefghijklmnop1234, end 🙂 ABCDEFGHIJKLMNOPQRST=="
    rows = [(100, text), (101, text), (101, text), *odd_texts]
    found = S.candidates(table(rows)).where("doc_id >= 100").collect()
    assert len(found) == 9
    for r in found:
        assert text[r["start"]:].startswith(r["value"]) and text[:r["start"]].endswith(r["before"])


def test_odd_rows(table, odd_texts):
    assert S.secrets(table(odd_texts)).count() == 0
    assert S.secrets(table([])).count() == 0
