"""Repaired conversations against a search of all edits; all turns here are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from vellum.llm import dialogue

TURN = "conv_id long, turn long, role string, text string, cost int, audit string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """``(cost, edits, repaired)`` by trying paths in order of cost, then of edits."""
    heap = [(0, "", 0, "", ())]
    done = set()
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, out
        if (at, last) in done:
            continue
        done.add((at, last))
        need = NEXT[last]
        name = {"u": "user", "a": "assistant"}[need]
        heapq.heappush(heap, (cost + 2, edits + "I", at, need, (*out, f"{name}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if role[:1] == need or (last == "" and role[:1] == "s"):
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (cost + 2 + more, edits + "R", at + 1, need, (*out, f"{name}:{text}")))
    raise AssertionError("no way found")


def plain(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, told, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))
        told.append((role, text, fault))
        if fault:
            counts[fault] += 1
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(told, told[1:]))
    cost, edits, out = cheapest(told)
    return gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("stretch", [2, 3, 32])
def test_same_as_search_of_all_edits(spark, stretch):
    draw = random.Random(stretch)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "日本語。", "Fine.\n", "a b c."] + [f"Line {i}." for i in range(20)]
    roles = ["user", "assistant"] * 6 + ["system", None, "tool", "usher", ""]
    talks = {i: [(draw.choice([None, *range(12)]) if draw.random() < 0.1 else t, draw.choice(roles), draw.choice(texts))
                 for t in range(draw.choice([1, 2, 3, 5, 8, 12]))] for i in range(150)}
    talks[500] = [(t, ("user", "assistant")[t % 2] if t % 7 else "user", f"Turn {t}" + "." * (t % 5 > 0)) for t in range(150)]
    talks[501] = [(None, "system", "x" * 200_000)]
    talks[502] = [(0, "user", "Same.")] * 4
    rows = [(i, *turn, 9, "x") for i, turns in talks.items() for turn in turns]
    found = dialogue.repair(spark.createDataFrame(rows, TURN).repartition(5), stretch).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {i: plain(turns) for i, turns in talks.items()}


def test_sound_conversation_is_kept(spark):
    rows = [(1, 0, "system", "Be brief.", 0, ""), (1, 1, "user", "Hello?", 0, ""), (1, 2, "assistant", "Hello.", 0, "")]
    found = dialogue.repair(spark.createDataFrame(rows, TURN)).first()
    assert (found["cost"], found["audit"]) == (0, "KKK")
    assert dialogue.repair(spark.createDataFrame([], TURN)).count() == 0


def test_long_conversation_is_repaired_in_stretches(spark):
    rows = [(1, t, "user" if t % 2 == 0 or t % 50 == 1 else "assistant", f"Turn {t}.", 0, "") for t in range(20_000)]
    found = dialogue.repair(spark.createDataFrame(rows, TURN)).first()
    assert found["cost"] == 2 * 400 and found["audit"].count("R") + found["audit"].count("I") == 400
