"""Repair of conversations whose turns are blank, repeated, cut off or in an impossible order.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn.  Iterative-deepening A* finds the cheapest edits: a depth-first search that tries
edits in the order of their initials, under a cost bound that rises until a path is accepted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

# What each state still expects: a system or user turn, a user turn, an assistant turn, a user turn or the end.
START, OPENED, ASKED, ANSWERED = range(4)
AFTER = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
ENDS = (START, ANSWERED)
NAMES = {"u": "user", "a": "assistant"}
NEXT = {START: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}  # what a new or renamed turn can be in each state
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# From any state, an inserted and a deleted turn are enough to go on as from any other.
SPARE = INSERT + DELETE
ORDER = ("su", "ua", "au")
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def search(initials: str, faults: str, state: int, goals: Iterable[int], last: bool, most: int | None = None) -> tuple[int, str, int] | None:
    """``(cost, edits, end state)`` of the cheapest way from ``state`` through all turns to one of ``goals``.

    None if there is no way or each costs more than ``most``.

    ``faults`` has ``b`` for a turn that must go, ``t`` for one that was cut off and a space for a
    sound one.  Among equal costs the edits come first in ASCII order.  Turns are only added after
    the last one if ``last``.  A table keeps, for each place and state, the largest rest of a bound
    that has failed there, through all rounds.
    """
    goals, turns = frozenset(goals), len(initials)
    least = [0] * (turns + 1)  # no way past the turns from here on costs less
    for i in range(turns - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if faults[i] == "b" else TRUNCATED if faults[i] == "t" else 0)
    failed: dict[tuple[int, int], int] = {}
    bound = least[0]
    most = bound + (DELETE + INSERT) * (turns + 2) if most is None else most
    while bound <= most:
        over = most + 1
        stack, path = [(0, state, 0, 0, "")], []
        while stack:
            at, now, cost, depth, edit = stack.pop()
            del path[max(depth - 1, 0):]
            if edit:
                path.append(edit)
            if cost + least[at] > bound:
                over = min(over, cost + least[at])
                continue
            if at == turns and now in goals:
                return cost, "".join(path), now
            if failed.get((at, now), -1) >= bound - cost:
                continue
            # Whatever lies below either is accepted, which ends the search, or has failed with this rest.
            failed[at, now] = bound - cost
            steps = []
            if at < turns:
                extra = TRUNCATED if faults[at] == "t" else 0
                steps.append((at + 1, now, cost + DELETE, depth + 1, "D"))
            if at < turns or last:
                steps.append((at, AFTER[now, NEXT[now]], cost + INSERT, depth + 1, "I"))
            if at < turns and faults[at] != "b":
                if (kept := AFTER.get((now, initials[at]))) is not None:
                    steps.append((at + 1, kept, cost + extra, depth + 1, "K"))
                steps.append((at + 1, AFTER[now, NEXT[now]], cost + REROLE + extra, depth + 1, "R"))
            stack.extend(reversed(steps))
        bound = max(over, bound + 1)
    return None


class Repair:
    """One conversation, repaired while its turns arrive.

    Turns are searched in stretches of ``stretch``.  For each state that a stretch can end in, the
    cheapest edits up to there are kept with a running digest of the repaired turns, so a very long
    conversation needs memory for its edits but not for its texts.  ``best`` holds, by state, the cost,
    the place of the edits among those of all states in ASCII order, the edits as a chain of
    stretches, and the digest.
    """

    def __init__(self, stretch: int):
        self.stretch, self.turns = stretch, []
        self.best = {START: (0, 0, None, hashlib.sha256())}
        self.counts = dict.fromkeys(("b", "d", "t"), 0)
        self.illegal = self.distinct = 0
        self.first = self.previous = self.before = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.previous:
            self.distinct += 1
            self.first = turn if self.first is None else self.first
            self.previous = turn
        if fault in self.counts:
            self.counts[fault] += 1
        if self.before is not None and self.before + role[:1] not in ORDER:
            self.illegal += 1
        self.before = role[:1]
        if len(self.turns) == self.stretch:
            self.close(last=False)
        self.turns.append((role, text, "b" if fault == "d" else fault))

    def close(self, last: bool) -> None:
        """Carry the cheapest edits over the waiting turns."""
        initials = "".join(role[:1] or " " for role, _, _ in self.turns)
        faults = "".join(fault for _, _, fault in self.turns)
        found: dict[int, tuple[int, int, str, int]] = {}
        if not last:
            most = SPARE + min(cost + search(initials, faults, state, range(4), last)[0] for state, (cost, *_) in self.best.items())
        for state, (cost, place, *_) in self.best.items():
            for goals in ([ENDS] if last else [(s,) for s in range(4)]):
                way = search(initials, faults, state, goals, last, None if last else most - cost)
                if way is not None:
                    reached = (cost + way[0], place, way[1], state)
                    goal = -1 if last else way[2]
                    found[goal] = min(found.get(goal, reached), reached)
        places = sorted((place, own) for _, place, own, _ in found.values())
        self.best = {goal: (cost, places.index((place, own)), (self.best[state][2], own), self._digest(state, own))
                     for goal, (cost, place, own, state) in found.items()}
        self.turns = []

    def _digest(self, state: int, edits: str):
        digest, turns, begun = self.best[state][3].copy(), iter(self.turns), state != START
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(turns)[:2]
            if edit == "D":
                continue
            name = role if edit == "K" else NAMES[NEXT[state]]
            digest.update(f"{chr(10) if begun else ''}{name}:{text}".encode("utf-8", "surrogatepass"))
            begun, state = True, AFTER[state, name[:1]]
        return digest

    def result(self, conv_id: int | None) -> tuple:
        self.close(last=True)
        (cost, _, chain, digest), = self.best.values()
        edits = []
        while chain is not None:
            chain, own = chain
            edits.append(own)
        gaps = 0 if self.first is None else self.previous - self.first + 1 - self.distinct
        return conv_id, gaps, *self.counts.values(), self.illegal, cost, "".join(reversed(edits)), digest.hexdigest()


def blank(text: Column) -> Column:
    return ~F.regexp_like(text, F.lit(r"[^\x20\x09-\x0D]"))


def repair(turns: DataFrame, stretch: int = 32) -> DataFrame:
    """One row for each ``conv_id`` of ``(conv_id, turn, role, text)``: its faults and the cheapest edits.

    Turns are read in order of ``turn`` (nulls first), then role and text.  A null role or text counts
    as one space.  The first fault of a turn counts: ``blank`` without a visible character, ``duplicate``
    with the role and text of an earlier turn, ``truncated`` if its last visible character is not one of
    ``.!?``.  ``gaps`` counts missing numbers between the first and the last turn, ``illegal`` neighbours
    whose roles can't follow each other.

    Keeping a turn (K) is free, a new role (R) costs 2, deleting (D) 3 and inserting an empty turn (I) 2;
    blank and repeated turns must go, and a truncated one that stays adds 1.  ``audit`` has the initials of
    the cheapest edits, the first in ASCII order if several cost the same, and ``repaired_sha256`` digests
    the repaired turns as ``role:text`` lines.

    Repeats are marked by Spark, and each conversation streams through one task in sorted order, so a
    conversation of any length is never held whole.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = (F.when(blank(F.col("text")), "b").when(F.col("copy") > 1, "d")
             .when(~F.regexp_like("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "t").otherwise(" "))
    rows = (rows.withColumn("copy", copy).withColumn("fault", fault).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy").drop("copy"))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, out = None, None, []
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if own is None or conv_id != current:
                    if own is not None:
                        out.append(own.result(current))
                    current, own = conv_id, Repair(stretch)
                own.add(*turn)
            if len(out) > 1_000:
                yield _batch(out)
                out = []
        if own is not None:
            out.append(own.result(current))
        yield _batch(out)

    return rows.mapInArrow(mend, RESULT)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [field.split() for field in RESULT.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(values, pa.string() if kind == "string" else pa.int64())
                                       for values, (_, kind) in zip(columns, fields)], [name for name, _ in fields])
