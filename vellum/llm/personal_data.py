"""Personal data in texts: patterns for each kind, and a character tagger for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vellum.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, kind

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SHAPES = (re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), re.compile(r"[0-9](?:[ -]?[0-9])+"),
           re.compile(r"\+[0-9][ ().0-9-]+[0-9]"))
_ANCHOR = re.compile("[0-9@]+")
WINDOW, STEP, MARGIN = 96, 48, 24


def luhn(digits: str) -> bool:
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def valid(kind: int, value: str) -> bool:
    """The exact check of a kind: address parts up to 255, card check digit, number of digits."""
    digits = re.sub("[^0-9]", "", value)
    if kind == 1:
        parts = value.split(".")
        return len(parts) == 4 and all(re.fullmatch("[0-9]+", p) and int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in parts)
    if kind == 2:
        return re.fullmatch(r"[0-9](?:[ -]?[0-9])+", value) is not None and 14 <= len(digits) <= 19 and luhn(digits)
    if kind == 3:
        return re.fullmatch(r"\+?[(0-9][ ().0-9-]+[0-9]", value) is not None and 10 <= len(digits) <= 15
    return re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", value) is not None


def shapes(text: str) -> Iterator[Span]:
    """Leftmost matches of each kind's pattern that do not overlap, before the exact checks.

    Every pattern starts at a character that only it needs to look at, so the time grows
    with the length of the text whatever is in it.
    """
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end, 0
        at = text.find("@", max(at + 1, end))
    for kind, pattern in enumerate(_SHAPES, 1):
        for found in pattern.finditer(text):
            yield found.start(), found.end(), kind


def patterns(text: str) -> list[Span]:
    """Spans of the patterns that pass the exact checks, by start and kind."""
    return sorted((a, b, k) for a, b, k in shapes(text) if k == 0 or valid(k, text[a:b]))


def zones(text: str) -> list[tuple[int, int]]:
    """Where personal data can be: around digits and @, without which no kind exists."""
    out: list[list[int]] = []
    for found in _ANCHOR.finditer(text):
        start, end = max(0, found.start() - MARGIN), min(len(text), found.end() + MARGIN)
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def reconcile(spans: list[tuple[int, int, int, bool, bool]]) -> list[Span]:
    """One set of spans for a text from those of its overlapping windows.

    Spans are ``(start, end, kind, cut on the left, cut on the right)``, cut by the window's edge.
    Overlapping spans of a kind are one span where an edge cut them.  Of what still overlaps, the
    choice with the most characters stays (weighted interval scheduling over the whole text).
    """
    joined: dict[int, list[list]] = {}
    for start, end, kind, left, right in sorted(spans):
        own = joined.setdefault(kind, [])
        if own and start <= own[-1][1] and (left or own[-1][2] or (start, end) == tuple(own[-1][:2])):
            if end >= own[-1][1]:
                own[-1][1:] = end, right
        else:
            own.append([start, end, right])
    found = sorted({(end, start, kind) for kind, own in joined.items() for start, end, _ in own})
    ends, best, taken = [e for e, _, _ in found], [0], []
    for i, (end, start, _) in enumerate(found):
        before = bisect_right(ends, start, 0, i)
        with_it = best[before] + end - start
        taken.append(before if with_it > best[-1] else -1)
        best.append(max(with_it, best[-1]))
    out, i = [], len(found)
    while i:
        if taken[i - 1] >= 0:
            out.append((found[i - 1][1], found[i - 1][0], found[i - 1][2]))
            i = taken[i - 1]
        else:
            i -= 1
    return out[::-1]


def tagged(tagger: Tagger, texts: list[str], rows: int = 2048) -> list[list[Span]]:
    """The tagger's spans in each text, from overlapping windows over its zones."""
    places, windows = [], []
    out: list[list] = [[] for _ in texts]

    def flush() -> None:
        for (text, start, left, right), tags in zip(places, tagger.decode(np.array(windows)) if windows else ()):
            kinds = (tags + 1) // 2
            edges = np.flatnonzero(np.concatenate(([True], (kinds[1:] != kinds[:-1]) | (tags[1:] % 2 == 1), [True])))
            for a, b in zip(edges, edges[1:]):
                if kinds[a] and a < right - start:
                    b = min(b, right - start)
                    out[text].append((start + int(a), start + int(b), int(kinds[a]) - 1, a == 0 and start > left, b == WINDOW and start + b < right))
        places.clear()
        windows.clear()

    for i, text in enumerate(texts):
        for left, right in zones(text):
            for start in range(left, max(left + 1, right - WINDOW + STEP), STEP):
                piece = encode(text[start:min(start + WINDOW, right)])
                places.append((i, start, left, right))
                windows.append(np.pad(piece, (0, WINDOW - len(piece)), constant_values=32))
                if len(windows) == rows:
                    flush()
    flush()
    return [reconcile(spans) for spans in out]


def find(tagger: Tagger | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these together with what the tagger adds.

    A span of the tagger counts if it passes its kind's exact check, cuts no word or number in two and
    overlaps no span of the patterns.
    """
    base = [patterns(text) for text in texts]
    added = tagged(tagger, texts) if tagger else [[] for _ in texts]
    out = []
    for text, own, more in zip(texts, base, added):
        starts, ends = [a for a, _, _ in own], sorted(b for _, b, _ in own)

        def new(a: int, b: int, kind: int) -> bool:
            cuts = text[a].isalnum() and text[a - 1:a].isalnum() or text[b:b + 1].isalnum()
            return not cuts and bisect_left(starts, b) == bisect_right(ends, a) and valid(kind, text[a:b])

        out.append((own, sorted(own + [span for span in more if new(*span)])))
    return out


def labelled_windows(documents: DataFrame, most: int = 1_500) -> list[tuple[str, list[Span]]]:
    """Labelled pieces of the documents to train on: at most ``most``, chosen by a hash.

    Each piece surrounds digits or an @ and is labelled with what has the shape of a kind, also
    if it fails the exact check, which says nothing of how such data is written.  Every second
    piece has a value written in a way that the patterns miss: next to another number, or a
    phone number without its plus sign.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t[a:a + WINDOW] for t in batch.column(0).to_pylist() for a, _ in zones(t)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["piece"])

    pieces = (documents.where(F.regexp_like("text", F.lit("[0-9@]"))).select("text").mapInArrow(cut, "piece string")
              .distinct().orderBy(F.xxhash64("piece"), "piece").limit(most).collect())
    return [labelled(row["piece"], i) for i, row in enumerate(pieces)]


def labelled(piece: str, turn: int) -> tuple[str, list[Span]]:
    """A piece with its labels, rewritten if ``turn`` is odd."""
    digits = lambda a, b: sum(c.isdigit() for c in piece[a:b])
    least = {0: 0, 1: 4, 2: 14, 3: 10}
    spans = sorted((a, b, k) for a, b, k in shapes(piece) if least[k] <= digits(a, b) <= {2: 19, 3: 15}.get(k, WINDOW))
    spans = [s for i, s in enumerate(spans) if not i or s[0] >= spans[i - 1][1]]
    if not spans or turn % 2 == 0:
        return piece, spans
    start, end, kind = spans[0]
    if kind == 3:
        bare = re.sub(r"^\+[0-9]{1,3} ", "", piece[start:end])
        return piece[:start] + bare + piece[end:], [(start, start + len(bare), kind)]
    number = f"{turn % 97} "
    return piece[:start] + number + piece[start:end], [(start + len(number), end + len(number), kind)]


def fit(examples: list[tuple[str, list[Span]]], epochs: int = 6) -> Tagger | None:
    """Train on texts of up to ``WINDOW`` characters with labelled spans; None without any."""
    if not examples:
        return None
    chars, tags = np.full((len(examples), WINDOW), 32), np.zeros((len(examples), WINDOW), np.int64)
    for i, (text, spans) in enumerate(examples):
        chars[i, :len(text[:WINDOW])] = encode(text[:WINDOW])
        for start, end, kind in spans:
            tags[i, start:end] = 2 * kind + 2
            tags[i, start:start + 1] = 2 * kind + 1
    return Tagger(len(KINDS)).fit(chars, tags, epochs)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end`` by start and then kind, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2])))


def personal_data(documents: DataFrame, tagger: Tagger | None) -> Column:
    """A column over ``text``: ``base`` (the patterns' spans), ``spans`` (all), and the patterns' number of each kind.

    Positions count code points; a null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("struct<base: string, spans: string, n_email: long, n_ip: long, n_card: long, n_phone: long>")
    def apply(texts: pa.Array) -> pa.Array:
        base, spans, counts = [], [], np.zeros((len(texts), len(KINDS)), np.int64)
        for at in range(0, len(texts), 500):
            for i, (own, every) in enumerate(find(shared.value, [t or "" for t in texts[at:at + 500].to_pylist()]), at):
                base.append(written(own))
                spans.append(written(every))
                for _, _, kind in own:
                    counts[i, kind] += 1
        return pa.StructArray.from_arrays([pa.array(base, pa.string()), pa.array(spans, pa.string()), *map(pa.array, counts.T)],
                                          ["base", "spans", *(f"n_{kind}" for kind in KINDS)])

    return apply(F.col("text"))
