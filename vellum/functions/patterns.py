"""Regular-expression matches with their character offsets, as array expressions.

``regexp_extract_all`` returns the matches of a pattern and ``split`` on the
same pattern returns the text between them, both from the same left-to-right
scan.  The start of match ``i`` is the length of everything before it: the
first ``i + 1`` pieces plus the first ``i`` matches.  Lengths count code
points, so offsets are character offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters that make up words in any script: letters, digits and underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
WORD_START = rf"(?<!{WORD_CHAR})"
WORD_END = rf"(?!{WORD_CHAR})"

# Years 1000-2099, decades such as 1850s, and ordinal centuries 10th-20th and 21st.
YEAR = r"(?:1[0-9]|20)[0-9]{2}"
DECADE = r"(?:1[0-9]|20)[0-9]0s"
CENTURY = r"(?:1[0-9]th|20th|21st) century"
TEMPORAL = rf"{WORD_START}(?:{DECADE}|{CENTURY}|{YEAR}){WORD_END}"
# Date expressions, then any other run of ASCII digits, each a whole word.
DATES_AND_NUMBERS = rf"{WORD_START}(?:{DECADE}|{CENTURY}|[0-9]+){WORD_END}"
WORD_RUN = rf"{WORD_CHAR}+"


MATCH = "struct<start:int,text:string>"


def matches_with_offsets(text: Column, pattern: str) -> Column:
    """``array<struct<start:int, text:string>>`` of every match of ``pattern`` in ``text``.

    One left fold walks the (text before, match) pairs and carries the
    running offset; lambdas see only their own pair, so nothing is
    re-evaluated per element.  NULL text gives NULL.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    pieces = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(pieces, 1, F.greatest(F.size(found), F.lit(1))).alias("before"), found.alias("m"))
    pairs = F.filter(pairs, lambda e: e["m"].isNotNull())
    start = F.struct(F.lit(0).alias("pos"), F.array().cast(f"array<{MATCH}>").alias("out"))

    def step(acc, e):
        at = acc["pos"] + F.length(e["before"])
        return F.struct((at + F.length(e["m"])).alias("pos"),
                        F.concat(acc["out"], F.array(F.struct(at.alias("start"), e["m"].alias("text")))).alias("out"))

    return F.aggregate(pairs, start, step, lambda acc: acc["out"])
