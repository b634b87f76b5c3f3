"""Small document tables with the odd rows that real ones hold."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label int, key string"


@pytest.fixture(scope="session")
def table(spark):
    """Build documents from texts or (id, text) pairs; the extra columns have names that operators use themselves."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "s", None, 0.5, 7, "k") for i, t in rows], SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Made up for the tests: nulls, empty, blank and very long texts, repeated rows and ids, other scripts."""
    return [(0, None), (1, ""), (2, " \n\t"), (3, "word " * 30_000), (4, "x" * 50_000), (5, "one two"), (5, "one two"),
            (5, "another text under the same id"), (None, "no id here"), (None, None), (8, "日本語の文章 ünï cödé 🙂"),
            (9, "a  b   c \n\n d "), (10, "tail space ")]
