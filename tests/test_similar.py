"""Similar documents against exact cosines of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest
from vellum.plans import text


def exact(documents):
    """Ids and the matrix of cosines of documents given as ``{id: words}``."""
    held = Counter(w for words in documents.values() for w in set(words))
    place = {w: i for i, w in enumerate(held)}
    ids, vectors = [], []
    for name, words in documents.items():
        vector = np.zeros(len(place))
        for w, f in Counter(words).items():
            vector[place[w]] = f * math.log((len(documents) + 1) / (held[w] + 1))
        if vector.any():
            ids.append(name)
            vectors.append(vector / np.linalg.norm(vector))
    return ids, np.array(vectors) @ np.array(vectors).T


def share_right(rows, documents, k):
    """The share of rows as near as the true ``k``-th; checks the laws that always hold."""
    ids, cosines = exact(documents)
    place, right, seen = {name: i for i, name in enumerate(ids)}, 0, {}
    for r in rows:
        row = cosines[place[r["id"]]].copy()
        assert math.isclose(row[place[r["similar_id"]]], r["similarity"], abs_tol=1e-7) and r["id"] != r["similar_id"]
        row[place[r["id"]]] = -1
        right += r["similarity"] >= np.sort(row)[-min(k, len(ids) - 1)] - 1e-6
        seen.setdefault(r["id"], []).append((r["rank"], r["similar_id"], -r["similarity"]))
    assert seen.keys() == set(ids)
    for found in seen.values():
        found.sort()
        assert [rank for rank, _, _ in found] == list(range(1, min(k, len(ids) - 1) + 1))
        assert len({name for _, name, _ in found}) == len(found) and [s for *_, s in found] == sorted(s for *_, s in found)
    return right / len(rows)


def test_catalogue(spark, small):
    documents = {r["id"]: r["clean_words"] for r in text.clean_tokens_description(spark, small).where("size(clean_words) > 0").collect()}
    assert share_right(text.similar_works(spark, small).collect(), documents, 10) >= 0.8
