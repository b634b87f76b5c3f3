"""Concept pages, title histories, scanned pages, ranked search, date ranges and snapshot changes."""

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from vellum.functions.json_values import one_json_value, one_variant
from vellum.operators import concepts, histories, pages, ranking, temporal
from vellum.plans import analysis, ingest, manifests, records
from vellum.schema import works_schema
from vellum.sources import snapshot
from vellum.sources.tables import from_records, read_table


def _works(spark, *rows):
    return from_records(spark, [json.dumps(row) for row in rows], works_schema())


def test_only_one_json_value_is_accepted(spark):
    texts = {'{"sequences":[]}': True, ' {"sequences":null} ': True, '{"sequences":[]}{}': False, '{"sequences":[]}]': False,
             '{"sequences":[]}] junk': False, '{"sequences":[]},{}': False, '{"sequences":[': False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", one_json_value(rows.t, "struct<sequences:array<string>>").isNotNull().alias("typed"),
                      one_variant(rows.t).isNotNull().alias("variant")).collect()
    assert {r.t: (r.typed, r.variant) for r in got} == {t: (ok, ok) for t, ok in texts.items()}


def test_production_date_ranges(spark):
    labels = {"[ca. 1850-1860?]": (1850, 1860), "1850S": (1850, 1859), "18th century": (1700, 1799), "n.d.": (None, None),
              "1ST  Century": (0, 99), "22nd century": (None, None), "x1850 2100 18501": (None, None),
              "21th century or 1999": (1999, 2099), "": (None, None)}
    work = {"id": "a", "production": [{"dates": None}, {"dates": [{"label": None}, *({"label": v} for v in labels)]}]}
    rows = temporal.production_date_ranges(_works(spark, work, work)).collect()
    assert {(r.event, r.pos, r.label): (r.from_year, r.to_year) for r in rows} == {
        (1, i, label): years for i, (label, years) in enumerate(labels.items(), 1)}
    assert len(rows) == len(labels)


def test_title_histories_follow_chains_and_loops(spark):
    works = _works(spark, {"id": "c", "precededBy": [{"id": "b"}, {"id": None}], "succeededBy": [{"id": "d"}]},
                   {"id": "b", "precededBy": [{"id": "a"}]}, {"id": "s", "succeededBy": [{"id": "s"}]}, {"id": "alone"})
    rows = histories.title_histories(works.union(works)).collect()
    assert sorted(map(tuple, rows)) == [("a", "a", 4, False), ("b", "a", 4, True), ("c", "a", 4, True), ("d", "a", 4, False),
                                        ("s", "s", 1, True)]


def test_scanned_pages_of_both_versions(spark):
    bodies = {
        "w1_a": {"sequences": [{"canvases": [{"@id": "p1", "label": "i", "width": 3, "height": 4.5}, "odd",
                                             {"id": "p3", "label": 7, "width": "3"}]}, {"canvases": [{"@id": "no"}]}]},
        "w2_b": {"sequences": None, "items": [{"type": "Range", "id": "r"}, {"type": "Canvas", "id": "c", "height": 9}]},
        "w3_c": {"sequences": [], "items": [{"type": "Canvas", "id": "no"}]}, "w4_d": [], "w5_e": {}}
    files = [(f"x/{name}.json", json.dumps(body).encode()) for name, body in bodies.items()]
    files += [("x/w6_f.json", files[0][1][:-1]), ("x/w7_g.txt", files[0][1]), ("x/w8_h.json", b"")]
    rows = pages.scanned_pages(spark.createDataFrame(files, "path string, content binary")).collect()
    assert sorted(map(tuple, rows)) == [("x/w1_a.json", 1, "w1", "p1", "i", 3, None), ("x/w1_a.json", 3, "w1", "p3", None, None, None),
                                        ("x/w2_b.json", 2, "w2", "c", None, None, 9)]


def test_collection_scan_progress(spark):
    item = {"locations": [{"url": "https://host/presentation/v2/b1"}]}
    top = {"id": "top"}
    works = _works(spark, {"id": "a", "partOf": [{"id": "sub", "partOf": [top]}, top], "items": [item, item]},
                   {"id": "b", "partOf": [top, {"id": None}]}, {"id": "c"})
    page_rows = spark.createDataFrame([("a",), ("a",), ("c",)], "work_id string")
    rows = pages.collection_scan_progress(works.union(works), page_rows).collect()
    assert sorted(map(tuple, rows)) == [("sub", 1, 1, 1, 2), ("top", 2, 1, 1, 2)]


def _expected_concepts(works):
    named, labels, values = defaultdict(lambda: defaultdict(set)), defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for w in works:
        places = {"by": [c.agent for c in w.contributors or [] if c],
                  "about": [c for s in w.subjects or [] if s for c in s.concepts or []],
                  "genre": [c for g in w.genres or [] if g for c in g.concepts or []]}
        for place, found in places.items():
            for c in found:
                if c and c.id is not None:
                    named[c.id][place].add(w.id)
                    values[c.id] |= {i.value for i in c.identifiers or [] if i and i.value is not None}
                    if c.label and c.label.strip():
                        labels[c.id][c.label].add(w.id)
    holders = {c: set().union(*places.values()) for c, places in named.items()}
    by_work = defaultdict(set)
    for c, ids in holders.items():
        for i in ids:
            by_work[i].add(c)
    for c, places in named.items():
        shared = Counter(o for i in holders[c] for o in by_work[i] if o != c)
        label = min(labels[c], key=lambda v: (-len(labels[c][v]), v.encode()), default=None)
        yield (c, label, sorted(values[c]), *(len(places[p]) for p in ("by", "about", "genre")),
               [o for o, _ in sorted(shared.items(), key=lambda e: (-e[1], e[0]))[:10]])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_concept_pages_match_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    works = read_table(spark, root, "works").select("id", "contributors", "subjects", "genres").dropDuplicates(["id"]).collect()
    assert sorted(map(tuple, analysis.concept_pages(spark, root).collect())) == sorted(_expected_concepts(works))


def _words(text):
    text = unicodedata.normalize("NFC", text.lower())
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text).split()


def test_ranked_search_matches_plain_python(spark):
    texts = {"a": "Café-bar, Café 1850", "b": "café", "c": "a long text about ships and the sea and a bar", "d": "",
             "e": "корабль в море", "f": "café", "g": None}
    phrases = ["CAFÉ bar", "море", "the sea, the sea", "nothing here", "—"]
    cut = {i: Counter(_words(t or "")) for i, t in texts.items()}
    mean = sum(c.total() for c in cut.values()) / len(cut)
    expected = set()
    for phrase in phrases:
        scores = {}
        for i, f in cut.items():
            held = [t for t in set(_words(phrase)) if f[t]]
            n = {t: sum(1 for c in cut.values() if c[t]) for t in held}
            if held:
                scores[i] = round(sum(math.log(1 + (len(cut) - n[t] + 0.5) / (n[t] + 0.5)) * 2.2 * f[t]
                                      / (f[t] + 1.2 * (0.25 + 0.75 * f.total() / mean)) for t in held), 6)
        best = sorted(scores.items(), key=lambda e: (-e[1], e[0]))[:2]
        expected |= {(phrase, rank, i, score) for rank, (i, score) in enumerate(best, 1)}
    got = ranking.ranked_search(spark.createDataFrame(list(texts.items()), "id string, text string"),
                                spark.createDataFrame([(p,) for p in phrases], "phrase string"), k=2)
    assert {tuple(r) for r in got.collect()} == expected


def test_record_changes(spark):
    old = [{"id": "same", "title": "é", "workType": {"id": "a"}}, {"id": "new title", "title": "x", "languages": []},
           {"id": "untouched"}]
    lines = ['{"workType":{"id":"a","label":null},"title":"\\u00e9","id":"same","unknown":1}',
             '{"id":"new title","title":"y"}', '{"id":"added"}']
    winners = spark.createDataFrame([(json.loads(line)["id"], line) for line in lines], "id string, line string")
    works = _works(spark, *old)
    assert sorted(map(tuple, snapshot.record_changes(works.union(works), winners).collect())) == [
        ("added", "added", []), ("new title", "changed", ["languages", "title"]), ("same", "same", [])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_hold_on_whole_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    history = records.title_histories(spark, root).toPandas()
    assert history.id.is_unique and (history.groupby("history_id").id.transform("size") == history.members).all()
    changes = ingest.snapshot_change_report(spark, root).toPandas()
    assert changes.id.is_unique
    listed = manifests.scanned_page_list(spark, root).toPandas()
    assert not listed.duplicated(["path", "page"]).any()
    second = manifests.page_counts(spark, root).toPandas().set_index("filename").pages.dropna()
    counted = listed.groupby(listed.path.str.rsplit("/", n=1).str[-1]).size()
    assert (counted.reindex(second[second > 0].index) == second[second > 0]).all()
    progress = manifests.collection_scan_progress(spark, root).toPandas()
    beneath = records.collection_descendant_counts(spark, root).toPandas().set_index("collection_id").descendants
    assert progress.set_index("collection_id").works.to_dict() == beneath.to_dict()
    found = analysis.ranked_search(spark, root).toPandas()
    assert found["rank"].between(1, 10).all() and not found.duplicated(["phrase", "id"]).any()
    ranges = analysis.production_date_ranges(spark, root).toPandas()
    years = ranges.dropna()
    assert (years.from_year <= years.to_year).all() and ranges.label.map(lambda v: bool(re.search("1[89][0-9]{2}$", v))).any()
