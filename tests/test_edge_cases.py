"""Worked examples and edge cases of the catalogue operators, on small rows built here."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from vellum.operators import flatten as FL, harvest as H, manifests as M, orders as O, stats as S
from vellum.schema import works_schema


def test_fetch_outcomes():
    calls = {}

    # A made-up server: one URL is missing, one always fails, one fails once.
    def server(url, timeout):
        calls[url] = calls.get(url, 0) + 1
        assert timeout == 10
        if url.endswith("missing"):
            return 404, b""
        if url.endswith("down") or (url.endswith("flaky") and calls[url] == 1):
            raise ConnectionError("reset")
        return 200, b'{"ok": 1}'

    assert H.fetch_one(server, "u/missing", 3, 10, 0)[:3] == ("not_found", 404, 1)
    assert H.fetch_one(server, "u/down", 3, 10, 0)[:3] == ("failed", None, 3)
    assert H.fetch_one(server, "u/flaky", 3, 10, 0)[:3] == ("ok", 200, 2)
    assert calls == {"u/missing": 1, "u/down": 3, "u/flaky": 2}


class Recorder:
    """A made-up manifest server that answers from a dict and raises for one URL."""

    def __init__(self, bodies, broken=()):
        self.bodies, self.broken = bodies, set(broken)

    def __call__(self, url, timeout):
        if url in self.broken:
            raise ConnectionError("server went away")
        return 200, self.bodies[url]


def test_harvest_writes_one_file_per_manifest(spark, tmp_path):
    works = spark.createDataFrame(
        [("test_id_1", [("item_1", [("https://example.com/presentation/manifest1",)])]),
         ("test_id_2", [("item_2", [("https://example.com/presentation/manifest2/",)])]),
         ("test_id_3", [("item_3", [("https://othersite.com/not_a_manifest",)])])],
        "id string, items array<struct<id:string, locations:array<struct<url:string>>>>")
    urls = M.manifest_urls(works)
    assert sorted(r.url for r in urls.collect()) == ["https://example.com/presentation/manifest1",
                                                     "https://example.com/presentation/manifest2/"]
    from vellum.plans.manifests import harvest

    server = Recorder({"https://example.com/presentation/manifest1": b'{"sequences":[{"canvases":[1,2]}]}'},
                      broken=["https://example.com/presentation/manifest2/"])
    log = harvest(spark, urls, str(tmp_path / "h"), server, pause=0.0).collect()
    assert sorted((r.filename, r.status, r.attempts) for r in log) == [
        ("test_id_1_manifest1.json", "ok", 1), ("test_id_2_manifest2.json", "failed", 3)]
    files = tmp_path / "h" / "files"
    assert (files / "test_id_1_manifest1.json").read_bytes() == b'{"sequences":[{"canvases":[1,2]}]}'
    assert (files / "test_id_2_manifest2.json").read_bytes() == b"{}"


def test_page_counts_and_names(spark):
    rows = [("file:/m/test_id_1_manifest1.json", b'{"sequences":[{"canvases":[{"a":1},{"b":2}]}]}'),
            ("file:/m/w_a_b.json", b"{}"), ("file:/m/w_c.json", b'{"sequences":[]}'),
            ("file:/m/w_d.json", b'{"sequences":[{"canvases":[1,2'), ("file:/m/w_e.json", b""),
            ("file:/m/w_f.json", b'{"sequences":[{"canvases":[]}]}'), ("file:/m/notes.txt", b"x")]
    files = spark.createDataFrame([(p, datetime.datetime(2025, 1, 1), len(c), bytearray(c)) for p, c in rows],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    got = {r.filename: r for r in M.page_counts(files).collect()}
    assert (got["test_id_1_manifest1.json"].work_id, got["test_id_1_manifest1.json"].manifest_id,
            got["test_id_1_manifest1.json"].pages) == ("test_id_1", "manifest1", 2)
    assert (got["w_a_b.json"].work_id, got["w_a_b.json"].manifest_id) == ("w_a", "b")
    assert [got[f"w_{k}.json"].pages for k in "cdef"] == [None, None, None, 0]
    assert "notes.txt" not in got
    audit = M.audit_files(files).first()
    assert (audit.total, audit.failed) == (6, 2)
    est = M.estimate_pages(M.page_counts(files), 0.01).first()
    assert (est.files, est.unreadable, est.sampled_pages, est.estimated_pages) == (6, 4, 2, 200.0)


def test_audit_of_empty_log_has_null_rate(spark):
    empty = spark.createDataFrame([], "work_id string, item_id string, url string, filename string, run int, "
                                      "status string, http_status int, attempts int, fetched_at timestamp, log_id bigint")
    row = M.audit_log(M.fetch_state(empty)).first()
    assert (row.total, row.failed, row.failure_pct) == (0, 0, None)


def test_flatten_examples(spark):
    # Invented contributors and notes.
    works = spark.createDataFrame(
        [("w1", [(("Ada",), [("author",)]), (("Bo",), []), ((None,), [("x",)])],
          [(["a", "b"], ("T",)), (["c"], None)])],
        "id string, contributors array<struct<agent:struct<label:string>, roles:array<struct<label:string>>>>, "
        "notes array<struct<contents:array<string>, noteType:struct<label:string>>>")
    full = works
    for c, t in [("title", "string"), ("description", "string"), ("physicalDescription", "string"),
                 ("lettering", "string"), ("referenceNumber", "string"), ("edition", "string"), ("type", "string"),
                 ("alternativeTitles", "array<string>"), ("subjects", "array<struct<label:string>>"),
                 ("genres", "array<struct<label:string>>"), ("languages", "array<struct<label:string>>"),
                 ("production", "array<struct<label:string>>"), ("availabilities", "array<struct<label:string>>"),
                 ("workType", "struct<label:string>")]:
        full = full.withColumn(c, F.lit(None).cast(t))
    a = FL.flatten_text(full).first()
    assert a.contributor_names == "Ada (author); Bo (contributor)" and a.note_contents == "a b; c"
    assert a.subject_labels == "" and a.work_type == ""
    b = FL.flatten_text_compact(full).first()
    assert b.note_contents == "a; b; c" and b.subject_labels is None and b.contributor_labels == "Ada; Bo"
    c = FL.flatten_text_labelled(full).first()
    assert c.notes == "T: a b" and c.genres is None


def test_above_average_is_strict(spark):
    orders = spark.createDataFrame(
        [("o1", ("c1", "n"), [("i", 10.0, 1)], datetime.datetime(2024, 1, 5)),
         ("o2", ("c1", "n"), [("i", 20.0, 1)], datetime.datetime(2024, 2, 5)),
         ("o3", ("c1", "n"), [("i", 15.0, 2), ("j", None, 3)], datetime.datetime(2024, 3, 5)),
         ("o3", ("c1", "n"), [("i", 15.0, 2), ("j", None, 3)], datetime.datetime(2024, 3, 5)),
         ("o4", None, [("i", 5.0, 1)], datetime.datetime(2024, 3, 5))],
        "order_id string, customer struct<id:string,name:string>, "
        "items array<struct<item_id:string,price:double,quantity:int>>, order_date timestamp_ntz")
    assert sorted((r.month.month, r.total_rev) for r in O.monthly_revenue(orders).collect()) == [
        (1, 10.0), (2, 20.0), (3, 30.0)]
    assert [(r.month.month, r.total_rev) for r in O.above_average_months(orders).collect()] == [(3, 30.0)]


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, None), (3.0, 5.0, 6.0), (None, 5.0, 8.0)],
                               "a double, c double, b double")
    got = {(r.a, r.b): (r.r, r.n) for r in S.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "c")] == (None, 3) and got[("c", "c")] == (None, 4)
    assert got[("a", "b")][0] == pytest.approx(1.0) and got[("a", "b")][1] == 2
    assert got[("b", "a")] == got[("a", "b")] and len(got) == 9


def test_histogram_counts_and_constant_values(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 10]] + [(None,)], "v double")
    rows = S.histogram(df, "v", bins=5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 0, 0, 1] and rows[-1].bin_end == 10.0
    same = S.histogram(spark.createDataFrame([(4.0,), (4.0,)], "v double"), "v", bins=3).orderBy("bin").collect()
    assert [r["count"] for r in same] == [2, 0, 0]
    assert S.histogram(spark.createDataFrame([(None,)], "v double"), "v", bins=3).count() == 0


def test_table_round_trip(spark):
    from vellum.sources.tables import drop_table, save_table

    people = spark.createDataFrame([(1, "Alice", 29), (2, "Bob", 35), (3, "Charlie", 23)],
                                   "id bigint, name string, age bigint")
    drop_table(spark, "people_round_trip")
    save_table(people, "people_round_trip")
    assert spark.table("people_round_trip").count() == 3
    with pytest.raises(Exception):
        save_table(people, "people_round_trip")
    save_table(people.limit(1), "people_round_trip", mode="overwrite")
    assert spark.table("people_round_trip").count() == 1
    drop_table(spark, "people_round_trip")
    assert "people_round_trip" not in [t.name for t in spark.catalog.listTables()]


def test_ingest_keeps_works_types_and_reruns_the_same(spark, small, tmp_path):
    from vellum.plans.ingest import ingest
    from vellum.sources.tables import read_table

    lines = read_table(spark, small, "snapshot_lines")
    first = sorted(ingest(spark, lines, str(tmp_path)).collect())
    stored = spark.read.parquet(str(tmp_path / "works"))
    assert stored.schema.simpleString() == read_table(spark, small, "works").schema.simpleString()
    assert stored.schema.simpleString() == works_schema().simpleString()
    assert stored.count() == stored.select("id").distinct().count() == len(first)
    assert sorted(ingest(spark, lines, str(tmp_path)).collect()) == first


def test_snapshot_to_parquet_writes_sixteen_files(spark, small):
    from vellum.plans.ingest import snapshot_to_parquet
    from vellum.session import work_location
    from vellum.sources.tables import read_table

    copies = snapshot_to_parquet(spark, small)
    works = read_table(spark, small, "works")
    assert sorted((r.id, r.copies) for r in copies.collect()) == sorted(
        (r.id, r["count"]) for r in works.groupBy("id").count().collect())
    folder = work_location(spark, "snapshot_to_parquet", small).replace("file:", "")
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 16
