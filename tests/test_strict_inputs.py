"""Strict JSON, exact CSV, late log rows, deep ancestors and stopped harvests, on rows made up for the tests."""

import json
import uuid

from pyspark.sql import functions as F

from vellum.functions.json_values import one_json_value
from vellum.operators import nested, search
from vellum.plans import manifests as MP
from vellum.schema import works_schema
from vellum.sources import csv_export, snapshot
from vellum.streaming.fetch_audit import FETCH_LOG_SCHEMA, fetch_audit_stream


def test_snapshot_lines_hold_one_object(spark):
    good = {"plain": '{"id":"a","type":"Work"}', "repeated key": '{"id":"b","x":1,"x":2,"type":"Work"}',
            "form feed": '\x0c{"id":"c","type":"Work"}\x0b '}
    bad = ['{"id":"a"}{"id":"b"}', '{"id":"b"}}', '{"id":"b"} junk}', '{"id":"b"},{"id":"c"}', '{"id":"b"},null', '["x"]', "", "null"]
    lines = spark.createDataFrame([("delta-2024-01-01.jsonl", i, x) for i, x in enumerate([*good.values(), *bad])],
                                  "file string, line_no long, line string")
    found = snapshot.classify_lines(lines)
    reasons = {r["line_no"]: r["reason"] for r in found.collect()}
    assert [reasons[i] for i in range(3)] == [None] * 3
    assert all(reasons[i] == "not_json" for i in range(3, 3 + len(bad)))
    ids = snapshot.parse_records(snapshot.newest_lines(found)).select("id").collect()
    assert sorted(r[0] for r in ids) == ["a", "b", "c"]


def test_manifest_bodies_are_one_value(spark):
    bodies = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'a':1}", '{"a":', ""]
    rows = spark.createDataFrame(enumerate(bodies), "i int, body string")
    got = [r[0] for r in rows.orderBy("i").select(one_json_value(F.col("body"), "struct<a:int>")["a"]).collect()]
    assert got == [1, 1] + [None] * 6


def test_csv_keeps_strings(spark, tmp_path):
    values = [" edge ", 'a "quoted" one', "back\\slash", "two\nlines", "a,b", "\\\"", "plain"]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    (_, path, skipped), = csv_export.export_tables_csv(spark, {"t": table}, str(tmp_path))
    back = spark.read.schema("i int, v string").options(**csv_export.EXACT_CSV).csv(path)
    assert not skipped and [r["v"] for r in back.orderBy("i").collect()] == values


def test_very_late_log_rows_count(spark, tmp_path):
    def arrive(name, ids):
        rows = spark.createDataFrame([(i, 1, "ok") for i in ids], "log_id long, run int, status string")
        full = rows.select(*[F.col(c.split()[0]) if c.split()[0] in rows.columns else F.lit(None).cast(c.split()[1]).alias(c.split()[0])
                             for c in FETCH_LOG_SCHEMA.split(", ")])
        full.coalesce(1).write.parquet(f"{tmp_path}/log/{name}")

    arrive("a", [5_000_000, 5_000_001])
    arrive("b", [5_000_001, 6_000_000])
    fetch_audit_stream(spark, f"{tmp_path}/log/*", f"{tmp_path}/counts", f"{tmp_path}/state")
    arrive("c", [3, 5_000_000])
    table = fetch_audit_stream(spark, f"{tmp_path}/log/*", f"{tmp_path}/counts", f"{tmp_path}/state")
    assert table.agg(F.sum("rows")).first()[0] == 4


def _work(spark, *records):
    return spark.createDataFrame([(json.dumps(r),) for r in records], "j string").select(
        F.from_json("j", works_schema()).alias("r")).select("r.*")


def test_ancestors_of_every_level(spark):
    def up(n):
        return [{"id": f"c{n}", "title": f"T{n}", "partOf": up(n + 1)}] if n <= 8 else None

    two = [None, {"id": "x", "title": None, "partOf": []}, {"id": "y", "title": "Y", "partOf": [{"id": "z", "title": "Z"}]}]
    works = _work(spark, {"id": "deep", "partOf": up(1)}, {"id": "two", "partOf": two}, {"id": "none"}, {"id": "none"})
    part_of = nested.normalize_tables(works)["PartOf"].where("record_id = 'deep'").collect()
    assert {(r["depth"], r["partof_id"]) for r in part_of} == {(i, f"c{i}") for i in range(1, 9)}
    got = {(r["id"], r["path"]): (r["titles"], r["collection_ids"]) for r in nested.ancestor_title_paths(nested.ancestor_rows(works), works).collect()}
    assert got == {("deep", ".".join("0" * 8)): ([f"T{i}" for i in range(8, 0, -1)], [f"c{i}" for i in range(8, 0, -1)]),
                   ("two", "1"): ([None], ["x"]), ("two", "2.0"): (["Z", "Y"], ["z", "y"]), ("none", ""): ([], [])}


def test_facets_after_a_click(spark):
    french, german = {"id": "fre", "label": "French"}, {"id": "ger", "label": "German"}
    works = _work(spark, {"id": "a", "languages": [french, german]}, {"id": "a", "languages": [french, german]},
                  {"id": "b", "languages": [german]}, {"id": "c"})
    got = {tuple(r) for r in search.facet_counts_filtered(works, ["fre"]).collect()}
    assert got == {("languages", "fre", "French", 1), ("languages", "ger", "German", 1)}


class Server:
    """Stands in for the manifest server: notes each request in a folder and can stop working."""

    def __init__(self, folder, broken_from=None):
        self.folder, self.broken_from = str(folder), broken_from

    def __call__(self, url, timeout):
        with open(f"{self.folder}/{url.rsplit('/', 1)[1]}.{uuid.uuid4().hex}", "w"):
            pass
        return 200, b"{}"


def test_stopped_harvest_goes_on(spark, tmp_path, monkeypatch):
    requests = tmp_path / "requests"
    requests.mkdir()
    urls = spark.createDataFrame([(f"w{i}", f"i{i}", f"http://host/m{i}") for i in range(60)], "id string, item_id string, url string")
    write, calls = MP.H.write_manifest_files, []

    def stops(*args):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return write(*args)

    monkeypatch.setattr(MP.H, "write_manifest_files", stops)
    folder = str(tmp_path / "harvest")
    try:
        MP.harvest(spark, urls, folder, Server(requests), pause=0, batch_rows=15)
    except KeyboardInterrupt:
        monkeypatch.setattr(MP.H, "write_manifest_files", write)
    log = MP.harvest(spark, urls, folder, Server(requests), pause=0, batch_rows=15)
    assert log.count() == 60 == len(list(requests.iterdir()))
    again = MP.harvest(spark, urls.limit(5), folder, Server(requests), run=2, pause=0)
    assert again.count() == 5 and spark.read.parquet(f"{folder}/log").count() == 65
    assert len(list((tmp_path / "harvest" / "files").glob("*.json"))) == 60
