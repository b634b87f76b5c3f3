"""Snapshot validation and newest-line selection checked against a plain-Python validator."""

import json
import os
import re

import pytest
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from vellum.plans import ingest
from vellum.schema import works_schema
from vellum.sources import snapshot as SN
from vellum.sources.tables import read_table


def _fits(v, t):
    if v is None:
        return True
    if isinstance(t, StringType):
        return not isinstance(v, (dict, list))
    if isinstance(t, LongType):
        return isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63
    if isinstance(t, BooleanType):
        return isinstance(v, bool)
    if isinstance(t, ArrayType):
        return isinstance(v, list) and all(_fits(e, t.elementType) for e in v)
    if isinstance(t, StructType):
        return isinstance(v, dict) and all(_fits(v.get(f.name), f.dataType) for f in t.fields)
    raise TypeError(t)


def _reason(line, schema):
    try:
        obj = json.loads(line.strip(), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if not isinstance(obj.get("id"), str) or not obj["id"].strip():
        return "missing_id"
    return None if _fits(obj, schema) else "bad_type"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_and_winners_match_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    schema = works_schema()
    lines = read_table(spark, root, "snapshot_lines").collect()
    reasons = {(r.file, r.line_no): _reason(r.line, schema) for r in lines}
    got = {(r.file, r.line_no): r.reason for r in ingest.snapshot_quarantine(spark, root).collect()}
    assert got == {k: v for k, v in reasons.items() if v is not None}
    best = {}
    for r in lines:
        if reasons[(r.file, r.line_no)] is None:
            key = (re.search(r"delta-([0-9-]+)", r.file).group(1), r.file, r.line_no)
            i = json.loads(r.line.strip())["id"]
            best[i] = max(best.get(i, key), key)
    winners = {r.id: (r.file, r.line_no) for r in ingest.ingest_works_snapshot(spark, root).collect()}
    assert winners == {i: (k[1], k[2]) for i, k in best.items()}


def test_white_space_around_a_line_is_ignored(spark):
    # Made-up snapshot lines with tabs, newlines and a trailing junk word.
    lines = spark.createDataFrame([("f", 1, '\t{"id": "a"}\n'), ("f", 2, '{"id": "b"} x'), ("f", 3, "\n")],
                                  "file string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in SN.classify_lines(lines).collect()}
    assert got == {1: None, 2: "not_json", 3: "not_json"}


def test_upsert_stores_winning_records_and_keeps_the_rest(spark, small, tmp_path):
    works = read_table(spark, small, "works")
    lines = read_table(spark, small, "snapshot_lines")
    prov = {r.id: r for r in ingest.upsert(spark, works, lines, str(tmp_path)).collect()}
    stored = spark.read.parquet(str(tmp_path / "works"))
    assert stored.schema.simpleString() == works.schema.simpleString()
    rows = {r.id: r for r in stored.collect()}
    assert set(rows) == set(prov) and len(rows) == stored.count()
    originals = {r.id: r for r in works.dropDuplicates(["id"]).collect()}
    by_line = {(r.file, r.line_no): r.line for r in lines.collect()}
    for i, p in prov.items():
        if p.origin == "works":
            assert rows[i] == originals[i]
        else:
            record = json.loads(by_line[(p.file, p.line_no)].strip())
            assert rows[i].id == record["id"] and rows[i].title == record.get("title")
            assert rows[i].duration == record.get("duration")


def test_record_json_round_trips(spark, small):
    from vellum.plans import manifests

    works = {r.id: r.asDict(recursive=True) for r in read_table(spark, small, "works").dropDuplicates(["id"]).collect()}
    rows = manifests.record_json(spark, small).collect()
    assert rows
    for r in rows:
        assert json.loads(r.json) == json.loads(json.dumps(works[r.id], default=str))


def test_not_found_report_is_a_csv_with_header(spark, small):
    from vellum.plans import manifests
    from vellum.session import work_location

    rows = manifests.not_found_report(spark, small).collect()
    folder = work_location(spark, "not_found_report", small).replace("file:", "")
    part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
    with open(os.path.join(folder, part)) as fh:
        assert fh.readline().strip() == "filename,url"
    assert len(rows) == len({(r.filename, r.url) for r in rows}) > 0
