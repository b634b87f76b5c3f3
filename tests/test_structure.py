"""The structure of JSON texts against a plain walk over the same texts; some bodies are made up to disagree."""

import json

from vellum.operators import filters, structure
from vellum.plans import manifests


def plain(bodies):
    """``{path: (type, files)}`` by merging parsed bodies."""
    kinds, holders = {}, {}

    def walk(value, path, number):
        if value is None:
            return
        if isinstance(value, dict):
            kinds.setdefault(path, set()).add("object")
            for key, below in value.items():
                walk(below, f"{path}.{key}" if path else key, number)
        elif isinstance(value, list):
            kinds.setdefault(path, set()).add("list")
            for below in value:
                walk(below, path + "[]", number)
        else:
            kind = {bool: "boolean", str: "string", int: "bigint", float: "double"}[type(value)]
            kinds.setdefault(path, set()).add("double" if kind == "bigint" and not -2 ** 63 <= value < 2 ** 63 else kind)
        holders.setdefault(path, set()).add(number)

    for number, body in enumerate(bodies):
        walk(body, "", number)
    mixed = {p for p, k in kinds.items() if len(k) > 1 and not k <= {"bigint", "double"}}
    out = {}
    for path, found in kinds.items():
        above = any(path != m and path.startswith((m + ".", m + "[]")) for m in mixed)
        if path and not above and (path in mixed or not found & {"object", "list"}):
            out[path] = ("string" if path in mixed else "double" if len(found) > 1 else next(iter(found)), len(holders[path]))
    return out


def test_mixed_bodies(spark):
    bodies = [{"a": 1, "b": [], "c": {"x": 1.0}, "A": "upper"}, {"a": 2.5, "b": [{"k": None}, {"k": True}], "c": {"x": 3}, "@id": "é"},
              {"a": None, "b": None, "c": {}, "d": 1}, {"d": "1"}, {"e": [1, "x", {"y": 2}], "f": {"y": 1}}, {"f": [1], "g": [[1], [2, None]]},
              {"big": 12345678901234567890}, {"only null": None, "empty": [], "with.dot`": False}]
    texts = [json.dumps(b) for b in bodies] + ["", "{", "[1]", "null", '{"a": 1} {}', "{'a': 1}", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, body string").repartition(3)
    with structure.exact_keys(spark):
        rows = filters.parse_manifests(df)
        assert rows.columns == ["id", "manifest"]
        found = {path: (kind, n) for path, kind, n in structure.place_counts(rows, "manifest")}
        assert found == plain(bodies)
        assert {r["id"] for r in rows.where("manifest is null").collect()} == set(range(len(bodies), len(texts)))
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_no_readable_body(spark):
    rows = filters.parse_manifests(spark.createDataFrame([(1, "{"), (2, None)], "id int, body string"))
    assert [r["manifest"] for r in rows.collect()] == [None, None]


def test_catalogue(spark, small):
    files = spark.read.parquet(f"{small}/manifest_files.parquet").collect()
    bodies = []
    for f in files:
        try:
            body = json.loads(bytes(f["content"]).decode())
        except ValueError:
            continue
        if isinstance(body, dict) and f["path"].endswith(".json"):
            bodies.append(body)
    found = {r["path"]: (r["data_type"], r["files"]) for r in manifests.parse_manifests(spark, small).collect()}
    assert found == plain(bodies)
