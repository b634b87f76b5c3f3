"""A merged table rewrites only what a batch touches, and a replayed batch changes nothing."""

from vellum.sources.merged import MergedTable


def rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_merge_replay_and_stop(spark, tmp_path):
    start = spark.createDataFrame([(str(i), i) for i in range(200)], "id string, n int")
    table = MergedTable(spark, str(tmp_path / "t"), start.schema, parts=8)
    assert rows(table) == []
    table.write(start, -1)
    before = table.versions()
    changes = spark.createDataFrame([("7", -7), ("new", 0)], "id string, n int")
    table.merge(changes, 0)
    expected = sorted([(str(i), i) for i in range(200) if i != 7] + [("7", -7), ("new", 0)])
    assert rows(table) == expected
    assert sum(table.versions()[part] != before[part] for part in before) <= 2
    table.merge(changes, 0)
    assert rows(table) == expected
    # A batch that stopped before its list was written does not count.
    (tmp_path / "t" / "lists" / "v=1").mkdir()
    assert rows(table) == expected
    table.merge(spark.createDataFrame([], "id string, n int"), 1)
    assert rows(table) == expected


def test_a_batch_writes_only_its_changes(spark, tmp_path):
    start = spark.createDataFrame([(str(i), i) for i in range(400)], "id string, n int")
    table = MergedTable(spark, str(tmp_path / "t"), start.schema, parts=2)
    table.write(start, -1)
    expected = {str(i): i for i in range(400)}
    written = []
    for batch in range(12):
        changes = {str(i): 1000 * batch + i for i in range(batch * 30, batch * 30 + 60)}
        table.merge(spark.createDataFrame(list(changes.items()), start.schema), batch)
        expected |= changes
        written.append(spark.read.parquet(str(tmp_path / "t" / f"v={batch}")).count())
        assert rows(table) == sorted(expected.items())
    assert written[:4] == [60] * 4
    # Now and then a part is written anew, so that what is read stays in proportion.
    assert max(written) > 60 and sum(written) < 4 * 12 * 60
    assert all(sum(batches.values()) <= 2 * len(expected) for batches in table.versions().values())
