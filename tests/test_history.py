"""Record versions, metric trends and the nightly refresh, against plain Python and the merged catalogue."""

import os

import pytest
from pyspark.sql import functions as F

from vellum.operators import flatten as FL, search as Q, textmetrics as TM, trend
from vellum.plans import history, ingest
from vellum.sources import history as H, snapshot as SN
from vellum.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def catalogue(request, spark, data_dir):
    """Works, snapshot lines and their checked form, from ordinary and from odd tables."""
    root = os.path.join(data_dir, request.param)
    lines = read_table(spark, root, "snapshot_lines")
    return read_table(spark, root, "works"), lines, ingest.checked(lines)


def _by_id(df):
    return {r["id"]: r for r in df.collect()}


def _merged(works, classified, until="9999"):
    return SN.merge_records(works, SN.newest_lines(classified.where(F.col("snapshot_date") <= until)))[0]


def test_versions_match_plain_python(spark, catalogue):
    works, _, classified = catalogue
    found = {}
    for r in H.record_versions(works, classified).orderBy("id", "version").collect():
        found.setdefault(r["id"], []).append((str(r["valid_from"] or ""), str(r["valid_to"] or ""), r["line_no"], r["record"]))
    best = {}
    valid = classified.where("reason is null")
    records = valid.select("id", "snapshot_date", "file", "line_no", F.from_json("line", works.schema).alias("r")).collect()
    for r in records:
        key = (r["id"], r["snapshot_date"])
        best[key] = max(best.get(key, ("", -1, None)), (r["file"], r["line_no"], r["r"]), key=lambda x: x[:2])
    expected = {i: [("", None, r)] for i, r in _by_id(works).items()}
    for (i, day), (_, line_no, record) in sorted(best.items()):
        kept = expected.setdefault(i, [])
        if not kept or kept[-1][2] != record:
            kept.append((day, line_no, record))
    assert found == {i: [(v[0], after[0], v[1], v[2]) for v, after in zip(kept, kept[1:] + [("",)])] for i, kept in expected.items()}


def test_past_and_present_states(spark, catalogue):
    works, _, classified = catalogue
    versions = H.record_versions(works, classified)
    days = sorted(r[0] for r in classified.select("snapshot_date").distinct().collect())
    for day in (days[0], days[-1]):
        assert _by_id(H.as_of(versions, day)) == _by_id(_merged(works, classified, day))
    assert H.as_of(versions, "1900-01-01").count() == works.select("id").distinct().count()


def test_trend_has_values_of_the_right_rank(spark, catalogue, tmp_path):
    works, lines, classified = catalogue
    metrics, days = history.logged_metrics(spark, works, lines, str(tmp_path))
    rows = trend.metric_trend(metrics, days, TM.STATS_COLUMNS).collect()
    assert len(rows) == len(days) * len(TM.STATS_COLUMNS)
    for day in days:
        stats = TM.text_stats(FL.flatten_text(_merged(works, classified, day))).toPandas()
        for r in (r for r in rows if str(r["snapshot_date"]) == day):
            values = sorted(stats[r["field"]].dropna())
            assert r["count"] == len(values)
            for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
                places = [i for i, v in enumerate(values, 1) if v == q]
                slack = 1 + 0.01 * len(values)
                assert places[0] - slack <= p * len(values) <= places[-1] + slack if values else q is None


def test_a_later_snapshot_reads_no_earlier_text(spark, catalogue, tmp_path):
    works, lines, _ = catalogue
    days = history.logged_metrics(spark, works, lines, str(tmp_path / "whole"))[1]
    earlier = lines.where(~F.col("file").contains(days[-1]))
    history.logged_metrics(spark, works, earlier, str(tmp_path / "log"))
    blank = F.when(F.col("file").contains(days[-1]), F.col("line")).otherwise("").alias("line")
    later = history.logged_metrics(spark, works.where("false"), lines.select("file", "line_no", blank), str(tmp_path / "log"))[0]
    whole = spark.read.parquet(*[str(p) for p in (tmp_path / "whole").iterdir()])
    assert later.drop("step").exceptAll(whole).count() == 0 and later.count() == whole.count()


def test_values_that_are_all_missing_have_no_quartiles(spark):
    rows = spark.createDataFrame([("a", None, 0), ("b", None, 1)], "id string, x int, step int")
    assert [tuple(r)[1:] for r in trend.metric_trend(rows, ["2024-01-01"], ["x"]).collect()] == [("x", 0, None, None, None)]


def test_refresh_stores_catalogue_and_documents(spark, catalogue, tmp_path):
    works, lines, classified = catalogue
    merged = _merged(works, classified)

    def run():
        moved = sorted(map(tuple, history.refresh(spark, works, lines, str(tmp_path)).collect()), key=repr)
        return moved, *(_by_id(table.read()) for table in history.stored_catalogue(spark, works, str(tmp_path)))

    moved, stored, documents = run()
    before, after = ({tuple(r)[:3]: r["works"] for r in Q.facet_counts(w).collect()} for w in (works, merged))
    assert moved == sorted(((*k, before.get(k, 0), after.get(k, 0)) for k in before.keys() | after.keys()), key=repr)
    assert stored == _by_id(merged) and documents == _by_id(Q.search_documents(merged))
    assert run() == (moved, stored, documents)
