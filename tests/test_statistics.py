"""Distribution statistics checked against numpy and plain Python on small rows."""

import random
import statistics

import numpy as np
import pytest

from vellum.operators import stats as S


def _long(spark, values):
    return spark.createDataFrame([(f, v) for f, vs in values.items() for v in vs], "field string, value double")


def test_medians_are_exact(spark):
    rng = random.Random(5)
    values = {"even": [rng.gauss(0, 1) for _ in range(30_000)], "odd": [rng.expovariate(1) for _ in range(20_001)],
              "ties": [1.0] * 700 + [2.0] * 701, "two": [1.0, 4.0], "one": [3.0], "some": [None, 5.0, 7.0, None, 6.0]}
    got = {r.field: r for r in S.medians(_long(spark, {**values, "none": [None]})).collect()}
    assert set(got) == set(values)
    for field, vs in values.items():
        present = [v for v in vs if v is not None]
        assert got[field].median == statistics.median(present), field
        assert (got[field]["count"], got[field].min, got[field].max) == (len(present), min(present), max(present))
        assert got[field].mean == pytest.approx(statistics.fmean(present))


def test_melt_keeps_nulls(spark):
    wide = spark.createDataFrame([("a", 1, None), ("b", 2, 3)], "id string, x int, y int")
    assert {tuple(r) for r in S.melt(wide, ["id"], ["x", "y"]).collect()} == {
        ("a", "x", 1.0), ("a", "y", None), ("b", "x", 2.0), ("b", "y", 3.0)}


def test_box_stats(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 50.0]
    box = S.box_stats(_long(spark, {"f": [*values, None]})).first()
    q1, median, q3 = np.percentile(values, [25, 50, 75])
    assert (box.q1, box.median, box.q3, box.iqr) == (q1, median, q3, q3 - q1)
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (1.0, 6.0, 1)


def test_density_curve(spark):
    values = np.array([1.0, 2.0, 2.0, 5.0, 9.0])
    rows = S.density_curve(_long(spark, {"f": values.tolist(), "flat": [3.0, 3.0]}), points=7).orderBy("k").collect()
    width = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(1, 9, 7)
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / width) ** 2) / np.sqrt(2 * np.pi)
    assert [r.field for r in rows] == ["f"] * 7
    assert [r.x for r in rows] == pytest.approx(grid.tolist())
    assert [r.density for r in rows] == pytest.approx((kernels.sum(axis=1) / (len(values) * width)).tolist())


def test_correlations_drop_nulls_by_pair(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 1.0, None), (3.0, 5.0, 1.0), (4.0, 4.0, 2.0)]
    got = {(r.a, r.b): (r.r, r.n) for r in
           S.correlation_matrix(spark.createDataFrame(rows, "x double, y double, z double"), ["x", "y", "z"]).collect()}
    assert len(got) == 9 and got["x", "x"] == (pytest.approx(1.0), 4)
    assert got["x", "y"] == got["y", "x"] == (pytest.approx(np.corrcoef([1, 2, 3, 4], [2, 1, 5, 4])[0, 1]), 4)
    assert got["z", "x"] == (pytest.approx(np.corrcoef([5, 1, 2], [1, 3, 4])[0, 1]), 3)


def test_approximate_quartiles_lie_near_their_rank(spark):
    values = [float(v) for v in range(5_000)]
    random.Random(7).shuffle(values)
    got = S.approx_quantiles(_long(spark, {"f": values}).withColumnRenamed("value", "v"), ["v"], accuracy=1_000).first()
    assert got["count"] == 5_000
    assert [got.q1, got.median, got.q3] == pytest.approx([1_250, 2_500, 3_750], abs=6)
