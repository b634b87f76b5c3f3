"""Distributions of numeric columns: summaries, quantiles, histograms, box plots, densities, correlations.

Summaries over many columns are one aggregation pass producing one wide
row, which is then turned into one row per column; every aggregate combines
map-side, so no task sees more than its own input plus small partial states.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

QUARTILES = [0.25, 0.5, 0.75]


def melt(df: DataFrame, ids: list[str], columns: list[str], name: str = "field", value: str = "value") -> DataFrame:
    """Wide metric columns to ``(ids..., field, value)`` rows; NULL values are kept as rows."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, value)


def _rows_from_structs(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def summarize(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(field, count, mean, stddev, min, q1, median, q3, max)`` per column, exact quartiles.

    Quartiles interpolate linearly at position p·(n−1) of the sorted values.
    Exact percentiles keep a count per distinct value; they suit metrics with
    bounded distinct values such as lengths and counts (see :func:`approx_quantiles`).
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("field"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"),
            F.percentile(x, F.array(*[F.lit(p) for p in QUARTILES])).alias("q"), F.max(x).alias("max"),
        ).alias(c))
    wide = df.agg(*aggs)
    rows = _rows_from_structs(wide, [F.col(c) for c in columns])
    return rows.select("field", "count", "mean", "stddev", "min",
                       F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"), F.get("q", 2).alias("q3"), "max")


def medians(long: DataFrame, field: str = "field", value: str = "value") -> DataFrame:
    """``(field, count, mean, median, min, max)`` of continuous values, with exact medians.

    A sketch brackets each median between the quantiles 0.499 and 0.501, ten
    times its own error apart from the middle.  Only the values in the bracket,
    some 0.2% of all, are ranked.  Between two middle values the median is their mean.
    NULL values are ignored; a field without others gives no row.
    """
    rows = long.select(F.col(field).alias("field"), F.col(value).cast("double").alias("v"))
    bounds = rows.groupBy("field").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile_approx("v", [0.499, 0.501], 10_000).alias("q"))
    bounds = bounds.select("field", "count", "mean", "min", "max", F.get("q", 0).alias("lo"), F.get("q", 1).alias("hi"))
    # Values below the bracket share one entry, which counts them.
    found = ["field", "count", "mean", "min", "max"]
    counted = (rows.join(bounds, "field").where(F.col("v") <= F.col("hi"))
               .groupBy(*found, F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("v"))
               .agg(F.count(F.lit(1)).alias("n")))
    ranked = counted.withColumn("upto", F.sum("n").over(Window.partitionBy("field").orderBy(F.asc_nulls_first("v"))))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") >= rank, F.col("v")))

    median = (at(F.floor((F.col("count") + 1) / 2)) + at(F.floor(F.col("count") / 2) + 1)) / 2
    return ranked.groupBy(*found).agg(median.alias("median")).select("field", "count", "mean", "median", "min", "max")


def approx_quantiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """``(field, count, q1, median, q3)`` with quantiles from Spark's bounded-memory sketch.

    Each returned value is a value of the column whose rank is within
    count/``accuracy`` of the exact rank; the sketch size does not grow with the data.
    """
    aggs = [F.struct(F.lit(c).alias("field"), F.count(F.col(c)).alias("count"),
                     F.percentile_approx(F.col(c).cast("double"), QUARTILES, accuracy).alias("q")).alias(c)
            for c in columns]
    rows = _rows_from_structs(df.agg(*aggs), [F.col(c) for c in columns])
    return rows.select("field", "count", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"),
                       F.get("q", 2).alias("q3"))


def _bin_of(x: Column, lo: Column, w: Column, bins: Column) -> Column:
    """1-based bin of ``x`` with edges ``lo + b·w``, the last bin closed; checked against the edges."""
    raw = F.least(F.greatest(F.floor((x - lo) / w) + 1, F.lit(1)), bins)
    down = F.when((raw > 1) & (x < lo + (raw - 1) * w), raw - 1).otherwise(raw)
    up = F.when((down < bins) & (x >= lo + down * w), down + 1).otherwise(down)
    return F.when(w > 0, up).otherwise(F.lit(1)).cast("int")


def histogram(values: DataFrame, column: str, bins: int | None = None, min_width: float | None = None) -> DataFrame:
    """Equal-width ``(bin, bin_start, bin_end, count)``, empty bins included; no values give no rows.

    Pass ``bins`` for a fixed count, or ``min_width`` for ``max(1, floor(range / min_width))``
    bins.  The range is found in one small aggregation and joined back as a single row.
    """
    x = F.col(column).cast("double")
    present = values.select(x.alias("x")).where(F.col("x").isNotNull())
    bounds = present.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    bounds = bounds.where(F.col("n") > 0)
    if bins is not None:
        nbins = F.lit(bins)
    else:
        nbins = F.greatest(F.lit(1), F.floor((F.col("hi") - F.col("lo")) / F.lit(min_width)))
    bounds = bounds.select("lo", "hi", nbins.cast("int").alias("bins")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.col("bins"))
    one = F.broadcast(bounds)
    counted = (present.crossJoin(one)
               .select(_bin_of(F.col("x"), F.col("lo"), F.col("w"), F.col("bins")).alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select("lo", "w", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return (grid.join(counted, "bin", "left")
            .select(F.col("bin").cast("int"), (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(long: DataFrame, field: str = "field", value: str = "value") -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts per field."""
    present = long.where(F.col(value).isNotNull()).select(field, F.col(value).cast("double").alias("v"))
    quart = (present.groupBy(field).agg(F.percentile("v", F.array(*[F.lit(p) for p in QUARTILES])).alias("q"))
             .select(field, F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"), F.get("q", 2).alias("q3"))
             .withColumn("iqr", F.col("q3") - F.col("q1")))
    fenced = present.join(F.broadcast(quart), field)
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    return fenced.groupBy(field, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"))


def density_curve(long: DataFrame, points: int = 100, field: str = "field", value: str = "value") -> DataFrame:
    """Gaussian kernel density of each field on ``points`` grid points, bandwidth ``s·n^(-1/5)``.

    Values are first counted per distinct value, so the kernel sum runs over
    distinct values (few, for lengths) times grid points.  Fields with fewer
    than two values or no spread give no rows.
    """
    present = long.where(F.col(value).isNotNull()).select(field, F.col(value).cast("double").alias("v"))
    stats = (present.groupBy(field).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                        F.min("v").alias("lo"), F.max("v").alias("hi"))
             .where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = stats.select(field, "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"),
                        "lo", "hi").withColumn(
        "x", F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    distinct = present.groupBy(field, "v").agg(F.count(F.lit(1)).alias("c"))
    u = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("c") * F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    summed = distinct.join(F.broadcast(grid), field).groupBy(field, "k", "x", "n", "h").agg(F.sum(kernel).alias("s"))
    return summed.select(field, F.col("k").cast("int"), "x",
                         (F.col("s") / (F.col("n") * F.col("h"))).alias("density"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson ``(a, b, r, n)`` for every ordered pair, NULLs dropped pair by pair, in one pass.

    Each row is expanded into one ``(pair, x, y)`` entry per unordered pair
    and aggregated per pair; the expansion never materialises, it streams
    into map-side partial sums of a few rows per task.  ``r`` is NULL for
    fewer than two complete rows or zero variance; constant columns raise
    no error.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    entries = F.array(*[F.struct(F.lit(k).alias("k"), F.col(a).cast("double").alias("x"),
                                 F.col(b).cast("double").alias("y")) for k, (a, b) in enumerate(pairs)])
    rows = df.select(F.inline(entries)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = rows.groupBy("k").agg(F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
                                  F.regr_syy("y", "x").alias("syy"), F.count(F.lit(1)).alias("n"))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    names = df.sparkSession.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "k int, a string, b string")
    found = F.broadcast(names).join(stats, "k", "left")
    one = found.select("a", "b", r.alias("r"), F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    mirrored = one.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "r", "n")
    return one.unionByName(mirrored)
