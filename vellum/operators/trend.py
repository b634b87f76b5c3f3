"""Quartiles of record metrics from snapshot to snapshot, from sketches that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Items a sketch keeps: the rank error is then about 0.2 percent.
SKETCH_SIZE = 2000


def metric_trend(metrics: DataFrame, days: list[str], fields: list[str]) -> DataFrame:
    """``(snapshot_date, field, count, q1, median, q3)`` of the catalogue on each of ``days``.

    ``metrics`` holds ``id``, ``fields`` and ``step``: 0 for the first catalogue, ``n`` for a record
    that the ``n``-th day brought.  A record counts from its step until its next one.  Records
    with the same span share one sketch for each field, so an unchanged record is added once,
    however many days there are.  Quartiles are NULL without values.
    """
    following = F.lead("step", 1, len(days) + 1).over(Window.partitionBy("id").orderBy("step"))
    sketches = [F.struct(F.lit(f).alias("field"), F.count(f).alias("n"),
                         F.kll_sketch_agg_double(F.col(f).cast("double"), SKETCH_SIZE).alias("sketch")) for f in fields]
    spans = metrics.withColumn("until", following).groupBy("step", "until").agg(F.array(*sketches).alias("s"))
    first = F.greatest("step", F.lit(1))
    by_day = (spans.where(F.col("until") > first)
              .select(F.explode(F.sequence(first, F.col("until") - 1)).alias("day"), "s").select("day", F.inline("s")))
    merged = by_day.groupBy("day", "field").agg(F.sum("n").alias("count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    dates = F.array(*[F.lit(d).cast("date") for d in days])
    rank = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return merged.select(F.get(dates, F.col("day") - 1).alias("snapshot_date"), "field", "count",
                         *[F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name)
                           for name, p in rank.items()])
