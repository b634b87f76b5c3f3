"""Words that set one group of documents apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vellum.operators.common import ranked


def distinctive_terms(counts: DataFrame, groups: DataFrame, k: int = 50) -> DataFrame:
    """``(group, rank, term, inside, outside, score)``: each group's ``k`` most distinctive terms.

    ``counts`` has ``(id, term, count)`` and ``groups`` the distinct ``(id, group)``.  The score is the
    log-likelihood ratio of the term's share inside and outside the group, to six decimals; only terms
    with a larger share inside count, ranked by score and then by term.
    """
    totals = counts.groupBy("term").agg(F.sum("count").alias("both"))
    everything = counts.agg(F.sum("count").alias("total"))
    inside = counts.join(groups, "id").groupBy("group", "term").agg(F.sum("count").alias("inside"))
    sizes = inside.groupBy("group").agg(F.sum("inside").alias("size"))
    rows = inside.join(F.broadcast(totals), "term").join(sizes, "group").crossJoin(F.broadcast(everything))
    rows = rows.withColumns({"outside": F.col("both") - F.col("inside"), "rest": F.col("total") - F.col("size")})
    a, b, A, B = (F.col(c).cast("double") for c in ("inside", "outside", "size", "rest"))
    share = (a + b) / (A + B)
    score = 2 * (a * F.log(a / (A * share)) + F.when(b > 0, b * F.log(b / (B * share))).otherwise(0.0))
    kept = rows.where((F.col("rest") > 0) & (F.col("inside") * F.col("rest") > F.col("outside") * F.col("size")))
    top = ranked(kept.withColumn("score", F.round(score, 6)), [F.desc("score"), F.asc("term")], k, ["group"])
    return top.select("group", F.col("rank").cast("int"), "term", "inside", "outside", "score")
