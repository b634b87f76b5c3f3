"""Text-metric queries: per-work metrics and their distributions across the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import stats as S, textmetrics as TM
from vellum.plans.records import flattened, works

LENGTHS = ["title_length", "description_length", "physical_desc_length", "notes_length"]


def text_stats(spark: SparkSession, root: str) -> DataFrame:
    return TM.text_stats(flattened(spark, root))


def text_complexity(spark: SparkSession, root: str) -> DataFrame:
    return TM.text_complexity(flattened(spark, root))


def join_metrics(spark: SparkSession, root: str) -> DataFrame:
    return TM.joined_metrics(flattened(spark, root))


def melt_text_metrics(spark: SparkSession, root: str) -> DataFrame:
    return S.melt(text_stats(spark, root), ["id"], TM.STATS_COLUMNS)


def summarize_metrics(spark: SparkSession, root: str) -> DataFrame:
    return S.summarize(text_stats(spark, root), TM.STATS_COLUMNS)


def approx_metric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_quantiles(text_stats(spark, root), TM.STATS_COLUMNS)


def histogram_description_length(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    return S.histogram(text_stats(spark, root), "description_length", bins=bins)


def box_stats_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    return S.box_stats(S.melt(text_stats(spark, root), ["id"], LENGTHS))


def density_curve(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    return S.density_curve(S.melt(text_stats(spark, root), ["id"], LENGTHS), points)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return S.correlation_matrix(join_metrics(spark, root), TM.JOINED_COLUMNS)


def field_overlap(spark: SparkSession, root: str) -> DataFrame:
    return TM.field_overlap(works(spark, root))


# Reference SQL (DuckDB) for these queries, over views named as the catalogue tables.
# White space as Java's Unicode \s: the ASCII controls, NEL and every Unicode separator.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _words(col: str) -> str:
    return f"list_filter(regexp_split_to_array({col}, '{_WS}+'), lambda x: x <> '')"


def _flat_cte() -> str:
    from vellum.plans.records import FLATTEN_TEXT_SQL
    return f"f AS ({FLATTEN_TEXT_SQL})"


_PROSE = {"title": "title", "description": "description", "physicalDescription": "physical_desc",
          "note_contents": "notes"}

TEXT_STATS_SQL = f"""WITH {_flat_cte()}
SELECT id, """ + ",\n".join(
    [f"length({c})::INTEGER AS {p}_length, CASE WHEN {c} IS NOT NULL THEN len({_words(c)}) END::INTEGER AS {p}_word_count"
     for c, p in _PROSE.items()]
    + [f"length({c})::INTEGER AS {n}" for c, n in
       (("subject_labels", "subjects_length"), ("genre_labels", "genres_length"), ("contributor_names", "contributors_length"))]
    + [f"len(list_filter(string_split({c}, ';'), lambda x: regexp_matches(x, '[^{_WS[1:-1]}]')))::INTEGER AS {n}" for c, n in
       (("subject_labels", "subject_count"), ("genre_labels", "genre_count"), ("contributor_names", "contributor_count"))]
) + " FROM f"

TEXT_COMPLEXITY_SQL = f"""WITH {_flat_cte()}
SELECT id, """ + ",\n".join(
    f"CASE WHEN len({_words(c)}) > 0 THEN list_sum(list_transform({_words(c)}, lambda w: length(w))) / len({_words(c)}) END "
    f"AS {p}_avg_word_length, "
    f"CASE WHEN len({_words(c)}) > 0 THEN len(list_distinct(list_transform({_words(c)}, lambda w: lower(w)))) / "
    f"len({_words(c)}) END AS {p}_lexical_diversity"
    for c, p in _PROSE.items()) + " FROM f"


def _set(col: str) -> str:
    return f"list_distinct(list_transform({_words(col)}, lambda w: lower(w)))"


FIELD_OVERLAP_SQL = "WITH w AS (SELECT DISTINCT id, title, description, physicalDescription FROM works)\nSELECT id, " + ",\n".join(
    f"CASE WHEN len({_set(a)}) > 0 AND len({_set(b)}) > 0 THEN len(list_intersect({_set(a)}, {_set(b)})) / "
    f"len(list_distinct(list_concat({_set(a)}, {_set(b)}))) END AS {n}_similarity, "
    f"CASE WHEN len({_set(a)}) > 0 AND len({_set(b)}) > 0 THEN len(list_filter({_set(b)}, lambda x: NOT list_contains("
    f"{_set(a)}, x))) / len({_set(b)}) END AS {n}_uniqueness"
    for n, a, b in (("title_desc", "title", "description"), ("desc_phys", "description", "physicalDescription"),
                    ("title_phys", "title", "physicalDescription"))) + " FROM w"

SUMMARIZE_METRICS_SQL = f"""WITH t AS ({TEXT_STATS_SQL}),
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS field, {c}::DOUBLE AS value FROM t" for c in TM.STATS_COLUMNS)}),
q AS (SELECT field, count(value) AS count, avg(value::DOUBLE) AS mean, stddev_samp(value::DOUBLE) AS stddev,
             min(value)::DOUBLE AS min, quantile_cont(value::DOUBLE, [0.25, 0.5, 0.75]) AS q,
             max(value)::DOUBLE AS max FROM u GROUP BY field)
SELECT field, count, mean, stddev, min, q[1] AS q1, q[2] AS median, q[3] AS q3, max FROM q"""

HISTOGRAM_DESCRIPTION_LENGTH_SQL = f"""WITH t AS ({TEXT_STATS_SQL}),
v AS (SELECT description_length::DOUBLE AS x FROM t WHERE description_length IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM v HAVING count(*) > 0),
r AS (SELECT x, lo, w, least(greatest(floor((x - lo) / w) + 1, 1), 30) AS raw FROM v, b WHERE w > 0),
d AS (SELECT x, lo, w, CASE WHEN raw > 1 AND x < lo + (raw - 1) * w THEN raw - 1 ELSE raw END AS down FROM r),
k AS (SELECT CASE WHEN down < 30 AND x >= lo + down * w THEN down + 1 ELSE down END AS bin FROM d
      UNION ALL SELECT 1 FROM v, b WHERE w = 0),
c AS (SELECT bin, count(*) AS n FROM k GROUP BY bin),
g AS (SELECT unnest(range(1, 31)) AS bin, lo, w FROM b)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end,
       coalesce(n, 0)::BIGINT AS count FROM g LEFT JOIN c USING (bin)"""

REFERENCE_CASES = {
    "text_stats": (text_stats, TEXT_STATS_SQL),
    "text_complexity": (text_complexity, TEXT_COMPLEXITY_SQL),
    "field_overlap": (field_overlap, FIELD_OVERLAP_SQL),
    "summarize_metrics": (summarize_metrics, SUMMARIZE_METRICS_SQL),
    "histogram_description_length": (histogram_description_length, HISTOGRAM_DESCRIPTION_LENGTH_SQL),
}
