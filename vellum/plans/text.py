"""Term, n-gram and vocabulary queries over catalogue titles and descriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.operators import keyness, similar, terms
from vellum.sources.tables import read_table

VOCAB_MIN_DF = 5
VOCAB_SIZE = 10_000


def field_tokens(spark: SparkSession, root: str, field: str) -> DataFrame:
    """Filtered and clean words of each distinct work's non-empty ``field``."""
    docs = terms.documents(read_table(spark, root, "works"), field)
    return terms.tokenize(docs, read_table(spark, root, "stop_words"))


def field_vocabulary(spark: SparkSession, root: str, field: str) -> DataFrame:
    return terms.build_vocabulary(field_tokens(spark, root, field), VOCAB_MIN_DF, VOCAB_SIZE)


def clean_tokens_description(spark: SparkSession, root: str) -> DataFrame:
    return field_tokens(spark, root, "description")


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return field_vocabulary(spark, root, "description")


def doc_term_counts(spark: SparkSession, root: str) -> DataFrame:
    tokens = field_tokens(spark, root, "description")
    vocab = terms.build_vocabulary(tokens, VOCAB_MIN_DF, VOCAB_SIZE)
    return terms.doc_term_counts(tokens, vocab)


def term_vectors(spark: SparkSession, root: str) -> DataFrame:
    tokens = field_tokens(spark, root, "description")
    vocab = terms.build_vocabulary(tokens, VOCAB_MIN_DF, VOCAB_SIZE)
    return terms.term_vectors(tokens, vocab)


def similar_works(spark: SparkSession, root: str) -> DataFrame:
    """The ten works whose descriptions are most like each work's own."""
    return similar.similar_documents(field_tokens(spark, root, "description"))


def distinctive_terms(spark: SparkSession, root: str) -> DataFrame:
    """The description words that set the works of each genre apart."""
    works = read_table(spark, root, "works")
    genres = works.select("id", F.explode("genres.label").alias("group")).where(F.col("group").isNotNull()).distinct()
    return keyness.distinctive_terms(doc_term_counts(spark, root), genres).withColumnRenamed("group", "genre")


def top_terms_description(spark: SparkSession, root: str) -> DataFrame:
    return terms.top_terms(field_vocabulary(spark, root, "description"), 50)


def top_terms_title(spark: SparkSession, root: str) -> DataFrame:
    return terms.top_terms(field_vocabulary(spark, root, "title"), 50)


def ngrams_description(spark: SparkSession, root: str) -> DataFrame:
    tokens = field_tokens(spark, root, "description")
    return terms.add_ngrams(tokens).select("id", "bigrams", "trigrams")


def top_ngrams(spark: SparkSession, root: str, k: int = 40) -> DataFrame:
    parts = []
    for field in ("title", "description"):
        tokens = field_tokens(spark, root, field)
        for n in (2, 3):
            parts.append(terms.top_ngrams(tokens, n, k)
                         .select(F.lit(field).alias("field"), F.lit(n).alias("n"), "rank", "ngram", "count"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the 50 most frequent description terms; tables are views named as in the folder.
TOP_TERMS_DESCRIPTION_SQL = """
WITH docs AS (SELECT id, any_value(description) AS text FROM works GROUP BY id),
toks AS (SELECT id, unnest(regexp_split_to_array(lower(text), '[^a-zA-Z0-9_]+')) AS term
         FROM docs WHERE text IS NOT NULL AND text <> ''),
clean AS (SELECT id, term FROM toks
          WHERE length(term) >= 3 AND NOT regexp_full_match(term, '[0-9]+')
            AND term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
stats AS (SELECT term, count(*) AS total_count, count(DISTINCT id) AS doc_freq FROM clean GROUP BY term
          HAVING count(DISTINCT id) >= 5),
vocab AS (SELECT row_number() OVER (ORDER BY total_count DESC, term) AS rank, term, total_count FROM stats)
SELECT CAST(rank AS INTEGER) AS rank, term, CAST(total_count AS BIGINT) AS total_count
FROM vocab WHERE rank <= 50
"""


def catalogue_term_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole term report job, writing its tables to this catalogue's work folder."""
    from vellum.jobs.term_report import run
    from vellum.session import work_location

    return run(spark, root, work_location(spark, "catalogue_term_report", root))


def _tokens_cte(field: str) -> str:
    """DuckDB CTEs: ``tok(id, f)`` filtered words and ``cw(id, term)`` clean words of a field's documents."""
    return f"""
sw AS (SELECT list(word) AS l FROM stop_words WHERE word IS NOT NULL),
docs AS (SELECT id, any_value({field}) AS text FROM works GROUP BY id),
tok AS (SELECT id, list_filter(regexp_split_to_array(lower(text), '[^a-zA-Z0-9_]+'),
                               lambda x: length(x) >= 2 AND NOT list_contains(sw.l, x)) AS f
        FROM docs, sw WHERE text IS NOT NULL AND text <> ''),
cw AS (SELECT id, unnest(f) AS term FROM tok),
cl AS (SELECT id, term FROM cw WHERE length(term) >= 3 AND NOT regexp_full_match(term, '[0-9]+')),
stats AS (SELECT term, count(*) AS total_count, count(DISTINCT id) AS doc_freq FROM cl GROUP BY term
          HAVING count(DISTINCT id) >= 5),
vocab AS (SELECT row_number() OVER (ORDER BY total_count DESC, term) AS rank, term, total_count, doc_freq FROM stats
          QUALIFY rank <= 10000)
"""


TOP_TERMS_TITLE_SQL = f"""WITH {_tokens_cte('title')}
SELECT rank::INTEGER AS rank, term, total_count::BIGINT AS total_count FROM vocab WHERE rank <= 50"""

BUILD_VOCABULARY_SQL = f"""WITH {_tokens_cte('description')}
SELECT rank::INTEGER AS rank, term, total_count::BIGINT AS total_count, doc_freq::BIGINT AS doc_freq FROM vocab"""

DOC_TERM_COUNTS_SQL = f"""WITH {_tokens_cte('description')}
SELECT id, term, count(*) AS count FROM cl WHERE term IN (SELECT term FROM vocab) GROUP BY id, term"""

DISTINCTIVE_TERMS_SQL = f"""WITH {_tokens_cte('description')},
tf AS (SELECT id, term, count(*) AS n FROM cl WHERE term IN (SELECT term FROM vocab) GROUP BY id, term),
g AS (SELECT DISTINCT id, label AS genre FROM (SELECT id, unnest(genres).label AS label FROM works) WHERE label IS NOT NULL),
a AS (SELECT genre, term, sum(n) AS inside FROM tf JOIN g USING (id) GROUP BY ALL),
c AS (SELECT *, sum(inside) OVER (PARTITION BY genre) AS s, (SELECT sum(n) FROM tf) AS total,
             (SELECT sum(n) FROM tf WHERE tf.term = a.term) - inside AS outside FROM a),
e AS (SELECT *, CAST(total - s AS DOUBLE) AS r, CAST(inside + outside AS DOUBLE) / total AS share FROM c),
scored AS (SELECT genre, term, CAST(inside AS BIGINT) AS inside, CAST(outside AS BIGINT) AS outside,
                  round(2 * (inside * ln(inside / (s * share)) + CASE WHEN outside > 0 THEN outside * ln(outside / (r * share)) ELSE 0 END), 6) AS score
           FROM e WHERE r > 0 AND inside * r > outside * CAST(s AS DOUBLE))
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, term) AS INTEGER) AS rank, term, inside, outside, score
FROM scored QUALIFY rank <= 50"""

CLEAN_TOKENS_DESCRIPTION_SQL = f"""WITH {_tokens_cte('description')}
SELECT id, f AS filtered_words,
       list_filter(f, lambda x: length(x) >= 3 AND NOT regexp_full_match(x, '[0-9]+')) AS clean_words FROM tok"""


def _grams(n: int) -> str:
    return (f"CASE WHEN len(f) >= {n} THEN list_transform(range(1, len(f) - {n - 1} + 1), "
            f"lambda i: array_to_string(f[i:i + {n - 1}], ' ')) ELSE [] END")


NGRAMS_DESCRIPTION_SQL = f"""WITH {_tokens_cte('description')}
SELECT id, {_grams(2)} AS bigrams, {_grams(3)} AS trigrams FROM tok"""

TOP_NGRAMS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH {_tokens_cte(field)},
g AS (SELECT unnest({_grams(n)}) AS ngram FROM tok),
c AS (SELECT ngram, count(*) AS count FROM g GROUP BY ngram)
SELECT '{field}' AS field, {n} AS n, row_number() OVER (ORDER BY count DESC, ngram)::INTEGER AS rank, ngram, count
FROM c QUALIFY rank <= 40)""" for field in ("title", "description") for n in (2, 3))

REFERENCE_CASES = {
    "top_terms_title": (top_terms_title, TOP_TERMS_TITLE_SQL),
    "build_vocabulary": (build_vocabulary, BUILD_VOCABULARY_SQL),
    "doc_term_counts": (doc_term_counts, DOC_TERM_COUNTS_SQL),
    "clean_tokens_description": (clean_tokens_description, CLEAN_TOKENS_DESCRIPTION_SQL),
    "ngrams_description": (ngrams_description, NGRAMS_DESCRIPTION_SQL),
    "top_ngrams": (top_ngrams, TOP_NGRAMS_SQL),
}
