"""Secrets in texts: long unbroken strings, sorted by a random forest into secrets and false alarms.

Built-in functions and Spark's own forest do all the work.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from vellum.sources.intermediate import saved

CANDIDATE = r"(?<![\p{L}\p{N}+/_.-])[A-Za-z0-9+/_.-]{16,}+={0,2}(?![\p{L}\p{N}])"
CREDENTIAL = r"(?i)(key|token|secret|passw|pwd|auth|credential|bearer)\w*\W{0,6}$"
ASSIGNED = r"[=:]\s*[\"'`]?$"
ASSIGNS = r"^[\"'`]?\s*[=:]"
NEAR = 60
# The forest does not see what the first labels are made from, the name before a value; of the words nearby it sees those after it.
FEATURES = ("length", "transitions", "digits", "covered", "path", "prose")


def candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, start, value, before, after)``: every candidate with the text on either side.

    A long name is a candidate itself; it stays in ``before`` of the value assigned to it.
    Positions count characters from 0. The text between candidates is split off once, so a
    long text costs time in proportion to its length.  Null and empty texts have none.
    """
    rows = documents.where(F.regexp_like("text", F.lit(CANDIDATE))).select(
        "doc_id", F.xxhash64("doc_id", "text", F.monotonically_increasing_id()).alias("row"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split("text", CANDIDATE, -1).alias("between"))

    def named(gap: Column, i: Column) -> Column:
        return F.when((i > 0) & F.regexp_like(gap, F.lit(ASSIGNS)), F.concat(F.get("values", i - 1), gap)).otherwise(gap)

    parts = F.transform("values", lambda v, i: F.struct(
        i.alias("i"), v.alias("value"), F.char_length(F.get("between", i)).alias("gap"),
        F.right(named(F.get("between", i), i), F.lit(NEAR)).alias("before"), F.left(F.get("between", i + 1), F.lit(NEAR)).alias("after")))
    found = rows.select("doc_id", "row", F.explode(parts).alias("c")).select("doc_id", "row", "c.*")
    end = F.sum(F.col("gap") + F.char_length("value")).over(Window.partitionBy("row").orderBy("i"))
    return found.select("doc_id", (end - F.char_length("value")).alias("start"), "value", "before", "after")


def dictionary(found: DataFrame, size: int = 500) -> list[str]:
    """The most frequent words of four letters or more next to candidates, at most ``size``."""
    words = found.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{4,}+"), F.lit(0))).alias("w"))
    return [r["w"] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(size).collect()]


def features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add what the forest looks at: length, changes between kinds of characters, dictionary words, paths, neighbours."""
    value = F.col("value")
    rest = F.regexp_replace(F.lower(value), "|".join(sorted(words, key=len, reverse=True)), "") if words else value
    columns = {
        "length": F.char_length(value),
        "transitions": F.regexp_count(value, F.lit(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]")) / F.char_length(value),
        "digits": F.regexp_count(value, F.lit("[0-9]")) / F.char_length(value),
        "covered": 1 - F.char_length(rest) / F.char_length(value),
        "path": F.regexp_count(value, F.lit(r"(?<=[A-Za-z]{2})[/._-]")),
        "prose": _share_of_words(F.concat_ws(" ", F.regexp_extract_all(F.lower("after"), F.lit("[a-z]+"), F.lit(0))), words),
        "named": F.regexp_like("before", F.lit(CREDENTIAL)),
        "assigned": F.regexp_like("before", F.lit(ASSIGNED)),
    }
    return found.withColumns({name: column.cast("double") for name, column in columns.items()})


def _share_of_words(text: Column, words: list[str]) -> Column:
    """How much of a text frequent words make up."""
    rest = F.regexp_replace(F.lower(text), "|".join(sorted(words, key=len, reverse=True)), "") if words else text
    return F.coalesce(1 - F.try_divide(F.char_length(rest), F.char_length(text)), F.lit(0.0))


def likely_label() -> Column:
    """A first label for findings that nobody has looked at.

    1 for a random-looking value that is assigned to the name of a credential, and 0 for one that is
    made of words, a path, or letters or digits alone, and is not named so.  The rest is null, which
    the fit leaves out: random strings without a name may be secrets or not.
    """
    random = (F.col("digits") > 0.1) & (F.col("digits") < 1) & (F.col("transitions") > 0.1) & (F.col("path") == 0)
    return F.when((F.col("named") == 1) & (F.col("assigned") == 1) & random, 1.0).when(
        (F.col("named") == 0) & ~random, 0.0)


def fit(labelled: DataFrame, most: int = 20_000, trees: int = 25, depth: int = 6) -> RandomForestClassificationModel | None:
    """Fit on features with ``label``, at most ``most`` rows of each label, chosen by a hash.

    Returns None, which keeps no finding, without rows of both labels.
    """
    rows = labelled.where("label is not null").select("label", "value", *FEATURES)
    parts = [rows.where(F.col("label") == y).orderBy(F.xxhash64("value")).limit(most) for y in (0.0, 1.0)]
    sample = saved(parts[0].unionByName(parts[1]), "findings")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird")
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample))


def secrets(documents: DataFrame, labelled: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """``(doc_id, start, value, score)`` of the findings that the forest takes for secrets.

    ``labelled`` has candidates with a ``label`` (as :func:`candidates` gives them); without
    it, :func:`likely_label` labels the documents' own.
    """
    found = saved(candidates(documents), "candidates")
    words = dictionary(found)
    described = features(found, words)
    model = fit(features(labelled, words) if labelled is not None else described.withColumn("label", likely_label()))
    if model is None:
        return found.where("false").select("doc_id", "start", "value", F.lit(0.0).alias("score"))
    scored = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described))
    return (scored.select("doc_id", "start", "value", vector_to_array("probability")[1].alias("score"))
            .where(F.col("score") >= least))
