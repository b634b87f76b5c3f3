"""Text analysis checked against worked examples and against plain-Python versions of the same rules."""

import math
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vellum.operators import entities as E, readability as R, sentiment as SE, temporal as TP, textmetrics as TM
from vellum.plans import analysis, records
from vellum.sources.tables import read_table

W = r"[^\W]"  # a word character of any script: letter, digit or underscore
YEAR, DECADE, CENTURY = r"(?:1[0-9]|20)[0-9]{2}", r"(?:1[0-9]|20)[0-9]0s", r"(?:1[0-9]th|20th|21st) century"


def _temporal(text):
    pat = re.compile(rf"(?<!{W})(?:{DECADE}|{CENTURY}|{YEAR})(?!{W})")
    out = []
    for m in pat.finditer(text or ""):
        v = m.group(0)
        kind = "century" if v.endswith("century") else "decade" if v.endswith("s") else "year"
        out.append((kind, m.start(), v))
    return out


def test_temporal_example(spark):
    df = spark.createDataFrame([("w", "1850s, 1851, 2100, 21st century, 19st century", None, "")],
                               "id string, title string, description string, note_contents string")
    got = sorted((r.kind, r.start, r.value) for r in TP.temporal_references(df).collect())
    assert got == [("century", 19, "21st century"), ("decade", 0, "1850s"), ("year", 7, "1851")]


def test_temporal_matches_plain_python(spark, small):
    flat = records.flattened(spark, small).select("id", "title", "description", "note_contents").collect()
    want = sorted((r.id, f, *m) for r in flat for f in ("title", "description", "note_contents")
                  for m in _temporal(r[f]))
    got = sorted((r.id, r.field, r.kind, r.start, r.value) for r in analysis.temporal_references(spark, small).collect())
    assert got == want


def test_temporal_ranks_and_year_bins(spark):
    values = ["1800"] * 3 + ["1819", "1820", "1839", "1845", "1850s", "1850s", "1840s", "20th century"]
    df = spark.createDataFrame([(str(i), v, None, None) for i, v in enumerate(values)],
                               "id string, title string, description string, note_contents string")
    refs = TP.temporal_references(df)
    top = TP.top_temporal_references(refs, (("year", 2), ("decade", 1), ("century", 5)))
    assert sorted(tuple(r) for r in top.collect()) == [
        ("century", 1, "20th century", 1), ("decade", 1, "1850s", 2), ("year", 1, "1800", 3), ("year", 2, "1819", 1)]
    # A range of 45 years holds two whole bins of 20, so each is 22.5 years wide and the last is closed.
    bins = [(r.bin, r.bin_start, r.bin_end, r["count"]) for r in TP.year_distribution(refs).orderBy("bin").collect()]
    assert bins == [(1, 1800.0, 1822.5, 5), (2, 1822.5, 1845.0, 2)]


def _entities(text, gazetteer):
    mentions = []
    for phrase, label in gazetteer:
        start = text.find(phrase)
        while start >= 0:
            end = start + len(phrase)
            if (start == 0 or not re.match(W, text[start - 1])) and (end == len(text) or not re.match(W, text[end])):
                mentions.append((start, end, phrase, label))
            start = text.find(phrase, start + 1)
    for m in re.finditer(rf"(?<!{W})(?:{DECADE}|{CENTURY}|[0-9]+)(?!{W})", text):
        v = m.group(0)
        label = "CARDINAL" if v.isdigit() and not re.fullmatch(YEAR, v) else "DATE"
        mentions.append((m.start(), m.end(), v, label))
    return [(s, t, lab) for s, e, t, lab in mentions
            if not any(os_ <= s and oe >= e and oe - os_ > e - s for os_, oe, _, _ in mentions)]


def test_entities_match_plain_python(spark, small):
    gaz = [(r.phrase, r.label) for r in read_table(spark, small, "gazetteer").collect()]
    works = read_table(spark, small, "works").select("id", "title", "description").dropDuplicates(["id"]).collect()
    want = sorted((r.id, f, s, t, lab) for r in works for f in ("title", "description")
                  if r[f] is not None and len(r[f]) > 50 for s, t, lab in _entities(r[f][:10000], gaz))
    got = sorted((r.id, r.field, r.start, r.text, r.label) for r in analysis.extract_entities(spark, small).collect())
    assert got == want


def test_entities_contained_mentions_dropped(spark):
    # Invented names for the test.
    gaz = spark.createDataFrame([("Ada", "PERSON"), ("Ada Lovel", "PERSON"), ("Lovel Hall", "ORG")], "phrase string, label string")
    texts = spark.createDataFrame([("w", "description", "Letters of Ada Lovel Hall, 1851 and 2100 items, Adam")],
                                  "id string, field string, text string")
    got = sorted((r.start, r.text, r.label) for r in E.extract_entities(texts, gaz).collect())
    assert got == [(11, "Ada Lovel", "PERSON"), (15, "Lovel Hall", "ORG"), (27, "1851", "DATE"), (36, "2100", "CARDINAL")]


LEXICON = [("good", 0.7, 0.6), ("bad", -0.7, 0.7), ("great", 0.8, 0.75)]
MODIFIERS = [("very", "intensifier", 1.5), ("slightly", "diminisher", 0.5), ("not", "negation", None)]


def _sentiment(text, lexicon, modifiers):
    if text is None or not text.strip():
        return None
    words = re.findall(r"[^\W\d_]+", text.lower())
    lex = {w: (p, s) for w, p, s in lexicon}
    kinds = {w: (k, f) for w, k, f in modifiers}
    hits = []
    for i, w in enumerate(words):
        if w not in lex:
            continue
        p, s = lex[w]
        k1 = kinds.get(words[i - 1], (None, None)) if i >= 1 else (None, None)
        k2 = kinds.get(words[i - 2], (None, None)) if i >= 2 else (None, None)
        if k1[0] in ("intensifier", "diminisher"):
            p = max(-1.0, min(1.0, p * k1[1]))
        if k1[0] == "negation" or (k1[0] in ("intensifier", "diminisher") and k2[0] == "negation"):
            p = -p
        hits.append((p, s))
    if not hits:
        return 0.0, 0.0
    return sum(h[0] for h in hits) / len(hits), sum(h[1] for h in hits) / len(hits)


def test_sentiment_examples(spark):
    works = spark.createDataFrame([("a", "good", "very good"), ("b", "not good", "  "), ("c", None, "not very good, bad")],
                                  "id string, title string, description string")
    lex = spark.createDataFrame(LEXICON, "word string, polarity double, subjectivity double")
    mods = spark.createDataFrame(MODIFIERS, "word string, kind string, factor double")
    got = {r.id: r for r in SE.sentiment_scores(works, lex, mods).collect()}
    assert got["a"].title_polarity == pytest.approx(0.7) and got["a"].description_polarity == pytest.approx(1.0)
    assert got["b"].title_polarity == pytest.approx(-0.7) and got["b"].description_polarity is None
    assert got["c"].title_polarity is None and got["c"].description_polarity == pytest.approx((-1.0 - 0.7) / 2)


def test_sentiment_matches_plain_python(spark, small):
    lex = [(r.word, r.polarity, r.subjectivity) for r in read_table(spark, small, "lexicon").collect()]
    mods = [(r.word, r.kind, r.factor) for r in read_table(spark, small, "modifiers").collect()]
    works = read_table(spark, small, "works").select("id", "title", "description").dropDuplicates(["id"]).collect()
    got = {r.id: r for r in analysis.sentiment_scores(spark, small).collect()}
    assert len(got) == len(works)
    for w in works:
        for f in ("title", "description"):
            want = _sentiment(w[f], lex, mods)
            have = (got[w.id][f"{f}_polarity"], got[w.id][f"{f}_subjectivity"])
            if want is None:
                assert have == (None, None)
            else:
                assert have == pytest.approx(want)


def _syllables(word):
    letters = re.sub("[^a-z]", "", word.lower())
    return max(1, len(re.findall("[aeiouy]+", letters)) - (1 if letters.endswith("e") else 0))


def _readability(text, easy):
    words = [w for w in text.split() if re.search(r"[^\W_]", w)]
    n_w, n_s = len(words), max(1, len(re.findall(r"[.!?]+", text)))
    ys = [_syllables(w) for w in words]
    n_y, n_p = sum(ys), sum(1 for y in ys if y >= 3)
    n_c = len(re.findall(r"[^\W_]", text))
    n_d = sum(1 for w in words if re.sub(r"[^\w]|[\d_]", "", w.lower()) not in easy)
    if n_w == 0:
        return None
    fk = 0.39 * n_w / n_s + 11.8 * n_y / n_w - 15.59
    smog = 1.043 * math.sqrt(30 * n_p / n_s) + 3.1291
    cl = 5.88 * n_c / n_w - 29.6 * n_s / n_w - 15.8
    ari = 4.71 * n_c / n_w + 0.5 * n_w / n_s - 21.43
    grades = [math.floor(round(x, 9) + 0.5) for x in (fk, smog, cl, ari)]
    standard = sorted(grades, key=lambda g: (-grades.count(g), g))[0]
    dc = 15.79 * n_d / n_w + 0.0496 * n_w / n_s + (3.6365 if n_d / n_w > 0.05 else 0)
    return [206.835 - 1.015 * n_w / n_s - 84.6 * n_y / n_w, fk, smog, cl, ari, dc, float(standard)]


def test_readability_grade_example():
    # 100 words, 5 sentences and 150 syllables give a Flesch-Kincaid grade of 9.91.
    assert 0.39 * 100 / 5 + 11.8 * 150 / 100 - 15.59 == pytest.approx(9.91)


def test_readability_matches_plain_python(spark, small):
    easy = {r.word for r in read_table(spark, small, "easy_words").collect()}
    works = read_table(spark, small, "works").select("id", "description").dropDuplicates(["id"]).collect()
    got = {r.id: r for r in analysis.readability_scores(spark, small).collect()}
    want = {w.id: _readability(w.description, easy) for w in works if w.description and len(w.description) > 100}
    assert set(got) == set(want)
    for i, scores in want.items():
        have = [got[i][c] for c in R.SCORES]
        assert have == pytest.approx(scores, rel=1e-9, abs=1e-9), i


def test_text_complexity_and_counts_examples(spark):
    df = spark.createDataFrame([("a", "The cat the hat.", None, " a b ", ""), ("b", None, "", None, "x")],
                               "id string, title string, description string, physicalDescription string, note_contents string")
    cols = {r.id: r for r in df.select("id", TM.avg_word_length(F.col("title")).alias("avg"),
                                       TM.lexical_diversity(F.col("title")).alias("div"),
                                       TM.word_count(F.col("physicalDescription")).alias("wc"),
                                       TM.word_count(F.col("description")).alias("dwc")).collect()}
    assert cols["a"].avg == pytest.approx(3.25) and cols["a"].div == pytest.approx(0.75) and cols["a"].wc == 2
    assert cols["b"].avg is None and cols["b"].wc is None and cols["b"].dwc == 0


def test_field_overlap_example(spark):
    df = spark.createDataFrame([("a", "a b c", "B c d e", None), ("b", "x", " ", "x")],
                               "id string, title string, description string, physicalDescription string")
    got = {r.id: r for r in TM.field_overlap(df).collect()}
    assert got["a"].title_desc_similarity == pytest.approx(0.4) and got["a"].title_desc_uniqueness == pytest.approx(0.5)
    assert got["a"].title_phys_similarity is None and got["b"].title_desc_similarity is None
    assert got["b"].title_phys_similarity == pytest.approx(1.0)


def test_readability_summary_matches_plain_python(spark, small):
    scored = [r for r in analysis.readability_scores(spark, small).collect()
              if r.flesch_kincaid_grade is not None and 0 <= r.flesch_kincaid_grade <= 30]
    got = {r.score: r for r in analysis.readability_summary(spark, small).collect()}
    assert set(got) == set(R.SCORES)
    for name in R.SCORES:
        values = [r[name] for r in scored if r[name] is not None]
        want = [len(values), statistics.fmean(values), statistics.median(values), min(values), max(values)]
        assert list(got[name])[1:] == pytest.approx(want), name


def test_entity_counts_and_top_mentions(spark, small):
    mentions = analysis.extract_entities(spark, small).collect()
    by_type = Counter((m.field, m.label) for m in mentions)
    assert {(r.field, r.label): r.mentions for r in analysis.entity_type_counts(spark, small).collect()} == by_type
    want = []
    for label in {m.label for m in mentions}:
        counts = Counter(m.text for m in mentions if m.label == label)
        ordered = sorted(counts.items(), key=lambda c: (-c[1], c[0].encode()))[:5]
        want += [(label, k + 1, text, n) for k, (text, n) in enumerate(ordered)]
    got = [(r.label, r["rank"], r.text, r.mentions) for r in analysis.top_entities(spark, small).collect()]
    assert sorted(got) == sorted(want)


def test_gazetteers_of_any_size_give_the_same_mentions(spark, tiny):
    texts = E.entity_texts(read_table(spark, tiny, "works"))
    gazetteer = read_table(spark, tiny, "gazetteer")
    short = sorted(tuple(r) for r in E.extract_entities(texts, gazetteer).collect())
    unused = spark.range(60_000).select(F.concat(F.lit("unused phrase "), "id").alias("phrase"), F.lit("X").alias("label"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        longer = gazetteer.select("phrase", "label").unionByName(unused)
        assert short and sorted(tuple(r) for r in E.extract_entities(texts, longer).collect()) == short
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_phrase_with_two_labels(spark):
    texts = spark.createDataFrame([("w", "title", "Paris, and Parisian, in Paris Match")], "id string, field string, text string")
    gazetteer = spark.createDataFrame([("Paris", "PLACE"), ("Paris", "PERSON"), ("Paris Match", "WORK")], "phrase string, label string")
    found = sorted((r["start"], r["text"], r["label"]) for r in E.extract_entities(texts, gazetteer).collect())
    assert found == [(0, "Paris", "PERSON"), (0, "Paris", "PLACE"), (24, "Paris Match", "WORK")]
