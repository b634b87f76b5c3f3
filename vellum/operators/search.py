"""Search documents, facet counts, facet filters, keyword matching and identifier lookup.

The catalogue's search index names eight facets, a set of filterable ids
and thirteen searchable text fields; these operators compute the same
values as tables.  Production years are the first run of four ASCII digits
in a production date label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from vellum.operators.common import non_blank, spread


def _clean_set(values: Column) -> Column:
    """Distinct non-NULL values sorted in byte order."""
    return F.array_sort(F.array_distinct(F.filter(values, lambda v: v.isNotNull())))


def _flat(nested: Column) -> Column:
    """Flatten an array of arrays, ignoring NULL inner arrays (a NULL outer array gives [])."""
    return F.flatten(F.filter(F.coalesce(nested, F.array()), lambda a: a.isNotNull()))


def _list(col: Column) -> Column:
    return F.coalesce(col, F.array())


def production_years(works_col: str = "production") -> Column:
    dates = _flat(F.transform(F.col(works_col), lambda p: F.transform(p["dates"], lambda d: d["label"])))
    years = F.transform(dates, lambda label: F.regexp_extract(label, "[0-9]{4}", 0))
    return F.transform(F.filter(years, lambda y: y.isNotNull() & (y != "")), lambda y: y.cast("int"))


def text_values() -> Column:
    """Every non-NULL, non-blank value of the thirteen searchable fields, in field and list order."""
    def scalar(c):
        return F.array(F.col(c))

    parts = [
        scalar("title"), _list(F.col("alternativeTitles")), scalar("description"), scalar("physicalDescription"),
        scalar("edition"), scalar("lettering"),
        _flat(F.transform(F.col("notes"), lambda n: n["contents"])),
        _list(F.col("partOf.title")), _list(F.col("production.label")), _list(F.col("languages.label")),
        _list(F.col("contributors.agent.label")),
        _flat(F.transform(F.col("genres"), lambda g: g["concepts"]["label"])),
        _flat(F.transform(F.col("subjects"), lambda s: s["concepts"]["label"])),
    ]
    every = F.concat(*[p.cast("array<string>") for p in parts])
    return F.filter(every, lambda v: v.isNotNull() & F.coalesce(non_blank(v), F.lit(False)))


def search_documents(works: DataFrame) -> DataFrame:
    """One search document per work: filterable ids, facet values and searchable text."""
    identifiers = F.concat(_list(F.col("identifiers.value")), _nested(F.col("items.identifiers"), "value"),
                           _list(F.col("images.id")))
    licenses = _nested(F.col("items.locations"), "license", "id")
    docs = spread(works).select(
        "id", F.col("workType.id").alias("work_type_id"),
        _clean_set(_list(F.col("availabilities.id"))).alias("availability_ids"),
        _clean_set(_list(F.col("languages.id"))).alias("language_ids"),
        _clean_set(_list(F.col("genres.label"))).alias("genre_labels"),
        _clean_set(_list(F.col("subjects.label"))).alias("subject_labels"),
        _clean_set(_list(F.col("contributors.agent.label"))).alias("agent_labels"),
        _clean_set(licenses).alias("license_ids"),
        _clean_set(identifiers).alias("identifiers"),
        _clean_set(production_years()).alias("production_years"),
        text_values().alias("text"),
    )
    return docs.dropDuplicates(["id"])


def _nested(lists: Column, *fields: str) -> Column:
    """A field of every element of a list of lists given by a dot path (``items.locations``).

    The inner lists are flattened first, so the scan reads only the fields named here.
    """
    flat = _flat(lists)
    for f in fields:
        flat = flat[f]
    return F.coalesce(flat, F.array())


def _pairs(ids: Column, labels: Column) -> Column:
    return F.arrays_zip(ids.alias("id"), labels.alias("label"))


def facet_values() -> Column:
    """``array<struct<facet, id, label>>`` of every facet value of a record."""
    years = F.transform(production_years(), lambda y: y.cast("string"))
    lic_ids = _nested(F.col("items.locations"), "license", "id")
    lic_labels = _nested(F.col("items.locations"), "license", "label")
    facets = {
        "availabilities": _pairs(_list(F.col("availabilities.id")), _list(F.col("availabilities.label"))),
        "contributors": _pairs(_list(F.col("contributors.agent.id")), _list(F.col("contributors.agent.label"))),
        "genres": _pairs(_list(F.col("genres.label")), _list(F.col("genres.label"))),
        "licenses": _pairs(lic_ids, lic_labels),
        "languages": _pairs(_list(F.col("languages.id")), _list(F.col("languages.label"))),
        "production_years": _pairs(years, years),
        "subjects": _pairs(_list(F.col("subjects.id")), _list(F.col("subjects.label"))),
        "work_types": F.array(F.struct(F.col("workType.id").alias("id"), F.col("workType.label").alias("label"))),
    }
    tagged = [F.transform(v, _tag_facet(name)) for name, v in facets.items()]
    return F.concat(*tagged)


def _tag_facet(name: str):
    return lambda e: F.struct(F.lit(name).alias("facet"), e["id"].alias("id"), e["label"].alias("label"))


def _tag_kind(kind: str):
    return lambda x: F.struct(F.lit(kind).alias("matched_on"), x.alias("v"))


def work_facets(works: DataFrame) -> DataFrame:
    """``(id, facet, value_id, label)``: the distinct facet values of each work."""
    values = works.select("id", F.explode(facet_values()).alias("f")).where(F.col("f.id").isNotNull())
    return values.select("id", "f.facet", F.col("f.id").alias("value_id"), "f.label").distinct()


def facet_counts(works: DataFrame) -> DataFrame:
    """``(facet, id, label, works)``: works holding each facet value, each work counted once per value."""
    return (work_facets(works).groupBy("facet", F.col("value_id").alias("id"), "label")
            .agg(F.count(F.lit(1)).alias("works")))


def facet_changes(works: DataFrame, changes: DataFrame) -> DataFrame:
    """``(facet, id, label, works_before, works_after)``: facet counts before and after ``changes`` replace or add records.

    ``works`` is read once: its changed records count only before, the others on both sides.
    """
    changed = changes.select("id", F.lit(0).alias("stays"))
    old = work_facets(works).join(changed, "id", "left").withColumns({"before": F.lit(1), "after": F.coalesce("stays", F.lit(1))})
    new = work_facets(changes).withColumns({"before": F.lit(0), "after": F.lit(1)})
    columns = ["facet", F.col("value_id").alias("id"), "label", "before", "after"]
    return (old.select(*columns).unionByName(new.select(*columns)).groupBy("facet", "id", "label")
            .agg(F.sum("before").alias("works_before"), F.sum("after").alias("works_after")))


def facet_counts_filtered(works: DataFrame, languages: list[str]) -> DataFrame:
    """Facet counts within the works that have one of ``languages``, as after a click on a search page."""
    return facet_counts(works.where(any_in(F.col("languages.id"), languages)))


def any_in(values: Column, allowed: list) -> Column:
    return F.coalesce(F.exists(values, lambda v: v.isin(allowed)), F.lit(False))


def filter_by_facets(works: DataFrame, availabilities=None, languages=None, work_types=None,
                     years: tuple[int, int] | None = None) -> DataFrame:
    """Works matching every given filter; within one filter any listed value matches."""
    conds = []
    if availabilities:
        conds.append(any_in(F.col("availabilities.id"), list(availabilities)))
    if languages:
        conds.append(any_in(F.col("languages.id"), list(languages)))
    if work_types:
        conds.append(F.coalesce(F.col("workType.id").isin(list(work_types)), F.lit(False)))
    if years:
        lo, hi = years
        conds.append(F.coalesce(F.exists(production_years(), lambda y: y.between(lo, hi)), F.lit(False)))
    cond = reduce(lambda a, b: a & b, conds, F.lit(True))
    return works.where(cond).select("id", "title").dropDuplicates(["id"])


def keyword_tokens() -> Column:
    return F.filter(F.flatten(F.transform(text_values(), lambda v: F.split(F.lower(v), "[^a-zA-Z0-9]+"))),
                    lambda t: t != "")


def match_keywords(works: DataFrame, terms: list[str]) -> DataFrame:
    """``(id, hits)`` of works whose tokens include every term; hits counts tokens equal to any term."""
    terms = [t.lower() for t in terms]
    rows = spread(works).select("id", keyword_tokens().alias("_t"))
    rows = rows.select("id", F.size(F.filter("_t", lambda t: t.isin(terms))).cast("bigint").alias("hits"),
                       reduce(lambda a, b: a & b, [F.array_contains("_t", t) for t in terms]).alias("_all"))
    return rows.where("_all").select("id", "hits").dropDuplicates(["id"])


def normalized(value: Column) -> Column:
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def lookup_identifiers(values: DataFrame, works: DataFrame) -> DataFrame:
    """``(lookup_value, work_id, matched_on)``: case- and space-insensitive identifier matches."""
    lookups = (values.select(F.col(values.columns[0]).alias("lookup_value")).where(F.col("lookup_value").isNotNull())
               .distinct().withColumn("k", normalized(F.col("lookup_value"))))
    kinds = {"work": F.col("identifiers.value"),
             "item": _nested(F.col("items.identifiers"), "value"),
             "image": F.col("images.id")}
    keys = F.concat(*[F.transform(_list(v), _tag_kind(kind)) for kind, v in kinds.items()])
    side = (works.select(F.col("id").alias("work_id"), F.explode(keys).alias("e"))
            .where(F.col("e.v").isNotNull())
            .select("work_id", "e.matched_on", normalized(F.col("e.v")).alias("k")).distinct())
    return lookups.join(side, "k").select("lookup_value", "work_id", "matched_on").distinct()
