"""Nested records to relational rows: generic unnesting, the entity model, ancestry and links.

Keys are stable: the record id plus 0-based positions in each list on the
way down.  They do not depend on partitioning, unlike generated ids.
Records are exploded before copies of a work are dropped, and copies are
dropped on the row keys, so shuffles carry narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

# Structs folded into their parent row as prefixed columns instead of own tables.
INLINED_STRUCTS = ("identifierType", "method", "status", "noteType")

# The catalogue's entity model: table name and its path below a record.
ENTITY_TABLES = [
    ("Records", ""),
    ("AlternativeTitles", "alternativeTitles[]"),
    ("Availabilities", "availabilities[]"),
    ("Contributors", "contributors[]"),
    ("ContributorAgents", "contributors[].agent"),
    ("ContributorAgentIdentifiers", "contributors[].agent.identifiers[]"),
    ("ContributorRoles", "contributors[].roles[]"),
    ("CreatedDate", "createdDate"),
    ("Designations", "designation[]"),
    ("FormerFrequencies", "formerFrequency[]"),
    ("Genres", "genres[]"),
    ("GenreConcepts", "genres[].concepts[]"),
    ("GenreConceptIdentifiers", "genres[].concepts[].identifiers[]"),
    ("Holdings", "holdings[]"),
    ("HoldingEnumerations", "holdings[].enumeration[]"),
    ("HoldingLocations", "holdings[].location"),
    ("HoldingLocationAccessConditions", "holdings[].location.accessConditions[]"),
    ("HoldingLocationLocationTypes", "holdings[].location.locationType"),
    ("Identifiers", "identifiers[]"),
    ("Images", "images[]"),
    ("Items", "items[]"),
    ("ItemIdentifiers", "items[].identifiers[]"),
    ("ItemLocations", "items[].locations[]"),
    ("ItemLocationAccessConditions", "items[].locations[].accessConditions[]"),
    ("ItemLocationLicenses", "items[].locations[].license"),
    ("ItemLocationLocationTypes", "items[].locations[].locationType"),
    ("Languages", "languages[]"),
    ("Notes", "notes[]"),
    ("NoteContents", "notes[].contents[]"),
    ("PartOf", "partOf[]"),
    ("Parts", "parts[]"),
    ("PrecededBy", "precededBy[]"),
    ("Production", "production[]"),
    ("ProductionAgents", "production[].agents[]"),
    ("ProductionDates", "production[].dates[]"),
    ("ProductionPlaces", "production[].places[]"),
    ("ProductionFunction", "production[].function"),
    ("Subjects", "subjects[]"),
    ("SubjectConcepts", "subjects[].concepts[]"),
    ("SubjectConceptIdentifiers", "subjects[].concepts[].identifiers[]"),
    ("SubjectIdentifiers", "subjects[].identifiers[]"),
    ("SucceededBy", "succeededBy[]"),
    ("Thumbnail", "thumbnail"),
    ("ThumbnailAccessConditions", "thumbnail.accessConditions[]"),
    ("ThumbnailLicense", "thumbnail.license"),
    ("ThumbnailLocationTypes", "thumbnail.locationType"),
    ("WorkType", "workType"),
]


def _scalar_columns(element: Column, dtype) -> list[Column]:
    """Scalar fields of an element, with inlined structs as prefixed columns."""
    if not isinstance(dtype, StructType):
        return [element.alias("value")]
    cols = []
    for field in dtype.fields:
        if isinstance(field.dataType, StructType):
            if field.name in INLINED_STRUCTS:
                cols += [element[field.name][sub.name].alias(f"{field.name}_{sub.name}")
                         for sub in field.dataType.fields if not isinstance(sub.dataType, (StructType, ArrayType))]
        elif not isinstance(field.dataType, ArrayType):
            cols.append(element[field.name].alias(field.name))
    return cols


def unnest_path(df: DataFrame, path: str, key: str = "id") -> DataFrame:
    """One row per element along ``path`` (``a[].b.c[]``), with keys and the element's scalar fields.

    Key columns are ``record_id`` and ``<list>_pos`` for every list on the
    way down.  NULL or empty lists and NULL elements or structs give no row.
    Records themselves (``path == ''``) give their top-level scalar columns.
    """
    if not path:
        return df.select(F.col(key).alias("record_id"),
                         *[F.col(f.name) for f in df.schema.fields
                           if f.name != key and not isinstance(f.dataType, (StructType, ArrayType))]
                         ).dropDuplicates(["record_id"])
    segments = path.split(".")
    first = segments[0].removesuffix("[]")
    cur = df.select(F.col(key).alias("record_id"), F.col(first).alias("_e"))
    dtype = df.schema[first].dataType
    keys = ["record_id"]
    for i, seg in enumerate(segments):
        name = seg.removesuffix("[]")
        if i > 0:
            cur = cur.select(*keys, F.col("_e")[name].alias("_e"))
            dtype = dtype[name].dataType
        if seg.endswith("[]"):
            pos = f"{name}_pos"
            cur = cur.select(*keys, F.posexplode("_e").alias(pos, "_e"))
            keys.append(pos)
            dtype = dtype.elementType
        cur = cur.where(F.col("_e").isNotNull())
    out = cur.select(*keys, *_scalar_columns(F.col("_e"), dtype))
    return out.dropDuplicates(keys)


def normalize_tables(works: DataFrame, key: str = "id") -> dict[str, DataFrame]:
    """The entity model: one DataFrame per table, each with its own and parent keys.

    ``PartOf`` holds the ancestors of every level, each with the path of its parent.
    """
    tables = {name: unnest_path(works, path, key) for name, path in ENTITY_TABLES}
    return tables | {"PartOf": ancestor_rows(works, fields=lambda n: [n["type"].alias("type"), *_relation_fields(n)])}


def item_locations(works: DataFrame) -> DataFrame:
    """One row per item location with its item and position keys and the common scalar fields."""
    # Item ids zipped with location lists: the scan skips every other item field.  A NULL
    # item has NULL locations, so it still gives no row.
    zipped = F.arrays_zip(F.col("items.id").alias("item_id"), F.col("items.locations").alias("locations"))
    items = works.select("id", F.posexplode(zipped).alias("item_pos", "item"))
    locs = items.select("id", "item_pos", F.col("item.item_id").alias("item_id"),
                        F.posexplode("item.locations").alias("location_pos", "loc")).where(F.col("loc").isNotNull())
    out = locs.select(
        "id", F.col("item_pos").cast("int"), F.col("location_pos").cast("int"), "item_id",
        F.col("loc.url").alias("url"), F.col("loc.shelfmark").alias("shelfmark"),
        F.col("loc.locationType.id").alias("location_type_id"), F.col("loc.license.id").alias("license_id"),
        F.get(F.col("loc.accessConditions"), 0)["status"]["id"].alias("access_status_id"))
    return out.dropDuplicates(["id", "item_pos", "location_pos"])


def contributor_rows(works: DataFrame) -> DataFrame:
    c = works.select("id", F.posexplode("contributors").alias("pos", "c")).where(F.col("c").isNotNull())
    out = c.select("id", F.col("pos").cast("int"), F.col("c.agent.id").alias("agent_id"),
                   F.col("c.agent.label").alias("agent_label"), F.col("c.agent.type").alias("agent_type"),
                   F.col("c.primary").alias("primary"),
                   F.coalesce(F.size("c.roles"), F.lit(0)).cast("int").alias("role_count"),
                   F.get(F.col("c.roles"), 0)["label"].alias("first_role"))
    # size() of a NULL list may be -1 under legacy settings; count it as no roles.
    out = out.withColumn("role_count", F.greatest(F.col("role_count"), F.lit(0)))
    return out.dropDuplicates(["id", "pos"])


def note_content_rows(works: DataFrame) -> DataFrame:
    n = works.select("id", F.posexplode("notes").alias("note_pos", "n")).where(F.col("n").isNotNull())
    c = n.select("id", "note_pos", F.col("n.noteType.id").alias("note_type_id"),
                 F.col("n.noteType.label").alias("note_type_label"),
                 F.posexplode("n.contents").alias("content_pos", "content"))
    out = c.select("id", F.col("note_pos").cast("int"), F.col("content_pos").cast("int"),
                   "note_type_id", "note_type_label", "content")
    return out.dropDuplicates(["id", "note_pos", "content_pos"])


def subject_concept_rows(works: DataFrame) -> DataFrame:
    s = works.select("id", F.posexplode("subjects").alias("subject_pos", "s")).where(F.col("s").isNotNull())
    c = s.select("id", "subject_pos", F.col("s.id").alias("subject_id"), F.col("s.label").alias("subject_label"),
                 F.posexplode("s.concepts").alias("concept_pos", "c")).where(F.col("c").isNotNull())
    out = c.select("id", F.col("subject_pos").cast("int"), F.col("concept_pos").cast("int"), "subject_id",
                   "subject_label", F.col("c.id").alias("concept_id"), F.col("c.label").alias("concept_label"),
                   F.col("c.type").alias("concept_type"),
                   F.greatest(F.coalesce(F.size("c.identifiers"), F.lit(0)), F.lit(0)).cast("int")
                   .alias("identifier_count"))
    return out.dropDuplicates(["id", "subject_pos", "concept_pos"])


def _relation_fields(node: Column) -> list[Column]:
    return [node["referenceNumber"].alias("reference_number"), node["title"].alias("title"),
            node["totalParts"].alias("total_parts"), node["totalDescendentParts"].alias("total_descendent_parts")]


def _ancestor_row(depth: int, fields):
    def row(e: Column) -> Column:
        return F.struct(F.lit(depth).alias("depth"), e["path"].alias("path"), e["parent"].alias("parent_path"),
                        e["node"]["id"].alias("partof_id"), *fields(e["node"]))
    return row


def _edge(relation: str):
    def edge(e: Column, i: Column) -> Column:
        return F.struct(F.lit(relation).alias("relation"), i.alias("pos"), e.alias("e"))
    return edge


def ancestor_rows(works: DataFrame, column: str = "partOf", fields=_relation_fields) -> DataFrame:
    """Every ancestor at any depth of the recursive ``partOf`` list, in one pass over the records.

    Each level is built from the one above with array functions, so the
    whole unrolled ancestry of a record is one array exploded once: a single
    scan whatever the depth.  ``path`` holds the positions from the top list
    down, joined by '.'; ``parent_path`` drops the last one.
    """
    dtype = works.schema[column].dataType
    levels = []
    frontier = F.filter(F.transform(F.col(column), lambda n, i: F.struct(
        i.cast("string").alias("path"), F.lit(None).cast("string").alias("parent"), n.alias("node"))),
        lambda e: e["node"].isNotNull())
    depth = 1
    while True:
        levels.append(F.transform(frontier, _ancestor_row(depth, fields)))
        element = dtype.elementType
        if column not in element.fieldNames():
            break
        dtype = element[column].dataType
        children = F.transform(frontier, lambda e: F.transform(e["node"][column], lambda n, i: F.struct(
            F.concat(e["path"], F.lit("."), i.cast("string")).alias("path"), e["path"].alias("parent"),
            n.alias("node"))))
        frontier = F.filter(F.flatten(F.filter(children, lambda c: c.isNotNull())), lambda e: e["node"].isNotNull())
        depth += 1
    every = F.concat(*levels) if len(levels) > 1 else levels[0]
    rows = works.select(F.col("id").alias("record_id"), F.explode(every).alias("a"))
    out = rows.select("record_id", "a.*").withColumn("depth", F.col("depth").cast("int"))
    return out.dropDuplicates(["record_id", "path"])


def related_edges(works: DataFrame, relations=("parts", "precededBy", "succeededBy")) -> DataFrame:
    """Typed edges ``(record_id, relation, pos, target_id, ...)`` from the link lists, one scan."""
    arrays = [F.transform(F.col(r), _edge(r)) for r in relations]
    every = F.filter(F.concat(*[F.coalesce(a, F.array()) for a in arrays]) if len(arrays) > 1 else arrays[0],
                     lambda x: x["e"].isNotNull())
    rows = works.select(F.col("id").alias("record_id"), F.explode(every).alias("x"))
    out = rows.select("record_id", "x.relation", F.col("x.pos").cast("int").alias("pos"),
                      F.col("x.e.id").alias("target_id"), *_relation_fields(F.col("x.e")))
    return out.dropDuplicates(["record_id", "relation", "pos"])


def collection_descendant_counts(ancestors: DataFrame) -> DataFrame:
    """``(collection_id, descendants, direct_children, max_depth)`` per ancestor id.

    First one row per (collection, work), then one per collection; both
    aggregations combine map-side, so a collection above a large share of
    all works never concentrates raw rows in one task.
    """
    per_work = (ancestors.where(F.col("partof_id").isNotNull())
                .groupBy("partof_id", "record_id")
                .agg(F.min("depth").alias("min_depth"), F.max("depth").alias("max_depth")))
    return per_work.groupBy(F.col("partof_id").alias("collection_id")).agg(
        F.count(F.lit(1)).alias("descendants"),
        F.count_if(F.col("min_depth") == 1).alias("direct_children"),
        F.max("max_depth").cast("int").alias("max_depth"))


def path_prefixes(works: DataFrame, column: str = "referenceNumber", sep: str = "/") -> DataFrame:
    """``(id, level, prefix)``: every hierarchical prefix of a reference number, empty segments kept."""
    parts = F.split(F.col(column), F.lit(sep), -1)
    levels = F.transform(F.sequence(F.lit(1), F.size(parts)),
                         lambda n: F.struct(n.alias("level"), F.array_join(F.slice(parts, 1, n), sep).alias("prefix")))
    rows = (works.where(F.col(column).isNotNull() & (F.col(column) != ""))
            .select("id", F.inline(levels)))
    return rows.select("id", F.col("level").cast("int"), "prefix").dropDuplicates(["id", "level"])


def works_per_prefix(prefixes: DataFrame) -> DataFrame:
    """``(level, prefix, works)``: distinct works under each prefix.

    Prefix rows are already unique per (work, level), so a plain count with
    map-side partial sums is exact, even for a top-level prefix over most works.
    """
    return prefixes.groupBy("level", "prefix").agg(F.count(F.lit(1)).alias("works"))


def ancestor_title_paths(ancestors: DataFrame, works: DataFrame) -> DataFrame:
    """``(id, path, titles, collection_ids)``: each way from a record up to a top collection, that one first.

    ``ancestors`` are the rows of :func:`ancestor_rows`.  A top collection is one that is no
    row's parent; the ancestors on its way are those whose path begins its own.  A record without
    ancestors has one row with an empty path.  Copies of a record count once.
    """
    own = ancestors.groupBy("record_id").agg(F.collect_list(F.struct("path", "parent_path", "depth", "title", "partof_id")).alias("all"))
    tops = F.filter("all", lambda e: ~F.exists("all", lambda c: c["parent_path"].eqNullSafe(e["path"])))
    ways = own.select("record_id", "all", F.explode(tops).alias("top"))
    way = F.reverse(F.array_sort(F.transform(F.filter("all", lambda e: F.startswith(F.concat(F.col("top.path"), F.lit(".")), F.concat(e["path"], F.lit(".")))),
                                             lambda e: F.struct(e["depth"].alias("depth"), e["title"].alias("title"), e["partof_id"].alias("id")))))
    found = ways.select("record_id", F.col("top.path").alias("path"), way.alias("way"))
    none = F.array().cast("array<string>")
    return (works.select("id").distinct().join(found, F.col("id") == F.col("record_id"), "left")
            .select("id", F.coalesce("path", F.lit("")).alias("path"), F.coalesce("way.title", none).alias("titles"),
                    F.coalesce("way.id", none).alias("collection_ids")))
