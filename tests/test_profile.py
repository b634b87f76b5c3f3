"""Schema profiles checked against a plain-Python walk of the same records."""

from collections import Counter, defaultdict

from pyspark.sql.types import ArrayType, StructType

from vellum.plans import analysis
from vellum.sources.tables import read_table


def _walk(value, dtype, path, leaves, arrays):
    """Record every occurrence below ``value`` following the profile's occurrence rule."""
    for f in dtype.fields:
        sub = f"{path}.{f.name}" if path else f.name
        v = value[f.name] if value is not None else None
        t = f.dataType
        if isinstance(t, StructType):
            _walk(v, t, sub, leaves, arrays)
        elif isinstance(t, ArrayType):
            arrays[sub].append(None if v is None else len(v))
            for e in v or []:
                if e is None:
                    continue
                if isinstance(t.elementType, StructType):
                    _walk(e, t.elementType, sub + "[]", leaves, arrays)
                else:
                    leaves[sub + "[]"].append(e)
        else:
            leaves[sub].append(v)


def _profile(spark, root):
    df = read_table(spark, root, "works").dropDuplicates(["id"])
    leaves, arrays = defaultdict(list), defaultdict(list)
    for row in df.collect():
        _walk(row, df.schema, "", leaves, arrays)
    return leaves, arrays


def _text(v):
    return None if v is None else ("true" if v is True else "false" if v is False else str(v))


def test_profiles_match_plain_python(spark, small):
    leaves, arrays = _profile(spark, small)
    dd = {r.path: r for r in analysis.data_dictionary(spark, small).collect()}
    for path, values in leaves.items():
        texts = [_text(v) for v in values]
        present = [t for t in texts if t is not None]
        row = dd[path]
        assert (row.present, row.nulls, row.distinct_values) == (len(present), len(texts) - len(present),
                                                                 len(set(present))), path
        assert row.samples == sorted(set(present), key=lambda s: s.encode())[:3], path
    ap = {r.path: r for r in analysis.array_profile(spark, small).collect()}
    for path, sizes in arrays.items():
        known = [s for s in sizes if s is not None]
        row = ap[path]
        assert (row.nulls, row.empties, row.elements) == (sizes.count(None), known.count(0), sum(known)), path
        assert (row.min_size, row.max_size) == ((min(known), max(known)) if known else (None, None)), path
    enums = Counter((r.path, r.value) for r in analysis.discover_enums(spark, small).collect())
    dtypes = {r.path: r.data_type for r in dd.values()}
    want = Counter()
    for path, values in leaves.items():
        present = Counter(v for v in values if v is not None)
        if dtypes[path] == "string" and 1 <= len(present) <= 20:
            want.update({(path, v): 1 for v in present})
    assert enums == want
