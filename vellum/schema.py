"""The catalogue's record shapes as explicit Spark schemas.

Parsing with these schemas avoids an inference pass over the input and keeps
every load of every snapshot on exactly the same column types.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructType, _parse_datatype_string

# Building blocks of the works record, as Spark DDL.
REF = "struct<id:string,label:string,type:string>"
LABEL = "struct<label:string,type:string>"
IDENTIFIER = f"struct<identifierType:{REF},type:string,value:string>"
CONCEPT = f"struct<id:string,identifiers:array<{IDENTIFIER}>,label:string,type:string>"
LICENSE = "struct<id:string,label:string,type:string,url:string>"
RELATION_FIELDS = ("referenceNumber:string,title:string,totalDescendentParts:bigint,"
                   "totalParts:bigint,type:string")
RELATION = f"struct<id:string,{RELATION_FIELDS}>"

# Ancestors nest this many levels; the deepest level carries no partOf field.
PART_OF_DEPTH = 8


def part_of_ddl(depth: int = PART_OF_DEPTH) -> str:
    """DDL of the recursive ``partOf`` list unrolled ``depth`` levels deep."""
    inner = RELATION
    for _ in range(depth - 1):
        inner = f"struct<id:string,partOf:array<{inner}>,{RELATION_FIELDS}>"
    return f"array<{inner}>"


ITEM_ACCESS = f"struct<method:{REF},note:string,status:{REF},terms:string,type:string>"
ITEM_LOCATION = (f"struct<accessConditions:array<{ITEM_ACCESS}>,credit:string,label:string,"
                 f"license:{LICENSE},linkText:string,locationType:{REF},shelfmark:string,"
                 "type:string,url:string>")
HOLDING_ACCESS = f"struct<method:{REF},status:{REF},type:string>"
HOLDING_LOCATION = (f"struct<accessConditions:array<{HOLDING_ACCESS}>,label:string,linkText:string,"
                    f"locationType:{REF},shelfmark:string,type:string,url:string>")

# Column order: id first, then the others alphabetically, as the stored table has them.
WORKS_COLUMNS = [
    ("id", "string"),
    ("alternativeTitles", "array<string>"),
    ("availabilities", f"array<{REF}>"),
    ("contributors", f"array<struct<agent:{CONCEPT},primary:boolean,roles:array<{LABEL}>,type:string>>"),
    ("createdDate", LABEL),
    ("currentFrequency", "string"),
    ("description", "string"),
    ("designation", "array<string>"),
    ("duration", "bigint"),
    ("edition", "string"),
    ("formerFrequency", "array<string>"),
    ("genres", f"array<struct<concepts:array<{CONCEPT}>,label:string,type:string>>"),
    ("holdings", f"array<struct<enumeration:array<string>,location:{HOLDING_LOCATION},note:string,type:string>>"),
    ("identifiers", f"array<{IDENTIFIER}>"),
    ("images", "array<struct<id:string,type:string>>"),
    ("items", f"array<struct<id:string,identifiers:array<{IDENTIFIER}>,locations:array<{ITEM_LOCATION}>,"
              "note:string,title:string,type:string>>"),
    ("languages", f"array<{REF}>"),
    ("lettering", "string"),
    ("notes", f"array<struct<contents:array<string>,noteType:{REF},type:string>>"),
    ("partOf", part_of_ddl()),
    ("parts", f"array<{RELATION}>"),
    ("physicalDescription", "string"),
    ("precededBy", f"array<{RELATION}>"),
    ("production", f"array<struct<agents:array<{LABEL}>,dates:array<{LABEL}>,function:{LABEL},"
                   f"label:string,places:array<{LABEL}>,type:string>>"),
    ("referenceNumber", "string"),
    ("subjects", f"array<struct<concepts:array<{CONCEPT}>,id:string,identifiers:array<{IDENTIFIER}>,"
                 "label:string,type:string>>"),
    ("succeededBy", f"array<{RELATION}>"),
    ("thumbnail", f"struct<accessConditions:array<string>,license:{LICENSE},locationType:{REF},"
                  "type:string,url:string>"),
    ("title", "string"),
    ("type", "string"),
    ("workType", REF),
]


def works_ddl() -> str:
    return ",".join(f"{name}:{ddl}" for name, ddl in WORKS_COLUMNS)


def works_schema() -> StructType:
    """The full nested works schema, every field nullable (needs an active session to parse)."""
    return _parse_datatype_string(f"struct<{works_ddl()}>")


MANIFEST_SCHEMA = "struct<sequences:array<struct<canvases:array<string>>>>"


def walk(dtype: DataType, path: str = ""):
    """Yield ``(path, dtype)`` for every field below ``dtype``.

    Paths join field names with '.' and mark each array with '[]', as in
    ``items[].locations[].url``.  Arrays are yielded under their own name
    before their elements are walked.
    """
    if isinstance(dtype, StructType):
        for field in dtype.fields:
            sub = f"{path}.{field.name}" if path else field.name
            yield sub, field.dataType
            yield from walk(field.dataType, sub)
    elif isinstance(dtype, ArrayType):
        yield from walk(dtype.elementType, path + "[]")
