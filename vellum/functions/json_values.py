"""Strict JSON: text that holds one value and nothing else.

Spark's parsers stop after the first value.  The text is therefore read as the first of two list
elements: with anything behind its value, the known second element is not found where it should be.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

END = "end of the only value"


def one_json_value(text: Column, schema: str) -> Column:
    """``text`` parsed with the struct ``schema``, NULL unless it is exactly one valid JSON value."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(values) == 2, F.get(values, 0))


def one_variant(text: Column) -> Column:
    """``text`` as a variant, NULL unless it is exactly one valid JSON value."""
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    return F.when(F.try_variant_get(values, "$[1]", "string") == END, F.try_variant_get(values, "$[0]", "variant"))
