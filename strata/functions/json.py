"""JSON text helpers built from Spark's own JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(text: Column) -> Column:
    """The JSON string literal of a text, quotes and escapes included."""
    wrapped = F.to_json(F.array(text))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def sole_objects(text: Column, fields: str) -> Column:
    """``text`` read as a list of JSON objects with ``fields``.

    A text that is one JSON object gives a list of one.  Text after the object gives NULL or a
    longer list, where a plain parse would accept it.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>")


def member_json_text(document: Column, name: str, raw: Column) -> Column:
    """JSON text of the member ``name`` of ``document``, which was read as the STRING ``raw``.

    Spark reads everything but strings as its JSON text; strings get their quotes back.  Only
    documents in which the member may be a string are parsed for its type.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(document), f"$.{name}", "variant"))
    possible = document.rlike(rf'"{name}"\s*:\s*"|\\u00')
    return F.when(possible & (kind == "STRING"), json_string(raw)).otherwise(raw)


def object_elements(document: Column, path: str, items: Column) -> Column:
    """``items``, the array at ``path`` read as strings, with NULL for JSON strings that look like objects."""
    elements = F.try_variant_get(F.try_parse_json(document), path, "array<variant>")
    kinds = F.transform(elements, lambda e: F.schema_of_variant(e))
    typed = F.zip_with(items, kinds, lambda item, kind: F.when(kind.startswith("OBJECT"), item))
    possible = document.contains('"{') | document.contains("\\u00")
    return F.when(possible, F.coalesce(typed, items)).otherwise(items)
