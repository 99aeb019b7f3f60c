"""Type tests on loosely typed JSON held as VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _lit_path(path: str) -> str:
    return path.replace("'", "\\'")


def vget(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$["dotted.key"].field`` form); NULL when absent."""
    return F.try_variant_get(v, _lit_path(path), "variant")


def whole_json(text: Column) -> Column:
    """``text`` as a VARIANT; NULL unless it is one JSON value with nothing behind it.

    The parser ignores what follows a value, so the text is read as the first of two list items.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.when(vget(listed, "$[1]").isNotNull() & vget(listed, "$[2]").isNull(), vget(listed, "$[0]"))


def json_kind(v: Column) -> Column:
    """'absent', 'null', 'number', 'string', 'boolean', 'object' or 'array'."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def as_double(v: Column, kind: Column | None = None) -> Column:
    """The number held by ``v`` as a double; NULL for any other kind (``kind`` may be given precomputed)."""
    kind = json_kind(v) if kind is None else kind
    return F.when(kind == "number", F.try_variant_get(v, "$", "double"))


def as_text(v: Column) -> Column:
    """Text of a scalar: strings as they are, numbers and booleans as JSON writes them."""
    kind = json_kind(v)
    return F.when(kind.isin("string", "number", "boolean"), F.try_variant_get(v, "$", "string"))


def is_empty(v: Column, kind: Column | None = None) -> Column:
    """Python-style falsiness: absent, null, {}, [], '', 0 or false (``kind`` may be given precomputed)."""
    kind = json_kind(v) if kind is None else kind
    text = F.to_json(v)
    return (
        kind.isin("absent", "null")
        | ((kind == "object") & (text == "{}"))
        | ((kind == "array") & (text == "[]"))
        | ((kind == "string") & (F.try_variant_get(v, "$", "string") == ""))
        | ((kind == "number") & (F.try_variant_get(v, "$", "double") == 0))
        | ((kind == "boolean") & (F.try_variant_get(v, "$", "boolean") == F.lit(False)))
    )
