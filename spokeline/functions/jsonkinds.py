"""JSON parsing by kind, on Spark's variant type.

A landed line is parsed once with ``try_parse_json``; fields are then read
by JSON kind, so a quoted id or a text time gives null for that field only,
instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def enclose(c: Column | str) -> Column:
    """Text -> variant array of the text's JSON value and a hash of the text; see :func:`enclosed_value`.

    Spark's parser ignores what follows a value. The hash at the array's end
    is only found there when the text is one complete value.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), F.xxhash64(c).cast("string"), F.lit("]")))


def enclosed_value(enclosed: Column | str, c: Column | str) -> Column:
    """The JSON value of the text ``c`` from its :func:`enclose` array; null when the text is not one complete JSON value."""
    return F.when(F.try_variant_get(enclosed, "$[1]", "bigint") == F.xxhash64(c), F.variant_get(enclosed, "$[0]", "variant"))


def parse(c: Column | str) -> Column:
    """Text -> variant; null when the text is not one complete JSON value."""
    return enclosed_value(enclose(c), c)


def read_complete(c: Column | str, schema: str) -> Column:
    """``from_json`` for texts that are one complete JSON value; null for all others.

    ``from_json`` alone also takes single quotes, ``NaN`` and text after the value.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(parse(c).isNotNull(), F.from_json(c, schema))


def kind(v: Column) -> Column:
    """JSON kind of a variant value: null, string, number, boolean, object, array.

    Gives SQL null when the value is absent (a missing field).
    """
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(v), "null")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .otherwise("number"))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (a complete record)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_integer(v: Column) -> Column:
    """True when the variant is a JSON integer that fits in a bigint."""
    return F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_whole_number(v: Column) -> Column:
    """True when the variant is a JSON integer of any size."""
    return is_integer(v) | F.schema_of_variant(v).rlike(r"^DECIMAL\(\d+,0\)$")


def array_size(v: Column, name: str) -> Column:
    """Items of a top-level array field; null when the value has no such array."""
    return F.size(F.try_variant_get(v, f"$.{name}", "array<variant>"))


def field(v: Column, name: str) -> Column:
    """The variant value of a top-level field (SQL null when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def fields(v: Column | str, names: list[str]) -> Column:
    """A struct of the named top-level fields as variants, read in one pass; null when the value is no JSON object."""
    return F.try_variant_get(v, "$", f"struct<{','.join(f'{name}:variant' for name in names)}>")


def string_value(v: Column) -> Column:
    """The variant as text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def bigint_value(v: Column) -> Column:
    """The variant as bigint when it is a JSON integer, else null."""
    return F.when(is_integer(v), F.variant_get(v, "$", "bigint"))


def object_text(v: Column) -> Column:
    """The variant as JSON text when it is an object, else null."""
    return F.when(is_object(v), F.to_json(v))


def string_field(v: Column, name: str) -> Column:
    """A top-level field as text when it is a JSON string, else null."""
    return string_value(field(v, name))


def bigint_field(v: Column, name: str) -> Column:
    """A top-level field as bigint when it is a JSON integer, else null."""
    return bigint_value(field(v, name))
