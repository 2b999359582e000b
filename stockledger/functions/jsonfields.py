"""Typed access to JSON message payloads.

Payloads are parsed once into Spark's VARIANT type, which records each value's
JSON kind (string, integer, decimal, double, null, object). That lets a decoder
tell a quantity sent as a JSON string apart from a number, a JSON null apart
from a missing field, and an unparseable payload apart from an empty one, all
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_payload(value: Column) -> Column:
    """VARIANT of a UTF-8 JSON payload given as bytes; null if it is anything but one JSON value.

    The parser ignores what follows a value. So the payload is parsed as the first element of an
    array whose second one is the payload's own hash: text behind the value leaves other elements.
    """
    text, mark = value.cast("string"), F.xxhash64(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(parsed, "$[1]", "bigint") == mark) & F.variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(F.is_valid_utf8(text) & whole, F.variant_get(parsed, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def field(variant: Column, name: str) -> Column:
    """The field as VARIANT; SQL null when the field is missing."""
    return F.variant_get(variant, f"$.{name}", "variant")


def kind(variant: Column, name: str) -> Column:
    """JSON kind of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID for JSON null; null if missing."""
    return F.schema_of_variant(field(variant, name))


def is_integer(variant: Column, name: str) -> Column:
    return kind(variant, name).isin(*INTEGER_KINDS)


def get(variant: Column, name: str, spark_type: str) -> Column:
    """The field converted to ``spark_type``; null when missing, JSON null or not convertible."""
    return F.try_variant_get(variant, f"$.{name}", spark_type)


def money(variant: Column, name: str) -> Column:
    """A JSON number as decimal(10,2), rounded half up; null when it does not fit."""
    exact = get(variant, name, "decimal(38,10)")
    return F.round(exact, 2).try_cast("decimal(10,2)")
