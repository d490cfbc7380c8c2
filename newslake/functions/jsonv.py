"""Typed reads from parsed JSON (VARIANT) values.

A leaf is taken only when it has the expected JSON type, so a number where a
string belongs, or a string where a list belongs, never leaks through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def at(v: Column, path: str) -> Column:
    """The sub-value at a JSON path (``$.a.b``), null when absent."""
    return F.variant_get(v, path, "variant")


def kind(x: Column) -> Column:
    """JSON type name of a value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(x)


def is_object(x: Column) -> Column:
    return F.coalesce(kind(x).startswith("OBJECT"), F.lit(False))


def string_at(v: Column, path: str) -> Column:
    x = at(v, path)
    return F.when(kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def int_at(v: Column, path: str) -> Column:
    x = at(v, path)
    return F.when(kind(x).isin(*INT_KINDS), F.try_variant_get(x, "$", "int"))


def double_at(v: Column, path: str) -> Column:
    x = at(v, path)
    k = kind(x)
    numeric = k.isin(*INT_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(x, "$", "double"))


def bool_at(v: Column, path: str) -> Column:
    x = at(v, path)
    return F.when(kind(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def string_list_at(v: Column, path: str) -> Column:
    """A JSON list as array<string> (non-string elements as their JSON text); [] when not a list."""
    x = at(v, path)
    items = F.try_variant_get(x, "$", "array<variant>")
    as_text = F.transform(items, lambda e: F.when(kind(e) == "STRING", F.try_variant_get(e, "$", "string")).otherwise(F.to_json(e)))
    return F.when(F.coalesce(kind(x).startswith("ARRAY"), F.lit(False)), as_text).otherwise(F.array().cast("array<string>"))


def int_map_at(v: Column, path: str) -> Column:
    """A JSON object as map<string,int> keeping integer values only; {} when not an object."""
    x = at(v, path)
    entries = F.try_variant_get(x, "$", "map<string,variant>")
    ints = F.map_filter(entries, lambda k, e: kind(e).isin(*INT_KINDS) & F.try_variant_get(e, "$", "int").isNotNull())
    typed = F.transform_values(ints, lambda k, e: F.try_variant_get(e, "$", "int"))
    return F.when(is_object(x), typed).otherwise(F.create_map().cast("map<string,int>"))
