"""Message checks compiled from an Avro record schema.

A schema's text is all that a check needs: each field's types become conditions
on the parsed JSON value, so another schema needs no new code.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields(schema: str) -> dict[str, list[str]]:
    """The types that each field of an Avro record accepts, in order.

    Types are primitive, plain or with attributes (``{"type": "int", ...}``), or
    lists of these; other types raise.
    """
    record = json.loads(schema)
    if not isinstance(record, dict) or record.get("type") != "record":
        raise ValueError("not an Avro record schema")

    def names(kind) -> list[str]:
        if isinstance(kind, list):
            return [name for part in kind for name in names(part)]
        if isinstance(kind, dict):
            return names(kind["type"])
        if kind != "null" and kind not in _ACCEPTS:
            raise ValueError(f"cannot check the type {kind!r}")
        return [kind]

    return {field["name"]: names(field["type"]) for field in record["fields"]}


def _whole(bits: int):
    # wider literals than 64 bits are decimals
    return lambda value, kind: (kind == "BIGINT") & F.try_variant_get(value, "$", "bigint").between(-(1 << bits - 1), (1 << bits - 1) - 1)


def _number(value: Column, kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


_ACCEPTS = {
    "string": lambda value, kind: kind == "STRING",
    "boolean": lambda value, kind: kind == "BOOLEAN",
    "int": _whole(32),
    "long": _whole(64),
    "float": _number,
    "double": _number,
}


def violation(schema: str, is_object: Column, value, kind) -> Column:
    """The first way in which a message breaks ``schema``, or null:
    ``not_object``, then by field ``missing:<field>`` (absent or null, where its
    type does not allow null) or ``type:<field>``.

    ``value`` and ``kind`` give the columns that hold a field's JSON value and the
    name of its type.
    """
    found = F.when(~is_object, F.lit("not_object"))
    for name, types in fields(schema).items():
        missing = value(name).isNull() | (kind(name) == "VOID")
        fits = [F.coalesce(_ACCEPTS[t](value(name), kind(name)), F.lit(False)) for t in types if t != "null"]
        if "null" not in types:
            found = found.when(missing, F.lit(f"missing:{name}"))
        wrong = F.lit(True)
        for one in fits:
            wrong = wrong & ~one
        found = found.when(~missing & wrong, F.lit(f"type:{name}"))
    return found
