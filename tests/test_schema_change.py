"""Checks compiled from schema texts, against plain Python."""

import json

import pytest
from pyspark.sql import functions as F

from turnstile.operators import avro_contract
from turnstile.plans import messages
from turnstile.sources import tables

FITS = {"string": lambda v: isinstance(v, str), "int": lambda v: type(v) is int and -2**31 <= v < 2**31,
        "long": lambda v: type(v) is int and -2**63 <= v < 2**63}


def slow(payload, schema):
    try:
        body = json.loads(payload, parse_float=lambda text: [text])
    except ValueError:
        return "not_object"
    if not isinstance(body, dict):
        return "not_object"
    for field in json.loads(schema)["fields"]:
        types = field["type"] if isinstance(field["type"], list) else [field["type"]]
        value = body.get(field["name"])
        if value is None and "null" not in types:
            return f"missing:{field['name']}"
        if value is not None and not any(FITS[t](value) for t in types if t != "null"):
            return f"type:{field['name']}"
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_messages(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    raw = tables.read_table(spark, tables_dir, tables.MESSAGES).select("message_id", "payload").collect()
    both = {r["message_id"]: tuple(slow(r["payload"], s) for s in (messages.msg.PASSAGE_SCHEMA, messages.NEXT_SCHEMA)) for r in raw}
    found = messages.preview_schema_change(spark, tables_dir)
    rows = found.collect()
    assert {r["message_id"]: (r["present_violation"], r["proposed_violation"]) for r in rows} == {
        m: v for m, v in both.items() if v[0] != v[1]}
    assert len(rows) == len({r["message_id"] for r in rows}) > 0
    assert messages.preview_schema_change(spark, tables_dir, messages.NEXT_SCHEMA, messages.NEXT_SCHEMA).count() == 0


def test_types(spark):
    schema = json.dumps({"type": "record", "name": "R", "fields": [
        {"name": "a", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}, "boolean"]}, {"name": "b", "type": "double"}]})
    bodies = {'{"b": 1}': None, '{"a": true, "b": 1.5}': None, '{"a": 9223372036854775808, "b": 1}': "type:a", '{"a": "1", "b": 1}': "type:a",
              '{"a": 1}': "missing:b", '{"a": 1, "b": "1"}': "type:b", "[1]": "not_object"}
    raw = spark.createDataFrame([(b,) for b in bodies], "payload string")
    found = messages.msg.violations(raw, ["payload"], breach=schema)
    assert {r["payload"]: r["breach"] for r in found.collect()} == bodies
    for bad in ('["string"]', '{"type": "record", "name": "R", "fields": [{"name": "a", "type": "bytes"}]}'):
        with pytest.raises(ValueError):
            avro_contract.fields(bad)
