"""Parsing, contract checks and validation of raw swipe messages.

A message body should be one JSON object with ``id`` and ``timestamp``
strings and four integer keys.  Bodies are parsed once into a VARIANT
(``try_parse_json``), so malformed text, arrays, ``null`` and empty bodies
never fail a job: they are typed by ``schema_of_variant`` and routed to dead
letters.  Everything here is a native expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.packing import packed, unpacked
from turnstile.functions.timekeys import parse_event_time
from turnstile.operators import avro_contract

INT_FIELDS = ("dm_gate_key", "dm_passcard_key", "dm_status_id", "dm_direction_id")
CONTRACT_FIELDS = ("id",) + INT_FIELDS + ("timestamp",)
#: The contract of the message topic.
PASSAGE_SCHEMA = """
{"type": "record", "name": "Passage", "fields": [
  {"name": "id", "type": "string"},
  {"name": "dm_gate_key", "type": "int"},
  {"name": "dm_passcard_key", "type": "int"},
  {"name": "dm_status_id", "type": "int"},
  {"name": "dm_direction_id", "type": "int"},
  {"name": "timestamp", "type": "string"}]}
"""
INT32_MIN, INT32_MAX = -2147483648, 2147483647

PASSAGE_COLUMNS = ("id", "dm_gate_key", "dm_passcard_key", "dm_status_id", "dm_direction_id", "timestamp")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$[0].{name}", "variant")


def _kind(value: Column) -> Column:
    """Variant type name of a value: BIGINT, STRING, VOID (JSON null), ..."""
    return F.schema_of_variant(value)


def _with_fields(raw: DataFrame, keep: list[str], fields=CONTRACT_FIELDS) -> DataFrame:
    """Parses each body once and stages each of ``fields`` as a column.

    The parse and each field lookup are separate projections so that Spark
    evaluates them once per row instead of once per use.  A body is an object
    when its first non-blank character is ``{`` and, put in brackets, it parses
    as a list of one value; text after the object breaks the list.  Of a
    repeated key the last value counts.
    """
    # The parse comes out of a one-row generator: later filters (such as
    # "accepted") cannot be pushed below a generator's output, so the body is
    # parsed once, after the scan is spread, instead of again inside each
    # pushed-down filter.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = raw.select(*keep, F.inline(F.array(F.struct(
        F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))).alias("_v"),
        F.col("payload").rlike(r"^[ \t\r\n]*\{").alias("_brace")))))
    staged = parsed.select(
        *keep, (F.col("_v").isNotNull() & F.variant_get(F.col("_v"), "$[1]", "variant").isNull()
                & F.coalesce(F.col("_brace"), F.lit(False))).alias("is_object"),
        *[_field(F.col("_v"), n).alias(f"_f_{n}") for n in fields])
    return staged.select(*keep, "is_object",
                         *[F.col(f"_f_{n}") for n in fields],
                         *[_kind(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in fields])


def _int_value(name: str, mistyped: bool = False) -> tuple[Column, Column]:
    value, kind = F.col(f"_f_{name}"), F.col(f"_k_{name}")
    if not mistyped:
        n = F.try_variant_get(value, "$", "bigint")
        return n, (kind == "BIGINT") & n.between(INT32_MIN, INT32_MAX)
    text = F.try_variant_get(value, "$", "string")
    whole = ((kind == "BIGINT") | ((kind == "STRING") & text.rlike(r"\A-?[0-9]+\z"))
             | (kind.startswith("DECIMAL") & text.rlike(r"\A-?[0-9]+(?:\.0+)?\z")))
    n = F.regexp_extract(text, r"\A-?[0-9]+", 0).try_cast("long")
    return n, whole & n.between(INT32_MIN, INT32_MAX)


def parse_messages(raw: DataFrame, mistyped: bool = False) -> DataFrame:
    """Typed passage fields for every message, repeats included.

    Keeps ``message_id``, ``publish_time`` and the raw ``payload``.  A field
    is typed only when the JSON value has the contract type: ``id`` a JSON
    string (kept exactly, never trimmed), keys JSON integer literals within
    32 bits (quoted, fractional or exponent forms give null), ``timestamp`` a
    string in the wire or ISO form.  Missing fields are null, extra fields
    ignored.  With ``mistyped``, integers may also come quoted (``"12"``) or with
    a zero fraction (``12.0``), for retries of messages that failed.
    """
    keep = ["message_id", "publish_time", "payload"]
    s = _with_fields(raw, keep)
    obj = F.col("is_object")
    cols = [obj, F.when(obj & (F.col("_k_id") == "STRING"), F.variant_get(F.col("_f_id"), "$", "string")).alias("id")]
    for name in INT_FIELDS:
        n, ok = _int_value(name, mistyped)
        cols.append(F.when(obj & ok, n).alias(name))
    ts_text = F.when(obj & (F.col("_k_timestamp") == "STRING"), F.variant_get(F.col("_f_timestamp"), "$", "string"))
    typed = s.select(*keep, *cols, ts_text.alias("timestamp_text"))
    # A second one-row generator seals the typed fields, so filters on them
    # (acceptance, null checks) read columns instead of re-deriving values.
    names = ["is_object", "id", *INT_FIELDS, "timestamp_text"]
    sealed = typed.select(*keep, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))
    return sealed.withColumn("timestamp", parse_event_time(F.col("timestamp_text")))


def violations(raw: DataFrame, keep: list[str], **schemas: str) -> DataFrame:
    """``keep`` and, for each Avro schema text in ``schemas``, a column of that
    name with the message's first breach of it, null if it conforms."""
    names = dict.fromkeys(name for schema in schemas.values() for name in avro_contract.fields(schema))
    staged = _with_fields(raw, keep, list(names))
    return staged.select(*keep, *(
        avro_contract.violation(schema, F.col("is_object"), lambda n: F.col(f"_f_{n}"), lambda n: F.col(f"_k_{n}")).alias(column)
        for column, schema in schemas.items()))


def check_contract(raw: DataFrame, schema: str = PASSAGE_SCHEMA) -> DataFrame:
    """One row per message: does it conform to the Avro ``schema``, and if not,
    its first breach: ``not_object``, then per field in the schema's order
    ``missing:<f>`` (absent or null) or ``type:<f>`` (another type, or an
    integer beyond its bits)."""
    found = violations(raw, ["message_id", "publish_time"], violation=schema)
    return found.select("message_id", "publish_time", F.col("violation").isNull().alias("conforms"), "violation")


def reject_reason(parsed: DataFrame) -> Column:
    """Why a parsed message is not landed, null when accepted.

    A message lands when it is an object whose ``id`` is a non-empty string
    and whose gate and card keys are non-zero integers.  Negative keys,
    status, direction and time are checked later, by the fact load.
    """
    return (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("id").isNull() | (F.col("id") == ""), F.lit("bad_id"))
        .when(F.col("dm_gate_key").isNull() | (F.col("dm_gate_key") == 0), F.lit("bad_gate_key"))
        .when(F.col("dm_passcard_key").isNull() | (F.col("dm_passcard_key") == 0), F.lit("bad_card_key"))
    )


def classify(parsed: DataFrame) -> DataFrame:
    """Adds ``reason`` and ``accepted`` to parsed messages."""
    return parsed.withColumn("reason", reject_reason(parsed)).withColumn("accepted", F.col("reason").isNull())


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) parsed messages; together they are the input."""
    c = classify(parsed)
    return c.filter(F.col("accepted")), c.filter(~F.col("accepted"))


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Rejected messages with their raw text and reason, every delivery kept."""
    _, rejected = split_valid(parsed)
    return rejected.select("message_id", "publish_time", "id", "payload", "reason")


def distinct_passages(accepted: DataFrame) -> DataFrame:
    """One row per passage id: the earliest publish, then smallest message id.

    An aggregate rather than a ranking window, so each map task pre-reduces its
    copies before the shuffle: a passage redelivered millions of times still
    costs one row per task.  The order comes first in the row itself, so nothing
    is moved twice.  Ids move packed.
    """
    columns = [c for c in PASSAGE_COLUMNS if c != "id"]
    first = F.min(F.struct("publish_time", "message_id", *columns)).alias("p")
    return accepted.groupBy(packed("id").alias("id")).agg(first).select(unpacked("id").alias("id"), *[f"p.{c}" for c in ("message_id", "publish_time", *columns)])
