"""The wire format of passage messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal (standard escaping, non-ASCII kept)."""
    wrapped = F.to_json(F.struct(text.alias("v")))
    # {"v":"..."} -> "..."
    return F.regexp_extract(wrapped, r'(?s)^\{"v":(.*)\}\z', 1)


def wire_time(ts: Column) -> Column:
    """UTC text like ``2026-03-05 08:31:12.123456 UTC``; the fraction and its
    dot are left out on a whole second (session zone must be UTC)."""
    micros = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")),
        F.lit(" UTC"),
    )


def encode_passage(id_col: Column, gate: Column, card: Column, status: Column,
                   direction: Column, ts: Column) -> Column:
    """The six-field wire JSON of one passage, fields in contract order."""
    return F.concat(
        F.lit('{"id": '), json_string(id_col),
        F.lit(', "dm_gate_key": '), gate.cast("string"),
        F.lit(', "dm_passcard_key": '), card.cast("string"),
        F.lit(', "dm_status_id": '), status.cast("string"),
        F.lit(', "dm_direction_id": '), direction.cast("string"),
        F.lit(', "timestamp": "'), wire_time(ts), F.lit('"}'),
    )
