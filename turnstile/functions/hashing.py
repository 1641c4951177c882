"""Change hashes and surrogate keys.

A fingerprint covers values in a fixed order.  Each value is written as
``<character count>:<text>`` (``N`` for null) and the parts are joined with
``|`` before SHA-256.  The length prefix keeps ``(a, null)`` apart from
``(null, a)`` and null apart from the empty string, which a plain
``concat_ws`` would confuse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a version start inside a surrogate key.
SURROGATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def _part(c: Column | str) -> Column:
    text = _as_text(c)
    return F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("N"))


def row_hash(columns: Iterable[Column | str]) -> Column:
    """SHA-256 hex fingerprint of the values in order (null-safe, typed values
    are hashed as their text)."""
    parts = [_part(c) for c in columns]
    return F.sha2(F.concat_ws("|", *parts), 256)


def surrogate_key(entity: str, key: Column | str, start: Column | str) -> Column:
    """Stable id of a dimension version: the fingerprint of the entity name,
    the natural key and the version start (zone-less) at microsecond
    precision.  Retrying a load gives the same id; a key that returns to old
    values at a later start gets a new one."""
    start_col = F.col(start) if isinstance(start, str) else start
    start_text = F.date_format(start_col, SURROGATE_TIME_FORMAT)
    return row_hash([F.lit(entity), key, start_text])
