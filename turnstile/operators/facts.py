"""From landed passages to the passage fact and its error table.

A passage resolves its gate and card to the dimension versions valid at the
event time (``start <= t < end``, open end), or, in ``current`` mode, to the
key's open version.  Both lookups are equi-joins on the natural key with the
range as a residual condition: Spark plans them as sort-merge joins (the
hot lobby gate is split by adaptive skew handling) or, when the dimension
turns out small at run time, as broadcast joins; no hint forces a side into
memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.packing import packed, unpacked
from turnstile.functions.timekeys import date_key, time_key, to_utc_ntz
from turnstile.operators.scd import END, START

FACT_COLUMNS = ["id", "dm_gate_key", "dm_gate_id", "dm_passcard_key", "dm_passcard_id", "dm_status_id",
                "dm_direction_id", "timestamp", "dm_date_id", "dm_time_id"]
LANDING_COLUMNS = ["id", "dm_gate_key", "dm_passcard_key", "dm_status_id", "dm_direction_id", "timestamp"]
GRANTED = (1, 2)
DENIED = (3, 4)


def _valid_at(t: Column, start: Column, end: Column) -> Column:
    return (start <= t) & (end.isNull() | (t < end))


def lookup_as_of(events: DataFrame, dim: DataFrame, event_key: Column, dim_key: str,
                 surrogate: str, out: str, ts: str = "timestamp", also: dict[str, str] | None = None) -> DataFrame:
    """Adds ``out``: the surrogate of the ``dim`` version whose key equals
    ``event_key`` and whose range holds the event time; null when none (no
    version yet, unknown key, null time).  Ranges of a key never overlap, so
    each event keeps exactly one row.  ``also`` names further columns to add
    from the same version, as ``{new name: column of dim}``."""
    d = dim.select(F.col(dim_key).alias("_dk"), F.col(START).alias("_ds"), F.col(END).alias("_de"),
                   F.col(surrogate).alias(out), *[F.col(c).alias(n) for n, c in (also or {}).items()])
    e = events.withColumn("_ek", event_key).withColumn("_et", to_utc_ntz(ts))
    cond = (F.col("_ek") == F.col("_dk")) & _valid_at(F.col("_et"), F.col("_ds"), F.col("_de"))
    return e.join(d, cond, "left").drop("_ek", "_et", "_dk", "_ds", "_de")


def lookup_current(events: DataFrame, dim: DataFrame, event_key: Column, dim_key: str,
                   surrogate: str, flag: str, out: str) -> DataFrame:
    """Adds ``out``: the surrogate of the key's open (flag ``Y``) version,
    whatever the event time."""
    d = dim.filter(F.col(flag) == "Y").select(F.col(dim_key).alias("_dk"), F.col(surrogate).alias(out))
    return events.withColumn("_ek", event_key).join(d, F.col("_ek") == F.col("_dk"), "left").drop("_ek", "_dk")


def gate_key_text(col: str = "dm_gate_key") -> Column:
    """A passage's gate key as the dimension's natural key text."""
    return F.col(col).cast("string")


def enrich(passages: DataFrame, gates: DataFrame, cards: DataFrame, mode: str = "as_of",
           card_columns: dict[str, str] | None = None, gate_columns: dict[str, str] | None = None) -> DataFrame:
    """Landing passages to staging fact rows (every column nullable): gate
    and card surrogates plus date and time keys.  ``card_columns`` and
    ``gate_columns`` add columns of the versions found as of the event, as
    ``{new name: column}``.  Ids and gate surrogates move packed."""
    passages = passages.withColumn("id", packed("id"))
    gates = gates.withColumn("dm_gate_id", packed("dm_gate_id"))
    if mode == "as_of":
        staged = lookup_as_of(passages, gates, gate_key_text(), "gate_key", "dm_gate_id", "dm_gate_id",
                              also=gate_columns)
        staged = lookup_as_of(staged, cards, F.col("dm_passcard_key"), "passcard_key", "dm_passcard_id",
                              "dm_passcard_id", also=card_columns)
    elif mode == "current":
        staged = lookup_current(passages, gates, gate_key_text(), "gate_key", "dm_gate_id", "flag", "dm_gate_id")
        staged = lookup_current(staged, cards, F.col("dm_passcard_key"), "passcard_key", "dm_passcard_id",
                                "current_flag", "dm_passcard_id")
    else:
        raise ValueError(f"unknown lookup mode {mode!r}")
    return (staged.withColumns({c: unpacked(c) for c in ("id", "dm_gate_id")})
                  .withColumn("dm_date_id", date_key("timestamp"))
                  .withColumn("dm_time_id", time_key("timestamp")))


def error_cause() -> Column:
    """Why a staged passage cannot become a fact (first that applies)."""
    return (F.when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
            .when(F.col("dm_status_id").isNull(), F.lit("null_status"))
            .when(F.col("dm_direction_id").isNull(), F.lit("null_direction"))
            .when(F.col("dm_gate_id").isNull(), F.lit("unresolved_gate"))
            .when(F.col("dm_passcard_id").isNull(), F.lit("unresolved_card")))


def is_complete() -> Column:
    """Whether a staged passage is a fact, that is, has no ``error_cause``.  Spark
    can apply these plain conditions before and within the lookups, so that columns
    nobody reads need not follow."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in (
        "timestamp", "dm_status_id", "dm_direction_id", "dm_gate_id", "dm_passcard_id")])


def split_unresolved(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts, errors): complete rows, and the rest in landing shape with
    their first cause.  Every staged row lands in exactly one of them."""
    facts = staged.filter(is_complete()).select(*FACT_COLUMNS)
    errors = staged.withColumn("cause", error_cause()).filter(F.col("cause").isNotNull()).select(*LANDING_COLUMNS, "cause")
    return facts, errors
