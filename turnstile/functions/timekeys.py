"""Event time parsing, calendar and clock keys, and export epochs of files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire time text: "yyyy-MM-dd HH:mm:ss[.f{1,6}] UTC" or the ISO form
# "yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z".
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC\z"
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"

# The export time is the last run of digits in a snapshot file name.
EPOCH_IN_NAME = r"([0-9]+)[^0-9]*$"

_EPOCH_ZERO = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_event_time(text: Column | str) -> Column:
    """Wire time text to a UTC timestamp; any other shape, or an impossible
    date such as 2026-02-30, gives null."""
    t = F.col(text) if isinstance(text, str) else text
    # Rewrite " UTC" as "Z" so the cast reads the text as UTC whatever the
    # session zone; the cast itself rejects impossible dates and times.
    core = (
        F.when(t.rlike(WIRE_TIME_PATTERN), F.concat(F.regexp_replace(t, " UTC$", ""), F.lit("Z")))
        .when(t.rlike(ISO_TIME_PATTERN), t)
    )
    return core.try_cast("timestamp")


def date_key(ts: Column | str) -> Column:
    """UTC calendar key yyyyMMdd as a long (session zone must be UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyyMMdd").cast("long")


def time_key(ts: Column | str) -> Column:
    """UTC clock key HHmmss as six-digit text; fractions are dropped."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "HHmmss")


def export_epoch(file_name: Column | str) -> Column:
    """Export time (epoch seconds) of a snapshot file: the last number in its
    name, e.g. ``persons/persons_1_updated_1772949600.csv`` -> 1772949600."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, EPOCH_IN_NAME, 1).try_cast("long")


def epoch_to_ntz(epoch: Column | str) -> Column:
    """Epoch seconds to a zone-less UTC time, independent of the session zone."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.expr(_EPOCH_ZERO) + F.make_dt_interval(secs=c.cast("decimal(18,6)"))


def to_utc_ntz(ts: Column | str) -> Column:
    """An instant as zone-less UTC time (session zone must be UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("timestamp_ntz")
