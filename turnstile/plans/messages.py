"""Reports over the raw message table: parsing, contract, validation,
dead letters, delivery and publish-lag profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.timekeys import date_key, time_key
from turnstile.functions.wire import encode_passage
from turnstile.operators import messages as msg
from turnstile.plans import core
from turnstile.session import use_utc
from turnstile.sources import tables

PARSED_COLUMNS = ["message_id", "publish_time", "is_object", "id", "dm_gate_key", "dm_passcard_key",
                  "dm_status_id", "dm_direction_id", "timestamp"]


def parse_passage_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its typed passage fields and broker metadata."""
    return core.parsed_messages(spark, tables_dir).select(*PARSED_COLUMNS)


def check_message_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does each message meet the six-field contract; if not, its first breach."""
    use_utc(spark)
    return msg.check_contract(tables.messages(spark, tables_dir))


def split_valid_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or rejected, with the reason, for every message."""
    return core.classified_messages(spark, tables_dir).select("message_id", "publish_time", "accepted", "reason")


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire time text of each object message and the UTC instant it names."""
    return core.parsed_messages(spark, tables_dir).filter(F.col("timestamp_text").isNotNull()).select(
        "message_id", "timestamp_text", F.col("timestamp").alias("event_time"))


def date_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar and clock keys of each parsed event time."""
    return core.parsed_messages(spark, tables_dir).filter(F.col("timestamp").isNotNull()).select(
        "message_id", "timestamp", date_key("timestamp").alias("dm_date_id"), time_key("timestamp").alias("dm_time_id"))


def encode_passage_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete parsed passages encoded back into wire JSON."""
    p = core.parsed_messages(spark, tables_dir)
    complete = p.filter(F.greatest(*[F.col(c).isNull() for c in msg.PASSAGE_COLUMNS]) == F.lit(False))
    payload = encode_passage(F.col("id"), F.col("dm_gate_key"), F.col("dm_passcard_key"), F.col("dm_status_id"),
                             F.col("dm_direction_id"), F.col("timestamp"))
    return complete.select("message_id", payload.alias("payload"))


def since_high_water(spark: SparkSession, tables_dir: str, mark: str | None = "2026-03-20T00:00:00Z") -> DataFrame:
    """Accepted message rows strictly newer than ``mark`` (all timed rows when
    ``mark`` is None); repeats kept."""
    a = core.accepted_messages(spark, tables_dir).filter(F.col("timestamp").isNotNull())
    if mark is not None:
        a = a.filter(F.col("timestamp") > F.lit(mark).cast("timestamp"))
    return a.select("message_id", *msg.PASSAGE_COLUMNS)


def reject_reason_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per publish day and reason."""
    r = core.classified_messages(spark, tables_dir).filter(~F.col("accepted"))
    return r.groupBy(F.to_date("publish_time").alias("publish_date"), "reason").agg(
        F.count("*").alias("messages"),
        F.count_distinct("message_id").alias("distinct_messages"),
        F.count_distinct("payload").alias("distinct_payloads"))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passage ids delivered more than once (broker redelivery or sender resend)."""
    p = core.parsed_messages(spark, tables_dir).filter(F.col("id").isNotNull() & (F.col("id") != ""))
    return (p.groupBy("id").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("message_id").alias("distinct_messages"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"))
        .filter(F.col("deliveries") > 1))


def _timed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.passages(spark, tables_dir).filter(F.col("timestamp").isNotNull()).withColumn(
        "lag", (F.unix_micros("publish_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0))


def event_publish_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: passages, late and early ones, largest and mean delay."""
    p = _timed_passages(spark, tables_dir)
    return p.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count("*").alias("passages"),
        F.count_if(F.col("lag") > 3600).alias("late_passages"),
        F.count_if(F.col("lag") < 0).alias("early_passages"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("mean_lag_seconds"))


def late_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages published more than a day after they happened."""
    p = _timed_passages(spark, tables_dir).filter(F.col("lag") > 86400)
    return p.select("id", "dm_gate_key", "dm_passcard_key", "timestamp", "publish_time",
                    F.col("lag").alias("lag_seconds"))


def approx_publish_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, approximate 50th, 90th and 99th percentile of publish
    delay (mergeable quantile sketches, rank error 1/10000)."""
    p = _timed_passages(spark, tables_dir)
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000)
    return p.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count("*").alias("passages"), q.alias("q")).select(
        "event_date", "passages", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99"))


#: The next version of the message contract, as it is to be published.
NEXT_SCHEMA = """
{"type": "record", "name": "Passage", "fields": [
  {"name": "id", "type": "string"},
  {"name": "dm_gate_key", "type": "int"},
  {"name": "dm_passcard_key", "type": "long"},
  {"name": "dm_status_id", "type": "int"},
  {"name": "dm_direction_id", "type": ["null", "int"]},
  {"name": "timestamp", "type": "string"},
  {"name": "dm_time_id", "type": ["null", "int"]}]}
"""


def preview_schema_change(spark: SparkSession, tables_dir: str, present: str = msg.PASSAGE_SCHEMA,
                          proposed: str = NEXT_SCHEMA) -> DataFrame:
    """Recorded messages that the ``proposed`` schema treats differently from the
    ``present`` one, each once, with the first breach of either."""
    found = msg.violations(tables.messages(spark, tables_dir), ["message_id"], present_violation=present, proposed_violation=proposed)
    return found.where(~F.col("present_violation").eqNullSafe(F.col("proposed_violation"))).dropDuplicates(["message_id"])
