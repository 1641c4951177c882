"""Gate throughput and daily gate analysis marts, built from fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.packing import packed, unpacked
from turnstile.functions.timekeys import date_key
from turnstile.operators.facts import DENIED, GRANTED

THROUGHPUT_COLUMNS = ["dm_gate_id", "gate_key", "timestamp", "throughput", "dm_date_id"]
ANALYSIS_COLUMNS = ["gate_key", "dm_date_id", "passages", "granted", "denied", "errors", "entries", "exits",
                    "distinct_cards", "peak_minute", "minutes_over_capacity"]


def gate_throughput(facts: DataFrame, bucket: str = "minute") -> DataFrame:
    """Passages per gate version and UTC time bucket (labelled by its start);
    every status counts and empty buckets have no row."""
    return (
        facts.groupBy(packed("dm_gate_id").alias("dm_gate_id"), "dm_gate_key", F.date_trunc(bucket, "timestamp").alias("timestamp"))
        .agg(F.count("*").alias("throughput"))
        .withColumn("dm_gate_id", unpacked("dm_gate_id"))
        .withColumn("gate_key", F.col("dm_gate_key").cast("string"))
        .withColumn("dm_date_id", date_key("timestamp"))
        .select(*THROUGHPUT_COLUMNS)
    )


def _stated_capacity() -> Column:
    return F.trim(F.col("throughput")).try_cast("long")


def capacity(gates: DataFrame) -> DataFrame:
    """Per gate version, its capacity in passages per minute (null when the
    throughput cell is empty or not a number)."""
    return gates.select("dm_gate_id", _stated_capacity().alias("capacity"))


def capacities(gates: DataFrame) -> DataFrame:
    """Per gate, a map from its versions' packed ids to their capacities."""
    version = F.struct(packed("dm_gate_id"), _stated_capacity())
    return gates.groupBy("gate_key").agg(F.map_from_entries(F.collect_set(version)).alias("capacities"))


def gate_analysis(facts: DataFrame, throughput: DataFrame, gates: DataFrame) -> DataFrame:
    """Daily summary per gate: outcomes, directions, distinct cards, the
    busiest minute and the minutes over the gate version's capacity."""
    s, d = F.col("dm_status_id"), F.col("dm_direction_id")
    per_day = ["dm_gate_key", "dm_date_id"]
    # counted apart, since a distinct count in one aggregate would move every count once for each card
    distinct = facts.select(*per_day, "dm_passcard_key").distinct().groupBy(*per_day).agg(
        F.count("dm_passcard_key").alias("distinct_cards"))
    daily = facts.groupBy(*per_day).agg(
        F.count("*").alias("passages"),
        F.count_if(s.isin(*GRANTED)).alias("granted"),
        F.count_if(s.isin(*DENIED)).alias("denied"),
        F.count_if(s == 5).alias("errors"),
        F.count_if(d == 1).alias("entries"),
        F.count_if(d == 2).alias("exits"),
    ).join(distinct, per_day).withColumn("gate_key", F.col("dm_gate_key").cast("string"))
    # by gate, not by version: so a gate's minutes move once for the lookup and both sums
    buckets = throughput.select("gate_key", "dm_date_id", "timestamp", "throughput", packed("dm_gate_id").alias("_version")).join(
        capacities(gates), "gate_key", "left")
    per_minute = buckets.groupBy("gate_key", "dm_date_id", "timestamp").agg(
        F.sum("throughput").alias("n"), F.count_if(F.col("throughput") > F.col("capacities")[F.col("_version")]).alias("over"))
    minutes = per_minute.groupBy("gate_key", "dm_date_id").agg(
        F.max("n").alias("peak_minute"), F.sum("over").alias("minutes_over_capacity"))
    return (daily.join(minutes, ["gate_key", "dm_date_id"], "left")
            .select(*[F.col(c) if c not in ("peak_minute", "minutes_over_capacity")
                      else F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ANALYSIS_COLUMNS]))
