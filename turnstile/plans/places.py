"""Passages and the places behind the gates: use of zones, and access policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.cells import floor_zone, room_floor
from turnstile.operators import facts as fx
from turnstile.operators.scd import END, START
from turnstile.plans import core

#: Security levels of places; a card of a lower number outranks one of a higher.
LEVELS = (1, 2, 3)
#: Levels whose gates check biometrics, and the status of a failed check.
BIOMETRIC_LEVELS, BIOMETRIC_FAILED = (1, 2), 2


def gate_occupancy_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages and distinct cards per building, location zone and hour.

    A passage counts once in each building and zone that its gate serves, and
    under nulls where the gate serves none.  Passages shrink to one row per gate,
    hour and card before they meet the map."""
    places = core.current(core.dimension(spark, tables_dir, "location"), "flag").select(
        F.col("dm_gate_id").alias("_gate"), "dm_building_id", floor_zone(room_floor(F.col("room_number"))).alias("zone")).distinct()
    used = core.facts(spark, tables_dir).groupBy(
        "dm_gate_key", "dm_passcard_key", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(F.count("*").alias("n"))
    return used.join(places, fx.gate_key_text() == F.col("_gate"), "left").groupBy(
        "dm_building_id", "zone", "hour_start").agg(
        F.sum("n").alias("passages"), F.count_distinct("dm_passcard_key").alias("cards"))


def required_levels(locations: DataFrame) -> DataFrame:
    """The greatest security level among the locations of each gate over time,
    as ranges ``[start, end)``.  Every version adds one to its level's count
    when it starts and takes one when it ends; running sums give the levels in
    force, so versions are never paired with each other."""
    level = F.col("dm_security_id").try_cast("long")
    own = locations.where(level.isin(*LEVELS) & F.col("dm_gate_id").isNotNull()).select(
        F.col("dm_gate_id").alias("gate"), level.alias("level"), F.explode(F.array(
            F.struct(F.col(START).alias("t"), F.lit(1).alias("step")),
            F.struct(F.col(END).alias("t"), F.lit(-1).alias("step")))).alias("e"))
    steps = own.where("e.t is not null").groupBy("gate", F.col("e.t").alias(START)).agg(
        *[F.sum(F.when(F.col("level") == n, F.col("e.step")).otherwise(0)).alias(f"_{n}") for n in LEVELS])
    in_order = Window.partitionBy("gate").orderBy(START)
    in_force = [F.when(F.sum(f"_{n}").over(in_order) > 0, F.lit(n)) for n in LEVELS]
    return steps.select("gate", START, F.lead(START).over(in_order).alias(END),
                        F.greatest(*in_force).cast("long").alias("required_level"))


def access_policy_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Granted passages against policy: a card level too low for the place, a
    failed biometric check where one is required, or a holder already gone."""
    granted = core.facts_with_card(spark, tables_dir, card_level="dm_security_id", person_key="dm_person_id").where(
        F.col("dm_status_id").isin(*fx.GRANTED))
    placed = fx.lookup_as_of(granted, required_levels(core.dimension(spark, tables_dir, "location")), fx.gate_key_text(),
                             "gate", "required_level", "required_level")
    gone = core.current(core.dimension(spark, tables_dir, "person")).where("end_date is not null").select(
        "person_key", "end_date")
    level, required = F.col("card_level"), F.col("required_level")
    flags = {"level_too_low": required.isNotNull() & ((level < 1) | (level > required)),
             "biometric_failed": (F.col("dm_status_id") == BIOMETRIC_FAILED) & required.isin(*BIOMETRIC_LEVELS),
             "holder_left": F.col("end_date") < F.to_date("timestamp")}
    judged = placed.join(gone, "person_key", "left").select(
        "id", "dm_passcard_key", "dm_gate_key", "timestamp", "card_level", "required_level",
        *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()])
    return judged.where(" or ".join(flags))
