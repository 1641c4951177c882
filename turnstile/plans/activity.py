"""Card and person activity: who was where, sessions, bursts, anti-passback,
occupancy, attendance, and department traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.operators import facts as fx
from turnstile.operators.scd import END, START
from turnstile.operators.sequences import hour_bucket, with_last_marked, with_previous
from turnstile.plans import core
from turnstile.plans.dimensions import department_hierarchy_paths

ORDER = ("timestamp", "id")


def facts_with_holder(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Facts (or other rows with ``person_key`` and ``timestamp``) with the card
    holder (the passcard version's person key) and the holder's person version
    and department at that time."""
    with_holder = core.facts_with_card(spark, tables_dir, person_key="dm_person_id") if rows is None else rows
    persons = core.dimension(spark, tables_dir, "person").select(
        F.col("person_key").alias("_pk"), F.col(START).alias("_s"), F.col(END).alias("_e"),
        F.col("dm_person_id").alias("holder_version"), F.col("current_dm_department_id").alias("department_key"))
    t = F.col("timestamp").cast("timestamp_ntz")
    cond = ((F.col("person_key") == F.col("_pk")) & (F.col("_s") <= t)
            & (F.col("_e").isNull() | (t < F.col("_e"))))
    return with_holder.join(persons, cond, "left").drop("_pk", "_s", "_e")


def person_department_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact with its card holder and the holder's department at that time."""
    return facts_with_holder(spark, tables_dir).select(
        "id", "timestamp", "person_key", F.col("holder_version").alias("dm_person_id"), "department_key")


def department_daily_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages and distinct people per department and day."""
    j = facts_with_holder(spark, tables_dir).filter(F.col("department_key").isNotNull())
    return j.groupBy("department_key", "dm_date_id").agg(
        F.count("*").alias("passages"), F.count_distinct("person_key").alias("persons"),
        F.count_if(F.col("dm_status_id").isin(*fx.GRANTED)).alias("granted"))


def department_rollup_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of each department including every department beneath it."""
    paths = department_hierarchy_paths(spark, tables_dir)
    direct = department_daily_passages(spark, tables_dir).groupBy("department_key").agg(
        F.sum("passages").alias("direct_passages"))
    with_direct = paths.join(direct, "department_key", "left").withColumn(
        "direct_passages", F.coalesce(F.col("direct_passages"), F.lit(0)).cast("long"))
    # Every department adds its own passages to each department on its path.
    contributions = with_direct.select(F.explode("path").alias("ancestor"), "direct_passages")
    subtree = contributions.groupBy(F.col("ancestor").alias("department_key")).agg(
        F.sum("direct_passages").alias("subtree_passages"))
    return with_direct.join(subtree, "department_key", "left").select(
        "department_key", "direct_passages",
        F.coalesce(F.col("subtree_passages"), F.col("direct_passages")).cast("long").alias("subtree_passages"))


def anti_passback_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Granted passages repeating the card's previous granted direction."""
    g = core.granted_facts(spark, tables_dir).select("id", "dm_passcard_key", "timestamp", "dm_direction_id")
    x = with_previous(g, "dm_passcard_key", ORDER, hour_bucket(), ["id", "timestamp", "dm_direction_id"])
    return x.filter(F.col("prev_id").isNotNull() & (F.col("dm_direction_id") == F.col("prev_dm_direction_id"))).select(
        "id", "dm_passcard_key", "timestamp", "dm_direction_id", "prev_id", "prev_timestamp")


def _chains(df: DataFrame, gap_seconds: int) -> DataFrame:
    """Adds ``chain_start``: rows of a card more than ``gap_seconds`` after the
    previous one start a new chain.  Times alone decide, so ids need not follow."""
    x = with_previous(df, "dm_passcard_key", ["timestamp"], hour_bucket(), ["timestamp"])
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    x = x.withColumn("_new", F.col("prev_timestamp").isNull() | (gap > F.lit(gap_seconds * 1_000_000)))
    return with_last_marked(x, "dm_passcard_key", ["timestamp"], hour_bucket(), "_new", "timestamp", "chain_start")


def card_visit_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 14400) -> DataFrame:
    """Visits per card: passages separated by more than four hours split."""
    return visits(core.facts(spark, tables_dir), gap_seconds)


def visits(facts: DataFrame, gap_seconds: int = 14400) -> DataFrame:
    """The visits that ``facts`` make up, one row for each."""
    s = _chains(facts.select("dm_passcard_key", "timestamp", "dm_gate_key", "dm_status_id"), gap_seconds)
    return s.groupBy("dm_passcard_key", F.col("chain_start").alias("session_start")).agg(
        F.max("timestamp").alias("session_end"), F.count("*").alias("passages"),
        F.count_distinct("dm_gate_key").alias("gates"),
        F.count_if(F.col("dm_status_id").isin(*fx.GRANTED)).alias("granted"))


def denied_access_bursts(spark: SparkSession, tables_dir: str, gap_seconds: int = 120,
                         min_attempts: int = 3) -> DataFrame:
    """Chains of at least three denied attempts by one card, each within two
    minutes of the previous."""
    d = core.facts(spark, tables_dir).filter(F.col("dm_status_id").isin(*fx.DENIED)).select(
        "dm_passcard_key", "timestamp", "dm_gate_key")
    s = _chains(d, gap_seconds)
    return s.groupBy("dm_passcard_key", F.col("chain_start").alias("burst_start")).agg(
        F.max("timestamp").alias("burst_end"), F.count("*").alias("attempts"),
        F.count_distinct("dm_gate_key").alias("gates")).filter(F.col("attempts") >= min_attempts)


def card_outside_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Granted passages made before the card's start date or after its expiry."""
    g = core.granted_facts(spark, tables_dir).select("id", "dm_passcard_key", "dm_date_id", "dm_passcard_id")
    cards = core.dimension(spark, tables_dir, "passcard").select(
        F.col("dm_passcard_id").alias("_cid"), "start_date", "expires_at")
    j = g.join(cards, F.col("dm_passcard_id") == F.col("_cid"))
    issue = (F.when(F.col("dm_date_id") > F.col("expires_at"), F.lit("expired"))
             .when(F.col("dm_date_id") < F.col("start_date"), F.lit("not_started")))
    return j.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "id", "dm_passcard_key", "dm_date_id", "start_date", "expires_at", "issue")


def person_daily_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First granted entry, last granted exit and their span per person and day."""
    j = facts_with_holder(spark, tables_dir).filter(
        F.col("person_key").isNotNull() & F.col("dm_status_id").isin(*fx.GRANTED))
    out = j.groupBy("person_key", "dm_date_id").agg(
        F.min(F.when(F.col("dm_direction_id") == 1, F.col("timestamp"))).alias("first_in"),
        F.max(F.when(F.col("dm_direction_id") == 2, F.col("timestamp"))).alias("last_out"),
        F.count("*").alias("passages"))
    # Whole seconds elapsed, truncating the exact difference.
    span = F.when(F.col("last_out") > F.col("first_in"),
                  F.floor((F.unix_micros("last_out") - F.unix_micros("first_in")) / F.lit(1_000_000))).cast("long")
    return out.select("person_key", "dm_date_id", "first_in", "last_out", span.alias("span_seconds"), "passages")


def site_occupancy_hourly(spark: SparkSession, tables_dir: str, first_hour: str = "2026-03-01 00:00:00",
                          last_hour: str = "2026-03-30 23:00:00") -> DataFrame:
    """Card holders inside at the end of each hour, from granted entries and exits.

    A card is inside at an hour's end when its latest granted passage of that
    day before the end is an entry.  Passages shrink to the latest of each card
    and hour before the shuffle, so a busy card costs no task more than 24 rows a
    day.  An entry covers the hour ends up to the card's next active hour, or the
    day's end; these ranges never overlap, so a plain count counts cards."""
    hour, one_hour = F.date_trunc("hour", "timestamp"), F.expr("INTERVAL 1 HOUR")
    latest = core.granted_facts(spark, tables_dir).groupBy("dm_passcard_key", hour.alias("hour")).agg(
        F.max_by("dm_direction_id", F.struct("timestamp", "id")).alias("direction"))
    day = F.to_date("hour")
    next_hour = F.lead("hour").over(Window.partitionBy("dm_passcard_key", day).orderBy("hour"))
    until = F.coalesce(next_hour, F.date_add(day, 1).cast("timestamp"))
    ends = latest.withColumn("until", until).filter(F.col("direction") == 1).select(
        F.explode(F.sequence(F.col("hour") + one_hour, F.col("until"), one_hour)).alias("hour_end"))
    counts = ends.groupBy((F.col("hour_end") - one_hour).alias("hour_start")).agg(F.count("*").alias("occupants"))
    n_hours = spark.sql(
        f"SELECT CAST((unix_seconds(TIMESTAMP'{last_hour}') - unix_seconds(TIMESTAMP'{first_hour}')) / 3600 AS BIGINT) n"
    ).first()["n"]
    lo = F.lit(first_hour).cast("timestamp")
    spine = spark.range(0, n_hours + 1).select(
        (lo + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"))
    return spine.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce(F.col("occupants"), F.lit(0)).cast("long").alias("occupants"))


def distant_pairs(granted: DataFrame, max_seconds: int) -> DataFrame:
    """Consecutive passages of a card in different buildings, at most
    ``max_seconds`` apart.

    Passages are ordered within each hour of a card.  The last ones of an hour also
    join the next hour, where they can only precede others, so every pair this close
    meets in one hour, and a busy card is still spread over tasks."""
    until = F.date_trunc("hour", F.col("timestamp") + F.make_dt_interval(secs=F.lit(max_seconds)))
    g = granted.withColumn("hour", F.explode(F.sequence(hour_bucket(), until, F.expr("INTERVAL 1 HOUR"))))
    before = F.lag(F.struct("id", "timestamp", "building")).over(Window.partitionBy("dm_passcard_key", "hour").orderBy(*ORDER))
    x = g.withColumn("prev", before).filter(F.col("hour") == hour_bucket())
    apart = (F.unix_micros("timestamp") - F.unix_micros("prev.timestamp")) / F.lit(1_000_000.0)
    return x.filter((F.col("building") != F.col("prev.building")) & (apart <= max_seconds)).select(
        "dm_passcard_key", F.col("prev.id").alias("first_id"), F.col("id").alias("second_id"),
        F.col("prev.building").alias("first_building"), F.col("building").alias("second_building"),
        apart.alias("seconds_apart"))


def card_impossible_travel(spark: SparkSession, tables_dir: str, max_seconds: int = 300) -> DataFrame:
    """Consecutive granted passages of a card in different buildings within
    five minutes."""
    loc = core.current(core.dimension(spark, tables_dir, "location"), "flag")
    building = loc.groupBy(F.col("dm_gate_id").alias("gate_key")).agg(F.min("dm_building_id").alias("building"))
    gates = core.dimension(spark, tables_dir, "gate").join(building, "gate_key", "left")
    staged = fx.enrich(core.passages(spark, tables_dir), gates, core.dimension(spark, tables_dir, "passcard"),
                       gate_columns={"building": "building"})
    granted = staged.filter(fx.is_complete() & F.col("dm_status_id").isin(*fx.GRANTED))
    return distant_pairs(granted.select("id", "dm_passcard_key", "timestamp", "building"), max_seconds)
