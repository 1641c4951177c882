"""The passage fact, its error table, gate lookups, marts and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.operators import facts as fx
from turnstile.operators import marts
from turnstile.operators.dimensions import build_calendar, seed_dimension
from turnstile.plans import core


def enrich_passage_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages resolved to the gate and card versions valid at event time,
    with date and time keys; only complete rows."""
    return core.facts(spark, tables_dir)


def fact_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that cannot become facts, in landing shape, with the first cause."""
    return core.facts_and_errors(spark, tables_dir)[1]


def lookup_current_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passage with its gate's open version, whatever the event time."""
    p = core.passages(spark, tables_dir).select("id", "dm_gate_key", "timestamp")
    g = core.dimension(spark, tables_dir, "gate")
    return fx.lookup_current(p, g, fx.gate_key_text(), "gate_key", "dm_gate_id", "flag", "dm_gate_id")


def lookup_gate_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passage with the gate version valid when it happened."""
    p = core.passages(spark, tables_dir).select("id", "dm_gate_key", "timestamp")
    g = core.dimension(spark, tables_dir, "gate")
    return fx.lookup_as_of(p, g, fx.gate_key_text(), "gate_key", "dm_gate_id", "dm_gate_id")


def gate_version_hourly_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages per gate version and UTC hour (as-of resolution, all statuses)."""
    r = lookup_gate_as_of(spark, tables_dir).filter(F.col("dm_gate_id").isNotNull())
    return r.groupBy("dm_gate_id", F.col("dm_gate_key").cast("string").alias("gate_key"),
                     F.date_trunc("hour", "timestamp").alias("hour_start")).agg(F.count("*").alias("passages"))


def refresh_gate_throughput_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages per gate version per one-minute bucket (the mart's content)."""
    return marts.gate_throughput(core.facts(spark, tables_dir))


def refresh_gate_analysis_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gate analysis (the mart's content)."""
    f = core.facts(spark, tables_dir)
    return marts.gate_analysis(f, marts.gate_throughput(f), core.dimension(spark, tables_dir, "gate"))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest event time and row count of the fact and of the throughput mart."""
    f = core.facts(spark, tables_dir)
    t = marts.gate_throughput(f)
    a = f.agg(F.lit("fact").alias("table_name"), F.max("timestamp").alias("mark"), F.count("*").alias("row_count"))
    b = t.agg(F.lit("throughput").alias("table_name"), F.max("timestamp").alias("mark"),
              F.count("*").alias("row_count"))
    return a.unionByName(b)


def status_direction_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per day, outcome code and direction."""
    f = core.facts(spark, tables_dir)
    status = seed_dimension(spark, "cl_status").select(F.col("id").alias("_sid"), "status_code")
    direction = seed_dimension(spark, "cl_direction").select(F.col("id").alias("_did"), F.col("value").alias("direction"))
    j = f.join(status, F.col("dm_status_id") == F.col("_sid"), "left").join(
        direction, F.col("dm_direction_id") == F.col("_did"), "left")
    return j.groupBy("dm_date_id", "status_code", "direction").agg(
        F.count("*").alias("passages"), F.count_distinct("dm_passcard_key").alias("cards"))


def gate_capacity_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput mart minutes above the gate version's stated capacity."""
    t = marts.gate_throughput(core.facts(spark, tables_dir))
    cap = marts.capacity(core.dimension(spark, tables_dir, "gate"))
    j = t.join(cap, "dm_gate_id", "inner").filter(F.col("capacity").isNotNull() & (F.col("throughput") > F.col("capacity")))
    return j.select("dm_gate_id", "gate_key", "timestamp", "throughput", "capacity",
                    (F.col("throughput") - F.col("capacity")).alias("excess"))


def gate_closed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages at gate versions marked maintenance or closed."""
    g = core.dimension(spark, tables_dir, "gate").select(
        "dm_gate_id", F.col("gate_key"), F.lower(F.trim(F.col("state"))).alias("state_normalized")).filter(
        F.col("state_normalized").isin("maintenance", "closed"))
    f = core.facts(spark, tables_dir)
    agg = f.groupBy("dm_gate_id").agg(F.count("*").alias("passages"),
                                      F.count_if(F.col("dm_status_id").isin(*fx.GRANTED)).alias("granted"))
    return g.join(agg, "dm_gate_id", "inner").select("dm_gate_id", "gate_key", "state_normalized", "passages", "granted")


def top_cards_per_gate(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` cards with most passages at each gate (ties: smaller card)."""
    f = core.facts(spark, tables_dir)
    counts = f.groupBy(F.col("dm_gate_key").cast("string").alias("gate_key"), "dm_passcard_key").agg(
        F.count("*").alias("passages"))
    return top_k_per_group(counts, "gate_key", "dm_passcard_key", "passages", k, "card_rank")


def top_k_per_group(counts: DataFrame, group: str, item: str, value: str, k: int, rank_name: str,
                    buckets: int = 64) -> DataFrame:
    """The ``k`` items with the largest ``value`` per group (ties: smaller
    item), in two stages: first within hash buckets of items, then among the
    at most ``k * buckets`` survivors of each group.  A busy group's items
    are ranked by many tasks, never all by one."""
    order = [F.col(value).desc(), F.col(item)]
    bucket = F.pmod(F.xxhash64(item), F.lit(buckets))
    local = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order))).filter(F.col("_r") <= k)
    ranked = local.withColumn(rank_name, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col(rank_name) <= k).select(
        group, F.col(rank_name).cast("int").alias(rank_name), item, value)


def weekend_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Granted passages per gate on Saturdays and Sundays (calendar dimension)."""
    f = core.granted_facts(spark, tables_dir)
    cal = build_calendar(spark).filter(F.col("day_is_weekday") == 0).select(F.col("id").alias("dm_date_id"))
    j = f.join(cal, "dm_date_id", "left_semi")
    return j.groupBy(F.col("dm_gate_key").cast("string").alias("gate_key"), "dm_date_id").agg(
        F.count("*").alias("passages"), F.count_distinct("dm_passcard_key").alias("cards"))


def gate_weekday_hour_profile(spark: SparkSession, tables_dir: str, first: str = "2026-03-01",
                              last: str = "2026-03-31") -> DataFrame:
    """Average passages per gate by weekday (Sunday 0) and UTC hour over the
    window's dates."""
    lo = int(first.replace("-", ""))
    hi = int(last.replace("-", ""))
    f = core.facts(spark, tables_dir).filter(F.col("dm_date_id").between(lo, hi))
    cal = build_calendar(spark, first, last).select(F.col("id").alias("dm_date_id"), "week_day")
    days = cal.groupBy("week_day").agg(F.count("*").cast("int").alias("days"))
    j = f.join(F.broadcast(cal), "dm_date_id")
    prof = j.groupBy(F.col("dm_gate_key").cast("string").alias("gate_key"), "week_day",
                     F.hour("timestamp").alias("hour")).agg(F.count("*").alias("passages"))
    return prof.join(F.broadcast(days), "week_day").select(
        "gate_key", "week_day", "hour", "passages", "days", (F.col("passages") / F.col("days")).alias("avg_passages"))


def approx_distinct_cards_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cards per gate and day (about 1% error).  The
    sketch of a group with few cards holds just those, so many small groups
    cost little memory and shuffle."""
    f = core.facts(spark, tables_dir)
    return f.groupBy(F.col("dm_gate_key").cast("string").alias("gate_key"), "dm_date_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dm_passcard_key", 14)).cast("double").alias("cards_estimate"))


def heavy_hitter_cards(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Cards with more than ``share`` of all facts, with their count.

    Counting is a map-side-combined aggregate, so each task keeps one counter
    per card it sees and the shuffle carries one row per card per task."""
    f = core.facts(spark, tables_dir)
    counts = f.groupBy("dm_passcard_key").agg(F.count("*").alias("n"))
    total = f.select(F.count("*")).scalar()
    return counts.filter(F.col("n") > total * F.lit(share)).select(
        "dm_passcard_key", F.col("n").cast("double").alias("passages_estimate"))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unmatched values and rows holding them, per reference."""
    def ids(entity):
        return core.snapshot_lines(spark, tables_dir, entity).select(F.col("id").alias("_k")).filter(
            F.col("_k").isNotNull()).distinct()

    def orphans(name, refs: DataFrame, known: DataFrame) -> DataFrame:
        r = refs.filter(F.col("_ref").isNotNull())
        miss = r.join(known, F.col("_ref") == F.col("_k"), "left_anti")
        return miss.agg(F.lit(name).alias("relation"), F.count_distinct("_ref").alias("orphan_values"),
                        F.count("*").alias("orphan_rows"))

    persons = core.snapshot_lines(spark, tables_dir, "person")
    cards = core.snapshot_lines(spark, tables_dir, "passcard")
    locs = core.snapshot_lines(spark, tables_dir, "location")
    depts = core.snapshot_lines(spark, tables_dir, "department")
    p = core.passages(spark, tables_dir)
    parts = [
        orphans("person_department", persons.select(F.col("department_id").alias("_ref")), ids("department")),
        orphans("passcard_person", cards.select(F.col("person_id").alias("_ref")), ids("person")),
        orphans("location_gate", locs.select(F.col("gate_id").alias("_ref")), ids("gate")),
        orphans("department_parent", depts.select(F.col("parent_id").alias("_ref")), ids("department")),
        orphans("passage_gate", p.select(F.col("dm_gate_key").cast("string").alias("_ref")), ids("gate")),
        orphans("passage_card", p.select(F.col("dm_passcard_key").cast("string").alias("_ref")), ids("passcard")),
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def daily_site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per UTC day: messages, accepted, passages, facts, errors,
    cards and people.

    Two aggregates: messages by publish day; staged passages by event day,
    where passages, facts, errors, distinct cards and distinct people are
    conditional counts of the same rows (people through each fact's card
    holder at that time)."""
    from turnstile.plans.activity import facts_with_holder

    c = core.classified_messages(spark, tables_dir)
    by_publish = c.groupBy(F.to_date("publish_time").alias("day")).agg(
        F.count("*").alias("messages"), F.count_if(F.col("accepted")).alias("accepted"))
    staged = core.staged_facts(spark, tables_dir, card_columns={"person_key": "dm_person_id"}).filter(
        F.col("timestamp").isNotNull()).withColumn("cause", fx.error_cause())
    is_fact = F.col("cause").isNull()
    with_holder = facts_with_holder(spark, tables_dir, staged)
    by_event = with_holder.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("passages"), F.count_if(is_fact).alias("facts"), F.count_if(~is_fact).alias("errors"),
        F.count_distinct(F.when(is_fact, F.col("dm_passcard_key"))).alias("cards"),
        F.count_distinct(F.when(is_fact, F.col("person_key"))).alias("persons"))
    out = by_publish.join(by_event, "day", "full")
    cols = ["messages", "accepted", "passages", "facts", "errors", "cards", "persons"]
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
