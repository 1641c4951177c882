"""Dimension loads and reports over dimension history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.cells import floor_zone, format_phone as phone_format, room_floor
from turnstile.functions.hashing import row_hash, surrogate_key
from turnstile.functions.timekeys import epoch_to_ntz, export_epoch
from turnstile.operators import dimensions as dims
from turnstile.operators import scd
from turnstile.operators.hierarchy import walk_to_root
from turnstile.plans import core

# ------------------------------------------------------------- loads


def load_gate_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All gate snapshot files as the gate dimension (type 2)."""
    return core.dimension(spark, tables_dir, "gate")


def load_department_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All department snapshot files as the department dimension (type 2)."""
    return core.dimension(spark, tables_dir, "department")


def load_person_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All person snapshot files as the person dimension (type 2 plus the
    previous department, type 3)."""
    return core.dimension(spark, tables_dir, "person")


def load_location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All location snapshot files as the location dimension (type 2)."""
    return core.dimension(spark, tables_dir, "location")


def load_passcard_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passcard batches in one run; lines of unknown owners are set aside."""
    return core.dimension(spark, tables_dir, "passcard")


# ------------------------------------------------------------- staging


def stage_person_run(spark: SparkSession, tables_dir: str,
                     file_name: str = "persons/persons_1771653600_updated_1772949600.csv") -> DataFrame:
    """One person file staged: a row per key with its cells and change hash."""
    lines = core.snapshot_lines(spark, tables_dir, "person").filter(F.col("file_name") == file_name)
    cells = list(dims.PERSON_TRACKED)
    hashed = lines.filter(F.col("id").isNotNull()).withColumn("hash_key", row_hash([F.col(c) for c in cells]))
    return hashed.groupBy(F.col("id").alias("person_key")).agg(
        F.max_by(F.struct(*cells, "hash_key"), "hash_key").alias("r")).select("person_key", "r.*")


def conform_passcard_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passcard batch lines renamed and typed to the dimension's columns."""
    lines = core.snapshot_lines(spark, tables_dir, "passcard")
    return lines.select(
        "file_name",
        F.col("id").try_cast("long").alias("passcard_key"),
        F.col("person_id").alias("dm_person_id"),
        F.col("security_id").try_cast("long").alias("dm_security_id"),
        F.col("start_date").try_cast("long").alias("start_date"),
        F.coalesce(F.col("expires_at").try_cast("long"), F.lit(dims.OPEN_EXPIRY).cast("long")).alias("expires_at"))


def latest_card_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per card across overlapping batches: the newest file wins,
    then the greatest change hash."""
    lines = core.snapshot_lines(spark, tables_dir, "passcard")
    h = row_hash([F.col("person_id"), F.col("security_id"), F.col("start_date"), F.col("expires_at")])
    ranked = lines.select("*", export_epoch("file_name").alias("_epoch"), h.alias("_hash"))
    cells = ["file_name", "person_id", "security_id", "start_date", "expires_at"]
    return ranked.groupBy(F.col("id").alias("passcard_key")).agg(
        F.max_by(F.struct(*cells), F.struct("_epoch", "_hash")).alias("r"),
        F.count("*").alias("lines_seen")).select("passcard_key", "r.*", "lines_seen")


def tracked_row_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change hash of every gate snapshot line."""
    g = core.snapshot_lines(spark, tables_dir, "gate")
    return g.select("file_name", F.col("id").alias("gate_key"),
                    row_hash([F.col("contact_information"), F.col("state"), F.col("throughput")]).alias("hash_id"))


def version_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surrogate each gate of each file gets if a version opens then."""
    g = core.snapshot_lines(spark, tables_dir, "gate").select("file_name", F.col("id").alias("gate_key")).distinct()
    start = epoch_to_ntz(export_epoch("file_name"))
    return g.select("file_name", "gate_key", start.alias("effective_start_date")).withColumn(
        "surrogate", surrogate_key("gate", F.col("gate_key"), F.col("effective_start_date")))


def detect_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gate of each file labelled new, changed or unchanged against the
    dimension as it stood just before that file.

    The open version's hash before a file is the key's hash in the latest
    earlier file that held it, so one window per key answers for all files.
    """
    staged = scd.stage_lines(core.snapshot_lines(spark, tables_dir, "gate"), dims.GATE)
    w = Window.partitionBy("gate_key").orderBy("file_time", "file_name")
    before = F.lag("hash_id").over(w)
    return staged.select(
        "file_name", "gate_key",
        F.when(before.isNull(), F.lit("new")).when(before != F.col("hash_id"), F.lit("changed"))
        .otherwise(F.lit("unchanged")).alias("change"))


# ------------------------------------------------------------- cells


def room_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor and zone derived from each location line's room number."""
    loc = core.snapshot_lines(spark, tables_dir, "location")
    room = F.col("room_number").try_cast("long")
    derived = room_floor(room)
    return loc.select("file_name", F.col("id").alias("location_key"), room.alias("room_number"),
                      derived.alias("derived_floor"), floor_zone(derived).alias("zone"),
                      (F.col("floor").try_cast("long") == derived).alias("floor_matches"))


def format_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person phone numbers normalised to ddd-ddd-dddd with a validity flag."""
    p = core.snapshot_lines(spark, tables_dir, "person")
    formatted, valid = phone_format(F.col("phone"))
    return p.select("file_name", F.col("id").alias("person_key"), "phone",
                    formatted.alias("formatted_phone"), valid.alias("phone_valid"))


# ------------------------------------------------------------- history reports


def resolve_parent_surrogate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person version with its department's current surrogate."""
    persons = core.dimension(spark, tables_dir, "person")
    depts = core.current(core.dimension(spark, tables_dir, "department")).select(
        F.col("department_key").alias("_dk"), "dm_department_id")
    return persons.join(depts, F.col("current_dm_department_id") == F.col("_dk"), "left").select(
        "dm_person_id", "person_key", F.col("current_dm_department_id").alias("department_key"), "dm_department_id")


def dimension_as_of_snapshot(spark: SparkSession, tables_dir: str,
                             instant: str = "2026-03-20 00:00:00") -> DataFrame:
    """The gate dimension as it stood at ``instant`` (zone-less UTC)."""
    g = core.dimension(spark, tables_dir, "gate")
    t = F.lit(instant).cast("timestamp_ntz")
    return g.filter((F.col(scd.START) <= t) & (F.col(scd.END).isNull() | (t < F.col(scd.END)))).select(
        "gate_key", "dm_gate_id", "contact_information", "state", "throughput", "effective_start_date")


LOCATION_TRACKED = ["dm_building_id", "dm_security_id", "dm_gate_id", "room_number", "floor", "description"]


def dimension_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each location version after the first, the attributes that changed."""
    loc = core.dimension(spark, tables_dir, "location")
    w = Window.partitionBy("location_key").orderBy(scd.START)
    with_prev = loc.select("location_key", scd.START, *LOCATION_TRACKED,
                           *[F.lag(c).over(w).alias(f"_p_{c}") for c in LOCATION_TRACKED],
                           F.lag(scd.START).over(w).alias("_p_start"))
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c))
                                 for c in LOCATION_TRACKED]), lambda x: x.isNotNull())
    return with_prev.filter(F.col("_p_start").isNotNull()).select(
        "location_key", scd.START, changed.alias("changed_columns"))


def salary_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every salary change in person history with old and new amounts."""
    p = core.dimension(spark, tables_dir, "person")
    w = Window.partitionBy("person_key").orderBy(scd.START)
    x = p.select("person_key", scd.START, F.col("salary").alias("new_salary"),
                 F.lag("salary").over(w).alias("old_salary"), F.row_number().over(w).alias("_n"))
    return x.filter((F.col("_n") > 1) & ~F.col("old_salary").eqNullSafe(F.col("new_salary"))).select(
        "person_key", scd.START, "old_salary", "new_salary",
        (F.col("new_salary") - F.col("old_salary")).alias("change_amount"))


def department_headcount_as_of(spark: SparkSession, tables_dir: str, first_day: str = "2026-03-01",
                               last_day: str = "2026-03-31") -> DataFrame:
    """Headcount per department at the start of each day in the window.

    Each version expands to the days whose midnight it covers (a bounded
    generator per version, never a cross join with a calendar)."""
    p = core.dimension(spark, tables_dir, "person").filter(F.col("current_dm_department_id").isNotNull())
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    start_day = F.to_date(F.col(scd.START))
    first = F.greatest(lo, F.when(F.col(scd.START) == start_day.cast("timestamp_ntz"), start_day)
                       .otherwise(F.date_add(start_day, 1)))
    end_ntz = F.col(scd.END)
    last_covered = F.when(end_ntz.isNull(), hi).otherwise(
        F.when(end_ntz == F.to_date(end_ntz).cast("timestamp_ntz"), F.date_sub(F.to_date(end_ntz), 1))
        .otherwise(F.to_date(end_ntz)))
    last = F.least(hi, last_covered)
    days = p.select("person_key", F.col("current_dm_department_id").alias("department_key"), "end_date",
                    F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array()))
                    .alias("as_of_date"))
    active = days.filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("as_of_date")))
    return active.groupBy("as_of_date", "department_key").agg(F.count_distinct("person_key").alias("headcount"))


def department_hierarchy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ancestor chain, depth, root and status (ok, orphan, cycle) of each
    current department."""
    d = core.current(core.dimension(spark, tables_dir, "department")).select("department_key", "parent_id")
    return walk_to_root(d, "department_key", "parent_id")


def passcard_expiry_window(spark: SparkSession, tables_dir: str, first: int = 20260401,
                           last: int = 20260430, reference_day: str = "2026-03-31") -> DataFrame:
    """Current passcards expiring in the window, with days left."""
    c = core.current(core.dimension(spark, tables_dir, "passcard"))
    exp_date = F.to_date(F.col("expires_at").cast("string"), "yyyyMMdd")
    return c.filter(F.col("expires_at").between(first, last)).select(
        "passcard_key", "dm_person_id", "expires_at",
        F.datediff(exp_date, F.lit(reference_day).cast("date")).alias("days_left"))


def card_holder_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current passcards with their holder's current name, department and position."""
    cards = core.current(core.dimension(spark, tables_dir, "passcard"))
    persons = core.current(core.dimension(spark, tables_dir, "person")).select(
        F.col("person_key").alias("_pk"), "name", "surname",
        F.col("current_dm_department_id").alias("department_key"), "dm_position_id")
    positions = dims.seed_dimension(spark, "dm_position").select(
        F.col("id").cast("string").alias("_pos"), F.col("name").alias("position_name"))
    j = cards.join(persons, F.col("dm_person_id") == F.col("_pk"), "left").join(
        positions, F.col("dm_position_id") == F.col("_pos"), "left")
    return j.select("passcard_key", F.col("dm_person_id").alias("person_key"), "name", "surname", "department_key",
                    "position_name", "dm_security_id", "expires_at")


def gate_location_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current locations with the current state and capacity of their gate."""
    loc = core.current(core.dimension(spark, tables_dir, "location"), "flag")
    gates = core.current(core.dimension(spark, tables_dir, "gate"), "flag").select(
        F.col("gate_key").alias("_gk"), F.col("state").alias("gate_state"), F.col("throughput").alias("capacity"))
    j = loc.join(gates, F.col("dm_gate_id") == F.col("_gk"), "left")
    return j.select("location_key", F.col("dm_gate_id").alias("gate_key"), F.col("_gk").isNotNull().alias("gate_known"),
                    "gate_state", "capacity", "dm_building_id", "dm_security_id", "room_number", "floor", "description")


def _overlapping_pairs(d: DataFrame, key: str) -> DataFrame:
    """Per key, the number of version pairs whose ``[start, end)`` ranges
    intersect, by a sweep: each non-empty range is a +1 at its start and a -1
    at its end (ends first on ties), and a range meets as many earlier ones
    as are open when it starts.  Exact, and no pairs are emitted."""
    s, e = F.col(scd.START), F.col(scd.END)
    ranges = d.filter(e.isNull() | (e > s)).select(key, s.alias("s"), e.alias("e"))
    events = ranges.select(key, F.col("s").alias("t"), F.lit(1).alias("step"), F.lit(1).alias("kind")).unionByName(
        ranges.filter(F.col("e").isNotNull()).select(key, F.col("e").alias("t"), F.lit(-1).alias("step"),
                                                     F.lit(0).alias("kind")))
    w = (Window.partitionBy(key).orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    open_before = F.coalesce(F.sum("step").over(w), F.lit(0))
    return events.withColumn("_open", open_before).filter(F.col("kind") == 1).groupBy(key).agg(
        F.sum("_open").alias("overlaps"))


def scd_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four checks on each of the five dimensions; all zero when loads are
    right: keys without exactly one open version, intersecting version pairs,
    flags that disagree with the range end, and empty ranges."""
    out = None
    for entity in ("person", "department", "gate", "location", "passcard"):
        spec = dims.SPECS[entity]
        d = core.dimension(spark, tables_dir, entity)
        key, flag = spec.key_name, spec.flag_name
        s, e = F.col(scd.START), F.col(scd.END)
        is_open_flag = F.coalesce(F.col(flag) == "Y", F.lit(False))
        per_key = d.groupBy(key).agg(
            F.count_if(e.isNull()).alias("open"),
            F.count_if(is_open_flag != e.isNull()).alias("flag_mismatch"),
            F.count_if(e.isNotNull() & (e <= s)).alias("empty_range"))
        per_key = per_key.join(_overlapping_pairs(d, key), key, "left")
        totals = per_key.agg(
            F.count_if(F.col("open") != 1).alias("open_versions"),
            F.sum("overlaps").alias("overlaps"),
            F.sum("flag_mismatch").alias("flag_mismatch"),
            F.sum("empty_range").alias("empty_range"))
        rows = totals.select(F.lit(entity).alias("dimension"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations"))
            for c in ("open_versions", "overlaps", "flag_mismatch", "empty_range")])).alias("r")).select(
            "dimension", "r.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def dimension_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that each snapshot file opens in its dimension, with the keys
    it adds, changes, repeats and leaves out, to watch churn in the exports."""
    out = None
    for entity, spec in dims.SPECS.items():
        lines = core.snapshot_lines(spark, tables_dir, entity)
        accepted = core.passcard_lines_with_known_owner(spark, tables_dir) if entity == "passcard" else lines
        counts = scd.file_counts(lines, accepted, spec)
        out = counts if out is None else out.unionByName(counts)
    return out
