"""Upkeep of a loaded warehouse: scheduled loads with their audit, snapshots
that arrive late, passages that failed to load, lines that were set aside, and
the data of people who left.

The functions that take ``root`` work on the warehouse stored there and may be
repeated after a stop at any point.  The others build a warehouse from the
tables in ``tables_dir`` first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.hashing import row_hash
from turnstile.functions.packing import packed, unpacked
from turnstile.functions.timekeys import date_key, export_epoch
from turnstile.operators import dimensions as dims
from turnstile.operators import facts as fx
from turnstile.operators import messages as msg
from turnstile.operators import scd
from turnstile.operators.rejects import set_aside
from turnstile.plans import core, warehouse
from turnstile.session import scratch_dir
from turnstile.sources import files, tables
from turnstile.sources import warehouse as wh
from turnstile.streaming import jobs

PERSONAL = ("name", "surname", "phone", "salary")
RUN_SCHEMA = ("run_id string, run_number int, arrived bigint, facts bigint, errors bigint, missed bigint, "
              "days_touched bigint, mark_after timestamp")


def _refresh_marts(spark: SparkSession, root: str) -> None:
    warehouse.refresh_throughput(spark, root)
    warehouse.refresh_analysis(spark, root)


# ------------------------------------------------------------------ scheduled loads


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """What each scheduled load brought, one row for each run."""
    if not files.exists(spark, wh.table_path(root, "target", "fact_run_log")):
        return spark.createDataFrame([], RUN_SCHEMA)
    return wh.read(spark, root, "target", "fact_run_log", RUN_SCHEMA)


def load_arrivals(spark: SparkSession, root: str, arrived: DataFrame, run_number: int, run_id: str,
                  lookback_hours: int = 24) -> None:
    """Load the passages that arrived since the last run, and log their counts.

    Passages older than the newest fact before the run, less the lookback, are
    missed.  That mark comes from the log, so a run repeated after a stop decides
    as it did before; passages it already stored are left alone.  A run that is
    in the log does nothing.
    """
    log = run_log(spark, root)
    mark, done = log.agg(F.unix_micros(F.max("mark_after")), F.max((F.col("run_number") == run_number).cast("int"))).first()
    if done:
        return
    due = F.lit(True)
    if mark is not None:
        since = F.timestamp_micros(F.lit(mark - lookback_hours * 3_600_000_000))
        due = F.col("timestamp").isNull() | (F.col("timestamp") > since)
    gates, cards = (warehouse.dimension_table(spark, root, e) for e in ("gate", "passcard"))
    wh.overwrite(fx.enrich(arrived.select(*fx.LANDING_COLUMNS), gates, cards).withColumn("due", due), root, "staging", "fk_passage")
    staged = wh.read(spark, root, "staging", "fk_passage")
    facts, errors = fx.split_unresolved(staged.where("due"))
    errors = errors.withColumn("dm_date_id", date_key("timestamp"))

    warehouse.log_touched_days(facts, root, run_id)
    # Only ids meet, on days that the run has.  Stored, those found again are few and meet the facts without moving these.
    touched = [r[0] for r in facts.select("dm_date_id").distinct().collect()]
    stored = warehouse.read_table(spark, root, "target", "fk_passage").where(F.col("dm_date_id").isin(*touched))
    ids = [rows.select(packed("id").alias("_id"), F.col("dm_date_id").alias("_day")) for rows in (facts, stored)]
    wh.overwrite(ids[0].join(ids[1], ["_id", "_day"], "left_semi"), root, "staging", "stored_again")
    again = wh.read(spark, root, "staging", "stored_again").select(unpacked("_id").alias("id"), F.col("_day").alias("dm_date_id"))
    facts = facts.join(again, ["id", "dm_date_id"], "left_anti")
    failed = warehouse.read_table(spark, root, "target", "error_fk_passage").select("id")
    wh.append(facts, root, "target", "fk_passage", "dm_date_id")
    wh.append(errors.join(failed, "id", "left_anti"), root, "target", "error_fk_passage", "dm_date_id")
    _refresh_marts(spark, root)

    is_fact = F.col("due") & fx.error_cause().isNull()
    newest = F.max(F.when(is_fact, F.col("timestamp")))
    before = F.lit(None).cast("timestamp") if mark is None else F.timestamp_micros(F.lit(mark))
    counts = staged.agg(
        F.count("*").alias("arrived"), F.count_if(is_fact).alias("facts"),
        F.count_if(F.col("due") & fx.error_cause().isNotNull()).alias("errors"), F.count_if(~F.col("due")).alias("missed"),
        F.count_distinct(F.when(is_fact, F.col("dm_date_id"))).alias("days_touched"),
        F.greatest(newest, before).alias("mark_after"))
    wh.append(counts.select(F.lit(run_id).alias("run_id"), F.lit(run_number).cast("int").alias("run_number"), "*"),
              root, "target", "fact_run_log")


def audited_incremental_loads(spark: SparkSession, tables_dir: str, cutoffs: tuple[str, ...] = (
        "2026-03-08", "2026-03-15", "2026-03-22", "2026-03-29")) -> DataFrame:
    """Loads passages in successive runs, split by publish time at ``cutoffs``,
    and returns what each run loaded, rejected or missed."""
    root = scratch_dir(spark, "runs")
    warehouse.ensure_layout(spark, root)
    for entity in ("person", "passcard", "gate"):
        warehouse.load_entity(spark, root, entity, core.snapshot_lines(spark, tables_dir, entity), "run-0")
    number = F.lit(1)
    for cutoff in cutoffs:
        number += (F.col("publish_time") >= F.lit(cutoff).cast("timestamp")).cast("int")
    arrivals = core.passages(spark, tables_dir).withColumn("run_number", number)
    wh.append(arrivals, root, "landing", "arrivals", "run_number")
    arrivals = spark.read.schema(arrivals.schema).parquet(wh.table_path(root, "landing", "arrivals"))
    for run in range(1, len(cutoffs) + 2):
        load_arrivals(spark, root, arrivals.where(F.col("run_number") == run).drop("run_number"), run, f"run-{run}")
    return run_log(spark, root).drop("run_id")


# ------------------------------------------------------------------ late snapshots


def changed_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """The times in which a gate has another version in ``after`` than in
    ``before``, with both versions."""
    lasting = F.col(scd.END).isNull() | (F.col(scd.END) > F.col(scd.START))
    names = ("old_dm_gate_id", "new_dm_gate_id")
    starts = [gates.where(lasting).select("gate_key", scd.START, F.col("dm_gate_id").alias(name)) for gates, name in zip((before, after), names)]
    by_gate = Window.partitionBy("gate_key").orderBy(scd.START)
    met = starts[0].join(starts[1], ["gate_key", scd.START], "full")
    return met.select("gate_key", scd.START, F.lead(scd.START).over(by_gate).alias(scd.END),
                      *[F.last(name, ignorenulls=True).over(by_gate).alias(name) for name in names]).where(
        ~F.col(names[0]).eqNullSafe(F.col(names[1])))


def apply_late_gates(spark: SparkSession, root: str, lines: DataFrame, run_id: str) -> DataFrame:
    """Load gate snapshot lines older than others already loaded.

    The gate history is built anew from all landed lines, as if the files had
    come in order; versions that keep their start keep their id.  Stored passages
    from the times in which a gate's version changes get the new one, or leave the
    error table, and the marts of their days are rebuilt.  Returns these passages
    with the old and the new version; loading the same lines again returns none.
    """
    spec = dims.SPECS["gate"]
    warehouse.enforce_required(lines, "gate")
    wh.append(lines.withColumn("run_id", F.lit(run_id)), root, "landing", "dm_gate_lines", "run_id")
    landed = wh.read(spark, root, "landing", "dm_gate_lines").drop("run_id")
    versions = scd.apply_snapshots(scd.stage_lines(landed, spec), spec)
    wh.overwrite(versions.select(*dims.table_columns("gate"), "opened_by"), root, "staging", "dm_gate_rebuilt")
    rebuilt = wh.read(spark, root, "staging", "dm_gate_rebuilt")
    wh.overwrite(changed_versions(warehouse.dimension_table(spark, root, "gate"), rebuilt), root, "staging", "gate_changes")
    changes = wh.read(spark, root, "staging", "gate_changes")
    # stored by themselves, the keys are small enough to pick passages without moving these
    wh.overwrite(changes.select(F.col("gate_key").alias("_gate")).distinct(), root, "staging", "changed_gates")
    keys = wh.read(spark, root, "staging", "changed_gates")

    def of_changed(passages: DataFrame) -> DataFrame:
        """The passages of gates that change, with both versions if they change at the time."""
        own = passages.join(keys, fx.gate_key_text() == F.col("_gate"), "left_semi")
        return fx.lookup_as_of(own, changes, fx.gate_key_text(), "gate_key", "new_dm_gate_id", "new_dm_gate_id",
                               also={"_before": "old_dm_gate_id", "_since": scd.START})

    fact = warehouse.read_table(spark, root, "target", "fk_passage")
    errors = warehouse.read_table(spark, root, "target", "error_fk_passage")
    first_day = changes.agg(date_key(F.min(scd.START))).first()[0]
    columns = ["id", "dm_gate_key", "timestamp"]
    held = of_changed(fact.where(F.col("dm_date_id") >= F.lit(first_day)).select(*columns, "dm_gate_id")).withColumnRenamed("dm_gate_id", "old_dm_gate_id")
    failed = of_changed(errors.select(*columns, "cause")).withColumn("old_dm_gate_id", F.when(F.col("cause") != "unresolved_gate", F.col("_before")))
    columns += ["old_dm_gate_id", "new_dm_gate_id"]
    moved = held.where("_since is not null").select(*columns).unionByName(failed.where("_since is not null").select(*columns))
    wh.overwrite(moved.where(~F.col("old_dm_gate_id").eqNullSafe(F.col("new_dm_gate_id"))), root, "staging", "gate_corrections")
    moved = wh.read(spark, root, "staging", "gate_corrections")

    days = [r[0] for r in moved.select(date_key("timestamp")).distinct().collect()]
    if days:
        # The history is stored after the passages: a repeated load finds what a stopped one left.
        facts = fact.where(F.col("dm_date_id").isin(*days))
        others = facts.join(keys, fx.gate_key_text() == F.col("_gate"), "left_anti")
        corrected = of_changed(facts).withColumn("dm_gate_id", F.coalesce("new_dm_gate_id", "dm_gate_id"))
        retried = fx.enrich(errors.where(F.col("dm_date_id").isin(*days)).select(*fx.LANDING_COLUMNS), rebuilt,
                            warehouse.dimension_table(spark, root, "passcard"))
        rows = [part.select(*fx.FACT_COLUMNS) for part in (others, corrected, retried)]
        warehouse.store_resolved(reduce(DataFrame.unionByName, rows), root, run_id, days)
    wh.write_versioned(rebuilt, root, "target", "dm_gate")
    _refresh_marts(spark, root)
    return moved


def apply_late_gate_snapshot(spark: SparkSession, tables_dir: str, late_day: str = "2026-03-16") -> DataFrame:
    """Loads all but the gate files exported on ``late_day``, then those, and
    returns the passages whose gate version this corrects."""
    root = scratch_dir(spark, "late-gates")
    lines = core.snapshot_lines(spark, tables_dir, "gate")
    is_late = F.to_date(F.timestamp_seconds(export_epoch("file_name"))) == F.lit(late_day).cast("date")
    warehouse.refresh_warehouse_at(spark, root, tables_dir, "run-1", {"gate": lines.where(~is_late)})
    return apply_late_gates(spark, root, lines.where(is_late), "run-2")


# ------------------------------------------------------------------ retries


def _from_the_start(dimension: DataFrame, key: str) -> DataFrame:
    """The dimension with each key's first version valid at all earlier times."""
    first = dimension.groupBy(F.col(key).alias("_key")).agg(F.min(scd.START).alias("_first"))
    start = F.when(F.col(scd.START) == F.col("_first"), F.lit("0001-01-01").cast("timestamp_ntz")).otherwise(F.col(scd.START))
    return dimension.join(first, F.col(key) == F.col("_key")).withColumn(scd.START, start).drop("_key", "_first")


def retry_failed(spark: SparkSession, root: str, raw: DataFrame, run_id: str) -> DataFrame:
    """Load what failed before: dead letters whose numbers were only mistyped,
    and passages older than the first export of their gate or card.

    Only messages that gave no fact are parsed again, from the raw table ``raw``.
    Recovered passages join the fact and leave the error table; the rest stays
    where it is, with its reason.  Returns the recovered facts with the table
    that held them (``source``); a repeated retry returns none.
    """
    fact = warehouse.read_table(spark, root, "target", "fk_passage")
    landed = warehouse.read_table(spark, root, "landing", "fk_passage")
    dead = jobs.read_dead_letters(spark, wh.table_path(root, "landing", "dead_letters"))
    failed = dead.select("message_id").union(landed.join(fact, "id", "left_anti").select("message_id")).distinct()
    # stored, since asking a plan with joins for its partitions, as spreading does, runs the joins
    wh.overwrite(raw.join(failed, "message_id", "left_semi"), root, "staging", "failed_messages")
    parsed = msg.parse_messages(tables.spread(wh.read(spark, root, "staging", "failed_messages")), mistyped=True)
    passages = msg.distinct_passages(msg.split_valid(parsed)[0].join(fact, "id", "left_anti"))
    staged = fx.enrich(passages, _from_the_start(warehouse.dimension_table(spark, root, "gate"), "gate_key"),
                       _from_the_start(warehouse.dimension_table(spark, root, "passcard"), "passcard_key"))
    recovered, _ = fx.split_unresolved(staged)
    known = landed.select("id", F.lit("error_table").alias("source")).distinct()
    wh.overwrite(recovered.join(known, "id", "left").fillna("dead_letter", "source"), root, "staging", "retried")
    recovered = wh.read(spark, root, "staging", "retried")

    facts = recovered.drop("source")
    warehouse.log_touched_days(facts, root, run_id)
    wh.append(facts, root, "target", "fk_passage", "dm_date_id")
    clear_resolved_errors(spark, root)
    _refresh_marts(spark, root)
    return recovered


def clear_resolved_errors(spark: SparkSession, root: str) -> None:
    """Remove passages from the error table that the fact holds by now."""
    errors = warehouse.read_table(spark, root, "target", "error_fk_passage")
    resolved = errors.join(warehouse.read_table(spark, root, "target", "fk_passage").select("id"), "id", "left_semi")
    days = resolved.select("dm_date_id").distinct()
    touched = errors.alias("e").join(days.alias("d"), F.col("e.dm_date_id").eqNullSafe(F.col("d.dm_date_id")), "left_semi")
    wh.overwrite(touched.join(resolved.select("id"), "id", "left_anti"), root, "staging", "error_fk_passage")
    wh.overwrite_days(wh.read(spark, root, "staging", "error_fk_passage"), root, "target", "error_fk_passage",
                      [r[0] for r in days.collect()])


def retry_failed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads everything once, then retries what failed and returns the facts
    recovered."""
    root = scratch_dir(spark, "retry")
    warehouse.refresh_warehouse_at(spark, root, tables_dir, "run-1")
    return retry_failed(spark, root, tables.read_table(spark, tables_dir, tables.MESSAGES), "run-2").select(
        *fx.FACT_COLUMNS, "source")


# ------------------------------------------------------------------ lines set aside


def quarantine_snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot line that the dimension loads set aside, with the reason,
    as kept in the reject table."""
    root = scratch_dir(spark, "rejects")
    for entity, spec in dims.SPECS.items():
        owners = core.known_person_ids(spark, tables_dir) if entity == "passcard" else None
        lines = set_aside(core.snapshot_lines(spark, tables_dir, entity), spec, owners)
        wh.append(lines, root, "landing", "set_aside_lines")
    return wh.read(spark, root, "landing", "set_aside_lines")


# ------------------------------------------------------------------ erasure


def departed(persons: DataFrame, until: str) -> DataFrame:
    """Keys of the people whose current version ends by the day ``until``."""
    return core.current(persons).where(F.col("end_date") <= F.lit(until).cast("date")).select(
        F.col("person_key").alias("_left")).distinct()


def _erased(rows: DataFrame, key: str | Column, left: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """``rows`` with ``changes`` made where ``key`` is one of ``left``, and a flag."""
    marked = rows.join(left.withColumn("erased", F.lit(True)), (F.col(key) if isinstance(key, str) else key) == F.col("_left"), "left").drop("_left").withColumn(
        "erased", F.coalesce("erased", F.lit(False)))
    return marked.withColumns({c: F.when(F.col("erased"), new).otherwise(F.col(c)) for c, new in changes.items()})


def erase_departed(spark: SparkSession, root: str, until: str) -> DataFrame:
    """Erase name, surname, phone and salary of the people who left by ``until``
    from the stored person dimension, in all its versions, and from its landing
    and staging tables.

    Hashes that fingerprint the erased values give way to hashes of the version's
    id.  Nothing else changes, so passages still resolve.  A later snapshot that
    still names such a person brings the data back until the next erasure.
    Returns the dimension with the flag ``erased``.
    """
    persons = wh.read_versioned(spark, root, "target", "dm_person")
    wh.overwrite(departed(persons, until), root, "staging", "persons_left")
    left = wh.read(spark, root, "staging", "persons_left")
    nothing = {c: F.lit(None) for c in PERSONAL}
    in_dimension = nothing | {"hash_key": row_hash(["dm_person_id"])}
    in_staging = {"attrs": F.col("attrs").withField("name", F.lit(None).cast("string")).withField(
        "surname", F.lit(None).cast("string")).withField("phone", F.lit(None).cast("string")).withField(
        "salary", F.lit(None).cast("long")), "hash_key": row_hash(["person_key", "file_name"])}

    older = wh.finished_versions(spark, wh.table_path(root, "target", "dm_person"))
    current = wh.write_versioned(_erased(persons, "person_key", left, in_dimension).drop("erased"), root, "target", "dm_person")
    stored = [(path, "person_key", in_dimension, []) for path in older]
    # a line that was set aside has its key first among its cells
    set_aside = {"cells": F.transform("cells", lambda cell, i: F.when(i == 0, cell))}
    stored += [(wh.table_path(root, "landing", "dm_person_lines"), "id", nothing, ["run_id"]),
               (wh.table_path(root, "landing", "set_aside_lines"), F.when(F.col("entity") == "person", F.col("cells")[0]), set_aside, ["run_id"]),
               (wh.table_path(root, "staging", "dm_person"), "person_key", in_staging, [])]
    for path, key, changes, parts in stored:
        # A table cannot be overwritten while it is read.  The dynamic mode writes all new files before it swaps them in.
        wh.overwrite(_erased(spark.read.parquet(path), key, left, changes).drop("erased"), root, "staging", "erased_rows")
        wh.read(spark, root, "staging", "erased_rows").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic" if parts else "static").partitionBy(*parts).parquet(path)
    wh.overwrite(spark.createDataFrame([], "person_key string"), root, "staging", "erased_rows")
    return _erased(spark.read.parquet(current), "person_key", left, {})


def erase_departed_persons(spark: SparkSession, tables_dir: str, until: str = "2026-03-31") -> DataFrame:
    """Loads the person history, erases the data of people who left by
    ``until`` and returns the history."""
    root = scratch_dir(spark, "erasure")
    warehouse.ensure_layout(spark, root)
    warehouse.load_entity(spark, root, "person", core.snapshot_lines(spark, tables_dir, "person"), "run-1")
    hidden = ("start_date_id", "end_date_id", "hash_key")
    return erase_departed(spark, root, until).select(*[c for c in dims.PERSON_COLUMNS if c not in hidden], "erased")
