"""Warehouse jobs: layout, dimension loads, incremental fact load, mart
refresh, backfill, audit, export and the full refresh."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.timekeys import date_key
from turnstile.operators import dimensions as dims
from turnstile.operators import facts as fx
from turnstile.operators import marts
from turnstile.operators import messages as msg
from turnstile.operators import scd
from turnstile.operators.rejects import set_aside
from turnstile.plans import core
from turnstile.session import scratch_dir, use_utc
from turnstile.sources import files, inbox
from turnstile.sources import snapshot_csv as csv
from turnstile.sources import warehouse as wh
from turnstile.streaming import jobs

ENTITY_TABLE = {"department": "dm_department", "person": "dm_person", "passcard": "dm_passcard",
                "gate": "dm_gate", "location": "dm_location"}
LOAD_ORDER = ("department", "person", "passcard", "gate", "location")

FACT_SCHEMA = ("id string, dm_gate_key bigint, dm_gate_id string, dm_passcard_key bigint, dm_passcard_id string, "
               "dm_status_id bigint, dm_direction_id bigint, timestamp timestamp, dm_time_id string, dm_date_id bigint")
ERROR_SCHEMA = ("id string, dm_gate_key bigint, dm_passcard_key bigint, dm_status_id bigint, dm_direction_id bigint, "
                "timestamp timestamp, cause string, dm_date_id bigint")
THROUGHPUT_SCHEMA = "dm_gate_id string, gate_key string, timestamp timestamp, throughput bigint, dm_date_id bigint"
ANALYSIS_SCHEMA = ("gate_key string, passages bigint, granted bigint, denied bigint, errors bigint, entries bigint, "
                   "exits bigint, distinct_cards bigint, peak_minute bigint, minutes_over_capacity bigint, "
                   "dm_date_id bigint")
LOG_SCHEMA = "run_id string, seq bigint, dm_date_id bigint, rows bigint"
MART_LOG_SCHEMA = "mart string, seq bigint"
AUDIT_SCHEMA = "run_id string, stage string, outcome string, rows bigint"

# Partitioned and plain tables the warehouse needs: (layer, name, schema, partition column).
TABLES = [
    ("target", "fk_passage", FACT_SCHEMA, "dm_date_id"),
    ("target", "error_fk_passage", ERROR_SCHEMA, "dm_date_id"),
    ("target", "fact_load_log", LOG_SCHEMA, None),
    ("marts", "throughput_datamart", THROUGHPUT_SCHEMA, "dm_date_id"),
    ("marts", "gate_analysis_datamart", ANALYSIS_SCHEMA, "dm_date_id"),
    ("marts", "mart_refresh_log", MART_LOG_SCHEMA, None),
    ("landing", "load_audit", AUDIT_SCHEMA, None),
]


SCHEMAS = {name: schema for _, name, schema, _ in TABLES}
SCHEMAS["fk_passage_landing"] = ("message_id bigint, publish_time timestamp, id string, dm_gate_key bigint, "
                                 "dm_passcard_key bigint, dm_status_id bigint, dm_direction_id bigint, "
                                 "timestamp timestamp, event_date date")


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """A warehouse table read with its declared schema."""
    key = "fk_passage_landing" if (layer, name) == ("landing", "fk_passage") else name
    return wh.read(spark, root, layer, name, SCHEMAS.get(key))


# ------------------------------------------------------------------ layout


def ensure_layout(spark: SparkSession, root: str) -> DataFrame:
    """Create every layer and table that is missing; existing tables and
    their data are left untouched.  Returns what exists afterwards and
    whether this run created it."""
    use_utc(spark)
    report = []
    for layer, name, schema, part in TABLES:
        created = not wh.table_exists(spark, root, layer, name)
        if created:
            wh.create_empty(spark, root, layer, name, schema, part)
        report.append((layer, name, created))
    generated = {
        "dm_date": lambda: dims.build_calendar(spark),
        "dm_time": lambda: dims.build_clock(spark),
        **{seed: (lambda s=seed: dims.seed_dimension(spark, s)) for seed in dims.SEEDS},
    }
    for name, build in generated.items():
        created = not wh.table_exists(spark, root, "target", name)
        if created:
            build().write.mode("errorifexists").parquet(wh.table_path(root, "target", name))
        report.append(("target", name, created))
    for entity, table in ENTITY_TABLE.items():
        created = wh.read_versioned(spark, root, "target", table) is None
        if created:
            wh.write_versioned(empty_dimension(spark, entity), root, "target", table)
        report.append(("target", table, created))
    return spark.createDataFrame(report, "layer string, table_name string, created boolean")


# ------------------------------------------------------------------ dimensions

FOLDER = {"department": "departments", "person": "persons", "passcard": "passcards", "gate": "gates",
          "location": "locations"}


def empty_dimension(spark: SparkSession, entity: str) -> DataFrame:
    """A dimension with no versions, with the table's columns and types."""
    lines = spark.createDataFrame([], csv.text_schema(["file_name"] + csv.SNAPSHOT_COLUMNS[FOLDER[entity]]))
    return scd.apply_snapshots(scd.stage_lines(lines, dims.SPECS[entity]), dims.SPECS[entity]).select(
        *dims.table_columns(entity), "opened_by")


def required_columns(entity: str) -> list[str]:
    """Cells that must be filled before a snapshot line of ``entity`` loads."""
    return {"person": ["id"], "gate": ["id"], "location": ["id"],
            "passcard": ["id", "person_id", "security_id", "start_date"], "department": []}[entity]


def null_counts(lines: DataFrame, entity: str) -> DataFrame:
    """Per file and required column, the null cells; ``file_passes`` when a
    file has none in any required column.  One pass over the lines."""
    cols = required_columns(entity)
    if not cols:
        return lines.sparkSession.createDataFrame(
            [], "file_name string, column_name string, null_cells bigint, file_passes boolean")
    per_file = lines.groupBy("file_name").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = per_file.select("file_name", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_cells")) for c in cols])).alias("r")).select(
        "file_name", "r.*")
    passes = per_file.select("file_name", (F.greatest(*[F.col(c) for c in cols]) == 0).alias("file_passes")) \
        if len(cols) > 1 else per_file.select("file_name", (F.col(cols[0]) == 0).alias("file_passes"))
    return long.join(passes, "file_name")


class RequiredCellMissing(RuntimeError):
    pass


class MalformedFile(RuntimeError):
    pass


def enforce_required(lines: DataFrame, entity: str) -> int:
    """Count the lines and raise, before anything is written, when a
    required cell is null or (for lines read with a ``_malformed`` flag) a
    line is malformed; one pass over the lines."""
    cols = required_columns(entity)
    flagged = csv.MALFORMED in lines.columns
    checks = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    if flagged:
        checks.append(F.count_if(F.col(csv.MALFORMED)).alias(csv.MALFORMED))
    row = lines.agg(F.count("*").alias("_lines"), *checks).first()
    if flagged and row[csv.MALFORMED]:
        raise MalformedFile(f"{entity}: {row[csv.MALFORMED]} malformed lines")
    bad = {c: row[c] for c in cols if row[c]}
    if bad:
        raise RequiredCellMissing(f"{entity}: null required cells {bad}")
    return int(row["_lines"])


@dataclass
class LoadResult:
    """A dimension load: the new dimension (with ``opened_by``, the file that
    opened each version) and the number of snapshot lines read."""
    dimension: DataFrame
    lines_read: int


def load_entity(spark: SparkSession, root: str, entity: str, lines: DataFrame, run_id: str) -> LoadResult:
    """Check required cells, land snapshot lines with the run id, stage the
    run with its hash, apply it to the entity's dimension and store the new
    version.  Lines that the load sets aside are kept with the reason in
    ``landing/set_aside_lines``."""
    lines_read = enforce_required(lines, entity)
    # One task parses a whole CSV file.  Landing its lines spread out leaves the other steps to all tasks.
    landed = lines.drop(csv.MALFORMED)
    wh.replace_run(landed.repartition(*landed.columns), root, "landing", f"{ENTITY_TABLE[entity]}_lines", run_id)
    run = wh.read(spark, root, "landing", f"{ENTITY_TABLE[entity]}_lines").filter(F.col("run_id") == run_id).drop("run_id")
    spec, known = dims.SPECS[entity], None
    if entity == "passcard":
        persons = wh.read_versioned(spark, root, "target", "dm_person")
        known = (persons.select(F.col("person_key").alias("person_id")).distinct() if persons is not None
                 else spark.createDataFrame([], "person_id string"))
    wh.replace_run(set_aside(run, spec, known), root, "landing", "set_aside_lines", f"{run_id}/{entity}")
    if known is not None:
        run = run.join(known, "person_id", "left_semi")
    staged = scd.stage_lines(run, spec)
    wh.overwrite(staged, root, "staging", ENTITY_TABLE[entity])
    staged = wh.read(spark, root, "staging", ENTITY_TABLE[entity])
    current = wh.read_versioned(spark, root, "target", ENTITY_TABLE[entity])
    new = scd.apply_snapshots(staged, spec, current)
    cols = dims.table_columns(entity)
    folder = wh.write_versioned(new.select(*cols, "opened_by"), root, "target", ENTITY_TABLE[entity])
    return LoadResult(spark.read.parquet(folder), lines_read)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    path = wh.table_path(root, "target", "inbox_load_log")
    if not files.exists(spark, path):
        return spark.createDataFrame([], INBOX_LOG_SCHEMA)
    return spark.read.parquet(path)


INBOX_LOG_SCHEMA = ("file_name string, entity string, export_epoch bigint, lines_read bigint, "
                    "versions_opened bigint, run_id string, archived_name string")


def drain_inbox(spark: SparkSession, root: str, inbox_root: str, archive_root: str, run_id: str,
                max_files: int | None = None) -> DataFrame:
    """Load pending snapshot files one at a time until none is left.

    Files are routed by their first folder and loaded entity by entity
    (departments, persons, passcards, gates, locations), each entity's
    files in export order.  A file is checked for null required cells before
    anything is written; a failing file stays in the inbox and stops the
    later files of its entity, no others.  Files in unknown folders stay too and
    are listed in ``landing/inbox_unknown_folders``.  After a file loads, a row is added to the load log and the file
    is moved to ``processed_<name>`` under ``archive_root``.  A file already
    in the log is only archived, never reloaded, so a drain stopped at any
    point resumes where it left off.  ``max_files`` stops after that many
    loads.  Returns the load log with each file's load order."""
    ensure_layout(spark, root)
    routed = inbox.route(inbox.list_inbox(spark, inbox_root))
    wh.append(routed.filter(~F.col("known")).select("file_name", F.lit(run_id).alias("run_id")), root, "landing",
              "inbox_unknown_folders")
    present = routed.filter(F.col("known"))
    # only the log rows of files still in the inbox matter
    done = {r["file_name"] for r in load_log(spark, root).join(present, "file_name", "left_semi").select("file_name").collect()}
    todo = inbox.pending_order(present).collect()
    order = {f: i for i, f in enumerate(("departments", "persons", "passcards", "gates", "locations"))}
    todo.sort(key=lambda r: (order[r["entity"]], r["export_epoch"], r["file_name"]))
    entity_of_folder = {v: k for k, v in FOLDER.items()}
    loaded, stopped = 0, set()
    for r in todo:
        name = r["file_name"]
        if name in done:
            inbox.archive(spark, inbox_root, archive_root, name)
            continue
        if r["entity"] in stopped:
            continue
        if max_files is not None and loaded >= max_files:
            break
        entity = entity_of_folder[r["entity"]]
        lines = csv.read_snapshot_csv(spark, f"{inbox_root.rstrip('/')}/{name}", r["entity"], inbox_root,
                                      malformed="flag").withColumn("file_name", F.lit(name))
        try:
            result = load_entity(spark, root, entity, lines, f"{run_id}/{name}")
        except (RequiredCellMissing, MalformedFile):
            stopped.add(r["entity"])
            continue
        new, n_lines = result.dimension, result.lines_read
        opened = new.filter(F.col("opened_by") == name).count()
        row = spark.createDataFrame([(name, r["entity"], r["export_epoch"], n_lines, opened, run_id,
                                      inbox.ARCHIVE_PREFIX + name)], INBOX_LOG_SCHEMA)
        wh.append(row, root, "target", "inbox_load_log")
        inbox.archive(spark, inbox_root, archive_root, name)
        loaded += 1
    w = Window.partitionBy("entity").orderBy("export_epoch", "file_name")
    return load_log(spark, root).withColumn("load_order", F.row_number().over(w).cast("int"))


def dimension_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    d = wh.read_versioned(spark, root, "target", ENTITY_TABLE[entity])
    if d is None:
        raise RuntimeError(f"{ENTITY_TABLE[entity]} has not been loaded")
    return d.select(*dims.table_columns(entity))


# ------------------------------------------------------------------ facts


def _next_seq(spark: SparkSession, root: str) -> int:
    row = read_table(spark, root, "target", "fact_load_log").agg(F.max("seq")).first()
    return (row[0] or 0) + 1


def high_water(spark: SparkSession, root: str, layer: str, table: str, column: str = "timestamp"):
    """Newest value of ``column`` in a table (None when empty)."""
    return read_table(spark, root, layer, table).agg(F.max(column)).first()[0]


def log_touched_days(facts: DataFrame, root: str, run_id: str, days: list[int] | None = None) -> int:
    """Tell the marts which days a load changes: those of ``facts``, and ``days``.

    Call it before writing the facts: after a stop in between, the marts
    refresh days in vain rather than miss them."""
    spark = facts.sparkSession
    seq = _next_seq(spark, root)
    touched = facts.groupBy("dm_date_id").agg(F.count("*").alias("rows"))
    if days:
        touched = touched.unionByName(spark.createDataFrame([(d, 0) for d in days], "dm_date_id bigint, rows bigint"))
    log = touched.select(F.lit(run_id).alias("run_id"), F.lit(seq).cast("long").alias("seq"), "dm_date_id", "rows")
    wh.append(log, root, "target", "fact_load_log")
    return seq


def log_days(spark: SparkSession, root: str, run_id: str, days: list[int]) -> None:
    """Tell the marts that a load changes ``days``, where its rows a day are not
    counted.  Call it before the facts show, as above."""
    seq = _next_seq(spark, root)
    wh.append(spark.createDataFrame([(run_id, seq, day, None) for day in days], LOG_SCHEMA), root, "target", "fact_load_log")


def load_fact(spark: SparkSession, root: str, run_id: str, lookback_hours: int | None = 24,
              days: list[int] | None = None) -> dict:
    """Move landed passages into the fact and error tables.

    Incremental (``days`` None): read landing rows newer than the fact's
    high-water mark less ``lookback_hours`` (all rows when there is no mark
    or ``lookback_hours`` is None) plus rows without a time, skip ids already
    in the fact or error table, keep one row per id, resolve gate and card
    versions as of event time, and append complete rows to the fact and the
    rest to the error table, both partitioned by day.

    Backfill (``days`` given): rebuild exactly those days from all landed
    rows, replacing only their partitions in both tables.
    """
    use_utc(spark)
    landing = read_table(spark, root, "landing", "fk_passage")
    gates = dimension_table(spark, root, "gate")
    cards = dimension_table(spark, root, "passcard")
    fact = read_table(spark, root, "target", "fk_passage")
    errors = read_table(spark, root, "target", "error_fk_passage")
    if days is None:
        mark = high_water(spark, root, "target", "fk_passage")
        rows = landing
        if mark is not None and lookback_hours is not None:
            since = F.lit(mark) - F.make_dt_interval(hours=F.lit(lookback_hours))
            # Day predicates prune partitions; the time predicates are exact.
            since_day = F.to_date(since)
            rows = landing.filter(F.col("event_date").isNull() | (F.col("event_date") >= since_day)).filter(
                F.col("timestamp").isNull() | (F.col("timestamp") > since))
            seen = fact.filter(F.col("dm_date_id") >= date_key(since)).filter(F.col("timestamp") > since).select(
                "id").unionByName(errors.filter(F.col("dm_date_id").isNull() | (F.col("dm_date_id") >= date_key(since)))
                                  .filter(F.col("timestamp").isNull() | (F.col("timestamp") > since)).select("id"))
        else:
            seen = fact.select("id").unionByName(errors.select("id"))
        rows = rows.join(seen, "id", "left_anti")
    else:
        rows = landing
    passages = msg.distinct_passages(rows.drop("event_date"))
    if days is not None:
        # after the choice of a message: an id may have been sent again with another time
        passages = passages.filter(date_key("timestamp").isin(*days))
    staged = fx.enrich(passages.select(*fx.LANDING_COLUMNS), gates, cards)
    return {"seq": store_resolved(staged, root, run_id, days)}


def store_resolved(staged: DataFrame, root: str, run_id: str, days: list[int] | None = None) -> int:
    """Add resolved passages to the fact and error tables, or with ``days`` put
    them in place of what both hold for these days."""
    # Staging holds this run's resolved rows once: the fact, the error table
    # and the load log all read it, so nothing is recomputed against tables
    # this run is writing, and a lost executor re-reads instead of re-joining.
    wh.overwrite(staged, root, "staging", "fk_passage")
    staged = wh.read(staged.sparkSession, root, "staging", "fk_passage")
    facts, errs = fx.split_unresolved(staged)
    errs = errs.withColumn("dm_date_id", date_key("timestamp"))
    facts = facts.select(*[c for c in fx.FACT_COLUMNS if c != "dm_date_id"], "dm_date_id")
    seq = log_touched_days(facts, root, run_id, days or [])
    if days is None:
        wh.append(facts, root, "target", "fk_passage", "dm_date_id")
        wh.append(errs, root, "target", "error_fk_passage", "dm_date_id")
    else:
        wh.overwrite_days(facts, root, "target", "fk_passage", days)
        wh.overwrite_days(errs, root, "target", "error_fk_passage", days)
    return seq


# ------------------------------------------------------------------ marts


def _days_to_refresh(spark: SparkSession, root: str, mart: str) -> tuple[list[int], int | None]:
    done = read_table(spark, root, "marts", "mart_refresh_log").filter(F.col("mart") == mart).agg(F.max("seq")).first()[0]
    log = read_table(spark, root, "target", "fact_load_log")
    if done is not None:
        log = log.filter(F.col("seq") > done)
    rows = log.agg(F.collect_set("dm_date_id").alias("d"), F.max("seq").alias("s")).first()
    return sorted(d for d in (rows["d"] or []) if d is not None), rows["s"]


def refresh_throughput(spark: SparkSession, root: str) -> list[int]:
    """Recompute the throughput mart for every day touched by fact loads
    since its last refresh; only those day partitions are rewritten."""
    days, seq = _days_to_refresh(spark, root, "throughput")
    if days:
        f = read_table(spark, root, "target", "fk_passage").filter(F.col("dm_date_id").isin(*days))
        wh.overwrite_days(marts.gate_throughput(f), root, "marts", "throughput_datamart", days)
    if seq is not None:
        wh.append(spark.createDataFrame([("throughput", seq)], MART_LOG_SCHEMA), root, "marts", "mart_refresh_log")
    return days


def refresh_analysis(spark: SparkSession, root: str) -> list[int]:
    """Recompute the gate analysis mart for the touched days (after the
    throughput mart, whose minutes it reads)."""
    days, seq = _days_to_refresh(spark, root, "analysis")
    if days:
        f = read_table(spark, root, "target", "fk_passage").filter(F.col("dm_date_id").isin(*days))
        t = read_table(spark, root, "marts", "throughput_datamart").filter(F.col("dm_date_id").isin(*days))
        a = marts.gate_analysis(f, t, dimension_table(spark, root, "gate"))
        wh.overwrite_days(a, root, "marts", "gate_analysis_datamart", days)
    if seq is not None:
        wh.append(spark.createDataFrame([("analysis", seq)], MART_LOG_SCHEMA), root, "marts", "mart_refresh_log")
    return days


# ------------------------------------------------------------------ full refresh


def ingest_landing(spark: SparkSession, root: str, tables_dir: str) -> None:
    """Bring the landing table up to date from the message files (the
    streaming ingest run to completion; its checkpoint makes reruns no-ops)."""
    from turnstile.streaming.queries import message_stream
    stream = message_stream(spark, tables_dir)
    for q in jobs.ingest_events(stream, wh.table_path(root, "landing", "fk_passage"),
                                wh.table_path(root, "landing", "dead_letters"),
                                wh.table_path(root, "landing", "_ingest_checkpoint")):
        q.awaitTermination()


def refresh_warehouse_at(spark: SparkSession, root: str, tables_dir: str, run_id: str,
                         lines: dict[str, DataFrame] | None = None) -> DataFrame:
    """Layout, dimensions (department, person, passcard, gate, location),
    landing, fact and errors, their audit, then both marts; the first failure
    stops the refresh.  ``lines`` gives an entity's snapshot lines where not the
    whole table is to load.  Returns the row count of each stage's table."""
    ensure_layout(spark, root)
    for entity in LOAD_ORDER:
        own = (lines or {}).get(entity)
        load_entity(spark, root, entity, core.snapshot_lines(spark, tables_dir, entity) if own is None else own, run_id)
    ingest_landing(spark, root, tables_dir)
    load_fact(spark, root, run_id)
    record_audit(spark, root, run_id)
    refresh_throughput(spark, root)
    refresh_analysis(spark, root)
    counts = [(e, i + 1, dimension_table(spark, root, e).count()) for i, e in enumerate(LOAD_ORDER)]
    counts += [
        ("fact", 6, read_table(spark, root, "target", "fk_passage").count()),
        ("fact_errors", 7, read_table(spark, root, "target", "error_fk_passage").count()),
        ("throughput", 8, read_table(spark, root, "marts", "throughput_datamart").count()),
        ("analysis", 9, read_table(spark, root, "marts", "gate_analysis_datamart").count()),
    ]
    return spark.createDataFrame(counts, "stage string, stage_order int, table_rows bigint")


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full refresh into a new warehouse folder."""
    return refresh_warehouse_at(spark, scratch_dir(spark, "warehouse"), tables_dir, "run-1")


def ensure_warehouse_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates a warehouse twice over in a new folder: the first pass creates
    every table, the second finds them all present and creates nothing."""
    root = scratch_dir(spark, "layout")
    first = ensure_layout(spark, root).withColumnRenamed("created", "created_first_pass")
    second = ensure_layout(spark, root).select("layer", "table_name", F.col("created").alias("created_second_pass"))
    return first.join(second, ["layer", "table_name"])


def backfill_fact_days(spark: SparkSession, tables_dir: str, first_day: int = 20260310,
                       last_day: int = 20260312) -> DataFrame:
    """Rebuild the fact for the chosen days from all landed passages (late
    ones included) and refresh both marts for those days."""
    root = scratch_dir(spark, "backfill")
    refresh_warehouse_at(spark, root, tables_dir, "run-1")
    first, last = (datetime.strptime(str(day), "%Y%m%d") for day in (first_day, last_day))
    days = [int(f"{first + timedelta(n):%Y%m%d}") for n in range((last - first).days + 1)]
    load_fact(spark, root, "backfill", days=days)
    refresh_throughput(spark, root)
    refresh_analysis(spark, root)
    f = read_table(spark, root, "target", "fk_passage").filter(F.col("dm_date_id").between(first_day, last_day))
    return f.select("id", "dm_gate_id", "dm_passcard_id", "dm_status_id", "dm_direction_id", "timestamp",
                    "dm_date_id", "dm_time_id")


# ------------------------------------------------------------------ audit


def record_audit(spark: SparkSession, root: str, run_id: str) -> None:
    """Add what this load brought to ``landing/load_audit``, by stage and
    outcome.  Ingest counts are what the landing and dead-letter tables hold
    beyond earlier runs' counts; fact counts are the rows this load staged."""
    landed = read_table(spark, root, "landing", "fk_passage").select(F.lit("accepted").alias("outcome"))
    rejected = jobs.read_dead_letters(spark, wh.table_path(root, "landing", "dead_letters")).select("reason")
    before = read_table(spark, root, "landing", "load_audit").where("stage = 'ingest'").select("outcome", (-F.col("rows")).alias("n"))
    ingest = (landed.union(rejected).groupBy("outcome").agg(F.count("*").alias("n")).unionByName(before)
              .groupBy("outcome").agg(F.sum("n").alias("rows")).where("rows > 0"))
    staged = wh.read(spark, root, "staging", "fk_passage")
    fact = staged.groupBy(F.when(fx.error_cause().isNull(), "fact").otherwise("error").alias("outcome")).agg(
        F.count("*").alias("rows"))
    rows = ingest.withColumn("stage", F.lit("ingest")).unionByName(fact.withColumn("stage", F.lit("fact")))
    counted = [(run_id, r["stage"], r["outcome"], r["rows"]) for r in rows.collect()]  # one row for each outcome
    wh.append(spark.createDataFrame(counted, AUDIT_SCHEMA), root, "landing", "load_audit")


def audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stage and outcome: ingest (accepted or reject reason per
    message) and fact (fact or error per passage)."""
    c = core.classified_messages(spark, tables_dir)
    ingest = c.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")).agg(F.count("*").alias("rows"))
    staged = core.staged_facts(spark, tables_dir).withColumn("cause", fx.error_cause())
    fact = staged.groupBy(F.when(F.col("cause").isNull(), F.lit("fact")).otherwise(F.lit("error")).alias("outcome")).agg(
        F.count("*").alias("rows"))
    return (ingest.select(F.lit("ingest").alias("stage"), "outcome", "rows")
            .unionByName(fact.select(F.lit("fact").alias("stage"), "outcome", "rows")))


def load_audit_counts(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Audit counts written with the run id to an audit table, read back."""
    root = scratch_dir(spark, "audit")
    ensure_layout(spark, root)
    run_id = run_id or f"run-{uuid.uuid4().hex[:8]}"
    wh.append(audit_counts(spark, tables_dir).select(F.lit(run_id).alias("run_id"), "stage", "outcome", "rows"),
              root, "landing", "load_audit")
    return read_table(spark, root, "landing", "load_audit").filter(F.col("run_id") == run_id).select(
        "stage", "outcome", "rows")


# ------------------------------------------------------------------ files


def enforce_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells per file and required column, and whether each file passes."""
    out = None
    for entity in ("person", "gate", "location", "passcard"):
        part = null_counts(core.snapshot_lines(spark, tables_dir, entity), entity)
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = None
    for entity in LOAD_ORDER:
        n = core.snapshot_lines(spark, tables_dir, entity).select("file_name")
        names = n if names is None else names.unionByName(n)
    return names.distinct()


def list_pending_files(spark: SparkSession, tables_dir: str, loaded_before: str = "2026-03-10T00:00:00Z") -> DataFrame:
    """Snapshot files exported at or after ``loaded_before`` (earlier ones
    count as loaded), routed and ordered for loading."""
    use_utc(spark)
    routed = inbox.route(snapshot_file_names(spark, tables_dir))
    cutoff = F.unix_seconds(F.lit(loaded_before).cast("timestamp"))
    pending = routed.filter(F.col("export_epoch") >= cutoff)
    return inbox.pending_order(pending).select("file_name", "entity", "export_epoch", "pending_order")


def unpadded_date(c: str):
    """A date as yyyy-M-d without padding, the snapshot files' form."""
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(
        F.format_string("%d-%d-%d", F.year(c), F.month(c), F.dayofmonth(c)))


def person_export_records(current_persons: DataFrame) -> DataFrame:
    """Records of a person snapshot file for the current person versions:
    record 0 is the header, then one record per person ordered by key as an
    integer.  Numbering is computed per key range and offset by the counts
    of lower ranges, so no single task sorts every record."""
    header = ",".join(csv.SNAPSHOT_COLUMNS["persons"])
    rec = csv.csv_record([F.col("person_key"), F.col("current_dm_department_id"), F.col("dm_position_id"),
                          F.col("name"), F.col("surname"), F.col("salary"), F.col("phone"),
                          unpadded_date("start_date"), unpadded_date("end_date")])
    keyed = current_persons.select(F.col("person_key").try_cast("decimal(38,0)").alias("_k"),
                                   F.col("person_key").alias("_t"), rec.alias("record"))
    keyed = keyed.withColumn("_range", F.floor(F.coalesce(F.col("_k"), F.lit(2**62).cast("decimal(38,0)")) / F.lit(4096)))
    within = Window.partitionBy("_range").orderBy(F.col("_k").asc_nulls_last(), "_t")
    ranked = keyed.withColumn("_n", F.row_number().over(within))
    sizes = keyed.groupBy("_range").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    body = ranked.join(offsets.select("_range", "_offset"), "_range").select(
        (F.col("_offset") + F.col("_n")).cast("int").alias("record_number"), "record")
    head = current_persons.sparkSession.createDataFrame([(0, header)], "record_number int, record string")
    return head.unionByName(body)


def export_snapshot_csv(spark: SparkSession, tables_dir: str, epoch: int | None = None) -> DataFrame:
    """Export current person versions as ``persons/persons_<epoch>.csv`` in
    a new inbox folder and return the file's records."""
    persons = core.current(core.dimension(spark, tables_dir, "person"))
    if epoch is None:
        epoch = int(persons.agg(F.max(F.unix_seconds(F.col(scd.START).cast("timestamp")))).first()[0]) + 86400
    root = scratch_dir(spark, "export")
    cells = persons.select(
        F.col("person_key").alias("id"), F.col("current_dm_department_id").alias("department_id"),
        F.col("dm_position_id").alias("position_id"), "name", "surname", F.col("salary").cast("string").alias("salary"),
        "phone", unpadded_date("start_date").alias("start_date"), unpadded_date("end_date").alias("end_date"))
    csv.write_snapshot_csv(cells, f"{root}/persons/persons_{epoch}.csv", csv.SNAPSHOT_COLUMNS["persons"])
    return person_export_records(persons)
