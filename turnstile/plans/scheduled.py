"""Scheduled passage loads that survive a stop at any point.

Passages land in files.  A load takes the files that came since the last one as
one batch of a file stream, whose checkpoint names them: a stopped load gets
the same files again before any newer ones.

Rows reach a table in two steps.  They are first written to a folder of their
own, which counts them on the way; the counts go to the load journal, and then
the finished files move into the table.  A repeated load moves what is left.  So
rows are neither lost nor repeated, the journal holds what was really written,
and neither needs to read a stored table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.timekeys import date_key
from turnstile.operators import facts as fx
from turnstile.plans import core, warehouse
from turnstile.session import scratch_dir
from turnstile.sources import files
from turnstile.sources import warehouse as wh

JOURNAL_SCHEMA = "run_number int, attempt int, step string, rows bigint, newest timestamp"
#: What a load writes, in order.  The journal holds ``start`` for each attempt before these.
WRITES = ("facts", "errors", "throughput", "analysis", "audit")
TABLE = {"facts": "fk_passage", "errors": "error_fk_passage"}


def journal(spark: SparkSession, root: str) -> DataFrame:
    """One row for each finished write of a scheduled load, with the rows it
    added and the newest passage time among them."""
    if not files.exists(spark, wh.table_path(root, "target", "load_journal")):
        return spark.createDataFrame([], JOURNAL_SCHEMA)
    return wh.read(spark, root, "target", "load_journal", JOURNAL_SCHEMA)


def _record(spark: SparkSession, root: str, *row) -> None:
    wh.append(spark.createDataFrame([row], JOURNAL_SCHEMA), root, "target", "load_journal")


def _write_counted(rows: DataFrame, path: str) -> tuple[int, object]:
    """Writes ``rows`` by day to a new state of ``path``; returns how many there
    were and their newest time, both counted by the write."""
    seen = Observation()
    wh.writer(rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("newest"))).mode(
        "overwrite").partitionBy("dm_date_id").parquet(path)
    return seen.get["rows"], seen.get["newest"]


def _move_into(spark: SparkSession, path: str, table: str, prefix: str) -> None:
    """Moves the data files below ``path`` to the same places below ``table``."""
    for name in files.list_files(spark, path):
        folder, _, file = name.rpartition("/")
        if file.startswith("part-"):
            files.move(spark, f"{path}/{name}", f"{table}/{folder}/{prefix}-{file}")


def _days(spark: SparkSession, path: str) -> list[int]:
    """The days that a folder written by day has, from its folder names."""
    names = (d.partition("=")[2] for d in files.list_dirs(spark, path))
    return [int(d) for d in names if d.isdigit()]


def load_batch(arrived: DataFrame, root: str, run_number: int, lookback_hours: int = 24,
               after: Callable[[str], None] = lambda step: None) -> None:
    """Load the passages ``arrived``, each id once, as run ``run_number``.

    Passages older than the newest fact of earlier runs, less the lookback, are
    missed for good.  That mark comes from the journal, so a repeated run decides
    as it did before.  A run that reached its audit does nothing; one that stopped
    earlier does only what is left.  ``after`` is called after each step.
    """
    spark = arrived.sparkSession
    log = journal(spark, root)
    done = {r["step"]: r for r in log.where(F.col("run_number") == run_number).collect()}
    if "audit" in done:
        return
    attempt = 1 + (log.where(F.col("run_number") == run_number).agg(F.max("attempt")).first()[0] or 0)
    _record(spark, root, run_number, attempt, "start", 0, None)
    after("start")

    mark = log.where((F.col("run_number") < run_number) & (F.col("step") == "facts")).agg(F.unix_micros(F.max("newest"))).first()[0]
    since = None if mark is None else F.timestamp_micros(F.lit(mark - lookback_hours * 3_600_000_000))
    due = arrived if since is None else arrived.where(F.col("timestamp").isNull() | (F.col("timestamp") > since))
    gates, cards = (warehouse.dimension_table(spark, root, e) for e in ("gate", "passcard"))
    if not {"facts", "errors"} <= done.keys():
        wh.overwrite(fx.enrich(due.select(*fx.LANDING_COLUMNS), gates, cards), root, "staging", "fk_passage")
    found = fx.split_unresolved(wh.read(spark, root, "staging", "fk_passage"))
    for step, rows in zip(("facts", "errors"), found):
        path = f"{wh.table_path(root, 'staging', TABLE[step])}_run_{run_number}"
        if step not in done:
            counted = _write_counted(rows.withColumn("dm_date_id", date_key("timestamp")), path)
            if step == "facts":
                warehouse.log_days(spark, root, f"run-{run_number}", _days(spark, path))
            _record(spark, root, run_number, attempt, step, *counted)
        _move_into(spark, path, wh.table_path(root, "target", TABLE[step]), f"run-{run_number}")
        after(step)

    warehouse.refresh_throughput(spark, root)
    after("throughput")
    warehouse.refresh_analysis(spark, root)
    after("analysis")
    written = journal(spark, root).where((F.col("run_number") == run_number) & F.col("step").isin(*TABLE))
    outcome = F.when(F.col("step") == "facts", "fact").otherwise("error")
    counts = written.select(F.lit(f"run-{run_number}").alias("run_id"), F.lit("fact").alias("stage"), outcome.alias("outcome"), "rows")
    wh.append(counts.where("rows > 0"), root, "landing", "load_audit")
    _record(spark, root, run_number, attempt, "audit", 0, None)


def load_landed(spark: SparkSession, root: str, landed: str, schema, after: Callable[[str], None] = lambda step: None) -> None:
    """Load the passages in all files that reached the folder ``landed`` since
    the last call, as the next run; an unfinished run comes first."""
    stream = spark.readStream.schema(schema).parquet(landed)
    query = (stream.writeStream.foreachBatch(lambda batch, number: load_batch(batch, root, number + 1, after=after))
             .option("checkpointLocation", wh.table_path(root, "landing", "_scheduled_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


class Stopped(RuntimeError):
    """Raised to stop a load on purpose."""


def run_with_stops(spark: SparkSession, root: str, tables_dir: str, cutoffs: tuple[str, ...], stops: tuple[str | None, ...]) -> None:
    """Lands all passages in successive parts, split by publish time at
    ``cutoffs``, and loads each; the first attempt of a run stops after the step
    that ``stops`` names for it."""
    warehouse.ensure_layout(spark, root)
    for entity in ("person", "passcard", "gate"):
        warehouse.load_entity(spark, root, entity, core.snapshot_lines(spark, tables_dir, entity), "run-0")
    number = sum(((F.col("publish_time") >= F.lit(c).cast("timestamp")).cast("int") for c in cutoffs), F.lit(1))
    passages = core.passages(spark, tables_dir)
    parts = passages.withColumn("part", number)
    wh.append(parts, root, "landing", "arrivals_by_part", "part")
    parts = spark.read.schema(parts.schema).parquet(wh.table_path(root, "landing", "arrivals_by_part"))
    landed = wh.table_path(root, "landing", "arrivals")
    for run, stop in enumerate(stops, 1):
        wh.append(parts.where(F.col("part") == run).drop("part"), root, "landing", "arrivals")

        def fail(step: str, stop=stop) -> None:
            if step == stop:
                raise Stopped(step)

        try:
            load_landed(spark, root, landed, passages.schema, fail)
        except Exception as error:
            if stop is None or "Stopped" not in str(error):
                raise
            load_landed(spark, root, landed, passages.schema)


def recover_interrupted_loads(spark: SparkSession, tables_dir: str, cutoffs: tuple[str, ...] = (
        "2026-03-08", "2026-03-15", "2026-03-22", "2026-03-29")) -> DataFrame:
    """Five scheduled loads, each stopped once at another point and then
    finished; returns the rows that each attempt added."""
    root = scratch_dir(spark, "recovery")
    run_with_stops(spark, root, tables_dir, cutoffs, ("start", "facts", "errors", "throughput", "analysis"))
    return attempts(spark, root)


def attempts(spark: SparkSession, root: str) -> DataFrame:
    """The facts and error rows that each attempt of each run added."""
    def added(step: str):
        return F.sum(F.when(F.col("step") == step, F.col("rows")).otherwise(0)).alias(step)

    return journal(spark, root).groupBy("run_number", "attempt").agg(added("facts"), added("errors"))
