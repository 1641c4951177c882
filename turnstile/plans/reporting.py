"""The flat table that analysts query, the periodic review of cards, and profiles
of the snapshot files that the dimensions are loaded from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.timekeys import export_epoch
from turnstile.operators import facts as fx
from turnstile.operators.dimensions import seed_dimension
from turnstile.operators.scd import END, START
from turnstile.plans import core
from turnstile.plans.places import required_levels
from turnstile.session import scratch_dir
from turnstile.sources import warehouse as wh

REVIEW_DAY = "2026-03-31"
REPORT_COLUMNS = ["id", "timestamp", "dm_date_id", "day_name", "status_code", "direction", "dm_gate_key", "gate_state",
                  "location_keys", "building_ids", "dm_passcard_key", "dm_security_id", "person_key", "position_name",
                  "department_key", "department_name"]


def places_in_force(locations: DataFrame) -> DataFrame:
    """The locations and buildings that each gate serves over time, as ranges
    ``[start, end)`` with sorted lists.  A passage then meets one range, however
    many locations its gate has."""
    own = locations.where("dm_gate_id is not null").select(
        F.col("dm_gate_id").alias("gate"), "location_key", "dm_building_id", F.col(START).alias("_s"), F.col(END).alias("_e"))
    changes = own.select("gate", F.explode(F.array("_s", "_e")).alias(START)).where(F.col(START).isNotNull()).distinct()
    ranges = changes.withColumn(END, F.lead(START).over(Window.partitionBy("gate").orderBy(START)))
    valid = (F.col("_s") <= F.col(START)) & (F.col("_e").isNull() | (F.col(START) < F.col("_e")))
    return ranges.join(own.withColumnRenamed("gate", "_gate"), (F.col("gate") == F.col("_gate")) & valid).groupBy(
        "gate", START, END).agg(F.array_sort(F.collect_set("location_key")).alias("location_keys"),
                                F.array_sort(F.collect_set("dm_building_id")).alias("building_ids"))


def reporting_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with its gate, places, card, holder and department as they were
    at that moment.  What cannot be found is null; lists are then empty."""
    staged = fx.enrich(core.passages(spark, tables_dir), core.dimension(spark, tables_dir, "gate"),
                       core.dimension(spark, tables_dir, "passcard"), gate_columns={"gate_state": "state"},
                       card_columns={"dm_security_id": "dm_security_id", "person_key": "dm_person_id"})
    rows = staged.where(fx.is_complete())
    rows = fx.lookup_as_of(rows, places_in_force(core.dimension(spark, tables_dir, "location")), fx.gate_key_text(), "gate",
                           "location_keys", "location_keys", also={"building_ids": "building_ids"})
    rows = fx.lookup_as_of(rows, core.dimension(spark, tables_dir, "person"), F.col("person_key"), "person_key",
                           "current_dm_department_id", "department_key", also={"position": "dm_position_id"})
    rows = fx.lookup_as_of(rows, core.dimension(spark, tables_dir, "department"), F.col("department_key"), "department_key",
                           "name", "department_name")
    for table, key, value, out in [("cl_status", "dm_status_id", "status_code", "status_code"),
                                   ("cl_direction", "dm_direction_id", "value", "direction"),
                                   ("dm_position", "position", "name", "position_name")]:
        seeded = seed_dimension(spark, table).select(F.col("id").cast(rows.schema[key].dataType).alias("_id"),
                                                     F.col(value).alias(out))
        rows = rows.join(seeded, F.col(key) == F.col("_id"), "left").drop("_id")
    none = F.array().cast("array<string>")
    return rows.withColumns({"day_name": F.date_format("timestamp", "EEEE"),
                             "location_keys": F.coalesce("location_keys", none),
                             "building_ids": F.coalesce("building_ids", none)}).select(*REPORT_COLUMNS)


def write_reporting_days(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to the table in ``path``, in place of the days they belong to;
    other days stay.  Rows are dealt by day, and a busy day over several files."""
    (wh.writer(rows.hint("rebalance", "dm_date_id")).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dm_date_id").parquet(path))


def build_reporting_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat table of all passages, written by day and read back."""
    rows = reporting_rows(spark, tables_dir)
    path = scratch_dir(spark, "reporting")
    write_reporting_days(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*REPORT_COLUMNS)


def review_card_access(spark: SparkSession, tables_dir: str, day: str = REVIEW_DAY) -> DataFrame:
    """What to do with each current card: revoke it if it or its holder's contract
    ran out before ``day``, suspend it if it never opened a gate, lower its level if
    every place it opened needs less, else keep it."""
    granted = core.granted_facts(spark, tables_dir).select("dm_passcard_key", "dm_gate_key", "timestamp")
    placed = fx.lookup_as_of(granted, required_levels(core.dimension(spark, tables_dir, "location")), fx.gate_key_text(),
                             "gate", "required_level", "required_level")
    used = placed.groupBy(F.col("dm_passcard_key").alias("passcard_key")).agg(
        F.max("timestamp").alias("last_used"), F.min("required_level").alias("needed_level"))
    holders = core.current(core.dimension(spark, tables_dir, "person")).select(
        F.col("person_key").alias("dm_person_id"), "end_date")
    cards = core.current(core.dimension(spark, tables_dir, "passcard")).select(
        "passcard_key", "dm_person_id", "dm_security_id", "expires_at")
    over = (F.col("expires_at") < int(day.replace("-", ""))) | (F.col("end_date") < F.lit(day).cast("date"))
    action = (F.when(over, "revoke").when(F.col("last_used").isNull(), "suspend")
              .when(F.col("dm_security_id") < F.col("needed_level"), "lower").otherwise("keep"))
    return cards.join(holders, "dm_person_id", "left").join(used, "passcard_key", "left").select(
        "passcard_key", "dm_person_id", "dm_security_id", "last_used", "needed_level", action.alias("action"))


def profile_lines(lines: DataFrame) -> DataFrame:
    """A profile of every column of every file in ``lines``: empty cells, distinct
    values, those that no earlier export held, lengths, and the commonest value.

    Cells shrink to one row per file, column and value before they are dealt out."""
    columns = [c for c in lines.columns if c != "file_name"]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    values = (lines.select("file_name", cells.alias("cell")).groupBy("file_name", "cell.column_name", "cell.value")
              .agg(F.count("*").alias("n")).withColumn("epoch", export_epoch("file_name")))
    first = F.min("epoch").over(Window.partitionBy("column_name", "value"))
    held = F.col("value").isNotNull()
    length = F.length("value")
    top = F.min(F.when(held, F.struct((-F.col("n")).alias("n"), "value")))
    return values.withColumn("unseen", held & F.col("epoch").eqNullSafe(first)).groupBy("file_name", "column_name").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(~held, F.col("n"))), F.lit(0)).alias("empty_cells"),
        F.count("value").alias("distinct_values"), F.count_if("unseen").alias("unseen_values"),
        F.min(length).alias("min_length"), F.max(length).alias("max_length"), top.alias("top")).select(
        "file_name", "column_name", "lines", "empty_cells", "distinct_values", "unseen_values", "min_length", "max_length",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_lines"))


def profile_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of the snapshot files of all five entities, to notice a broken or
    drifting export before it loads."""
    profiles = [profile_lines(core.snapshot_lines(spark, tables_dir, entity)).select(F.lit(entity).alias("entity"), "*")
                for entity in ("person", "department", "gate", "location", "passcard")]
    return reduce(DataFrame.unionByName, profiles)
