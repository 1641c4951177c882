"""Upkeep jobs on a loaded warehouse, against reference SQL and their laws."""

from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from frames import diff
from turnstile.plans import core, corrections, warehouse
from turnstile.plans import corrections_sql as sql
from turnstile.sources import tables
from turnstile.sources import warehouse as wh

JOBS = {
    "apply_late_gate_snapshot": (corrections.apply_late_gate_snapshot, sql.APPLY_LATE_GATE_SNAPSHOT),
    "erase_departed_persons": (corrections.erase_departed_persons, sql.ERASE_DEPARTED_PERSONS),
    "retry_failed_passages": (corrections.retry_failed_passages, sql.RETRY_FAILED_PASSAGES),
    "quarantine_snapshot_lines": (corrections.quarantine_snapshot_lines, sql.QUARANTINE_SNAPSHOT_LINES),
}


def test_repeated_corrections_change_nothing(spark, data_dir, scratch, monkeypatch):
    tables_dir = f"{data_dir}/sf0.001"
    warehouse.refresh_warehouse_at(spark, scratch, tables_dir, "run-1")
    raw = tables.read_table(spark, tables_dir, tables.MESSAGES)
    spread, plans = tables.spread, []
    monkeypatch.setattr(tables, "spread", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or spread(df))
    recovered = corrections.retry_failed(spark, scratch, raw, "run-2").count()
    assert plans and not [plan for plan in plans if "Join" in plan]  # spreading a join would run it twice
    fact = warehouse.read_table(spark, scratch, "target", "fk_passage")
    errors = warehouse.read_table(spark, scratch, "target", "error_fk_passage")
    assert recovered and fact.count() == fact.select("id").distinct().count()
    assert errors.join(fact, "id", "left_semi").count() == 0
    assert corrections.retry_failed(spark, scratch, raw, "run-3").count() == 0
    mart = warehouse.read_table(spark, scratch, "marts", "throughput_datamart")
    assert mart.agg(F.sum("throughput")).first()[0] == warehouse.read_table(spark, scratch, "target", "fk_passage").count()

    first = corrections.erase_departed(spark, scratch, "2026-03-31").toPandas()
    left = first[first["erased"]]["person_key"].unique().tolist()
    line = [("person", "persons/persons_1.csv", "overruled", [left[0], "1", "1", "Ada", "Made Up"])]  # invented for the test
    wh.replace_run(spark.createDataFrame(line, "entity string, file_name string, reason string, cells array<string>"),
                   scratch, "landing", "set_aside_lines", "run-9")
    again = corrections.erase_departed(spark, scratch, "2026-03-31").toPandas()
    assert first["erased"].any() and diff(first, again, list(first.columns)) is None
    for path in wh.finished_versions(spark, wh.table_path(scratch, "target", "dm_person")):
        assert spark.read.parquet(path).where(F.col("person_key").isin(left) & F.col("phone").isNotNull()).count() == 0
    lines = wh.read(spark, scratch, "landing", "dm_person_lines")
    assert lines.where(F.col("id").isin(left) & F.coalesce("name", "surname", "phone", "salary").isNotNull()).count() == 0
    aside = wh.read(spark, scratch, "landing", "set_aside_lines").where("entity = 'person'")
    assert aside.where(F.col("cells")[0].isin(left)).count() and aside.where(
        F.col("cells")[0].isin(left) & F.exists(F.slice("cells", 2, 99), lambda cell: cell.isNotNull())).count() == 0
    assert lines.count() == core.snapshot_lines(spark, tables_dir, "person").count()
