"""Files, inbox, warehouse layers and streams, on small inputs built here."""

import datetime as dt
import os

import pytest

from frames import diff
from turnstile.plans import core, facts, warehouse
from turnstile.sources import files
from turnstile.sources import warehouse as wh
from turnstile.streaming import queries as streams


def test_layout_creates_only_what_is_missing(spark, scratch):
    root = f"{scratch}/wh"
    first = {(r["layer"], r["table_name"]): r["created"] for r in warehouse.ensure_layout(spark, root).collect()}
    assert all(first.values())
    assert {"fk_passage", "error_fk_passage", "throughput_datamart", "gate_analysis_datamart", "dm_date", "dm_time",
            "dm_gate", "dm_person", "cl_status"} <= {t for _, t in first}
    row = spark.createDataFrame([("keep", 1, None, None, None, None, None, None, "000000", 20260301)],
                                warehouse.FACT_SCHEMA)
    wh.append(row, root, "target", "fk_passage", "dm_date_id")
    second = warehouse.ensure_layout(spark, root).collect()
    assert not any(r["created"] for r in second)
    kept = warehouse.read_table(spark, root, "target", "fk_passage").collect()
    assert [r["id"] for r in kept] == ["keep"]
    assert warehouse.read_table(spark, root, "marts", "throughput_datamart").count() == 0
    assert wh.read(spark, root, "target", "dm_date").count() == 401768


def test_replaced_days_without_new_rows_are_emptied(spark, scratch):
    table = spark.createDataFrame([(1, 20260301), (2, 20260302), (3, 20260303)], "n int, dm_date_id bigint")
    wh.append(table, scratch, "target", "t", "dm_date_id")
    new = spark.createDataFrame([(9, 20260301)], "n int, dm_date_id bigint")
    wh.overwrite_days(new, scratch, "target", "t", [20260301, 20260302, 20260304])
    rows = wh.read(spark, scratch, "target", "t", "n int, dm_date_id bigint").collect()
    assert sorted(tuple(r) for r in rows) == [(3, 20260303), (9, 20260301)]


def test_second_refresh_changes_nothing(spark, data_dir, scratch):
    counts = [sorted(map(tuple, warehouse.refresh_warehouse_at(spark, scratch, f"{data_dir}/sf0.001", run).collect()))
              for run in ("run-1", "run-2")]
    assert counts[0] == counts[1] and all(rows for _, _, rows in counts[0])
    audit = warehouse.read_table(spark, scratch, "landing", "load_audit").collect()
    assert {r["run_id"] for r in audit} == {"run-1"}  # the second run brought nothing
    want = warehouse.audit_counts(spark, f"{data_dir}/sf0.001").collect()
    assert {(r["stage"], r["outcome"], r["rows"]) for r in audit} == set(map(tuple, want))


def test_warehouse_files_are_packed(spark, scratch):
    ids = spark.range(20000).selectExpr("sha2(string(id), 256) as id", "id % 2 as dm_date_id")
    wh.append(ids, scratch, "target", "packed", "dm_date_id")
    stored = [f for f in files.list_files(spark, f"{scratch}/target/packed") if f.endswith(".parquet")]
    assert stored and all(".zstd." in f for f in stored)
    assert sum(os.path.getsize(f"{scratch}/target/packed/{f}") for f in stored) < 20000 * 45


def test_lines_of_one_file_land_in_parts(spark, scratch):
    # Made-up gate lines, as many as one task would hand to the next.
    lines = spark.range(60_000).coalesce(1).selectExpr(
        "'gates/gates_1772000000.csv' as file_name", "string(id) as id", "sha2(string(id), 256) as contact_information",
        "'open' as state", "'5' as throughput")
    loaded = warehouse.load_entity(spark, scratch, "gate", lines, "run-1")
    assert (loaded.lines_read, loaded.dimension.count()) == (60_000, 60_000)
    landed = files.list_files(spark, f"{scratch}/landing/dm_gate_lines/run_id=run-1")
    assert len([name for name in landed if name.endswith(".parquet")]) > 1
