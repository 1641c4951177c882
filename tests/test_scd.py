"""Type 2 versioning of snapshot files, hashes and surrogate keys."""

import datetime as dt

from pyspark.sql import functions as F

from turnstile.functions.hashing import row_hash, surrogate_key
from turnstile.operators import dimensions as dims
from turnstile.operators import scd

COLS = "file_name string, id string, contact_information string, state string, throughput string"


def _gates(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _versions(df):
    return sorted((r["gate_key"], r["throughput"], r["effective_start_date"], r["effective_end_date"], r["flag"])
                  for r in df.collect())


E1, E2, E3 = 1772000000, 1772100000, 1772200000


def _t(e):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=e)


def test_a_b_a_gives_three_versions_and_surrogates(spark):
    rows = [(f"gates/gates_{E1}.csv", "1", "c", "working", "30"),
            (f"gates/gates_{E2}.csv", "1", "c", "working", "40"),
            (f"gates/gates_{E3}.csv", "1", "c", "working", "30")]
    d = scd.load_dimension(_gates(spark, rows), dims.GATE)
    assert _versions(d) == [("1", "30", _t(E1), _t(E2), "N"), ("1", "30", _t(E3), None, "Y"), ("1", "40", _t(E2), _t(E3), "N")]
    assert d.select("dm_gate_id").distinct().count() == 3


def test_unchanged_and_absent_keys_stay_open(spark):
    rows = [(f"gates/gates_{E1}.csv", "1", "c", "working", "30"), (f"gates/gates_{E1}.csv", "2", "c", "x", "30"),
            (f"gates/gates_{E2}.csv", "1", "c", "working", "30")]
    d = scd.load_dimension(_gates(spark, rows), dims.GATE)
    assert _versions(d) == [("1", "30", _t(E1), None, "Y"), ("2", "30", _t(E1), None, "Y")]


def test_repeated_lines_collapse_to_greatest_hash(spark):
    rows = [(f"gates/gates_{E1}.csv", "1", "c", "working", "30"), (f"gates/gates_{E1}.csv", "1", "c", "working", "30"),
            (f"gates/gates_{E1}.csv", "1", "c", "working", "50")]
    d = scd.load_dimension(_gates(spark, rows), dims.GATE)
    h30 = spark.createDataFrame([("c", "working", "30"), ("c", "working", "50")], "a string, b string, c string").select(
        "c", row_hash(["a", "b", "c"]).alias("h")).collect()
    best = max(h30, key=lambda r: r["h"])["c"]
    assert [r["throughput"] for r in d.collect()] == [best]


def test_incremental_equals_full_and_reload_adds_nothing(spark):
    rows = [(f"gates/gates_{E1}.csv", "1", "c", "working", "30"), (f"gates/gates_{E1}.csv", "2", "c", "working", "30"),
            (f"gates/gates_{E2}.csv", "1", "c", "closed", "30"), (f"gates/gates_{E2}.csv", "3", None, None, None),
            (f"gates/gates_{E3}.csv", "1", "c", "working", "30"), (f"gates/gates_{E3}.csv", "2", "c", "working", "31")]
    lines = _gates(spark, rows)
    full = scd.load_dimension(lines, dims.GATE)
    step = None
    for e in (E1, E2, E3):
        step = scd.load_dimension(lines.filter(F.col("file_name") == f"gates/gates_{e}.csv"), dims.GATE, step)
        step = spark.createDataFrame(step.collect(), step.schema)
    assert _versions(step) == _versions(full)
    again = scd.load_dimension(lines, dims.GATE, step)
    assert _versions(again) == _versions(full)
    assert sorted(r["dm_gate_id"] for r in again.collect()) == sorted(r["dm_gate_id"] for r in full.collect())


def test_hash_laws(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("", None), (None, None), ("A", None)], "x string, y string")
    hashes = [r["h"] for r in df.select(row_hash(["x", "y"]).alias("h")).collect()]
    assert len(set(hashes)) == 5


def test_surrogate_is_stable_and_depends_on_start(spark):
    df = spark.createDataFrame([("7", _t(E1)), ("7", _t(E1)), ("7", _t(E2))], "k string, s timestamp_ntz")
    ids = [r["i"] for r in df.select(surrogate_key("gate", F.col("k"), F.col("s")).alias("i")).collect()]
    assert ids[0] == ids[1] != ids[2]


def test_person_previous_department_survives_raise(spark):
    cols = ("file_name string, id string, department_id string, position_id string, name string, surname string, "
            "salary string, phone string, start_date string, end_date string")
    # A made-up person for the test.
    base = ["1", "Ann", "Lee", "100", "555-123-4567", "1999-3-7", None]
    rows = [(f"persons/persons_{E1}.csv", "9", "10", *base),
            (f"persons/persons_{E2}.csv", "9", "20", *base),
            (f"persons/persons_{E3}.csv", "9", "20", "1", "Ann", "Lee", "200", "555-123-4567", "1999-3-7", None)]
    d = scd.load_dimension(spark.createDataFrame(rows, cols), dims.PERSON).orderBy(scd.START).collect()
    assert [r["prev_dm_department_id"] for r in d] == [None, "10", "10"]
    assert [r["salary"] for r in d] == [100, 100, 200]
    assert d[0]["start_date"] == dt.date(1999, 3, 7) and d[0]["start_date_id"] == 19990307


def test_calendar_and_clock(spark):
    cal = dims.build_calendar(spark)
    agg = cal.agg(F.count("*"), F.sum("id"), F.sum("week_day"), F.sum("day_is_weekday")).first()
    assert tuple(agg) == (401768, 9837565883044, 1205298, 286977)
    first = cal.filter(F.col("id") == 20260301).first()
    assert (first["month_name"], first["day_name"], first["week_day"], first["day_is_weekday"]) == ("March", "Sunday", 0, 0)
    clock = dims.build_clock(spark)
    assert clock.count() == 86400
    assert clock.agg(F.min("id"), F.max("id")).first() == ("000000", "235959")
