"""The reporting table, card reviews and file profiles."""

import datetime as dt

import pytest

from frames import diff
from turnstile.plans import reporting
from turnstile.plans import reporting_sql as ref

JOBS = {
    "table": (reporting.build_reporting_table, ref.BUILD_REPORTING_TABLE),
    "review": (reporting.review_card_access, ref.REVIEW_CARD_ACCESS),
    "profiles": (reporting.profile_snapshot_files, ref.PROFILE_SNAPSHOT_FILES),
}


def test_places_change_with_their_versions(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    versions = [("b", "7", "B2", day(1), None), ("a", "7", "B1", day(3), day(5)), ("a", "9", "B1", day(5), None),
                ("c", "7", None, day(5), day(6)), ("d", None, "B1", day(1), None)]
    locations = spark.createDataFrame(
        versions, "location_key string, dm_gate_id string, dm_building_id string, effective_start_date timestamp_ntz, "
                  "effective_end_date timestamp_ntz")
    found = sorted(tuple(r) for r in reporting.places_in_force(locations).collect())
    assert found == [("7", day(1), day(3), ["b"], ["B2"]), ("7", day(3), day(5), ["a", "b"], ["B1", "B2"]),
                     ("7", day(5), day(6), ["b", "c"], ["B2"]), ("7", day(6), None, ["b"], ["B2"]),
                     ("9", day(5), None, ["a"], ["B1"])]


def test_writing_some_days_keeps_the_others(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "id string, dm_date_id long")
    reporting.write_reporting_days(rows(("a", 20260301), ("b", 20260302), ("c", 20260302)), scratch)
    for _ in range(2):  # a repeated run changes nothing
        reporting.write_reporting_days(rows(("b", 20260302), ("d", 20260303)), scratch)
    assert sorted(tuple(r) for r in spark.read.parquet(scratch).collect()) == [
        ("a", 20260301), ("b", 20260302), ("d", 20260303)]


def test_profile_of_drifting_files(spark):
    lines = [("x_200.csv", "b"), ("x_200.csv", "a"), ("x_200.csv", None), ("x_200.csv", ""), ("x_100.csv", "a"),
             ("x_100.csv", "a"), ("x_300.csv", None), ("x_300.csv", None)]
    profile = reporting.profile_lines(spark.createDataFrame(lines, "file_name string, state string"))
    assert sorted(tuple(r) for r in profile.collect()) == [
        ("x_100.csv", "state", 2, 0, 1, 1, 1, 1, "a", 2),
        ("x_200.csv", "state", 4, 1, 3, 2, 0, 1, "", 1),
        ("x_300.csv", "state", 2, 2, 0, 0, None, None, None, 0)]
