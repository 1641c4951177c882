"""Packed ids, and gate histories that differ."""

from datetime import datetime

from pyspark.sql import functions as F

from turnstile.functions.packing import packed, unpacked
from turnstile.operators import messages as msg
from turnstile.plans.corrections import changed_versions

UUID = "73634630-2ed5-4dd7-9b0a-4be8a4e61ee5"


def test_packed_texts_come_back_and_stay_apart(spark):
    texts = [UUID, UUID.upper(), UUID.replace("-", ""), UUID + "\n", "ab" * 32, "abc", "ab", "\x01ab", "", "é☃", " 12", None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select("id", packed("id").alias("short"))
    found = rows.select("id", "short", unpacked("short").alias("back")).collect()
    assert [r["back"] for r in found] == texts
    assert len({bytes(r["short"]) for r in found if r["short"] is not None}) == len(texts) - 1
    assert [len(r["short"]) for r in found if r["id"] in (UUID, "ab" * 32)] == [17, 33]


def test_passage_ids_move_packed(spark):
    day = datetime(2026, 3, 1)
    sent = spark.createDataFrame([(n, day, UUID, 1, 2, 1, 1, day) for n in (1, 2)], (
        "message_id long, publish_time timestamp, id string, dm_gate_key long, dm_passcard_key long, dm_status_id long, "
        "dm_direction_id long, timestamp timestamp"))
    once = msg.distinct_passages(sent)
    assert [(r["id"], r["message_id"]) for r in once.collect()] == [(UUID, 1)]
    assert "unhex" in once._jdf.queryExecution().optimizedPlan().toString()


def test_changed_versions_are_the_times_with_another_version(spark):
    first, late, last = (datetime(2026, 3, d) for d in (1, 8, 15))
    schema = "gate_key string, dm_gate_id string, effective_start_date timestamp_ntz, effective_end_date timestamp_ntz"
    before = [("1", "a", first, last), ("1", "c", last, None), ("2", "d", last, None), ("3", "e", first, None)]
    after = [("1", "a", first, late), ("1", "b", late, None), ("2", "f", late, last), ("2", "d", last, None), ("3", "e", first, None)]
    changed = changed_versions(*(spark.createDataFrame(rows, schema) for rows in (before, after)))
    assert sorted(map(tuple, changed.collect()), key=str) == sorted([
        ("1", late, last, "a", "b"), ("1", last, None, "c", "b"), ("2", late, last, None, "f")], key=str)
    assert changed.where(F.col("gate_key") == "3").count() == 0
