"""Skew-safe ordered scans against a brute-force scan in plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from turnstile.operators.hierarchy import walk_to_root
from turnstile.operators.sequences import hour_bucket, with_last_marked, with_previous
from turnstile.plans import activity


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        card = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)  # card 1 is a hot key
        t = t0 + dt.timedelta(seconds=rnd.randint(0, 6 * 86400))
        rows.append((f"id{i:04d}", card, t, rnd.randint(1, 2)))
    rows.append(("dup-b", 9, t0, 1))
    rows.append(("dup-a", 9, t0, 2))  # same time: order falls back to id
    return rows


def _brute(rows):
    prev, mark = {}, {}
    by_card = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_card.setdefault(r[1], []).append(r)
    for seq in by_card.values():
        last_start = None
        for i, r in enumerate(seq):
            p = seq[i - 1] if i else None
            prev[r[0]] = p[0] if p else None
            new = p is None or (r[2] - p[2]).total_seconds() > 3600
            if new:
                last_start = r[2]
            mark[r[0]] = last_start
    return prev, mark


def test_previous_and_last_marked_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, card long, timestamp timestamp, d long")
    x = with_previous(df, "card", ("timestamp", "id"), hour_bucket(), ["id", "timestamp"])
    gap = F.unix_seconds("timestamp") - F.unix_seconds("prev_timestamp")
    x = x.withColumn("new", F.col("prev_id").isNull() | (gap > 3600))
    x = with_last_marked(x, "card", ("timestamp", "id"), hour_bucket(), "new", "timestamp", "start")
    got = {r["id"]: (r["prev_id"], r["start"]) for r in x.collect()}
    prev, mark = _brute(rows)
    assert got == {k: (prev[k], mark[k]) for k in prev}


def test_one_busy_card_day_spreads_over_tasks(spark):
    start = F.to_timestamp(F.lit("2026-03-05 00:00:00"))
    df = spark.range(5000).select(F.format_string("id%05d", "id").alias("id"), F.lit(1).alias("card"),
                                  (start + F.make_dt_interval(secs=F.col("id") * 17)).alias("timestamp"))
    x = with_previous(df, "card", ("timestamp", "id"), hour_bucket(), ["id"])
    assert x.where("prev_id = format_string('id%05d', cast(substring(id, 3) as int) - 1)").count() == 4999
    spread = df.repartition(8, "card", hour_bucket()).groupBy(F.spark_partition_id()).count()
    assert spread.count() > 3


def test_ordered_scans_compute_their_rows_once(spark):
    df = spark.range(50).selectExpr("id", "id % 3 as card", "timestamp_seconds(id * 1000) as timestamp", "id % 5 = 0 as new")
    x = with_previous(df, "card", ("timestamp", "id"), hour_bucket(), ["id"])
    x = with_last_marked(x, "card", ("timestamp", "id"), hour_bucket(), "new", "timestamp", "start")
    assert x._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1


def test_visits_need_no_ids_and_equal_times_stay_together(spark):
    rows = [(1, 0), (1, 0), (1, 3599), (1, 3600), (1, 3600), (1, 30000), (1, 30000), (1, 33000), (2, 3600)]
    df = spark.createDataFrame(rows, "dm_passcard_key long, s long").selectExpr("dm_passcard_key", "timestamp_seconds(s) as timestamp")
    got = activity._chains(df, 14400).selectExpr("dm_passcard_key", "unix_seconds(timestamp)", "unix_seconds(chain_start)").collect()
    assert sorted(map(tuple, got)) == sorted((c, s, 30000 if s >= 30000 else 0 if c == 1 else 3600) for c, s in rows)


def test_walk_to_root_ok_orphan_cycle(spark):
    nodes = spark.createDataFrame(
        [("1", None), ("2", "1"), ("3", "2"), ("4", "3"), ("5", "99"), ("6", "5"), ("7", "8"), ("8", "7"),
         ("9", "7"), ("10", "10")], "k string, p string")
    got = {r["k"]: (r["status"], r["depth"], r["root_key"], list(r["path"])) for r in walk_to_root(nodes, "k", "p").collect()}
    assert got["1"] == ("ok", 0, "1", ["1"])
    assert got["4"] == ("ok", 3, "1", ["1", "2", "3", "4"])
    assert got["6"] == ("orphan", 1, "5", ["5", "6"])
    assert got["7"] == ("cycle", 1, "8", ["8", "7"])
    assert got["9"] == ("cycle", 2, "8", ["8", "7", "9"])
    assert got["10"] == ("cycle", 0, "10", ["10"])


def test_distant_pairs_meet_across_hours_in_one_shuffle(spark):
    rows = [("a", 1, "2026-03-02 08:57:00", "1"), ("b", 1, "2026-03-02 09:01:00", "2"),   # across the hour
            ("c", 1, "2026-03-02 09:07:00", "1"),                                          # too late
            ("d", 1, "2026-03-02 09:59:30", "1"), ("e", 1, "2026-03-02 09:59:40", None),   # unknown building between
            ("f", 1, "2026-03-02 10:00:10", "2"), ("g", 2, "2026-03-02 10:00:20", "1"),
            ("h", 2, "2026-03-02 10:05:20", "2")]
    df = spark.createDataFrame(rows, "id string, dm_passcard_key long, timestamp string, building string").withColumn(
        "timestamp", F.col("timestamp").cast("timestamp"))
    pairs = activity.distant_pairs(df, 300)
    assert sorted((r["first_id"], r["second_id"], r["seconds_apart"]) for r in pairs.collect()) == [("a", "b", 240.0), ("g", "h", 300.0)]
    assert pairs._jdf.queryExecution().sparkPlan().toString().count("Window") == 1
