"""Parsing, contract and validation of hand-made message bodies."""

import datetime as dt

from pyspark.sql import functions as F

from turnstile.functions.wire import encode_passage
from turnstile.operators import messages as msg

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
GOOD = ('{"id": "a-1", "dm_gate_key": 12, "dm_passcard_key": 7, "dm_status_id": 1, '
        '"dm_direction_id": 2, "timestamp": "2026-03-05 08:31:12.123456 UTC"}')

# Made-up bodies covering the dirty forms a sender produces.
BODIES = [
    (1, GOOD),
    (2, '{"timestamp": "2026-03-05T08:31:12Z", "dm_direction_id": 1, "dm_status_id": 5, '
        '"dm_passcard_key": 3, "dm_gate_key": -1, "id": "  padded  ", "extra": [1, 2]}'),
    (3, '{"id": "b", "dm_gate_key": "12", "dm_passcard_key": 7, "dm_status_id": 1, "dm_direction_id": 1, '
        '"timestamp": "2026-03-05 08:31:12 UTC"}'),
    (4, '{"id": "c", "dm_gate_key": 12.0, "dm_passcard_key": 7}'),
    (5, '{"id": "d", "dm_gate_key": 3000000000, "dm_passcard_key": 7}'),
    (6, '{"id": "", "dm_gate_key": 1, "dm_passcard_key": 7}'),
    (7, '{"id": null, "dm_gate_key": 1, "dm_passcard_key": 7}'),
    (8, '{"id": "e", "dm_gate_key": 0, "dm_passcard_key": 7}'),
    (9, '{"id": "f", "dm_gate_key": 4, "dm_passcard_key": 0}'),
    (10, '[1]'),
    (11, 'null'),
    (12, ''),
    (13, '{"id": "g", "dm_gate_key": 4,'),
    (14, '{}'),
    (15, '{"id": 5, "dm_gate_key": 4, "dm_passcard_key": 7}'),
    (16, '{"id": "h", "dm_gate_key": 4, "dm_passcard_key": 7, "timestamp": "2026-02-30 08:00:00 UTC"}'),
    (17, '{"id": "i", "dm_gate_key": 4, "dm_passcard_key": 7, "timestamp": "2026-03-05 08:00:00.5 utc"}'),
]


def _raw(spark):
    return spark.createDataFrame([(i, T0, b) for i, b in BODIES], "message_id long, publish_time timestamp, payload string")


def test_parse_types_only_contract_values(spark):
    rows = {r["message_id"]: r for r in msg.parse_messages(_raw(spark)).collect()}
    assert rows[1]["id"] == "a-1" and rows[1]["dm_gate_key"] == 12
    assert rows[1]["timestamp"] == dt.datetime(2026, 3, 5, 8, 31, 12, 123456)
    assert rows[2]["id"] == "  padded  " and rows[2]["dm_gate_key"] == -1
    assert rows[2]["timestamp"] == dt.datetime(2026, 3, 5, 8, 31, 12)
    assert rows[3]["dm_gate_key"] is None and rows[3]["timestamp"] == dt.datetime(2026, 3, 5, 8, 31, 12)
    assert rows[4]["dm_gate_key"] is None
    assert rows[5]["dm_gate_key"] is None
    assert rows[15]["id"] is None
    assert rows[16]["timestamp"] is None and rows[17]["timestamp"] is None
    for i in (10, 11, 12, 13):
        assert rows[i]["is_object"] is False and rows[i]["id"] is None
    assert rows[14]["is_object"] is True


def test_split_reasons_in_order(spark):
    c = {r["message_id"]: r["reason"] for r in msg.classify(msg.parse_messages(_raw(spark))).collect()}
    assert c[1] is None and c[2] is None
    assert c[3] == "bad_gate_key" and c[4] == "bad_gate_key" and c[5] == "bad_gate_key"
    assert c[6] == "bad_id" and c[7] == "bad_id" and c[15] == "bad_id"
    assert c[8] == "bad_gate_key" and c[9] == "bad_card_key"
    assert all(c[i] == "malformed" for i in (10, 11, 12, 13))
    assert c[14] == "bad_id"


def test_contract_names_first_violation(spark):
    v = {r["message_id"]: r["violation"] for r in msg.check_contract(_raw(spark)).collect()}
    assert v[1] is None and v[2] is None
    assert v[3] == "type:dm_gate_key"
    assert v[4] == "type:dm_gate_key"
    assert v[5] == "type:dm_gate_key"
    assert v[7] == "missing:id"
    assert v[9] == "missing:dm_status_id"
    assert v[10] == "not_object" and v[12] == "not_object"
    assert v[14] == "missing:id"
    assert v[15] == "type:id"
    assert v[16] == "missing:dm_status_id"


def test_accepted_plus_rejected_is_input(spark):
    c = msg.classify(msg.parse_messages(_raw(spark)))
    assert c.filter("accepted").count() + c.filter("not accepted").count() == len(BODIES)


def test_encode_round_trips(spark):
    rows = [(1, "quote\"and\\slash é", 5, 7, 1, 2, dt.datetime(2026, 3, 5, 8, 31, 12, 120000)),
            (2, "plain", -1, 3000, 5, 1, dt.datetime(2026, 3, 5, 8, 31, 12))]
    df = spark.createDataFrame(rows, "message_id long, id string, g long, c long, s long, d long, t timestamp")
    enc = df.select("message_id", F.lit(dt.datetime(2026, 3, 6)).cast("timestamp").alias("publish_time"),
                    encode_passage(F.col("id"), F.col("g"), F.col("c"), F.col("s"), F.col("d"), F.col("t")).alias("payload"))
    texts = {r["message_id"]: r["payload"] for r in enc.collect()}
    assert texts[2] == ('{"id": "plain", "dm_gate_key": -1, "dm_passcard_key": 3000, "dm_status_id": 5, '
                        '"dm_direction_id": 1, "timestamp": "2026-03-05 08:31:12 UTC"}')
    back = {r["message_id"]: r for r in msg.parse_messages(enc).collect()}
    for mid, i, g, c, s, d, t in rows:
        r = back[mid]
        assert (r["id"], r["dm_gate_key"], r["dm_passcard_key"], r["dm_status_id"], r["dm_direction_id"],
                r["timestamp"]) == (i, g, c, s, d, t)


def test_distinct_passages_keeps_earliest_copy(spark):
    t = [T0 + dt.timedelta(minutes=m) for m in range(3)]
    rows = [(3, t[1], "x", 1, 1, 1, 1, None), (2, t[1], "x", 2, 2, 2, 2, None), (1, t[2], "x", 3, 3, 3, 3, None),
            (4, t[0], "y", 1, 1, 1, 1, None)]
    df = spark.createDataFrame(rows, "message_id long, publish_time timestamp, id string, dm_gate_key long, "
                                     "dm_passcard_key long, dm_status_id long, dm_direction_id long, timestamp timestamp")
    got = {r["id"]: r["message_id"] for r in msg.distinct_passages(df).collect()}
    assert got == {"x": 2, "y": 4}


def test_bodies_are_read_strictly(spark):
    # Made-up bodies: text after the object, repeated keys, a line break after the time.
    bodies = [f"{GOOD} trailing", GOOD + GOOD, GOOD + "}", f"{GOOD}, null", f" {GOOD}\n",
              GOOD.replace('{"id"', '{"id": "first", "id"'), GOOD.replace(" UTC", " UTC\\n")]
    raw = spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], "message_id long, publish_time timestamp, payload string")
    rows = msg.classify(msg.parse_messages(raw)).orderBy("message_id").collect()
    assert [r["accepted"] for r in rows] == [False] * 4 + [True] * 3
    assert rows[5]["id"] == "a-1" and rows[6]["timestamp"] is None


def test_ids_with_line_separators_survive_encoding(spark):
    ids = ["a b", "c\u0085d", "e\nf", 'g"h']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "message_id long, own string").select(
        "message_id", F.lit(T0).alias("publish_time"), "own",
        encode_passage(F.col("own"), F.lit(1), F.lit(2), F.lit(1), F.lit(1), F.lit(T0)).alias("payload"))
    assert {r["id"] for r in msg.parse_messages(rows).collect()} == set(ids)
