"""Source mixing: targets against repeated sharing, and the words taken."""

import pytest

from turnstile.llm import mixing


def slow_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        got = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if got[s] > most * sizes[s]}
        if not over:
            return {**{s: most * sizes[s] for s in full}, **got}
        full |= over


@pytest.mark.parametrize("part_rows", [100_000, 7])
def test_taken_words_meet_the_targets(spark, part_rows):
    counts = {"b": 90, "a": 12, "\u00e9": 40, "Z": 3, None: 25, "empty": 2}
    rows = [(f"{s}{i}", s, None if s == "empty" else "w " * (i % 17)) for s, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string").selectExpr("*", "1 as size", "2 as slot")
    found = mixing.mix(docs, block=16, part_rows=part_rows).collect()
    assert len(found) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert (r["first_slot"] is None) == (r["taken"] == 0)
    want = slow_targets(sizes, [3, 1, 2], 1.5, 2.0)
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    again = mixing.mix(docs.repartition(5), block=16, part_rows=part_rows).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_every_stretch_holds_sources_close_to_their_weights(spark):
    plan = spark.createDataFrame([("a", 3000, 3000.0), ("b", 1000, 1000.0), ("c", 2000, 2000.0)],
                                 "source string, source_size long, target double")
    slots = {r["slot"]: r["source"] for r in mixing.schedule(plan, 10).collect()}
    assert sorted(slots) == list(range(600))
    for start in range(0, 600, 60):
        part = [slots[i] for i in range(start, start + 60)]
        assert all(abs(part.count(s) - n) <= 3 for s, n in (("a", 30), ("b", 10), ("c", 20)))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "s", "a b c"), (1, "s", "a b c"), (1, "s", "a b c"), (2, None, None), (3, "s", "")],
                                 "doc_id long, source string, text string")
    found = mixing.mix(docs).collect()
    assert sorted(r["size"] for r in found) == [0, 0, 3, 3, 3]
    assert sum(r["taken"] for r in found) == 13  # half of 27
    assert mixing.mixed(docs).columns == [*docs.columns, "taken", "first_slot"]
    clash = mixing.mixed(docs.selectExpr("*", "'mine' as taken", "'x' as source_size", "0 as id"))
    assert clash.columns == [*docs.columns, "source_size", "id", "taken", "first_slot"]
    assert sum(r["taken"] for r in clash.select("doc_id", "taken").distinct().collect()) == 13
    assert mixing.mix(docs.where("false")).count() == 0
    assert {r["taken"] for r in mixing.mix(docs.where("text is null")).collect()} == {0}
