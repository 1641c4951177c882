"""Exact top-k search against all inner products."""

import numpy as np

from turnstile.llm import vector_search


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PART_ROWS", 60)  # several parts of annuli and queries
    pick = np.random.default_rng(2)
    rows = np.floor(pick.normal(size=(700, 6)) * 20 + pick.integers(0, 3, (700, 1)) * 30)
    rows[300:340] = rows[0]  # ties
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, vector array<double>")
    found = {}
    for r in vector_search.top_k(table, table.where("id % 5 = 0"), k=7).collect():
        found.setdefault(r["query"], {})[r["rank"]] = (r["id"], r["score"])
    assert len(found) == 140
    for query, got in found.items():
        scores = (rows @ rows[query]).astype(int)
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:7]
        assert [got[n] for n in range(1, 8)] == [(i, scores[i]) for i in order]


def test_parts_meet_in_many_tasks(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = np.random.default_rng(3).integers(-50, 50, (200, 4))
    table = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "id long, vector array<double>")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {(r["query"], r["rank"]): r["id"] for r in vector_search.top_k(table, table.where("id % 40 = 0"), k=5).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for query in range(0, 200, 40):
        order = [i for i in np.lexsort((np.arange(200), -(rows @ rows[query]))) if i != query][:5]
        assert [found.get((query, n)) for n in range(1, 6)] == order


def test_scores_beyond_doubles_are_exact(spark):
    pick = np.random.default_rng(5)
    rows = pick.integers(-3 * 10 ** 8, 3 * 10 ** 8, (90, 8))
    rows[40:60] = rows[0] + np.arange(20)[:, None] % 3  # scores that differ in their last digits only
    table = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "id long, vector array<double>")
    found = {(r["query"], r["rank"]): (r["id"], r["score"]) for r in vector_search.top_k(table, table.where("id % 9 = 0"), k=6).collect()}
    for query in range(0, 90, 9):
        scores = [sum(int(a) * int(b) for a, b in zip(r, rows[query])) for r in rows]
        order = sorted((i for i in range(90) if i != query), key=lambda i: (-scores[i], i))[:6]
        assert [found[query, n] for n in range(1, 7)] == [(i, scores[i]) for i in order]


def test_odd_rows(spark):
    nan, big = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, None), (4, [nan, 1.0]), (5, [big, 1.0]), (None, [1.0, 1.0]), (6, [0.0, 3.0]), (7, [])]
    table = spark.createDataFrame(rows, "id long, vector array<double>").selectExpr("*", "9 as score")
    found = [tuple(r) for r in vector_search.top_k(table, table, k=10).orderBy("query").collect()]
    assert found == [(1, 1, 6, 6), (6, 1, 1, 6)]
    assert vector_search.top_k(table.where("false"), table).count() == 0
    assert vector_search.top_k(table, table.where("false")).count() == 0
