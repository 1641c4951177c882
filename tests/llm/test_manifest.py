"""Merkle manifests, against a tree built in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from turnstile.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def slow_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(hashes):
    """The last hash, and for each leaf the other hashes on its way there."""
    paths, at, level = [[] for _ in hashes], list(range(len(hashes))), hashes
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for leaf, i in enumerate(at):
            paths[leaf] += [h for j, h in enumerate(runs[i // 16]) if j != i % 16]
            at[leaf] = i // 16
        level = [digest("".join(r)) for r in runs]
    return level[0], ["".join(p) for p in paths]


def slow_manifest(rows):
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in groups:
        own = sorted((i, slow_leaf(i, g, t)) for i, g, t in rows if g == group)
        top, paths = slow_tree([h for _, h in own])
        trees[group] = top, {i: p for (i, _), p in zip(own, paths)}
    root, above = slow_tree([trees[g][0] for g in groups])
    return {i: (trees[g][0], root, trees[g][1][i] + above[groups.index(g)]) for i, g, _ in rows}


def found(table):
    rows = table.select("id", "g", "t", manifest.row_hash(F.col("id"), F.col("g"), F.col("t")).alias("hash"))
    return manifest.manifest(rows, "id", "g", "hash").select(
        "row.*", "group_root", "root", manifest.path_text(F.col("path")).alias("others"),
        manifest.fold(F.col("row.hash"), F.col("path")).alias("folded"))


@pytest.mark.parametrize("spread", [1, 1 << 40])
def test_trees_match_plain_python(spark, spread):
    pick = random.Random(2)
    groups = [None, "", "a", "B", "é", "￿", "\U0001f600", *(f"g{i}" for i in range(20))]
    ids = pick.sample(range(-3000, 3000), 900)
    rows = [(i * spread, "hot" if k % 3 == 0 else pick.choice(groups), pick.choice([None, "", "text 中", "x" * 99])) for k, i in enumerate(ids)]
    table = spark.createDataFrame(rows, "id long, g string, t string")
    want = slow_manifest(rows)
    made = found(table).collect()
    assert len(made) == len(rows)
    for r in made:
        assert (r["group_root"], r["root"], r["others"]) == want[r["id"]]
        assert r["folded"] == r["root"] and r["hash"] == slow_leaf(r["id"], r["g"], r["t"])


def test_one_row_is_its_own_root(spark):
    one = found(spark.createDataFrame([(7, None, "t")], "id long, g string, t string")).first()
    assert one["root"] == one["group_root"] == one["hash"] == one["folded"] and one["others"] == ""


def test_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "one"), (2, "a", "two"), (None, "a", "lost"), (3, None, None)]
    table = spark.createDataFrame(rows, "id long, g string, t string")
    made = found(table).collect()
    assert len(made) == 6
    root = {r["root"] for r in made} - {None}
    assert len(root) == 1
    assert sorted(r["t"] or "" for r in made if r["folded"] in root) == ["", min("one", "two", key=lambda t: slow_leaf(2, "a", t)), "x", "x"]
    assert [r["t"] for r in made if r["root"] is None] == ["lost"]
    assert found(table.where("false")).count() == 0
    clash = table.selectExpr("id as place", "g as size", "t as path", "'h' as `group`")
    assert manifest.manifest(clash, "place", "size", "path").count() == 6
