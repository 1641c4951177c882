"""Walking a parent-pointer hierarchy (departments) to its roots.

Pointer jumping: every node holds the chain of keys walked so far (itself
first) and the parent of the chain's last key.  Each round joins a node's
pending parent to that parent's own chain, so chains double in length per
round and a tree of depth ``d`` resolves in about ``log2(d)`` rounds, each a
distributed join.  Rounds stop as soon as no chain is pending; lineage is cut
every round so the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.session import cut_lineage


def _first_repeat_cut(chain: Column) -> Column:
    """1-based position of the first element that already appeared earlier,
    or null when all elements are distinct."""
    positions = F.transform(chain, lambda x, i: F.when(F.array_position(chain, x) < i + 1, i + 1))
    return F.array_min(F.filter(positions, lambda p: p.isNotNull()))


def walk_to_root(nodes: DataFrame, key: str, parent: str, max_rounds: int = 64) -> DataFrame:
    """For each node: ``status`` ok (a root was reached), orphan (a parent key
    names no node) or cycle (a key would repeat); ``path`` the keys visited,
    topmost first and ending with the node (a cycle stops before the repeat);
    ``depth`` = path length - 1; ``root_key`` the first path element."""
    state = nodes.select(
        F.col(key).alias("k"), F.array(F.col(key)).alias("chain"), F.col(parent).alias("next"),
        F.when(F.col(parent).isNull(), F.lit("ok")).alias("status"))
    state = state.withColumn("status", F.when(F.col("status").isNull() & (F.col("next") == F.col("k")), F.lit("cycle"))
                             .otherwise(F.col("status")))
    state = cut_lineage(state)
    for _ in range(max_rounds):
        if state.filter(F.col("status").isNull()).limit(1).count() == 0:
            break
        pending = state.filter(F.col("status").isNull())
        done = state.filter(F.col("status").isNotNull())
        other = state.select(F.col("k").alias("ok_"), F.col("chain").alias("c2"), F.col("next").alias("n2"),
                             F.col("status").alias("s2"))
        j = pending.join(other, F.col("next") == F.col("ok_"), "left")
        full = F.concat(F.col("chain"), F.col("c2"))
        cut = _first_repeat_cut(full)
        stepped = j.select(
            "k",
            F.when(F.col("ok_").isNull(), F.col("chain"))
            .when(cut.isNotNull(), F.slice(full, 1, cut - 1))
            .otherwise(full).alias("chain"),
            F.when(F.col("ok_").isNull() | cut.isNotNull(), F.lit(None).cast("string"))
            .otherwise(F.col("n2")).alias("next"),
            F.when(F.col("ok_").isNull(), F.lit("orphan"))
            .when(cut.isNotNull(), F.lit("cycle"))
            .otherwise(F.col("s2")).alias("status"))
        # A chain whose new tip points back into itself is a cycle too.
        stepped = stepped.withColumn(
            "status", F.when(F.col("status").isNull() & F.array_contains(F.col("chain"), F.col("next")),
                             F.lit("cycle")).otherwise(F.col("status")))
        state = cut_lineage(done.unionByName(stepped))
    else:
        raise RuntimeError(f"{key}: chains of parents are not resolved after {max_rounds} rounds")
    path = F.reverse(F.col("chain"))
    return state.select(F.col("k").alias(key), "status", (F.size("chain") - 1).cast("int").alias("depth"),
                        path[0].alias("root_key"), path.alias("path"))
