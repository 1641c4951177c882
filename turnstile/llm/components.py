"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, root)`` per node that has a link to another node;
    ``root`` is the smallest node reachable.

    Alternates two rewrites until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, under its smallest neighbour.  Each is a
    minimum per node (combined before the shuffle) and a join, so a node with
    very many links is split like any other skewed join key.  Nulls and links
    of a node to itself are ignored; no links give no rows.
    """
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
                   .distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (larger.join(least, "high").where("low != least")
                   .select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = stored(smaller.union(least).distinct(), "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select("low", "low").distinct())
