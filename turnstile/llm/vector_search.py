"""Exact search for the vectors with the largest inner products.

A few vectors serve as pivots.  Every vector is keyed by its nearest pivot and
its distance to it; vectors of one pivot at a like distance form an annulus,
and annuli are stored in parts of bounded size.  By the triangle inequality a
query's distance to an annulus is at least the difference of their distances
to the pivot, which bounds every inner product inside.  A query first opens
its most promising annuli; the k-th score found there then rules out all
annuli whose bound is lower, and the rest are opened.  No result is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import hash_sample, stored

#: Pivots, and annuli around each.
PIVOTS = 24
RINGS = 12
#: Vectors, and queries, that one task compares at once (about).
PART_ROWS = 8192
#: Annuli that a query opens before bounds apply.
FIRST_RINGS = 4


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    # from the differences: sums of squares would cancel out where components are large
    return np.stack([np.linalg.norm(rows - pivot, axis=1) for pivot in pivots], axis=1)


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors.  No partial sum exceeds the product
    of the norms, so doubles are exact up to 2^53; beyond, integers multiply."""
    if np.linalg.norm(queries, axis=1).max() * np.linalg.norm(rows, axis=1).max() < 2 ** 52:
        return np.rint(queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def _keyed(pivots: np.ndarray, width: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch["vector"])
                far = _distances(rows, pivots)
                batch["pivot"] = far.argmin(axis=1)
                batch["distance"] = far.min(axis=1)
                batch["ring"] = np.minimum(batch["distance"] // width, RINGS - 1).astype("int64")
                batch["norm"] = np.sqrt((rows ** 2).sum(axis=1))
                yield batch
    return run


def _bounds(pivots: np.ndarray, rings: pd.DataFrame):
    """Each query's upper bound on the inner products inside every annulus."""
    low, high, norm = (rings[c].to_numpy() for c in ("low", "high", "norm"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                rows = _matrix(part["vector"])
                to_pivot = _distances(rows, pivots)[:, rings["pivot"].to_numpy()]
                gap = np.maximum(0, np.maximum(low - to_pivot, to_pivot - high))
                size = np.sqrt((rows ** 2).sum(axis=1))[:, None]
                # 2 <q, x> = |q|^2 + |x|^2 - |q - x|^2, and never above |q| |x|
                bound = np.minimum((size ** 2 + norm ** 2 - gap ** 2) / 2, size * norm)
                # rounding errors grow with the squares that the bound is made of
                bound += 1e-12 * (size ** 2 + norm ** 2 + to_pivot ** 2 + high ** 2) + 1e-6
                place = np.argsort(np.argsort(-bound, axis=1, kind="stable"), axis=1)
                n = len(rings)
                yield pd.DataFrame({"query": np.repeat(part["id"].to_numpy(), n), "vector": np.repeat(part["vector"].to_numpy(), n),
                                    "pivot": np.tile(rings["pivot"], len(part)), "ring": np.tile(rings["ring"], len(part)),
                                    "bound": bound.ravel(), "place": place.ravel()})
    return run


def _best(k: int):
    """The k best vectors of one part for each query that opens it."""
    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        held = held.sort_values("id")
        ids, rows = held["id"].to_numpy(), _matrix(held["vector"])
        found = []
        for at in range(0, len(asked), 256):
            part = asked.iloc[at:at + 256]
            scores = _scores(_matrix(part["vector"]), rows)
            for query, own in zip(part["query"], scores):
                own = np.where(ids == query, np.iinfo(np.int64).min, own)
                if len(own) > k:
                    least = np.partition(own, len(own) - k)[len(own) - k]
                    at_least = np.flatnonzero(own >= least)
                else:
                    at_least = np.arange(len(own))
                top = at_least[np.argsort(-own[at_least], kind="stable")[:k]]
                found.append(pd.DataFrame({"query": query, "id": ids[top], "score": own[top]})[ids[top] != query])
        return pd.concat(found)
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """``(query, rank, id, score)``: for each row of ``queries`` the ``k`` rows of
    ``vectors`` with the largest inner products, ties to the smaller id.

    Both tables have ``id`` (long, unique) and ``vector`` (array of integers as
    doubles, one length).  A vector is no result for the query of its own id.
    Rows with a null id or vector, an empty vector or a null or non-finite
    component take no part.  Fewer than ``k`` rows give as many results; other
    columns are ignored.
    """
    spark = vectors.sparkSession
    result = "query long, id long, score long"
    whole = ("id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) "
             "and abs(x) < double('infinity'))")
    vectors, queries = (df.select("id", "vector").where(whole) for df in (vectors, queries))
    # pivots and the scale of distances come from a bounded sample, picked by hash
    few = hash_sample(vectors, 64 * pivots, "id").orderBy(F.xxhash64("id")).limit(64 * pivots)
    sample = [r["vector"] for r in few.collect()]
    if not sample:
        return _ranked(spark.createDataFrame([], result), k).select("query", "rank", "id", "score")
    sample = np.array(sample, np.float64)
    centres = sample[:pivots]
    width = max(1e-9, float(_distances(sample, centres).min(axis=1).max()) / RINGS)

    keyed = stored(vectors.mapInPandas(_keyed(centres, width),
                                       "id long, vector array<double>, pivot long, distance double, ring long, norm double"),
                   "vector-index")
    rings = keyed.groupBy("pivot", "ring").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.max("norm").alias("norm"),
        F.ceil(F.count("*") / PART_ROWS).alias("parts")).orderBy("pivot", "ring")
    rings = rings.toPandas()  # at most PIVOTS * RINGS rows

    def parts() -> DataFrame:
        return F.broadcast(spark.createDataFrame(rings[["pivot", "ring", "parts"]]))

    query_parts = -(-queries.count() // PART_ROWS)
    held = (keyed.join(parts(), ["pivot", "ring"])
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts")
            .withColumn("query_part", F.explode(F.expr(f"sequence(0L, {max(0, query_parts - 1)}L)"))))
    asked = (queries.mapInPandas(_bounds(centres, rings), "query long, vector array<double>, pivot long, ring long, "
                                                          "bound double, place long")
             .join(parts(), ["pivot", "ring"]).withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).drop("parts")
             .withColumn("query_part", F.pmod(F.xxhash64("query"), F.lit(max(1, query_parts)))))
    # of one type on both sides: equal numbers of different types are dealt to different tasks
    keys = ["pivot", "ring", "part", "query_part"]

    def opened(some: DataFrame) -> DataFrame:
        return some.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(_best(k), result)

    first = stored(opened(asked.where(F.col("place") < FIRST_RINGS)), "first-annuli")
    reached = _ranked(first, k).where(F.col("rank") == k).select("query", F.col("score").alias("reached"))
    rest = (asked.where(F.col("place") >= FIRST_RINGS).join(reached, "query", "left")
            .where(F.col("reached").isNull() | (F.col("bound") >= F.col("reached"))).drop("reached"))
    return _ranked(first.union(opened(rest)), k).select("query", "rank", "id", "score")
