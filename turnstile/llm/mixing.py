"""Mixing sources to target weights.

Each source's documents are shuffled, put end to end and cut into blocks of
equal size.  A schedule says which source fills each slot of the mix: slot k
takes the point frac(k * g) of a golden-ratio lattice, and cumulative weights
map points to sources.  Every stretch of the mix thus holds the sources close
to their weights.  The slots of a source are ranked and take its blocks in
order, starting over when a source is used more than once.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import running_start, stored

#: Words in a block.
BLOCK_WORDS = 4096
#: Documents of a source, and slots, that one task puts in order (about).
PART_ROWS = 100_000
_GOLDEN = (5 ** 0.5 - 1) / 2


def targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Adds to ``(source, source_size)`` each source's ``target``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times the total size by weight.  No target exceeds ``most`` times
    its source's size; what that leaves over goes to the others by weight.  One
    row per source is ordered here, never documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # in order of room per weight the first sources stop at their room, the rest share what is left
    return (sizes.withColumn("weight", given).withColumn("room", most * F.col("source_size"))
            .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * share)
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy()))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("room")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def schedule(plan: DataFrame, block: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``(source, slot, pass, block, words)``: the block that fills each slot.

    ``plan`` has ``(source, source_size, target)``.  A source has as many slots
    as its target needs; the last one takes only the words still missing.
    """
    per_pass = F.ceil(F.col("source_size") / block)
    passes = F.floor(F.col("words") / F.col("source_size"))
    rest = F.col("words") - passes * F.col("source_size")
    plan = (plan.where("source_size > 0 and target >= 1").withColumn("words", F.floor("target"))
            .withColumn("per_pass", per_pass).withColumn("passes", passes).withColumn("rest", rest)
            .withColumn("slots", F.col("passes") * F.col("per_pass") + F.ceil(F.col("rest") / block))
            .withColumn("first", F.coalesce(F.sum("slots").over(
                Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    plan = stored(plan, "mix-plan")
    total = plan.agg(F.sum("slots")).first()[0] or 1
    step = next(s for s in range(max(1, round(total * _GOLDEN)), 2 * total + 2) if gcd(s, total) == 1)
    back = pow(step, -1, total) if total > 1 else 0
    # the lattice has one point for each slot, so a range of points is a number of slots
    points = (plan.withColumn("from", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(part_rows))))
              .withColumn("point", F.explode(F.sequence(F.col("from"), F.least(F.col("from") + part_rows, "slots") - 1))))
    slot = ((F.col("first") + F.col("point")).cast("decimal(19,0)") * F.lit(back) % F.lit(total)).cast("long")
    slots = (points.withColumn("slot", slot).withColumn("one", F.lit(1))
             .withColumn("part", F.floor(F.col("slot") / part_rows)))
    ranked = running_start(slots, ["source"], "part", [F.col("slot")], "one", "rank")
    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest") > 0)
    return ranked.select("source", "slot", F.floor(F.col("rank") / F.col("per_pass")).alias("pass"),
                         (F.col("rank") % F.col("per_pass")).alias("block"),
                         F.when(last, (F.col("rest") - 1) % block + 1).otherwise(block).alias("words"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        block: int = BLOCK_WORDS, part_rows: int = PART_ROWS) -> DataFrame:
    """How much of each document the mix takes, and where it first appears:
    ``(id, source, size, source_size, target, taken, first_slot)``, one row for
    each row of ``docs``.

    Sizes are words, split at ASCII white space; a null text has none.  A null
    source is a source of its own.  ``taken`` counts repeats; a source's taken
    words are its target without the fraction, and none of its words is taken
    more than once more often than another.  The shuffle depends on id, text
    and size alone, so reruns agree.  Documents that the mix leaves out have
    ``taken`` 0 and no ``first_slot``.  Rows may repeat and ids may be null;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.length(F.regexp_replace(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), r"[\x20\x09-\x0D]+", ""))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"),
                              F.xxhash64(F.col(id_col), text).alias("shuffle")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    plan = stored(targets(sizes.drop("n"), list(weights), share, most), "mix-targets")
    parts = max(1, -(-rows.count() // part_rows))
    placed = running_start(rows.withColumn("part", F.pmod("shuffle", F.lit(parts))), ["source"], "part",
                           [F.col("shuffle"), F.col("id"), F.col("size")], "size", "start")
    placed = stored(placed.drop("part", "shuffle"), "mix-order")

    end = F.col("start") + F.col("size")
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))))
              .select("source", "start", "block",
                      F.greatest(F.col("start") - F.col("block") * block, F.lit(0)).alias("from"),
                      F.least(end - F.col("block") * block, F.lit(block)).alias("to")))
    slots = schedule(plan, block, part_rows)
    taken = (pieces.alias("p").join(slots.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))
                                    & (F.col("p.block") == F.col("s.block")))
             .where("from < words")
             .groupBy("p.source", "start")
             .agg(F.sum(F.least("to", "words") - F.col("from")).alias("taken"), F.min("slot").alias("first_slot")))
    return (placed.alias("d")
            .join(taken.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.start") == F.col("t.start"))
                  & (F.col("d.size") > 0), "left")
            .join(plan.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source")))
            .select("d.id", "d.source", "d.size", "g.source_size", "g.target",
                    F.coalesce("t.taken", F.lit(0)).alias("taken"), "t.first_slot"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **plan) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``taken`` words and
    ``first_slot``, which replace columns of these names; ``plan`` goes to ``mix``.
    Rows that repeat both id and text share their words."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    shares = (mix(docs.withColumn("_key", key), "_key", text_col, **plan).where("taken > 0")
              .groupBy("id").agg(F.sum("taken").alias("taken"), F.min("first_slot").alias("first_slot"))
              .select("id.*", "taken", "first_slot"))
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("m.id")) & (F.xxhash64(f"d.{text_col}") == F.col("m.text"))
    return docs.drop("taken", "first_slot").alias("d").join(shares.alias("m"), same).select("d.*", "m.taken", "m.first_slot")
