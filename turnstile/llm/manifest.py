"""Merkle trees over a dataset, with a proof for every row.

The rows of a group are leaves in order of their integer id; every 16
consecutive hashes become the hash of their hex text, level by level, until one
is left.  The groups' last hashes, in order of the group, become the dataset's
root in the same way.  Whoever knows the root can check one row with its path.

No leaf is sorted into place.  The ids of a group form a bitmap, of which only
words with a bit are kept; a directory of bit counts over the words gives the
number of smaller ids, which is the leaf's place.  From the place follow the
parent and the slot in it, so a level is one aggregation into keyed slots.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import running_start, stored

#: Hashes below one node, as a power of two.
FAN_BITS = 4
FAN = 1 << FAN_BITS
HEX = 64
#: Words of a bitmap (6 bits of the id each) are counted by 2^9 together, these counts again, and so on.
WORD_BITS, DIRECTORY_BITS = 6, 9
PATH = "array<struct<before: string, after: string>>"


def row_hash(*columns: Column) -> Column:
    """The hash of a row: each value as its UTF-8 byte count, ``:`` and the
    value, or ``-`` for null."""
    texts = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the other hashes on its path."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def path_text(path: Column) -> Column:
    """All other hashes on a path, from the leaf up and left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def ranks(ids: DataFrame) -> DataFrame:
    """``(group, word, bits, base, size)`` from rows ``(group, id)``: the bitmap
    of each group's ids in words of 64, with the number of ids in earlier words
    and in the whole group.  Equal ids count once."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int"))
    words = (ids.groupBy("group", F.shiftright("id", WORD_BITS).alias("word")).agg(F.bit_or(bit).alias("bits"))
             .withColumn("size", F.bit_count("bits").cast("long")))
    words = stored(words, "id-bitmaps")
    low, high = words.agg(F.min("word"), F.max("word")).first()
    # counts of ever wider ranges, until few are left; each holds at most 2^9 of the level below
    levels = [words.select("group", F.col("word").alias("part"), "size")]
    while low is not None and high - low >= 1 << DIRECTORY_BITS:
        low, high = low >> DIRECTORY_BITS, high >> DIRECTORY_BITS
        levels.append(levels[-1].groupBy("group", F.shiftright("part", DIRECTORY_BITS).alias("part")).agg(F.sum("size").alias("size")))
    inside = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    top = levels.pop()
    before = top.select("group", "part", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("base"))
    total = top.groupBy("group").agg(F.sum("size").alias("total"))
    for level in reversed(levels):
        inside = Window.partitionBy("group", "above").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        local = level.withColumn("above", F.shiftright("part", DIRECTORY_BITS))
        local = local.withColumn("local", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        before = (local.alias("l").join(before.alias("b"), F.col("l.group").eqNullSafe(F.col("b.group")) & (F.col("above") == F.col("b.part")))
                  .select("l.group", "l.part", (F.col("base") + F.col("local")).alias("base")))
    based = words.alias("w").join(before.alias("b"), F.col("w.group").eqNullSafe(F.col("b.group")) & (F.col("word") == F.col("part")))
    return (based.join(total.alias("t"), F.col("w.group").eqNullSafe(F.col("t.group")))
            .select("w.group", "word", "bits", "base", F.col("total").alias("size")))


def placed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, the number of smaller ids in the same group, and
    ``size``, the number of different ids there; both null without an id."""
    words = ranks(rows.where("id is not null").select("group", "id"))
    low = F.col("id").bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int")
    smaller = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), low))
    return (rows.alias("r").join(words.alias("w"), F.col("r.group").eqNullSafe(F.col("w.group"))
                                 & (F.shiftright("r.id", WORD_BITS) == F.col("word")), "left")
            .select("r.*", (F.col("base") + F.bit_count(F.col("bits").bitwiseAND(smaller))).alias("place"), "size"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of each group's tree above ``(group, place, size, hash)``, as
    ``(group, place, size, text, hash)`` with the text of the hashes below.

    Hashes of one place count once: the smallest stands.  A group that is down
    to one hash takes it along unchanged.
    """
    longest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below = [], leaves
    while longest > 1 or not levels:
        slot = F.col("place").bitwiseAND(F.lit(FAN - 1))
        slots = [F.min(F.when(slot == i, F.col("hash"))).alias(f"slot{i}") for i in range(FAN)]
        nodes = (below.groupBy("group", F.shiftright("place", FAN_BITS).alias("place"), "size").agg(*slots)
                 .withColumn("text", F.concat_ws("", *(f"slot{i}" for i in range(FAN)))))
        levels.append(stored(nodes.select(
            "group", "place", F.ceil(F.col("size") / FAN).alias("size"), "text",
            F.when(F.col("size") > 1, F.sha2("text", 256)).otherwise(F.col("text")).alias("hash"),
            (F.col("size") == 1).alias("alone")), "tree-level"))
        below, longest = levels[-1], -(-longest // FAN)
    return levels


def _step(node: str, place: Column) -> Column:
    """The path from the slot of ``place`` through ``node`` and on to the root."""
    at = place.bitwiseAND(F.lit(FAN - 1)).cast("int") * HEX
    text = F.col(f"{node}.text")
    own = F.struct(F.substring(text, F.lit(1), at).alias("before"), F.substring(text, at + HEX + 1, F.lit(FAN * HEX)).alias("after"))
    return F.when(F.col(f"{node}.alone"), F.col(f"{node}.path")).otherwise(F.concat(F.array(own), F.col(f"{node}.path")))


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with the path above each node; ``tops`` has
    ``(group, path, ...)``, the path above each group's last hash."""
    extra = [c for c in tops.columns if c not in ("group", "path")]
    nodes = levels[-1].alias("n").join(tops.alias("t"), F.col("n.group").eqNullSafe(F.col("t.group"))).select("n.*", "path", *extra)
    for level in reversed(levels[:-1]):
        nodes = (level.alias("l").join(nodes.alias("up"), F.col("l.group").eqNullSafe(F.col("up.group"))
                                       & (F.shiftright("l.place", FAN_BITS) == F.col("up.place")))
                 .select("l.*", _step("up", F.col("l.place")).alias("path"), *(f"up.{c}" for c in extra)))
    return nodes


def _ordered(groups: DataFrame) -> DataFrame:
    """``groups`` with ``place``, its position in order of ``group`` (null
    first), and ``size``; ranges of groups are counted apart."""
    parts = stored(groups.repartitionByRange("group").withColumn("part", F.spark_partition_id())
                   .withColumn("one", F.lit(1).cast("long")).withColumn("all", F.lit(0)), "groups")
    return running_start(parts, ["all"], "part", [F.col("group")], "one", "place").withColumn("size", F.lit(parts.count()))


def manifest(rows: DataFrame, id_col: str, group_col: str, hash_col: str) -> DataFrame:
    """``(row, group_root, root, path)`` for every row, the row as a struct.

    ``hash_col`` holds the leaf's hash as hex text, as from ``row_hash``, and
    ``path`` what ``fold`` needs to get from it to ``root``.  Ids are integers.
    Where rows share group and id but not the hash, the smallest hash stands in
    the tree and the others do not fold to the root.  A row without an id has
    no place: its path and roots are null.  A null group is a group of its own.
    Columns may have any names; an empty table gives an empty one.
    """
    leaves = rows.select(F.struct("*").alias("row"), F.col(group_col).alias("group"), F.col(id_col).cast("long").alias("id"),
                         F.col(hash_col).alias("hash"))
    leaves = stored(placed(stored(leaves, "leaves")), "placed-leaves")
    levels = _levels(leaves.where("place is not null").select("group", "place", "size", "hash"))
    groups = _ordered(levels[-1].select("group", "hash"))
    upper = _levels(groups.select(F.lit(0).alias("group"), "place", "size", "hash"))
    none = F.array().cast(PATH)
    over = _with_paths(upper, upper[-1].select("group", none.alias("path"), F.col("hash").alias("root")))
    tops = groups.alias("g").join(over.alias("o"), F.shiftright("g.place", FAN_BITS) == F.col("o.place")).select(
        "g.group", _step("o", F.col("g.place")).alias("path"), F.col("g.hash").alias("group_root"), "root")
    nodes = _with_paths(levels, tops)
    return (leaves.alias("l").join(nodes.alias("n"), F.col("l.group").eqNullSafe(F.col("n.group"))
                                   & (F.shiftright("l.place", FAN_BITS) == F.col("n.place")), "left")
            .select("row", "group_root", "root", _step("n", F.col("l.place")).alias("path")))
