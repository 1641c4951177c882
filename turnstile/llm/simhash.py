"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, the majority of that bit over the
hashes of a text's word shingles.  Two texts are linked when their
fingerprints differ in few bits, and linked texts form a component.

Links are found by a self-join of binary tries: pairs of nodes go down
together, the bits on which their branches differ add up, and a pair is left
as soon as it has spent the error budget.  Spark spreads the join: with two
more blocks of bits than allowed errors, linked fingerprints agree on at least
two whole blocks, so every choice of two blocks gives small independent tries.
A trie that is still too large for one task is divided again in the same way
over its remaining bits, which loses no link however alike the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from turnstile.llm.components import connected_components
from turnstile.llm.frames import id_and, stored

BITS = 64
#: Fingerprints of one trie at most; larger tries are divided.
TRIE_ROWS = 1024
#: Node pairs that a task may hold at once.
PAIRS_AT_ONCE = 2_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII
    white space, shingles joined by spaces and counted with repeats.  Fewer
    words than a shingle count as one shingle; no word (or null) gives 0."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, last, 65536):
        part = words[start:min(start + 65536, last) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if last > 1 else [b" ".join(words)]
        hashes = np.array([xxh64_intdigest(s, seed) for s in shingles], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > last).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, id_and(rows, "fingerprint long"))


def trie_links(prints: np.ndarray, trie: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in one trie that differ in at most ``budget`` bits.

    ``prints`` (unsigned, distinct within a trie) is sorted by ``trie``, then
    value; a node is a range of positions.  All tries go down one bit at a time.
    """
    edges = np.flatnonzero(np.r_[True, trie[1:] != trie[:-1], True])
    a_lo, a_hi = edges[:-1], edges[1:]
    b_lo, b_hi, spent = a_lo, a_hi, np.zeros(len(a_lo), np.int8)
    left, right = [], []
    for bit in range(BITS - 1, -1, -1):
        own = a_lo == b_lo
        leaf = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        i, j = a_lo[leaf & ~own], b_lo[leaf & ~own]
        near = np.bitwise_count(prints[i] ^ prints[j]) <= budget
        left.append(i[near])
        right.append(j[near])
        a_lo, a_hi, b_lo, b_hi, spent, own = (x[~leaf] for x in (a_lo, a_hi, b_lo, b_hi, spent, own))
        if not len(a_lo):
            break
        ones = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)]
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        other = ~own  # a node paired with itself meets its two halves once
        steps = [(a_lo, a_mid, b_lo, b_mid, spent), (a_mid, a_hi, b_mid, b_hi, spent),
                 (a_lo, a_mid, b_mid, b_hi, spent + 1),
                 tuple(x[other] for x in (a_mid, a_hi, b_lo, b_mid, spent + 1))]
        a_lo, a_hi, b_lo, b_hi, spent = (np.concatenate(x) for x in zip(*steps))
        live = (a_lo < a_hi) & (b_lo < b_hi) & (spent <= budget)
        a_lo, a_hi, b_lo, b_hi, spent = (x[live] for x in (a_lo, a_hi, b_lo, b_hi, spent))
    rest = a_lo != b_lo  # nodes still paired below the last bit
    return np.concatenate([*left, a_lo[rest]]), np.concatenate([*right, b_lo[rest]])


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per position that keeps the same components."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == root).all():
            moved = np.flatnonzero(root != np.arange(n))
            return moved, root[moved]
        root = after


def _join_tries(budget: int):
    """Links within each row's list of fingerprints, at most one per member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy().view(np.uint64)
            trie = np.repeat(np.arange(len(sizes)), sizes)
            cost = np.cumsum(sizes.astype(np.int64) ** 2) // PAIRS_AT_ONCE
            cuts = np.flatnonzero(np.r_[True, cost[1:] != cost[:-1], True]) if len(cost) else []
            at = np.r_[0, np.cumsum(sizes)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                part, own = values[at[lo]:at[hi]], trie[at[lo]:at[hi]]
                order = np.lexsort((part, own))
                part, own = part[order], own[order]
                a, b = _forest(len(part), *trie_links(part, own, budget))
                yield pa.RecordBatch.from_arrays([pa.array(part[a].view(np.int64)), pa.array(part[b].view(np.int64))], ["a", "b"])
    return run


def _blocks(bits: list[int], count: int) -> list[int]:
    """The given bit positions as ``count`` masks of near equal size."""
    return [sum(1 << int(x) for x in part) for part in np.array_split(bits, count)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links(prints: DataFrame, max_bits: int = 4, trie_rows: int = TRIE_ROWS) -> DataFrame:
    """Links ``(a, b)`` between distinct values of the long column
    ``fingerprint`` that differ in at most ``max_bits`` bits, enough to join
    exactly the values that all such links join."""
    spark = prints.sparkSession
    found = spark.createDataFrame([], "a long, b long")
    if max_bits < 1:
        return found
    masks = [a | b for a, b in combinations(_blocks(list(range(BITS)), max_bits + 2), 2)]
    choice = F.explode(F.array(*(F.lit(_signed(m)) for m in masks)))
    rows = prints.select("fingerprint", choice.alias("mask"))
    while True:
        rows = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        sizes = stored(sizes, "trie-sizes")
        small = (rows.join(sizes.where(F.col("n") <= trie_rows), ["mask", "key"])
                 .groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members")))
        found = found.union(small.select("members").mapInArrow(_join_tries(max_bits), "a long, b long"))
        large = sizes.where(F.col("n") > trie_rows)
        used = [r["mask"] for r in large.select("mask").distinct().collect()]
        if not used:
            return found
        # at most max_bits errors leave one of max_bits + 1 parts of the free bits whole
        finer = []
        for mask in used:
            free = [x for x in range(BITS) if not mask >> x & 1]
            finer += [(mask, _signed(mask % (1 << BITS) | part)) for part in _blocks(free, max_bits + 1)]
        finer = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        rows = stored(rows.join(large.select("mask", "key"), ["mask", "key"]).join(finer, "mask")
                      .select("fingerprint", F.col("finer").alias("mask")).distinct(), "trie-rows")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """``(id, fingerprint, component)`` of every row of ``docs``.

    ``component`` is the smallest id reachable over links, the row's own
    included.  Exact copies share a fingerprint and cost one row in the join.
    Null and empty texts share the fingerprint 0.  Rows without an id take part
    and get their component's smallest id, or null if it has none.  Repeated
    rows stay repeated; other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(links(distinct, max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component"))
    classes = rooted.join(least, "root").select("fingerprint", "component")
    return prints.join(classes, "fingerprint").select("id", "fingerprint", "component")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
             max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id,
    then text hash.  Rows are told apart by id and text, so of equal rows one
    stays, and a repeated id takes no different text along.  Rows without an id
    stay only where their component has no other.  Texts move between tasks once;
    only rows that repeat are compared with each other."""
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    classes = near_duplicates(texts, "key", "text", shingle_words, max_bits)
    chosen = stored(classes.where(F.col("id").eqNullSafe(F.col("component")))
                    .groupBy(F.col("id").alias("key")).agg(F.count("*").alias("n")), "kept-keys")
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    single = rows.join(chosen.where("n = 1"), "key", "left_semi")
    repeated = rows.join(chosen.where("n > 1"), "key", "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select("row.*")
