"""Phrases whose words belong together, best first in each language.

A phrase of 2 to 5 words that occurs ``a`` times scores, at each cut into a
first part seen ``l`` times and a rest seen ``r`` times, ``1000 a n / (l r)``
among ``n`` words; its weakest cut counts.  As ``a`` is at most ``l`` and ``r``,
no phrase that starts or ends with a word seen ``f`` times scores above
``1000 n / f``.

This bound directs the search.  The frontier holds the words that may start or
end a phrase, rarest first.  The search opens the best part of it, grows
phrases there word by word out of phrases that are frequent themselves, and
scores them.  Once a language has enough survivors, only words whose bound
reaches its last one still have to be opened; then its list is settled.

Counting is exact.  Tasks know frequent and open words by bit tables of a fixed
size; a false hit there costs a row in a shuffle and changes no count.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from turnstile.llm.frames import stored

#: Bits of a table that tells tasks which words or phrases are frequent.
TABLE_BITS = 26
#: Bytes of text that a task splits into words at once.
CHUNK_BYTES = 4 << 20

_BREAKS = b".,;:!?\n\v\f\r"
#: Lower-cases A-Z and turns every sign that ends a piece into a full stop.
_PLAIN = bytes(ord(".") if c in _BREAKS else c + 32 if 65 <= c <= 90 else c for c in range(256))


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[bytes]:
    """``texts`` in plain form and joined into runs of about ``limit`` bytes; a
    longer text is cut where a piece ends."""
    run, size = [], 0
    for text in texts:
        text, start = text.translate(_PLAIN), 0
        while len(text) - start > limit:
            cut = text.rfind(b".", start, start + limit)
            cut = cut if cut > start else text.find(b".", start + limit)
            if cut < 0:
                break
            yield text[start:cut]
            start = cut
        run.append(text[start:])
        size += len(run[-1])
        if size >= limit:
            yield b".".join(run)
            run, size = [], 0
    if run:
        yield b".".join(run)


def _words(chunk: bytes) -> list[bytes]:
    """The words of a run, with a full stop between pieces."""
    return chunk.replace(b".", b" . ").split()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """``(lang, words)`` for runs of the texts in columns ``lang`` and ``text``."""
    for batch in batches:
        groups = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            groups.setdefault(lang, []).append(text.as_py())
        for lang, texts in groups.items():
            for chunk in chunks(texts):
                yield lang, _words(chunk)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxh64_intdigest(lang.encode()) & 0xFFFFFFFF
    return np.array([xxh64_intdigest(w, seed) for w in words], np.uint64)


def _longer(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at the end."""
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xD1342543DE82EF95) + more


_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("slot", pa.int64()), ("n", pa.int64())])


def _counts(lang: str, phrases: list[bytes], slots: np.ndarray, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(phrases), np.int8))), pa.array(phrases, pa.binary()).view(pa.string()),
         pa.array(slots.astype(np.int64)), pa.array(n, pa.int64())], schema=_COUNTS)


def _total(counted: DataFrame) -> DataFrame:
    return counted.groupBy("lang", "phrase", "slot").agg(F.sum("n").alias("n"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, phrase, slot, n)`` of every word in rows ``(lang, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            found = Counter(words)
            found.pop(b".", None)
            names = list(found)
            yield _counts(lang, names, _slots(_hashes(lang, names)), list(found.values()))

    return _total(texts.mapInArrow(run, "lang string, phrase string, slot long, n long"))


def _table(rows: DataFrame) -> bytes:
    """The slots of ``rows`` as a bit table, compressed: with few rows it is
    nearly empty, and every machine keeps a copy."""
    parts = (rows.groupBy(F.shiftright("slot", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(0x7FFF))).alias("bits")))
    table = np.zeros((1 << TABLE_BITS - 15, 4096), np.uint8)
    for row in parts.toLocalIterator():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return zlib.compress(table, 1)


def _unpack(table: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table), np.uint8)


def _holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _slots(hashes)
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_counts(texts: DataFrame, length: int, frequent: bytes, ends: bytes, shorter: bytes | None) -> DataFrame:
    """``(lang, phrase, slot, n)`` of phrases of ``length`` frequent words that
    start or end with an open one.

    ``shorter`` holds the frequent ones of one word less.  A phrase with an open
    first word is left out if it continues none of them, one with an open last
    word if none of them ends it.
    """
    tables = texts.sparkSession.sparkContext.broadcast((frequent, ends, shorter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ends, shorter = (table and _unpack(table) for table in tables.value)
        for lang, words in _by_language(batches):
            names = list(dict.fromkeys(words))
            number = dict(zip(names, range(len(names))))
            own = _hashes(lang, names)
            inside, opened = _holds(frequent, own), _holds(ends, own)
            if b"." in number:
                inside[number[b"."]] = False
            if not (inside & opened).any():
                continue
            text = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            count = len(text) - length + 1
            if count < 1:
                continue
            inside, opened = inside[text], opened[text]
            first, last = opened[:count], opened[length - 1:]
            starts = np.logical_and.reduce([first | last, *(inside[i:i + count] for i in range(length))]).nonzero()[0]
            if shorter is not None and len(starts):
                def known(at: np.ndarray) -> np.ndarray:
                    hashes = own[text[at]]
                    for i in range(1, length - 1):
                        hashes = _longer(hashes, own[text[at + i]])
                    return _holds(shorter, hashes)

                starts = starts[(~first[starts] | known(starts)) & (~last[starts] | known(starts + 1))]
            # phrases get numbers word by word, so that equal numbers mean equal phrases
            numbers, hashes = text[starts], own[text[starts]]
            for i in range(1, length):
                more = text[starts + i]
                hashes = _longer(hashes, own[more])
                distinct, at, numbers, n = np.unique(numbers * len(names) + more, return_index=True, return_inverse=True, return_counts=True)
            if len(starts):
                phrases = [b" ".join(words[s:s + length]) for s in starts[at].tolist()]
                yield _counts(lang, phrases, _slots(hashes[at]), n)

    return _total(texts.mapInArrow(run, "lang string, phrase string, slot long, n long"))


def scored(words: DataFrame, phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Surviving phrases as ``(lang, phrase, a, l, r, n, score)``.

    ``sizes`` has each language's words ``n`` and ``most``, the occurrences of
    its commonest open word; only phrases with open words at both ends count.  A
    phrase that another one with as many occurrences contains does not survive;
    it is enough to look at those with one word more.
    """
    known = words.select("lang", "phrase", "n").union(phrases.select("lang", "phrase", "n"))
    length = F.size(F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), length.alias("length"),
                          F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring_index(phrase, ' ', k - length)"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(sizes, "lang"))
    cuts = stored(cuts, "cuts")
    wide = [F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")]
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide[0] * wide[1], wide[2] * wide[3])
    closed = ((F.col("k") == 1) & (F.col("l") > F.col("most"))) | ((F.col("k") == F.col("length") - 1) & (F.col("r") > F.col("most")))
    best = (cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"),
        F.max(closed).alias("closed"), F.count("*").alias("found"), F.first("length").alias("length"))
        .where(~F.col("closed") & (F.col("found") == F.col("length") - 1)))
    held = cuts.where((F.col("k") == F.col("length") - 1) & (F.col("l") == F.col("a"))).select("lang", F.col("first").alias("phrase")).union(
        cuts.where((F.col("k") == 1) & (F.col("r") == F.col("a"))).select("lang", F.col("rest").alias("phrase")))
    return best.join(held.distinct(), ["lang", "phrase"], "left_anti").select("lang", "phrase", "cut.*").drop("k")


def _first_frontier(counted: DataFrame, least: int, share: float) -> DataFrame:
    """``(lang, n, most, top)`` of each language with a frequent word: its words,
    the occurrences of the commonest word to open first, and of the commonest."""
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("n"), F.max("n").alias("top"))
    # words with the same count open together, so a language has few rows here
    counts = (counted.where(F.col("n") >= least).groupBy("lang", F.col("n").alias("f")).agg(F.sum("n").alias("part"))
              .withColumn("held", F.sum("part").over(Window.partitionBy("lang").orderBy("f"))).join(sizes, "lang"))
    first = F.coalesce(F.max(F.when(F.col("held") <= share * F.col("n"), F.col("f"))), F.min("f"))
    return stored(counts.groupBy("lang", "n", "top").agg(first.alias("most")).select("lang", "n", "most", "top"), "frontier")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", best: int = 2000, least: int = 100,
                 most_words: int = 5, first_share: float = 0.25) -> DataFrame:
    """The ``best`` phrases of each language as ``(lang, rank, phrase, a, l, r,
    n, score)``, by score, then occurrences, then text.

    A phrase has 2 to ``most_words`` words and occurs at least ``least`` times.
    Words end at spaces and tabs, and no phrase goes across ``.,;:!?`` or a line
    end.  A null language is ``und``; null and empty texts have no words, and
    repeated rows count each time.  The search first opens the rarest words that
    make up ``first_share`` of a language, which changes its work, not its result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counted = stored(word_counts(texts), "word-counts")
    words = counted.where(F.col("n") >= least)
    frequent = _table(words)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    frontier, lists = _first_frontier(counted, least, first_share), []
    while frontier.count():
        opened = words.join(frontier.drop("n"), "lang").where(F.col("n") <= F.col("most"))
        ends, own = _table(opened), texts.join(frontier.select("lang"), "lang", "left_semi")
        phrases, shorter = [], None
        for length in range(2, most_words + 1):
            phrases.append(stored(phrase_counts(own, length, frequent, ends, shorter).where(F.col("n") >= least), "phrases"))
            shorter = _table(phrases[-1])
        found = scored(words, reduce(DataFrame.union, phrases), frontier)
        found = stored(found.withColumn("rank", ranked).where(F.col("rank") <= best), "ranked-phrases")
        # a word that is still closed may matter while its bound reaches the last score of a full list
        last = found.where(F.col("rank") == best).select("lang", "score")
        reach = F.coalesce(F.call_function("div", F.lit(1000).cast("decimal(4,0)") * F.col("n"), F.col("score")), F.col("top"))
        nxt = stored(frontier.join(last, "lang", "left").withColumn("reach", F.least(reach, F.col("top"))), "frontier")
        lists.append(found.join(nxt.where("reach <= most").select("lang"), "lang", "left_semi"))
        frontier = nxt.where("reach > most").select("lang", "n", F.col("reach").alias("most"), "top")
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return reduce(DataFrame.union, (part.select(*columns) for part in lists)) if lists else (
        texts.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long"))
