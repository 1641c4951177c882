"""Finding benchmark items inside training documents.

The test items form a BM25 inverted index.  Every document is cut into
overlapping passages, each longer than the longest item, and every passage is
a query.  An item's weights are divided by its score for its own text, so one
threshold suits items of any length.  As in block-max WAND, items lie in blocks
with the largest weight of each term, and a block is opened only where the
maxima of a passage's terms reach the threshold.  No item above the threshold
is missed.  What the index returns counts only if the passage repeats most runs
of words of the whole item, and words of both its question and its answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import id_and, stored

K1, B = 1.2, 0.75
#: Items in one block of the index, and in one index at most.
BLOCK_ITEMS = 16
INDEX_ITEMS = 2000
#: Words that tasks look up at once.
WORDS_AT_ONCE = 1_000_000

#: Scripts written without spaces, from Thai to Han: each sign counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_PLAIN = re.compile(r"\w+")
_MIXED = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")


def words(text: str) -> list[str]:
    """The words of a text without punctuation."""
    return (_PLAIN if text.isascii() else _MIXED).findall(text)


class Item(NamedTuple):
    """A test item: its id and the lower-cased words of question and answer."""

    id: object
    question: list[str]
    answer: list[str]


def shingles(sequence: list[str], size: int) -> set[tuple[str, ...]]:
    """All runs of ``size`` words, or the whole sequence if it is shorter."""
    return {tuple(sequence[i:i + size]) for i in range(max(1, len(sequence) - size + 1))} if sequence else set()


def overlap(part: list[str], passage: list[str], size: int) -> float:
    """Share of the part's shingles that the passage has; 1 for an empty part."""
    own = shingles(part, size)
    if not own:
        return 1.0
    return len(own & shingles(passage, min(size, len(part)))) / len(own)


class ItemIndex:
    """Inverted index of test items with block maxima."""

    def __init__(self, items: list[Item]):
        self.items = sorted((i for i in items if i.question or i.answer), key=lambda i: len(i.question) + len(i.answer))
        counts = [Counter(i.question + i.answer) for i in self.items]
        sizes = [sum(c.values()) for c in counts]
        self.longest = max(sizes, default=0)
        found = Counter(t for c in counts for t in c)
        self.term = {t: n for n, t in enumerate(found, 1)}
        idf = {t: np.log1p((len(counts) - n + 0.5) / (n + 0.5)) for t, n in found.items()}
        mean = np.mean(sizes) if sizes else 1
        postings: list[list[tuple[int, float]]] = [[] for _ in range(len(self.term) + 1)]
        for item, (count, size) in enumerate(zip(counts, sizes)):
            weight = {t: idf[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean)) for t, n in count.items()}
            own = sum(weight.values())
            for t, w in weight.items():
                postings[self.term[t]].append((item, w / own))
        self.starts = np.r_[0, np.cumsum([len(p) for p in postings])]
        self.item = np.array([i for p in postings for i, _ in p], np.int64)
        self.weight = np.array([w for p in postings for _, w in p])
        self.maxima = np.zeros((len(postings), -(-len(self.items) // BLOCK_ITEMS)))
        np.maximum.at(self.maxima, (np.repeat(np.arange(len(postings)), np.diff(self.starts)), self.item // BLOCK_ITEMS),
                      self.weight)

    def scores(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Items that score at least ``threshold`` for distinct ``terms``."""
        open_blocks = self.maxima[terms].sum(axis=0) >= threshold
        if not open_blocks.any():
            return []
        at = np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in terms])
        at = at[open_blocks[self.item[at] // BLOCK_ITEMS]]
        score = np.bincount(self.item[at], self.weight[at], len(self.items))
        return [(int(i), float(score[i])) for i in np.flatnonzero(score >= threshold)]

    def search(self, texts: list[list[str]], threshold: float) -> Iterator[tuple[int, int, float, int, int]]:
        """``(text, item, score, start, end)`` for every passage of the texts and
        every item that scores at least ``threshold`` on it."""
        if not self.items:
            return
        get = self.term.get
        terms = np.array([get(w, 0) for text in texts for w in text], np.int64)
        at = np.r_[0, np.cumsum([len(t) for t in texts])]
        passages = np.maximum(1, -(-np.diff(at) // self.longest) - 1)
        text = np.repeat(np.arange(len(texts)), passages)
        start = at[text] + self.longest * (np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages))
        end = np.minimum(start + 2 * self.longest, at[text + 1])
        threshold -= 1e-9  # sums in another order may differ in the last digits
        reach = np.zeros(len(text), bool)
        for block in self.maxima.T:
            total = np.r_[0, np.cumsum(block[terms])]
            reach |= total[end] - total[start] >= threshold
        for p in np.flatnonzero(reach):
            own = np.unique(terms[start[p]:end[p]])
            for item, score in self.scores(own[own > 0], threshold):
                yield int(text[p]), item, score, int(start[p] - at[text[p]]), int(end[p] - at[text[p]])


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = 0.6, shingle_words: int = 5, min_overlap: float = 0.8,
               min_words: float = 0.5) -> DataFrame:
    """``(id, item_id, score, question_overlap, answer_overlap)`` for every row of
    ``docs`` that repeats a test item, once for each item.

    ``items`` has the columns ``item_id``, ``question`` and ``answer``; either
    text may be null or empty, and an item without words matches nothing.  The
    items are indexed in parts of ``INDEX_ITEMS`` of similar length, and one pass
    over ``docs`` searches all parts.  Words are lower-cased; punctuation does not
    count, and each sign of a script without spaces is a word.  ``score`` is the share
    of the item's own BM25 score that its best passage reaches.  The passage has at
    least ``min_overlap`` of the whole item's shingles, and ``min_words`` of the
    single words of question and answer each; the overlaps are these shares of
    words.  So one changed word in a short answer hides no item.  Null and empty
    texts hold no item.  Repeated rows come back each; other columns of either
    table are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = id_and(rows, f"item_id {item_kind}, score double, question_overlap double, answer_overlap double")
    listed = [Item(r["item_id"], words((r["question"] or "").lower()), words((r["answer"] or "").lower()))
              for r in items.select("item_id", "question", "answer").distinct().collect()]
    listed.sort(key=lambda i: (len(i.question) + len(i.answer), i.question, i.answer))
    indexes = [ItemIndex(listed[at:at + INDEX_ITEMS]) for at in range(0, len(listed), INDEX_ITEMS)]
    return rows.mapInArrow(_finder(indexes, threshold, shingle_words, min_overlap, min_words), schema)


def remove_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` without the rows that repeat a test item; ``limits`` go to
    ``find_leaks``.  Rows are told apart by id and text, so a null or repeated
    id takes no clean row along."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    leaks = stored(find_leaks(keyed, items, "key", "text", **limits).select("id.*").distinct(), "leaks")
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("l.id")) & (F.xxhash64(f"d.{text_col}") == F.col("l.text"))
    return docs.alias("d").join(leaks.alias("l"), same, "left_anti")


def _finder(indexes: list[ItemIndex], threshold: float, size: int, least: float, least_words: float):
    def leaks(index: ItemIndex, texts: list[list[str]]) -> Iterator[tuple]:
        best: dict[tuple[int, int], tuple] = {}
        for text, item, score, start, end in index.search(texts, threshold):
            passage = texts[text][start:end]
            _, *parts = index.items[item]
            if overlap(sum(parts, []), passage, size) < least:
                continue
            question, answer = (overlap(p, passage, 1) for p in parts)
            if question >= least_words and answer >= least_words:
                best[text, item] = max(best.get((text, item), ()), (score, question, answer))
        return ((text, index.items[item].id, *found) for (text, item), found in best.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size, first = batch.column(0), [], 0, 0
            for row in range(len(batch)):
                texts.append(words(batch.column(1)[row].as_py().lower()))
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or row == len(batch) - 1:
                    if found := [leak for index in indexes for leak in leaks(index, texts)]:
                        text, *columns = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array(text) if not first else pa.array([first + t for t in text])),
                             *map(pa.array, columns)],
                            ["id", "item_id", "score", "question_overlap", "answer_overlap"])
                    texts, size, first = [], 0, row + 1
    return run
