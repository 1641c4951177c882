"""Language identification by cross-parsing.

A text is parsed into phrases, each the longest string that occurs in a
sample of one language.  The fewer phrases it takes, the closer the text is to
that sample; phrases times the bits that point into the sample, per character,
estimate the cross entropy.  The language with the lowest estimate wins.

A suffix automaton holds all strings of a sample and parses one character a
step, for many texts at once.  Its table keeps only the steps that exist, so it
grows with the sample and not with the number of letters or languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import id_and

#: Prediction for texts without a letter.
UNDETERMINED = "und"
#: Labelled rows to sample for each language, and characters taken from each.
SAMPLE_ROWS = 48
SAMPLE_CHARS = 1000
#: Characters parsed in one go; a phrase ends with its block.
BLOCK = 4096
#: Texts that a task parses side by side.
PARSED_AT_ONCE = 1000

_SPACE, _OTHER, _FIRST = 0, 1, 2


def samples(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", rows: int = SAMPLE_ROWS,
            chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Sample text by language: about ``rows`` different texts of each language,
    picked by hash however many copies they have, with at most ``chars`` characters each."""
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    point = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    picked = (known.join(F.broadcast(counts), "lang")  # one row for each language
              .where(point * F.col("count") < rows * (1 << 40))
              .select("lang", F.substring("text", 1, chars).alias("text")).distinct())
    found: dict[str, list[str]] = {}
    for lang, text in sorted(picked.collect()):
        found.setdefault(lang, []).append(text)
    return {lang: "\n".join(texts[:4 * rows]) for lang, texts in found.items()}


class Letters:
    """Codes of lower-cased letters; all else is white space, in single runs.
    Every letter of the samples has a code of its own; others share one."""

    def __init__(self, texts: list[str]):
        known = sorted({c for text in texts for c in text.lower() if c.isalpha()})
        self.code = {c: i for i, c in enumerate(known, _FIRST)}
        self.size = _FIRST + len(self.code)
        self._plane = np.array([self._of(i) for i in range(1 << 16)], np.int32)

    def _of(self, point: int) -> int:
        char = chr(point)
        return self.code.get(char.lower(), _OTHER) if char.isalpha() else _SPACE

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all texts in a row, and where each text starts, with the end."""
        points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        codes = self._plane[np.minimum(points, 65535)]
        for point in np.unique(points[points > 65535]):
            codes[points == point] = self._of(int(point))
        at = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
        keep = np.r_[True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)][:len(codes)]
        keep[at[:-1][np.diff(at) > 0]] = True  # a run ends with its text
        return codes[keep], np.r_[0, np.cumsum(keep)][at]


def automaton(codes: list[int]) -> list[dict[int, int]]:
    """The suffix automaton of ``codes``: for each state, code -> next state."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new, p = len(step), last
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


def packed(step: list[dict[int, int]], alphabet: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(base, owner, to)``: the step from ``state`` by ``code`` is
    ``to[base[state] + code]`` if ``owner`` names the state there; otherwise the
    automaton has none.  A state with several steps tries random places until all
    of them are free, and each failure makes the table longer; single steps then
    fill the gaps."""
    pick = Random(0).random
    sizes = np.array([len(s) for s in step])
    taken = bytearray(alphabet + 2 * int(sizes.sum()) + 1)
    base = np.zeros(len(step), np.int32)
    for state in sorted(np.flatnonzero(sizes > 1).tolist(), key=lambda s: -len(step[s])):
        at = int(pick() * (len(taken) - alphabet))
        while any(taken[at + c] for c in step[state]):
            taken.append(0)
            at = int(pick() * (len(taken) - alphabet))
        base[state] = at
        for c in step[state]:
            taken[at + c] = 1
    states, codes = np.repeat(np.arange(len(step)), sizes), np.array([c for s in step for c in s], np.int32)
    single = sizes[states] == 1
    gaps = alphabet + np.flatnonzero(np.frombuffer(taken, np.uint8)[alphabet:] == 0)
    base[states[single]] = gaps[:single.sum()] - codes[single]
    owner, to = np.full(len(taken), -1, np.int32), np.zeros(len(taken), np.int32)
    place = base[states] + codes
    owner[place], to[place] = states, [after for s in step for after in s.values()]
    return base, owner, to


class Parser:
    """Scores texts against the samples of several languages."""

    def __init__(self, texts: dict[str, str]):
        self.langs = sorted(texts)
        self.letters = Letters([texts[lang] for lang in self.langs])
        coded = [self.letters([texts[lang]])[0].tolist() for lang in self.langs]
        steps = [automaton(codes) for codes in coded]
        tables = [packed(step, self.letters.size) for step in steps]
        self.roots = np.cumsum([0, *map(len, steps)])[:len(steps)].astype(np.int32)
        places = np.cumsum([0, *(len(to) for _, _, to in tables)])
        none = np.zeros(0, np.int32)
        self.base = np.concatenate([none, *(base + at for (base, _, _), at in zip(tables, places))]).astype(np.int32)
        self.owner = np.concatenate([none, *(np.where(own < 0, -1, own + root) for (_, own, _), root in zip(tables, self.roots))])
        self.to = np.concatenate([none, *(to + root for (_, _, to), root in zip(tables, self.roots))])
        # Where a phrase that starts with each code leads, by language.  A letter that the
        # sample lacks is a phrase of its own: it leads to the one state without steps.
        self.first = np.tile(self.roots + np.array([step.index({}) for step in steps], np.int32), (self.letters.size, 1))
        for lang, step in enumerate(steps):
            for code, after in step[0].items():
                self.first[code, lang] = self.roots[lang] + after
        self.bits = np.log2([max(2, len(codes)) for codes in coded])

    def phrases(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) under each language (columns)."""
        sizes = np.diff(at)
        blocks = -(-sizes // BLOCK)
        text = np.repeat(np.arange(len(sizes)), blocks)
        start = at[text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        length = np.minimum(BLOCK, at[text + 1] - start)
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], start[order], length[order]
        state = np.tile(self.roots, (len(text), 1))
        count = np.ones_like(state)
        live = np.searchsorted(-length, -np.arange(BLOCK), side="left")  # blocks longer than each position
        for i in range(int(length[0]) if len(length) else 0):
            n = live[i]
            code, now = codes[start[:n] + i], state[:n]
            place = self.base[now] + code[:, None]
            ends = self.owner[place] != now
            count[:n] += ends
            state[:n] = np.where(ends, self.first[code], self.to[place])
        total = np.zeros((len(sizes), len(self.langs)), np.int64)
        np.add.at(total, text, count)
        return total

    def __call__(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how clearly it wins (0 to 1): its
        share of the likelihood that the estimates give 32 characters."""
        codes, at = self.letters(texts)
        known = np.r_[0, np.cumsum(codes != _SPACE)]
        lettered = known[at[1:]] > known[at[:-1]]
        if not self.langs:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        size = np.maximum(1, np.diff(at))[:, None]
        entropy = self.phrases(codes, at) * self.bits / size
        best = entropy.argmin(axis=1)
        ahead = entropy - entropy.min(axis=1, keepdims=True)
        score = 1 / np.exp2(-ahead * np.minimum(size, 32)).sum(axis=1)
        return ([self.langs[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], np.where(lettered, score, 0.0))


@lru_cache(maxsize=2)
def _parser(texts: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(dict(texts))


def _identified(rows: DataFrame, texts: dict[str, str], keep_text: bool) -> DataFrame:
    """``(id, lang_pred, score)`` of ``(id, text)`` without nulls, and the text if asked for."""
    key = tuple(sorted(texts.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(key)
        for batch in batches:
            for at in range(0, len(batch), PARSED_AT_ONCE):
                part = batch.slice(at, PARSED_AT_ONCE)
                langs, score = parser(part.column(1).to_pylist())
                columns = {"id": part.column(0), "lang_pred": pa.array(langs, pa.string()), "score": pa.array(score)}
                yield pa.RecordBatch.from_pydict(columns | ({"text": part.column(1)} if keep_text else {}))

    return rows.mapInArrow(run, id_and(rows, "lang_pred string, score double" + ", text string" * keep_text))


def identify(docs: DataFrame, texts: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` of every row, from whole texts alone.

    ``texts`` holds sample text by language (see ``samples``).  A text that is
    null or has no letter is ``und`` with score 0, as is every text without
    samples.  Ties go to the first language in order.  Rows are independent:
    repeated rows and null ids come back as they are.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return _identified(rows, texts, keep_text=False)


def keep_identified(docs: DataFrame, texts: dict[str, str], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without texts whose language is undetermined; a missing language
    is filled in.  Without samples no language can be told: then only texts that
    are null or have no letter go, and the others keep the language they have."""
    if not texts:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    others = F.struct(*(F.col(c) for c in docs.columns if c != text_col))
    rows = docs.where(F.col(text_col).isNotNull()).select(others.alias("id"), F.col(text_col).alias("text"))
    found = _identified(rows, texts, keep_text=True).where(F.col("lang_pred") != UNDETERMINED)
    values = {text_col: F.col("text"), lang_col: F.coalesce(F.col("id")[lang_col], "lang_pred")}
    return found.select(*(values.get(c, F.col("id")[c]).alias(c) for c in docs.columns))
