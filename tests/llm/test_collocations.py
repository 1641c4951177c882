"""Collocations, against counting every phrase."""

import random
import re
from collections import Counter

import pytest

from turnstile.llm import collocations

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def slow(rows, best, least):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        held = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                if j - i < len(p) and f[p[i:j]] == c}
        rows = []
        for p, a in frequent.items():
            if p not in held:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("best, share, chunk", [(30, 0.05, 4 << 20), (5, 0.3, 4 << 20), (2000, 0.25, 200)])
def test_lists_match_counting_every_phrase(spark, monkeypatch, best, share, chunk):
    monkeypatch.setattr(collocations.chunks, "__defaults__", (chunk,))
    pick = random.Random(8)
    names = [f"w{i}" for i in range(60)] + ["É", "é", "中文", "a b", "it's", "\x1c", "Ab", "aB"]
    weights = [1 / (i + 1) for i in range(len(names))]
    fixed = [" ".join(pick.choices(names, k=7)) for _ in range(6)]
    rows = [(None, None), ("en", ""), ("und", " \t "), ("x", "one word each.")]
    for i in range(500):
        parts = pick.choices(names, weights, k=pick.randint(0, 40))
        parts.insert(pick.randint(0, len(parts)), pick.choice(fixed))
        signs = pick.choices([" ", "  ", "\t", ". ", ",", "\r\n", "!?"], [20, 1, 1, 1, 1, 1, 1], k=len(parts))
        rows.append((("en", None, "de")[i % 3], "".join(p + s for p, s in zip(parts, signs))))
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "2 as phrase")
    found = collocations.collocations(docs, best=best, least=6, first_share=share).collect()
    assert sorted(tuple(r[c] for c in COLUMNS) for r in found) == slow(rows, best, 6)


def test_odd_rows(spark):
    docs = spark.createDataFrame([("a", "Red tape ends. red TAPE")] * 3 + [(None, "red tape")], "lang string, text string")
    assert [tuple(r[c] for c in COLUMNS) for r in collocations.collocations(docs, least=4).collect()] == [
        ("a", 1, "red tape", 6, 6, 6, 15, 2500)]
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.where("false")).count() == 0


def test_scores_beyond_64_bits(spark):
    words = spark.createDataFrame([("a", "x", 1 << 40), ("a", "y", 1 << 41)], "lang string, phrase string, n long")
    pairs = spark.createDataFrame([("a", "x y", (1 << 39) + 1)], "lang string, phrase string, n long")
    sizes = spark.createDataFrame([("a", 1 << 60, 1 << 41)], "lang string, n long, most long")
    row = collocations.scored(words, pairs, sizes).first()
    assert row["score"] == 1000 * ((1 << 39) + 1) * (1 << 60) // (1 << 81)
