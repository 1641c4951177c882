"""Secrets in texts: candidates, and a forest that drops false findings.

Every long run of key-like characters is a candidate, and so is whatever a key
word such as ``password`` is set to.  Its length, the kinds of its characters, how usual its character transitions are, how much of it dictionary words cover, the
path it was found under and the words before it go to a random forest, which
is trained from labelled findings.  Checksums, names and placeholders look
much like keys but differ in these.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.frames import id_and, stored

#: An equals sign parts a name from its value, or pads the end of a value.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}={0,2}")
#: A word is ordinary if at least this share of all words of all texts are it,
#: so there are at most 100,000 ordinary words, however many texts there are.
ORDINARY_SHARE = 1e-5
#: Shortest and longest words that are looked for inside a candidate.
SHORTEST, LONGEST = 3, 12

_WORDS = re.compile(r"[a-z]+")
#: Parts of a long text, each up to the end of a word.
_PARTS = re.compile(r"(?s).{1,1000000}[A-Za-z]*")
_KEYS = frozenset("token secret password passwd pwd key apikey credential credentials auth bearer private access".split())
#: What a key word is set to: a quoted text, or all up to the next space or quote.
ASSIGNED = re.compile(
    r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:" + "|".join(sorted(_KEYS, reverse=True)) + r")[\"']?\s{0,3}(?::=|=>|[=:])\s{0,3}"
    r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"'`<>]*[^\s\"'`<>.,;:)\]}]))")
_DIGESTS = frozenset("commit checksum sha md5 digest etag hash revision build trace request uuid id image file".split())
_TESTS = frozenset("test tests fixture fixtures example examples docs doc readme sample samples mock".split())


class Finding(NamedTuple):
    """A candidate with what surrounds it, and whether it is a secret."""

    path: str
    before: str
    value: str
    secret: int


def labelled_findings(count: int = 600, seed: int = 7) -> list[Finding]:
    """Labelled findings made up for training, by templates; all are invented."""
    pick = random.Random(seed)
    run = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    hexes, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    word = lambda: run("bcdfglmnprst", 1) + run("aeiou", 1) + run("lmnrst", 1) + run("aeiou", 1) + run("nrst", 1)
    paths = ["", "src0", "config/settings.py", "deploy/app.env", "notes/today.txt"]
    tests = ["tests/fixtures/login.json", "docs/example.md"]
    prose = lambda: " ".join(word() for _ in range(4))
    found = []
    signs = "!@#$%^&*?"
    for _ in range(count // 12):
        key = pick.choice(["token", "secret", "api_key", "password", "access key", "auth token", "TOKEN", "private_key"])
        value = pick.choice([run(hexes, pick.choice((16, 18, 24, 32, 40, 64))), run(mixed, pick.randint(20, 48)),
                             run(hexes, 40).upper()])
        assign = pick.choice([' = "', ": ", "=", " "])
        digest = pick.choice(["commit", "sha1", "checksum:", "etag", "build", "request id", "trace"])
        found += [Finding(pick.choice(paths), f"{prose()} {key}{assign}", value, 1),
                  Finding(pick.choice(paths), f"{key}{pick.choice([' = ', ': '])}", run(mixed, pick.randint(20, 40)), 1),
                  Finding(pick.choice(paths), f"{prose()} {digest} ", run(hexes, pick.choice((16, 18, 24, 32, 40, 64))), 0),
                  Finding(pick.choice(paths), f"{prose()} ", pick.choice(["", "-", "_", "."]).join(
                      word() for _ in range(pick.randint(4, 7))), 0),
                  Finding(pick.choice(paths), f"{key}{assign}", pick.choice(
                      ["x" * pick.randint(16, 40), "-".join(["your", word(), word(), word()]), "0" * 32, "-" * 20]), 0),
                  Finding(pick.choice(tests), f"{key}{assign}", run(hexes, 40), 0),
                  Finding(pick.choice(paths), f"{prose()} {key}{assign}", run(mixed, pick.randint(3, 20)) + run(signs, 1)
                          + run(mixed, pick.randint(2, 8)) + run("0123456789", 1), 1),
                  Finding(pick.choice(paths), f"{key}{assign}", word().title() + run("0123456789", pick.randint(2, 4))
                          + run(signs, pick.randint(0, 2)), 1),
                  Finding(pick.choice(paths), f"{prose()} {key}{assign}", pick.choice(
                      [word(), word()[:3], word().title(), prose(), run("0123456789", pick.randint(1, 3)), "none", "true"]), 0),
                  *(Finding(pick.choice(paths), f"{prose()} ", pick.choice(
                      [f"{word()}{run('0123456789', 1)}.{word()}{word()}.com", f"{word()}{word()}.{word()}.{run('0123456789', 2)}",
                       f"{word()}/{word()}/{word()}{run('0123456789', 2)}.txt"]), 0) for _ in range(2)),
                  Finding(pick.choice(paths), f"{key}{assign}", pick.choice(
                      [f"{word()}.{word()}()", f"get{word().title()}()", f"${{{word().upper()}}}", f"https://{word()}.{word()}/{word()}",
                       "*" * pick.randint(3, 12), f"{word()}_{word()}"]), 0)]
    return found


class Describer:
    """Turns findings into numbers, given the ordinary words.  Each word counts
    once for the usual transitions, so that a few frequent ones do not set them."""

    names = ("length", "transitions", "words", "distinct", "digits", "kinds", "test_path", "key_before", "digest_before")

    def __init__(self, ordinary: Iterable[str]):
        self.known = frozenset(ordinary)
        pairs = Counter(a + b for word in self.known for a, b in zip(word, word[1:]))
        total = pairs.total() + 36 * 36
        self.usual = {p: log2((n + 1) / total) for p, n in pairs.items()}
        self.unseen = log2(1 / total)

    def __call__(self, path: str, before: str, value: str) -> list[float]:
        small = value.lower()
        steps = [self.usual.get(a + b, self.unseen) for a, b in zip(small, small[1:])]
        covered = at = 0
        while at <= len(small) - SHORTEST:
            size = next((n for n in range(min(LONGEST, len(small) - at), SHORTEST - 1, -1) if small[at:at + n] in self.known), 0)
            covered += size
            at += size or 1
        near = _WORDS.findall(re.sub("([a-z])([A-Z])", r"\1 \2", before).lower())[-3:]
        kinds = {"digit" if c.isdigit() else "sign" if not c.isalpha() else "capital" if c.isupper() else "small" for c in value}
        return [float(min(len(value), 256)), sum(steps) / max(1, len(steps)), covered / len(value), float(len(set(small))),
                sum(c.isdigit() for c in value) / len(value), float(len(kinds)),
                float(not _TESTS.isdisjoint(_WORDS.findall(path.lower()))), float(not _KEYS.isdisjoint(near)),
                float(not _DIGESTS.isdisjoint(near))]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order."""
    values = []
    for m in ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        run = CANDIDATE.match(text, start, end)
        if run and not any(c.isalnum() for c in text[run.end():end]):
            end = run.end()  # only signs follow the run
        values.append((start, end))
    starts, runs = [start for start, _ in values], []
    for m in CANDIDATE.finditer(text):
        start, end = values[i] if (i := bisect_left(starts, m.end()) - 1) >= 0 else (0, 0)
        # part of a value, unless that is a sentence or sets a name itself
        if end <= m.start() or re.search(r"[\s=]", text[start:m.start()]):
            runs.append(m.span())
    return sorted(values + runs)


def train(spark: SparkSession, describe: Describer, findings: list[Finding]) -> RandomForestClassificationModel:
    rows = [(describe(f.path, f.before, f.value), float(f.secret)) for f in findings]
    table = spark.createDataFrame(rows, "features array<double>, label double")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=11)
    return forest.fit(table.select(array_to_vector("features").alias("features"), "label").coalesce(1))


def ordinary_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The ordinary words of all whole texts, lower-cased; each occurs three times
    at least, so that a key seen once or twice adds nothing."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                for part in _PARTS.finditer(text.as_py()):
                    found.update(_WORDS.findall(part[0].lower()))
            words = [w for w in found if SHORTEST <= len(w) <= LONGEST]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())],
                                             ["word", "n"])

    texts = docs.select(F.col(text_col).alias("text")).where("length(text) > 0")
    counts = stored(texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r["word"] for r in counts.where(F.col("n") >= max(3, ORDINARY_SHARE * total)).orderBy("word").collect()]


def find_secrets(docs: DataFrame, findings: list[Finding] | None = None, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", least: float = 0.5) -> DataFrame:
    """``(id, start, end, value, score)`` of every secret in every text, in code
    points, end exclusive; ``score`` is the forest's share of votes.

    ``findings`` are the labelled findings to learn from, by default the made-up
    ones.  Null and empty texts hold none; a null path counts as empty.  Repeated
    rows come back each; other columns are ignored.
    """
    describe = Describer(ordinary_words(docs, text_col))
    model = train(docs.sparkSession, describe, labelled_findings() if findings is None else findings)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path")).where("length(text) > 0")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, (text, path) in enumerate(zip(batch.column(1), batch.column(2))):
                text, path = text.as_py(), path.as_py()
                found += [(row, start, end, text[start:end], describe(path, text[max(0, start - 60):start], text[start:end]))
                          for start, end in candidate_spans(text)]
            if found:
                row, *columns = zip(*found)
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, columns, kinds)],
                                                 ["id", "start", "end", "value", "features"])

    candidates = rows.mapInArrow(run, id_and(rows, "start long, end long, value string, features array<double>"))
    judged = model.transform(candidates.withColumn("features", array_to_vector("features")))
    return (judged.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= least)
            .select("id", "start", "end", "value", "score"))
