"""Language identification: the parser against a plain one, and accuracy on
texts that were not learned from."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm import language, queries
from turnstile.sources.tables import read_table


def slow_phrases(text, sample):
    """Longest matches one after the other; a letter the sample lacks is a phrase of its own."""
    count, now = 1, ""
    for c in text:
        if now is not None and now + c in sample:
            now += c
        else:
            count, now = count + 1, c if c in sample else None
    return count


def test_automaton_parses_like_string_search():
    samples = {"xx": "the cat sat on the mat and the dog ran", "yy": "el gato y el perro en la casa blanca"}
    parser = language.Parser(samples)
    texts = ["the dog sat", "la casa y el gato", "zzz the", "cat", "perro " * 50]
    codes, at = parser.letters(texts)
    found = parser.phrases(codes, at)
    assert found.tolist() == [[slow_phrases(t, samples[lang]) for lang in ("xx", "yy")] for t in texts]


def test_blocks_start_new_phrases():
    parser = language.Parser({"xx": "ab" * 20})
    codes, at = parser.letters(["ab" * 5000])
    want = sum(slow_phrases(("ab" * 5000)[i:i + language.BLOCK], "ab" * 20) for i in range(0, 10000, language.BLOCK))
    assert parser.phrases(codes, at).tolist() == [[want]]


def test_texts_score_the_same_in_any_batch():
    parser = language.Parser({"xx": "the cat sat on the mat and the dog ran", "yy": "el gato y el perro en la casa blanca"})
    texts = ["the cat ", " \"the cat", "", "  ", "el gato\n", "\tla casa", "the"]
    langs, scores = parser(texts)
    alone = [parser([t]) for t in texts]
    assert langs == [found[0] for found, _ in alone] and scores.tolist() == [score[0] for _, score in alone]


def test_scripts_with_thousands_of_letters():
    pick = random.Random(2)
    signs = [chr(0x4E00 + i) for i in range(2500)]
    letters = {"one": signs[:2000], "two": [chr(0x3041 + i) for i in range(80)] + signs[1000:], "three": list("abcdefghijklmnopqrstuvwxyz "),
               "four": [chr(0x430 + i) for i in range(32)], "five": [chr(0xAC00 + 7 * i) for i in range(1500)]}
    text = lambda lang, size: "".join(pick.choices(letters[lang], [1 / i for i in range(1, len(letters[lang]) + 1)], k=size))
    parser = language.Parser({lang: text(lang, 20000) for lang in letters})
    for lang in letters:
        assert set(parser([text(lang, 60) for _ in range(20)])[0]) == {lang}


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = queries.document_languages(spark, folder).where("held_out")
    labels = read_table(spark, folder, "documents").where("lang is not null").select("doc_id", "lang")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98


def test_texts_stay_when_no_row_has_a_language(spark):
    rows = [(1, "clean text"), (2, "\u4e2d"), (3, None), (4, ""), (5, "12 -- 3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(docs, language.samples(docs)).collect()
    assert sorted(tuple(r) for r in kept) == [(1, "clean text", None), (2, "\u4e2d", None)]


def test_copies_take_no_place_in_the_samples(spark):
    texts = ["a text with many copies"] * 1900 + [f"text number {i}" for i in range(100)]
    docs = spark.createDataFrame([("xx", t) for t in texts], "lang string, text string")
    assert 25 < len(language.samples(docs)["xx"].split("\n")) < 75


def test_odd_rows(spark):
    samples = {"xx": "the cat sat on the mat", "yy": "el gato en la casa"}
    rows = [(1, None), (2, ""), (3, "123 -- \U0001f600"), (None, "The CAT"), (4, "gato"), (4, "gato"), (5, "\u4e2d\u6587" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit("mine"))
    found = [(r["id"], r["lang_pred"]) for r in language.identify(docs, samples).collect()]
    assert sorted(found, key=str)[:6] == sorted([(1, "und"), (2, "und"), (3, "und"), (4, "yy"), (4, "yy"), (5, "yy")], key=str)
    assert (None, "xx") in found
    scores = [r["score"] for r in language.identify(docs, samples).collect()]
    assert np.all((np.array(scores) >= 0) & (np.array(scores) <= 1))
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.identify(docs.where("false"), samples).count() == 0
    labelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(labelled, samples)
    assert kept.columns == labelled.columns and kept.count() == 4 and kept.where("lang is null").count() == 0
    assert language.samples(labelled) == {}
