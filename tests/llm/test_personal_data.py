"""Personal data, against regular expressions in Python.  All addresses,
numbers and names are made up for the tests."""

import math
import random
import re
import time

from pyspark.sql import functions as F

from turnstile.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def slow_spans(text):
    return [(k, a, b) for a, _, k, b in sorted((m.start(), i, k, m.end()) for i, (k, p) in enumerate(PATTERNS.items())
                                              for m in re.finditer(p, text or "") if valid(k, m[0]))]


def test_spans_match_plain_patterns(spark):
    pick = random.Random(4)
    parts = ["a.b@c-d.ef", "_x@y.z", "@", "10.0.0.255", "1.2.3.4.5", "256.1.1.1", "0001.2.3.04", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (788) 555-2942", "+12", "+1 2 3 4 5 6 7 8 9 ", "\U0001f600", "\u00e9", " ", ".", "-", "7", "\n", "word"]
    texts = [None, "", "a" * 5_000, "1." * 30_000, "x@" + "a." * 30_000 + "b", "9" * 3_000,
             *("".join(pick.choice(parts) for _ in range(pick.randint(1, 25))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = personal_data.annotate(docs).select("row.doc_id", F.expr("transform(spans, s -> struct(s.kind, s.start, s.end))").alias("s"))
    for row in found.collect():
        values = [tuple(s) for s in row["s"] if s["kind"] != "term"]
        assert values == slow_spans(texts[row["doc_id"]]), texts[row["doc_id"]][:200]
        assert not any(s["start"] < b and a < s["end"] for s in row["s"] if s["kind"] == "term" for _, a, b in values)


def test_terms_that_give_a_value_away(spark):
    word = lambda i: "word" + "abcdefghij"[i % 10] + "abcdefghij"[i // 10 % 10]
    told = [f"{word(i)} write to Zorbanek at zed@mail.example or {word(i + 3)} today" for i in range(8)]
    other = [f"{word(i)} write to {word(i + 1)} at {word(i + 2)} or not today" for i in range(60)]
    copies = ["the same Quellimar at copy@mail.example each time"] * 50
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(told + other + copies)], "doc_id long, text string, key string")
    for support, copy in ((1, "[...] [...] [...] at [email] [...] [...]"), (2, "the same Quellimar at [email] each time")):
        texts = {r["doc_id"]: r["text"] for r in personal_data.remove(docs, support=support).collect()}
        assert texts[0] == "wordaa write to [...] at [email] or wordda today"
        assert all(texts[8 + i] == t for i, t in enumerate(other))
        assert texts[70] == copy


def test_copies_hide_no_term(spark):
    word = lambda i: "word" + "abcdefghij"[i % 10] + "abcdefghij"[i // 10 % 10]
    told = [f"{word(i)} write to Zorbanek at zed@mail.example or {word(i + 3)} today" for i in range(5)]
    other = [f"{word(i)} write to {word(i + 1)} at {word(i + 2)} or not today" for i in range(90)]
    docs = spark.createDataFrame([(t,) for t in told + told[:1] * 300 + other], "text string")
    texts = [r["text"] for r in personal_data.remove(docs).collect()]
    assert len(texts) == 395 and not any("Zorbanek" in t for t in texts)


def test_terms_of_values_that_occur_once(spark):
    other = [f"please write to us at the old office {'abcdefgh'[i % 8] * 3} or call today" for i in range(40)]
    far = "Farrowmere " + "or call us today at the office " * 3
    rare = ["Zorbanek or call zed@mail.example today", "write to ann@mail.example or Quellimar", far + "ted@mail.example"]
    docs = spark.createDataFrame([(t,) for t in other * 2 + rare + rare[:1] * 9], "text string")
    texts = [r["text"] for r in personal_data.remove(docs, support=1).collect()]
    assert texts.count("[...] or call [email] today") == 10
    assert "write to [email] or [...]" in texts and far + "[email]" in texts
    assert sum(t in other for t in texts) == 80


def slow_terms(texts, near_chars=60, disclosure=0.95, support=2):
    """The terms to remove from each text, from counting everything."""
    texts, word = sorted(set(texts)), r"[^\W\d_]\w{2,}"
    words = {t: set(re.findall(word, t.lower())) for t in texts}
    near = {}
    for text in texts:
        for _, start, end in slow_spans(text):
            left, right = text[:start], text[end:]
            left = re.sub(r"^\w+", "", left[-near_chars - 1:]) if start > near_chars else left
            right = re.sub(r"\w+$", "", right[:near_chars + 1]) if len(right) > near_chars else right
            near.setdefault(text[start:end].lower(), {}).setdefault(text, set()).update(re.findall(word, f"{left} {right}".lower()))
    out = {}
    for value, by_text in near.items():
        for term in set().union(*by_text.values()):
            both, all_texts = sum(term in found for found in by_text.values()), sum(term in w for w in words.values())
            if both >= support and len(texts) > len(by_text) and math.log(len(texts) * both / (len(by_text) * all_texts)) >= (
                    disclosure * math.log(len(texts) / len(by_text))):
                for text in by_text:
                    out.setdefault(text, set()).add(term)
    return {text: sorted(terms) for text, terms in out.items()}


def test_disclosure_matches_counting_everything(spark):
    pick = random.Random(6)
    names, values = [f"name{c}{d}" for c in "abcdef" for d in "abcd"], [f"{c}@mail.example" for c in "abcdefgh"] + ["10.0.0.7"]
    plain = [f"word{c}{d}" for c in "abcdefghij" for d in "abcdefghij"]
    texts = []
    for i in range(300):
        words = pick.choices(plain, k=pick.randint(3, 40)) + [f"rare{''.join(pick.choices('xyzuvw', k=6))}"]
        if i % 3 == 0:
            place, who = pick.randint(0, len(words)), pick.randrange(len(values))
            words[place:place] = [names[who] if pick.random() < 0.9 else pick.choice(names), values[who]]
        texts += [" ".join(words)] * pick.choice([1, 1, 1, 4])
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = personal_data.revealing_terms(docs).join(docs.distinct().withColumn("key", personal_data._text_key(F.col("text"))), "key")
    want = slow_terms(texts)
    assert {r["text"]: r["terms"] for r in found.collect()} == want and want
    assert not any(term.startswith("rare") for terms in want.values() for term in terms)


def test_many_values_in_one_text_take_time_in_proportion(spark):
    took = []
    for count in (2_000, 20_000):
        docs = spark.createDataFrame([(" é a@b.cd" * count,)], "text string")
        start = time.monotonic()
        assert personal_data.remove(docs).first()["text"] == " é [email]" * count
        took.append(time.monotonic() - start)
    assert took[1] < 40 * took[0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a@b.c"), (1, None), (1, None), (2, ""), (3, "+1 788 555 2942, 1.1.1.1.")],
                                 "doc_id long, text string").selectExpr("*", "1 as spans", "2 as terms")
    clean = personal_data.remove(docs)
    assert clean.columns == docs.columns
    assert sorted(str(r["text"]) for r in clean.collect()) == ["", "None", "None", "[email]", "[phone], [ip]."]
    assert personal_data.remove(docs.where("false")).count() == 0
