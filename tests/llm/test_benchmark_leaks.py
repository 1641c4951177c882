"""Benchmark items in documents, against a search of every item in every text."""

import random

from turnstile.llm import benchmark_leaks as leaks


def made_up_items(count, pick):
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 4)))
    return [leaks.Item(i, [word() for _ in range(pick.randint(6, 40))], [word() for _ in range(pick.randint(0, 8))])
            for i in range(count)]


def test_blocks_miss_no_item_above_the_threshold():
    pick = random.Random(1)
    items = made_up_items(70, pick)
    index = leaks.ItemIndex(items)
    common = [w for i in items for w in i.question]
    texts = []
    for i in items[:30]:
        part = [w if pick.random() < 0.8 else pick.choice(common) for w in i.question + i.answer]
        texts.append([pick.choice(common) for _ in range(pick.randint(0, 90))] + part + [pick.choice(common) for _ in range(40)])
    found = {(t, i, s, e) for t, i, _, s, e in index.search(texts, 0.5)}
    want = set()
    for t, text in enumerate(texts):
        for start in range(0, max(1, len(text) - index.longest), index.longest):
            end = min(len(text), start + 2 * index.longest)
            own = {index.term[w] for w in text[start:end] if w in index.term}
            for i in range(len(index.items)):
                at = [p for p in range(len(index.item)) if index.item[p] == i]
                terms = {t for t in own if any(index.starts[t] <= p < index.starts[t + 1] for p in at)}
                score = sum(index.weight[p] for p in at for t in terms if index.starts[t] <= p < index.starts[t + 1])
                if score >= 0.5:
                    want.add((t, i, start, end))
    assert found == want and want


def test_one_changed_word_hides_no_item(spark):
    question = "which of the many rivers in the far north runs through the old town before it meets the cold sea".split()
    answer = "the long green river".split()
    items = spark.createDataFrame([(1, " ".join(question), " ".join(answer))], "item_id long, question string, answer string")
    whole = question + answer
    docs = spark.createDataFrame([(i, " ".join(["so", *whole[:i], "other", *whole[i + 1:], "then"])) for i in (0, 1, 20, 21, 22, 23)]
                                 + [(99, " ".join(question))], "doc_id long, text string")
    assert sorted(r["id"] for r in leaks.find_leaks(docs, items).collect()) == [0, 1, 20, 21, 22, 23]


def test_items_in_scripts_without_spaces(spark):
    question, answer = "\u54ea\u6761\u6cb3\u6d41\u8fc7\u5317\u65b9\u7684\u53e4\u57ce", "\u957f\u957f\u7684\u7eff\u6cb3"
    items = spark.createDataFrame([(1, question, answer)], "item_id long, question string, answer string")
    docs = spark.createDataFrame([(1, f"\u6211\u4eec\u95ee{question}\uff1f{answer}\u5462"), (2, f"\u6211\u4eec\u95ee{question}"),
                                  (3, "\u53e4\u57ce\u7684\u6cb3")], "doc_id long, text string")
    assert [r["id"] for r in leaks.find_leaks(docs, items).collect()] == [1]


def test_one_pass_searches_all_indexes(spark, monkeypatch):
    monkeypatch.setattr(leaks, "INDEX_ITEMS", 7)
    listed = made_up_items(40, random.Random(3))
    items = spark.createDataFrame([(i.id, " ".join(i.question), " ".join(i.answer)) for i in listed],
                                  "item_id long, question string, answer string")
    docs = spark.createDataFrame([(i.id, " ".join(["so", *i.question, *i.answer, "then"])) for i in listed], "doc_id long, text string")
    found = leaks.find_leaks(docs, items)
    assert sorted((r["id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(40)]


def test_odd_rows(spark):
    question, answer = "which river runs through the old town of the north", "it is the long green river"
    items = spark.createDataFrame([(1, question, answer), (2, None, None), (3, "", "a lone answer of six words"), (1, question, answer)],
                                  "item_id long, question string, answer string")
    filler = "some other words that fill a page " * 40
    rows = [(1, filler + question + " " + answer + " " + filler), (2, question), (3, None), (4, ""), (None, f"{question.upper()}! {answer}"),
            (None, "clean"), (5, f"x {question} {answer}"), (5, f"x {question} {answer}"), (6, "a lone answer of six words"), (7, filler * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as item_id", "1 as score")
    found = sorted(((r["id"] or 0), r["item_id"]) for r in leaks.find_leaks(docs, items).collect())
    assert found == [(0, 1), (1, 1), (5, 1), (5, 1), (6, 3)]
    kept = leaks.remove_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 3, 4, 7]
    assert leaks.find_leaks(docs, items.where("false")).count() == 0
    assert leaks.find_leaks(docs.where("false"), items).count() == 0
