"""Secret scans: accuracy on findings not trained on.  All keys are made up."""

from turnstile.llm import secrets

ORDINARY = ["the letter was written in the morning and sent with the other letters later that day " * 20]


def test_held_out_findings(spark):
    describe = secrets.Describer(ORDINARY[0].split())
    model = secrets.train(spark, describe, secrets.labelled_findings(600, seed=1))
    held = secrets.labelled_findings(300, seed=2)
    from pyspark.ml.functions import array_to_vector

    rows = spark.createDataFrame([(describe(f.path, f.before, f.value), float(f.secret)) for f in held],
                                 "features array<double>, label double")
    judged = model.transform(rows.withColumn("features", array_to_vector("features")))
    assert judged.where("prediction = label").count() > 0.95 * len(held)


def test_ordinary_words_come_from_all_whole_texts(spark):
    late = "x " * 1_200_000 + "Harbour harbour " * 2
    rows = [(late,), ("the harbour",), ("the the",), (None,), ("",), ("rare word it it it " + "a" * 13,), ("n0the",)]
    docs = spark.createDataFrame(rows, "text string")
    assert secrets.ordinary_words(docs) == ["harbour", "the"]
    many = docs.union(spark.range(400_000).selectExpr("'common'"))
    assert secrets.ordinary_words(many) == ["common", "harbour"]  # the other has less than its share
    assert secrets.ordinary_words(docs.where("false")) == []


def test_short_values_and_other_signs(spark):
    # made-up passwords
    secret = {1: ('the password = "Tr0ub4dor&3" was sent', "Tr0ub4dor&3"), 2: ("DB_PASSWORD=k9$Lw!2zQ4", "k9$Lw!2zQ4"),
              3: ('{"password": "pQ7@vX2#mN9$wR4!tY6%"}', "pQ7@vX2#mN9$wR4!tY6%")}
    plain = ["the key: to go home", "password: none", "token = getLetter()", "the secret: letter", "monkey = k9$Lw!2z"]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in secret.items()] + [(9, t) for t in plain] + [(8, ORDINARY[0])],
                                 "doc_id long, text string").selectExpr("*", "'src' as source")
    assert {r["id"]: r["value"] for r in secrets.find_secrets(docs).collect()} == {i: v for i, (_, v) in secret.items()}


def test_odd_rows(spark):
    key = "9f3c1a77be02d4586a1be93c5d7720fe41ab6c08"
    rows = [(1, f'\u00e9 token = "{key}" end', None), (2, None, "a"), (3, "", "a"), (None, f"secret: {key}", "src"),
            (4, f"commit {key} fixed it", "src"), (5, f"token = {'x' * 40}", "src"), (6, "plain words only here", "src"),
            (8, "the password=4be1c09d7733fa512e was sent", "src"),
            (7, ("the letter " * 20_000) + f'password = "{key}"', "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as score", "'v' as value")
    found = {r["id"]: (r["start"], r["end"], r["value"]) for r in secrets.find_secrets(docs).collect()}
    assert set(found) == {1, None, 7, 8}
    assert found[1] == (11, 51, key)
    assert found[8] == (13, 31, "4be1c09d7733fa512e")
    assert secrets.find_secrets(docs.where("false")).count() == 0
