"""Near duplicates by fingerprint, against a brute-force version."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from turnstile.llm import simhash
from turnstile.llm.components import connected_components


def slow_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values, bits):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= bits and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_match_the_definition():
    pick = random.Random(3)
    texts = [None, "", " \n", "One", "one TWO three", "É é\u00a0É\tx y z", "a b c d " * 300,
             *(" ".join(pick.choice("abcdef") for _ in range(pick.randint(4, 60))) for _ in range(30))]
    for text in texts:
        assert simhash.fingerprint(None if text is None else text.encode()) == slow_fingerprint(text)


def test_long_texts_are_counted_in_parts():
    words = [str(i % 977) for i in range(140_000)]
    hashes = np.array([xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)], np.uint64)
    want = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.fingerprint(" ".join(words).encode()) == want


def test_links_join_the_same_values_as_all_pairs(spark):
    pick = random.Random(5)
    values = {pick.getrandbits(64) for _ in range(60)}
    for centre in list(values)[:12]:
        for _ in range(12):
            near = centre
            for bit in pick.sample(range(64), pick.randint(1, 5)):
                near ^= 1 << bit
            values.add(near)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    table = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    want = {}
    for value, root in slow_components(sorted(values), 4).items():
        want.setdefault(root, set()).add(signed[value])
    for trie_rows in (1024, 8):  # the small limit divides tries again
        roots = {r["node"]: r["root"] for r in connected_components(simhash.links(table, 4, trie_rows)).collect()}
        found = {}
        for value in signed.values():
            found.setdefault(roots.get(value, value), set()).add(value)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(7, 7), (None, 3), (500, 400)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}
    assert connected_components(links.where("false")).count() == 0


def test_odd_rows(spark):
    text = "a text that stands here more than once"
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (9, None, 3), (8, "", 4), (None, text.upper(), 5), (1, "other words", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r["id"] or 0, r["component"]) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 3), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 8]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_repeated_and_missing_ids_take_no_other_text_along(spark):
    rows = [(4, "one text about gates"), (4, "something else altogether"), (4, "something else altogether"),
            (2, "one text about gates"), (None, "a third, which has no id"), (None, "a fourth, without one either")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[1], *rows[3:]}
    assert kept.count() == 4
