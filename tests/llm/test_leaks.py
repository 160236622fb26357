"""Benchmark items in texts: word for word, paraphrased, and absent."""

from __future__ import annotations

from llm.conftest import prose
from salesmart.llm.leaks import common_in_order, find_leaks, without_leaks


def test_copies_and_paraphrases_are_found(spark, odd_docs, no_docs):
    items = [(i, prose(100 + i, 30)) for i in range(5)] + [(5, None), (6, " ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = items[1][1].split()
    paraphrase = " ".join(w if i % 6 or i > 24 else "changed" for i, w in enumerate(words))
    rows = [(20, f"{prose(7, 90)} {items[0][1].upper()} {prose(8, 50)}"), (21, f"{prose(9, 33)} {paraphrase}"), (22, prose(10, 200)), (None, items[2][1])]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(20, 0), (21, 1), (None, 2)}
    assert without_leaks(docs, benchmark).count() == docs.count() - 3
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(no_docs, benchmark).count() == 0


def test_common_words_in_order():
    import numpy as np

    random = np.random.default_rng(2)
    for _ in range(50):
        a, b = random.integers(0, 5, 12), random.integers(0, 5, 20)
        row = [0] * (len(b) + 1)
        for x in a:
            before = 0
            for j, y in enumerate(b):
                before, row[j + 1] = row[j + 1], before + 1 if x == y else max(row[j + 1], row[j])
        assert common_in_order(a, b) == row[-1]


def test_marks_and_a_changed_answer_hide_no_leak(spark):
    items = [(i, prose(200 + i, 30).replace("e", "é") + ".") for i in range(3)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = items[0][1].upper() + "%%%"
    spaced = " — ".join(items[1][1].split())
    answer_changed = " ".join([*items[2][1].split()[:-2], "changed", items[2][1].split()[-1]])
    other_item = " ".join([*items[2][1].split()[:15], prose(11, 15)])
    rows = [(i, f"{prose(30 + i, 60)} {x} {prose(40 + i, 20)}") for i, x in enumerate([marked, spaced, answer_changed, other_item])]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}


def test_most_paraphrases_are_found(spark):
    """Every sixth word of 40 items is replaced, a word is dropped here and there, and the answer stays."""
    import random

    chance = random.Random(6)
    items = [(i, prose(500 + i, chance.randint(20, 60))) for i in range(40)]
    rows = []
    for i, text in items:
        words = text.split()
        said = [w if k % 6 or k >= len(words) - 4 else f"new{k}" for k, w in enumerate(words) if k % 11 != 5 or k >= len(words) - 4]
        rows.append((i, f"{prose(700 + i, chance.randint(0, 80))} {' '.join(said)} {prose(800 + i, 30)}"))
    rows += [(100 + i, prose(900 + i, 300)) for i in range(60)]
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found <= {(i, i) for i in range(40)}
    assert len(found) >= 36


def test_leaks_without_the_rare_words_are_found(spark):
    """Items of 50 words whose 14 rarest ones are all replaced; the others and the answer stay."""
    import random

    chance = random.Random(8)
    common = sorted(set(prose(60, 150).split()))
    items, rows = [], [(1000 + i, " ".join(chance.choices(common, k=200))) for i in range(100)]
    for i in range(10):
        words = chance.choices(common, k=50)
        rare = chance.sample(range(46), 14)
        items.append((i, " ".join(f"rare{i}x{k}" if k in rare else w for k, w in enumerate(words))))
        said = " ".join(f"other{i}x{k}" if k in rare else w for k, w in enumerate(words))
        rows.append((i, f"{prose(70 + i, 60)} {said} {prose(90 + i, 30)}"))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(i, i) for i in range(10)}
    assert all(share >= 0.72 for share in found.values())
