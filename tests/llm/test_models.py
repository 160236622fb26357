"""Language profiles and the language model: held-out accuracy and exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm.conftest import prose
from salesmart.llm import language, pitman_yor

WORDS = {"aa": ["the", "of", "with", "that", "there"], "bb": ["und", "nicht", "über", "schon", "zwölf"]}


def test_languages_of_texts_not_learned(spark, odd_docs, no_docs):
    chance = random.Random(1)
    rows = [(i, " ".join(chance.choices(WORDS[x], k=12)), x) for i in range(40) for x in WORDS]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.fit_profiles(table.where("doc_id < 20"))
    found = language.identify(table.where("doc_id >= 20"), profiles).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found)
    odd = language.identify(odd_docs, profiles).collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)
    assert {r.lang_pred for r in language.identify(odd_docs, language.fit_profiles(no_docs)).collect()} == {"und"}


def test_texts_in_other_languages_are_dropped(spark, no_docs):
    chance = random.Random(2)
    others = {"cc": ["kilpa", "yksi", "kaksi", "joki", "pöytä"], "dd": ["это", "слово", "потом", "если"]}
    rows = [(i, " ".join(chance.choices(WORDS[x], k=chance.choice([6, 40, 200]))), x if i % 9 else None) for i in range(200) for x in WORDS]
    rows += [(1000 + i, " ".join(chance.choices(others[x], k=40)), None) for i in range(20) for x in others]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert len([r for r in kept if r.doc_id < 1000]) >= 392 and all(r.lang for r in kept)
    assert not [r for r in kept if r.doc_id >= 1000]
    assert corpus_pipeline.keep_languages(spark, no_docs, "").count() == 0


def test_held_out_texts_are_predicted_better_than_by_frequencies(spark):
    rows = [(i, " ".join(prose(w, 1) for w in random.Random(i).choices(range(3000), [1 / (1 + w) for w in range(3000)], k=200))) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = [r for r in pitman_yor.score_texts(table, F.col("doc_id") % 5 != 1).collect() if r.doc_id % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_the_order_of_words_counts(spark):
    chance = random.Random(5)
    phrases = [prose(500 + i, 6).split() for i in range(30)]
    texts = [[w for x in chance.choices(phrases, k=20) for w in x] for _ in range(40)]
    rows = [(i, " ".join(x)) for i, x in enumerate(texts)] + [(100 + i, " ".join(chance.sample(x, len(x)))) for i, x in enumerate(texts[:5])]
    scores = {r.doc_id: r.score for r in pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id").between(5, 99)).collect()}
    assert all(scores[i] > scores[100 + i] + 50 for i in range(5))


def test_scores_count_exactly(odd_docs, no_docs):
    trains = F.col("doc_id") % 3 != 1
    rows = odd_docs.collect()
    tokens = [(r.text or "").lower().split() + [""] for r in rows]
    counts = Counter(t for r, ts in zip(rows, tokens) if r.doc_id is not None and r.doc_id % 3 != 1 for t in ts)
    total = sum(counts.values())
    base = [sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in ts) for ts in tokens]
    found = pitman_yor.score_texts(odd_docs, trains).collect()

    def key(x):
        return str(x[:3]), x[3]

    expected = sorted(((r.doc_id, len(ts), sum(t in counts for t in ts), b) for r, ts, b in zip(rows, tokens, base)), key=key)
    for row, wanted in zip(sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found), key=key), expected):
        assert row[:3] == wanted[:3] and row[3] == pytest.approx(wanted[3])
    assert {r.train_tokens for r in found} == {total}
    assert pitman_yor.score_texts(no_docs, trains).count() == 0


def test_context_prices_are_averaged_over_seatings(spark):
    """One seating gives a context with two customers of one word few prices; a mean of several has more."""
    runs = [(1, 1000 + i, 2000 + i, 1) for i in range(400) for _ in range(2)]
    table = spark.createDataFrame(runs, "w0 long, w1 long, w2 long, trains long")
    words = spark.createDataFrame([(1, bytearray(b"word"))], "hash long, word binary")
    prices = [r.chance for r in pitman_yor._price_runs(table, words).collect()]
    assert len(prices) == 400 and all(0 < x < 1 for x in prices)
    assert len({round(x, 9) for x in prices}) > 3
