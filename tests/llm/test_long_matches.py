"""Removal of long repeated stretches against a search of every stretch in every text."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from llm.conftest import prose
from salesmart.llm import long_matches
from salesmart.llm.long_matches import has_earlier_match, nearest_smaller, remove_long_matches, suffix_order


def _expected(rows, length, keep_first):
    places = defaultdict(set)
    texts = [(text or "").encode() for _, text in rows]
    order = [(i is not None, i or 0) for i, _ in rows]
    for n, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places[text[at : at + length]].add((order[n], at) if keep_first else (n, at))
    found = []
    for n, text in enumerate(texts):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            others = places[text[at : at + length]]
            if (min(others) < (order[n], at)) if keep_first else len(others) > 1:
                gone[at : at + length] = b"\1" * length
        kept = bytes(x for x, g in zip(text, gone) if not g)
        found.append((rows[n][0], len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept))
    return sorted(found, key=str)


def _rows(docs):
    shared = prose(21, 60)
    texts = [f"{prose(30 + i, 9 * i)} {shared[i * 7 :]} {prose(60 + i, 20)}" for i in range(12)]
    texts += [f"é{prose(5, 50)}é" * 3, "ab" * 300, "ab" * 250 + "c", shared[:199], shared[:200]]
    rows = [(r.doc_id, (r.text or "")[:4000] if r.text else r.text) for r in docs.collect()]
    return rows + [(100 + i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("size", [long_matches.SORTED_BYTES, 800])
def test_odd_rows_match_a_search_of_every_stretch(spark, odd_docs, monkeypatch, keep_first, size):
    """Also with so low a bound that common anchors have their stretches compared by hash."""
    monkeypatch.setattr(long_matches, "SORTED_BYTES", size)
    rows = _rows(odd_docs)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, start string, row_key long").repartition(5)
    found = remove_long_matches(docs, keep_first=keep_first).collect()
    assert sorted(((*r[:4], bytes(r.kept)) for r in found), key=str) == _expected(rows, 200, keep_first)


def test_empty_table(no_docs):
    assert remove_long_matches(no_docs).count() == 0


def test_suffixes_are_sorted_and_matched():
    data = np.random.default_rng(3).integers(97, 99, 400).astype(np.uint8)
    text = data.tobytes()
    for length in (3, 5, 12, 33):
        order, ranks = suffix_order(data, length)
        order = order[order + length <= len(data)]
        cut = [text[i : i + length] for i in order]
        assert cut == sorted(cut)
        earlier = [text.find(x) < i for x, i in zip(cut, order.tolist())]
        assert has_earlier_match(ranks[order], order).tolist() == earlier
    values = np.array([3, 1, 2, 2, 5, 4, 0])
    assert nearest_smaller(values).tolist() == [-1, -1, 1, 1, 3, 3, -1]
