"""Near copies against all pairs compared one by one."""

from __future__ import annotations

import pyarrow as pa

from llm.conftest import prose
from salesmart.llm.near_copies import frequent_shingles, keep_one_of_each, near_copy_components, shingle_sets


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    sets = [_shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    ids = [min((rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None), default=None) for i in range(len(rows))]
    return sorted(((rows[i][0], len(sets[i]), ids[i]) for i in range(len(rows))), key=str)


def test_odd_rows_match_all_pairs(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = near_copy_components(odd_docs).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect()), key=str) == _components(rows)


def test_a_chain_of_small_changes_is_one_group(spark):
    words = prose(9, 100).split()
    rows = []
    for i in range(12):  # each text differs from the next in one word, and from later ones in more
        rows.append((i, " ".join(words)))
        words[i * 8] = f"new{i}"
    found = near_copy_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r)[:3] for r in found.collect()), key=str) == _components(rows)


def _prefix(words):
    found = sorted((shingle_sets(pa.array([" ".join(words)]))[0] >> 1).tolist())
    return found[: len(found) - -(-80 * len(found) // 100) + 1]


def _same_prefix(words, changes, name):
    """``words`` with so many of them replaced, none of which alters the prefix of its shingle set."""
    prefix, changed = _prefix(words), list(words)
    for i in range(0, len(words), 2):
        for attempt in range(12):
            tried = [*changed[:i], f"{name}{i}x{attempt}", *changed[i + 1 :]]
            if changes and _prefix(tried) == prefix:
                changed, changes = tried, changes - 1
                break
    assert not changes
    return changed


def test_links_among_sets_with_one_prefix_are_all_found(spark):
    rows = []
    for family in range(8):  # the second and third text of each family link with each other only
        words = [f"w{family}x{i}" for i in range(200)]
        for text in (words, far := _same_prefix(words, 14, "far"), _same_prefix(far, 1, "near")):
            rows.append((len(rows), " ".join(text)))
    expected = _components(rows)
    assert len({component for _, _, component in expected}) == 16
    found = near_copy_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r)[:3] for r in found.collect()), key=str) == expected


def test_frequent_shingles_do_not_depend_on_partitions(spark):
    """One line stands in every text, another in a third of them."""
    common, other = prose(70, 12), prose(71, 12)
    rows = [(i, f"{prose(100 + i, 15)} {common} {other if i % 3 == 0 else ''} {prose(900 + i, 5)}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [frequent_shingles(docs.repartition(n)).tolist() for n in (1, 20, 200)]
    assert found[0] == found[1] == found[2]
    assert set(shingle_sets(pa.array([common]))[0].tolist()) <= set(found[0])
    assert len(found[0]) < 40


def test_one_of_each_group_stays(odd_docs, no_docs):
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if (r.text or "").strip()) == [(False, i) for i in (3, 4, 5, 9, 10, 11)]
    assert near_copy_components(no_docs).count() == 0
