"""Repeated passages against every window compared with all earlier ones."""

from __future__ import annotations

from salesmart.llm.repeats import remove_repeats


def _expected(rows):
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        result.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return result


def test_odd_rows_match_all_windows(odd_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, remove_repeats(docs).collect())) == _expected(rows)


def test_repeated_rows_are_one_document(odd_docs, no_docs):
    found = [tuple(r) for r in remove_repeats(odd_docs).where("doc_id = 5").collect()]
    assert len(found) == 2 and found[0] == found[1]
    assert remove_repeats(odd_docs).count() == odd_docs.count()
    assert remove_repeats(no_docs).count() == 0
