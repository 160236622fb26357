"""Packing: token ids as the tokenizer gives them, sequences without gaps, and few of them."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from salesmart.llm import packing


def test_pieces_and_places(odd_docs, no_docs):
    path = packing.tokenizer_file()
    packed = packing.pack(packing.token_pieces(odd_docs, path).checkpoint()).collect()
    tokenizer, expected = Tokenizer.from_file(path), []
    for row in odd_docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start : start + 4096], dtype="<u4")
            expected.append((row.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((tuple(r)[:5] for r in packed), key=str) == sorted(expected, key=str)
    filled = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 4096
    assert len(filled) == -(-sum(r.length for r in packed) // 4096)
    assert packing.pack(packing.token_pieces(no_docs, path).checkpoint()).count() == 0


def test_words_with_marks_and_special_strings():
    tokenizer = packing.WordTokenizer(packing.tokenizer_file())
    import pyarrow as pa

    texts = ["a|b | c", "x<|endoftext|>y", "It's\u00a0fine\u2003now", "e\u0301 \u0301e", "\U0001f600 ok", "a|b"]
    expected = [tokenizer._encode(x) for x in texts]
    assert [x.tolist() for x in tokenizer.encode(pa.array(texts))] == expected


def test_words_learned_over_several_batches(monkeypatch):
    """Known words keep their ids while others are added, and after all were forgotten."""
    import pyarrow as pa

    monkeypatch.setattr(packing, "_KNOWN_WORDS", 30_000)
    tokenizer, plain = packing.WordTokenizer(packing.tokenizer_file()), Tokenizer.from_file(packing.tokenizer_file())
    for first in range(0, 40_000, 8_000):
        texts = [" ".join(f"{'w' if k % 50 else '|'}{k:05d}x" for k in range(start, start + 1_000)) for start in range(max(0, first - 2_000), first + 8_000, 1_000)]
        expected = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
        assert [x.tolist() for x in tokenizer.encode(pa.array(texts))] == expected


def test_best_fit_uses_the_smallest_gap():
    places = packing.best_fit({6: 1, 7: 1, 3: 1, 4: 1}, 10)
    assert len({row[3] for row in places.tolist()}) == 2  # 7 with 3 and 6 with 4
