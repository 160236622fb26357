"""Tokenise documents and pack them into sequences of a fixed number of tokens.

Best-fit packing in bulk rounds. Documents and the gaps in open sequences are
kept sorted by size, as counts per size, since a size is at most the sequence
length. A round takes all documents of the next smaller size, gives each the
smallest gap that holds it, settles who gets which gap by rank, and updates the
gaps. Only these counts reach the driver; documents find their places by rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.words import pieces, split_words

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Rows of one size that are ranked together in one task.
RANKED_ROWS = 20_000
_KNOWN_WORDS = 1_500_000
_SEPARATOR = "|"
#: Words that are encoded in one call; longer calls take more time for each word.
_JOINED_WORDS = 128


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins words across white space.

    Every distinct word is encoded once and then looked up by its hash.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        (self.separator,) = self._encode(_SEPARATOR)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # sorted by hash
        self.ids, self.starts = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)  # with room for more

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and the number of ids of each."""
        found, sizes, mark = [], [], _SEPARATOR.encode()
        for first in range(0, len(words), _JOINED_WORDS):
            some = words[first : first + _JOINED_WORDS]
            if any(mark in x for x in some):
                parts = [np.array(self._encode(x.decode("utf-8", "replace")), np.uint32) for x in some]
                found += parts
                sizes.append([len(x) for x in parts])
            else:
                joined = np.array(self._encode((b" " + mark + b" ").join(some).decode("utf-8", "replace")), np.uint32)
                borders = np.flatnonzero(joined == self.separator)
                found.append(np.delete(joined, borders))
                sizes.append(np.diff(np.r_[-1, borders, len(joined)]) - 1)
        return np.concatenate(found), np.concatenate(sizes).astype(np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words that aren't known yet; ``hashes`` are sorted."""
        ids, sizes = self._encode_words(words)
        known = len(self.hashes)
        first = self.starts[known]
        if first + len(ids) > len(self.ids):
            self.ids = np.r_[self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)]
        if known + len(words) >= len(self.starts):
            self.starts = np.r_[self.starts, np.zeros(len(self.starts) + len(words), np.int64)]
        self.ids[first : first + len(ids)] = ids
        self.starts[known + 1 : known + 1 + len(words)] = first + np.cumsum(sizes)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.places = np.insert(self.places, at, np.arange(known, known + len(words), dtype=np.int32))

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of every text; null has none."""
        words = split_words(column)
        found, index, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(found) > _KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, found)
        new = at == len(self.hashes)
        new[~new] = self.hashes[at[~new]] != found[~new]
        if new.any():
            text = words.data.tobytes()
            spans = zip(words.starts[index[new]].tolist(), words.ends[index[new]].tolist(), strict=True)
            self._learn(found[new], [text[a:b] for a, b in spans])
            at = np.searchsorted(self.hashes, found)
        place = self.places[at][inverse]
        starts = self.starts[place]
        sizes = self.starts[place + 1] - starts
        ends = np.cumsum(sizes)
        flat = self.ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())]
        borders = np.r_[0, ends][words.first]
        return [flat[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)]


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of every row of ``docs`` (doc_id, text).

    A document is its ids and one end id. Only longer ones are cut, into pieces
    of ``capacity`` tokens and a last one that may be shorter. A null or empty
    text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for part in pieces(batch, "text"):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"]), strict=True):
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    for number, start in enumerate(range(0, len(ids), capacity)):
                        piece = ids[start : start + capacity]
                        rows.append((doc_id, number, start, len(piece), zlib.crc32(piece.tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[size]`` items of each size in sequences of ``capacity``.

    Each row (size, rank, each, sequence, offset) says: items of this size from
    this rank on go ``each`` to a sequence, from this sequence and offset on.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of sequences (first, count)
    sizes_free: list[int] = []
    places, opened = [], 0

    def release(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not gaps[gap]:
                insort(sizes_free, gap)
            gaps[gap].append((first, count))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(sizes_free, size)
            if at == len(sizes_free):
                count = -(-left // (capacity // size))
                release(capacity, opened, count)
                opened += count
                continue
            gap = sizes_free[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                sizes_free.pop(at)
            each = min(gap // size, left)
            taken = min(count, left // each)
            places.append((size, rank, each, first, capacity - gap))
            release(gap, first + taken, count - taken)
            release(gap - each * size, first, taken)
            rank, left = rank + taken * each, left - taken * each
    return np.array(places, dtype=np.int64).reshape(-1, 5)


def pack(parts: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``parts`` with the sequence_id and offset of every row, by its column ``length`` (1 to capacity).

    Columns of these two names are replaced. ``parts`` is read three times, so
    pass a stored or checkpointed table. Rows of one size are interchangeable;
    a size that many rows share is ranked in several tasks.
    """
    parts = parts.drop("sequence_id", "offset")
    columns = parts.columns
    counts = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}
    splits = F.lit([1 + counts.get(size, 0) // RANKED_ROWS for size in range(capacity + 1)])
    group = F.pmod(F.xxhash64(*columns), F.get(splits, F.col("length").cast("int"))).cast("int")
    grouped = parts.withColumn("_group", group)
    begins: dict[tuple[int, int], int] = {}
    filled: dict[int, int] = defaultdict(int)
    for row in grouped.groupBy("length", "_group").count().orderBy("length", "_group").collect():
        begins[row["length"], row["_group"]] = filled[row["length"]]
        filled[row["length"]] += row["count"]
    keys = np.array([(size << 32) + number for size, number in begins] or [0], dtype=np.int64)
    offsets = np.array([*begins.values()] or [0], dtype=np.int64)
    places = best_fit(counts, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    place_keys = (places[:, 0] << 44) + places[:, 1]

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number, rank = (batch[x].to_numpy(zero_copy_only=False).astype(np.int64) for x in ("length", "_group", "_rank"))
            rank = rank + offsets[np.searchsorted(keys, (size << 32) + number)]
            place = places[np.searchsorted(place_keys, (size << 44) + rank, side="right") - 1].reshape(-1, 5)
            nth = rank - place[:, 1]
            kept = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name not in ("_group", "_rank")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(place[:, 3] + nth // place[:, 2]), pa.array(place[:, 4] + nth % place[:, 2] * size)], names=[*columns, "sequence_id", "offset"])

    order = Window.partitionBy("length", "_group").orderBy(*columns)
    ranked = grouped.withColumn("_rank", F.row_number().over(order) - 1)
    return ranked.mapInArrow(put, parts.limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
