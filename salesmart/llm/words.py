"""Words, word hashes and word windows of whole Arrow text columns, in numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All functions work on the UTF-8
bytes of many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are handled in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(base: np.uint64, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least ``size`` of them."""
    known = _powers.get(int(base))
    if known is None or len(known) < size:
        known = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 16 * PIECE_BYTES:  # tables for single huge texts are not kept
            _powers[int(base)] = known
    return known


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each text starts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold at most ``limit`` bytes together, or one text."""
    _, offsets = text_bytes(batch[column])
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, limit: int, text: str | None = None) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that never part a group.

    A table is closed at the first group after ``limit`` rows, or bytes of the binary column ``text``.
    """
    held, size, last = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        sizes = pc.binary_length(batch[text]).to_numpy() if text else np.ones(len(batch), dtype=np.int64)
        before = size + np.cumsum(sizes) - sizes
        start = 0
        for cut in np.flatnonzero(keys != np.r_[keys[:1] if last is None else last, keys[:-1]]).tolist():
            if before[cut] >= limit:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, start = [], cut
                before -= before[cut]
        held.append(batch.slice(start))
        size, last = int(before[-1] + sizes[-1]) if len(batch) else size, keys[-1] if len(batch) else last
    if held:
        yield pa.Table.from_batches(held)


@cache
def _letters_and_digits() -> np.ndarray:
    """Whether each code point is a letter, a mark on one, or a digit."""
    return np.array([category(chr(c))[0] in "LMN" for c in range(0x110000)])


def _in_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to letters or digits."""
    known = _letters_and_digits()
    inside = np.r_[known[:128], np.zeros(128, dtype=bool)][data]
    for size, least, most in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        at = np.flatnonzero((data >= least) & (data < most))
        code = (data[at] & (0x7F >> size)).astype(np.int64)
        for k in range(1, size):
            code = code << 6 | data[at + k] & 0x3F
        at = at[known[code]]
        for k in range(size):
            inside[at + k] = True
    return inside


def split_words(column: pa.Array, fold_case: bool = False, letters_only: bool = False) -> Words:
    """All words of a text column with a 64-bit hash each; ``fold_case`` lower-cases A-Z.

    With ``letters_only``, words are runs of letters and digits, and all else parts them.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    inside = _in_letters(data) if letters_only else ~_SPACE[data]
    breaks = offsets[offsets < len(data)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[breaks] = inside[breaks]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = offsets[offsets > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    codes *= powers(_BASE, len(data))[: len(data)]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(_INVERSE, len(data))[starts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def word_bytes(words: Words, chosen: np.ndarray, fold_case: bool = False) -> pa.Array:
    """UTF-8 bytes of the chosen words; ``fold_case`` lower-cases A-Z."""
    sizes = words.ends[chosen] - words.starts[chosen]
    ends = np.cumsum(sizes)
    data = words.data[np.repeat(words.starts[chosen] - (ends - sizes), sizes) + np.arange(sizes.sum())]
    if fold_case:
        data = np.where((data >= ord("A")) & (data <= ord("Z")), data + np.uint8(32), data)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chosen), [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(data.astype(np.uint8))]).cast(pa.binary())


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, text borders ignored."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    found = hashes[:count].copy()
    for k in range(1, size):
        found *= _STEP
        found += hashes[k : k + count]
    return mix(found)


def text_numbers(first: np.ndarray) -> np.ndarray:
    """Text number of every word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def row_key() -> Column:
    """A 64-bit key of a document row, the same whenever the row is read again."""
    return F.xxhash64("doc_id", "text")


def only_keys(docs: DataFrame, keys: DataFrame, key: str, bits: int = 23) -> DataFrame:
    """Rows whose 64-bit ``key`` may be in ``keys``: a filter before an exact join.

    A bitmap of ``2 ** bits`` bits is broadcast, whatever the number of keys,
    so only few rows without a match reach the shuffle of the join that follows.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << bits))
    word, bit = (place / 32).cast("int"), F.pmod(place, F.lit(32)).cast("int")
    marks = keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    chosen = docs.join(F.broadcast(marks), word == F.col("_word"))
    return chosen.where(F.expr("shiftright(_marks, cast(pmod(pmod(xxhash64(`" + key + f"`), {1 << bits}), 32) as int)) & 1") == 1).drop("_word", "_marks")


def without_keys(docs: DataFrame, keys: DataFrame, key: str, bits: int = 23) -> DataFrame:
    """Rows whose ``key`` surely isn't in ``keys``: all those that ``only_keys`` leaves out."""
    place = F.pmod(F.xxhash64(key), F.lit(1 << bits))
    word, bit = (place / 32).cast("int"), F.pmod(place, F.lit(32)).cast("int")
    marks = keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    marked = docs.withColumn("_place", place).join(F.broadcast(marks), (F.col("_place") / 32).cast("int") == F.col("_word"), "left")
    return marked.where("coalesce(shiftright(_marks, cast(pmod(_place, 32) as int)) & 1, 0) = 0").drop("_word", "_marks", "_place")
