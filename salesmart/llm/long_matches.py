"""Remove long stretches of bytes that occur more than once, by suffix arrays.

One suffix array of a whole corpus fits no machine, so texts are first cut by
their content. Every stretch of the least length belongs to the piece of text
(its anchor) whose hash is smallest within it, and equal stretches have equal
anchors wherever they stand. The stretches of one anchor, taken together, are its
context. Only different contexts that share an anchor need a closer look: those
of one anchor go to one suffix array. There, the nearest smaller positions before
and after a suffix in sorted order give the longest earlier match of each place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import mix, only_keys, pieces, powers, row_key, text_bytes, whole_groups, without_keys

MIN_BYTES = 200
#: Shorter anchors recur by chance, longer ones lie closer together.
ANCHOR_BYTES = 40
#: A suffix array covers at most 2 ** 21 bytes: two ranks and a position then fit one 64-bit number.
_BITS = 21
#: Anchors whose different contexts may hold more bytes have their stretches compared one by one, by hash.
SORTED_BYTES = 3 << (_BITS - 2)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(12).integers(0, 1 << 64, 256, dtype=np.uint64)
_SPAN = "row_key long, start long, stop long"


def _run_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function that hashes the bytes between given starts and ends."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, len(data))[: len(data)], out=total[1:])
    inverse = powers(_INVERSE, len(data) + 1)
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts])


def _contexts(piece: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Anchor, hash, place and size of every context of some texts."""
    data, offsets = text_bytes(piece["text"])
    count = max(0, len(data) - length + 1)
    hashes = _run_hashes(data)
    at = np.arange(max(0, len(data) - ANCHOR_BYTES + 1))
    # The smallest hash within each stretch, the leftmost of equal ones, with its place.
    least = (hashes(at, at + ANCHOR_BYTES) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width, reach = 1, length - ANCHOR_BYTES + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    anchor = (least[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text_no = np.repeat(np.arange(len(piece)), np.diff(offsets))[:count]
    whole = np.flatnonzero(np.arange(count) + length <= offsets[text_no + 1])
    first = np.flatnonzero(np.r_[True, (np.diff(anchor[whole]) != 0) | (np.diff(whole) != 1)][: len(whole)])
    starts, last = whole[first], whole[np.r_[first[1:], len(whole)][: len(first)] - 1]
    return pa.RecordBatch.from_pydict(
        {
            "anchor": hashes(anchor[starts], anchor[starts] + ANCHOR_BYTES).view(np.int64),
            "context": hashes(starts, last + length).view(np.int64),
            "doc_id": piece["doc_id"].take(pa.array(text_no[starts])),
            "row_key": piece["row_key"].take(pa.array(text_no[starts])),
            "start": starts - offsets[text_no[starts]],
            "stop": last + length - offsets[text_no[starts]],
        }
    )


def suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``data`` sorted by the ``length`` bytes that follow, and the rank of each place.

    Equal ranks mean equal bytes. The sorted length doubles with every round.
    """
    at = np.arange(len(data), dtype=np.uint64)
    ranks, known = data.astype(np.uint64), 1
    padded = np.r_[ranks, np.zeros(5, np.uint64)]
    keys = sum(padded[k : k + len(data)] << np.uint64(8 * (4 - k)) for k in range(min(5, length)))
    known = min(5, length)
    while True:
        packed = np.sort(keys << np.uint64(_BITS) | at)
        order = (packed & np.uint64((1 << _BITS) - 1)).astype(np.int64)
        packed >>= np.uint64(_BITS)
        ranks = np.empty(len(data), dtype=np.uint64)
        ranks[order] = np.cumsum(np.r_[False, packed[1:] != packed[:-1]][: len(data)])
        if known >= length:
            return order, ranks
        step = min(known, length - known)
        keys = ranks << np.uint64(_BITS)
        keys[: len(data) - step] |= ranks[step:]
        known += step


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one; -1 if there is none."""
    before = np.arange(-1, len(values) - 1)
    todo = np.arange(len(values))
    while len(todo := todo[(before[todo] >= 0) & (values[before[todo]] >= values[todo])]):
        before[todo] = before[before[todo]]
    return before


def has_earlier_match(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Which suffixes, given in sorted order, equal one at a smaller position over the ranked length.

    The longest match of a suffix with any earlier one is that with the nearest
    smaller position before or after it in sorted order.
    """
    before = nearest_smaller(positions)
    after = len(positions) - 1 - nearest_smaller(positions[::-1])[::-1]
    found = (before >= 0) & (ranks[before] == ranks)
    after[after == len(positions)] = -1
    return found | ((after >= 0) & (ranks[after] == ranks))


def _repeated_spans(contexts: pa.Table, length: int, keep_first: bool) -> pa.RecordBatch:
    """Bytes of some contexts that other places of these contexts repeat, as (row_key, start, stop)."""
    data, offsets = text_bytes_of(contexts["text"].combine_chunks())
    order, ranks = suffix_order(data, length)
    sizes = np.diff(offsets)
    text_no = np.repeat(np.arange(len(sizes)), sizes)
    ids = contexts["doc_id"].fill_null(_NO_ID).to_numpy()
    keys, starts = contexts["row_key"].to_numpy(), contexts["start"].to_numpy()
    rank_of = np.empty(len(sizes), dtype=np.int64)
    rank_of[np.lexsort((starts, keys, ids))] = np.arange(len(sizes))
    whole = np.arange(len(data)) + length <= offsets[text_no + 1]
    order = order[whole[order]]
    positions = rank_of[text_no[order]] << _BITS | order
    again = has_earlier_match(ranks[order], positions)
    if not keep_first:
        again |= has_earlier_match(ranks[order], -positions)
    found = np.sort(order[again])
    first = np.r_[True, (np.diff(found) != 1) | (np.diff(text_no[found]) != 0)][: len(found)]
    opened, closed = found[first], found[np.r_[first[1:], True][: len(found)]]
    at = text_no[opened]
    return pa.RecordBatch.from_pydict(
        {"row_key": keys[at], "start": starts[at] + opened - offsets[at], "stop": starts[at] + closed - offsets[at] + length}
    )


_NO_ID = -(1 << 63)


def text_bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column and where each value starts."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def repeated_spans(docs: DataFrame, length: int = MIN_BYTES, keep_first: bool = False) -> DataFrame:
    """(row_key, start, stop): bytes of ``docs`` (doc_id, text, row_key) in stretches that occur elsewhere too.

    Spans may overlap. With ``keep_first`` only stretches that also start earlier count.
    """
    place = F.struct("doc_id", "row_key", "start")
    schema = "anchor long, context long, doc_id long, row_key long, start long, stop long"

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_contexts(piece, length) for batch in batches for piece in pieces(batch, "text"))

    found = docs.select("doc_id", "text", "row_key").where(F.octet_length("text") >= length).mapInArrow(contexts, schema)
    often = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("anchor").checkpoint()
    shared = only_keys(found, often, "anchor").join(often, "anchor").checkpoint()

    # Contexts that occur as a whole elsewhere are settled. Of each, the first one meets the others of its anchor.
    distinct = shared.groupBy("context").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("anchor").alias("anchor"), F.first(F.expr("stop - start")).alias("size")).checkpoint()
    copied = shared.join(distinct.where("copies > 1").select("context", "first").hint("rebalance"), "context")
    whole = (copied.where(place > F.col("first")) if keep_first else copied).select("row_key", "start", "stop")

    alike = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1").hint("rebalance")
    open_ones = distinct.join(alike, "anchor").select(
        "first.row_key", F.struct("anchor", "first.start", "size", (F.col("contexts") * 2 * length > SORTED_BYTES).alias("many")).alias("context")
    )
    wanted = open_ones.groupBy("row_key").agg(F.collect_list("context").alias("contexts")).checkpoint()

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Text of the wanted contexts; where an anchor has many, the hash of every stretch instead."""
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = text_bytes(piece["text"])
                lists = piece["contexts"]
                text_no = np.repeat(np.arange(len(piece)), lists.value_lengths().to_numpy())
                anchor, start, size, many = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                for chosen in (many, ~many):
                    who, begin, long = text_no[chosen], start[chosen], size[chosen]
                    if chosen is many:
                        stretches = long - length + 1
                        inside = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
                        who, begin = np.repeat(who, stretches), np.repeat(begin, stretches) + inside
                        at = offsets[who] + begin
                        keys, texts = _run_hashes(data)(at, at + length).view(np.int64) if len(at) else at, pa.nulls(len(at), pa.binary())
                    else:
                        ends = np.cumsum(long)
                        taken = data[np.repeat(offsets[who] + begin - (ends - long), long) + np.arange(long.sum())]
                        keys = anchor[chosen]
                        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(who), [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(taken)]).cast(pa.binary())
                    yield pa.RecordBatch.from_pydict(
                        {"anchor": keys, "text": texts, "doc_id": piece["doc_id"].take(pa.array(who)), "row_key": piece["row_key"].take(pa.array(who)), "start": begin}
                    )

    once = only_keys(docs.select("doc_id", "text", "row_key"), wanted, "row_key").join(wanted, "row_key").dropDuplicates(["row_key"])
    parts = once.select("doc_id", "text", "row_key", "contexts").mapInArrow(cut_out, "anchor long, text binary, doc_id long, row_key long, start long").checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_repeated_spans(group, length, keep_first) for group in whole_groups(batches, "anchor", 1 << (_BITS - 2), "text"))

    sorted_out = parts.where("text is not null").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, _SPAN)

    stretches = parts.where("text is null").drop("text")
    first = stretches.groupBy("anchor").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").hint("rebalance")
    single = stretches.join(first, "anchor").where(place > F.col("first") if keep_first else F.lit(True))
    return whole.union(sorted_out).union(single.select("row_key", "start", F.col("start") + length))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            data, offsets = text_bytes(piece["text"])
            spans = piece["spans"]
            base = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
            start, stop = (x.to_numpy() for x in spans.flatten().flatten())
            change = np.bincount(base + start, minlength=len(data) + 1) - np.bincount(base + stop, minlength=len(data) + 1)
            gone = np.cumsum(change)[: len(data)] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = offsets[:-1][np.diff(offsets) > 0]
            opens[heads] = gone[heads]
            removed, runs = (np.r_[0, np.cumsum(x)][offsets] for x in (gone, opens))
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(piece), [None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], *(pa.array(np.diff(x).astype(np.int64)) for x in (offsets, removed, runs)), kept.cast(pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_long_matches(docs: DataFrame, length: int = MIN_BYTES, keep_first: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every row of ``docs`` (doc_id, text).

    A byte goes if a stretch of ``length`` UTF-8 bytes that covers it also starts
    anywhere else, in the same document or another. With ``keep_first``, only if it
    also starts earlier: in a document with a smaller id, or earlier in the same
    one. Stretches are judged on the input, never cross documents, and may overlap.
    n_spans counts the gaps left. ``kept`` is binary, since a gap may part a letter.

    A null text is empty. Repeated rows are documents of their own, but with
    ``keep_first`` rows that share id and text all count as the first. A null id
    comes before all others. ``docs`` is read more than once, so pass a stored table.
    """
    docs = docs.select("doc_id", "text", row_key().alias("row_key"))
    spans = repeated_spans(docs, length, keep_first).groupBy("row_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).checkpoint()
    # Texts without repeats stay where they are; the others are shuffled to their spans.
    touched = only_keys(docs, spans, "row_key").join(spans, "row_key", "left")
    alone = without_keys(docs, spans, "row_key").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return touched.unionByName(alone).select("doc_id", "text", "spans").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
