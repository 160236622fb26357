"""Remove passages that repeat an earlier passage, found through difference-cover anchors.

A passage is a window of 20 words. Hashing every window of a corpus is costly,
so only runs of 8 words that start at certain places of each document are
hashed first: places 0, 1, 3 and 9 of every 13. For any two places some shift
below 13 brings both onto such places, so two equal windows always hold an equal
run at the same place within them. Only windows around repeated runs are then
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import mix, text_numbers, pieces, row_key, split_words, window_hashes

WINDOW_WORDS = 20
PERIOD = 13
#: Every difference modulo 13 is that of two of these places.
COVER = (0, 1, 3, 9)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
#: Repeats within this many bytes of text are settled before the shuffle.
_COMBINED_BYTES = 4 << 20
_FIRST_ID = -(1 << 63)


def _combined(hashes: np.ndarray, order: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes to group by, and which entries surely repeat another one.

    Of the entries of one hash the first in ``order`` keeps it. The others get a
    hash of their own, so a passage that very many documents share sends only
    one row from here to the task that owns its hash.
    """
    order = order[np.argsort(hashes[order], kind="stable")]
    later = np.zeros(len(hashes), dtype=bool)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return np.where(later, mix(places ^ hashes), hashes), later


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, document and place of every anchor; ``repeated`` if an equal one is known already."""
    for batch in batches:
        for piece in pieces(batch, "text", _COMBINED_BYTES):
            words = split_words(piece["text"])
            runs = window_hashes(words.hashes, ANCHOR_WORDS)
            text_no = text_numbers(words.first)[: len(runs)]
            place = np.arange(len(runs)) - words.first[text_no]
            counts = words.counts[text_no]
            chosen = np.isin(place % PERIOD, COVER) & (place + ANCHOR_WORDS <= counts) & (counts >= WINDOW_WORDS)
            runs, text_no, place = runs[chosen], text_no[chosen], place[chosen]
            keys = piece["row_key"].to_numpy()[text_no]
            hashes, later = _combined(runs, np.arange(len(runs)), keys.view(np.uint64) + place.astype(np.uint64))
            repeated = later | np.isin(runs, runs[later])
            yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "row_key": keys, "place": place.astype(np.int32), "repeated": repeated})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows around the repeated anchors; ``repeated`` if an earlier equal one is known already."""
    for batch in batches:
        for piece in pieces(batch, "text", _COMBINED_BYTES):
            piece = piece.take(np.unique(piece["row_key"].to_numpy(), return_index=True)[1])
            words = split_words(piece["text"])
            runs = window_hashes(words.hashes, WINDOW_WORDS)
            anchors = piece["places"]
            text_no = np.repeat(np.arange(len(piece)), anchors.value_lengths().to_numpy())
            at = words.first[text_no] + anchors.flatten().to_numpy()
            opened = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(opened, np.maximum(at - PERIOD + 1, words.first[text_no]), 1)
            np.add.at(opened, at + 1, -1)
            starts = np.flatnonzero(np.cumsum(opened)[: len(runs)] > 0)
            text_no = text_numbers(words.first)[starts]
            place = starts - words.first[text_no]
            whole = place + WINDOW_WORDS <= words.counts[text_no]
            starts, text_no, place = starts[whole], text_no[whole], place[whole]
            keys, ids = piece["row_key"].to_numpy()[text_no], piece["doc_id"].fill_null(_FIRST_ID).to_numpy()[text_no]
            hashes, later = _combined(runs[starts], np.lexsort((place, keys, ids)), keys.view(np.uint64) + place.astype(np.uint64))
            yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "doc_id": ids, "row_key": keys, "place": place.astype(np.int32), "repeated": later})


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            totals, removed, texts = [], [], []
            for text, places, copied in zip(piece["text"].cast(pa.large_binary()).fill_null(b""), piece["places"], piece["copied"].to_pylist(), strict=True):
                words = text.as_py().split()  # bytes split at exactly the six white-space characters
                gone, keep = 0, []
                if copied and len(words) >= WINDOW_WORDS:
                    gone = len(words)
                elif places.is_valid:
                    starts = places.values.to_numpy()
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + WINDOW_WORDS, -1)
                    keep = np.cumsum(change)[:-1] == 0
                    gone = int(len(words) - keep.sum())
                totals.append(len(words))
                removed.append(gone)
                texts.append(b" ".join(compress(words, keep) if gone else words))
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )


def _later_copies(docs: DataFrame) -> DataFrame:
    """row_key of the documents whose whole text an earlier one has: all their windows start earlier."""
    order = F.struct("doc_id", "row_key")
    texts = docs.where("text is not null").select(order.alias("order"), "row_key", F.xxhash64("text").alias("long_hash"), F.hash("text").alias("short_hash"))
    first = texts.groupBy("long_hash", "short_hash").agg(F.min("order").alias("first")).hint("rebalance")
    return texts.join(first, ["long_hash", "short_hash"]).where("order > first").select("row_key").distinct()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text of every row of ``docs`` (doc_id, text).

    A word goes if a window that covers it also starts earlier: in a document
    with a smaller id, or earlier in the same one. Windows are judged on the
    input. The kept words are joined by single spaces. A null text has no words;
    a null id comes before all others; full copies of a row, id included, count
    as one document, and rows that share only their id are ordered by a hash.
    ``docs`` is read more than once, so pass a stored table.
    """
    # All joins with the texts read the same columns, so that the texts are shuffled once.
    docs = docs.select("doc_id", "text", row_key().alias("row_key"))
    copies = _later_copies(docs).checkpoint()

    # Later copies go whole and start no window first, so nothing needs to be compared with them.
    texts = docs.join(copies, "row_key", "left_anti").select("doc_id", "text", "row_key")
    anchors = texts.mapInArrow(_anchors, "hash long, row_key long, place int, repeated boolean")
    alike = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    anchors = anchors.withColumn("alike", alike).where("repeated or alike > 1")
    around = anchors.groupBy("row_key").agg(F.collect_list("place").alias("places"))

    windows = docs.join(around, "row_key").select("doc_id", "text", "row_key", "places").mapInArrow(
        _windows, "hash long, doc_id long, row_key long, place int, repeated boolean"
    )
    nth = F.rank().over(Window.partitionBy("hash").orderBy("doc_id", "row_key", "place"))
    later = windows.withColumn("nth", nth).where("repeated or nth > 1")
    covered = later.groupBy("row_key").agg(F.collect_list("place").alias("places"), F.lit(False).alias("copied"))
    covered = covered.union(copies.select("row_key", F.lit(None).cast("array<int>"), F.lit(True)))

    return docs.join(covered, "row_key", "left").select("doc_id", "text", "places", "copied").mapInArrow(
        _without_repeats, "doc_id long, n_words long, n_removed long, kept string"
    )
