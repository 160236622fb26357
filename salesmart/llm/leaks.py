"""Find benchmark items inside documents, paraphrases included.

Documents are read as passages of two neighbouring blocks of words. A randomised
singular value decomposition of the corpus' TF-IDF table gives each passage and
each item a short vector. Passages that share rare words with an item and lie
close to it are candidates. A candidate is a leak if it holds most of the item's
words in order and its answer, or nearly all of the words. Words are compared by
their letters and digits only.

A leak may lack all rare words of its item, or lie further off. So places that
hold enough other words of an item are compared with it too, and no text that
meets the conditions is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import Words, text_numbers, pieces, row_key, split_words

BLOCK_WORDS = 24
DIMENSIONS = 256
#: An item is represented by so many of its words, those in the fewest blocks.
ITEM_TERMS = 12
LEAST_COSINE = 0.4
#: Share of an item's words that a leak holds in order.
LEAST_SHARE = 0.6
#: The last words of an item count as its answer; a leak holds them one after the other.
ANSWER_WORDS = 4
#: With this share of an item's words in order, a text is a leak whatever its answer.
NEARLY_WHOLE = 0.8
#: Places with so many of the words that a leak can't all lack are compared in full. Any number finds the same leaks.
SHARED_WORDS = 4
#: Items are sent to every task, so their number of words is bounded.
MOST_ITEM_WORDS = 2_000_000
_PIECE_BYTES = 1 << 18


@dataclass
class Items:
    ids: list[int]
    words: list[np.ndarray]
    terms: np.ndarray

    def __post_init__(self):
        """Note where the terms with the same leading bits start, which is faster than a search for each word."""
        bits = min(22, len(self.terms).bit_length() + 4)
        self.shift = np.uint64(64 - bits)
        starts = np.searchsorted(self.terms, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.starts = starts.astype(np.int32)
        self.most = int(np.diff(np.r_[starts, len(self.terms)]).max())

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are terms of the items, and their term numbers."""
        last = len(self.terms) - 1
        at = np.minimum(self.starts[(hashes >> self.shift).astype(np.int64)], last)
        for _ in range(1, self.most):
            at = np.where(self.terms[at] < hashes, np.minimum(at + 1, last), at)
        known = np.flatnonzero(self.terms[at] == hashes)
        return known, at[known].astype(np.int64)


def _split(column: pa.Array) -> Words:
    return split_words(pc.utf8_lower(column), letters_only=True)


def read_items(benchmark: DataFrame) -> Items:
    """Items (item_id, text) as word hashes; those without words are left out.

    Raises ValueError beyond ``MOST_ITEM_WORDS`` words.
    """
    counted = benchmark.select("item_id", "text").where("text is not null and item_id is not null")
    total = counted.agg(F.sum(F.size(F.split("text", r"[ \t-\r]+")))).first()[0] or 0
    if total > MOST_ITEM_WORDS:
        raise ValueError(f"the benchmark has {total} words; at most {MOST_ITEM_WORDS} are supported")
    table = counted.orderBy("item_id").toArrow().combine_chunks()
    words = _split(table["text"].combine_chunks() if len(table) else pa.array([], pa.string()))
    parts = [(i, words.hashes[a:b]) for i, a, b in zip(table["item_id"].to_pylist(), words.first[:-1], words.first[1:], strict=True) if b > a]
    return Items([i for i, _ in parts], [x for _, x in parts], np.unique(words.hashes))


def _blocks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Block number of every word, and the text of every block."""
    counts = -(-words.counts // BLOCK_WORDS)
    text_no = text_numbers(words.first)
    before = np.cumsum(counts) - counts
    return before[text_no] + (np.arange(len(text_no)) - words.first[text_no]) // BLOCK_WORDS, np.repeat(np.arange(len(counts)), counts)


def _sums(vectors: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """Sum of the vectors of each group; ``groups`` must not descend."""
    total = np.zeros((size, vectors.shape[1]), dtype=vectors.dtype)
    if len(groups):
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        total[groups[starts]] = np.add.reduceat(vectors, starts, axis=0)
    return total


def _item_vectors(items: Items, projection: np.ndarray) -> np.ndarray:
    return np.array([projection[items.places(x)[1]].sum(axis=0) for x in items.words])


def count_blocks(texts: DataFrame, items: Items) -> np.ndarray:
    """Number of blocks in ``texts``, and then of those that hold each term."""
    size = len(items.terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, blocks = np.zeros(size, np.int64), 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = _split(piece["text"])
                known, term = items.places(words.hashes)
                number, text = _blocks(words)
                pairs = np.unique(number[known] * size + term)
                found += np.bincount(pairs % size, minlength=size)
                blocks += len(text)
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, size), "blocks": np.r_[blocks, found]})

    counts = texts.select("text").mapInArrow(frequencies, "term long, blocks long").groupBy("term").agg(F.sum("blocks").alias("blocks")).orderBy("term").toArrow()
    return counts["blocks"].to_numpy() if len(counts) else np.zeros(size + 1)


def weigh_terms(items: Items, counts: np.ndarray) -> tuple[Items, np.ndarray]:
    """The items with only their rarest words as terms, and the weight of each term.

    Weights are inverse frequencies over all blocks, by the ``counts`` of ``count_blocks``.
    """
    chosen = set()
    for words in items.words:
        term = np.unique(items.places(words)[1])
        chosen.update(term[np.argsort(counts[1 + term], kind="stable")[:ITEM_TERMS]].tolist())
    kept = np.array(sorted(chosen))
    return Items(items.ids, items.words, items.terms[kept]), np.log((2 + counts[0]) / (1 + counts[1 + kept])).astype(np.float32)


def fit_projection(texts: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """A vector for each term of the items, from all blocks of ``texts``.

    With A the blocks' TF-IDF table and R random, one pass gives A'AR, from
    which the leading singular vectors of A follow (Nystrom's method). The items
    are blocks too, so that terms of an item that no text holds have a place.
    """
    size = len(items.terms)
    random = np.random.default_rng(5).standard_normal((size, DIMENSIONS)).astype(np.float32)
    weighted = random * weights[:, None]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, DIMENSIONS))
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE_BYTES):
                words = _split(piece["text"])
                known, term = items.places(words.hashes)
                number, text = _blocks(words)
                projected = _sums(weighted[term], number[known], len(text))
                order = np.argsort(term, kind="stable")
                total += _sums(projected[number[known][order]], term[order], size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))], names=["term", "sums"])

    added = F.array(*(F.sum(F.col("sums")[i]) for i in range(DIMENSIONS)))
    rows = texts.select("text").mapInArrow(sketch, "term long, sums array<double>").groupBy("term").agg(added.alias("sums")).orderBy("term").toArrow()
    product = np.array(rows["sums"].to_pylist()) if len(rows) else np.zeros((size, DIMENSIONS))
    for words in items.words:
        term = items.places(words)[1]
        np.add.at(product, term, weighted[term].sum(axis=0))
    product *= weights[:, None]
    core = random.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > values.max(initial=0) * 1e-9
    basis, _, _ = np.linalg.svd(product @ vectors[:, kept] / np.sqrt(values[kept]), full_matrices=False)
    return (basis * weights[:, None]).astype(np.float32)


def common_in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    masks: dict[int, int] = {}
    for place, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << place
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if hit := row & masks.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _lacks(item: np.ndarray, text: np.ndarray) -> int:
    """Number of different words of the item that the text doesn't hold."""
    return len(set(item.tolist()).difference(text.tolist()))


def _holds(text: np.ndarray, answer: np.ndarray) -> bool:
    starts = np.flatnonzero(text[: len(text) - len(answer) + 1] == answer[0]) if len(text) >= len(answer) else []
    return any((text[i : i + len(answer)] == answer).all() for i in starts)


class _TermIndex:
    """For each term, the items that have it among their ``ITEM_TERMS`` heaviest.

    A leak holds ``LEAST_SHARE`` of an item's words, and one of its passages holds a whole
    block of them. Half of the terms to be expected there are enough for a comparison.
    """

    def __init__(self, items: Items, weights: np.ndarray):
        terms = [np.unique(items.places(x)[1]) for x in items.words]
        terms = [x[np.argsort(-weights[x], kind="stable")[:ITEM_TERMS]] for x in terms]
        in_passage = [min(1, BLOCK_WORDS / len(x)) for x in items.words]
        self.needed = np.maximum(1, np.array([len(x) for x in terms]) * in_passage * LEAST_SHARE / 2).astype(np.int64)
        term, item = np.concatenate(terms), np.repeat(np.arange(len(terms)), [len(x) for x in terms])
        order = np.argsort(term, kind="stable")
        self.items, self.first = item[order], np.searchsorted(term[order], np.arange(len(items.terms) + 1))

    def sharing(self, term: np.ndarray, block: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a passage (a block and the next one of its text) and an item that share enough terms."""
        counts = self.first[term + 1] - self.first[term]
        ends = np.cumsum(counts)
        item = self.items[np.repeat(self.first[term] - (ends - counts), counts) + np.arange(counts.sum())]
        block = np.repeat(block, counts)
        second = np.flatnonzero((block > 0) & (text[block - 1] == text[block]))
        size = len(self.needed)
        pairs, shared = np.unique(np.r_[block * size + item, (block[second] - 1) * size + item[second]], return_counts=True)
        pairs = pairs[shared >= self.needed[pairs % size]]
        return pairs // size, pairs % size


class _WordIndex:
    """For each word, the items that it points to, so that no leak is missed.

    A leak lacks at most ``1 - LEAST_SHARE`` of an item's words. Of that many words and
    ``SHARED_WORDS`` more it holds at least ``SHARED_WORDS``. The rarest ones are taken.
    """

    def __init__(self, items: Items, counts: np.ndarray):
        terms = [items.places(x)[1] for x in items.words]
        sizes = np.array([len(x) for x in terms])
        least = np.ceil(LEAST_SHARE * sizes - 1e-9).astype(np.int64)
        self.shared = np.minimum(SHARED_WORDS, least)
        terms = [x[np.argsort(counts[1 + x], kind="stable")[:size]] for x, size in zip(terms, sizes - least + self.shared, strict=True)]
        term, item = np.concatenate(terms), np.repeat(np.arange(len(terms)), [len(x) for x in terms])
        order = np.argsort(term, kind="stable")
        used, first = np.unique(term[order], return_index=True)
        self.words = Items(items.ids, items.words, items.terms[used])
        self.items, self.first = item[order], np.r_[first, len(order)]
        self.reach = 2 * (BLOCK_WORDS + sizes)  # the words that are compared with an item

    def stretches(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, and the first and last word from which on enough words of the item stand close together."""
        known, term = self.words.places(words.hashes)
        counts = self.first[term + 1] - self.first[term]
        ends = np.cumsum(counts)
        item = self.items[np.repeat(self.first[term] - (ends - counts), counts) + np.arange(counts.sum())]
        gap = int(self.reach.max())  # between texts, so that no stretch runs on into the next one
        borders = words.first[:-1] + np.arange(len(words.first) - 1) * gap
        span = len(words.hashes) + len(words.first) * gap + gap
        text = np.searchsorted(words.first, known, side="right") - 1
        places = np.sort(item * span + np.repeat(known + text * gap, counts))
        item = places // span
        last = np.arange(len(places)) + self.shared[item] - 1
        close = last < len(places)
        close[close] = places[last[close]] - places[close] < self.reach[item[close]]
        places = places[close]
        if len(places):
            parted = np.flatnonzero(np.diff(places) >= gap)
            begin, end = places[np.r_[0, parted + 1]], places[np.r_[parted, len(places) - 1]]
            text = np.searchsorted(borders, begin % span, side="right") - 1
            yield from zip(text.tolist(), (begin // span).tolist(), (begin % span - text * gap).tolist(), (end % span - text * gap).tolist(), strict=True)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word, share and row_key of every item (item_id, text) found in a text of ``docs`` (doc_id, text).

    ``share`` is the part of the item's words that the text holds in order from
    about ``first_word`` on. A document is listed once for each item, at its best
    place. Words are runs of letters and digits; case is ignored. Texts and
    items without words match nothing; rows that repeat a document are listed each.
    ``docs`` is read three times, so pass a stored table.
    """
    schema = "doc_id long, item_id long, first_word long, share double, row_key long"
    items = read_items(benchmark)
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    counts = count_blocks(docs, items)
    others = _WordIndex(items, counts)
    items, weights = weigh_terms(items, counts)
    projection = fit_projection(docs, items, weights)
    targets = _item_vectors(items, projection)
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
    index = _TermIndex(items, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in pieces(batch, "text", _PIECE_BYTES):
                words = _split(piece["text"])
                known, term = items.places(words.hashes)
                number, text = _blocks(words)
                block, item = index.sharing(term, number[known], text)
                wanted_blocks = np.zeros(len(text) + 1, dtype=bool)
                wanted_blocks[block] = wanted_blocks[block + 1] = True
                chosen = wanted_blocks[number[known]]
                passages = _sums(projection[term[chosen]], number[known][chosen], len(text))
                joined = np.flatnonzero(text[1:] == text[:-1])
                passages[joined] += passages[joined + 1]
                norms = np.maximum(np.linalg.norm(passages, axis=1), 1e-9)
                close = np.einsum("ij,ij->i", passages[block], targets[item]) >= LEAST_COSINE * norms[block]
                best: dict[tuple[int, int], tuple[float, int]] = {}
                first_block = np.searchsorted(text, np.arange(len(piece)))

                def compare(doc: int, item: int, at: int, words=words, best=best) -> None:
                    """Note the item if the words around the block at ``at`` hold it better than others before."""
                    wanted, start, end = items.words[item], words.first[doc], words.first[doc + 1]
                    near = words.hashes[max(start, at - len(wanted)) : min(end, at + 2 * BLOCK_WORDS + len(wanted))]
                    share = common_in_order(wanted, near) / len(wanted)
                    if share >= LEAST_SHARE and share > best.get((doc, item), (0, 0))[0] and (share >= NEARLY_WHOLE or _holds(near, wanted[-ANSWER_WORDS:])):
                        best[doc, item] = share, int(at - start)

                for block, item in zip(block[close].tolist(), item[close].tolist(), strict=True):
                    doc = int(text[block])
                    compare(doc, item, words.first[doc] + (block - first_block[doc]) * BLOCK_WORDS)
                for doc, item, first, last in others.stretches(words):
                    wanted, start, end = items.words[item], int(words.first[doc]), int(words.first[doc + 1])
                    reach = 2 * (BLOCK_WORDS + len(wanted))
                    around = words.hashes[max(start, first - reach) : min(end, last + reach)]
                    if _lacks(wanted, around) < (1 - LEAST_SHARE) * len(wanted) + 1 and common_in_order(wanted, around) / len(wanted) >= LEAST_SHARE:
                        lowest = max(0, first - start - 2 * BLOCK_WORDS - len(wanted)) // BLOCK_WORDS * BLOCK_WORDS
                        for at in range(start + lowest, min(end, last + len(wanted) + 1), BLOCK_WORDS):
                            compare(doc, item, at)
                ids, keys = piece["doc_id"].to_pylist(), piece["row_key"].to_pylist()
                found += [(ids[doc], items.ids[item], at, share, keys[doc]) for (doc, item), (share, at) in best.items()]
            columns = zip(*found, strict=True) if found else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "first_word", "share", "row_key"])

    return docs.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(search, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaked = find_leaks(docs, benchmark).select(F.col("row_key").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(leaked, "_key", "left_anti").drop("_key")
