"""Score texts with a hierarchical Pitman-Yor language model.

Words are seated in the Chinese restaurant of the two words before them. It
passes its tables on as customers of the restaurant of one word before, and that
one to a restaurant of all words, whose tables are served by a spelling model. That model is a tree of restaurants over letters: the restaurant of a
context of several letters passes its tables on as customers of the context
without the oldest letter, so rare contexts share what their parents know. The
number of tables behind each count is drawn by Gibbs sweeps, and predictions
are averaged over the sweeps. The probability left for words never seen in
training is what the spelling model gives to all other words together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import text_numbers, pieces, row_key, split_words, word_bytes

#: A word's chance depends on so many words before it.
CONTEXT_WORDS = 2
#: Rounds in which contexts are seated and priced. The first one has a table for each word of a context;
#: the others draw the tables, and their prices are averaged.
CONTEXT_SWEEPS = 3
CONTEXT_LETTERS = 5
#: A context of fewer than this share of all letters uses the restaurant of its parent, which bounds the tree.
LEAST_CONTEXT_SHARE = 1 / 20_000
#: Words whose counts every task holds; those of all others are joined.
FREQUENT_WORDS = 1 << 18
SWEEPS = 3
_LETTER_SWEEPS = 6
_LETTER_DISCOUNT, _STRENGTH = 0.5, 1.0
_GAP = 32  # stands before and after each word
_COMBINED_BYTES = 4 << 20


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Draw the number of tables that each dish's customers fill.

    ``opening`` is the weight of a new table for the dish. The first customers
    are seated one by one, later ones in steps of an eighth of those seated.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    live = np.flatnonzero(seated < customers)
    while len(live):
        step = np.minimum(np.maximum(seated[live] // 8, 1), customers[live] - seated[live])
        chance = opening[live] / (opening[live] + seated[live] - discount * tables[live])
        tables[live] += random.binomial(step, chance)
        seated[live] += step
        live = live[seated[live] < customers[live]]
    return tables


@dataclass
class Spelling:
    """Letter probabilities. Keys hold the depth, the context's letters and, for ``letters``, the next letter."""

    letters: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    fallbacks: np.ndarray

    def chance(self, words: pa.Array) -> np.ndarray:
        """Probability of each word's letters and the gap after it."""
        codes, text_no = _letter_codes(words)
        result, weight, left = np.zeros(len(codes)), np.ones(len(codes)), np.arange(len(codes))
        for depth in range(CONTEXT_LETTERS, -1, -1):
            key = _key(codes[left], depth)
            at = np.minimum(np.searchsorted(self.letters, key), len(self.letters) - 1)
            known = self.letters[at] == key
            result[left[known]] = weight[left[known]] * self.chances[at[known]]
            left, key = left[~known], key[~known] >> 8
            at = np.minimum(np.searchsorted(self.contexts, key), len(self.contexts) - 1)
            weight[left] *= np.where(self.contexts[at] == key, self.fallbacks[at], 1)
        result[left] = weight[left] / 256
        return np.exp(np.bincount(text_no, np.log(result), len(words)))


def _letter_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each letter with the ones before it, eight bits each, and the word it is in."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    text_no = np.repeat(np.arange(len(words)), sizes + 1)
    letters = np.full(len(text_no), _GAP, dtype=np.int64)
    letters[np.arange(len(data)) + np.repeat(np.arange(len(words)), sizes)] = data
    place = np.arange(len(text_no)) - (offsets[:-1] - offsets[0] + np.arange(len(words)))[text_no]
    codes = letters.copy()
    for back in range(1, CONTEXT_LETTERS + 1):
        before = np.where(place >= back, np.r_[np.zeros(min(back, len(letters)), np.int64), letters[:-back]], _GAP)
        codes |= before << (8 * back)
    return codes, text_no


def _key(codes: np.ndarray, depth: int) -> np.ndarray:
    return (codes & ((1 << 8 * (depth + 1)) - 1)) | (depth << 56)


def common_contexts(words: DataFrame) -> np.ndarray:
    """Keys of the letter contexts that have a restaurant of their own, by the distinct ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, _ = _letter_codes(batch["word"])
            found, counts = np.unique(np.concatenate([_key(codes, depth) >> 8 for depth in range(CONTEXT_LETTERS + 1)]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"context": found, "letters": counts})

    counts = words.select("word").mapInArrow(count, "context long, letters long").groupBy("context").agg(F.sum("letters").alias("letters")).checkpoint()
    total = counts.where("context = 0").agg(F.sum("letters")).first()[0] or 0  # the empty context precedes every letter
    return counts.where((F.col("letters") >= total * LEAST_CONTEXT_SHARE) | (F.col("context") == 0)).orderBy("context").toArrow()["context"].to_numpy()


def fit_spelling(words: DataFrame, contexts: np.ndarray, seed: int) -> Spelling:
    """Learn the restaurants of ``contexts`` from ``words`` (word, tables), each word counted by its tables."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, text_no = _letter_codes(batch["word"])
            keys, left = _key(codes, 0), np.arange(len(codes))
            for depth in range(CONTEXT_LETTERS, 0, -1):
                key = _key(codes[left], depth)
                own = np.r_[contexts, -1][np.searchsorted(contexts, key >> 8)] == key >> 8
                keys[left[own]], left = key[own], left[~own]
            found, place = np.unique(keys, return_inverse=True)
            totals = np.bincount(place, batch["tables"].to_numpy()[text_no], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"code": found, "customers": totals})

    counts = words.select("word", "tables").mapInArrow(count, "code long, customers long").groupBy("code").agg(F.sum("customers").alias("customers"))
    table = counts.orderBy("code").toArrow()
    return _sample_letters(table["code"].to_numpy(), table["customers"].to_numpy(), seed)


def _sample_letters(codes: np.ndarray, customers: np.ndarray, seed: int) -> Spelling:
    random = np.random.default_rng(seed)
    levels: list[dict[str, np.ndarray]] = []
    keys = np.zeros(0, np.int64)
    for depth in range(CONTEXT_LETTERS, -1, -1):  # each dish of a context is one of its parent too
        own = codes >> 56 == depth
        found = np.union1d(codes[own], _key(keys, depth))
        direct = np.zeros(len(found), np.int64)
        direct[np.searchsorted(found, codes[own])] = customers[own]
        contexts, place = np.unique(found >> 8, return_inverse=True)
        if levels:
            levels[-1]["parent"] = np.searchsorted(found, _key(keys, depth))
        levels.append({"keys": found, "direct": direct, "contexts": contexts, "place": place, "tables": np.ones(len(found), np.int64), "chance": np.zeros(len(found)), "fallback": np.zeros(len(contexts))})
        keys = found
    levels[-1]["parent"] = np.zeros(len(keys), np.int64)
    for sweep in range(_LETTER_SWEEPS):
        for level, child in zip(levels, [None, *levels], strict=False):
            passed = 0 if child is None else np.bincount(child["parent"], child["tables"], len(level["keys"])).astype(np.int64)
            level["customers"] = level["direct"] + passed
            if sweep:
                level["tables"] = seat(level["customers"], level["opening"], _LETTER_DISCOUNT, random)
            else:
                level["tables"] = np.minimum(level["customers"], 1)
        above = np.full(1, 1 / 256)
        for level in reversed(levels):
            total, tables = (np.bincount(level["place"], level[x], len(level["contexts"])) for x in ("customers", "tables"))
            new = _STRENGTH + _LETTER_DISCOUNT * tables
            level["opening"] = new[level["place"]] * above[level["parent"]]
            now = (level["customers"] - _LETTER_DISCOUNT * level["tables"] + level["opening"]) / (_STRENGTH + total)[level["place"]]
            if sweep >= _LETTER_SWEEPS // 2:  # the first sweeps only settle the seating
                share = 1 / (_LETTER_SWEEPS - _LETTER_SWEEPS // 2)
                level["chance"] += share * now
                level["fallback"] += share * new / (_STRENGTH + total)
            above = now
    joined = {x: np.concatenate([level[x] for level in reversed(levels)]) for x in ("keys", "chance", "contexts", "fallback")}
    return Spelling(joined["keys"], joined["chance"], joined["contexts"], joined["fallback"])


def _count_words(texts: DataFrame) -> DataFrame:
    """hash, word and count of every distinct token; the end of a text is the empty word with hash 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", _COMBINED_BYTES):
                words = split_words(piece["text"], fold_case=True)
                found, index, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "word": word_bytes(words, index, fold_case=True), "count": counts})
                yield pa.RecordBatch.from_pydict({"hash": [0], "word": [b""], "count": [len(piece)]})

    return texts.select("text").mapInArrow(count, "hash long, word binary, count long").groupBy("hash", "word").agg(F.sum("count").alias("count"))


def _discount(table: DataFrame, column: str) -> float:
    once, twice = table.agg(F.count_if(F.col(column) == 1), F.count_if(F.col(column) == 2)).first()
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _price_words(counts: DataFrame, tokens: int) -> tuple[DataFrame, float]:
    """hash, count and chance of every training token, and the chance of all other words together."""
    distinct, discount = counts.count(), _discount(counts, "count")
    contexts = common_contexts(counts)
    spelling = fit_spelling(counts.withColumn("tables", F.lit(1).cast("long")), contexts, seed=0)
    words, tables = counts.select("hash", "word", "count", F.lit(1).cast("long").alias("tables"), F.lit(0.0).alias("chance")), distinct
    fields = "hash long, word binary, count long, tables long, chance double"
    for sweep in range(1, SWEEPS + 1):  # seat the words given their spelling, then learn the spelling from the tables
        new_table = _STRENGTH + discount * tables

        def seat_words(batches: Iterator[pa.RecordBatch], spelling=spelling, new_table=new_table, sweep=sweep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    random = np.random.default_rng([sweep, batch["hash"][0].as_py() & 0xFFFFFFFF])
                    customers, opening = batch["count"].to_numpy(), new_table * spelling.chance(batch["word"])
                    seated = seat(customers, opening, discount, random)
                    chance = batch["chance"].to_numpy() + (customers - discount * seated + opening) / (_STRENGTH + tokens) / SWEEPS
                    yield pa.RecordBatch.from_arrays([batch["hash"], batch["word"], batch["count"], pa.array(seated), pa.array(chance)], names=["hash", "word", "count", "tables", "chance"])

        words = words.mapInArrow(seat_words, fields).checkpoint()
        tables = words.agg(F.sum("tables")).first()[0] or 0
        if sweep < SWEEPS:
            spelling = fit_spelling(words, contexts, seed=sweep)
    priced = words.agg(F.sum("chance")).first()[0] or 0.0
    return words.select("hash", "count", "chance"), max(1 - priced, 0.5 / (tokens + 1))


def _runs(docs: DataFrame, trains: Column) -> DataFrame:
    """row_key and trains of every token of ``docs``, with the token (w0) and those before it (w1, w2); before a text stand end tokens."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = split_words(piece["text"], fold_case=True)
                tokens = np.insert(words.hashes.view(np.int64), words.first[1:], 0)
                borders = words.first + np.arange(len(piece) + 1)
                text_no = text_numbers(borders)
                place = np.arange(len(tokens)) - borders[text_no]
                columns = {x: piece[x].take(pa.array(text_no)) for x in ("row_key", "trains")}
                yield pa.RecordBatch.from_pydict(columns | {f"w{k}": np.where(place >= k, np.roll(tokens, k), 0) for k in range(CONTEXT_WORDS + 1)})

    rows = docs.select("text", row_key().alias("row_key"), F.coalesce(trains, F.lit(False)).cast("long").alias("trains"))
    return rows.mapInArrow(read, "row_key long, trains long, " + ", ".join(f"w{k} long" for k in range(CONTEXT_WORDS + 1)))


def _seat_runs(level: DataFrame, discount: float, sweep: int) -> DataFrame:
    """``level`` with tables drawn for its customers, given the weight ``opening`` of a new table."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                random = np.random.default_rng([sweep, batch["w0"][0].as_py() & 0xFFFFFFFF, batch["w1"][0].as_py() & 0xFFFFFFFF])
                tables = seat(batch["customers"].to_numpy(), batch["opening"].to_numpy(), discount, random)
                yield batch.append_column("tables", pa.array(tables))

    return level.mapInArrow(draw, level.withColumn("tables", F.lit(0).cast("long")).schema)


def _price_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """w0, w1, w2 and chance of every distinct run of ``runs``, averaged over the drawn seatings.

    ``words`` (hash, word) are those of training.
    """
    keys = [[f"w{k}" for k in range(depth + 1)] for depth in range(CONTEXT_WORDS + 1)]
    longest = runs.groupBy(keys[-1]).agg(F.sum("trains").alias("customers")).withColumn("average", F.lit(0.0)).checkpoint()
    openings: dict[int, DataFrame] = {}
    discounts: dict[int, float] = {}
    for sweep in range(CONTEXT_SWEEPS):
        levels, level = {}, longest
        for depth in range(CONTEXT_WORDS, 0, -1):  # each table is a customer of the shorter context
            if sweep:
                opened = level if depth == CONTEXT_WORDS else level.join(openings[depth], keys[depth])
                level = _seat_runs(opened, discounts[depth], sweep).drop("opening")
            else:
                level = level.withColumn("tables", F.least("customers", F.lit(1).cast("long")))
            levels[depth] = level.checkpoint()
            discounts[depth] = _discount(levels[depth], "customers")
            level = levels[depth].groupBy(keys[depth - 1]).agg(F.sum("tables").alias("customers"))
        counts = words.join(level.withColumnRenamed("w0", "hash"), "hash").select("hash", "word", F.col("customers").alias("count")).checkpoint()
        priced, unseen = _price_words(counts, counts.agg(F.sum("count")).first()[0] or 0)
        chances = level.select("w0").join(priced.select(F.col("hash").alias("w0"), "chance"), "w0", "left").fillna(unseen, ["chance"])
        for depth in range(1, CONTEXT_WORDS + 1):
            totals = levels[depth].groupBy(keys[depth][1:]).agg(F.sum("customers").alias("all_customers"), F.sum("tables").alias("all_tables"))
            both = levels[depth].join(chances, keys[depth - 1]).join(totals, keys[depth][1:])
            opening = (_STRENGTH + discounts[depth] * F.col("all_tables")) * F.col("chance")
            chance = (F.col("customers") - discounts[depth] * F.col("tables") + F.col("opening")) / (_STRENGTH + F.col("all_customers"))
            both = both.withColumn("opening", opening).withColumn("chance", chance)
            if depth < CONTEXT_WORDS:
                both = both.select(*keys[depth], "opening", "chance").checkpoint()
                openings[depth], chances = both.drop("chance"), both.drop("opening")
            else:
                average = F.col("average") + (F.col("chance") / (CONTEXT_SWEEPS - 1) if sweep else 0)
                longest = both.select(*keys[depth], "customers", "opening", average.alias("average")).checkpoint()
    return longest.select(*keys[-1], F.col("average").alias("chance"))


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) by a model of the texts for which ``trains`` is true.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed word frequency) and score (that of
    this model, by the words before each). Both treat all words unseen in training
    as one. Case of A-Z is ignored; a null text is empty and has only its end
    token. ``docs`` is read several times, so pass a stored table.
    """
    counts = _count_words(docs.where(trains)).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    runs = _runs(docs, trains)
    chances = _price_runs(runs, counts.select("hash", "word"))
    run = [f"w{k}" for k in range(CONTEXT_WORDS + 1)]
    scores = runs.select("row_key", *run).join(chances, run).groupBy("row_key").agg(F.avg(F.log10("chance")).alias("mean"))  # rows that repeat a text share its mean
    table = counts.select("hash", "count").orderBy(F.desc("count"), "hash").limit(FREQUENT_WORDS).orderBy("hash").toArrow()
    hashes = np.append(table["hash"].to_numpy(), 0)  # one more, so that every search finds a place
    base_log = np.log10(table["count"].to_numpy() + 0.5)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the frequent words of each text, and the hashes of its other words."""
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, rows = split_words(piece["text"], fold_case=True), len(piece)
                tokens = np.insert(words.hashes.view(np.int64), words.first[1:], 0)  # each text ends with an end token
                borders = words.first + np.arange(rows + 1)
                text_no = text_numbers(borders)
                at = np.searchsorted(hashes[:-1], tokens)
                frequent = (hashes[at] == tokens) & (at < len(hashes) - 1)
                known, at = text_no[frequent], at[frequent]
                others = np.bincount(text_no[~frequent], minlength=rows)
                columns = {
                    "doc_id": piece["doc_id"],
                    "row_key": piece["row_key"],
                    "n_tokens": np.diff(borders),
                    "known": np.bincount(known, minlength=rows),
                    "base": np.bincount(known, base_log[at], rows),
                    "others": pa.ListArray.from_arrays(np.r_[0, np.cumsum(others)].astype(np.int32), tokens[~frequent]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, row_key long, n_tokens long, known long, base double, others array<long>"
    started = docs.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(start, schema).checkpoint()
    others = started.dropDuplicates(["row_key"]).select("row_key", F.explode("others").alias("hash")).join(counts.select("hash", "count"), "hash", "left")
    sums = others.groupBy("row_key").agg(
        F.count("count").alias("more_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more_base"),
    )
    both = started.drop("others").join(sums, "row_key", "left").fillna(0, ["more_known", "more_base"]).join(scores, "row_key")
    return both.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.col("more_known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("mean") * F.col("n_tokens")).alias("score"),
    )
