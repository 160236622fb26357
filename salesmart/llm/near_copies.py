"""Link near copies of documents: a set-similarity join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8. Such sets share one of their first shingles in any
fixed order (the prefix). Documents of the same size and prefix form one group,
groups are compared through the shingles of their prefixes, and the distinct
sets in them are then verified one by one.

Only the connected groups of links are wanted, so a first pass compares the sets
behind a shingle with one of them, a second pass with a few more, and a last pass
compares only pairs that these have not connected. A crowd of near copies then costs about as much as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import only_keys, pieces, row_key, split_words, window_hashes
from salesmart.operators.graph import star_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Frequent shingles that are put last in the order, which keeps prefixes rare. Any number gives the same links.
FREQUENT_SHINGLES = 100_000
#: Documents that propose frequent shingles: one in so many, and so many of them for each shingle.
_PROPOSING = 16
_PROPOSALS = 3
_COUNTED_SHINGLES = 1_000_000
_MARK_BITS = 1024
_FOLDS = 4
#: Sets behind each shingle that the second pass compares with the others.
_MORE_PIVOTS = 4


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of the word runs of each text; fewer words make one run."""
    words = split_words(column, fold_case=True)
    runs = window_hashes(words.hashes, size)
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        else:
            sets.append(window_hashes(words.hashes[start:end], end - start) if end > start else runs[:0])
    return sets


def _counts(docs: DataFrame, chosen: np.ndarray | None = None) -> DataFrame:
    """Number of documents that hold each shingle, or each of the ``chosen`` ones (sorted)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_pydict({"shingle": found.view(np.int64), "docs": counts})

        for batch in batches:
            for piece in pieces(batch, "text"):
                found = np.concatenate(shingle_sets(piece["text"]))
                if chosen is not None:
                    found = found[chosen[np.minimum(np.searchsorted(chosen, found), len(chosen) - 1)] == found]
                held.append(found)
                if sum(map(len, held)) >= _COUNTED_SHINGLES:
                    yield counted()
        if held:
            yield counted()

    return docs.select("text").mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that most documents hold, by counts over all of them.

    Counting every shingle would take more room than the texts. So one document
    in 16, picked by a hash of its row, proposes shingles, and only those are
    counted everywhere. The answer doesn't depend on how the rows are dealt out.
    """
    proposing = docs.where(F.pmod(row_key(), F.lit(_PROPOSING)) == 0)

    def top(counts: DataFrame, number: int) -> np.ndarray:
        best = counts.orderBy(F.desc("docs"), "shingle").limit(number).select("shingle").toArrow()
        return np.sort(best["shingle"].to_numpy().view(np.uint64))

    proposed = top(_counts(proposing).where(F.col("docs") >= _PROPOSALS), 2 * FREQUENT_SHINGLES)
    return top(_counts(docs, proposed), FREQUENT_SHINGLES) if len(proposed) else proposed


def _sets_with_prefix(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Size, identity, prefix and marks of the shingle set of every row.

    The marks are the parities of the number of shingles on each of 1024 places:
    sets that differ in d shingles differ in at most d marks.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece["text"])
                joined = np.concatenate(sets)
                place = np.searchsorted(frequent, joined)
                late = frequent[np.minimum(place, len(frequent) - 1)] == joined if len(frequent) else np.zeros(len(joined), bool)
                ranked = (joined >> np.uint64(1)) | (late.astype(np.uint64) << np.uint64(63))
                ends = np.cumsum([len(x) for x in sets])
                prefixes, identities, marks = [], [], []
                for values, start, end in zip(sets, np.r_[0, ends[:-1]].tolist(), ends.tolist(), strict=True):
                    keep = len(values) - -(-SIMILAR_PERCENT * len(values) // 100) + 1 if len(values) else 0
                    prefixes.append(np.sort(ranked[start:end])[:keep].view(np.int64))
                    identities.append(int((values * (values | np.uint64(1))).sum() ^ np.bitwise_xor.reduce(values)))
                    odd = np.bincount((values & np.uint64(_MARK_BITS - 1)).astype(np.int64), minlength=_MARK_BITS) & 1
                    marks.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(piece[x] for x in ("doc_id", "row_key")),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array(np.array(identities, dtype=np.uint64).view(np.int64)),
                        pa.array(prefixes, pa.list_(pa.int64())),
                        pa.array(marks, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "row_key", "n_shingles", "set_id", "prefix", "marks"],
                )

    schema = "doc_id long, row_key long, n_shingles long, set_id long, prefix array<long>, marks array<long>"
    return docs.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(summarise, schema)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between the set ids a and b whose texts have shingle sets that are similar enough."""
    for batch in batches:
        for piece in pieces(batch, "text_a"):
            keep = []
            for a, b in zip(shingle_sets(piece["text_a"]), shingle_sets(piece["text_b"]), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common))
            found = piece.filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays([found["a"], found["b"]], names=["src", "dst"])


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose whole sets are similar enough, as edges (src, dst)."""
    a, b = (sets.select(F.col("set_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("row_key", "n_shingles", "marks"))) for x in "ab")
    differing = F.expr(" + ".join(f"bit_count(marks_a[{i}] ^ marks_b[{i}])" for i in range(_MARK_BITS // 64)))
    most = (100 - SIMILAR_PERCENT) * F.expr("n_shingles_a + n_shingles_b")
    pairs = pairs.distinct().join(a, "a").join(b, "b").where((100 + SIMILAR_PERCENT) * differing <= most)
    pairs = pairs.select("a", "b", "row_key_a", "row_key_b").checkpoint()

    # Texts take half the room of their shingles, and one shuffle of them serves both joins.
    wanted = pairs.select(F.col("row_key_a").alias("row_key")).union(pairs.select("row_key_b"))
    texts = only_keys(docs.select("text", row_key().alias("row_key")), wanted, "row_key").dropDuplicates(["row_key"])
    first, second = (texts.select(F.col("row_key").alias(f"row_key_{x}"), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(first, "row_key_a").join(second, "row_key_b").select("a", "b", "text_a", "text_b").mapInArrow(_similar, "src long, dst long")


def _still_apart(postings: DataFrame, parts: DataFrame, sets: DataFrame) -> DataFrame:
    """Postings of the shingles whose sets aren't all connected yet, with the part of each set.

    A quarter of the marks, folded from all, comes along: it leaves few pairs that are not similar.
    """
    placed = postings.join(parts, F.col("set_id") == F.col("node"), "left").select(*postings.columns, F.coalesce("component", "set_id").alias("part"))
    mixed = placed.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    folds = [F.expr(" ^ ".join(f"marks[{k}]" for k in range(i, _MARK_BITS // 64, _FOLDS))).alias(f"fold_{i}") for i in range(_FOLDS)]
    return placed.join(mixed, "shingle", "left_semi").join(sets.select("set_id", *folds), "set_id").checkpoint()


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` (node, component) after more ``links`` between their nodes or new ones."""
    known = parts.where("node <> component").select(F.col("node").alias("src"), F.col("component").alias("dst"))
    return star_components(known.union(links))


def near_copy_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, row_key and part of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to, the document's own
    included. Case of A-Z is ignored. A null or empty text has no shingles and
    links with nothing. Rows that repeat a doc_id are compared by their own
    texts; a null doc_id is reported with the component of its links. ``part``
    tells groups apart where ids are null, and is null without shingles. ``docs``
    is read several times, so pass a stored table.
    """
    docs = docs.select("doc_id", "text")
    summaries = _sets_with_prefix(docs, frequent_shingles(docs)).withColumn("group", F.xxhash64("n_shingles", "prefix"))
    rows = summaries.drop("prefix").checkpoint()
    sets = rows.where("n_shingles > 0").dropDuplicates(["set_id"]).drop("doc_id").checkpoint()

    # Each group posts its prefix once; then its distinct sets take its place. The first
    # shingle always stays: sets of one group must meet even if no other group has it.
    leaders = summaries.where("n_shingles > 0").select("group", "prefix").dropDuplicates(["group"])
    posted = leaders.select("group", F.posexplode("prefix").alias("at", "shingle"))
    shared = posted.withColumn("groups", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("groups > 1 or at = 0").drop("groups")
    postings = shared.join(sets.select("group", "set_id", F.col("n_shingles").alias("size")), "group").drop("group").checkpoint()
    # Sets that first meet at places x.at and y.at have at most the rest of the smaller one in common,
    # and an overlap of p percent of the union is p / (100 + p) of both sizes together.
    may_link = F.expr(f"{100 + SIMILAR_PERCENT} * least(x.size - x.at, y.size - y.at) >= {SIMILAR_PERCENT} * (x.size + y.size)")

    # First pass: each set with one other set behind the same shingle or in the same group.
    least = postings.groupBy("shingle").agg(F.min(F.expr("set_id ^ shingle")).alias("least"))
    pivots = least.select("shingle", F.expr("least ^ shingle").alias("set_id")).join(postings, ["shingle", "set_id"])
    near = postings.alias("x").join(pivots.alias("y"), "shingle").where(may_link & F.expr("x.set_id <> y.set_id"))
    pairs = near.select(F.expr("least(x.set_id, y.set_id)").alias("a"), F.expr("greatest(x.set_id, y.set_id)").alias("b"))
    others = sets.groupBy("group").agg(F.min("set_id").alias("a"), F.count(F.lit(1)).alias("members")).where("members > 1")
    twins = sets.join(others, "group").where("set_id <> a").select("a", F.col("set_id").alias("b"))
    parts = star_components(_verified(pairs.union(twins), sets, docs))

    # Second pass: sets that are still apart, with a few more of the sets behind their shingle.
    differing = " + ".join(f"bit_count(x.fold_{i} ^ y.fold_{i})" for i in range(_FOLDS))
    alike = F.expr(f"{100 + SIMILAR_PERCENT} * ({differing}) <= {100 - SIMILAR_PERCENT} * (x.size + y.size)")
    apart = F.expr("x.part <> y.part") & may_link & alike
    open_rows = _still_apart(postings, parts, sets)
    chosen = F.array_distinct(F.array(*[F.min_by("set_id", F.xxhash64(F.lit(k), "set_id")) for k in range(_MORE_PIVOTS)]))
    pivots = open_rows.groupBy("shingle").agg(chosen.alias("chosen")).select("shingle", F.explode("chosen").alias("set_id")).join(open_rows, ["shingle", "set_id"])
    near = open_rows.alias("x").join(pivots.alias("y"), "shingle").where(apart)
    pairs = near.select(F.expr("least(x.set_id, y.set_id)").alias("a"), F.expr("greatest(x.set_id, y.set_id)").alias("b"))
    parts = _joined(parts, _verified(pairs, sets, docs))

    # Last pass: all pairs that are still apart.
    open_rows = _still_apart(postings, parts, sets)
    rest = open_rows.alias("x").join(open_rows.alias("y"), "shingle").where(F.expr("x.set_id < y.set_id") & apart)
    parts = _joined(parts, _verified(rest.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")), sets, docs))

    found = rows.join(parts, F.col("set_id") == F.col("node"), "left").select("doc_id", "row_key", "n_shingles", F.coalesce("component", "set_id").alias("part"))
    smallest = found.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("component_id")).hint("rebalance")
    linked = found.where("n_shingles > 0").join(smallest, "part").select("doc_id", "n_shingles", "component_id", "row_key", "part")
    alone = found.where("n_shingles = 0")
    return linked.union(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "row_key", F.lit(None).cast("long")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest doc_id.

    Of rows with equal ids or none the smallest hash stays. Texts without words
    all stay, once each.
    """
    found = near_copy_components(docs)
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    kept = found.where("part is not null").groupBy("part").agg(first.alias("_key")).select("_key")
    kept = kept.union(found.where("part is null").select("row_key").distinct())
    return docs.withColumn("_key", row_key()).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
