"""Language identification with hyperdimensional letter profiles.

Each letter has a random vector of +1 and -1. The vector of three letters in a
row is the product of their vectors, each rotated by its place (binding), and a
text or a language is the sum over all its letter triples (bundling). A text
gets the language whose sum has the highest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import pieces, row_key

DIMENSIONS = 1024
MAX_LANGUAGES = 1000
UNDETERMINED = "und"
#: Texts are counted in pieces of this many bytes. Each of their letter triples takes a vector, so small pieces bound a task's memory.
_PIECE_BYTES = 1 << 19
#: One of so many parts of the labelled texts is held out to learn usual scores.
_HELD_OUT_PARTS = 4
#: Of the held-out texts of a language, this share may score below its bound.
_BELOW_BOUND = 0.01
#: No bound is above this share of the usual score, however alike the held-out texts are.
_MOST_BOUND = 0.5


@dataclass
class Profiles:
    """Languages in order and their unit vectors, one row each."""

    languages: list[str]
    vectors: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@cache
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.int8), DIMENSIONS)


def _distinct(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and each value's place there; all are below ``limit``."""
    if limit > 1 << 22:
        return np.unique(values, return_inverse=True)
    places = np.zeros(limit, dtype=np.int64)
    places[values] = 1
    found = np.flatnonzero(places)
    places[found] = np.arange(len(found))
    return found, places[values]


def _triple_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count of each letter triple in each text, the triples' vectors, and which texts have letters.

    Letters are lower-cased; any run of other characters counts as one gap.
    """
    lowered = [(x or "").lower() for x in texts]
    codes = np.frombuffer((" " + "  ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    ends = np.cumsum([len(x) + 2 for x in lowered])
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first of each gap
    keep[np.r_[0, ends[:-1]]] = True
    codes = np.where(letter, codes, 0)[keep]
    ends = np.r_[0, np.cumsum(keep)[ends - 1]]
    alphabet, places = _distinct(codes, 0x110000)
    size = len(alphabet)
    triples = (places[:-2] * size + places[1:-1]) * size + places[2:]
    found, column = _distinct(triples, size**3)
    counts = np.zeros((len(texts), len(found)), dtype=np.float32)
    for i, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        if end - start > 2:
            counts[i] = np.bincount(column[start : end - 2], minlength=len(found))
    table = np.array([_letter_vector(int(c)) for c in alphabet], dtype=np.int8).reshape(-1, DIMENSIONS)
    vectors = np.roll(table, 2, axis=1)[found // size**2] * np.roll(table, 1, axis=1)[found // size % size] * table[found % size]
    return counts, vectors.astype(np.float32), counts.any(axis=1)


def fit_profiles(labelled: DataFrame) -> Profiles:
    """Bundle the texts of each language of ``labelled`` (text, lang) into its profile.

    Rows without text or language teach nothing. Each task sends one sum per
    language, so a language that holds most rows costs no more than others.
    Raises ValueError beyond ``MAX_LANGUAGES`` languages.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE_BYTES):
                counts, vectors, _ = _triple_counts(piece["text"].to_pylist())
                names = np.array(piece["lang"].to_pylist(), dtype=object)
                for name in set(names):
                    total = counts[names == name].sum(axis=0, dtype=np.float64) @ vectors.astype(np.float64)
                    totals[name] = totals.get(name, 0) + total
                if len(totals) > MAX_LANGUAGES:
                    raise ValueError(f"more than {MAX_LANGUAGES} distinct languages")
        for name, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "place": np.arange(DIMENSIONS), "total": total})

    rows = (
        labelled.select("text", "lang")
        .dropna()
        .mapInArrow(sums, "lang string, place long, total double")
        .groupBy("lang", "place")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "total"))), lambda x: x["total"]).alias("vector"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct languages")
    vectors = np.array([r["vector"] for r in rows]).reshape(-1, DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles([r["lang"] for r in rows], vectors / np.where(norms, norms, 1))


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) from its column ``text``.

    Columns of these two names are replaced. A text that is null or has no
    letter, or any text when no language was learned, is ``und`` with score 0.
    Equal cosines go to the language first in order.
    """
    docs = docs.drop("lang_pred", "score")
    languages = np.array([*profiles.languages, UNDETERMINED], dtype=object)
    known = profiles.vectors.astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE_BYTES):
                counts, vectors, lettered = _triple_counts(piece["text"].to_pylist())
                own = counts @ vectors
                norms = np.linalg.norm(own, axis=1)
                best, score = np.full(len(piece), len(known)), np.zeros(len(piece))
                if len(known):
                    cosines = own @ known.T / np.where(norms, norms, 1)[:, None]
                    best = np.where(lettered, cosines.argmax(axis=1), best)
                    score = np.where(lettered, cosines.max(axis=1).clip(0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, pa.array(languages[best], pa.string()), pa.array(score, pa.float64())],
                    names=[*piece.schema.names, "lang_pred", "score"],
                )

    schema = docs.limit(0).withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def _letter_count() -> Column:
    return F.length(F.regexp_replace("text", r"\P{L}+", " "))


def _usual_score(letters: Column, half: Column) -> Column:
    """Usual score of a text: it grows with the letters, and its square is a half at ``half`` of them."""
    return F.sqrt(letters / (letters + half))


def least_scores(labelled: DataFrame) -> DataFrame:
    """lang_pred, half and bound: what a text (doc_id, text, lang) of each language scores at least.

    The bound is a share of the usual score of texts with as many letters. Both
    come from held-out texts that are predicted as labelled. The row without
    language holds for languages that have none.
    """
    part = F.pmod(row_key(), F.lit(_HELD_OUT_PARTS))
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    held_out = identify(labelled.where(part == 0), fit_profiles(labelled.where(part != 0))).where("lang = lang_pred and score > 0")
    scores = held_out.select("lang_pred", "score", _letter_count().alias("letters")).checkpoint()
    half = scores.rollup("lang_pred").agg(F.percentile_approx(F.col("letters") * (1 / F.col("score") ** 2 - 1), 0.5).alias("half"))
    usual = _usual_score(F.col("letters"), F.col("half"))
    every = scores.unionByName(scores.withColumn("lang_pred", F.lit(None).cast("string")))
    shares = every.join(F.broadcast(half.withColumnRenamed("lang_pred", "lang")), F.col("lang_pred").eqNullSafe(F.col("lang")))
    bound = F.least(F.percentile_approx(F.col("score") / usual, _BELOW_BOUND, 100_000), F.lit(_MOST_BOUND))
    return shares.groupBy("lang_pred").agg(F.first("half").alias("half"), bound.alias("bound"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, lang) in a language that its labels teach, with ``lang_pred`` and ``score``.

    If no labelled text can be held out, every text with letters stays. ``docs``
    is read several times, so pass a stored table.
    """
    bounds = {r["lang_pred"]: (r["half"], r["bound"]) for r in least_scores(docs).collect()}
    found = identify(docs, fit_profiles(docs)).where(F.col("score") > 0)
    if not bounds:
        return found
    half, bound = (F.coalesce(F.create_map(*(F.lit(x) for name, row in bounds.items() if name is not None for x in (name, row[k])))[F.col("lang_pred")], F.lit(bounds[None][k])) for k in (0, 1))
    return found.where(F.col("score") >= bound * _usual_score(_letter_count(), half))
