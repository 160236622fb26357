"""Words that tell the free-text notes of one group of deals from those of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.funnel import LOST


def telling_words(notes: DataFrame, group: str, text: str, k: int = 10, least: int = 5) -> DataFrame:
    """The ``k`` words of each group that are most over-represented in its notes.

    A word is a run of letters and the marks on them, in lower case; a note counts
    once per word. Words in fewer than ``least`` notes of the group are left out.
    ``lift`` is the word's share of the group's notes over its share of all notes. Ties
    go to the more frequent word, then to the smaller one by code point. Rows
    with a null group or note don't count.
    """
    known = notes.where(F.col(group).isNotNull() & F.col(text).isNotNull())
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    sizes = known.groupBy(group).agg(F.count(F.lit(1)).alias("_group"))
    counts = known.select(group, F.explode(words).alias("word")).groupBy(group, "word").agg(F.count(F.lit(1)).alias("note_rows"))
    totals = counts.groupBy("word").agg(F.sum("note_rows").alias("_word"))
    # Within a group, lift grows with this ratio; 19 digits tell any two such fractions apart.
    ratio = F.col("note_rows").cast("decimal(19,0)") / F.col("_word").cast("decimal(18,0)")
    best = Window.partitionBy(group).orderBy(F.desc("_ratio"), F.desc("note_rows"), "word")
    ranked = counts.where(F.col("note_rows") >= least).join(totals, "word").withColumn("_ratio", ratio)
    top = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    every = sizes.agg(F.sum("_group").alias("_all"))
    lift = F.col("note_rows") / F.col("_group") / (F.col("_word") / F.col("_all"))
    return top.join(F.broadcast(sizes.join(every)), group).select(group, "rank", "word", "note_rows", lift.alias("lift"))


def lost_reason_terms(opportunities_stg: DataFrame) -> DataFrame:
    """Words that set the notes of each lost reason apart."""
    return telling_words(opportunities_stg.where(F.col("stage_name") == LOST), "lost_reason_c", "closed_lost_notes_c")
