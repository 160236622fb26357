"""Turn messages that quote each other into threads without the quotes.

Lines that start with ``>`` are quotes, one level for each ``>``. Lines of one
level that follow each other form a block, and its passages are its sentences,
whatever lines they run over, and its single lines. Every quoted passage is
normalised, hashed and joined to the earlier message of the same conversation
that has it as its own, which tells what a message answers. So a quote is known
again after a mail program has broken its lines anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QUOTE_MARKS = r"^(?:[ \t]*>)+"
_SENTENCE_END = r"(?<=[.!?\x{3002}])\s+|\n\s*\n"


def _level(line: Column) -> Column:
    """Number of quote marks at the start of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE_MARKS, 0), "[^>]", ""))


def _blocks(text: Column) -> Column:
    """Runs of lines of one quote level; the level's marks stand once, at the start of the block."""
    lines = F.split(F.translate(text, "\f", " "), "\n")

    def opened(line: Column, before: Column) -> Column:
        """The line without marks, behind a form feed and its marks where the level changes."""
        own = F.regexp_replace(line, _QUOTE_MARKS, "")
        return F.when(_level(line) == _level(before), own).otherwise(F.concat(F.lit("\f"), F.repeat(F.lit(">"), _level(line)), own))

    # The second array is one longer; its last line meets a null, which array_join leaves out.
    return F.split(F.array_join(F.zip_with(lines, F.concat(F.array(F.lit("")), lines), opened), "\n"), "\f")


def link_quotations(messages: DataFrame) -> DataFrame:
    """conv_id, thread, turn, answers, role and text of every row of ``messages`` (conv_id, turn, role, text).

    ``answers`` is the earlier turn of whose own passages the message quotes the
    most letters, at the outermost level that matches any, and the latest one on
    a tie; case, spacing and punctuation don't matter. It is null if the message
    quotes none. ``thread`` is the turn at the start of its chain of answers, so
    ordering a conversation by thread and turn puts every reply after what it
    answers. ``text`` has no quoted lines; a null text stays
    null. Repeated rows stay, and rows of one conversation and turn share their
    links. Rows without a conversation or turn have no links.
    """
    rows = messages.select("conv_id", "turn", "role", "text")
    blocks = rows.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.explode(_blocks(F.col("text"))).alias("block"))
    passages = F.array_distinct(F.concat(F.split("block", _SENTENCE_END), F.split("block", "\n")))
    # Levels are read before the passages become rows, so that no row carries its whole block.
    passages = blocks.select("conv_id", "turn", _level(F.col("block")).alias("level"), passages.alias("passages"))
    passages = passages.select("conv_id", "turn", "level", F.explode("passages").alias("passage"))
    passages = passages.withColumn("passage", F.lower(F.regexp_replace("passage", r"[^\p{L}\p{N}]+", ""))).where("passage != ''")
    passages = passages.select("conv_id", "turn", "level", F.xxhash64("passage").alias("passage"), F.length("passage").alias("letters")).distinct()

    # The latest earlier turn that has the passage as its own.
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    source = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    quoted = passages.withColumn("answers", source).where("level > 0 and answers is not null")
    votes = quoted.groupBy("conv_id", "turn", "answers", "level").agg(F.sum("letters").alias("letters"))
    best = F.min(F.struct("level", -F.col("letters"), -F.col("answers"), "answers"))
    answers = votes.groupBy("conv_id", "turn").agg(best["answers"].alias("answers")).checkpoint()

    # Follow the answers to the start of each thread, twice as far in every round.
    # Conversations whose threads are all complete leave, so long ones cost no extra work on the others.
    going, complete = answers.withColumn("thread", F.col("answers")), []
    while True:
        further = going.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("start"))
        moved = going.join(further, ["conv_id", "thread"], "left").select("conv_id", "turn", "answers", F.coalesce("start", "thread").alias("thread"), F.isnotnull("start").alias("moved")).checkpoint()
        unfinished = moved.where("moved").select("conv_id").distinct().checkpoint()
        complete.append(moved.drop("moved").join(unfinished, "conv_id", "left_anti"))
        if unfinished.isEmpty():
            break
        going = moved.drop("moved").join(unfinished, "conv_id", "left_semi")
    threads = reduce(DataFrame.union, complete)

    # Quotes go before the join, so that only the messages' own lines are shuffled.
    own = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~x.rlike(_QUOTE_MARKS)), "\n")
    linked = rows.withColumn("text", F.trim(own)).join(threads, ["conv_id", "turn"], "left")
    return linked.select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "answers", "role", "text")
