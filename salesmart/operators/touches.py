"""Credit for won leads by what would be lost without each kind of sales touch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.funnel import WON

#: Kind of touch and the staged lead columns that hold its moments.
TOUCHES = {
    "call": ("first_sales_call_ts", "last_sales_call_ts"),
    "email": ("last_sales_email_ts",),
    "meeting": ("first_meeting_booked_ts",),
    "text": ("first_text_sent_ts",),
}
_STATES = ("start", *TOUCHES, "won", "lost")


def path_steps(leads_stg: DataFrame, fact: DataFrame) -> DataFrame:
    """How many lead ids go from one state to the next, and how many ids have each touch.

    Every non-null lead id walks from ``start`` through its touches by time, equal
    times by name, to ``won`` or ``lost``. A touch counts once per moment, over all rows of the id.
    Columns: state, following, steps, and leads (ids that leave ``state`` for the first time this way).
    """
    moments = F.array(*[F.struct(F.col(c).alias("at"), F.lit(touch).alias("touch")) for touch, columns in TOUCHES.items() for c in columns])
    known = leads_stg.where(F.col("lead_id").isNotNull())
    touches = known.select("lead_id", F.explode(moments).alias("touch")).select("lead_id", "touch.*").where(F.col("at").isNotNull()).distinct()
    won = fact.where((F.col("stage_name") == WON) & F.col("lead_id").isNotNull()).select("lead_id", F.lit("won").alias("_won")).distinct()
    outcomes = known.select("lead_id").distinct().join(won, "lead_id", "left").select("lead_id", F.coalesce("_won", F.lit("lost")).alias("outcome"))

    in_time = Window.partitionBy("lead_id").orderBy("at", "touch")
    first_of_kind = F.row_number().over(Window.partitionBy("lead_id", "touch").orderBy("at")) == 1
    walked = touches.withColumn("is_first", first_of_kind).select(
        "lead_id",
        F.col("touch").alias("state"),
        F.lead("touch").over(in_time).alias("following"),
        F.row_number().over(in_time).alias("place"),
        "is_first",
    )
    begun = outcomes.join(walked.where("place = 1").select("lead_id", F.col("state").alias("opening")), "lead_id", "left")
    starts = begun.select(F.lit("start").alias("state"), F.coalesce("opening", "outcome").alias("following"), F.lit(True).alias("is_first"))
    later = walked.join(outcomes, "lead_id").select("state", F.coalesce("following", "outcome").alias("following"), "is_first")
    return starts.union(later).groupBy("state", "following").agg(F.count(F.lit(1)).alias("steps"), F.count_if("is_first").alias("leads"))


def _chance_to_win(chances: np.ndarray) -> float:
    """Probability of reaching ``won`` from ``start``; the last two states are won and lost."""
    inner = len(chances) - 2
    return float(np.linalg.solve(np.eye(inner) - chances[:inner, :inner], chances[:inner, inner])[0])


def touch_attribution(leads_stg: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per touch: lead ids that had it, its removal effect and the won leads credited to it.

    The steps between states form a Markov chain. The removal effect of a touch is
    the share of wins that is gone if the touch leads straight to ``lost``; wins are
    credited in proportion to it. Figures are null where no lead is won or no touch has an effect.
    """
    spark = leads_stg.sparkSession
    steps = path_steps(leads_stg, fact).collect()  # one row per pair of states, 30 at most
    place = {state: i for i, state in enumerate(_STATES)}
    counts = np.zeros((len(_STATES), len(_STATES)))
    leads = dict.fromkeys(TOUCHES, 0)
    for row in steps:
        counts[place[row["state"]], place[row["following"]]] = row["steps"]
        if row["state"] in leads:
            leads[row["state"]] += row["leads"]
    total = counts.sum(axis=1, keepdims=True)
    chances = np.divide(counts, total, where=total > 0, out=np.zeros_like(counts))
    ids = counts[0].sum()
    base = _chance_to_win(chances)
    effects = {}
    for touch in TOUCHES:
        without = chances.copy()
        without[place[touch]] = 0
        without[place[touch], place["lost"]] = 1
        effects[touch] = 1 - _chance_to_win(without) / base if base > 0 else None
    whole = sum(effects.values()) if base > 0 else 0
    rows = [(t, leads[t], effects[t], float(base * ids * effects[t] / whole) if whole > 0 else None) for t in TOUCHES]
    return spark.createDataFrame(rows, "touch string, leads long, removal_effect double, credited_wins double")
