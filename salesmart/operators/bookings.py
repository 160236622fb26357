"""What the billing system booked for deals, against what the reports assume.

Deals are compared per opportunity id, after both sides are summed up, so
neither repeated leads nor many bookings of one deal multiply each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.features import month_of
from salesmart.operators.funnel import LOST, WON

NEW = "new"
CANCELLATION = "cancellation"


def distinct_bookings(raw_bookings: DataFrame) -> DataFrame:
    """Bookings with trimmed opportunity ids; rows equal in every column count once."""
    return raw_bookings.withColumn("opportunity_id", F.trim("opportunity_id")).distinct()


def booked_value_reconciliation(fact: DataFrame, opportunities_stg: DataFrame, bookings: DataFrame) -> DataFrame:
    """Reported and booked yearly value of every won or booked opportunity, and why they differ.

    The reported values add up to the won value of the whole fact, the booked ones
    to all bookings. Bookings without an opportunity id share one row.
    """
    reported = (
        fact.where(F.col("stage_name") == WON)
        .groupBy("opportunity_id")
        .agg(F.count(F.lit(1)).alias("won_rows"), F.sum("annual_account_value").cast("decimal(38,4)").alias("reported_value"))
    )
    booked = bookings.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("_bookings"), F.sum("annual_amount").cast("decimal(38,2)").alias("booked_value")
    )
    won = opportunities_stg.where((F.col("stage_name") == WON) & F.col("opportunity_id").isNotNull())
    won = won.select("opportunity_id", F.lit(True).alias("_won")).distinct()
    # Only bookings can lack the id, so a plain join keeps their row apart.
    both = reported.join(booked, "opportunity_id", "full").join(won, "opportunity_id", "left")
    finding = (
        F.when(F.col("_won").isNull(), "not_won")
        .when(F.col("won_rows").isNull(), "no_lead")
        .when(F.col("_bookings").isNull(), "not_booked")
        .when(F.col("won_rows") > 1, "counted_repeatedly")
        .otherwise("matched")
    )
    return both.select(
        "opportunity_id",
        F.coalesce("won_rows", F.lit(0)).cast("long").alias("won_rows"),
        "reported_value",
        "booked_value",
        (F.col("reported_value") - F.col("booked_value")).cast("decimal(38,4)").alias("difference"),
        finding.alias("finding"),
    )


def booked_value_retention(bookings: DataFrame) -> DataFrame:
    """Yearly value still booked in each month after the one in which deals were signed.

    A deal belongs to the month of its earliest ``new`` booking. Each booking
    changes the kept value from its own month on, so changes are summed per cohort
    and month first; only that small table is then added up over time.
    """
    dated = bookings.where(F.col("opportunity_id").isNotNull() & F.col("booked_on").isNotNull())
    is_new, is_cancelled = F.col("kind") == NEW, F.col("kind") == CANCELLATION
    deals = dated.groupBy("opportunity_id").agg(
        month_of(F.min(F.when(is_new, F.col("booked_on")))).alias("cohort_month"),
        month_of(F.min(F.when(is_cancelled, F.col("booked_on")))).alias("_cancelled"),
    ).where(F.col("cohort_month").isNotNull())

    def months_after(month: str) -> Column:
        apart = (F.year(month) - F.year("cohort_month")) * 12 + F.month(month) - F.month("cohort_month")
        return F.greatest(apart, F.lit(0)).cast("int")

    amount = F.coalesce("annual_amount", F.lit(0))
    booked = dated.join(deals.hint("rebalance"), "opportunity_id").withColumn("_month", month_of(F.col("booked_on")))
    values = booked.groupBy("cohort_month", months_after("_month").alias("months_since")).agg(
        F.sum(amount).alias("_change"),
        F.sum(F.when(is_new & (F.col("_month") == F.col("cohort_month")), amount).otherwise(0)).alias("_started"),
    )
    lost = deals.groupBy("cohort_month", months_after("_cancelled").alias("months_since")).agg(F.count("_cancelled").alias("_lost"))
    sizes = deals.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("deals"))
    latest = dated.agg(month_of(F.max("booked_on")).alias("_latest"))
    grid = sizes.join(F.broadcast(latest)).select("cohort_month", "deals", F.explode(F.sequence(F.lit(0), months_after("_latest"))).alias("months_since"))

    cohort = Window.partitionBy("cohort_month")
    so_far = cohort.orderBy("months_since")
    table = grid.join(values, ["cohort_month", "months_since"], "left").join(lost, ["cohort_month", "months_since"], "left")
    summed = table.select(
        "cohort_month",
        "months_since",
        "deals",
        (F.col("deals") - F.sum(F.coalesce("_lost", F.lit(0))).over(so_far)).cast("long").alias("active_deals"),
        F.sum(F.coalesce("_started", F.lit(0))).over(cohort).cast("decimal(38,2)").alias("started_value"),
        F.sum(F.coalesce("_change", F.lit(0))).over(so_far).cast("decimal(38,2)").alias("kept_value"),
    )
    share = F.col("kept_value").cast("double") / F.nullif(F.col("started_value").cast("double"), F.lit(0.0))
    return summed.withColumn("retention", share)


def time_to_close_curve(opportunities_stg: DataFrame, as_of: dt.date = dt.date(2024, 9, 30)) -> DataFrame:
    """Share of opportunities won, lost or still open after each number of days since their creation.

    An open deal counts for as long as it was watched and no longer (Kaplan-Meier
    estimate), so young deals don't pass for slow ones. Every opportunity id
    becomes one number of days; the curve is drawn from the counts per number.
    """
    closing = F.col("stage_name").isin(WON, LOST)
    per_id = opportunities_stg.where(F.col("opportunity_id").isNotNull()).groupBy("opportunity_id").agg(
        F.min(F.col("created_ts").cast("date")).alias("start"),
        F.count_if(closing).alias("closings"),
        F.min(F.when(closing & F.col("close_date").isNotNull(), F.struct("close_date", (F.col("stage_name") == LOST).alias("lost")))).alias("end"),
    )
    known = per_id.where((F.col("start") <= F.lit(as_of)) & ((F.col("closings") == 0) | F.col("end").isNotNull()))
    closed = F.coalesce(F.col("end.close_date") <= F.lit(as_of), F.lit(False))
    until = F.when(closed, F.col("end.close_date")).otherwise(F.lit(as_of))
    days = F.greatest(F.datediff(until, "start"), F.lit(0)).alias("days")
    counts = known.select(days, closed.alias("closed"), F.col("end.lost").alias("is_lost")).groupBy("days").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("closed") & ~F.col("is_lost")).alias("won"),
        F.count_if(F.col("closed") & F.col("is_lost")).alias("lost"),
    )
    # One row per number of days: a few thousand at most.
    in_order = Window.orderBy("days")
    risk = F.sum("ids").over(Window.orderBy(F.desc("days")))
    steps = counts.withColumn("at_risk", risk).where("won + lost > 0")
    opened = steps.withColumn("open_share", F.product(1 - (F.col("won") + F.col("lost")) / F.col("at_risk")).over(in_order))
    before = opened.withColumn("_before", F.lag("open_share", 1, 1.0).over(in_order))
    shares = [F.sum(F.col(x) / F.col("at_risk") * F.col("_before")).over(in_order).alias(f"{x}_share") for x in ("won", "lost")]
    return before.select("days", "at_risk", "won", "lost", "open_share", *shares)
