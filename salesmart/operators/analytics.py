"""Analyses of the fact, the staged tables and the bridges.

All are built-in aggregates, joins and windows.  Windows only run over
already-aggregated, small tables (one row per month, pool, band or distinct
value), never over raw lead rows.  Exact medians come from a histogram of
distinct values (count per value with map-side combining, then a running sum
over the few distinct values), so no group is ever collected into one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.functions.lists import LIST_PUNCTUATION, normalized_name
from salesmart.operators.features import INBOUND, OUTBOUND
from salesmart.operators.funnel import LOST, REPORT_END, REPORT_START, WON, in_period

CONVERTED = "Converted"


def _won() -> Column:
    return F.col("stage_name") == F.lit(WON)


def lower_median(values: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Per group, the smallest value with at least half of the group's rows at or below it.

    Histogram of distinct values per group (partial aggregation), then a
    running count over the distinct values only.
    """
    hist = values.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(
        F.count(F.lit(1)).alias("_n")
    )
    w_all = Window.partitionBy(*group_cols)
    w_run = w_all.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("_cum", F.sum("_n").over(w_run)).withColumn("_tot", F.sum("_n").over(w_all))
    return ranked.where(F.col("_cum") * 2 >= F.col("_tot")).groupBy(*group_cols).agg(
        F.min(value_col).alias(out_col)
    )


# ---------------------------------------------------------------- cost and channel


def monthly_cac_by_channel(fact: DataFrame) -> DataFrame:
    """Fact rows, won deals, cost and cost per lead and per won deal for every channel and sourced month."""
    agg = fact.where(F.col("sourced_month").isNotNull()).groupBy("sales_channel", "sourced_month").agg(
        F.count(F.lit(1)).alias("lead_rows"),
        F.count_if(_won()).alias("won_count"),
        F.sum("total_cac").cast("decimal(38,6)").alias("total_cac"),
    )
    cac = F.col("total_cac").cast("double")
    return agg.select(
        "sales_channel",
        "sourced_month",
        "lead_rows",
        "won_count",
        "total_cac",
        (cac / F.col("lead_rows")).alias("cac_per_lead"),
        F.when(F.col("won_count") != 0, cac / F.col("won_count")).alias("cac_per_won"),
    )


def channel_mix_share(attributed: DataFrame) -> DataFrame:
    """Lead rows per sourced month and channel with the channel's share of the month."""
    counts = attributed.where(F.col("sourced_month").isNotNull()).groupBy("sourced_month", "sales_channel").agg(
        F.count(F.lit(1)).alias("lead_rows")
    )
    month_total = F.sum("lead_rows").over(Window.partitionBy("sourced_month"))
    return counts.select(
        "sourced_month", "sales_channel", "lead_rows", (F.col("lead_rows") / month_total).alias("share")
    )


def payback_months_by_channel(fact: DataFrame) -> DataFrame:
    """Cost, won annual value and the months of value that pay the cost back, per channel, in the report period."""
    agg = fact.where(in_period()).groupBy("sales_channel").agg(
        F.sum("total_cac").cast("decimal(38,6)").alias("total_cac"),
        F.coalesce(F.sum(F.when(_won(), F.col("annual_account_value"))), F.lit(0))
        .cast("decimal(38,4)")
        .alias("won_annual_value"),
    )
    value = F.col("won_annual_value").cast("double")
    return agg.select(
        "sales_channel",
        "total_cac",
        "won_annual_value",
        F.when(value != 0, F.lit(12.0) * F.col("total_cac").cast("double") / value).alias("payback_months"),
    )


def report_exclusions(fact: DataFrame, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Fact rows and cost per channel and reason for being inside or outside the report period."""
    m = F.col("sourced_month")
    reason = (
        F.when(m.isNull(), F.lit("no_month"))
        .when(m < F.lit(start), F.lit("before_period"))
        .when(m >= F.lit(end), F.lit("after_period"))
        .otherwise(F.lit("in_period"))
    )
    return fact.withColumn("reason", reason).groupBy("sales_channel", "reason").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_cac").cast("decimal(38,6)").alias("total_cac")
    )


def cohort_close_curve(fact: DataFrame) -> DataFrame:
    """Won deals by months from sourcing to close, with running totals per cohort."""
    cohorts = fact.where(F.col("sourced_month").isNotNull())
    sizes = cohorts.groupBy(F.col("sourced_month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_leads")
    )
    months = (F.year("close_date") * 12 + F.month("close_date")) - (
        F.year("sourced_month") * 12 + F.month("sourced_month")
    )
    won = cohorts.where(_won() & F.col("close_date").isNotNull()).select(
        F.col("sourced_month").alias("cohort_month"), F.greatest(months, F.lit(0)).alias("months_to_close")
    )
    per_month = won.groupBy("cohort_month", "months_to_close").agg(F.count(F.lit(1)).alias("won_in_month"))
    spans = per_month.groupBy("cohort_month").agg(F.max("months_to_close").alias("_max"))
    grid = spans.select("cohort_month", F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("months_to_close"))
    curve = grid.join(per_month, ["cohort_month", "months_to_close"], "left").join(sizes, "cohort_month")
    w = Window.partitionBy("cohort_month").orderBy("months_to_close").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = curve.withColumn("won_in_month", F.coalesce("won_in_month", F.lit(0)).cast("long"))
    curve = curve.withColumn("cumulative_won", F.sum("won_in_month").over(w).cast("long"))
    return curve.select(
        "cohort_month",
        F.col("months_to_close").cast("int").alias("months_to_close"),
        "cohort_leads",
        "won_in_month",
        "cumulative_won",
        (F.col("cumulative_won") / F.col("cohort_leads")).alias("cumulative_win_rate"),
    )


def first_touch_lag(attributed: DataFrame) -> DataFrame:
    """Days from web form to first call of inbound rows per sourced month: shares and lower median."""
    inbound = attributed.where(F.col("sales_channel") == F.lit(INBOUND)).withColumn(
        "lag_days", F.datediff(F.col("first_sales_call_ts").cast("date"), F.col("form_submission_date"))
    )
    agg = inbound.groupBy("sourced_month").agg(
        F.count(F.lit(1)).alias("inbound_rows"),
        F.count("lag_days").alias("called_rows"),
        F.count_if(F.col("lag_days") <= 0).alias("_same"),
        F.count_if(F.col("lag_days") <= 1).alias("_one"),
    )
    median = lower_median(inbound, ["sourced_month"], "lag_days", "median_lag_days")
    called = F.col("called_rows")
    return agg.join(median, "sourced_month", "left").select(
        "sourced_month",
        "inbound_rows",
        "called_rows",
        F.when(called > 0, F.col("_same") / called).alias("same_day_share"),
        F.when(called > 0, F.col("_one") / called).alias("within_one_day_share"),
        F.col("median_lag_days").cast("int").alias("median_lag_days"),
    )


def activity_band(score: str = "activity_score") -> Column:
    """Band of an activity score: 0, 1-2, 3-5, 6-10, 11+ (inclusive); null for a negative score."""
    s = F.col(score)
    return (
        F.when(s == 0, F.lit("0"))
        .when(s.between(1, 2), F.lit("1-2"))
        .when(s.between(3, 5), F.lit("3-5"))
        .when(s.between(6, 10), F.lit("6-10"))
        .when(s >= 11, F.lit("11+"))
    )


def win_rate_by_activity_band(fact: DataFrame) -> DataFrame:
    """Closed deals, won deals and win rate per channel and activity band."""
    closed = fact.where(F.col("stage_name").isin(WON, LOST))
    agg = closed.groupBy("sales_channel", activity_band().alias("activity_band")).agg(
        F.count(F.lit(1)).alias("closed_rows"), F.count_if(_won()).alias("won_rows")
    )
    return agg.withColumn("win_rate", F.col("won_rows") / F.col("closed_rows"))


def top_accounts_by_won_value(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the largest won annual value (a distributed top-k, then ranks)."""
    won = fact.where(_won() & F.col("account_id").isNotNull())
    agg = won.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("won_rows"),
        F.coalesce(F.sum("annual_account_value"), F.lit(0)).cast("decimal(38,4)").alias("won_value"),
    )
    order = [F.col("won_value").desc(), F.col("account_id").asc()]
    top = agg.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "account_id", "won_rows", "won_value")


# ---------------------------------------------------------------- list values


def lead_outcomes(fact: DataFrame) -> DataFrame:
    """Per lead id: whether any of its fact rows is converted, and whether any is won."""
    return fact.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.max((F.col("status") == F.lit(CONVERTED)).cast("int")).alias("_conv"),
        F.max(_won().cast("int")).alias("_won"),
    )


def list_value_conversion(names: DataFrame, fact: DataFrame, value_name: str) -> DataFrame:
    """Distinct leads, converted and won leads per normalized list value."""
    pairs = names.distinct()
    joined = pairs.join(lead_outcomes(fact), "lead_id", "left")
    agg = joined.groupBy(F.col("name").alias(value_name)).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("_conv") == 1).alias("converted_leads"),
        F.count_if(F.col("_won") == 1).alias("won_leads"),
    )
    return agg.withColumn("win_rate", F.col("won_leads") / F.col("leads"))


def pair_cooccurrence(names: DataFrame) -> DataFrame:
    """Leads per unordered pair of different names listed together.

    Leads are first reduced to their set of names, and equal sets are counted
    once with a weight, so pairs are generated per distinct set of names
    rather than per lead.  A set of k names gives k(k-1)/2 pairs.
    """
    sets = names.groupBy("lead_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    weighted = sets.where(F.size("names") >= 2).groupBy("names").agg(F.count(F.lit(1)).alias("_w"))
    k = F.size("names")
    pairs = weighted.select(
        "_w",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), k - 1),
                    lambda i: F.transform(
                        F.slice("names", i + 1, k - i),
                        lambda b: F.struct(F.element_at("names", i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("_p"),
    )
    return pairs.groupBy(F.col("_p.a").alias("cuisine_a"), F.col("_p.b").alias("cuisine_b")).agg(
        F.sum("_w").cast("long").alias("lead_count")
    )


def top_values(names: DataFrame, value_name: str, k: int = 10) -> DataFrame:
    """The k most frequent values with their row counts (exact counts, distributed top-k)."""
    counts = names.groupBy(F.col("name").alias(value_name)).agg(F.count(F.lit(1)).alias("approx_rows"))
    order = [F.col("approx_rows").desc(), F.col(value_name).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), value_name, "approx_rows"
    )


# ---------------------------------------------------------------- opportunities


def lost_reason_breakdown(opps_stg: DataFrame) -> DataFrame:
    """Lost rows per reason and their share of all lost rows.

    The denominator is one scalar count, so the per-reason rows are never
    gathered into a single task, however many distinct reasons are typed.
    """
    lost = opps_stg.where(F.col("stage_name") == F.lit(LOST))
    counts = lost.groupBy("lost_reason_c").agg(F.count(F.lit(1)).alias("lost_rows"))
    total = lost.count()
    return counts.withColumn("share", F.col("lost_rows") / F.lit(total) if total else F.lit(None).cast("double"))


def sales_cycle_by_stage(opps_stg: DataFrame) -> DataFrame:
    """Creation-to-close days of closed opportunities per stage: count, mean and lower median."""
    closed = opps_stg.where(
        F.col("stage_name").isin(WON, LOST) & F.col("created_ts").isNotNull() & F.col("close_date").isNotNull()
    ).withColumn("cycle_days", F.datediff("close_date", F.col("created_ts").cast("date")))
    agg = closed.groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("closed_rows"), F.avg("cycle_days").alias("avg_cycle_days")
    )
    median = lower_median(closed, ["stage_name"], "cycle_days", "median_cycle_days")
    return agg.join(median, "stage_name").select(
        "stage_name", "closed_rows", "avg_cycle_days", F.col("median_cycle_days").cast("long")
    )


def demo_funnel_by_month(opps_stg: DataFrame) -> DataFrame:
    """Distinct opportunities created per month, and those with a demo set, a demo held and a win."""
    rows = opps_stg.where(F.col("created_ts").isNotNull() & F.col("opportunity_id").isNotNull()).withColumn(
        "created_month", F.trunc(F.col("created_ts").cast("date"), "month")
    )
    per_id = rows.groupBy("created_month", "opportunity_id").agg(
        F.max(F.col("demo_set_date").isNotNull().cast("int")).alias("_set"),
        F.max(F.col("demo_ts").isNotNull().cast("int")).alias("_held"),
        F.max(_won().cast("int")).alias("_won"),
    )
    return per_id.groupBy("created_month").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.count_if(F.col("_set") == 1).alias("demo_set"),
        F.count_if(F.col("_held") == 1).alias("demo_held"),
        F.count_if(F.col("_won") == 1).alias("won"),
    )


def open_opportunity_aging(opps_stg: DataFrame, as_of: dt.date = dt.date(2024, 9, 30)) -> DataFrame:
    """Open opportunities (any stage but exactly won or lost) per stage and age band at ``as_of``."""
    is_closed = F.coalesce(F.col("stage_name").isin(WON, LOST), F.lit(False))
    rows = opps_stg.where(F.col("created_ts").isNotNull() & ~is_closed)
    age = F.datediff(F.lit(as_of), F.col("created_ts").cast("date"))
    band = (
        F.when(age < 0, F.lit("future"))
        .when(age <= 30, F.lit("0-30"))
        .when(age <= 60, F.lit("31-60"))
        .when(age <= 90, F.lit("61-90"))
        .otherwise(F.lit("91+"))
    )
    return rows.groupBy("stage_name", band.alias("age_band")).agg(F.count(F.lit(1)).alias("open_rows"))


# ---------------------------------------------------------------- leads


def stale_working_leads(
    leads_stg: DataFrame, as_of: dt.datetime = dt.datetime(2024, 9, 30), idle_days: int = 30
) -> DataFrame:
    """Unconverted lead rows with no activity in the ``idle_days`` before ``as_of``, with days idle."""
    threshold = (as_of - dt.timedelta(days=idle_days)).strftime("%Y-%m-%d %H:%M:%S.%f")
    last = F.col("last_sales_activity_ts")
    not_converted = F.coalesce(F.col("status") != F.lit(CONVERTED), F.lit(True))
    stale = last.isNull() | (last < F.lit(threshold).cast("timestamp_ntz"))
    rows = leads_stg.where(F.col("lead_id").isNotNull() & not_converted & stale)
    return rows.select(
        "lead_id",
        "status",
        "last_sales_activity_ts",
        F.datediff(F.lit(as_of.date()), last.cast("date")).cast("int").alias("days_idle"),
    )


def expenses_long(adv_stg: DataFrame, sal_stg: DataFrame) -> DataFrame:
    """Both staged expense sheets as one (month, pool, currency, amount) table."""
    parts = [
        adv_stg.select("month", F.lit("advertising").alias("pool"), "currency", F.col("advertising_amount").alias("amount")),
        sal_stg.select(
            "month", F.lit("inbound_salary").alias("pool"), F.col("inbound_currency").alias("currency"),
            F.col("inbound_amount").alias("amount"),
        ),
        sal_stg.select(
            "month", F.lit("outbound_salary").alias("pool"), F.col("outbound_currency").alias("currency"),
            F.col("outbound_amount").alias("amount"),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def monthly_spend_trend(long: DataFrame) -> DataFrame:
    """Previous amount, change and running total of every pool, months in order (a window over the sheet rows)."""
    w = Window.partitionBy("pool").orderBy("month")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("amount").over(w)
    return long.select(
        "month",
        "pool",
        "amount",
        prev.alias("prev_amount"),
        (F.col("amount") - prev).cast("decimal(19,2)").alias("change"),
        F.sum("amount").over(run).cast("decimal(28,2)").alias("cumulative_amount"),
    )


POOL_CHANNELS = (("advertising", INBOUND), ("inbound_salary", INBOUND), ("outbound_salary", OUTBOUND))


def unallocated_spend(allocation: DataFrame, long: DataFrame) -> DataFrame:
    """Spend per month and pool against the shares given to its eligible lead rows."""
    per_month = allocation.where(F.col("sourced_month").isNotNull()).groupBy("sales_channel", "sourced_month").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(f"{pool}_cac").alias(f"_{pool}") for pool, _ in POOL_CHANNELS],
    )
    parts = [
        per_month.where(F.col("sales_channel") == F.lit(channel)).select(
            F.col("sourced_month").alias("month"),
            F.lit(pool).alias("pool"),
            F.col("_rows").alias("lead_rows"),
            F.col(f"_{pool}").alias("allocated"),
        )
        for pool, channel in POOL_CHANNELS
    ]
    given = reduce(DataFrame.unionByName, parts)
    joined = long.join(given, ["month", "pool"], "left")
    allocated = F.coalesce(F.col("allocated"), F.lit(0)).cast("decimal(38,6)")
    return joined.select(
        "month",
        "pool",
        "amount",
        F.coalesce(F.col("lead_rows"), F.lit(0)).cast("long").alias("lead_rows"),
        allocated.alias("allocated"),
        (F.col("amount") - allocated).cast("decimal(38,6)").alias("unallocated"),
    )


def cac_by_referral_source(fact: DataFrame) -> DataFrame:
    """Rows, won deals, cost, won value and return per referral answer (exact text, null one group).

    All sourced months count, not only the report period.
    """
    won = _won()
    agg = fact.groupBy("how_did_you_hear_about_us_c").agg(
        F.count(F.lit(1)).alias("lead_rows"),
        F.count_if(won).alias("won_count"),
        F.sum("total_cac").cast("decimal(38,6)").alias("total_cac"),
        F.coalesce(F.sum(F.when(won, F.col("annual_account_value"))), F.lit(0)).cast("decimal(38,4)").alias("won_value"),
    )
    ret = (F.col("won_value") - F.col("total_cac")).cast("decimal(38,6)")
    cac = F.col("total_cac").cast("double")
    return agg.select(
        "how_did_you_hear_about_us_c",
        "lead_rows",
        "won_count",
        "total_cac",
        "won_value",
        ret.alias("total_return"),
        F.when(cac != 0, F.lit(100.0) * ret.cast("double") / cac).alias("return_rate"),
    )


def cost_per_cuisine(fact: DataFrame) -> DataFrame:
    """Acquisition cost per cuisine, each fact row's cost split equally over its distinct cuisines.

    The names come from the fact row's own list text (tokens without brackets
    and quotes, trimmed, lower-cased, empty ones dropped), so no join is
    needed: each row is exploded into its few names where it is read.
    """
    tokens = F.split(F.regexp_replace("cuisine_types_json", LIST_PUNCTUATION, ""), ",", -1)
    names = F.array_distinct(F.filter(F.transform(tokens, lambda t: normalized_name(t)), lambda n: n != F.lit("")))
    rows = fact.select("total_cac", "stage_name", names.alias("_names")).where(F.size("_names") > 0)
    share = F.try_divide(F.col("total_cac"), F.size("_names").cast("decimal(10,0)"))
    exploded = rows.select(F.explode("_names").alias("cuisine"), share.alias("_share"), _won().alias("_won"))
    return exploded.groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("_won")).alias("won_rows"),
        F.sum("_share").cast("decimal(38,6)").alias("allocated_cac"),
    )
