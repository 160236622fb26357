"""Funnel and return reports over the fact.

Two aggregation levels are kept on purpose: the base aggregates the fact at a
fixed grain of seven dimensions, and every report re-aggregates the base.  A
won base group whose account values are all null has a null return, which the
second-level sum skips while its cost stays in the cost total; merging the
two levels would change the reported return.

Both levels are hash aggregates with map-side partial aggregation: the fact
is reduced to at most one row per group and task before any shuffle, so a hot
group (a campaign month) never concentrates in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.formatting import (
    format_count,
    format_money,
    count_percent,
    format_percent_value,
    money_percent,
    ratio_percent,
)

DIMENSIONS = (
    "sales_channel",
    "stage_name",
    "sourced_month",
    "location_count_segment",
    "how_did_you_hear_about_us_c",
    "marketplaces_count",
    "online_ordering_segment",
)

# Report period: January to June 2024, as a half-open range of sourced months.
REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 7, 1)

WON = "Closed Won"
LOST = "Closed Lost"
CONVERTED = "Converted"

COUNT_MEASURES = ("lead_total_count", "lead_connected_count", "lead_converted_count", "lost_count", "won_count")
SUM_MEASURES = COUNT_MEASURES + ("location_count", "total_ltv", "total_cac", "total_return")

# (rate, numerator, denominator) of the five report rates.
RATES = (
    ("lead_connected_rate", "lead_connected_count", "lead_total_count"),
    ("lead_converted_rate", "lead_converted_count", "lead_connected_count"),
    ("won_rate", "won_count", "lead_converted_count"),
    ("lead_won_rate", "won_count", "lead_total_count"),
    ("return_rate", "total_return", "total_cac"),
)


def in_period(col: str = "sourced_month", start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> Column:
    """start <= col < end; a null month is outside."""
    c = F.col(col)
    return (c >= F.lit(start)) & (c < F.lit(end))


def funnel_base(
    fact: DataFrame,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    dims: tuple[str, ...] = DIMENSIONS,
) -> DataFrame:
    """Funnel counts, won value, cost and return per combination of the report dimensions."""
    won = F.col("stage_name") == F.lit(WON)
    base = fact.where(in_period("sourced_month", start, end)).groupBy(*dims).agg(
        F.count(F.lit(1)).alias("lead_total_count"),
        F.count_if(F.col("connected_with_decision_maker") == F.lit(True)).alias("lead_connected_count"),
        F.count_if(F.col("status") == F.lit(CONVERTED)).alias("lead_converted_count"),
        F.count_if(F.col("stage_name") == F.lit(LOST)).alias("lost_count"),
        F.count_if(won).alias("won_count"),
        F.sum(F.when(won, F.col("location_count")).otherwise(F.lit(0))).alias("location_count"),
        F.sum(F.when(won, F.col("annual_account_value")).otherwise(F.lit(0))).alias("total_ltv"),
        F.sum("total_cac").alias("total_cac"),
    )
    return base.withColumn("total_return", F.col("total_ltv") - F.col("total_cac"))


def funnel_return(
    base: DataFrame, dims: tuple[str, ...] = ("sales_channel",), channel: str | None = None
) -> DataFrame:
    """Re-aggregate the base to ``dims`` and derive the five rates as doubles."""
    kept = base if channel is None else base.where(F.col("sales_channel") == F.lit(channel))
    rolled = kept.groupBy(*dims).agg(*[F.sum(m).alias(m) for m in SUM_MEASURES])
    return rolled.select(
        *dims,
        *SUM_MEASURES,
        *[ratio_percent(num, den).alias(rate) for rate, num, den in RATES],
    )


def sort_report(df: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """Ascending on the dimensions, nulls last."""
    return df.orderBy(*[F.col(d).asc_nulls_last() for d in dims])


REPORT_COLUMNS = (
    ("lead_total_count", "count"),
    ("lead_connected_rate", "rate"),
    ("lead_converted_rate", "rate"),
    ("won_count", "count"),
    ("won_rate", "rate"),
    ("lead_won_rate", "rate"),
    ("total_cac", "money"),
    ("total_return", "money"),
    ("return_rate", "rate"),
)

WIDE_REPORT_COLUMNS = (
    ("lead_total_count", "count"),
    ("lead_connected_count", "count"),
    ("lead_connected_rate", "rate"),
    ("lead_converted_count", "count"),
    ("lead_converted_rate", "rate"),
    ("lost_count", "count"),
    ("won_count", "count"),
    ("won_rate", "rate"),
    ("lead_won_rate", "rate"),
    ("location_count", "count"),
    ("total_ltv", "money"),
    ("total_cac", "money"),
    ("total_return", "money"),
    ("return_rate", "rate"),
)


def format_report(numeric: DataFrame, dims: tuple[str, ...], columns=REPORT_COLUMNS) -> DataFrame:
    """Display strings: grouped counts, dollar amounts and whole percents, sorted by ``dims``.

    Rates are rounded from the sums (counts exactly), not from the double rates.
    """
    rate_parts = {rate: (num, den) for rate, num, den in RATES}
    out = []
    for name, kind in columns:
        if kind == "count":
            out.append(format_count(name).alias(name))
        elif kind == "money":
            out.append(format_money(name).alias(name))
        else:
            num, den = rate_parts[name]
            whole = money_percent(num, den) if num == "total_return" else count_percent(num, den)
            out.append(format_percent_value(whole).alias(name))
    return sort_report(numeric.select(*dims, *out), dims)


def funnel_report(
    fact: DataFrame,
    dims: tuple[str, ...] = ("sales_channel",),
    channel: str | None = None,
    columns=REPORT_COLUMNS,
) -> DataFrame:
    """Fact to display report: base, re-aggregation to ``dims``, formatting and order."""
    return format_report(funnel_return(funnel_base(fact), dims, channel), dims, columns)


def funnel_rollup(base: DataFrame) -> DataFrame:
    """Totals per (channel, month), per channel and overall, in one rollup aggregate."""
    measures = ("lead_total_count", "won_count", "total_cac", "total_return")
    rolled = base.rollup("sales_channel", "sourced_month").agg(
        *[F.sum(m).alias(m) for m in measures], F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, F.lit("month")).when(F.col("_gid") == 1, F.lit("channel")).otherwise(F.lit("all"))
    return rolled.select(
        level.alias("level"),
        "sales_channel",
        "sourced_month",
        "lead_total_count",
        "won_count",
        F.col("total_cac").cast("decimal(38,6)").alias("total_cac"),
        F.col("total_return").cast("decimal(38,6)").alias("total_return"),
        ratio_percent("total_return", "total_cac").alias("return_rate"),
    )


def segment_cube(base: DataFrame, channel: str = "Inbound") -> DataFrame:
    """Totals over every grouping of location band and online-ordering segment (a cube)."""
    measures = ("lead_total_count", "won_count", "total_cac", "total_return")
    kept = base.where(F.col("sales_channel") == F.lit(channel))
    cubed = kept.cube("location_count_segment", "online_ordering_segment").agg(
        *[F.sum(m).alias(m) for m in measures],
        F.grouping("location_count_segment").alias("_gl"),
        F.grouping("online_ordering_segment").alias("_go"),
    )
    return cubed.select(
        "location_count_segment",
        "online_ordering_segment",
        (F.col("_gl") == 1).alias("location_all"),
        (F.col("_go") == 1).alias("ordering_all"),
        "lead_total_count",
        "won_count",
        F.col("total_cac").cast("decimal(38,6)").alias("total_cac"),
        F.col("total_return").cast("decimal(38,6)").alias("total_return"),
        ratio_percent("total_return", "total_cac").alias("return_rate"),
    )
