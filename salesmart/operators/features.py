"""Per-lead features of the fact: channel, sourced month, activity, list counts, segments, value.

All are row-local column expressions (no shuffle).  Each ``with_*`` function
adds columns to a staged-leads DataFrame and composes with
``DataFrame.transform``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.lists import distinct_token_count

INBOUND = "Inbound"
OUTBOUND = "Outbound"

# Location-count bands, first match wins: (label, lowest, highest), both ends inclusive.
# 5, 20 and 100 fall in the lower band; everything else (0, negatives, null) is "100+".
LOCATION_BANDS = (("1", 1, 1), ("1-5", 1, 5), ("5-20", 5, 20), ("20-100", 20, 100))
LOCATION_OTHER = "100+"

# Account value: (predicted monthly sales x take rate + monthly fee) x months per year.
TAKE_RATE = Decimal("0.05")
MONTHLY_FEE = 500
PERIODS_PER_YEAR = 12

ACTIVITY_COLUMNS = ("sales_call_count", "sales_text_count", "sales_email_count")


def sales_channel(form_date: str | Column = "form_submission_date") -> Column:
    """``Inbound`` when the lead has a web-form date, else ``Outbound``."""
    c = F.col(form_date) if isinstance(form_date, str) else form_date
    return F.when(c.isNotNull(), F.lit(INBOUND)).otherwise(F.lit(OUTBOUND))


def with_sales_channel(df: DataFrame) -> DataFrame:
    return df.withColumn("sales_channel", sales_channel())


def earliest_touch(first: str, second: str, skip_nulls: bool = False) -> Column:
    """Earlier of two timestamps; null when either is null unless ``skip_nulls``."""
    earliest = F.least(F.col(first), F.col(second))
    if skip_nulls:
        return earliest
    return F.when(F.col(first).isNotNull() & F.col(second).isNotNull(), earliest)


def month_of(c: Column) -> Column:
    """First day of the calendar month of a date or zone-less timestamp, as a date."""
    return F.trunc(c.cast("date"), "month")


def with_sourced_month(df: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """First outbound touch and the month a lead is sourced in.

    The first touch is the earlier of the first call and the first text; the
    sourced month is the form month for inbound leads, else the month of the
    first touch.  Months are dates (first of month) so that no session time
    zone is involved.
    """
    touch = earliest_touch("first_sales_call_ts", "first_text_sent_ts", skip_nulls)
    return (
        df.withColumn("outbound_activity_ts", touch)
        .withColumn("inbound_month", month_of(F.col("form_submission_date")))
        .withColumn("outbound_month", month_of(F.col("outbound_activity_ts")))
        .withColumn("sourced_month", F.coalesce("inbound_month", "outbound_month"))
    )


def activity_score(cols: tuple[str, ...] = ACTIVITY_COLUMNS) -> Column:
    """Sum of the touch counts, a null count taken as 0."""
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0).cast("long"))
    return total


def with_activity_score(df: DataFrame, cols: tuple[str, ...] = ACTIVITY_COLUMNS) -> DataFrame:
    return df.withColumn("activity_score", activity_score(cols))


def count_segment(count: str | Column) -> Column:
    """``1`` for one item, ``>1`` for more, the text ``None`` otherwise (null count)."""
    c = F.col(count) if isinstance(count, str) else count
    return F.when(c == 1, F.lit("1")).when(c > 1, F.lit(">1")).otherwise(F.lit("None"))


def location_segment(count: str | Column, bands=LOCATION_BANDS, other: str = LOCATION_OTHER) -> Column:
    """Band label of a location count; the first band containing it wins."""
    c = F.col(count) if isinstance(count, str) else count
    expr = None
    for label, low, high in bands:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def with_list_segments(df: DataFrame) -> DataFrame:
    """Distinct item counts of the three list texts and the report segments."""
    return (
        df.withColumn("marketplaces_count", distinct_token_count("marketplaces_used_json"))
        .withColumn("marketplaces_segment", count_segment("marketplaces_count"))
        .withColumn("online_ordering_count", distinct_token_count("online_ordering_used_json"))
        .withColumn("online_ordering_segment", count_segment("online_ordering_count"))
        .withColumn("cuisine_types_count", distinct_token_count("cuisine_types_json"))
        .withColumn("location_count_segment", location_segment("location_count"))
    )


def account_value(
    amount: str | Column = "predicted_sales_amount",
    rate: Decimal = TAKE_RATE,
    fee: int = MONTHLY_FEE,
    periods: int = PERIODS_PER_YEAR,
) -> Column:
    """Annual account value in exact decimal arithmetic; null amount gives null."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (a * F.lit(rate) + F.lit(fee)) * F.lit(periods)


def with_account_value(df: DataFrame, **kwargs) -> DataFrame:
    return df.withColumn("annual_account_value", account_value(**kwargs))


def attribute_leads(leads_stg: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Staged leads plus channel, sourced month and activity score."""
    return (
        leads_stg.transform(with_sales_channel)
        .transform(lambda d: with_sourced_month(d, skip_nulls))
        .transform(with_activity_score)
    )
