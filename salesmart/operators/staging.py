"""Staging: clean the four raw tables into typed, trimmed tables.

Each function is a narrow ``DataFrame -> DataFrame`` transformation (a single
projection, plus one ``distinct`` for opportunities), so Catalyst fuses it into
the scan of the raw table and prunes unused columns down to the Parquet reader.
No rows are filtered and leads are never deduplicated: repeats are reported by
the quality jobs instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import currency_label, money_amount, month_start, repaired_date
from salesmart.sources.raw import PREDICTED_SALES

LEADS_STG_COLUMNS = (
    "lead_id",
    "converted_opportunity_id",
    "form_submission_date",
    "sales_call_count",
    "sales_text_count",
    "sales_email_count",
    "first_sales_call_ts",
    "first_text_sent_ts",
    "first_meeting_booked_ts",
    "last_sales_call_ts",
    "last_sales_activity_ts",
    "last_sales_email_ts",
    "predicted_sales_amount",
    "marketplaces_used_json",
    "online_ordering_used_json",
    "cuisine_types_json",
    "location_count",
    "connected_with_decision_maker",
    "status",
)

OPPORTUNITIES_STG_COLUMNS = (
    "opportunity_id",
    "stage_name",
    "lost_reason_c",
    "closed_lost_notes_c",
    "business_issue_c",
    "how_did_you_hear_about_us_c",
    "account_id",
    "created_ts",
    "demo_ts",
    "last_sales_call_ts",
    "demo_set_date",
    "close_date",
)


def stage_leads(raw_leads: DataFrame, on_error: str = "null", also: tuple[Column, ...] = ()) -> DataFrame:
    """Trim the two ids and three list texts, repair the form date, read the amount.

    ``on_error="raise"`` fails on text that is no date or amount instead of nulling it.
    ``also`` adds columns made from the raw ones.
    """
    return raw_leads.select(
        F.trim("lead_id").alias("lead_id"),
        F.trim("converted_opportunity_id").alias("converted_opportunity_id"),
        repaired_date("form_submission_date", on_error).alias("form_submission_date"),
        "sales_call_count",
        "sales_text_count",
        "sales_email_count",
        F.col("first_sales_call_date").alias("first_sales_call_ts"),
        F.col("first_text_sent_date").alias("first_text_sent_ts"),
        F.col("first_meeting_booked_date").alias("first_meeting_booked_ts"),
        F.col("last_sales_call_date").alias("last_sales_call_ts"),
        F.col("last_sales_activity_date").alias("last_sales_activity_ts"),
        F.col("last_sales_email_date").alias("last_sales_email_ts"),
        money_amount(PREDICTED_SALES, on_error).alias("predicted_sales_amount"),
        F.trim("marketplaces_used").alias("marketplaces_used_json"),
        F.trim("online_ordering_used").alias("online_ordering_used_json"),
        F.trim("cuisine_types").alias("cuisine_types_json"),
        "location_count",
        "connected_with_decision_maker",
        "status",
        *also,
    )


def clean_opportunities(raw_opportunities: DataFrame, on_error: str = "null") -> DataFrame:
    """Row-wise cleaning of opportunities, before duplicates are removed."""
    return raw_opportunities.select(
        F.trim("opportunity_id").alias("opportunity_id"),
        "stage_name",
        "lost_reason_c",
        "closed_lost_notes_c",
        "business_issue_c",
        "how_did_you_hear_about_us_c",
        "account_id",
        F.col("created_date").alias("created_ts"),
        F.col("demo_time").alias("demo_ts"),
        F.col("last_sales_call_date_time").alias("last_sales_call_ts"),
        repaired_date("demo_set_date", on_error).alias("demo_set_date"),
        repaired_date("close_date", on_error).alias("close_date"),
    )


def stage_opportunities(raw_opportunities: DataFrame, on_error: str = "null") -> DataFrame:
    """Clean every row, then keep one row per distinct cleaned row.

    ``distinct`` is a hash aggregate over all twelve columns: it combines
    repeats map-side before the shuffle, and no single id can pull the work
    into one task because the whole row is the key.
    """
    return clean_opportunities(raw_opportunities, on_error).distinct()


def stage_expenses_advertising(raw: DataFrame, on_error: str = "null", also: tuple[Column, ...] = ()) -> DataFrame:
    """Month label as a date, currency label and numeric advertising amount."""
    return raw.select(
        month_start("month", on_error).alias("month"),
        currency_label("advertising").alias("currency"),
        money_amount("advertising", on_error).alias("advertising_amount"),
        *also,
    )


def stage_expenses_salary(raw: DataFrame, on_error: str = "null", also: tuple[Column, ...] = ()) -> DataFrame:
    """Month label as a date plus currency label and amount of both sales teams."""
    return raw.select(
        month_start("month", on_error).alias("month"),
        currency_label("outbound_sales_team").alias("outbound_currency"),
        money_amount("outbound_sales_team", on_error).alias("outbound_amount"),
        currency_label("inbound_sales_team").alias("inbound_currency"),
        money_amount("inbound_sales_team", on_error).alias("inbound_amount"),
        *also,
    )
