"""Raw CRM and finance tables: declared schemas and batch / stream readers.

The four raw tables arrive as Parquet, one folder or file per table.  They are
always read with a declared schema so that a drifting export fails loudly
instead of silently changing column types, and so that a streaming read does
not need schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEADS = "leads"
OPPORTUNITIES = "opportunities"
EXPENSES_ADVERTISING = "expenses_advertising"
EXPENSES_SALARY = "expenses_salary_and_commissions"

#: Column of expected monthly sales, as the export names it.
PREDICTED_SALES = "predicted_sales_with_owner"

RAW_TABLES = (LEADS, OPPORTUNITIES, EXPENSES_ADVERTISING, EXPENSES_SALARY)

_S, _L, _B, _TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampNTZType()

LEADS_SCHEMA = T.StructType(
    [
        T.StructField("lead_id", _S),
        T.StructField("converted_opportunity_id", _S),
        T.StructField("form_submission_date", _S),
        T.StructField("sales_call_count", _L),
        T.StructField("sales_text_count", _L),
        T.StructField("sales_email_count", _L),
        T.StructField("first_sales_call_date", _TS),
        T.StructField("first_text_sent_date", _TS),
        T.StructField("first_meeting_booked_date", _TS),
        T.StructField("last_sales_call_date", _TS),
        T.StructField("last_sales_activity_date", _TS),
        T.StructField("last_sales_email_date", _TS),
        T.StructField(PREDICTED_SALES, _S),
        T.StructField("marketplaces_used", _S),
        T.StructField("online_ordering_used", _S),
        T.StructField("cuisine_types", _S),
        T.StructField("location_count", _L),
        T.StructField("connected_with_decision_maker", _B),
        T.StructField("status", _S),
    ]
)

OPPORTUNITIES_SCHEMA = T.StructType(
    [
        T.StructField("opportunity_id", _S),
        T.StructField("stage_name", _S),
        T.StructField("lost_reason_c", _S),
        T.StructField("closed_lost_notes_c", _S),
        T.StructField("business_issue_c", _S),
        T.StructField("how_did_you_hear_about_us_c", _S),
        T.StructField("account_id", _S),
        T.StructField("created_date", _TS),
        T.StructField("demo_time", _TS),
        T.StructField("last_sales_call_date_time", _TS),
        T.StructField("demo_set_date", _S),
        T.StructField("close_date", _S),
    ]
)

EXPENSES_ADVERTISING_SCHEMA = T.StructType(
    [T.StructField("month", _S), T.StructField("advertising", _S)]
)

EXPENSES_SALARY_SCHEMA = T.StructType(
    [
        T.StructField("month", _S),
        T.StructField("outbound_sales_team", _S),
        T.StructField("inbound_sales_team", _S),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    LEADS: LEADS_SCHEMA,
    OPPORTUNITIES: OPPORTUNITIES_SCHEMA,
    EXPENSES_ADVERTISING: EXPENSES_ADVERTISING_SCHEMA,
    EXPENSES_SALARY: EXPENSES_SALARY_SCHEMA,
}


def table_path(raw_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``raw_dir`` (``<dir>/<name>.parquet``)."""
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    result is a plain relation; callers select only what they need.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(raw_dir, name))


ASSIGNMENTS_SCHEMA = T.StructType(
    [T.StructField("lead_id", _S), T.StructField("rep_id", _S), T.StructField("assigned_at", _TS)]
)


def read_assignments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The log of which sales rep got which lead."""
    return spark.read.schema(ASSIGNMENTS_SCHEMA).parquet(table_path(raw_dir, "lead_assignments"))


EXCHANGE_RATES_SCHEMA = T.StructType(
    [T.StructField("month", _S), T.StructField("reais_per_dollar", T.DecimalType(9, 4))]
)

BOOKINGS_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", _S),
        T.StructField("opportunity_id", _S),
        T.StructField("kind", _S),
        T.StructField("booked_on", T.DateType()),
        T.StructField("annual_amount", T.DecimalType(18, 2)),
    ]
)


def read_exchange_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reais paid for one US dollar, average per month."""
    return spark.read.schema(EXCHANGE_RATES_SCHEMA).parquet(table_path(raw_dir, "exchange_rates"))


def read_bookings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly value that the billing system booked for signed deals."""
    return spark.read.schema(BOOKINGS_SCHEMA).parquet(table_path(raw_dir, "bookings"))


def read_raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """All four raw tables, keyed by their names."""
    return {name: read_raw(spark, raw_dir, name) for name in RAW_TABLES}


def read_raw_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of raw Parquet files of table ``name`` as a stream.

    New files dropped into ``path`` become new micro-batches.  The schema is
    declared, never inferred.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
