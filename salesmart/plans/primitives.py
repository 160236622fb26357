"""Single-operator jobs: each applies one relational primitive of the mart to the whole tables.

They exist so every building block of the mart can be run, inspected
(``explain``) and tested on its own: projections and predicates over the
staged leads, the joins, aggregates and sorts the models use, and each
scalar function applied to the columns it cleans.  All use Spark built-ins
directly; each is a function of ``(spark, raw_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.cleaning import repaired_date_text
from salesmart.functions.formatting import count_percent, format_count, format_money, format_percent_value
from salesmart.operators import funnel
from salesmart.operators.allocation import allocate_costs
from salesmart.operators.fact import attach_opportunities
from salesmart.operators.features import account_value, attribute_leads, with_list_segments
from salesmart.operators.staging import clean_opportunities
from salesmart.plans.mart import lead_fact, stage_leads, staged_tables
from salesmart.sources import raw
from salesmart.sources.store import publish_view, read_back

LIST_PUNCTUATION = r"[\[\]']"


def _attributed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return attribute_leads(stage_leads(spark, raw_dir))


# ---------------------------------------------------------------- sources and sinks


def scan_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All rows of the raw lead export, read with the declared schema."""
    return raw.read_raw(spark, raw_dir, raw.LEADS)


def publish_view_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged opportunities published as the session view ``opportunities_stg``."""
    return publish_view(staged_tables(spark, raw_dir).opportunities, "opportunities_stg")


def read_back_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The view ``channel_return_v`` published over the fact, read back by name."""
    publish_view(funnel.funnel_report(lead_fact(spark, raw_dir)), "channel_return_v")
    return read_back(spark, "channel_return_v")


# ---------------------------------------------------------------- projections and predicates


def project_rename(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trimmed lead id with the six touch timestamps renamed from ``*_date`` to ``*_ts``."""
    leads = raw.read_raw(spark, raw_dir, raw.LEADS)
    stamps = [
        "first_sales_call", "first_text_sent", "first_meeting_booked", "last_sales_call", "last_sales_activity",
        "last_sales_email",
    ]
    return leads.select(F.trim("lead_id").alias("lead_id"), *[F.col(f"{s}_date").alias(f"{s}_ts") for s in stamps])


def project_alias_reuse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Marketplace count, then its segment computed from that new column in the same projection chain."""
    leads = stage_leads(spark, raw_dir)
    return with_list_segments(leads).select("lead_id", "marketplaces_count", "marketplaces_segment")


def compose_named_steps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A named intermediate table read twice: inbound leads and their month's lead count (SQL ``WITH``)."""
    _attributed(spark, raw_dir).createOrReplaceTempView("base_leads")
    return spark.sql(
        """
        WITH inbound AS (
            SELECT lead_id, inbound_month FROM base_leads WHERE sales_channel = 'Inbound'
        ),
        per_month AS (
            SELECT inbound_month, count(*) AS month_leads FROM inbound GROUP BY inbound_month
        )
        SELECT /*+ BROADCAST(p) */ i.lead_id, i.inbound_month, p.month_leads
        FROM inbound i JOIN per_month p ON i.inbound_month = p.inbound_month
        """
    )


def case_when(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Channel and location band per lead: the first true branch wins, a null condition falls through."""
    return with_list_segments(_attributed(spark, raw_dir)).select(
        "lead_id", "sales_channel", "location_count", "location_count_segment"
    )


def filter_date_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows sourced in the half-open report period 2024-01-01 <= month < 2024-07-01."""
    return lead_fact(spark, raw_dir).where(funnel.in_period()).select("lead_id", "sales_channel", "sourced_month")


def filter_equals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows whose channel is exactly 'Inbound' (case-sensitive)."""
    return lead_fact(spark, raw_dir).where(F.col("sales_channel") == F.lit("Inbound")).select(
        "lead_id", "sales_channel", "sourced_month"
    )


def predicate_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null tests per staged lead: no form date, an opportunity id, a known first call."""
    return stage_leads(spark, raw_dir).select(
        "lead_id",
        F.col("form_submission_date").isNull().alias("no_form_date"),
        F.col("converted_opportunity_id").isNotNull().alias("has_opportunity_id"),
        F.col("first_sales_call_ts").isNotNull().alias("has_first_call"),
    )


def predicate_compare(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Comparisons in three-valued logic: null operands give null, ``and`` follows SQL rules."""
    fact = lead_fact(spark, raw_dir)
    return fact.select(
        "lead_id",
        (F.col("activity_score") > 3).alias("busy"),
        (F.col("location_count") >= 5).alias("chain"),
        (F.col("connected_with_decision_maker") == F.lit(True)).alias("connected"),
        ((F.col("sourced_month") >= F.lit(funnel.REPORT_START)) & (F.col("sourced_month") < F.lit(funnel.REPORT_END)))
        .alias("in_period"),
    )


def predicate_between(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inclusive range tests of the location count (2..5, 6..20, 21..100)."""
    c = F.col("location_count")
    return stage_leads(spark, raw_dir).select(
        "lead_id", "location_count", c.between(2, 5).alias("small"), c.between(6, 20).alias("medium"),
        c.between(21, 100).alias("large"),
    )


def predicate_like(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw lead rows whose form-date year starts with ``00`` (text ``LIKE '00%'``)."""
    leads = raw.read_raw(spark, raw_dir, raw.LEADS)
    return leads.where(F.col("form_submission_date").like("00%")).select(
        F.trim("lead_id").alias("lead_id"), "form_submission_date"
    )


# ---------------------------------------------------------------- joins


def join_inner_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inbound lead rows joined to the advertising sheet on their form month (inner, broadcast sheet)."""
    s = staged_tables(spark, raw_dir)
    leads = attribute_leads(s.leads).where(F.col("sales_channel") == F.lit("Inbound"))
    adv = F.broadcast(s.advertising.where(F.col("month").isNotNull()))  # one row per month of this century
    return leads.join(adv, leads["inbound_month"] == adv["month"], "inner").select(
        "lead_id", "month", "advertising_amount"
    )


def join_left_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every staged lead row with its staged opportunity (left lookup; null and dangling ids keep the lead)."""
    s = staged_tables(spark, raw_dir)
    return attach_opportunities(s.leads.select("lead_id", "converted_opportunity_id"), s.opportunities).select(
        "lead_id", "converted_opportunity_id", "opportunity_id", "stage_name"
    )


def join_left_chain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct lead id with its advertising, inbound and outbound shares attached by three left joins."""
    s = staged_tables(spark, raw_dir)
    shares = allocate_costs(attribute_leads(s.leads), s.advertising, s.salary).where(F.col("lead_id").isNotNull())
    ids = s.leads.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()
    parts = ("advertising_cac", "inbound_salary_cac", "outbound_salary_cac")
    per_lead = shares.groupBy("lead_id").agg(*[F.sum(p).alias(p) for p in parts]).checkpoint()  # read by all three joins
    out = ids
    for part in parts:
        out = out.join(per_lead.select("lead_id", part), "lead_id", "left")
    return out


def join_lateral_flatten(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per lead row and comma-separated cuisine token (inner flatten: a null list gives none)."""
    leads = stage_leads(spark, raw_dir)
    return leads.select("lead_id", F.explode(F.split("cuisine_types_json", ",", -1)).alias("token"))


# ---------------------------------------------------------------- aggregates, windows, order


def distinct_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned opportunity rows with whole-row duplicates removed."""
    return clean_opportunities(raw.read_raw(spark, raw_dir, raw.OPPORTUNITIES)).distinct()


def distinct_window_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per advertising month and amount with the month's inbound lead count."""
    return join_inner_month(spark, raw_dir).groupBy("month", "advertising_amount").agg(
        F.count(F.lit(1)).alias("total_inbound_leads")
    )


def group_by_all_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lead rows per channel and status as written (null is a group)."""
    return _attributed(spark, raw_dir).groupBy("sales_channel", "status").agg(F.count(F.lit(1)).alias("n"))


def conditional_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per channel, rows connected to a decision maker and rows with status exactly 'Converted'."""
    return _attributed(spark, raw_dir).groupBy("sales_channel").agg(
        F.count_if(F.col("connected_with_decision_maker") == F.lit(True)).alias("connected"),
        F.count_if(F.col("status") == F.lit("Converted")).alias("converted"),
    )


def conditional_sum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per channel, account value of won rows (others count 0; null if every won value is null)."""
    won = F.col("stage_name") == F.lit(funnel.WON)
    return lead_fact(spark, raw_dir).groupBy("sales_channel").agg(
        F.sum(F.when(won, F.col("annual_account_value")).otherwise(F.lit(0))).alias("won_value")
    )


def sum_difference(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per channel, won account value minus total cost (null when either sum is null)."""
    won = F.col("stage_name") == F.lit(funnel.WON)
    agg = lead_fact(spark, raw_dir).groupBy("sales_channel").agg(
        F.sum(F.when(won, F.col("annual_account_value")).otherwise(F.lit(0))).alias("ltv"),
        F.sum("total_cac").alias("cac"),
    )
    return agg.select("sales_channel", (F.col("ltv") - F.col("cac")).alias("total_return"))


def reaggregate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven-dimension funnel base summed again per channel (a sum of sums)."""
    base = funnel.funnel_base(lead_fact(spark, raw_dir))
    return base.groupBy("sales_channel").agg(
        *[F.sum(m).alias(m) for m in ("lead_total_count", "won_count", "total_cac", "total_return")]
    )


def ratio_of_sums(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per channel, 100 x connected / total and 100 x won / total as exact decimals (null on 0)."""
    base = funnel.funnel_base(lead_fact(spark, raw_dir))
    agg = base.groupBy("sales_channel").agg(
        *[F.sum(m).alias(m) for m in ("lead_total_count", "lead_connected_count", "won_count")]
    )
    total = F.col("lead_total_count").cast("decimal(20,0)")
    return agg.select(
        "sales_channel",
        F.try_divide(F.col("lead_connected_count").cast("decimal(20,0)") * 100, total).alias("lead_connected_rate"),
        F.try_divide(F.col("won_count").cast("decimal(20,0)") * 100, total).alias("lead_won_rate"),
    )


def group_having(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged lead ids (null one group) held by more than one row, with their row counts."""
    return stage_leads(spark, raw_dir).groupBy("lead_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def window_partition_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every inbound lead row with its form month's row count.

    The per-month total comes from an aggregate (combined map-side) that is
    broadcast back, not from a window partitioned by month, so a large month is
    never processed by a single task.  Four-digit years have 120,000 months.
    """
    inbound = _attributed(spark, raw_dir).where(F.col("sales_channel") == F.lit("Inbound"))
    counts = inbound.groupBy("inbound_month").agg(F.count(F.lit(1)).alias("month_rows"))
    return inbound.join(F.broadcast(counts), "inbound_month").select("lead_id", "inbound_month", "month_rows")


def window_partition_sum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every inbound lead row with its form month's total activity score (aggregate + broadcast join)."""
    inbound = _attributed(spark, raw_dir).where(F.col("sales_channel") == F.lit("Inbound"))
    totals = inbound.groupBy("inbound_month").agg(F.sum("activity_score").alias("month_activity"))
    return inbound.join(F.broadcast(totals), "inbound_month").select(
        "lead_id", "inbound_month", "activity_score", "month_activity"
    )


def order_by_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inbound funnel per marketplace count, sorted ascending on every column, nulls last."""
    numeric = funnel.funnel_return(funnel.funnel_base(lead_fact(spark, raw_dir)), ("sales_channel",
                                                                                  "marketplaces_count"), "Inbound")
    cols = ["sales_channel", "marketplaces_count", "lead_total_count", "won_count", "total_cac"]
    return numeric.select(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in cols])


# ---------------------------------------------------------------- scalar functions


def fn_trim(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw and space-trimmed lead ids."""
    leads = raw.read_raw(spark, raw_dir, raw.LEADS)
    return leads.select(F.col("lead_id").alias("raw_lead_id"), F.trim("lead_id").alias("lead_id"))


def fn_regexp_substr(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The leading four digits of every raw form date, null when it does not start with them."""
    leads = raw.read_raw(spark, raw_dir, raw.LEADS)
    return leads.select(
        F.trim("lead_id").alias("lead_id"),
        "form_submission_date",
        F.regexp_substr("form_submission_date", F.lit("^[0-9]{4}")).alias("year_digits"),
    )


def fn_regexp_replace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The four replacements of the mart: century prefix, money digits, currency label, list punctuation."""
    leads = raw.read_raw(spark, raw_dir, raw.LEADS)
    return leads.select(
        F.trim("lead_id").alias("lead_id"),
        F.regexp_replace("form_submission_date", "^00", "20").alias("century_fixed"),
        F.regexp_replace(raw.PREDICTED_SALES, "[^0-9,]", "").alias("money_digits"),
        F.regexp_replace(raw.PREDICTED_SALES, "[0-9,]", "").alias("money_label"),
        F.regexp_replace("cuisine_types", LIST_PUNCTUATION, "").alias("list_bare"),
    )


def fn_replace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Comma decimal mark turned into a point in the kept digits of every predicted-sales text."""
    leads = raw.read_raw(spark, raw_dir, raw.LEADS)
    digits = F.regexp_replace(raw.PREDICTED_SALES, "[^0-9,]", "")
    return leads.select(F.trim("lead_id").alias("lead_id"), F.replace(digits, F.lit(","), F.lit(".")).alias("amount_text"))


def _cuisine_tokens(spark: SparkSession, raw_dir: str) -> DataFrame:
    return join_lateral_flatten(spark, raw_dir)


def fn_concat(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lead id followed by each trimmed cuisine token (null when either is null)."""
    tokens = _cuisine_tokens(spark, raw_dir)
    return tokens.select("lead_id", "token", F.concat("lead_id", F.trim("token")).alias("key_text"))


def fn_sha2(spark: SparkSession, raw_dir: str) -> DataFrame:
    """SHA-256 (64 lower-case hex digits) of lead id + trimmed cuisine token."""
    return fn_concat(spark, raw_dir).select("lead_id", "token", F.sha2("key_text", 256).alias("key"))


def _bare_tokens(spark: SparkSession, raw_dir: str) -> DataFrame:
    leads = stage_leads(spark, raw_dir)
    return leads.select(
        "lead_id", F.split(F.regexp_replace("cuisine_types_json", LIST_PUNCTUATION, ""), ",", -1).alias("tokens")
    )


def fn_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cuisine list text of every staged lead split at every comma (empty tokens kept)."""
    return _bare_tokens(spark, raw_dir)


def fn_array_compact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split cuisine tokens without null elements (empty strings stay)."""
    return _bare_tokens(spark, raw_dir).select("lead_id", F.array_compact("tokens").alias("tokens"))


def fn_array_distinct(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split cuisine tokens with exact repeats removed."""
    return _bare_tokens(spark, raw_dir).select("lead_id", F.array_distinct("tokens").alias("tokens"))


def fn_array_size(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of distinct cuisine tokens (null for a null list)."""
    return _bare_tokens(spark, raw_dir).select(
        "lead_id", F.array_size(F.array_distinct(F.array_compact("tokens"))).alias("n")
    )


def fn_to_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expense month labels (``Mon-yy``, any case) read as first-of-month dates."""
    t = raw.read_raw_tables(spark, raw_dir)
    months = t[raw.EXPENSES_ADVERTISING].select("month").union(t[raw.EXPENSES_SALARY].select("month"))
    return months.select(F.col("month").alias("label"), F.try_to_date("month", "MMM-yy").alias("month"))


def fn_cast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repaired form-date text cast to a date and money digits cast to ``decimal(18,2)``."""
    leads = raw.read_raw(spark, raw_dir, raw.LEADS)
    amount = F.replace(F.regexp_replace(raw.PREDICTED_SALES, "[^0-9,]", ""), F.lit(","), F.lit("."))
    return leads.select(
        F.trim("lead_id").alias("lead_id"),
        repaired_date_text("form_submission_date").try_cast("date").alias("form_submission_date"),
        amount.try_cast("decimal(18,2)").alias("amount"),
    )


def fn_date_trunc_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First day of the month of every form date and first outbound touch."""
    return _attributed(spark, raw_dir).select("lead_id", "inbound_month", "outbound_month")


def fn_least(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earlier of first call and first text, null when either is missing."""
    return _attributed(spark, raw_dir).select("lead_id", "first_sales_call_ts", "first_text_sent_ts",
                                              "outbound_activity_ts")


def fn_coalesce(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sourced month: the form month, else the first-touch month."""
    return _attributed(spark, raw_dir).select("lead_id", "inbound_month", "outbound_month", "sourced_month")


def fn_nullif(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cuisine token values, null when nothing is left after removing punctuation and spaces."""
    tokens = _cuisine_tokens(spark, raw_dir)
    bare = F.trim(F.regexp_replace("token", LIST_PUNCTUATION, ""))
    return tokens.select("lead_id", "token", F.nullif(bare, F.lit("")).alias("value"))


def fn_arithmetic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Activity score (integer sum) and annual account value (exact decimal arithmetic) per lead row."""
    return _attributed(spark, raw_dir).select(
        "lead_id", "activity_score", "predicted_sales_amount",
        account_value().alias("annual_account_value"),
    )


def _channel_numbers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return funnel.funnel_return(funnel.funnel_base(lead_fact(spark, raw_dir)))


def fn_format_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lead and won counts per channel as grouped whole numbers."""
    n = _channel_numbers(spark, raw_dir)
    return n.select("sales_channel", format_count("lead_total_count").alias("lead_total_count"),
                    format_count("won_count").alias("won_count"))


def fn_format_currency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cost and return per channel as dollar amounts with a leading minus sign."""
    n = _channel_numbers(spark, raw_dir)
    return n.select("sales_channel", format_money("total_cac").alias("total_cac"),
                    format_money("total_return").alias("total_return"))


def fn_format_percent(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connection and win rates per channel as whole percents."""
    n = _channel_numbers(spark, raw_dir)
    return n.select(
        "sales_channel",
        format_percent_value(count_percent("lead_connected_count", "lead_total_count")).alias("lead_connected_rate"),
        format_percent_value(count_percent("won_count", "lead_total_count")).alias("lead_won_rate"),
    )
