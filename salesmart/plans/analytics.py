"""Analysis, quality and estimation jobs over the mart, each a function of ``(spark, raw_dir)``.

The jobs read the four raw tables below ``raw_dir``, stage them and build
whatever they need (fact, bridges, attribution) lazily, so Catalyst sees one
plan per job and prunes every column the job does not use.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.cleaning import money_amount, month_start, repaired_date
from salesmart.functions.lists import normalized_name
from salesmart.operators import analytics as A
from salesmart.operators import bridges as B
from salesmart.operators import funnel
from salesmart.operators import quality as Q
from salesmart.operators.allocation import allocate_costs, cent_allocation
from salesmart.operators.features import account_value, attribute_leads, with_list_segments
from salesmart.operators.graph import star_components
from salesmart.operators.models import impute_predicted_sales, win_propensity
from salesmart.operators.staging import clean_opportunities
from salesmart.plans.mart import fact_from, lead_fact, stage_leads, staged_tables
from salesmart.sources import raw
from salesmart.sources.store import materialize_full_refresh, new_version_path, record_version, store_dir

# ---------------------------------------------------------------- attribution and cost


def lead_sourcing_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Channel, first outbound touch, inbound/outbound/sourced month and activity score per lead row."""
    return attribute_leads(stage_leads(spark, raw_dir)).select(
        "lead_id",
        "sales_channel",
        "form_submission_date",
        "outbound_activity_ts",
        "inbound_month",
        "outbound_month",
        "sourced_month",
        "activity_score",
    )


def lead_list_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct item counts of the three lists and the report segments per lead row."""
    return with_list_segments(stage_leads(spark, raw_dir)).select(
        "lead_id",
        "marketplaces_count",
        "marketplaces_segment",
        "online_ordering_count",
        "online_ordering_segment",
        "cuisine_types_count",
        "location_count",
        "location_count_segment",
    )


def _allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = staged_tables(spark, raw_dir)
    return allocate_costs(attribute_leads(s.leads), s.advertising, s.salary)


def cac_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Advertising, inbound and outbound salary shares and their total per lead row."""
    return _allocation(spark, raw_dir).select(
        "lead_id",
        "sales_channel",
        "sourced_month",
        "activity_score",
        "advertising_cac",
        "inbound_salary_cac",
        "outbound_salary_cac",
        "total_cac",
    )


def monthly_cac_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cost per lead and per won deal for every channel and sourced month."""
    return A.monthly_cac_by_channel(lead_fact(spark, raw_dir))


def channel_mix_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of inbound and outbound lead rows in each sourced month."""
    return A.channel_mix_share(attribute_leads(stage_leads(spark, raw_dir)))


def payback_months_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months of won account value needed to pay back each channel's cost in the report period."""
    return A.payback_months_by_channel(lead_fact(spark, raw_dir))


def report_exclusions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows and cost per channel that the six-month reports keep or leave out, by reason."""
    return A.report_exclusions(lead_fact(spark, raw_dir))


def expenses_long(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every staged monthly spend pool as (month, pool, currency, amount)."""
    s = staged_tables(spark, raw_dir)
    return A.expenses_long(s.advertising, s.salary)


def monthly_spend_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month change and running total of each spend pool."""
    return A.monthly_spend_trend(expenses_long(spark, raw_dir))


def unallocated_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each month's spend pools against the shares actually given to leads."""
    s = staged_tables(spark, raw_dir)
    allocation = allocate_costs(attribute_leads(s.leads), s.advertising, s.salary)
    return A.unallocated_spend(allocation, A.expenses_long(s.advertising, s.salary))


# ---------------------------------------------------------------- funnel


def funnel_base(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funnel counts, won value, cost and return per seven-dimension group, January to June 2024."""
    return funnel.funnel_base(lead_fact(spark, raw_dir))


def funnel_return_numeric(
    spark: SparkSession, raw_dir: str, dims: tuple[str, ...] = ("sales_channel",), channel: str | None = None
) -> DataFrame:
    """Funnel base rolled up to ``dims`` with the five rates as unformatted numbers."""
    return funnel.funnel_return(funnel.funnel_base(lead_fact(spark, raw_dir)), dims, channel)


def funnel_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Totals per channel and month, channel subtotals and the grand total."""
    return funnel.funnel_rollup(funnel.funnel_base(lead_fact(spark, raw_dir)))


def segment_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inbound totals over every combination of location band and online-ordering segment."""
    return funnel.segment_cube(funnel.funnel_base(lead_fact(spark, raw_dir)))


def report_return_by_sourced_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Display report per channel and sourced month, both channels."""
    return funnel.funnel_report(lead_fact(spark, raw_dir), ("sales_channel", "sourced_month"))


def report_return_by_heard_about(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Display report per channel and how-did-you-hear-about-us answer, both channels."""
    return funnel.funnel_report(lead_fact(spark, raw_dir), ("sales_channel", "how_did_you_hear_about_us_c"))


def report_channel_funnel_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Channel report widened with connected, converted, lost, location and value totals."""
    return funnel.funnel_report(lead_fact(spark, raw_dir), ("sales_channel",), None, funnel.WIDE_REPORT_COLUMNS)


def win_rate_by_activity_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Win rate of closed deals per channel and band of sales activity."""
    return A.win_rate_by_activity_band(lead_fact(spark, raw_dir))


def cohort_close_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Won deals by months after sourcing, with running totals, per sourced-month cohort."""
    return A.cohort_close_curve(lead_fact(spark, raw_dir))


def top_accounts_by_won_value(spark: SparkSession, raw_dir: str, k: int = 20) -> DataFrame:
    """The k accounts with the largest annual value of won deals."""
    return A.top_accounts_by_won_value(lead_fact(spark, raw_dir), k)


def first_touch_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days from web form to first sales call of inbound leads, per sourced month."""
    return A.first_touch_lag(attribute_leads(stage_leads(spark, raw_dir)))


def stale_working_leads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unconverted lead rows idle for 30 days before 2024-09-30."""
    return A.stale_working_leads(stage_leads(spark, raw_dir))


# ---------------------------------------------------------------- lists


def _names(spark: SparkSession, raw_dir: str, bridge: B.Bridge) -> DataFrame:
    return B.normalized_bridge(stage_leads(spark, raw_dir), bridge)


def _list_conversion(spark: SparkSession, raw_dir: str, bridge: B.Bridge, value_name: str) -> DataFrame:
    s = staged_tables(spark, raw_dir)
    names = B.normalized_bridge(s.leads, bridge)
    return A.list_value_conversion(names, fact_from(s), value_name)


def cuisine_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct, converted and won leads per cuisine (case and padding ignored)."""
    return _list_conversion(spark, raw_dir, B.CUISINES, "cuisine")


def marketplace_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct, converted and won leads per delivery marketplace."""
    return _list_conversion(spark, raw_dir, B.MARKETPLACES, "marketplace")


def online_ordering_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct, converted and won leads per online-ordering system."""
    return _list_conversion(spark, raw_dir, B.ONLINE_ORDERING, "online_ordering")


def cuisine_pair_cooccurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Leads serving each pair of cuisines together."""
    return A.pair_cooccurrence(_names(spark, raw_dir, B.CUISINES))


def approx_top_cuisines(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The ten most listed cuisines with their bridge row counts."""
    bridge = B.build_bridge(stage_leads(spark, raw_dir), B.CUISINES)
    names = bridge.select(normalized_name("cuisine").alias("name")).where(F.col("name").isNotNull())
    return A.top_values(names, "cuisine", k)


def bridge_value_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List values spelled several ways (case, padding)."""
    leads = stage_leads(spark, raw_dir)
    return Q.list_value_variants(
        {b.list_name: (B.build_bridge(leads, b), b.value_column) for b in B.BRIDGES}
    )


# ---------------------------------------------------------------- opportunities


def _opps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staged_tables(spark, raw_dir).opportunities


def lost_reason_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of lost opportunities per lost reason."""
    return A.lost_reason_breakdown(_opps(spark, raw_dir))


def sales_cycle_by_stage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Creation-to-close days of won and lost opportunities: count, mean, lower median."""
    return A.sales_cycle_by_stage(_opps(spark, raw_dir))


def demo_funnel_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Opportunities created, with demo set, demo held and won, per creation month."""
    return A.demo_funnel_by_month(_opps(spark, raw_dir))


def open_opportunity_aging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open opportunities by stage and age band at 2024-09-30."""
    return A.open_opportunity_aging(_opps(spark, raw_dir))


# ---------------------------------------------------------------- quality


def check_fact_fanout(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lead ids holding more than one fact row."""
    return Q.find_duplicate_keys(lead_fact(spark, raw_dir), ["lead_id"])


def dangling_opportunity_refs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lead rows whose converted opportunity id matches no staged opportunity."""
    s = staged_tables(spark, raw_dir)
    return Q.dangling_references(s.leads, s.opportunities)


def opportunity_version_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Opportunity ids with two or more different staged rows."""
    return Q.opportunity_versions(_opps(spark, raw_dir))


def shared_opportunity_leads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Opportunities claimed by two or more different lead ids."""
    s = staged_tables(spark, raw_dir)
    return Q.shared_opportunities(s.leads, s.opportunities)


def lead_duplicate_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lead ids delivered more than once: exact repeats against differing versions."""
    return Q.lead_duplicates(stage_leads(spark, raw_dir))


def data_profile_raw_leads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and blank texts of every raw lead column."""
    return Q.profile_columns(raw.read_raw(spark, raw_dir, raw.LEADS))


def audit_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, null keys and duplicated keys of the seven staged tables."""
    s = staged_tables(spark, raw_dir)
    tables = {
        "leads_stg": (s.leads, "lead_id"),
        "opportunities_stg": (s.opportunities, "opportunity_id"),
        "expenses_advertising_stg": (s.advertising, "month"),
        "expenses_salary_commissions_stg": (s.salary, "month"),
    }
    for b in B.BRIDGES:
        tables[b.table] = (B.build_bridge(s.leads, b), b.key_column)
    return Q.audit_primary_keys(tables)


def quarantine_unreadable_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw date, month and amount texts that staging reads as null; written to their own table."""
    t = raw.read_raw_tables(spark, raw_dir)
    parts = [
        Q.unreadable_values(
            t[raw.LEADS],
            raw.LEADS,
            "lead_id",
            [
                ("form_submission_date", repaired_date("form_submission_date")),
                (raw.PREDICTED_SALES, money_amount(raw.PREDICTED_SALES)),
            ],
        ),
        Q.unreadable_values(
            t[raw.OPPORTUNITIES],
            raw.OPPORTUNITIES,
            "opportunity_id",
            [("demo_set_date", repaired_date("demo_set_date")), ("close_date", repaired_date("close_date"))],
        ),
        Q.unreadable_values(
            t[raw.EXPENSES_ADVERTISING],
            raw.EXPENSES_ADVERTISING,
            "month",
            [("month", month_start("month")), ("advertising", money_amount("advertising"))],
        ),
        Q.unreadable_values(
            t[raw.EXPENSES_SALARY],
            raw.EXPENSES_SALARY,
            "month",
            [
                ("month", month_start("month")),
                ("outbound_sales_team", money_amount("outbound_sales_team")),
                ("inbound_sales_team", money_amount("inbound_sales_team")),
            ],
        ),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return materialize_full_refresh(rows, "quarantine_unreadable_values", store_dir(spark, raw_dir))


# ---------------------------------------------------------------- graph


def account_lead_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clusters of leads linked through shared opportunities and accounts.

    Nodes are typed by a prefix (lead, opportunity, account), so equal texts
    of two kinds stay two nodes.  Components come from ``star_components``;
    the smallest lead id of a component becomes its id, and a lead without an
    opportunity is a component of its own.
    """
    s = staged_tables(spark, raw_dir)
    lead = F.concat(F.lit("L"), F.col("lead_id"))
    lead_edges = s.leads.where(F.col("lead_id").isNotNull() & F.col("converted_opportunity_id").isNotNull()).select(
        lead.alias("src"), F.concat(F.lit("O"), F.col("converted_opportunity_id")).alias("dst")
    )
    opp_edges = s.opportunities.where(F.col("opportunity_id").isNotNull() & F.col("account_id").isNotNull()).select(
        F.concat(F.lit("O"), F.col("opportunity_id")).alias("src"), F.concat(F.lit("A"), F.col("account_id")).alias("dst")
    )
    edges = lead_edges.unionByName(opp_edges)
    comps = star_components(edges)
    kind = F.substring("node", 1, 1)
    sizes = comps.groupBy("component").agg(
        F.min(F.when(kind == F.lit("L"), F.expr("substring(node, 2)"))).alias("component_id"),
        F.count_if(kind == F.lit("L")).alias("component_leads"),
        F.count_if(kind == F.lit("A")).alias("component_accounts"),
    )
    linked = comps.where(kind == F.lit("L")).join(sizes, "component").select(
        F.expr("substring(node, 2)").alias("lead_id"), "component_id", "component_leads", "component_accounts"
    )
    ids = s.leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    alone = ids.join(linked.select("lead_id"), "lead_id", "left_anti").select(
        "lead_id",
        F.col("lead_id").alias("component_id"),
        F.lit(1).cast("long").alias("component_leads"),
        F.lit(0).cast("long").alias("component_accounts"),
    )
    return linked.unionByName(alone)


def lead_holding_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Periods in which one sales rep, or the queue, held a lead, without gaps or overlaps.

    Of several assignments at one moment the largest rep id counts. Windows are
    per lead, of which each has a few assignments.
    """
    log = raw.read_assignments(spark, raw_dir).select(F.trim("lead_id").alias("lead_id"), "rep_id", "assigned_at")
    known = log.where(F.col("lead_id").isNotNull() & F.col("assigned_at").isNotNull())
    moments = known.groupBy("lead_id", "assigned_at").agg(F.max("rep_id").alias("rep_id"))
    in_time = Window.partitionBy("lead_id").orderBy("assigned_at")
    first = F.row_number().over(in_time) == 1
    handed = first | ~F.col("rep_id").eqNullSafe(F.lag("rep_id").over(in_time))
    numbered = moments.withColumn("_handed", handed.cast("int")).withColumn("period_no", F.sum("_handed").over(in_time).cast("int"))
    periods = numbered.groupBy("lead_id", "period_no").agg(
        F.max("rep_id").alias("rep_id"), F.min("assigned_at").alias("held_from"), F.count(F.lit(1)).alias("assignments")
    )
    until = F.lead("held_from").over(Window.partitionBy("lead_id").orderBy("period_no"))
    return periods.select("lead_id", "period_no", "rep_id", "held_from", until.alias("held_until"), "assignments")


# ---------------------------------------------------------------- estimates


def approx_distinct_accounts_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct won accounts per close month (HyperLogLog++, 1% relative error)."""
    fact = lead_fact(spark, raw_dir)
    won = fact.where(
        (F.col("stage_name") == F.lit(funnel.WON)) & F.col("account_id").isNotNull() & F.col("close_date").isNotNull()
    )
    agg = won.groupBy(F.trunc("close_date", "month").alias("close_month")).agg(
        F.count(F.lit(1)).alias("won_rows"), F.approx_count_distinct("account_id", 0.01).alias("_approx")
    )
    return agg.select("close_month", "won_rows", F.least("_approx", "won_rows").alias("approx_accounts"))


def approx_distinct_leads_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct lead ids per channel and sourced month (HyperLogLog++, 0.5% error)."""
    rows = attribute_leads(stage_leads(spark, raw_dir))
    agg = rows.groupBy("sales_channel", "sourced_month").agg(
        F.count(F.lit(1)).alias("lead_rows"), F.approx_count_distinct("lead_id", 0.005).alias("_approx")
    )
    return agg.select(
        "sales_channel", "sourced_month", "lead_rows", F.least("_approx", "lead_rows").alias("approx_distinct_leads")
    )


def approx_predicted_sales_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of predicted monthly sales per channel (Greenwald-Khanna sketch)."""
    rows = attribute_leads(stage_leads(spark, raw_dir)).where(F.col("predicted_sales_amount").isNotNull())
    agg = rows.groupBy("sales_channel").agg(
        F.count(F.lit(1)).alias("amount_rows"),
        F.percentile_approx("predicted_sales_amount", [0.5, 0.9, 0.99], 10000).alias("_q"),
    )
    dec = T.DecimalType(18, 2)
    return agg.select(
        "sales_channel",
        "amount_rows",
        *[F.col("_q")[i].cast(dec).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def stratified_lead_sample(spark: SparkSession, raw_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Reproducible Bernoulli sample of staged lead rows, kept independently with ``fraction``.

    Every stratum (channel, sourced month) is sampled at the same rate, so
    each keeps close to its proportional share.  A row is kept by a seeded hash
    of its values and of its number among equal rows, so the same seed and rows
    give the same sample whatever the order of rows or the size of the cluster.
    """
    rows = attribute_leads(stage_leads(spark, raw_dir)).select(
        "lead_id", "sales_channel", "sourced_month", "activity_score", "status"
    )
    # Equal rows are counted, then numbered, so that many copies of a row stay one row until then.
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = counted.select(*rows.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_number"))
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("_number"), *rows.columns), F.lit(1 << 30))
    return numbered.where(place < F.lit(int(fraction * (1 << 30)))).drop("_number")


def cac_cent_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly spend spread over lead rows in whole cents that add up exactly per pool."""
    s = staged_tables(spark, raw_dir)
    return cent_allocation(attribute_leads(s.leads), s.advertising, s.salary)


# ---------------------------------------------------------------- learned scores


def save_model_and_figures(spark: SparkSession, raw_dir: str, name: str, model, figures: dict) -> None:
    """Keep the fitted model for later scoring and store (and log) its hold-out figures."""
    logging.getLogger(__name__).info(
        "%s hold-out: %s", name, ", ".join(f"{k}={v:.4f}" for k, v in figures.items())
    )
    base = store_dir(spark, raw_dir)
    path = new_version_path(base, f"{name}_model")
    model.write().save(path)
    record_version(spark, base, f"{name}_model", path)
    rows = [(k, float(v)) for k, v in figures.items()]
    materialize_full_refresh(spark.createDataFrame(rows, "figure string, value double"), f"{name}_quality", base)


def lead_win_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Probability that a lead's deal is won, learned from closed deals; model and hold-out figures kept."""
    result = win_propensity(lead_fact(spark, raw_dir))
    save_model_and_figures(
        spark,
        raw_dir,
        "lead_win_propensity",
        result.model,
        {
            "holdout_auc": result.holdout_auc,
            "holdout_mean_probability": result.holdout_mean_probability,
            "holdout_won_share": result.holdout_won_share,
        },
    )
    return result.scores


def predicted_sales_imputation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted monthly sales and account value filled in for leads that lack them."""
    leads = with_list_segments(attribute_leads(stage_leads(spark, raw_dir)))
    result = impute_predicted_sales(leads)
    save_model_and_figures(
        spark,
        raw_dir,
        "predicted_sales_imputation",
        result.model,
        {
            "holdout_median_abs_error": result.holdout_median_abs_error,
            "baseline_median_abs_error": result.baseline_median_abs_error,
        },
    )
    return result.imputed


# ---------------------------------------------------------------- composite operators on the whole tables


def repair_century_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw form, demo-set and close date texts with their repaired dates."""
    t = raw.read_raw_tables(spark, raw_dir)
    leads = t[raw.LEADS].select(
        F.lit("leads").alias("source_table"), F.trim("lead_id").alias("record_id"),
        F.lit("form_submission_date").alias("source_column"), F.col("form_submission_date").alias("raw_value"),
    )
    parts = [leads]
    for col in ("demo_set_date", "close_date"):
        parts.append(
            t[raw.OPPORTUNITIES].select(
                F.lit("opportunities").alias("source_table"), F.trim("opportunity_id").alias("record_id"),
                F.lit(col).alias("source_column"), F.col(col).alias("raw_value"),
            )
        )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.withColumn("repaired_date", repaired_date("raw_value"))


def clean_money_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw money text of the four tables with its comma-decimal amount."""
    t = raw.read_raw_tables(spark, raw_dir)
    parts = [
        t[raw.LEADS].select(F.lit("leads").alias("source_table"), F.trim("lead_id").alias("record_id"),
                            F.lit(raw.PREDICTED_SALES).alias("source_column"),
                            F.col(raw.PREDICTED_SALES).alias("raw_value")),
        t[raw.EXPENSES_ADVERTISING].select(F.lit("expenses_advertising").alias("source_table"),
                                           F.col("month").alias("record_id"), F.lit("advertising").alias("source_column"),
                                           F.col("advertising").alias("raw_value")),
    ]
    for col in ("outbound_sales_team", "inbound_sales_team"):
        parts.append(t[raw.EXPENSES_SALARY].select(
            F.lit("expenses_salary_and_commissions").alias("source_table"), F.col("month").alias("record_id"),
            F.lit(col).alias("source_column"), F.col(col).alias("raw_value")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.withColumn("amount", money_amount("raw_value"))


def extract_currency_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Currency label of every staged monthly spend pool."""
    return expenses_long(spark, raw_dir).select("month", "pool", "currency")


def normalize_month_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month labels of both expense sheets read as first-of-month dates."""
    t = raw.read_raw_tables(spark, raw_dir)
    labels = t[raw.EXPENSES_ADVERTISING].select(F.lit("expenses_advertising").alias("source_table"), "month").unionByName(
        t[raw.EXPENSES_SALARY].select(F.lit("expenses_salary_and_commissions").alias("source_table"), "month")
    )
    return labels.select("source_table", F.col("month").alias("label"), month_start("month").alias("month"))


def explode_list_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All three bridge tables in one long table: list name, row key, lead id, value."""
    leads = stage_leads(spark, raw_dir)
    parts = [
        B.build_bridge(leads, b).select(
            F.lit(b.list_name).alias("list_name"), F.col(b.key_column).alias("row_key"), "lead_id",
            F.col(b.value_column).alias("value"),
        )
        for b in B.BRIDGES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def count_list_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct item counts of the three list texts per staged lead row."""
    return lead_list_segments(spark, raw_dir).select(
        "lead_id", "marketplaces_count", "online_ordering_count", "cuisine_types_count"
    )


def segment_by_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Marketplace and online-ordering segments ('1', '>1', 'None') per staged lead row."""
    return lead_list_segments(spark, raw_dir).select(
        "lead_id", "marketplaces_count", "marketplaces_segment", "online_ordering_count", "online_ordering_segment"
    )


def segment_by_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Location-count band per staged lead row."""
    return lead_list_segments(spark, raw_dir).select("lead_id", "location_count", "location_count_segment")


def attribute_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales channel of every staged lead row."""
    return lead_sourcing_attribution(spark, raw_dir).select("lead_id", "form_submission_date", "sales_channel")


def attribute_sourced_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First outbound touch and sourced month of every staged lead row."""
    return lead_sourcing_attribution(spark, raw_dir).select(
        "lead_id", "sales_channel", "outbound_activity_ts", "sourced_month"
    )


def score_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Activity score (calls + texts + emails, null as 0) of every staged lead row."""
    return lead_sourcing_attribution(spark, raw_dir).select("lead_id", "activity_score")


def value_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Annual account value of every staged lead row from its predicted monthly sales."""
    return stage_leads(spark, raw_dir).select(
        "lead_id", "predicted_sales_amount", account_value().alias("annual_account_value")
    )


def allocate_equal(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Advertising share of every lead row: the month's spend split equally over its inbound rows."""
    return _allocation(spark, raw_dir).select("lead_id", "sales_channel", "sourced_month", "advertising_cac")


def allocate_weighted(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inbound and outbound salary shares of every lead row, weighted by activity score."""
    return _allocation(spark, raw_dir).select(
        "lead_id", "sales_channel", "sourced_month", "activity_score", "inbound_salary_cac", "outbound_salary_cac"
    )


def total_acquisition_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The three shares and their total per lead row."""
    return cac_allocation(spark, raw_dir)


def find_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trimmed opportunity ids held by more than one cleaned raw row (before duplicates are removed)."""
    return Q.find_duplicate_keys(clean_opportunities(raw.read_raw(spark, raw_dir, raw.OPPORTUNITIES)), ["opportunity_id"])


def funnel_return_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outbound-only display report per sourced month, widened with every total."""
    fact = lead_fact(spark, raw_dir)
    return funnel.funnel_report(fact, ("sales_channel", "sourced_month"), "Outbound", funnel.WIDE_REPORT_COLUMNS)


def cac_by_referral_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cost, won value and return per how-did-you-hear-about-us answer over all months."""
    return A.cac_by_referral_source(lead_fact(spark, raw_dir))


def cost_per_cuisine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Acquisition cost per cuisine, each lead row's cost split equally over its distinct cuisines."""
    return A.cost_per_cuisine(lead_fact(spark, raw_dir))
