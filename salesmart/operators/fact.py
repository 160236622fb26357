"""The lead-opportunity fact: one row per staged lead row with segments, deal, value and cost.

Plan, in Spark terms:

1. Features (channel, sourced month, activity, list counts, segments, account
   value) are row-local projections fused into the leads scan.
2. Cost shares come from a broadcast pool table (see ``allocation``); the
   lead rows are not shuffled for them.
3. The opportunity lookup is the only join that shuffles lead rows.  Most
   leads never converted and have no opportunity id; a null key can never
   match, and hash-partitioning nulls would send all of them to one task.  So
   the leads are split: rows without an id skip the join and get null
   opportunity columns, and only rows with an id are shuffled and joined
   (sort-merge, or broadcast when adaptive execution sees a small side; its
   skew-join handling splits a hot opportunity id).  The two halves are
   concatenated with ``unionByName``, which does not shuffle.

An opportunity id with several staged versions fans its leads out, one fact
row per version; the ``check_fact_fanout`` job reports that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.allocation import allocate_costs
from salesmart.operators.features import attribute_leads, with_account_value, with_list_segments

FACT_COLUMNS = (
    "lead_id",
    "sales_channel",
    "marketplaces_used_json",
    "online_ordering_used_json",
    "cuisine_types_json",
    "marketplaces_count",
    "marketplaces_segment",
    "online_ordering_count",
    "online_ordering_segment",
    "cuisine_types_count",
    "location_count",
    "location_count_segment",
    "connected_with_decision_maker",
    "status",
    "converted_opportunity_id",
    "opportunity_id",
    "stage_name",
    "lost_reason_c",
    "closed_lost_notes_c",
    "business_issue_c",
    "how_did_you_hear_about_us_c",
    "account_id",
    "created_ts",
    "close_date",
    "form_submission_date",
    "outbound_activity_ts",
    "sourced_month",
    "sales_call_count",
    "sales_text_count",
    "sales_email_count",
    "activity_score",
    "predicted_sales_amount",
    "annual_account_value",
    "advertising_cac",
    "inbound_salary_cac",
    "outbound_salary_cac",
    "total_cac",
)

OPPORTUNITY_FACT_COLUMNS = (
    "opportunity_id",
    "stage_name",
    "lost_reason_c",
    "closed_lost_notes_c",
    "business_issue_c",
    "how_did_you_hear_about_us_c",
    "account_id",
    "created_ts",
    "close_date",
)


def lead_features(leads_stg: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Staged leads with every lead-side column of the fact."""
    return (
        attribute_leads(leads_stg, skip_nulls)
        .transform(with_list_segments)
        .transform(with_account_value)
    )


def attach_opportunities(leads: DataFrame, opportunities_stg: DataFrame, key: str = "converted_opportunity_id") -> DataFrame:
    """Left lookup of the staged opportunity of every lead row, null keys kept out of the shuffle."""
    opps = opportunities_stg.select(*OPPORTUNITY_FACT_COLUMNS).where(F.col("opportunity_id").isNotNull())
    with_key = leads.where(F.col(key).isNotNull())
    without_key = leads.where(F.col(key).isNull())
    joined = with_key.join(opps, with_key[key] == opps["opportunity_id"], "left")
    opp_schema = {f.name: f.dataType for f in opportunities_stg.schema.fields}
    padded = without_key.select(
        "*", *[F.lit(None).cast(opp_schema[c]).alias(c) for c in OPPORTUNITY_FACT_COLUMNS]
    )
    return joined.unionByName(padded)


def assemble_fact(
    features: DataFrame, opportunities_stg: DataFrame, adv_stg: DataFrame, sal_stg: DataFrame
) -> DataFrame:
    """Cost shares and opportunity columns for lead rows that already carry their features.

    The cost denominators come from ``features`` itself, so it must hold every
    lead row of each sourced month it contains.
    """
    costed = allocate_costs(features, adv_stg, sal_stg)
    return attach_opportunities(costed, opportunities_stg).select(*FACT_COLUMNS)


def build_fact(
    leads_stg: DataFrame,
    opportunities_stg: DataFrame,
    adv_stg: DataFrame,
    sal_stg: DataFrame,
    skip_nulls: bool = False,
) -> DataFrame:
    """Assemble the 37-column fact from the four staged tables."""
    return assemble_fact(lead_features(leads_stg, skip_nulls), opportunities_stg, adv_stg, sal_stg)
