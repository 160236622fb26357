"""Reference SQL (DuckDB dialect) for the mart jobs, used to test them.

Each constant is a self-contained query over the four raw tables, registered
as views named ``leads``, ``opportunities``, ``expenses_advertising`` and
``expenses_salary_and_commissions``.  The SQL is written independently of the
Spark code: shares use exact integer arithmetic in millionths, ``least``
propagates null explicitly, regular expressions replace globally and
``trim`` removes spaces only.
"""

from __future__ import annotations

from salesmart.sources.raw import PREDICTED_SALES

_STAGE_LEADS = """
leads_stg AS (
    SELECT
        trim(lead_id, ' ') AS lead_id,
        trim(converted_opportunity_id, ' ') AS converted_opportunity_id,
        TRY_CAST(CASE WHEN regexp_matches(form_submission_date, '^00[0-9]{2}')
                      THEN '20' || substr(form_submission_date, 3)
                      ELSE form_submission_date END AS DATE) AS form_submission_date,
        sales_call_count, sales_text_count, sales_email_count,
        first_sales_call_date AS first_sales_call_ts,
        first_text_sent_date AS first_text_sent_ts,
        first_meeting_booked_date AS first_meeting_booked_ts,
        last_sales_call_date AS last_sales_call_ts,
        last_sales_activity_date AS last_sales_activity_ts,
        last_sales_email_date AS last_sales_email_ts,
        TRY_CAST(replace(regexp_replace(""" + PREDICTED_SALES + """, '[^0-9,]', '', 'g'), ',', '.')
                 AS DECIMAL(18,2)) AS predicted_sales_amount,
        trim(marketplaces_used, ' ') AS marketplaces_used_json,
        trim(online_ordering_used, ' ') AS online_ordering_used_json,
        trim(cuisine_types, ' ') AS cuisine_types_json,
        location_count, connected_with_decision_maker, status
    FROM leads
)"""

_STAGE_OPPORTUNITIES = """
opportunities_stg AS (
    SELECT DISTINCT
        trim(opportunity_id, ' ') AS opportunity_id,
        stage_name, lost_reason_c, closed_lost_notes_c, business_issue_c,
        how_did_you_hear_about_us_c, account_id,
        created_date AS created_ts, demo_time AS demo_ts, last_sales_call_date_time AS last_sales_call_ts,
        TRY_CAST(CASE WHEN regexp_matches(demo_set_date, '^00[0-9]{2}')
                      THEN '20' || substr(demo_set_date, 3) ELSE demo_set_date END AS DATE) AS demo_set_date,
        TRY_CAST(CASE WHEN regexp_matches(close_date, '^00[0-9]{2}')
                      THEN '20' || substr(close_date, 3) ELSE close_date END AS DATE) AS close_date
    FROM opportunities
)"""


def _month(col: str) -> str:
    # 'Jan-24' in any case -> 2024-01-01; anything else -> null.
    return (
        f"TRY_CAST(strptime('01-' || lower({col}), '%d-%b-%y') AS DATE)"
    )


def _amount(col: str) -> str:
    return f"TRY_CAST(replace(regexp_replace({col}, '[^0-9,]', '', 'g'), ',', '.') AS DECIMAL(18,2))"


def _currency(col: str) -> str:
    return f"trim(regexp_replace({col}, '[0-9,]', '', 'g'), ' ')"


_STAGE_ADVERTISING = f"""
expenses_advertising_stg AS (
    SELECT {_month('month')} AS month,
           {_currency('advertising')} AS currency,
           {_amount('advertising')} AS advertising_amount
    FROM expenses_advertising
)"""

_STAGE_SALARY = f"""
expenses_salary_commissions_stg AS (
    SELECT {_month('month')} AS month,
           {_currency('outbound_sales_team')} AS outbound_currency,
           {_amount('outbound_sales_team')} AS outbound_amount,
           {_currency('inbound_sales_team')} AS inbound_currency,
           {_amount('inbound_sales_team')} AS inbound_amount
    FROM expenses_salary_and_commissions
)"""


def _list_count(col: str) -> str:
    return (
        f"CAST(len(list_distinct(string_split(regexp_replace({col}, '[\\[\\]'']', '', 'g'), ','))) AS INTEGER)"
    )


_FACT = """
attributed AS (
    SELECT l.*,
        CASE WHEN form_submission_date IS NOT NULL THEN 'Inbound' ELSE 'Outbound' END AS sales_channel,
        CASE WHEN first_sales_call_ts IS NULL OR first_text_sent_ts IS NULL THEN NULL
             WHEN first_sales_call_ts <= first_text_sent_ts THEN first_sales_call_ts
             ELSE first_text_sent_ts END AS outbound_activity_ts,
        CAST(date_trunc('month', form_submission_date) AS DATE) AS inbound_month,
        coalesce(sales_call_count, 0) + coalesce(sales_text_count, 0) + coalesce(sales_email_count, 0)
            AS activity_score
    FROM leads_stg l
),
attributed2 AS (
    SELECT *,
        CAST(date_trunc('month', CAST(outbound_activity_ts AS DATE)) AS DATE) AS outbound_month,
        coalesce(inbound_month, CAST(date_trunc('month', CAST(outbound_activity_ts AS DATE)) AS DATE))
            AS sourced_month
    FROM attributed
),
adv_m AS (
    SELECT month, CAST(sum(advertising_amount) AS DECIMAL(18,2)) AS amt
    FROM expenses_advertising_stg WHERE month IS NOT NULL GROUP BY month
),
sal_m AS (
    SELECT month, CAST(sum(inbound_amount) AS DECIMAL(18,2)) AS in_amt,
           CAST(sum(outbound_amount) AS DECIMAL(18,2)) AS out_amt
    FROM expenses_salary_commissions_stg WHERE month IS NOT NULL GROUP BY month
),
totals AS (
    SELECT sales_channel, sourced_month, count(*) AS n, sum(activity_score) AS w
    FROM attributed2 WHERE sourced_month IS NOT NULL GROUP BY ALL
),
pools AS (
    SELECT t.sales_channel, t.sourced_month, t.n, t.w,
           CASE WHEN t.sales_channel = 'Inbound' THEN a.amt END AS adv_amt,
           CASE WHEN t.sales_channel = 'Inbound' THEN s.in_amt END AS in_amt,
           CASE WHEN t.sales_channel = 'Outbound' THEN s.out_amt END AS out_amt
    FROM totals t
    LEFT JOIN adv_m a ON a.month = t.sourced_month
    LEFT JOIN sal_m s ON s.month = t.sourced_month
),
costed AS (
    SELECT b.*,
        CASE WHEN b.lead_id IS NOT NULL AND p.adv_amt IS NOT NULL AND p.n > 0 THEN
            CAST(((2 * CAST(p.adv_amt * 100 AS HUGEINT) * 10000 + p.n) // (2 * p.n)) AS DECIMAL(38,0)) / 1000000
        ELSE 0 END AS adv_raw,
        CASE WHEN b.lead_id IS NOT NULL AND p.in_amt IS NOT NULL AND p.w > 0 THEN
            CAST(((2 * CAST(p.in_amt * 100 AS HUGEINT) * 10000 * b.activity_score + p.w) // (2 * p.w)) AS DECIMAL(38,0)) / 1000000
        ELSE 0 END AS in_raw,
        CASE WHEN b.lead_id IS NOT NULL AND p.out_amt IS NOT NULL AND p.w > 0 THEN
            CAST(((2 * CAST(p.out_amt * 100 AS HUGEINT) * 10000 * b.activity_score + p.w) // (2 * p.w)) AS DECIMAL(38,0)) / 1000000
        ELSE 0 END AS out_raw
    FROM attributed2 b
    LEFT JOIN pools p ON p.sales_channel = b.sales_channel AND p.sourced_month = b.sourced_month
),
fact AS (
    SELECT
        b.lead_id, b.sales_channel,
        b.marketplaces_used_json, b.online_ordering_used_json, b.cuisine_types_json,
        MARKETPLACES_COUNT AS marketplaces_count,
        CASE WHEN MARKETPLACES_COUNT = 1 THEN '1' WHEN MARKETPLACES_COUNT > 1 THEN '>1' ELSE 'None' END
            AS marketplaces_segment,
        ONLINE_COUNT AS online_ordering_count,
        CASE WHEN ONLINE_COUNT = 1 THEN '1' WHEN ONLINE_COUNT > 1 THEN '>1' ELSE 'None' END
            AS online_ordering_segment,
        CUISINE_COUNT AS cuisine_types_count,
        b.location_count,
        CASE WHEN b.location_count = 1 THEN '1'
             WHEN b.location_count BETWEEN 2 AND 5 THEN '1-5'
             WHEN b.location_count BETWEEN 6 AND 20 THEN '5-20'
             WHEN b.location_count BETWEEN 21 AND 100 THEN '20-100'
             ELSE '100+' END AS location_count_segment,
        b.connected_with_decision_maker, b.status, b.converted_opportunity_id,
        o.opportunity_id, o.stage_name, o.lost_reason_c, o.closed_lost_notes_c, o.business_issue_c,
        o.how_did_you_hear_about_us_c, o.account_id, o.created_ts, o.close_date,
        b.form_submission_date, b.outbound_activity_ts, b.sourced_month,
        b.sales_call_count, b.sales_text_count, b.sales_email_count, b.activity_score,
        b.predicted_sales_amount,
        CAST((b.predicted_sales_amount * 0.05 + 500) * 12 AS DECIMAL(25,4)) AS annual_account_value,
        CAST(b.adv_raw AS DECIMAL(38,6)) AS advertising_cac,
        CAST(b.in_raw AS DECIMAL(38,6)) AS inbound_salary_cac,
        CAST(b.out_raw AS DECIMAL(38,6)) AS outbound_salary_cac,
        CAST(b.adv_raw + b.in_raw + b.out_raw AS DECIMAL(38,6)) AS total_cac
    FROM costed b
    LEFT JOIN opportunities_stg o ON b.converted_opportunity_id = o.opportunity_id
)""".replace("MARKETPLACES_COUNT", _list_count("b.marketplaces_used_json")).replace(
    "ONLINE_COUNT", _list_count("b.online_ordering_used_json")
).replace("CUISINE_COUNT", _list_count("b.cuisine_types_json"))

MART_CTES = ",".join([_STAGE_LEADS, _STAGE_OPPORTUNITIES, _STAGE_ADVERTISING, _STAGE_SALARY, _FACT])

STAGE_LEADS_SQL = f"WITH {_STAGE_LEADS} SELECT * FROM leads_stg"
STAGE_OPPORTUNITIES_SQL = f"WITH {_STAGE_OPPORTUNITIES} SELECT * FROM opportunities_stg"
STAGE_EXPENSES_ADVERTISING_SQL = f"WITH {_STAGE_ADVERTISING} SELECT * FROM expenses_advertising_stg"
STAGE_EXPENSES_SALARY_SQL = f"WITH {_STAGE_SALARY} SELECT * FROM expenses_salary_commissions_stg"
LEAD_OPPORTUNITY_FACT_SQL = f"WITH {MART_CTES} SELECT * FROM fact"


def _bridge_sql(list_col: str, key: str, value: str) -> str:
    return f"""WITH {_STAGE_LEADS},
tokens AS (
    SELECT lead_id, unnest(string_split({list_col}, ',')) AS tok
    FROM leads_stg WHERE {list_col} IS NOT NULL
)
SELECT sha256(lead_id || trim(tok, ' ')) AS {key},
       lead_id,
       nullif(trim(regexp_replace(tok, '[\\[\\]'']', '', 'g'), ' '), '') AS {value}
FROM tokens"""


BRIDGE_LEAD_CUISINES_SQL = _bridge_sql("cuisine_types_json", "lead_cuisine_id", "cuisine")
BRIDGE_LEAD_MARKETPLACES_SQL = _bridge_sql("marketplaces_used_json", "lead_marketplace_id", "marketplace")
BRIDGE_LEAD_ONLINE_ORDERING_SQL = _bridge_sql(
    "online_ordering_used_json", "lead_online_ordering_id", "online_ordering"
)

_BASE = """
base AS (
    SELECT sales_channel, stage_name, sourced_month, location_count_segment,
           how_did_you_hear_about_us_c, marketplaces_count, online_ordering_segment,
           count(*) AS lead_total_count,
           count(*) FILTER (WHERE connected_with_decision_maker) AS lead_connected_count,
           count(*) FILTER (WHERE status = 'Converted') AS lead_converted_count,
           count(*) FILTER (WHERE stage_name = 'Closed Lost') AS lost_count,
           count(*) FILTER (WHERE stage_name = 'Closed Won') AS won_count,
           CAST(sum(CASE WHEN stage_name = 'Closed Won' THEN location_count ELSE 0 END) AS BIGINT) AS location_count,
           CAST(sum(CASE WHEN stage_name = 'Closed Won' THEN annual_account_value ELSE 0 END) AS DECIMAL(35,4))
               AS total_ltv,
           CAST(sum(total_cac) AS DECIMAL(38,6)) AS total_cac
    FROM fact
    WHERE sourced_month >= DATE '2024-01-01' AND sourced_month < DATE '2024-07-01'
    GROUP BY ALL
),
base2 AS (SELECT *, CAST(total_ltv - total_cac AS DECIMAL(38,6)) AS total_return FROM base)"""

FUNNEL_BASE_SQL = f"WITH {MART_CTES}, {_BASE} SELECT * FROM base2"


def _pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN CAST((200 * {num} + {den}) // (2 * {den}) AS BIGINT) || '%' END"


def _money(x: str) -> str:
    r = f"CAST(round({x}, 0) AS HUGEINT)"
    return f"CASE WHEN {r} < 0 THEN '-' ELSE '' END || '$' || format('{{:,d}}', abs({r}))"


def _report_sql(dims: list[str], channel: str | None) -> str:
    where = f"WHERE sales_channel = '{channel}'" if channel else ""
    dim_list = ", ".join(dims)
    order = ", ".join(f"{d} ASC NULLS LAST" for d in dims)
    return f"""WITH {MART_CTES}, {_BASE},
rolled AS (
    SELECT {dim_list},
           CAST(sum(lead_total_count) AS BIGINT) AS t, CAST(sum(lead_connected_count) AS BIGINT) AS c,
           CAST(sum(lead_converted_count) AS BIGINT) AS v, CAST(sum(won_count) AS BIGINT) AS w,
           sum(total_cac) AS cac, sum(total_return) AS ret
    FROM base2 {where} GROUP BY ALL
)
SELECT {dim_list},
       format('{{:,d}}', t) AS lead_total_count,
       {_pct('c', 't')} AS lead_connected_rate,
       {_pct('v', 'c')} AS lead_converted_rate,
       format('{{:,d}}', w) AS won_count,
       {_pct('w', 'v')} AS won_rate,
       {_pct('w', 't')} AS lead_won_rate,
       {_money('cac')} AS total_cac,
       {_money('ret')} AS total_return,
       CASE WHEN cac <> 0 THEN CAST(round(ret * 100 / cac, 0) AS BIGINT) || '%' END AS return_rate
FROM rolled ORDER BY {order}"""


REPORT_CHANNEL_RETURN_SQL = _report_sql(["sales_channel"], None)
REPORT_LOCATION_COUNT_RETURN_SQL = _report_sql(["sales_channel", "location_count_segment"], "Inbound")
REPORT_MARKETPLACES_COUNT_RETURN_SQL = _report_sql(["sales_channel", "marketplaces_count"], "Inbound")
REPORT_ONLINE_ORDERING_RETURN_SQL = _report_sql(["sales_channel", "online_ordering_segment"], "Inbound")
REPORT_RETURN_BY_SOURCED_MONTH_SQL = _report_sql(["sales_channel", "sourced_month"], None)
REPORT_RETURN_BY_HEARD_ABOUT_SQL = _report_sql(["sales_channel", "how_did_you_hear_about_us_c"], None)

# Job name -> reference SQL.
REFERENCE_SQL = {
    "stage_leads": STAGE_LEADS_SQL,
    "stage_opportunities": STAGE_OPPORTUNITIES_SQL,
    "stage_expenses_advertising": STAGE_EXPENSES_ADVERTISING_SQL,
    "stage_expenses_salary": STAGE_EXPENSES_SALARY_SQL,
    "bridge_lead_cuisines": BRIDGE_LEAD_CUISINES_SQL,
    "bridge_lead_marketplaces": BRIDGE_LEAD_MARKETPLACES_SQL,
    "bridge_lead_online_ordering": BRIDGE_LEAD_ONLINE_ORDERING_SQL,
    "build_lead_opportunity_fact": LEAD_OPPORTUNITY_FACT_SQL,
    "funnel_base": FUNNEL_BASE_SQL,
    "report_channel_return": REPORT_CHANNEL_RETURN_SQL,
    "report_location_count_return": REPORT_LOCATION_COUNT_RETURN_SQL,
    "report_marketplaces_count_return": REPORT_MARKETPLACES_COUNT_RETURN_SQL,
    "report_online_ordering_return": REPORT_ONLINE_ORDERING_RETURN_SQL,
    "report_return_by_sourced_month": REPORT_RETURN_BY_SOURCED_MONTH_SQL,
    "report_return_by_heard_about": REPORT_RETURN_BY_HEARD_ABOUT_SQL,
}
