"""Reference SQL (DuckDB dialect) for the single-operator and composite jobs.

Built on the mart CTEs of ``mart_sql``; each constant states one job's rows
independently of the Spark code, and the tests compare the two.
"""

from __future__ import annotations

from salesmart.plans.mart_sql import MART_CTES, REFERENCE_SQL as MART_SQL, _amount, _month, _list_count
from salesmart.sources.raw import PREDICTED_SALES

_TRIM_ID = "trim(lead_id, ' ')"
_BARE = "regexp_replace({c}, '[\\[\\]'']', '', 'g')"


def _with(extra: str, select: str) -> str:
    return f"WITH {MART_CTES}{(', ' + extra) if extra else ''} {select}"


_TOKENS = "tokens AS (SELECT lead_id, unnest(string_split(cuisine_types_json, ',')) AS token FROM leads_stg " \
          "WHERE cuisine_types_json IS NOT NULL)"
_INBOUND_MONTHS = "inb AS (SELECT lead_id, inbound_month, activity_score FROM attributed2 WHERE sales_channel = 'Inbound')"
_WON_LTV = "CASE WHEN stage_name = 'Closed Won' THEN annual_account_value ELSE 0 END"

REFERENCE_SQL: dict[str, str] = {
    "scan_table": "SELECT * FROM leads",
    "project_rename": f"""SELECT {_TRIM_ID} AS lead_id, first_sales_call_date AS first_sales_call_ts,
       first_text_sent_date AS first_text_sent_ts, first_meeting_booked_date AS first_meeting_booked_ts,
       last_sales_call_date AS last_sales_call_ts, last_sales_activity_date AS last_sales_activity_ts,
       last_sales_email_date AS last_sales_email_ts FROM leads""",
    "predicate_null": _with(
        "",
        """SELECT lead_id, form_submission_date IS NULL AS no_form_date,
       converted_opportunity_id IS NOT NULL AS has_opportunity_id, first_sales_call_ts IS NOT NULL AS has_first_call
FROM leads_stg""",
    ),
    "predicate_between": _with(
        "",
        """SELECT lead_id, location_count, location_count BETWEEN 2 AND 5 AS small,
       location_count BETWEEN 6 AND 20 AS medium, location_count BETWEEN 21 AND 100 AS large FROM leads_stg""",
    ),
    "predicate_like": f"SELECT {_TRIM_ID} AS lead_id, form_submission_date FROM leads WHERE form_submission_date LIKE '00%'",
    "predicate_compare": _with(
        "",
        """SELECT lead_id, activity_score > 3 AS busy, location_count >= 5 AS chain,
       connected_with_decision_maker = TRUE AS connected,
       sourced_month >= DATE '2024-01-01' AND sourced_month < DATE '2024-07-01' AS in_period FROM fact""",
    ),
    "filter_date_range": _with(
        "",
        "SELECT lead_id, sales_channel, sourced_month FROM fact "
        "WHERE sourced_month >= DATE '2024-01-01' AND sourced_month < DATE '2024-07-01'",
    ),
    "filter_equals": _with("", "SELECT lead_id, sales_channel, sourced_month FROM fact WHERE sales_channel = 'Inbound'"),
    "case_when": _with(
        "",
        """SELECT lead_id, sales_channel, location_count,
       CASE WHEN location_count = 1 THEN '1' WHEN location_count BETWEEN 2 AND 5 THEN '1-5'
            WHEN location_count BETWEEN 6 AND 20 THEN '5-20' WHEN location_count BETWEEN 21 AND 100 THEN '20-100'
            ELSE '100+' END AS location_count_segment
FROM attributed2""",
    ),
    "fn_trim": f"SELECT lead_id AS raw_lead_id, {_TRIM_ID} AS lead_id FROM leads",
    "fn_regexp_substr": f"""SELECT {_TRIM_ID} AS lead_id, form_submission_date,
       CASE WHEN regexp_matches(form_submission_date, '^[0-9]{{4}}') THEN regexp_extract(form_submission_date, '^[0-9]{{4}}')
       END AS year_digits FROM leads""",
    "fn_regexp_replace": f"""SELECT {_TRIM_ID} AS lead_id, regexp_replace(form_submission_date, '^00', '20') AS century_fixed,
       regexp_replace({PREDICTED_SALES}, '[^0-9,]', '', 'g') AS money_digits,
       regexp_replace({PREDICTED_SALES}, '[0-9,]', '', 'g') AS money_label,
       {_BARE.format(c='cuisine_types')} AS list_bare FROM leads""",
    "fn_replace": f"""SELECT {_TRIM_ID} AS lead_id,
       replace(regexp_replace({PREDICTED_SALES}, '[^0-9,]', '', 'g'), ',', '.') AS amount_text FROM leads""",
    "fn_cast": f"""SELECT {_TRIM_ID} AS lead_id,
       TRY_CAST(CASE WHEN regexp_matches(form_submission_date, '^00[0-9]{{2}}')
                     THEN '20' || substr(form_submission_date, 3) ELSE form_submission_date END AS DATE)
           AS form_submission_date,
       {_amount(PREDICTED_SALES)} AS amount FROM leads""",
    "fn_to_date": f"""SELECT month AS label, {_month('month')} AS month FROM expenses_advertising
UNION ALL SELECT month, {_month('month')} FROM expenses_salary_and_commissions""",
    "fn_concat": _with(_TOKENS, "SELECT lead_id, token, lead_id || trim(token, ' ') AS key_text FROM tokens"),
    "fn_sha2": _with(_TOKENS, "SELECT lead_id, token, sha256(lead_id || trim(token, ' ')) AS key FROM tokens"),
    "fn_nullif": _with(
        _TOKENS,
        f"SELECT lead_id, token, nullif(trim({_BARE.format(c='token')}, ' '), '') AS value FROM tokens",
    ),
    "join_lateral_flatten": _with(_TOKENS, "SELECT lead_id, token FROM tokens"),
    "fn_array_size": _with("", f"SELECT lead_id, {_list_count('cuisine_types_json')} AS n FROM leads_stg"),
    "fn_date_trunc_month": _with("", "SELECT lead_id, inbound_month, outbound_month FROM attributed2"),
    "fn_least": _with(
        "", "SELECT lead_id, first_sales_call_ts, first_text_sent_ts, outbound_activity_ts FROM attributed2"
    ),
    "fn_coalesce": _with("", "SELECT lead_id, inbound_month, outbound_month, sourced_month FROM attributed2"),
    "fn_arithmetic": _with(
        "",
        """SELECT lead_id, activity_score, predicted_sales_amount,
       CAST((predicted_sales_amount * 0.05 + 500) * 12 AS DECIMAL(25,4)) AS annual_account_value
FROM attributed2""",
    ),
    "group_by_all_count": _with("", "SELECT sales_channel, status, count(*) AS n FROM attributed2 GROUP BY ALL"),
    "conditional_count": _with(
        "",
        """SELECT sales_channel, count(*) FILTER (WHERE connected_with_decision_maker) AS connected,
       count(*) FILTER (WHERE status = 'Converted') AS converted FROM attributed2 GROUP BY ALL""",
    ),
    "conditional_sum": _with("", f"SELECT sales_channel, sum({_WON_LTV}) AS won_value FROM fact GROUP BY ALL"),
    "sum_difference": _with(
        "", f"SELECT sales_channel, sum({_WON_LTV}) - sum(total_cac) AS total_return FROM fact GROUP BY ALL"
    ),
    "group_having": _with("", "SELECT lead_id, count(*) AS n FROM leads_stg GROUP BY lead_id HAVING count(*) > 1"),
    "window_partition_count": _with(
        _INBOUND_MONTHS,
        "SELECT lead_id, inbound_month, count(*) OVER (PARTITION BY inbound_month) AS month_rows FROM inb",
    ),
    "window_partition_sum": _with(
        _INBOUND_MONTHS,
        "SELECT lead_id, inbound_month, activity_score, sum(activity_score) OVER (PARTITION BY inbound_month) "
        "AS month_activity FROM inb",
    ),
    "join_inner_month": _with(
        "",
        """SELECT b.lead_id, a.month, a.advertising_amount FROM attributed2 b
JOIN expenses_advertising_stg a ON a.month = b.inbound_month WHERE b.sales_channel = 'Inbound'""",
    ),
    "distinct_window_count": _with(
        "",
        """SELECT DISTINCT a.month, a.advertising_amount, count(*) OVER (PARTITION BY a.month) AS total_inbound_leads
FROM expenses_advertising_stg a JOIN attributed2 b ON a.month = b.inbound_month AND b.sales_channel = 'Inbound'""",
    ),
    "join_left_lookup": _with(
        "",
        """SELECT l.lead_id, l.converted_opportunity_id, o.opportunity_id, o.stage_name
FROM leads_stg l LEFT JOIN opportunities_stg o ON l.converted_opportunity_id = o.opportunity_id""",
    ),
    "repair_century_dates": _with(
        "",
        """SELECT 'leads' AS source_table, trim(lead_id, ' ') AS record_id, 'form_submission_date' AS source_column,
       form_submission_date AS raw_value,
       TRY_CAST(CASE WHEN regexp_matches(form_submission_date, '^00[0-9]{2}') THEN '20' || substr(form_submission_date, 3)
                     ELSE form_submission_date END AS DATE) AS repaired_date FROM leads
UNION ALL
SELECT 'opportunities', trim(opportunity_id, ' '), 'demo_set_date', demo_set_date,
       TRY_CAST(CASE WHEN regexp_matches(demo_set_date, '^00[0-9]{2}') THEN '20' || substr(demo_set_date, 3)
                     ELSE demo_set_date END AS DATE) FROM opportunities
UNION ALL
SELECT 'opportunities', trim(opportunity_id, ' '), 'close_date', close_date,
       TRY_CAST(CASE WHEN regexp_matches(close_date, '^00[0-9]{2}') THEN '20' || substr(close_date, 3)
                     ELSE close_date END AS DATE) FROM opportunities""",
    ),
    "clean_money_amounts": f"""SELECT 'leads' AS source_table, trim(lead_id, ' ') AS record_id,
       '{PREDICTED_SALES}' AS source_column, {PREDICTED_SALES} AS raw_value,
       {_amount(PREDICTED_SALES)} AS amount FROM leads
UNION ALL SELECT 'expenses_advertising', month, 'advertising', advertising, {_amount('advertising')}
FROM expenses_advertising
UNION ALL SELECT 'expenses_salary_and_commissions', month, 'outbound_sales_team', outbound_sales_team,
       {_amount('outbound_sales_team')} FROM expenses_salary_and_commissions
UNION ALL SELECT 'expenses_salary_and_commissions', month, 'inbound_sales_team', inbound_sales_team,
       {_amount('inbound_sales_team')} FROM expenses_salary_and_commissions""",
    "normalize_month_labels": f"""SELECT 'expenses_advertising' AS source_table, month AS label, {_month('month')} AS month
FROM expenses_advertising
UNION ALL SELECT 'expenses_salary_and_commissions', month, {_month('month')} FROM expenses_salary_and_commissions""",
    "attribute_channel": _with("", "SELECT lead_id, form_submission_date, sales_channel FROM attributed2"),
    "attribute_sourced_month": _with(
        "", "SELECT lead_id, sales_channel, outbound_activity_ts, sourced_month FROM attributed2"
    ),
    "score_activity": _with("", "SELECT lead_id, activity_score FROM attributed2"),
    "value_accounts": _with(
        "",
        """SELECT lead_id, predicted_sales_amount,
       CAST((predicted_sales_amount * 0.05 + 500) * 12 AS DECIMAL(25,4)) AS annual_account_value
FROM leads_stg""",
    ),
    "allocate_equal": _with(
        "", "SELECT lead_id, sales_channel, sourced_month, CAST(adv_raw AS DECIMAL(38,6)) AS advertising_cac FROM costed"
    ),
    "allocate_weighted": _with(
        "",
        """SELECT lead_id, sales_channel, sourced_month, activity_score,
       CAST(in_raw AS DECIMAL(38,6)) AS inbound_salary_cac, CAST(out_raw AS DECIMAL(38,6)) AS outbound_salary_cac
FROM costed""",
    ),
    "find_duplicate_keys": """SELECT trim(opportunity_id, ' ') AS opportunity_id, count(*) AS n FROM opportunities
GROUP BY 1 HAVING count(*) > 1""",
}

# The same SQL under the names of the models and operators that share a job.
REFERENCE_SQL["leads_stg"] = MART_SQL["stage_leads"]
REFERENCE_SQL["materialize_full_refresh"] = MART_SQL["stage_leads"]
REFERENCE_SQL["opportunities_stg"] = MART_SQL["stage_opportunities"]
REFERENCE_SQL["distinct_rows"] = MART_SQL["stage_opportunities"]
REFERENCE_SQL["publish_view"] = MART_SQL["stage_opportunities"]
REFERENCE_SQL["expenses_advertising_stg"] = MART_SQL["stage_expenses_advertising"]
REFERENCE_SQL["expenses_salary_commissions_stg"] = MART_SQL["stage_expenses_salary"]
REFERENCE_SQL["lead_cuisines_stg"] = MART_SQL["bridge_lead_cuisines"]
REFERENCE_SQL["lead_marketplaces_stg"] = MART_SQL["bridge_lead_marketplaces"]
REFERENCE_SQL["lead_online_ordering_stg"] = MART_SQL["bridge_lead_online_ordering"]
REFERENCE_SQL["f_lead_opportunity"] = MART_SQL["build_lead_opportunity_fact"]
REFERENCE_SQL["channel_return_v"] = MART_SQL["report_channel_return"]
REFERENCE_SQL["format_report"] = MART_SQL["report_channel_return"]
REFERENCE_SQL["read_back"] = MART_SQL["report_channel_return"]
REFERENCE_SQL["location_count_return_v"] = MART_SQL["report_location_count_return"]
REFERENCE_SQL["marketplaces_count_return_v"] = MART_SQL["report_marketplaces_count_return"]
REFERENCE_SQL["online_ordering_return_v"] = MART_SQL["report_online_ordering_return"]
