"""Reference SQL (DuckDB dialect) for analysis jobs whose result SQL states exactly.

Each query builds on the mart CTEs of ``mart_sql`` (staged tables, cost
shares and fact) over the raw tables registered as views.  Written
independently of the Spark code, they are compared with the Spark jobs in the
tests.
"""

from __future__ import annotations

from salesmart.plans.mart_sql import _BASE, MART_CTES, _list_count

_W = MART_CTES


def _with(extra: str, select: str) -> str:
    return f"WITH {_W}{(', ' + extra) if extra else ''} {select}"


_PERIOD = "sourced_month >= DATE '2024-01-01' AND sourced_month < DATE '2024-07-01'"
_NAME = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def _bridge_names(list_col: str) -> str:
    name = _NAME.format(c="nullif(trim(regexp_replace(tok, '[\\[\\]'']', '', 'g'), ' '), '')")
    return f"""names AS (
    SELECT DISTINCT lead_id, name FROM (
        SELECT lead_id, {name} AS name
        FROM (SELECT lead_id, unnest(string_split({list_col}, ',')) AS tok FROM leads_stg
              WHERE {list_col} IS NOT NULL)
    ) WHERE lead_id IS NOT NULL AND name IS NOT NULL
)"""


def _conversion(list_col: str, out: str) -> str:
    return _with(
        _bridge_names(list_col)
        + """, outcomes AS (
    SELECT lead_id, bool_or(status = 'Converted') AS conv, bool_or(stage_name = 'Closed Won') AS won
    FROM fact WHERE lead_id IS NOT NULL GROUP BY lead_id
)""",
        f"""SELECT n.name AS {out}, count(*) AS leads,
       count(*) FILTER (WHERE o.conv) AS converted_leads,
       count(*) FILTER (WHERE o.won) AS won_leads,
       count(*) FILTER (WHERE o.won) / count(*) AS win_rate
FROM names n LEFT JOIN outcomes o USING (lead_id) GROUP BY n.name""",
    )


_EXPENSES_LONG = """long AS (
    SELECT month, 'advertising' AS pool, currency, advertising_amount AS amount FROM expenses_advertising_stg
    UNION ALL SELECT month, 'inbound_salary', inbound_currency, inbound_amount FROM expenses_salary_commissions_stg
    UNION ALL SELECT month, 'outbound_salary', outbound_currency, outbound_amount FROM expenses_salary_commissions_stg
)"""

_BASE_SUMS = """
rolled AS (
    SELECT sales_channel,
           CAST(sum(lead_total_count) AS BIGINT) AS lead_total_count,
           CAST(sum(lead_connected_count) AS BIGINT) AS lead_connected_count,
           CAST(sum(lead_converted_count) AS BIGINT) AS lead_converted_count,
           CAST(sum(lost_count) AS BIGINT) AS lost_count,
           CAST(sum(won_count) AS BIGINT) AS won_count,
           CAST(sum(location_count) AS BIGINT) AS location_count,
           CAST(sum(total_ltv) AS DECIMAL(38,4)) AS total_ltv,
           CAST(sum(total_cac) AS DECIMAL(38,6)) AS total_cac,
           CAST(sum(total_return) AS DECIMAL(38,6)) AS total_return
    FROM base2 GROUP BY sales_channel
)"""


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN 100.0 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def _base():
    return _BASE.strip()


REFERENCE_SQL: dict[str, str] = {
    "lead_sourcing_attribution": _with(
        "",
        """SELECT lead_id, sales_channel, form_submission_date, outbound_activity_ts, inbound_month, outbound_month,
       sourced_month, activity_score FROM attributed2""",
    ),
    "lead_list_segments": _with(
        "",
        f"""SELECT lead_id,
       {_list_count('marketplaces_used_json')} AS marketplaces_count,
       CASE WHEN {_list_count('marketplaces_used_json')} = 1 THEN '1'
            WHEN {_list_count('marketplaces_used_json')} > 1 THEN '>1' ELSE 'None' END AS marketplaces_segment,
       {_list_count('online_ordering_used_json')} AS online_ordering_count,
       CASE WHEN {_list_count('online_ordering_used_json')} = 1 THEN '1'
            WHEN {_list_count('online_ordering_used_json')} > 1 THEN '>1' ELSE 'None' END AS online_ordering_segment,
       {_list_count('cuisine_types_json')} AS cuisine_types_count,
       location_count,
       CASE WHEN location_count = 1 THEN '1' WHEN location_count BETWEEN 2 AND 5 THEN '1-5'
            WHEN location_count BETWEEN 6 AND 20 THEN '5-20' WHEN location_count BETWEEN 21 AND 100 THEN '20-100'
            ELSE '100+' END AS location_count_segment
FROM leads_stg""",
    ),
    "cac_allocation": _with(
        "",
        """SELECT lead_id, sales_channel, sourced_month, activity_score,
       CAST(adv_raw AS DECIMAL(38,6)) AS advertising_cac, CAST(in_raw AS DECIMAL(38,6)) AS inbound_salary_cac,
       CAST(out_raw AS DECIMAL(38,6)) AS outbound_salary_cac,
       CAST(adv_raw + in_raw + out_raw AS DECIMAL(38,6)) AS total_cac
FROM costed""",
    ),
    "monthly_cac_by_channel": _with(
        "",
        """SELECT sales_channel, sourced_month, count(*) AS lead_rows,
       count(*) FILTER (WHERE stage_name = 'Closed Won') AS won_count,
       CAST(sum(total_cac) AS DECIMAL(38,6)) AS total_cac,
       CAST(sum(total_cac) AS DOUBLE) / count(*) AS cac_per_lead,
       CASE WHEN count(*) FILTER (WHERE stage_name = 'Closed Won') > 0
            THEN CAST(sum(total_cac) AS DOUBLE) / count(*) FILTER (WHERE stage_name = 'Closed Won') END AS cac_per_won
FROM fact WHERE sourced_month IS NOT NULL GROUP BY sales_channel, sourced_month""",
    ),
    "channel_mix_share": _with(
        "c AS (SELECT sourced_month, sales_channel, count(*) AS lead_rows FROM attributed2 "
        "WHERE sourced_month IS NOT NULL GROUP BY ALL)",
        "SELECT sourced_month, sales_channel, lead_rows, lead_rows / sum(lead_rows) OVER (PARTITION BY sourced_month) "
        "AS share FROM c",
    ),
    "payback_months_by_channel": _with(
        f"""p AS (
    SELECT sales_channel, CAST(sum(total_cac) AS DECIMAL(38,6)) AS total_cac,
           CAST(coalesce(sum(annual_account_value) FILTER (WHERE stage_name = 'Closed Won'), 0) AS DECIMAL(38,4))
               AS won_annual_value
    FROM fact WHERE {_PERIOD} GROUP BY sales_channel
)""",
        """SELECT sales_channel, total_cac, won_annual_value,
       CASE WHEN won_annual_value <> 0 THEN 12 * CAST(total_cac AS DOUBLE) / CAST(won_annual_value AS DOUBLE) END
           AS payback_months FROM p""",
    ),
    "report_exclusions": _with(
        "",
        """SELECT sales_channel,
       CASE WHEN sourced_month IS NULL THEN 'no_month' WHEN sourced_month < DATE '2024-01-01' THEN 'before_period'
            WHEN sourced_month >= DATE '2024-07-01' THEN 'after_period' ELSE 'in_period' END AS reason,
       count(*) AS fact_rows, CAST(sum(total_cac) AS DECIMAL(38,6)) AS total_cac
FROM fact GROUP BY ALL""",
    ),
    "expenses_long": _with(_EXPENSES_LONG, "SELECT * FROM long"),
    "monthly_spend_trend": _with(
        _EXPENSES_LONG,
        """SELECT month, pool, amount, lag(amount) OVER w AS prev_amount,
       CAST(amount - lag(amount) OVER w AS DECIMAL(19,2)) AS change,
       CAST(sum(amount) OVER (PARTITION BY pool ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(28,2)) AS cumulative_amount
FROM long WINDOW w AS (PARTITION BY pool ORDER BY month)""",
    ),
    "unallocated_spend": _with(
        _EXPENSES_LONG
        + """, given AS (
    SELECT sourced_month AS month, 'advertising' AS pool, count(*) AS n, sum(adv_raw) AS a
    FROM costed WHERE sales_channel = 'Inbound' AND sourced_month IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT sourced_month, 'inbound_salary', count(*), sum(in_raw)
    FROM costed WHERE sales_channel = 'Inbound' AND sourced_month IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT sourced_month, 'outbound_salary', count(*), sum(out_raw)
    FROM costed WHERE sales_channel = 'Outbound' AND sourced_month IS NOT NULL GROUP BY ALL
)""",
        """SELECT l.month, l.pool, l.amount, CAST(coalesce(g.n, 0) AS BIGINT) AS lead_rows,
       CAST(coalesce(g.a, 0) AS DECIMAL(38,6)) AS allocated,
       CAST(l.amount - CAST(coalesce(g.a, 0) AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS unallocated
FROM long l LEFT JOIN given g ON g.month = l.month AND g.pool = l.pool""",
    ),
    "funnel_return_numeric": _with(
        _base() + "," + _BASE_SUMS,
        f"""SELECT *, {_rate('lead_connected_count', 'lead_total_count')} AS lead_connected_rate,
       {_rate('lead_converted_count', 'lead_connected_count')} AS lead_converted_rate,
       {_rate('won_count', 'lead_converted_count')} AS won_rate,
       {_rate('won_count', 'lead_total_count')} AS lead_won_rate,
       {_rate('total_return', 'total_cac')} AS return_rate
FROM rolled""",
    ),
    "funnel_rollup": _with(
        _base(),
        f"""SELECT CASE GROUPING(sales_channel, sourced_month) WHEN 0 THEN 'month' WHEN 1 THEN 'channel' ELSE 'all' END
           AS level,
       sales_channel, sourced_month, CAST(sum(lead_total_count) AS BIGINT) AS lead_total_count,
       CAST(sum(won_count) AS BIGINT) AS won_count, CAST(sum(total_cac) AS DECIMAL(38,6)) AS total_cac,
       CAST(sum(total_return) AS DECIMAL(38,6)) AS total_return,
       {_rate('sum(total_return)', 'sum(total_cac)')} AS return_rate
FROM base2 GROUP BY ROLLUP (sales_channel, sourced_month)""",
    ),
    "segment_cube": _with(
        _base(),
        f"""SELECT location_count_segment, online_ordering_segment,
       GROUPING(location_count_segment) = 1 AS location_all, GROUPING(online_ordering_segment) = 1 AS ordering_all,
       CAST(sum(lead_total_count) AS BIGINT) AS lead_total_count, CAST(sum(won_count) AS BIGINT) AS won_count,
       CAST(sum(total_cac) AS DECIMAL(38,6)) AS total_cac, CAST(sum(total_return) AS DECIMAL(38,6)) AS total_return,
       {_rate('sum(total_return)', 'sum(total_cac)')} AS return_rate
FROM base2 WHERE sales_channel = 'Inbound' GROUP BY CUBE (location_count_segment, online_ordering_segment)""",
    ),
    "win_rate_by_activity_band": _with(
        "",
        """SELECT sales_channel,
       CASE WHEN activity_score = 0 THEN '0' WHEN activity_score BETWEEN 1 AND 2 THEN '1-2'
            WHEN activity_score BETWEEN 3 AND 5 THEN '3-5' WHEN activity_score BETWEEN 6 AND 10 THEN '6-10'
            WHEN activity_score >= 11 THEN '11+' END AS activity_band,
       count(*) AS closed_rows, count(*) FILTER (WHERE stage_name = 'Closed Won') AS won_rows,
       count(*) FILTER (WHERE stage_name = 'Closed Won') / count(*) AS win_rate
FROM fact WHERE stage_name IN ('Closed Won', 'Closed Lost') GROUP BY ALL""",
    ),
    "cohort_close_curve": _with(
        """sizes AS (SELECT sourced_month AS cohort_month, count(*) AS cohort_leads FROM fact
          WHERE sourced_month IS NOT NULL GROUP BY 1),
won AS (
    SELECT sourced_month AS cohort_month,
           greatest((year(close_date) * 12 + month(close_date)) - (year(sourced_month) * 12 + month(sourced_month)), 0)
               AS m
    FROM fact WHERE sourced_month IS NOT NULL AND stage_name = 'Closed Won' AND close_date IS NOT NULL
),
grid AS (SELECT cohort_month, unnest(range(0, max(m) + 1)) AS months_to_close FROM won GROUP BY cohort_month),
per AS (SELECT cohort_month, m AS months_to_close, count(*) AS c FROM won GROUP BY ALL)""",
        """SELECT g.cohort_month, CAST(g.months_to_close AS INTEGER) AS months_to_close, s.cohort_leads,
       CAST(coalesce(p.c, 0) AS BIGINT) AS won_in_month,
       CAST(sum(coalesce(p.c, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.months_to_close) AS BIGINT)
           AS cumulative_won,
       sum(coalesce(p.c, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.months_to_close) / s.cohort_leads
           AS cumulative_win_rate
FROM grid g JOIN sizes s USING (cohort_month)
LEFT JOIN per p ON p.cohort_month = g.cohort_month AND p.months_to_close = g.months_to_close""",
    ),
    "top_accounts_by_won_value": _with(
        """a AS (SELECT account_id, count(*) AS won_rows,
                CAST(coalesce(sum(annual_account_value), 0) AS DECIMAL(38,4)) AS won_value
         FROM fact WHERE stage_name = 'Closed Won' AND account_id IS NOT NULL GROUP BY account_id)""",
        """SELECT CAST(row_number() OVER (ORDER BY won_value DESC, account_id) AS INTEGER) AS rank, account_id,
       won_rows, won_value FROM a ORDER BY won_value DESC, account_id LIMIT 20""",
    ),
    "first_touch_lag": _with(
        """lags AS (SELECT sourced_month,
                   date_diff('day', form_submission_date, CAST(first_sales_call_ts AS DATE)) AS lag
            FROM attributed2 WHERE sales_channel = 'Inbound'),
ranked AS (SELECT sourced_month, lag, row_number() OVER (PARTITION BY sourced_month ORDER BY lag) AS rn,
                  count(*) OVER (PARTITION BY sourced_month) AS n
           FROM lags WHERE lag IS NOT NULL),
med AS (SELECT sourced_month, lag AS median_lag_days FROM ranked WHERE rn = (n + 1) // 2)""",
        """SELECT l.sourced_month, count(*) AS inbound_rows, count(l.lag) AS called_rows,
       CASE WHEN count(l.lag) > 0 THEN count(*) FILTER (WHERE l.lag <= 0) / count(l.lag) END AS same_day_share,
       CASE WHEN count(l.lag) > 0 THEN count(*) FILTER (WHERE l.lag <= 1) / count(l.lag) END
           AS within_one_day_share,
       CAST(any_value(m.median_lag_days) AS INTEGER) AS median_lag_days
FROM lags l LEFT JOIN med m USING (sourced_month) GROUP BY l.sourced_month""",
    ),
    "stale_working_leads": _with(
        "",
        """SELECT lead_id, status, last_sales_activity_ts,
       CAST(date_diff('day', CAST(last_sales_activity_ts AS DATE), DATE '2024-09-30') AS INTEGER) AS days_idle
FROM leads_stg
WHERE lead_id IS NOT NULL AND status IS DISTINCT FROM 'Converted'
  AND (last_sales_activity_ts IS NULL OR last_sales_activity_ts < TIMESTAMP '2024-08-31 00:00:00')""",
    ),
    "cuisine_conversion": _conversion("cuisine_types_json", "cuisine"),
    "marketplace_conversion": _conversion("marketplaces_used_json", "marketplace"),
    "online_ordering_conversion": _conversion("online_ordering_used_json", "online_ordering"),
    "cuisine_pair_cooccurrence": _with(
        _bridge_names("cuisine_types_json"),
        """SELECT a.name AS cuisine_a, b.name AS cuisine_b, count(DISTINCT a.lead_id) AS lead_count
FROM names a JOIN names b ON a.lead_id = b.lead_id AND a.name < b.name GROUP BY ALL""",
    ),
    "lost_reason_breakdown": _with(
        "",
        """SELECT lost_reason_c, count(*) AS lost_rows, count(*) / sum(count(*)) OVER () AS share
FROM opportunities_stg WHERE stage_name = 'Closed Lost' GROUP BY lost_reason_c""",
    ),
    "sales_cycle_by_stage": _with(
        """c AS (SELECT stage_name, date_diff('day', CAST(created_ts AS DATE), close_date) AS d
      FROM opportunities_stg WHERE stage_name IN ('Closed Won', 'Closed Lost')
        AND created_ts IS NOT NULL AND close_date IS NOT NULL),
r AS (SELECT stage_name, d, row_number() OVER (PARTITION BY stage_name ORDER BY d) AS rn,
             count(*) OVER (PARTITION BY stage_name) AS n FROM c)""",
        """SELECT c.stage_name, count(*) AS closed_rows, avg(c.d) AS avg_cycle_days,
       CAST(any_value(m.d) AS BIGINT) AS median_cycle_days
FROM c JOIN (SELECT stage_name, d FROM r WHERE rn = (n + 1) // 2) m USING (stage_name) GROUP BY c.stage_name""",
    ),
    "demo_funnel_by_month": _with(
        """o AS (SELECT CAST(date_trunc('month', CAST(created_ts AS DATE)) AS DATE) AS created_month, opportunity_id,
             bool_or(demo_set_date IS NOT NULL) AS s, bool_or(demo_ts IS NOT NULL) AS h,
             bool_or(stage_name = 'Closed Won') AS w
      FROM opportunities_stg WHERE created_ts IS NOT NULL AND opportunity_id IS NOT NULL GROUP BY ALL)""",
        """SELECT created_month, count(*) AS opportunities, count(*) FILTER (WHERE s) AS demo_set,
       count(*) FILTER (WHERE h) AS demo_held, count(*) FILTER (WHERE w) AS won FROM o GROUP BY created_month""",
    ),
    "open_opportunity_aging": _with(
        """a AS (SELECT stage_name, date_diff('day', CAST(created_ts AS DATE), DATE '2024-09-30') AS age
      FROM opportunities_stg WHERE created_ts IS NOT NULL
        AND (stage_name IS NULL OR stage_name NOT IN ('Closed Won', 'Closed Lost')))""",
        """SELECT stage_name, CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
                          WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_band, count(*) AS open_rows
FROM a GROUP BY ALL""",
    ),
    "check_fact_fanout": _with("", "SELECT lead_id, count(*) AS n FROM fact GROUP BY lead_id HAVING count(*) > 1"),
    "dangling_opportunity_refs": _with(
        "",
        """SELECT lead_id, converted_opportunity_id, status FROM leads_stg l
WHERE converted_opportunity_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM opportunities_stg o WHERE o.opportunity_id = l.converted_opportunity_id)""",
    ),
    "opportunity_version_conflicts": _with(
        "",
        """SELECT opportunity_id, count(*) AS versions,
       coalesce(list_sort(list(DISTINCT stage_name) FILTER (WHERE stage_name IS NOT NULL)), []) AS stage_names
FROM opportunities_stg GROUP BY opportunity_id HAVING count(*) >= 2""",
    ),
    "shared_opportunity_leads": _with(
        """p AS (SELECT DISTINCT converted_opportunity_id, lead_id FROM leads_stg
      WHERE lead_id IS NOT NULL AND converted_opportunity_id IS NOT NULL)""",
        """SELECT converted_opportunity_id, count(*) AS lead_count, list_sort(list(lead_id)) AS lead_ids,
       converted_opportunity_id IN (SELECT opportunity_id FROM opportunities_stg WHERE opportunity_id IS NOT NULL)
           AS has_opportunity
FROM p GROUP BY converted_opportunity_id HAVING count(*) >= 2""",
    ),
    "lead_duplicate_report": _with(
        """v AS (SELECT lead_id, status, last_sales_activity_ts, count(*) AS c FROM leads_stg
      WHERE lead_id IS NOT NULL GROUP BY ALL),
d AS (SELECT lead_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM leads_stg WHERE lead_id IS NOT NULL)
      GROUP BY lead_id)""",
        """SELECT l.lead_id, count(*) AS raw_rows, any_value(d.distinct_rows) AS distinct_rows,
       coalesce(list_sort(list(DISTINCT l.status) FILTER (WHERE l.status IS NOT NULL)), []) AS statuses,
       max(l.last_sales_activity_ts) AS latest_activity_ts
FROM leads_stg l JOIN d USING (lead_id) WHERE l.lead_id IS NOT NULL
GROUP BY l.lead_id HAVING count(*) >= 2""",
    ),
    "audit_primary_keys": _with(
        """b1 AS (SELECT sha256(lead_id || trim(tok, ' ')) AS k FROM (SELECT lead_id, unnest(string_split(cuisine_types_json, ',')) AS tok FROM leads_stg WHERE cuisine_types_json IS NOT NULL)),
b2 AS (SELECT sha256(lead_id || trim(tok, ' ')) AS k FROM (SELECT lead_id, unnest(string_split(marketplaces_used_json, ',')) AS tok FROM leads_stg WHERE marketplaces_used_json IS NOT NULL)),
b3 AS (SELECT sha256(lead_id || trim(tok, ' ')) AS k FROM (SELECT lead_id, unnest(string_split(online_ordering_used_json, ',')) AS tok FROM leads_stg WHERE online_ordering_used_json IS NOT NULL)),
keys AS (
    SELECT 'leads_stg' AS t, lead_id AS k FROM leads_stg
    UNION ALL SELECT 'opportunities_stg', opportunity_id FROM opportunities_stg
    UNION ALL SELECT 'expenses_advertising_stg', CAST(month AS VARCHAR) FROM expenses_advertising_stg
    UNION ALL SELECT 'expenses_salary_commissions_stg', CAST(month AS VARCHAR) FROM expenses_salary_commissions_stg
    UNION ALL SELECT 'lead_cuisines_stg', k FROM b1
    UNION ALL SELECT 'lead_marketplaces_stg', k FROM b2
    UNION ALL SELECT 'lead_online_ordering_stg', k FROM b3
),
per AS (SELECT t, k, count(*) AS n FROM keys GROUP BY ALL)""",
        """SELECT t AS table_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS duplicate_keys
FROM per GROUP BY t""",
    ),
    "cac_by_referral_source": _with(
        """r AS (SELECT how_did_you_hear_about_us_c, count(*) AS lead_rows,
             count(*) FILTER (WHERE stage_name = 'Closed Won') AS won_count,
             CAST(sum(total_cac) AS DECIMAL(38,6)) AS total_cac,
             CAST(coalesce(sum(annual_account_value) FILTER (WHERE stage_name = 'Closed Won'), 0) AS DECIMAL(38,4))
                 AS won_value
      FROM fact GROUP BY ALL)""",
        """SELECT *, CAST(won_value - total_cac AS DECIMAL(38,6)) AS total_return,
       CASE WHEN total_cac <> 0 THEN 100.0 * CAST(won_value - total_cac AS DOUBLE) / CAST(total_cac AS DOUBLE) END
           AS return_rate
FROM r""",
    ),
    "cost_per_cuisine": _with(
        """n AS (
    SELECT rid, total_cac, stage_name,
           list_distinct(list_filter(
               list_transform(string_split(regexp_replace(cuisine_types_json, '[\\[\\]'']', '', 'g'), ','),
                              lambda t: lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g'))),
               lambda x: x <> '')) AS names
    FROM (SELECT row_number() OVER () AS rid, * FROM fact) WHERE cuisine_types_json IS NOT NULL
)""",
        """SELECT cuisine, count(*) AS fact_rows, count(*) FILTER (WHERE stage_name = 'Closed Won') AS won_rows,
       CAST(sum(CAST((2 * CAST(total_cac * 1000000 AS HUGEINT) + len(names)) // (2 * len(names)) AS DECIMAL(38,0)) / 1000000) AS DECIMAL(38,6)) AS allocated_cac
FROM (SELECT unnest(names) AS cuisine, total_cac, stage_name, names FROM n WHERE len(names) > 0)
GROUP BY cuisine""",
    ),
}

