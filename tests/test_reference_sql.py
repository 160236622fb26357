"""Every query that has reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from salesmart.plans import analytics, mart, primitives
from salesmart.plans.analytics_sql import REFERENCE_SQL as ANALYTICS_SQL
from salesmart.plans.mart_sql import REFERENCE_SQL as MART_SQL
from salesmart.plans.primitives_sql import REFERENCE_SQL as PRIMITIVES_SQL

RAW = ["leads", "opportunities", "expenses_advertising", "expenses_salary_and_commissions"]

QUERIES = {
    "stage_leads": mart.stage_leads,
    "stage_opportunities": mart.stage_opportunities,
    "stage_expenses_advertising": mart.stage_expenses_advertising,
    "stage_expenses_salary": mart.stage_expenses_salary,
    "bridge_lead_cuisines": mart.bridge_lead_cuisines,
    "bridge_lead_marketplaces": mart.bridge_lead_marketplaces,
    "bridge_lead_online_ordering": mart.bridge_lead_online_ordering,
    "build_lead_opportunity_fact": mart.build_lead_opportunity_fact,
    "funnel_base": analytics.funnel_base,
    "report_channel_return": mart.report_channel_return,
    "report_location_count_return": mart.report_location_count_return,
    "report_marketplaces_count_return": mart.report_marketplaces_count_return,
    "report_online_ordering_return": mart.report_online_ordering_return,
    "report_return_by_sourced_month": analytics.report_return_by_sourced_month,
    "report_return_by_heard_about": analytics.report_return_by_heard_about,
}
QUERIES.update({name: getattr(analytics, name) for name in ANALYTICS_SQL})
SQL = {**MART_SQL, **ANALYTICS_SQL}

# Jobs that share their SQL with a model, or whose function name differs from the job name.
SINGLE_JOBS = {
    "leads_stg": mart.stage_leads_stored,
    "materialize_full_refresh": mart.stage_leads_stored,
    "opportunities_stg": mart.stage_opportunities,
    "publish_view": primitives.publish_view_job,
    "read_back": primitives.read_back_job,
    "expenses_advertising_stg": mart.stage_expenses_advertising,
    "expenses_salary_commissions_stg": mart.stage_expenses_salary,
    "lead_cuisines_stg": mart.bridge_lead_cuisines,
    "lead_marketplaces_stg": mart.bridge_lead_marketplaces,
    "lead_online_ordering_stg": mart.bridge_lead_online_ordering,
    "f_lead_opportunity": mart.build_lead_opportunity_fact_stored,
    "channel_return_v": mart.report_channel_return,
    "format_report": mart.report_channel_return,
    "location_count_return_v": mart.report_location_count_return,
    "marketplaces_count_return_v": mart.report_marketplaces_count_return,
    "online_ordering_return_v": mart.report_online_ordering_return,
}
for _name in PRIMITIVES_SQL:
    if _name not in SINGLE_JOBS:
        SINGLE_JOBS[_name] = getattr(primitives, _name, None) or getattr(analytics, _name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder: str):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = QUERIES[name](spark, folder)
    rel = _duck(folder).execute(SQL[name])
    assert [d[0] for d in rel.description] == df.columns
    assert _bag(df.collect()) == _bag(rel.fetchall())


@pytest.mark.parametrize("name", sorted(PRIMITIVES_SQL))
def test_single_jobs_match_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = SINGLE_JOBS[name](spark, odd_dir)
    rel = _duck(odd_dir).execute(PRIMITIVES_SQL[name])
    assert [d[0] for d in rel.description] == df.columns
    assert _bag(df.collect()) == _bag(rel.fetchall())
