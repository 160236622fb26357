"""Physical plans: built-in operators only, small sides broadcast, filters and pruning at the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart.operators import funnel
from salesmart.plans import mart, primitives
from salesmart.sources.store import materialize_full_refresh


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_cartesian_or_window(spark, sf001):
    plan = _plan(mart.lead_fact(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window"):
        assert bad not in plan
    assert "BroadcastExchange" in plan  # the per-month pool table goes to the leads, not the other way


def test_leads_scan_reads_only_needed_columns(spark, sf001):
    df = mart.stage_leads(spark, sf001).select("lead_id", "status").where(F.col("status") == "Converted")
    plan = _plan(df)
    assert "ReadSchema: struct<lead_id:string,status:string>" in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Converted)]" in plan


def test_stored_fact_prunes_months(spark, sf001, scratch):
    stored = materialize_full_refresh(mart.lead_fact(spark, sf001), "f_lead_opportunity", scratch, "sourced_month")
    plan = _plan(stored.where(funnel.in_period()))
    assert "PartitionFilters: [isnotnull(sourced_month" in plan
    assert dt.date(2024, 1, 1).isoformat() in plan


def test_rows_are_sorted_on_every_column_with_nulls_last(spark, sf01):
    rows = [tuple(r) for r in primitives.order_by_all(spark, sf01).collect()]
    assert len(rows) > 1
    assert rows == sorted(rows, key=lambda r: [(v is None, v if v is not None else 0) for v in r])
