"""Laws the mart keeps on real tables: shares add up, reports reconcile, layout does not matter."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators import funnel
from salesmart.operators.fact import build_fact
from salesmart.plans import analytics, mart


def test_shares_add_up_to_each_pool(spark, sf01):
    rows = analytics.unallocated_spend(spark, sf01).collect()
    assert rows
    for r in rows:
        if r["amount"] is None:
            assert r["unallocated"] is None
        elif r["lead_rows"] == 0:
            assert r["allocated"] == 0 and r["unallocated"] == r["amount"]
        elif r["allocated"] != 0:
            assert abs(r["unallocated"]) <= Decimal("0.0000005") * r["lead_rows"]


def test_segment_reports_reconcile_with_inbound_channel(spark, sf01):
    base = funnel.funnel_base(mart.lead_fact(spark, sf01)).cache()
    channel = {r["sales_channel"]: r for r in funnel.funnel_return(base).collect()}
    for dim in ("location_count_segment", "marketplaces_count", "online_ordering_segment"):
        seg = funnel.funnel_return(base, ("sales_channel", dim), "Inbound")
        totals = seg.agg(F.sum("lead_total_count"), F.sum("won_count"), F.sum("total_cac")).first()
        assert totals[0] == channel["Inbound"]["lead_total_count"]
        assert totals[1] == channel["Inbound"]["won_count"]
        assert totals[2] == channel["Inbound"]["total_cac"]


def test_exclusions_reconcile_with_funnel(spark, sf01):
    numeric = {r["sales_channel"]: r for r in analytics.funnel_return_numeric(spark, sf01).collect()}
    for r in analytics.report_exclusions(spark, sf01).where("reason = 'in_period'").collect():
        assert r["fact_rows"] == numeric[r["sales_channel"]]["lead_total_count"]
        assert r["total_cac"] == numeric[r["sales_channel"]]["total_cac"]


def test_rollup_levels_reconcile(spark, sf01):
    rows = analytics.funnel_rollup(spark, sf01).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r["level"], []).append(r)
    total = by_level["all"][0]
    assert sum(r["lead_total_count"] for r in by_level["channel"]) == total["lead_total_count"]
    assert sum(r["lead_total_count"] for r in by_level["month"]) == total["lead_total_count"]
    assert sum(r["total_cac"] for r in by_level["month"]) == total["total_cac"]


def test_fact_does_not_depend_on_partitioning(spark, sf01):
    s = mart.staged_tables(spark, sf01)
    a = mart.fact_from(s).select("lead_id", "sourced_month", "opportunity_id", "total_cac")
    b = build_fact(s.leads.repartition(13), s.opportunities.repartition(3), s.advertising, s.salary).select(
        "lead_id", "sourced_month", "opportunity_id", "total_cac"
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_second_refresh_gives_same_objects(spark, sf001, scratch):
    first = {r["object_name"]: r["row_count"] for r in mart.refresh_mart_into(spark, sf001, scratch).collect()}
    second = {r["object_name"]: r["row_count"] for r in mart.refresh_mart_into(spark, sf001, scratch).collect()}
    assert first == second
    assert len(first) == 12
    assert first["leads_stg"] == spark.read.parquet(f"{sf001}/leads.parquet").count()
    assert spark.table("channel_return_v").count() == first["channel_return_v"]


def test_fanout_check_finds_repeated_leads(spark, sf01):
    fan = analytics.check_fact_fanout(spark, sf01)
    dupes = analytics.lead_duplicate_report(spark, sf01)
    assert dupes.count() > 0
    missing = dupes.select("lead_id").join(fan.select("lead_id"), "lead_id", "left_anti")
    assert missing.count() == 0
