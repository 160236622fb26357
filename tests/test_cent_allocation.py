"""Whole-cent allocation against a brute-force largest-remainder split."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from salesmart.operators import staging
from salesmart.operators.allocation import cent_allocation
from salesmart.operators.features import attribute_leads
from salesmart.plans import analytics
from salesmart.sources import raw


def _brute(rows, pools):
    """rows: list of (lead_id, channel, month, weight); pools: {(channel, month): [(name, cents, weighted)]}."""
    out = {i: {"advertising": 0, "inbound_salary": 0, "outbound_salary": 0} for i in range(len(rows))}
    for (channel, month), plist in pools.items():
        members = [i for i, r in enumerate(rows) if r[1] == channel and r[2] == month]
        for name, cents, weighted in plist:
            if cents is None:
                continue
            w = {i: (rows[i][3] if weighted else 1) for i in members}
            total = sum(w.values())
            if total == 0:
                continue
            exact = {i: Fraction(cents * w[i], total) for i in members}
            base = {i: int(exact[i]) for i in members}
            missing = cents - sum(base.values())
            order = sorted(members, key=lambda i: (-(exact[i] - base[i]), rows[i][0] is None, rows[i][0] or "", i))
            for i in order[:missing]:
                base[i] += 1
            for i in members:
                out[i][name] = base[i]
    return out


def test_cents_match_brute_force(spark):
    leads = [
        # lead_id, form date, first call, first text, calls, texts, emails
        ("A", "2024-01-05", None, None, 1, 0, 0),
        ("B", "2024-01-09", None, None, 2, 0, 0),
        ("C", "2024-01-20", None, None, 0, 0, 0),
        (None, "2024-01-21", None, None, 4, 0, 0),
        ("E", "2024-02-02", None, None, 1, 1, 1),
        ("F", None, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4), 3, 0, 0),
        ("G", None, dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 2), 1, 0, 0),
        ("H", None, dt.datetime(2024, 1, 8), None, 1, 0, 0),
    ]
    raw_leads = spark.createDataFrame(
        [(l, None, f, c, t, e, call, text, None, None, None, None, None, None, None, None, None, None, None)
         for (l, f, call, text, c, t, e) in leads],
        raw.LEADS_SCHEMA,
    )
    adv = spark.createDataFrame([("Jan-24", "US$ 100,00"), ("Feb-24", "US$ 0,10")], raw.EXPENSES_ADVERTISING_SCHEMA)
    sal = spark.createDataFrame([("Jan-24", "US$ 10,01", "US$ 7,00")], raw.EXPENSES_SALARY_SCHEMA)
    attributed = attribute_leads(staging.stage_leads(raw_leads))
    got = cent_allocation(attributed, staging.stage_expenses_advertising(adv), staging.stage_expenses_salary(sal))
    got_rows = sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0] is None, r[0] or ""))

    base = attributed.select("lead_id", "sales_channel", "sourced_month", "activity_score").collect()
    rows = [(r[0], r[1], r[2], r[3]) for r in base]
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    pools = {
        ("Inbound", jan): [("advertising", 10000, False), ("inbound_salary", 700, True)],
        ("Inbound", feb): [("advertising", 10, False)],
        ("Outbound", jan): [("outbound_salary", 1001, True)],
    }
    want = _brute(rows, pools)
    expected = sorted(
        (
            (r[0], r[1], r[2], want[i]["advertising"], want[i]["inbound_salary"], want[i]["outbound_salary"],
             sum(want[i].values()))
            for i, r in enumerate(rows)
        ),
        key=lambda r: (r[0] is None, r[0] or ""),
    )
    assert got_rows == expected


def test_cents_laws_on_tables(spark, sf01):
    cents = analytics.cac_cent_allocation(spark, sf01).cache()
    exact = analytics.cac_allocation(spark, sf01)
    assert cents.count() == exact.count()
    pools = {(r["month"], r["pool"]): r["amount"] for r in analytics.expenses_long(spark, sf01).collect()}
    sums = cents.groupBy("sales_channel", "sourced_month").agg(
        F.sum("advertising_cents").alias("advertising"),
        F.sum("inbound_salary_cents").alias("inbound_salary"),
        F.sum("outbound_salary_cents").alias("outbound_salary"),
    ).collect()
    checked = 0
    for r in sums:
        for pool, channel in (("advertising", "Inbound"), ("inbound_salary", "Inbound"),
                              ("outbound_salary", "Outbound")):
            amount = pools.get((r["sourced_month"], pool))
            if r["sales_channel"] == channel and amount is not None and r[pool]:
                assert r[pool] == int(amount * 100)
                checked += 1
    assert checked > 5
