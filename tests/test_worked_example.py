"""A hand-computed mart: eight leads, three expense months, four opportunities.

The expected shares were computed with exact fractions; they pin the cost
rules (equal and weighted shares, unallocated spend, the null first touch),
the account value and the two-level return of the channel report.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators import funnel, staging
from salesmart.operators.fact import build_fact
from salesmart.sources import raw


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


@pytest.fixture(scope="module")
def example(spark):
    adv = spark.createDataFrame(
        [("Jan-24", "US$ 1 000,00"), ("Feb-24", "US$ 600,00"), ("Mar-24", "US$ 500,00")],
        raw.EXPENSES_ADVERTISING_SCHEMA,
    )
    sal = spark.createDataFrame(
        [("Jan-24", "US$ 3 000,00", "US$ 900,00"), ("Feb-24", "US$ 2 000,00", "US$ 400,00")],
        raw.EXPENSES_SALARY_SCHEMA,
    )

    def opp(oid, stage):
        return (oid, stage, None, None, None, None, None, None, None, None, None, None)

    opps = spark.createDataFrame(
        [opp("O1", "Closed Won"), opp("O1", "Closed Won"), opp("O2", "Closed Lost"), opp("O4", "Closed Won"),
         opp("O5", "Closed Won")],
        raw.OPPORTUNITIES_SCHEMA,
    )

    def lead(lid, oid, form, call, text, counts, predicted, connected, status):
        c, t, e = counts
        return (lid, oid, form, c, t, e, call, text, None, None, None, None, predicted, None, None, None, None,
                connected, status)

    leads = spark.createDataFrame(
        [
            lead(" L1  ", "O1", "0024-01-22", None, None, (2, 1, 0), "1000,50", True, "Converted"),
            lead("L2", "O2", "2024-01-05", None, None, (1, None, 0), "2 000,00", True, "Converted"),
            lead("L3", None, "2024-01-31", None, None, (None, None, None), None, False, "Working"),
            lead("L4", "O4", "2024-02-10", None, None, (0, 0, 0), None, True, "Converted"),
            lead("L5", "O5", None, _ts("2024-01-10"), _ts("2024-02-01"), (3, 1, 0), "4000,00", True, "Converted"),
            lead("L6", None, None, _ts("2024-01-15"), _ts("2024-01-12"), (1, 1, 0), None, None, "Working"),
            lead("L7", None, None, _ts("2024-02-03"), None, (5, 0, 0), None, False, "Working"),
            lead("L8", "O9", "2024-07-01", None, None, (1, 0, 0), None, True, "Converted"),
        ],
        raw.LEADS_SCHEMA,
    )
    fact = build_fact(
        staging.stage_leads(leads),
        staging.stage_opportunities(opps),
        staging.stage_expenses_advertising(adv),
        staging.stage_expenses_salary(sal),
    )
    return fact


EXPECTED = {
    # lead: (channel, month, activity, advertising, inbound, outbound, value)
    "L1": ("Inbound", dt.date(2024, 1, 1), 3, "333.333333", "675", "0", "6600.30"),
    "L2": ("Inbound", dt.date(2024, 1, 1), 1, "333.333333", "225", "0", "7200"),
    "L3": ("Inbound", dt.date(2024, 1, 1), 0, "333.333333", "0", "0", None),
    "L4": ("Inbound", dt.date(2024, 2, 1), 0, "600", "0", "0", None),
    "L5": ("Outbound", dt.date(2024, 1, 1), 4, "0", "0", "2000", "8400"),
    "L6": ("Outbound", dt.date(2024, 1, 1), 2, "0", "0", "1000", None),
    "L7": ("Outbound", None, 5, "0", "0", "0", None),
    "L8": ("Inbound", dt.date(2024, 7, 1), 1, "0", "0", "0", None),
}


def test_fact_rows(example):
    rows = {r["lead_id"]: r for r in example.collect()}
    assert sorted(rows) == sorted(EXPECTED)
    for lead_id, (channel, month, activity, adv, inb, outb, value) in EXPECTED.items():
        r = rows[lead_id]
        assert r["sales_channel"] == channel
        assert r["sourced_month"] == month
        assert r["activity_score"] == activity
        assert r["advertising_cac"] == Decimal(adv)
        assert r["inbound_salary_cac"] == Decimal(inb)
        assert r["outbound_salary_cac"] == Decimal(outb)
        assert r["total_cac"] == Decimal(adv) + Decimal(inb) + Decimal(outb)
        assert r["annual_account_value"] == (None if value is None else Decimal(value))


def test_fact_has_one_row_per_lead_after_dedupe(example):
    assert example.count() == 8
    assert example.where("lead_id = 'L8'").first()["opportunity_id"] is None


def test_unallocated_spend(example):
    total = example.agg({"total_cac": "sum"}).first()[0]
    assert total == Decimal("8400") - Decimal("2900") - Decimal("0.000001")


def test_channel_report(example):
    report = funnel.funnel_report(example)
    got = [tuple(r) for r in report.collect()]
    assert got == [
        ("Inbound", "4", "75%", "100%", "2", "67%", "50%", "$2,500", "$4,700", "188%"),
        ("Outbound", "2", "50%", "100%", "1", "100%", "50%", "$3,000", "$5,400", "180%"),
    ]
