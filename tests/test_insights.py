"""Jobs on reps, currencies, bookings, notes and touches against plain Python versions."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from salesmart.operators.bookings import time_to_close_curve
from salesmart.operators.returns import fact_changes
from salesmart.plans import analytics, insights, mart
from salesmart.sources import raw

START, END = dt.date(2024, 1, 1), dt.date(2024, 7, 1)
WON, LOST = "Closed Won", "Closed Lost"


@pytest.fixture(scope="module")
def facts(spark, odd_dir):
    return mart.lead_fact(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def opportunities(spark, odd_dir):
    return mart.staged_tables(spark, odd_dir).opportunities.collect()


@pytest.fixture(scope="module")
def bookings(spark, odd_dir):
    return {((r[1] or "").strip(" ") if r[1] is not None else None, r[0], *r[2:]) for r in raw.read_bookings(spark, odd_dir).collect()}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _sum(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_rep_cost_and_return(spark, odd_dir, facts):
    periods = defaultdict(list)
    for p in analytics.lead_holding_periods(spark, odd_dir).collect():
        periods[p.lead_id].append(p)
    groups = defaultdict(list)
    for f in facts:
        rep = None
        if f.lead_id is not None and f.sourced_month is not None:
            end = dt.datetime.combine((f.sourced_month + dt.timedelta(32)).replace(day=1), dt.time())
            rep = next((p.rep_id for p in periods[f.lead_id] if p.held_from < end and (p.held_until is None or p.held_until >= end)), None)
        groups[rep, f.sourced_month].append(f)
    expected = []
    for key, rows in groups.items():
        won = [f for f in rows if f.stage_name == WON]
        cost = sum(f.inbound_salary_cac + f.outbound_salary_cac for f in rows)
        expected.append((*key, len(rows), len(won), cost, _sum(f.annual_account_value for f in won) or 0))
    found = insights.rep_cost_and_return(spark, odd_dir)
    assert {r[:2]: r[2:] for r in _rows(found)} == {r[:2]: r[2:] for r in expected}
    assert len({r[0] for r in expected}) > 20


def _month(label):
    try:
        return dt.datetime.strptime(label.title(), "%b-%y").date()
    except ValueError:
        return None


def test_return_in_us_dollars(spark, odd_dir, facts):
    """Amounts of the raw tables are converted one by one; cost is spread anew over the lead rows."""
    rates = {_month(r.month): r.reais_per_dollar for r in raw.read_exchange_rates(spark, odd_dir).collect() if (r.reais_per_dollar or 0) > 0}

    def dollars(text, month):
        digits = re.sub("[^0-9,]", "", text or "").replace(",", ".")
        if text is None or not re.fullmatch(r"\d+\.?\d*|\.\d+", digits):
            return None, False
        amount = Decimal(digits).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if "R$" not in text.upper():
            return amount, False
        return ((amount / rates[month]).quantize(Decimal("0.01"), ROUND_HALF_UP), False) if month in rates else (None, True)

    t = {name: df.collect() for name, df in raw.read_raw_tables(spark, odd_dir).items()}
    stages = defaultdict(list)
    for o in mart.staged_tables(spark, odd_dir).opportunities.collect():
        stages[o.opportunity_id].append(o.stage_name)
    staged = analytics.lead_sourcing_attribution(spark, odd_dir).collect()  # in the order of the raw file
    pools = defaultdict(lambda: [0, 0])
    for a in staged:
        pools[a.sales_channel, a.sourced_month][0] += 1
        pools[a.sales_channel, a.sourced_month][1] += a.activity_score
    spend = defaultdict(lambda: [Decimal(0)] * 3)
    for r in t[raw.EXPENSES_ADVERTISING]:
        spend[_month(r.month)] = [dollars(r.advertising, _month(r.month))[0] or 0, 0, 0]
    for r in t[raw.EXPENSES_SALARY]:
        month = _month(r.month)
        spend[month] = [spend[month][0], *(dollars(x, month)[0] or 0 for x in (r.inbound_sales_team, r.outbound_sales_team))]

    def share(amount, weight, total):
        return (Decimal(amount) * weight / total).quantize(Decimal("0.000001"), ROUND_HALF_UP) if total else Decimal(0)

    sums = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for lead, a in zip(t[raw.LEADS], staged, strict=True):
        key = a.sales_channel, a.sourced_month
        (rows, weights), (adv, inbound, outbound) = pools[key], spend[a.sourced_month]
        cost = share(adv, 1, rows) + share(inbound, a.activity_score, weights) if a.sales_channel == "Inbound" else share(outbound, a.activity_score, weights)
        amount, unconverted = dollars(lead[raw.PREDICTED_SALES], a.sourced_month)
        opportunity = lead.converted_opportunity_id
        for stage in (opportunity is not None and stages.get(opportunity.strip(" "))) or [None]:
            won = stage == WON
            value = (amount * Decimal("0.05") + 500) * 12 if won and amount is not None else 0
            added = (won, won and unconverted, value, cost if lead.lead_id is not None else 0)
            sums[key] = [x + y for x, y in zip(sums[key], added)]
    expected = {(*key, *values, values[2] - values[3]) for key, values in sums.items()}
    found = {tuple(r) for r in insights.return_in_us_dollars(spark, odd_dir).collect()}
    assert found == expected
    assert sum(r[3] for r in found) > 0


def test_booked_value_reconciliation(spark, odd_dir, facts, opportunities, bookings):
    reported, booked = defaultdict(list), defaultdict(list)
    for f in facts:
        if f.stage_name == WON:
            reported[f.opportunity_id].append(f.annual_account_value)
    for b in bookings:
        booked[b[0]].append(b[4])
    won = {o.opportunity_id for o in opportunities if o.stage_name == WON} - {None}
    expected = []
    for i in {*reported, *booked}:
        a, b = _sum(reported[i]), _sum(booked[i])
        finding = "matched" if len(reported[i]) == 1 else "counted_repeatedly"
        finding = "not_won" if i not in won else "no_lead" if not reported[i] else finding if booked[i] else "not_booked"
        expected.append((i, len(reported[i]), a, b, a - b if None not in (a, b) else None, finding))
    assert _rows(insights.booked_value_reconciliation(spark, odd_dir)) == sorted(expected, key=str)
    assert {r[5] for r in expected} == {"matched", "not_won", "no_lead", "not_booked", "counted_repeatedly"}


def test_booked_value_retention(spark, odd_dir, bookings):
    def number(day):
        return day.year * 12 + day.month - 1

    deals = defaultdict(list)
    dated = [b for b in bookings if b[0] is not None and b[3] is not None]
    for b in dated:
        deals[b[0]].append((number(b[3]), b[2], b[4] or 0))
    cohorts = defaultdict(list)
    for rows in deals.values():
        if starts := [m for m, kind, _ in rows if kind == "new"]:
            cohorts[min(starts)].append(rows)
    expected = []
    for month, group in cohorts.items():
        started = sum(v for rows in group for m, kind, v in rows if kind == "new" and m == month)
        for since in range(max(number(b[3]) for b in dated) - month + 1):
            kept = sum(v for rows in group for m, _, v in rows if m <= month + since)
            active = sum(not any(kind == "cancellation" and m <= month + since for m, kind, _ in rows) for rows in group)
            expected.append((dt.date(month // 12, month % 12 + 1, 1), since, len(group), active, started, kept, pytest.approx(float(kept / started)) if started else None))
    assert sorted(map(tuple, insights.booked_value_retention(spark, odd_dir).collect())) == sorted(expected, key=lambda r: r[:2])


def test_lost_reason_terms(spark, odd_dir, opportunities):
    notes = [(o.lost_reason_c, o.closed_lost_notes_c) for o in opportunities if o.stage_name == LOST]
    notes = [(r, n) for r, n in notes if r is not None and n is not None]
    counts, words, sizes = Counter(), Counter(), Counter(r for r, _ in notes)
    for reason, note in notes:
        split = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in note)
        for word in {w.lower() for w in split.split()}:
            counts[reason, word] += 1
            words[word] += 1
    expected = []
    for reason in sizes:
        found = [(-Fraction(n * len(notes), sizes[reason] * words[w]), -n, w) for (r, w), n in counts.items() if r == reason and n >= 5]
        expected += [(reason, i + 1, w, -n, pytest.approx(float(-lift))) for i, (lift, n, w) in enumerate(sorted(found)[:10])]
    assert sorted(map(tuple, insights.lost_reason_terms(spark, odd_dir).collect())) == sorted(expected, key=lambda r: r[:2])
    assert len(expected) > 10


def test_report_inflation(spark, odd_dir, facts):
    expected = []
    spread = [r for r in analytics.cac_allocation(spark, odd_dir).collect() if r.sourced_month and START <= r.sourced_month < END]
    for channel in ("Inbound", "Outbound"):
        rows = [f for f in facts if f.sales_channel == channel and f.sourced_month and START <= f.sourced_month < END]
        won = [f for f in rows if f.stage_name == WON]
        most = defaultdict(list)
        for f in won:
            most[f.opportunity_id].append(f.annual_account_value)
        once = _sum(max((v for v in values if v is not None), default=None) for values in most.values())
        expected.append((
            channel, len(rows), len({f.lead_id for f in rows} - {None}), len(won), len(most), _sum(f.annual_account_value for f in won) or 0,
            once or 0, sum(f.total_cac for f in rows), sum(r.total_cac for r in spread if r.sales_channel == channel),
        ))
    assert _rows(insights.report_inflation(spark, odd_dir)) == expected


def test_time_to_close_curve(spark, odd_dir, opportunities):
    as_of = dt.date(2024, 9, 30)
    ids = defaultdict(list)
    for o in opportunities:
        if o.opportunity_id is not None:
            ids[o.opportunity_id].append(o)
    days = []
    for rows in ids.values():
        start = min((o.created_ts.date() for o in rows if o.created_ts), default=None)
        closings = [o for o in rows if o.stage_name in (WON, LOST)]
        ends = sorted((o.close_date, o.stage_name == LOST) for o in closings if o.close_date)
        if start is None or start > as_of or (closings and not ends):
            continue
        end, lost = ends[0] if ends and ends[0][0] <= as_of else (as_of, None)
        days.append((max(0, (end - start).days), lost))
    expected, opened, won_share, lost_share = [], 1.0, 0.0, 0.0
    for day in sorted({d for d, lost in days if lost is not None}):
        risk = sum(d >= day for d, _ in days)
        won, lost = days.count((day, False)), days.count((day, True))
        won_share, lost_share = won_share + won / risk * opened, lost_share + lost / risk * opened
        opened *= 1 - (won + lost) / risk
        expected.append((day, risk, won, lost, *(pytest.approx(x, abs=1e-12) for x in (opened, won_share, lost_share))))
    found = sorted(map(tuple, insights.time_to_close_curve(spark, odd_dir).collect()))
    assert found == expected
    assert all(sum(r[4:]) == pytest.approx(1) for r in found)


def test_all_deals_closed_leave_none_open(spark):
    """Made-up deals: once the last one at risk has closed, the open share is 0."""
    day = dt.datetime(2024, 5, 1)
    rows = [("a", WON, day, dt.date(2024, 5, 3)), ("b", LOST, day, dt.date(2024, 5, 6))]
    deals = spark.createDataFrame(rows, "opportunity_id string, stage_name string, created_ts timestamp_ntz, close_date date")
    assert [tuple(r) for r in time_to_close_curve(deals).orderBy("days").collect()] == [(2, 2, 1, 0, 0.5, 0.5, 0.0), (5, 1, 0, 1, 0.0, 0.5, 0.5)]


def test_touch_attribution(spark, odd_dir, facts):
    """The chain is walked step by step until next to nobody is left in it."""
    names = {"first_sales_call_ts": "call", "last_sales_call_ts": "call", "first_text_sent_ts": "text", "first_meeting_booked_ts": "meeting", "last_sales_email_ts": "email"}
    touches = defaultdict(set)
    for lead in mart.stage_leads(spark, odd_dir).where("lead_id is not null").collect():
        touches[lead.lead_id] |= {(lead[c], name) for c, name in names.items() if lead[c] is not None}
    won = {f.lead_id for f in facts if f.stage_name == WON} - {None}
    steps = defaultdict(Counter)
    for lead, moments in touches.items():
        path = ["start", *(name for _, name in sorted(moments)), "won" if lead in won else "lost"]
        for state, following in zip(path, path[1:]):
            steps[state][following] += 1

    def chance(without=None):
        at, reached = {"start": 1.0}, 0.0
        for _ in range(400):
            following = Counter()
            for state, share in at.items():
                for target, n in steps[state].items() if state != without else ():
                    following[target] += share * n / sum(steps[state].values())
            reached += following.pop("won", 0)
            following.pop("lost", 0)
            at = following
        return reached

    base = chance()
    assert base == pytest.approx(len(won) / len(touches))
    effects = {t: 1 - chance(t) / base for t in ("call", "email", "meeting", "text")}
    expected = [
        (t, sum(any(name == t for _, name in m) for m in touches.values()), pytest.approx(e), pytest.approx(len(won) * e / sum(effects.values())))
        for t, e in effects.items()
    ]
    assert _rows(insights.touch_attribution(spark, odd_dir)) == expected


def test_fact_changes(spark, odd_dir):
    """An earlier version without some leads and with other rows of one month, and no change at all."""
    later = mart.lead_fact(spark, odd_dir).select("lead_id", "sales_channel", "sourced_month", "stage_name", "annual_account_value", "total_cac")
    other = later.where("sourced_month = '2024-02-01'").limit(50).selectExpr("concat('x', lead_id) lead_id", "sales_channel", "sourced_month", "stage_name", "annual_account_value", "total_cac")
    earlier = later.where("lead_id is null or crc32(lead_id) % 3 > 0").unionByName(other).checkpoint()
    versions = [later.collect(), earlier.collect()]
    ids = [{r.lead_id for r in rows} for rows in versions]
    sums = defaultdict(lambda: [0] * 4)
    for sign, rows in zip((1, -1), versions):
        for r in rows:
            finding = "kept" if r.lead_id in ids[0] & ids[1] else "new" if r.lead_id in ids[0] else "gone"
            won = r.stage_name == WON
            added = (1, won, r.annual_account_value or 0 if won else 0, r.total_cac)
            key = r.sales_channel, r.sourced_month, finding
            sums[key] = [x + sign * y for x, y in zip(sums[key], added)]
    assert {tuple(r) for r in fact_changes(earlier, later).collect()} == {(*k, *v) for k, v in sums.items()}
    assert {k[2] for k in sums} == {"new", "gone", "kept"}
    assert all(set(tuple(r)[3:]) == {0} for r in fact_changes(later, later).collect())


def test_booked_value_forecast(spark, sf01):
    forecast = insights.booked_value_forecast(spark, sf01).collect()
    stages = defaultdict(set)
    for o in mart.staged_tables(spark, sf01).opportunities.collect():
        stages[o.opportunity_id].add(o.stage_name)
    assert sorted(r.opportunity_id for r in forecast) == sorted(i for i, s in stages.items() if i is not None and not s & {WON, LOST})
    assert all(r.expected_value >= 0 for r in forecast)
    figures = {r.figure: r.value for r in mart.read_stored_table(spark, sf01, "booked_value_forecast_quality").collect()}
    assert figures["holdout_top_half_share"] > 0.65
    assert figures["holdout_forecast_ratio"] == pytest.approx(1, abs=0.2)
