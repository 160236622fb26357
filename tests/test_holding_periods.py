"""Holding periods against a walk through each lead's assignments in order."""

from __future__ import annotations

from itertools import groupby

from salesmart.plans.analytics import lead_holding_periods
from salesmart.sources import raw


def test_periods_match_a_walk_through_the_log(spark, odd_dir):
    last = {}
    for row in raw.read_assignments(spark, odd_dir).collect():
        if row.lead_id is not None and row.assigned_at is not None:
            key = row.lead_id.strip(" "), row.assigned_at
            last[key] = max(last.get(key) or "", row.rep_id or "") or None
    expected = []
    for lead, moments in groupby(sorted(last), key=lambda k: k[0]):
        periods = [(rep, list(keys)) for rep, keys in groupby(moments, key=last.get)]
        starts = [keys[0][1] for _, keys in periods] + [None]
        expected += [(lead, i + 1, rep, starts[i], starts[i + 1], len(keys)) for i, (rep, keys) in enumerate(periods)]
    assert sorted(map(tuple, lead_holding_periods(spark, odd_dir).collect()), key=lambda r: r[:2]) == expected
