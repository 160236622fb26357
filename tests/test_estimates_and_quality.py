"""Queries without reference SQL, checked against brute-force versions in plain Python."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from salesmart.plans import analytics, mart
from salesmart.sources import raw


def test_components_match_union_find(spark, sf001):
    s = mart.staged_tables(spark, sf001)
    leads = s.leads.select("lead_id", "converted_opportunity_id").collect()
    opps = s.opportunities.select("opportunity_id", "account_id").collect()
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    for r in leads:
        if r[0] is not None:
            find(("L", r[0]))
            if r[1] is not None:
                union(("L", r[0]), ("O", r[1]))
    for r in opps:
        if r[0] is not None and r[1] is not None:
            union(("O", r[0]), ("A", r[1]))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        lead_ids = [n[1] for n in nodes if n[0] == "L"]
        if not lead_ids:
            continue
        accounts = sum(1 for n in nodes if n[0] == "A")
        for lid in lead_ids:
            want[lid] = (min(lead_ids), len(lead_ids), accounts)
    got = {r[0]: (r[1], r[2], r[3]) for r in analytics.account_lead_components(spark, sf001).collect()}
    assert got == want


def test_distinct_estimates_within_bounds(spark, sf01):
    rows = analytics.lead_sourcing_attribution(spark, sf01).toPandas()
    exact = rows.dropna(subset=["lead_id"]).groupby(["sales_channel", "sourced_month"], dropna=False)["lead_id"].nunique()
    got = analytics.approx_distinct_leads_by_month(spark, sf01).toPandas()
    for r in got.itertuples():
        key = (r.sales_channel, r.sourced_month if not pd.isna(r.sourced_month) else None)
        match = [v for k, v in exact.items() if k[0] == key[0] and (k[1] == key[1] or (pd.isna(k[1]) and key[1] is None))]
        n = match[0] if match else 0
        assert abs(r.approx_distinct_leads - n) <= 0.03 * n
        assert r.approx_distinct_leads <= r.lead_rows


def test_quantile_estimates_are_ranked_values(spark, sf01):
    from salesmart.operators.features import attribute_leads

    staged = attribute_leads(mart.stage_leads(spark, sf01)).select(
        "sales_channel", "predicted_sales_amount"
    ).toPandas()
    got = analytics.approx_predicted_sales_quantiles(spark, sf01).collect()
    for r in got:
        values = sorted(v for v in staged.loc[staged.sales_channel == r["sales_channel"],
                                               "predicted_sales_amount"] if v is not None)
        n = len(values)
        assert r["amount_rows"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_cuisines_are_exact_top_ten(spark, sf01):
    from salesmart.functions.lists import normalized_name
    from salesmart.operators.bridges import CUISINES, build_bridge

    names = build_bridge(mart.stage_leads(spark, sf01), CUISINES).select(normalized_name("cuisine").alias("n"))
    counts = names.where("n is not null").groupBy("n").count().toPandas().sort_values(["count", "n"],
                                                                                       ascending=[False, True])
    got = analytics.approx_top_cuisines(spark, sf01).orderBy("rank").toPandas()
    assert list(got["cuisine"]) == list(counts["n"][:10])
    assert list(got["approx_rows"]) == list(counts["count"][:10])


def test_stratified_sample_is_reproducible_and_balanced(spark, sf01):
    a = analytics.stratified_lead_sample(spark, sf01)
    b = analytics.stratified_lead_sample(spark, sf01)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    strata = analytics.lead_sourcing_attribution(spark, sf01).groupBy("sales_channel", "sourced_month").count()
    kept = a.groupBy(F.col("sales_channel").alias("c"), F.col("sourced_month").alias("m")).count().withColumnRenamed(
        "count", "kept"
    )
    on = (strata["sales_channel"] == kept["c"]) & strata["sourced_month"].eqNullSafe(kept["m"])
    joined = strata.join(kept, on, "left").fillna(0, ["kept"]).collect()
    assert len(joined) == strata.count()
    for r in joined:
        n, f = r["count"], 0.01
        assert abs(r["kept"] - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def test_profile_matches_pandas(spark, sf001):
    pdf = raw.read_raw(spark, sf001, raw.LEADS).toPandas()
    got = {r["column_name"]: r for r in analytics.data_profile_raw_leads(spark, sf001).collect()}
    assert len(got) == 19
    for col in pdf.columns:
        series = pdf[col]
        nonnull = series.dropna()
        r = got[col]
        assert r["row_count"] == len(series)
        assert r["null_count"] == int(series.isna().sum())
        assert r["distinct_count"] == nonnull.nunique()
        if series.dtype == object and all(isinstance(v, str) for v in nonnull):
            assert r["blank_count"] == int(sum(1 for v in nonnull if v.strip() == ""))
        else:
            assert r["blank_count"] is None


def test_quarantine_lists_exactly_the_unreadable_texts(spark, odd_dir):
    got = analytics.quarantine_unreadable_values(spark, odd_dir)
    leads = raw.read_raw(spark, odd_dir, raw.LEADS).toPandas()
    digits = lambda t: re.sub(r"[^0-9,]", "", t).replace(",", ".")

    def readable_amount(t):
        d = digits(t)
        return bool(re.fullmatch(r"[0-9]*\.?[0-9]*", d)) and any(c.isdigit() for c in d) and d.count(".") <= 1 \
            and len(d.split(".")[0].lstrip("0")) <= 16

    want = sum(1 for t in leads[raw.PREDICTED_SALES].dropna() if not readable_amount(t))
    n = got.where(F.col("source_column") == raw.PREDICTED_SALES).count()
    assert n == want
    assert got.where("raw_value is null").count() == 0


def test_bridge_variants_match_pandas(spark, sf01):
    got = analytics.bridge_value_variants(spark, sf01).where("list_name = 'cuisines'").toPandas()
    bridge = mart.bridge_lead_cuisines(spark, sf01).toPandas().dropna(subset=["cuisine"])
    bridge["name"] = bridge["cuisine"].str.strip().str.lower()
    grouped = bridge.groupby("name")["cuisine"].agg(lambda s: sorted(set(s)))
    sizes = bridge.groupby("name").size()
    want = {k: (v, int(sizes[k])) for k, v in grouped.items() if len(v) >= 2}
    assert {r.name: (list(r.spellings), r.bridge_rows) for r in got.itertuples()} == want


def test_profile_holds_few_values_at_a_time(spark):
    from salesmart.operators.quality import profile_columns

    table = spark.range(0, 300_000, 1, 2).select(F.when(F.col("id") % 3 > 0, F.col("id") % 150_000).alias("n"), F.lit(" ").alias("t"))
    profile = profile_columns(table)
    assert {tuple(r) for r in profile.collect()} == {("n", 300_000, 100_000, 100_000, None), ("t", 300_000, 0, 1, 300_000)}
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[plan.index("RepartitionByExpression"):]
