"""Streaming and incremental jobs end where the batch jobs are, also across restarts."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from salesmart.operators import staging
from salesmart.operators.fact import build_fact
from salesmart.operators.features import attribute_leads
from salesmart.plans import analytics, mart
from salesmart.sources import raw
from salesmart.streaming import jobs
from salesmart.streaming.batches import latest_per_key, read_batches, write_batch
from salesmart.streaming.incremental import IncrementalFact, upsert_staged_leads


def _split_files(spark, folder: str, table: str, parts: int) -> list:
    """The raw table cut into ``parts`` disjoint pieces that together hold every row."""
    return raw.read_raw(spark, folder, table).randomSplit([1.0] * parts, seed=1)


def _write(df, target: str) -> None:
    df.coalesce(1).write.mode("append").parquet(target)


def _same_bag(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stage_opportunities_stream_with_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "opps_in")
    splits = _split_files(spark, sf001, raw.OPPORTUNITIES, 3)
    paths = jobs.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    _write(splits[0], src)
    _write(splits[1], src)
    jobs.stage_opportunities_stream(spark, src, paths, max_files=1).awaitTermination()
    _write(splits[2], src)
    # Restart on the same checkpoint: only the new file is read, nothing is repeated.
    jobs.stage_opportunities_stream(spark, src, paths, max_files=1).awaitTermination()
    got = jobs.staged_opportunities_output(spark, paths)
    want = staging.stage_opportunities(raw.read_raw(spark, sf001, raw.OPPORTUNITIES))
    _same_bag(got, want)


def test_funnel_and_form_counts_stream(spark, sf001, scratch):
    src = os.path.join(scratch, "leads_in")
    parts = _split_files(spark, sf001, raw.LEADS, 3)
    paths = jobs.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    for batch in (parts[:2], parts[2:]):
        # Stop after the files present, add the rest, restart on the same checkpoints.
        for part in batch:
            _write(part, src)
        jobs.funnel_counts_stream(spark, src, paths, max_files=1).awaitTermination()
        for q in jobs.daily_forms_stream(spark, src, paths, max_files=1):
            q.awaitTermination()
    leads = attribute_leads(mart.stage_leads(spark, sf001))
    want = leads.groupBy("sales_channel", "sourced_month").agg(
        {"*": "count"}
    ).withColumnRenamed("count(1)", "lead_rows")
    got = jobs.funnel_counts_output(spark, paths)
    _same_bag(got.select("sales_channel", "sourced_month", "lead_rows"), want)
    forms = jobs.daily_forms_output(spark, paths)
    staged = mart.stage_leads(spark, sf001).where("form_submission_date is not null")
    want_forms = staged.groupBy("form_submission_date").count()
    assert forms.count() == want_forms.count()
    exact = staged.selectExpr("form_submission_date", "lead_id").where("lead_id is not null").distinct()
    per_day = exact.groupBy("form_submission_date").count().withColumnRenamed("count", "exact_leads")
    mismatch = forms.join(per_day, "form_submission_date", "left").where(
        "coalesce(exact_leads, 0) <> distinct_leads"
    )
    assert mismatch.count() == 0


def test_cac_allocation_stream_equals_batch(spark, sf001, scratch):
    src = os.path.join(scratch, "leads_in")
    splits = _split_files(spark, sf001, raw.LEADS, 3)
    paths = jobs.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    s = mart.staged_tables(spark, sf001)
    _write(splits[0], src)
    jobs.cac_allocation_stream(spark, src, paths, s.advertising, s.salary, max_files=1).awaitTermination()
    _write(splits[1], src)
    _write(splits[2], src)
    jobs.cac_allocation_stream(spark, src, paths, s.advertising, s.salary, max_files=1).awaitTermination()
    got = jobs.cac_allocation_output(spark, paths, s.advertising, s.salary)
    _same_bag(got, analytics.cac_allocation(spark, sf001))


def test_repeated_batch_replaces_its_rows(spark, scratch):
    path, schema = os.path.join(scratch, "table"), T.StructType.fromDDL("k long, n long, month date")
    assert read_batches(spark, path, schema).count() == 0
    first, second = (spark.createDataFrame(rows, schema) for rows in ([(1, 1, None), (1, 1, None)], [(1, 2, None), (None, 3, None)]))
    write_batch(first, path, 0, "month")
    write_batch(second.limit(1), path, 1, "month")  # cut short
    write_batch(second, path, 1, "month")
    rows = read_batches(spark, path, schema)
    assert sorted((r.batch, r.n) for r in rows.collect()) == [(0, 1), (0, 1), (1, 2), (1, 3)]
    assert {(r.k, r.n) for r in latest_per_key(rows, ["k"]).collect()} == {(1, 2), (None, 3)}
    assert sorted(r.n for r in read_batches(spark, path, schema, last_by="month").collect()) == [2, 3]


def test_stream_repeats_a_batch_after_a_stop(spark, sf001, scratch):
    src = os.path.join(scratch, "leads_in")
    paths = jobs.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    s = mart.staged_tables(spark, sf001)
    _write(raw.read_raw(spark, sf001, raw.LEADS), src)
    leads = attribute_leads(s.leads)
    # Batch 0 was stored, but the stop came before the checkpoint knew of it.
    jobs.CacAllocationState(spark, f"{paths.output}/cac_allocation", s.advertising, s.salary).apply(leads, 0)
    jobs.cac_allocation_stream(spark, src, paths, s.advertising, s.salary).awaitTermination()
    _same_bag(jobs.cac_allocation_output(spark, paths, s.advertising, s.salary), analytics.cac_allocation(spark, sf001))


def test_incremental_fact_equals_full_build(spark, sf001, scratch):
    s = mart.staged_tables(spark, sf001)
    leads = raw.read_raw(spark, sf001, raw.LEADS).randomSplit([0.5, 0.3, 0.2], seed=2)
    opps = raw.read_raw(spark, sf001, raw.OPPORTUNITIES).randomSplit([0.4, 0.4, 0.2], seed=3)
    job = IncrementalFact(spark, os.path.join(scratch, "inc"), s.advertising, s.salary)
    for i, (l, o) in enumerate(zip(leads, opps)):
        job.apply(i, l.checkpoint(), o.checkpoint())
    job.apply(2, leads[2], opps[2])  # a job that stopped midway repeats its last batch
    cols = ["lead_id", "sales_channel", "sourced_month", "opportunity_id", "stage_name", "annual_account_value",
            "advertising_cac", "inbound_salary_cac", "outbound_salary_cac", "total_cac"]
    full = build_fact(s.leads, s.opportunities, s.advertising, s.salary).select(*cols)
    _same_bag(job.current().select(*cols), full)


def test_upsert_replaces_rows_of_exported_ids(spark, sf001):
    first, later = raw.read_raw(spark, sf001, raw.LEADS).randomSplit([0.7, 0.3], seed=4)
    stored = staging.stage_leads(first)
    merged = upsert_staged_leads(stored, later)
    later_stg = staging.stage_leads(later)
    ids = later_stg.where("lead_id is not null").select("lead_id").distinct()
    kept = stored.join(ids, "lead_id", "left_anti")
    _same_bag(merged, kept.unionByName(later_stg))
    # Every exported id now carries exactly its exported rows.
    exported = merged.join(ids, "lead_id", "left_semi")
    _same_bag(exported, later_stg.where("lead_id is not null"))
