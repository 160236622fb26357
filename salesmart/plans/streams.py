"""Streaming jobs run over a raw folder, each a function of ``(spark, raw_dir)``.

Every call streams the raw table from the start into a fresh folder under
the shared root, runs until all files present are processed (``availableNow``)
and returns the job's current result.  A long-running deployment would call
the ``salesmart.streaming.jobs`` functions directly with a fixed checkpoint
folder and a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import staging
from salesmart.sources import raw
from salesmart.sources.store import shared_root
from salesmart.streaming import jobs


def stream_source(raw_dir: str, table: str) -> str:
    """Glob matching the raw files of ``table`` (a file stream needs a glob or a folder)."""
    return f"{raw_dir.rstrip('/')}/{{{table}}}.parquet"


def fresh_paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    root = f"{shared_root(spark)}/salesmart/streams/{name}-{uuid.uuid4().hex[:10]}"
    return jobs.StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def stream_stage_opportunities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Opportunities staged continuously with whole-row duplicates removed across batches."""
    paths = fresh_paths(spark, "stage_opportunities")
    jobs.stage_opportunities_stream(spark, stream_source(raw_dir, raw.OPPORTUNITIES), paths).awaitTermination()
    return jobs.staged_opportunities_output(spark, paths)


def stream_funnel_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running lead, connected and converted counts per channel and sourced month."""
    paths = fresh_paths(spark, "funnel_counts")
    jobs.funnel_counts_stream(spark, stream_source(raw_dir, raw.LEADS), paths).awaitTermination()
    return jobs.funnel_counts_output(spark, paths)


def stream_daily_inbound_forms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Web-form rows and distinct lead ids per submission day."""
    paths = fresh_paths(spark, "daily_forms")
    for query in jobs.daily_forms_stream(spark, stream_source(raw_dir, raw.LEADS), paths):
        query.awaitTermination()
    return jobs.daily_forms_output(spark, paths)


def stream_monthly_cac_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cost shares per lead row, re-spread for every month that gains lead rows."""
    paths = fresh_paths(spark, "cac_allocation")
    adv = staging.stage_expenses_advertising(raw.read_raw(spark, raw_dir, raw.EXPENSES_ADVERTISING))
    sal = staging.stage_expenses_salary(raw.read_raw(spark, raw_dir, raw.EXPENSES_SALARY))
    jobs.cac_allocation_stream(spark, stream_source(raw_dir, raw.LEADS), paths, adv, sal).awaitTermination()
    return jobs.cac_allocation_output(spark, paths, adv, sal)
