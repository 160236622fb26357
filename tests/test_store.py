"""Stored tables: found by name in other sessions, replaced in full, safe against a stopped refresh."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.plans import mart
from salesmart.sources.store import current_version, materialize_full_refresh, new_version_path, read_stored


def test_second_refresh_replaces_the_first(spark, scratch):
    for rows in ([(1,), (2,)], [(3,)]):
        materialize_full_refresh(spark.createDataFrame(rows, "x long"), "t", scratch)
    later = spark.newSession()
    assert [r.x for r in read_stored(later, scratch, "t").collect()] == [3]


def test_stopped_refresh_leaves_the_earlier_version(spark, scratch):
    materialize_full_refresh(spark.createDataFrame([(1,)], "x long"), "t", scratch)
    spark.createDataFrame([(9,)], "x long").write.parquet(new_version_path(scratch, "t"))  # written but never recorded
    assert [r.x for r in read_stored(spark, scratch, "t").collect()] == [1]


def test_unknown_name_is_an_error(spark, scratch):
    with pytest.raises(LookupError):
        read_stored(spark, scratch, "nothing")


def test_mart_is_read_and_reported_from_its_stored_fact(spark, sf001):
    counts = {r.object_name: r.row_count for r in mart.refresh_mart(spark, sf001).collect() if r.object_kind == "table"}
    later = spark.newSession()
    assert {name: mart.read_stored_table(later, sf001, name).count() for name in counts} == counts
    stored = mart.reports_from_stored_fact(later, sf001)
    channel = stored.where("report_name = 'channel_return_v'").drop("report_name", "segment")
    assert sorted(map(tuple, channel.collect())) == sorted(map(tuple, mart.report_channel_return(spark, sf001).collect()))
    plan = later.table("channel_return_v")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sourced_month" in plan


def test_stored_hashes_take_half_their_length(spark, scratch):
    table = spark.range(0, 50_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("key"))
    materialize_full_refresh(table, "hashes", scratch)
    files = Path(current_version(spark, scratch, "hashes")).glob("*.parquet")
    assert sum(f.stat().st_size for f in files) < 0.65 * 50_000 * 64
