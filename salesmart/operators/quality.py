"""Data-quality jobs: key audits, fan-out checks, duplicate and dangling-reference reports.

They report and never raise.  Each is one or two hash aggregates whose
partial aggregation collapses repeated keys map-side, so a key held by a
large share of the rows is reduced inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.lists import normalized_name

_COUNTED_BATCHES = 20  # Arrow batches whose equal values are counted together


def find_duplicate_keys(df: DataFrame, keys: list[str] | tuple[str, ...], count_name: str = "n") -> DataFrame:
    """Key values held by more than one row (null is a value), with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def key_audit(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: rows, rows with a null key, distinct non-null keys held by two or more rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") >= 2)).alias("duplicate_keys"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "null_keys", "duplicate_keys")


def audit_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key audit of every ``{table_name: (df, key)}``, one row per table."""
    parts = [key_audit(df, name, key) for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values and blank texts of every column.

    Equal values are counted within a few batches of rows at a time, so that a
    task's memory doesn't grow with its rows, and then over all rows; a second
    small aggregate per column gives the profile.  Text values are compared
    exactly as stored.
    """
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while some := list(islice(batches, _COUNTED_BATCHES)):
            table = pa.Table.from_batches(some)
            for name in table.column_names:
                found = table[name].combine_chunks().value_counts()
                yield pa.RecordBatch.from_pydict(
                    {"column_name": pa.repeat(name, len(found)), "value": found.field("values"), "_n": found.field("counts")}
                )

    texts = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    counted = texts.mapInArrow(count_values, "column_name string, value string, _n long")
    per_value = counted.repartition("column_name", "value").groupBy("column_name", "value").agg(F.sum("_n").alias("_n"))
    blank = F.regexp_replace(F.col("value"), r"(?U)^\s+|\s+$", "") == F.lit("")
    profile = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & blank, F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("_blank"),
    )
    is_text = F.col("column_name").isin(*sorted(text_cols)) if text_cols else F.lit(False)
    return profile.select(
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        F.when(is_text, F.col("_blank")).alias("blank_count"),
    )


def lead_duplicates(leads_stg: DataFrame) -> DataFrame:
    """Lead ids staged more than once: rows, distinct versions, statuses, latest activity."""
    versions = (
        leads_stg.where(F.col("lead_id").isNotNull())
        .groupBy(*leads_stg.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_id = versions.groupBy("lead_id").agg(
        F.sum("_n").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.max("last_sales_activity_ts").alias("latest_activity_ts"),
    )
    return per_id.where(F.col("raw_rows") >= 2)


def opportunity_versions(opps_stg: DataFrame) -> DataFrame:
    """Opportunity ids (null one group) with two or more staged rows and their stage names."""
    return (
        opps_stg.groupBy("opportunity_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("stage_name")).alias("stage_names"),
        )
        .where(F.col("versions") >= 2)
    )


def dangling_references(leads_stg: DataFrame, opps_stg: DataFrame) -> DataFrame:
    """Lead rows whose converted opportunity id matches no staged opportunity id."""
    ids = opps_stg.select(F.col("opportunity_id").alias("_oid")).where(F.col("_oid").isNotNull()).distinct()
    refs = leads_stg.where(F.col("converted_opportunity_id").isNotNull())
    return refs.join(ids, refs["converted_opportunity_id"] == ids["_oid"], "left_anti").select(
        "lead_id", "converted_opportunity_id", "status"
    )


def shared_opportunities(leads_stg: DataFrame, opps_stg: DataFrame) -> DataFrame:
    """Opportunity ids claimed by two or more distinct lead ids, with the sorted lead ids.

    Pairs are deduplicated first (with map-side combining), so repeated lead
    rows never reach the grouping.
    """
    pairs = (
        leads_stg.where(F.col("lead_id").isNotNull() & F.col("converted_opportunity_id").isNotNull())
        .select("converted_opportunity_id", "lead_id")
        .distinct()
    )
    grouped = pairs.groupBy("converted_opportunity_id").agg(
        F.count(F.lit(1)).alias("lead_count"), F.array_sort(F.collect_list("lead_id")).alias("lead_ids")
    )
    shared = grouped.where(F.col("lead_count") >= 2)
    ids = opps_stg.select(F.col("opportunity_id").alias("_oid")).where(F.col("_oid").isNotNull()).distinct()
    joined = shared.join(ids, shared["converted_opportunity_id"] == ids["_oid"], "left")
    return joined.select(
        "converted_opportunity_id", "lead_count", "lead_ids", F.col("_oid").isNotNull().alias("has_opportunity")
    )


def list_value_variants(bridges: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """List values with two or more spellings after trimming and lower-casing.

    ``bridges`` maps a list name to (bridge table, value column).
    """
    parts = [
        df.select(F.lit(name).alias("list_name"), F.col(col).alias("value")).where(F.col("value").isNotNull())
        for name, (df, col) in bridges.items()
    ]
    values = reduce(DataFrame.unionByName, parts).withColumn("name", normalized_name("value"))
    grouped = values.groupBy("list_name", "name").agg(
        F.array_sort(F.collect_set("value")).alias("spellings"), F.count(F.lit(1)).alias("bridge_rows")
    )
    return grouped.where(F.size("spellings") >= 2).select("list_name", "name", "spellings", "bridge_rows")


def unreadable_values(
    df: DataFrame, table: str, record_col: str, checks: list[tuple[str, Column]]
) -> DataFrame:
    """Rows of ``df`` whose non-null raw text in a column reads as null after staging.

    ``checks`` pairs a raw column with the staging expression that reads it.
    """
    parts = [
        df.where(F.col(raw_col).isNotNull() & parsed.isNull()).select(
            F.lit(table).alias("source_table"),
            F.lit(raw_col).alias("source_column"),
            F.trim(F.col(record_col)).alias("record_id"),
            F.col(raw_col).alias("raw_value"),
        )
        for raw_col, parsed in checks
    ]
    return reduce(DataFrame.unionByName, parts)
