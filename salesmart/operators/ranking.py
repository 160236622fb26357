"""Exact rank of rows within groups without sending a group to one task.

A window ``row_number() over (partition by g order by k)`` shuffles every
row of a group into a single task, which breaks down when one group holds a
large share of the data.  Here the rows are range-partitioned on
(group, order keys, unique tie-breaker) instead, so a large group spans many
partitions; each partition is sorted, rows are numbered locally, and a tiny
table of per-(partition, group) counts gives every partition the number of
rows of its group in earlier partitions.  The tie-breaker makes the order
total, so the ranks are deterministic and survive task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def row_uid(df: DataFrame, name: str = "_uid") -> DataFrame:
    """A unique id per row, assigned at the scan (deterministic for the same input files)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out: str = "_rank",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group under ``order``.

    ``order`` must end with a unique column so that the order is total.
    Group columns must be non-null.
    """
    keys = [F.col(g).asc() for g in group_cols] + list(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    pos = (
        ranged.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
    )
    # Numbered rows are read twice (counts and final join); a re-run of the
    # range shuffle could sample other bounds, so they are materialized once.
    pos = pos.checkpoint()
    stats = pos.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    # One row per (partition, group): bounded by partitions + groups, so it is broadcast.
    joined = pos.join(F.broadcast(offsets.select("_pid", *group_cols, "_before", "_first")), ["_pid", *group_cols])
    return joined.withColumn(out, F.col("_before") + F.col("_local") - F.col("_first")).drop(
        "_pid", "_mid", "_local", "_before", "_first"
    )
