"""Tables that grow by one batch at a time, where writing a batch again does no harm.

Every writing of a batch is appended to partitions of its own, named by the
batch and the time. A stream that stopped midway repeats its last batch with the
same rows; readers take only the last writing, so no row is lost or counted twice.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Append ``df`` to the table at ``path`` as the rows of batch ``batch_id``."""
    rows = df.withColumns({"batch": F.lit(batch_id).cast("long"), "written": F.lit(time.time_ns())})
    rows.write.mode("append").partitionBy("batch", "written", *partition_by).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, last_by: str = "batch") -> DataFrame:
    """Rows of the last writing for each value of ``last_by``, a partition column; none if nothing was written yet."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("written", T.LongType())])
    try:
        rows = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], full)
    last = rows.groupBy(F.col(last_by).alias("_of")).agg(F.max("written").alias("_last"))  # reads no data columns
    current = rows.join(F.broadcast(last), F.col(last_by).eqNullSafe(F.col("_of")) & (F.col("written") == F.col("_last")), "left_semi")
    return current.select(*schema.names, "batch")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For every key (null a value), the row written by the latest batch."""
    values = [c for c in df.columns if c not in keys and c != "batch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
    return latest.select(*keys, "_latest.*")
