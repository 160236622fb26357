"""Stored mart objects: full-refresh tables, published views and read-back.

Every refresh writes a table into a brand-new version folder and then records
that version as complete. Readers take the version recorded last, in any
session, so a refresh replaces the earlier rows without deleting files, and a
refresh stopped midway leaves the earlier version current.

Stored tables lie in the session's warehouse folder, next to the catalog's own
tables. Scratch data (lineage cuts, stream progress) goes to the checkpoint
folder instead.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """Shared folder for stream progress and lineage cuts."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach."
    )


def store_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder of the mart built from the raw tables in ``source_dir``.

    Marts of different inputs never share a folder.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/salesmart/mart-{digest}"


def new_version_path(base_dir: str, name: str) -> str:
    """A fresh, never-used folder for a new version of object ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base_dir.rstrip('/')}/{name}/v-{stamp}-{uuid.uuid4().hex[:10]}"


_VERSIONS = "path string, recorded_ns long, schema string"


def record_version(spark: SparkSession, base_dir: str, name: str, path: str, schema: T.StructType | None = None) -> None:
    """Make the complete version at ``path`` the current one of object ``name``."""
    row = spark.createDataFrame([(path, time.time_ns(), schema and schema.json())], _VERSIONS)
    row.coalesce(1).write.mode("append").parquet(f"{base_dir.rstrip('/')}/{name}/versions")


def _current(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    try:
        versions = spark.read.schema(_VERSIONS).parquet(f"{base_dir.rstrip('/')}/{name}/versions")
    except AnalysisException as err:
        raise LookupError(f"{name} was never stored in {base_dir}") from err
    row = versions.agg(F.max(F.struct("recorded_ns", "path", "schema")).alias("last")).first()
    return row["last"]["path"], row["last"]["schema"]


def current_version(spark: SparkSession, base_dir: str, name: str) -> str:
    """Folder of the newest complete version of a stored table or model; LookupError if there is none."""
    return _current(spark, base_dir, name)[0]


def read_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """All rows of the newest complete version of table ``name``; LookupError if it was never stored."""
    path, schema = _current(spark, base_dir, name)
    fields = T.StructType.fromJson(json.loads(schema))
    return spark.read.schema(fields).parquet(path).select(*fields.names)


def materialize_full_refresh(
    df: DataFrame,
    name: str,
    base_dir: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Store ``df`` in full as a new version of table ``name`` and read it back.

    The returned DataFrame scans the stored files, which cuts the lineage of
    everything computed to build them.  ``partition_by`` lays the files out by
    one column so that later filters on it prune whole folders.
    """
    path = new_version_path(base_dir, name)
    writer = df.write.mode("errorifexists").option("compression", "zstd")  # ids and hashes take about half the room
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    record_version(spark, base_dir, name, path, df.schema)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the session view ``name`` over ``df`` and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_back(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a published view or catalog table."""
    return spark.table(name)
