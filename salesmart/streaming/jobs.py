"""Structured Streaming jobs over arriving raw lead and opportunity files.

Each job reads a folder (or glob) of raw Parquet files as a stream with the
declared raw schema, applies the same staging as the batch mart, and keeps its
progress in a checkpoint folder, so a stop and restart neither loses nor
repeats input.  No watermark is set: late rows, even months late, update
their own month or day; the state that keeps them is one row per key for the
counts, and one row per distinct key for the deduplications.

* ``stage_opportunities_stream``: streaming ``dropDuplicates`` over the 12
  cleaned columns into an exactly-once Parquet file sink.
* ``funnel_counts_stream`` / ``daily_forms_stream``: streaming aggregates in
  update mode; every micro-batch's changed rows are stored, and the current
  result is the latest row per key.
* ``cac_allocation_stream``: each micro-batch appends its lead rows, then
  recomputes the shares of every month the batch touched from all rows of
  those months seen so far, and publishes them as that month's new version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators import staging
from salesmart.operators.allocation import SHARE_TYPE, allocate, pool_table
from salesmart.operators.features import attribute_leads
from salesmart.sources.raw import LEADS, OPPORTUNITIES, OPPORTUNITIES_SCHEMA, read_raw_stream
from salesmart.streaming.batches import latest_per_key, read_batches, write_batch


@dataclass
class StreamPaths:
    """Where a stream job keeps its progress and its results."""

    checkpoint: str
    output: str


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- opportunities


def stage_opportunities_stream(
    spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Append every cleaned opportunity row not staged before to a Parquet table."""
    raw = read_raw_stream(spark, source, OPPORTUNITIES, max_files)
    cleaned = staging.clean_opportunities(raw).dropDuplicates()
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{paths.checkpoint}/stage_opportunities")
        .option("path", paths.output)
    )
    return _run(writer, available_now)


def staged_opportunities_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The rows staged so far (the file sink's committed files only)."""
    schema = staging.clean_opportunities(spark.createDataFrame([], OPPORTUNITIES_SCHEMA)).schema
    return spark.read.schema(schema).parquet(paths.output)


# ---------------------------------------------------------------- counts


FUNNEL_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("sales_channel", T.StringType()),
        T.StructField("sourced_month", T.DateType()),
        T.StructField("lead_rows", T.LongType()),
        T.StructField("connected_rows", T.LongType()),
        T.StructField("converted_rows", T.LongType()),
    ]
)


def funnel_counts_stream(
    spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Running lead, connected and converted counts per channel and sourced month."""
    leads = attribute_leads(staging.stage_leads(read_raw_stream(spark, source, LEADS, max_files)))
    counts = leads.groupBy("sales_channel", "sourced_month").agg(
        F.count(F.lit(1)).alias("lead_rows"),
        F.count_if(F.col("connected_with_decision_maker") == F.lit(True)).alias("connected_rows"),
        F.count_if(F.col("status") == F.lit("Converted")).alias("converted_rows"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{paths.output}/funnel_counts", batch_id))
        .option("checkpointLocation", f"{paths.checkpoint}/funnel_counts")
    )
    return _run(writer, available_now)


def funnel_counts_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rows = read_batches(spark, f"{paths.output}/funnel_counts", FUNNEL_COUNT_SCHEMA)
    return latest_per_key(rows, ["sales_channel", "sourced_month"])


FORM_ROWS_SCHEMA = T.StructType(
    [T.StructField("form_submission_date", T.DateType()), T.StructField("form_rows", T.LongType())]
)
FORM_LEADS_SCHEMA = T.StructType(
    [T.StructField("form_submission_date", T.DateType()), T.StructField("distinct_leads", T.LongType())]
)


def daily_forms_stream(
    spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True, max_files: int | None = None
) -> list[StreamingQuery]:
    """Web-form rows and distinct lead ids per submission day.

    Two stateful queries over the same files: a count per day, and a
    deduplication of (day, lead id) followed by a count per day.  The
    deduplication state is keyed by the pair, so a campaign day is spread
    over all tasks.
    """
    def forms() -> DataFrame:
        staged = staging.stage_leads(read_raw_stream(spark, source, LEADS, max_files))
        return staged.where(F.col("form_submission_date").isNotNull())

    rows = forms().groupBy("form_submission_date").agg(F.count(F.lit(1)).alias("form_rows"))
    leads = (
        forms()
        .where(F.col("lead_id").isNotNull())
        .select("form_submission_date", "lead_id")
        .dropDuplicates(["form_submission_date", "lead_id"])
        .groupBy("form_submission_date")
        .agg(F.count(F.lit(1)).alias("distinct_leads"))
    )
    queries = []
    for df, name in ((rows, "form_rows"), (leads, "form_leads")):
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(lambda d, batch_id, name=name: write_batch(d, f"{paths.output}/{name}", batch_id))
            .option("checkpointLocation", f"{paths.checkpoint}/{name}")
        )
        queries.append(_run(writer, available_now))
    return queries


def daily_forms_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rows, leads = (
        latest_per_key(read_batches(spark, f"{paths.output}/{name}", schema), ["form_submission_date"])
        for name, schema in (("form_rows", FORM_ROWS_SCHEMA), ("form_leads", FORM_LEADS_SCHEMA))
    )
    joined = rows.join(leads, "form_submission_date", "left")
    return joined.select(
        "form_submission_date", "form_rows", F.coalesce("distinct_leads", F.lit(0)).cast("long").alias("distinct_leads")
    )


# ---------------------------------------------------------------- cost shares

ALLOCATION_ROW_SCHEMA = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("activity_score", T.LongType()),
        T.StructField("sourced_month", T.DateType()),
    ]
)
SHARE_COLUMNS = ("advertising_cac", "inbound_salary_cac", "outbound_salary_cac", "total_cac")
SHARE_SCHEMA = T.StructType(
    list(ALLOCATION_ROW_SCHEMA.fields) + [T.StructField(c, T.DecimalType(38, 6)) for c in SHARE_COLUMNS]
)
OUTPUT_COLUMNS = ("lead_id", "sales_channel", "sourced_month", "activity_score") + SHARE_COLUMNS


class CacAllocationState:
    """Lead rows seen so far and the current shares of every month."""

    def __init__(self, spark: SparkSession, root: str, adv_stg: DataFrame, sal_stg: DataFrame):
        self.spark = spark
        self.root = root
        self.adv_stg = adv_stg
        self.sal_stg = sal_stg

    def _rows(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/rows", ALLOCATION_ROW_SCHEMA).drop("batch")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of attributed lead rows and re-spread its months."""
        rows = batch.select(*ALLOCATION_ROW_SCHEMA.names)
        write_batch(rows, f"{self.root}/rows", batch_id, "sourced_month")
        # The months a batch touches are a handful of dates: a tiny driver-side list.
        months = [r[0] for r in rows.where(F.col("sourced_month").isNotNull()).select("sourced_month").distinct().collect()]
        if not months:
            return
        seen = self._rows().where(F.col("sourced_month").isin(months))
        pools = F.broadcast(pool_table(seen, self.adv_stg, self.sal_stg))
        shares = allocate(seen, pools).select(*[F.col(f.name).cast(f.dataType) for f in SHARE_SCHEMA.fields])
        write_batch(shares, f"{self.root}/shares", batch_id, "sourced_month")

    def current(self) -> DataFrame:
        """Shares last written for every month, plus the month-less rows (always 0)."""
        shares = read_batches(self.spark, f"{self.root}/shares", SHARE_SCHEMA, last_by="sourced_month")
        zero = F.lit(0).cast(SHARE_TYPE)
        no_month = self._rows().where(F.col("sourced_month").isNull()).withColumns({c: zero for c in SHARE_COLUMNS})
        return shares.select(*OUTPUT_COLUMNS).unionByName(no_month.select(*OUTPUT_COLUMNS))


def cac_allocation_stream(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    adv_stg: DataFrame,
    sal_stg: DataFrame,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the cost shares of every lead row current as lead files arrive."""
    leads = attribute_leads(staging.stage_leads(read_raw_stream(spark, source, LEADS, max_files)))
    state = CacAllocationState(spark, f"{paths.output}/cac_allocation", adv_stg, sal_stg)
    writer = (
        leads.writeStream.foreachBatch(lambda df, batch_id: state.apply(df, batch_id))
        .option("checkpointLocation", f"{paths.checkpoint}/cac_allocation")
    )
    return _run(writer, available_now)


def cac_allocation_output(spark: SparkSession, paths: StreamPaths, adv_stg: DataFrame, sal_stg: DataFrame) -> DataFrame:
    return CacAllocationState(spark, f"{paths.output}/cac_allocation", adv_stg, sal_stg).current()
