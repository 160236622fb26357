"""Incremental maintenance of the staged leads and of the stored fact.

``IncrementalFact`` keeps the fact current as batches of raw lead and
opportunity rows arrive, without rebuilding untouched months.  A batch
touches the sourced months of its new lead rows and the months of every
stored lead that references one of its opportunity ids (a new opportunity
version changes those leads' opportunity columns).  For the touched months
only, the fact is rebuilt from all lead rows of those months seen so far
(their cost shares are re-spread, since every share of a month depends on
the month's totals) and from all opportunity rows seen so far; the result is
that month's new version.  The current fact is the latest version of every
month.

Every batch is stored under its number, and applying the same batch again
replaces what it stored, so a job that stopped midway just repeats its last batch.

``upsert_staged_leads`` merges a new raw lead export into the staged leads by
lead id: the export's rows replace every stored row of the ids it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import staging
from salesmart.operators.fact import FACT_COLUMNS, assemble_fact, lead_features
from salesmart.sources.raw import LEADS_SCHEMA, OPPORTUNITIES_SCHEMA
from salesmart.streaming.batches import read_batches, write_batch


def _empty_schema(spark: SparkSession, transform, schema):
    return transform(spark.createDataFrame([], schema)).schema


class IncrementalFact:
    """Stored fact under ``root`` kept current batch by batch."""

    def __init__(self, spark: SparkSession, root: str, adv_stg: DataFrame, sal_stg: DataFrame):
        self.spark = spark
        self.root = root
        self.adv_stg = adv_stg
        self.sal_stg = sal_stg
        self.lead_schema = _empty_schema(spark, lambda d: lead_features(staging.stage_leads(d)), LEADS_SCHEMA)
        self.opportunity_schema = _empty_schema(spark, staging.clean_opportunities, OPPORTUNITIES_SCHEMA)
        self.fact_schema = _empty_schema(
            spark,
            lambda d: assemble_fact(
                lead_features(staging.stage_leads(d)),
                staging.clean_opportunities(spark.createDataFrame([], OPPORTUNITIES_SCHEMA)),
                adv_stg.limit(0),
                sal_stg.limit(0),
            ),
            LEADS_SCHEMA,
        )

    def apply(self, batch_id: int, raw_leads: DataFrame, raw_opportunities: DataFrame) -> None:
        """Add one batch of raw rows, or repeat it."""
        new_leads = lead_features(staging.stage_leads(raw_leads))
        new_opps = staging.clean_opportunities(raw_opportunities)
        write_batch(new_leads, f"{self.root}/leads", batch_id, "sourced_month")
        write_batch(new_opps, f"{self.root}/opportunities", batch_id)

        all_leads = read_batches(self.spark, f"{self.root}/leads", self.lead_schema).drop("batch")
        new_ids = new_opps.select(F.col("opportunity_id").alias("_oid")).where(F.col("_oid").isNotNull()).distinct()
        referencing = all_leads.join(new_ids, all_leads["converted_opportunity_id"] == new_ids["_oid"], "left_semi")
        touched = new_leads.select("sourced_month").union(referencing.select("sourced_month")).distinct()
        # Touched months are a handful of dates: a small driver-side list.
        months = [r[0] for r in touched.collect()]
        if not months:
            return
        dated = [m for m in months if m is not None]
        in_touched = F.col("sourced_month").isin(dated) if dated else F.lit(False)
        if len(dated) < len(months):
            in_touched = in_touched | F.col("sourced_month").isNull()
        subset = all_leads.where(in_touched)
        opps_stg = read_batches(self.spark, f"{self.root}/opportunities", self.opportunity_schema).drop("batch").distinct()
        fact = assemble_fact(subset, opps_stg, self.adv_stg, self.sal_stg)
        write_batch(fact, f"{self.root}/fact", batch_id, "sourced_month")

    def current(self) -> DataFrame:
        """The latest stored version of every sourced month (null month included)."""
        return read_batches(self.spark, f"{self.root}/fact", self.fact_schema, last_by="sourced_month").select(*FACT_COLUMNS)


def upsert_staged_leads(existing_stg: DataFrame, new_raw_leads: DataFrame) -> DataFrame:
    """Staged leads after merging a raw export by lead id.

    Stored rows whose lead id appears in the export are replaced by the
    export's staged rows; all other stored rows stay.  Rows without a lead id
    never match and are kept (stored) or added (export).
    """
    new_stg = staging.stage_leads(new_raw_leads)
    ids = new_stg.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()
    kept = existing_stg.join(ids, "lead_id", "left_anti")
    return kept.select(*existing_stg.columns).unionByName(new_stg)
