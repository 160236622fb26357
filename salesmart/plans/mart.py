"""Mart jobs: staging, bridges, fact, the four published reports and the full refresh.

Every job takes ``(spark, raw_dir)``, reads the four raw tables below
``raw_dir`` (``<raw_dir>/<table>.parquet``) and returns a lazy DataFrame.
Jobs whose output is a stored table write a fresh version of it under the
mart folder (see ``salesmart.sources.store``) and return the stored rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import bridges as B
from salesmart.operators import fact as fact_ops
from salesmart.operators import funnel
from salesmart.operators import staging
from salesmart.sources import raw
from salesmart.sources.store import materialize_full_refresh, publish_view, read_stored, store_dir


@dataclass
class Staged:
    """The four staged tables of one raw folder, as lazy DataFrames."""

    leads: DataFrame
    opportunities: DataFrame
    advertising: DataFrame
    salary: DataFrame


def staged_tables(spark: SparkSession, raw_dir: str) -> Staged:
    tables = raw.read_raw_tables(spark, raw_dir)
    return Staged(
        leads=staging.stage_leads(tables[raw.LEADS]),
        opportunities=staging.stage_opportunities(tables[raw.OPPORTUNITIES]),
        advertising=staging.stage_expenses_advertising(tables[raw.EXPENSES_ADVERTISING]),
        salary=staging.stage_expenses_salary(tables[raw.EXPENSES_SALARY]),
    )


def fact_from(staged: Staged) -> DataFrame:
    return fact_ops.build_fact(staged.leads, staged.opportunities, staged.advertising, staged.salary)


def lead_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact built from the raw tables, without storing it."""
    return fact_from(staged_tables(spark, raw_dir))


# ---------------------------------------------------------------- staging


def stage_leads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged leads: trimmed ids and lists, repaired form date, numeric predicted sales."""
    return staging.stage_leads(raw.read_raw(spark, raw_dir, raw.LEADS))


def stage_leads_stored(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged leads written as a new full version of ``leads_stg``."""
    return materialize_full_refresh(stage_leads(spark, raw_dir), "leads_stg", store_dir(spark, raw_dir))


def stage_opportunities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged opportunities written as a new full version of ``opportunities_stg``."""
    df = staging.stage_opportunities(raw.read_raw(spark, raw_dir, raw.OPPORTUNITIES))
    return materialize_full_refresh(df, "opportunities_stg", store_dir(spark, raw_dir))


def stage_expenses_advertising(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged advertising sheet written as a new full version of ``expenses_advertising_stg``."""
    df = staging.stage_expenses_advertising(raw.read_raw(spark, raw_dir, raw.EXPENSES_ADVERTISING))
    return materialize_full_refresh(df, "expenses_advertising_stg", store_dir(spark, raw_dir))


def stage_expenses_salary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged salary sheet written as a new full version of ``expenses_salary_commissions_stg``."""
    df = staging.stage_expenses_salary(raw.read_raw(spark, raw_dir, raw.EXPENSES_SALARY))
    return materialize_full_refresh(df, "expenses_salary_commissions_stg", store_dir(spark, raw_dir))


def _bridge_job(spark: SparkSession, raw_dir: str, bridge: B.Bridge) -> DataFrame:
    df = B.build_bridge(stage_leads(spark, raw_dir), bridge)
    return materialize_full_refresh(df, bridge.table, store_dir(spark, raw_dir))


def bridge_lead_cuisines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cuisine bridge written as a new full version of ``lead_cuisines_stg``."""
    return _bridge_job(spark, raw_dir, B.CUISINES)


def bridge_lead_marketplaces(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Marketplace bridge written as a new full version of ``lead_marketplaces_stg``."""
    return _bridge_job(spark, raw_dir, B.MARKETPLACES)


def bridge_lead_online_ordering(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Online-ordering bridge written as a new full version of ``lead_online_ordering_stg``."""
    return _bridge_job(spark, raw_dir, B.ONLINE_ORDERING)


# ---------------------------------------------------------------- fact


def build_lead_opportunity_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 37-column lead-opportunity fact."""
    return lead_fact(spark, raw_dir)


def build_lead_opportunity_fact_stored(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact written as a new full version of ``f_lead_opportunity``, laid out by sourced month."""
    return materialize_full_refresh(
        lead_fact(spark, raw_dir), "f_lead_opportunity", store_dir(spark, raw_dir), partition_by="sourced_month"
    )


# ---------------------------------------------------------------- reports

REPORT_VIEWS = {
    "channel_return_v": (("sales_channel",), None),
    "location_count_return_v": (("sales_channel", "location_count_segment"), "Inbound"),
    "marketplaces_count_return_v": (("sales_channel", "marketplaces_count"), "Inbound"),
    "online_ordering_return_v": (("sales_channel", "online_ordering_segment"), "Inbound"),
}


def report_view(fact: DataFrame, view: str) -> DataFrame:
    """Build and publish one of the four named report views over ``fact``."""
    dims, channel = REPORT_VIEWS[view]
    return publish_view(funnel.funnel_report(fact, dims, channel), view)


def report_channel_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funnel rates, cost and return per sales channel, January to June 2024 (view ``channel_return_v``)."""
    return report_view(lead_fact(spark, raw_dir), "channel_return_v")


def report_location_count_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inbound report per location-count band (view ``location_count_return_v``)."""
    return report_view(lead_fact(spark, raw_dir), "location_count_return_v")


def report_marketplaces_count_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inbound report per number of marketplaces used (view ``marketplaces_count_return_v``)."""
    return report_view(lead_fact(spark, raw_dir), "marketplaces_count_return_v")


def report_online_ordering_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inbound report per online-ordering segment (view ``online_ordering_return_v``)."""
    return report_view(lead_fact(spark, raw_dir), "online_ordering_return_v")


# ---------------------------------------------------------------- full refresh

_REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("object_kind", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def refresh_mart_into(spark: SparkSession, raw_dir: str, mart_dir: str) -> DataFrame:
    """Refresh every stored table and published view in dependency order.

    Raw tables are staged and stored first; bridges and the fact are built
    from the stored staged tables; the reports are published over the stored
    fact.  Each object is read back for its row count.  Every table is a new
    full version, so a second run, or a rerun after a stopped run, yields the
    same objects and counts.
    """
    tables = raw.read_raw_tables(spark, raw_dir)
    counts: dict[str, tuple[str, str, int]] = {}

    def store(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        stored = materialize_full_refresh(df, name, mart_dir, partition_by)
        counts[name] = (name, "table", stored.count())
        return stored

    def in_parallel(*steps):
        # Independent writes run as concurrent Spark jobs, so small stages share the cores.
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            return [f.result() for f in [pool.submit(step) for step in steps]]

    leads_stg, opps_stg, adv_stg, sal_stg = in_parallel(
        lambda: store(staging.stage_leads(tables[raw.LEADS]), "leads_stg"),
        lambda: store(staging.stage_opportunities(tables[raw.OPPORTUNITIES]), "opportunities_stg"),
        lambda: store(staging.stage_expenses_advertising(tables[raw.EXPENSES_ADVERTISING]), "expenses_advertising_stg"),
        lambda: store(staging.stage_expenses_salary(tables[raw.EXPENSES_SALARY]), "expenses_salary_commissions_stg"),
    )
    results = in_parallel(
        *[lambda b=b: store(B.build_bridge(leads_stg, b), b.table) for b in B.BRIDGES],
        lambda: store(
            fact_ops.build_fact(leads_stg, opps_stg, adv_stg, sal_stg), "f_lead_opportunity", partition_by="sourced_month"
        ),
    )
    fact = results[-1]
    views = {view: report_view(fact, view) for view in REPORT_VIEWS}
    view_counts = in_parallel(*[lambda v=v: (v, "view", views[v].count()) for v in views])
    order = ["leads_stg", "opportunities_stg", "expenses_advertising_stg", "expenses_salary_commissions_stg"]
    order += [b.table for b in B.BRIDGES] + ["f_lead_opportunity"]
    rows = [counts[name] for name in order] + view_counts
    return spark.createDataFrame(rows, _REFRESH_SCHEMA)


def refresh_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full refresh of the mart of ``raw_dir`` into its folder under the shared root."""
    return refresh_mart_into(spark, raw_dir, store_dir(spark, raw_dir))


# ---------------------------------------------------------------- stored mart


def read_stored_table(spark: SparkSession, raw_dir: str, name: str = "f_lead_opportunity") -> DataFrame:
    """Newest complete version of a stored table of the mart of ``raw_dir``, in any session."""
    return read_stored(spark, store_dir(spark, raw_dir), name)


def publish_stored_reports(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Publish the four report views over the stored fact; only the months of the report period are read."""
    fact = read_stored_table(spark, raw_dir)
    return {view: report_view(fact, view) for view in REPORT_VIEWS}


def reports_from_stored_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rows of all four published reports as of the last refresh, with their own grouping value as text."""
    parts = []
    for view, report in publish_stored_reports(spark, raw_dir).items():
        own = [c for c in REPORT_VIEWS[view][0] if c != "sales_channel"]
        segment = F.col(own[0]).cast("string") if own else F.lit(None).cast("string")
        shown = [c for c in report.columns if c not in ("sales_channel", *own)]
        parts.append(report.select(F.lit(view).alias("report_name"), "sales_channel", segment.alias("segment"), *shown))
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first
