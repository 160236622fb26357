"""Acquisition cost: spread monthly spend pools over the leads sourced in each month.

Three pools are spread over the lead rows of one channel whose sourced month
equals the expense month:

* advertising over Inbound rows, equal shares (weight 1);
* inbound salary over Inbound rows, weighted by activity score;
* outbound salary over Outbound rows, weighted by activity score.

A share is ``amount x weight / total weight`` in exact decimal arithmetic,
rounded half up to 6 places (``decimal(38,6)``).

Plan.  Instead of one window per pool (which would send a whole month, a third
of the data on a campaign month, to a single task), the denominators come
from one aggregate by (channel, month).  The aggregate combines map-side, so
its shuffle is a few rows per task.  It is joined with the expense sheets,
giving at most two rows per expense month, and that small table is broadcast
to the leads: the lead rows themselves are never shuffled for allocation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.features import INBOUND, OUTBOUND
from salesmart.operators.ranking import rank_within_groups, row_uid

SHARE_TYPE = "decimal(38,6)"
_AMOUNT = "decimal(18,2)"
_WEIGHT = "decimal(19,0)"

# Largest pool table that is broadcast; beyond it the allocation falls back to
# a shuffle join.  Rows are (channel, month), so real marts stay far below it.


@dataclass(frozen=True)
class Pool:
    """One monthly spend pool: where its amount comes from and whom it is spread over."""

    name: str
    channel: str
    amount_column: str
    weighted: bool


POOLS = (
    Pool("advertising", INBOUND, "advertising_amount", weighted=False),
    Pool("inbound_salary", INBOUND, "inbound_amount", weighted=True),
    Pool("outbound_salary", OUTBOUND, "outbound_amount", weighted=True),
)

# Pools ranked together when whole cents are handed out: each pass holds pools
# of different channels only.
RANKING_PASSES = (("advertising",), ("inbound_salary", "outbound_salary"))


#: Whole cents and weights whose product is exact.
_WHOLE = "decimal(19,0)"


def monthly_amounts(adv_stg: DataFrame, sal_stg: DataFrame) -> DataFrame:
    """One row per expense month with the three pool amounts (null where a sheet lacks it).

    Staged months are one row each when the sheet keeps one row per month;
    should two labels read as the same month, their amounts are summed so that
    no lead is allocated twice.
    """
    adv = (
        adv_stg.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("advertising_amount").cast(_AMOUNT).alias("advertising_amount"))
    )
    sal = (
        sal_stg.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.sum("inbound_amount").cast(_AMOUNT).alias("inbound_amount"),
            F.sum("outbound_amount").cast(_AMOUNT).alias("outbound_amount"),
        )
    )
    return adv.join(sal, "month", "full")


def pool_totals(attributed: DataFrame) -> DataFrame:
    """Eligible rows and weight total per (channel, sourced month), all lead rows counted."""
    return (
        attributed.where(F.col("sourced_month").isNotNull())
        .groupBy("sales_channel", "sourced_month")
        .agg(
            F.count(F.lit(1)).alias("eligible_rows"),
            F.sum("activity_score").alias("weight_total"),
        )
    )


def pool_table(attributed: DataFrame, adv_stg: DataFrame, sal_stg: DataFrame) -> DataFrame:
    """(channel, month) rows with the amount and the denominator of every pool of that channel.

    Month labels read as the years 2000 to 2099 only, so with two channels the
    table has at most 2,400 rows and is always broadcast.
    """
    amounts = monthly_amounts(adv_stg, sal_stg).withColumnRenamed("month", "sourced_month")
    table = pool_totals(attributed).join(amounts, "sourced_month", "inner")
    cols = [F.col("sales_channel"), F.col("sourced_month"), F.col("eligible_rows"), F.col("weight_total")]
    for pool in POOLS:
        on_channel = F.col("sales_channel") == F.lit(pool.channel)
        cols.append(F.when(on_channel, F.col(pool.amount_column)).alias(f"{pool.name}_pool_amount"))
    return table.select(*cols)


def share(amount: Column, weight: Column, total: Column) -> Column:
    """amount x weight / total, multiplied first, rounded half up to 6 places; null on total 0."""
    return F.try_divide(amount.cast(_AMOUNT) * weight.cast(_WEIGHT), total.cast(_WEIGHT))


def allocate(attributed: DataFrame, pools: DataFrame, include_null_ids: bool = False) -> DataFrame:
    """Attach the three cost shares and ``total_cac`` to every lead row.

    Rows outside a pool (other channel, no month, no expense row, zero weight
    total) get 0.  Rows with a null ``lead_id`` count in the denominators but
    receive no share unless ``include_null_ids``.
    """
    joined = attributed.join(pools, ["sales_channel", "sourced_month"], "left")
    has_id = F.lit(True) if include_null_ids else F.col("lead_id").isNotNull()
    out = joined
    for pool in POOLS:
        weight = F.col("activity_score") if pool.weighted else F.lit(1)
        total = F.col("weight_total") if pool.weighted else F.col("eligible_rows")
        value = F.when(has_id, share(F.col(f"{pool.name}_pool_amount"), weight, total))
        out = out.withColumn(f"{pool.name}_cac", F.coalesce(value, F.lit(0)).cast(SHARE_TYPE))
    out = out.withColumn(
        "total_cac",
        (F.col("advertising_cac") + F.col("inbound_salary_cac") + F.col("outbound_salary_cac")).cast(SHARE_TYPE),
    )
    return out.drop("eligible_rows", "weight_total", *[f"{p.name}_pool_amount" for p in POOLS])


def allocate_costs(attributed: DataFrame, adv_stg: DataFrame, sal_stg: DataFrame) -> DataFrame:
    """Pool table built, broadcast and joined to the attributed leads."""
    return allocate(attributed, F.broadcast(pool_table(attributed, adv_stg, sal_stg)))


def cent_allocation(attributed: DataFrame, adv_stg: DataFrame, sal_stg: DataFrame) -> DataFrame:
    """Whole-cent shares that add up exactly to each pool's monthly amount.

    Largest-remainder method per (month, pool), all in exact integer
    arithmetic: every eligible row first gets ``floor(cents x w / W)``, then
    the cents still missing go one each to the rows with the largest dropped
    remainders, ties to the smaller lead id (null last).  Rows with a null
    lead id take part.  The missing cents of a pool are fewer than its rows,
    so a row gets at most one extra cent: it does when its rank among the
    pool's rows is below the missing count.  Ranks come from
    ``rank_within_groups``, which never sends a whole month to one task.
    """
    pools = F.broadcast(pool_table(attributed, adv_stg, sal_stg))
    needed = attributed.select("lead_id", "sales_channel", "sourced_month", "activity_score")
    rows = row_uid(needed).join(pools, ["sales_channel", "sourced_month"], "left")
    for pool in POOLS:
        weight = (F.col("activity_score") if pool.weighted else F.lit(1)).cast(_WHOLE)
        total = (F.col("weight_total") if pool.weighted else F.col("eligible_rows")).cast(_WHOLE)
        cents = (F.col(f"{pool.name}_pool_amount") * 100).cast(_WHOLE)
        eligible = cents.isNotNull() & total.isNotNull() & (total > 0)
        rows = rows.withColumn(f"_{pool.name}_num", F.when(eligible, cents * weight))
        rows = rows.withColumn(f"_{pool.name}_tot", F.when(eligible, total))
        rows = rows.withColumn(f"_{pool.name}_cents", F.when(eligible, cents))
        num, tot = F.col(f"_{pool.name}_num"), F.col(f"_{pool.name}_tot")
        rows = rows.withColumn(f"_{pool.name}_base", F.call_function("div", num, tot))
        rows = rows.withColumn(f"_{pool.name}_rem", num % tot)

    # Missing cents per (channel, month, pool): one small aggregate, broadcast back.
    group = ["sales_channel", "sourced_month"]
    missing = rows.where(F.col("sourced_month").isNotNull()).groupBy(*group).agg(
        *[
            (F.max(f"_{p.name}_cents") - F.sum(f"_{p.name}_base")).alias(f"_{p.name}_missing")
            for p in POOLS
        ]
    )
    # The lead rows feed a ranked and an unranked branch per pool; a checkpoint
    # (to the shared checkpoint folder) keeps each step from recomputing the last.
    rows = rows.join(F.broadcast(missing), group, "left").checkpoint()

    # Pools over disjoint channels never share a (channel, month) group, so the
    # two salary pools are ranked in one pass: two passes rank all three pools.
    for names in RANKING_PASSES:
        rows = (
            rows.withColumn("_p_base", F.coalesce(*[F.col(f"_{n}_base") for n in names]))
            .withColumn("_p_rem", F.coalesce(*[F.col(f"_{n}_rem") for n in names]))
            .withColumn(
                "_p_miss",
                F.coalesce(*[F.when(F.col(f"_{n}_base").isNotNull(), F.col(f"_{n}_missing")) for n in names]),
            )
        )
        needs_rank = F.col("_p_base").isNotNull() & (F.col("_p_miss") > 0)
        ranked = rank_within_groups(
            rows.where(needs_rank),
            group,
            [F.col("_p_rem").desc(), F.col("lead_id").asc_nulls_last(), F.col("_uid").asc()],
            out="_rank",
        )
        ranked = ranked.withColumn("_extra", F.when(F.col("_rank") < F.col("_p_miss"), 1).otherwise(0)).drop("_rank")
        rest = rows.where(~F.coalesce(needs_rank, F.lit(False))).withColumn("_extra", F.lit(0))
        rows = ranked.unionByName(rest)
        for n in names:
            rows = rows.withColumn(f"{n}_cents", F.coalesce(F.col(f"_{n}_base") + F.col("_extra"), F.lit(0)).cast("long"))
        rows = rows.drop("_p_base", "_p_rem", "_p_miss", "_extra").checkpoint()

    rows = rows.withColumn(
        "total_cents", F.col("advertising_cents") + F.col("inbound_salary_cents") + F.col("outbound_salary_cents")
    )
    return rows.select(
        "lead_id",
        "sales_channel",
        "sourced_month",
        "advertising_cents",
        "inbound_salary_cents",
        "outbound_salary_cents",
        "total_cents",
    )
