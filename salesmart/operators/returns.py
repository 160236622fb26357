"""Cost and return seen from other sides: per sales rep, in one currency, without repeats, between refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import month_start
from salesmart.operators.allocation import allocate_costs
from salesmart.operators.fact import attach_opportunities
from salesmart.operators.features import account_value, attribute_leads
from salesmart.operators.funnel import WON, in_period

COST = "decimal(38,6)"
VALUE = "decimal(38,4)"


def _is_won() -> Column:
    return F.coalesce(F.col("stage_name") == WON, F.lit(False))


def _total(c: str | Column, kind: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(kind)


def _won_value() -> Column:
    return F.when(_is_won(), F.col("annual_account_value"))


def rep_cost_and_return(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Salary cost, leads and won value per sales rep and sourced month.

    A fact row is credited to the rep who held its lead when the month ended, so
    later handovers change nothing. Fact rows are summed up per lead and month
    before they meet the holding periods: all rows without a lead id are one row a month by then.
    """
    measures = {"lead_rows": "long", "won_count": "long", "salary_cac": COST, "won_value": VALUE}
    per_lead = fact.groupBy("lead_id", "sourced_month").agg(
        F.count(F.lit(1)).alias("lead_rows"),
        F.count_if(_is_won()).alias("won_count"),
        F.sum(F.col("inbound_salary_cac") + F.col("outbound_salary_cac")).alias("salary_cac"),
        F.sum(_won_value()).alias("won_value"),
    )
    held = periods.select(F.col("lead_id").alias("_lead"), "rep_id", "held_from", "held_until")
    month_end = F.add_months("sourced_month", 1).cast("timestamp_ntz")
    in_charge = (F.col("held_from") < month_end) & (F.col("held_until").isNull() | (F.col("held_until") >= month_end))
    credited = per_lead.join(held, (F.col("lead_id") == F.col("_lead")) & in_charge, "left")
    return credited.groupBy("rep_id", "sourced_month").agg(*[_total(name, kind).alias(name) for name, kind in measures.items()])


def in_reais(text: str) -> Column:
    """Whether a raw amount text is in reais; any other is in dollars."""
    return F.coalesce(F.contains(F.upper(text), F.lit("R$")), F.lit(False))


def monthly_rates(raw_rates: DataFrame) -> DataFrame:
    """Month and reais per dollar, where the rate is above 0."""
    rates = raw_rates.where("reais_per_dollar > 0").select(month_start("month").alias("_month"), "reais_per_dollar")
    return rates.where("_month is not null").groupBy("_month").agg(F.max("reais_per_dollar").alias("_rate"))


def _in_dollars(df: DataFrame, rates: DataFrame, month: str, amounts: dict[str, str]) -> DataFrame:
    """``df`` with each amount column in dollars; ``amounts`` names the column that says if it is in reais."""
    priced = df.join(F.broadcast(rates), F.col(month) == F.col("_month"), "left")
    for amount, in_reais in amounts.items():
        converted = F.round(F.col(amount) / F.col("_rate"), 2).cast("decimal(18,2)")
        priced = priced.withColumn(amount, F.when(F.col(in_reais), converted).otherwise(F.col(amount)))
    return priced.drop("_month", "_rate", *amounts.values())


def return_in_us_dollars(leads: DataFrame, opportunities_stg: DataFrame, adv: DataFrame, sal: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """Cost, won value and return per sales channel and sourced month, all in US dollars.

    The three staged tables ``leads``, ``adv`` and ``sal`` carry an ``<amount>_in_reais``
    flag for each of their amounts. Spend is converted at the rate of its own month, a
    lead's predicted sales at that of its sourced month, both before cost is spread and
    accounts are valued. An amount in reais without a rate is unknown.
    """
    rates = monthly_rates(raw_rates)
    adv = _in_dollars(adv, rates, "month", {"advertising_amount": "advertising_amount_in_reais"})
    sal = _in_dollars(sal, rates, "month", {f"{x}_amount": f"{x}_amount_in_reais" for x in ("inbound", "outbound")})
    attributed = attribute_leads(leads).withColumn("_known", F.col("predicted_sales_amount").isNotNull())
    priced = _in_dollars(attributed, rates, "sourced_month", {"predicted_sales_amount": "predicted_sales_amount_in_reais"})
    valued = priced.withColumn("annual_account_value", account_value())
    fact = attach_opportunities(allocate_costs(valued, adv, sal), opportunities_stg)
    sums = fact.groupBy("sales_channel", "sourced_month").agg(
        F.count_if(_is_won()).alias("won_count"),
        F.count_if(_is_won() & F.col("_known") & F.col("predicted_sales_amount").isNull()).alias("unconverted_won"),
        _total(_won_value(), VALUE).alias("won_value"),
        _total("total_cac", COST).alias("total_cac"),
    )
    return sums.withColumn("total_return", (F.col("won_value") - F.col("total_cac")).cast(COST))


def report_inflation(fact: DataFrame, allocation: DataFrame) -> DataFrame:
    """What repeats add to each channel's counts, won value and cost in the report period.

    Each pair of columns holds the figure of the reports and the one without
    repeats: lead ids once, won opportunities once at their largest value, and the
    cost that was really spread. Rows are summed up per id first, so no id is held in a list.
    """
    rows = fact.where(in_period())
    leads = rows.groupBy("sales_channel", "lead_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_cac").alias("cac"))
    leads = leads.groupBy("sales_channel").agg(
        F.sum("n").alias("lead_rows"), F.count("lead_id").alias("distinct_leads"), _total("cac", COST).alias("total_cac")
    )
    value = F.col("annual_account_value")
    deals = rows.where(_is_won()).groupBy("sales_channel", "opportunity_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("every"), F.max(value).alias("once")
    )
    deals = deals.groupBy("sales_channel").agg(
        F.sum("n").alias("won_rows"), F.count("opportunity_id").alias("distinct_won"), F.sum("every").alias("won_value"), F.sum("once").alias("won_value_once")
    )
    spread = allocation.where(in_period()).groupBy("sales_channel").agg(_total("total_cac", COST).alias("allocated_cac"))
    filled = leads.join(deals, "sales_channel", "left").join(spread, "sales_channel", "left")
    zero = F.lit(0)
    return filled.select(
        "sales_channel",
        "lead_rows",
        "distinct_leads",
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ("won_rows", "distinct_won")],
        *[F.coalesce(c, zero).cast(VALUE).alias(c) for c in ("won_value", "won_value_once")],
        "total_cac",
        F.coalesce("allocated_cac", zero).cast(COST).alias("allocated_cac"),
    )


def fact_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """What changed between two versions of the fact, per channel, sourced month and kind of lead.

    A lead is ``new`` if only the later version has it, ``gone`` if only the earlier
    one has it, else ``kept``; rows without a lead id are one lead. Both versions
    are summed up per lead and month before they are compared.
    """
    group = ["sales_channel", "sourced_month"]

    def per_lead(fact: DataFrame, sign: int) -> DataFrame:
        return fact.groupBy("lead_id", *group).agg(
            (F.count(F.lit(1)) * sign).alias("lead_rows"),
            (F.count_if(_is_won()) * sign).alias("won_count"),
            (_total(_won_value(), VALUE) * sign).cast(VALUE).alias("won_value"),
            (_total("total_cac", COST) * sign).cast(COST).alias("total_cac"),
        ).withColumn("_later", F.lit(sign > 0))

    both = per_lead(later, 1).unionByName(per_lead(earlier, -1))
    seen = both.groupBy("lead_id").agg(F.bool_or("_later").alias("_now"), F.bool_or(~F.col("_later")).alias("_then"))
    finding = F.when(F.col("_now") & F.col("_then"), "kept").when(F.col("_now"), "new").otherwise("gone")
    kinds = seen.select(F.col("lead_id").alias("_lead"), finding.alias("finding"))
    found = both.join(kinds, F.col("lead_id").eqNullSafe(F.col("_lead")))
    kept = {"lead_rows": "long", "won_count": "long", "won_value": VALUE, "total_cac": COST}
    return found.groupBy(*group, "finding").agg(*[F.sum(c).cast(kind).alias(f"{c}_change") for c, kind in kept.items()])
