"""Jobs that set the mart against sales reps, exchange rates and the billing system.

Each is a function of ``(spark, raw_dir)`` over the raw tables below ``raw_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import bookings as deals
from salesmart.operators import returns
from salesmart.operators.features import attribute_leads, with_list_segments
from salesmart.operators.models import forecast_booked_value
from salesmart.operators.notes import lost_reason_terms as reason_terms
from salesmart.operators.staging import stage_expenses_advertising, stage_expenses_salary, stage_leads
from salesmart.operators.touches import touch_attribution as attribute_touches
from salesmart.plans.analytics import cac_allocation, lead_holding_periods, save_model_and_figures
from salesmart.plans.mart import fact_from, lead_fact, staged_tables
from salesmart.sources import raw


def rep_cost_and_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Salary cost, leads and won value of the rep who held each lead at the end of its month."""
    return returns.rep_cost_and_return(lead_fact(spark, raw_dir), lead_holding_periods(spark, raw_dir))


def return_in_us_dollars(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cost, won value and return per channel and month, with amounts in reais converted."""
    t = raw.read_raw_tables(spark, raw_dir)

    def flag(text: str, amount: str):
        return returns.in_reais(text).alias(f"{amount}_in_reais")

    leads = stage_leads(t[raw.LEADS], also=(flag(raw.PREDICTED_SALES, "predicted_sales_amount"),))
    adv = stage_expenses_advertising(t[raw.EXPENSES_ADVERTISING], also=(flag("advertising", "advertising_amount"),))
    teams = [flag(f"{team}_sales_team", f"{team}_amount") for team in ("inbound", "outbound")]
    sal = stage_expenses_salary(t[raw.EXPENSES_SALARY], also=tuple(teams))
    opportunities = staged_tables(spark, raw_dir).opportunities
    return returns.return_in_us_dollars(leads, opportunities, adv, sal, raw.read_exchange_rates(spark, raw_dir))


def booked_value_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated value of won deals, as the reports count it, against what was booked for them."""
    staged = staged_tables(spark, raw_dir)
    booked = deals.distinct_bookings(raw.read_bookings(spark, raw_dir))
    return deals.booked_value_reconciliation(fact_from(staged), staged.opportunities, booked)


def booked_value_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much of the yearly value signed each month is still booked in later months."""
    return deals.booked_value_retention(deals.distinct_bookings(raw.read_bookings(spark, raw_dir)))


def booked_value_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly value that each open opportunity is likely to bring; model and hold-out figures are kept."""
    staged = staged_tables(spark, raw_dir)
    booked = booked_value_reconciliation(spark, raw_dir)
    result = forecast_booked_value(with_list_segments(attribute_leads(staged.leads)), staged.opportunities, booked)
    figures = ("holdout_ids", "holdout_top_half_share", "holdout_forecast_ratio")
    save_model_and_figures(spark, raw_dir, "booked_value_forecast", result.model, {name: getattr(result, name) for name in figures})
    return result.forecast


def lost_reason_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Words that set the notes of each lost reason apart, to learn what lies behind the reason picked."""
    return reason_terms(staged_tables(spark, raw_dir).opportunities)


def report_inflation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What repeated leads, opportunity versions and shared opportunities add to the reports."""
    return returns.report_inflation(lead_fact(spark, raw_dir), cac_allocation(spark, raw_dir))


def time_to_close_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of opportunities won, lost or still open after each number of days."""
    return deals.time_to_close_curve(staged_tables(spark, raw_dir).opportunities)


def touch_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Won leads credited to calls, emails, meetings and texts by what would be lost without each."""
    staged = staged_tables(spark, raw_dir)
    return attribute_touches(staged.leads, fact_from(staged))
