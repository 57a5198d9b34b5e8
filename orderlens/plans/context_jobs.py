"""Jobs that ask what goes along with spending, and how reliable the reported spend is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.calendar import weekend_flag
from orderlens.operators import context, finance, versions
from orderlens.plans.orders import cleaned_orders, fact_table
from orderlens.plans.roster_jobs import finance_orders, shifts_table

# Circumstances of an order that may explain its amount.
SPENDING_FACTORS = {
    "shift_type": F.col, "weekday": F.col, "is_weekend": lambda _: weekend_flag(F.col("order_date")), "is_payday": F.col, "is_near_rent_due": F.col}


def spending_context_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each account holder's order amounts shifts, weekdays, weekends, paydays and rent explain."""
    rostered = finance_orders(spark, data_dir).where(F.col("shift_type").isNotNull())
    return context.explained_spending(rostered, {name: column(name) for name, column in SPENDING_FACTORS.items()})


def cash_flow_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each account holder's order amounts differ on paydays and near rent day, or only by chance."""
    tests = context.rank_tests(finance_orders(spark, data_dir), ["is_payday", "is_near_rent_due"], finance.SPEND_VALUES)
    return tests.select("customer_id", "value_name", "factor", "flagged_orders", "other_orders", "higher_share", "z_score")


def shift_order_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often account holders order on days of each shift type and on each weekday."""
    return context.shift_order_rates(fact_table(spark, data_dir), shifts_table(spark, data_dir))


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported spend by order status and by whether it comes from copies, replaced versions or current orders."""
    return versions.spend_by_part(cleaned_orders(spark, data_dir))


def monthly_spend_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's orders and spend changed while late orders and revised exports arrived."""
    return versions.monthly_revisions(cleaned_orders(spark, data_dir))
