"""KPI jobs over the order fact table, per account holder or pooled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import approx, behavior, cleaning, kpi
from orderlens.plans.base import TableFolder
from orderlens.plans.orders import cleaned_orders, fact_table
from orderlens.sources.tables import read_order_exports


def kpi_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each account holder's daily order KPIs.

    Writes them as ``kpi_orders_daily``, beside ``kpi_orders_monthly``, ``kpi_overall``,
    ``platform_split`` and ``top_restaurants``, into ``out_dir`` or a fresh folder.
    """
    fact, folder = fact_table(spark, data_dir), TableFolder(spark, out_dir, "kpis")
    for table in (kpi.kpi_orders_monthly, kpi.kpi_overall, kpi.platform_split, kpi.top_restaurants):
        folder.write(table.__name__, table(fact))
    return folder.write("kpi_orders_daily", kpi.kpi_orders_daily(fact))


def kpi_orders_daily_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order KPIs pooled over all account holders."""
    return kpi.kpi_orders_daily(fact_table(spark, data_dir), by=())


def kpi_orders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's monthly order KPIs."""
    return kpi.kpi_orders_monthly(fact_table(spark, data_dir))


def kpi_orders_monthly_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order KPIs pooled over all account holders."""
    return kpi.kpi_orders_monthly(fact_table(spark, data_dir), by=())


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline KPI row per account holder."""
    return kpi.kpi_overall(fact_table(spark, data_dir))


def kpi_overall_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPI row over all account holders."""
    return kpi.kpi_overall(fact_table(spark, data_dir), by=())


def kpi_overall_outliers_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs per account holder with outlier minutes treated as missing."""
    return kpi.kpi_overall_outliers_removed(fact_table(spark, data_dir))


def platform_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's orders and spend by platform."""
    return kpi.platform_split(fact_table(spark, data_dir))


def platform_split_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend and customers by platform over all accounts."""
    return kpi.platform_split(fact_table(spark, data_dir), by=(), with_customers=True)


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's most ordered-from restaurant by rows."""
    return kpi.top_restaurants(fact_table(spark, data_dir))


def restaurant_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's distinct timed orders per restaurant."""
    return kpi.restaurant_order_counts(fact_table(spark, data_dir))


def weekly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's distinct orders per active week."""
    return kpi.weekly_order_counts(fact_table(spark, data_dir))


def avg_orders_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's mean weekly order count over active weeks."""
    return kpi.avg_orders_per_week(fact_table(spark, data_dir))


def approx_daily_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and p90 of delivery minutes over all accounts."""
    return approx.daily_delivery_percentiles(fact_table(spark, data_dir))


def approx_distinct_orders_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per restaurant, estimated for large counts and exact for small."""
    return approx.distinct_orders_by_restaurant(fact_table(spark, data_dir))


def approx_delivery_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """An approximate 0.995 delivery-minutes cap and the rows above it."""
    checked = cleaning.checked_exports(read_order_exports(spark, data_dir), fill_platform=False)
    return approx.delivery_cap(checked)


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the same person's previous order at the same restaurant."""
    gaps = behavior.repurchase_gaps(fact_table(spark, data_dir))
    return gaps.select("source_file", "export_row", "customer_id", "restaurant_id", "ordered_time", "prev_time",
                       "repurchase_gap_days")


def order_value_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food cost per item and delivery minutes per currency unit of each timed order."""
    timed = cleaned_orders(spark, data_dir).where(F.col("ordered_time").isNotNull())
    return behavior.value_ratios(timed).select("source_file", "export_row", "customer_id", "cost_per_item",
                                               "mins_per_currency")


def behavior_metrics_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seven behaviour metrics per account holder, written as ``behavior_metrics`` into ``out_dir`` or a fresh folder."""
    return TableFolder(spark, out_dir, "behavior-metrics").write("behavior_metrics", behavior.behavior_metrics(fact_table(spark, data_dir)))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's monthly share of orders at a restaurant they had ordered from before."""
    return kpi.repeat_purchase_rate(fact_table(spark, data_dir))


def delivery_time_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-time percentiles per restaurant over all accounts, with and without outliers."""
    return kpi.delivery_time_by_restaurant(fact_table(spark, data_dir))
