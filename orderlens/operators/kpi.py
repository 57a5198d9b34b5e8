"""Order KPI tables over the fact table: daily, monthly, overall, by platform.

Every table takes ``by``, the grouping columns that identify a person
(``("customer_id",)`` by default). ``by=()`` pools all account holders.
Counts of orders are distinct ``order_id``s; shares and means count rows,
so exact copies weigh as rows. Percentiles are exact and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.aggregates import exact_median, exact_quantile, money_mean, money_sum, share
from orderlens.functions.calendar import late_night_flag, month_key, week_start
from orderlens.operators.quantiles import with_quantiles

PERSON = ("customer_id",)


def _spend_measures():
    return [
        F.count_distinct("order_id").alias("orders_cnt"),
        money_sum(F.col("total_paid")).alias("total_spend"),
        money_mean(F.col("total_paid")).alias("aov"),
    ]


def kpi_orders_daily(fact: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Per person and order date: orders, spend, AOV, delivery percentiles, shares."""
    dated = fact.where(F.col("order_date").isNotNull())
    group = [*by, F.col("order_date").alias("date")]
    measures = dated.groupBy(*group).agg(
        *_spend_measures(), F.avg("fees_ratio").alias("avg_fees_ratio"),
        share(late_night_flag(F.col("order_hour"))).alias("late_night_share"), share(F.col("is_weekend")).alias("weekend_share"))
    return with_quantiles(measures, dated, group, F.col("delivery_minutes"), {"median_delivery": 0.5, "p90_delivery": 0.9}).select(
        *by, "date", "orders_cnt", "total_spend", "aov", "median_delivery", "p90_delivery", "avg_fees_ratio", "late_night_share", "weekend_share")


def kpi_orders_monthly(fact: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Per person and ``yyyy-MM`` month; orders without a time form month ``NaT``."""
    group = [*by, F.coalesce(month_key(F.col("ordered_time")), F.lit("NaT")).alias("month")]
    measures = fact.groupBy(*group).agg(*_spend_measures(), F.avg("fees_ratio").alias("avg_fees_ratio"))
    return with_quantiles(measures, fact, group, F.col("delivery_minutes"), {"median_delivery": 0.5}).select(
        *by, "month", "orders_cnt", "total_spend", "aov", "median_delivery", "avg_fees_ratio")


def kpi_overall(fact: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """One headline row per person over all orders, timed or not."""
    measures = fact.groupBy(*by).agg(
        *_spend_measures(), F.avg("fees_ratio").alias("avg_fees_ratio"),
        share(late_night_flag(F.col("order_hour"))).alias("late_night_share"), share(F.col("is_weekend")).alias("weekend_share"))
    return with_quantiles(measures, fact, by, F.col("delivery_minutes"), {"median_delivery": 0.5}).select(
        *by, F.col("orders_cnt").alias("orders"), "total_spend", "aov", "median_delivery", "avg_fees_ratio", "late_night_share", "weekend_share")


def kpi_overall_outliers_removed(fact: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Headline KPIs with outlier delivery minutes treated as missing."""
    minutes = F.when(~F.col("delivery_minutes_outlier"), F.col("delivery_minutes"))
    measures = fact.groupBy(*by).agg(*_spend_measures(), F.count_if(F.col("delivery_minutes_outlier")).alias("outliers"))
    return with_quantiles(measures, fact, by, minutes, {"median_delivery": 0.5}).select(
        *by, F.col("orders_cnt").alias("orders"), "total_spend", "aov", "median_delivery", "outliers")


def platform_split(fact: DataFrame, by: Sequence[str] = PERSON,
                   with_customers: bool = False) -> DataFrame:
    """Distinct orders and spend per person and platform."""
    measures = [F.count_distinct("order_id").alias("orders"),
                money_sum(F.col("total_paid")).alias("spend")]
    if with_customers:
        measures.append(F.count_distinct("customer_id").alias("customers"))
    return fact.groupBy(*by, "platform_id").agg(*measures)


def top_restaurants(fact: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Each person's restaurant with the most rows; ties go to the lowest id."""
    counts = fact.groupBy(*by, "restaurant_id").agg(F.count(F.lit(1)).alias("rows"))
    best = counts.groupBy(*by).agg(
        F.max(F.struct(F.col("rows"), (-F.col("restaurant_id")).alias("neg_id"))).alias("_best"))
    return best.select(*by, (-F.col("_best.neg_id")).cast("int").alias("restaurant_id"),
                       F.col("_best.rows").alias("rows"))


def restaurant_order_counts(fact: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Distinct timed orders per person and restaurant."""
    timed = fact.where(F.col("ordered_time").isNotNull())
    return (timed.groupBy(*by, "restaurant_id")
            .agg(F.count_distinct("order_id").alias("orders_cnt")))


def weekly_order_counts(fact: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Distinct orders and rows per person and Monday-to-Sunday week with orders."""
    timed = fact.where(F.col("ordered_time").isNotNull())
    return (timed.groupBy(*by, week_start(F.col("ordered_time")).alias("week"))
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows")))


def avg_orders_per_week(fact: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Mean weekly distinct-order count over the weeks with orders."""
    weekly = weekly_order_counts(fact, by)
    return (weekly.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("active_weeks"),
                 F.avg("orders").alias("avg_orders_per_week")))


def repeat_purchase_rate(fact: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Per person and month: orders, repeat orders and their share.

    An order repeats if the person had ordered at the restaurant at an earlier time. Further
    copies of an exported row are the same order and make no repeat.
    """
    timed = fact.where(F.col("ordered_time").isNotNull())
    first = timed.groupBy(*by, "restaurant_id").agg(F.min("ordered_time").alias("_first"))
    repeat_id = F.when(F.col("ordered_time") > F.col("_first"), F.col("order_id"))
    monthly = (timed.join(first, [*by, "restaurant_id"])
                    .groupBy(*by, month_key(F.col("ordered_time")).alias("month"))
                    .agg(F.count_distinct("order_id").alias("orders"),
                         F.count_distinct(repeat_id).alias("repeat_orders"),
                         F.count_distinct("restaurant_id").alias("restaurants")))
    return monthly.withColumn("repeat_share", F.col("repeat_orders") / F.col("orders"))


def delivery_time_by_restaurant(fact: DataFrame) -> DataFrame:
    """Per restaurant over all accounts: exact median and p90 delivery minutes, with and without outliers."""
    m = F.col("delivery_minutes")
    kept = F.when(~F.col("delivery_minutes_outlier"), m)
    return (fact.groupBy("restaurant_id")
                .agg(F.count(m).alias("timed"), exact_median(m).alias("median_delivery"),
                     exact_quantile(m, 0.9).alias("p90_delivery"), F.count(kept).alias("timed_without_outliers"),
                     exact_median(kept).alias("median_without_outliers"),
                     exact_quantile(kept, 0.9).alias("p90_without_outliers")))
