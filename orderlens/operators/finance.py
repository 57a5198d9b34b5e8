"""Cash-flow context: weekly payday and monthly rent cycles, and spend by cycle.

Payday defaults to Friday and rent to the 30th, with the four days up to it
counting as near rent. The spend summaries unpivot the value columns once and
group by person, value and cycle bucket in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.aggregates import exact_median, money_mean, money_sum

PERSON = ("customer_id",)
PAYDAY_WEEKDAY = 4  # Friday, with Monday as 0
RENT_DUE_DAY = 30
NEAR_RENT_DAYS = 4
SPEND_VALUES = ("total_paid", "food_cost")

FINANCE_COLUMNS = ("order_date_dt", "weekday", "is_payday", "days_since_payday", "day_of_month",
                   "is_rent_due", "days_to_rent_due", "is_near_rent_due")


def pay_cycle_features(df: DataFrame, date_col: str = "order_date", payday: int = PAYDAY_WEEKDAY) -> DataFrame:
    """``order_date_dt``, ``weekday``, ``is_payday`` and ``days_since_payday``.

    ``pmod`` keeps the distance in 0..6 (a plain remainder goes negative).
    A null date gives a 0 flag and null numbers.
    """
    d = F.col("order_date_dt")
    return (df.withColumn("order_date_dt", F.col(date_col).cast("date"))
              .withColumn("weekday", F.weekday(d))
              .withColumn("is_payday", F.coalesce((F.weekday(d) == payday).cast("int"), F.lit(0)))
              .withColumn("days_since_payday", F.pmod(F.weekday(d) - F.lit(payday), F.lit(7))))


def rent_cycle_features(df: DataFrame, due_day: int = RENT_DUE_DAY, near_days: int = NEAR_RENT_DAYS) -> DataFrame:
    """``day_of_month``, ``is_rent_due``, ``days_to_rent_due`` and ``is_near_rent_due``.

    The due day is a fixed day number, so the 31st is one day past it and a
    short month never reaches it. A null date gives 0 flags and null numbers.
    """
    dom = F.dayofmonth(F.col("order_date_dt"))
    return (df.withColumn("day_of_month", dom)
              .withColumn("is_rent_due", F.coalesce((dom == due_day).cast("int"), F.lit(0)))
              .withColumn("days_to_rent_due", F.lit(due_day) - dom)
              .withColumn("is_near_rent_due",
                          F.coalesce(dom.between(due_day - near_days + 1, due_day).cast("int"), F.lit(0))))


def finance_context(enriched: DataFrame) -> DataFrame:
    """Enriched orders with both cycle feature sets."""
    return rent_cycle_features(pay_cycle_features(enriched))


def spend_by(df: DataFrame, bucket: str, by: Sequence[str] = PERSON,
             values: Sequence[str] = SPEND_VALUES) -> DataFrame:
    """Per person, value name and non-null bucket: count, mean, median and sum of the values.

    ``orders`` counts non-null values, not rows; the sum of no values is 0.
    """
    long = df.unpivot([*by, bucket], list(values), "value_name", "value")
    v = F.col("value")
    return (long.where(F.col(bucket).isNotNull())
                .groupBy(*by, "value_name", bucket)
                .agg(F.count(v).alias("orders"), money_mean(v).alias("mean"), exact_median(v).alias("median"),
                     money_sum(v).alias("sum")))


def spend_day_extremes(day_summary: DataFrame, by: Sequence[str] = PERSON, k: int = 5) -> DataFrame:
    """Per person, the ``k`` days of the month with the lowest and highest mean amount paid.

    Ties go to the lower day; rank 1 is the most extreme. Each person has at
    most 31 candidate days, so the ranking windows stay small.
    """
    days = day_summary.where((F.col("value_name") == "total_paid") & F.col("mean").isNotNull())
    low = Window.partitionBy(*by).orderBy(F.col("mean").asc(), F.col("day_of_month").asc())
    high = Window.partitionBy(*by).orderBy(F.col("mean").desc(), F.col("day_of_month").asc())
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.row_number().over(w).alias("rank")) for side, w in (("lowest", low), ("highest", high))))
    return days.withColumn("sides", sides).select(*by, F.inline("sides"), "day_of_month", "mean").where(F.col("rank") <= k)


# The four cycle buckets the cash-flow tables group by.
CYCLE_BUCKETS = ("is_payday", "days_since_payday", "is_near_rent_due", "day_of_month")


def spend_by_cycles(df: DataFrame, buckets: Sequence[str] = CYCLE_BUCKETS, by: Sequence[str] = PERSON,
                    values: Sequence[str] = SPEND_VALUES) -> DataFrame:
    """``spend_by`` for several buckets in one pass: one grouping set per bucket.

    The result has a ``bucket`` column naming the grouping and ``bucket_value``
    holding its value; ``spend_by(df, b)`` equals the rows with ``bucket == b``.
    """
    long = df.unpivot([*by, *buckets], list(values), "value_name", "value")
    v = F.col("value")
    sets = [[*by, "value_name", b] for b in buckets]
    agg = long.groupingSets(sets, *by, "value_name", *buckets).agg(
        F.count(v).alias("orders"), money_mean(v).alias("mean"), exact_median(v).alias("median"),
        money_sum(v).alias("sum"), *[F.grouping(b).alias(f"_g_{b}") for b in buckets])
    which = F.lit(None).cast("string")
    value = F.lit(None).cast("int")
    for b in buckets:
        which = F.when(F.col(f"_g_{b}") == 0, F.lit(b)).otherwise(which)
        value = F.when(F.col(f"_g_{b}") == 0, F.col(b).cast("int")).otherwise(value)
    return (agg.select(*by, "value_name", which.alias("bucket"), value.alias("bucket_value"),
                       "orders", "mean", "median", "sum")
               .where(F.col("bucket_value").isNotNull()))


# The eight cash-flow tables: name, cycle bucket and value column.
CASH_FLOW_TABLES = (
    ("kpi_payday_total_paid", "is_payday", "total_paid"),
    ("kpi_payday_food_cost", "is_payday", "food_cost"),
    ("kpi_paycycle_total_paid", "days_since_payday", "total_paid"),
    ("kpi_paycycle_food_cost", "days_since_payday", "food_cost"),
    ("kpi_near_rent_total_paid", "is_near_rent_due", "total_paid"),
    ("kpi_near_rent_food_cost", "is_near_rent_due", "food_cost"),
    ("kpi_day_of_month_total_paid", "day_of_month", "total_paid"),
    ("kpi_day_of_month_food_cost", "day_of_month", "food_cost"),
)


def cash_flow_tables(cycles: DataFrame, by: Sequence[str] = PERSON) -> dict[str, DataFrame]:
    """The result of ``spend_by_cycles`` as one table per cycle bucket and value."""
    return {name: cycles.where((F.col("bucket") == bucket) & (F.col("value_name") == value)).select(
        *by, F.col("bucket_value").alias(bucket), "orders", "mean", "median", "sum") for name, bucket, value in CASH_FLOW_TABLES}
