"""Which circumstances go along with spending and ordering: explained variance, rank tests and daily rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import weekday_name
from orderlens.functions.text import normalize_shift_type

PERSON = ("customer_id",)


def explained_spending(orders: DataFrame, factors: Mapping[str, Column], value: str = "total_paid", by: Sequence[str] = PERSON) -> DataFrame:
    """Per person and factor, the share of the variance of ``value`` that lies between the factor's groups.

    ``adjusted_share`` allows for the number of groups, as many groups always explain more. Rows
    without a value are left out. Variances are merged from parts, so a person with very many orders
    is no single task.
    """
    rows = orders.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_value"), *(f.cast("string").alias(name) for name, f in factors.items()))
    totals = rows.groupBy(*by).agg(
        (F.var_pop("_value") * F.count("*")).alias("_all"), (F.min("_value") == F.max("_value")).alias("_equal"))
    groups = rows.unpivot([*by, "_value"], list(factors), "factor", "_group").groupBy(*by, "factor", "_group").agg(
        F.count("*").alias("_n"), F.var_pop("_value").alias("_variance"))
    sums = groups.groupBy(*by, "factor").agg(
        F.sum("_n").alias("order_rows"), F.count("*").alias("groups"), F.sum(F.col("_n") * F.col("_variance")).alias("_within"))
    n, k = F.col("order_rows"), F.col("groups")
    joined = sums.join(totals, list(by)) if by else sums.crossJoin(totals)
    explained = joined.withColumn("explained_share", F.when(~F.col("_equal"), 1 - F.col("_within") / F.col("_all")))
    return explained.select(*by, "factor", "order_rows", "groups", "explained_share",
                            F.when(n > k, 1 - (1 - F.col("explained_share")) * (n - 1) / (n - k)).alias("adjusted_share"))


def rank_tests(orders: DataFrame, factors: Sequence[str], values: Sequence[str], by: Sequence[str] = PERSON) -> DataFrame:
    """Rank-sum tests: are values higher where a 0/1 factor is 1, or only by chance?

    ``higher_share`` is the chance that a flagged value exceeds another one, ties counting half, and
    ``z_score`` its distance from one half in standard errors. Equal amounts are counted first, so
    ranking sees each amount of a person once.
    """
    flags = [F.count_if(F.col(factor) == 1).alias(factor) for factor in factors]
    amounts = orders.unpivot([*by, *factors], list(values), "value_name", "_value").where(F.col("_value").isNotNull()).groupBy(
        *by, "value_name", "_value").agg(F.count("*").alias("_n"), *flags)
    long = amounts.unpivot([*by, "value_name", "_value", "_n"], list(factors), "factor", "_flagged").withColumn("_other", F.col("_n") - F.col("_flagged"))
    key = [*by, "value_name", "factor"]
    below = F.coalesce(F.sum("_other").over(Window.partitionBy(*key).orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    c = F.col("_n").cast("double")
    sums = long.withColumn("_below", below).groupBy(*key).agg(
        F.sum("_flagged").alias("flagged_orders"), F.sum("_other").alias("other_orders"), F.count("*").alias("_amounts"),
        F.sum(F.col("_flagged") * (F.col("_below") + F.col("_other") / 2)).alias("_higher"), F.sum(c * c * c - c).alias("_ties"))
    a, b = F.col("flagged_orders").cast("double"), F.col("other_orders").cast("double")
    n = a + b
    spread = F.sqrt(a * b / 12 * (n + 1 - F.col("_ties") / (n * (n - 1))))
    tested = sums.where("flagged_orders > 0 and other_orders > 0").withColumn("higher_share", F.col("_higher") / (a * b))
    return tested.select(*key, "flagged_orders", "other_orders", "higher_share",
                         F.when(F.col("_amounts") > 1, (F.col("higher_share") - 0.5) * a * b / spread).alias("z_score"))


def shift_order_rates(fact: DataFrame, shifts: DataFrame) -> DataFrame:
    """How often people order on rostered days, by shift type and by weekday.

    Only days from a person's first to last order count, since exports may be missing before and
    after. Days without orders count, too.
    """
    daily = fact.where(F.col("order_date").isNotNull()).groupBy("customer_id", F.col("order_date").alias("date")).agg(
        F.count_distinct("order_id").alias("_orders"))
    spans = daily.groupBy("customer_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = shifts.groupBy("customer_id", "date").agg(F.collect_set(normalize_shift_type(F.col("shift_type"))).alias("_types"))
    days = days.join(spans, "customer_id").where(F.col("date").between(F.col("_first"), F.col("_last"))).join(daily, ["customer_id", "date"], "left")
    factors = F.concat(
        F.transform("_types", lambda name: F.struct(F.lit("shift_type").alias("factor"), name.alias("value"))),
        F.array(F.struct(F.lit("weekday").alias("factor"), weekday_name(F.col("date")).alias("value"))))
    rates = days.select("customer_id", "_orders", F.inline(factors)).groupBy("customer_id", "factor", "value").agg(
        F.count("*").alias("days"), F.count("_orders").alias("order_days"), F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"))
    return rates.withColumn("orders_per_day", F.col("orders") / F.col("days"))
