"""Jobs that put orders in the context of their owners' work rosters and cash cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.aggregates import exact_median, exact_quantile, money_mean
from orderlens.functions.timestamps import minutes_between
from orderlens.operators import finance, roster
from orderlens.operators.quantiles import with_quantiles
from orderlens.plans.base import TableFolder, materialize, raw_inputs
from orderlens.plans.orders import fact_table
from orderlens.sources.tables import read_roster_sheets

ENRICHED_COLUMNS = (
    "source_file", "export_row", "customer_id", "order_id", "ordered_time", "order_date", "restaurant_id",
    "total_paid", "food_cost", "delivery_minutes", "shift_type", "shift_start_dt", "shift_end_dt",
    "work_hours", "is_workday", "mins_after_shift_end", "is_after_shift",
)


def roster_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster sheet row parsed once, written (see ``base``)."""
    return materialize(spark, "roster_rows", raw_inputs(data_dir, "roster_sheets"),
                       lambda: roster.parsed_shift_rows(read_roster_sheets(spark, data_dir)))


def shifts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct roster shifts, written once."""
    rows = roster_rows_table(spark, data_dir)
    return materialize(spark, "roster_shifts", raw_inputs(data_dir, "roster_sheets"),
                       lambda: roster.distinct_shifts(rows))


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fact columns of timed orders plus their roster context, written once."""
    fact, shifts = fact_table(spark, data_dir), shifts_table(spark, data_dir)
    return materialize(spark, "orders_enriched_roster", raw_inputs(data_dir, "order_exports", "roster_sheets"),
                       lambda: roster.enrich_with_roster(fact, shifts))


def finance_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched orders with pay-cycle and rent-cycle fields."""
    return finance.finance_context(enriched_orders(spark, data_dir))


def roster_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dated shifts with start and end timestamps and work hours."""
    return shifts_table(spark, data_dir)


def unusable_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows that give no dated shift or no work interval."""
    return roster.unusable_rows(roster_rows_table(spark, data_dir))


def shift_type_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw roster shift types with their normalised labels."""
    return roster.shift_type_labels(read_roster_sheets(spark, data_dir))


def _timed_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_table(spark, data_dir).where(F.col("ordered_time").isNotNull())


def _distinct_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["source_file", "export_row"])


def shift_interval_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work shift each timed order falls in on the same date, with the candidate count."""
    orders = _distinct_rows(_timed_fact(spark, data_dir).select("source_file", "export_row", "customer_id",
                                                               "ordered_time"))
    best = roster.best_work_match(roster.order_time_keys(orders), shifts_table(spark, data_dir))
    return orders.join(best, ["customer_id", "ordered_time"], "inner").select(
        "source_file", "export_row", "customer_id", "ordered_time", "shift_type", "shift_start_dt",
        "shift_end_dt", "work_hours", "candidates")


def night_shift_spanning_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work shift containing each timed order over every date the shift covers."""
    orders = _distinct_rows(_timed_fact(spark, data_dir).select("source_file", "export_row", "customer_id",
                                                               "ordered_time", "order_date"))
    keys = roster.order_time_keys(orders)
    best = roster.best_work_match(keys, shifts_table(spark, data_dir), span_midnight=True)
    return orders.join(best, ["customer_id", "ordered_time"], "inner").select(
        "source_file", "export_row", "customer_id", "ordered_time", "shift_date", "shift_type",
        "shift_start_dt", "shift_end_dt",
        (F.col("shift_date") != F.col("order_date")).cast("int").alias("after_midnight"))


def day_off_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed orders placed on one of their owner's rostered days off."""
    orders = _distinct_rows(_timed_fact(spark, data_dir).select("source_file", "export_row", "customer_id",
                                                               "order_date"))
    off = roster.day_off_by_date(shifts_table(spark, data_dir)).withColumnRenamed("date", "order_date")
    return orders.join(off, ["customer_id", "order_date"], "inner").select(
        "source_file", "export_row", "customer_id", "order_date", "day_off_rows", "work_hours")


def roster_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed orders with their shift, workday flag and after-shift fields."""
    return enriched_orders(spark, data_dir).select(*ENRICHED_COLUMNS)


def workday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each account holder's timed orders placed on a workday."""
    return (enriched_orders(spark, data_dir).groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.avg(F.col("is_workday").cast("double")).alias("workday_share")))


def workday_share_matched_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workday share among orders that matched a work shift or a day off."""
    e = enriched_orders(spark, data_dir)
    matched = F.col("shift_type").isNotNull() | F.col("shift_start_dt").isNotNull()
    return (e.groupBy("customer_id")
             .agg(F.count_if(matched).alias("matched"), F.count_if(~matched).alias("unmatched"),
                  F.avg(F.when(matched, (~roster.is_day_off(F.col("shift_type"))).cast("double")))
                  .alias("workday_share")))


def after_shift_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders at or after the end of their matched shift, with median and p90 minutes."""
    e = enriched_orders(spark, data_dir)
    m = F.when(F.col("mins_after_shift_end") >= 0, F.col("mins_after_shift_end"))
    return (e.groupBy("customer_id")
             .agg(F.count(m).alias("after_shift_orders"), exact_median(m).alias("median_mins"),
                  exact_quantile(m, 0.9).alias("p90_mins")))


def shift_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, average spend and median delivery per matched shift type."""
    e = enriched_orders(spark, data_dir).where(F.col("shift_type").isNotNull())
    group = ["customer_id", "shift_type"]
    measures = e.groupBy(*group).agg(F.count_distinct("order_id").alias("orders"), money_mean(F.col("total_paid")).alias("avg_spend"))
    return with_quantiles(measures, e, group, F.col("delivery_minutes"), {"median_delivery": 0.5})


def post_shift_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each timed order, the latest shift that ended within twelve hours before it."""
    orders = _distinct_rows(_timed_fact(spark, data_dir).select("source_file", "export_row", "customer_id",
                                                               "ordered_time"))
    best = roster.post_shift_match(roster.order_time_keys(orders), shifts_table(spark, data_dir))
    return orders.join(best, ["customer_id", "ordered_time"], "left").select(
        "source_file", "export_row", "customer_id", "ordered_time", "shift_type", "shift_end_dt",
        minutes_between(F.col("shift_end_dt"), F.col("ordered_time")).alias("mins_since_shift_end"))


def finance_context_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched orders with weekly-payday and monthly-rent cycle fields.

    Writes them with all columns as ``orders_finance_context``, beside the eight cash-flow tables and
    ``spend_day_extremes``, into ``out_dir`` or a fresh folder.
    """
    folder = TableFolder(spark, out_dir, "finance-context")
    orders = folder.write("orders_finance_context", finance_orders(spark, data_dir))
    cycles = folder.write("cash_flow_cycles", finance.spend_by_cycles(orders))
    tables = {name: folder.write(name, table) for name, table in finance.cash_flow_tables(cycles).items()}
    days = tables["kpi_day_of_month_total_paid"].withColumn("value_name", F.lit("total_paid"))
    folder.write("spend_day_extremes", finance.spend_day_extremes(days))
    return orders.select(
        "source_file", "export_row", "customer_id", *finance.FINANCE_COLUMNS, "total_paid", "food_cost")


def spend_by_payday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order values on paydays and other days, per account holder."""
    return finance.spend_by(finance_orders(spark, data_dir), "is_payday")


def spend_by_payday_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order values on paydays and other days over all account holders."""
    return finance.spend_by(finance_orders(spark, data_dir), "is_payday", by=())


def spend_by_pay_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order values by days since payday, per account holder."""
    return finance.spend_by(finance_orders(spark, data_dir), "days_since_payday")


def spend_by_rent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order values in the four days up to rent day and on other days, per account holder."""
    return finance.spend_by(finance_orders(spark, data_dir), "is_near_rent_due")


def spend_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order values by day of the month, per account holder."""
    return finance.spend_by(finance_orders(spark, data_dir), "day_of_month")


def spend_day_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's five lowest and five highest spending days of the month."""
    return finance.spend_day_extremes(spend_by_day_of_month(spark, data_dir))
