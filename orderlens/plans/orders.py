"""Jobs over the order exports: cleaning, quality reports and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.calendar import (
    dinner_flag, late_night_flag, month_key, week_start, weekday_name, weekday_num, weekend_flag)
from orderlens.functions.text import canonical_platform, canonical_restaurant, content_hash
from orderlens.functions.timestamps import with_export_time
from orderlens.operators import cleaning, quality, star
from orderlens.plans.base import TableFolder, materialize, raw_inputs
from orderlens.sources.tables import read_order_exports

CONTENT_ID_COLUMNS = cleaning.ORDER_CONTENT_COLUMNS


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order table with content order ids, written once (see ``base``)."""
    return materialize(spark, "orders_clean", raw_inputs(data_dir, "order_exports"),
                       lambda: cleaning.clean_exports(read_order_exports(spark, data_dir), with_order_id=True))


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three dimensions and the fact table, each written once."""
    inputs = raw_inputs(data_dir, "order_exports")
    clean = cleaned_orders(spark, data_dir)
    dims = {
        "dim_platform": materialize(spark, "dim_platform", inputs, lambda: star.dim_platform(clean)),
        "dim_date": materialize(spark, "dim_date", inputs, lambda: star.dim_date(clean)),
        "dim_restaurant": materialize(spark, "dim_restaurant", inputs, lambda: star.dim_restaurant(clean)),
    }
    fact = materialize(spark, "fact_orders", inputs, lambda: star.fact_orders(
        clean, dims["dim_platform"], dims["dim_date"], dims["dim_restaurant"]))
    return {**dims, "fact_orders": fact}


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_tables(spark, data_dir)["fact_orders"]


def clean_order_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, checked orders: one row per exported row with delivery flags and calendar fields.

    The orders are a written base table; with ``out_dir`` they are also written there, as
    ``orders_clean``. The null share of each column is written as ``orders_missing_rates``.
    """
    clean, folder = cleaned_orders(spark, data_dir).select(*cleaning.CLEAN_COLUMNS), TableFolder(spark, out_dir, "clean-orders")
    if out_dir:
        clean = folder.write("orders_clean", clean)
    folder.write("orders_missing_rates", quality.missing_rates(clean))
    return clean


def repair_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The damaged order and delivery time text of each exported row, read as timestamps."""
    raw = read_order_exports(spark, data_dir).dropDuplicates(["source_file", "export_row"])
    texts = raw.select("source_file", "export_row", F.col("ordered_time").alias("ordered_text"),
                       F.col("delivered_time").alias("delivered_text"))
    parsed = with_export_time(with_export_time(texts, "ordered_text", "ordered_time"),
                              "delivered_text", "delivered_time")
    return parsed.select("source_file", "export_row", "ordered_text", "ordered_time",
                         "delivered_text", "delivered_time")


def delivery_time_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before-order, year and bad-time flags of each exported row, with delivery minutes."""
    raw = read_order_exports(spark, data_dir).dropDuplicates(["source_file", "export_row"])
    checked = cleaning.delivery_time_checks(cleaning.parse_times(raw))
    return checked.select("source_file", "export_row", "delivery_before_order", "year_diff",
                          "year_mismatch", "delivery_time_bad", "delivery_minutes")


def delivery_outlier_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.995 delivery-minutes cap over all rows and the rows it flags."""
    checked = cleaning.checked_exports(read_order_exports(spark, data_dir), fill_platform=False)
    cap = cleaning.delivery_cap(checked)
    m = F.col("delivery_minutes")
    return (checked.crossJoin(F.broadcast(cap))
            .agg(F.count(m).alias("timed_rows"), F.first("_cap").alias("cap"),
                 F.count_if(m < 0).alias("negative_rows"),
                 F.count_if((m < 0) | (m > F.col("_cap"))).alias("outlier_rows")))


def delivery_anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported rows whose delivery time was rejected or flagged, with the reason."""
    return quality.delivery_anomalies(cleaned_orders(spark, data_dir))


def empty_columns_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file, the exported columns that are null on every row."""
    return quality.empty_columns_by_file(read_order_exports(spark, data_dir))


def export_missing_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Null share of every cleaned order column, highest first, written as ``orders_missing_rates``."""
    clean = cleaned_orders(spark, data_dir).select(*cleaning.CLEAN_COLUMNS)
    return TableFolder(spark, out_dir, "missing-rates").write("orders_missing_rates", quality.missing_rates(clean))


def repeated_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported rows that arrived more than once, with copy counts."""
    return quality.repeated_rows(read_order_exports(spark, data_dir))


def canonical_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw platform value (after the file-name fill) with its canonical name."""
    filled = cleaning.fill_platform_from_file(read_order_exports(spark, data_dir))
    counts = filled.groupBy(F.col("platform").alias("raw_platform")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_platform", canonical_platform(F.col("raw_platform")).alias("canonical"), "rows")


def canonical_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw restaurant name with its canonical name."""
    raw = read_order_exports(spark, data_dir)
    counts = raw.groupBy(F.col("restaurant_name").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_name", canonical_restaurant(F.col("raw_name")).alias("canonical"), "rows")


def content_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A content-derived order id per exported row and how many rows share it."""
    raw = read_order_exports(spark, data_dir).withColumn("order_id", content_hash(CONTENT_ID_COLUMNS))
    sizes = raw.groupBy("order_id").agg(F.count(F.lit(1)).alias("group_rows"))
    return raw.select("source_file", "export_row", "order_id").join(sizes, "order_id").select(
        "source_file", "export_row", "order_id", "group_rows")


def order_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and daypart fields of each cleaned order."""
    clean = cleaned_orders(spark, data_dir)
    ts = F.col("ordered_time")
    return clean.select(
        "source_file", "export_row", F.to_date(ts).alias("order_date"), F.hour(ts).alias("order_hour"),
        weekday_name(ts).alias("order_weekday"), weekday_num(ts).alias("weekday_num"),
        month_key(ts).alias("order_month"), week_start(ts).alias("order_week"),
        weekend_flag(ts).alias("is_weekend"), late_night_flag(F.hour(ts)).alias("is_late_night"),
        dinner_flag(F.hour(ts)).alias("is_dinner"))


def dim_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical platforms numbered 1..n in first-seen order."""
    return star_tables(spark, data_dir)["dim_platform"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed order dates with first-seen ids and calendar attributes."""
    return star_tables(spark, data_dir)["dim_date"]


def dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical restaurant names numbered 1..n in first-seen order."""
    return star_tables(spark, data_dir)["dim_restaurant"]


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact table with surrogate keys, order ids and fee features."""
    return fact_table(spark, data_dir)


def fact_orders_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per month with the total and timed row counts."""
    return quality.fact_audit(fact_table(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export month, the rows that belong to an earlier order month and how late they came."""
    return quality.late_arrivals(cleaned_orders(spark, data_dir))
