"""Star schema: platform, date and restaurant dimensions and the order fact.

Surrogate ids follow first-seen order: rows sorted by ``ingested_at``, then
``source_file``, then ``export_row``. Each dimension first reduces the orders
to one row per member with its earliest sort key (a partial aggregation that
is safe under skew), and only those distinct members are numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import weekday_num, weekend_flag
from orderlens.functions.text import canonical_platform, canonical_restaurant, content_hash
from orderlens.operators.cleaning import ORDER_CONTENT_COLUMNS

# The sort key that defines first-seen order.
FIRST_SEEN = ("ingested_at", "source_file", "export_row")

FACT_COLUMNS = (
    "source_file", "export_row", "customer_id", "order_id", "platform_id", "restaurant_id",
    "date_id", "ordered_time", "delivered_time", "order_date", "order_hour", "order_weekday",
    "food_cost", "delivery_fee", "service_fee", "total_paid", "delivery_minutes", "total_fees",
    "fees_ratio", "delivery_time_bad", "delivery_minutes_outlier", "is_weekend",
)


def number_first_seen(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Number the distinct values of ``key`` 1..n by their first row.

    Members are bucketed by the minute of their first row. Buckets follow the
    first-seen order, so a member's id is the number of members in earlier
    buckets plus its rank inside its bucket. The ranking runs per bucket, and
    the running total that needs one ordered partition sees one row per
    bucket, not one per member.
    """
    firsts = (df.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.min(F.struct(*FIRST_SEEN)).alias("_first")))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    firsts = firsts.withColumn("_bucket", F.timestamp_diff("MINUTE", epoch, F.col("_first.ingested_at")))
    sizes = firsts.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = firsts.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("_first")))
    return (ranked.join(offsets, ranked["_bucket"].eqNullSafe(offsets["_bucket"]))
                  .select(key, (F.col("_offset") + F.col("_rank")).cast("int").alias(id_col)))


def with_canonical_names(clean: DataFrame) -> DataFrame:
    """Add ``platform_std`` and ``restaurant_std`` canonical names."""
    return (clean.withColumn("platform_std", canonical_platform(F.col("platform")))
                 .withColumn("restaurant_std", canonical_restaurant(F.col("restaurant_name"))))


def dim_platform(clean: DataFrame) -> DataFrame:
    named = clean.select(canonical_platform(F.col("platform")).alias("platform"), *FIRST_SEEN)
    return number_first_seen(named, "platform", "platform_id")


def dim_restaurant(clean: DataFrame) -> DataFrame:
    named = clean.select(canonical_restaurant(F.col("restaurant_name")).alias("restaurant"), *FIRST_SEEN)
    return number_first_seen(named, "restaurant", "restaurant_id")


def dim_date(clean: DataFrame) -> DataFrame:
    dated = clean.select(F.col("order_date").alias("date"), *FIRST_SEEN)
    ids = number_first_seen(dated, "date", "date_id")
    d = F.col("date")
    return ids.select(
        "date", "date_id",
        F.year(d).alias("year"), F.month(d).alias("month"),
        weekday_num(d).alias("weekday"), weekend_flag(d).alias("is_weekend"),
    )


def fee_features(df: DataFrame) -> DataFrame:
    """``total_fees`` (nulls as 0) and ``fees_ratio`` (only when paid > 0)."""
    fees = F.coalesce(F.col("delivery_fee"), F.lit(0.0)) + F.coalesce(F.col("service_fee"), F.lit(0.0))
    return (df.withColumn("total_fees", fees)
              .withColumn("fees_ratio", F.when(F.col("total_paid") > 0, fees / F.col("total_paid"))))


def fact_orders(clean: DataFrame, platforms: DataFrame, dates: DataFrame,
                restaurants: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per cleaned row, with surrogate keys and fee features.

    ``clean`` must carry ``order_id`` (see ``clean_exports(with_order_id=True)``)
    or it is derived here from the content columns still present.
    ``extra_columns`` keeps further cleaned columns (such as ``items_count``).
    """
    df = clean if "order_id" in clean.columns else clean.withColumn(
        "order_id", content_hash([c for c in ORDER_CONTENT_COLUMNS if c in clean.columns]))
    df = with_canonical_names(df)
    # The dimensions are joined plainly: Spark broadcasts them when their size is
    # known to be small (for example when they were written as tables) and
    # shuffles otherwise, with skew handling.
    df = (df.join(platforms.withColumnRenamed("platform", "platform_std"), "platform_std", "left")
            .join(restaurants.withColumnRenamed("restaurant", "restaurant_std"), "restaurant_std", "left")
            .join(dates.select(F.col("date").alias("order_date"), "date_id"), "order_date", "left"))
    df = fee_features(df).withColumn("is_weekend", weekend_flag(F.col("order_date")))
    return df.select(*FACT_COLUMNS, *[c for c in extra_columns if c not in FACT_COLUMNS])


def star_schema(clean: DataFrame) -> dict[str, DataFrame]:
    """All four star tables from the cleaned orders (with ``order_id``)."""
    platforms = dim_platform(clean)
    dates = dim_date(clean)
    restaurants = dim_restaurant(clean)
    return {
        "dim_platform": platforms,
        "dim_date": dates,
        "dim_restaurant": restaurants,
        "fact_orders": fact_orders(clean, platforms, dates, restaurants),
    }
