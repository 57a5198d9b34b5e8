"""From raw export rows to typed, checked orders.

The cleaned table keeps one row per exported row (copies included), reads
the damaged day-first times, flags impossible and outlying delivery times,
parses the money columns leniently and adds calendar fields. Platform names
missing from a whole export file are filled from the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import weekday_name
from orderlens.functions.text import content_hash, plain_decimal
from orderlens.functions.timestamps import minutes_between, with_export_time
from orderlens.sources.tables import EXPORTED_TEXT_COLUMNS

# Amount columns parsed as plain decimal text.
AMOUNT_COLUMNS = (
    "food_cost", "service_fee", "delivery_fee", "rider_tip", "total_paid", "discount",
    "deposit_return_scheme", "paid_with_voucher", "paid_with_visa",
)

# Quantile of delivery minutes above which a delivery counts as an outlier.
OUTLIER_QUANTILE = 0.995

# Years between order and delivery from which a delivery time is rejected.
MAX_YEAR_GAP = 2

# Columns of the cleaned order table, in order.
CLEAN_COLUMNS = (
    "source_file", "export_row", "ingested_at", "customer_id", "platform", "order_number",
    "ordered_time", "delivered_time", "order_status", "restaurant_name", "restaurant_category",
    "restaurant_type", "payment_type", "deliver_address", "items_count", "food_cost",
    "service_fee", "delivery_fee", "rider_tip", "total_paid", "discount",
    "deposit_return_scheme", "paid_with_voucher", "paid_with_visa",
    "delivery_before_order", "year_diff", "year_mismatch", "delivery_time_bad",
    "delivery_minutes", "delivery_minutes_outlier", "order_date", "order_hour", "order_weekday",
)

# Columns whose equality makes two exported rows the same order: everything
# except where and when the row was ingested.
ORDER_CONTENT_COLUMNS = ("customer_id",) + EXPORTED_TEXT_COLUMNS


def file_label(source_file: Column) -> Column:
    """The export file name without folders and without ``.csv``."""
    return F.regexp_replace(F.regexp_extract(source_file, r"[^/]*$", 0), r"\.csv$", "")


def fill_platform_from_file(raw: DataFrame) -> DataFrame:
    """Give rows of files that carry no platform at all the file's name.

    A file where at least one row names its platform keeps its values (nulls
    included). The per-file test is a partial aggregation to one row per file,
    so adaptive execution can broadcast it back when it is small.
    """
    unnamed = (raw.groupBy("source_file")
               .agg(F.count("platform").alias("_named"))
               .where(F.col("_named") == 0)
               .select("source_file", F.lit(True).alias("_fill_platform")))
    filled = raw.join(unnamed, "source_file", "left")
    return (filled
            .withColumn("platform", F.when(F.col("_fill_platform"), file_label(F.col("source_file")))
                        .otherwise(F.col("platform")))
            .drop("_fill_platform")
            .select(*raw.columns))


def parse_times(df: DataFrame) -> DataFrame:
    """Replace the ordered and delivered text with repaired timestamps."""
    return with_export_time(with_export_time(df, "ordered_time"), "delivered_time")


def delivery_time_checks(df: DataFrame, max_year_gap: int = MAX_YEAR_GAP) -> DataFrame:
    """Flag bad delivery times, null them, and add ``delivery_minutes``.

    ``delivery_before_order`` and ``delivery_time_bad`` are false when a time is
    missing; ``year_mismatch`` is then true. A bad delivery time is nulled
    before the minutes are taken, so its minutes are null too.
    """
    ordered, delivered = F.col("ordered_time"), F.col("delivered_time")
    year_diff = F.year(delivered) - F.year(ordered)
    before = F.coalesce(delivered < ordered, F.lit(False))
    bad = before | F.coalesce(F.abs(year_diff) >= max_year_gap, F.lit(False))
    return (df.withColumn("delivery_before_order", before)
              .withColumn("year_diff", year_diff.cast("int"))
              .withColumn("year_mismatch", F.coalesce(year_diff != 0, F.lit(True)))
              .withColumn("delivery_time_bad", bad)
              .withColumn("delivered_time", F.when(~bad, delivered))
              .withColumn("delivery_minutes", minutes_between(ordered, F.col("delivered_time"))))


def delivery_cap(df: DataFrame, quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """One row: the exact, linearly interpolated quantile of delivery minutes.

    The percentile buffer holds one entry per distinct minute value, which is
    bounded by the time resolution of the exports rather than by row count,
    and it is merged map-side before the single final reduce.
    """
    return df.agg(F.percentile(F.col("delivery_minutes"), F.lit(quantile)).alias("_cap"))


def flag_outliers(df: DataFrame, cap: DataFrame, null_minutes: bool = False) -> DataFrame:
    """Flag minutes below 0 or above the cap and null their delivery time.

    ``cap`` is a one-row frame, so the cross join is a broadcast of one row.
    The minutes themselves are kept unless ``null_minutes`` is set.
    """
    m = F.col("delivery_minutes")
    out = df.crossJoin(F.broadcast(cap))
    flag = F.coalesce((m < 0) | (m > F.col("_cap")), F.lit(False))
    out = (out.withColumn("delivery_minutes_outlier", flag)
              .withColumn("delivered_time", F.when(~flag, F.col("delivered_time"))))
    if null_minutes:
        out = out.withColumn("delivery_minutes", F.when(~flag, m))
    return out.drop("_cap")


def parse_amounts(df: DataFrame) -> DataFrame:
    """Money columns and the item count as numbers; other text becomes null.

    One expression reads them all as an array. With one for each column, the generated method would
    be too long for the JVM to compile, and every row would be interpreted.
    """
    names = (*AMOUNT_COLUMNS, "items_count")
    read = df.withColumn("_amounts", F.transform(F.array(*names), plain_decimal))
    amounts = {name: F.col("_amounts")[i] for i, name in enumerate(names)}
    return read.withColumns(amounts | {"items_count": amounts["items_count"].try_cast("int")}).drop("_amounts")


def order_calendar(df: DataFrame) -> DataFrame:
    """``order_date``, ``order_hour`` and English ``order_weekday``."""
    ts = F.col("ordered_time")
    return (df.withColumn("order_date", F.to_date(ts))
              .withColumn("order_hour", F.hour(ts))
              .withColumn("order_weekday", weekday_name(ts)))


def checked_exports(raw: DataFrame, fill_platform: bool = True) -> DataFrame:
    """Raw rows with parsed times and the row-level delivery checks, before the cap."""
    df = fill_platform_from_file(raw) if fill_platform else raw
    return delivery_time_checks(parse_times(df))


def clean_exports(raw: DataFrame, quantile: float = OUTLIER_QUANTILE,
                  with_order_id: bool = False, null_outlier_minutes: bool = False) -> DataFrame:
    """The cleaned order table: one typed, checked row per exported row.

    With ``with_order_id`` a content-derived ``order_id`` is added first, from
    the raw text, so that identical exported rows share an id. Outliers keep
    their minutes unless ``null_outlier_minutes`` is set.
    """
    base = raw.withColumn("order_id", content_hash(ORDER_CONTENT_COLUMNS)) if with_order_id else raw
    checked = checked_exports(base)
    # The cap needs only the minutes, which do not depend on the platform fill.
    cap = delivery_cap(checked_exports(raw, fill_platform=False), quantile)
    flagged = flag_outliers(checked, cap, null_outlier_minutes)
    out = order_calendar(parse_amounts(flagged))
    cols = list(CLEAN_COLUMNS) + (["order_id"] if with_order_id else [])
    return out.select(*cols)
