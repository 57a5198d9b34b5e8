"""Declared schemas and readers of the three raw tables.

Raw values are read as text with a declared schema, so a changed export
never silently changes a type; every cast happens once, in the cleaning
operators. A missing table or column fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.operators.checks import require_columns

# Columns a platform export may carry, in table order. All are text.
EXPORTED_TEXT_COLUMNS = (
    "platform", "order_number", "ordered_time", "delivered_time", "order_status",
    "restaurant_name", "restaurant_category", "restaurant_type", "payment_type",
    "deliver_address", "items_count", "food_cost", "service_fee", "delivery_fee",
    "rider_tip", "deposit_return_scheme", "paid_with_voucher", "paid_with_visa",
    "total_paid", "discount",
)

# Bookkeeping columns added when an export file is ingested.
INGEST_COLUMNS = ("source_file", "export_row", "ingested_at")

ORDER_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("export_row", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in EXPORTED_TEXT_COLUMNS]
)

ROSTER_SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("sheet_row", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in ("date", "shift_start", "shift_end", "shift_type", "hours")]
)

MENU_SAMPLES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("restaurant", "item_name", "tags", "price")]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> str:
    """The table's path; raises ``MissingColumnError`` if its files lack a declared column.

    Reading with a declared schema alone would fill an absent column with nulls.
    """
    path = table_path(data_dir, name)
    require_columns(spark.read.parquet(path), schema.fieldNames(), name)
    return path


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(check_columns(spark, data_dir, name, schema))


def read_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exported order rows, one row per exported line, copies included."""
    return _read(spark, data_dir, "order_exports", ORDER_EXPORTS_SCHEMA)


def read_roster_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All roster spreadsheet rows of all account holders."""
    return _read(spark, data_dir, "roster_sheets", ROSTER_SHEETS_SCHEMA)


def read_menu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-sampled menu items."""
    return _read(spark, data_dir, "menu_samples", MENU_SAMPLES_SCHEMA)
