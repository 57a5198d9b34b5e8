"""Jobs that bring raw CSV files into the tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import new_run_dir
from orderlens.sources import csv_exports
from orderlens.sources.tables import table_path


def _written(table: DataFrame, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def ingest_order_exports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the orders of all ``export_csv_files`` as the table ``order_exports`` in ``out_dir``.

    The order jobs take ``out_dir`` as their data folder.
    """
    return _written(csv_exports.order_exports(spark.read.parquet(table_path(data_dir, "export_csv_files"))), out_dir, "order_exports")


def ingest_roster_sheets(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the lines of all ``roster_csv_files`` as the table ``roster_sheets`` in ``out_dir``."""
    return _written(csv_exports.roster_sheets(spark.read.parquet(table_path(data_dir, "roster_csv_files"))), out_dir, "roster_sheets")


def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order table from all raw platform exports, whatever their headers."""
    return ingest_order_exports(spark, data_dir, new_run_dir(spark, "order-exports"))


def roster_sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One roster table from all raw rosters, without their side legends."""
    return ingest_roster_sheets(spark, data_dir, new_run_dir(spark, "roster-sheets"))
