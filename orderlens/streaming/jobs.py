"""Streaming query jobs: each runs its stream to completion in a fresh folder and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.roster_jobs import shifts_table
from orderlens.session import new_run_dir
from orderlens.streaming import exports


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return f"{run}/table", f"{run}/checkpoint"


def incremental_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders ingested from the export stream, once per exported row."""
    table, checkpoint = _dirs(spark, "incremental_export_ingest")
    return exports.ingest_exports(spark, data_dir, table, checkpoint)


def streaming_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person daily order counts and spend maintained from the export stream."""
    table, checkpoint = _dirs(spark, "streaming_daily_spend")
    return exports.maintain_daily_spend(spark, data_dir, table, checkpoint)


def streaming_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster shift context attached to orders as they arrive."""
    table, checkpoint = _dirs(spark, "streaming_order_enrichment")
    return exports.enrich_stream_batches(spark, data_dir, shifts_table(spark, data_dir), table, checkpoint)


def export_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per platform order after merging all export batches."""
    table, checkpoint = _dirs(spark, "export_upsert_merge")
    return exports.merge_export_batches(spark, data_dir, table, checkpoint)
