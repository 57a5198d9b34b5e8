"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below ``spark.checkpoint.dir`` and return the written table.

    This cuts the lineage and keeps expensive steps from running twice. The files are shared, so
    the loss of an executor loses none of them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
