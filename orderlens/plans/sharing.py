"""Order exports that can be given away: no personal details, and the same figures."""

from __future__ import annotations

import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.privacy import without_personal_details
from orderlens.session import new_run_dir, shared_work_dir
from orderlens.sources.tables import read_order_exports, table_path


def shared_secret(spark: SparkSession, path: str) -> DataFrame:
    """The secret text in the file folder ``path``; a random one is written there if there is none yet."""
    try:
        return spark.read.text(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    spark.createDataFrame([(secrets.token_hex(32),)], "value string").coalesce(1).write.text(path)
    return spark.read.text(path)


def anonymized_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None, secret_path: str | None = None) -> DataFrame:
    """The order exports with pseudonyms for accounts, files, order numbers, payments and addresses.

    They are written as the table ``order_exports`` in ``out_dir`` or a fresh folder, which the order
    jobs take as their data folder. With the secret in ``secret_path``, later runs give equal values
    the same pseudonyms; whoever has it can test guesses, so it belongs where readers of the table
    have no access. By default it lies in the shared work folder.
    """
    secret = shared_secret(spark, secret_path or f"{shared_work_dir(spark)}/pseudonym-secret")
    path = table_path(out_dir or new_run_dir(spark, "anonymized-exports"), "order_exports")
    without_personal_details(read_order_exports(spark, data_dir), secret).write.parquet(path)
    return spark.read.parquet(path)
