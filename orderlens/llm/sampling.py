"""Bounded, repeatable samples of labelled rows to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, class_col: str, id_col: str, about: int) -> DataFrame:
    """About ``about`` rows of each class, or all of a smaller one, chosen by a hash of the id.

    Rows with a null class are left out. The choice depends on the ids and class sizes alone.
    """
    rows = rows.where(F.col(class_col).isNotNull())
    share = rows.groupBy(class_col).agg((F.lit(about) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.join(share, class_col).where(draw < F.col("_share")).drop("_share")
