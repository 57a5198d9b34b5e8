"""Exact, linearly interpolated quantiles beside other measures of a group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_quantiles(measures: DataFrame, rows: DataFrame, by: Sequence[Column | str], value: Column, quantiles: Mapping[str, float]) -> DataFrame:
    """Add exact quantiles of ``value`` to ``measures``, which has one row per group of ``rows``.

    Equal values are counted before they are ranked. Beside a distinct count in one aggregation,
    Spark would keep a set of values for every distinct item instead. Groups must not be null.
    """
    counted = rows.select(*by, value.alias("_value")).where(F.col("_value").isNotNull())
    names = [c for c in counted.columns if c != "_value"]
    counted = counted.groupBy(*names, "_value").agg(F.count("*").alias("_n"))
    found = counted.groupBy(*names).agg(*(F.percentile("_value", F.lit(q), F.col("_n")).alias(name) for name, q in quantiles.items()))
    return measures.join(found, names, "left") if names else measures.crossJoin(found)
