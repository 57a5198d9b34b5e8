"""Aggregate expressions shared by the KPI tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as decimals with ten places, so a sum is exact and does not
# depend on how rows are split over partitions. Amounts from this size on would
# not fit there; they are summed as doubles.
HUGE_AMOUNT = 1e15


def _total(c: Column) -> Column:
    huge = F.abs(c) >= F.lit(HUGE_AMOUNT)
    exact = F.sum(F.when(~huge, c).cast("decimal(28,10)")).cast("double")
    return F.coalesce(exact, F.lit(0.0)) + F.coalesce(F.sum(F.when(huge, c)), F.lit(0.0))


def money_sum(c: Column) -> Column:
    """Sum of a money column; 0 when every value is null."""
    return _total(c)


def money_mean(c: Column) -> Column:
    """Mean of the non-null values of a money column; null when none."""
    return F.try_divide(_total(c), F.count(c))


def exact_median(c: Column) -> Column:
    """Exact, linearly interpolated median of non-null values."""
    return F.percentile(c, F.lit(0.5))


def exact_quantile(c: Column, q: float) -> Column:
    """Exact, linearly interpolated quantile of non-null values."""
    return F.percentile(c, F.lit(q))


def share(flag: Column) -> Column:
    """Mean of a 0/1 flag over rows."""
    return F.avg(flag.cast("double"))
