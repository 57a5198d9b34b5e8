"""Calendar, daypart and cycle fields of a naive timestamp or date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours that count as late night (22:00 to 05:59) and as dinner (18:00 to 21:59).
LATE_NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
DINNER_HOURS = (18, 19, 20, 21)


def weekday_num(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(d)


def weekday_name(ts: Column) -> Column:
    """English full weekday name."""
    return F.date_format(ts, "EEEE")


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` text of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def week_start(ts: Column) -> Column:
    """The Monday that starts the Monday-to-Sunday week."""
    return F.trunc(F.to_date(ts), "week")


def weekend_flag(d: Column) -> Column:
    """1 on Saturday or Sunday, 0 otherwise and on null."""
    return F.coalesce((F.weekday(d) >= 5).cast("int"), F.lit(0))


def late_night_flag(hour: Column) -> Column:
    """1 for hours 22, 23 and 0 to 5; 0 otherwise and on null."""
    return F.coalesce(hour.isin(*LATE_NIGHT_HOURS).cast("int"), F.lit(0))


def dinner_flag(hour: Column) -> Column:
    """1 for hours 18 to 21; 0 otherwise and on null."""
    return F.coalesce(hour.isin(*DINNER_HOURS).cast("int"), F.lit(0))
