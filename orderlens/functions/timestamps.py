"""Lenient parsing of exported date, time and clock text.

Exports carry day-first ``dd/MM/yyyy HH:mm`` text that is often damaged:
``;``, ``.``, ``h`` or a full-width colon instead of ``:``, doubled colons,
padding, seconds, or a date glued to the hour. Roster sheets carry clock
tokens in a person's own style (``3pm``, ``7.30am``, ``15:00``, ``3 p.m.``).
These expressions repair and read such text with regular expressions;
anything unreadable or impossible becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip_ws

# Day-first time, d/M/yyyy H:m with optional :s, in trimmed text. Any run of other
# characters ([^0-9/\-\s]+) stands for a ':'; between date and time there is white
# space, or nothing when the date is a full dd/MM/yyyy. There is no year 0.
# Groups: day, month, year, hour, minute, second.
_SEP = r"[^0-9/\-\s]+"
_DAMAGED_DAY_FIRST = (
    r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})(?:\s+|(?<=^[0-9]{2}/[0-9]{2}/[0-9]{4}))"
    + r"([0-9]{1,2})" + _SEP + r"([0-9]{1,2})(?:" + _SEP + r"([0-9]{1,2}))?$"
)

# Roster dates: dd-MM-yyyy.
_DASH_DATE = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"

# Clock tokens after lower-casing, trimming and removing dots.
# Groups: hour, minute, second of the colon form; hour, minute of the HMM form; am/pm.
_CLOCK = r"^(?:([0-9]{1,2})(?::([0-9]{2}))?(?::([0-9]{2}))?|([0-9]{1,2})([0-9]{2})) *(am|pm)?$"


def _part_number(parts: Column, i: int) -> Column:
    """The ``i``-th part as an integer, null when it is missing.

    Empty text is made null before the cast. The cast would return null too, but raises and
    catches an exception inside for each value, which took most of the time of parsing.
    """
    return F.nullif(F.try_element_at(parts, F.lit(i)), F.lit("")).try_cast("int")


def parse_export_time(c: Column) -> Column:
    """Repair and read one exported order or delivery time.

    The pattern rewrites readable text as ``yyyy-M-d H:m:s``. Other text stays as it is and becomes
    null before the cast. A missing second leaves a colon at the end, which the cast would reject.
    """
    t = strip_ws(c)
    iso = F.regexp_replace(t, _DAMAGED_DAY_FIRST, "$3-$2-$1 $4:$5:$6")
    return F.nullif(F.rtrim(iso, F.lit(":")), F.rtrim(t, F.lit(":"))).try_cast("timestamp_ntz")


def with_export_time(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """Read the exported time text in ``src`` into the timestamp column ``dst``."""
    return df.withColumn(dst or src, parse_export_time(F.col(src)))


def parse_dash_date(c: Column) -> Column:
    """Read ``dd-MM-yyyy`` text as a date; impossible dates give null."""
    t = strip_ws(c)
    return F.nullif(F.regexp_replace(t, _DASH_DATE, "$3-$2-$1"), t).try_cast("date")


def clock_token(c: Column) -> Column:
    """A roster clock token trimmed, lower-cased and stripped of dots."""
    return strip_ws(F.replace(F.lower(strip_ws(c)), F.lit("."), F.lit("")))


def clock_parts(t: Column) -> Column:
    """Hour, minute, second and am/pm text of a normalised clock token, or null."""
    return F.when(t.rlike(_CLOCK), F.split(F.regexp_replace(t, _CLOCK, "$1$4/$2$5/$3/$6"), "/"))


def clock_seconds(parts: Column) -> Column:
    """Seconds since midnight from ``clock_parts``; null when out of range.

    With am/pm the hour must be 1 to 12 (12am is 0, 12pm is 12); without,
    0 to 23. Minutes and seconds must be 0 to 59.
    """
    hour = _part_number(parts, 1)
    minute = F.coalesce(_part_number(parts, 2), F.lit(0))
    second = F.coalesce(_part_number(parts, 3), F.lit(0))
    meridian = F.try_element_at(parts, F.lit(4))
    hour24 = (F.when(meridian == "", F.when(hour.between(0, 23), hour))
               .when(hour.between(1, 12), F.pmod(hour, F.lit(12)) + F.when(meridian == "pm", F.lit(12)).otherwise(F.lit(0))))
    return F.when(minute.between(0, 59) & second.between(0, 59), hour24 * 3600 + minute * 60 + second)


def with_clock_seconds(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Read the clock token in ``src`` into ``dst`` (seconds since midnight).

    The token is trimmed, lower-cased and stripped of dots. It may be an hour
    with optional ``:MM`` and ``:SS``, or a three- or four-digit ``HMM``, each
    with an optional ``am``/``pm`` (with or without a space). Blank or
    unreadable tokens give null. Parts are projected before they are combined.
    """
    tmp = f"_{src}_parts"
    return (df.withColumn(tmp, clock_parts(clock_token(F.col(src))))
              .withColumn(dst, clock_seconds(F.col(tmp)))
              .drop(tmp))


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0)


def at_seconds(day: Column, seconds: Column) -> Column:
    """The ``timestamp_ntz`` ``seconds`` after midnight of ``day``."""
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))
