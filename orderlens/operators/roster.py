"""Work rosters: from spreadsheet rows to shifts, and orders matched to them.

A roster row becomes a dated shift with a start and end timestamp. Matching
an order to a shift is an equi-join on the person and a date, with the
interval test as a residual condition, so there is never a nested loop or a
cartesian product. Because the chosen shift depends only on the person and
the order time, it is computed once per distinct ``(person, ordered_time)``
and joined back, which keeps one output row per input row, copies included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import normalize_shift_type, plain_decimal, strip_ws
from orderlens.functions.timestamps import at_seconds, clock_parts, clock_seconds, clock_token, minutes_between, parse_dash_date
from orderlens.operators.checks import require_columns

PERSON = ("customer_id",)
DAY_OFF = "day off"
SHIFT_COLUMNS = ("date", "shift_type", "shift_start_dt", "shift_end_dt", "work_hours")
ROSTER_INPUT_COLUMNS = ("date", "shift_start", "shift_end", "shift_type", "hours")

# Orders placed up to this many hours after a shift ended count as post-shift.
POST_SHIFT_HOURS = 12


def is_day_off(shift_type: Column) -> Column:
    """True only for the ``day off`` type; a null type is not a day off."""
    return F.coalesce(shift_type == F.lit(DAY_OFF), F.lit(False))


def parse_roster_rows(sheets: DataFrame) -> DataFrame:
    """Typed roster rows: date, lower-case type, clock seconds and declared hours.

    Adds ``date_parsed``, ``shift_type_std``, ``start_s``, ``end_s`` and
    ``hours_num``; the raw columns stay for reporting.
    """
    require_columns(sheets, ROSTER_INPUT_COLUMNS, "roster")
    df = (sheets.withColumn("date_parsed", parse_dash_date(F.col("date")))
                .withColumn("shift_type_std", F.lower(strip_ws(F.col("shift_type"))))
                .withColumn("hours_num", plain_decimal(F.col("hours"))))
    # both clocks in one expression: two would make a generated method too long for the JVM to compile
    parts = F.transform(F.array("shift_start", "shift_end"), lambda c: clock_parts(clock_token(c)))
    df = df.withColumn("_clocks", F.transform(parts, clock_seconds))
    return df.withColumns({name: F.col("_clocks")[i] for i, name in enumerate(("start_s", "end_s"))}).drop("_clocks")


def shift_intervals(parsed: DataFrame) -> DataFrame:
    """Start and end timestamps for work rows that have a date and both times.

    An end at or before the start moves to the next day, so equal times make
    a 24-hour shift. Days off and rows missing a time get null timestamps.
    ``work_hours`` is the declared number, else the interval's length.
    """
    has_interval = (~is_day_off(F.col("shift_type_std")) & F.col("date_parsed").isNotNull()
                    & F.col("start_s").isNotNull() & F.col("end_s").isNotNull())
    start = at_seconds(F.col("date_parsed"), F.col("start_s"))
    end_s = F.col("end_s") + F.when(F.col("end_s") <= F.col("start_s"), F.lit(86_400)).otherwise(F.lit(0))
    end = at_seconds(F.col("date_parsed"), end_s)
    df = (parsed.withColumn("shift_start_dt", F.when(has_interval, start))
                .withColumn("shift_end_dt", F.when(has_interval, end)))
    interval_hours = F.timestamp_diff("SECOND", F.col("shift_start_dt"), F.col("shift_end_dt")) / F.lit(3600.0)
    return df.withColumn("work_hours", F.coalesce(F.col("hours_num"), interval_hours))


def parsed_shift_rows(sheets: DataFrame) -> DataFrame:
    """Every roster row parsed, with its interval and work hours (raw text kept)."""
    return shift_intervals(parse_roster_rows(sheets))


def distinct_shifts(rows: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Distinct dated shifts from parsed rows; rows without a valid date are dropped."""
    return (rows.where(F.col("date_parsed").isNotNull())
                .select(*by, F.col("date_parsed").alias("date"), F.col("shift_type_std").alias("shift_type"),
                        "shift_start_dt", "shift_end_dt", "work_hours")
                .distinct())


def roster_shifts(sheets: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Distinct dated shifts per person from raw roster rows."""
    return distinct_shifts(parsed_shift_rows(sheets), by)


def unusable_rows(parsed: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Parsed roster rows that give no dated shift or no work interval, with the first reason."""
    empty = (F.col("date").isNull() & F.col("shift_start").isNull() & F.col("shift_end").isNull()
             & F.col("shift_type").isNull() & F.col("hours").isNull())
    no_times = ~is_day_off(F.col("shift_type_std")) & (F.col("start_s").isNull() | F.col("end_s").isNull())
    reason = (F.when(empty, F.lit("empty"))
               .when(F.col("date_parsed").isNull(), F.lit("bad_date"))
               .when(no_times, F.lit("no_times")))
    return (parsed.select(*by, "sheet_row", reason.alias("reason"))
                  .where(F.col("reason").isNotNull())
                  .dropDuplicates([*by, "sheet_row"]))


def unusable_roster_rows(sheets: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Roster rows that give no dated shift or no work interval, with the first reason."""
    return unusable_rows(parsed_shift_rows(sheets), by)


def shift_type_labels(sheets: DataFrame) -> DataFrame:
    """Each raw shift type with its normalised label and row count."""
    counts = sheets.groupBy(F.col("shift_type").alias("raw_shift_type")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_shift_type", normalize_shift_type(F.col("raw_shift_type")).alias("shift_type_norm"),
                         "rows")


def _descending(ts: Column) -> Column:
    """A number that sorts timestamps latest first (independent of the session zone)."""
    return F.timestamp_diff("MICROSECOND", ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def _work_rank() -> Column:
    """Sort key of candidate shifts: latest start, earliest end, lowest type, lowest hours."""
    return F.struct(
        _descending(F.col("shift_start_dt")).alias("a"),
        F.col("shift_end_dt").alias("b"),
        *[c.alias(f"c{i}") for i, c in enumerate(_nulls_last(F.col("shift_type")) + _nulls_last(F.col("work_hours")))],
    )


def order_time_keys(orders: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """Distinct ``(person, ordered_time)`` of timed orders, with ``order_date``.

    The date is derived after the de-duplication, so the result stays
    partitioned by person and time, the key of the joins that follow.
    """
    return (orders.where(F.col("ordered_time").isNotNull())
                  .select(*by, "ordered_time").distinct()
                  .withColumn("order_date", F.to_date("ordered_time")))


def work_shifts(shifts: DataFrame) -> DataFrame:
    """Shifts with an interval that are not days off."""
    return shifts.where(~is_day_off(F.col("shift_type")) & F.col("shift_start_dt").isNotNull())


def best_work_match(keys: DataFrame, shifts: DataFrame, by: Sequence[str] = PERSON,
                    span_midnight: bool = False) -> DataFrame:
    """The chosen containing work shift per ``(person, ordered_time)``.

    The join key is the person and a date: the shift's own date, or with
    ``span_midnight`` every date the shift touches (at most three), so the
    part of a night shift after midnight matches too. Start and end are both
    inclusive. ``candidates`` counts the containing shifts.
    """
    work = work_shifts(shifts)
    if span_midnight:
        work = work.withColumn("_on", F.explode(F.sequence(F.to_date("shift_start_dt"), F.to_date("shift_end_dt"))))
    else:
        work = work.withColumn("_on", F.col("date"))
    work = work.withColumnRenamed("date", "shift_date")
    t = F.col("ordered_time")
    cond = [keys[c] == work[c] for c in by] + [
        keys["order_date"] == work["_on"], work["shift_start_dt"] <= t, t <= work["shift_end_dt"]]
    cand = keys.join(work, cond, "inner").select(
        *[keys[c] for c in by], "ordered_time", "order_date", "shift_date", "shift_type",
        "shift_start_dt", "shift_end_dt", "work_hours")
    best = cand.groupBy(*by, "ordered_time").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.min(F.struct(_work_rank().alias("k"), F.struct("shift_date", "shift_type", "shift_start_dt",
                                                           "shift_end_dt", "work_hours").alias("v"))).alias("_m"))
    return best.select(*by, "ordered_time", "candidates", "_m.v.*")


def day_off_by_date(shifts: DataFrame, by: Sequence[str] = PERSON) -> DataFrame:
    """One row per person and rostered day off: distinct rows and the lowest hours."""
    off = shifts.where(is_day_off(F.col("shift_type")))
    return off.groupBy(*by, "date").agg(F.count(F.lit(1)).alias("day_off_rows"),
                                        F.min("work_hours").alias("work_hours"))


def roster_context(keys: DataFrame, shifts: DataFrame, by: Sequence[str] = PERSON,
                   span_midnight: bool = False) -> DataFrame:
    """Shift fields per ``(person, ordered_time)``: the work match, else the day off, else null."""
    work = best_work_match(keys, shifts, by, span_midnight).drop("candidates", "shift_date")
    work = work.select(*by, "ordered_time", *[F.col(c).alias(f"w_{c}") for c in
                                              ("shift_type", "shift_start_dt", "shift_end_dt", "work_hours")],
                       F.lit(True).alias("_work"))
    off = day_off_by_date(shifts, by).select(*by, F.col("date").alias("order_date"),
                                              F.col("work_hours").alias("off_hours"), F.lit(True).alias("_off"))
    ctx = keys.join(work, [*by, "ordered_time"], "left").join(off, [*by, "order_date"], "left")
    matched = F.coalesce(F.col("_work"), F.lit(False))
    day_off = F.coalesce(F.col("_off"), F.lit(False))
    return ctx.select(
        *by, "ordered_time",
        F.when(matched, F.col("w_shift_type")).when(day_off, F.lit(DAY_OFF)).alias("shift_type"),
        F.when(matched, F.col("w_shift_start_dt")).alias("shift_start_dt"),
        F.when(matched, F.col("w_shift_end_dt")).alias("shift_end_dt"),
        F.when(matched, F.col("w_work_hours")).when(day_off, F.col("off_hours")).alias("work_hours"),
    )


def enrich_with_roster(orders: DataFrame, shifts: DataFrame, by: Sequence[str] = PERSON,
                       span_midnight: bool = False, unmatched_workday: int | None = 1) -> DataFrame:
    """Timed orders with their shift, workday flag and minutes after the shift end.

    One output row per timed input row. ``is_workday`` is 0 only on a day off;
    orders without any roster match get ``unmatched_workday`` (1 by default, so
    they count as workdays; ``None`` leaves them out of workday shares). With
    ``span_midnight`` a shift also matches on the dates after its start date.
    """
    require_columns(orders, ["ordered_time", *by], "orders")
    timed = orders.where(F.col("ordered_time").isNotNull())
    ctx = roster_context(order_time_keys(timed, by), shifts, by, span_midnight)
    out = timed.join(ctx, [*by, "ordered_time"], "left")
    mins = minutes_between(F.col("shift_end_dt"), F.col("ordered_time"))
    unmatched = F.col("shift_type").isNull() & F.col("shift_start_dt").isNull()
    workday = (F.when(is_day_off(F.col("shift_type")), F.lit(0))
                .when(unmatched, F.lit(unmatched_workday).cast("int")).otherwise(F.lit(1)))
    return (out.withColumn("is_workday", workday)
               .withColumn("mins_after_shift_end", mins)
               .withColumn("is_after_shift", F.when(mins.isNotNull(), (mins >= 0).cast("int"))))


def post_shift_match(keys: DataFrame, shifts: DataFrame, by: Sequence[str] = PERSON,
                     within_hours: int = POST_SHIFT_HOURS) -> DataFrame:
    """Per ``(person, ordered_time)``: the latest shift that ended at or before it within the tolerance.

    A backward as-of join: every shift end is keyed by each date its
    tolerance window touches, equi-joined on person and date, and the window
    test is the residual. Ties: latest end, then latest start, then lowest type.
    """
    ended = shifts.where(F.col("shift_end_dt").isNotNull())
    limit = F.timestamp_add("HOUR", F.lit(within_hours), F.col("shift_end_dt"))
    ended = (ended.withColumn("_until", limit)
                  .withColumn("_on", F.explode(F.sequence(F.to_date("shift_end_dt"), F.to_date("_until")))))
    t = F.col("ordered_time")
    cond = [keys[c] == ended[c] for c in by] + [
        keys["order_date"] == ended["_on"], ended["shift_end_dt"] <= t, t <= ended["_until"]]
    cand = keys.join(ended, cond, "inner").select(
        *[keys[c] for c in by], "ordered_time", "shift_type", "shift_start_dt", "shift_end_dt")
    rank = F.struct(_descending(F.col("shift_end_dt")).alias("a"),
                    _descending(F.col("shift_start_dt")).alias("b"),
                    F.col("shift_type").isNull().alias("c"), F.col("shift_type").alias("d"))
    best = cand.groupBy(*by, "ordered_time").agg(
        F.min(F.struct(rank.alias("k"), F.struct("shift_type", "shift_end_dt").alias("v"))).alias("_m"))
    return best.select(*by, "ordered_time", "_m.v.*")
