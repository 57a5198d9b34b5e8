"""Template shift timing: fixed shift windows by type, and offsets from them.

Matched shift times in a roster can be wrong or missing, so a second view
places a fixed template on the order's own date: morning 07:00-15:00,
evening 15:00-23:00 and night 23:00-07:00 the next day. Offsets are signed
minutes from the template's start and end to the order time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import normalize_shift_type
from orderlens.functions.timestamps import minutes_between
from orderlens.operators.checks import first_present, require_columns

# Template windows: normalised shift type -> (start hour, length in hours).
SHIFT_TEMPLATES: dict[str, tuple[int, int]] = {
    "morning shift": (7, 8),
    "evening shift": (15, 8),
    "night shift": (23, 8),
}


def apply_shift_templates(df: DataFrame, templates: Mapping[str, tuple[int, int]] = SHIFT_TEMPLATES) -> DataFrame:
    """Add ``shift_type_norm`` and overwrite the shift times with the template windows."""
    require_columns(df, ["shift_type"], "orders")
    ts_col = first_present(df, ["ordered_time", "order_time"], "orders")
    norm = normalize_shift_type(F.col("shift_type"))
    day = F.to_date(F.col(ts_col)).cast("timestamp_ntz")
    start = F.lit(None).cast("timestamp_ntz")
    end = F.lit(None).cast("timestamp_ntz")
    for name, (hour, length) in templates.items():
        s = F.timestamp_add("HOUR", F.lit(hour), day)
        start = F.when(F.col("shift_type_norm") == name, s).otherwise(start)
        end = F.when(F.col("shift_type_norm") == name, F.timestamp_add("HOUR", F.lit(hour + length), day)).otherwise(end)
    return (df.withColumn("shift_type_norm", norm)
              .withColumn("shift_start_dt", start)
              .withColumn("shift_end_dt", end))


def template_offsets(df: DataFrame) -> DataFrame:
    """Signed minutes from the template end and start; the after-shift flag is never null."""
    ts_col = first_present(df, ["ordered_time", "order_time"], "orders")
    after_end = minutes_between(F.col("shift_end_dt"), F.col(ts_col))
    return (df.withColumn("mins_after_shift_end_fixed", after_end)
              .withColumn("is_after_shift_fixed",
                          F.coalesce((F.col("shift_end_dt").isNotNull() & (after_end >= 0)).cast("int"), F.lit(0)))
              .withColumn("mins_from_shift_start_fixed", minutes_between(F.col("shift_start_dt"), F.col(ts_col))))


def fix_shift_timing(df: DataFrame, templates: Mapping[str, tuple[int, int]] = SHIFT_TEMPLATES) -> DataFrame:
    return template_offsets(apply_shift_templates(df, templates))


def shift_timing_audit(fixed: DataFrame) -> DataFrame:
    """Rows, rows with a template end, and rows flagged as after the shift."""
    return fixed.agg(F.count(F.lit(1)).alias("rows"), F.count("shift_end_dt").alias("with_shift_end"),
                     F.count_if(F.col("is_after_shift_fixed") == 1).alias("after_shift"))
