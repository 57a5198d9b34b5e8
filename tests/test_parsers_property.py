"""Property tests: the Spark text readers agree with plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.text import plain_decimal
from orderlens.functions.timestamps import parse_dash_date, parse_export_time, with_clock_seconds

_WS = " \t\n\x0b\f\r"


def _repair(text: str) -> str:
    s = text.strip(_WS)
    s = re.sub(r"[^0-9:/\-" + re.escape(_WS) + "]", ":", s)
    s = re.sub(r":+", ":", s)
    s = re.sub(r"([0-9]{2}/[0-9]{2}/[0-9]{4})([0-9]{1,2}:[0-9]{1,2})", r"\1 \2", s)
    return re.sub("[" + re.escape(_WS) + "]+", " ", s)


def python_export_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?",
                     _repair(text))
    if not m:
        return None
    d, mo, y, h, mi, _, s = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None


def python_clock_seconds(text):
    if text is None:
        return None
    t = text.strip(_WS).lower().replace(".", "").strip(_WS)
    m = re.fullmatch(r"(?:([0-9]{1,2})(?::([0-9]{2}))?(?::([0-9]{2}))?|([0-9]{1,2})([0-9]{2})) *(am|pm)?", t)
    if not m:
        return None
    h = int(m.group(1) or m.group(4))
    mi = int(m.group(2) or m.group(5) or 0)
    s = int(m.group(3) or 0)
    mer = m.group(6)
    if mer is None:
        if not 0 <= h <= 23:
            return None
    elif 1 <= h <= 12:
        h = h % 12 + (12 if mer == "pm" else 0)
    else:
        return None
    if not (0 <= mi <= 59 and 0 <= s <= 59):
        return None
    return h * 3600 + mi * 60 + s


def _two(n):
    return st.integers(0, n).map(lambda v: f"{v:02d}") | st.integers(0, n).map(str)


_sep = st.sampled_from([":", ";", ".", "h", "：", "::", ": ", ":"])
_gap = st.sampled_from([" ", "  ", "\t", ""])
_times = st.builds(lambda d, m, y, g, h, s1, mi, sec, pad: f"{pad}{d}/{m}/{y}{g}{h}{s1}{mi}{sec}{pad}",
                   _two(35), _two(14), st.sampled_from(["2023", "2024", "0000", "202"]), _gap, _two(25),
                   _sep, _two(61), st.sampled_from(["", ":05", ":60", "h"]), st.sampled_from(["", " "]))
_junk = st.sampled_from(["n/a", "TBC", "--", "", "00/00/0000 00:00"]) | st.text(max_size=12)
_clocks = st.builds(lambda h, sep, mi, sp, mer: f"{h}{sep}{mi}{sp}{mer}",
                    st.integers(0, 25).map(str), st.sampled_from([":", ".", ""]), st.sampled_from(["", "00", "30", "5", "75"]),
                    st.sampled_from(["", " "]), st.sampled_from(["", "am", "pm", "a.m.", "p.m.", "AM", "PM"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(_times, _junk, st.none()), min_size=1, max_size=40))
def test_export_time_reader_matches_python_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["ts"] for r in df.select("i", parse_export_time(F.col("t")).alias("ts")).orderBy("i").collect()]
    assert got == [python_export_time(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(_clocks, st.text(max_size=8), st.none()), min_size=1, max_size=40))
def test_clock_reader_matches_python_rules(spark, tokens):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, t string")
    got = [r["s"] for r in with_clock_seconds(df, "t", "s").orderBy("i").collect()]
    assert got == [python_clock_seconds(t) for t in tokens]


def test_missing_parts_are_null_before_they_are_cast(spark):
    # a cast of empty text raises and catches an exception for each value, which is slow
    times = spark.createDataFrame([("12/01/2023 19:56", "3pm")], "t string, clock string")
    read = with_clock_seconds(times.select("clock", parse_export_time(F.col("t")).alias("time")), "clock", "s")
    plan = read._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_cast(") == plan.count("try_cast(nullif(") > 0
    assert str(read.first()["time"]) == "2023-01-12 19:56:00" and read.first()["s"] == 15 * 3600


def test_readers_apply_one_pattern_once_to_each_text(spark):
    # every further pass of a pattern over the text costs as much as the first
    texts = ["12/01/2023 19:56", "2023-01-12 19:56:00", "2023-01-12 19:56:", "12-01-2023", "2023-01-12", " 12.50\t", "1e5"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = df.select("i", parse_export_time(F.col("t")).alias("time"), parse_dash_date(F.col("t")).alias("day"), plain_decimal(F.col("t")).alias("amount"))
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("rlike|regexp_", plan.lower())) == 3
    time, day = dt.datetime(2023, 1, 12, 19, 56), dt.date(2023, 1, 12)
    assert [tuple(r)[1:] for r in read.orderBy("i").collect()] == [
        (time, None, None), (None, None, None), (None, None, None), (None, day, None), (None, None, None), (None, None, 12.5), (None, None, None)]
