"""Hand-worked cases for cleaning, the star schema and the KPI tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from builders import SIX_ORDERS, exports, roster
from orderlens.functions.timestamps import parse_export_time
from orderlens.operators import cleaning, kpi, star
from orderlens.operators.roster import parse_roster_rows


@pytest.fixture(scope="module")
def six(spark):
    clean = cleaning.clean_exports(exports(spark, SIX_ORDERS), with_order_id=True)
    tables = star.star_schema(clean)
    return {"clean": clean, **tables}


def by_row(df, key="export_row"):
    return {r[key]: r for r in df.collect()}


def test_times_repair_and_checks(six):
    rows = by_row(six["clean"])
    assert rows[0]["ordered_time"] == dt.datetime(2024, 3, 1, 18, 0)
    assert rows[1]["ordered_time"] == dt.datetime(2024, 3, 1, 22, 30)
    assert rows[2]["ordered_time"] == dt.datetime(2024, 3, 2, 12, 0)
    assert [rows[i]["delivery_minutes"] for i in range(4)] == [20.0, 40.0, 30.0, 1440.0]
    # The cap of [20, 30, 40, 1440] at 0.995 is 1419: the day-long delivery is an outlier that keeps its minutes.
    assert rows[3]["delivery_minutes_outlier"] and rows[3]["delivered_time"] is None
    assert rows[4]["delivery_time_bad"] and rows[4]["delivery_before_order"]
    assert rows[4]["delivered_time"] is None and rows[4]["delivery_minutes"] is None
    assert rows[5]["ordered_time"] is None
    assert rows[5]["year_mismatch"] is True and rows[5]["delivery_time_bad"] is False
    assert rows[5]["delivery_minutes_outlier"] is False
    assert rows[4]["total_paid"] is None and rows[0]["order_weekday"] == "Friday"


def test_fact_fees_and_keys(six):
    rows = by_row(six["fact_orders"])
    assert rows[0]["fees_ratio"] == pytest.approx(0.1)
    assert rows[1]["fees_ratio"] == pytest.approx(0.05) and rows[1]["total_fees"] == 1.5
    assert rows[2]["fees_ratio"] == 0.0
    assert rows[4]["total_fees"] == 0.0 and rows[4]["fees_ratio"] is None
    assert rows[5]["fees_ratio"] is None and rows[5]["date_id"] is None
    restaurants = {r["restaurant"]: r["restaurant_id"] for r in six["dim_restaurant"].collect()}
    assert restaurants == {"A": 1, "B": 2, "Unknown": 3}
    assert rows[5]["restaurant_id"] == 3


def test_daily_kpis(six):
    daily = {r["date"]: r for r in kpi.kpi_orders_daily(six["fact_orders"], by=()).collect()}
    d1, d2, d3 = (daily[dt.date(2024, 3, d)] for d in (1, 2, 3))
    assert (d1["orders_cnt"], d1["total_spend"], d1["aov"]) == (2, 50.0, 25.0)
    assert (d1["median_delivery"], d1["p90_delivery"]) == (30.0, pytest.approx(38.0))
    assert d1["avg_fees_ratio"] == pytest.approx(0.075)
    assert (d1["late_night_share"], d1["weekend_share"]) == (0.5, 0.0)
    assert (d2["median_delivery"], d2["p90_delivery"]) == (735.0, pytest.approx(1299.0))
    assert d2["avg_fees_ratio"] == pytest.approx(0.05) and d2["weekend_share"] == 1.0
    assert (d3["orders_cnt"], d3["total_spend"], d3["aov"], d3["median_delivery"]) == (1, 0.0, None, None)
    assert d3["late_night_share"] == 1.0


def test_monthly_and_overall(six):
    monthly = {r["month"]: r for r in kpi.kpi_orders_monthly(six["fact_orders"], by=()).collect()}
    assert (monthly["2024-03"]["orders_cnt"], monthly["2024-03"]["total_spend"]) == (5, 100.0)
    assert (monthly["NaT"]["orders_cnt"], monthly["NaT"]["total_spend"]) == (1, 0.0)
    (o,) = kpi.kpi_overall(six["fact_orders"], by=()).collect()
    assert (o["orders"], o["total_spend"], o["aov"], o["median_delivery"]) == (6, 100.0, 20.0, 35.0)
    assert o["avg_fees_ratio"] == pytest.approx(0.0625)
    assert o["late_night_share"] == pytest.approx(2 / 6) and o["weekend_share"] == pytest.approx(3 / 6)


def test_identical_rows_share_an_order_id(spark):
    same = dict(SIX_ORDERS[0])
    clean = cleaning.clean_exports(exports(spark, [same, dict(same), {**same, "total_paid": ""}]),
                                   with_order_id=True)
    ids = [r["order_id"] for r in clean.orderBy("export_row").collect()]
    assert ids[0] == ids[1] != ids[2]


def test_platform_fill_is_per_file(spark):
    # Invented rows: one file without any platform value, one with a value on only some rows.
    rows = [
        {"source_file": "exports/u1/a0/2024-03/other app.csv", "platform": None, "ordered_time": "01/03/2024 10:00"},
        {"source_file": "exports/u1/a0/2024-03/deliveroo.csv", "platform": None, "ordered_time": "01/03/2024 10:00"},
        {"source_file": "exports/u1/a0/2024-03/deliveroo.csv", "platform": "deliveroo ", "ordered_time": "x"},
    ]
    got = [r["platform"] for r in cleaning.fill_platform_from_file(exports(spark, rows)).orderBy("export_row").collect()]
    assert got == ["other app", None, "deliveroo "]


def test_amounts_are_plain_decimals_only(spark):
    # Made-up amount texts, damaged on purpose.
    texts = ["12.40", " 3 ", "£12.40", "1,250.00", "NaN", "", None, "x", "-2.5", "+1", ".5", "1d"]
    df = exports(spark, [{"total_paid": t} for t in texts])
    got = [r["total_paid"] for r in cleaning.parse_amounts(df).orderBy("export_row").collect()]
    assert got == [12.4, 3.0, None, None, None, None, None, None, -2.5, 1.0, 0.5, None]


def test_wide_parsing_is_compiled(spark, capsys, tmp_path):
    # The JVM never compiles methods of more than 8,000 bytes: it interprets them for every row.
    exports(spark, SIX_ORDERS).write.parquet(f"{tmp_path}/exports")
    roster(spark, [{"shift_start": "3pm", "shift_end": "11pm"}]).write.parquet(f"{tmp_path}/roster")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show no generated code before they run
    try:
        cleaning.clean_exports(spark.read.parquet(f"{tmp_path}/exports"), with_order_id=True).explain("codegen")
        parse_roster_rows(spark.read.parquet(f"{tmp_path}/roster")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    assert len(sizes) > 2 and max(sizes) <= 8000


def _repaired_time(text: str | None) -> dt.datetime | None:
    """Damaged day-first text read step by step."""
    text = re.sub(r"[^0-9:/\-\s]", ":", (text or "").strip(), flags=re.ASCII)
    text = re.sub(r"([0-9]{2}/[0-9]{2}/[0-9]{4})([0-9]{1,2}:)", r"\1 \2", re.sub(":+", ":", text))
    found = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?", text)
    try:
        day, month, year, *clock = (int(part or 0) for part in found.groups())
        return dt.datetime(year, month, day, *clock)
    except (AttributeError, ValueError):  # another shape, or no such time
        return None


def test_times_are_read_as_by_stepwise_repair(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        raw = spark.read.parquet(f"{d}/order_exports.parquet")
        texts = raw.select(F.col("ordered_time").alias("t")).union(raw.select("delivered_time")).distinct()
        rows = texts.select("t", parse_export_time(F.col("t")).alias("time")).collect()
        assert len(rows) > 100
        assert [(r.t, r.time) for r in rows if r.time != _repaired_time(r.t)] == []


def test_outlier_minutes_option_and_extra_columns(spark):
    raw = exports(spark, SIX_ORDERS + [{**SIX_ORDERS[0], "items_count": "2"}])
    clean = cleaning.clean_exports(raw, with_order_id=True, null_outlier_minutes=True)
    rows = by_row(clean)
    assert rows[3]["delivery_minutes_outlier"] and rows[3]["delivery_minutes"] is None
    tables = star.star_schema(clean)
    fact = star.fact_orders(clean, tables["dim_platform"], tables["dim_date"], tables["dim_restaurant"],
                            extra_columns=("items_count",))
    assert by_row(fact)[6]["items_count"] == 2
