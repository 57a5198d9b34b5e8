"""Hand-worked cases for roster matching, cash-flow cycles, menus and template timing."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import menu, roster
from orderlens.operators import finance, menu as menu_ops, roster as roster_ops, shift_timing
from orderlens.operators.checks import MissingColumnError

T = dt.datetime

# Invented March 2024 roster of one person.
SHEET = [
    {"date": "04-03-2024", "shift_start": "3pm", "shift_end": "11pm", "shift_type": "Evenning Shift ", "hours": "8"},
    {"date": "05-03-2024", "shift_start": "11 p.m.", "shift_end": "7am", "shift_type": "night shift", "hours": ""},
    {"date": "06-03-2024", "shift_start": " ", "shift_end": " ", "shift_type": "day off", "hours": "0"},
    {"date": "07-03-2024", "shift_start": "7am", "shift_end": "3pm", "shift_type": "morning shift", "hours": "8"},
    {"date": "07-03-2024", "shift_start": "12:00", "shift_end": "20:00", "shift_type": "cover shift", "hours": "8"},
    {"date": "07-03-2024", "shift_start": "12:00", "shift_end": "20:00", "shift_type": "cover shift", "hours": "8"},
    {"date": "08-03-2024", "shift_start": "9am", "shift_end": "9am", "shift_type": "long day", "hours": "#N/A"},
    {"date": "09-03-2024", "shift_start": "7pm", "shift_end": "#N/A", "shift_type": "evenning shift", "hours": "8"},
    {"date": "31-02-2024", "shift_start": "7am", "shift_end": "3pm", "shift_type": "morning shift", "hours": "8"},
    {},
]

ORDER_TIMES = [T(2024, 3, 4, 15, 0), T(2024, 3, 4, 23, 0), T(2024, 3, 4, 23, 1), T(2024, 3, 5, 23, 30),
               T(2024, 3, 6, 2, 0), T(2024, 3, 7, 13, 0), T(2024, 3, 8, 10, 0), T(2024, 3, 9, 20, 0)]


@pytest.fixture(scope="module")
def shifts(spark):
    return roster_ops.roster_shifts(roster(spark, SHEET)).cache()


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(f"f{i}", i, 1, t, t.date()) for i, t in enumerate(ORDER_TIMES)]
    return spark.createDataFrame(rows, "source_file string, export_row bigint, customer_id bigint, "
                                       "ordered_time timestamp_ntz, order_date date")


def test_shift_intervals(shifts):
    rows = {(r["date"], r["shift_type"]): r for r in shifts.collect()}
    evening = rows[(dt.date(2024, 3, 4), "evenning shift")]
    assert (evening["shift_start_dt"], evening["shift_end_dt"]) == (T(2024, 3, 4, 15), T(2024, 3, 4, 23))
    night = rows[(dt.date(2024, 3, 5), "night shift")]
    assert night["shift_end_dt"] == T(2024, 3, 6, 7) and night["work_hours"] == 8.0
    long_day = rows[(dt.date(2024, 3, 8), "long day")]
    assert long_day["shift_end_dt"] - long_day["shift_start_dt"] == dt.timedelta(hours=24)
    assert long_day["work_hours"] == 24.0
    no_end = rows[(dt.date(2024, 3, 9), "evenning shift")]
    assert no_end["shift_start_dt"] is None and no_end["work_hours"] == 8.0
    assert rows[(dt.date(2024, 3, 6), "day off")]["shift_start_dt"] is None
    assert len([k for k in rows if k[0] == dt.date(2024, 3, 7)]) == 2
    assert all(k[0] is not None for k in rows)


def test_unusable_rows(spark):
    reasons = {r["sheet_row"]: r["reason"] for r in roster_ops.unusable_roster_rows(roster(spark, SHEET)).collect()}
    assert reasons == {7: "no_times", 8: "bad_date", 9: "empty"}


def test_enrichment_cases(orders, shifts):
    rows = {r["export_row"]: r for r in roster_ops.enrich_with_roster(orders, shifts).collect()}
    assert rows[0]["mins_after_shift_end"] == -480.0 and rows[0]["is_after_shift"] == 0
    assert rows[1]["mins_after_shift_end"] == 0.0 and rows[1]["is_after_shift"] == 1
    assert rows[2]["shift_type"] is None and rows[2]["is_workday"] == 1 and rows[2]["is_after_shift"] is None
    assert rows[3]["shift_end_dt"] == T(2024, 3, 6, 7) and rows[3]["work_hours"] == 8.0
    assert rows[3]["mins_after_shift_end"] == -450.0
    assert rows[4]["shift_type"] == "day off" and rows[4]["is_workday"] == 0 and rows[4]["work_hours"] == 0.0
    assert rows[5]["shift_type"] == "cover shift"
    assert rows[6]["shift_type"] == "long day"
    assert rows[7]["shift_type"] is None and rows[7]["is_workday"] == 1


def test_night_shift_spans_midnight(orders, shifts):
    keys = roster_ops.order_time_keys(orders)
    spanning = {r["ordered_time"]: r for r in roster_ops.best_work_match(keys, shifts, span_midnight=True).collect()}
    after = spanning[T(2024, 3, 6, 2, 0)]
    assert after["shift_type"] == "night shift" and after["shift_date"] == dt.date(2024, 3, 5)
    same_day = {r["ordered_time"] for r in roster_ops.best_work_match(keys, shifts).collect()}
    assert T(2024, 3, 6, 2, 0) not in same_day
    cover = spanning[T(2024, 3, 7, 13, 0)]
    assert cover["candidates"] == 2


def test_post_shift_match(orders, shifts):
    keys = roster_ops.order_time_keys(orders)
    post = {r["ordered_time"]: r for r in roster_ops.post_shift_match(keys, shifts).collect()}
    assert post[T(2024, 3, 4, 23, 1)]["shift_end_dt"] == T(2024, 3, 4, 23)
    assert post[T(2024, 3, 4, 23, 0)]["shift_end_dt"] == T(2024, 3, 4, 23)
    assert T(2024, 3, 4, 15, 0) not in post


def test_missing_order_time_fails_clearly(spark, shifts):
    with pytest.raises(MissingColumnError):
        roster_ops.enrich_with_roster(spark.createDataFrame([(1,)], "customer_id bigint"), shifts)


def test_cash_flow_cycles(spark):
    dates = [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 27), dt.date(2024, 3, 30),
             dt.date(2024, 3, 31), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, order_date date")
    got = [(r["days_since_payday"], r["days_to_rent_due"], r["is_rent_due"], r["is_near_rent_due"], r["is_payday"])
           for r in finance.finance_context(df).orderBy("i").collect()]
    assert got == [(6, 1, 0, 1, 0), (0, 29, 0, 0, 1), (5, 3, 0, 1, 0), (1, 0, 1, 1, 0), (2, -1, 0, 0, 0),
                   (None, None, 0, 0, 0)]


def test_spend_summary_counts_values_not_rows(spark):
    df = spark.createDataFrame([(1, 1, 10.0, None), (1, 1, None, None), (1, 0, 4.0, 2.0)],
                               "customer_id bigint, is_payday int, total_paid double, food_cost double")
    rows = {(r["value_name"], r["is_payday"]): r for r in finance.spend_by(df, "is_payday").collect()}
    assert rows[("total_paid", 1)]["orders"] == 1 and rows[("total_paid", 1)]["sum"] == 10.0
    assert rows[("food_cost", 1)]["orders"] == 0 and rows[("food_cost", 1)]["sum"] == 0.0
    assert rows[("food_cost", 1)]["mean"] is None and rows[("food_cost", 1)]["median"] is None


def test_menu_flags_and_profile(spark):
    items = menu(spark, [("A", "Crispy Tofu Ramen", None, "12"), ("A", "Espresso Shot", "half price", "ask"),
                         (" B ", "Duck Chow Mein", None, "£9"), (None, "Lost Item", "soup", "3")])
    flags = {r["item_name"]: r for r in menu_ops.menu_features(items).collect()}
    ramen, shot, duck = flags["Crispy Tofu Ramen"], flags["Espresso Shot"], flags["Duck Chow Mein"]
    assert (ramen["noodles"], ramen["fried"], ramen["vegan"], ramen["spicy"], ramen["rice"]) == (1, 1, 1, 0, 0)
    assert (shot["spicy"], shot["rice"], shot["item_price"]) == (1, 1, None)
    assert sum(duck[label] for label in menu_ops.DEFAULT_RULES) == 0 and duck["restaurant"] == "B"
    profile = {r["restaurant"]: r for r in menu_ops.restaurant_profile(menu_ops.menu_features(items)).collect()}
    assert set(profile) == {"A", "B"}
    a = profile["A"]
    assert [a[f"{label}_ratio"] for label in menu_ops.DEFAULT_RULES] == [0.5, 0.5, 0.5, 0.5, 0.0, 0.5]
    assert a["avg_item_price"] == 12.0 and profile["B"]["avg_item_price"] is None


def test_template_timing(spark):
    # Invented orders with raw shift types.
    df = spark.createDataFrame(
        [(T(2024, 3, 5, 23, 30), "Night Shift "), (T(2024, 3, 5, 16, 0), "evenning shift"),
         (T(2024, 3, 5, 16, 0), "cover shift"), (T(2024, 3, 5, 16, 0), None)],
        "ordered_time timestamp_ntz, shift_type string")
    rows = shift_timing.fix_shift_timing(df).collect()
    night, evening, cover, unknown = rows
    assert night["shift_end_dt"] == T(2024, 3, 6, 7) and night["mins_from_shift_start_fixed"] == 30.0
    assert evening["shift_type_norm"] == "evening shift" and evening["mins_after_shift_end_fixed"] == -420.0
    assert cover["shift_end_dt"] is None and cover["is_after_shift_fixed"] == 0
    assert unknown["shift_type_norm"] == "unknown"


def test_template_timing_needs_a_time_column(spark):
    with pytest.raises(MissingColumnError):
        shift_timing.fix_shift_timing(spark.createDataFrame([("x",)], "shift_type string"))


def test_enrichment_options(orders, shifts):
    spanning = {r["export_row"]: r for r in roster_ops.enrich_with_roster(orders, shifts, span_midnight=True).collect()}
    assert spanning[4]["shift_type"] == "night shift" and spanning[4]["is_workday"] == 1
    unknown = {r["export_row"]: r for r in roster_ops.enrich_with_roster(orders, shifts, unmatched_workday=None).collect()}
    assert unknown[2]["is_workday"] is None and unknown[4]["is_workday"] == 0 and unknown[0]["is_workday"] == 1


def test_extreme_spending_days_are_ranked_from_both_ends(spark):
    days = spark.createDataFrame(
        [("a", "total_paid", 1, 5.0), ("a", "total_paid", 2, 9.0), ("a", "total_paid", 3, 5.0), ("a", "total_paid", 4, None), ("a", "tip", 5, 1.0),
         ("b", "total_paid", 9, 2.0)], "customer_id string, value_name string, day_of_month int, mean double")
    rows = finance.spend_day_extremes(days, k=2).collect()
    assert sorted((r.customer_id, r.side, r["rank"], r.day_of_month) for r in rows) == [
        ("a", "highest", 1, 2), ("a", "highest", 2, 1), ("a", "lowest", 1, 1), ("a", "lowest", 2, 3), ("b", "highest", 1, 9), ("b", "lowest", 1, 9)]
