"""Hand-worked cases for stream merging, missing columns, repeat purchases and money sums."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import exports
from orderlens.functions.aggregates import money_mean, money_sum
from orderlens.operators import approx, kpi
from orderlens.operators.checks import MissingColumnError
from orderlens.sources.tables import read_menu_samples, read_order_exports, read_roster_sheets
from orderlens.streaming.exports import OrderMerge, maintain_daily_spend, merge_export_batches


def _new_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _merged(spark, raw, deal, files_per_batch=None) -> list:
    src, out = _new_dir(), _new_dir()
    deal(raw).write.parquet(f"{src}/order_exports.parquet")
    return sorted(merge_export_batches(spark, src, f"{out}/table", f"{out}/checkpoint", files_per_batch).collect())


def test_merge_gives_the_same_orders_for_any_file_layout(spark, odd_dir):
    raw = read_order_exports(spark, odd_dir)
    whole = _merged(spark, raw, lambda df: df.coalesce(1))
    # single export files are spread over several part files
    assert _merged(spark, raw, lambda df: df.repartition(5, "export_row"), files_per_batch=2) == whole


UNNAMED = "exports/u1/a0/2024-03/hungry panda.csv"


def _current(merge) -> dict:
    return {(r.platform, r.order_number): (r.total_paid, r.versions) for r in merge.current.read().collect()}


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    merge = OrderMerge(spark, _new_dir())
    order = lambda n, paid, **more: {"platform": "deliveroo", "order_number": f"n{n}", "total_paid": paid, **more}
    merge.apply(exports(spark, [order(n, "10") for n in range(60)]), 0)
    revised = exports(spark, [order(7, "8", export_row=99, ingested_at=dt.datetime(2024, 5, 1))])
    merge.apply(revised, 1)
    assert len([f for f in os.listdir(f"{merge.current.path}/batch_id=1") if f.startswith("bucket=")]) == 1
    expected = {("Deliveroo", f"n{n}"): (10.0, 1) for n in range(60)} | {("Deliveroo", "n7"): (8.0, 2)}
    assert _current(merge) == expected
    merge.apply(revised, 1)  # replayed after a restart
    merge.apply(revised, 2)  # the same file arrives again
    assert _current(merge) == expected


def test_a_stop_within_a_batch_leaves_the_whole_table(spark):
    out = _new_dir()
    first = exports(spark, [{"platform": "deliveroo", "order_number": f"n{n}", "total_paid": "10"} for n in range(9)])
    second = exports(spark, [{"platform": "deliveroo", "order_number": "n1", "total_paid": "5", "export_row": 50,
                              "ingested_at": dt.datetime(2024, 5, 1)}])
    merge = OrderMerge(spark, out)
    merge.apply(first, 0)
    before = _current(merge)
    merge.apply(second, 1)
    after = _current(merge)
    os.rename(f"{out}/current/batch_id=1/_SUCCESS", f"{out}/current/batch_id=1/_unfinished")
    restarted = OrderMerge(spark, out)
    assert _current(restarted) == before != after
    restarted.apply(second, 1)
    assert _current(restarted) == after


def test_a_platform_named_late_in_a_file_counts_for_its_earlier_rows(spark):
    merge = OrderMerge(spark, _new_dir())
    merge.apply(exports(spark, [{"source_file": UNNAMED, "order_number": "a", "total_paid": "1"}]), 0)
    assert _current(merge) == {("HungryPanda", "a"): (1.0, 1)}
    merge.apply(exports(spark, [{"source_file": UNNAMED, "export_row": 5, "platform": "Deliveroo"}]), 1)
    assert _current(merge) == {("Unknown", "a"): (1.0, 1)}
    merge.apply(exports(spark, [{"source_file": UNNAMED, "export_row": 6, "order_number": "b", "total_paid": "2"}]), 2)
    assert _current(merge) == {("Unknown", "a"): (1.0, 1), ("Unknown", "b"): (2.0, 1)}


def test_daily_spend_is_the_same_in_one_batch_and_in_many(spark, odd_dir):
    raw, found = read_order_exports(spark, odd_dir), []
    for files, per_batch in ((1, None), (4, 1)):
        src, out = _new_dir(), _new_dir()
        raw.repartition(files, "export_row").write.parquet(f"{src}/order_exports.parquet")
        found.append(sorted(maintain_daily_spend(spark, src, f"{out}/table", f"{out}/checkpoint", per_batch).collect()))
    assert found[0] == found[1] != []


@pytest.mark.parametrize("name, column, read", [
    ("order_exports", "ordered_time", read_order_exports),
    ("roster_sheets", "shift_start", read_roster_sheets),
    ("menu_samples", "tags", read_menu_samples)])
def test_a_missing_column_is_named(spark, small_dir, name, column, read):
    src = _new_dir()
    spark.read.parquet(f"{small_dir}/{name}.parquet").drop(column).write.parquet(f"{src}/{name}.parquet")
    with pytest.raises(MissingColumnError, match=column):
        read(spark, src)


def test_copies_of_a_first_order_are_no_repeat(spark):
    day = lambda d: dt.datetime(2024, 3, d, 19)
    fact = spark.createDataFrame(
        [(1, 7, "a", day(1)), (1, 7, "a", day(1)), (1, 8, "b", day(2)), (2, 7, "c", day(3)), (2, 7, "d", day(3)), (2, 7, "e", day(4))],
        "customer_id long, restaurant_id int, order_id string, ordered_time timestamp_ntz")
    found = {r.customer_id: (r.orders, r.repeat_orders, r.restaurants) for r in kpi.repeat_purchase_rate(fact).collect()}
    # person 2 ordered twice at the same first instant, then once more
    assert found == {1: (2, 0, 2), 2: (3, 1, 1)}


def test_huge_and_fine_amounts_are_summed(spark):
    paid = spark.createDataFrame([(1e15,), (1e300,), (None,)], "paid double")
    assert paid.agg(money_sum(F.col("paid"))).first()[0] == 1e300
    paid = spark.createDataFrame([(0.00001,), (0.1,), (0.2,), (None,)], "paid double")
    assert paid.agg(money_sum(F.col("paid"))).first()[0] == 0.30001
    assert paid.agg(money_mean(F.col("paid"))).first()[0] == pytest.approx(0.10000333333)
    assert paid.where("paid is null").agg(money_sum(F.col("paid")), money_mean(F.col("paid"))).first() == (0.0, None)


def test_distinct_orders_are_exact_for_small_and_close_for_large_groups(spark):
    fact = spark.range(60_000).select(
        F.when(F.col("id") < 99, 1).otherwise(2).alias("restaurant_id"), F.col("id").cast("string").alias("order_id"))
    found = {r.restaurant_id: (r.approx_orders, r.rows) for r in approx.distinct_orders_by_restaurant(fact.union(fact)).collect()}
    assert found[1] == (99, 198)
    assert found[2][0] == pytest.approx(59_901, rel=0.05)
