"""Name matching against all pairs, and what pseudonyms must keep and hide. Names in here are made up."""

from __future__ import annotations

import random
import re
import tempfile

from pyspark.sql import functions as F

from orderlens.operators.names import closest_names
from orderlens.operators.privacy import keyed_number
from orderlens.plans import kpis, menu_jobs, sharing
from orderlens.sources.tables import read_order_exports


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _closest(name: str, known: list[str]) -> tuple:
    plain = lambda text: re.sub(r"\s+", " ", text.lower().strip())
    options = [(d, k) for k in known if (d := _distance(plain(name), plain(k))) <= 1]
    return min(options)[::-1] if options else (None, None)


def test_matches_are_those_of_comparing_all_pairs(spark):
    draw = random.Random(5)
    known = ["Café Zoë", "CAFE ZOE", "Jade Wok", "jade  wok", "a", "ab", "Bà", "", "Wok Jade"] + ["".join(draw.choices("abé ", k=draw.randint(0, 5))) for _ in range(60)]
    names = ["cafe zoë", "Jade Wko", " JADE WOK ", "Jade Wo", "Jades Wok", "b", "x"] + ["".join(draw.choices("aBé ", k=draw.randint(0, 6))) for _ in range(200)]
    found = closest_names(spark.createDataFrame([(n, i) for i, n in enumerate(names)], "restaurant string, i int"),
                          spark.createDataFrame([(k,) for k in known], "restaurant string"))
    assert {r.i: (r.match, r.distance) for r in found.collect()} == {i: _closest(name, known) for i, name in enumerate(names)}


def test_unprofiled_restaurants_find_their_menu(spark, medium_dir):
    rows = menu_jobs.menu_name_matches(spark, medium_dir).collect()
    known = [r.restaurant for r in menu_jobs.menu_profile_refresh(spark, medium_dir).collect()]
    missing = {r.restaurant: r.orders for r in menu_jobs.unprofiled_restaurants(spark, medium_dir).collect() if r.restaurant != "Unknown"}
    assert {r.restaurant: r.orders for r in rows} == missing
    assert all((r.menu_restaurant, r.distance) == _closest(r.restaurant, known) for r in rows)
    assert any(r.distance == 0 for r in rows)


PERSONAL = ("customer_id", "source_file", "order_number", "payment_type", "deliver_address")


def test_pseudonyms_keep_the_figures_and_hide_the_rest(spark, small_dir):
    out, other = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    shared = sharing.anonymized_exports(spark, small_dir, out, f"{other}/secret")
    raw = read_order_exports(spark, small_dir)
    assert shared.schema == raw.schema

    unchanged = [c for c in raw.columns if c not in PERSONAL]
    assert shared.select(unchanged).exceptAll(raw.select(unchanged)).count() == 0
    for column in PERSONAL:
        sizes = [sorted(r["count"] for r in table.groupBy(column).count().collect()) for table in (raw, shared)]
        assert sizes[0] == sizes[1]
        assert raw.join(shared, column).count() == 0
        assert raw.where(F.col(column).isNull()).count() == shared.where(F.col(column).isNull()).count()
    assert {r[0].rsplit("/")[-1] for r in shared.select("source_file").distinct().collect()} <= {"deliveroo.csv", "hungry panda.csv", "other app.csv"}

    figures = [sorted(tuple(value if value is None else round(value, 9) for value in row) for row in kpis.kpi_overall(spark, folder).drop("customer_id").collect())
               for folder in (small_dir, out)]
    assert figures[0] == figures[1]

    again = sharing.anonymized_exports(spark, small_dir, None, f"{other}/secret")
    assert again.exceptAll(shared).count() == 0
    assert sharing.anonymized_exports(spark, small_dir, None, f"{other}/new-secret").join(shared, "deliver_address").count() == 0
    secret = spark.read.text(f"{other}/secret").first()[0]
    assert secret not in again._jdf.queryExecution().toString()


def test_numbers_never_meet(spark):
    numbers = spark.createDataFrame([(n,) for n in [None, 0, 1, -1, 2**63 - 1, -(2**63), 2**32, *range(5, 3000)]], "n long")
    mixed = numbers.select("n", keyed_number(F.lit("k"), F.col("n")).alias("m"))
    assert mixed.select("m").distinct().count() == numbers.count()
    assert [r.m for r in mixed.where("n is null").collect()] == [None]
