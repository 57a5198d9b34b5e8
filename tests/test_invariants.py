"""Invariants, error bounds of the approximate jobs, restart safety and plan shape."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.operators import kpi
from orderlens.plans import kpis, orders, roster_jobs
from orderlens.plans.refresh import full_refresh
from orderlens.sources.tables import read_order_exports
from orderlens.streaming import exports as stream_exports


def test_fact_keeps_every_row_and_ids_are_dense(spark, small_dir):
    tables = orders.star_tables(spark, small_dir)
    assert tables["fact_orders"].count() == read_order_exports(spark, small_dir).count()
    for name, id_col in (("dim_platform", "platform_id"), ("dim_date", "date_id"), ("dim_restaurant", "restaurant_id")):
        ids = sorted(r[0] for r in tables[name].select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_monthly_spend_adds_up_to_overall(spark, small_dir):
    monthly = kpis.kpi_orders_monthly(spark, small_dir).groupBy("customer_id").agg(F.sum("total_spend").alias("m"))
    overall = kpis.kpi_overall(spark, small_dir).select("customer_id", "total_spend")
    joined = monthly.join(overall, "customer_id")
    assert joined.count() == overall.count()
    assert joined.where(F.abs(F.col("m") - F.col("total_spend")) > 1e-6).count() == 0


def test_repartitioning_changes_nothing(spark, small_dir):
    """Counts, money sums and means are exact; ratio means may differ only in the last bits."""
    fact = orders.fact_table(spark, small_dir)
    a = sorted(kpi.kpi_overall(fact).collect())
    b = sorted(kpi.kpi_overall(fact.repartition(7, "order_id")).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for c in ("customer_id", "orders", "total_spend", "aov", "median_delivery", "late_night_share",
                  "weekend_share"):
            assert x[c] == y[c], c
        assert x["avg_fees_ratio"] == pytest.approx(y["avg_fees_ratio"], rel=1e-12)


def test_per_person_equals_single_person(spark, small_dir):
    fact = orders.fact_table(spark, small_dir)
    person = fact.groupBy("customer_id").count().orderBy(F.desc("count")).first()["customer_id"]
    per_person = kpi.kpi_orders_daily(fact).where(F.col("customer_id") == person).drop("customer_id")
    alone = kpi.kpi_orders_daily(fact.where(F.col("customer_id") == person), by=())
    assert sorted(per_person.collect()) == sorted(alone.collect())


def test_enrichment_keeps_timed_rows(spark, small_dir):
    timed = orders.fact_table(spark, small_dir).where(F.col("ordered_time").isNotNull()).count()
    assert roster_jobs.roster_enrichment(spark, small_dir).count() == timed


def _exact_quantiles(df, col, qs):
    return df.agg(F.percentile(F.col(col), F.array(*[F.lit(q) for q in qs])).alias("q")).first()["q"]


def test_approx_daily_percentiles_within_bounds(spark, medium_dir):
    """Each estimate is a value of its day, between the order statistics at the 0.49/0.51 (0.89/0.91) ranks."""
    approx = kpis.approx_daily_delivery_percentiles(spark, medium_dir)
    fact = orders.fact_table(spark, medium_dir).where(F.col("delivery_minutes").isNotNull())
    exact = fact.groupBy(F.col("order_date").alias("date")).agg(
        F.sort_array(F.collect_list("delivery_minutes")).alias("v"))
    rows = {r["date"]: r["v"] for r in exact.collect()}
    got = approx.collect()
    assert len(got) == len(rows)
    for r in got:
        v = rows[r["date"]]
        n = len(v)
        assert r["timed"] == n

        def stat(q: float, up: bool) -> float:
            pos = (n - 1) * q
            return v[int(pos) + (1 if up and pos != int(pos) else 0)]

        assert r["approx_median"] in v and r["approx_p90"] in v
        assert stat(0.49, False) <= r["approx_median"] <= stat(0.51, True)
        assert stat(0.89, False) <= r["approx_p90"] <= stat(0.91, True)


def test_approx_distinct_orders_within_five_percent(spark, medium_dir):
    approx = kpis.approx_distinct_orders_by_restaurant(spark, medium_dir)
    exact = orders.fact_table(spark, medium_dir).groupBy("restaurant_id").agg(
        F.count_distinct("order_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, "restaurant_id")
    assert joined.count() == exact.count()
    assert joined.where(F.col("rows") != F.col("n")).count() == 0
    assert joined.where((F.col("exact") < 100) & (F.col("approx_orders") != F.col("exact"))).count() == 0
    assert joined.where(F.abs(F.col("approx_orders") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approx_cap_within_bounds(spark, medium_dir):
    (row,) = kpis.approx_delivery_cap(spark, medium_dir).collect()
    exact = orders.delivery_outlier_cap(spark, medium_dir).first()
    minutes = orders.clean_order_exports(spark, medium_dir).where(F.col("delivery_minutes").isNotNull())
    lo, hi = _exact_quantiles(minutes, "delivery_minutes", [0.994, 0.996])
    assert row["timed_rows"] == exact["timed_rows"]
    assert lo - 1e-9 <= row["approx_cap"] <= hi + 1e-9
    assert minutes.where(F.col("delivery_minutes") == row["approx_cap"]).count() > 0
    assert row["outlier_rows"] == minutes.where(F.col("delivery_minutes") > row["approx_cap"]).count()


def test_stream_ingest_survives_restart_and_repeated_files(spark, small_dir):
    """A file arriving twice and a rerun on the same checkpoint add nothing."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{src}/order_exports.parquet")
    shutil.copy(f"{small_dir}/order_exports.parquet", f"{src}/order_exports.parquet/part-0.parquet")
    expected = read_order_exports(spark, small_dir).dropDuplicates(["source_file", "export_row"]).count()
    table, checkpoint = f"{out}/table", f"{out}/checkpoint"
    assert stream_exports.ingest_exports(spark, src, table, checkpoint).count() == expected
    shutil.copy(f"{small_dir}/order_exports.parquet", f"{src}/order_exports.parquet/part-1.parquet")
    again = stream_exports.ingest_exports(spark, src, table, checkpoint)
    assert again.count() == expected
    assert again.groupBy("source_file", "export_row").count().where("count > 1").count() == 0


def test_full_refresh_rerun_gives_identical_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(full_refresh(spark, small_dir, out).collect())
    second = sorted(full_refresh(spark, small_dir, out).collect())
    assert first == second and len(first) == 23
    counts = dict(first)
    assert counts["fact_orders"] == read_order_exports(spark, small_dir).count()
    assert counts["orders_enriched_roster"] == roster_jobs.roster_enrichment(spark, small_dir).count()


@pytest.mark.parametrize("job", [kpis.kpi_refresh, kpis.behavior_metrics_refresh, roster_jobs.roster_enrichment,
                                 roster_jobs.post_shift_orders, kpis.repurchase_gaps])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small_dir, job):
    df = job(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_one_pass_cycle_tables_equal_single_bucket_tables(spark, small_dir):
    from orderlens.operators import finance
    money = roster_jobs.finance_orders(spark, small_dir)
    cycles = finance.spend_by_cycles(money)
    for bucket in finance.CYCLE_BUCKETS:
        one = sorted(tuple(r) for r in finance.spend_by(money, bucket).collect())
        many = sorted(tuple(r) for r in cycles.where(F.col("bucket") == bucket).drop("bucket").collect())
        assert one == many, bucket


def _stream_source(small_dir: str) -> str:
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{src}/order_exports.parquet")
    shutil.copy(f"{small_dir}/order_exports.parquet", f"{src}/order_exports.parquet/part-0.parquet")
    shutil.copy(f"{small_dir}/roster_sheets.parquet", f"{src}/roster_sheets.parquet")
    return src


def test_daily_spend_and_merge_streams_survive_restarts(spark, small_dir):
    src = _stream_source(small_dir)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spend_1 = sorted(stream_exports.maintain_daily_spend(spark, src, f"{out}/spend", f"{out}/spend_ck").collect())
    merged_1 = sorted(stream_exports.merge_export_batches(spark, src, f"{out}/merge", f"{out}/merge_ck").collect())
    shifts = roster_jobs.shifts_table(spark, small_dir)
    enriched_1 = stream_exports.enrich_stream_batches(spark, src, shifts, f"{out}/enrich", f"{out}/enrich_ck").count()
    # The same export file arrives a second time; then every stream restarts on its checkpoint.
    shutil.copy(f"{small_dir}/order_exports.parquet", f"{src}/order_exports.parquet/part-1.parquet")
    spend_2 = sorted(stream_exports.maintain_daily_spend(spark, src, f"{out}/spend", f"{out}/spend_ck").collect())
    merged_2 = sorted(stream_exports.merge_export_batches(spark, src, f"{out}/merge", f"{out}/merge_ck").collect())
    enriched_2 = stream_exports.enrich_stream_batches(spark, src, shifts, f"{out}/enrich", f"{out}/enrich_ck").count()
    assert spend_1 == spend_2
    assert merged_1 == merged_2
    assert enriched_1 == enriched_2
