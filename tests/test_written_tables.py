"""The tables that refresh jobs write beside their result."""

from __future__ import annotations

import os
import tempfile

import pytest

from orderlens.operators.finance import CASH_FLOW_TABLES
from orderlens.plans import kpis, menu_jobs, orders, roster_jobs

WRITTEN = [
    (orders.clean_order_exports, {"orders_clean": None, "orders_missing_rates": orders.export_missing_rates}),
    (kpis.kpi_refresh, {"kpi_orders_daily": None, "kpi_orders_monthly": kpis.kpi_orders_monthly, "kpi_overall": kpis.kpi_overall,
                        "platform_split": kpis.platform_split, "top_restaurants": kpis.top_restaurants}),
    (kpis.behavior_metrics_refresh, {"behavior_metrics": None}),
    (menu_jobs.roster_menu_join, {"kpi_workday_foodprefs": None}),
    (menu_jobs.shift_timing_fix, {"orders_roster_nlp_fixed": None, "shift_timing_audit": menu_jobs.shift_timing_audit}),
    (roster_jobs.finance_context_refresh, {"orders_finance_context": None, "spend_day_extremes": roster_jobs.spend_day_extremes}),
]


def _rows(table, columns):
    return sorted(map(str, table.select(*columns).collect()))


@pytest.mark.parametrize("job,tables", WRITTEN, ids=[job.__name__ for job, _ in WRITTEN])
def test_tables_can_be_read_back(spark, small_dir, job, tables):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = job(spark, small_dir, out_dir=out)
    for name, other in tables.items():
        expected = other(spark, small_dir) if other else result
        assert _rows(spark.read.parquet(f"{out}/{name}"), expected.columns) == _rows(expected, expected.columns) != []
    with pytest.raises(Exception, match="already exists"):
        job(spark, small_dir, out_dir=out)


def test_cash_flow_tables_are_those_of_the_single_jobs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    roster_jobs.finance_context_refresh(spark, small_dir, out_dir=out)
    jobs = {"is_payday": roster_jobs.spend_by_payday, "days_since_payday": roster_jobs.spend_by_pay_cycle,
            "is_near_rent_due": roster_jobs.spend_by_rent_window, "day_of_month": roster_jobs.spend_by_day_of_month}
    assert {name for name, _, _ in CASH_FLOW_TABLES} < set(os.listdir(out))
    for name, bucket, value in CASH_FLOW_TABLES:
        columns = ["customer_id", bucket, "orders", "mean", "median", "sum"]
        assert _rows(spark.read.parquet(f"{out}/{name}"), columns) == _rows(jobs[bucket](spark, small_dir).where(f"value_name = '{value}'"), columns)
