"""Exact quantiles of groups, and plans that keep no values per order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators.quantiles import with_quantiles
from orderlens.plans import kpis


def test_quantiles_are_added_to_each_group(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", None), ("b", None)], "g string, v double")
    groups = rows.groupBy("g").agg(F.count("*").alias("n"))
    found = with_quantiles(groups, rows, ["g"], F.col("v"), {"median": 0.5, "most": 1.0}).collect()
    assert sorted(map(tuple, found)) == [("a", 4, 2.0, 2.0), ("b", 1, None, None)]


@pytest.mark.parametrize("job", [kpis.kpi_orders_monthly, kpis.kpi_overall, kpis.kpi_orders_daily_all_accounts])
def test_no_aggregation_ranks_values_per_order(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "percentile" in plan
    assert not [line for line in plan.splitlines() if "percentile" in line and "order_id" in line]
