"""The full refresh: every derived table rebuilt from the three raw tables.

Stages run in dependency order. Each table is written whole (overwrite) to
``<out_dir>/<table>`` and later stages read it back, so a rerun after a stop
at any point rebuilds the same tables: every table is a deterministic
function of the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import new_run_dir
from orderlens.operators import behavior, cleaning, finance, kpi, menu, roster, shift_timing, star
from orderlens.plans.base import TableFolder
from orderlens.sources.tables import read_menu_samples, read_order_exports, read_roster_sheets


class _Writer:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.folder, self.written = TableFolder(spark, out_dir, "full_refresh", mode="overwrite"), []

    def __call__(self, name: str, df: DataFrame, staging: bool = False) -> DataFrame:
        """Overwrite ``name`` with ``df`` and read it back; staging tables are not reported."""
        if not staging:
            self.written.append(name)
        return self.folder.write(f"_staging/{name}" if staging else name, df)


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Rebuild all derived tables into ``out_dir``; return each table's row count."""
    write = _Writer(spark, out_dir)
    exports = read_order_exports(spark, data_dir)
    sheets = read_roster_sheets(spark, data_dir)
    menus = read_menu_samples(spark, data_dir)

    clean_ids = cleaning.clean_exports(exports, with_order_id=True)
    clean = write("orders_clean", clean_ids)
    platforms = write("dim_platform", star.dim_platform(clean))
    dates = write("dim_date", star.dim_date(clean))
    restaurants = write("dim_restaurant", star.dim_restaurant(clean))
    fact = write("fact_orders", star.fact_orders(clean, platforms, dates, restaurants))
    write("kpi_orders_daily", kpi.kpi_orders_daily(fact))
    write("kpi_orders_monthly", kpi.kpi_orders_monthly(fact))
    write("behavior_metrics", behavior.behavior_metrics(fact))

    shifts = write("roster_shifts", roster.roster_shifts(sheets), staging=True)
    enriched = write("orders_enriched_roster", roster.enrich_with_roster(fact, shifts))
    money = write("orders_finance_context", finance.finance_context(enriched))
    # All eight cash-flow tables come from one grouping-sets aggregation.
    cycles = write("cash_flow_cycles", finance.spend_by_cycles(money), staging=True)
    for name, table in finance.cash_flow_tables(cycles).items():
        write(name, table)

    features = write("menu_features", menu.menu_features(menus))
    profile = write("restaurant_profile", menu.restaurant_profile(features))
    nlp = write("orders_roster_nlp", menu.attach_profile(enriched, restaurants, profile))
    write("kpi_workday_foodprefs", menu.food_preferences(nlp))
    write("orders_roster_nlp_fixed", shift_timing.fix_shift_timing(nlp))

    counts = [(name, spark.read.parquet(f"{write.folder.path}/{name}").count()) for name in write.written]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh into a fresh folder below the shared work folder."""
    return full_refresh(spark, data_dir, new_run_dir(spark, "full_refresh"))
