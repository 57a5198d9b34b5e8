"""Reference SQL (DuckDB) for ``refresh.full_refresh``: the row count of every written table."""

from orderlens.plans import kpis_sql, menu_sql, orders_sql, roster_sql



def _count(name: str, sql: str, where: str = "") -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) t {where}) AS rows"


_CASH_FLOW = [
    ("kpi_payday_total_paid", roster_sql.SPEND_BY_PAYDAY_SQL, "total_paid"),
    ("kpi_payday_food_cost", roster_sql.SPEND_BY_PAYDAY_SQL, "food_cost"),
    ("kpi_paycycle_total_paid", roster_sql.SPEND_BY_PAY_CYCLE_SQL, "total_paid"),
    ("kpi_paycycle_food_cost", roster_sql.SPEND_BY_PAY_CYCLE_SQL, "food_cost"),
    ("kpi_near_rent_total_paid", roster_sql.SPEND_BY_RENT_WINDOW_SQL, "total_paid"),
    ("kpi_near_rent_food_cost", roster_sql.SPEND_BY_RENT_WINDOW_SQL, "food_cost"),
    ("kpi_day_of_month_total_paid", roster_sql.SPEND_BY_DAY_OF_MONTH_SQL, "total_paid"),
    ("kpi_day_of_month_food_cost", roster_sql.SPEND_BY_DAY_OF_MONTH_SQL, "food_cost"),
]

FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    [
        _count("orders_clean", orders_sql.CLEAN_ORDER_EXPORTS_SQL),
        _count("dim_platform", orders_sql.DIM_PLATFORM_SQL),
        _count("dim_date", orders_sql.DIM_DATE_SQL),
        _count("dim_restaurant", orders_sql.DIM_RESTAURANT_SQL),
        _count("fact_orders", orders_sql.BUILD_STAR_SCHEMA_SQL),
        _count("kpi_orders_daily", kpis_sql.KPI_REFRESH_SQL),
        _count("kpi_orders_monthly", kpis_sql.KPI_ORDERS_MONTHLY_SQL),
        _count("behavior_metrics", kpis_sql.BEHAVIOR_METRICS_REFRESH_SQL),
        _count("orders_enriched_roster", roster_sql.ROSTER_ENRICHMENT_SQL),
        _count("orders_finance_context", roster_sql.FINANCE_CONTEXT_REFRESH_SQL),
    ]
    + [_count(name, sql, f"WHERE value_name = '{value}'") for name, sql, value in _CASH_FLOW]
    + [
        _count("menu_features", menu_sql.MENU_KEYWORD_FLAGS_SQL),
        _count("restaurant_profile", menu_sql.MENU_PROFILE_REFRESH_SQL),
        _count("orders_roster_nlp", roster_sql.ROSTER_ENRICHMENT_SQL),
        _count("kpi_workday_foodprefs", menu_sql.ROSTER_MENU_JOIN_SQL),
        _count("orders_roster_nlp_fixed", menu_sql.SHIFT_TIMING_FIX_SQL),
    ]
)
