"""Reference SQL (DuckDB) for the KPI and behaviour jobs in ``kpis``."""

from orderlens.plans.sql_fragments import CLEAN_CTES, STAR_CTES, dinner, late_night, money_sum

_SPEND = f"""count(DISTINCT order_id) AS orders_cnt, {money_sum('total_paid')} AS total_spend, avg(total_paid) AS aov,
       quantile_cont(delivery_minutes, 0.5) AS median_delivery"""


def _daily(by: str) -> str:
    return f"""
WITH {STAR_CTES}
SELECT {by}order_date AS date, {_SPEND}, quantile_cont(delivery_minutes, 0.9) AS p90_delivery,
       avg(fees_ratio) AS avg_fees_ratio, avg({late_night('order_hour')}) AS late_night_share,
       avg(CAST(is_weekend AS DOUBLE)) AS weekend_share
FROM fact WHERE order_date IS NOT NULL GROUP BY ALL"""


def _monthly(by: str) -> str:
    return f"""
WITH {STAR_CTES}
SELECT {by}coalesce(strftime(ordered_time, '%Y-%m'), 'NaT') AS month, {_SPEND}, avg(fees_ratio) AS avg_fees_ratio
FROM fact GROUP BY ALL"""


def _overall(by: str) -> str:
    group = "GROUP BY ALL" if by else ""
    return f"""
WITH {STAR_CTES}
SELECT {by}count(DISTINCT order_id) AS orders, {money_sum('total_paid')} AS total_spend, avg(total_paid) AS aov,
       quantile_cont(delivery_minutes, 0.5) AS median_delivery, avg(fees_ratio) AS avg_fees_ratio,
       avg({late_night('order_hour')}) AS late_night_share, avg(CAST(is_weekend AS DOUBLE)) AS weekend_share
FROM fact {group}"""


KPI_REFRESH_SQL = _daily("customer_id, ")
KPI_ORDERS_DAILY_ALL_ACCOUNTS_SQL = _daily("")
KPI_ORDERS_MONTHLY_SQL = _monthly("customer_id, ")
KPI_ORDERS_MONTHLY_ALL_ACCOUNTS_SQL = _monthly("")
KPI_OVERALL_SQL = _overall("customer_id, ")
KPI_OVERALL_ALL_ACCOUNTS_SQL = _overall("")

KPI_OVERALL_OUTLIERS_REMOVED_SQL = f"""
WITH {STAR_CTES}
SELECT customer_id, count(DISTINCT order_id) AS orders, {money_sum('total_paid')} AS total_spend,
       avg(total_paid) AS aov,
       quantile_cont(CASE WHEN NOT delivery_minutes_outlier THEN delivery_minutes END, 0.5) AS median_delivery,
       count(*) FILTER (WHERE delivery_minutes_outlier) AS outliers
FROM fact GROUP BY customer_id"""

PLATFORM_SPLIT_SQL = f"""
WITH {STAR_CTES}
SELECT customer_id, platform_id, count(DISTINCT order_id) AS orders, {money_sum('total_paid')} AS spend
FROM fact GROUP BY ALL"""

PLATFORM_SPLIT_ALL_ACCOUNTS_SQL = f"""
WITH {STAR_CTES}
SELECT platform_id, count(DISTINCT order_id) AS orders, {money_sum('total_paid')} AS spend,
       count(DISTINCT customer_id) AS customers
FROM fact GROUP BY ALL"""

TOP_RESTAURANTS_SQL = f"""
WITH {STAR_CTES},
counts AS (SELECT customer_id, restaurant_id, count(*) AS rows FROM fact GROUP BY ALL)
SELECT customer_id, restaurant_id, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rows DESC, restaurant_id ASC) AS rn FROM counts)
WHERE rn = 1"""

RESTAURANT_ORDER_COUNTS_SQL = f"""
WITH {STAR_CTES}
SELECT customer_id, restaurant_id, count(DISTINCT order_id) AS orders_cnt
FROM fact WHERE ordered_time IS NOT NULL GROUP BY ALL"""

_WEEKLY = """weekly AS (
  SELECT customer_id, CAST(date_trunc('week', ordered_time) AS DATE) AS week, count(DISTINCT order_id) AS orders,
         count(*) AS rows
  FROM fact WHERE ordered_time IS NOT NULL GROUP BY ALL)"""

WEEKLY_ORDER_COUNTS_SQL = f"WITH {STAR_CTES}, {_WEEKLY} SELECT customer_id, week, orders, rows FROM weekly"

AVG_ORDERS_PER_WEEK_SQL = f"""
WITH {STAR_CTES}, {_WEEKLY}
SELECT customer_id, count(*) AS active_weeks, avg(orders) AS avg_orders_per_week FROM weekly GROUP BY customer_id"""

_GAPS = """gaps AS (
  SELECT source_file, export_row, customer_id, restaurant_id, ordered_time,
         lag(ordered_time) OVER (PARTITION BY customer_id, restaurant_id
                                 ORDER BY ordered_time, order_id, source_file, export_row) AS prev_time,
         (epoch_us(ordered_time) - epoch_us(prev_time)) / 86400000000.0 AS repurchase_gap_days
  FROM fact WHERE ordered_time IS NOT NULL)"""

REPURCHASE_GAPS_SQL = f"""
WITH {STAR_CTES}, {_GAPS}
SELECT source_file, export_row, customer_id, restaurant_id, ordered_time, prev_time, repurchase_gap_days FROM gaps"""

ORDER_VALUE_RATIOS_SQL = f"""
WITH {CLEAN_CTES}
SELECT source_file, export_row, customer_id,
       CASE WHEN items_count <> 0 THEN food_cost / items_count END AS cost_per_item,
       CASE WHEN total_paid <> 0 THEN delivery_minutes / total_paid END AS mins_per_currency
FROM clean WHERE ordered_time IS NOT NULL"""

BEHAVIOR_METRICS_REFRESH_SQL = f"""
WITH {STAR_CTES}, {_WEEKLY}, {_GAPS},
per_week AS (SELECT customer_id, avg(orders) AS v FROM weekly GROUP BY customer_id),
per_gap AS (SELECT customer_id, avg(repurchase_gap_days) AS v FROM gaps GROUP BY customer_id),
base AS (
  SELECT customer_id, avg({dinner('order_hour')}) AS dinner_share, avg({late_night('order_hour')}) AS late_night_share,
         CAST(NULL AS DOUBLE) AS avg_cost_per_item, avg(fees_ratio) AS avg_fees_ratio,
         avg(CASE WHEN total_paid <> 0 THEN delivery_minutes / total_paid END) AS avg_mins_per_currency
  FROM fact WHERE ordered_time IS NOT NULL GROUP BY customer_id),
wide AS (
  SELECT b.*, w.v AS avg_orders_per_week, g.v AS avg_repurchase_gap_days
  FROM base b LEFT JOIN per_week w USING (customer_id) LEFT JOIN per_gap g USING (customer_id))
SELECT customer_id, 'avg_orders_per_week' AS metric, avg_orders_per_week AS value FROM wide
UNION ALL SELECT customer_id, 'dinner_share', dinner_share FROM wide
UNION ALL SELECT customer_id, 'late_night_share', late_night_share FROM wide
UNION ALL SELECT customer_id, 'avg_repurchase_gap_days', avg_repurchase_gap_days FROM wide
UNION ALL SELECT customer_id, 'avg_cost_per_item', avg_cost_per_item FROM wide
UNION ALL SELECT customer_id, 'avg_fees_ratio', avg_fees_ratio FROM wide
UNION ALL SELECT customer_id, 'avg_mins_per_currency', avg_mins_per_currency FROM wide"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {STAR_CTES},
g AS (SELECT *, ordered_time > min(ordered_time) OVER (PARTITION BY customer_id, restaurant_id) AS again
      FROM fact WHERE ordered_time IS NOT NULL)
SELECT customer_id, strftime(ordered_time, '%Y-%m') AS month, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN again THEN order_id END) AS repeat_orders,
       count(DISTINCT restaurant_id) AS restaurants,
       count(DISTINCT CASE WHEN again THEN order_id END) / count(DISTINCT order_id) AS repeat_share
FROM g GROUP BY ALL"""

DELIVERY_TIME_BY_RESTAURANT_SQL = f"""
WITH {STAR_CTES}
SELECT restaurant_id, count(delivery_minutes) AS timed, quantile_cont(delivery_minutes, 0.5) AS median_delivery,
       quantile_cont(delivery_minutes, 0.9) AS p90_delivery,
       count(CASE WHEN NOT delivery_minutes_outlier THEN delivery_minutes END) AS timed_without_outliers,
       quantile_cont(CASE WHEN NOT delivery_minutes_outlier THEN delivery_minutes END, 0.5) AS median_without_outliers,
       quantile_cont(CASE WHEN NOT delivery_minutes_outlier THEN delivery_minutes END, 0.9) AS p90_without_outliers
FROM fact GROUP BY restaurant_id"""
