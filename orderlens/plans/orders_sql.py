"""Reference SQL (DuckDB) for the order-export jobs in ``orders``.

Each constant states, over the raw tables as views, what the job of the
same name returns; tests compare the two.
"""

from orderlens.plans.sql_fragments import (
    CLEAN_COLUMNS, CLEAN_CTES, EXPORTED, FACT_COLUMNS, STAR_CTES, canon_platform, canon_restaurant, content_id,
    parse_repaired, repair)

CLEAN_ORDER_EXPORTS_SQL = f"WITH {CLEAN_CTES} SELECT {CLEAN_COLUMNS} FROM clean"

REPAIR_ORDER_TIMESTAMPS_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, export_row, ordered_time, delivered_time FROM order_exports)
SELECT source_file, export_row, ordered_time AS ordered_text,
       {parse_repaired(repair('ordered_time'))} AS ordered_time,
       delivered_time AS delivered_text, {parse_repaired(repair('delivered_time'))} AS delivered_time
FROM d"""

DELIVERY_TIME_CHECKS_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, export_row, ordered_time, delivered_time FROM order_exports),
t AS (SELECT source_file, export_row, {parse_repaired(repair('ordered_time'))} AS ot,
             {parse_repaired(repair('delivered_time'))} AS dt FROM d)
SELECT source_file, export_row, coalesce(dt < ot, false) AS delivery_before_order,
       CAST(year(dt) - year(ot) AS INTEGER) AS year_diff, coalesce(year(dt) - year(ot) <> 0, true) AS year_mismatch,
       coalesce(dt < ot, false) OR coalesce(abs(year(dt) - year(ot)) >= 2, false) AS delivery_time_bad,
       CASE WHEN NOT (coalesce(dt < ot, false) OR coalesce(abs(year(dt) - year(ot)) >= 2, false))
            THEN (epoch_us(dt) - epoch_us(ot)) / 60000000.0 END AS delivery_minutes
FROM t"""

DELIVERY_OUTLIER_CAP_SQL = f"""
WITH {CLEAN_CTES}
SELECT count(delivery_minutes) AS timed_rows, quantile_cont(delivery_minutes, 0.995) AS cap,
       count(*) FILTER (WHERE delivery_minutes < 0) AS negative_rows,
       count(*) FILTER (WHERE delivery_minutes_outlier) AS outlier_rows
FROM clean"""

DELIVERY_ANOMALY_ROWS_SQL = f"""
WITH {CLEAN_CTES}
SELECT DISTINCT source_file, export_row, customer_id,
       CASE WHEN delivery_before_order THEN 'before_order'
            WHEN coalesce(abs(year_diff) >= 2, false) THEN 'year_gap' ELSE 'outlier' END AS reason,
       delivery_minutes
FROM clean WHERE delivery_time_bad OR delivery_minutes_outlier"""

EMPTY_COLUMNS_BY_EXPORT_SQL = "WITH per_file AS (SELECT source_file, count(*) AS file_rows, " + ", ".join(
    f"count({c}) AS {c}" for c in EXPORTED) + " FROM order_exports GROUP BY source_file) " + " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, file_rows FROM per_file WHERE {c} = 0" for c in EXPORTED)

_CLEAN_NAMES = [c.strip() for c in CLEAN_COLUMNS.split(",")]
EXPORT_MISSING_RATES_SQL = f"WITH {CLEAN_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate "
    f"FROM clean" for c in _CLEAN_NAMES)

_ALL_RAW = ("source_file", "export_row", "ingested_at", "customer_id") + EXPORTED
REPEATED_EXPORT_ROWS_SQL = f"""
SELECT source_file, export_row, count(*) AS copies, count(DISTINCT {content_id(_ALL_RAW)}) AS distinct_versions
FROM order_exports GROUP BY source_file, export_row HAVING count(*) > 1"""

CANONICAL_PLATFORMS_SQL = f"""
WITH {CLEAN_CTES}
SELECT platform AS raw_platform, {canon_platform('platform')} AS canonical, count(*) AS rows
FROM f GROUP BY platform"""

CANONICAL_RESTAURANTS_SQL = f"""
SELECT restaurant_name AS raw_name, {canon_restaurant('restaurant_name')} AS canonical, count(*) AS rows
FROM order_exports GROUP BY restaurant_name"""

CONTENT_ORDER_IDS_SQL = f"""
WITH ids AS (SELECT source_file, export_row,
                    {content_id(("customer_id",) + EXPORTED)} AS order_id FROM order_exports)
SELECT source_file, export_row, order_id, count(*) OVER (PARTITION BY order_id) AS group_rows FROM ids"""

ORDER_CALENDAR_FEATURES_SQL = f"""
WITH {CLEAN_CTES}
SELECT source_file, export_row, order_date, order_hour, order_weekday,
       CAST(isodow(ordered_time) - 1 AS INTEGER) AS weekday_num, strftime(ordered_time, '%Y-%m') AS order_month,
       CAST(date_trunc('week', ordered_time) AS DATE) AS order_week,
       CASE WHEN isodow(ordered_time) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN order_hour IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 1 ELSE 0 END AS is_late_night,
       CASE WHEN order_hour BETWEEN 18 AND 21 THEN 1 ELSE 0 END AS is_dinner
FROM clean"""

DIM_PLATFORM_SQL = f"WITH {STAR_CTES} SELECT platform, platform_id FROM dim_platform"
DIM_DATE_SQL = f"WITH {STAR_CTES} SELECT date, date_id, year, month, weekday, is_weekend FROM dim_date"
DIM_RESTAURANT_SQL = f"WITH {STAR_CTES} SELECT restaurant, restaurant_id FROM dim_restaurant"
BUILD_STAR_SCHEMA_SQL = f"WITH {STAR_CTES} SELECT {FACT_COLUMNS} FROM fact"

FACT_ORDERS_CHECK_SQL = f"""
WITH {STAR_CTES}
SELECT strftime(ordered_time, '%Y-%m') AS month, count(*) AS rows,
       (SELECT count(*) FROM fact) AS total_rows, (SELECT count(ordered_time) FROM fact) AS timed_rows
FROM fact WHERE ordered_time IS NOT NULL GROUP BY 1"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {CLEAN_CTES},
d AS (SELECT nullif(regexp_extract(source_file, '(^|/)([0-9]{{4}}-[0-9]{{2}})/', 2), '') AS export_month,
             ordered_time FROM clean),
e AS (SELECT export_month,
             CAST(datediff('month', date_trunc('month', ordered_time), CAST(export_month || '-01' AS DATE))
                  AS INTEGER) AS delay
      FROM d WHERE export_month IS NOT NULL AND ordered_time IS NOT NULL)
SELECT export_month, count(*) AS rows, count(*) FILTER (WHERE delay > 0) AS late_rows,
       max(greatest(delay, 0)) AS max_months_late
FROM e GROUP BY export_month"""
