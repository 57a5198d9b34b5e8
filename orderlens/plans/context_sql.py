"""DuckDB reference SQL for the jobs in ``context_jobs`` and for the later menu jobs."""

from __future__ import annotations

from orderlens.plans.menu_sql import MENU_CTES
from orderlens.plans.roster_sql import FINANCE_CTES
from orderlens.plans.sql_fragments import CLEAN_CTES, ENRICH_CTES, ROSTER_CTES, STAR_CTES, canon_platform, trim

_FINANCE = f"WITH {STAR_CTES}, {ROSTER_CTES}, {ENRICH_CTES}, {FINANCE_CTES}"

SPENDING_CONTEXT_EFFECTS_SQL = f"""
{_FINANCE},
used AS (
  SELECT customer_id, total_paid AS x, unnest([
    struct_pack(factor := 'shift_type', g := shift_type), struct_pack(factor := 'weekday', g := CAST(weekday AS VARCHAR)),
    struct_pack(factor := 'is_weekend', g := CAST(weekday >= 5 AS VARCHAR)), struct_pack(factor := 'is_payday', g := CAST(is_payday AS VARCHAR)),
    struct_pack(factor := 'is_near_rent_due', g := CAST(is_near_rent_due AS VARCHAR))], recursive := true)
  FROM fin WHERE shift_type IS NOT NULL AND total_paid IS NOT NULL),
means AS (
  SELECT *, avg(x) OVER (PARTITION BY customer_id, factor) AS m, avg(x) OVER (PARTITION BY customer_id, factor, g) AS mg FROM used),
shares AS (
  SELECT customer_id, factor, count(*) AS order_rows, count(DISTINCT g) AS groups,
         CASE WHEN min(x) < max(x) THEN sum((mg - m) * (mg - m)) / sum((x - m) * (x - m)) END AS explained_share
  FROM means GROUP BY ALL)
SELECT *, CASE WHEN order_rows <> groups THEN 1 - (1 - explained_share) * (order_rows - 1) / (order_rows - groups) END AS adjusted_share FROM shares"""

# Every flagged value is compared with every other one, straight from the definition.
CASH_FLOW_TESTS_SQL = f"""
{_FINANCE},
long AS (
  SELECT customer_id, value_name, value, unnest([
    struct_pack(factor := 'is_payday', flag := is_payday), struct_pack(factor := 'is_near_rent_due', flag := is_near_rent_due)], recursive := true)
  FROM fin_long WHERE value IS NOT NULL),
counted AS (SELECT customer_id, value_name, factor, value, count(*) AS c, count(*) FILTER (WHERE flag = 1) AS f FROM long GROUP BY ALL),
pairs AS (
  SELECT a.customer_id, a.value_name, a.factor,
         sum(a.f * (b.c - b.f) * CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0.0 END) AS higher
  FROM counted a JOIN counted b USING (customer_id, value_name, factor) GROUP BY ALL),
sizes AS (
  SELECT customer_id, value_name, factor, CAST(sum(f) AS BIGINT) AS a, CAST(sum(c - f) AS BIGINT) AS b,
         sum(CAST(c AS DOUBLE) * c * c - c) AS t, count(*) AS amounts
  FROM counted GROUP BY ALL),
tested AS (SELECT *, CAST(a AS DOUBLE) * b AS ab, CAST(a + b AS DOUBLE) AS n, higher / (CAST(a AS DOUBLE) * b) AS share
           FROM sizes JOIN pairs USING (customer_id, value_name, factor) WHERE a > 0 AND b > 0)
SELECT customer_id, value_name, factor, a AS flagged_orders, b AS other_orders, share AS higher_share,
       CASE WHEN amounts > 1 THEN (share - 0.5) * ab / sqrt(ab / 12 * (n + 1 - t / (n * (n - 1)))) END AS z_score
FROM tested"""

SHIFT_ORDER_RATES_SQL = f"""
WITH {STAR_CTES}, {ROSTER_CTES},
spans AS (SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date FROM fact WHERE ordered_time IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT s.customer_id, s.date, s.shift_type FROM shifts s JOIN spans p ON s.customer_id = p.customer_id
         AND s.date BETWEEN p.first_date AND p.last_date),
factors AS (
  SELECT customer_id, date, 'shift_type' AS factor,
         coalesce(CASE WHEN shift_type = 'evenning shift' THEN 'evening shift' ELSE shift_type END, 'unknown') AS value FROM days
  UNION SELECT customer_id, date, 'weekday', dayname(date) FROM days)
SELECT f.customer_id, factor, value, count(DISTINCT f.date) AS days, count(DISTINCT o.order_date) AS order_days,
       count(DISTINCT o.order_id) AS orders, count(DISTINCT o.order_id) / count(DISTINCT f.date) AS orders_per_day
FROM factors f LEFT JOIN fact o ON f.customer_id = o.customer_id AND f.date = o.order_date GROUP BY ALL"""

_LINES = f"""WITH {CLEAN_CTES},
lines AS (
  SELECT * EXCLUDE (platform), {canon_platform('platform')} AS platform,
         row_number() OVER (PARTITION BY source_file, export_row) AS copy FROM clean)"""

SPEND_RECONCILIATION_SQL = f"""
{_LINES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY copy > 1, customer_id, platform, order_number
                               ORDER BY ingested_at DESC, source_file DESC, export_row DESC) AS version FROM lines)
SELECT customer_id, CASE WHEN copy > 1 THEN 'copy' WHEN order_number IS NOT NULL AND version > 1 THEN 'replaced' ELSE 'current' END AS part,
       coalesce(nullif(lower({trim('order_status')}), ''), 'unknown') AS order_status, count(*) AS rows, coalesce(sum(total_paid), 0) AS total_spend
FROM ranked GROUP BY ALL"""

# The state at the end of each month is worked out anew from all rows that had arrived by then.
MONTHLY_SPEND_REVISIONS_SQL = f"""
{_LINES},
single AS (
  SELECT customer_id, strftime(ordered_time, '%Y-%m') AS order_month, strftime(ingested_at, '%Y-%m') AS arrival_month, total_paid, ingested_at,
         source_file, export_row, CASE WHEN order_number IS NULL THEN source_file || ' ' || export_row ELSE platform || ' / ' || order_number END AS order_key,
         order_number IS NULL AS unnumbered
  FROM lines WHERE copy = 1),
asked AS (SELECT DISTINCT customer_id, order_month, arrival_month FROM single WHERE order_month IS NOT NULL),
months AS (SELECT DISTINCT customer_id, arrival_month FROM asked),
known AS (
  SELECT m.customer_id, m.arrival_month, s.order_month, s.total_paid,
         row_number() OVER (PARTITION BY m.customer_id, m.arrival_month, s.unnumbered, s.order_key
                            ORDER BY s.ingested_at DESC, s.source_file DESC, s.export_row DESC) AS version
  FROM months m JOIN single s ON m.customer_id = s.customer_id AND s.arrival_month <= m.arrival_month)
SELECT a.customer_id, a.order_month, a.arrival_month, count(k.version) AS orders, coalesce(sum(k.total_paid), 0) AS total_spend
FROM asked a LEFT JOIN known k ON a.customer_id = k.customer_id AND a.arrival_month = k.arrival_month AND a.order_month = k.order_month AND k.version = 1
GROUP BY ALL"""

FOOD_VOCABULARY_GAPS_SQL = f"""
WITH {STAR_CTES}, {MENU_CTES},
plain AS (SELECT DISTINCT restaurant, lower(item_name) AS dish FROM mf
          WHERE spicy + noodles + rice + fried + soup + vegan = 0),
split AS (SELECT *, regexp_extract_all(dish, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS w FROM plain),
terms AS (
  SELECT DISTINCT restaurant, dish, unnest(w) AS term FROM split
  UNION SELECT DISTINCT restaurant, dish, unnest([w[i] || ' ' || w[i + 1] for i in range(1, len(w))]) FROM split)
SELECT term, count(DISTINCT dish) AS dishes, count(DISTINCT t.restaurant) AS restaurants, count(DISTINCT f.order_id) AS orders
FROM terms t LEFT JOIN dim_restaurant r ON t.restaurant = r.restaurant LEFT JOIN fact f ON f.restaurant_id = r.restaurant_id
GROUP BY term"""
