"""Reference SQL (DuckDB) for the roster and cash-flow jobs in ``roster_jobs``."""

from orderlens.plans.sql_fragments import ENRICH_CTES, ROSTER_CTES, STAR_CTES, money_sum

_ALL = f"WITH {STAR_CTES}, {ROSTER_CTES}, {ENRICH_CTES}"

ROSTER_SHIFTS_SQL = f"WITH {ROSTER_CTES} SELECT * FROM shifts"

UNUSABLE_ROSTER_ROWS_SQL = f"""
WITH {ROSTER_CTES},
r AS (SELECT DISTINCT ON (customer_id, sheet_row) customer_id, sheet_row,
        CASE WHEN date IS NULL AND shift_start IS NULL AND shift_end IS NULL AND shift_type IS NULL
                  AND hours IS NULL THEN 'empty'
             WHEN date_parsed IS NULL THEN 'bad_date'
             WHEN NOT coalesce(st = 'day off', false) AND (a_s IS NULL OR b_s IS NULL) THEN 'no_times' END AS reason
      FROM rr)
SELECT customer_id, sheet_row, reason FROM r WHERE reason IS NOT NULL"""

SHIFT_TYPE_NORMALIZATION_SQL = r"""
SELECT shift_type AS raw_shift_type,
       coalesce(CASE WHEN lower(regexp_replace(shift_type, '^\s+|\s+$', '', 'g')) = 'evenning shift'
                     THEN 'evening shift' ELSE lower(regexp_replace(shift_type, '^\s+|\s+$', '', 'g')) END,
                'unknown') AS shift_type_norm,
       count(*) AS rows
FROM roster_sheets GROUP BY shift_type"""

_TIMED_ROWS = "timed AS (SELECT DISTINCT source_file, export_row, customer_id, ordered_time, order_date FROM fact " \
              "WHERE ordered_time IS NOT NULL)"

SHIFT_INTERVAL_MATCHES_SQL = f"""
{_ALL}, {_TIMED_ROWS}
SELECT t.source_file, t.export_row, t.customer_id, t.ordered_time, w.shift_type, w.shift_start_dt, w.shift_end_dt,
       w.work_hours, w.candidates
FROM timed t JOIN work_best w ON t.customer_id = w.customer_id AND t.ordered_time = w.ordered_time"""

NIGHT_SHIFT_SPANNING_MATCH_SQL = f"""
{_ALL}, {_TIMED_ROWS},
cand AS (
  SELECT t.source_file, t.export_row, t.customer_id, t.ordered_time, t.order_date, s.date AS shift_date,
         s.shift_type, s.shift_start_dt, s.shift_end_dt, s.work_hours
  FROM timed t JOIN shifts s
    ON t.customer_id = s.customer_id AND NOT coalesce(s.shift_type = 'day off', false)
   AND s.shift_start_dt IS NOT NULL AND s.shift_start_dt <= t.ordered_time AND t.ordered_time <= s.shift_end_dt),
best AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, export_row ORDER BY shift_start_dt DESC, shift_end_dt ASC,
                               shift_type ASC NULLS LAST, work_hours ASC NULLS LAST) AS rn FROM cand)
SELECT source_file, export_row, customer_id, ordered_time, shift_date, shift_type, shift_start_dt, shift_end_dt,
       CASE WHEN shift_date <> order_date THEN 1 ELSE 0 END AS after_midnight
FROM best WHERE rn = 1"""

DAY_OFF_ORDERS_SQL = f"""
{_ALL}, {_TIMED_ROWS}
SELECT t.source_file, t.export_row, t.customer_id, t.order_date, o.day_off_rows, o.work_hours
FROM timed t JOIN day_off o ON t.customer_id = o.customer_id AND t.order_date = o.date"""

ROSTER_ENRICHMENT_SQL = f"""
{_ALL}
SELECT source_file, export_row, customer_id, order_id, ordered_time, order_date, restaurant_id, total_paid, food_cost,
       delivery_minutes, shift_type, shift_start_dt, shift_end_dt, work_hours, is_workday, mins_after_shift_end,
       is_after_shift
FROM enriched_x"""

WORKDAY_SHARE_SQL = f"""
{_ALL}
SELECT customer_id, count(DISTINCT order_id) AS orders, avg(CAST(is_workday AS DOUBLE)) AS workday_share
FROM enriched_x GROUP BY customer_id"""

WORKDAY_SHARE_MATCHED_ONLY_SQL = f"""
{_ALL}
SELECT customer_id,
       count(*) FILTER (WHERE shift_type IS NOT NULL OR shift_start_dt IS NOT NULL) AS matched,
       count(*) FILTER (WHERE NOT (shift_type IS NOT NULL OR shift_start_dt IS NOT NULL)) AS unmatched,
       avg(CASE WHEN shift_type IS NOT NULL OR shift_start_dt IS NOT NULL
                THEN CASE WHEN coalesce(shift_type = 'day off', false) THEN 0.0 ELSE 1.0 END END) AS workday_share
FROM enriched_x GROUP BY customer_id"""

AFTER_SHIFT_STATS_SQL = f"""
{_ALL}
SELECT customer_id, count(*) FILTER (WHERE mins_after_shift_end >= 0) AS after_shift_orders,
       quantile_cont(CASE WHEN mins_after_shift_end >= 0 THEN mins_after_shift_end END, 0.5) AS median_mins,
       quantile_cont(CASE WHEN mins_after_shift_end >= 0 THEN mins_after_shift_end END, 0.9) AS p90_mins
FROM enriched_x GROUP BY customer_id"""

SHIFT_TYPE_SUMMARY_SQL = f"""
{_ALL}
SELECT customer_id, shift_type, count(DISTINCT order_id) AS orders, avg(total_paid) AS avg_spend,
       quantile_cont(delivery_minutes, 0.5) AS median_delivery
FROM enriched_x WHERE shift_type IS NOT NULL GROUP BY ALL"""

POST_SHIFT_CTES = """
ended AS (SELECT * FROM shifts WHERE shift_end_dt IS NOT NULL),
post_cand AS (
  SELECT t.source_file, t.export_row, t.customer_id, t.ordered_time, e.shift_type, e.shift_start_dt, e.shift_end_dt
  FROM timed t JOIN ended e
    ON t.customer_id = e.customer_id AND e.shift_end_dt <= t.ordered_time
   AND t.ordered_time <= e.shift_end_dt + INTERVAL 12 HOUR),
post_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, export_row ORDER BY shift_end_dt DESC,
                                 shift_start_dt DESC, shift_type ASC NULLS LAST) AS rn FROM post_cand)
  WHERE rn = 1)"""

POST_SHIFT_ORDERS_SQL = f"""
{_ALL}, {_TIMED_ROWS}, {POST_SHIFT_CTES}
SELECT t.source_file, t.export_row, t.customer_id, t.ordered_time, p.shift_type, p.shift_end_dt,
       (epoch_us(t.ordered_time) - epoch_us(p.shift_end_dt)) / 60000000.0 AS mins_since_shift_end
FROM timed t LEFT JOIN post_best p ON t.source_file = p.source_file AND t.export_row = p.export_row"""

FINANCE_CTES = """
fin AS (
  SELECT *, order_date AS order_date_dt, CAST(isodow(order_date) - 1 AS INTEGER) AS weekday,
         CASE WHEN isodow(order_date) = 5 THEN 1 ELSE 0 END AS is_payday,
         CAST(((isodow(order_date) - 1) - 4 + 7) % 7 AS INTEGER) AS days_since_payday,
         CAST(day(order_date) AS INTEGER) AS day_of_month,
         CASE WHEN day(order_date) = 30 THEN 1 ELSE 0 END AS is_rent_due,
         CAST(30 - day(order_date) AS INTEGER) AS days_to_rent_due,
         CASE WHEN day(order_date) BETWEEN 27 AND 30 THEN 1 ELSE 0 END AS is_near_rent_due
  FROM enriched_x),
fin_long AS (
  SELECT customer_id, is_payday, days_since_payday, is_near_rent_due, day_of_month, 'total_paid' AS value_name,
         total_paid AS value FROM fin
  UNION ALL
  SELECT customer_id, is_payday, days_since_payday, is_near_rent_due, day_of_month, 'food_cost', food_cost FROM fin)"""

FINANCE_CONTEXT_REFRESH_SQL = f"""
{_ALL}, {FINANCE_CTES}
SELECT source_file, export_row, customer_id, order_date_dt, weekday, is_payday, days_since_payday, day_of_month,
       is_rent_due, days_to_rent_due, is_near_rent_due, total_paid, food_cost
FROM fin"""


def _spend(bucket: str, by: str = "customer_id, ") -> str:
    return f"""
{_ALL}, {FINANCE_CTES}
SELECT {by}value_name, {bucket}, count(value) AS orders, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       {money_sum('value')} AS sum
FROM fin_long WHERE {bucket} IS NOT NULL GROUP BY ALL"""


SPEND_BY_PAYDAY_SQL = _spend("is_payday")
SPEND_BY_PAYDAY_ALL_ACCOUNTS_SQL = _spend("is_payday", by="")
SPEND_BY_PAY_CYCLE_SQL = _spend("days_since_payday")
SPEND_BY_RENT_WINDOW_SQL = _spend("is_near_rent_due")
SPEND_BY_DAY_OF_MONTH_SQL = _spend("day_of_month")

SPEND_DAY_EXTREMES_SQL = f"""
{_ALL}, {FINANCE_CTES},
days AS (SELECT customer_id, day_of_month, avg(value) AS mean FROM fin_long
         WHERE value_name = 'total_paid' AND day_of_month IS NOT NULL GROUP BY ALL HAVING count(value) > 0),
ranked AS (
  SELECT customer_id, day_of_month, mean,
         row_number() OVER (PARTITION BY customer_id ORDER BY mean ASC, day_of_month ASC) AS lo,
         row_number() OVER (PARTITION BY customer_id ORDER BY mean DESC, day_of_month ASC) AS hi
  FROM days)
SELECT customer_id, 'lowest' AS side, CAST(lo AS INTEGER) AS rank, day_of_month, mean FROM ranked WHERE lo <= 5
UNION ALL
SELECT customer_id, 'highest', CAST(hi AS INTEGER), day_of_month, mean FROM ranked WHERE hi <= 5"""
