"""Reference SQL (DuckDB) for the final results of the streaming jobs in ``jobs``."""

from orderlens.plans.roster_sql import ROSTER_CTES
from orderlens.plans.sql_fragments import canon_platform, num, parse_repaired, repair

# Typed exports, one row per (source_file, export_row), as the stream ingests them.
TYPED_CTES = f"""
u AS (SELECT DISTINCT ON (source_file, export_row) * FROM order_exports),
ty0 AS (
  SELECT source_file, export_row, ingested_at, customer_id,
         coalesce(platform, regexp_replace(regexp_extract(source_file, '[^/]*$'), '\\.csv$', '')) AS platform,
         order_number, {parse_repaired(repair('ordered_time'))} AS _ot,
         {parse_repaired(repair('delivered_time'))} AS _dt,
         coalesce(_dt < _ot, false) OR coalesce(abs(year(_dt) - year(_ot)) >= 2, false) AS delivery_time_bad,
         CASE WHEN NOT delivery_time_bad THEN _dt END AS _dt_ok,
         {num('total_paid')} AS _paid, {num('food_cost')} AS _food,
         (epoch_us(_dt_ok) - epoch_us(_ot)) / 60000000.0 AS delivery_minutes,
         CAST(_ot AS DATE) AS order_date
  FROM u),
ty AS (SELECT * EXCLUDE (_ot, _dt, _dt_ok, _paid, _food), _ot AS ordered_time, _dt_ok AS delivered_time,
              _paid AS total_paid, _food AS food_cost FROM ty0)"""

INCREMENTAL_EXPORT_INGEST_SQL = f"""WITH {TYPED_CTES}
SELECT source_file, export_row, ingested_at, customer_id, platform, order_number, ordered_time, delivered_time,
       total_paid, food_cost, delivery_time_bad, delivery_minutes, order_date
FROM ty"""

STREAMING_DAILY_SPEND_SQL = f"""WITH {TYPED_CTES}
SELECT customer_id, order_date, count(*) AS rows,
       coalesce(sum(CAST(round(total_paid * 10000) AS BIGINT)), 0) / 10000.0 AS total_spend,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ty WHERE order_date IS NOT NULL GROUP BY ALL"""

STREAMING_ORDER_ENRICHMENT_SQL = f"""WITH {TYPED_CTES}, {ROSTER_CTES},
timed AS (SELECT * FROM ty WHERE ordered_time IS NOT NULL),
cand AS (
  SELECT t.source_file, t.export_row, s.shift_type, s.shift_start_dt, s.shift_end_dt, s.work_hours,
         row_number() OVER (PARTITION BY t.source_file, t.export_row ORDER BY s.shift_start_dt DESC,
                            s.shift_end_dt ASC, s.shift_type ASC NULLS LAST, s.work_hours ASC NULLS LAST) AS rn
  FROM timed t JOIN shifts s
    ON t.customer_id = s.customer_id AND s.date = t.order_date AND NOT coalesce(s.shift_type = 'day off', false)
   AND s.shift_start_dt IS NOT NULL AND s.shift_start_dt <= t.ordered_time AND t.ordered_time <= s.shift_end_dt),
off AS (SELECT customer_id, date, min(work_hours) AS work_hours FROM shifts WHERE shift_type = 'day off'
        GROUP BY ALL)
SELECT t.source_file, t.export_row, t.customer_id, t.ordered_time,
       CASE WHEN c.source_file IS NOT NULL THEN c.shift_type WHEN o.customer_id IS NOT NULL THEN 'day off' END
         AS shift_type,
       c.shift_start_dt, c.shift_end_dt,
       CASE WHEN c.source_file IS NOT NULL THEN c.work_hours ELSE o.work_hours END AS work_hours,
       CASE WHEN c.source_file IS NULL AND o.customer_id IS NOT NULL THEN 0
            WHEN c.shift_type = 'day off' THEN 0 ELSE 1 END AS is_workday
FROM timed t
LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON t.source_file = c.source_file AND t.export_row = c.export_row
LEFT JOIN off o ON t.customer_id = o.customer_id AND t.order_date = o.date"""

EXPORT_UPSERT_MERGE_SQL = f"""
WITH nofill AS (SELECT source_file FROM order_exports GROUP BY source_file HAVING count(platform) = 0),
v AS (
  SELECT DISTINCT ON (e.source_file, e.export_row) e.customer_id,
         {canon_platform("CASE WHEN nf.source_file IS NOT NULL THEN regexp_replace(regexp_extract(e.source_file, '[^/]*$'), '[.]csv$', '') ELSE e.platform END")}
           AS platform,
         e.order_number, e.source_file, e.export_row, e.ingested_at, e.order_status, {num('e.total_paid')} AS total_paid,
         {parse_repaired(repair('e.ordered_time'))} AS ordered_time
  FROM order_exports e LEFT JOIN nofill nf ON e.source_file = nf.source_file
  WHERE e.order_number IS NOT NULL),
r AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id, platform, order_number) AS versions,
         row_number() OVER (PARTITION BY customer_id, platform, order_number
                            ORDER BY ingested_at DESC, source_file DESC, export_row DESC) AS rn
  FROM v)
SELECT customer_id, platform, order_number, source_file, export_row, ingested_at, order_status, total_paid,
       ordered_time, versions
FROM r WHERE rn = 1"""
