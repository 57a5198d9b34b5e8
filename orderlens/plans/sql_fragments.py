"""DuckDB SQL fragments that restate the base tables independently of Spark.

They are the shared part of the reference SQL beside each job module (one
``*_SQL`` constant per query); tests run both over the same Parquet tables
and compare. The fragments follow the written rules step by step (the
five-step timestamp repair, for example), not the Spark code's shortcuts,
so agreement is a real check.
"""

from __future__ import annotations

# Anchored, because regexp_extract searches for the leftmost match.
_REPAIRED = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?$"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_CLOCK = r"^(?:([0-9]{1,2})(?::([0-9]{2}))?(?::([0-9]{2}))?|([0-9]{1,2})([0-9]{2})) *(am|pm)?$"
_DASH_DATE = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"

EXPORTED = ("platform", "order_number", "ordered_time", "delivered_time", "order_status", "restaurant_name",
            "restaurant_category", "restaurant_type", "payment_type", "deliver_address", "items_count",
            "food_cost", "service_fee", "delivery_fee", "rider_tip", "deposit_return_scheme",
            "paid_with_voucher", "paid_with_visa", "total_paid", "discount")
AMOUNTS = ("food_cost", "service_fee", "delivery_fee", "rider_tip", "total_paid", "discount",
           "deposit_return_scheme", "paid_with_voucher", "paid_with_visa")


def trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def num(x: str) -> str:
    return f"CASE WHEN regexp_full_match({trim(x)}, '{_NUMBER}') THEN TRY_CAST({trim(x)} AS DOUBLE) END"


def repair(x: str) -> str:
    s = trim(x)
    s = rf"regexp_replace({s}, '[^0-9:/\-\s]', ':', 'g')"
    s = f"regexp_replace({s}, ':+', ':', 'g')"
    s = rf"regexp_replace({s}, '([0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}})([0-9]{{1,2}}:[0-9]{{1,2}})', '\1 \2', 'g')"
    return rf"regexp_replace({s}, '\s+', ' ', 'g')"


def parse_repaired(r: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({r}, '{_REPAIRED}', {i})"
    return (f"CASE WHEN regexp_full_match({r}, '{_REPAIRED}') AND {g(3)}::BIGINT >= 1 "
            f"AND coalesce(nullif({g(7)}, '')::BIGINT, 0) <= 59 THEN try(make_timestamp("
            f"{g(3)}::BIGINT, {g(2)}::BIGINT, {g(1)}::BIGINT, {g(4)}::BIGINT, {g(5)}::BIGINT, "
            f"coalesce(nullif({g(7)}, '')::DOUBLE, 0))) END")


def canon_platform(x: str) -> str:
    low = f"lower({trim(x)})"
    return (f"coalesce(CASE {low} WHEN 'deliveroo' THEN 'Deliveroo' WHEN 'hungry panda' THEN 'HungryPanda' "
            f"WHEN 'hungrypanda' THEN 'HungryPanda' ELSE {low} END, 'Unknown')")


def canon_restaurant(x: str) -> str:
    t = trim(x)
    return f"CASE WHEN {t} IS NULL OR {t} = '' OR {t} IN ('nan', 'None') THEN 'Unknown' ELSE {t} END"


def content_id(cols) -> str:
    parts = ", ".join(f"coalesce(length(CAST({c} AS VARCHAR))::VARCHAR || ':' || CAST({c} AS VARCHAR), '-')"
                      for c in cols)
    return f"md5(concat_ws('|', {parts}))"


def money_sum(x: str) -> str:
    return f"(coalesce(sum(CAST(round({x} * 10000) AS BIGINT)), 0) / 10000.0)"


def late_night(h: str) -> str:
    return f"(CASE WHEN {h} IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 1.0 ELSE 0.0 END)"


def dinner(h: str) -> str:
    return f"(CASE WHEN {h} BETWEEN 18 AND 21 THEN 1.0 ELSE 0.0 END)"


def clock(x: str, p: str) -> str:
    """Select-list items that read a clock token into ``{p}_s`` (uses lateral aliases)."""
    tok = trim(rf"regexp_replace(lower({trim(x)}), '\.', '', 'g')")

    def g(i: int) -> str:
        return f"regexp_extract({p}_tok, '{_CLOCK}', {i})"
    return (f"{tok} AS {p}_tok, regexp_full_match({p}_tok, '{_CLOCK}') AS {p}_ok, "
            f"TRY_CAST(nullif({g(1)} || {g(4)}, '') AS INTEGER) AS {p}_h, "
            f"coalesce(TRY_CAST(nullif({g(2)} || {g(5)}, '') AS INTEGER), 0) AS {p}_mi, "
            f"coalesce(TRY_CAST(nullif({g(3)}, '') AS INTEGER), 0) AS {p}_sec, {g(6)} AS {p}_mer, "
            f"CASE WHEN {p}_mer = '' THEN CASE WHEN {p}_h BETWEEN 0 AND 23 THEN {p}_h END "
            f"WHEN {p}_h BETWEEN 1 AND 12 THEN {p}_h % 12 + CASE WHEN {p}_mer = 'pm' THEN 12 ELSE 0 END END AS {p}_h24, "
            f"CASE WHEN {p}_ok AND {p}_mi BETWEEN 0 AND 59 AND {p}_sec BETWEEN 0 AND 59 "
            f"THEN {p}_h24 * 3600 + {p}_mi * 60 + {p}_sec END AS {p}_s")


def _amount_items() -> str:
    return ", ".join(f"{num(a)} AS {a}" for a in AMOUNTS)


# Cleaned orders (with a content order id) as CTEs ending in ``clean``.
CLEAN_CTES = f"""
ex AS (SELECT * FROM order_exports),
nofill AS (SELECT source_file FROM ex GROUP BY source_file HAVING count(platform) = 0),
f AS (
  SELECT ex.* EXCLUDE (platform),
         CASE WHEN nf.source_file IS NOT NULL
              THEN regexp_replace(regexp_extract(ex.source_file, '[^/]*$'), '\\.csv$', '')
              ELSE ex.platform END AS platform,
         {content_id(("ex.customer_id",) + tuple("ex." + c for c in EXPORTED))} AS order_id
  FROM ex LEFT JOIN nofill nf ON ex.source_file = nf.source_file),
p AS (
  SELECT *, {repair('ordered_time')} AS _ro, {parse_repaired('_ro')} AS ot,
            {repair('delivered_time')} AS _rd, {parse_repaired('_rd')} AS dt0
  FROM f),
c AS (
  SELECT *, coalesce(dt0 < ot, false) AS delivery_before_order,
         CAST(year(dt0) - year(ot) AS INTEGER) AS year_diff,
         coalesce(year(dt0) - year(ot) <> 0, true) AS year_mismatch,
         coalesce(dt0 < ot, false) OR coalesce(abs(year(dt0) - year(ot)) >= 2, false) AS delivery_time_bad
  FROM p),
m AS (
  SELECT *, CASE WHEN NOT delivery_time_bad THEN dt0 END AS dt1,
         (epoch_us(dt1) - epoch_us(ot)) / 60000000.0 AS delivery_minutes
  FROM c),
cap AS (SELECT quantile_cont(delivery_minutes, 0.995) AS cap FROM m),
clean AS (
  SELECT source_file, export_row, ingested_at, customer_id, platform, order_number, ot AS ordered_time,
         CASE WHEN coalesce(delivery_minutes < 0 OR delivery_minutes > cap.cap, false) THEN NULL ELSE dt1 END
           AS delivered_time,
         order_status, restaurant_name, restaurant_category, restaurant_type, payment_type, deliver_address,
         TRY_CAST(trunc({num('items_count')}) AS INTEGER) AS items_count, {_amount_items()},
         delivery_before_order, year_diff, year_mismatch, delivery_time_bad, delivery_minutes,
         coalesce(delivery_minutes < 0 OR delivery_minutes > cap.cap, false) AS delivery_minutes_outlier,
         CAST(ot AS DATE) AS order_date, CAST(hour(ot) AS INTEGER) AS order_hour, dayname(ot) AS order_weekday,
         order_id
  FROM m CROSS JOIN cap)"""

CLEAN_COLUMNS = ("source_file, export_row, ingested_at, customer_id, platform, order_number, ordered_time, "
                 "delivered_time, order_status, restaurant_name, restaurant_category, restaurant_type, "
                 "payment_type, deliver_address, items_count, food_cost, service_fee, delivery_fee, rider_tip, "
                 "total_paid, discount, deposit_return_scheme, paid_with_voucher, paid_with_visa, "
                 "delivery_before_order, year_diff, year_mismatch, delivery_time_bad, delivery_minutes, "
                 "delivery_minutes_outlier, order_date, order_hour, order_weekday")


def _first_seen_dim(member: str, name: str, id_col: str, where: str = "TRUE") -> str:
    return f"""
  SELECT {member} AS {name},
         CAST(row_number() OVER (ORDER BY ingested_at, source_file, export_row) AS INTEGER) AS {id_col}
  FROM (SELECT {member}, ingested_at, source_file, export_row,
               row_number() OVER (PARTITION BY {member} ORDER BY ingested_at, source_file, export_row) AS rn
        FROM canon WHERE {where})
  WHERE rn = 1"""


# The star schema on top of CLEAN_CTES: ``dim_platform``, ``dim_restaurant``, ``dim_date`` and ``fact``.
STAR_CTES = CLEAN_CTES + f""",
canon AS (SELECT *, {canon_platform('platform')} AS platform_std,
                 {canon_restaurant('restaurant_name')} AS restaurant_std FROM clean),
dim_platform AS ({_first_seen_dim('platform_std', 'platform', 'platform_id')}),
dim_restaurant AS ({_first_seen_dim('restaurant_std', 'restaurant', 'restaurant_id')}),
dim_date_ids AS ({_first_seen_dim('order_date', 'date', 'date_id', 'order_date IS NOT NULL')}),
dim_date AS (
  SELECT date, date_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(isodow(date) - 1 AS INTEGER) AS weekday,
         CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM dim_date_ids),
fact AS (
  SELECT c.source_file, c.export_row, c.customer_id, c.order_id, p.platform_id, r.restaurant_id, d.date_id,
         c.ordered_time, c.delivered_time, c.order_date, c.order_hour, c.order_weekday, c.food_cost,
         c.delivery_fee, c.service_fee, c.total_paid, c.delivery_minutes,
         coalesce(c.delivery_fee, 0) + coalesce(c.service_fee, 0) AS total_fees,
         CASE WHEN c.total_paid > 0 THEN (coalesce(c.delivery_fee, 0) + coalesce(c.service_fee, 0)) / c.total_paid
         END AS fees_ratio,
         c.delivery_time_bad, c.delivery_minutes_outlier,
         CASE WHEN isodow(c.order_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM canon c
  LEFT JOIN dim_platform p ON c.platform_std = p.platform
  LEFT JOIN dim_restaurant r ON c.restaurant_std = r.restaurant
  LEFT JOIN dim_date d ON c.order_date = d.date)"""

FACT_COLUMNS = ("source_file, export_row, customer_id, order_id, platform_id, restaurant_id, date_id, "
                "ordered_time, delivered_time, order_date, order_hour, order_weekday, food_cost, delivery_fee, "
                "service_fee, total_paid, delivery_minutes, total_fees, fees_ratio, delivery_time_bad, "
                "delivery_minutes_outlier, is_weekend")

# Parsed roster rows (``rr``) and distinct shifts (``shifts``).
ROSTER_CTES = f"""
rp AS (
  SELECT customer_id, sheet_row, date, shift_start, shift_end, shift_type, hours,
         {trim('date')} AS _d,
         CASE WHEN regexp_full_match(_d, '{_DASH_DATE}') THEN CAST(try(make_timestamp(
              regexp_extract(_d, '{_DASH_DATE}', 3)::BIGINT, regexp_extract(_d, '{_DASH_DATE}', 2)::BIGINT,
              regexp_extract(_d, '{_DASH_DATE}', 1)::BIGINT, 0, 0, 0.0)) AS DATE) END AS date_parsed,
         lower({trim('shift_type')}) AS st, {num('hours')} AS hours_num,
         {clock('shift_start', 'a')}, {clock('shift_end', 'b')}
  FROM roster_sheets),
rr AS (
  SELECT *, NOT coalesce(st = 'day off', false) AND date_parsed IS NOT NULL AND a_s IS NOT NULL
              AND b_s IS NOT NULL AS has_iv,
         CASE WHEN has_iv THEN CAST(date_parsed AS TIMESTAMP) + to_seconds(a_s) END AS shift_start_dt,
         CASE WHEN has_iv THEN CAST(date_parsed AS TIMESTAMP)
                               + to_seconds(b_s + CASE WHEN b_s <= a_s THEN 86400 ELSE 0 END) END AS shift_end_dt,
         coalesce(hours_num, (epoch(shift_end_dt) - epoch(shift_start_dt)) / 3600.0) AS work_hours
  FROM rp),
shifts AS (
  SELECT DISTINCT customer_id, date_parsed AS date, st AS shift_type, shift_start_dt, shift_end_dt, work_hours
  FROM rr WHERE date_parsed IS NOT NULL)"""

# Timed-order keys, the in-shift match, the day-off table and the enriched orders (needs STAR_CTES, ROSTER_CTES).
ENRICH_CTES = """
keys AS (SELECT DISTINCT customer_id, CAST(ordered_time AS DATE) AS order_date, ordered_time
         FROM fact WHERE ordered_time IS NOT NULL),
work_cand AS (
  SELECT k.customer_id, k.ordered_time, s.date AS shift_date, s.shift_type, s.shift_start_dt, s.shift_end_dt,
         s.work_hours
  FROM keys k JOIN shifts s
    ON k.customer_id = s.customer_id AND s.date = k.order_date AND NOT coalesce(s.shift_type = 'day off', false)
   AND s.shift_start_dt IS NOT NULL AND s.shift_start_dt <= k.ordered_time AND k.ordered_time <= s.shift_end_dt),
work_best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id, ordered_time) AS candidates,
           row_number() OVER (PARTITION BY customer_id, ordered_time ORDER BY shift_start_dt DESC,
                              shift_end_dt ASC, shift_type ASC NULLS LAST, work_hours ASC NULLS LAST) AS rn
    FROM work_cand) WHERE rn = 1),
day_off AS (
  SELECT customer_id, date, count(*) AS day_off_rows, min(work_hours) AS work_hours
  FROM shifts WHERE shift_type = 'day off' GROUP BY customer_id, date),
enriched AS (
  SELECT f.*,
         CASE WHEN w.customer_id IS NOT NULL THEN w.shift_type WHEN o.customer_id IS NOT NULL THEN 'day off' END
           AS shift_type,
         w.shift_start_dt, w.shift_end_dt,
         CASE WHEN w.customer_id IS NOT NULL THEN w.work_hours ELSE o.work_hours END AS work_hours
  FROM fact f
  LEFT JOIN work_best w ON f.customer_id = w.customer_id AND f.ordered_time = w.ordered_time
  LEFT JOIN day_off o ON f.customer_id = o.customer_id AND f.order_date = o.date
  WHERE f.ordered_time IS NOT NULL),
enriched_x AS (
  SELECT *, CASE WHEN shift_type = 'day off' THEN 0 ELSE 1 END AS is_workday,
         (epoch_us(ordered_time) - epoch_us(shift_end_dt)) / 60000000.0 AS mins_after_shift_end,
         CASE WHEN shift_end_dt IS NOT NULL THEN CASE WHEN ordered_time >= shift_end_dt THEN 1 ELSE 0 END END
           AS is_after_shift
  FROM enriched)"""
