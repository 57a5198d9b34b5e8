"""Reference SQL (DuckDB) for the menu and shift-timing jobs in ``menu_jobs``."""

from orderlens.plans.roster_sql import POST_SHIFT_CTES
from orderlens.plans.sql_fragments import ENRICH_CTES, ROSTER_CTES, STAR_CTES, num, trim

_RULES = {
    "spicy": ("spicy", "chilli", "chili", "hot"),
    "noodles": ("noodle", "ramen", "udon"),
    "rice": ("rice",),
    "fried": ("fried", "crispy", "tempura"),
    "soup": ("soup", "broth"),
    "vegan": ("vegan", "vegetarian", "tofu", "plant"),
}
_RATIOS = ", ".join(f"{label}_ratio" for label in _RULES)


def _flag(label: str) -> str:
    hits = " OR ".join(f"contains(_search, '{w}')" for w in _RULES[label])
    return f"CASE WHEN {hits} THEN 1 ELSE 0 END AS {label}"


MENU_CTES = f"""
mf AS (
  SELECT {trim('restaurant')} AS restaurant, {trim('item_name')} AS item_name, {num('price')} AS item_price,
         lower(item_name) || ' ' || coalesce(lower(tags), '') AS _search,
         {", ".join(_flag(label) for label in _RULES)}
  FROM menu_samples),
profile AS (
  SELECT restaurant, {", ".join(f"avg(CAST({label} AS DOUBLE)) AS {label}_ratio" for label in _RULES)},
         avg(item_price) AS avg_item_price
  FROM mf WHERE restaurant IS NOT NULL GROUP BY restaurant)"""

_NLP = f"""WITH {STAR_CTES}, {ROSTER_CTES}, {ENRICH_CTES}, {MENU_CTES},
nlp AS (
  SELECT e.*, r.restaurant, {", ".join("p." + c.strip() for c in _RATIOS.split(","))}, p.avg_item_price
  FROM enriched_x e LEFT JOIN dim_restaurant r ON e.restaurant_id = r.restaurant_id
  LEFT JOIN profile p ON r.restaurant = p.restaurant)"""

MENU_KEYWORD_FLAGS_SQL = f"WITH {MENU_CTES} SELECT restaurant, item_name, item_price, " + \
    ", ".join(_RULES) + " FROM mf"

MENU_PROFILE_REFRESH_SQL = f"WITH {MENU_CTES} SELECT restaurant, {_RATIOS}, avg_item_price FROM profile"

_AVG_RATIOS = ", ".join(f"avg({label}_ratio) AS {label}_ratio" for label in _RULES)

ROSTER_MENU_JOIN_SQL = f"{_NLP} SELECT is_workday, {_AVG_RATIOS} FROM nlp GROUP BY is_workday"

WORKDAY_FOOD_PREFERENCES_SQL = f"""{_NLP}
SELECT customer_id, is_workday, {_AVG_RATIOS} FROM nlp WHERE spicy_ratio IS NOT NULL GROUP BY ALL"""

_SCORE = "(rice_ratio + fried_ratio + soup_ratio) / 3.0"

COMFORT_FOOD_SCORE_SQL = f"""{_NLP}
SELECT customer_id, is_workday, count(*) AS orders, avg({_SCORE}) AS comfort_food_score
FROM nlp WHERE spicy_ratio IS NOT NULL GROUP BY ALL"""

POST_SHIFT_COMFORT_FOOD_SQL = f"""{_NLP},
timed AS (SELECT DISTINCT source_file, export_row, customer_id, ordered_time, order_date FROM fact
          WHERE ordered_time IS NOT NULL),
{POST_SHIFT_CTES}
SELECT n.customer_id, CASE WHEN p.source_file IS NOT NULL THEN 1 ELSE 0 END AS post_shift, count(*) AS orders,
       avg({_SCORE}) AS comfort_food_score
FROM nlp n LEFT JOIN post_best p ON n.source_file = p.source_file AND n.export_row = p.export_row
WHERE n.spicy_ratio IS NOT NULL GROUP BY ALL"""

UNPROFILED_RESTAURANTS_SQL = f"""WITH {STAR_CTES}, {MENU_CTES}
SELECT r.restaurant, count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers
FROM fact f JOIN dim_restaurant r ON f.restaurant_id = r.restaurant_id
WHERE f.ordered_time IS NOT NULL AND r.restaurant NOT IN (SELECT restaurant FROM profile)
GROUP BY r.restaurant"""

_FIX = f"""{_NLP},
fx AS (
  SELECT *, coalesce(CASE WHEN lower({trim('shift_type')}) = 'evenning shift' THEN 'evening shift'
                          ELSE lower({trim('shift_type')}) END, 'unknown') AS shift_type_norm,
         CAST(CAST(ordered_time AS DATE) AS TIMESTAMP) AS _day,
         CASE shift_type_norm WHEN 'morning shift' THEN _day + INTERVAL 7 HOUR
              WHEN 'evening shift' THEN _day + INTERVAL 15 HOUR WHEN 'night shift' THEN _day + INTERVAL 23 HOUR END
           AS t_start,
         CASE shift_type_norm WHEN 'morning shift' THEN _day + INTERVAL 15 HOUR
              WHEN 'evening shift' THEN _day + INTERVAL 23 HOUR WHEN 'night shift' THEN _day + INTERVAL 31 HOUR END
           AS t_end,
         (epoch_us(ordered_time) - epoch_us(t_end)) / 60000000.0 AS mins_after_shift_end_fixed,
         CASE WHEN t_end IS NOT NULL AND ordered_time >= t_end THEN 1 ELSE 0 END AS is_after_shift_fixed,
         (epoch_us(ordered_time) - epoch_us(t_start)) / 60000000.0 AS mins_from_shift_start_fixed
  FROM nlp)"""

SHIFT_TIMING_FIX_SQL = f"""{_FIX}
SELECT source_file, export_row, customer_id, ordered_time, shift_type, shift_type_norm, t_start AS shift_start_dt,
       t_end AS shift_end_dt, mins_after_shift_end_fixed, is_after_shift_fixed, mins_from_shift_start_fixed
FROM fx"""

SHIFT_TIMING_AUDIT_SQL = f"""{_FIX}
SELECT count(*) AS rows, count(t_end) AS with_shift_end, count(*) FILTER (WHERE is_after_shift_fixed = 1) AS after_shift
FROM fx"""
