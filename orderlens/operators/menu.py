"""Menus: keyword food labels per item, restaurant profiles, and food preference by context.

Labels are substring tests of lower-case item text, so they over-match on
purpose-free words ("hot" in "shot", "rice" in "price"); the keyword lists
are a parameter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import contains_any, plain_decimal, strip_ws
from orderlens.operators.checks import require_columns

# Food labels and the keywords that set them, in label order.
DEFAULT_RULES: dict[str, tuple[str, ...]] = {
    "spicy": ("spicy", "chilli", "chili", "hot"),
    "noodles": ("noodle", "ramen", "udon"),
    "rice": ("rice",),
    "fried": ("fried", "crispy", "tempura"),
    "soup": ("soup", "broth"),
    "vegan": ("vegan", "vegetarian", "tofu", "plant"),
}

# Labels averaged into the comfort-food score, with equal weights.
COMFORT_WEIGHTS: dict[str, float] = {"rice": 1.0, "fried": 1.0, "soup": 1.0}


def ratio_columns(rules: Mapping[str, Sequence[str]] = DEFAULT_RULES) -> list[str]:
    return [f"{label}_ratio" for label in rules]


def clean_menu(menu: DataFrame) -> DataFrame:
    """Trimmed names, numeric price and the lower-case search text of each item."""
    require_columns(menu, ["restaurant", "item_name"], "menu")
    tags = F.col("tags") if "tags" in menu.columns else F.lit(None).cast("string")
    price = F.col("price") if "price" in menu.columns else F.lit(None).cast("string")
    text = F.concat(F.lower(F.col("item_name")), F.lit(" "), F.coalesce(F.lower(tags), F.lit("")))
    return menu.select(strip_ws(F.col("restaurant")).alias("restaurant"),
                       strip_ws(F.col("item_name")).alias("item_name"),
                       plain_decimal(price).alias("item_price"), text.alias("_search"))


def menu_features(menu: DataFrame, rules: Mapping[str, Sequence[str]] = DEFAULT_RULES) -> DataFrame:
    """One row per menu item with a 0/1 column per food label."""
    items = clean_menu(menu)
    flags = [contains_any(F.col("_search"), words).alias(label) for label, words in rules.items()]
    return items.select("restaurant", "item_name", "item_price", *flags)


def restaurant_profile(features: DataFrame, rules: Mapping[str, Sequence[str]] = DEFAULT_RULES) -> DataFrame:
    """Per named restaurant: the mean of each label flag and the mean item price."""
    return (features.where(F.col("restaurant").isNotNull())
                    .groupBy("restaurant")
                    .agg(*[F.avg(F.col(label).cast("double")).alias(f"{label}_ratio") for label in rules],
                         F.avg("item_price").alias("avg_item_price")))


def attach_profile(enriched: DataFrame, restaurants: DataFrame, profile: DataFrame) -> DataFrame:
    """Enriched orders with their restaurant name and menu profile (exact, case-sensitive name)."""
    require_columns(restaurants, ["restaurant_id", "restaurant"], "restaurant dimension")
    require_columns(profile, ["restaurant"], "restaurant profile")
    require_columns(enriched, ["restaurant_id", "is_workday"], "enriched orders")
    named = enriched.join(restaurants.select("restaurant_id", "restaurant"), "restaurant_id", "left")
    return named.join(profile, "restaurant", "left")


def has_profile(rules: Mapping[str, Sequence[str]] = DEFAULT_RULES):
    """True for orders whose restaurant found a menu profile."""
    return F.col(ratio_columns(rules)[0]).isNotNull()


def food_preferences(orders: DataFrame, by: Sequence[str] = (), group: str = "is_workday",
                     profiled_only: bool = False,
                     rules: Mapping[str, Sequence[str]] = DEFAULT_RULES) -> DataFrame:
    """Mean profile ratio per group, each order row weighing one.

    Orders without a profile add nothing to the means; with ``profiled_only``
    they are left out before grouping, so a group made only of them has no row.
    """
    cols = ratio_columns(rules)
    rows = orders.where(has_profile(rules)) if profiled_only else orders
    return rows.groupBy(*by, group).agg(*[F.avg(c).alias(c) for c in cols])


def comfort_score(weights: Mapping[str, float] = COMFORT_WEIGHTS):
    """Row-level comfort-food score: the weighted mean of the chosen label ratios."""
    total = None
    for label, w in weights.items():
        term = F.col(f"{label}_ratio") * F.lit(w) if w != 1.0 else F.col(f"{label}_ratio")
        total = term if total is None else total + term
    return total / F.lit(float(sum(weights.values())))


def vocabulary_gaps(features: DataFrame, orders_by_restaurant: DataFrame, rules: Mapping[str, Sequence[str]] = DEFAULT_RULES) -> DataFrame:
    """Words and word pairs of dishes without any food label, with the dishes, restaurants and orders they touch.

    ``orders_by_restaurant`` has the number of orders (``orders``) of each ``restaurant``.
    """
    plain = features.where(" and ".join(f"{label} = 0" for label in rules)).select("restaurant", F.lower("item_name").alias("dish")).distinct()
    words = F.regexp_extract_all("dish", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    pairs = F.expr("transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))")
    terms = plain.withColumn("words", words).select("restaurant", "dish", F.explode(F.array_distinct(F.concat("words", pairs))).alias("term"))
    # an order belongs to one restaurant, so its orders add up
    places = terms.where(F.col("restaurant").isNotNull()).select("term", "restaurant").distinct().join(orders_by_restaurant, "restaurant", "left")
    touched = places.groupBy("term").agg(F.count("*").alias("restaurants"), F.sum("orders").alias("orders"))
    none = F.lit(0).cast("long")
    return terms.select("term", "dish").distinct().groupBy("term").agg(F.count("*").alias("dishes")).join(touched, "term", "left").select(
        "term", "dishes", F.coalesce("restaurants", none).alias("restaurants"), F.coalesce("orders", none).alias("orders"))
