"""Jobs over sampled menus: food labels, restaurant profiles and food preference by context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import menu, names, roster, shift_timing
from orderlens.plans.base import TableFolder, materialize, raw_inputs
from orderlens.plans.orders import fact_table, star_tables
from orderlens.plans.roster_jobs import enriched_orders, shifts_table
from orderlens.sources.tables import read_menu_samples

ALL_INPUTS = ("order_exports", "roster_sheets", "menu_samples")


def menu_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(spark, "menu_features", raw_inputs(data_dir, "menu_samples"),
                       lambda: menu.menu_features(read_menu_samples(spark, data_dir)))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    features = menu_features_table(spark, data_dir)
    return materialize(spark, "restaurant_profile", raw_inputs(data_dir, "menu_samples"),
                       lambda: menu.restaurant_profile(features))


def orders_roster_nlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster-enriched orders with their restaurant name and menu profile, written once."""
    enriched = enriched_orders(spark, data_dir)
    restaurants = star_tables(spark, data_dir)["dim_restaurant"]
    profile = profile_table(spark, data_dir)
    return materialize(spark, "orders_roster_nlp", raw_inputs(data_dir, *ALL_INPUTS),
                       lambda: menu.attach_profile(enriched, restaurants, profile))


def fixed_timing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return shift_timing.fix_shift_timing(orders_roster_nlp(spark, data_dir))


def menu_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six keyword food labels per sampled menu item."""
    return menu_features_table(spark, data_dir)


def menu_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ratios and average item price per restaurant."""
    return profile_table(spark, data_dir)


def roster_menu_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean food-label ratios of orders on workdays and days off.

    Written as ``kpi_workday_foodprefs`` into ``out_dir`` or a fresh folder. The orders with their
    menu profiles are a written base table.
    """
    return TableFolder(spark, out_dir, "food-preferences").write("kpi_workday_foodprefs", menu.food_preferences(orders_roster_nlp(spark, data_dir)))


def workday_food_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's mean food-label ratios on workdays and days off."""
    return menu.food_preferences(orders_roster_nlp(spark, data_dir), by=("customer_id",), profiled_only=True)


def comfort_food_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight comfort-food score per account holder and workday flag."""
    rows = orders_roster_nlp(spark, data_dir).where(menu.has_profile())
    return (rows.groupBy("customer_id", "is_workday")
                .agg(F.count(F.lit(1)).alias("orders"), F.avg(menu.comfort_score()).alias("comfort_food_score")))


def post_shift_comfort_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comfort-food scores of orders within twelve hours after a shift against the rest."""
    nlp = orders_roster_nlp(spark, data_dir).where(menu.has_profile())
    keys = roster.order_time_keys(nlp)
    post = roster.post_shift_match(keys, shifts_table(spark, data_dir)).select(
        "customer_id", "ordered_time", F.lit(1).alias("_post"))
    rows = nlp.join(post, ["customer_id", "ordered_time"], "left")
    return (rows.groupBy("customer_id", F.coalesce(F.col("_post"), F.lit(0)).alias("post_shift"))
                .agg(F.count(F.lit(1)).alias("orders"), F.avg(menu.comfort_score()).alias("comfort_food_score")))


def unprofiled_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical restaurant names on timed orders with no menu profile of the same text."""
    timed = fact_table(spark, data_dir).where(F.col("ordered_time").isNotNull())
    named = timed.join(star_tables(spark, data_dir)["dim_restaurant"], "restaurant_id", "inner")
    missing = named.join(profile_table(spark, data_dir).select("restaurant"), "restaurant", "left_anti")
    return missing.groupBy("restaurant").agg(F.count_distinct("order_id").alias("orders"),
                                             F.count_distinct("customer_id").alias("customers"))


def shift_timing_fix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Template shift windows by type and signed offsets from their start and end.

    Writes all columns as ``orders_roster_nlp_fixed``, beside the counts in ``shift_timing_audit``,
    into ``out_dir`` or a fresh folder.
    """
    folder = TableFolder(spark, out_dir, "shift-timing")
    fixed = folder.write("orders_roster_nlp_fixed", fixed_timing_orders(spark, data_dir))
    folder.write("shift_timing_audit", shift_timing.shift_timing_audit(fixed))
    return fixed.select(
        "source_file", "export_row", "customer_id", "ordered_time", "shift_type", "shift_type_norm",
        "shift_start_dt", "shift_end_dt", "mins_after_shift_end_fixed", "is_after_shift_fixed",
        "mins_from_shift_start_fixed")


def shift_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of template-timed rows with a shift end and flagged after the shift."""
    return shift_timing.shift_timing_audit(fixed_timing_orders(spark, data_dir))


def menu_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu restaurant meant by each ordered one that has no profile because of case, spacing or a typo."""
    missing = unprofiled_restaurants(spark, data_dir).where("restaurant <> 'Unknown'")
    return names.closest_names(missing, profile_table(spark, data_dir)).select("restaurant", F.col("match").alias("menu_restaurant"), "distance", "orders")


def food_vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pairs of dishes that no food keyword catches, with the orders they touch."""
    counts = fact_table(spark, data_dir).groupBy("restaurant_id").agg(F.count_distinct("order_id").alias("orders"))
    orders = counts.join(star_tables(spark, data_dir)["dim_restaurant"], "restaurant_id").select("restaurant", "orders")
    return menu.vocabulary_gaps(menu_features_table(spark, data_dir), orders)
