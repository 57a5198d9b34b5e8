"""Orders that were exported more than once: what each version adds to the reported spend, and when.

Copies are rows with the same file and line. Rows with one order number, platform and account are
versions of an order, and the one that arrived last counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.aggregates import money_sum
from orderlens.functions.calendar import month_key
from orderlens.functions.text import canonical_platform, strip_ws

ORDER_KEY = ("customer_id", "platform", "order_number")
ARRIVAL = ("ingested_at", "source_file", "export_row")


def _numbered(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with an order number, under their canonical platform, and the others."""
    named = lines.withColumn("platform", canonical_platform(F.col("platform")))
    return named.where(F.col("order_number").isNotNull()), named.where(F.col("order_number").isNull())


def spend_by_part(clean: DataFrame) -> DataFrame:
    """Rows and spend per person, order status and part: ``copy``, ``replaced`` version or ``current``."""
    lines = clean.groupBy("source_file", "export_row").agg(
        F.count("*").alias("copies"), F.first(F.struct("customer_id", "platform", "order_number", "ingested_at", "order_status", "total_paid")).alias("line"))
    versions, single = _numbered(lines.select("source_file", "export_row", "copies", "line.*"))
    latest_first = Window.partitionBy(*ORDER_KEY).orderBy(*(F.desc(c) for c in ARRIVAL))
    versions = versions.withColumn("part", F.when(F.row_number().over(latest_first) == 1, "current").otherwise("replaced"))
    judged = versions.unionByName(single.withColumn("part", F.lit("current")))
    parts = F.array(F.struct("part", F.lit(1).cast("long").alias("n")), F.struct(F.lit("copy").alias("part"), (F.col("copies") - 1).alias("n")))
    status = F.lower(strip_ws(F.coalesce("order_status", F.lit(""))))
    return judged.select("customer_id", F.when(status == "", "unknown").otherwise(status).alias("order_status"), "total_paid", F.inline(parts)).where("n > 0").groupBy(
        "customer_id", "part", "order_status").agg(F.sum("n").alias("rows"), money_sum(F.col("total_paid") * F.col("n")).alias("total_spend"))


def monthly_revisions(clean: DataFrame) -> DataFrame:
    """Each month's orders and spend as known at the end of each month in which rows for it arrived.

    A version adds its order to a month when it arrives, and takes it out again when the next version
    does. So the state at any time is a running total of such changes, one row per month.
    """
    lines = clean.dropDuplicates(["source_file", "export_row"]).select(
        "source_file", "export_row", "ingested_at", "customer_id", "platform", "order_number", month_key(F.col("ordered_time")).alias("order_month"),
        month_key(F.col("ingested_at")).alias("arrival_month"), F.coalesce("total_paid", F.lit(0.0)).cast("decimal(28,10)").alias("paid"))
    versions, single = _numbered(lines)
    following = F.lead("arrival_month").over(Window.partitionBy(*ORDER_KEY).orderBy(*ARRIVAL))
    kept = versions.withColumn("replaced_month", following).unionByName(single.withColumn("replaced_month", F.lit(None).cast("string")))
    changes = F.array(
        F.struct("arrival_month", F.lit(1).alias("orders"), F.col("paid"), F.lit(True).alias("arrived")),
        F.struct(F.col("replaced_month").alias("arrival_month"), F.lit(-1).alias("orders"), (-F.col("paid")).alias("paid"), F.lit(False).alias("arrived")))
    monthly = kept.where(F.col("order_month").isNotNull()).select("customer_id", "order_month", F.inline(changes)).where(F.col("arrival_month").isNotNull()).groupBy(
        "customer_id", "order_month", "arrival_month").agg(F.sum("orders").alias("orders"), F.sum("paid").alias("paid"), F.max("arrived").alias("arrived"))
    so_far = Window.partitionBy("customer_id", "order_month").orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = monthly.select("customer_id", "order_month", "arrival_month", F.sum("orders").over(so_far).alias("orders"),
                           F.sum("paid").over(so_far).cast("double").alias("total_spend"), "arrived")
    return known.where("arrived").drop("arrived")
