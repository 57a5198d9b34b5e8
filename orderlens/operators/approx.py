"""Approximate aggregates for very large inputs, with stated error bounds.

``percentile_approx`` returns one of the input values with a rank error of
at most ``1 / accuracy`` of the group size; distinct counts use
theta sketches. Both merge map-side, so a hot group costs one small
sketch per partition instead of a full sort of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error 1 / ACCURACY: 0.0001 of the group size, far inside +-0.01.
ACCURACY = 10_000

# The distinct-count sketch holds 2**14 ids: it is exact up to that many, and
# its relative standard error beyond is 0.8 %.
DISTINCT_SKETCH_BITS = 14


def daily_delivery_percentiles(fact: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median and p90 of delivery minutes per order date."""
    m = F.col("delivery_minutes")
    timed = fact.where(F.col("order_date").isNotNull() & m.isNotNull())
    q = F.percentile_approx(m, [0.5, 0.9], accuracy)
    return (timed.groupBy(F.col("order_date").alias("date"))
            .agg(F.count(m).alias("timed"), q.alias("_q"))
            .select("date", "timed", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90")))


def distinct_orders_by_restaurant(fact: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Distinct orders per restaurant, exact while a restaurant's ids fit into the sketch."""
    sketch = F.theta_sketch_agg("order_id", sketch_bits)
    return (fact.groupBy("restaurant_id").agg(sketch.alias("_sketch"), F.count(F.lit(1)).alias("rows"))
            .select("restaurant_id", F.theta_sketch_estimate("_sketch").alias("approx_orders"), "rows"))


def delivery_cap(checked: DataFrame, quantile: float = 0.995, accuracy: int = ACCURACY) -> DataFrame:
    """An approximate delivery-minutes cap, with exact row counts for the cap returned."""
    m = F.col("delivery_minutes")
    cap = checked.agg(F.percentile_approx(m, quantile, accuracy).alias("approx_cap"))
    return (checked.crossJoin(F.broadcast(cap))
            .agg(F.count(m).alias("timed_rows"), F.first("approx_cap").alias("approx_cap"),
                 F.count_if(m > F.col("approx_cap")).alias("outlier_rows")))
