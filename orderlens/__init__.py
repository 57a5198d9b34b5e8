"""orderlens: order-context analytics on Spark.

Cleans messy food-delivery order exports, builds a star schema, matches
orders to personal work rosters, adds pay-day and rent-cycle context,
profiles restaurants from sampled menus, and computes spending, delivery
and repeat-purchase KPIs for one account holder or millions of them.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans the whole chain and no row has to
enter a Python worker.
"""

__version__ = "0.1.0"
