"""Query jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the raw tables ``order_exports``, ``roster_sheets``
and ``menu_samples`` as Parquet. Jobs compose the operators into one lazy
plan; only size checks of lookup tables run eagerly.
"""
