"""Helper columns beside columns that a caller may name at will."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, with underscores added to those that ``df`` has already; letter case doesn't matter."""
    taken, free = {name.lower() for name in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
