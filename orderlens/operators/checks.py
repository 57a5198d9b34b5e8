"""Input checks that fail early and clearly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> DataFrame:
    """Raise ``MissingColumnError`` naming the absent columns of ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s) {missing}; found {df.columns}")
    return df


def first_present(df: DataFrame, candidates: Sequence[str], what: str) -> str:
    """The first of ``candidates`` that ``df`` has; raise when none is present."""
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingColumnError(f"{what} lacks all of {list(candidates)}; found {df.columns}")
