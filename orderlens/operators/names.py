"""Matching names that differ by case, spacing or one typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip_ws


def compared_name(name: Column) -> Column:
    """A name in lower case, with single spaces and none outside."""
    return F.regexp_replace(F.lower(strip_ws(name)), r"\s+", " ")


def _shortened(name: str) -> Column:
    """Numbers for each text that a name leaves when one character, or none, is taken out."""
    return F.expr(f"array_distinct(transform(sequence(0, length({name})), i -> xxhash64(concat(left({name}, i), substr({name}, i + 2)))))")


def closest_names(names: DataFrame, known: DataFrame, column: str = "restaurant") -> DataFrame:
    """``names`` with the closest one of the ``known`` names (``match``) and its ``distance``, 0 or 1.

    Distance counts inserted, deleted and replaced characters between the compared names. Two names
    at most one edit apart leave the same text when one character is taken out of each, or of the longer
    one only. So names meet by such texts, never each with each, and only those pairs are measured.
    Of equally close names the first by code points is taken; without one, both columns are null.
    """
    wanted = names.select(compared_name(F.col(column)).alias("wanted")).distinct()
    spelled = known.groupBy(compared_name(F.col(column)).alias("found")).agg(F.min(column).alias("match"))
    left = wanted.select("wanted", F.explode(_shortened("wanted")).alias("part"))
    right = spelled.select("found", "match", F.explode(_shortened("found")).alias("part"))
    pairs = left.join(right, "part").select("wanted", F.levenshtein("wanted", "found").alias("distance"), "match").where("distance <= 1")
    best = pairs.groupBy("wanted").agg(F.min(F.struct("distance", "match")).alias("best")).select("wanted", "best.match", "best.distance")
    return names.join(best, compared_name(names[column]) == best["wanted"], "left").drop("wanted")
