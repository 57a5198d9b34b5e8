"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Without a list of characters, trim() removes only spaces; exported text also
# carries tabs and other white space.
_WHITE_SPACE = " \t\n\x0b\f\r"

# A plain decimal number: optional sign, digits with an optional fraction,
# and white space around it. Currency signs, thousands separators, words and
# NaN are rejected.
PLAIN_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*\z"

# Canonical platform names keyed by their trimmed lower-case spelling.
PLATFORM_ALIASES = {
    "deliveroo": "Deliveroo",
    "hungry panda": "HungryPanda",
    "hungrypanda": "HungryPanda",
}

# Restaurant name placeholders that mean "no name" (compared exactly).
RESTAURANT_PLACEHOLDERS = ("nan", "None")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.trim(c, F.lit(_WHITE_SPACE))


def plain_decimal(c: Column) -> Column:
    """Trimmed plain decimal text as a double, anything else as null."""
    return F.nullif(F.regexp_extract(c, PLAIN_DECIMAL, 1), F.lit("")).try_cast("double")


def canonical_platform(c: Column, aliases: Mapping[str, str] = PLATFORM_ALIASES,
                       unknown: str = "Unknown") -> Column:
    """Trim and lower-case, map known aliases, and name a null platform."""
    low = F.lower(strip_ws(c))
    out = low
    for alias, name in aliases.items():
        out = F.when(low == alias, F.lit(name)).otherwise(out)
    return F.coalesce(out, F.lit(unknown))


def canonical_restaurant(c: Column, placeholders: Sequence[str] = RESTAURANT_PLACEHOLDERS,
                         unknown: str = "Unknown") -> Column:
    """Trim outer white space and replace missing names with a placeholder."""
    t = strip_ws(c)
    return F.when(t.isNull() | (t == "") | t.isin(*placeholders), F.lit(unknown)).otherwise(t)


def normalize_shift_type(c: Column) -> Column:
    """Trimmed lower-case shift type with the evening misspelling fixed."""
    t = F.lower(strip_ws(c))
    t = F.when(t == "evenning shift", F.lit("evening shift")).otherwise(t)
    return F.coalesce(t, F.lit("unknown"))


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """1 when any keyword occurs in ``text`` as a substring, else 0."""
    hit = F.lit(False)
    for word in keywords:
        hit = hit | F.coalesce(text.contains(word), F.lit(False))
    return hit.cast("int")


def content_hash(cols: Sequence[str]) -> Column:
    """A stable text id that is equal for two rows exactly when all ``cols`` are.

    Each value is written as its length, a colon and its text, and a null as a
    lone dash, so the encoding is unambiguous (null differs from empty text and
    no value can imitate a separator). The MD5 of that string is the id.
    """
    values = F.array(*(F.col(name).cast("string") for name in cols))
    parts = F.transform(values, lambda v: F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")))
    return F.md5(F.concat_ws("|", parts))
