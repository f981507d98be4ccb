"""Text cleaning expressions.

Trimming removes leading and trailing spaces (U+0020) only, which is exactly
what Spark's ``trim`` does: tabs and other whitespace survive. Lower-casing is
Unicode-aware and does no accent folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    return F.trim(_col(c))


def normalise(c: ColumnOrName) -> Column:
    """Trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed, with an empty result turned into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def match_key(c: ColumnOrName) -> Column:
    """A join key that never matches when blank: trimmed, lower-cased, blank as NULL."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


# Honorifics removed from the front of a requester name before name matching.
HONORIFICS = ("mr", "mrs", "ms", "dr", "miss", "prof", "sir", "lady")


def honorific_pattern(titles: tuple[str, ...] = HONORIFICS) -> str:
    """One leading title in any case, an optional dot, then whitespace."""
    return "(?i)^(?:" + "|".join(titles) + r")\.?\s+"


def strip_honorific(c: ColumnOrName, titles: tuple[str, ...] = HONORIFICS) -> Column:
    return F.regexp_replace(_col(c), honorific_pattern(titles), "")


def name_key(c: ColumnOrName, titles: tuple[str, ...] = HONORIFICS) -> Column:
    """Match key of a person name typed on a ticket: one title removed, trimmed, lower-cased."""
    return match_key(strip_honorific(F.trim(_col(c)), titles))
