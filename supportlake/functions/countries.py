"""Ordered alias rules for country names that match no common or official name.

Each rule tests the trimmed, lower-cased text: ``prefix`` means the text starts
with the pattern, ``equals`` means it is the pattern, ``contains`` means the
pattern occurs anywhere. The first rule that holds gives the ISO alpha-3 code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col

# The 39 alias rules, in the order they are tried: (test, pattern, ISO alpha-3 code).
ALIAS_RULES: tuple[tuple[str, str, str], ...] = (
    ("prefix", "korea (republic", "KOR"),
    ("prefix", "korea (democratic", "PRK"),
    ("prefix", "congo (democratic", "COD"),
    ("prefix", "congo (republic", "COG"),
    ("prefix", "palestine", "PSE"),
    ("prefix", "micronesia", "FSM"),
    ("prefix", "moldova", "MDA"),
    ("prefix", "tanzania", "TZA"),
    ("prefix", "venezuela", "VEN"),
    ("prefix", "iran", "IRN"),
    ("prefix", "lao", "LAO"),
    ("prefix", "brunei", "BRN"),
    ("prefix", "syrian", "SYR"),
    ("prefix", "french southern", "ATF"),
    ("prefix", "holy see", "VAT"),
    ("equals", "kyrgyz republic", "KGZ"),
    ("equals", "cabo verde", "CPV"),
    ("equals", "czech republic", "CZE"),
    ("equals", "swaziland", "SWZ"),
    ("equals", "burma", "MMR"),
    ("prefix", "republic of the congo", "COG"),
    ("prefix", "ivory coast", "CIV"),
    ("prefix", "cote d", "CIV"),
    ("equals", "viet nam", "VNM"),
    ("prefix", "libyan", "LBY"),
    ("prefix", "netherlands antilles", "NLD"),
    ("prefix", "sao tome", "STP"),
    ("prefix", "reunion", "REU"),
    ("prefix", "saint barth", "BLM"),
    ("contains", "macao", "MAC"),
    ("prefix", "slovakia", "SVK"),
    ("prefix", "falkland", "FLK"),
    ("prefix", "bouvet island", "BVT"),
    ("prefix", "british indian ocean", "IOT"),
    ("prefix", "antarctica", "ATA"),
    ("prefix", "saint helena", "SHN"),
    ("prefix", "svalbard", "SJM"),
    ("equals", "korea", "KOR"),
    ("equals", "congo", "COG"),
)


def _test(text: Column, kind: str, pattern: str) -> Column:
    if kind == "prefix":
        return text.startswith(pattern)
    if kind == "equals":
        return text == F.lit(pattern)
    if kind == "contains":
        return text.contains(pattern)
    raise ValueError(f"unknown rule test {kind!r}")


def alias_code(c: ColumnOrName, rules: tuple[tuple[str, str, str], ...] = ALIAS_RULES) -> Column:
    """Code of the first alias rule that holds for ``c``, or NULL."""
    text = F.lower(F.trim(_col(c)))
    expr = None
    for kind, pattern, code in rules:
        cond = _test(text, kind, pattern)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr
