"""Ordered substring classifiers for ticket tags.

The primary topic and the topic category are two *independent* first-match
rule lists over the whole tag string (case-sensitive substring tests), in
different orders, so one must never be derived from the other: tags
``commitment,onboarding`` give topic ``commitment`` but category
``compliance``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col

# Primary topic: the first of these tags found in the tag string.
TOPIC_RULES: tuple[tuple[str, str], ...] = (
    ("kyc", "kyc"),
    ("commitment", "commitment"),
    ("payment", "payment"),
    ("e-signature", "e-signature"),
    ("documents", "documents"),
    ("onboarding", "onboarding"),
    ("fund-info", "fund-info"),
    ("portal", "portal"),
    ("access", "access"),
    ("account", "account"),
)

# Topic category: first match in this order, tag -> category.
CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("kyc", "compliance"),
    ("onboarding", "compliance"),
    ("commitment", "close_critical"),
    ("payment", "close_critical"),
    ("e-signature", "close_critical"),
    ("documents", "close_critical"),
    ("fund-info", "pre_investment"),
    ("portal", "platform"),
    ("access", "platform"),
    ("account", "platform"),
)

DEFAULT_CLASS = "other"
TOPICS = tuple(t for t, _ in TOPIC_RULES) + (DEFAULT_CLASS,)
CATEGORIES = ("close_critical", "compliance", "pre_investment", "platform")


def classify(c: ColumnOrName, rules: Sequence[tuple[str, str]], default: str | None = DEFAULT_CLASS) -> Column:
    """First rule whose pattern is a substring of ``c`` gives the class; NULL text gives ``default``."""
    col = _col(c)
    expr = None
    for pattern, label in rules:
        cond = col.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def primary_topic(tags: ColumnOrName) -> Column:
    return classify(tags, TOPIC_RULES)


def topic_category(tags: ColumnOrName) -> Column:
    return classify(tags, CATEGORY_RULES)
