"""Column expressions built from Spark built-ins (no Python UDFs)."""

from .text import normalise, trim_spaces, blank_to_null, match_key, name_key, strip_honorific
from .topics import classify, primary_topic, topic_category, TOPIC_RULES, CATEGORY_RULES
from .timefmt import hours_between, utc_offset_hours, local_hour, day_name, month_name, is_weekend
from .countries import alias_code, ALIAS_RULES

__all__ = [
    "normalise", "trim_spaces", "blank_to_null", "match_key", "name_key", "strip_honorific",
    "classify", "primary_topic", "topic_category", "TOPIC_RULES", "CATEGORY_RULES",
    "hours_between", "utc_offset_hours", "local_hour", "day_name", "month_name", "is_weekend",
    "alias_code", "ALIAS_RULES",
]
