"""Declared schemas of the raw sources.

Column names and types are those the loaders receive. Text is kept as
received; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS, DT, B = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType(), DateType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "freshdesk_tickets": _schema(
        ("ticket_id", L), ("requester_email", S), ("requester_name", S), ("subject", S),
        ("status", S), ("priority", S), ("created_at", TS), ("resolved_at", TS),
        ("tags", S), ("partner_label", S),
    ),
    "ticket_status_changes": _schema(
        ("change_id", L), ("ticket_id", L), ("status", S), ("changed_at", TS),
        ("changed_by", S), ("received_at", TS),
    ),
    "platform_investors": _schema(
        ("investor_id", S), ("user_id", S), ("email", S), ("full_name", S), ("entity_id", S),
        ("country", S), ("created_at", TS), ("relationship_manager_id", S),
    ),
    "platform_entities": _schema(
        ("entity_id", S), ("entity_name", S), ("partner_id", S), ("entity_type", S), ("kyc_status", S),
    ),
    "platform_relationship_managers": _schema(
        ("rm_id", S), ("partner_id", S), ("name", S), ("email", S),
    ),
    "platform_partners": _schema(
        ("partner_id", S), ("partner_name", S), ("partner_type", S),
    ),
    "platform_fund_closes": _schema(
        ("close_id", S), ("fund_id", S), ("fund_name", S), ("partner_id", S), ("close_number", I),
        ("scheduled_close_date", DT), ("close_status", S), ("total_committed_aum", L),
    ),
    "country_reference": _schema(
        ("common_name", S), ("official_name", S), ("cca2", S), ("cca3", S), ("region", S),
        ("subregion", S), ("primary_timezone", S),
    ),
    "country_name_aliases": _schema(
        ("source_country_name", S), ("cca3", S),
    ),
    "sla_targets": _schema(
        ("region", S), ("priority", S), ("first_response_hours", D), ("resolution_hours", D),
    ),
    "country_market_sizes": _schema(
        ("cca3", S), ("as_of_year", I), ("addressable_investors", L),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Read where it is needed, and not part of the raw load.
SCHEMAS["platform_commitments"] = _schema(
    ("commitment_id", L), ("investor_id", S), ("close_id", S), ("committed_at", TS), ("amount", L), ("status", S),
)

# Declared maximum text lengths of the source schema, in characters.
ID_MAX_LENGTH = 36
NAME_COLUMNS = (
    "requester_name", "full_name", "entity_name", "partner_name", "name", "fund_name",
    "common_name", "official_name",
)
FIXED_MAX_LENGTHS = {
    "requester_email": 255, "email": 255, "partner_label": 255, "country": 255,
    "subject": 500, "tags": 500,
    "status": 50, "priority": 50, "entity_type": 50, "kyc_status": 50, "partner_type": 50,
    "close_status": 50,
    "cca2": 2, "cca3": 3, "region": 100, "subregion": 100, "primary_timezone": 20,
}
LENGTH_CHECKED_TABLES = (
    "freshdesk_tickets", "platform_investors", "platform_entities",
    "platform_relationship_managers", "platform_partners", "platform_fund_closes",
    "country_reference",
)


def max_length(column: str) -> int | None:
    """Declared maximum length of a raw text column, or None when it has none."""
    if column.endswith("_id") and column != "ticket_id":
        return ID_MAX_LENGTH
    if column in NAME_COLUMNS:
        return 255
    return FIXED_MAX_LENGTHS.get(column)
