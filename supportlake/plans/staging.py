"""Cleaning of the raw sources.

Each function takes the raw DataFrame as received and returns the cleaned one.
Sources whose repeated rows are exact copies (tickets, investors) are
collapsed to one row per key; a dedupe on the key alone is enough because
copies are identical. Copies are few, so the rows are dealt by their key first: then
only the parts of a shuffle are sorted, which fit in memory, and never a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, normalise
from ..functions.timefmt import hours_between, utc_offset_hours
from ..functions.topics import primary_topic, topic_category

TICKET_COLUMNS = (
    "ticket_id", "requester_email", "requester_name", "subject", "status", "priority",
    "created_at", "resolved_at", "tags", "partner_label", "resolution_hours",
    "primary_topic", "topic_category",
)


def one_copy(rows: DataFrame, key: str) -> DataFrame:
    """One row of each key, where rows with equal keys are copies."""
    return rows.repartition(key).dropDuplicates([key])


def clean_tickets(raw: DataFrame) -> DataFrame:
    """One row per ticket_id with normalised text, resolution hours and topics."""
    return clean_ticket_copies(one_copy(raw, "ticket_id"))


def clean_ticket_copies(raw: DataFrame) -> DataFrame:
    """``clean_tickets`` with all copies of a ticket, for steps that remove them later."""
    return raw.select(
        "ticket_id",
        normalise("requester_email").alias("requester_email"),
        F.trim("requester_name").alias("requester_name"),
        F.trim("subject").alias("subject"),
        normalise("status").alias("status"),
        normalise("priority").alias("priority"),
        "created_at",
        "resolved_at",
        F.trim("tags").alias("tags"),
        blank_to_null("partner_label").alias("partner_label"),
        hours_between("created_at", "resolved_at").alias("resolution_hours"),
        primary_topic(F.trim("tags")).alias("primary_topic"),
        topic_category(F.trim("tags")).alias("topic_category"),
    )


def clean_senders(raw: DataFrame) -> DataFrame:
    """Email and name as in ``clean_tickets``, of each copy of a ticket: cheaper where copies do not matter."""
    return raw.select(normalise("requester_email").alias("requester_email"), F.trim("requester_name").alias("requester_name"))


def clean_investors(raw: DataFrame) -> DataFrame:
    """One row per investor_id; blank manager ids become NULL, other ids stay as stored."""
    t = one_copy(raw, "investor_id")
    rm = F.col("relationship_manager_id")
    return t.select(
        "investor_id",
        "user_id",
        normalise("email").alias("email"),
        F.trim("full_name").alias("full_name"),
        "entity_id",
        F.trim("country").alias("country"),
        "created_at",
        F.when(F.trim(rm) == "", F.lit(None).cast("string")).otherwise(rm).alias("relationship_manager_id"),
    )


def clean_entities(raw: DataFrame) -> DataFrame:
    return raw.select(
        "entity_id",
        F.trim("entity_name").alias("entity_name"),
        "partner_id",
        normalise("entity_type").alias("entity_type"),
        normalise("kyc_status").alias("kyc_status"),
    )


def clean_partners(raw: DataFrame) -> DataFrame:
    return raw.select(
        "partner_id",
        F.trim("partner_name").alias("partner_name"),
        normalise("partner_type").alias("partner_type"),
    )


def clean_managers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "rm_id",
        "partner_id",
        F.trim("name").alias("rm_name"),
        normalise("email").alias("email"),
    )


def clean_closes(raw: DataFrame) -> DataFrame:
    return raw.select(
        "close_id",
        "fund_id",
        F.trim("fund_name").alias("fund_name"),
        "partner_id",
        "close_number",
        "scheduled_close_date",
        normalise("close_status").alias("close_status"),
        "total_committed_aum",
    )


def clean_countries(raw: DataFrame) -> DataFrame:
    """Trimmed text, upper-cased codes, and the primary time zone as signed hours."""
    return raw.select(
        F.trim("common_name").alias("common_name"),
        F.trim("official_name").alias("official_name"),
        F.upper(F.trim("cca2")).alias("cca2"),
        F.upper(F.trim("cca3")).alias("cca3"),
        F.trim("region").alias("region"),
        F.trim("subregion").alias("subregion"),
        F.trim("primary_timezone").alias("primary_timezone"),
        utc_offset_hours(F.trim("primary_timezone")).alias("timezone_offset_hours"),
    )


def clean_status_events(raw: DataFrame) -> DataFrame:
    """Status-change events, one per change_id, with the status trimmed and lower-cased."""
    return one_copy(raw, "change_id").select(
        "change_id", "ticket_id", normalise("status").alias("status"),
        "changed_at", "changed_by", "received_at")
