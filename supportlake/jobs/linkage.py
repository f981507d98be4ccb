"""Enrichment and resolution jobs: investors, closes, countries, requesters, labels, closes near tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.marts import CLOSE_PAYLOAD, nearest_closes
from ..plans.warehouse import Warehouse
from .shared_sql import (
    ANALYSIS_PIPELINE_SQL, CLEAN_TABLES_SQL, COUNTRIES_SQL, LABELS_SQL, PIPELINE_SQL, REQUESTERS_SQL,
    statement,
)


def enrich_investors(spark: SparkSession, root: str) -> DataFrame:
    """Each clean investor with its entity and that entity's partner."""
    return Warehouse(spark, root).enriched_investors


def enrich_fund_closes(spark: SparkSession, root: str) -> DataFrame:
    """Each clean fund close with its partner's name."""
    return Warehouse(spark, root).enriched_closes


def resolve_countries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct investor country texts mapped to a country code, with the step that found it."""
    return Warehouse(spark, root).resolved_countries


def resolve_ticket_requesters(spark: SparkSession, root: str) -> DataFrame:
    """Each clean ticket linked to at most one investor by email, manager email, then name."""
    return Warehouse(spark, root).requesters


def match_partner_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct typed partner label with its best-matching partner."""
    return Warehouse(spark, root).label_matches


def nearest_fund_close(spark: SparkSession, root: str) -> DataFrame:
    """Each resolved ticket with a partner, joined to the partner's nearest close within 30 days."""
    w = Warehouse(spark, root)
    rows = w.fact_table.where(F.col("investor_id").isNotNull() & F.col("partner_id").isNotNull())
    near = nearest_closes(rows, w.closes)
    return near.select("ticket_id", "close_id", "fund_name", "scheduled_close_date", "days_to_close",
                       *[c for c in CLOSE_PAYLOAD if c != "fund_name"])


ENRICH_INVESTORS_SQL = statement(*PIPELINE_SQL, """
SELECT investor_id, user_id, email, full_name, country, created_at, relationship_manager_id, entity_id,
       entity_name, entity_type, kyc_status, partner_id, partner_name, partner_type FROM einv""")

ENRICH_FUND_CLOSES_SQL = statement(CLEAN_TABLES_SQL, """
SELECT c.close_id, c.fund_id, c.fund_name, c.partner_id, p.partner_name, c.close_number,
       c.scheduled_close_date, c.close_status, c.total_committed_aum
FROM cls c LEFT JOIN prt p ON p.partner_id = c.partner_id""")

RESOLVE_COUNTRIES_SQL = statement(CLEAN_TABLES_SQL, COUNTRIES_SQL, "SELECT * FROM rc")

RESOLVE_TICKET_REQUESTERS_SQL = statement(CLEAN_TABLES_SQL, REQUESTERS_SQL, """
SELECT ticket_id, requester_email, requester_name, subject, status, priority, created_at, resolved_at, tags,
       primary_topic, topic_category, partner_label, resolution_hours, requester_type, resolution_method,
       has_relationship_manager, resolved_investor_id, resolved_entity_id FROM req""")

MATCH_PARTNER_LABELS_SQL = statement(CLEAN_TABLES_SQL, LABELS_SQL, "SELECT * FROM lm")

NEAREST_FUND_CLOSE_SQL = statement(*ANALYSIS_PIPELINE_SQL, """
SELECT n.ticket_id, n.close_id, n.fund_name, n.scheduled_close_date, n.days_to_close, n.total_committed_aum,
       n.close_status, n.close_number
FROM near n JOIN fact f ON f.ticket_id = n.ticket_id WHERE f.partner_id IS NOT NULL""")
