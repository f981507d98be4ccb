"""The ticket fact table and the wide analysis table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import day_name, is_weekend, local_hour, month_name
from ..operators.joins import left_join_spreading_nulls
from ..operators.ranking import best_per_group, rank_within_groups
from ..operators.temporal import nearest_event
from .intermediate import enrich_investors, partner_label_matches, resolve_requesters

FACT_COLUMNS = (
    "ticket_id", "created_date_key", "investor_id", "entity_id", "partner_id", "requester_type",
    "resolution_method", "has_relationship_manager", "requester_email", "requester_name",
    "investor_name", "country", "entity_name", "entity_type", "kyc_status", "partner_name",
    "partner_type", "subject", "status", "priority", "created_at", "resolved_at", "tags",
    "primary_topic", "topic_category", "partner_label", "resolution_hours",
)

ANALYSIS_COLUMNS = (
    "ticket_id", "requester_email", "requester_name", "subject", "status", "priority", "tags",
    "primary_topic", "topic_category", "partner_label", "created_at", "resolved_at",
    "resolution_hours", "investor_id", "investor_name", "investor_country_raw", "entity_id",
    "entity_name", "entity_type", "kyc_status", "partner_id", "partner_name", "partner_type",
    "requester_type", "resolution_method", "has_relationship_manager", "place_id", "country_code",
    "investor_country", "investor_region", "investor_subregion", "investor_timezone",
    "investor_timezone_offset_hours", "ticket_created_local_hour", "fund_name",
    "scheduled_close_date", "days_to_close", "total_committed_aum", "close_status", "close_number",
    "created_day_of_week", "created_month", "created_month_name", "created_quarter", "created_year",
    "created_on_weekend", "investor_lifetime_ticket_count", "is_repeat_investor",
    "ticket_rank_for_investor",
)

# Columns of the fact table from which the analysis table finds places, closes and histories.
ANALYSIS_KEYS = ("ticket_id", "investor_id", "partner_id", "country", "created_at")

CLOSE_PAYLOAD = ("fund_name", "total_committed_aum", "close_status", "close_number")
CLOSE_COLUMNS = ("scheduled_close_date", "days_to_close", *CLOSE_PAYLOAD)
# Columns of the analysis table that take a shuffle of the tickets to find.
FOUND_COLUMNS = (*CLOSE_COLUMNS, "investor_lifetime_ticket_count", "is_repeat_investor", "ticket_rank_for_investor")


def investor_details(investors: DataFrame, entities: DataFrame, partners: DataFrame) -> DataFrame:
    """What the fact table takes from a ticket's investor, by investor_id."""
    return enrich_investors(investors, entities, partners).select(
        "investor_id", F.col("full_name").alias("investor_name"), "country",
        F.col("entity_id").alias("_entity_id"), "entity_name", "entity_type", "kyc_status",
        F.col("partner_id").alias("_chain_pid"), F.col("partner_name").alias("_chain_pname"),
        "partner_type")


def ticket_fact(tickets: DataFrame, investors: DataFrame, entities: DataFrame, partners: DataFrame,
                managers: DataFrame, with_source: bool = False, labels: DataFrame | None = None,
                senders: DataFrame | None = None, matches: DataFrame | None = None) -> DataFrame:
    """Every clean ticket with its investor, entity and partner attribution.

    The partner comes from the investor's entity chain when that gives a
    partner_id (even a dangling one); otherwise from the ticket's typed label.
    partner_type only ever comes from the chain. With ``with_source``, adds
    ``partner_source``: foreign_key, label or none. ``labels`` may pass
    precomputed label matches (any superset of the tickets' labels), and ``senders``
    the clean emails and names (any superset of the tickets'), or ``matches`` their
    investors, as found by ``match_senders`` with ``investor_details``.
    """
    inv = investor_details(investors, entities, partners)
    resolved = resolve_requesters(tickets, investors, managers, senders, details=inv, matches=matches)
    labels = (labels if labels is not None else partner_label_matches(tickets, partners)).select(
        "partner_label", F.col("partner_id").alias("_label_pid"), F.col("partner_name").alias("_label_pname"))
    j = left_join_spreading_nulls(resolved, labels, "partner_label")
    chain = F.col("_chain_pid").isNotNull()
    cols = {
        "created_date_key": F.to_date("created_at"),
        "investor_id": F.col("resolved_investor_id"),
        "entity_id": F.col("_entity_id"),
        "partner_id": F.when(chain, F.col("_chain_pid")).otherwise(F.col("_label_pid")),
        "partner_name": F.when(chain, F.col("_chain_pname")).otherwise(F.col("_label_pname")),
    }
    out = j.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in FACT_COLUMNS],
                   *([F.when(chain, "foreign_key").when(F.col("_label_pid").isNotNull(), "label")
                      .otherwise("none").alias("partner_source")] if with_source else []))
    return out


def _geography(countries: DataFrame) -> DataFrame:
    """One clean country row per code, columns named as in the analysis table."""
    one = best_per_group(countries, ["cca3"],
                         [F.col("common_name"), F.col("official_name"), F.col("cca2")],
                         ["cca2", "common_name", "region", "subregion", "primary_timezone",
                          "timezone_offset_hours"])
    return one.select(
        F.col("cca3").alias("place_id"), F.col("cca2").alias("country_code"),
        F.col("common_name").alias("investor_country"), F.col("region").alias("investor_region"),
        F.col("subregion").alias("investor_subregion"), F.col("primary_timezone").alias("investor_timezone"),
        F.col("timezone_offset_hours").alias("investor_timezone_offset_hours"))


def investor_places(investors: DataFrame, resolved_countries: DataFrame, countries: DataFrame) -> DataFrame:
    """(investor_id, and the columns of the country that the investor's country text stands for)."""
    text = resolved_countries.select(F.col("source_country_name").alias("country"), "place_id")
    return (investors.select("investor_id", "country").join(text, "country").drop("country")
                     .join(_geography(countries), "place_id"))


def closes_by_day(fact_rows: DataFrame, closes: DataFrame, tolerance_days: int = 30) -> DataFrame:
    """The nearest close for each partner and creation date (``_day``) of the fact rows, where one is within the tolerance."""
    days = fact_rows.where(F.col("partner_id").isNotNull()).select("partner_id", F.to_date("created_at").alias("_day"))
    return nearest_event(days, ["partner_id"], "_day", closes, "scheduled_close_date", "close_id",
                         list(CLOSE_PAYLOAD), tolerance_days, "days_to_close")


def nearest_closes(fact_rows: DataFrame, closes: DataFrame, tolerance_days: int = 30) -> DataFrame:
    """Per fact row with a partner: the partner's nearest close within the tolerance.

    Returns ticket_id, close_id, days_to_close, scheduled_close_date and the close payload.
    """
    anchors = (fact_rows.where(F.col("partner_id").isNotNull())
                        .select("ticket_id", "partner_id", F.to_date("created_at").alias("_day")))
    return anchors.join(closes_by_day(fact_rows, closes, tolerance_days), ["partner_id", "_day"]).drop("_day")


def history_features(rows: DataFrame, cumulative_by_day: bool = False) -> DataFrame:
    """Per resolved row: rank by (created_at, ticket_id) and lifetime count within its investor.

    ``rows`` holds every row that counts (the investor's whole history). With
    ``cumulative_by_day`` the count covers only rows created on or before the
    row's own creation date. Returns ticket_id, investor_lifetime_ticket_count,
    ticket_rank_for_investor.
    """
    base = rows.select("ticket_id", "investor_id", "created_at")
    ranked = rank_within_groups(base, ["investor_id"], [F.col("created_at"), F.col("ticket_id")],
                                name="ticket_rank_for_investor", size_name="_total")
    if not cumulative_by_day:
        return ranked.select("ticket_id", F.col("_total").alias("investor_lifetime_ticket_count"),
                             "ticket_rank_for_investor")
    ranked = ranked.withColumn("_day", F.to_date("created_at"))
    through_day = ranked.groupBy("investor_id", "_day").agg(
        F.max("ticket_rank_for_investor").alias("investor_lifetime_ticket_count"))
    return ranked.join(through_day, ["investor_id", "_day"]).select(
        "ticket_id", "investor_lifetime_ticket_count", "ticket_rank_for_investor")


def ticket_analysis(fact: DataFrame, resolved_countries: DataFrame, countries: DataFrame,
                    closes: DataFrame, only: DataFrame | None = None,
                    cumulative_by_day: bool = False, tolerance_days: int = 30,
                    history: DataFrame | None = None, columns: Sequence[str] = ANALYSIS_COLUMNS,
                    near: DataFrame | None = None) -> DataFrame:
    """Resolved fact rows with geography, local hour, nearest close, calendar and history.

    ``fact`` is the whole stored fact table: history features always look at
    every stored row of an investor. ``only`` (ticket_ids) limits the rows
    returned; their investors' full histories are still used. With ``history``
    (as from ``history_features``), ``fact`` needs only hold the rows returned. With
    ``columns``, only these are returned, and ``fact`` needs no others but ANALYSIS_KEYS. ``near`` may
    pass the ``closes_by_day`` of the fact rows. The fact is read by several branches,
    so pass a stored or checkpointed table rather than a lazy pipeline, which Spark
    would recompute once per branch.
    """
    resolved = fact.where(F.col("investor_id").isNotNull())
    rows = resolved if only is None else resolved.join(only.select("ticket_id"), "ticket_id", "left_semi")
    if history is None and only is None and not cumulative_by_day:
        rows = rank_within_groups(rows, ["investor_id"], [F.col("created_at"), F.col("ticket_id")],
                                  name="ticket_rank_for_investor", size_name="investor_lifetime_ticket_count")
    elif history is None:
        history = history_features(resolved if only is None else resolved.join(
            rows.select("investor_id").distinct(), "investor_id", "left_semi"), cumulative_by_day)

    place = resolved_countries.select(F.col("source_country_name").alias("country"), "place_id")
    a = (rows.join(place, "country", "left")
             .join(_geography(countries), "place_id", "left"))
    if set(columns) & set(CLOSE_COLUMNS):
        near = closes_by_day(rows, closes, tolerance_days) if near is None else near
        a = a.withColumn("_day", F.to_date("created_at")).join(near.drop("close_id"), ["partner_id", "_day"], "left")
    if history is not None:
        a = a.join(history, "ticket_id", "left")
    ts = F.col("created_at")
    derived = {
        "investor_country_raw": F.col("country"),
        "ticket_created_local_hour": local_hour(ts, "investor_timezone_offset_hours").cast("int"),
        "created_day_of_week": day_name(ts),
        "created_month": F.month(ts),
        "created_month_name": month_name(ts),
        "created_quarter": F.quarter(ts),
        "created_year": F.year(ts),
        "created_on_weekend": is_weekend(ts),
        "is_repeat_investor": F.col("investor_lifetime_ticket_count") > 1,
    }
    return a.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in columns])
