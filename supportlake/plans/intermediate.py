"""Enrichment and resolution steps between staging and the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.countries import alias_code
from ..functions.text import blank_to_null, match_key, name_key
from ..operators.linkage import IdentityRule, join_identities, late_identities, lookup_first, match_identities, match_labels
from ..operators.ranking import latest_first

REQUESTER_TICKET_COLUMNS = (
    "ticket_id", "requester_email", "requester_name", "subject", "status", "priority", "created_at",
    "resolved_at", "tags", "primary_topic", "topic_category", "partner_label", "resolution_hours",
)
REQUESTER_COLUMNS = REQUESTER_TICKET_COLUMNS + (
    "requester_type", "resolution_method", "has_relationship_manager",
    "resolved_investor_id", "resolved_entity_id",
)


def enrich_investors(investors: DataFrame, entities: DataFrame, partners: DataFrame) -> DataFrame:
    """Clean investors with their entity and that entity's partner (left joins on exact ids)."""
    ent = entities.select("entity_id", F.col("entity_id").alias("_eid"), "entity_name", "entity_type",
                          "kyc_status", "partner_id")
    inv = investors.join(ent, "entity_id", "left")
    out = inv.join(partners.select("partner_id", "partner_name", "partner_type"), "partner_id", "left")
    return out.select(
        "investor_id", "user_id", "email", "full_name", "country", "created_at",
        "relationship_manager_id", F.col("_eid").alias("entity_id"), "entity_name", "entity_type",
        "kyc_status", "partner_id", "partner_name", "partner_type",
    )


def enrich_closes(closes: DataFrame, partners: DataFrame) -> DataFrame:
    out = closes.join(partners.select("partner_id", "partner_name"), "partner_id", "left")
    return out.select("close_id", "fund_id", "fund_name", "partner_id", "partner_name", "close_number",
                      "scheduled_close_date", "close_status", "total_committed_aum")


def resolve_countries(investors: DataFrame, countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct trimmed country texts -> (place_id, match_method).

    Waterfall: common name, official name, alias rules then the alias table,
    else unresolved. Names compare after lower-casing; when a step offers
    several codes the lowest wins. Distinctness is case-sensitive.
    """
    texts = (investors.select(F.trim("country").alias("source_country_name"))
                      .where(F.col("source_country_name").isNotNull() & (F.col("source_country_name") != ""))
                      .distinct())
    code = F.upper(F.trim("cca3"))
    common = lookup_first(texts, "source_country_name", countries, F.trim("common_name"), code, "_common")
    official = lookup_first(texts, "source_country_name", countries, F.trim("official_name"), code, "_official")
    alias_table = lookup_first(texts, "source_country_name", aliases, F.trim("source_country_name"), code, "_alias")
    out = (texts.join(common, "source_country_name", "left")
                .join(official, "source_country_name", "left")
                .join(alias_table, "source_country_name", "left")
                .withColumn("_rule", alias_code("source_country_name")))
    fallback = F.coalesce("_rule", "_alias")
    return out.select(
        "source_country_name",
        F.coalesce("_common", "_official", fallback).alias("place_id"),
        F.when(F.col("_common").isNotNull(), "common_name")
         .when(F.col("_official").isNotNull(), "official_name")
         .when(fallback.isNotNull(), "fallback")
         .otherwise("unresolved").alias("match_method"),
    )


def _requester_matching(investors: DataFrame, managers: DataFrame) -> tuple[DataFrame, list[IdentityRule], list[Column]]:
    """Candidates, ordered rules and preference within a rule for linking requesters to investors."""
    cand = investors.join(
        managers.select(F.col("rm_id").alias("relationship_manager_id"), F.col("email").alias("_rm_email")),
        "relationship_manager_id", "left")
    sender = match_key("requester_email")
    rules = [
        IdentityRule("email", sender, match_key("email")),
        IdentityRule("rm_email", sender, match_key("_rm_email")),
        IdentityRule("name", name_key("requester_name"), match_key("full_name")),
    ]
    return cand, rules, [*latest_first("created_at"), F.col("investor_id")]


def match_senders(senders: DataFrame, investors: DataFrame, managers: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """The investor of each combination of email and name among the senders; see ``resolve_requesters``."""
    cand, rules, prefer = _requester_matching(investors, managers)
    return match_identities(senders, cand, rules, prefer, ["investor_id", "entity_id", "relationship_manager_id"], rule_col="_method", details=details)


def resolve_requesters(tickets: DataFrame, investors: DataFrame, managers: DataFrame, senders: DataFrame | None = None,
                       details: DataFrame | None = None, matches: DataFrame | None = None) -> DataFrame:
    """Clean tickets linked to one clean investor by email, manager email, then name.

    Within the winning rule the investor with the latest ``created_at`` wins
    (NULL counting as latest), then the lowest investor_id. Blank keys never match.
    ``senders`` may pass the tickets' clean emails and names (see ``staging.clean_senders``),
    and ``details`` more columns of the investors, by investor_id. ``matches`` may pass the
    result of ``match_senders`` with these details, which is then not computed again.
    """
    if matches is None:
        matches = match_senders(tickets if senders is None else senders, investors, managers, details)
    linked = join_identities(tickets, "ticket_id", _requester_matching(investors, managers)[1], matches)
    found = F.col("investor_id").isNotNull()
    return linked.select(
        *REQUESTER_TICKET_COLUMNS,
        F.when(found, "investor").otherwise("unresolved").alias("requester_type"),
        F.coalesce("_method", F.lit("unresolved")).alias("resolution_method"),
        (found & F.col("relationship_manager_id").isNotNull()).alias("has_relationship_manager"),
        F.col("investor_id").alias("resolved_investor_id"),
        F.col("entity_id").alias("resolved_entity_id"),
        *([] if details is None else [c for c in details.columns if c != "investor_id"]),
    )


def late_requesters(tickets: DataFrame, investors: DataFrame, managers: DataFrame) -> DataFrame:
    """Tickets that no investor known on their creation day matches, but a later profile does.

    Returns ticket_id, investor_id, resolution_method and days_late: the days from
    the ticket to that investor's profile.
    """
    cand, rules, prefer = _requester_matching(investors, managers)
    day = F.to_date("created_at")
    late = late_identities(tickets, "ticket_id", day, cand, day, rules, prefer, ["investor_id", "created_at"], "resolution_method", day_col="_day")
    return late.select(
        "ticket_id", "investor_id", "resolution_method", F.date_diff(F.to_date("created_at"), "_day").alias("days_late"))


def partner_label_matches(tickets: DataFrame, partners: DataFrame) -> DataFrame:
    """(partner_label, partner_id, partner_name) for each distinct clean label with a match.

    ``tickets`` may be raw or clean: only the distinct cleaned labels are used,
    and copies of a ticket carry the same label, so no dedupe is needed.
    """
    labels = tickets.select(blank_to_null("partner_label").alias("partner_label"))
    return match_labels(labels, "partner_label", partners, "partner_name", "partner_id")
