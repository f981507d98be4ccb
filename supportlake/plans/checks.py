"""The data-quality checks of the built models, bound to the domain schema.

``Models`` names the six built models the checks look at. It can wrap lazy
DataFrames or stored tables read back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import quality as q
from ..sources.schemas import LENGTH_CHECKED_TABLES, SCHEMAS, max_length
from ..sources.raw import Sources
from ..functions.topics import CATEGORIES

PRIORITIES = ("low", "medium", "high", "urgent")
REQUESTER_TYPES = ("investor", "unresolved")
RESOLUTION_METHODS = ("email", "rm_email", "name", "unresolved")
MATCH_METHODS = ("common_name", "official_name", "fallback", "unresolved")
REQUIRED_FACT_COLUMNS = ["has_relationship_manager", "created_at"]
LISTED_FACT_COLUMNS = ["requester_type", "resolution_method", "topic_category"]
RESOLUTION_HOURS = (0, 8760)
# (column of the analysis table, least, most, severity)
ANALYSIS_RANGES = (("investor_timezone_offset_hours", -12, 14, "error"), ("ticket_created_local_hour", 0, 23, "error"),
                   ("investor_lifetime_ticket_count", 0, None, "warn"))


@dataclass
class Models:
    resolve_countries: DataFrame
    enrich_investors: DataFrame
    enrich_fund_closes: DataFrame
    resolve_ticket_requesters: DataFrame
    build_ticket_fact: DataFrame
    build_ticket_analysis: DataFrame

    def keys(self) -> list[tuple[str, DataFrame, str]]:
        return [
            ("resolve_countries", self.resolve_countries, "source_country_name"),
            ("enrich_investors", self.enrich_investors, "investor_id"),
            ("enrich_fund_closes", self.enrich_fund_closes, "close_id"),
            ("resolve_ticket_requesters", self.resolve_ticket_requesters, "ticket_id"),
            ("build_ticket_fact", self.build_ticket_fact, "ticket_id"),
            ("build_ticket_analysis", self.build_ticket_analysis, "ticket_id"),
        ]


def suspects(m: Models) -> Models:
    """The models with only those rows that could fail a check of single rows.

    These are few, so once stored they serve all such checks after one pass over
    each model. Checks of keys and of counts need the whole models.
    """
    def violating(df: DataFrame, nulls: list[str], outside: dict[str, tuple[str, ...]], ranges: dict[str, tuple[float, float | None]],
                  *more: Column) -> DataFrame:
        bad = [F.col(c).isNull() for c in nulls] + [~F.col(c).isin(*values) for c, values in outside.items()]
        bad += [F.col(c) < lo for c, (lo, _) in ranges.items()] + [F.col(c) > hi for c, (_, hi) in ranges.items() if hi is not None]
        return df.where(reduce(or_, [F.coalesce(b, F.lit(False)) for b in [*bad, *more]]))

    return Models(
        violating(m.resolve_countries, ["source_country_name"], {"match_method": MATCH_METHODS}, {}),
        violating(m.enrich_investors, ["investor_id"], {}, {}),
        violating(m.enrich_fund_closes, ["close_id"], {}, {}),
        violating(m.resolve_ticket_requesters, ["ticket_id"], {"requester_type": REQUESTER_TYPES}, {}),
        violating(m.build_ticket_fact, ["ticket_id", *REQUIRED_FACT_COLUMNS, "priority"],
                  {"requester_type": REQUESTER_TYPES, "resolution_method": RESOLUTION_METHODS, "topic_category": CATEGORIES, "priority": PRIORITIES},
                  {"resolution_hours": RESOLUTION_HOURS}, F.col("resolved_at") < F.col("created_at")),
        violating(m.build_ticket_analysis, ["ticket_id"], {}, {c: (lo, hi) for c, lo, hi, _ in ANALYSIS_RANGES}))


def unique_keys(m: Models) -> DataFrame:
    return q.duplicate_keys(m.keys())


def not_null(m: Models) -> DataFrame:
    required = {name: [col] for name, _, col in m.keys()}
    required["build_ticket_fact"] += REQUIRED_FACT_COLUMNS
    frames = {name: df for name, df, _ in m.keys()}
    return q.null_counts([(name, frames[name], cols) for name, cols in required.items()])


def accepted_values(m: Models) -> DataFrame:
    return q.unaccepted_values([
        ("resolve_ticket_requesters", m.resolve_ticket_requesters, "requester_type", REQUESTER_TYPES),
        ("build_ticket_fact", m.build_ticket_fact, "requester_type", REQUESTER_TYPES),
        ("build_ticket_fact", m.build_ticket_fact, "resolution_method", RESOLUTION_METHODS),
        ("build_ticket_fact", m.build_ticket_fact, "topic_category", CATEGORIES),
        ("resolve_countries", m.resolve_countries, "match_method", MATCH_METHODS),
    ])


def priority_values(fact: DataFrame) -> DataFrame:
    return q.values_outside(fact, "priority", PRIORITIES)


def value_ranges(m: Models) -> DataFrame:
    return q.out_of_range([
        ("build_ticket_fact", m.build_ticket_fact, "ticket_id", "resolution_hours", *RESOLUTION_HOURS, "error"),
        *[("build_ticket_analysis", m.build_ticket_analysis, "ticket_id", *check) for check in ANALYSIS_RANGES],
    ])


def country_coverage(resolved_countries: DataFrame, investors: DataFrame) -> DataFrame:
    """Unresolved country texts with the number of investors that wrote each."""
    bad = resolved_countries.where(F.col("match_method") == "unresolved").select("source_country_name")
    per_text = (investors.select(F.trim("country").alias("source_country_name"), "investor_id")
                         .groupBy("source_country_name").agg(F.countDistinct("investor_id").alias("investors")))
    return (bad.join(per_text, "source_country_name", "left")
               .select("source_country_name", F.coalesce("investors", F.lit(0)).cast("long").alias("investors")))


def identity_coverage(fact: DataFrame, min_pct: float = 90.0) -> DataFrame:
    out = q.coverage_shortfall(fact, F.col("requester_type") == "investor", min_pct)
    return out.select(F.col("total").alias("total_tickets"), F.col("matched").alias("resolved_tickets"),
                      F.col("pct").alias("resolved_pct"))


def fact_grain(raw_tickets: DataFrame, fact: DataFrame) -> DataFrame:
    out = q.count_mismatch(raw_tickets.select("ticket_id").distinct(), fact, "source_tickets", "fact_rows")
    return out.select("source_tickets", "fact_rows", "delta")


def analysis_grain(fact: DataFrame, analysis: DataFrame) -> DataFrame:
    out = q.count_mismatch(fact.where(F.col("investor_id").isNotNull()), analysis,
                           "fact_resolved_rows", "analysis_rows")
    return out.select("fact_resolved_rows", "analysis_rows", "delta")


def resolution_order(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("resolved_at").isNotNull() & (F.col("resolved_at") < F.col("created_at")))
                .select("ticket_id", "created_at", "resolved_at"))


def foreign_keys(investors: DataFrame, entities: DataFrame, managers: DataFrame, partners: DataFrame,
                 closes: DataFrame) -> DataFrame:
    return q.dangling_references([
        ("investors.entity_id", investors, "investor_id", "entity_id", entities, "entity_id"),
        ("investors.relationship_manager_id", investors, "investor_id", "relationship_manager_id", managers, "rm_id"),
        ("entities.partner_id", entities, "entity_id", "partner_id", partners, "partner_id"),
        ("relationship_managers.partner_id", managers, "rm_id", "partner_id", partners, "partner_id"),
        ("fund_closes.partner_id", closes, "close_id", "partner_id", partners, "partner_id"),
    ])


def string_lengths(sources: Sources) -> DataFrame:
    tables = []
    for name in LENGTH_CHECKED_TABLES:
        limits = {f.name: max_length(f.name) for f in SCHEMAS[name].fields
                  if f.dataType.simpleString() == "string" and max_length(f.name) is not None}
        tables.append((name, sources.raw(name), limits))
    return q.overlong_values(tables)
