"""Binds the raw sources of one folder to the cleaned and derived tables.

Properties are lazy DataFrames: nothing runs until an action, and building a
property twice returns the same object. ``fact_table`` and
``analysis_table`` are the exception: they are stored in the shared
folder when first used, because most jobs read them from several branches
and would otherwise recompute the whole pipeline once per branch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import run_dir
from ..sources.raw import Sources, register_views
from ..sources.sinks import read_table
from . import intermediate, marts, staging


class Warehouse:
    """Tables of one data set. ``marts`` names a folder of stored marts, which are then read instead of built."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", marts: str | None = None):
        self.spark = spark
        self.stored = marts
        self.sources = Sources(spark, root, fmt)

    @cached_property
    def tickets(self) -> DataFrame:
        return staging.clean_tickets(self.sources.tickets)

    @cached_property
    def senders(self) -> DataFrame:
        return staging.clean_senders(self.sources.tickets)

    @cached_property
    def investors(self) -> DataFrame:
        return staging.clean_investors(self.sources.investors)

    @cached_property
    def entities(self) -> DataFrame:
        return staging.clean_entities(self.sources.entities)

    @cached_property
    def partners(self) -> DataFrame:
        return staging.clean_partners(self.sources.partners)

    @cached_property
    def managers(self) -> DataFrame:
        return staging.clean_managers(self.sources.managers)

    @cached_property
    def closes(self) -> DataFrame:
        return staging.clean_closes(self.sources.closes)

    @cached_property
    def countries(self) -> DataFrame:
        return staging.clean_countries(self.sources.countries)

    @cached_property
    def status_events(self) -> DataFrame:
        return staging.clean_status_events(self.sources.status_changes)

    @cached_property
    def enriched_investors(self) -> DataFrame:
        return intermediate.enrich_investors(self.investors, self.entities, self.partners)

    @cached_property
    def enriched_closes(self) -> DataFrame:
        return intermediate.enrich_closes(self.closes, self.partners)

    @cached_property
    def resolved_countries(self) -> DataFrame:
        return intermediate.resolve_countries(self.investors, self.countries, self.sources.aliases)

    @cached_property
    def requesters(self) -> DataFrame:
        return intermediate.resolve_requesters(self.tickets, self.investors, self.managers, self.senders)

    @cached_property
    def label_matches(self) -> DataFrame:
        return intermediate.partner_label_matches(self.sources.tickets, self.partners)

    def fact_from(self, tickets: DataFrame, with_source: bool = False, raw: DataFrame | None = None) -> DataFrame:
        """The fact rows of some clean tickets. ``raw`` may pass these tickets as received, to look up senders and labels in."""
        return marts.ticket_fact(tickets, self.investors, self.entities, self.partners, self.managers, with_source=with_source,
                                 labels=None if raw is None else intermediate.partner_label_matches(raw, self.partners),
                                 senders=None if raw is None else staging.clean_senders(raw))

    @cached_property
    def fact(self) -> DataFrame:
        return marts.ticket_fact(self.tickets, self.investors, self.entities, self.partners, self.managers,
                                 labels=self.label_matches, senders=self.senders)

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        """The rows as compressed columns in the shared folder. Spark then knows their size, and broadcasts them if they are few."""
        path = run_dir(self.spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def kept_label_matches(self) -> DataFrame:
        return self._kept(self.label_matches, "label-matches")

    @cached_property
    def kept_matches(self) -> DataFrame:
        """The investor of each sender of tickets, with what the fact table takes from investors."""
        details = marts.investor_details(self.investors, self.entities, self.partners)
        matches = self._kept(intermediate.match_senders(self.senders, self.investors, self.managers, details), "sender-matches")
        return matches.hint("merge")  # in memory they are many times larger than their files, so they are not to be broadcast

    @cached_property
    def kept_countries(self) -> DataFrame:
        return self._kept(self.resolved_countries, "resolved-countries")

    def full_fact(self) -> DataFrame:
        """``fact``, with the labels matched beforehand."""
        return marts.ticket_fact(self.tickets, self.investors, self.entities, self.partners, self.managers,
                                 labels=self.kept_label_matches, senders=self.senders)

    def fact_of_copies(self, raw: DataFrame | None = None) -> DataFrame:
        """A fact row for each copy of a raw ticket, for tables that keep one of them; of all tickets unless ``raw`` passes some."""
        return marts.ticket_fact(staging.clean_ticket_copies(self.sources.tickets if raw is None else raw), self.investors, self.entities,
                                 self.partners, self.managers, labels=self.kept_label_matches, matches=self.kept_matches)

    def fact_columns(self, *columns: str) -> DataFrame:
        """Some columns of the stored fact table, or else of a new one, of which only these are computed and stored."""
        if self.stored:
            return read_table(self.spark, f"{self.stored}/ticket_fact").select(*columns)
        return self._kept(self.full_fact().select(*columns), "fact-columns")

    def analysis_columns(self, *columns: str, fact: DataFrame | None = None) -> DataFrame:
        """Some columns of the analysis table, as ``fact_columns`` gives those of the fact table.

        ``fact`` may pass the columns needed of the fact table: ANALYSIS_KEYS and those asked for.
        """
        if self.stored:
            return read_table(self.spark, f"{self.stored}/ticket_analysis").select(*columns)
        if fact is None:
            fact = self.fact_columns(*[c for c in marts.FACT_COLUMNS if c in marts.ANALYSIS_KEYS or c in columns])
        return self._kept(self.analysis_from(fact, columns=columns), "analysis-columns")

    @cached_property
    def fact_table(self) -> DataFrame:
        """The stored fact table, or else a new one, computed and stored once."""
        return self.fact_columns(*marts.FACT_COLUMNS)

    @cached_property
    def analysis_table(self) -> DataFrame:
        """The stored analysis table, or else a new one over ``fact_table``, computed and stored once."""
        return self.analysis_columns(*marts.ANALYSIS_COLUMNS, fact=None if self.stored else self.fact_table)

    def analysis_from(self, fact: DataFrame, only: DataFrame | None = None, cumulative_by_day: bool = False,
                      history: DataFrame | None = None, columns: Sequence[str] = marts.ANALYSIS_COLUMNS) -> DataFrame:
        near = self._kept(marts.closes_by_day(fact, self.closes), "closes-by-day") if set(columns) & set(marts.CLOSE_COLUMNS) else None
        return marts.ticket_analysis(fact, self.kept_countries, self.countries, self.closes, only=only,
                                     cumulative_by_day=cumulative_by_day, history=history, columns=columns, near=near)

    @cached_property
    def located_tickets(self) -> DataFrame:
        """Linked tickets with their investor's region and UTC offset, without the rest of the analysis table.

        Columns: ticket_id, priority, created_at, investor_region, investor_timezone_offset_hours.
        """
        columns = ["ticket_id", "priority", "created_at", "investor_region", "investor_timezone_offset_hours"]
        if self.stored:
            return self.analysis_columns(*columns)
        linked = self.requesters.where(F.col("resolved_investor_id").isNotNull()).select(
            "ticket_id", "priority", "created_at", F.col("resolved_investor_id").alias("investor_id"))
        places = marts.investor_places(self.investors, self.resolved_countries, self.countries)
        return linked.join(places, "investor_id", "left").select(*columns)

    def register_views(self) -> list[str]:
        """Register the cleaned and enriched tables as temporary views; returns their names."""
        views = {
            "stg_freshdesk_tickets": self.tickets, "stg_platform_investors": self.investors,
            "stg_platform_entities": self.entities, "stg_platform_partners": self.partners,
            "stg_platform_relationship_managers": self.managers, "stg_platform_fund_closes": self.closes,
            "stg_seed_countries": self.countries, "int_investor_entity_enriched": self.enriched_investors,
            "int_fund_close_commitments": self.enriched_closes, "int_country_resolved": self.resolved_countries,
            "int_ticket_requester_resolved": self.requesters,
        }
        register_views(views)
        return list(views)
