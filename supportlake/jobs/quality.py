"""Data-quality check jobs, the full quality run, and resolution summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import run_dir, write_text
from ..plans import checks
from ..plans.checks import Models
from ..plans.incremental import MartPaths, build_analysis, build_fact
from ..plans import marts
from ..plans.intermediate import resolve_requesters
from ..plans.marts import ANALYSIS_KEYS
from ..plans.warehouse import Warehouse
from ..sources.schemas import LENGTH_CHECKED_TABLES, SCHEMAS, max_length
from .shared_sql import (
    ANALYSIS_PIPELINE_SQL, CLEAN_TABLES_SQL, COUNTRIES_SQL, PIPELINE_SQL, REQUESTERS_SQL, statement,
)


def lazy_models(w: Warehouse, fact_columns: Sequence[str] = (), analysis_columns: Sequence[str] = ()) -> Models:
    """The six checked models over the raw sources; of the marts, only the keys and the columns that are checked."""
    fact = w.fact_columns(*dict.fromkeys([*ANALYSIS_KEYS, *fact_columns]))
    return Models(w.resolved_countries, w.enriched_investors, w.enriched_closes, w.requesters, fact,
                  w.analysis_columns("ticket_id", *analysis_columns, fact=fact))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated non-NULL values in the key columns of the built models."""
    return checks.unique_keys(lazy_models(Warehouse(spark, root)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the required columns of the built models."""
    return checks.not_null(lazy_models(Warehouse(spark, root), checks.REQUIRED_FACT_COLUMNS))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted lists of the categorical columns."""
    return checks.accepted_values(lazy_models(Warehouse(spark, root), checks.LISTED_FACT_COLUMNS))


def check_priority_values(spark: SparkSession, root: str) -> DataFrame:
    """Fact priorities outside low/medium/high/urgent, NULL included."""
    return checks.priority_values(Warehouse(spark, root).fact)


def check_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Numeric values of the marts outside their inclusive ranges, with severity."""
    ranges = [column for column, *_ in checks.ANALYSIS_RANGES]
    return checks.value_ranges(lazy_models(Warehouse(spark, root), ["resolution_hours"], ranges))


def check_country_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Investor country texts that no resolution step mapped to a code."""
    w = Warehouse(spark, root)
    return checks.country_coverage(w.resolved_countries, w.investors)


def check_identity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """One row when fewer than 90% of tickets are linked to an investor."""
    return checks.identity_coverage(Warehouse(spark, root).fact)


def check_fact_grain(spark: SparkSession, root: str) -> DataFrame:
    """One row when the fact's row count differs from the distinct source tickets."""
    w = Warehouse(spark, root)
    return checks.fact_grain(w.sources.tickets, w.fact_table)


def check_analysis_grain(spark: SparkSession, root: str) -> DataFrame:
    """One row when the analysis table's row count differs from the resolved fact rows."""
    w = Warehouse(spark, root)
    return checks.analysis_grain(w.fact_table, w.analysis_table)


def check_resolution_order(spark: SparkSession, root: str) -> DataFrame:
    """Tickets resolved before they were created."""
    return checks.resolution_order(Warehouse(spark, root).fact)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references between the cleaned master tables."""
    w = Warehouse(spark, root)
    return checks.foreign_keys(w.investors, w.entities, w.managers, w.partners, w.closes)


def check_string_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Raw text values longer than the declared maximum lengths."""
    return checks.string_lengths(Warehouse(spark, root).sources)


def run_data_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    """Build both marts, run every check over the stored tables, store failures, report per check.

    One pass over each table picks out the rows that fail a check of single rows.
    The run folder gets a ``run_status`` marker holding ``pass`` or ``fail``.
    """
    w = Warehouse(spark, root)
    out = run_dir(spark, "quality")
    paths = MartPaths(out)
    fact = build_fact(w, paths)
    analysis = build_analysis(w, paths)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    requesters = resolve_requesters(w.tickets, w.investors, w.managers, matches=w.kept_matches)
    m = Models(stored(w.resolved_countries, "countries"), w.enriched_investors.select("investor_id"), w.enriched_closes.select("close_id"),
               stored(requesters.select("ticket_id", "requester_type"), "requesters"), fact, analysis)
    few = Models(**{name: stored(df, f"suspects/{name}") for name, df in vars(checks.suspects(m)).items()})
    results = {
        "check_unique_keys": checks.unique_keys(m),
        "check_not_null": checks.not_null(few),
        "check_accepted_values": checks.accepted_values(few),
        "check_priority_values": checks.priority_values(few.build_ticket_fact),
        "check_value_ranges": checks.value_ranges(few),
        "check_country_coverage": checks.country_coverage(m.resolve_countries, w.investors),
        "check_identity_coverage": checks.identity_coverage(fact),
        "check_fact_grain": checks.fact_grain(w.sources.tickets, fact),
        "check_analysis_grain": checks.analysis_grain(fact, analysis),
        "check_resolution_order": checks.resolution_order(few.build_ticket_fact),
    }
    parts = []
    for name, df in results.items():
        path = f"{out}/failures/{name}"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        if name == "check_value_ranges":
            counts = stored.agg(F.count_if(F.col("severity") == "error").alias("failing_rows"),
                                F.count_if(F.col("severity") == "warn").alias("warnings"))
        else:
            counts = stored.agg(F.count(F.lit(1)).alias("failing_rows"), F.lit(0).alias("warnings"))
        parts.append(counts.select(F.lit(name).alias("check_name"),
                                   F.col("failing_rows").cast("long"), F.col("warnings").cast("long")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("fail"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    stored_report = spark.read.parquet(f"{out}/report")
    failed = stored_report.where(F.col("status") == "fail").limit(1).count() > 0
    write_text(spark, f"{out}/run_status", "fail" if failed else "pass")
    return stored_report


def identity_resolution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and share of all tickets per resolution method."""
    per = Warehouse(spark, root).requesters.groupBy("resolution_method").agg(F.count(F.lit(1)).alias("tickets"))
    return per.withColumn("share", F.col("tickets") / F.sum("tickets").over(Window.partitionBy()))


def partner_attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tickets per partner source (foreign_key, label, none), resolved tickets and share."""
    w = Warehouse(spark, root)
    fact = marts.ticket_fact(w.tickets, w.investors, w.entities, w.partners, w.managers, with_source=True,
                             labels=w.label_matches)
    per = fact.groupBy(F.col("partner_source").alias("source")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count("investor_id").alias("resolved_tickets"))
    return per.withColumn("share", F.col("tickets") / F.sum("tickets").over(Window.partitionBy()))


def country_resolution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct texts and distinct investors per country match method."""
    w = Warehouse(spark, root)
    inv = w.investors.select(F.trim("country").alias("source_country_name"), "investor_id")
    per_text = w.resolved_countries.join(inv, "source_country_name", "left")
    return per_text.groupBy("match_method").agg(
        F.countDistinct("source_country_name").alias("texts"), F.countDistinct("investor_id").alias("investors"))


ENRICH_CLOSES_SQL = """
ecls AS (
  SELECT c.close_id, c.fund_id, c.fund_name, c.partner_id, p.partner_name, c.close_number,
         c.scheduled_close_date, c.close_status, c.total_committed_aum
  FROM cls c LEFT JOIN prt p ON p.partner_id = c.partner_id
)
"""
_MODELS_SQL = ANALYSIS_PIPELINE_SQL + (ENRICH_CLOSES_SQL,)
_KEYS = [("resolve_countries", "rc", "source_country_name"), ("enrich_investors", "einv", "investor_id"),
         ("enrich_fund_closes", "ecls", "close_id"), ("resolve_ticket_requesters", "req", "ticket_id"),
         ]

CHECK_UNIQUE_KEYS_SQL = statement(*_MODELS_SQL, " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for m, t, c in _KEYS))

CHECK_NOT_NULL_SQL = statement(*_MODELS_SQL, "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for m, t, c in _KEYS + [
                            ]) + ") WHERE null_rows > 0")

CHECK_ACCEPTED_VALUES_SQL = statement(*_MODELS_SQL, " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, {c} AS bad_value, count(*) AS bad_rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for m, t, c, vals in [
        ("resolve_ticket_requesters", "req", "requester_type", checks.REQUESTER_TYPES),
        ("resolve_countries", "rc", "match_method", checks.MATCH_METHODS)]))

CHECK_PRIORITY_VALUES_SQL = statement(*PIPELINE_SQL, """
SELECT priority, count(*) AS bad_rows FROM fact
WHERE priority IS NULL OR priority NOT IN ('low', 'medium', 'high', 'urgent') GROUP BY priority""")

CHECK_VALUE_RANGES_SQL = statement(*_MODELS_SQL, """
SELECT 'build_ticket_fact' AS model, 'resolution_hours' AS column_name, ticket_id,
       CAST(resolution_hours AS DOUBLE) AS value, 'error' AS severity
FROM fact WHERE resolution_hours < 0 OR resolution_hours > 8760
UNION ALL
SELECT 'build_ticket_analysis', 'investor_timezone_offset_hours', ticket_id,
       CAST(investor_timezone_offset_hours AS DOUBLE), 'error'
FROM obt WHERE investor_timezone_offset_hours < -12 OR investor_timezone_offset_hours > 14
UNION ALL
SELECT 'build_ticket_analysis', 'ticket_created_local_hour', ticket_id, CAST(ticket_created_local_hour AS DOUBLE), 'error'
FROM obt WHERE ticket_created_local_hour < 0 OR ticket_created_local_hour > 23
UNION ALL
SELECT 'build_ticket_analysis', 'investor_lifetime_ticket_count', ticket_id,
       CAST(investor_lifetime_ticket_count AS DOUBLE), 'warn'
FROM obt WHERE investor_lifetime_ticket_count < 0""")

CHECK_COUNTRY_COVERAGE_SQL = statement(CLEAN_TABLES_SQL, COUNTRIES_SQL, """
SELECT rc.source_country_name, count(DISTINCT i.investor_id) AS investors
FROM rc LEFT JOIN inv i ON trim(i.country, ' ') = rc.source_country_name
WHERE rc.match_method = 'unresolved' GROUP BY rc.source_country_name""")

CHECK_IDENTITY_COVERAGE_SQL = statement(*PIPELINE_SQL, """
SELECT total_tickets, resolved_tickets, resolved_pct FROM (
  SELECT count(*) AS total_tickets, count(*) FILTER (WHERE requester_type = 'investor') AS resolved_tickets,
         CASE WHEN count(*) > 0
              THEN ((count(*) FILTER (WHERE requester_type = 'investor') * 2000 + count(*)) // (count(*) * 2)) / 10.0
         END AS resolved_pct
  FROM fact) WHERE resolved_pct IS NULL OR resolved_pct < 90.0""")

CHECK_FACT_GRAIN_SQL = statement(*PIPELINE_SQL, """
SELECT s.n AS source_tickets, f.n AS fact_rows, f.n - s.n AS delta
FROM (SELECT count(DISTINCT ticket_id) AS n FROM freshdesk_tickets) s, (SELECT count(*) AS n FROM fact) f
WHERE f.n <> s.n""")

CHECK_ANALYSIS_GRAIN_SQL = statement(*ANALYSIS_PIPELINE_SQL, """
SELECT f.n AS fact_resolved_rows, o.n AS analysis_rows, o.n - f.n AS delta
FROM (SELECT count(*) AS n FROM fact WHERE investor_id IS NOT NULL) f, (SELECT count(*) AS n FROM obt) o
WHERE o.n <> f.n""")

CHECK_RESOLUTION_ORDER_SQL = statement(*PIPELINE_SQL, """
SELECT ticket_id, created_at, resolved_at FROM fact WHERE resolved_at IS NOT NULL AND resolved_at < created_at""")

CHECK_FOREIGN_KEYS_SQL = statement(CLEAN_TABLES_SQL, """
SELECT 'investors.entity_id' AS relation, investor_id AS child_key, entity_id AS missing_value FROM inv
WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT entity_id FROM ent WHERE entity_id IS NOT NULL)
UNION ALL
SELECT 'investors.relationship_manager_id', investor_id, relationship_manager_id FROM inv
WHERE relationship_manager_id IS NOT NULL
  AND relationship_manager_id NOT IN (SELECT rm_id FROM mgr WHERE rm_id IS NOT NULL)
UNION ALL
SELECT 'entities.partner_id', entity_id, partner_id FROM ent
WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM prt WHERE partner_id IS NOT NULL)
UNION ALL
SELECT 'relationship_managers.partner_id', rm_id, partner_id FROM mgr
WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM prt WHERE partner_id IS NOT NULL)
UNION ALL
SELECT 'fund_closes.partner_id', close_id, partner_id FROM cls
WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM prt WHERE partner_id IS NOT NULL)""")


def _length_sql() -> str:
    parts = []
    for t in LENGTH_CHECKED_TABLES:
        first = SCHEMAS[t].fields[0].name
        for f in SCHEMAS[t].fields:
            n = max_length(f.name)
            if f.dataType.simpleString() == "string" and n is not None:
                parts.append(f"SELECT DISTINCT '{t}' AS table_name, '{f.name}' AS column_name, "
                             f"CAST({first} AS VARCHAR) AS row_key, CAST(length({f.name}) AS INTEGER) AS length "
                             f"FROM {t} WHERE length({f.name}) > {n}")
    return " UNION ALL ".join(parts)


CHECK_STRING_LENGTHS_SQL = _length_sql()

IDENTITY_RESOLUTION_SUMMARY_SQL = statement(CLEAN_TABLES_SQL, REQUESTERS_SQL, """
SELECT resolution_method, count(*) AS tickets, count(*) / sum(count(*)) OVER () AS share
FROM req GROUP BY resolution_method""")

PARTNER_ATTRIBUTION_SUMMARY_SQL = statement(*PIPELINE_SQL, """
SELECT partner_source AS source, count(*) AS tickets, count(investor_id) AS resolved_tickets,
       count(*) / sum(count(*)) OVER () AS share
FROM fact GROUP BY partner_source""")

COUNTRY_RESOLUTION_SUMMARY_SQL = statement(CLEAN_TABLES_SQL, COUNTRIES_SQL, """
SELECT rc.match_method, count(DISTINCT rc.source_country_name) AS texts, count(DISTINCT i.investor_id) AS investors
FROM rc LEFT JOIN inv i ON trim(i.country, ' ') = rc.source_country_name GROUP BY rc.match_method""")

