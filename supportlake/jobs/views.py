"""The cleaned and enriched tables as SQL views, with a catalogue of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.warehouse import Warehouse
from .cleaning import (
    CLEAN_CLOSES_SQL, CLEAN_COUNTRIES_SQL, CLEAN_ENTITIES_SQL, CLEAN_INVESTORS_SQL, CLEAN_MANAGERS_SQL,
    CLEAN_PARTNERS_SQL, CLEAN_TICKETS_SQL,
)
from .linkage import (
    ENRICH_FUND_CLOSES_SQL, ENRICH_INVESTORS_SQL, RESOLVE_COUNTRIES_SQL, RESOLVE_TICKET_REQUESTERS_SQL,
)


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """(view_name, column_name, row_count, null_count) for each column, from one pass over the rows.

    A table without rows still has a row for each column, with counts of 0.
    """
    counted = df.agg(F.count(F.lit(1)).alias("row_count"),
                     F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(F.col(f"`{c}`")).alias("filled"))
                               for c in df.columns]).alias("columns"))
    return (counted.select(F.lit(name).alias("view_name"), "row_count", F.inline("columns"))
                   .select("view_name", "column_name", "row_count",
                           (F.col("row_count") - F.col("filled")).alias("null_count")))


def publish_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the eleven cleaned and enriched tables as views of the session, and profile them by name.

    Analysts can go on querying the views in SQL afterwards; they read the raw
    sources anew each time.
    """
    names = Warehouse(spark, root).register_views()
    return reduce(DataFrame.unionByName, [column_profile(spark.table(name), name) for name in names])


def _profile_sql(view: str, sql: str) -> str:
    """One row per column of a statement; DuckDB lists the columns itself."""
    return f"""
SELECT '{view}' AS view_name, name AS column_name, any_value(n) AS row_count, any_value(n) - count(v) AS null_count
FROM (SELECT (SELECT count(*) FROM ({sql})) AS n, name, v
      FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({sql})) UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(*))))
GROUP BY name"""


PUBLISH_SQL_VIEWS_SQL = " UNION ALL ".join(_profile_sql(view, sql) for view, sql in (
    ("stg_freshdesk_tickets", CLEAN_TICKETS_SQL),
    ("stg_platform_investors", CLEAN_INVESTORS_SQL),
    ("stg_platform_entities", CLEAN_ENTITIES_SQL),
    ("stg_platform_partners", CLEAN_PARTNERS_SQL),
    ("stg_platform_relationship_managers", CLEAN_MANAGERS_SQL),
    ("stg_platform_fund_closes", CLEAN_CLOSES_SQL),
    ("stg_seed_countries", CLEAN_COUNTRIES_SQL),
    ("int_investor_entity_enriched", ENRICH_INVESTORS_SQL),
    ("int_fund_close_commitments", ENRICH_FUND_CLOSES_SQL),
    ("int_country_resolved", RESOLVE_COUNTRIES_SQL),
    ("int_ticket_requester_resolved", RESOLVE_TICKET_REQUESTERS_SQL)))
