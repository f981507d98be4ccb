"""Totals of tickets per investor and day, which add up to what reports and daily loads need.

A year of tickets of an investor is a few rows here, so features over an
investor's whole history and totals over years need not read every ticket again.
Running totals follow from the days' own numbers when they are read, so a
back-dated load corrects them by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("tickets", "compliance_tickets", "near_close_tickets", "resolved_tickets", "resolution_hours")


def month_bucket() -> Column:
    """Where a day's totals are stored: with the others of its month."""
    return F.year("activity_date") * 100 + F.month("activity_date")


def daily_totals(analysis: DataFrame) -> DataFrame:
    """One row per investor and creation date of the analysis table."""
    return analysis.groupBy("investor_id", F.to_date("created_at").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("topic_category") == "compliance").alias("compliance_tickets"),
        F.count("days_to_close").alias("near_close_tickets"),
        F.count("resolution_hours").alias("resolved_tickets"),
        F.coalesce(F.sum("resolution_hours"), F.lit(0.0)).alias("resolution_hours"))


def with_running_totals(totals: DataFrame) -> DataFrame:
    """The totals and ``tickets_to_date``: the investor's tickets created on or before that day."""
    so_far = Window.partitionBy("investor_id").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select("investor_id", "activity_date", *COUNTS, F.sum("tickets").over(so_far).alias("tickets_to_date"))


def history_from_totals(rows: DataFrame, other_days: DataFrame, cumulative_by_day: bool) -> DataFrame:
    """Rank and lifetime count of each ticket within its investor, from daily totals.

    ``rows`` holds all of the investors' tickets (ticket_id, investor_id, created_at)
    of some days, ``other_days`` the totals of all other days. With
    ``cumulative_by_day`` the count ends with the ticket's own day. Returns ticket_id,
    investor_lifetime_ticket_count and ticket_rank_for_investor.
    """
    within = Window.partitionBy("investor_id", "activity_date").orderBy("created_at", "ticket_id")
    ranked = rows.withColumn("activity_date", F.to_date("created_at")).withColumn("_rank", F.row_number().over(within))
    own = ranked.groupBy("investor_id", "activity_date").agg(F.count(F.lit(1)).alias("tickets"), F.lit(True).alias("_own"))
    known = other_days.select("investor_id", "activity_date", "tickets", F.lit(False).alias("_own")).join(
        own.select("investor_id").distinct(), "investor_id", "left_semi")
    days = own.unionByName(known)
    whole = Window.partitionBy("investor_id")
    so_far = whole.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    through = F.sum("tickets").over(so_far)
    days = days.select("investor_id", "activity_date", "_own", (through - F.col("tickets")).alias("_before"),
                       (through if cumulative_by_day else F.sum("tickets").over(whole)).alias("_count"))
    return ranked.join(days.where("_own"), ["investor_id", "activity_date"]).select(
        "ticket_id", F.col("_count").cast("long").alias("investor_lifetime_ticket_count"),
        (F.col("_before") + F.col("_rank")).cast("long").alias("ticket_rank_for_investor"))
