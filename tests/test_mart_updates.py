"""Marts kept up to date: late profiles, changed tickets and daily totals, against plain SQL and full builds."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff
from supportlake.plans import checks
from supportlake.plans.activity import with_running_totals
from supportlake.plans.incremental import  MartPaths, build_analysis, build_fact, load_tickets
from supportlake.plans.warehouse import Warehouse
from supportlake.sources.sinks import read_table, write_table

FACT = ["ticket_id", "investor_id", "partner_id", "resolution_method", "status", "created_at"]
ANALYSIS = ["ticket_id", "investor_id", "days_to_close", "investor_lifetime_ticket_count", "ticket_rank_for_investor"]


def stored(spark, path, columns):
    return {r[0]: tuple(r) for r in read_table(spark, path).select(*columns).collect()}


@pytest.fixture
def built(spark, tiny):
    w, paths = Warehouse(spark, tiny), MartPaths(tempfile.mkdtemp(prefix="marts-"))
    build_fact(w, paths)
    build_analysis(w, paths)
    return w, paths


def test_a_ticket_that_moves_to_another_day_moves_in_the_totals(spark, built):
    w, paths = built
    one = read_table(spark, paths.analysis).orderBy("ticket_id").first()
    moved = w.sources.tickets.where(F.col("ticket_id") == one.ticket_id).withColumn("created_at", F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz"))
    load_tickets(w, paths, moved)
    totals = with_running_totals(read_table(spark, paths.activity)).where(F.col("investor_id") == one.investor_id).orderBy("activity_date").collect()
    assert (totals[0].activity_date, totals[0].tickets_to_date) == (dt.date(2020, 1, 1), 1)
    assert totals[-1].tickets_to_date == one.investor_lifetime_ticket_count
    again = stored(spark, paths.analysis, ANALYSIS)[one.ticket_id]
    assert again[3:] == (one.investor_lifetime_ticket_count, 1)


def test_checks_of_single_rows_need_only_the_suspects(spark, built):
    w, paths = built
    odd = F.col("ticket_id") % 7
    fact = read_table(spark, paths.fact).withColumns({
        "priority": F.when(odd == 0, "none").when(odd != 1, F.col("priority")), "resolution_hours": F.when(odd == 2, -1.0).otherwise(F.col("resolution_hours")),
        "has_relationship_manager": F.when(odd != 3, F.col("has_relationship_manager")), "resolution_method": F.when(odd == 4, "luck").otherwise(F.col("resolution_method"))})
    analysis = read_table(spark, paths.analysis).withColumn("ticket_created_local_hour", F.when(odd == 5, 24).otherwise(F.col("ticket_created_local_hour")))
    m = checks.Models(w.resolved_countries, w.enriched_investors, w.enriched_closes, w.requesters, fact, analysis)
    few = checks.suspects(m)
    for check in (checks.not_null, checks.accepted_values, checks.value_ranges, lambda x: checks.priority_values(x.build_ticket_fact),
                  lambda x: checks.resolution_order(x.build_ticket_fact)):
        want = sorted(map(tuple, check(m).collect()), key=str)
        assert want == sorted(map(tuple, check(few).collect()), key=str) and want
