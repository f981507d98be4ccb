"""Physical plans: no nested loops or Python UDFs in the marts, and filters reach the Parquet scan."""

import datetime as dt

from pyspark.sql import functions as F

from supportlake.jobs.reports import kyc_share_by_jurisdiction
from supportlake.plans.incremental import _created_between
from supportlake.plans.intermediate import resolve_requesters
from supportlake.plans.marts import ANALYSIS_KEYS
from supportlake.plans.warehouse import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_have_no_nested_loops_or_python(spark, tiny):
    w = Warehouse(spark, tiny)
    for df in (w.fact, w.analysis_from(w.fact)):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_daily_filter_is_pushed_to_the_scan(spark, tiny):
    w = Warehouse(spark, tiny)
    day = dt.date(2024, 3, 3)
    plan = _plan(w.sources.tickets.where(_created_between(day, day)).select("ticket_id"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<ticket_id:bigint,created_at:timestamp_ntz>" in plan


def test_projection_is_pruned_at_the_scan(spark, tiny):
    w = Warehouse(spark, tiny)
    plan = _plan(w.tickets.select("ticket_id", "priority").where(F.col("priority") == "high"))
    assert "ReadSchema: struct<ticket_id:bigint,priority:string>" in plan


def test_analysis_rows_are_shuffled_by_investor_only(spark, tiny):
    w = Warehouse(spark, tiny)
    fact = w.fact_table
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(w.analysis_from(fact))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(investor_id" in plan and "hashpartitioning(ticket_id" not in plan


def test_reports_store_only_the_columns_they_need(spark, tiny, monkeypatch):
    stored, keep = {}, Warehouse._kept
    monkeypatch.setattr(Warehouse, "_kept", lambda w, df, name: stored.setdefault(name, df.columns) and keep(w, df, name))
    kyc_share_by_jurisdiction(spark, tiny)
    assert stored["analysis-columns"] == ["place_id", "primary_topic"]
    assert set(stored["fact-columns"]) == {*ANALYSIS_KEYS, "primary_topic"}


def test_stored_matches_serve_requesters_and_fact(spark, tiny):
    w = Warehouse(spark, tiny)
    again = resolve_requesters(w.tickets, w.investors, w.managers, matches=w.kept_matches)
    assert not any("platform_investors" in f for df in (again, w.fact_of_copies()) for f in df.inputFiles())
    assert sorted(map(str, again.collect())) == sorted(map(str, w.requesters.collect()))
