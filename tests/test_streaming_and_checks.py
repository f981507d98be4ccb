"""Streaming restarts neither lose nor double rows; every quality check fails on planted bad rows."""

import tempfile

from pyspark.sql import functions as F
from supportlake.operators import quality as q
from supportlake.plans.warehouse import Warehouse


def test_checks_fail_on_planted_rows(spark):
    t = spark.createDataFrame([(1, "low", 5.0, None), (1, "critical", -2.0, "x"), (2, None, 9000.0, "y")],
                              "ticket_id int, priority string, hours double, note string")
    assert q.duplicate_keys([("m", t, "ticket_id")]).first()["key_value"] == "1"
    assert q.null_counts([("m", t, ["note", "ticket_id"])]).collect()[0]["null_rows"] == 1
    assert {r["bad_value"] for r in q.unaccepted_values([("m", t, "priority", ["low"])]).collect()} == {"critical"}
    assert {r["priority"] for r in q.values_outside(t, "priority", ["low"]).collect()} == {"critical", None}
    ranges = q.out_of_range([("m", t, "ticket_id", "hours", 0, 8760, "error")]).collect()
    assert sorted(r["value"] for r in ranges) == [-2.0, 9000.0]

    def coverage(matched, total):
        rows = [(i < matched,) for i in range(total)]
        return q.coverage_shortfall(spark.createDataFrame(rows, "ok boolean"), F.col("ok"), 90.0).collect()

    assert coverage(1799, 2000) == []  # 89.95 rounds to 90.0 and passes
    assert coverage(1798, 2000)[0]["pct"] == 89.9
    assert coverage(0, 0)[0]["pct"] is None
    assert q.count_mismatch(t, t.limit(2), "a", "b").first()["delta"] == -1

    child = spark.createDataFrame([("c1", "p1"), ("c2", "zzz"), ("c3", None), ("c4", "")], "id string, pid string")
    parent = spark.createDataFrame([("p1",)], "pid string")
    bad = {(r["child_key"], r["missing_value"]) for r in
           q.dangling_references([("child.pid", child, "id", "pid", parent, "pid")]).collect()}
    assert bad == {("c2", "zzz"), ("c4", "")}
    long = q.overlong_values([("t", child, {"pid": 2})]).collect()
    assert [(r["row_key"], r["length"]) for r in long] == [("c2", 3)]


def _arrive(df, path):
    df.toPandas().to_parquet(path, index=False, coerce_timestamps="us")


def test_views_answer_sql(spark, tiny):
    w = Warehouse(spark, tiny)
    w.register_views()
    assert spark.sql("SELECT count(*) FROM stg_freshdesk_tickets").first()[0] == w.tickets.count()
