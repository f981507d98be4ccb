"""General operators against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlake.operators.bitmaps import having
from supportlake.operators.graph import connected_components, label_propagation
from supportlake.operators.linkage import IdentityRule, late_identities, match_labels, resolve_identity
from supportlake.operators.ranking import exact_percentiles, latest_first, rank_within_groups
from supportlake.operators.sketches import heavy_hitters
from supportlake.operators.temporal import nearest_event


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_within_groups_matches_row_number_with_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{i % 11}"), rng.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, id int").repartition(16)
    got = {r["id"]: (r["rank"], r["size"]) for r in
           rank_within_groups(df, ["g"], [F.col("t"), F.col("id")], "rank", "size").collect()}
    want = {}
    groups = {}
    for g, t, i in rows:
        groups.setdefault(g, []).append((t, i))
    for members in groups.values():
        for pos, (_, i) in enumerate(sorted(members), start=1):
            want[i] = (pos, len(members))
    assert got == want


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(None if i % 13 == 0 else f"p{i % 4}", None if i % 29 == 0 else rng.uniform(-5, 100)) for i in range(2000)]
    rows += [("single", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in
           exact_percentiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        n, p50, p90 = got[g]
        assert n == len(vals)
        assert p50 == pytest.approx(np.percentile(vals, 50), rel=1e-9, abs=1e-9)
        assert p90 == pytest.approx(np.percentile(vals, 90), rel=1e-9, abs=1e-9)


def test_identity_rules_preference_and_ties(spark):
    # Made-up people and addresses for the test.
    cands = spark.createDataFrame([
        ("A", "ann@x", "ann lee", dt.datetime(2020, 1, 1), "R1"),
        ("B", "bob@x", "ann lee", dt.datetime(2021, 1, 1), "R1"),
        ("C", "", "cy", None, None),
        ("D", "dee@x", "cy", dt.datetime(2022, 1, 1), None),
        ("E", "eve@x", "twin", dt.datetime(2020, 5, 5), None),
        ("F", "fay@x", "twin", dt.datetime(2020, 5, 5), None),
    ], "investor_id string, email string, name string, created_at timestamp_ntz, rm string")
    rm_emails = spark.createDataFrame([("R1", "rm@x")], "rm string, rm_email string")
    cands = cands.join(rm_emails, "rm", "left")
    tickets = spark.createDataFrame([(1, "ann@x", "ann lee"), (2, "rm@x", "ann lee"), (3, "", "cy"),
                                     (4, "", ""), (5, None, "twin"), (6, "nobody@x", "nobody")],
                                    "ticket_id int, email string, name string")
    rules = [IdentityRule("email", F.nullif("email", F.lit("")), F.nullif("email", F.lit(""))),
             IdentityRule("rm_email", F.nullif("email", F.lit("")), F.nullif("rm_email", F.lit(""))),
             IdentityRule("name", F.nullif("name", F.lit("")), F.nullif("name", F.lit("")))]
    out = resolve_identity(tickets, "ticket_id", cands, rules, [*latest_first("created_at"), F.col("investor_id")],
                           ["investor_id"], "rule")
    got = {r["ticket_id"]: (r["investor_id"], r["rule"]) for r in out.collect()}
    assert got == {1: ("A", "email"), 2: ("B", "rm_email"), 3: ("C", "name"), 4: (None, None),
                   5: ("E", "name"), 6: (None, None)}
    plan = _plan(out)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def _label_brute(labels, names):
    best = {}
    for lab in labels:
        if lab is None:
            continue
        low = lab.lower()
        word = low.split(" ")[0]
        hits = [(len(n), pid, n) for pid, n in names
                if low == n.lower() or n.lower() in low or low in n.lower()
                or (len(low) >= 3 and n.lower().startswith(word))]
        if hits:
            best[lab] = min(hits)[1]
    return best


def test_rows_are_picked_by_integer_keys(spark):
    rows = spark.createDataFrame([(None, "n"), (1, "a"), (1, "b"), (2, "c"), (70_000, "d")], "id long, v string")
    keys = spark.createDataFrame([(None,), (1,), (70_000,)], "id long")
    assert {r.v for r in having(rows, "id", keys).collect()} == {"n", "a", "b", "d"}
    assert {r.v for r in having(rows, "id", keys, holds=False).collect()} == {"c"}


def test_late_records_with_equal_keys_differ_by_their_day(spark):
    first, known, last = (dt.date(2024, 1, d) for d in (1, 5, 6))
    records = spark.createDataFrame([(1, "a", first), (2, "a", last), (3, None, first), (4, "b", first)], "id long, mail string, day date")
    people = spark.createDataFrame([("p", "a", known), ("q", "b", None)], "pid string, pmail string, since date")
    rules = [IdentityRule("email", F.col("mail"), F.col("pmail"))]
    late = late_identities(records, "id", F.col("day"), people, F.col("since"), rules, [F.col("pid")], ["pid"], "rule", day_col="seen")
    assert [tuple(r) for r in late.collect()] == [(1, first, "email", "p")]


def test_label_matching_equals_brute_force(spark):
    names = [("p1", "Alder Wealth Partners"), ("p2", "Alder Capital"), ("p3", "Birch & Co"), ("p4", "Ab"),
             ("p5", "Cedar 50% Fund"), ("p6", "Élan Capital")]
    labels = ["Alder Wealth Partners", "alder", "via Birch & Co desk", "%", "_", "\\", "A B", "ab", "AB Partners",
              "Cedar 50% Fund", "x", "élan", None, "Birch WM", "Unknown Ltd", "\tAlder Capital"]
    ndf = spark.createDataFrame(names, "partner_id string, partner_name string")
    ldf = spark.createDataFrame([(x,) for x in labels], "partner_label string")
    out = match_labels(ldf, "partner_label", ndf, "partner_name", "partner_id")
    got = {r["partner_label"]: r["partner_id"] for r in out.collect()}
    assert got == _label_brute(labels, names)
    assert got["Alder Wealth Partners"] == "p2"  # shortest matching name wins over the exact one
    assert got["%"] == "p5"  # a literal percent sign inside a name, not a wildcard
    assert "\\" not in got
    plan = _plan(out)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_nearest_event_band(spark):
    anchors = spark.createDataFrame([("P", dt.date(2024, 1, 31)), ("P", dt.date(2024, 3, 1)), ("Q", dt.date(2024, 1, 1)),
                                     ("P", dt.date(2024, 6, 1))], "p string, day date")
    events = spark.createDataFrame([
        ("c1", "P", dt.date(2024, 3, 1)), ("c2", "P", dt.date(2024, 2, 25)), ("c3", "P", dt.date(2024, 3, 6)),
        ("c4", "R", dt.date(2024, 1, 1)), ("c5", "P", dt.date(2024, 7, 2)), ("c6", "P", dt.date(2024, 7, 1))],
        "cid string, p string, d date")
    out = nearest_event(anchors, ["p"], "day", events, "d", "cid", [], 30, "dist")
    got = {(r["p"], r["day"]): (r["cid"], r["dist"]) for r in out.collect()}
    assert got == {("P", dt.date(2024, 1, 31)): ("c2", 25), ("P", dt.date(2024, 3, 1)): ("c1", 0),
                   ("P", dt.date(2024, 6, 1)): ("c6", 30)}


def test_connected_components_through_shared_groups(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "n string")
    memb = spark.createDataFrame([("a", "e1"), ("b", "e1"), ("b", "x2"), ("c", "x2"), ("d", "e9"), ("e", "e9"),
                                  ("f", None)], "n string, g string")
    got = {r["n"]: (r["component_id"], r["component_size"]) for r in
           connected_components(nodes, "n", memb, "g").collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2),
                   "f": ("f", 1), "g": ("g", 1)}


def _lev(a, b):
    d = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        p, d[0] = d[0], i
        for j, cb in enumerate(b, 1):
            p, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, p + (ca != cb))
    return d[-1]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    values = ["desk"] * 1000 + ["a"] * 60 + ["b"] * 49 + ["c"] * 30
    values += [f"u{rng.randint(0, 100000)}" for _ in range(8861)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string").repartition(7)
    n = len(values)
    out = {r["value"]: r["est_count"] for r in heavy_hitters(df, "v", 0.005, 0.001).collect()}
    true = {v: values.count(v) for v in set(values)}
    for v, c in true.items():
        if c >= 0.005 * n:
            assert v in out
        if c < 0.004 * n:
            assert v not in out
    for v, est in out.items():
        assert abs(est - true[v]) <= 0.001 * n


def test_a_long_chain_of_groups_is_one_component(spark):
    chain = spark.range(300).selectExpr("id AS n", "explode(array(id, id + 1)) AS g")
    got = connected_components(spark.range(305).toDF("n"), "n", chain, "g").collect()
    assert {(r["component_id"], r["component_size"]) for r in got if r["n"] < 300} == {(0, 300)}
    assert all(r["component_id"] == r["n"] for r in got if r["n"] >= 300)


def test_label_propagation_settles_on_the_heaviest_ties(spark):
    edges = spark.createDataFrame([(1, "a", 5), (2, "a", 4), (2, "b", 1), (3, "b", 3), (4, "b", 2), (4, "c", 1)], "n int, g string, w int")
    assert {r["n"]: r["community"] for r in label_propagation(edges, "n", "g", "w").collect()} == {1: "a", 2: "a", 3: "b", 4: "b"}
