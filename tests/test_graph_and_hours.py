"""Distances over shared investments, business hours, and the published views."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from supportlake.functions.timefmt import business_hours_between
from supportlake.jobs import views
from supportlake.operators.graph import nearest_sources

COMMITMENT = "commitment_id long, investor_id string, close_id string, committed_at timestamp_ntz, amount long, status string"


def together(*circles):
    """Commitments of investors who meet on two days for each circle."""
    out = []
    for c, (members, *_) in enumerate(circles):
        for day in (1, 2):
            out += [(len(out) + k, who, f"close{c}", dt.datetime(2025, 1, day, 9 + k % 9), 100, "active") for k, who in enumerate(members)]
    return out


def test_nearest_sources_equal_a_search_from_each(spark):
    rng = random.Random(21)
    member = {(f"n{rng.randrange(60):02}", rng.randrange(45)) for _ in range(110)}
    start = {f"n{k:02}" for k in (3, 17, 40, 59)}
    want = {}
    for source in sorted(start):
        seen, last, hops = {source}, {source}, 0
        while last:
            for node in last:
                want[node] = min(want.get(node, (99, "")), (hops, source))
            groups = {g for n, g in member if n in last}
            last = {n for n, g in member if g in groups} - seen
            seen |= last
            hops += 1
    got = nearest_sources(spark.createDataFrame([(s,) for s in start], "node string"), spark.createDataFrame(sorted(member), "node string, grp long"), "node", "grp")
    assert {r.node: (r.hops, r.source) for r in got.collect()} == want


def test_business_hours_equal_counting_minutes(spark):
    rng = random.Random(22)
    start = dt.datetime(2025, 5, 30, 7)
    cases = [(k, start + dt.timedelta(minutes=rng.randrange(9000)), start + dt.timedelta(minutes=rng.randrange(9000)), rng.choice([0.0, 5.75, -3.5, 13.0, -11.0])) for k in range(60)]
    cases += [(97, start, None, 1.0), (98, start, start, 1.0), (99, start, start + dt.timedelta(days=1), None)]
    rows = spark.createDataFrame(cases, "k long, a timestamp_ntz, b timestamp_ntz, z double")
    for k, a, b, z, got in rows.withColumn("hours", business_hours_between("a", "b", "z")).collect():
        if b is None or z is None:
            assert got is None
            continue
        minutes = 0
        for m in range(max(0, int((b - a).total_seconds() // 60))):
            minutes += 9 <= (a + dt.timedelta(hours=z, minutes=m)).hour < 18
        assert got == pytest.approx(minutes / 60), (a, b, z)


def test_views_stay_open_and_empty_ones_list_their_columns(spark, tiny):
    found = views.publish_sql_views(spark, tiny).collect()
    assert len({r.view_name for r in found}) == 11
    assert spark.sql("SELECT count(*) AS n FROM stg_seed_countries WHERE cca3 IS NULL").first().n == next(
        r.null_count for r in found if (r.view_name, r.column_name) == ("stg_seed_countries", "cca3"))
    none = views.column_profile(spark.table("int_country_resolved").where(F.lit(False)), "none").collect()
    assert [tuple(r) for r in none] == [("none", c, 0, 0) for c in ("source_country_name", "place_id", "match_method")]
