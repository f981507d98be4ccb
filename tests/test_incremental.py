"""Daily loads are idempotent, batched ranges equal day-by-day loads, and backfills resume."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from supportlake.config import write_text
from supportlake.plans.incremental import MartPaths, backfill, load_day, load_range
from supportlake.plans.warehouse import Warehouse
from supportlake.sources import sinks
from supportlake.sources.sinks import read_table


def _rows(spark, path, cols):
    return sorted(tuple(r) for r in read_table(spark, path).select(*cols).collect())


FACT_COLS = ["ticket_id", "investor_id", "partner_id", "resolution_method", "created_at"]
ANA_COLS = ["ticket_id", "investor_id", "days_to_close", "investor_lifetime_ticket_count",
            "is_repeat_investor", "ticket_rank_for_investor"]


@pytest.fixture(scope="module")
def busy_days(spark, tiny):
    day = (spark.read.parquet(f"{tiny}/freshdesk_tickets.parquet")
           .groupBy(F.to_date("created_at").alias("d")).count().orderBy(F.desc("count"), "d").first()["d"])
    return [day + dt.timedelta(days=k) for k in range(-2, 2)]


def test_day_by_day_equals_range_and_reruns_change_nothing(spark, tiny, busy_days):
    w = Warehouse(spark, tiny)
    one_by_one = MartPaths(tempfile.mkdtemp(prefix="marts-a-"))
    for d in busy_days:
        load_day(w, one_by_one, d)
    before = (_rows(spark, one_by_one.fact, FACT_COLS), _rows(spark, one_by_one.analysis, ANA_COLS))
    load_day(w, one_by_one, busy_days[1])
    after = (_rows(spark, one_by_one.fact, FACT_COLS), _rows(spark, one_by_one.analysis, ANA_COLS))
    assert before == after

    ranged = MartPaths(tempfile.mkdtemp(prefix="marts-b-"))
    load_range(w, ranged, busy_days[0], busy_days[-1])
    assert _rows(spark, ranged.fact, FACT_COLS) == before[0]
    assert _rows(spark, ranged.analysis, ANA_COLS) == before[1]

    raw = spark.read.parquet(f"{tiny}/freshdesk_tickets.parquet")
    expected = raw.where(F.to_date("created_at").isin(busy_days)).select("ticket_id").distinct().count()
    assert len(before[0]) == expected


def test_backfill_resumes_after_a_stop(spark, tiny, busy_days):
    w = Warehouse(spark, tiny)
    start, end = busy_days[0], busy_days[-1]
    whole = MartPaths(tempfile.mkdtemp(prefix="marts-c-"))
    backfill(w, whole, start, end, chunk_days=2)

    stopped = MartPaths(tempfile.mkdtemp(prefix="marts-d-"))

    class Stop(Exception):
        pass

    def stop_after_first(last):
        raise Stop(last)

    with pytest.raises(Stop):
        backfill(w, stopped, start, end, chunk_days=2, after_chunk=stop_after_first)
    backfill(w, stopped, start, end, chunk_days=2)
    assert _rows(spark, stopped.fact, FACT_COLS) == _rows(spark, whole.fact, FACT_COLS)
    assert _rows(spark, stopped.analysis, ANA_COLS) == _rows(spark, whole.analysis, ANA_COLS)


def test_refresh_history_rewrites_older_rows_of_the_same_investors(spark, tiny, busy_days):
    w = Warehouse(spark, tiny)
    stale, fresh = (MartPaths(tempfile.mkdtemp(prefix=p)) for p in ("marts-e-", "marts-f-"))
    for d in busy_days:
        load_day(w, stale, d)
        load_day(w, fresh, d, refresh_history=True)
    cols = ["ticket_id", "investor_lifetime_ticket_count", "ticket_rank_for_investor"]
    got = {r[0]: (r[1], r[2]) for r in read_table(spark, fresh.analysis).select(*cols).collect()}
    # A full rebuild over the same stored fact gives the counts every row should now carry.
    rebuilt = {r[0]: (r[1], r[2]) for r in w.analysis_from(read_table(spark, fresh.fact)).select(*cols).collect()}
    assert got == rebuilt
    old = {r[0]: (r[1], r[2]) for r in read_table(spark, stale.analysis).select(*cols).collect()}
    assert set(old) == set(got)


def _keyed(spark, ids, value):
    return spark.createDataFrame([(i, value) for i in ids], "id long, v string")


def _stored(spark, path):
    return {r["id"]: r["v"] for r in read_table(spark, path).collect()}


class Stopped(Exception):
    pass


def _stop_at_commit(monkeypatch, write):
    """Run ``write`` up to the moment in which its version would be noted."""
    def stop(*args):
        raise Stopped

    with monkeypatch.context() as m:
        m.setattr(sinks, "_commit", stop)
        with pytest.raises(Stopped):
            write()


def test_a_stopped_write_changes_nothing(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='keyed-')}/t"
    _stop_at_commit(monkeypatch, lambda: sinks.upsert(spark, _keyed(spark, range(3), "first"), path, "id"))
    assert not sinks.table_exists(spark, path)
    sinks.upsert(spark, _keyed(spark, range(10), "old"), path, "id")
    _stop_at_commit(monkeypatch, lambda: sinks.upsert(spark, _keyed(spark, [3], "lost"), path, "id"))
    assert _stored(spark, path) == dict.fromkeys(range(10), "old")
    write_text(spark, f"{path}/_versions/{7:012}", '{"columns"')  # a note cut short
    assert _stored(spark, path) == dict.fromkeys(range(10), "old")
    sinks.write_table(_keyed(spark, range(5), "fresh"), path, "id")
    assert _stored(spark, path) == dict.fromkeys(range(5), "fresh")
    sinks.upsert(spark, _keyed(spark, [3, 2_000_000], "new"), path, "id", delete=_keyed(spark, [3, 4], "x").select("id"))
    assert _stored(spark, path) == {0: "fresh", 1: "fresh", 2: "fresh", 3: "new", 2_000_000: "new"}


def test_new_keys_leave_stored_rows_where_they_are(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='keyed-')}/t"
    sinks.write_table(_keyed(spark, range(4), "old"), path, "id")
    sinks.upsert(spark, _keyed(spark, [4, 5], "new"), path, "id")
    assert sinks.unused_folders(spark, path) == []
    monkeypatch.setattr(sinks, "MOST_PARTS", 2)
    sinks.upsert(spark, _keyed(spark, [6], "newer"), path, "id")
    assert len(sinks.unused_folders(spark, path)) == 2
    assert _stored(spark, path) == dict.fromkeys(range(4), "old") | {4: "new", 5: "new", 6: "newer"}


def test_new_rows_are_stored_once_and_not_with_those_that_stay(spark, monkeypatch):
    path, folders = f"{tempfile.mkdtemp(prefix='keyed-')}/t", []
    sinks.write_table(_keyed(spark, range(4), "old"), path, "id")
    new_folder = sinks.run_dir
    monkeypatch.setattr(sinks, "run_dir", lambda spark, name: folders.append(name) or new_folder(spark, name))
    sinks.upsert(spark, _keyed(spark, [3, 4, 4], "new"), path, "id")
    assert folders == ["rows", "rows"]
    assert read_table(spark, path).count() == 5 and _stored(spark, path) == dict.fromkeys(range(3), "old") | {3: "new", 4: "new"}


def test_stored_rows_that_stay_are_not_shuffled(spark, monkeypatch):
    path, dealt = f"{tempfile.mkdtemp(prefix='keyed-')}/t", []
    sinks.write_table(_keyed(spark, [None, *range(4), 2_000_000], "old"), path, "id")
    write = sinks._write_buckets
    monkeypatch.setattr(sinks, "_write_buckets", lambda spark, df, *more, **kw: dealt.append(df.count()) or write(spark, df, *more, **kw))
    sinks.upsert(spark, _keyed(spark, [None, 3], "new"), path, "id")
    assert dealt == [2]
    assert _stored(spark, path) == {None: "new", 0: "old", 1: "old", 2: "old", 3: "new", 2_000_000: "old"}


def test_copies_and_further_columns_are_written_in_one_shuffle(spark):
    path = f"{tempfile.mkdtemp(prefix='keyed-')}/t"
    rows = _keyed(spark, [None, 1, 1, 2, 1_999_999, 2_000_000], "row")
    more = spark.createDataFrame([(None, 7), (1, 8), (2_000_000, 9), (5, 0)], "id long, n int")
    met = sinks._met(rows, "id", sinks.DEFAULT_BUCKET_WIDTH, more)
    assert met._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    sinks.write_joined(rows, path, "id", more, ["n", "id", "v"])
    assert read_table(spark, path).columns == ["n", "id", "v"]
    assert {r["id"]: r["n"] for r in read_table(spark, path).collect()} == {None: 7, 1: 8, 2: None, 1_999_999: None, 2_000_000: 9}
    assert read_table(spark, path).where("v = 'row'").count() == 5


def test_columns_are_cleared_where_the_rows_lie(spark):
    path = f"{tempfile.mkdtemp(prefix='keyed-')}/t"
    ids = [None, -1, *range(40), 32_768, 32_769, 65_536, 2_000_000, 2_000_008]
    sinks.write_table(_keyed(spark, ids, "old"), path, "id")
    gone = [None, -1, 7, 8, 9, 32_769, 65_536, 70_000]
    sinks.clear_columns(spark, path, _keyed(spark, gone, "x").select("id"), ["v"])
    assert _stored(spark, path) == {i: None if i in gone else "old" for i in ids}
    assert len(sinks.unused_folders(spark, path)) == 3  # the bucket from 2,000,000 on is as it was
    versions = sinks._last_version(spark, path)[0]
    sinks.clear_columns(spark, path, _keyed(spark, [], "x").select("id"), ["v"])
    assert sinks._last_version(spark, path)[0] == versions


def test_readers_and_writers_at_the_same_time(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='keyed-')}/t"
    sinks.write_table(_keyed(spark, range(6), "old"), path, "id")
    reader = read_table(spark, path)
    sinks.upsert(spark, _keyed(spark, [1], "new"), path, "id")
    assert {r["v"] for r in reader.collect()} == {"old"}
    assert len(sinks.unused_folders(spark, path)) == 1
    commit = sinks._commit

    def second_writer_first(*args):
        monkeypatch.setattr(sinks, "_commit", commit)
        sinks.upsert(spark, _keyed(spark, [2], "second"), path, "id")
        commit(*args)

    monkeypatch.setattr(sinks, "_commit", second_writer_first)
    with pytest.raises(Exception, match="(?i)exist"):
        sinks.upsert(spark, _keyed(spark, [3], "third"), path, "id")
    assert _stored(spark, path) == {0: "old", 1: "new", 2: "second", 3: "old", 4: "old", 5: "old"}
