"""Full builds, daily delete-and-insert loads and resumable backfills of the stored marts.

The fact and the analysis table are keyed tables (see ``sources.sinks``) keyed by
ticket_id. A third table keeps totals per investor and day (see ``plans.activity``).

``load_day`` loads the tickets created on one date: their fact rows replace
stored rows with the same ticket_id, then their analysis rows do. An investor's
history is taken from the totals of the other days and the stored tickets of the
day itself, so a load reads neither mart as a whole. Rows of other days are
untouched, and re-running a day changes nothing.

``load_range`` does the same for a run of consecutive dates in one pass. Its
history features are taken *as of each row's own creation date*: the lifetime
count covers the investor's rows created on or before that date. That equals
loading the dates one by one in ascending order into tables that hold no
later rows, which is what a backfill does, at a fraction of the cost.

``backfill`` walks a date range in chunks through ``load_range`` and records the
dates of a chunk once both marts hold it, so a stopped backfill resumes at the
first date not done and ends with the same tables. Each range has a record of
its own, and a range that was finished is loaded anew when it is asked for again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import read_text, remove_own_dir, run_dir, shared_dir, write_text
from ..operators.bitmaps import having
from ..operators.joins import left_join_spreading_nulls
from ..sources.sinks import clear_columns, read_keys, read_table, table_exists, upsert, write_joined, write_table
from .activity import daily_totals, history_from_totals, month_bucket
from .intermediate import REQUESTER_TICKET_COLUMNS as TICKET_COLUMNS, late_requesters
from .marts import ANALYSIS_COLUMNS, FOUND_COLUMNS
from .staging import clean_ticket_copies, clean_tickets, one_copy
from .warehouse import Warehouse


# What names an investor in the fact table, and in the analysis table with what follows from the country.
PERSONAL_COLUMNS = ("requester_email", "requester_name", "investor_name", "country")
PERSONAL_ANALYSIS_COLUMNS = ("requester_email", "requester_name", "investor_name", "investor_country_raw", "place_id", "country_code", "investor_country",
                             "investor_region", "investor_subregion", "investor_timezone", "investor_timezone_offset_hours", "ticket_created_local_hour")


@dataclass(frozen=True)
class MartPaths:
    """Locations of the stored marts below one folder."""
    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/ticket_fact"

    @property
    def analysis(self) -> str:
        return f"{self.root}/ticket_analysis"

    @property
    def activity(self) -> str:
        return f"{self.root}/investor_activity"

    @property
    def erased(self) -> str:
        return f"{self.root}/erased_investors"

    def progress(self, start: dt.date, end: dt.date) -> str:
        return f"{self.root}/_backfill-{start.isoformat()}-{end.isoformat()}"


def _created_between(start: dt.date, end: dt.date) -> Column:
    """Half-open timestamp range over whole days, so the filter reaches the Parquet scan."""
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return (F.col("created_at") >= lo) & (F.col("created_at") < hi)


def erased_investors(w: Warehouse, paths: MartPaths) -> DataFrame | None:
    """(investor_id) whose personal data may not be stored in these marts; None if nobody asked for that."""
    return read_table(w.spark, paths.erased) if table_exists(w.spark, paths.erased) else None


def without_personal_data(w: Warehouse, paths: MartPaths, fact: DataFrame) -> DataFrame:
    """Fact rows as they may be stored: of erased investors, without email, names and country."""
    erased = erased_investors(w, paths)
    if erased is None:
        return fact
    marked = left_join_spreading_nulls(fact, erased.withColumn("_erased", F.lit(True)), "investor_id")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in fact.columns])


def erase_investors(w: Warehouse, paths: MartPaths, requested: DataFrame) -> None:
    """Erase the personal data of some investors from the stored marts, and from all that later loads store.

    Their tickets stay, with their investor, partner and other columns. The
    analysis table loses what follows from the country as well. Ids that no ticket
    has change nothing, and so does a repeated run.
    """
    spark = w.spark
    upsert(spark, requested.select("investor_id").dropna().distinct(), paths.erased, ["investor_id"], bucket=F.lit(0))
    for path, personal in ((paths.fact, PERSONAL_COLUMNS), (paths.analysis, PERSONAL_ANALYSIS_COLUMNS)):
        holds = reduce(or_, [F.col(c).isNotNull() for c in personal])
        tickets = read_table(spark, path).where(holds).select("ticket_id", "investor_id")
        clear_columns(spark, path, tickets.join(erased_investors(w, paths), "investor_id", "left_semi").select("ticket_id"), personal)


def build_fact(w: Warehouse, paths: MartPaths) -> DataFrame:
    """Full build (or full refresh) of the fact table; returns the stored table."""
    write_joined(without_personal_data(w, paths, w.fact_of_copies()), paths.fact, "ticket_id", sort_by=["created_at", "ticket_id"])
    return read_table(w.spark, paths.fact)


def build_analysis(w: Warehouse, paths: MartPaths) -> DataFrame:
    """Full build of the analysis table and the daily totals from the stored fact table; returns the analysis table."""
    fact = read_table(w.spark, paths.fact)
    found = w.analysis_from(fact, columns=["ticket_id", *FOUND_COLUMNS])
    others = w.analysis_from(fact, columns=[c for c in ANALYSIS_COLUMNS if c not in FOUND_COLUMNS])
    write_joined(others, paths.analysis, "ticket_id", found, ANALYSIS_COLUMNS, sort_by=["created_at", "ticket_id"])
    analysis = read_table(w.spark, paths.analysis)
    write_table(daily_totals(analysis), paths.activity, ["investor_id", "activity_date"], bucket=month_bucket())
    return analysis


def _stored_totals(w: Warehouse, paths: MartPaths) -> DataFrame:
    """The totals per investor and day; made from the analysis table if it was stored without them."""
    if not table_exists(w.spark, paths.activity):
        if not table_exists(w.spark, paths.analysis):
            return w.spark.createDataFrame([], "investor_id string, activity_date date, tickets long")
        _store_totals(w, paths, daily_totals(read_table(w.spark, paths.analysis)))
    return read_table(w.spark, paths.activity)


def _store_totals(w: Warehouse, paths: MartPaths, totals: DataFrame, dates: list[dt.date] | None = None) -> None:
    """Replace the totals of some dates, or all of them."""
    gone = None if dates is None else w.spark.createDataFrame([(d,) for d in dates], "activity_date date")
    upsert(w.spark, totals, paths.activity, ["investor_id", "activity_date"], bucket=month_bucket(), delete=gone)


def load_tickets(w: Warehouse, paths: MartPaths, raw_tickets: DataFrame, cumulative_by_day: bool = False,
                 refresh_history: bool = False) -> None:
    """Delete-and-insert some raw tickets into all stored marts; see ``load_day`` and ``load_range``."""
    spark = w.spark
    staged = run_dir(spark, "loaded-facts")
    rows = w.fact_from(clean_tickets(raw_tickets), raw=raw_tickets)
    without_personal_data(w, paths, rows).write.option("compression", "zstd").parquet(staged)
    batch = spark.read.parquet(staged)
    ids = batch.select("ticket_id")
    totals = _stored_totals(w, paths)
    # A ticket may have been stored under another date before; that date's totals change too.
    before = read_keys(spark, paths.fact, "ticket_id", ids)
    dates = batch.select("created_date_key")
    if "created_date_key" in before.columns:
        dates = dates.union(before.select("created_date_key"))
    dates = sorted(r[0] for r in dates.distinct().collect() if r[0] is not None)  # calendar dates, so a bounded list
    upsert(spark, batch, paths.fact, "ticket_id")
    fact = read_table(spark, paths.fact)
    if refresh_history:
        # Every stored row of the batch's investors gets fresh history features.
        investors = batch.select("investor_id").distinct()
        rows = w.analysis_from(fact, only=ids.unionByName(fact.join(investors, "investor_id", "left_semi").select("ticket_id")),
                               cumulative_by_day=cumulative_by_day)
    else:
        same_days = fact.where(F.col("created_date_key").isin(dates) & F.col("investor_id").isNotNull()).select(
            "ticket_id", "investor_id", "created_at").join(batch.select("investor_id").distinct(), "investor_id", "left_semi")
        history = history_from_totals(same_days, totals.where(~F.col("activity_date").isin(dates)), cumulative_by_day)
        rows = w.analysis_from(batch, history=history)
    upsert(spark, rows, paths.analysis, "ticket_id", delete=None if refresh_history else ids)
    changed = read_table(spark, paths.analysis).where(F.to_date("created_at").isin(dates))
    _store_totals(w, paths, daily_totals(changed), dates)
    remove_own_dir(spark, staged)


def load_day(w: Warehouse, paths: MartPaths, run_date: dt.date | None = None,
             refresh_history: bool = False) -> None:
    """Delete-and-insert one creation date into both marts; without a date, every ticket.

    By default older analysis rows keep the history features they were
    loaded with. ``refresh_history`` also rewrites every stored analysis row
    of the investors in the day's tickets, so their counts and ranks match a
    full rebuild of the stored fact table.
    """
    raw = w.sources.tickets
    if run_date is not None:
        raw = raw.where(_created_between(run_date, run_date))
    load_tickets(w, paths, raw, refresh_history=refresh_history)


def load_range(w: Warehouse, paths: MartPaths, start: dt.date, end: dt.date) -> None:
    """Load the creation dates ``start``..``end`` (inclusive) in one pass, history as of each day."""
    load_tickets(w, paths, w.sources.tickets.where(_created_between(start, end)), cumulative_by_day=True)


def relink_late_tickets(w: Warehouse, paths: MartPaths) -> DataFrame:
    """Link stored tickets that came before their investor's profile; returns all such tickets.

    Only those still unresolved in the stored fact table are loaded again, into
    all marts, so a repeated run changes nothing.
    """
    shared_dir(w.spark)
    late = late_requesters(w.tickets, w.investors, w.managers).checkpoint()
    waiting = read_keys(w.spark, paths.fact, "ticket_id", late.select("ticket_id")).where(F.col("investor_id").isNull())
    todo = waiting.select("ticket_id").checkpoint()
    if todo.limit(1).count():
        load_tickets(w, paths, having(w.sources.tickets, "ticket_id", todo))
    return late


def changed_dates(w: Warehouse, paths: MartPaths) -> DataFrame:
    """(load_date, new_tickets, changed_tickets): creation dates whose tickets differ from the stored fact table.

    Only a digest of each row is compared. It covers the cleaned ticket columns and
    where they are NULL, since hashes pass over NULLs. Of erased investors' tickets,
    only what may be stored is compared.
    """
    def digest(columns: list[str]) -> Column:
        empty = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
        return F.struct(F.xxhash64(*columns, empty), F.hash(*columns, empty))

    impersonal = [c for c in TICKET_COLUMNS if c not in PERSONAL_COLUMNS]
    # Copies go once they are digests, so that no text is shuffled.
    now = one_copy(clean_ticket_copies(w.sources.tickets).select(
        "ticket_id", F.to_date("created_at").alias("load_date"), digest(list(TICKET_COLUMNS)).alias("_all"), digest(impersonal).alias("_few")), "ticket_id")
    fact, erased = read_table(w.spark, paths.fact), erased_investors(w, paths)
    marked = (fact.withColumn("_erased", F.lit(None).cast("boolean")) if erased is None
              else left_join_spreading_nulls(fact, erased.withColumn("_erased", F.lit(True)), "investor_id"))
    stored = marked.select("ticket_id", "_erased", F.when(F.col("_erased").isNull(), digest(list(TICKET_COLUMNS))).otherwise(digest(impersonal)).alias("_stored"))
    both = now.join(stored, "ticket_id", "left")
    is_new = F.col("_stored").isNull()
    return (both.where(is_new | (F.when(F.col("_erased").isNull(), F.col("_all")).otherwise(F.col("_few")) != F.col("_stored")))
                .groupBy("load_date").agg(F.count_if(is_new).alias("new_tickets"), F.count_if(~is_new).alias("changed_tickets")))


def reload_changed_dates(w: Warehouse, paths: MartPaths) -> DataFrame:
    """Load the dates with new or changed tickets again, and no others; returns them with their numbers."""
    shared_dir(w.spark)
    found = changed_dates(w, paths).checkpoint()
    dates = [r[0] for r in found.select("load_date").collect()]  # calendar dates, so a bounded list
    if dates:
        load_tickets(w, paths, w.sources.tickets.where(F.to_date("created_at").isin(dates)))
    return found


def creation_date_bounds(w: Warehouse) -> tuple[dt.date, dt.date] | None:
    """First and last creation dates of the raw tickets (one small aggregate)."""
    row = w.sources.tickets.agg(F.min(F.to_date("created_at")).alias("lo"),
                                F.max(F.to_date("created_at")).alias("hi")).first()
    return None if row is None or row["lo"] is None else (row["lo"], row["hi"])


def completed_dates(w: Warehouse, paths: MartPaths, start: dt.date, end: dt.date) -> list[dt.date]:
    """The dates that the last backfill of this range has completed, in ascending order."""
    text = read_text(w.spark, paths.progress(start, end)) or ""
    return [dt.date.fromisoformat(line) for line in text.split()]


def backfill(w: Warehouse, paths: MartPaths, start: dt.date, end: dt.date, chunk_days: int = 366,
             after_chunk: Callable[[dt.date], None] | None = None) -> None:
    """Load ``start``..``end`` in ascending chunks, resuming after the dates completed before a stop.

    ``after_chunk`` is called with the last date of each completed chunk.
    """
    done = completed_dates(w, paths, start, end)
    if done and done[-1] >= end:
        done = []
    day = done[-1] + dt.timedelta(days=1) if done else start
    while day <= end:
        last = min(end, day + dt.timedelta(days=chunk_days - 1))
        load_range(w, paths, day, last)
        done += [day + dt.timedelta(days=k) for k in range((last - day).days + 1)]
        write_text(w.spark, paths.progress(start, end), "\n".join(d.isoformat() for d in done))
        if after_chunk is not None:
            after_chunk(last)
        day = last + dt.timedelta(days=1)


def rows_per_date(w: Warehouse, paths: MartPaths, start: dt.date, end: dt.date) -> DataFrame:
    """Stored fact and analysis rows per creation date of ``start``..``end``, zeros included."""
    spark = w.spark
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("load_date"))
    fact = (read_table(spark, paths.fact).groupBy(F.col("created_date_key").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("fact_rows")))
    ana = (read_table(spark, paths.analysis).groupBy(F.to_date("created_at").alias("load_date"))
           .agg(F.count(F.lit(1)).alias("analysis_rows")))
    return (dates.join(fact, "load_date", "left").join(ana, "load_date", "left")
                 .select("load_date", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
                         F.coalesce("analysis_rows", F.lit(0)).cast("long").alias("analysis_rows")))
