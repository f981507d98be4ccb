"""Status-history jobs over the ticket status-change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import status
from ..plans.warehouse import Warehouse
from .shared_sql import ANALYSIS_PIPELINE_SQL, CLEAN_TABLES_SQL, statement


def status_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours tickets spend in each status before the next event."""
    return status.dwell_times(Warehouse(spark, root).status_events)


def ticket_reopen_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of tickets reopened after being resolved."""
    w = Warehouse(spark, root)
    return status.reopen_rates(w.status_events, w.tickets)


def first_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours from ticket creation to the first event by a human agent."""
    w = Warehouse(spark, root)
    return status.first_responses(w.status_events, w.tickets)


def local_hours_first_response_sla(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """First-response waits in the investor's own business hours, and whether they exceed the region's target."""
    w = Warehouse(spark, root, marts=marts)
    return status.local_first_response_sla(w.located_tickets, w.status_events,
                                           status.first_responses(w.status_events, w.tickets), w.sources.sla_targets)


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return status.transition_counts(Warehouse(spark, root).status_events)


def ticket_status_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Status validity periods per ticket, for as-of queries."""
    return status.status_periods(Warehouse(spark, root).status_events)


def late_status_events(spark: SparkSession, root: str) -> DataFrame:
    """Events received more than a day after they happened."""
    return status.late_events(Warehouse(spark, root).status_events)


def snapshot_status_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose snapshot status differs from the feed's latest status."""
    w = Warehouse(spark, root)
    return status.snapshot_mismatches(w.tickets, status.current_state(w.status_events))


def open_ticket_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Tickets waiting (open or pending) at the end of each day of the status feed."""
    return status.open_backlog_by_day(Warehouse(spark, root).status_events)


EVENTS_SQL = """
ev AS (
  SELECT change_id, ticket_id, lower(trim(status, ' ')) AS status, changed_at, changed_by, received_at
  FROM (SELECT DISTINCT * FROM ticket_status_changes)
)
"""


def _events(final: str) -> str:
    return statement(EVENTS_SQL, final)


STATUS_DWELL_TIMES_SQL = _events("""
SELECT status, count(dwell) AS transitions, avg(dwell) AS avg_dwell_hours,
       quantile_cont(dwell, 0.5) AS median_dwell_hours
FROM (SELECT status, CAST(date_diff('microsecond', changed_at,
                     lead(changed_at) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id)) AS DOUBLE)
                     / 3600000000.0 AS dwell FROM ev)
GROUP BY status""")

TICKET_REOPEN_RATES_SQL = statement(CLEAN_TABLES_SQL, EVENTS_SQL, """
SELECT CAST(date_trunc('month', t.created_at) AS DATE) AS month_start, count(*) AS tickets,
       count(*) FILTER (WHERE r.reopened) AS reopened,
       count(*) FILTER (WHERE r.reopened) / count(*) AS reopen_rate
FROM (SELECT DISTINCT e.ticket_id,
             EXISTS (SELECT 1 FROM ev a JOIN ev b ON a.ticket_id = b.ticket_id
                     WHERE a.ticket_id = e.ticket_id AND a.status = 'resolved' AND b.status = 'open'
                       AND (b.changed_at > a.changed_at OR (b.changed_at = a.changed_at AND b.change_id > a.change_id)))
               AS reopened
      FROM ev e) r
JOIN tix t ON t.ticket_id = r.ticket_id
GROUP BY 1""")

FIRST_RESPONSE_TIMES_SQL = statement(CLEAN_TABLES_SQL, EVENTS_SQL, """
SELECT f.ticket_id, t.created_at, f.changed_at AS first_response_at, f.changed_by AS responder,
       CAST(date_diff('microsecond', t.created_at, f.changed_at) AS DOUBLE) / 3600000000.0 AS first_response_hours
FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS rn
      FROM ev WHERE changed_by IS NOT NULL AND changed_by <> 'automation') f
JOIN tix t ON t.ticket_id = f.ticket_id WHERE f.rn = 1""")

LOCAL_HOURS_FIRST_RESPONSE_SLA_SQL = statement(*ANALYSIS_PIPELINE_SQL, EVENTS_SQL, """
answers AS (
  SELECT ticket_id, arg_min(changed_at, (changed_at, change_id)) AS first_response_at
  FROM ev WHERE changed_by IS NOT NULL AND changed_by <> 'automation' GROUP BY ticket_id
),
waits AS (
  SELECT o.ticket_id, o.investor_region, o.priority, a.first_response_at, s.first_response_hours AS target_hours,
         o.created_at + to_microseconds(CAST(round(o.investor_timezone_offset_hours * 3600000000) AS BIGINT)) AS opened,
         a.first_response_at + to_microseconds(CAST(round(o.investor_timezone_offset_hours * 3600000000) AS BIGINT)) AS answered
  FROM obt o LEFT JOIN answers a ON a.ticket_id = o.ticket_id
       LEFT JOIN sla_targets s ON s.region = o.investor_region AND s.priority = o.priority
  WHERE o.ticket_id IN (SELECT ticket_id FROM ev)
),
days AS (
  SELECT ticket_id, unnest(generate_series(date_trunc('day', opened), date_trunc('day', answered), INTERVAL 1 DAY)) AS day
  FROM waits WHERE answered > opened
),
spent AS (
  SELECT d.ticket_id, sum(greatest(0, date_diff('microsecond', greatest(w.opened, d.day + INTERVAL 9 HOUR),
                                                least(w.answered, d.day + INTERVAL 18 HOUR)))) / 3600000000.0 AS hours
  FROM days d JOIN waits w ON w.ticket_id = d.ticket_id GROUP BY d.ticket_id
)
""", """
SELECT w.ticket_id, w.investor_region, w.priority, w.first_response_at,
       CASE WHEN w.answered IS NOT NULL THEN coalesce(s.hours, 0) END AS local_hours_waited, w.target_hours,
       CASE WHEN w.answered IS NOT NULL THEN coalesce(s.hours, 0) END > w.target_hours AS breached
FROM waits w LEFT JOIN spent s ON s.ticket_id = w.ticket_id""")

STATUS_TRANSITION_COUNTS_SQL = _events("""
SELECT ticket_id, count(*) AS events, count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM status)
         AS transitions, count(DISTINCT status) AS distinct_statuses
FROM (SELECT *, lag(status) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS prev FROM ev)
GROUP BY ticket_id""")

TICKET_STATUS_HISTORY_SCD2_SQL = _events("""
SELECT ticket_id, status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS valid_to,
       lead(changed_at) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) IS NULL AS is_current
FROM (SELECT *, lag(status) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS prev FROM ev)
WHERE prev IS NULL OR prev IS DISTINCT FROM status""")

LATE_STATUS_EVENTS_SQL = _events("""
SELECT change_id, ticket_id, changed_at, received_at,
       CAST(date_diff('microsecond', changed_at, received_at) AS DOUBLE) / 3600000000.0 AS lateness_hours
FROM ev WHERE CAST(date_diff('microsecond', changed_at, received_at) AS DOUBLE) / 3600000000.0 > 24""")

SNAPSHOT_STATUS_RECONCILIATION_SQL = statement(CLEAN_TABLES_SQL, EVENTS_SQL, """
SELECT t.ticket_id, t.status AS snapshot_status, s.status AS feed_status, s.changed_at AS feed_changed_at
FROM tix t JOIN (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) AS rn
                 FROM ev) s ON s.ticket_id = t.ticket_id AND s.rn = 1
WHERE t.status IS DISTINCT FROM s.status""")

WAITING_PERIODS_SQL = """
waiting AS (
  SELECT * FROM (
    SELECT ticket_id, status, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS valid_to
    FROM (SELECT *, lag(status) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS prev FROM ev)
    WHERE prev IS NULL OR prev IS DISTINCT FROM status)
  WHERE status IN ('open', 'pending')
)
"""

OPEN_TICKET_BACKLOG_BY_DAY_SQL = statement(EVENTS_SQL, WAITING_PERIODS_SQL, """
SELECT d.day, coalesce(p.entered, 0) AS entered, coalesce(p.exited, 0) AS exited,
       sum(coalesce(p.entered, 0) - coalesce(p.exited, 0)) OVER (ORDER BY d.day) AS backlog
FROM (SELECT CAST(unnest(generate_series(CAST(min(changed_at) AS DATE), CAST(max(changed_at) AS DATE),
                                          INTERVAL 1 DAY)) AS DATE) AS day FROM ev) d
LEFT JOIN (
  SELECT day, sum(i) AS entered, sum(o) AS exited FROM (
    SELECT CAST(valid_from AS DATE) AS day, 1 AS i, 0 AS o FROM waiting
    UNION ALL
    SELECT CAST(valid_to AS DATE), 0, 1 FROM waiting WHERE valid_to IS NOT NULL)
  GROUP BY day) p ON p.day = d.day""")
