"""Analyst report jobs over the analysis table, the fact table and master data.

``marts`` names the folder of stored marts, as loaded by ``daily_ticket_load`` or
``backfill_ticket_dates``; reports then read only the columns they need from it.
Without it they build these columns from the raw sources first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import reports
from ..plans.marts import ANALYSIS_COLUMNS
from ..plans.warehouse import Warehouse
from .shared_sql import ANALYSIS_PIPELINE_SQL, CLEAN_TABLES_SQL, COUNTRIES_SQL, PIPELINE_SQL, statement


def _analysis(spark: SparkSession, root: str, marts: str | None, *columns: str) -> tuple[Warehouse, DataFrame]:
    w = Warehouse(spark, root, marts=marts)
    return w, w.analysis_columns(*(columns or ANALYSIS_COLUMNS))


def top_repeat_requesters(spark: SparkSession, root: str, k: int = 20, marts: str | None = None) -> DataFrame:
    """The k investors with the most tickets (more than one), with first and last ticket times."""
    return reports.top_repeat_requesters(_analysis(spark, root, marts, "investor_id", "investor_name", "created_at")[1], k)


def ticket_trajectory_by_rank(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Tickets per investor ticket number and topic category, with the share within each number."""
    return reports.ticket_trajectory_by_rank(_analysis(spark, root, marts, "ticket_rank_for_investor", "topic_category")[1])


def tickets_by_region(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.tickets_by_region(_analysis(spark, root, marts, "investor_region", "investor_id")[1])


def partner_demand_per_investor(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Tickets per partner over all of its investors, partners without tickets included."""
    w, a = _analysis(spark, root, marts, "partner_id")
    return reports.partner_demand_per_investor(w.partners, w.enriched_investors, a)


def resolution_time_by_partner(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Resolved tickets, mean, median and 90th percentile resolution hours per partner."""
    w, a = _analysis(spark, root, marts, "partner_id", "resolution_hours")
    return reports.resolution_time_by_partner(a, w.partners)


def partner_type_comparison(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.partner_type_comparison(_analysis(spark, root, marts, "partner_type", "partner_id", "investor_id", "resolution_hours", "topic_category")[1])


def resolution_time_by_local_hour(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.resolution_time_by_local_hour(_analysis(spark, root, marts, "ticket_created_local_hour", "resolution_hours")[1])


def contact_share_by_local_hour(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.contact_share_by_local_hour(_analysis(spark, root, marts, "ticket_created_local_hour")[1])


def staffing_load_by_region_hour(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.staffing_load_by_region_hour(_analysis(spark, root, marts, "investor_region", "created_at")[1])


def volume_by_days_to_close(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.volume_by_days_to_close(_analysis(spark, root, marts, "days_to_close", "topic_category")[1])


def priority_vs_close_size(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.priority_vs_close_size(_analysis(spark, root, marts, "priority", "days_to_close", "total_committed_aum")[1])


def tickets_per_close_window(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Every close with its partner's analysis tickets created within 30 days, before, on and after."""
    w, a = _analysis(spark, root, marts, "partner_id", "created_at")
    return reports.tickets_per_close_window(w.closes, a)


def close_adjacent_activity_by_partner(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.close_adjacent_activity_by_partner(_analysis(spark, root, marts, "partner_id", "days_to_close")[1])


def compliance_friction_by_partner(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.compliance_friction_by_partner(_analysis(spark, root, marts, "partner_id", "topic_category", "primary_topic")[1])


def capital_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Completed-close capital split evenly over each partner's investors, by investor region."""
    w = Warehouse(spark, root)
    regions = reports.investor_regions(w.investors, w.resolved_countries, w.countries)
    return reports.capital_share_by_region(w.closes, w.enriched_investors, regions)


def market_penetration_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Investors per country against the latest known addressable market."""
    w = Warehouse(spark, root)
    regions = reports.investor_regions(w.investors, w.resolved_countries, w.countries)
    return reports.market_penetration_by_country(w.countries, regions, w.sources.market_sizes)


def kyc_share_by_jurisdiction(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    return reports.kyc_share_by_jurisdiction(_analysis(spark, root, marts, "place_id", "primary_topic")[1])


def regional_sla_breach_rates(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Resolution-target breach rates per service-target row (region, priority)."""
    w, a = _analysis(spark, root, marts, "investor_region", "priority", "resolution_hours")
    return reports.regional_sla_breach_rates(w.sources.sla_targets, a)


def topic_by_partner_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.topic_by_partner_matrix(Warehouse(spark, root).fact_table)


def rm_workload_balance(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return reports.rm_workload_balance(w.managers, w.investors, w.fact_table)


def tag_dimension(spark: SparkSession, root: str) -> DataFrame:
    return reports.tag_dimension(Warehouse(spark, root).tickets)


def _obt(final: str) -> str:
    return statement(*ANALYSIS_PIPELINE_SQL, final)


TOP_REPEAT_REQUESTERS_SQL = _obt("""
SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, investor_id) AS INTEGER) AS rank, * FROM (
  SELECT investor_id, min(investor_name) AS investor_name, count(*) AS ticket_count,
         min(created_at) AS first_ticket_at, max(created_at) AS last_ticket_at
  FROM obt GROUP BY investor_id HAVING count(*) > 1
  ORDER BY ticket_count DESC, investor_id LIMIT 20)""")

TICKET_TRAJECTORY_BY_RANK_SQL = _obt("""
SELECT ticket_rank_for_investor AS ticket_rank, topic_category, count(*) AS tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY ticket_rank_for_investor) AS share_of_rank
FROM obt GROUP BY ticket_rank_for_investor, topic_category""")

TICKETS_BY_REGION_SQL = _obt("""
SELECT investor_region, count(*) AS tickets, count(DISTINCT investor_id) AS investors,
       count(*) / count(DISTINCT investor_id) AS tickets_per_investor
FROM obt GROUP BY investor_region""")

PARTNER_DEMAND_PER_INVESTOR_SQL = _obt("""
SELECT p.partner_id, p.partner_name, p.partner_type, coalesce(i.n, 0) AS investors, coalesce(t.n, 0) AS tickets,
       CASE WHEN coalesce(i.n, 0) > 0 THEN coalesce(t.n, 0) / i.n END AS tickets_per_investor
FROM prt p
LEFT JOIN (SELECT partner_id, count(*) AS n FROM einv GROUP BY partner_id) i ON i.partner_id = p.partner_id
LEFT JOIN (SELECT partner_id, count(*) AS n FROM obt GROUP BY partner_id) t ON t.partner_id = p.partner_id""")

RESOLUTION_TIME_BY_PARTNER_SQL = _obt("""
SELECT o.partner_id, (SELECT min(partner_name) FROM prt p WHERE p.partner_id = o.partner_id) AS partner_name,
       count(*) AS resolved_tickets, avg(resolution_hours) AS avg_resolution_hours,
       quantile_cont(resolution_hours, 0.5) AS median_resolution_hours,
       quantile_cont(resolution_hours, 0.9) AS p90_resolution_hours
FROM obt o WHERE resolution_hours IS NOT NULL GROUP BY o.partner_id""")

PARTNER_TYPE_COMPARISON_SQL = _obt("""
SELECT partner_type, count(*) AS tickets, count(DISTINCT investor_id) AS investors,
       count(DISTINCT partner_id) AS partners, avg(resolution_hours) AS avg_resolution_hours,
       count(*) FILTER (WHERE topic_category = 'close_critical') / count(*) AS close_critical_share
FROM obt GROUP BY partner_type""")

RESOLUTION_TIME_BY_LOCAL_HOUR_SQL = _obt("""
SELECT ticket_created_local_hour AS local_hour, count(*) AS tickets, avg(resolution_hours) AS avg_resolution_hours,
       quantile_cont(resolution_hours, 0.5) AS median_resolution_hours
FROM obt WHERE resolution_hours IS NOT NULL GROUP BY ticket_created_local_hour""")

CONTACT_SHARE_BY_LOCAL_HOUR_SQL = _obt("""
SELECT ticket_created_local_hour AS local_hour, count(*) AS tickets, count(*) / sum(count(*)) OVER () AS share
FROM obt GROUP BY ticket_created_local_hour""")

STAFFING_LOAD_BY_REGION_HOUR_SQL = _obt("""
SELECT investor_region, CAST(hour(created_at) AS INTEGER) AS utc_hour, count(*) AS tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY investor_region) AS share_of_region,
       count(*) / (SELECT count(DISTINCT CAST(created_at AS DATE)) FROM obt) AS avg_per_day
FROM obt GROUP BY investor_region, hour(created_at)""")

VOLUME_BY_DAYS_TO_CLOSE_SQL = _obt("""
SELECT days_to_close, topic_category, count(*) AS tickets FROM obt WHERE days_to_close IS NOT NULL
GROUP BY days_to_close, topic_category""")

PRIORITY_VS_CLOSE_SIZE_SQL = _obt("""
SELECT priority, count(*) AS tickets, avg(total_committed_aum) AS avg_committed_aum,
       max(total_committed_aum) AS max_committed_aum
FROM obt WHERE days_to_close IS NOT NULL GROUP BY priority""")

TICKETS_PER_CLOSE_WINDOW_SQL = _obt("""
SELECT c.close_id, c.partner_id, c.fund_name, c.scheduled_close_date,
       count(o.ticket_id) AS tickets,
       count(o.ticket_id) FILTER (WHERE CAST(o.created_at AS DATE) < c.scheduled_close_date) AS tickets_before,
       count(o.ticket_id) FILTER (WHERE CAST(o.created_at AS DATE) = c.scheduled_close_date) AS tickets_on,
       count(o.ticket_id) FILTER (WHERE CAST(o.created_at AS DATE) > c.scheduled_close_date) AS tickets_after
FROM cls c LEFT JOIN obt o ON o.partner_id = c.partner_id
     AND abs(c.scheduled_close_date - CAST(o.created_at AS DATE)) <= 30
GROUP BY c.close_id, c.partner_id, c.fund_name, c.scheduled_close_date""")

CLOSE_ADJACENT_ACTIVITY_BY_PARTNER_SQL = _obt("""
SELECT partner_id, count(*) AS tickets, count(days_to_close) AS close_adjacent_tickets,
       count(days_to_close) / count(*) AS close_adjacent_share
FROM obt GROUP BY partner_id""")

COMPLIANCE_FRICTION_BY_PARTNER_SQL = _obt("""
SELECT partner_id, count(*) AS tickets, count(*) FILTER (WHERE topic_category = 'compliance') AS compliance_tickets,
       count(*) FILTER (WHERE topic_category = 'compliance') / count(*) AS compliance_share,
       count(*) FILTER (WHERE primary_topic = 'kyc') AS kyc_tickets
FROM obt GROUP BY partner_id""")

_REGIONS_SQL = """
ireg AS (
  SELECT i.investor_id, rc.place_id, g.region
  FROM inv i LEFT JOIN rc ON rc.source_country_name = trim(i.country, ' ')
  LEFT JOIN (SELECT cca3, min_by(region, common_name) AS region, min(common_name) AS common_name
             FROM ctry GROUP BY cca3) g ON g.cca3 = rc.place_id
)
"""

CAPITAL_SHARE_BY_REGION_SQL = statement(*PIPELINE_SQL, COUNTRIES_SQL, _REGIONS_SQL, """
SELECT r.region AS investor_region, count(*) AS investors, sum(cap.capital / sz.n) AS allocated_aum,
       sum(cap.capital / sz.n) / sum(sum(cap.capital / sz.n)) OVER () AS aum_share
FROM einv e
JOIN (SELECT partner_id, CAST(sum(total_committed_aum) AS DOUBLE) AS capital FROM cls
      WHERE close_status = 'completed' AND partner_id IS NOT NULL GROUP BY partner_id
      HAVING sum(total_committed_aum) IS NOT NULL) cap ON cap.partner_id = e.partner_id
JOIN (SELECT partner_id, count(*) AS n FROM einv WHERE partner_id IS NOT NULL GROUP BY partner_id) sz
  ON sz.partner_id = e.partner_id
LEFT JOIN ireg r ON r.investor_id = e.investor_id
GROUP BY r.region""")

MARKET_PENETRATION_BY_COUNTRY_SQL = statement(CLEAN_TABLES_SQL, COUNTRIES_SQL, _REGIONS_SQL, """
SELECT c.cca3, c.common_name, coalesce(i.n, 0) AS investors, m.addressable_investors,
       CASE WHEN m.addressable_investors <> 0 THEN coalesce(i.n, 0) / m.addressable_investors END AS penetration
FROM (SELECT cca3, min(common_name) AS common_name FROM ctry GROUP BY cca3) c
LEFT JOIN (SELECT place_id, count(DISTINCT investor_id) AS n FROM ireg WHERE place_id IS NOT NULL
           GROUP BY place_id) i ON i.place_id = c.cca3
LEFT JOIN (SELECT upper(trim(cca3, ' ')) AS cca3,
                  arg_max(addressable_investors, as_of_year) AS addressable_investors
           FROM country_market_sizes WHERE addressable_investors IS NOT NULL
           GROUP BY upper(trim(cca3, ' '))) m ON m.cca3 = c.cca3""")

KYC_SHARE_BY_JURISDICTION_SQL = _obt("""
SELECT place_id, count(*) AS tickets, count(*) FILTER (WHERE primary_topic = 'kyc') AS kyc_tickets,
       count(*) FILTER (WHERE primary_topic = 'kyc') / count(*) AS kyc_share
FROM obt GROUP BY place_id""")

REGIONAL_SLA_BREACH_RATES_SQL = _obt("""
SELECT s.region, s.priority, count(o.resolution_hours) AS resolved_tickets,
       count(*) FILTER (WHERE o.resolution_hours > s.resolution_hours) AS breaches,
       CASE WHEN count(o.resolution_hours) > 0
            THEN count(*) FILTER (WHERE o.resolution_hours > s.resolution_hours) / count(o.resolution_hours) END
         AS breach_rate
FROM (SELECT DISTINCT * FROM sla_targets) s
LEFT JOIN obt o ON o.investor_region = s.region AND o.priority = s.priority
GROUP BY s.region, s.priority""")

TOPIC_BY_PARTNER_MATRIX_SQL = statement(*PIPELINE_SQL, """
SELECT partner_id,
       count(*) FILTER (WHERE primary_topic = 'kyc') AS kyc,
       count(*) FILTER (WHERE primary_topic = 'commitment') AS commitment,
       count(*) FILTER (WHERE primary_topic = 'payment') AS payment,
       count(*) FILTER (WHERE primary_topic = 'e-signature') AS e_signature,
       count(*) FILTER (WHERE primary_topic = 'documents') AS documents,
       count(*) FILTER (WHERE primary_topic = 'onboarding') AS onboarding,
       count(*) FILTER (WHERE primary_topic = 'fund-info') AS fund_info,
       count(*) FILTER (WHERE primary_topic = 'portal') AS portal,
       count(*) FILTER (WHERE primary_topic = 'access') AS access,
       count(*) FILTER (WHERE primary_topic = 'account') AS account,
       count(*) FILTER (WHERE primary_topic = 'other') AS other,
       count(*) AS total
FROM fact GROUP BY partner_id""")

RM_WORKLOAD_BALANCE_SQL = statement(*PIPELINE_SQL, """
SELECT *, CASE WHEN investors > 0 THEN tickets / investors END AS tickets_per_investor,
       CASE WHEN investors > 0 AND sum(investors) OVER () > 0 AND sum(tickets) OVER () > 0
            THEN (tickets / investors) / (sum(tickets) OVER () / sum(investors) OVER ()) END AS load_ratio
FROM (
  SELECT m.rm_id, m.rm_name,
         (SELECT count(*) FROM inv i WHERE i.relationship_manager_id = m.rm_id) AS investors,
         (SELECT count(*) FROM fact f JOIN inv i ON i.investor_id = f.investor_id
           WHERE i.relationship_manager_id = m.rm_id) AS tickets,
         (SELECT count(*) FROM fact f JOIN inv i ON i.investor_id = f.investor_id
           WHERE i.relationship_manager_id = m.rm_id AND f.resolution_method = 'rm_email') AS rm_raised_tickets
  FROM mgr m)""")

TAG_DIMENSION_SQL = statement(CLEAN_TABLES_SQL, """
SELECT ticket_id, tag, CAST(min(pos) AS INTEGER) AS tag_position FROM (
  SELECT ticket_id, tag, row_number() OVER (PARTITION BY ticket_id ORDER BY idx) AS pos FROM (
    SELECT ticket_id, trim(unnest(string_split(tags, ',')), ' ') AS tag,
           generate_subscripts(string_split(tags, ','), 1) AS idx
    FROM tix WHERE tags IS NOT NULL)
  WHERE tag <> '')
GROUP BY ticket_id, tag""")
