"""Plain-SQL statements of the pipeline, for checking the Spark plans.

Each constant is a list of common table expressions (``name AS (...)``) over
the raw sources registered as views under their own names. They are written
in the most direct form, not the optimised one: identity resolution as an OR
join, label matching as a cross join, nearest close as a band join with a
window. ``statement`` joins fragments and a final SELECT into one query.
The dialect is DuckDB.
"""

from __future__ import annotations

from ..functions.countries import ALIAS_RULES


def statement(*parts: str) -> str:
    """``WITH`` the given CTE fragments, then the last part as the final SELECT."""
    *ctes, final = parts
    body = ",\n".join(p.strip().rstrip(",") for p in ctes)
    return f"WITH {body}\n{final}"


CLEAN_TABLES_SQL = r"""
tix AS (
  SELECT ticket_id,
         lower(trim(requester_email, ' ')) AS requester_email,
         trim(requester_name, ' ') AS requester_name,
         trim(subject, ' ') AS subject,
         lower(trim(status, ' ')) AS status,
         lower(trim(priority, ' ')) AS priority,
         created_at, resolved_at,
         trim(tags, ' ') AS tags,
         nullif(trim(partner_label, ' '), '') AS partner_label,
         CAST(date_diff('microsecond', created_at, resolved_at) AS DOUBLE) / 3600000000.0 AS resolution_hours,
         CASE WHEN strpos(tags, 'kyc') > 0 THEN 'kyc'
              WHEN strpos(tags, 'commitment') > 0 THEN 'commitment'
              WHEN strpos(tags, 'payment') > 0 THEN 'payment'
              WHEN strpos(tags, 'e-signature') > 0 THEN 'e-signature'
              WHEN strpos(tags, 'documents') > 0 THEN 'documents'
              WHEN strpos(tags, 'onboarding') > 0 THEN 'onboarding'
              WHEN strpos(tags, 'fund-info') > 0 THEN 'fund-info'
              WHEN strpos(tags, 'portal') > 0 THEN 'portal'
              WHEN strpos(tags, 'access') > 0 THEN 'access'
              WHEN strpos(tags, 'account') > 0 THEN 'account'
              ELSE 'other' END AS primary_topic,
         CASE WHEN strpos(tags, 'kyc') > 0 THEN 'compliance'
              WHEN strpos(tags, 'onboarding') > 0 THEN 'compliance'
              WHEN strpos(tags, 'commitment') > 0 THEN 'close_critical'
              WHEN strpos(tags, 'payment') > 0 THEN 'close_critical'
              WHEN strpos(tags, 'e-signature') > 0 THEN 'close_critical'
              WHEN strpos(tags, 'documents') > 0 THEN 'close_critical'
              WHEN strpos(tags, 'fund-info') > 0 THEN 'pre_investment'
              WHEN strpos(tags, 'portal') > 0 THEN 'platform'
              WHEN strpos(tags, 'access') > 0 THEN 'platform'
              WHEN strpos(tags, 'account') > 0 THEN 'platform'
              ELSE 'other' END AS topic_category
  FROM (SELECT DISTINCT * FROM freshdesk_tickets)
),
inv AS (
  SELECT investor_id, user_id, lower(trim(email, ' ')) AS email, trim(full_name, ' ') AS full_name,
         entity_id, trim(country, ' ') AS country, created_at,
         CASE WHEN trim(relationship_manager_id, ' ') = '' THEN NULL ELSE relationship_manager_id END
           AS relationship_manager_id
  FROM (SELECT DISTINCT * FROM platform_investors)
),
ent AS (
  SELECT entity_id, trim(entity_name, ' ') AS entity_name, partner_id,
         lower(trim(entity_type, ' ')) AS entity_type, lower(trim(kyc_status, ' ')) AS kyc_status
  FROM platform_entities
),
prt AS (
  SELECT partner_id, trim(partner_name, ' ') AS partner_name, lower(trim(partner_type, ' ')) AS partner_type
  FROM platform_partners
),
mgr AS (
  SELECT rm_id, partner_id, trim(name, ' ') AS rm_name, lower(trim(email, ' ')) AS email
  FROM platform_relationship_managers
),
cls AS (
  SELECT close_id, fund_id, trim(fund_name, ' ') AS fund_name, partner_id, close_number,
         scheduled_close_date, lower(trim(close_status, ' ')) AS close_status, total_committed_aum
  FROM platform_fund_closes
),
ctry AS (
  SELECT trim(common_name, ' ') AS common_name, trim(official_name, ' ') AS official_name,
         upper(trim(cca2, ' ')) AS cca2, upper(trim(cca3, ' ')) AS cca3,
         trim(region, ' ') AS region, trim(subregion, ' ') AS subregion,
         trim(primary_timezone, ' ') AS primary_timezone,
         CASE WHEN trim(primary_timezone, ' ') = 'UTC' THEN 0.0
              WHEN regexp_full_match(trim(primary_timezone, ' '), 'UTC[+-][0-9]{2}:[0-9]{2}')
              THEN (CASE WHEN substr(trim(primary_timezone, ' '), 4, 1) = '-' THEN -1.0 ELSE 1.0 END)
                   * (CAST(substr(trim(primary_timezone, ' '), 5, 2) AS DOUBLE)
                      + CAST(substr(trim(primary_timezone, ' '), 8, 2) AS DOUBLE) / 60.0)
         END AS timezone_offset_hours
  FROM country_reference
)
"""

REQUESTERS_SQL = r"""
cand AS (
  SELECT i.*, m.email AS rm_email FROM inv i LEFT JOIN mgr m ON m.rm_id = i.relationship_manager_id
),
tkey AS (
  SELECT t.*, nullif(t.requester_email, '') AS k_email,
         nullif(lower(trim(regexp_replace(t.requester_name, '^(mr|mrs|ms|dr|miss|prof|sir|lady)\.?\s+', '', 'i'), ' ')), '') AS k_name
  FROM tix t
),
pairs AS (
  SELECT t.ticket_id, c.investor_id, c.entity_id, c.relationship_manager_id, c.created_at AS inv_created,
         CASE WHEN t.k_email = nullif(c.email, '') THEN 1
              WHEN t.k_email = nullif(c.rm_email, '') THEN 2 ELSE 3 END AS rule_no
  FROM tkey t JOIN cand c
    ON t.k_email = nullif(c.email, '') OR t.k_email = nullif(c.rm_email, '')
       OR t.k_name = nullif(lower(c.full_name), '')
),
won AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY ticket_id
                                   ORDER BY rule_no, inv_created DESC NULLS FIRST, investor_id) AS rn
    FROM pairs p) WHERE rn = 1
),
req AS (
  SELECT t.*,
         CASE WHEN w.investor_id IS NULL THEN 'unresolved' ELSE 'investor' END AS requester_type,
         CASE w.rule_no WHEN 1 THEN 'email' WHEN 2 THEN 'rm_email' WHEN 3 THEN 'name' ELSE 'unresolved' END
           AS resolution_method,
         coalesce(w.relationship_manager_id IS NOT NULL, false) AS has_relationship_manager,
         w.investor_id AS resolved_investor_id, w.entity_id AS resolved_entity_id
  FROM tix t LEFT JOIN won w ON w.ticket_id = t.ticket_id
)
"""

LABELS_SQL = r"""
lab AS (SELECT DISTINCT partner_label FROM tix WHERE partner_label IS NOT NULL),
lm AS (
  SELECT partner_label, partner_id, partner_name FROM (
    SELECT l.partner_label, p.partner_id, p.partner_name,
           row_number() OVER (PARTITION BY l.partner_label ORDER BY length(p.partner_name), p.partner_id) AS rn
    FROM lab l CROSS JOIN prt p
    WHERE lower(l.partner_label) = lower(p.partner_name)
       OR contains(lower(l.partner_label), lower(p.partner_name))
       OR contains(lower(p.partner_name), lower(l.partner_label))
       OR (length(l.partner_label) >= 3
           AND starts_with(lower(p.partner_name), split_part(lower(l.partner_label), ' ', 1)))
  ) WHERE rn = 1
)
"""

ENRICHED_INVESTORS_SQL = r"""
einv AS (
  SELECT i.investor_id, i.user_id, i.email, i.full_name, i.country, i.created_at, i.relationship_manager_id,
         e.entity_id, e.entity_name, e.entity_type, e.kyc_status, e.partner_id, p.partner_name, p.partner_type
  FROM inv i LEFT JOIN ent e ON e.entity_id = i.entity_id LEFT JOIN prt p ON p.partner_id = e.partner_id
)
"""

FACT_SQL = r"""
fact AS (
  SELECT r.ticket_id, CAST(r.created_at AS DATE) AS created_date_key, r.resolved_investor_id AS investor_id,
         ei.entity_id,
         CASE WHEN ei.partner_id IS NOT NULL THEN ei.partner_id ELSE lm.partner_id END AS partner_id,
         r.requester_type, r.resolution_method, r.has_relationship_manager, r.requester_email,
         r.requester_name, ei.full_name AS investor_name, ei.country, ei.entity_name, ei.entity_type,
         ei.kyc_status,
         CASE WHEN ei.partner_id IS NOT NULL THEN ei.partner_name ELSE lm.partner_name END AS partner_name,
         ei.partner_type, r.subject, r.status, r.priority, r.created_at, r.resolved_at, r.tags,
         r.primary_topic, r.topic_category, r.partner_label, r.resolution_hours,
         CASE WHEN ei.partner_id IS NOT NULL THEN 'foreign_key'
              WHEN lm.partner_id IS NOT NULL THEN 'label' ELSE 'none' END AS partner_source
  FROM req r
  LEFT JOIN einv ei ON ei.investor_id = r.resolved_investor_id
  LEFT JOIN lm ON lm.partner_label = r.partner_label
)
"""

_ALIAS_CASE = "\n".join(
    f"              WHEN lower(s) {'LIKE' if kind != 'equals' else '='} "
    f"'{('%' if kind == 'contains' else '') + pattern + ('%' if kind != 'equals' else '')}' THEN '{code}'"
    for kind, pattern, code in ALIAS_RULES)

COUNTRIES_SQL = r"""
texts AS (
  SELECT DISTINCT trim(country, ' ') AS s FROM inv WHERE country IS NOT NULL AND trim(country, ' ') <> ''
),
by_common AS (
  SELECT t.s, min(c.cca3) AS code FROM texts t JOIN ctry c ON lower(t.s) = lower(c.common_name) GROUP BY t.s
),
by_official AS (
  SELECT t.s, min(c.cca3) AS code FROM texts t JOIN ctry c ON lower(t.s) = lower(c.official_name) GROUP BY t.s
),
by_alias AS (
  SELECT t.s, min(upper(trim(a.cca3, ' '))) AS code FROM texts t
  JOIN country_name_aliases a ON lower(t.s) = lower(trim(a.source_country_name, ' ')) GROUP BY t.s
),
by_rule AS (
  SELECT s, CASE
""" + _ALIAS_CASE + r"""
            END AS code FROM texts
),
rc AS (
  SELECT t.s AS source_country_name,
         coalesce(bc.code, bo.code, br.code, ba.code) AS place_id,
         CASE WHEN bc.code IS NOT NULL THEN 'common_name' WHEN bo.code IS NOT NULL THEN 'official_name'
              WHEN coalesce(br.code, ba.code) IS NOT NULL THEN 'fallback' ELSE 'unresolved' END AS match_method
  FROM texts t LEFT JOIN by_common bc ON bc.s = t.s LEFT JOIN by_official bo ON bo.s = t.s
       LEFT JOIN by_rule br ON br.s = t.s LEFT JOIN by_alias ba ON ba.s = t.s
)
"""

ANALYSIS_SQL = r"""
geo AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY cca3 ORDER BY common_name, official_name, cca2) AS rn
                 FROM ctry c) WHERE rn = 1
),
near AS (
  SELECT * FROM (
    SELECT f.ticket_id, c.close_id, c.fund_name, c.scheduled_close_date, c.total_committed_aum, c.close_status,
           c.close_number, CAST(c.scheduled_close_date - CAST(f.created_at AS DATE) AS INTEGER) AS days_to_close,
           row_number() OVER (PARTITION BY f.ticket_id
                              ORDER BY abs(c.scheduled_close_date - CAST(f.created_at AS DATE)),
                                       c.scheduled_close_date, c.close_id) AS rn
    FROM fact f JOIN cls c ON c.partner_id = f.partner_id
         AND abs(c.scheduled_close_date - CAST(f.created_at AS DATE)) <= 30
    WHERE f.investor_id IS NOT NULL) WHERE rn = 1
),
obt AS (
  SELECT f.ticket_id, f.requester_email, f.requester_name, f.subject, f.status, f.priority, f.tags,
         f.primary_topic, f.topic_category, f.partner_label, f.created_at, f.resolved_at, f.resolution_hours,
         f.investor_id, f.investor_name, f.country AS investor_country_raw, f.entity_id, f.entity_name,
         f.entity_type, f.kyc_status, f.partner_id, f.partner_name, f.partner_type, f.requester_type,
         f.resolution_method, f.has_relationship_manager, rc.place_id, g.cca2 AS country_code,
         g.common_name AS investor_country, g.region AS investor_region, g.subregion AS investor_subregion,
         g.primary_timezone AS investor_timezone, g.timezone_offset_hours AS investor_timezone_offset_hours,
         CAST((((hour(f.created_at) + CAST(round(g.timezone_offset_hours) AS INTEGER)) % 24) + 24) % 24 AS INTEGER)
           AS ticket_created_local_hour,
         n.fund_name, n.scheduled_close_date, n.days_to_close, n.total_committed_aum, n.close_status,
         n.close_number,
         rpad(dayname(f.created_at), 9, ' ') AS created_day_of_week,
         CAST(month(f.created_at) AS INTEGER) AS created_month,
         rpad(monthname(f.created_at), 9, ' ') AS created_month_name,
         CAST(quarter(f.created_at) AS INTEGER) AS created_quarter,
         CAST(year(f.created_at) AS INTEGER) AS created_year,
         dayofweek(f.created_at) IN (0, 6) AS created_on_weekend,
         count(*) OVER (PARTITION BY f.investor_id) AS investor_lifetime_ticket_count,
         count(*) OVER (PARTITION BY f.investor_id) > 1 AS is_repeat_investor,
         row_number() OVER (PARTITION BY f.investor_id ORDER BY f.created_at, f.ticket_id)
           AS ticket_rank_for_investor
  FROM fact f
  LEFT JOIN rc ON rc.source_country_name = f.country
  LEFT JOIN geo g ON g.cca3 = rc.place_id
  LEFT JOIN near n ON n.ticket_id = f.ticket_id
  WHERE f.investor_id IS NOT NULL
)
"""

FACT_COLUMNS_SQL = """ticket_id, created_date_key, investor_id, entity_id, partner_id, requester_type,
  resolution_method, has_relationship_manager, requester_email, requester_name, investor_name, country,
  entity_name, entity_type, kyc_status, partner_name, partner_type, subject, status, priority, created_at,
  resolved_at, tags, primary_topic, topic_category, partner_label, resolution_hours"""

PIPELINE_SQL = (CLEAN_TABLES_SQL, REQUESTERS_SQL, LABELS_SQL, ENRICHED_INVESTORS_SQL, FACT_SQL)
ANALYSIS_PIPELINE_SQL = PIPELINE_SQL + (COUNTRIES_SQL, ANALYSIS_SQL)
