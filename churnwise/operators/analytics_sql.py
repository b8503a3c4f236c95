"""DuckDB restatement of the analytics and data-quality views, for checks.

Views are named after the bronze tables; ``{as_of}`` takes an ISO date.
"""

from churnwise.functions.sqltext import JUNK_LIST, domain, percent, ratio, trim
from churnwise.operators.silver_sql import SILVER_ACCOUNTS_SQL, SILVER_CONTRACTS_SQL, SILVER_EVENTS_SQL, SILVER_TICKETS_SQL

_SILVER = f"""WITH sa AS ({SILVER_ACCOUNTS_SQL}),
sc AS ({SILVER_CONTRACTS_SQL}),
se AS ({SILVER_EVENTS_SQL}),
st AS ({SILVER_TICKETS_SQL})
"""

ACCOUNT_360_SQL = _SILVER + """
SELECT a.account_id, a.status, a.cs_owner, a.mrr,
  CAST(coalesce(c.contracts, 0) AS BIGINT) AS contracts,
  CAST(coalesce(c.current_contracts, 0) AS BIGINT) AS current_contracts,
  c.current_arr,
  CAST(coalesce(e.events_last_30d, 0) AS BIGINT) AS events_last_30d,
  CAST(coalesce(e.active_users_30d, 0) AS BIGINT) AS active_users_30d,
  e.last_event_date,
  CAST(coalesce(t.open_tickets, 0) AS BIGINT) AS open_tickets,
  t.last_ticket_date
FROM sa a
LEFT JOIN (SELECT account_id, count(*) AS contracts,
    count(*) FILTER (WHERE start_date <= DATE '{as_of}' AND end_date >= DATE '{as_of}') AS current_contracts,
    CAST(sum(arr) FILTER (WHERE start_date <= DATE '{as_of}' AND end_date >= DATE '{as_of}') AS DECIMAL(20,2)) AS current_arr
  FROM sc GROUP BY account_id) c ON c.account_id = a.account_id
LEFT JOIN (SELECT account_id, count(*) FILTER (WHERE event_date >= DATE '{as_of}' - 30) AS events_last_30d,
    count(DISTINCT user_id) FILTER (WHERE event_date >= DATE '{as_of}' - 30) AS active_users_30d,
    max(event_date) AS last_event_date
  FROM se GROUP BY account_id) e ON e.account_id = a.account_id
LEFT JOIN (SELECT account_id, count(*) FILTER (WHERE status IN ('Open', 'In Progress')) AS open_tickets,
    max(created_date) AS last_ticket_date
  FROM st GROUP BY account_id) t ON t.account_id = a.account_id
"""

DORMANT_ACCOUNTS_SQL = _SILVER + """
SELECT a.account_id, a.company_name, a.cs_owner, a.mrr, l.last_event_date
FROM sa a LEFT JOIN (SELECT account_id, max(event_date) AS last_event_date FROM se GROUP BY account_id) l
  ON l.account_id = a.account_id
WHERE a.status IN ('Active', 'At Risk') AND (l.last_event_date IS NULL OR l.last_event_date < DATE '{as_of}' - 60)
"""

CONTRACT_OWNER_MISMATCH_SQL = _SILVER + """
SELECT c.contract_id, c.account_id, c.contract_owner, a.cs_owner
FROM sc c JOIN sa a ON a.account_id = c.account_id
WHERE c.contract_owner IS NOT NULL AND a.cs_owner IS NOT NULL AND c.contract_owner <> a.cs_owner
"""

EXPIRING_CONTRACTS_SQL = _SILVER + """
SELECT c.contract_id, c.account_id, a.company_name, a.cs_owner, a.status AS account_status, c.end_date,
  c.days_until_expiry, c.renewal_status, c.arr
FROM sc c LEFT JOIN sa a ON a.account_id = c.account_id
WHERE c.days_until_expiry BETWEEN 0 AND 30 AND c.renewal_status IS NOT NULL AND c.renewal_status <> 'Renewed'
ORDER BY c.end_date, c.contract_id
"""

OVERDUE_ARR_BY_OWNER_SQL = _SILVER + """
SELECT a.cs_owner, CAST(count(*) AS BIGINT) AS overdue_contracts, CAST(count(DISTINCT c.account_id) AS BIGINT) AS accounts_with_overdue,
  CAST(sum(c.arr) AS DECIMAL(20,2)) AS overdue_arr
FROM sc c JOIN sa a ON a.account_id = c.account_id
WHERE c.payment_status = 'Overdue' GROUP BY a.cs_owner
"""

MRR_ARR_GAP_SQL = _SILVER + f"""
SELECT account_id, mrr, contract_mrr, CAST(mrr - contract_mrr AS DECIMAL(20,2)) AS gap
FROM (SELECT a.account_id, a.mrr, {ratio('cur.arr_sum', '12', 2, 20)} AS contract_mrr
  FROM sa a LEFT JOIN (SELECT account_id, sum(arr) AS arr_sum FROM sc
      WHERE start_date <= DATE '{{as_of}}' AND end_date >= DATE '{{as_of}}' GROUP BY account_id) cur
    ON cur.account_id = a.account_id
  WHERE a.status IN ('Active', 'At Risk')) x
"""

RENEWAL_CALENDAR_SQL = _SILVER + """
SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, renewal_status, CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(DISTINCT account_id) AS BIGINT) AS accounts, CAST(sum(arr) AS DECIMAL(20,2)) AS arr_total
FROM sc WHERE end_date >= DATE '{as_of}' AND end_date <= DATE '{as_of}' + 365
GROUP BY 1, 2
"""

ENGAGEMENT_WEEKLY_SQL = _SILVER + """
SELECT account_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM se GROUP BY 1, 2
"""

PLATFORM_USAGE_SQL = _SILVER + """
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, platform, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM se GROUP BY 1, 2
"""

FEATURE_ADOPTION_SQL = _SILVER + f"""
SELECT m.account_id, m.feature_module, m.events, m.users,
  CASE WHEN u.active > 0 THEN {percent('m.users', 'u.active')} END AS adoption_pct
FROM (SELECT account_id, feature_module, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
      FROM se WHERE event_date >= DATE '{{as_of}}' - 30 AND feature_module IS NOT NULL GROUP BY 1, 2) m
LEFT JOIN (SELECT account_id, count(DISTINCT user_id) AS active FROM se WHERE event_date >= DATE '{{as_of}}' - 30 GROUP BY 1) u
  ON u.account_id = m.account_id
"""

TOP_ORGS_BY_ACTIVITY_SQL = _SILVER + """
SELECT source_org_id, events, rank FROM (
  SELECT source_org_id, CAST(count(*) AS BIGINT) AS events, CAST(rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS rank
  FROM se WHERE event_date >= DATE '{as_of}' - 30 GROUP BY source_org_id) x
WHERE rank <= 20 ORDER BY rank, source_org_id
"""

USER_RETENTION_COHORTS_SQL = _SILVER + """
, act AS (SELECT DISTINCT account_id, user_id, CAST(date_trunc('month', event_date) AS DATE) AS month FROM se WHERE user_id IS NOT NULL),
coh AS (SELECT account_id, user_id, min(month) AS cohort_month FROM act GROUP BY 1, 2)
SELECT a.account_id, c.cohort_month,
  CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS month_offset,
  CAST(count(*) AS BIGINT) AS users
FROM act a JOIN coh c ON c.account_id = a.account_id AND c.user_id = a.user_id
GROUP BY 1, 2, 3
"""

TICKET_BACKLOG_AGING_SQL = _SILVER + """
SELECT account_id, priority,
  CASE WHEN created_date IS NULL THEN 'unknown' WHEN DATE '{as_of}' - created_date < 0 THEN 'future'
       WHEN DATE '{as_of}' - created_date <= 7 THEN '0-7' WHEN DATE '{as_of}' - created_date <= 30 THEN '8-30'
       WHEN DATE '{as_of}' - created_date <= 90 THEN '31-90' ELSE '91+' END AS age_bucket,
  CAST(count(*) AS BIGINT) AS tickets
FROM st WHERE status IN ('Open', 'In Progress', 'Pending Customer') GROUP BY 1, 2, 3
"""

AGENT_CSAT_SQL = _SILVER + f"""
SELECT assigned_agent, tickets, resolved, rated, {ratio('s', 'rated')} AS avg_satisfaction, low_ratings
FROM (SELECT assigned_agent, CAST(count(*) AS BIGINT) AS tickets,
        CAST(count(*) FILTER (WHERE status IN ('Resolved', 'Closed')) AS BIGINT) AS resolved,
        CAST(count(satisfaction) AS BIGINT) AS rated, sum(satisfaction) AS s,
        CAST(count(*) FILTER (WHERE satisfaction <= 2) AS BIGINT) AS low_ratings
      FROM st GROUP BY 1) x
"""

CATEGORY_RESOLUTION_TIMES_SQL = _SILVER + f"""
SELECT category, n AS resolved_tickets, {ratio('s', 'n')} AS avg_resolution_days, p50 AS p50_resolution_days,
  p90 AS p90_resolution_days, mx AS max_resolution_days
FROM (SELECT category, CAST(count(*) AS BIGINT) AS n, sum(resolution_days) AS s,
        CAST(quantile_cont(resolution_days, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(resolution_days, 0.9) AS DOUBLE) AS p90,
        max(resolution_days) AS mx
      FROM st WHERE resolution_days IS NOT NULL GROUP BY 1) x
"""

REOPEN_RATE_BY_CATEGORY_SQL = _SILVER + f"""
SELECT category, tickets, reopened, {percent('reopened', 'tickets')} AS reopen_pct
FROM (SELECT category, CAST(count(*) AS BIGINT) AS tickets, CAST(count(*) FILTER (WHERE reopened) AS BIGINT) AS reopened
      FROM st GROUP BY 1) x
"""

APPROX_DURATION_QUANTILES_SQL = _SILVER + """
SELECT feature_module, CAST(count(*) AS BIGINT) AS n, CAST(quantile_cont(duration_sec, 0.5) AS DOUBLE) AS p50,
  CAST(quantile_cont(duration_sec, 0.9) AS DOUBLE) AS p90, CAST(quantile_cont(duration_sec, 0.99) AS DOUBLE) AS p99
FROM se WHERE feature_module IS NOT NULL AND duration_sec IS NOT NULL GROUP BY 1
"""

APPROX_TOP_ORGS_SQL = _SILVER + """
SELECT source_org_id, CAST(n AS DOUBLE) AS events_est, n / total AS share_est
FROM (SELECT source_org_id, count(*) AS n, sum(count(*)) OVER () AS total FROM se GROUP BY 1) x
WHERE n >= 0.01 * total
"""

EVENT_RETRY_DUPLICATES_SQL = _SILVER + f"""
, owners AS (SELECT email_domain AS d, min(account_id) AS account_id FROM sa WHERE email_domain IS NOT NULL GROUP BY 1),
matched AS (
  SELECT o.account_id, count(*) AS n FROM user_activity_events e JOIN owners o ON o.d = {domain('e.admin_email')}
  WHERE e.event_id IS NOT NULL AND e.org_id IS NOT NULL AND e.event_date IS NOT NULL AND e.event_date <= DATE '{{as_of}}'
    AND e.admin_email LIKE '%@%' AND lower({trim('e.admin_email')}) NOT IN {JUNK_LIST}
  GROUP BY 1),
kept AS (SELECT account_id, count(*) AS n FROM se GROUP BY 1)
SELECT m.account_id, CAST(m.n AS BIGINT) AS matched_events, CAST(coalesce(k.n, 0) AS BIGINT) AS kept_events,
  CAST(m.n - coalesce(k.n, 0) AS BIGINT) AS removed
FROM matched m LEFT JOIN kept k ON k.account_id = m.account_id
"""

UNRESOLVED_ACTIVITY_DOMAINS_SQL = _SILVER + f"""
, known AS (SELECT DISTINCT email_domain AS d FROM sa WHERE email_domain IS NOT NULL)
SELECT 'events' AS source, {domain('admin_email')} AS domain, CAST(count(*) AS BIGINT) AS rows
FROM user_activity_events
WHERE admin_email LIKE '%@%' AND lower({trim('admin_email')}) NOT IN {JUNK_LIST} AND {domain('admin_email')} NOT IN (SELECT d FROM known)
GROUP BY 2
UNION ALL
SELECT 'tickets', {domain('requester_email')}, CAST(count(*) AS BIGINT)
FROM support_tickets
WHERE requester_email LIKE '%@%' AND lower({trim('requester_email')}) NOT IN {JUNK_LIST} AND {domain('requester_email')} NOT IN (SELECT d FROM known)
GROUP BY 2
"""

SHARED_DOMAINS_SQL = _SILVER + """
SELECT email_domain, CAST(count(*) AS BIGINT) AS accounts, min(account_id) AS chosen_account_id, list_sort(list(account_id)) AS account_ids
FROM sa WHERE email_domain IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

LAYER_ROW_COUNTS_SQL = _SILVER + """
SELECT 'crm_accounts' AS tabela, CAST(count(*) AS BIGINT) AS registros FROM sa
UNION ALL SELECT 'crm_contracts', CAST(count(*) AS BIGINT) FROM sc
UNION ALL SELECT 'user_activity_events', CAST(count(*) AS BIGINT) FROM se
UNION ALL SELECT 'support_tickets', CAST(count(*) AS BIGINT) FROM st
"""
