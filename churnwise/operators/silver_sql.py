"""DuckDB restatement of the silver builds, used to check the Spark jobs.

Each constant is a complete query over views named after the bronze tables.
``{as_of}`` placeholders take an ISO date.
"""

from churnwise.functions.sqltext import domain, title, trim, unjunk

_IDENTIFIABLE = "({c} LIKE '%@%' AND lower(trim({c}, ' ')) NOT IN ('', 'n/a', 'na', 'null', 'none', '-', '--', 'undefined', '(blank)'))"

SILVER_ACCOUNTS_SQL = f"""
SELECT account_id,
  {unjunk(trim('company_name'))} AS company_name,
  {unjunk(f"lower({trim('billing_email')})")} AS billing_email,
  {unjunk(domain('billing_email'))} AS email_domain,
  {unjunk(title('segment'))} AS segment,
  {unjunk(title('industry'))} AS industry,
  {unjunk(title('country'))} AS country,
  {unjunk(title('plan'))} AS plan,
  {unjunk(title('status'))} AS status,
  employee_count, mrr,
  {unjunk(trim('cs_owner'))} AS cs_owner,
  created_date, last_qbr_date, ingested_at,
  CAST(CASE WHEN health_score < 0 THEN 0 WHEN health_score > 100 THEN 100 ELSE health_score END AS INTEGER) AS health_score,
  CASE WHEN nps_score BETWEEN 0 AND 10 THEN nps_score END AS nps_score
FROM crm_accounts
WHERE account_id IS NOT NULL AND billing_email LIKE '%@%'
"""

SILVER_CONTRACTS_SQL = f"""
SELECT contract_id, account_id,
  {unjunk(title('plan'))} AS plan,
  start_date, end_date, arr,
  {unjunk(title('renewal_status'))} AS renewal_status,
  {unjunk(title('payment_status'))} AS payment_status,
  auto_renew,
  {unjunk(trim('contract_owner'))} AS contract_owner,
  CAST(end_date - DATE '{{as_of}}' AS INTEGER) AS days_until_expiry,
  ingested_at
FROM crm_contracts
WHERE contract_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date
"""

DOMAIN_OWNERS_SQL = f"""
SELECT email_domain AS _domain, min(account_id) AS account_id
FROM ({SILVER_ACCOUNTS_SQL}) sa WHERE email_domain IS NOT NULL GROUP BY email_domain
"""

SILVER_EVENTS_SQL = f"""
SELECT event_id, account_id, org_id AS source_org_id,
  lower({trim('admin_email')}) AS admin_email,
  {trim('user_id')} AS user_id,
  lower({trim('event_type')}) AS event_type,
  event_date, event_time, session_id,
  lower({trim('platform')}) AS platform,
  {unjunk(title('feature_module'))} AS feature_module,
  CASE WHEN duration_sec >= 0 THEN duration_sec END AS duration_sec,
  ingested_at
FROM (
  SELECT e.*, d.account_id,
    row_number() OVER (PARTITION BY e.org_id, e.user_id, e.event_type, e.event_date, e.event_time
                       ORDER BY e.ingested_at DESC NULLS FIRST, e.event_id ASC) AS rn
  FROM user_activity_events e
  JOIN ({DOMAIN_OWNERS_SQL}) d ON d._domain = {domain('e.admin_email')}
  WHERE e.event_id IS NOT NULL AND e.org_id IS NOT NULL AND e.event_date IS NOT NULL
    AND e.event_date <= DATE '{{as_of}}' AND {_IDENTIFIABLE.format(c='e.admin_email')}
) x WHERE rn = 1
"""

SILVER_TICKETS_SQL = f"""
SELECT ticket_id, account_id, org_id AS source_org_id,
  lower({trim('requester_email')}) AS requester_email,
  {unjunk(trim('subject'))} AS subject,
  {unjunk(title('category'))} AS category,
  {unjunk(title('priority'))} AS priority,
  {unjunk(title('status'))} AS status,
  created_date, resolved_date,
  CASE WHEN resolution_days >= 0 THEN resolution_days END AS resolution_days,
  CASE WHEN satisfaction BETWEEN 1 AND 5 THEN satisfaction END AS satisfaction,
  {unjunk(trim('assigned_agent'))} AS assigned_agent,
  reopened, ingested_at
FROM (
  SELECT t.*, d.account_id,
    row_number() OVER (PARTITION BY t.ticket_id, t.org_id ORDER BY t.ingested_at DESC NULLS FIRST) AS rn
  FROM support_tickets t
  JOIN ({DOMAIN_OWNERS_SQL}) d ON d._domain = {domain('t.requester_email')}
  WHERE t.ticket_id IS NOT NULL AND {_IDENTIFIABLE.format(c='t.requester_email')}
) x WHERE rn = 1
"""


def with_as_of(sql: str, as_of: str = "2025-06-30") -> str:
    return sql.replace("{as_of}", as_of)
