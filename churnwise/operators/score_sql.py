"""DuckDB restatement of the churn signals and the gold score, for checks."""

from churnwise.functions.sqltext import percent, ratio
from churnwise.operators.silver_sql import (
    SILVER_ACCOUNTS_SQL,
    SILVER_CONTRACTS_SQL,
    SILVER_EVENTS_SQL,
    SILVER_TICKETS_SQL,
)

ACCOUNT_ENGAGEMENT_SQL = f"""
SELECT account_id, events_last_30d, events_prev_30d, active_users_30d,
  CASE WHEN events_last_30d = 0 AND events_prev_30d = 0 THEN CAST(-100 AS DECIMAL(10,1))
       WHEN events_prev_30d = 0 THEN CAST(0 AS DECIMAL(10,1))
       ELSE {percent('events_last_30d - events_prev_30d', 'events_prev_30d')} END AS engagement_change_pct,
  CAST(CASE WHEN events_last_30d = 0 THEN 30
       WHEN events_prev_30d > 0 AND 2 * events_last_30d < events_prev_30d THEN 25
       WHEN events_prev_30d > 0 AND 4 * events_last_30d < 3 * events_prev_30d THEN 15
       ELSE 0 END AS INTEGER) AS sinal_engajamento
FROM (
  SELECT account_id,
    CAST(count(*) FILTER (WHERE event_date >= DATE '{{as_of}}' - 30) AS BIGINT) AS events_last_30d,
    CAST(count(*) FILTER (WHERE event_date >= DATE '{{as_of}}' - 60 AND event_date < DATE '{{as_of}}' - 30) AS BIGINT) AS events_prev_30d,
    CAST(count(DISTINCT user_id) FILTER (WHERE event_date >= DATE '{{as_of}}' - 30) AS BIGINT) AS active_users_30d
  FROM ({SILVER_EVENTS_SQL}) se GROUP BY account_id
) a
"""

ACCOUNT_SUPPORT_METRICS_SQL = f"""
SELECT account_id, open_critical_tickets, reopened_tickets_30d,
  {ratio('csat_sum', 'csat_n')} AS avg_csat_90d,
  CAST((CASE WHEN open_critical_tickets >= 3 THEN 25 WHEN open_critical_tickets >= 1 THEN 15 ELSE 0 END)
     + (CASE WHEN reopened_tickets_30d >= 2 THEN 5 WHEN reopened_tickets_30d >= 1 THEN 3 ELSE 0 END) AS INTEGER) AS sinal_suporte
FROM (
  SELECT account_id,
    CAST(count(*) FILTER (WHERE priority IN ('Critical', 'High') AND status IN ('Open', 'In Progress')) AS BIGINT) AS open_critical_tickets,
    CAST(count(*) FILTER (WHERE reopened AND created_date >= DATE '{{as_of}}' - 30) AS BIGINT) AS reopened_tickets_30d,
    sum(satisfaction) FILTER (WHERE created_date >= DATE '{{as_of}}' - 90) AS csat_sum,
    count(satisfaction) FILTER (WHERE created_date >= DATE '{{as_of}}' - 90) AS csat_n
  FROM ({SILVER_TICKETS_SQL}) st GROUP BY account_id
) a
"""

ACCOUNT_CONTRACT_FLAGS_SQL = f"""
SELECT account_id, has_overdue, contract_expiring_soon, has_not_renewed,
  CAST((CASE WHEN has_overdue THEN 15 ELSE 0 END) + (CASE WHEN contract_expiring_soon THEN 10 ELSE 0 END)
     + (CASE WHEN has_not_renewed THEN 10 ELSE 0 END) AS INTEGER) AS sinal_contrato
FROM (
  SELECT account_id,
    bool_or(payment_status = 'Overdue') AS has_overdue,
    bool_or(days_until_expiry BETWEEN 0 AND 30 AND renewal_status <> 'Renewed') AS contract_expiring_soon,
    bool_or(renewal_status = 'Not Renewed') AS has_not_renewed
  FROM ({SILVER_CONTRACTS_SQL}) sc GROUP BY account_id
) a
"""

CRM_SIGNAL_SQL = f"""
SELECT account_id, health_score, nps_score,
  CAST((CASE WHEN health_score < 30 THEN 15 WHEN health_score < 50 THEN 10 WHEN health_score < 70 THEN 5 ELSE 0 END)
     + (CASE WHEN nps_score IS NULL THEN 5 WHEN nps_score <= 3 THEN 10 WHEN nps_score <= 6 THEN 5 ELSE 0 END) AS INTEGER) AS sinal_crm
FROM ({SILVER_ACCOUNTS_SQL}) sa WHERE status IN ('Active', 'At Risk')
"""

_SIGNALS = f"""
SELECT a.account_id, sa.company_name, sa.segment, sa.plan, sa.mrr, sa.status AS crm_status, sa.cs_owner,
  CAST(coalesce(e.sinal_engajamento, 30) AS INTEGER) AS sinal_engajamento,
  CAST(coalesce(s.sinal_suporte, 0) AS INTEGER) AS sinal_suporte,
  CAST(coalesce(c.sinal_contrato, 0) AS INTEGER) AS sinal_contrato,
  a.sinal_crm,
  CAST(coalesce(e.events_last_30d, 0) AS BIGINT) AS events_last_30d,
  e.engagement_change_pct,
  CAST(coalesce(e.active_users_30d, 0) AS BIGINT) AS active_users_30d,
  CAST(coalesce(s.open_critical_tickets, 0) AS BIGINT) AS open_critical_tickets,
  s.avg_csat_90d,
  coalesce(c.has_overdue, false) AS has_overdue,
  coalesce(c.contract_expiring_soon, false) AS contract_expiring_soon,
  a.health_score, a.nps_score
FROM ({CRM_SIGNAL_SQL}) a
JOIN ({SILVER_ACCOUNTS_SQL}) sa ON sa.account_id = a.account_id
LEFT JOIN ({ACCOUNT_ENGAGEMENT_SQL}) e ON e.account_id = a.account_id
LEFT JOIN ({ACCOUNT_SUPPORT_METRICS_SQL}) s ON s.account_id = a.account_id
LEFT JOIN ({ACCOUNT_CONTRACT_FLAGS_SQL}) c ON c.account_id = a.account_id
"""

CHURN_SCORE_SQL = f"""
SELECT CAST(rank() OVER (ORDER BY churn_score DESC) AS BIGINT) AS risk_rank,
  account_id, company_name, segment, plan, mrr, crm_status, cs_owner,
  CASE WHEN churn_score >= 60 THEN 'Alto' WHEN churn_score >= 35 THEN 'Medio' ELSE 'Baixo' END AS risk_level,
  churn_score, sinal_engajamento, sinal_suporte, sinal_contrato, sinal_crm,
  events_last_30d, engagement_change_pct, active_users_30d, open_critical_tickets, avg_csat_90d,
  has_overdue, contract_expiring_soon, health_score, nps_score,
  TIMESTAMP '{{as_of}} 00:00:00' AS scored_at
FROM (
  SELECT *, CAST(least(sinal_engajamento + sinal_suporte + sinal_contrato + sinal_crm, 100) AS INTEGER) AS churn_score
  FROM ({_SIGNALS}) x
) y
ORDER BY churn_score DESC, mrr DESC NULLS FIRST, account_id
"""
