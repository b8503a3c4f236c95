"""DuckDB restatement of the gold reports and alert datasets, for checks."""

from churnwise.functions.sqltext import percent, ratio
from churnwise.operators.score_sql import CHURN_SCORE_SQL

_GOLD = f"WITH gold AS ({CHURN_SCORE_SQL})\n"

HIGH_RISK_ACCOUNTS_SQL = _GOLD + """
SELECT risk_rank, company_name, cs_owner, plan, mrr, risk_level, churn_score,
  sinal_engajamento, sinal_suporte, sinal_contrato, sinal_crm
FROM gold WHERE risk_level = 'Alto' ORDER BY risk_rank
"""

REVENUE_AT_RISK_SQL = _GOLD + f"""
SELECT risk_level, total_contas, mrr_total,
  CASE WHEN sum(mrr_total) OVER () <> 0 THEN {percent('mrr_total', 'sum(mrr_total) OVER ()')} END AS pct_mrr
FROM (SELECT risk_level, CAST(count(*) AS BIGINT) AS total_contas, CAST(sum(mrr) AS DECIMAL(20,2)) AS mrr_total
      FROM gold GROUP BY risk_level) t
ORDER BY mrr_total DESC NULLS FIRST
"""

OWNER_RANKING_SQL = _GOLD + f"""
SELECT cs_owner, total_carteira, contas_alto, contas_medio, contas_baixo, mrr_em_risco,
  {percent('contas_alto', 'total_carteira')} AS pct_carteira_em_risco
FROM (SELECT cs_owner, CAST(count(*) AS BIGINT) AS total_carteira,
        CAST(count(*) FILTER (WHERE risk_level = 'Alto') AS BIGINT) AS contas_alto,
        CAST(count(*) FILTER (WHERE risk_level = 'Medio') AS BIGINT) AS contas_medio,
        CAST(count(*) FILTER (WHERE risk_level = 'Baixo') AS BIGINT) AS contas_baixo,
        CAST(sum(mrr) FILTER (WHERE risk_level = 'Alto') AS DECIMAL(20,2)) AS mrr_em_risco
      FROM gold GROUP BY cs_owner) t
ORDER BY mrr_em_risco DESC NULLS FIRST, cs_owner
"""

SEGMENT_PLAN_RISK_SQL = _GOLD + f"""
SELECT segment, plan, total_contas, alto, medio, baixo, {percent('alto', 'total_contas')} AS pct_alto
FROM (SELECT segment, plan, CAST(count(*) AS BIGINT) AS total_contas,
        CAST(count(*) FILTER (WHERE risk_level = 'Alto') AS BIGINT) AS alto,
        CAST(count(*) FILTER (WHERE risk_level = 'Medio') AS BIGINT) AS medio,
        CAST(count(*) FILTER (WHERE risk_level = 'Baixo') AS BIGINT) AS baixo
      FROM gold GROUP BY segment, plan) t
ORDER BY segment, pct_alto DESC
"""

SIGNAL_CONTRIBUTION_SQL = _GOLD + f"""
SELECT risk_level, total_contas,
  {ratio('se', 'total_contas')} AS avg_sinal_engajamento,
  {ratio('ss', 'total_contas')} AS avg_sinal_suporte,
  {ratio('sc', 'total_contas')} AS avg_sinal_contrato,
  {ratio('sr', 'total_contas')} AS avg_sinal_crm,
  {ratio('st', 'total_contas')} AS avg_churn_score,
  CASE WHEN st <> 0 THEN {percent('se', 'st')} END AS pct_engajamento,
  CASE WHEN st <> 0 THEN {percent('ss', 'st')} END AS pct_suporte,
  CASE WHEN st <> 0 THEN {percent('sc', 'st')} END AS pct_contrato,
  CASE WHEN st <> 0 THEN {percent('sr', 'st')} END AS pct_crm
FROM (SELECT risk_level, CAST(count(*) AS BIGINT) AS total_contas, sum(sinal_engajamento) AS se,
        sum(sinal_suporte) AS ss, sum(sinal_contrato) AS sc, sum(sinal_crm) AS sr, sum(churn_score) AS st
      FROM gold GROUP BY risk_level) t
ORDER BY avg_churn_score DESC
"""

SCORE_FEED_SQL = _GOLD + """
SELECT risk_rank, account_id, company_name, plan, mrr, crm_status, cs_owner, risk_level, churn_score,
  sinal_engajamento, sinal_suporte, sinal_contrato, sinal_crm, has_overdue, contract_expiring_soon,
  health_score, nps_score
FROM gold ORDER BY risk_rank, account_id
"""

_ACTIONS = """nullif(concat_ws(chr(10),
    CASE WHEN sinal_engajamento >= 25 THEN 'Agendar check-in de engajamento' END,
    CASE WHEN sinal_suporte >= 15 THEN 'Escalar tickets criticos' END,
    CASE WHEN has_overdue THEN 'Contatar financeiro (overdue)' END,
    CASE WHEN contract_expiring_soon THEN 'Iniciar renovacao contratual' END,
    CASE WHEN sinal_crm >= 10 THEN 'Pesquisa de satisfacao (NPS/Health)' END), '')"""

SUGGESTED_ACTIONS_SQL = _GOLD + f"""
SELECT account_id, coalesce({_ACTIONS}, 'Monitorar') AS suggested_actions FROM gold
"""

_REPORTS = """
reports AS (
  SELECT true AS is_overall, CAST(NULL AS VARCHAR) AS report_owner, * FROM gold
  UNION ALL
  SELECT false, cs_owner, * FROM gold WHERE cs_owner IS NOT NULL
),
totals AS (
  SELECT o.is_overall, o.report_owner,
    CAST(count(g.account_id) AS BIGINT) AS accounts,
    CAST(count(*) FILTER (WHERE g.risk_level = 'Alto') AS BIGINT) AS n_alto,
    CAST(count(*) FILTER (WHERE g.risk_level = 'Medio') AS BIGINT) AS n_medio,
    CAST(count(*) FILTER (WHERE g.risk_level = 'Baixo') AS BIGINT) AS n_baixo,
    CAST(coalesce(sum(g.mrr) FILTER (WHERE g.risk_level = 'Alto'), 0) AS DECIMAL(20,2)) AS mrr_alto,
    CAST(coalesce(sum(g.mrr) FILTER (WHERE g.risk_level = 'Medio'), 0) AS DECIMAL(20,2)) AS mrr_medio,
    CAST(coalesce(sum(g.mrr) FILTER (WHERE g.risk_level = 'Baixo'), 0) AS DECIMAL(20,2)) AS mrr_baixo
  FROM (SELECT DISTINCT is_overall, report_owner FROM reports
        UNION SELECT true, CAST(NULL AS VARCHAR)) o
  LEFT JOIN reports g ON g.is_overall = o.is_overall AND g.report_owner IS NOT DISTINCT FROM o.report_owner
  GROUP BY o.is_overall, o.report_owner
)
"""

LEVEL_SUMMARY_SQL = _GOLD.rstrip() + "," + _REPORTS + """
SELECT is_overall, report_owner, n_alto, n_medio, n_baixo, mrr_alto, mrr_medio, mrr_baixo FROM totals
"""

PORTFOLIO_HEADLINE_SQL = _GOLD.rstrip() + "," + _REPORTS + """
SELECT is_overall, report_owner, accounts, n_alto, n_medio, n_baixo,
  CAST(mrr_alto + mrr_medio AS DECIMAL(20,2)) AS mrr_at_risk FROM totals
"""

PORTFOLIO_ROWS_SQL = _GOLD + f"""
SELECT true AS is_overall, CAST(NULL AS VARCHAR) AS report_owner, risk_rank, account_id, company_name, cs_owner,
  plan, mrr, churn_score, risk_level, sinal_engajamento, sinal_suporte, sinal_contrato, sinal_crm,
  CAST(NULL AS VARCHAR) AS suggested_actions
FROM gold
UNION ALL
SELECT false, cs_owner, risk_rank, account_id, company_name, CAST(NULL AS VARCHAR), plan, mrr, churn_score,
  risk_level, sinal_engajamento, sinal_suporte, sinal_contrato, sinal_crm, coalesce({_ACTIONS}, 'Monitorar')
FROM gold WHERE cs_owner IS NOT NULL
"""

_LABELS = """
SELECT is_overall, report_owner,
  CASE WHEN mrr_at_risk IS NOT NULL THEN 'R$ ' || replace(format('{:,}', CAST(trunc(mrr_at_risk) AS BIGINT)), ',', '.') END AS mrr_label,
  strftime(DATE '{as_of}', '%d/%m/%Y') AS date_label,
  'churn_' || CASE WHEN is_overall THEN 'resumo_geral' ELSE replace(lower(report_owner), ' ', '_') END
    || '_' || strftime(DATE '{as_of}', '%Y%m%d') AS file_stem
FROM headline
"""

REPORT_LABELS_SQL = _GOLD.rstrip() + "," + _REPORTS + f""",
headline AS (SELECT is_overall, report_owner, CAST(mrr_alto + mrr_medio AS DECIMAL(20,2)) AS mrr_at_risk FROM totals)
{_LABELS}
"""

ROUTE_RECIPIENTS_SQL = _GOLD + """,
lines AS (
  SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS l FROM owner_routes
),
routes AS (
  SELECT regexp_replace(split_part(l, '=', 1), '^\\s+|\\s+$', '', 'g') AS name,
    arg_max(regexp_replace(substr(l, strpos(l, '=') + 1), '^\\s+|\\s+$', '', 'g'), line_no) AS address
  FROM lines WHERE strpos(l, '=') > 0 GROUP BY 1
)
SELECT o.cs_owner, nullif(r.address, '') AS email, nullif(r.address, '') IS NOT NULL AS routed
FROM (SELECT DISTINCT cs_owner FROM gold WHERE cs_owner IS NOT NULL) o
LEFT JOIN routes r ON r.name = o.cs_owner
"""

OWNER_ACTION_LOAD_SQL = _GOLD + f"""
SELECT cs_owner, action, CAST(count(*) AS BIGINT) AS accounts, CAST(sum(mrr) AS DECIMAL(20,2)) AS mrr
FROM (SELECT cs_owner, mrr, unnest(string_split(coalesce({_ACTIONS}, 'Monitorar'), chr(10))) AS action FROM gold) x
GROUP BY 1, 2
ORDER BY cs_owner NULLS LAST, accounts DESC, action
"""
