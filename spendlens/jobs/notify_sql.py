"""DuckDB SQL stating what the notification jobs return, over tables named as stored.

Percentages are computed from whole cents with integer arithmetic, rounding
half away from zero, so the text is exact.
"""

from spendlens.jobs.alerts_sql import AS_OF_TS, _BREACHES, _PAIRS, _SUPPRESSED, _WINDOWS


def _half_up(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero, for integer ``num`` and positive integer ``den``."""
    return f"(sign({num}) * ((abs({num}) * 2 + {den}) // (2 * {den})))"


def _fixed(units: str, places: int) -> str:
    """Integer ``units`` of 10^-places as text with exactly ``places`` decimals."""
    scale = 10 ** places
    return (f"(CASE WHEN {units} < 0 THEN '-' ELSE '' END || CAST(abs({units}) // {scale} AS VARCHAR) || '.' || "
            f"lpad(CAST(abs({units}) % {scale} AS VARCHAR), {places}, '0'))")


def _money(x: str) -> str:
    return f"('$' || CAST(CAST(round(CAST({x} AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS VARCHAR))"


_ENRICHED = f"""
attr AS (
  SELECT alert_config_id, project_id AS entity_id,
         arg_max(billing_account_id, (usage_date, billing_account_id)) AS acct
  FROM restricted
  WHERE NOT is_billing AND billing_account_id IS NOT NULL AND billing_account_id <> ''
  GROUP BY ALL
),
pinfo AS (SELECT project_id, min((customer_name IS NULL, customer_name, sales_rep IS NULL, sales_rep)) AS p FROM project_info GROUP BY project_id),
enriched AS (
  SELECT a.*, win.svc, r.alert_name, r.email, r.webhook_url, win.start_date, win.end_date, win.is_relative,
         r.threshold AS rule_threshold, r.threshold_percentage,
         CASE WHEN a.dimension = 'billing' THEN a.entity_id ELSE attr.acct END AS billing_account_id,
         CASE WHEN a.dimension = 'billing' THEN coalesce(ba.display_name, '未知 Billing 账号')
              WHEN attr.acct IS NULL THEN NULL
              ELSE coalesce(ba.display_name, '未知') END AS billing_name,
         CASE WHEN a.dimension = 'billing' THEN NULL ELSE coalesce(pinfo.p[2], '未知客户') END AS customer_name
  FROM alerts a JOIN win USING (alert_config_id) JOIN alert_configs r ON r.id = a.alert_config_id
  LEFT JOIN attr ON attr.alert_config_id = a.alert_config_id AND attr.entity_id = a.entity_id
                AND a.dimension = 'project'
  LEFT JOIN billing_accounts ba
    ON ba.billing_account_id = CASE WHEN a.dimension = 'billing' THEN a.entity_id ELSE attr.acct END
  LEFT JOIN pinfo ON pinfo.project_id = a.entity_id AND a.dimension = 'project'
),
top AS (
  SELECT * FROM (
    SELECT e.alert_config_id, e.entity_id AS billing_account_id, u.project_id,
           sum(CAST(round(CAST(u.cost AS DECIMAL(38,6)), 2) * 100 AS BIGINT)) AS pcents,
           CAST(e.cost * 100 AS BIGINT) AS acents,
           row_number() OVER (PARTITION BY e.alert_config_id, e.entity_id
                              ORDER BY sum(CAST(round(CAST(u.cost AS DECIMAL(38,6)), 2) * 100 AS BIGINT)) DESC,
                                       u.project_id) AS rank
    FROM enriched e JOIN daily_usage u
      ON e.dimension = 'billing' AND u.billing_account_id = e.entity_id AND u.usage_date = e.usage_date
     AND (e.svc IS NULL OR u.service_description = e.svc)
    GROUP BY e.alert_config_id, e.entity_id, u.project_id, e.cost
  ) WHERE rank <= 3
),
vals AS (
  SELECT e.*,
    {_money('e.cost')} AS cost_text,
    CASE WHEN e.is_relative THEN
      (CASE WHEN e.cost < e.history_cost THEN '-' ELSE '+' END) ||
      {_fixed(_half_up('abs(CAST(e.cost * 100 AS BIGINT) - CAST(e.history_cost * 100 AS BIGINT)) * 10000', 'CAST(e.history_cost * 100 AS BIGINT)'), 2)} || '%'
    END AS growth_text,
    CASE WHEN e.is_relative
      THEN CAST(CAST(round(CAST(e.threshold_percentage AS DECIMAL(18,6)) * 100, 1) AS DECIMAL(20,1)) AS VARCHAR) || '%'
      ELSE {_money('e.rule_threshold')} END AS threshold_text,
    CASE WHEN e.is_relative THEN {_money('e.history_cost')} END AS history_text
  FROM enriched e
),
lines AS (
  SELECT alert_config_id, billing_account_id AS entity_id,
    string_agg('> ' || rank || '. `' || project_id || '` : **$' || {_fixed('pcents', 2)} || '** (' ||
               {_fixed(f"CASE WHEN acents > 0 THEN {_half_up('pcents * 1000', 'acents')} ELSE 0 END", 1)} || '%)',
               chr(10) ORDER BY rank) AS top_lines
  FROM top GROUP BY ALL
),
cards AS (
  SELECT v.*, concat_ws(chr(10),
    '# 🔴 费用超标告警', '', '> ' || coalesce(v.svc, v.alert_name), '', '**告警阈值**', '🟠 ' || v.threshold_text, '',
    '**告警日期**', strftime(v.start_date, '%Y-%m-%d') || ' ~ ' || strftime(v.end_date, '%Y-%m-%d'), '',
    CASE WHEN v.dimension = 'billing'
         THEN '## 💳 `' || v.entity_id || '` (' || coalesce(v.billing_name, '') || ')'
         ELSE '## 📦 `' || v.entity_id || '`' END,
    '> 💰 单日费用：<font color="warning">' || v.cost_text || '</font>',
    CASE WHEN v.is_relative THEN '> 📈 费用涨幅：<font color="warning">' || v.growth_text || '</font>' END,
    CASE WHEN v.is_relative THEN '> 📜 历史费用：' || v.history_text END,
    '> 📅 费用日期：' || strftime(v.usage_date, '%Y-%m-%d'),
    CASE WHEN v.dimension = 'billing' THEN
         CASE WHEN l.top_lines IS NULL THEN '> 🔝 Top 消费项目：无' ELSE '> 🔝 Top 消费项目：' || chr(10) || l.top_lines END
    END,
    CASE WHEN v.dimension = 'project' THEN
         '> 🏢 所属 Billing：`' || CASE WHEN v.billing_account_id IS NULL THEN '未知 Billing'
                                      ELSE v.billing_account_id || ' (' || v.billing_name || ')' END || '`' END,
    CASE WHEN v.dimension = 'project' THEN '> 👤 所属客户：' || v.customer_name END) AS card
  FROM vals v LEFT JOIN lines l ON l.alert_config_id = v.alert_config_id AND l.entity_id = v.entity_id
)"""

_ALL = f"WITH {_WINDOWS}, {_PAIRS}, {_BREACHES}, {_SUPPRESSED}, {_ENRICHED}"

ENRICH_ALERTS_SQL = f"""{_ALL}
SELECT alert_config_id, entity_id, billing_account_id, billing_name, customer_name FROM enriched"""

ACCOUNT_TOP_PROJECTS_SQL = f"""{_ALL}
SELECT alert_config_id, billing_account_id, CAST(rank AS INTEGER) AS rank, project_id,
       CAST(CAST(pcents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS cost,
       CASE WHEN acents > 0 THEN 100.0 * pcents / acents ELSE 0.0 END AS share_pct
FROM top"""

FORMAT_ALERT_VALUES_SQL = f"""{_ALL}
SELECT alert_config_id, entity_id, cost_text, growth_text, threshold_text, history_text FROM vals"""

PROJECT_CARD_SQL = f"""{_ALL}
SELECT alert_config_id, entity_id, card FROM cards WHERE dimension = 'project'"""

ACCOUNT_CARD_SQL = f"""{_ALL}
SELECT alert_config_id, entity_id, card FROM cards WHERE dimension = 'billing'"""

BUILD_OUTBOX_SQL = f"""{_ALL}
SELECT alert_config_id, entity_id, 'webhook' AS channel, webhook_url AS target, card AS message
FROM cards WHERE coalesce(webhook_url, '') <> ''
UNION ALL
SELECT alert_config_id, entity_id, 'email', email, card FROM cards WHERE coalesce(email, '') <> ''"""

OPEN_INCIDENTS_SQL = f"""{_ALL}
SELECT alert_config_id, project_id, billing_account_id, cost, threshold, usage_date, status, created_at
FROM alert_incidents
UNION ALL
SELECT alert_config_id, CASE WHEN dimension = 'project' THEN entity_id END,
       billing_account_id, CAST(cost AS DOUBLE),
       CASE WHEN is_relative THEN threshold_percentage ELSE rule_threshold END,
       strftime(usage_date, '%Y-%m-%d'), 'pending', {AS_OF_TS}
FROM enriched"""
