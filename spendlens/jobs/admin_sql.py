"""DuckDB SQL stating what the admin jobs return, over tables named as stored."""

_DAY_COUNT = "regexp_full_match(comparison_window, '\\s*[+-]?[0-9]+\\s*')"
_DAY_VALUE = "TRY_CAST(trim(comparison_window, ' \t\n\r') AS INTEGER)"

CONFORM_ALERT_RULES_SQL = """
SELECT id, alert_name, coalesce(dimension, 'project') AS dimension, coalesce(alert_type, 'absolute') AS alert_type,
       project_ids, billing_account_ids, service_description, time_range_days, threshold, comparison_window,
       threshold_percentage, email, webhook_url, is_active
FROM alert_configs"""

NORMALIZE_RULES_SQL = """
SELECT id, dimension, alert_type,
       CASE WHEN dimension = 'project' AND len(project_ids) > 0 THEN project_ids END AS project_ids,
       CASE WHEN dimension = 'billing' AND len(billing_account_ids) > 0 THEN billing_account_ids END
         AS billing_account_ids,
       CASE WHEN alert_type = 'relative' THEN 0.0 ELSE threshold END AS threshold,
       CASE WHEN alert_type = 'relative' THEN comparison_window END AS comparison_window,
       CASE WHEN alert_type = 'relative' AND threshold_percentage <> 0 THEN threshold_percentage / 100.0 END
         AS threshold_percentage
FROM alert_configs"""

VALIDATE_RULES_SQL = """
WITH e AS (
  SELECT id,
    CASE WHEN dimension IS NULL OR dimension NOT IN ('project', 'billing') THEN 'dimension'
         WHEN alert_type IS NULL OR alert_type NOT IN ('absolute', 'relative') THEN 'alert_type'
         WHEN alert_type = 'relative' AND (comparison_window IS NULL OR comparison_window = '')
           THEN 'comparison_window_missing'
         WHEN alert_type = 'relative' AND comparison_window NOT IN ('week', 'month') THEN 'comparison_window'
         WHEN alert_type = 'relative' AND threshold_percentage IS NULL THEN 'threshold_percentage_missing'
         WHEN alert_type = 'relative' AND NOT threshold_percentage > 0 THEN 'threshold_percentage'
         WHEN alert_type = 'absolute' AND NOT coalesce(threshold > 0, false) THEN 'threshold'
    END AS error
  FROM alert_configs
)
SELECT id, error IS NULL AS valid, error FROM e"""

COMPARISON_DAYS_SQL = f"""
SELECT id, comparison_window,
  CASE WHEN comparison_window = 'week' THEN 7 WHEN comparison_window = 'month' THEN 30
       WHEN {_DAY_COUNT} THEN coalesce({_DAY_VALUE}, 7) ELSE 7 END AS days
FROM alert_configs"""

COMPARISON_LABEL_SQL = f"""
SELECT id, comparison_window,
  CASE WHEN comparison_window = 'week' THEN '同比上周' WHEN comparison_window = 'month' THEN '同比上月'
       WHEN {_DAY_COUNT} AND {_DAY_VALUE} IS NOT NULL THEN '环比前 ' || CAST({_DAY_VALUE} AS VARCHAR) || ' 天'
       ELSE '环比' END AS label
FROM alert_configs"""

LIST_RULES_SQL = """
SELECT id, alert_name, dimension, alert_type, threshold, is_active FROM alert_configs ORDER BY id LIMIT 100"""

LOAD_INCIDENTS_SQL = """
SELECT id, alert_config_id, project_id, billing_account_id, cost, threshold,
       TRY_CAST(try_strptime(usage_date, '%Y-%m-%d') AS DATE) AS usage_date,
       coalesce(status, 'pending') AS status, created_at, handled_at, handler_id, handle_notes
FROM alert_incidents"""

LIST_AUDIT_LOG_SQL = """
SELECT a.id, coalesce(u.username, 'System') AS username, a.action, a.details, a.created_at
FROM audit_logs a LEFT JOIN app_users u ON u.id = a.user_id
ORDER BY a.created_at DESC NULLS LAST, a.id DESC LIMIT 100"""

LIST_INCIDENTS_SQL = """
SELECT i.id, i.created_at,
  CASE WHEN i.project_id IS NOT NULL AND i.project_id <> '' THEN i.project_id
       WHEN i.billing_account_id IS NOT NULL AND i.billing_account_id <> '' THEN 'Billing: ' || i.billing_account_id
       ELSE '-' END AS target,
  '$' || CAST(round(CAST(i.cost AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS cost_text,
  CASE WHEN r.alert_type = 'relative'
       THEN '+' || CAST(CAST(round(CAST(i.threshold AS DECIMAL(38,6)) * 100, 0) AS DECIMAL(38,0)) AS VARCHAR) || '%'
       ELSE '$' || CAST(round(CAST(i.threshold AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) END AS threshold_text,
  i.status, u.username
FROM (SELECT * FROM alert_incidents WHERE status = 'pending'
      ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 100) i
LEFT JOIN alert_configs r ON r.id = i.alert_config_id
LEFT JOIN app_users u ON u.id = i.handler_id"""

SEARCH_ACCOUNTS_SQL = """
SELECT * FROM billing_accounts
WHERE billing_account_id ILIKE '%labs%' OR display_name ILIKE '%labs%' ORDER BY id"""

FLATTEN_ACCOUNT_PAGES_SQL = """
WITH docs AS (
  SELECT page_no, CAST(json_extract(body, '$.billingAccounts') AS JSON[]) AS accts FROM account_pages
),
items AS (
  SELECT page_no, generate_subscripts(accts, 1) - 1 AS position, unnest(accts) AS a FROM docs
  WHERE accts IS NOT NULL
)
SELECT page_no, CAST(position AS INTEGER) AS position,
       coalesce(replace(a ->> 'name', 'billingAccounts/', ''), '') AS billing_account_id,
       coalesce(a ->> 'displayName', '') AS display_name
FROM items"""
