"""DuckDB SQL stating what the alert jobs return, over tables named as stored.

Used by the tests as an independent statement of the rules: written as plain
joins over every rule and day, with none of the plan's shortcuts.
"""

AS_OF_DATE = "DATE '2026-01-01'"
AS_OF_TS = "TIMESTAMP '2026-01-01 12:00:00'"

_ALL_RULES = """
rules AS (
  SELECT id AS alert_config_id,
         coalesce(dimension = 'billing', false) AS is_billing,
         coalesce(alert_type = 'relative', false) AS is_relative,
         CASE WHEN coalesce(dimension = 'billing', false) THEN billing_account_ids ELSE project_ids END AS targets,
         service_description AS svc, threshold, threshold_percentage AS ratio,
         CASE WHEN time_range_days IS NULL OR time_range_days = 0 THEN 1 ELSE time_range_days END AS n,
         CASE WHEN comparison_window = 'week' THEN 7
              WHEN comparison_window = 'month' THEN 30
              WHEN regexp_full_match(comparison_window, '\\s*[+-]?[0-9]+\\s*')
                   THEN CAST(trim(comparison_window, ' \t\n\r') AS INTEGER)
              ELSE 7 END AS window_days, is_active
  FROM alert_configs
)"""

_WINDOWS = f"""{_ALL_RULES},
w AS (
  SELECT *, {AS_OF_DATE} - 1 AS end_date, {AS_OF_DATE} - n AS start_date,
         CASE WHEN is_relative THEN window_days END AS lag_days
  FROM rules WHERE is_active
),
win AS (
  SELECT *, CASE WHEN is_relative THEN start_date - lag_days ELSE start_date END AS scan_start FROM w
)"""

_PAIRS = """
scoped AS (
  SELECT win.*, u.id, u.project_id, u.billing_account_id, u.usage_date,
         u.cost AS raw_cost, CAST(u.cost AS DECIMAL(18,2)) AS cost
  FROM win JOIN daily_usage u
    ON u.usage_date BETWEEN win.scan_start AND win.end_date
   AND (win.svc IS NULL OR u.service_description = win.svc)
),
restricted AS (
  SELECT *, CASE WHEN is_billing THEN billing_account_id ELSE project_id END AS entity_id
  FROM scoped
  WHERE targets IS NULL OR len(targets) = 0
     OR coalesce(list_contains(targets, CASE WHEN is_billing THEN billing_account_id ELSE project_id END), false)
)"""

_BREACHES = """
ent AS (
  SELECT * FROM restricted WHERE NOT is_billing OR (entity_id IS NOT NULL AND entity_id <> '')
),
day_cost AS (
  SELECT alert_config_id, entity_id, usage_date, sum(cost) AS cost FROM ent GROUP BY ALL
),
entities AS (SELECT DISTINCT alert_config_id, entity_id FROM ent),
abs_b AS (
  SELECT d.alert_config_id, d.entity_id, d.usage_date, CAST(d.cost AS DECIMAL(18,2)) AS cost,
         CAST(NULL AS DATE) AS history_date, CAST(NULL AS DECIMAL(18,2)) AS history_cost,
         CAST(NULL AS DOUBLE) AS change_ratio
  FROM day_cost d JOIN win USING (alert_config_id)
  WHERE NOT win.is_relative AND d.usage_date BETWEEN win.start_date AND win.end_date
    AND d.cost > CAST(win.threshold AS DECIMAL(38,6))
),
cand AS (
  SELECT alert_config_id, entity_id, CAST(day AS DATE) AS usage_date, lag_days, ratio
  FROM (SELECT e.alert_config_id, e.entity_id, win.lag_days, win.ratio,
               unnest(range(win.start_date, win.end_date + 1, INTERVAL 1 DAY)) AS day
        FROM entities e JOIN win USING (alert_config_id)
        WHERE win.is_relative AND win.start_date <= win.end_date)
),
rel_b AS (
  SELECT c.alert_config_id, c.entity_id, c.usage_date,
         CAST(coalesce(cur.cost, 0) AS DECIMAL(18,2)) AS cost,
         CAST(c.usage_date - c.lag_days AS DATE) AS history_date,
         CAST(h.cost AS DECIMAL(18,2)) AS history_cost,
         CAST(CAST(coalesce(cur.cost, 0) * 100 - h.cost * 100 AS BIGINT) AS DOUBLE)
           / CAST(h.cost * 100 AS BIGINT) AS change_ratio
  FROM cand c
  LEFT JOIN day_cost cur ON cur.alert_config_id = c.alert_config_id AND cur.entity_id = c.entity_id
                        AND cur.usage_date = c.usage_date
  JOIN day_cost h ON h.alert_config_id = c.alert_config_id AND h.entity_id = c.entity_id
                 AND h.usage_date = c.usage_date - c.lag_days
  WHERE h.cost > 0 AND c.ratio IS NOT NULL
    AND coalesce(cur.cost, 0) - h.cost > CAST(c.ratio AS DECIMAL(18,6)) * h.cost
),
all_b AS (SELECT * FROM abs_b UNION ALL SELECT * FROM rel_b),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_config_id, entity_id ORDER BY usage_date DESC) AS rn
    FROM all_b) WHERE rn = 1
),
latest_dim AS (
  SELECT l.*, CASE WHEN win.is_billing THEN 'billing' ELSE 'project' END AS dimension
  FROM latest l JOIN win USING (alert_config_id)
)"""

_SUPPRESSED = f"""
alerts AS (
  SELECT * FROM latest_dim l
  WHERE NOT EXISTS (
      SELECT 1 FROM alert_incidents i
      WHERE i.alert_config_id = l.alert_config_id AND i.status = 'pending'
        AND i.created_at >= {AS_OF_TS} - INTERVAL 24 HOUR
        AND ((l.dimension = 'project' AND i.project_id = l.entity_id)
          OR (l.dimension = 'billing' AND i.billing_account_id = l.entity_id)))
    AND NOT (l.dimension = 'project' AND EXISTS (
      SELECT 1 FROM alert_incidents i
      WHERE i.project_id = l.entity_id AND i.status = 'handled'
        AND i.handled_at >= {AS_OF_TS} - INTERVAL 3 DAY))
)"""

RULE_WINDOWS_SQL = f"""WITH {_WINDOWS}
SELECT alert_config_id AS id, start_date, end_date, lag_days, scan_start FROM win"""

SCOPE_RULE_USAGE_SQL = f"""WITH {_WINDOWS}, {_PAIRS}
SELECT alert_config_id, id, project_id, billing_account_id, usage_date, raw_cost AS cost FROM scoped"""

RESTRICT_RULE_TARGETS_SQL = f"""WITH {_WINDOWS}, {_PAIRS}
SELECT alert_config_id, id, project_id, billing_account_id, usage_date, raw_cost AS cost FROM restricted"""

ABSOLUTE_BREACHES_SQL = f"""WITH {_WINDOWS}, {_PAIRS}, {_BREACHES}
SELECT alert_config_id, entity_id, usage_date, cost FROM abs_b"""

RELATIVE_BREACHES_SQL = f"""WITH {_WINDOWS}, {_PAIRS}, {_BREACHES}
SELECT * FROM rel_b"""

LATEST_BREACH_SQL = f"""WITH {_WINDOWS}, {_PAIRS}, {_BREACHES}
SELECT * FROM latest"""

RULE_BREACH_COUNTS_SQL = f"""WITH {_WINDOWS}, {_PAIRS}, {_BREACHES}
SELECT win.alert_config_id, CAST(count(l.entity_id) AS BIGINT) AS entities, max(l.usage_date) AS latest_day
FROM win LEFT JOIN latest l USING (alert_config_id) GROUP BY win.alert_config_id"""

SUPPRESS_PENDING_SQL = f"""WITH {_WINDOWS}, {_PAIRS}, {_BREACHES}
SELECT alert_config_id, entity_id, usage_date, cost FROM latest_dim l
WHERE NOT EXISTS (
  SELECT 1 FROM alert_incidents i
  WHERE i.alert_config_id = l.alert_config_id AND i.status = 'pending'
    AND i.created_at >= {AS_OF_TS} - INTERVAL 24 HOUR
    AND ((l.dimension = 'project' AND i.project_id = l.entity_id)
      OR (l.dimension = 'billing' AND i.billing_account_id = l.entity_id)))"""

SUPPRESS_HANDLED_SQL = f"""WITH {_WINDOWS}, {_PAIRS}, {_BREACHES}
SELECT alert_config_id, entity_id, usage_date, cost FROM latest_dim l
WHERE NOT (l.dimension = 'project' AND EXISTS (
  SELECT 1 FROM alert_incidents i
  WHERE i.project_id = l.entity_id AND i.status = 'handled'
    AND i.handled_at >= {AS_OF_TS} - INTERVAL 3 DAY))"""

EVALUATE_ALERTS_SQL = f"""WITH {_WINDOWS}, {_PAIRS}, {_BREACHES}, {_SUPPRESSED}
SELECT alert_config_id, dimension, entity_id, usage_date, cost, history_date, history_cost, change_ratio
FROM alerts"""

PROJECT_ALERT_ACCOUNT_SQL = f"""WITH {_WINDOWS}, {_PAIRS}
SELECT alert_config_id, project_id,
       arg_max(billing_account_id, (usage_date, billing_account_id))
         FILTER (WHERE billing_account_id IS NOT NULL AND billing_account_id <> '') AS billing_account_id
FROM restricted WHERE NOT is_billing GROUP BY alert_config_id, project_id"""


def _at(check_date: str) -> str:
    """The latest-breach statement for a check on ``check_date`` (yyyy-MM-dd)."""
    return (f"WITH {_WINDOWS}, {_PAIRS}, {_BREACHES}\n"
            f"SELECT DATE '{check_date}' AS check_date, alert_config_id, count(*) AS entities, "
            f"max(usage_date) AS latest_day FROM latest GROUP BY alert_config_id"
            ).replace(AS_OF_DATE, f"DATE '{check_date}'")


RULE_BREACH_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_at(f'2025-12-{day:02d}')})" for day in range(1, 32))

TRIAGE_INCIDENTS_SQL = f"""
WITH {_ALL_RULES},
pending AS (
  SELECT *, try_cast(usage_date AS DATE) AS day,
         row_number() OVER (PARTITION BY alert_config_id, project_id, billing_account_id, usage_date
                            ORDER BY created_at DESC NULLS LAST, id DESC) > 1 AS repeated
  FROM alert_incidents WHERE status = 'pending'
),
tested AS (
  SELECT p.id, p.alert_config_id, p.day, p.repeated, r.is_billing, r.is_relative, r.svc, r.threshold, r.ratio, r.window_days,
         nullif(CASE WHEN r.is_billing THEN p.billing_account_id ELSE p.project_id END, '') AS entity,
         targets IS NULL OR len(targets) = 0 OR coalesce(list_contains(targets, entity), false) AS targeted
  FROM pending p LEFT JOIN rules r USING (alert_config_id)
),
costs AS (
  SELECT t.id, sum(CAST(u.cost AS DECIMAL(18,2))) FILTER (u.usage_date = t.day) AS cost,
         sum(CAST(u.cost AS DECIMAL(18,2))) FILTER (u.usage_date = t.day - t.window_days) AS history
  FROM tested t JOIN daily_usage u
    ON t.entity = CASE WHEN t.is_billing THEN u.billing_account_id ELSE u.project_id END
   AND u.usage_date IN (t.day, t.day - t.window_days) AND (t.svc IS NULL OR u.service_description = t.svc)
  GROUP BY t.id
)
SELECT id, alert_config_id,
       CASE WHEN is_billing IS NULL THEN 'rule_gone' WHEN repeated THEN 'repeated'
            WHEN targeted AND coalesce(CASE WHEN is_relative
                 THEN history > 0 AND coalesce(cost, 0) - history > CAST(ratio AS DECIMAL(12,6)) * history
                 ELSE cost > CAST(threshold AS DECIMAL(38,6)) END, false) THEN 'open'
            ELSE 'cleared' END AS outcome
FROM tested LEFT JOIN costs USING (id)"""
